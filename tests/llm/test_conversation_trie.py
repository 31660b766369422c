"""The prefix trie against plain dictionaries; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from mailframe.llm.conversation_trie import WIDTH, node_rows, prefix_trie
from mailframe.llm.radix_tree import RadixTree

CONVERSATIONS = "conv_id long, turns array<struct<role: string, text: string>>"


def plain_trie(conversations: list[tuple]) -> list[tuple]:
    members, ends, kids = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations:
        if conv_id is None:
            continue
        whole = tuple((role or "", text or "") for role, text in (turns or []))
        ends[whole].append(conv_id)
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(conv_id)
            if depth:
                kids[whole[: depth - 1]].add(whole[:depth])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not kids.get(node)
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted(
        (min(inside), len(node), min(members[node[:-1]]) if node else -1, len(inside), len(kids.get(node, ())), leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest())
        for node, inside in members.items()
    )


def made_up(count: int) -> list[tuple]:
    rng = random.Random(4)
    turns = [("user", "hi"), ("user", ""), (None, "hi"), ("assistant", "é" * 30), ("use", "rhi"), ("tool", None)]
    rows = [(rng.randrange(10**6), [rng.choice(turns) for _ in range(rng.choice([0, 1, 2, 3, 5]))]) for _ in range(count)]
    return rows + [(7, None), (None, turns), (9, [("user", "hi")] * 300), (9, [("user", "hi")] * 300), (8, [("user", "x" * 100_000)])]


@pytest.mark.parametrize("same", [0, 3000])
def test_trie_equals_plain_dictionaries(spark, same):
    rows = made_up(400) + [(k, [("user", "one opening for all")]) for k in range(same)]
    found = prefix_trie(spark.createDataFrame(rows, CONVERSATIONS).repartition(4))
    assert sorted(tuple(-1 if v is None else v for v in row) for row in found.collect()) == plain_trie(rows)


def test_no_conversations_make_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], CONVERSATIONS)).count() == 0


def test_rows_of_several_runs_add_up():
    rng = random.Random(6)
    turns = [bytes([k]) * (WIDTH - 1) + bytes([k]) for k in range(5)]
    keys = sorted({b"".join(rng.choice(turns) for _ in range(rng.randint(0, 6))) for _ in range(500)})
    run = [(key, rng.randint(1, 5), rng.randint(0, 99), key.hex()) for key in keys]

    def totals(size: int) -> dict:
        sums = defaultdict(lambda: [0, 0, 0, 0, 999])
        for at in range(0, len(run), size):
            after = keys[at + size] if at + size < len(keys) else None
            for row in node_rows(run[at : at + size], keys[at - 1] if at else None, after).itertuples():
                total = sums[row.node]
                for k, value in enumerate((row.n_convs, row.n_children, row.n_leaves, row.saved_tokens)):
                    total[k] += value
                total[4] = min(total[4], row.conv_id)
        return sums

    whole = totals(len(run))
    assert all(totals(size) == whole for size in (1, 2, 7, 100))


def test_tree_holds_any_keys_through_all_layouts():
    rng = random.Random(8)
    keys = {bytes(rng.choice(pool) for _ in range(rng.randint(0, 5))) for pool in ([1, 2], range(12), range(40), range(256)) for _ in range(2000)}
    tree = RadixTree()
    for key in rng.sample(sorted(keys), len(keys)):
        tree.insert(key, key)
    found = [node.value for _, node in tree.walk() if node.value is not None]
    assert found == sorted(keys)
    assert {type(node.children).__name__ for _, node in tree.walk()} == {"SortedChildren", "IndexedChildren", "FullChildren"}
