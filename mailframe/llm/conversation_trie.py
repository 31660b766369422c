"""The prefix trie of all conversations: which openings they share, and what storing each opening once would save.

A conversation becomes a key of fixed-width turn ids.  Spark merges equal keys,
sorts them and deals them out by range, so an opening that very many
conversations share spreads over many tasks.  Each task cuts its keys into runs
and puts every run into an adaptive radix tree.  Only depths that end a turn
make rows.  A node that several runs reach gets a row from each of them, and as
a run knows the keys next to it, these rows simply add up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailframe.llm.inputs import prepare
from mailframe.llm.radix_tree import RadixTree, shared_length

# A turn id: 16 bytes of the turn's SHA-256, then the length of its text in bytes, big-endian.
DIGEST_BYTES, WIDTH = 16, 20

# A run ends after so many keys or key bytes, whichever comes first, which bounds the size of its tree.
KEYS_PER_RUN, BYTES_PER_RUN = 20_000, 1 << 22

# The ids of a node's members are joined into texts by stretches of so many numbers.
IDS_PER_STRETCH = 1024

NO_MEMBERS = hashlib.sha256().hexdigest()

KEY_ROWS = "key binary, n_convs long, conv_id long, ends_sha256 string"
NODE_ROWS = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def turn_id(turn: Column) -> Column:
    """Hex form of a turn's id; the length of the role keeps role and text apart."""
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.substring(digest, 1, 2 * DIGEST_BYTES), F.lpad(F.hex(F.octet_length(text)), 2 * (WIDTH - DIGEST_BYTES), "0"))


def distinct_keys(conversations: DataFrame) -> DataFrame:
    """One row per distinct conversation: its key, how many conversations have it, the smallest id, and a digest of all ids.

    The ids are first joined in short stretches, in all tasks.  SHA-256 has to
    read a key's stretches in order, so one task does, but it holds only one
    batch of them at a time.
    """
    key = F.unhex(F.array_join(F.transform("turns", turn_id), ""))
    keys = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(key, F.lit(b"")).alias("key"))
    stretches = keys.groupBy(F.sha2("key", 256).alias("code"), F.floor(F.col("conv_id") / IDS_PER_STRETCH).alias("stretch")).agg(
        F.first("key").alias("key"),
        F.count("*").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )
    return stretches.repartition("code").sortWithinPartitions("code", "stretch").mapInPandas(join_stretches, KEY_ROWS)


def join_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge neighbouring rows of one key, whose stretches of ids come in order."""
    columns = [field.split()[0] for field in KEY_ROWS.split(", ")]
    code, row, digest = None, None, None
    for batch in batches:
        done = []
        for new_code, key, count, lowest, ids in zip(batch["code"], batch["key"], batch["n_convs"], batch["conv_id"], batch["ids"]):
            if new_code == code:
                row[1] += count
                digest.update(b",")
            else:
                if row:
                    done.append([*row, digest.hexdigest()])
                code, row, digest = new_code, [key, count, lowest], hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=columns)
    if row:
        yield pd.DataFrame([[*row, digest.hexdigest()]], columns=columns)


def shared_turns(left: bytes | None, right: bytes) -> int:
    """Number of turns that two keys open with together; -1 without a left key, as then not even the root is shared."""
    return -1 if left is None else shared_length(left, right) // WIDTH


def node_rows(run: list[tuple], before: bytes | None, after: bytes | None) -> pd.DataFrame:
    """Rows of all trie nodes that a run of sorted keys reaches; ``run`` holds rows of :func:`distinct_keys`.

    ``before`` and ``after`` are the keys next to the run.  What a node has only
    once (its place among the parent's children, its text) is counted by the
    first run that reaches it.
    """
    tree = RadixTree()
    for key, *members in run:
        tree.insert(key, members)
    # Columns of the nodes in key order, parents first. The root is node 0 and has no text.
    ids, parents, depths, sizes = [b""], [-1], [0], [0]
    lowest, counts, children, leaves, saved, ends = [None], [0], [0], [1], [0], [None]
    # By key length: the trie node reached there, and the bytes of a turn id that has begun but not ended.
    reached = {0: (0, b"")}
    for at, branch in tree.walk():
        node, begun = reached[at]
        begun += branch.path
        whole = len(begun) - len(begun) % WIDTH
        for start in range(0, whole, WIDTH):
            turn = begun[start : start + WIDTH]
            leaves[node] = 0
            ids.append(hashlib.sha256(ids[node] + turn).digest()[:DIGEST_BYTES])
            parents.append(node)
            depths.append(depths[node] + 1)
            sizes.append(int.from_bytes(turn[DIGEST_BYTES:], "big"))
            for column, value in ((lowest, None), (counts, 0), (children, 0), (leaves, 1), (saved, 0), (ends, None)):
                column.append(value)
            node = len(ids) - 1
        if branch.value:
            counts[node], lowest[node], ends[node] = branch.value
        reached[at + len(branch.path)] = (node, begun[whole:])
    if after is not None and after.startswith(run[-1][0]):
        leaves[-1] = 0
    known = shared_turns(before, run[0][0])
    for node in range(len(ids) - 1, -1, -1):
        # The nodes of the first key come first, one per depth; an earlier run has reached those it shares.
        new = node > known or depths[node] != node
        saved[node] += (counts[node] - new) * sizes[node]
        if node:
            above = parents[node]
            lowest[above] = lowest[node] if lowest[above] is None else min(lowest[above], lowest[node])
            counts[above] += counts[node]
            children[above] += new
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    above = [ids[parent] if parent >= 0 else None for parent in parents]
    columns = (ids, above, depths, lowest, counts, children, leaves, saved, ends)
    return pd.DataFrame(dict(zip((field.split()[0] for field in NODE_ROWS.split(", ")), columns)))


def key_runs(batches: Iterator[pd.DataFrame]) -> Iterator[list[tuple]]:
    """Cut sorted keys into runs of bounded size; a key beyond the bound is a run of its own."""
    run, size = [], 0
    for batch in batches:
        for row in batch.itertuples(index=False, name=None):
            if run and (len(run) == KEYS_PER_RUN or size + len(row[0]) > BYTES_PER_RUN):
                yield run
                run, size = [], 0
            run.append(row)
            size += len(row[0])
    if run:
        yield run


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct opening of the conversations (conv_id, turns of role and text), one row per node of their trie.

    ``conv_id`` is the smallest id of the conversations that start with the
    node's turns, ``parent_conv_id`` that of its parent, ``n_convs`` their
    number, ``n_leaves`` the childless nodes at or below it.  ``saved_tokens``
    adds up over the same nodes what storing the last turn's text once would
    save, in UTF-8 bytes.  ``ends_sha256`` is a digest of the ids that end here.

    A null role or text counts as empty, null ``turns`` as none.  Conversations
    without turns belong to the root.  Those without an id are left out, as
    nodes are named by ids.  Repeated rows count as often as they occur.  Of an
    empty table there is no node.
    """
    prepare(conversations.sparkSession)
    dealt = distinct_keys(conversations).repartitionByRange("key").sortWithinPartitions("key").checkpoint()
    # One row per partition: the keys at its ends.
    edges = dealt.groupBy(F.spark_partition_id()).agg(F.min("key").alias("first"), F.max("key").alias("last")).collect()
    firsts, lasts = (sorted(bytes(edge[name]) for edge in edges) for name in ("first", "last"))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run, before = None, None
        for following in key_runs(batches):
            if run is None:
                place = bisect_left(lasts, following[0][0])
                before = lasts[place - 1] if place else None
            else:
                yield node_rows(run, before, following[0][0])
                before = run[-1][0]
            run = following
        if run:
            place = bisect_right(firsts, run[-1][0])
            yield node_rows(run, before, firsts[place] if place < len(firsts) else None)

    sums = (F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"))
    nodes = dealt.mapInPandas(build, NODE_ROWS).groupBy("node").agg(
        F.first("parent").alias("parent"),
        F.first("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        *sums,
        F.coalesce(F.max("ends_sha256"), F.lit(NO_MEMBERS)).alias("ends_sha256"),
    ).checkpoint()
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
