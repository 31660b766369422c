"""Spelling variants against a plain search over all pairs; the words are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from mailframe.llm.spelling import choose_pivots, group_spellings, letter_runs


def near(a: str, b: str) -> bool:
    """True if one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    at = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else len(b) == len(a) + 1 and a[at:] == b[at + 1 :])


def plain_groups(counts: dict[str, int]) -> set[tuple]:
    partners = {word: [] for word in counts}
    for a, b in combinations(counts, 2):
        if near(a, b):
            partners[a].append(b)
            partners[b].append(a)
    forms = {}
    for word, found in partners.items():
        best = min(found, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 2 * counts[word]:
            forms[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.add((word, forms.get(word), root, n, len(partners[word]), counts.get(forms.get(word))))
    return rows


@pytest.mark.parametrize("letters", ["ab", "abcdé", "aß𝒳"])
def test_groups_equal_a_plain_search(spark, letters):
    rng = random.Random(5)
    counts = {"".join(rng.choice(letters) for _ in range(rng.randint(5, 9))): rng.choice([3, 4, 6, 9, 20, 50]) for _ in range(350)}
    uses = [(word,) for word, n in counts.items() for _ in range(n)] + [(None,), ("",), ("aaaa",)] * 3 + [("rareword",)] * 2
    found = group_spellings(spark.createDataFrame(uses, "word string").repartition(5))
    assert {tuple(row) for row in found.collect()} == plain_groups(counts)


def test_chains_of_slips_lead_to_the_last_form(spark):
    chain = {"lettar": 3, "letter": 6, "better": 12, "bettor": 24, "bettors": 48}
    uses = spark.createDataFrame([(word,) for word, n in chain.items() for _ in range(n)], "word string")
    assert {row["root"] for row in group_spellings(uses).collect()} == {"bettors"}


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).count() == 0


def test_pivots_are_the_cheapest_that_do_not_overlap():
    rng = random.Random(2)
    for _ in range(300):
        places = sorted(rng.sample(range(12), rng.randint(3, 6)))
        costs = [rng.randint(1, 9) for _ in places]
        cost = dict(zip(places, costs))
        best = min(cost[a] + cost[b] for a, b in combinations(places, 2) if b - a >= 2)
        a, b = choose_pivots(places, costs)
        assert b - a >= 2 and cost[a] + cost[b] == best


def test_letter_runs_are_whole(spark):
    texts = spark.createDataFrame([("Éclair LETTERS ab3defgh x" + "y" * 50_000,), (None,)], "text string")
    runs = [row[0] for row in texts.select(letter_runs(texts["text"])).collect()]
    assert runs == [["Éclair", "letters", "defgh", "x" + "y" * 50_000], None]
