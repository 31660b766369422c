"""Group the spelling variants of words: each word points to the frequent word that it is most likely a slip of.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Near words are found by pivotal grams.  All bigrams are ordered from
rare to frequent.  A word's prefix is its three rarest bigrams, its pivots are
two of them that don't overlap, so that one edit leaves a pivot whole.  Of two
near words, the one whose prefix ends earlier in that order has a whole pivot
that lies in the other's prefix.

The edit is then before or behind this bigram.  What lies on the other side is
equal in both words, and so is the first or the last part of the side with the
edit.  The index keys hold these parts, which fixes the bigram's position and
keeps groups small even if all words are made of the same few bigrams.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailframe.llm.inputs import prepare

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Shorter or rarer words aren't grouped. Two bigrams that don't overlap take four letters.
LEAST_LETTERS, LEAST_USES = 5, 3

# Bigrams are counted in so many buckets, which bounds the table of counts for any alphabet.
GRAM_BUCKETS = 1 << 16

PREFIX, PIVOTS = 3, 2

# Letters that a key takes from the side with the edit, unless the equal side has so many letters that it can do without.
PART, WIDE = 4, 7


def letter_runs(text: Column) -> Column:
    """All maximal runs of at least ``LEAST_LETTERS`` letters, with A-Z lower-cased; null for null."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"[a-zÀ-ÿ]{{{LEAST_LETTERS},}}"), F.lit(0))


def count_grams(words: DataFrame) -> list[int]:
    """How many bigrams of the words fall into each bucket."""
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda at: F.substring("word", at, 2))
    bucket = F.crc32(F.col("gram").cast("binary")) % GRAM_BUCKETS
    counts = [0] * GRAM_BUCKETS
    for row in words.select(F.explode(grams).alias("gram")).groupBy(bucket.alias("bucket")).count().collect():
        counts[row["bucket"]] = row["count"]
    return counts


def choose_pivots(places: list[int], costs: list[int]) -> tuple[int, ...]:
    """The ``PIVOTS`` places of bigrams that don't overlap and cost least in total; ``places`` ascend.

    ``best[k][j]`` is the best choice of j pivots among the first k places.
    """
    best = [[(0, ())] + [(math.inf, ())] * PIVOTS]
    free = 0
    for k, (place, cost) in enumerate(zip(places, costs)):
        while places[free] <= place - 2:
            free += 1
        row = [best[k][0]]
        for j in range(PIVOTS):
            total, chosen = best[free][j]
            row.append(min(best[k][j + 1], (total + cost, (*chosen, place))))
        best.append(row)
    return best[-1][PIVOTS][1]


def prefix_and_pivots(word: str, costs: list[int]) -> tuple[list[int], tuple[int, ...]]:
    """Places of a word's prefix bigrams and of its pivots; ``costs`` holds the count of each of its bigrams.

    All places of the last bigram belong to the prefix.
    """
    order = sorted((cost, word[at : at + 2], at) for at, cost in enumerate(costs))
    last = order[PREFIX - 1][:2]
    prefix = sorted(at for cost, gram, at in order if (cost, gram) <= last)
    return prefix, choose_pivots(prefix, [costs[at] for at in prefix])


def gram_keys(word: str, at: int) -> Iterator[str]:
    """Index keys of a bigram: for an edit behind it, and for one before it.

    One edit in a side of n letters (the shorter one, if they differ) leaves its
    first or its last n // 2 letters equal.
    """
    for mark, same, edited in ((">", word[: at + 2], word[at + 2 :]), ("<", word[at:], word[:at])):
        if len(same) >= WIDE:
            yield mark + same
            continue
        for part in {min(PART, len(edited) // 2), min(PART, max(len(edited) - 1, 0) // 2)}:
            if part:
                yield f"{mark}{same}^{edited[:part]}"
                yield f"{mark}{same}${edited[-part:]}"
            else:
                yield mark + same


def index_words(words: DataFrame) -> DataFrame:
    """(key, word, n, pivot): the keys of all prefix bigrams of all words; ``pivot`` marks those of pivots."""
    counts = count_grams(words)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"]):
                grams = [word[at : at + 2] for at in range(len(word) - 1)]
                for gram in grams:
                    if gram not in known:
                        known[gram] = counts[zlib.crc32(gram.encode()) % GRAM_BUCKETS]
                prefix, pivots = prefix_and_pivots(word, [known[gram] for gram in grams])
                keys = {key: False for at in prefix if at not in pivots for key in gram_keys(word, at)}
                keys |= {key: True for at in pivots for key in gram_keys(word, at)}
                rows += [(xxhash.xxh64_intdigest(key) - (1 << 63), word, n, pivot) for key, pivot in keys.items()]
            yield pd.DataFrame(rows, columns=["key", "word", "n", "pivot"])

    return words.mapInPandas(index, "key long, word string, n long, pivot boolean")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near_word, near_n): every pair of near words, in both directions."""
    index = index_words(words).checkpoint()
    pivots = index.where("pivot").select("key", F.col("word").alias("near_word"), F.col("n").alias("near_n"))
    found = index.join(pivots, "key").where("abs(length(word) - length(near_word)) <= 1 AND levenshtein(word, near_word, 1) = 1")
    one, other = F.struct("word", "n"), F.struct(F.col("near_word").alias("word"), F.col("near_n").alias("n"))
    pairs = found.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")
    return pairs.select(both).select("pair.a.*", F.col("pair.b.word").alias("near_word"), F.col("pair.b.n").alias("near_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the end of every word's chain of forms, for words (word, form, n) that have one.

    Uses at least double with every step, which bounds the length of a chain.
    Each pass doubles the part of the chain that a word has behind it.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    longest = math.log2(max((forms.agg(F.max("form_n")).first()[0] or 0) / LEAST_USES, 1))
    for _ in range(math.ceil(math.log2(longest + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return roots


def group_spellings(uses: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word that occurs often enough; ``uses`` has one row per use in column ``word``.

    A word's form is the most frequent near word, if that is used at least twice
    as often; of equally frequent ones, the first in code-point order.  ``root``
    follows the forms to the last one, or is the word itself.  Repeated rows are
    uses like any other.  Null and words of fewer than five letters or three uses
    are left out, and an empty table has no words.
    """
    prepare(uses.sparkSession)
    words = uses.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_USES).checkpoint()
    first = F.min(F.struct((-F.col("near_n")).alias("rank"), "near_word"))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), first.alias("first"))
    is_form = -F.col("first.rank") >= 2 * F.col("n")
    near = near.select("word", "n_near", F.when(is_form, F.col("first.near_word")).alias("form"), F.when(is_form, -F.col("first.rank")).alias("form_n")).checkpoint()
    roots = follow_forms(near.where("form IS NOT NULL"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
