"""Language identification by prediction by partial matching (PPM).

For every language a variable-order tree of byte contexts is counted once and
then frozen.  A byte is coded in the longest context in which it was seen;
each shorter context costs an escape, and bytes already ruled out by the
longer context are excluded from the shorter one.  The language whose tree
gives a text the shortest code wins.  As the statistics are frozen, the exact
cost of every byte behind every context of the tree is worked out beforehand.

Contexts hold up to ``LONGEST - 1`` bytes, which is nearly two letters of a
script with three bytes a letter.  A tree is stored as strings: a context and
the byte behind it are one string, and a string is the context of the next byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailframe.llm.inputs import held_out, text_passes

UNDETERMINED = "und"


def _symbols() -> tuple[np.ndarray, int]:
    """Symbol of each byte: letters without case, one symbol each for digits, blanks and other ASCII, every further byte alone."""
    table = np.empty(256, dtype=np.int32)
    for byte in range(256):
        char = chr(byte).lower()
        if byte >= 128:
            table[byte] = 29 + byte - 128
        elif "a" <= char <= "z":
            table[byte] = 3 + ord(char) - ord("a")
        else:
            table[byte] = 1 if char.isdigit() else 0 if byte <= 32 else 2
    return table, 29 + 128


SYMBOL, ALPHABET = _symbols()
LONGEST = 6
# Blanks before each text: the context of its first byte, and what keeps texts apart.
LEAD = b" " * (LONGEST - 1)

# Strings in the tree of one language, and of all together; the most frequent ones are kept.
TREE_STRINGS, ALL_STRINGS = 60_000, 4_000_000
# So many languages share one table of strings, which a text is looked up in once.
LANGUAGES_PER_TABLE = 8
BYTES_PER_LOOKUP = 1 << 18

# A string is one number: its length above 48 bits that hold a symbol in every 8, the last one lowest.
LENGTH_BITS = 8 * LONGEST


def _joined(texts: list[bytes]) -> np.ndarray:
    """Symbols of all texts, each behind its lead."""
    return SYMBOL[np.frombuffer(LEAD + LEAD.join(texts), dtype=np.uint8)].astype(np.int64)


def _strings(symbols: np.ndarray) -> np.ndarray:
    """The ``LONGEST`` symbols that end at each position, from the end of the first lead on."""
    size = len(symbols) - LONGEST + 1
    return sum(symbols[LONGEST - 1 - k : LONGEST - 1 - k + size] << (8 * k) for k in range(LONGEST))


def _cut(strings: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` symbols of each string, as the number of a string of that length."""
    return (strings & ((1 << (8 * length)) - 1)) | (length << LENGTH_BITS)


class ContextTable:
    """The trees of a few languages over one common set of strings."""

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]]):
        parts = [np.arange(ALPHABET) | (1 << LENGTH_BITS), *(keys for keys, _ in counts)]
        strings = np.unique(np.concatenate(parts))
        # All ends and beginnings of a string belong to the table too.
        for length in range(LONGEST, 1, -1):
            own = strings[strings >> LENGTH_BITS == length]
            strings = np.unique(np.concatenate([strings, _cut(own, length - 1), _cut(own >> 8, length - 1)]))
        self.index = pd.Index(strings)
        seen = np.zeros((len(strings), len(counts)))
        for k, (keys, n) in enumerate(counts):
            seen[self.index.get_indexer(keys), k] = n
        # Probability of a string's last byte behind the rest of it, and the escapes of a string and its ends as contexts, in bits.
        share, escapes = np.zeros(seen.shape), np.zeros(seen.shape)
        shorter = np.full((ALPHABET, len(counts)), 1 / ALPHABET)
        lengths = strings >> LENGTH_BITS
        for length in range(1, LONGEST + 1):
            rows = np.flatnonzero(lengths == length)
            own, n = strings[rows], seen[rows]
            if length > 1:
                shorter = share[self.index.get_indexer(_cut(own, length - 1))]
                context = self.index.get_indexer(_cut(own >> 8, length - 1))
            else:
                context = np.zeros(len(rows), dtype=np.int64)
            # Rows of one context lie together, as the last symbol is the lowest.
            first = np.flatnonzero(np.diff(context, prepend=-1))
            kinds = np.add.reduceat((n > 0).astype(float), first)
            total = np.add.reduceat(n, first) + kinds
            left = 1 - np.add.reduceat(np.where(n > 0, shorter, 0), first)
            escape = np.where(kinds > 0, kinds / np.maximum(total, 1) / np.maximum(left, 1e-9), 1.0)
            sizes = np.diff(np.append(first, len(rows)))
            share[rows] = np.where(n > 0, n / np.repeat(np.maximum(total, 1), sizes, axis=0), np.repeat(escape, sizes, axis=0) * shorter)
            if length > 1:
                escapes[context[first]] = -np.log2(escape)
        for length in range(2, LONGEST):
            rows = np.flatnonzero(lengths == length)
            escapes[rows] += escapes[self.index.get_indexer(_cut(strings[rows], length - 1))]
        self.bits, self.escapes = -np.log2(np.maximum(share, 1e-12)).astype(np.float32), escapes.astype(np.float32)

    def costs(self, symbols: np.ndarray) -> np.ndarray:
        """Bits of every byte from the end of the first lead on, by language."""
        strings = _strings(symbols)
        # For each length, the row of the string that ends at a position; -1 if the table lacks it.
        rows = np.full((LONGEST, len(strings)), -1, dtype=np.int32)
        rows[0] = strings & 255
        at = np.arange(len(strings))
        for length in range(2, LONGEST + 1):
            found = self.index.get_indexer(_cut(strings[at], length))
            at, found = at[found >= 0], found[found >= 0]
            rows[length - 1, at] = found
        lengths = (rows >= 0).sum(axis=0)
        out = self.bits[rows[lengths - 1, np.arange(len(strings))]]
        # Contexts that are longer than the one in which the byte was found cost their escapes.
        context = np.minimum(lengths[:-1], LONGEST - 1)
        at = np.flatnonzero(context > lengths[1:] - 1)
        longer, used = self.escapes[rows[context[at] - 1, at]], lengths[at + 1] - 1
        out[at + 1] += longer - np.where((used > 0)[:, None], self.escapes[rows[used - 1, at]], 0)
        return out


class ContextTrees:
    """Frozen context trees of all languages; the tables of code lengths are built where they are first used."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        self.counts = [counts[language] for language in self.languages]

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "counts": self.counts}

    @cached_property
    def tables(self) -> list[ContextTable]:
        return [ContextTable(self.counts[k : k + LANGUAGES_PER_TABLE]) for k in range(0, len(self.counts), LANGUAGES_PER_TABLE)]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits of each text under each language."""
        symbols = _joined(texts)
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        starts = np.concatenate([[0], np.cumsum(lengths + len(LEAD))[:-1]])
        out = np.zeros((len(texts), len(self.languages)))
        # A long text is looked up in stretches, each behind the bytes before it.
        sums = []
        for first in range(0, max(len(symbols) - len(LEAD), 0), BYTES_PER_LOOKUP):
            before = min(first, 1)
            part = symbols[first - before : first + BYTES_PER_LOOKUP + len(LEAD)]
            sums.append(np.concatenate([table.costs(part)[before:] for table in self.tables], axis=1))
        if sums:
            bits = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(np.concatenate(sums), axis=0, dtype=np.float64)])
            out = bits[starts + lengths] - bits[starts]
        return out


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ContextTrees:
    """Count the context trees over every labelled document outside the held-out fold.

    Spark adds up the strings of all documents.  Only a tree's most frequent
    strings reach the driver, at most ``TREE_STRINGS`` for a language and
    ``ALL_STRINGS`` in total.  Rows with a null text or language teach nothing,
    repeated rows count as often as they occur, an empty table gives no tree.
    """
    usable = docs.where(~held_out(F.col(id_col)) & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, own in batch.groupby("lang"):
                for texts in text_passes(own["text"]):
                    symbols = _joined(texts)
                    ends = np.cumsum([len(t) + len(LEAD) for t in texts]) - len(LEAD)
                    inside = np.ones(len(symbols) - len(LEAD), dtype=bool)
                    for k in range(len(LEAD)):
                        inside[ends[:-1] + k] = False
                    strings, n = np.unique(_strings(symbols)[inside], return_counts=True)
                    yield pd.DataFrame({"lang": language, "string": strings, "n": n})

    counted = usable.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("binary").alias("text")).mapInPandas(count, "lang string, string long, n long")
    longest = counted.groupBy("lang", "string").agg(F.sum("n").alias("n"))
    ends = F.explode(F.array(*(F.col("string").bitwiseAND((1 << (8 * k)) - 1).bitwiseOR(k << LENGTH_BITS) for k in range(1, LONGEST + 1)))).alias("string")
    strings = longest.select("lang", ends, "n").groupBy("lang", "string").agg(F.sum("n").alias("n")).checkpoint()
    # A string is at least as frequent as any that holds it, so a least count keeps the tree whole.
    sizes = strings.groupBy("lang", "n").agg(F.count("*").alias("strings"))
    kept = sizes.withColumn("strings", F.sum("strings").over(Window.partitionBy("lang").orderBy(F.col("n").desc())))
    languages = max(strings.select("lang").distinct().count(), 1)
    least = kept.where(F.col("strings") <= min(TREE_STRINGS, max(ALL_STRINGS // languages, ALPHABET))).groupBy("lang").agg(F.min("n").alias("least"))
    found = strings.join(least, "lang").where("n >= least").select("lang", "string", "n").toPandas()
    return ContextTrees({language: (own["string"].to_numpy(), own["n"].to_numpy()) for language, own in found.groupby("lang")})


def has_letter(text: Column) -> Column:
    """True if a text holds a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_language(docs: DataFrame, trees: ContextTrees, text_col: str = "text") -> DataFrame:
    """``docs`` with ``language``: a struct of ``lang_pred`` and ``score``; a column of that name is replaced.

    ``score`` is the probability of the chosen language given the code
    lengths.  A null text, a text without a letter, or trees that learned no
    language give ``und`` with score 0.  Equal code lengths choose the first
    language in alphabetical order.  Repeated rows each get their language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            bits = np.concatenate([model.code_lengths(texts) for texts in text_passes(batch)] or [np.zeros((0, len(model.languages)))])
            chosen = bits.argmin(axis=1)
            gap = np.minimum(bits - bits[np.arange(len(bits)), chosen][:, None], 1000)
            yield pd.DataFrame({"lang_pred": np.array(model.languages, dtype=object)[chosen], "score": 1 / np.exp2(-gap).sum(axis=1)})

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not trees.languages:
        return docs.withColumn("language", unknown)
    return docs.withColumn("language", F.when(has_letter(F.col(text_col)), best(F.col(text_col).cast("binary"))).otherwise(unknown))
