"""Find benchmark passages in documents with the q-gram lemma.

A passage of m characters that occurs in a text with at most k edits shares at
least m + 1 - q(k + 1) of its q-grams with it, all within a band of k + 1
diagonals (text position minus item position).  Shared q-grams are counted in
overlapping bands, in a window that slides over the text, so a passage may
start anywhere in an item.  Where a window reaches the bound, the item is
aligned with the text around it.

An item counts as found if ``PASSAGE_CHARS`` of its letters, or all of a
shorter one, occur with at most one edit per ``LETTERS_PER_EDIT`` letters,
wherever the edits lie.  In items of less than about ``3 * Q`` letters, edits
have to leave a q-gram whole.

Texts are compared without case, punctuation and repeated blanks, as UTF-8
bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailframe.llm.inputs import text_passes

Q = 8
PASSAGE_CHARS = 64
LETTERS_PER_EDIT = 10
# The reported place is the stretch with the most letters after this deduction for each edit.
EDIT_COST = 5
BAND = 8
# Diagonals that an alignment may use, and what an edit costs where regions are only scored.
WIDTH, SCORED_EDIT = 4 * BAND + 1, 4
REGIONS_PER_PASS = 4096
FILTER_BITS = 21
# Benchmark text that one scan of the documents holds in memory; a larger benchmark is scanned in blocks.
BLOCK_CHARS = 50_000_000

_FOLD = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
MATCHES = "array<struct<item_id: bigint, start: int, end: int, edits: int>>"


def normalize(text: bytes | None) -> bytes:
    return b" ".join((text or b"").translate(_FOLD).split())


def grams(text: bytes) -> np.ndarray:
    """A 64-bit hash of the q-gram at every position: its first eight bytes mixed with its last eight."""
    count = len(text) - 7
    words = np.empty(max(count, 0), dtype="<u8")
    for k in range(min(8, max(count, 0))):
        part = words[k::8]
        part[:] = np.frombuffer(text, dtype="<u8", offset=k, count=len(part))
    rest = Q - 8
    return words[: max(count - rest, 0)] * np.uint64(0x9E3779B97F4A7C15) + words[rest:]


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - FILTER_BITS)


def align(item: bytes, text: bytes, lead: int) -> tuple[np.ndarray, np.ndarray]:
    """Edits that each letter of ``item`` needs, and the position in ``text`` before each letter and at the end.

    The alignment is the best one on the diagonals from ``-lead`` to
    ``4 * BAND - lead``; it may begin and end anywhere on them.
    """
    width = WIDTH
    steps = np.arange(width)
    letters = np.full(len(item) + width, -1, dtype=np.int16)
    # ``lead`` is negative if the diagonals begin behind the text's start.
    own = np.frombuffer(text, dtype=np.uint8)[max(0, -lead) :][: max(0, len(letters) - max(0, lead))]
    letters[max(0, lead) : max(0, lead) + len(own)] = own
    rows = np.zeros((len(item) + 1, width), dtype=np.int32)
    for k, letter in enumerate(item):
        moved = rows[k] + (letters[k : k + width] != letter)
        moved[:-1] = np.minimum(moved[:-1], rows[k, 1:] + 1)
        rows[k + 1] = np.minimum.accumulate(moved - steps) + steps
    costs, places = np.zeros(len(item), dtype=np.int64), np.zeros(len(item) + 1, dtype=np.int64)
    table, letters, at = rows.tolist(), letters.tolist(), int(rows[-1].argmin())
    places[-1] = len(item) + at - lead
    for k in range(len(item) - 1, -1, -1):
        before, after, end = table[k], table[k + 1], at
        while after[at] != before[at] + (letters[k + at] != item[k]):
            if at + 1 < width and after[at] == before[at + 1] + 1:
                at += 1
                break
            at -= 1
        costs[k], places[k] = after[end] - before[at], k + at - lead
    return costs, places


def best_scores(parts: list[bytes], windows: list[bytes]) -> np.ndarray:
    """For each part of an item the best local alignment in its window: letters less ``SCORED_EDIT`` for every edit.

    The window starts where the part's first letter meets the first of ``WIDTH``
    diagonals.  All parts advance by one letter at a time, together.
    """
    size = max(map(len, parts), default=0)
    # Padding of the two sides never matches.
    items = np.frombuffer(b"".join(p.ljust(size, b"\1") for p in parts), dtype=np.uint8).reshape(len(parts), size)
    texts = np.frombuffer(b"".join(w.ljust(size + WIDTH, b"\2") for w in windows), dtype=np.uint8).reshape(len(parts), size + WIDTH)
    steps = (np.arange(WIDTH) * SCORED_EDIT).astype(np.int16)
    row, best = np.zeros((len(parts), WIDTH), dtype=np.int16), np.zeros(len(parts), dtype=np.int16)
    for k in range(size):
        moved = row + np.where(texts[:, k : k + WIDTH] == items[:, k : k + 1], np.int16(1), np.int16(1 - SCORED_EDIT))
        moved[:, :-1] = np.maximum(moved[:, :-1], row[:, 1:] + np.int16(1 - SCORED_EDIT))
        row = np.maximum(np.maximum.accumulate(moved + steps, axis=1) - steps, 0)
        best = np.maximum(best, row.max(axis=1))
    return best


def shared_stretch(costs: np.ndarray, needed: int) -> tuple[int, int, int] | None:
    """(edits, first letter, end) of the best stretch, or None if no ``needed`` letters in a row keep within the edits allowed."""
    edits, letters = np.concatenate([[0], np.cumsum(costs)]), np.arange(len(costs) + 1)
    excess = edits * LETTERS_PER_EDIT - letters
    highest = np.maximum.accumulate(excess)
    if (letters - np.searchsorted(highest, excess)).max() < needed:
        return None
    score = letters - EDIT_COST * edits
    end = int((score - np.minimum.accumulate(score)).argmax())
    first = end - int(score[: end + 1][::-1].argmin())
    return int(edits[end] - edits[first]), first, end


@dataclass
class Items:
    """Benchmark items with their sorted q-grams; items with equal text share an entry."""

    item_ids: list[list[int]]
    texts: list[bytes]

    def __post_init__(self) -> None:
        own = [grams(t) for t in self.texts]
        codes = np.concatenate(own) if own else np.empty(0, dtype="<u8")
        item = np.repeat(np.arange(len(own)), [len(g) for g in own])
        position = np.concatenate([np.arange(len(g)) for g in own]) if own else np.empty(0, dtype=np.int64)
        order = np.argsort(codes, kind="stable")
        self.item, self.position = item[order], position[order]
        self.codes, self.first, self.count = np.unique(codes[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[_slot(self.codes)] = True
        sizes = np.array([len(t) for t in self.texts], dtype=np.int64)
        self.longest = int(sizes.max(initial=0))
        self.needed = np.minimum(sizes, PASSAGE_CHARS)
        edits = self.needed // LETTERS_PER_EDIT
        self.bound = np.maximum(self.needed + 1 - Q * (edits + 1), 1)
        self.reach = self.needed + edits - Q

    def regions(self, text: bytes, starts: np.ndarray) -> pd.DataFrame:
        """Bands with a window that reaches the bound: item, document, diagonal, first and last shared position in the item; the fullest first."""
        codes = grams(text)
        at = np.flatnonzero(self.filter[_slot(codes)])
        key = np.searchsorted(self.codes, codes[at])
        key[key == len(self.codes)] = 0
        same = self.codes[key] == codes[at]
        at, key = at[same], key[same]
        count = self.count[key]
        entry = np.repeat(self.first[key] - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        at, item, position = np.repeat(at, count), self.item[entry], self.position[entry]
        band = (at - position + self.longest) // BAND
        # Each diagonal lies in two bands of double width.
        group = (np.concatenate([item, item]) << 40) | np.concatenate([band + 1, band])
        at, position = np.concatenate([at, at]), np.concatenate([position, position])
        order = np.lexsort((at, group))
        group, at, position = group[order], at[order], position[order]
        item = group >> 40
        last = np.arange(len(group)) + self.bound[item] - 1
        inside = np.minimum(last, len(group) - 1)
        good = np.flatnonzero((last < len(group)) & (group[inside] == group) & (at[inside] - at <= self.reach[item]))
        found = pd.DataFrame({"group": group[good], "doc": np.searchsorted(starts, at[good], "right") - 1, "first": position[good], "last": position[inside[good]]})
        found = found.groupby(["group", "doc"]).agg(n=("first", "size"), first=("first", "min"), last=("last", "max")).reset_index()
        group = found["group"].to_numpy()
        found["item"] = group >> 40
        found["diagonal"] = ((group & ((1 << 40) - 1)) - 1) * BAND - self.longest - starts[found["doc"].to_numpy()]
        return found.sort_values(["n", "group"], ascending=[False, True])[["item", "doc", "diagonal", "first", "last"]]

    def matches(self, texts: list[bytes]) -> list[list[dict]]:
        """For each text the benchmark items found in it, each once, where it shares most."""
        found: list[dict[int, tuple[int, int, int]]] = [{} for _ in texts]
        plain = [normalize(t) for t in texts]
        starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in plain])])
        for k, doc, diagonal, low, high in self._likely(self.regions(b"\0".join(plain), starts), plain):
            if k in found[doc]:
                continue
            item, text = self.texts[k], plain[doc]
            whole = text.find(item, max(0, diagonal), max(0, diagonal + 2 * BAND + len(item)))
            if whole >= 0:
                found[doc][k] = (0, whole, whole + len(item))
                continue
            needed = int(self.needed[k])
            # The best alignment of the whole part may spoil a passage for what lies around it; each passage alone then decides.
            for begin, end in [(low, high), *((start, start + needed) for start in range(low, min(high, len(item)) - needed + 1))]:
                costs, places = align(item[begin:end], text, BAND - diagonal - begin)
                if stretch := shared_stretch(costs, needed):
                    edits, first, last = stretch
                    found[doc][k] = (edits, max(0, int(places[first])), min(len(text), int(places[last])))
                    break
        return [sorted(({"item_id": i, "start": s, "end": e, "edits": n} for k, (n, s, e) in own.items() for i in self.item_ids[k]), key=lambda m: m["item_id"]) for own in found]

    def _likely(self, regions: pd.DataFrame, plain: list[bytes]) -> Iterator[tuple[int, int, int, int, int]]:
        """Regions (item, document, diagonal, part of the item) whose score a passage with few enough edits can have."""
        for at in range(0, len(regions), REGIONS_PER_PASS):
            rows, parts, windows = [], [], []
            for k, doc, diagonal, first, last in regions[at : at + REGIONS_PER_PASS].itertuples(index=False):
                low, high = max(0, min(first, last) - PASSAGE_CHARS), max(first, last) + Q + PASSAGE_CHARS
                begin = diagonal + low - BAND
                rows.append((k, doc, diagonal, low, high))
                parts.append(self.texts[k][low:high])
                windows.append(b"\2" * -begin + plain[doc][max(begin, 0) : max(begin + len(parts[-1]) + WIDTH, 0)])
            least = self.needed[[row[0] for row in rows]] * (1 - SCORED_EDIT / LETTERS_PER_EDIT)
            for k in np.flatnonzero(best_scores(parts, windows) >= least):
                yield rows[k]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``leaks``: an array of (item_id, start, end, edits), empty for clean texts; a column of that name is replaced.

    ``start`` and ``end`` are byte positions in the normalized text.  Items
    that are null or hold fewer than q characters can't be told apart from
    chance and are left out; items with equal text are all reported.  Null and
    empty documents have no match; repeated rows each get theirs.
    """
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).groupBy(F.col("text").cast("binary").alias("text")).agg(F.sort_array(F.collect_set(F.col("item_id").cast("long"))).alias("item_ids"))
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_CHARS
    matched = docs.withColumn("leaks", F.array().cast(MATCHES))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("text").collect()
        plain: dict[bytes, list[int]] = {}
        for row in own:
            plain.setdefault(normalize(bytes(row["text"])), []).extend(row["item_ids"])
        entries = [(ids, text) for text, ids in plain.items() if len(text) >= Q]
        if entries:
            shared = docs.sparkSession.sparkContext.broadcast(Items([ids for ids, _ in entries], [text for _, text in entries]))
            matched = matched.withColumn("leaks", F.concat("leaks", _scanner(shared)(F.col(text_col).cast("binary"))))
            if blocks > 1:
                # A worker never holds more than one block.
                matched = matched.checkpoint()
    return matched


def _scanner(shared):
    @F.pandas_udf(MATCHES)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        items = shared.value
        for batch in batches:
            yield pd.Series([own for texts in text_passes(batch) for own in items.matches(texts)], dtype=object)

    return scan
