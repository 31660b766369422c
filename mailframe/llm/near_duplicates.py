"""Near-duplicate groups of documents by SimHash fingerprints and a Gray-order index.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles.  Fingerprints within a few bits are linked.  Two fingerprints that
differ in at most r bits agree in one of r + 1 blocks of bits, so the distinct
fingerprints are shuffled once per block by its value, and each task searches
its share with the hierarchical index of ``gray_index``.  A task hands on one
link per fingerprint, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailframe.llm.components import connected_components
from mailframe.llm.gray_index import gray_rank, group_leaders
from mailframe.llm.inputs import pack

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
HASHES_PER_STEP = 1 << 16


def fingerprint_of(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned fingerprint of a UTF-8 text; 0 if it has no word."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    count = len(words) - shingle_words + 1
    shingles = map(b" ".join, zip(*(words[k : k + count] for k in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype="<u8", count=count)
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, count, HASHES_PER_STEP):
        part = hashes[start : start + HASHES_PER_STEP]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column with the fingerprint of a text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            codes = np.fromiter((fingerprint_of(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
            yield pd.Series(codes.view(np.int64))

    return fingerprints(text.cast("binary"))


def fingerprint_text(code: Column) -> Column:
    """A signed 64-bit fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(code), 16, "0"))


def bit_blocks(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of the max_bits + 1 blocks that the 64 bits are cut into."""
    edges = [64 * k // (max_bits + 1) for k in range(max_bits + 2)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def link_fingerprints(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``code`` within ``max_bits`` bits of each other."""
    blocks = bit_blocks(max_bits)
    keyed = codes.select(
        "code",
        F.explode(F.array(*(F.struct(F.lit(n).alias("block"), F.shiftrightunsigned("code", low).bitwiseAND((1 << width) - 1).alias("value")) for n, (low, width) in enumerate(blocks)))).alias("key"),
    ).select("code", "key.block", "key.value")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([b[["code", "block"]] for b in batches] or [pd.DataFrame({"code": [], "block": []})])
        for block, own in rows.groupby("block"):
            low, width = blocks[int(block)]
            # The block becomes the highest bits, so its groups lie together in Gray order.
            turn = np.uint64((low + width) % 64)
            plain = own["code"].to_numpy(np.int64).view(np.uint64)
            turned = (plain >> turn) | (plain << ((np.uint64(64) - turn) % np.uint64(64))) if turn else plain
            order = np.argsort(gray_rank(turned))
            plain, turned = plain[order].view(np.int64), turned[order]
            leader = group_leaders(turned, max_bits, ((1 << width) - 1) << (64 - width))
            linked = leader != np.arange(len(leader))
            yield pd.DataFrame({"a": plain[linked], "b": plain[leader[linked]]})

    return keyed.repartition("block", "value").mapInPandas(search, "a long, b long")


def _with_roots(codes: DataFrame, max_bits: int) -> DataFrame:
    """``codes``, one row per distinct ``code``, with the ``root`` that all fingerprints of a group share."""
    roots = connected_components(link_fingerprints(codes.select("code"), max_bits))
    return codes.join(roots, codes["code"] == roots["node"], "left").select(*codes.columns, F.coalesce("root", "code").alias("root"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits.  Null, empty and blank texts have
    fingerprint 0 and are linked like any other.  Equal texts have equal
    fingerprints, so they share a component; repeated rows are kept.  A null
    id is never the smallest, unless its group has no other.  An empty table
    gives an empty result.
    """
    coded = docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("code")).checkpoint()
    first = coded.groupBy("code").agg(F.min("doc_id").alias("first_id")).checkpoint()
    grouped = _with_roots(first, max_bits)
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "root").select("code", "component_id")
    return coded.join(named, "code").select("doc_id", fingerprint_text(F.col("code")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one of smallest ``doc_id``, null ids last.

    If that id has several texts in the group, the one with the smallest hash
    stays.  Texts that aren't near each other all stay, also under one id.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    coded = docs.select("doc_id", text_hash, fingerprint(F.col("text"), shingle_words).alias("code")).checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = coded.groupBy("code").agg(F.min(order).alias("first")).checkpoint()
    kept = _with_roots(first, max_bits).groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"))
    rows = pack(docs, "doc_id", text_hash)
    found = rows.join(kept, (F.col("text_hash") == F.col("kept_hash")) & F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    return found.dropDuplicates(["doc_id", "text_hash"]).select("row.*")
