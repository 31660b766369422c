"""SimHash fingerprints of documents and a search within a Hamming radius, with DataFrame functions only.

Every run of three words votes on each of 64 bits by its hash, as often as it
occurs.  Similar texts share most votes, so their fingerprints differ in few
bits.  The search cuts fingerprints into blocks and keeps one table for every
choice of blocks that must agree; fingerprints within the radius always meet
in at least one table.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RADIUS = 3
BLOCKS = 5
# Two counters of 32 bits share a long: one for bit k, one for bit k + 32.
LANES = 32
LANE_ONES = (1 << 32) | 1
# Ids are ordered within ranges that hold about the same number of them.
MOST_RANGES = 1000
IDS_PER_RANGE = 1000


def fingerprint_texts(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """(keys, ``code``) of every distinct combination of ``keys``, which must determine the text.

    A text has one term for each word: it and the two behind it, as far as
    there are any.  Null, empty and blank texts have no term and get the
    fingerprint 0.  A text may hold up to two billion words.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text_col, F.lit(""))), r"\s+"), lambda w: w != "")
    later = [F.slice("words", k, F.greatest(F.size("words"), F.lit(1))) for k in (2, 3)]
    terms = texts.select(*keys, words.alias("words")).select(*keys, F.explode_outer(F.arrays_zip(F.col("words").alias("a"), later[0].alias("b"), later[1].alias("c"))).alias("t"))
    hashed = terms.select(*keys, F.when(F.col("t").isNotNull(), F.xxhash64("t.a", "t.b", "t.c")).alias("h"))
    votes = [F.sum(F.shiftrightunsigned("h", k).bitwiseAND(F.lit(LANE_ONES))).alias(f"v{k}") for k in range(LANES)]
    counted = hashed.groupBy(*keys).agg(F.count("h").alias("n"), *votes)

    def bit(count: Column, place: int) -> Column:
        return F.shiftleft((count * 2 > F.col("n")).cast("long"), place)

    bits = [bit(F.col(f"v{k}").bitwiseAND(F.lit(0xFFFFFFFF)), k) for k in range(LANES)]
    bits += [bit(F.shiftrightunsigned(f"v{k}", 32), k + 32) for k in range(LANES)]
    return counted.select(*keys, F.coalesce(reduce(Column.bitwiseOR, bits), F.lit(0)).alias("code"))


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: fingerprints of its text and its edited text, and how alike they and the next document's are.

    Columns: doc_id, n_chars, edited_sha256, code, edited_code, next_code and
    next_id.  Null texts count as empty.  Rows without a doc_id have no place
    in the order of ids; what depends on the next document is null for them.
    If the next doc_id repeats, its smallest fingerprint counts.  An empty table gives an empty result.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    own = fingerprint_texts(keyed, ["doc_id", "text_key"]).checkpoint()
    described = with_edited_text(docs.where("doc_id IS NOT NULL")).select("doc_id", "next_id", F.xxhash64("text").alias("text_key"), F.sha2("edited", 256).alias("edited_sha256"), "edited")
    edited = fingerprint_texts(described, ["doc_id", "text_key", "next_id", "edited_sha256"], "edited").withColumnRenamed("code", "edited_code")
    following = own.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("code").alias("next_code"))
    rows = keyed.groupBy("doc_id", "text_key").agg(F.count("*").alias("copies"), F.max(F.length("text")).cast("long").alias("n_chars"))
    joined = rows.join(own, ["doc_id", "text_key"]).join(edited, ["doc_id", "text_key"]).join(following, "next_id", "left")
    unnamed = rows.where("doc_id IS NULL").join(own.where("doc_id IS NULL").drop("doc_id"), "text_key")
    repeated = joined.unionByName(unnamed, allowMissingColumns=True).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select("doc_id", "n_chars", "edited_sha256", "code", "edited_code", "next_code", "next_id")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def count_near(codes: DataFrame, queries: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """(code, n_near) for every distinct ``code`` of ``queries``: rows of ``codes`` within ``radius`` bits, itself included.

    Equal codes are counted before they are joined.  A pair that agrees in
    several tables is taken from the first one only.
    """
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    tables = list(combinations(range(blocks), blocks - radius))

    def in_tables(rows: DataFrame) -> DataFrame:
        parts = [F.struct(F.lit(n).alias("table"), F.col("code").bitwiseAND(F.lit(reduce(int.__or__, (signed[b] for b in table)))).alias("part")) for n, table in enumerate(tables)]
        return rows.withColumn("at", F.explode(F.array(*parts))).select("*", "at.table", "at.part").drop("at")

    counted = in_tables(codes.groupBy("code").agg(F.count("*").alias("copies"))).withColumnRenamed("code", "other")
    asked = in_tables(queries.select("code").distinct())
    differing = F.col("code").bitwiseXOR(F.col("other"))
    first = reduce(
        lambda later, n: F.when(reduce(Column.__and__, (differing.bitwiseAND(F.lit(signed[b])) == 0 for b in tables[n])), n).otherwise(later),
        reversed(range(len(tables))),
        F.lit(-1),
    )
    return asked.join(counted, ["table", "part"]).where((F.bit_count(differing) <= radius) & (first == F.col("table"))).groupBy("code").agg(F.sum("copies").alias("n_near"))


def following_ids(ids: DataFrame) -> DataFrame:
    """(doc_id, next_id): the next smaller id; the smallest is followed by the largest.

    Null ids are left out.  Ids are sorted within ranges of about equal size,
    and only the largest id of each range, a bounded number, is sorted as one.
    """
    ids = ids.where("doc_id IS NOT NULL").select("doc_id").distinct().withColumn("place", F.col("doc_id").cast("double")).checkpoint()
    ranges = int(min(MOST_RANGES, 1 + ids.count() // IDS_PER_RANGE))
    cuts = ids.approxQuantile("place", [k / ranges for k in range(1, ranges)], 1 / (4 * ranges)) if ranges > 1 else []
    inner = sorted({c for c in cuts})
    splits = [float("-inf"), *inner, float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(ids) if inner else ids.withColumn("range", F.lit(0.0))
    tops = ranged.groupBy("range").agg(F.max("doc_id").alias("top"))
    whole = Window.orderBy(F.col("range").desc())
    below = tops.select("range", F.lead("top").over(whole).alias("below"), F.max("top").over(Window.partitionBy()).alias("largest"))
    inside = ranged.select("range", "doc_id", F.lead("doc_id").over(Window.partitionBy("range").orderBy(F.col("doc_id").desc())).alias("inside"))
    return inside.join(below, "range").select("doc_id", F.coalesce("inside", "below", "largest").alias("next_id"))


def with_edited_text(docs: DataFrame) -> DataFrame:
    """(doc_id, next_id, text, edited): the second half of each text replaced by the start of the next document's.

    Null texts count as empty.  If a doc_id repeats, the next document is the
    one with the greatest text, and each of the rows is edited.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    sizes = texts.groupBy("doc_id").agg(F.max(half).alias("half"))
    order = following_ids(docs).join(sizes, "doc_id")
    starts = order.select(F.col("doc_id").alias("for_id"), F.col("next_id").alias("doc_id"), "half").join(texts, "doc_id")
    starts = starts.select(F.col("for_id").alias("doc_id"), F.col("doc_id").alias("next_id"), F.expr("substring(text, 1, half)").alias("start"))
    starts = starts.groupBy("doc_id", "next_id").agg(F.max("start").alias("start"))
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring(F.coalesce("start", F.lit("")), F.lit(1), half))
    return texts.join(starts, "doc_id", "left").select("doc_id", "next_id", "text", edited.alias("edited"))
