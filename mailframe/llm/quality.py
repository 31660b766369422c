"""Select documents that resemble a target corpus by importance resampling.

Two generative models over hashed word n-grams are counted: one of all
documents, one of documents known to be good.  The log ratio of the two is a
document's importance weight.  Adding independent Gumbel noise to the log
weights and keeping the k largest sums draws k documents without replacement,
in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailframe.llm.inputs import text_passes
from mailframe.llm.word_hashes import hash_words

BUCKETS = 1 << 16
# Good documents that teach the target model; the model of all documents has no such bound.
TARGET_DOCUMENTS = 20_000
SMOOTHING = 0.5
RANK_ERROR = 1e-3


def ngram_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of every word and every pair of neighbours, n-grams per text), ordered by text."""
    words, counts = hash_words(texts)
    pairs = np.append(words[:-1] * np.uint64(31) + words[1:] if len(words) else words, np.zeros(min(len(words), 1), dtype=np.uint64))
    # A text's last word has no neighbour behind it and counts twice by itself.
    last = np.cumsum(counts)[counts > 0] - 1
    pairs[last] = words[last]
    both = np.stack([words, pairs], axis=1).reshape(-1)
    return ((both * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)).astype(np.int64), counts * 2


def log_ratios(docs: DataFrame, good_ids: DataFrame) -> np.ndarray:
    """Log of the target model over the raw model, per bucket; counted over all documents."""
    taught = F.broadcast(good_ids.select("doc_id").distinct().withColumn("good", F.lit(True)))
    marked = docs.select("doc_id", "text").join(taught, "doc_id", "left").select(F.col("text").cast("binary").alias("text"), F.coalesce("good", F.lit(False)).alias("good"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for good, own in batch.groupby("good"):
                for texts in text_passes(own["text"]):
                    counted = np.bincount(ngram_buckets(texts)[0], minlength=BUCKETS)
                    totals[0] += counted
                    totals[1] += counted * int(good)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "raw": totals[0], "target": totals[1]})

    rows = marked.mapInPandas(count, "bucket int, raw long, target long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    counts = np.full((2, BUCKETS), SMOOTHING)
    counts[0, rows["bucket"]] += rows["raw"]
    counts[1, rows["bucket"]] += rows["target"]
    # A bucket that the target sample never reached says as little as its raw share allows.
    share = counts / counts.sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0])


def resample(docs: DataFrame, labels: DataFrame, keep_share: float | None = None, seed: int = 0) -> DataFrame:
    """(doc_id, log_weight, draw, selected) for every document.

    ``labels`` has doc_id and quality (1: good).  ``keep_share`` of the
    documents are selected; by default the share of good ones among the
    labelled.  Null and empty texts weigh 1, as nothing tells them apart.
    Every row is drawn by itself, also if its id or text is repeated or null;
    the noise depends on the id and on the row's place in the table.  Equal
    draws are selected by that place.  Without good labels or documents
    nothing is selected.
    """
    good = labels.where("quality = 1").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS)
    if keep_share is None:
        keep_share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0] or 0.0
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, good))

    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            sums = []
            for texts in text_passes(batch):
                buckets, counts = ngram_buckets(texts)
                owner = np.repeat(np.arange(len(texts)), counts)
                sums.append(np.bincount(owner, weights=ratios.value[buckets], minlength=len(texts)))
            yield pd.Series(np.concatenate(sums) if sums else np.empty(0))

    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "place", F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    scored = docs.select("doc_id", F.monotonically_increasing_id().alias("place"), weigh(F.col("text").cast("binary")).alias("log_weight"))
    drawn = scored.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))).checkpoint()
    wanted = round(keep_share * drawn.count())
    return drawn.withColumn("selected", _among_largest(drawn, wanted)).drop("place")


def _among_largest(drawn: DataFrame, wanted: int):
    """Condition that holds for the ``wanted`` largest draws.

    Approximate quantiles bracket the last draw that is selected; only the
    rows between them are sorted.
    """
    total = drawn.count()
    if wanted <= 0:
        return F.lit(False)
    if wanted >= total:
        return F.lit(True)
    share = 1 - wanted / total
    low, high = drawn.approxQuantile("draw", [max(0.0, share - 2 * RANK_ERROR), min(1.0, share + 2 * RANK_ERROR)], RANK_ERROR)
    above = drawn.where(F.col("draw") > high).count()
    last = drawn.where(F.col("draw").between(low, high)).orderBy(F.col("draw").desc(), "place").offset(max(wanted - above, 1) - 1).first()
    return (F.col("draw") > last["draw"]) | ((F.col("draw") == last["draw"]) & (F.col("place") <= last["place"]))
