"""Mix sources to temperature weights and lay them out in evenly mixed blocks.

Source weights are token shares raised to an exponent between 0 (all sources
alike) and 1 (as they are).  The exponent is found by bisection, so that the
mix reaches a target entropy or repeats no source more often than allowed.
The weights are then realised as a token budget per source: a source is read
in a fixed random order, from the start again once it is used up, until its
budget is spent.  The result is cut into blocks that each hold every source in
its target share.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailframe.llm.inputs import pack

MAX_REPEATS = 2.0
BLOCKS = 100
# About so many documents have their order resolved together; no slice of a source holds more.
ROWS_PER_SLICE = 2000
# Slices are summed up within stretches of so many, and then the stretches, so that no task sums all slices of a source.
SLICES_PER_STRETCH = 10_000
# The exponent is halved in on this often in each pass over the sources, and in so many passes.
HALVINGS_PER_PASS = 6
PASSES = 4
ADDED = ("n_tokens", "source_weight", "pass_no", "block", "slot")


@dataclass(frozen=True)
class Mix:
    """The state of the mix at one exponent; ``repeats`` is how often the most repeated source is read."""

    exponent: float
    entropy: float
    repeats: float
    scale: float
    norm: float


def token_count(text: Column) -> Column:
    """Blank-separated tokens of a text; null, empty and blank texts have none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long")


def mixes_at(shares: DataFrame, exponents: list[float], budget_share: float | None = None) -> list[Mix]:
    """Evaluate exponents, in ascending order, in one pass over the table of source ``share``s.

    ``scale`` turns share ** (exponent - 1) into the number of times a source
    is read.  Without a budget it is the smallest one that uses every
    document at least once.
    """
    power, pull = F.pow("share", F.col("exponent")), F.pow("share", F.col("exponent") - 1)
    tried = shares.select("share", F.explode(F.lit(exponents)).alias("exponent"))
    sums = tried.groupBy("exponent").agg(F.sum(power).alias("z"), F.sum(power * F.log("share")).alias("s"), F.min(pull).alias("low"), F.max(pull).alias("high"))
    mixes = []
    for row in sums.collect():
        scale = 1 / row["low"] if budget_share is None else budget_share / row["z"]
        entropy = float(math.log(row["z"]) - row["exponent"] * row["s"] / row["z"])
        mixes.append(Mix(row["exponent"], entropy, scale * row["high"], scale, row["z"]))
    return sorted(mixes, key=lambda mix: mix.exponent)


def find_exponent(shares: DataFrame, max_repeats: float | None = MAX_REPEATS, target_entropy: float | None = None, budget_share: float | None = None) -> Mix:
    """The flattest mix within ``max_repeats``, or the one whose entropy in nats is ``target_entropy``."""

    def fits(mix: Mix) -> bool:
        return mix.repeats <= max_repeats if target_entropy is None else mix.entropy <= target_entropy

    flat, best = mixes_at(shares, [0.0, 1.0], budget_share)
    if fits(flat):
        return flat
    low, step = 0.0, 1.0
    for _ in range(PASSES):
        # All exponents that the next halvings may ask for are evaluated together.
        step /= 2**HALVINGS_PER_PASS
        middles = mixes_at(shares, [low + i * step for i in range(1, 2**HALVINGS_PER_PASS)], budget_share)
        first = bisect_left(middles, True, key=fits)
        best = middles[first] if first < len(middles) else best
        low += first * step
    return best


def _sum_before(column: str, groups: list[str], *order: str) -> Column:
    """Sum of a column over the rows before each row of its group."""
    before = Window.partitionBy(*groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(before), F.lit(0))


def mix_sources(docs: DataFrame, max_repeats: float | None = MAX_REPEATS, target_entropy: float | None = None, budget_share: float | None = None, blocks: int = BLOCKS, seed: int = 0) -> DataFrame:
    """``docs`` with ``n_tokens``, ``source_weight``, ``pass_no``, ``block`` and ``slot``, one row per use of a document.

    ``budget_share`` is the token budget as a multiple of the tokens there
    are; by default the smallest budget is taken that uses every document at
    least once.  Sort by (``block``, ``slot``) for the training order.

    A null source is a source of its own.  Documents without tokens cost
    nothing and are placed like any other.  Repeated rows are documents of
    their own.  Columns of ``docs`` with the names of added ones are replaced.
    An empty table gives an empty result.
    """
    sized = pack(
        docs.drop(*ADDED),
        "doc_id",
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("mix_key"),
        token_count(F.col("text")).alias("n_tokens"),
        # Documents without an id are told apart by their texts, so that they spread as well.
        F.xxhash64(F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text")), F.lit(seed)).alias("mix_order"),
    )
    # Each source's random order is cut into slices, so that one large source spreads over many tasks.
    slices = 1 + docs.count() // ROWS_PER_SLICE
    sized = sized.withColumn("mix_slice", F.floor(F.shiftrightunsigned("mix_order", 11) * F.lit(slices / 2**53)))
    # All weights and offsets follow from the tokens per slice, so the texts are counted only here and in the result.
    sliced = sized.groupBy("mix_key", "mix_slice").agg(F.sum("n_tokens").alias("own")).checkpoint()
    totals = sliced.groupBy("mix_key").agg(F.sum("own").alias("total"))
    everything = totals.agg(F.sum("total")).first()[0]
    shares = totals.select("mix_key", "total", (F.col("total") / F.lit(max(everything or 0, 1))).alias("share"))
    filled = shares.where("total > 0")
    mix = find_exponent(filled, max_repeats, target_entropy, budget_share) if everything else Mix(1.0, 0.0, 1.0, 1.0, 1.0)
    plan = shares.select(
        "mix_key",
        F.greatest("total", F.lit(1)).alias("total"),
        F.when(F.col("total") > 0, F.pow("share", F.lit(mix.exponent)) / mix.norm).otherwise(0.0).alias("source_weight"),
        F.when(F.col("total") > 0, F.pow("share", F.lit(mix.exponent - 1)) * mix.scale).otherwise(1.0).alias("reads"),
    )
    stretched = sliced.withColumn("stretch", F.floor(F.col("mix_slice") / SLICES_PER_STRETCH))
    stretches = stretched.groupBy("mix_key", "stretch").agg(F.sum("own").alias("own"))
    stretches = stretches.select("mix_key", "stretch", _sum_before("own", ["mix_key"], "stretch").alias("earlier"))
    offsets = stretched.withColumn("inside", _sum_before("own", ["mix_key", "stretch"], "mix_slice")).join(stretches, ["mix_key", "stretch"])
    offsets = offsets.withColumn("before", F.col("earlier") + F.col("inside")).join(plan, "mix_key").select("mix_key", "mix_slice", "before", "total", "source_weight", "reads")
    placed = sized.join(offsets, ["mix_key", "mix_slice"]).withColumn("place", (F.col("before") + _sum_before("n_tokens", ["mix_key", "mix_slice"], "mix_order", "doc_id")) / F.col("total"))
    # A document at ``place`` of its source's order is used in each pass that the budget still reaches there.
    # Rounding must not lose the single use that every document has in a budget of one full pass.
    uses = F.ceil(F.col("reads") - F.col("place") - 1e-9)
    uses = F.greatest(uses, F.lit(1)) if budget_share is None else uses
    used = placed.where(uses > 0).withColumn("pass_no", F.explode(F.sequence(F.lit(0), uses.cast("int") - 1)))
    block = F.floor((F.col("pass_no") + F.col("place")) / F.greatest("reads", F.lit(1e-12)) * blocks)
    return used.select(
        "row.*",
        "n_tokens",
        "source_weight",
        "pass_no",
        F.least(F.greatest(block, F.lit(0)), F.lit(blocks - 1)).cast("int").alias("block"),
        F.xxhash64("mix_order", "pass_no", F.lit(seed + 1)).alias("slot"),
    )
