"""Strategy- and intent-routed retrieval for whole tables of chat requests.

Each request names how its mail should be found.  Requests are split by
that choice, each branch runs as one set-based search over all of its
requests, and the branches are unioned; no request is handled on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailframe.operators import search
from mailframe.operators.requests import STRATEGIES

# Strategies whose searches return a few hits a request; FILTER_FIRST returns all that match.
LIMITED = [name for name in STRATEGIES if name != "FILTER_FIRST"]

# Hits kept per request by the intent-routed retrieval.
INTENT_LIMIT = 10


def chat_retrieval(requests: DataFrame, index: DataFrame, strategies: Sequence[str] = STRATEGIES) -> DataFrame:
    """Hits by strategy: FILTER_FIRST criteria, SEMANTIC_FIRST semantic, HYBRID hybrid, GLOBAL_CONTEXT newest 20.

    Only requests with one of ``strategies`` are searched for.
    """
    def only(strategy: str) -> DataFrame:
        return requests.where(F.col("strategy") == strategy)

    branches = [
        ("FILTER_FIRST", search.criteria_search(only("FILTER_FIRST"), index, strategies=("FILTER_FIRST",))),
        ("SEMANTIC_FIRST", search.semantic_search(only("SEMANTIC_FIRST"), index)),
        ("HYBRID", search.hybrid_search(only("HYBRID"), index)),
        ("GLOBAL_CONTEXT", search.recent_messages(only("GLOBAL_CONTEXT"), index, 20)),
    ]
    out = None
    for name, hits in branches:
        if name not in strategies:
            continue
        tagged = hits.withColumn("strategy", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged)
    return out.select("request_id", "strategy", "rank", "email_id", "sender", "subject", "date", "similarity")


def requests_without_hits(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """Requests that found nothing, flagged for follow-up."""
    return requests.select("request_id", "user_id", "strategy").join(hits.select("request_id").distinct(), "request_id", "left_anti")


def hits_report(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """Per strategy: requests, those without hits and their percentage, and the mean number of hits."""
    found = hits.groupBy("request_id").agg(F.count(F.lit(1)).alias("n"))
    counts = requests.select("request_id", "strategy").join(found, "request_id", "left").groupBy("strategy").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("n").isNull()).alias("without_hits"), F.coalesce(F.sum("n"), F.lit(0)).alias("hits")
    )
    return counts.select(
        "strategy",
        "requests",
        "without_hits",
        (100 * F.col("without_hits") / F.col("requests")).alias("percent_without_hits"),
        (F.col("hits") / F.col("requests")).alias("mean_hits"),
    )


def chat_intent_retrieval(requests: DataFrame, index: DataFrame, limit: int = INTENT_LIMIT) -> DataFrame:
    """Hits by routed intent, each list cut to ``limit``.

    IMPORTANT, SPECIFIC_DATE with a date, TEMPORAL and SEMANTIC use their own
    search.  Any other case lists time hits (by period, else by date) and
    then distance hits; the same mail may appear twice.
    """
    intent = F.col("intent")
    has_date = F.col("specific_date").isNotNull()
    kind = (
        F.when(intent == "IMPORTANT", "important")
        .when((intent == "SPECIFIC_DATE") & has_date, "date")
        .when(intent == "TEMPORAL", "period")
        .when(intent == "SEMANTIC", "distance")
        .otherwise("mixed")
    )
    routed = requests.withColumn("_kind", kind)
    mixed = F.col("_kind") == "mixed"
    # Each search runs once over every request that needs it; mixed requests
    # list their time hits (part 0) before their distance hits (part 1).
    by_period = routed.where((F.col("_kind") == "period") | (mixed & F.col("period").isNotNull()))
    by_date = routed.where((F.col("_kind") == "date") | (mixed & F.col("period").isNull() & has_date))
    by_distance = routed.where(F.col("_kind").isin("distance", "mixed"))
    part = F.when(mixed, 1).otherwise(0)
    distance_hits = search.l2_search(by_distance, index).join(routed.select("request_id", part.alias("_part")), "request_id")
    hits = (
        search.important_search(routed.where(F.col("_kind") == "important"), index, limit).withColumn("_part", F.lit(0))
        .unionByName(search.date_search(by_date, index, limit).withColumn("_part", F.lit(0)))
        .unionByName(search.period_search(by_period, index, limit).withColumn("_part", F.lit(0)))
        .unionByName(distance_hits)
    )
    order = Window.partitionBy("request_id").orderBy("_part", "rank")
    ranked = hits.withColumn("_final", F.row_number().over(order)).where(F.col("_final") <= limit)
    intents = requests.select("request_id", "intent")
    return ranked.join(intents, "request_id").select(
        "request_id", "intent", F.col("_final").cast("int").alias("rank"), "email_id", "sender", "subject", "date", "similarity"
    )


def select_result(selections: DataFrame, hits: DataFrame) -> DataFrame:
    """Each selection resolved to the hit at its 1-based position; out-of-range positions give nothing."""
    picked = hits.select("request_id", F.col("rank").alias("hit_position"), "email_id", "sender", "subject", "date")
    return selections.join(picked, ["request_id", "hit_position"]).select(
        "selection_id", "request_id", "hit_position", "email_id", "sender", "subject", "date"
    )
