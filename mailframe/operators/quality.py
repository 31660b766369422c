"""Data-quality scores over bronze: completeness, freshness, accuracy, report and gate.

Each score set is one aggregation over the table (or over every mailbox in
one grouped aggregation), so the bronze scan is shared by all checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailframe.functions.text import BARE_ADDRESS_PATTERN

# Bronze cells counted for completeness in the report.
REPORT_FIELDS = ["id", "from", "subject", "email_timestamp"]

# Bronze fields that must all be filled for a row to count as complete in the gate.
GATE_FIELDS = ["id", "from", "to", "subject", "body", "date", "sender_domain"]

# Overall score needed for PASS.
PASS_SCORE = 95.0

# Freshness: full marks up to this age of the oldest row, then this many points less per hour.
FRESH_HOURS = 48.0
POINTS_PER_HOUR = 2.0

# Gate weights of completeness, freshness and accuracy, and the freshness horizon.
GATE_WEIGHTS = (0.5, 0.3, 0.2)
GATE_FRESH_HOURS = 24


def _filled(name: str) -> Column:
    c = F.col(f"`{name}`")
    dtype_is_text = name not in ("email_timestamp", "date")
    return c.isNotNull() & (c.cast("string") != "") if dtype_is_text else c.isNotNull()


def _report_aggregates() -> list[Column]:
    filled_cells = sum((F.count_if(_filled(n)) for n in REPORT_FIELDS), F.lit(0))
    return [
        F.count(F.lit(1)).alias("total_records"),
        filled_cells.alias("_filled_cells"),
        F.min("email_timestamp").alias("_oldest"),
        F.count_if(F.coalesce(F.col("`from`").rlike(BARE_ADDRESS_PATTERN), F.lit(False))).alias("_accurate"),
    ]


def _report_scores(agg: DataFrame, as_of: Column, keys: list[str]) -> DataFrame:
    n = F.col("total_records")
    completeness = F.when(n > 0, F.round(F.col("_filled_cells") * 100.0 / (n * len(REPORT_FIELDS)), 2)).otherwise(0.0)
    age_hours = (F.unix_micros(as_of) - F.unix_micros(F.col("_oldest"))) / 3.6e9
    freshness = F.when(F.col("_oldest").isNull(), F.lit(0.0)).when(age_hours <= FRESH_HOURS, F.lit(100.0)).otherwise(
        F.greatest(F.lit(0.0), F.lit(100.0) - POINTS_PER_HOUR * (age_hours - FRESH_HOURS))
    )
    accuracy = F.when(n > 0, F.round(F.col("_accurate") * 100.0 / n, 2)).otherwise(0.0)
    scored = agg.select(
        *keys,
        n.cast("bigint").alias("total_records"),
        completeness.cast("double").alias("completeness"),
        freshness.cast("double").alias("freshness"),
        accuracy.cast("double").alias("accuracy"),
    )
    overall = F.round((F.col("completeness") + F.col("freshness") + F.col("accuracy")) / 3.0, 2)
    return scored.withColumn("overall", overall).withColumn(
        "status", F.when(F.col("overall") >= PASS_SCORE, "PASS").otherwise("WARNING")
    )


def quality_report(bronze: DataFrame, as_of: Column) -> DataFrame:
    """One row: completeness, freshness, accuracy, their mean and PASS/WARNING; never blocks."""
    return _report_scores(bronze.agg(*_report_aggregates()), as_of, [])


def quality_by_mailbox(bronze: DataFrame, as_of: Column) -> DataFrame:
    """The report for every mailbox in one grouped aggregation (null and '' are their own groups)."""
    return _report_scores(bronze.groupBy("user_email").agg(*_report_aggregates()), as_of, ["user_email"])


def gate_counts(as_of: Column) -> list[Column]:
    """What the gate needs beside the number ``n`` of all mail: the ``complete``, ``fresh`` and ``accurate`` mail."""
    complete = F.lit(True)
    for name in GATE_FIELDS:
        complete = complete & _filled(name)
    age = F.unix_micros(as_of) - F.unix_micros(F.col("email_timestamp"))
    fresh = (age >= 0) & (age < GATE_FRESH_HOURS * 3_600_000_000)
    accurate = (F.col("email_length") > 0) & F.col("sender_domain").contains(".") & (F.col("subject") != "")
    return [
        F.count_if(complete).alias("complete"),
        F.count_if(fresh).alias("fresh"),
        F.count_if(accurate).alias("accurate"),
    ]


def judge_counts(counts: DataFrame) -> DataFrame:
    """The gate's record from ``n`` and ``gate_counts``, which may be spread over many rows."""
    n = F.col("total_records")
    sums = counts.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("n", "complete", "fresh", "accurate")))

    def percent(name: str) -> Column:
        return F.when(n > 0, F.col(name) * 100.0 / n).otherwise(0.0)

    out = sums.withColumnRenamed("n", "total_records").select(
        "total_records", percent("complete").alias("completeness"), percent("fresh").alias("freshness"), percent("accurate").alias("accuracy")
    )
    score = sum((F.lit(weight) * F.col(name) for weight, name in zip(GATE_WEIGHTS, ("completeness", "freshness", "accuracy"))), F.lit(0.0))
    return out.withColumn("score", score).withColumn("status", F.when(F.col("score") >= PASS_SCORE, "PASS").otherwise("FAIL"))


def quality_gate(bronze: DataFrame, as_of: Column) -> DataFrame:
    """Weighted score that decides whether the gold layer may be written (PASS) or not (FAIL)."""
    return judge_counts(bronze.agg(F.count(F.lit(1)).alias("n"), *gate_counts(as_of)))
