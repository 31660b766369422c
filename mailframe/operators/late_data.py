"""What became of the records of each daily run, and which bronze rows come too late for silver's event-time watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def watermark_drops(bronze: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """Rows at or below their batch's watermark, with the batch day and the watermark.

    ``bronze`` carries ``kafka_timestamp``; each UTC day of it is one batch.
    A batch's watermark is the largest event time of all earlier batches
    minus ``delay``.  Only one row per batch day is ranked, so the window
    over days stays small however much mail there is.
    """
    rows = bronze.where(F.col("email_timestamp").isNotNull()).withColumn("batch_date", F.to_date("kafka_timestamp"))
    per_batch = rows.groupBy("batch_date").agg(F.max("email_timestamp").alias("_max"))
    earlier = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select("batch_date", (F.max("_max").over(earlier) - F.expr(f"INTERVAL {delay}")).alias("watermark"))
    return (
        rows.join(marks, "batch_date")
        .where(F.col("watermark").isNotNull() & (F.col("email_timestamp") <= F.col("watermark")))
        .select("id", "email_timestamp", "batch_date", "watermark")
    )


def drops_per_batch(dropped: DataFrame) -> DataFrame:
    """Dropped-row count per batch day."""
    return dropped.groupBy("batch_date").agg(F.count(F.lit(1)).alias("dropped_rows"))


def run_report(valid: DataFrame, invalid: DataFrame, bronze: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """One row per day on which records reached the topic: how many were invalid, repeated, added to bronze, or too late for silver.

    ``valid`` and ``invalid`` are the judged records, ``bronze`` the mail kept of
    them with its arrival day.  ``bronze_rows`` is the size of bronze after the day.
    """
    records = valid.select(F.to_date("kafka_timestamp").alias("run_date"), F.lit(0).alias("bad")).unionByName(
        invalid.select(F.to_date("kafka_timestamp").alias("run_date"), F.lit(1).alias("bad"))
    )
    days = records.groupBy("run_date").agg(F.count("*").alias("records"), F.sum("bad").alias("invalid"))
    added = bronze.groupBy(F.col("arrived").alias("run_date")).agg(F.count("*").alias("added"))
    dropped = watermark_drops(bronze.withColumn("kafka_timestamp", F.col("arrived").cast("timestamp")), delay)
    late = drops_per_batch(dropped).select(F.col("batch_date").alias("run_date"), F.col("dropped_rows").alias("late"))
    joined = days.join(added, "run_date", "left").join(late, "run_date", "left").fillna(0, ["added", "late"])
    # One row per day: the running total needs no partitions.
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    repeated = (F.col("records") - F.col("invalid") - F.col("added")).alias("repeated")
    return joined.select("run_date", "records", "invalid", repeated, "added", "late", F.sum("added").over(so_far).alias("bronze_rows"))
