"""Jobs over bronze: lake layers, quality, late data and index maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.operators import index, layers, quality
from mailframe.operators.ingest import bronze_from_topic, parse_messages
from mailframe.operators.late_data import drops_per_batch, watermark_drops
from mailframe.plans.common import as_of_column, bronze, tables
from mailframe.session import scratch_path
from mailframe.sources import lake


def bronze_scan(spark: SparkSession, root: str, user_email: str | None = None, bronze_dir: str | None = None) -> DataFrame:
    """Read bronze, or one mailbox's partitions; without a table folder, bronze is built and written first."""
    if bronze_dir is None:
        bronze_dir = scratch_path(spark, "bronze")
        lake.write_bronze(bronze(spark, root), bronze_dir, mode="overwrite", partitions=lake.BY_MAILBOX)
    return lake.read_bronze(spark, bronze_dir, user_email).select("id", "user_email", "date", "email_timestamp", "from", "subject")


def silver_backfill_batch(spark: SparkSession, root: str, width: str = "1 hour", silver_dir: str | None = None) -> DataFrame:
    """Rebuild silver from all bronze mail, late and old mail included, replacing the table."""
    silver_dir = silver_dir or scratch_path(spark, "silver")
    lake.write_silver(layers.domain_windows(bronze(spark, root), width), silver_dir)
    return spark.read.parquet(silver_dir)


def gold_daily_summary(spark: SparkSession, root: str, as_of=None, gold_dir: str | None = None) -> DataFrame:
    """The daily summary of bronze; it is written to ``gold_dir`` only if the quality gate passes.

    Only the dates that were computed are replaced there.  The gate's record
    is appended to ``<gold_dir>/_quality`` either way.
    """
    gold_dir = gold_dir or scratch_path(spark, "gold")
    now = as_of_column(as_of)
    # Bronze is read once: the gate and the summary are both sums of these counts.
    counts = layers.mail_counts(bronze(spark, root, as_of), also=quality.gate_counts(now)).checkpoint()
    gate = quality.judge_counts(counts).withColumn("checked_at", now).checkpoint()
    gate.write.mode("append").parquet(f"{gold_dir}/_quality")
    summary = layers.summarize_days(counts).checkpoint()  # One row per date, written and returned.
    if gate.first()["status"] == "PASS":
        lake.write_gold(summary, gold_dir)
    return summary


def quality_report(spark: SparkSession, root: str, as_of=None, user_email: str | None = None, report_dir: str | None = None) -> DataFrame:
    """Score bronze (or one mailbox) and append the report with its run time."""
    b = bronze(spark, root, as_of)
    if user_email is not None:
        b = b.where(F.col("user_email") == user_email)
    report = quality.quality_report(b, as_of_column(as_of)).checkpoint()
    report.withColumn("checked_at", as_of_column(as_of)).write.mode("append").parquet(report_dir or scratch_path(spark, "quality"))
    return report


def quality_by_mailbox(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return quality.quality_by_mailbox(bronze(spark, root, as_of), as_of_column(as_of))


def quality_gate(spark: SparkSession, root: str, as_of=None, report_dir: str | None = None) -> DataFrame:
    """Judge bronze for the gold layer, and append the record with its run time."""
    gate = quality.quality_gate(bronze(spark, root, as_of), as_of_column(as_of)).checkpoint()
    gate.withColumn("checked_at", as_of_column(as_of)).write.mode("append").parquet(report_dir or scratch_path(spark, "quality-gate"))
    return gate


def approx_domain_reach(spark: SparkSession, root: str) -> DataFrame:
    return layers.approx_domain_reach(bronze(spark, root))


def index_projection(spark: SparkSession, root: str) -> DataFrame:
    return index.index_projection(bronze(spark, root))


def unindexed_messages(spark: SparkSession, root: str) -> DataFrame:
    return index.unindexed_messages(bronze(spark, root), tables(spark, root).mail_index)


def attach_user(spark: SparkSession, root: str) -> DataFrame:
    return index.attach_user(bronze(spark, root), tables(spark, root).mailboxes)


def index_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Index rows for the message ids seen on the topic."""
    t = tables(spark, root)
    ids = parse_messages(t.mail_stream.select("value")).select(F.col("id").alias("email_id"))
    return index.index_lookup(t.mail_index, ids)


def index_repair(spark: SparkSession, root: str, index_dir: str | None = None) -> DataFrame:
    """Repair the index stored in ``index_dir`` and replace it; without a folder, the exported index is repaired into a new one.

    The repaired index is first written beside the old one, so a stop while it is replaced loses no vector.
    """
    t = tables(spark, root)
    stored = spark.read.parquet(index_dir) if index_dir else t.mail_index
    staged = scratch_path(spark, "index-repair")
    index.repair_index(stored, bronze(spark, root), t.mailboxes).write.mode("overwrite").parquet(staged)
    repaired = spark.read.parquet(staged)
    repaired.drop("repaired").write.mode("overwrite").parquet(index_dir or scratch_path(spark, "index"))
    return repaired.select("email_id", "user_id", "sender_domain", "repaired")


def watermark_late_data(spark: SparkSession, root: str, delay: str = "5 seconds", counts_dir: str | None = None) -> DataFrame:
    """Bronze rows that arrive too late for silver; their number per batch is written to ``counts_dir``."""
    b = bronze_from_topic(tables(spark, root).mail_stream, processed_at=as_of_column(), keep=("kafka_timestamp",))
    dropped = watermark_drops(b, delay).checkpoint()
    drops_per_batch(dropped).write.mode("overwrite").parquet(counts_dir or scratch_path(spark, "late-counts"))
    return dropped


def vector_export_import(spark: SparkSession, root: str, export_dir: str | None = None) -> DataFrame:
    """Export the index with vectors as bracketed text, then read the export back into vectors."""
    from mailframe.sources.tables import SCHEMAS

    export_dir = export_dir or scratch_path(spark, "index-export")
    lake.export_index_csv(tables(spark, root).mail_index, export_dir)
    back = lake.import_index_csv(spark, export_dir, SCHEMAS["mail_index"])
    return back.select("email_id", "user_id", "date", "subject_embedding", "body_embedding")
