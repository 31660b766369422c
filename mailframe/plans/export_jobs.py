"""Jobs over raw mailbox exports and the ingest ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.operators import exports
from mailframe.plans.common import as_of_column, tables
from mailframe.session import scratch_path
from mailframe.sources.lake import read_written
from mailframe.sources.topic import write_topic_values


def header_pivot(spark: SparkSession, root: str) -> DataFrame:
    return exports.header_pivot(tables(spark, root).raw_messages)


def date_normalize(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return exports.date_normalize(tables(spark, root).raw_messages, as_of_column(as_of))


def body_plain(spark: SparkSession, root: str) -> DataFrame:
    return exports.body_plain(tables(spark, root).raw_messages)


def body_first_part(spark: SparkSession, root: str) -> DataFrame:
    return exports.body_first_part(tables(spark, root).raw_messages)


def body_clean(spark: SparkSession, root: str) -> DataFrame:
    return exports.body_clean(tables(spark, root).raw_messages)


def unseen_messages(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return exports.unseen_messages(t.raw_messages, t.ingest_ledger)


def folder_since(spark: SparkSession, root: str, folder: str = "INBOX", since=None) -> DataFrame:
    """Messages in ``folder`` received after ``since`` (default: seven days before the run's as_of)."""
    t = tables(spark, root)
    start = as_of_column(since) if since is not None else as_of_column() - F.expr("INTERVAL 7 DAYS")
    return exports.folder_since(t.raw_messages, start, folder)


def inbox_recent_list(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return exports.inbox_recent_list(tables(spark, root).raw_messages, n)


def ingest_ledger_summary(spark: SparkSession, root: str) -> DataFrame:
    return exports.ingest_ledger_summary(tables(spark, root).ingest_ledger)


def export_run_records(spark: SparkSession, root: str, as_of=None, ledger_dir: str | None = None) -> DataFrame:
    """Records one export run would publish: newest 50 per mailbox, minus the ids of the ledger and of earlier runs in ``ledger_dir``."""
    t = tables(spark, root)
    at = as_of_column(as_of)
    ledger = t.ingest_ledger
    if ledger_dir:
        ledger = ledger.unionByName(read_written(spark, ledger_dir, ledger.schema))
    return exports.export_records(exports.export_selection(t.raw_messages, ledger, at), at)


def mailbox_export_ingest(spark: SparkSession, root: str, as_of=None, topic_dir: str | None = None, ledger_dir: str | None = None) -> DataFrame:
    """Run one export: publish records as JSON to the topic folder and append them to the ledger.

    The records are checkpointed once so the topic and the ledger see the
    same rows; the returned frame is the published records read back.
    """
    at = as_of_column(as_of)
    records = export_run_records(spark, root, as_of, ledger_dir).checkpoint()
    topic_dir = topic_dir or scratch_path(spark, "raw-topic")
    ledger_dir = ledger_dir or scratch_path(spark, "ingest-ledger")
    write_topic_values(exports.topic_values(records).select("value"), topic_dir)
    exports.ledger_rows(records, at).write.mode("append").parquet(ledger_dir)
    return records


def json_topic_sink(spark: SparkSession, root: str, as_of=None, topic_dir: str | None = None) -> DataFrame:
    """Publish the export run's records as JSON text and return user, id and value."""
    values = exports.topic_values(export_run_records(spark, root, as_of)).checkpoint()
    write_topic_values(values.select("value"), topic_dir or scratch_path(spark, "json-topic"))
    return values
