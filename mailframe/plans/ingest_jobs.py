"""Jobs over the raw message topic: parsing, validation and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.operators import ingest
from mailframe.plans.common import as_of_column, tables
from mailframe.session import scratch_path


def parse_messages(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return ingest.parse_messages(t.mail_stream.drop("kafka_timestamp"))


def topic_validation(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Judge every topic record, and publish the outcome under ``output_dir``.

    ``processed`` holds the valid values, ``rejects`` the invalid records with
    their errors, and ``counts`` the records per error.
    """
    t = tables(spark, root)
    out = output_dir or scratch_path(spark, "validation")
    ingest.validate_topic(t.mail_stream).select(*ingest.TOPIC_KEY, "valid", "error", "value").write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    checked.where("valid").select("value").write.parquet(f"{out}/processed")
    checked.where("NOT valid").drop("valid").write.parquet(f"{out}/rejects")
    ingest.validation_summary(checked).write.parquet(f"{out}/counts")
    return checked


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return ingest.validation_summary(ingest.validate_topic(t.mail_stream.select("value")))


def time_columns(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = tables(spark, root)
    parsed = ingest.parse_messages(t.mail_stream.drop("kafka_timestamp"))
    return ingest.time_columns(parsed, as_of_column(as_of)).select(*ingest.TOPIC_KEY, "email_timestamp", "date", "processed_at")


def domain_and_length(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    parsed = ingest.parse_messages(t.mail_stream.drop("kafka_timestamp"))
    return ingest.domain_and_length(parsed).select(*ingest.TOPIC_KEY, "sender_domain", "email_length")


def label_flags(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    parsed = ingest.parse_messages(t.mail_stream.drop("kafka_timestamp"))
    return ingest.label_flags(parsed).select(*ingest.TOPIC_KEY, "is_spam", "is_important")


def owner_address(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    parsed = ingest.parse_messages(t.mail_stream.drop("kafka_timestamp"))
    return ingest.with_owner_address(parsed).select(*ingest.TOPIC_KEY, "owner_address")
