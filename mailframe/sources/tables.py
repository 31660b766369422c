"""Declared schemas and readers for the mailbox tables.

Each table is stored as Parquet under one folder, ``<root>/<name>.parquet``.
Readers declare the schema instead of inferring it, so a job fails fast on
drifted input and the scan reads only the columns a plan needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _part(depth: int) -> T.StructType:
    """One MIME part; parts nest four levels deep in the exports."""
    fields = [
        T.StructField("mimeType", T.StringType()),
        T.StructField(
            "headers",
            T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])),
        ),
        T.StructField("body", T.StructType([T.StructField("data", T.StringType())])),
    ]
    if depth < 4:
        fields.append(T.StructField("parts", T.ArrayType(_part(depth + 1))))
    return T.StructType(fields)


PAYLOAD = _part(1)

SCHEMAS: dict[str, T.StructType] = {
    "mailboxes": T.StructType(
        [
            T.StructField("user_id", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("connected", T.BooleanType()),
            T.StructField("last_sync", T.TimestampType()),
        ]
    ),
    "raw_messages": T.StructType(
        [
            T.StructField("user_email", T.StringType()),
            T.StructField("id", T.StringType()),
            T.StructField("snippet", T.StringType()),
            T.StructField("labelIds", T.ArrayType(T.StringType())),
            T.StructField("internalDate", T.LongType()),
            T.StructField("payload", PAYLOAD),
        ]
    ),
    "mail_stream": T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("kafka_partition", T.IntegerType()),
            T.StructField("kafka_offset", T.LongType()),
            T.StructField("kafka_timestamp", T.TimestampType()),
            T.StructField("value", T.StringType()),
        ]
    ),
    "ingest_ledger": T.StructType(
        [
            T.StructField("user_email", T.StringType()),
            T.StructField("message_id", T.StringType()),
            T.StructField("ingested_at", T.TimestampType()),
        ]
    ),
    "mail_index": T.StructType(
        [
            T.StructField("email_id", T.StringType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("sender", T.StringType()),
            T.StructField("receiver", T.StringType()),
            T.StructField("date", T.TimestampType()),
            T.StructField("sender_domain", T.StringType()),
            T.StructField("is_important", T.BooleanType()),
            T.StructField("subject", T.StringType()),
            T.StructField("body", T.StringType()),
            T.StructField("subject_embedding", T.ArrayType(T.FloatType())),
            T.StructField("body_embedding", T.ArrayType(T.FloatType())),
        ]
    ),
    "chat_requests": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("asked_at", T.TimestampType()),
            T.StructField("message", T.StringType()),
            T.StructField("strategy", T.StringType()),
            T.StructField("criteria_json", T.StringType()),
            T.StructField("route_json", T.StringType()),
            T.StructField("query_embedding", T.ArrayType(T.FloatType())),
        ]
    ),
    "chat_history": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("turn", T.IntegerType()),
            T.StructField("role", T.StringType()),
            T.StructField("content", T.StringType()),
        ]
    ),
    "hit_selections": T.StructType(
        [
            T.StructField("selection_id", T.LongType()),
            T.StructField("request_id", T.LongType()),
            T.StructField("hit_position", T.IntegerType()),
            T.StructField("selected_at", T.TimestampType()),
        ]
    ),
    "calendar_changes": T.StructType(
        [
            T.StructField("change_id", T.LongType()),
            T.StructField("event_id", T.StringType()),
            T.StructField("user_email", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("starts_at", T.TimestampType()),
            T.StructField("ends_at", T.TimestampType()),
            T.StructField("location", T.StringType()),
            T.StructField("attendees", T.ArrayType(T.StringType())),
            T.StructField("status", T.StringType()),
            T.StructField("changed_at", T.TimestampType()),
        ]
    ),
    "thread_messages": T.StructType(
        [
            T.StructField("message_id", T.StringType()),
            T.StructField("thread_id", T.StringType()),
            T.StructField("user_email", T.StringType()),
            T.StructField("sent_at", T.TimestampType()),
            T.StructField("sender", T.StringType()),
            T.StructField("labels", T.ArrayType(T.StringType())),
        ]
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).mail_index``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
