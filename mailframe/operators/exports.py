"""Raw mailbox exports: header pivot, date and body decoding, and the export-to-topic job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailframe.functions.dates import rfc2822_instant, utc_seconds_text
from mailframe.functions.html import clean_body
from mailframe.functions.mime import first_part_body, plain_body

# Headers pivoted into columns, and the column each becomes.
PIVOTED_HEADERS = {"Subject": "subject", "From": "from", "To": "to", "Date": "date_header"}

# Message record fields published to the topic, in the order they are listed.
TOPIC_RECORD_FIELDS = ["message_id", "user_email", "subject", "sender", "recipient", "timestamp", "body", "labels"]


def last_header(headers: Column, name: str) -> Column:
    """Value of the last header whose name equals ``name`` ignoring case; ``''`` when none."""
    matches = F.filter(headers, lambda h: F.lower(h.getField("name")) == name.lower())
    return F.coalesce(F.try_element_at(matches, F.lit(-1)).getField("value"), F.lit(""))


def first_header_exact(headers: Column, name: str) -> Column:
    """Value of the first header named exactly ``name`` (case matters), or null."""
    return F.get(F.filter(headers, lambda h: h.getField("name") == name), 0).getField("value")


def header_pivot(raw: DataFrame) -> DataFrame:
    """Subject, From, To and Date of the top-level headers as columns."""
    headers = F.col("payload.headers")
    return raw.select("user_email", "id", *[last_header(headers, h).alias(c) for h, c in PIVOTED_HEADERS.items()])


def date_normalize(raw: DataFrame, as_of: Column) -> DataFrame:
    """The Date header as UTC ``yyyy-MM-ddTHH:mm:ssZ``; missing or unreadable dates give ``as_of``."""
    header = last_header(F.col("payload.headers"), "Date")
    instant = F.coalesce(rfc2822_instant(header), as_of)
    return raw.select("user_email", "id", header.alias("date_header"), utc_seconds_text(instant).alias("timestamp"))


def body_plain(raw: DataFrame) -> DataFrame:
    return raw.select("user_email", "id", plain_body(F.col("payload")).alias("body"))


def body_first_part(raw: DataFrame) -> DataFrame:
    found = first_part_body(F.col("payload"))
    return raw.select("user_email", "id", found.getField("mime_type").alias("mime_type"), found.getField("body").alias("body"))


def body_clean(raw: DataFrame) -> DataFrame:
    return raw.select("user_email", "id", clean_body(plain_body(F.col("payload"))).alias("body"))


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One row per (user_email, id); exports repeat some messages."""
    return raw.dropDuplicates(["user_email", "id"])


def unseen_messages(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct (user_email, id) of the exports that the ingest ledger does not hold yet."""
    seen = ledger.select("user_email", F.col("message_id").alias("id"))
    return raw.select("user_email", "id").distinct().join(seen, ["user_email", "id"], "left_anti")


def folder_since(raw: DataFrame, since: Column, folder: str = "INBOX") -> DataFrame:
    """Distinct messages carrying label ``folder`` received after ``since``."""
    received = F.timestamp_millis(F.col("internalDate"))
    kept = raw.where(F.coalesce(F.array_contains("labelIds", folder), F.lit(False)) & (received > since))
    return kept.select("user_email", "id", received.alias("received_at")).dropDuplicates(["user_email", "id"])


def newest_messages(raw: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest distinct messages per mailbox, with their ``rank``.

    Copies of a message share its date, and so its dense rank.  Spark applies
    a limit on ranks before the shuffle, so payloads of older mail stay put.
    """
    order = Window.partitionBy("user_email").orderBy(F.col("internalDate").desc(), F.col("id"))
    ranked = raw.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= n)
    return distinct_messages(ranked)


def inbox_recent_list(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest messages per mailbox, not spam or trash, shaped for the inbox list."""
    labels = F.col("labelIds")
    hidden = F.coalesce(F.array_contains(labels, "SPAM") | F.array_contains(labels, "TRASH"), F.lit(False))
    newest = newest_messages(raw.where(~hidden), n)
    headers = F.col("payload.headers")
    body = first_part_body(F.col("payload")).getField("body")
    return newest.select(
        "user_email",
        F.col("rank").cast("int").alias("rank"),
        "id",
        F.coalesce(first_header_exact(headers, "Subject"), F.lit("")).alias("subject"),
        F.coalesce(first_header_exact(headers, "From"), F.lit("")).alias("from"),
        "snippet",
        F.timestamp_millis("internalDate").alias("date"),
        body.alias("body"),
        body.startswith("<").alias("is_html"),
    )


def ingest_ledger_summary(ledger: DataFrame) -> DataFrame:
    """Per mailbox: distinct processed ids and the last run time."""
    return ledger.groupBy("user_email").agg(
        F.count_distinct("message_id").alias("total_processed"), F.max("ingested_at").alias("last_run")
    )


def export_selection(raw: DataFrame, ledger: DataFrame, as_of: Column, cap: int = 50, lookback_hours: int = 24) -> DataFrame:
    """Messages one export run sends: the newest ``cap`` per mailbox, minus ids already in the ledger.

    A mailbox with no ledger rows is new and takes its newest messages up to
    ``as_of``; a known mailbox only takes messages of the last ``lookback_hours``.
    The cap applies before the ledger check.
    """
    known = ledger.select("user_email").distinct().withColumn("_known", F.lit(True))
    received = F.timestamp_millis(F.col("internalDate"))
    window_start = as_of - F.expr(f"INTERVAL {int(lookback_hours)} HOURS")
    # The newest of a shorter period are those of the newest that lie in it, so the cap can come first.
    newest = newest_messages(raw.where(received <= as_of), cap).drop("rank").join(known, "user_email", "left")
    capped = newest.where(F.col("_known").isNull() | (received > window_start)).drop("_known")
    seen = ledger.select("user_email", F.col("message_id").alias("id"))
    return capped.join(seen, ["user_email", "id"], "left_anti")


def export_records(selected: DataFrame, as_of: Column) -> DataFrame:
    """Flat message records from selected exports: headers, UTC date text and cleaned plain body."""
    headers = F.col("payload.headers")
    instant = F.coalesce(rfc2822_instant(last_header(headers, "Date")), as_of)
    return selected.select(
        "user_email",
        F.col("id").alias("message_id"),
        last_header(headers, "Subject").alias("subject"),
        last_header(headers, "From").alias("sender"),
        last_header(headers, "To").alias("recipient"),
        utc_seconds_text(instant).alias("timestamp"),
        clean_body(plain_body(F.col("payload"))).alias("body"),
        F.col("labelIds").alias("labels"),
    )


def topic_values(records: DataFrame) -> DataFrame:
    """Each record as one UTF-8 JSON object with every field present (nulls written as null)."""
    value = F.to_json(F.struct(*[F.col(c) for c in TOPIC_RECORD_FIELDS]), {"ignoreNullFields": "false"})
    return records.select("user_email", "message_id", value.alias("value"))


def ledger_rows(records: DataFrame, run_time: Column) -> DataFrame:
    """Ledger entries for the records an export run published."""
    return records.select("user_email", "message_id", run_time.alias("ingested_at"))
