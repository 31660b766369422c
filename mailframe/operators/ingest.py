"""Topic messages: parsing, validation and enrichment into bronze rows.

The same functions serve the batch jobs and the bronze stream; none of
them keeps state, reads the clock (except ``processed_at``) or collects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailframe.functions.dates import iso_instant
from mailframe.functions.text import OWNER_ADDRESS_PATTERN, domain_of_address, is_blank, is_json_object, last_bracketed_or_trimmed, owner_address

# Text fields of a topic message, and the list of labels.
MESSAGE_TEXT_FIELDS = ["message_id", "user_email", "subject", "sender", "recipient", "timestamp", "body"]
MESSAGE_SCHEMA = ", ".join(f"{name} string" for name in MESSAGE_TEXT_FIELDS) + ", labels array<string>"

# Fields a valid message must carry with a non-empty value, checked in this order.
REQUIRED_FIELDS = ["subject", "sender", "recipient", "timestamp", "body"]

INVALID_JSON = "Invalid JSON"
MISSING_FIELD = "Missing or empty field: "

# All errors that validation can give.
ERRORS = [INVALID_JSON, *(f"{MISSING_FIELD}{name}" for name in REQUIRED_FIELDS)]

TOPIC_KEY = ["topic", "kafka_partition", "kafka_offset"]

BRONZE_COLUMNS = [
    "id", "from", "to", "subject", "body", "labels", "email_timestamp", "date", "processed_at",
    "sender_domain", "email_length", "is_spam", "is_important", "user_email",
]


_MESSAGE = "_message"


def with_message(records: DataFrame) -> DataFrame:
    """Add the parsed message struct once, so validation and parsing share one JSON parse."""
    if _MESSAGE in records.columns:
        return records
    parsed = F.when(is_json_object(F.col("value")), F.from_json(F.col("value"), MESSAGE_SCHEMA))
    # A generator keeps filters on the message above the parse; pushed below, each would parse again.
    return records.select("*", F.explode(F.array(parsed)).alias(_MESSAGE))


def parse_messages(records: DataFrame) -> DataFrame:
    """Parse each record's JSON value into typed message columns.

    ``message_id``, ``sender`` and ``recipient`` become ``id``, ``from`` and
    ``to``.  A value that is not a JSON object gives all fields null; a
    non-text JSON value in a text field gives its JSON text.
    """
    msg = F.col(_MESSAGE)
    return with_message(records).select(
        *[c for c in records.columns if c not in ("value", _MESSAGE)],
        msg.getField("message_id").alias("id"),
        msg.getField("user_email").alias("user_email"),
        msg.getField("sender").alias("from"),
        msg.getField("recipient").alias("to"),
        msg.getField("subject").alias("subject"),
        msg.getField("body").alias("body"),
        msg.getField("labels").alias("labels"),
        msg.getField("timestamp").alias("timestamp"),
    )


def _validation_error(msg: Column) -> Column:
    """Why a topic value is rejected, or null when it is valid.

    A required field has to be there, not null and not the empty text; any
    other value passes, as its JSON text is never empty.
    """
    checks = [F.when(is_blank(msg.getField(name)), F.lit(f"{MISSING_FIELD}{name}")) for name in REQUIRED_FIELDS]
    return F.when(msg.isNull(), F.lit(INVALID_JSON)).otherwise(F.coalesce(*checks))


def validate_topic(records: DataFrame, keep_message: bool = False) -> DataFrame:
    """Check every topic record: ``valid`` and ``error`` columns; nothing is dropped or deduplicated.

    With ``keep_message`` the parsed message struct stays for ``parse_messages``.
    """
    checked = with_message(records).withColumn("error", _validation_error(F.col(_MESSAGE)))
    checked = checked.withColumn("valid", F.col("error").isNull())
    return checked if keep_message else checked.drop(_MESSAGE)


def validation_summary(validated: DataFrame) -> DataFrame:
    """Records per error (null error = valid) and their share of all records, in one aggregation."""
    counts = validated.groupBy("error").agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy())
    return counts.select("error", "records", (F.col("records") * 100.0 / total).alias("share"))


def time_columns(messages: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Add ``email_timestamp`` (ISO text read as UTC), its UTC ``date`` and ``processed_at``."""
    ts = iso_instant(F.col("timestamp"))
    return (
        messages.withColumn("email_timestamp", ts)
        .withColumn("date", F.to_date(F.col("email_timestamp")))
        .withColumn("processed_at", processed_at if processed_at is not None else F.current_timestamp())
    )


def domain_and_length(messages: DataFrame) -> DataFrame:
    """Add the lower-cased sender domain and the body length in code points."""
    return messages.withColumn("sender_domain", domain_of_address(last_bracketed_or_trimmed(F.col("from")))).withColumn(
        "email_length", F.length(F.col("body"))
    )


def label_flags(messages: DataFrame) -> DataFrame:
    """``is_spam`` if labels hold SPAM; ``is_important`` if not spam and IMPORTANT or STARRED."""
    labels = F.col("labels")
    spam = F.coalesce(F.array_contains(labels, "SPAM"), F.lit(False))
    flagged = F.coalesce(F.array_contains(labels, "IMPORTANT") | F.array_contains(labels, "STARRED"), F.lit(False))
    return messages.withColumn("is_spam", spam).withColumn("is_important", ~spam & flagged)


def with_owner_address(messages: DataFrame) -> DataFrame:
    """First address in the To header, lower-cased (``''`` when none)."""
    return messages.withColumn("owner_address", owner_address(F.col("to")))


def mailbox_owner(user_email: Column, to: Column) -> Column:
    """The supplied owner trimmed and lower-cased, else the first address of To, else null."""
    supplied = F.lower(F.trim(user_email))
    guessed = F.lower(F.regexp_extract(to, OWNER_ADDRESS_PATTERN, 0))
    return F.when(supplied.isNotNull() & (supplied != ""), supplied).when(guessed.isNotNull() & (guessed != ""), guessed)


def enrich(messages: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Parsed, valid messages to bronze columns (time, domain, length, flags, owner)."""
    out = label_flags(domain_and_length(time_columns(messages, processed_at)))
    return out.withColumn("user_email", mailbox_owner(F.col("user_email"), F.col("to")))


def first_delivery(messages: DataFrame) -> DataFrame:
    """One row per non-null id: the copy with the smallest (kafka_timestamp, kafka_partition, kafka_offset).

    Rows with a null id are all kept.  The ranking shuffles on ``id`` only,
    so a mailbox that owns a large share of the mail does not make a hot task.
    """
    # Rows without an id rank by themselves, so that they don't meet in one task.
    alone = F.when(F.col("id").isNull(), F.xxhash64("kafka_partition", "kafka_offset"))
    order = Window.partitionBy("id", alone).orderBy("kafka_timestamp", "kafka_partition", "kafka_offset")
    return messages.withColumn("_n", F.row_number().over(order)).where((F.col("_n") == 1) | F.col("id").isNull()).drop("_n")


def bronze_from_topic(records: DataFrame, processed_at: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Batch form of the bronze stream: validate, parse, keep first deliveries, enrich.

    ``keep`` names topic columns (such as ``kafka_timestamp``) to carry along.
    """
    valid = validate_topic(records, keep_message=True).where(F.col("valid")).drop("valid", "error")
    parsed = first_delivery(parse_messages(valid))
    return enrich(parsed, processed_at).select(*BRONZE_COLUMNS, *keep)
