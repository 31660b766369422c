"""Timestamp parsing and formatting; all instants are UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date-time as the topic carries it: date, T or space, time with
# optional fraction up to microseconds, optional Z or +hh:mm offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"

# RFC 2822 date: optional weekday and comma, day, month abbreviation, year,
# hours:minutes[:seconds], optional numeric or UT/UTC/GMT zone, optional
# trailing parenthesized comment.
RFC2822_PATTERN = (
    r"^\s*(?:[A-Za-z]+\s*,\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+(\d{1,2}):(\d{2})(?::(\d{2}))?"
    r"(?:\s*([+-]\d{4}|UTC|UT|GMT))?\s*(?:\([^)]*\))?\s*\z"
)

# English month abbreviations in calendar order.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Three-letter weekday names, Monday first.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

UTC_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def as_timestamp_literal(value) -> Column:
    """A UTC timestamp literal from a ``datetime`` or ISO text."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.to_timestamp(F.lit(str(value)))


def iso_instant(text: Column) -> Column:
    """Parse ISO 8601 text to a timestamp; anything else gives null, never an error.

    Text without a zone is read in the session zone, which the jobs pin to UTC.
    """
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def rfc2822_instant(text: Column) -> Column:
    """Parse an RFC 2822 date header to a UTC timestamp, or null when unreadable."""

    def group(i: int) -> Column:
        return F.regexp_extract(text, RFC2822_PATTERN, i)

    matched = text.rlike(RFC2822_PATTERN)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(group(2)))
    seconds = F.when(group(6) == "", F.lit(0)).otherwise(group(6).cast("int"))
    local = F.try_make_timestamp(
        group(3).cast("int"), month.cast("int"), group(1).cast("int"), group(4).cast("int"), group(5).cast("int"), seconds.cast("decimal(16,6)"), F.lit("UTC")
    )
    zone = group(7)
    numeric = zone.rlike(r"^[+-]\d{4}$")
    offset_seconds = F.when(
        numeric,
        F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(zone, 2, 2).cast("int") * 3600 + F.substring(zone, 4, 2).cast("int") * 60),
    ).otherwise(F.lit(0))
    utc = F.timestamp_seconds(F.unix_seconds(local) - offset_seconds)
    return F.when(matched & (month > 0), utc)


def utc_seconds_text(ts: Column) -> Column:
    """Format an instant as ``yyyy-MM-ddTHH:mm:ssZ`` (UTC session zone)."""
    return F.date_format(ts, UTC_SECONDS_FORMAT)


def epoch_millis_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms)
