"""Jobs over calendars and mailbox habits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mailframe.operators import calendar, habits
from mailframe.plans.common import as_of_column, bronze, tables
from mailframe.session import scratch_path
from mailframe.sources.tables import table_path
from mailframe.sources.topic import read_calendar_stream
from mailframe.streaming.jobs import run_calendar_stream

# Mail patterns look back from here unless the caller gives another instant.
PATTERNS_AS_OF = dt.datetime(2025, 11, 1)


def calendar_conflicts(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stream calendar changes into the table of current events, and find all overlapping meetings in it."""
    tables(spark, root)
    work = work_dir or scratch_path(spark, "calendar")
    run_calendar_stream(spark, read_calendar_stream(spark, table_path(root, "calendar_changes")), f"{work}/events", f"{work}/checkpoint")
    return calendar.overlapping_pairs(calendar.meetings(spark.read.parquet(f"{work}/events")))


def calendar_day_load(spark: SparkSession, root: str) -> DataFrame:
    """Meetings, hours, stretches, places and participants per calendar and day."""
    return calendar.day_load(calendar.meetings(tables(spark, root).calendar_changes))


def meeting_briefs(spark: SparkSession, root: str) -> DataFrame:
    """Attendees who wrote to a meeting's owner in the three days before it."""
    return calendar.meeting_briefs(calendar.meetings(tables(spark, root).calendar_changes), bronze(spark, root))


def mailbox_patterns(spark: SparkSession, root: str, as_of=PATTERNS_AS_OF) -> DataFrame:
    """Weekday, hour and domain pattern of each mailbox's last 30 days, and the change against the 30 before."""
    return habits.mailbox_patterns(bronze(spark, root), as_of_column(as_of))


def reply_times(spark: SparkSession, root: str) -> DataFrame:
    """How fast each mailbox's owner answers, compared with the others."""
    return habits.reply_times(tables(spark, root).thread_messages)
