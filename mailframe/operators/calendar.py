"""Calendars: current event versions, overlapping meetings, the load of each day, and mail before a meeting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailframe.functions.text import last_bracketed_or_trimmed

MICROS_PER_HOUR = 3_600_000_000
EVENT_COLUMNS = ["changed_at", "change_id", "user_email", "starts_at", "ends_at", "location", "attendees", "status"]


def current_versions(changes: DataFrame) -> DataFrame:
    """The latest change of every event, ties going to the largest change_id; works on batch and streaming frames."""
    latest = changes.groupBy("event_id").agg(F.max(F.struct(*EVENT_COLUMNS)).alias("event"))
    return latest.select("event_id", "event.*")


def meetings(changes: DataFrame) -> DataFrame:
    """Current events that take place and have a length; ``user_email`` is lower-cased."""
    held = F.coalesce(F.col("status") != "cancelled", F.lit(True)) & (F.col("ends_at") > F.col("starts_at"))
    return current_versions(changes).where(held).withColumn("user_email", F.lower("user_email"))


def _days(first: Column, last: Column) -> Column:
    """The UTC dates from ``first`` up to the end ``last``, which itself is exclusive."""
    return F.sequence(F.to_date(first), F.to_date(last - F.expr("INTERVAL 1 MICROSECOND")))


def overlapping_pairs(held: DataFrame) -> DataFrame:
    """Every pair of meetings of one calendar that share time.

    The later meeting is sought only on the day it starts, among the earlier
    ones that cover this day, so a full calendar is split by its days.
    """
    times = held.select("user_email", "event_id", "starts_at", "ends_at")
    first = times.withColumn("day", F.explode(_days(F.col("starts_at"), F.col("ends_at")))).alias("a")
    second = times.withColumn("day", F.to_date("starts_at")).alias("b")
    earlier = F.struct("a.starts_at", "a.event_id") < F.struct("b.starts_at", "b.event_id")
    same_day = (F.col("a.user_email") == F.col("b.user_email")) & (F.col("a.day") == F.col("b.day"))
    return first.join(second, same_day & earlier & (F.col("b.starts_at") < F.col("a.ends_at"))).select(
        "a.user_email",
        F.col("a.event_id").alias("first_event_id"),
        F.col("b.event_id").alias("second_event_id"),
        F.col("b.starts_at").alias("overlap_start"),
        F.least("a.ends_at", "b.ends_at").alias("overlap_end"),
    )


def _plain(text: str) -> Column:
    """Text as places and people are compared: trimmed and lower-cased, null if nothing is left."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def day_load(held: DataFrame) -> DataFrame:
    """Per calendar and date: meetings, their hours, covered hours, the longest stretch, places and participants."""
    key = ["user_email", "date"]
    parts = held.withColumn("date", F.explode(_days(F.col("starts_at"), F.col("ends_at")))).select(
        *key,
        "location",
        "attendees",
        F.unix_micros(F.greatest("starts_at", F.to_timestamp("date"))).alias("start"),
        F.unix_micros(F.least("ends_at", F.to_timestamp(F.date_add("date", 1)))).alias("end"),
    )
    totals = parts.groupBy(*key).agg(
        F.count(F.lit(1)).alias("meetings"), F.sum(F.col("end") - F.col("start")).alias("time"), F.count_distinct(_plain("location")).alias("places")
    )
    people = parts.select(*key, F.explode("attendees").alias("person")).groupBy(*key).agg(F.count_distinct(_plain("person")).alias("participants"))
    # A stretch begins with a meeting that starts after all earlier ones have ended.
    in_order = Window.partitionBy(*key).orderBy("start", "end")
    gap = F.col("start") > F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    stretches = parts.withColumn("gap", F.coalesce(gap, F.lit(False)).cast("int")).withColumn("stretch", F.sum("gap").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    lengths = stretches.groupBy(*key, "stretch").agg((F.max("end") - F.min("start")).alias("length"))
    covered = lengths.groupBy(*key).agg(F.sum("length").alias("busy"), F.max("length").alias("longest"))
    in_week = Window.partitionBy("user_email", F.date_trunc("week", "date")).orderBy(F.col("time").desc(), "date")
    return totals.join(covered, key).join(people, key, "left").select(
        *key,
        "meetings",
        (F.col("time") / MICROS_PER_HOUR).alias("meeting_hours"),
        (F.col("busy") / MICROS_PER_HOUR).alias("busy_hours"),
        (F.col("longest") / MICROS_PER_HOUR).alias("longest_stretch_hours"),
        "places",
        F.coalesce("participants", F.lit(0)).alias("participants"),
        (F.row_number().over(in_week) == 1).alias("busiest"),
    )


def meeting_briefs(held: DataFrame, bronze: DataFrame, lookback_hours: int = 72) -> DataFrame:
    """Per meeting and attendee who wrote to the calendar's owner shortly before it: number of mails and the latest subject.

    Mail and meetings meet on owner, sender and day, so that a busy sender is
    split by days.
    """
    since = F.col("starts_at") - F.expr(f"INTERVAL {int(lookback_hours)} HOURS")
    people = held.select("event_id", "user_email", "starts_at", F.explode("attendees").alias("person")).select("event_id", "user_email", "starts_at", _plain("person").alias("attendee"))
    people = people.where(F.col("attendee") != F.col("user_email")).distinct().withColumn("day", F.explode(_days(since, F.col("starts_at"))))
    mail = bronze.where(F.col("email_timestamp").isNotNull()).select(
        F.lower("user_email").alias("user_email"),
        F.lower(F.trim(last_bracketed_or_trimmed(F.col("from")))).alias("attendee"),
        F.to_date("email_timestamp").alias("day"),
        "email_timestamp",
        "subject",
        "is_important",
    )
    found = people.join(mail, ["user_email", "attendee", "day"]).where((F.col("email_timestamp") >= since) & (F.col("email_timestamp") < F.col("starts_at")))
    latest = F.min(F.struct(-F.unix_micros("email_timestamp"), "subject")).getField("subject")
    return found.groupBy("event_id", "attendee", "starts_at").agg(
        F.count(F.lit(1)).alias("mails"),
        F.count_if("is_important").alias("important_mails"),
        F.max("email_timestamp").alias("last_mail_at"),
        latest.alias("last_subject"),
    )
