"""How mailboxes are used: weekly and daily patterns of incoming mail, and how fast owners answer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailframe.operators.calendar import MICROS_PER_HOUR

TOP_DOMAINS = 3


def _holds(label: str) -> Column:
    return F.coalesce(F.array_contains("labels", label), F.lit(False))


def mailbox_patterns(bronze: DataFrame, as_of: Column, days: int = 30) -> DataFrame:
    """Received mail of the ``days`` full days before ``as_of``, per mailbox: weekdays, peak hours, domains and the change.

    Mail is counted once by mailbox, date, hour and domain; all figures are
    sums of these counts.  A null mailbox is a group of its own.
    """
    end = F.to_date(as_of)
    start = F.date_sub(end, days)
    received = bronze.where(~_holds("SENT") & ~_holds("DRAFT") & (F.col("date") >= F.date_sub(end, 2 * days)) & (F.col("date") < end))
    counts = received.groupBy("user_email", "date", F.hour("email_timestamp").alias("hour"), "sender_domain").agg(F.count(F.lit(1)).alias("n"))
    now = F.col("date") >= start

    def mail(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    period = F.sequence(start, F.date_sub(end, 1))

    def weekday_mean(day: int) -> Column:
        return mail(now & (F.weekday("date") == day)) / F.size(F.filter(period, lambda x: F.weekday(x) == day))

    spans = [mail(now & F.col("hour").isin(h, h + 1)) for h in range(23)]
    totals = counts.groupBy("user_email").agg(
        mail(now).alias("received"), mail(~now).alias("earlier"), F.array(*map(weekday_mean, range(7))).alias("weekday_means"), F.array(*spans).alias("spans")
    )
    largest = Window.partitionBy("user_email").orderBy(F.col("n").desc(), "sender_domain")
    domains = counts.where(now & F.col("sender_domain").isNotNull()).groupBy("user_email", "sender_domain").agg(F.sum("n").alias("n"))
    domains = domains.withColumn("place", F.row_number().over(largest)).where(F.col("place") <= TOP_DOMAINS)
    top = domains.groupBy(F.col("user_email").alias("of")).agg(F.array_sort(F.collect_list(F.struct("place", "sender_domain", "n"))).alias("top"))
    top_list = F.coalesce("top", F.array().cast("array<struct<place: int, sender_domain: string, n: bigint>>"))
    peak = F.array_max("spans")
    return totals.where("received > 0").join(top, F.col("user_email").eqNullSafe(F.col("of")), "left").select(
        "user_email",
        "received",
        "weekday_means",
        F.array_position("weekday_means", F.array_max("weekday_means")).cast("int").alias("busiest_weekday"),
        (F.array_position("spans", peak) - 1).cast("int").alias("peak_hour"),
        (100 * peak / F.col("received")).alias("peak_percent"),
        top_list["sender_domain"].alias("top_domains"),
        F.transform(top_list, lambda t: 100 * t["n"] / F.col("received")).alias("top_percents"),
        F.when(F.col("earlier") > 0, 100 * (F.col("received") - F.col("earlier")) / F.col("earlier")).alias("change_percent"),
    )


def reply_times(messages: DataFrame) -> DataFrame:
    """Per mailbox: received and answered mail, hours to the answer, waiting conversations, and the share of slower mailboxes.

    A received message is answered by the owner's next message in the same
    conversation.
    """
    own = _holds("SENT")
    received = ~reduce(Column.__or__, map(_holds, ("SENT", "DRAFT", "SPAM")))
    at = F.unix_micros("sent_at")
    talk = ["user_email", "thread_id"]
    mail = messages.where(own | received).select(F.lower("user_email").alias("user_email"), "thread_id", at.alias("at"), own.alias("own"))
    # Newest first, so that the frame of later messages grows from row to row instead of being read anew.
    later = Window.partitionBy(*talk).orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    answered = mail.withColumn("wait", F.min(F.when(F.col("own"), F.col("at"))).over(later) - F.col("at")).where(~F.col("own"))
    # A message without an answer has no wait; equal waits of a mailbox are counted once for all figures.
    waits = answered.groupBy("user_email", F.floor(F.col("wait") / MICROS_PER_HOUR).alias("hour"), "wait").agg(F.count(F.lit(1)).alias("n"))
    n_answered = F.coalesce(F.sum(F.when(F.col("wait").isNotNull(), F.col("n"))), F.lit(0))
    times = waits.groupBy("user_email").agg(
        F.sum("n").alias("received"),
        n_answered.alias("answered"),
        (F.try_divide(F.sum(F.col("wait").cast("double") * F.col("n")), n_answered) / MICROS_PER_HOUR).alias("mean_hours"),
    ).join(_median_waits(waits.where("wait IS NOT NULL")), "user_email", "left")
    ends = mail.groupBy(*talk).agg(F.max(F.when(F.col("own"), F.col("at"))).alias("last_own"), F.max(F.when(~F.col("own"), F.col("at"))).alias("last_received"))
    open_talks = ends.groupBy("user_email").agg(F.count_if(F.col("last_received") > F.coalesce("last_own", F.col("last_received") - 1)).alias("waiting"))
    joined = times.join(open_talks, "user_email").withColumn("pace", F.round("mean_hours", 6))
    return joined.join(_slower_share(joined), "pace", "left").select("user_email", "received", "answered", "mean_hours", "median_hours", "waiting", "faster_percent")


def _median_waits(waits: DataFrame) -> DataFrame:
    """(user_email, median_hours) from waits counted by mailbox and ``hour``.

    Whole hours are placed first, so that only waits of the hours that hold
    the middle are sorted, and no task keeps all waits of a mailbox.
    """
    before, hour = (Window.unboundedPreceding, -1), ["user_email", "hour"]
    owner = Window.partitionBy("user_email")
    sizes = waits.groupBy(*hour).agg(F.sum("n").alias("size"))
    earlier = F.coalesce(F.sum("size").over(owner.orderBy("hour").rowsBetween(*before)), F.lit(0))
    sizes = sizes.select(*hour, "size", earlier.alias("earlier"), F.sum("size").over(owner).alias("all"))
    # The middle one or two waits, as places from 0 within their hour.
    middle = F.array_distinct(F.array(F.floor((F.col("all") - 1) / 2), F.floor(F.col("all") / 2)))
    wanted = sizes.withColumn("place", F.explode(F.transform(middle, lambda place: place - F.col("earlier")))).where("place >= 0 AND place < size").select(*hour, "place")
    sought = waits.join(wanted.select(*hour).distinct(), hour, "left_semi")
    first = F.coalesce(F.sum("n").over(Window.partitionBy(*hour).orderBy("wait").rowsBetween(*before)), F.lit(0))
    found = sought.withColumn("first", first).join(wanted, hour).where("place >= first AND place < first + n")
    return found.groupBy("user_email").agg((F.avg("wait") / MICROS_PER_HOUR).alias("median_hours"))


def _slower_share(mailboxes: DataFrame) -> DataFrame:
    """(pace, faster_percent) for every distinct ``pace``: the percentage of mailboxes with a greater one.

    Mailboxes are counted by pace within whole hours and then by hour, so that
    only one row per hour is sorted in a single task.
    """
    paces = mailboxes.where(F.col("pace").isNotNull()).groupBy("pace", F.floor("pace").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    before = (Window.unboundedPreceding, -1)
    hours = paces.groupBy("hour").agg(F.sum("n").alias("n"))
    above = F.sum("n").over(Window.orderBy(F.col("hour").desc()).rowsBetween(*before))
    hours = hours.select("hour", F.coalesce(above, F.lit(0)).alias("above"), F.sum("n").over(Window.partitionBy()).alias("all"))
    inside = F.coalesce(F.sum("n").over(Window.partitionBy("hour").orderBy(F.col("pace").desc()).rowsBetween(*before)), F.lit(0))
    return paces.withColumn("inside", inside).join(hours, "hour").select("pace", (100 * (F.col("above") + F.col("inside")) / F.col("all")).alias("faster_percent"))
