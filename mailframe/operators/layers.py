"""Silver and gold layers over bronze, and the domain reach statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailframe.functions.text import last_bracketed_or_trimmed

# Domains listed per day in the gold summary.
GOLD_TOP_DOMAINS = 10


def domain_windows(bronze: DataFrame, width: str = "1 hour", with_subjects: bool = True) -> DataFrame:
    """Per tumbling window and sender domain: count, mean body length and sorted subjects.

    Works on batch and streaming frames; a stream adds a watermark first.
    ``with_subjects=False`` drops the subject list, which grows with a
    popular domain's mail.
    """
    aggs = [F.count(F.lit(1)).alias("emails_count"), F.avg("email_length").alias("avg_email_length")]
    if with_subjects:
        aggs.append(F.sort_array(F.collect_list("subject")).alias("subjects_list"))
    grouped = bronze.where(F.col("email_timestamp").isNotNull()).groupBy(
        F.window("email_timestamp", width).alias("window"), "sender_domain"
    )
    out = grouped.agg(*aggs)
    cols = [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "sender_domain", "emails_count", "avg_email_length"]
    if with_subjects:
        cols.append("subjects_list")
    return out.select(*cols)


def mail_counts(bronze: DataFrame, *keys: str, also: Sequence[Column] = ()) -> DataFrame:
    """Mail ``n`` per date, ``keys``, sender domain and UTC hour, of which totals, top domains and busiest hours are sums; ``also`` are further aggregates."""
    return bronze.groupBy("date", *keys, "sender_domain", F.hour("email_timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("n"), *also)


def _summarize(counts: DataFrame, keys: list[str], top: int) -> DataFrame:
    """Total, top domains and busiest hour for each value of ``keys``."""
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("total_emails"))

    domains = counts.where(F.col("sender_domain").isNotNull()).groupBy(*keys, "sender_domain").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col("sender_domain"))
    top_domains = (
        domains.withColumn("r", F.row_number().over(by_count))
        .where(F.col("r") <= top)
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.struct("r", F.concat_ws(":", "sender_domain", F.col("n").cast("string")).alias("s")))).alias("_d"))
        .select(*keys, F.array_join(F.transform("_d", lambda x: x["s"]), "|").alias("domain_counts"))
    )

    hours = (
        counts.where(F.col("hour").isNotNull())
        .groupBy(*keys, "hour")
        .agg(F.sum("n").alias("n"))
        .groupBy(*keys)
        .agg(F.min_by(F.struct("hour", "n"), F.struct(-F.col("n"), F.col("hour"))).alias("_h"))
    )
    return (
        totals.join(top_domains, keys, "left")
        .join(hours, keys, "left")
        .select(
            *keys,
            F.col("total_emails").cast("bigint"),
            F.coalesce("domain_counts", F.lit("")).alias("domain_counts"),
            F.col("_h.hour").cast("int").alias("busiest_hour"),
            F.col("_h.n").cast("bigint").alias("busiest_hour_count"),
        )
    )


def gold_daily_summary(bronze: DataFrame, top: int = GOLD_TOP_DOMAINS) -> DataFrame:
    """Per day: total mail, the top domains as ``domain:n`` joined by ``|``, and the busiest UTC hour."""
    return summarize_days(mail_counts(bronze), top)


def summarize_days(counts: DataFrame, top: int = GOLD_TOP_DOMAINS) -> DataFrame:
    """The daily summary from ``mail_counts``; mail without a date is left out."""
    return _summarize(counts.where(F.col("date").isNotNull()), ["date"], top)


def gold_after_runs(bronze: DataFrame, touched: DataFrame, top: int = GOLD_TOP_DOMAINS) -> DataFrame:
    """The daily summary as it stood after each daily run, for the dates to which that run brought mail.

    ``touched`` holds these (arrived, date) with the number of mails ``added``.
    ``bronze`` holds all mail of the dates; ``arrived`` is the day of the run
    that brought it.  Mail is counted before the runs are joined, so the join
    only repeats counts.
    """
    runs = touched.select(F.col("arrived").alias("run_date"), "date", "added")
    so_far = mail_counts(bronze, "arrived").join(runs, "date").where("arrived <= run_date")
    summary = _summarize(so_far.select("run_date", "date", "sender_domain", "hour", "n"), ["run_date", "date"], top)
    return runs.join(summary, ["run_date", "date"])


def approx_domain_reach(bronze: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Per UTC day and sender domain: exact mail count and HyperLogLog++ distinct sender addresses.

    The sketch keeps memory per group fixed however many senders a domain
    has; the estimate is capped by the group's row count.
    """
    address = F.lower(last_bracketed_or_trimmed(F.col("`from`")))
    agg = (
        bronze.where(F.col("date").isNotNull())
        .groupBy("date", "sender_domain")
        .agg(F.count(F.lit(1)).alias("emails"), F.approx_count_distinct(address, relative_sd).alias("_d"))
    )
    return agg.select("date", "sender_domain", F.col("emails").cast("bigint"), F.least("_d", "emails").cast("bigint").alias("distinct_senders"))
