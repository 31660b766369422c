"""Mailbox sync bookkeeping: which connected mailboxes have mail newer than their last sync."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sync_check(mailboxes: DataFrame, raw: DataFrame, as_of: Column) -> DataFrame:
    """One row per mailbox with ``stale`` and the new snapshot's ``new_last_sync``.

    Stale: connected, and never synced or holding mail received after the
    last sync.  Only the newest receive time per owner is joined back.
    """
    newest = raw.groupBy(F.lower("user_email").alias("key")).agg(
        F.max(F.timestamp_millis("internalDate")).alias("_newest")
    )
    joined = mailboxes.withColumn("key", F.lower("email")).join(newest, "key", "left")
    stale = F.col("connected") & (F.col("last_sync").isNull() | F.coalesce(F.col("_newest") > F.col("last_sync"), F.lit(False)))
    return joined.select(
        "user_id",
        "email",
        "connected",
        stale.alias("stale"),
        "last_sync",
        F.when(stale, as_of).otherwise(F.col("last_sync")).alias("new_last_sync"),
    )


def new_snapshot(checked: DataFrame) -> DataFrame:
    """The mailbox table after a sync run: ``last_sync`` advanced for stale mailboxes."""
    return checked.select("user_id", "email", "connected", F.col("new_last_sync").alias("last_sync"))
