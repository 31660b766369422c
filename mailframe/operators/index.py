"""The search index: shaping bronze into index rows, finding unindexed mail, owners and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailframe.functions.text import first_bracketed_or_trimmed

# Longest subject or body stored in the index, in code points.
INDEX_TEXT_LIMIT = 10_000


def _text(c: str):
    return F.substring(F.coalesce(F.col(c), F.lit("")), 1, INDEX_TEXT_LIMIT)


def index_projection(bronze: DataFrame) -> DataFrame:
    """Bronze rows as index rows: non-null ids, addresses from headers, blanked and cut text."""
    return bronze.where(F.col("id").isNotNull()).select(
        F.col("id").alias("email_id"),
        "user_email",
        first_bracketed_or_trimmed(F.col("`from`")).alias("sender"),
        first_bracketed_or_trimmed(F.col("`to`")).alias("receiver"),
        F.col("email_timestamp").alias("date"),
        "sender_domain",
        "is_important",
        _text("subject").alias("subject"),
        _text("body").alias("body"),
    )


def one_per_id(bronze: DataFrame) -> DataFrame:
    """One bronze row per id: earliest ``email_timestamp`` (nulls last), then smallest sender."""
    order = Window.partitionBy("id").orderBy(F.col("email_timestamp").asc_nulls_last(), F.col("`from`").asc_nulls_last())
    return bronze.withColumn("_n", F.row_number().over(order)).where(F.col("_n") == 1).drop("_n")


def unindexed_messages(bronze: DataFrame, index: DataFrame) -> DataFrame:
    """Bronze mail whose id the index does not hold, one row per id."""
    indexed = index.select(F.col("email_id").alias("id"))
    fresh = bronze.where(F.col("id").isNotNull()).join(indexed, "id", "left_anti")
    return one_per_id(fresh).select("id", "user_email", "email_timestamp")


def attach_user(bronze: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """Bronze rows stamped with every mailbox whose address equals the owner ignoring case."""
    boxes = mailboxes.select(F.lower("email").alias("_key"), "user_id", "email")
    return bronze.select("id", "user_email", F.lower("user_email").alias("_key")).join(boxes, "_key").select(
        "id", "user_email", "user_id", "email"
    )


def mailbox_owners(mailboxes: DataFrame) -> DataFrame:
    """One owner per lower-cased address: the smallest user id among mailboxes sharing it."""
    return mailboxes.groupBy(F.lower("email").alias("_key")).agg(F.min("user_id").alias("user_id"))


def index_lookup(index: DataFrame, ids: DataFrame) -> DataFrame:
    """Index rows whose ``email_id`` is in ``ids`` (column ``email_id``); repeats in ``ids`` add nothing."""
    wanted = ids.select("email_id").where(F.col("email_id").isNotNull())
    return index.join(wanted, "email_id", "left_semi").select("email_id", "user_id", "date", "sender", "subject", "is_important")


def repair_index(index: DataFrame, bronze: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """``index`` with missing owners and broken sender domains filled in, and ``repaired`` where that changed a row.

    Mail without an owner gets that of the mailbox it was delivered to, as
    bronze tells, or else of the receiver's mailbox.  The domain is what
    follows the sender's first ``@``; without one the stored domain stays.
    Only rows without an owner are joined, so most vectors are never shuffled.
    """
    owners = mailbox_owners(mailboxes)
    ownerless = index.where(F.col("user_id").isNull())
    delivered = bronze.where(F.col("id").isNotNull()).select(F.col("id").alias("email_id"), F.lower("user_email").alias("_key"))
    by_delivery = delivered.join(owners, "_key").groupBy("email_id").agg(F.min("user_id").alias("_delivered_to"))
    by_receiver = owners.select("_key", F.col("user_id").alias("_received_by"))
    found = ownerless.withColumn("_key", F.lower(F.trim("receiver"))).join(by_delivery, "email_id", "left").join(by_receiver, "_key", "left")
    owned = index.where(F.col("user_id").isNotNull()).withColumn("_owner", F.col("user_id"))
    rows = owned.unionByName(found.withColumn("_owner", F.coalesce("_delivered_to", "_received_by")).select(*index.columns, "_owner"))
    domain = F.lower(F.trim(F.regexp_extract("sender", "@([^>]*)", 1)))
    rows = rows.withColumn("_domain", F.when(domain != "", domain).otherwise(F.col("sender_domain")))
    changed = ~(F.col("_owner").eqNullSafe(F.col("user_id")) & F.col("_domain").eqNullSafe(F.col("sender_domain")))
    new = {"user_id": "_owner", "sender_domain": "_domain"}
    return rows.select(*(F.col(new.get(c, c)).alias(c) for c in index.columns), changed.alias("repaired"))


def new_index_rows(bronze: DataFrame, mailboxes: DataFrame, index: DataFrame) -> DataFrame:
    """Bronze mail not yet indexed, with its owner's user id, shaped as index rows (no vectors yet)."""
    usable = bronze.where(F.col("id").isNotNull() & (F.col("id") != ""))
    fresh = usable.join(index.select(F.col("email_id").alias("id")), "id", "left_anti")
    owned = one_per_id(fresh).withColumn("_key", F.lower("user_email")).join(mailbox_owners(mailboxes), "_key")
    return owned.select(
        F.col("id").alias("email_id"),
        "user_id",
        first_bracketed_or_trimmed(F.col("`from`")).alias("sender"),
        first_bracketed_or_trimmed(F.col("`to`")).alias("receiver"),
        F.col("email_timestamp").alias("date"),
        "sender_domain",
        "is_important",
        _text("subject").alias("subject"),
        _text("body").alias("body"),
    )
