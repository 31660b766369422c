"""The search index as a table laid out for its searches.

A user's mail lies in parts of a few thousand rows, and the table is bucketed
by user and part.  Vector searches score each part where it lies: only the
requests are shuffled, never the vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailframe.operators.vector_search import PART

# Mail that one part is meant to hold; parts of a growing mailbox may reach about twice as much.
MAIL_PER_PART = 4096

# Mail that one bucket of a new table is meant to hold.
MAIL_PER_BUCKET = 40_000

LAYOUT = ["user_id", PART]


def _dealt(rows: DataFrame, held: DataFrame | None, mail_per_part: int) -> DataFrame:
    """``rows`` with their part: new parts if the mailbox outgrows those that the table holds, else one of these."""
    sizes = rows.groupBy("user_id").agg(F.count("*").alias("_n")).withColumn("_have", F.lit(0))
    if held is not None:
        # The rows held are counted too, and so are their parts.
        before = held.groupBy("user_id").agg(F.count("*").alias("_n"), (F.max(PART) + 1).alias("_have"))
        sizes = sizes.unionByName(before).groupBy("user_id").agg(F.sum("_n").alias("_n"), F.max("_have").alias("_have"))
    wanted = F.greatest(F.ceil(F.col("_n") / mail_per_part).cast("int"), "_have")
    # Most mailboxes fit into one part, so few sizes meet the mail.
    large = sizes.select("user_id", wanted.alias("_parts"), F.when(wanted > F.col("_have"), F.col("_have")).otherwise(0).alias("_first")).where("_parts > 1")
    first = F.coalesce("_first", F.lit(0))
    part = first + F.pmod(F.xxhash64("email_id"), F.coalesce("_parts", F.lit(1)) - first)
    return rows.join(large, "user_id", "left").withColumn(PART, part.cast("int")).drop("_parts", "_first")


def write_index_table(index: DataFrame, table: str, path: str | None = None, mail_per_part: int = MAIL_PER_PART) -> None:
    """Append index rows to ``table``, which is created if the catalog doesn't hold it, with its files under ``path``.

    Mail without an owner is left out, as no search finds it.  Searches tell the
    layout of ``spark.table(table)`` by its column ``part``.
    """
    spark = index.sparkSession
    owned = index.where("user_id IS NOT NULL")
    if spark.catalog.tableExists(table):
        held = spark.table(table)
        buckets = int(spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Num Buckets'").first()["data_type"])
        _dealt(owned, held, mail_per_part).select(*held.columns).repartition(buckets, *LAYOUT).write.insertInto(table)
        return
    buckets = max(spark.sparkContext.defaultParallelism, owned.count() // MAIL_PER_BUCKET)
    writer = _dealt(owned, None, mail_per_part).repartition(buckets, *LAYOUT).write.bucketBy(buckets, *LAYOUT).sortBy(*LAYOUT)
    (writer.option("path", path) if path else writer).saveAsTable(table)
