"""Bronze, silver and gold tables on Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from mailframe.functions.vectors import parse_vector_text, vector_text

BRONZE_PARTITIONS = ["user_email", "date"]

# Layouts for bronze that is read by day or by mailbox alone: far fewer files, as most mailboxes get only a few mails a day.
BY_DAY = ["date"]
BY_MAILBOX = ["user_email"]


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table that earlier runs may have written; no rows if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def in_ranges(rows: DataFrame, *columns: str, least: int = 1) -> DataFrame:
    """Deal rows into tasks by ranges of ``columns``, for a table with very many small folders.

    Making folders and files takes longer than writing their few bytes, so there
    are several tasks per core (and at least ``least``), however small the data.
    Neighbours share a task, so a mailbox's folder is made once instead of in
    every task that has one of its days.
    """
    tasks = max(least, 4 * rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartitionByRange(tasks, *columns)


def write_bronze(bronze: DataFrame, path: str, mode: str = "append", partitions: Sequence[str] = BRONZE_PARTITIONS) -> None:
    """Write bronze partitioned by mailbox and day, or by ``partitions``; rows are clustered by partition first."""
    # Days and mailboxes can be large; unlike a plain shuffle, a rebalance deals one among several tasks.
    clustered = in_ranges(bronze, *partitions) if len(partitions) > 1 else bronze.hint("rebalance", *partitions)
    clustered.write.mode(mode).partitionBy(*partitions).parquet(path)


def read_bronze(spark: SparkSession, path: str, user_email: str | None = None) -> DataFrame:
    """All of bronze, or one mailbox's partitions (the filter prunes partitions at planning)."""
    df = spark.read.parquet(path)
    if user_email is not None:
        df = df.where(F.col("user_email") == user_email.strip().lower())
    return df


def write_silver(silver: DataFrame, path: str) -> None:
    """Replace the silver table's content with ``silver``."""
    silver.write.mode("overwrite").parquet(path)


def write_gold(gold: DataFrame, path: str) -> None:
    """Overwrite only the dates present in ``gold``; other dates stay."""
    gold.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def export_gold_jdbc(gold: DataFrame, url: str, table: str = "email_daily_summary", properties: dict | None = None) -> None:
    """Replace the content of a relational table with the gold summary."""
    gold.write.mode("overwrite").jdbc(url, table, properties=properties or {})


def _on_one_line(text: Column) -> Column:
    """Text without line breaks, as ``\\n`` and ``\\r``; backslashes are doubled."""
    for plain, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def _with_line_breaks(text: Column) -> Column:
    """Undo :func:`_on_one_line`: between doubled backslashes, each single one belongs to a line break."""
    parts = F.transform(F.split(text, r"\\\\"), lambda part: F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(parts, "\\")


def export_index_csv(index: DataFrame, path: str) -> None:
    """Write index rows as delimited text, one line per row: vectors as ``[x,y,...]``, every other column as text with escaped line breaks."""
    columns = []
    for field in index.schema.fields:
        value = F.col(field.name)
        text = vector_text(value) if isinstance(field.dataType, ArrayType) else _on_one_line(value.cast("string"))
        columns.append(text.alias(field.name))
    writer = index.select(*columns).write.mode("overwrite").option("header", "true").option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)


def import_index_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported index back with the declared index schema; large files are read in several tasks."""
    text_schema = ", ".join(f"`{f.name}` string" for f in schema.fields)
    raw = spark.read.schema(text_schema).option("header", "true").option("escape", '"').csv(path)
    columns = []
    for field in schema.fields:
        text = F.col(f"`{field.name}`")
        value = parse_vector_text(text) if isinstance(field.dataType, ArrayType) else _with_line_breaks(text).cast(field.dataType)
        columns.append(value.alias(field.name))
    return raw.select(*columns)
