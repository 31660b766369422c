"""Inputs shared by the corpus operators: tables, text batches and held-out folds."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.session import configure

# Rows per Arrow batch. Documents can be long, so batches are kept small.
ROWS_PER_BATCH = 1000

# Bytes of text that one numpy pass works on; a longer document makes a pass of its own.
BYTES_PER_PASS = 1 << 21


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings and the batch size for long texts."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return spark


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{root}/{name}.parquet")


def pack(table: DataFrame, *names: str | Column) -> DataFrame:
    """``table`` as one struct column ``row``, with the named columns beside it.

    Columns added by an operator then never clash with the table's own;
    ``select("row.*")`` gives the table back.
    """
    return table.select(F.struct(*(F.col("`" + name.replace("`", "``") + "`") for name in table.columns)).alias("row"), *names)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def text_passes(texts: pd.Series, limit: int = BYTES_PER_PASS) -> Iterator[list[bytes]]:
    """Cut a batch of binary texts into runs of documents of about ``limit`` bytes; null counts as empty."""
    run: list[bytes] = []
    size = 0
    for text in texts:
        value = text or b""
        if run and size + len(value) > limit:
            yield run
            run, size = [], 0
        run.append(value)
        size += len(value)
    if run:
        yield run
