"""Shared inputs of the jobs: the session setup, the tables, bronze and the clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.functions.dates import as_timestamp_literal
from mailframe.operators.ingest import bronze_from_topic
from mailframe.session import configure
from mailframe.sources.tables import Tables

# The instant treated as "now" by clock-dependent jobs unless the caller gives one.
DEFAULT_AS_OF = dt.datetime(2025, 10, 30, 12, 0, 0)


def tables(spark: SparkSession, root: str) -> Tables:
    configure(spark)
    return Tables(spark, root)


def as_of_column(as_of=None):
    return as_timestamp_literal(as_of if as_of is not None else DEFAULT_AS_OF)


def bronze(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Bronze rows derived in batch from the whole message topic.

    ``processed_at`` is the run's ``as_of`` so batch results are repeatable;
    the streaming job stamps the real processing time instead.
    """
    t = tables(spark, root)
    return bronze_from_topic(t.mail_stream, processed_at=as_of_column(as_of))
