"""Jobs over logged chat requests and the mail index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailframe.operators import retrieval, search
from mailframe.operators.requests import request_normalize as normalize
from mailframe.plans.common import tables
from mailframe.session import scratch_path
from mailframe.sources.index_table import write_index_table


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    t = tables(spark, root)
    return normalize(t.chat_requests, "query_embedding"), t.mail_index


def request_normalize(spark: SparkSession, root: str) -> DataFrame:
    return normalize(tables(spark, root).chat_requests)


def criteria_search(spark: SparkSession, root: str) -> DataFrame:
    return search.criteria_search(*_inputs(spark, root))


def period_search(spark: SparkSession, root: str) -> DataFrame:
    return search.period_search(*_inputs(spark, root))


def date_search(spark: SparkSession, root: str) -> DataFrame:
    return search.date_search(*_inputs(spark, root))


def important_search(spark: SparkSession, root: str) -> DataFrame:
    return search.important_search(*_inputs(spark, root))


def recent_messages(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return search.recent_messages(*_inputs(spark, root), n)


def semantic_search(spark: SparkSession, root: str) -> DataFrame:
    return search.semantic_search(*_inputs(spark, root))


def l2_search(spark: SparkSession, root: str) -> DataFrame:
    return search.l2_search(*_inputs(spark, root))


def stored_index_search(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The semantic search over the index stored as ``table``, where vectors stay in place; without a table, one is made of the exported index."""
    requests, index = _inputs(spark, root)
    if table is None:
        path = scratch_path(spark, "index-table")
        table = path.rsplit("/", 1)[-1].replace("-", "_")
        write_index_table(index, table, path)
    return search.semantic_search(requests, spark.table(table))


def hybrid_search(spark: SparkSession, root: str) -> DataFrame:
    return search.hybrid_search(*_inputs(spark, root))


def chat_retrieval(spark: SparkSession, root: str, unanswered_dir: str | None = None) -> DataFrame:
    """The hits of every request; requests that found nothing are written to ``unanswered_dir``."""
    requests, index = _inputs(spark, root)
    hits = retrieval.chat_retrieval(requests, index).checkpoint()
    retrieval.requests_without_hits(requests, hits).write.mode("overwrite").parquet(unanswered_dir or scratch_path(spark, "unanswered"))
    return hits


def request_hits_report(spark: SparkSession, root: str) -> DataFrame:
    """How often each retrieval strategy finds nothing, and how much it finds on average."""
    requests, index = _inputs(spark, root)
    return retrieval.hits_report(requests, retrieval.chat_retrieval(requests, index))


def chat_intent_retrieval(spark: SparkSession, root: str) -> DataFrame:
    return retrieval.chat_intent_retrieval(*_inputs(spark, root))


def select_result(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return retrieval.select_result(t.hit_selections, retrieval.chat_retrieval(*_inputs(spark, root)))
