"""Searches and parsing on rare input: empty vectors, far dates, text behind JSON, padded text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mailframe.operators.ingest import first_delivery, parse_messages, validate_topic
from mailframe.operators.layers import approx_domain_reach
from mailframe.operators.search import hybrid_search, l2_search, semantic_search
from mailframe.sources.lake import export_index_csv, import_index_csv

MAIL = (
    "email_id string, user_id string, sender string, receiver string, date timestamp, sender_domain string, is_important boolean, "
    "subject string, body string, subject_embedding array<float>, body_embedding array<float>"
)
REQUEST = "request_id long, user_id string, query_embedding array<float>, sender string, sender_domain string, from_date date, to_date date, is_important boolean"


@pytest.fixture(scope="module")
def index(spark):
    day = dt.datetime(2025, 10, 1, 9)
    return spark.createDataFrame(
        [
            ("m1", "u", "Ann@X.example", "u@y.example", day, "x.example", True, "s", "b", [1.0, 0.0], [1.0, 0.0]),
            ("m2", "u", "bob@x.example", "u@y.example", None, "x.example", False, "s", "b", [1.0, 0.0], [0.0, 1.0]),
            (" m3 ", "u", None, "u@y.example", day, None, False, " s", "b ", [], None),
        ],
        MAIL,
    )


def requests(spark, *rows):
    return spark.createDataFrame([(k, "u", *row) for k, row in enumerate(rows)], REQUEST)


def test_empty_query_vectors_score_zero(spark, index):
    asked = requests(spark, ([], None, None, None, None, None))
    assert {row["similarity"] for row in semantic_search(asked, index).collect()} == {0.0}
    assert hybrid_search(asked, index).count() == 0
    assert l2_search(asked, index).count() == 0


def test_hybrid_criteria_with_far_dates(spark, index):
    vector, far = [1.0, 0.0], dt.date(9999, 12, 31)
    asked = requests(
        spark,
        (vector, None, None, None, far, None),
        (vector, "ANN", "", dt.date(2025, 10, 1), dt.date(2025, 10, 1), True),
        (vector, None, "x.ex", None, None, False),
        (vector, None, None, dt.date(2300, 1, 1), None, None),
    )
    found = {(row["request_id"], row["email_id"]) for row in hybrid_search(asked, index).collect()}
    assert found == {(0, "m1"), (1, "m1"), (2, "m2")}


def test_text_behind_an_object_is_no_message(spark):
    good = '{"message_id":"1","subject":"s","sender":"a","recipient":"b","timestamp":"t","body":"x"}'
    values = [good, good + " junk", good + good, good + "," + good, "[]", "", None]
    topic = spark.createDataFrame([("t", 0, n, dt.datetime(2025, 1, 1), v) for n, v in enumerate(values)], "topic string, kafka_partition int, kafka_offset long, kafka_timestamp timestamp, value string")
    checked = {row["kafka_offset"]: row["error"] for row in validate_topic(topic).collect()}
    assert checked == {0: None, **{n: "Invalid JSON" for n in range(1, 7)}}
    first = first_delivery(parse_messages(topic))
    assert first.where("id = '1'").count() == 1 and first.where("id is null").count() == 6


def test_export_writes_one_line_per_row_and_reads_back_the_same(spark, index, tmp_path):
    texts = ['two\nlines\r\n, "quoted"', "back\\slash\\", "\\n \\\n\\r \\\\n", ",", "é\t"]
    rows = [(f"t{k}", "u", None, "r", dt.datetime(2025, 10, 1, 9, 0, 0, 5), "x", True, text, text, [0.1, -1e-7], [float(k)]) for k, text in enumerate(texts)]
    table = spark.createDataFrame(rows, MAIL)
    export_index_csv(table, str(tmp_path / "index"))
    files = len(list((tmp_path / "index").glob("*.csv")))
    assert spark.read.text(str(tmp_path / "index")).count() == len(texts) + files
    back = import_index_csv(spark, str(tmp_path / "index"), table.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, table.collect()))


def test_export_keeps_blanks(spark, index, tmp_path):
    export_index_csv(index, str(tmp_path / "index"))
    back = import_index_csv(spark, str(tmp_path / "index"), index.schema)
    row = back.where(F.trim("email_id") == "m3").first()
    assert (row["email_id"], row["subject"], row["body"]) == (" m3 ", " s", "b ")


def test_domain_reach_stays_within_tolerance(spark):
    groups = spark.range(400).select(F.col("id").alias("g")).join(spark.range(60).select(F.col("id").alias("n")))
    bronze = groups.select(F.lit(dt.date(2025, 1, 1)).alias("date"), F.concat("g", F.lit(".example")).alias("sender_domain"), F.concat("n", F.lit("-"), "g", F.lit("@a.example")).alias("from"))
    assert approx_domain_reach(bronze).where("abs(distinct_senders - 60) > 9").count() == 0
