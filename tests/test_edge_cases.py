"""Operators on small hand-built rows, including odd ones, with expected values worked out by hand.

All addresses, messages and payloads here are made up for the tests; some are
deliberately corrupted (broken base64, bytes that are not UTF-8, junk JSON).
"""

from __future__ import annotations

import base64
import datetime as dt

import pytest
from pyspark.sql import Row

from mailframe.functions.dates import as_timestamp_literal
from mailframe.operators import exports, ingest, quality
from mailframe.operators.search import hybrid_search, l2_search, semantic_search
from mailframe.sources.tables import PAYLOAD, SCHEMAS

AS_OF = dt.datetime(2024, 1, 25, 12, 0, 0)


def b64(text: bytes) -> str:
    return base64.urlsafe_b64encode(text).decode().rstrip("=")


def part(mime, data=None, headers=None, parts=None):
    return {"mimeType": mime, "headers": headers or [], "body": {"data": data}, "parts": parts}


def raw_frame(spark, payloads):
    rows = [("u@example.com", f"m{i}", None, ["INBOX"], 0, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, SCHEMAS["raw_messages"])


def test_header_pivot_last_match_wins_ignoring_case(spark):
    headers = [{"name": "Subject", "value": "a"}, {"name": "SUBJECT", "value": "b"}, {"name": "from", "value": " x "}]
    out = exports.header_pivot(raw_frame(spark, [part("text/plain", headers=headers)])).first()
    assert (out["subject"], out["from"], out["to"], out["date_header"]) == ("b", " x ", "", "")


@pytest.mark.parametrize(
    "header, expected",
    [
        ("Tue, 2 Jan 2024 03:04:05 +0100 (CET)", "2024-01-02T02:04:05Z"),
        ("2 Jan 2024 03:04", "2024-01-02T03:04:00Z"),
        ("Tue, 2 jan 2024 03:04:05 GMT", "2024-01-02T03:04:05Z"),
        ("not a date", "2024-01-25T12:00:00Z"),
        (None, "2024-01-25T12:00:00Z"),
    ],
)
def test_date_normalize(spark, header, expected):
    headers = [{"name": "Date", "value": header}] if header is not None else []
    out = exports.date_normalize(raw_frame(spark, [part("text/plain", headers=headers)]), as_timestamp_literal(AS_OF)).first()
    assert out["timestamp"] == expected


def test_plain_and_first_part_bodies(spark):
    html_then_plain = part("multipart/alternative", parts=[part("text/html", b64(b"<b>h</b>")), part("text/plain", b64(b"p"))])
    nested = part("multipart/mixed", parts=[part("multipart/related", parts=[part("text/plain", b64(b"deep"))])])
    padded = part("text/plain", "Pz8_Pg==")
    not_utf8 = part("text/plain", b64(b"\xff\xfe"))
    broken = part("multipart/mixed", parts=[part("text/plain", "!!not base64!!"), part("text/plain", b64(b"next"))])
    df = raw_frame(spark, [html_then_plain, nested, padded, not_utf8, broken])
    plain = [r["body"] for r in exports.body_plain(df).orderBy("id").collect()]
    first = [r["body"] for r in exports.body_first_part(df).orderBy("id").collect()]
    assert plain == ["p", "", "???>", "", ""]
    assert first == ["<b>h</b>", "deep", "???>", "��", "next"]


def test_body_clean_unescapes_once(spark):
    df = raw_frame(spark, [part("text/plain", b64("a\nb &amp;lt; &apos; &amp\r".encode()))])
    assert exports.body_clean(df).first()["body"] == "a b &lt; ' &\r"


def topic(spark, values):
    rows = [("emails-topic", 0, i, dt.datetime(2024, 1, 1, 0, 0, i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMAS["mail_stream"])


def test_validation_errors_in_field_order(spark):
    full = '"sender": "a@x.example", "recipient": "b@y.example", "timestamp": "2024-01-01T00:00:00Z", "body": "x"'
    values = [
        '{"subject": "", "body": null}',
        '{"subject": " ", ' + full + "}",
        '{"subject": 0, ' + full + "}",
        '{"subject": "0", ' + full + "}",
        '{"subject": [], ' + full + "}",
        '{"subject": false, ' + full + "}",
        '{"subject": {}, ' + full + "}",
        ' {"subject": "a", ' + full + "} \n",
        '{"subject": "a", ' + full + "}] junk",
        '{"subject": "a", ' + full + "}, 1] junk",
        '{"subject": "a", ' + full + '} "',
        '{"subject": "a", ' + full + "}, {}",
        "ping",
        "[]",
        None,
        "{}",
    ]
    errors = [r["error"] for r in ingest.validate_topic(topic(spark, values)).orderBy("kafka_offset").collect()]
    assert errors == [
        "Missing or empty field: subject",
        *[None] * 7,
        *["Invalid JSON"] * 4,
        "Invalid JSON",
        "Invalid JSON",
        "Invalid JSON",
        "Missing or empty field: subject",
    ]


def test_parsed_columns_domain_flags_owner(spark):
    values = [
        '{"message_id": "1", "sender": "Ann <A@X.example>", "recipient": "Bo <BO@Example.com>, c@example.com", "labels": ["SPAM", "IMPORTANT"], "body": "h\\u00e9", "timestamp": "2024-01-02 03:04:05.5+01:00"}',
        '{"message_id": 17, "sender": "mailer-daemon", "recipient": "undisclosed", "labels": ["STARRED"], "timestamp": "junk"}',
        '{"message_id": "3", "labels": null}',
    ]
    parsed = ingest.parse_messages(topic(spark, values))
    rows = ingest.with_owner_address(ingest.label_flags(ingest.domain_and_length(ingest.time_columns(parsed)))).orderBy("kafka_offset").collect()
    assert [r["id"] for r in rows] == ["1", "17", "3"]
    assert [r["sender_domain"] for r in rows] == ["x.example", None, None]
    assert [r["email_length"] for r in rows] == [2, None, None]
    assert [(r["is_spam"], r["is_important"]) for r in rows] == [(True, False), (False, True), (False, False)]
    assert [r["owner_address"] for r in rows] == ["bo@example.com", "", ""]
    assert rows[0]["email_timestamp"] == dt.datetime(2024, 1, 2, 2, 4, 5, 500000)
    assert rows[1]["email_timestamp"] is None


def test_first_delivery_keeps_earliest_copy_and_all_null_ids(spark):
    values = ['{"message_id": "a", "subject": "late"}', '{"message_id": "a", "subject": "early"}', '{"subject": "n1"}', '{"subject": "n2"}']
    rows = [
        ("t", 0, 5, dt.datetime(2024, 1, 2), values[0]),
        ("t", 1, 1, dt.datetime(2024, 1, 1), values[1]),
        ("t", 0, 6, dt.datetime(2024, 1, 3), values[2]),
        ("t", 0, 7, dt.datetime(2024, 1, 3), values[3]),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["mail_stream"])
    out = sorted(r["subject"] for r in ingest.first_delivery(ingest.parse_messages(df)).collect())
    assert out == ["early", "n1", "n2"]


def bronze_rows(spark, rows):
    schema = "id string, `from` string, subject string, email_timestamp timestamp"
    return spark.createDataFrame(rows, schema)


def test_quality_report_scores(spark):
    as_of = as_timestamp_literal(AS_OF)
    two = bronze_rows(spark, [("1", "a@x.example", "", AS_OF - dt.timedelta(hours=60)), ("2", "Ann <a@x.example>", "s", AS_OF)])
    report = quality.quality_report(two, as_of).first()
    assert report["completeness"] == 87.5
    assert report["freshness"] == 76.0
    assert report["accuracy"] == 50.0
    four = bronze_rows(spark, [("1", "a@x.example", "s", None), ("2", "Ann <a@x.example>", "s", None), ("3", "a@x", "s", None), ("4", None, "s", None)])
    report = quality.quality_report(four, as_of).first()
    assert report["accuracy"] == 25.0 and report["freshness"] == 0.0
    empty = quality.quality_report(bronze_rows(spark, []), as_of).first()
    assert (empty["total_records"], empty["completeness"], empty["accuracy"], empty["status"]) == (0, 0.0, 0.0, "WARNING")


HIT_SCHEMA = "request_id bigint, rank int, email_id string, sender string, subject string, date timestamp, similarity double"


def vector_inputs(spark, subject, body, query, **criteria):
    index = spark.createDataFrame(
        [Row(email_id="e1", user_id="u", sender="a@x.example", receiver="u@example.com", date=AS_OF, sender_domain="x.example",
             is_important=True, subject="s", body="b", subject_embedding=subject, body_embedding=body)],
        SCHEMAS["mail_index"],
    )
    req = {"request_id": 1, "user_id": "u", "query_embedding": query, "sender": None, "sender_domain": None,
           "from_date": None, "to_date": None, "is_important": None}
    req.update(criteria)
    requests = spark.createDataFrame(
        [Row(**req)],
        "request_id bigint, user_id string, query_embedding array<float>, sender string, sender_domain string, "
        "from_date date, to_date date, is_important boolean",
    )
    return requests, index


def test_weighted_cosine_and_distance(spark):
    requests, index = vector_inputs(spark, [1.0, 0.0], [0.0, 1.0], [1.0, 0.0])
    assert semantic_search(requests, index).first()["similarity"] == pytest.approx(0.3)
    assert l2_search(requests, index).first()["similarity"] == -0.414


def test_hybrid_drops_zero_scores_and_applies_criteria(spark):
    requests, index = vector_inputs(spark, [0.0, 0.0], [0.0, 0.0], [1.0, 0.0])
    assert hybrid_search(requests, index).count() == 0
    requests, index = vector_inputs(spark, [1.0, 0.0], [1.0, 0.0], [1.0, 0.0], sender="A@X")
    assert hybrid_search(requests, index).count() == 1
    requests, index = vector_inputs(spark, [1.0, 0.0], [1.0, 0.0], [1.0, 0.0], sender="a%x")
    assert hybrid_search(requests, index).count() == 0


def test_unequal_vector_lengths_are_an_error(spark):
    requests, index = vector_inputs(spark, [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [1.0, 0.0])
    with pytest.raises(Exception):
        semantic_search(requests, index).collect()


def test_payload_schema_has_four_levels():
    level, depth = PAYLOAD, 1
    while "parts" in level.fieldNames():
        level, depth = level["parts"].dataType.elementType, depth + 1
    assert depth == 4
