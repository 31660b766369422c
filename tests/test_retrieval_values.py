"""Requests routed to their searches, and models called by jobs, on hand-built tables. All requests and mail are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from mailframe.operators import retrieval
from mailframe.operators.requests import request_normalize
from mailframe.plans import report_jobs
from mailframe.sources.tables import SCHEMAS

NOW = dt.datetime(2025, 10, 20, 12)


def request(number, user="u", strategy=None, criteria=None, route=None, vector=(1.0, 0.0)):
    return (number, user, NOW, "question", strategy, criteria, json.dumps(route) if isinstance(route, dict) else route, list(vector) if vector else None)


@pytest.fixture(scope="module")
def index(spark):
    """Twelve mails of one user, an hour apart and ever farther from the vector (1, 0); every fourth is important."""
    mail = [(f"m{n:02d}", "u", f"s{n % 3}@x.example", "u@y.example", NOW - dt.timedelta(hours=4 * n), "x.example", n % 4 == 0, f"t{n}", "b", [1.0, float(n)], [1.0, float(n)]) for n in range(12)]
    return spark.createDataFrame([*mail, ("other", "v", "s0@x.example", "v@y.example", NOW, "x.example", True, "t", "b", [1.0, 0.0], [1.0, 0.0])], SCHEMAS["mail_index"])


def lists(hits):
    found = {}
    for row in hits.orderBy("request_id", "rank").collect():
        found.setdefault(row["request_id"], []).append(row["email_id"])
        assert row["rank"] == len(found[row["request_id"]])
    return found


def names(*numbers):
    return [f"m{n:02d}" for n in numbers]


def test_requests_are_typed_or_fall_back_to_defaults(spark):
    full = '```json\n{"sender": "Ann", "senderDomain": null, "fromDate": "2025-10-01", "isImportant": true}\n```'
    asked = [
        request(1, strategy=" HYBRID\n", criteria=full, route={"intent": "TEMPORAL", "period": "today"}),
        request(2, strategy="hybrid", criteria='{"sender": "Ann", "folder": "x"}', route={"period": "today"}),
        request(3, criteria='{"toDate": "2025-02-30"}', route='{"intent": "TEMPORAL"}] more'),
        request(4, criteria='{"isImportant": "true"}', route="[]"),
        request(5, criteria='{"sender": "Ann"}] more', route={"intent": None, "specific_date": "soon"}),
        request(6, criteria="{}"),
    ]
    found = request_normalize(spark.createDataFrame(asked, SCHEMAS["chat_requests"])).drop("user_id", "asked_at").orderBy("request_id")
    nothing = (None,) * 5
    assert [tuple(row) for row in found.collect()] == [
        (1, "HYBRID", "Ann", None, dt.date(2025, 10, 1), None, True, "TEMPORAL", "today", None),
        *((n, "SEMANTIC_FIRST", *nothing, "SEMANTIC", None, None) for n in (2, 3, 4)),
        (5, "SEMANTIC_FIRST", *nothing, None, None, "soon"),
        (6, "SEMANTIC_FIRST", *nothing, "SEMANTIC", None, None),
    ]


def test_each_strategy_uses_its_own_search(spark, index):
    asked = [
        request(1, strategy="FILTER_FIRST", criteria='{"sender": "S1@"}', vector=None),
        request(2, strategy="SEMANTIC_FIRST", criteria='{"sender": "S1@"}'),
        request(3, strategy="HYBRID", criteria='{"isImportant": true}'),
        request(4, strategy="GLOBAL_CONTEXT", vector=None),
        request(5, strategy="SEMANTIC_FIRST", vector=None),
        request(6, user="nobody", strategy="GLOBAL_CONTEXT"),
    ]
    requests = request_normalize(spark.createDataFrame(asked, SCHEMAS["chat_requests"]), "query_embedding")
    hits = retrieval.chat_retrieval(requests, index)
    assert lists(hits) == {1: names(1, 4, 7, 10), 2: names(0, 1, 2, 3, 4), 3: names(0, 4, 8), 4: names(*range(12))}
    similar = {(r["request_id"], r["email_id"]): r["similarity"] for r in hits.collect()}
    assert (similar[1, "m01"], similar[4, "m05"]) == (0.0, 1.0) and similar[2, "m01"] == pytest.approx(0.5**0.5)
    assert sorted(r["request_id"] for r in retrieval.requests_without_hits(requests, hits).collect()) == [5, 6]


def test_each_intent_uses_its_own_search(spark, index):
    asked = [
        request(1, route={"intent": "IMPORTANT"}),
        request(2, route={"intent": "SPECIFIC_DATE", "specific_date": "2025-10-19"}),
        request(3, route={"intent": "TEMPORAL", "period": "today"}),
        request(4),
        request(5, route={"intent": "HYBRID", "period": "today", "specific_date": "2025-10-19"}),
        request(6, route={"intent": "SPECIFIC_DATE"}),
        request(7, route={"intent": "HYBRID", "period": "last_week"}),
        request(8, route={"intent": "TEMPORAL", "period": "someday"}),
    ]
    requests = request_normalize(spark.createDataFrame(asked, SCHEMAS["chat_requests"]), "query_embedding")
    nearest = names(0, 1, 2, 3, 4)
    assert lists(retrieval.chat_intent_retrieval(requests, index)) == {
        1: names(0, 4, 8), 2: names(4, 5, 6, 7, 8, 9), 3: names(0, 1, 2, 3), 4: nearest, 5: names(0, 1, 2, 3) + nearest, 6: nearest, 7: names(*range(10)),
    }


@pytest.fixture
def folder(spark, index, tmp_path):
    """Tables with three deliveries of two mails, one of them indexed, and one question."""
    def value(name, body):
        return json.dumps({"message_id": name, "subject": "s " + name, "sender": "a@x.example", "recipient": "u@y.example", "timestamp": "2025-10-20T09:00:00Z", "body": body, "labels": []})

    topic = [("t", 0, n, NOW, v) for n, v in enumerate([value("m00", "held"), value("new", "one two three four five"), value("new", "again")])]
    tables = {"mail_stream": topic, "chat_requests": [request(1)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    index.write.parquet(str(tmp_path / "mail_index.parquet"))
    return tmp_path


def test_only_new_mail_and_questions_are_embedded(spark, folder):
    log = folder / "texts"
    log.mkdir()

    def embed(texts):
        import uuid

        (log / uuid.uuid4().hex).write_text("\n".join(texts))
        return [[float(len(text))] for text in texts]

    found = report_jobs.embed_fields(spark, str(folder), embed).collect()
    assert sorted(map(tuple, found)) == [
        ("mail", "new", "body", [23.0]), ("mail", "new", "subject", [5.0]), ("request", "1", "question", [8.0]),
    ]
    given = [line for file in log.iterdir() for line in file.read_text().splitlines()]
    assert sorted(given) == ["one two three four five", "question", "s new"]


def test_chunk_vectors_are_averaged_unweighted(spark, folder):
    found = report_jobs.embed_chunked(spark, str(folder), lambda texts: [[float(len(text.split()))] for text in texts], chunk_tokens=2)
    assert {row["id"]: (row["n_chunks"], row["embedding"]) for row in found.collect()} == {"m00": (1, [1.0]), "new": (3, [pytest.approx(5 / 3)])}
