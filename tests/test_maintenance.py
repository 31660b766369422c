"""Upkeep of stored tables: compacting bronze, indexing new mail from a stream, repairing the index."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from mailframe.operators.index import repair_index
from mailframe.sources.tables import SCHEMAS


# Made-up messages for the test: (id, day of October, subject).
def land(spark, folder, mails, first_offset=0):
    rows = []
    for n, (mid, day, subject) in enumerate(mails, first_offset):
        fields = {"message_id": mid, "user_email": "u@y.example", "subject": subject, "sender": "Ann <ann@x.example>", "recipient": "u@y.example", "timestamp": f"2025-10-{day:02d}T10:00:00Z", "body": "text", "labels": ["INBOX"]}
        rows.append(("t", 0, n, dt.datetime(2025, 10, 1), json.dumps(fields)))
    spark.createDataFrame(rows, SCHEMAS["mail_stream"]).write.mode("overwrite").parquet(folder)


def test_index_repair_fills_owners_and_domains(spark):
    columns = "email_id string, user_id string, sender string, receiver string, sender_domain string, body_embedding array<float>"
    index = spark.createDataFrame(
        [
            ("kept", "u9", "a@x.example", "u@y.example", "x.example", [1.0]),
            ("delivered", None, "Ann <ann@X.example >", "v@y.example", "X.example >", [2.0]),
            ("received", None, "nobody", " V@y.example ", "old", None),
            ("unknown", None, None, None, None, [3.0]),
            ("empty", "u9", "a@>b@c", "u", "stored", [4.0]),
        ],
        columns,
    )
    bronze = spark.createDataFrame([("delivered", "U@y.example"), ("received", "gone@y.example"), (None, "u@y.example")], "id string, user_email string")
    boxes = spark.createDataFrame([("u2", "u@y.example"), ("u1", "U@Y.example"), ("u3", "v@y.example")], "user_id string, email string")
    repaired = repair_index(index, bronze, boxes)
    assert {r["email_id"]: (r["user_id"], r["sender_domain"], r["body_embedding"], r["repaired"]) for r in repaired.collect()} == {
        "kept": ("u9", "x.example", [1.0], False),
        "delivered": ("u1", "x.example", [2.0], True),
        "received": ("u3", "old", None, True),
        "unknown": (None, None, [3.0], False),
        "empty": ("u9", "stored", [4.0], False),
    }
    assert repair_index(repaired.drop("repaired"), bronze, boxes).where("repaired").isEmpty()
