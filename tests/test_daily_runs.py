"""Streams over several runs: validation, seen ids, gold by changed date, and the export ledger. All mail is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from mailframe.operators.layers import gold_daily_summary
from mailframe.plans import export_jobs


def record(offset: int, arrived: int, mid: str | None, day: int, sender: str = "a@x.example", **changes) -> tuple:
    fields = {"message_id": mid, "user_email": "u@y.example", "subject": "s", "sender": sender, "recipient": "u@y.example", "timestamp": f"2025-10-{day:02d}T10:00:00Z", "body": "text"}
    return ("t", 0, offset, dt.datetime(2025, 10, arrived, 12), json.dumps(fields | changes))


RUNS = [
    [record(0, 1, "a", 1), record(1, 1, "b", 2), record(2, 1, "a", 1), record(3, 1, None, 1), record(4, 1, "bad", 1, subject="")],
    [record(5, 2, "b", 2), record(6, 2, "c", 2, "z@z.example"), record(7, 3, "d", 2, "z@z.example"), record(8, 3, "e", 9), ("t", 0, 9, dt.datetime(2025, 10, 3), "ping")],
    [record(10, 4, "f", 1)],
]


def test_a_second_export_run_publishes_nothing(spark, tmp_path):
    from tests.conftest import data_dir

    folders = {"topic_dir": str(tmp_path / "topic"), "ledger_dir": str(tmp_path / "ledger")}
    assert export_jobs.mailbox_export_ingest(spark, data_dir("sf0.01"), **folders).count() > 0
    assert export_jobs.mailbox_export_ingest(spark, data_dir("sf0.01"), **folders).count() == 0
