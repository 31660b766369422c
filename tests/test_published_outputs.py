"""Jobs that write tables: what they publish is read back."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from mailframe.plans import ingest_jobs, lake_jobs

TOPIC = "topic string, kafka_partition int, kafka_offset long, kafka_timestamp timestamp, value string"


def write_topic(spark, folder, values, at):
    rows = [("t", 0, n, at, value) for n, value in enumerate(values)]
    spark.createDataFrame(rows, TOPIC).write.mode("overwrite").parquet(f"{folder}/mail_stream.parquet")


def mail(number: int, at: str, **changes) -> str:
    """A made-up message."""
    fields = {"message_id": f"m{number}", "user_email": "u@y.example", "subject": "s", "sender": "a@x.example", "recipient": "u@y.example", "timestamp": at, "body": "text", "labels": ["INBOX"]}
    return json.dumps(fields | changes)


def test_validation_publishes_valid_values_and_rejects(spark, tmp_path):
    good = mail(1, "2025-10-30T10:00:00Z")
    write_topic(spark, tmp_path, [good, "ping", mail(2, "", subject="")], dt.datetime(2025, 10, 30))
    out = str(tmp_path / "out")
    assert ingest_jobs.topic_validation(spark, str(tmp_path), out).count() == 3
    assert [row["value"] for row in spark.read.parquet(f"{out}/processed").collect()] == [good]
    assert {row["error"] for row in spark.read.parquet(f"{out}/rejects").collect()} == {"Invalid JSON", "Missing or empty field: subject"}
    assert {row["error"]: row["records"] for row in spark.read.parquet(f"{out}/counts").collect()}[None] == 1


@pytest.mark.parametrize(("sent", "status"), [("2025-10-30T10:00:00Z", "PASS"), ("2025-09-01T10:00:00Z", None)])
def test_gold_is_written_only_if_the_gate_passes(spark, tmp_path, sent, status):
    write_topic(spark, tmp_path, [mail(n, sent) for n in range(5)], dt.datetime(2025, 10, 30))
    gold = str(tmp_path / "gold")
    summary = lake_jobs.gold_daily_summary(spark, str(tmp_path), dt.datetime(2025, 10, 30, 12), gold).first()
    assert (summary["total_emails"], summary["domain_counts"], summary["busiest_hour"]) == (5, "x.example:5", 10)
    assert (spark.read.parquet(f"{gold}/_quality").first()["status"] == "PASS") == (status == "PASS")
    assert any(path.name.startswith("date=") for path in (tmp_path / "gold").iterdir()) == (status == "PASS")
