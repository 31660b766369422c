"""Dashboards, exports and index upkeep on hand-built mail, with expected values worked out by hand. All mail is made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from mailframe.functions.dates import as_timestamp_literal
from mailframe.operators import exports, late_data, sync
from mailframe.operators import index as index_rows
from mailframe.sources import lake
from mailframe.sources.tables import SCHEMAS

# A Wednesday.
NOW = dt.datetime(2024, 1, 24, 12)


def rows(df, *order):
    return [tuple(row) for row in df.orderBy(*order).collect()]


def message(user, name, sender, received, labels=("INBOX",)):
    headers = [{"name": "from", "value": "other@x.example"}] + ([{"name": "From", "value": sender}] if sender else [])
    payload = {"mimeType": "text/plain", "headers": headers, "body": {"data": None}, "parts": None}
    millis = int(received.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return (user, name, None, list(labels) if labels is not None else None, millis, payload)


@pytest.fixture(scope="module")
def boxes(spark):
    return spark.createDataFrame(
        [("u1", "Ann@Example.com", True, NOW - dt.timedelta(days=1)), ("u2", "bo@example.com", True, None), ("u3", "cy@example.com", False, None)], SCHEMAS["mailboxes"]
    )


@pytest.fixture(scope="module")
def raw(spark):
    """Ann's week: five on Monday, two today, one tomorrow, one last Sunday; a message is exported twice."""
    monday, ann = dt.datetime(2024, 1, 22, 8), "ann@EXAMPLE.com"
    mail = [message(ann, f"m{n}", "Shop <News@shop.example>" if n < 3 else "me@google.example", monday) for n in range(5)]
    mail += [mail[0], message(ann, "t1", "zoe@a.example", NOW, ["INBOX", "UNREAD"]), message(ann, "t2", None, NOW, ["INBOX", "IMPORTANT"])]
    mail += [message(ann, "later", "zoe@a.example", NOW + dt.timedelta(days=1)), message(ann, "before", "zoe@a.example", monday - dt.timedelta(days=1))]
    mail += [message(ann, "sent", "ann@example.com", NOW, ["SENT"]), message(ann, "draft", None, monday, ["DRAFT"]), message(ann, "bare", None, NOW, None)]
    return spark.createDataFrame(mail, SCHEMAS["raw_messages"])


def test_only_connected_mailboxes_with_newer_mail_are_stale(boxes, raw):
    checked = sync.sync_check(boxes, raw, as_timestamp_literal(NOW))
    assert [(r["user_id"], r["stale"], r["new_last_sync"]) for r in checked.orderBy("user_id").collect()] == [("u1", True, NOW), ("u2", True, NOW), ("u3", False, None)]
    again = sync.sync_check(sync.new_snapshot(checked), raw.where("id != 'later'"), as_timestamp_literal(NOW + dt.timedelta(days=1)))
    assert [(r["user_id"], r["stale"], r["new_last_sync"]) for r in again.orderBy("user_id").collect()] == [("u1", False, NOW), ("u2", False, NOW), ("u3", False, None)]


def test_export_selection_caps_before_it_looks_at_the_ledger(spark):
    mail = [message(user, f"m{n}", None, NOW - dt.timedelta(hours=10 * n)) for user in ("new", "known") for n in range(6)]
    mail += [mail[0], message("new", "future", None, NOW + dt.timedelta(hours=1)), message("known", "edge", None, NOW - dt.timedelta(hours=24))]
    ledger = spark.createDataFrame([("known", "m0", NOW), ("other", "m1", NOW)], SCHEMAS["ingest_ledger"])
    chosen = exports.export_selection(spark.createDataFrame(mail, SCHEMAS["raw_messages"]), ledger, as_timestamp_literal(NOW), cap=4)
    assert rows(chosen.select("user_email", "id"), "user_email", "id") == [("known", "m1"), ("known", "m2"), *(("new", f"m{n}") for n in range(4))]
    one = exports.export_selection(spark.createDataFrame(mail, SCHEMAS["raw_messages"]), ledger, as_timestamp_literal(NOW), cap=1)
    assert rows(one.select("user_email", "id"), "user_email") == [("new", "m0")]


def test_topic_values_read_back_as_the_records(spark):
    records = [("1", "u", 'a "b"\n', "é", "", "2024-01-01T00:00:00Z", None, ["x", "y"]), ("2", "u", " ", "", "", "t", "\\", None)]
    names = exports.TOPIC_RECORD_FIELDS
    table = spark.createDataFrame(records, ", ".join(f"{name} {'array<string>' if name == 'labels' else 'string'}" for name in names))
    values = [json.loads(row["value"]) for row in exports.topic_values(table).orderBy("message_id").collect()]
    assert values == [dict(zip(names, record)) for record in records]


BRONZE = (
    "id string, `from` string, `to` string, subject string, body string, email_timestamp timestamp, sender_domain string, is_important boolean, "
    "user_email string, date date"
)


@pytest.fixture(scope="module")
def bronze(spark):
    def mail(name, user="ann@example.com", sender="Ann <a@x.example> <b@x.example>", at=NOW, text="t"):
        return (name, sender, " u@y.example ", text, text, at, "x.example", True, user, at.date() if at else None)

    early = NOW - dt.timedelta(days=1)
    return spark.createDataFrame(
        [mail("1", text="é" * 10_001), mail("2", text=None), mail(None), mail("3", sender="late"), mail("3", sender="b", at=early), mail("3", sender="a", at=early), mail("4", "BO@example.com", None, None)],
        BRONZE,
    )


def test_index_rows_hold_addresses_and_cut_text(bronze):
    found = index_rows.index_projection(bronze)
    assert found.count() == 6
    first, second = found.where("email_id < '3'").orderBy("email_id").collect()
    assert (first["sender"], first["receiver"], first["date"], first["subject"], first["body"]) == ("a@x.example", "u@y.example", NOW, "é" * 10_000, "é" * 10_000)
    assert (second["subject"], second["body"]) == ("", "")
    assert found.where("email_id = '4'").first()["sender"] is None


def test_unindexed_mail_is_listed_once_and_never_again(spark, bronze):
    held = spark.createDataFrame([("1",), ("3 ",)], "email_id string")
    found = index_rows.unindexed_messages(bronze, held)
    assert rows(found, "id") == [("2", "ann@example.com", NOW), ("3", "ann@example.com", NOW - dt.timedelta(days=1)), ("4", "BO@example.com", None)]
    assert index_rows.unindexed_messages(bronze, held.union(found.select("id"))).isEmpty()


def test_every_mailbox_with_the_address_owns_the_mail(spark, bronze, boxes):
    shared = boxes.union(spark.createDataFrame([("u4", "BO@EXAMPLE.com", True, None)], SCHEMAS["mailboxes"]))
    found = index_rows.attach_user(bronze.where("id IN ('1', '4')"), shared)
    assert rows(found, "id", "user_id") == [
        ("1", "ann@example.com", "u1", "Ann@Example.com"), ("4", "BO@example.com", "u2", "bo@example.com"), ("4", "BO@example.com", "u4", "BO@EXAMPLE.com"),
    ]


def test_index_lookup_ignores_repeated_ids(spark):
    index = spark.createDataFrame([(name, "u", NOW, "s", "t", True) for name in ("a", "b", "A")], "email_id string, user_id string, date timestamp, sender string, subject string, is_important boolean")
    wanted = spark.createDataFrame([("a",), ("a",), (None,), ("c",)], "email_id string")
    assert rows(index_rows.index_lookup(index, wanted), "email_id") == [("a", "u", NOW, "s", "t", True)]


def test_a_mailbox_reads_only_its_own_partitions(spark, bronze, tmp_path, capsys):
    lake.write_bronze(bronze, str(tmp_path / "bronze"))
    assert lake.read_bronze(spark, str(tmp_path / "bronze")).count() == 7
    own = lake.read_bronze(spark, str(tmp_path / "bronze"), " Ann@example.com ")
    assert sorted(str(row["id"]) for row in own.collect()) == ["1", "2", "3", "3", "3", "None"]
    own.explain("formatted")
    filters = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PartitionFilters")]
    assert filters and all("user_email" in line and "ann@example.com" in line for line in filters)


def test_late_rows_are_those_at_or_below_the_earlier_maximum(spark):
    def at(day, hour, second=0):
        return dt.datetime(2024, 1, day, hour, 0, second)

    mail = [("first", at(1, 9), at(1, 10)), ("top", at(1, 12), at(1, 12)), ("late", at(1, 11), at(2, 1)), ("edge", at(1, 11) + dt.timedelta(minutes=59, seconds=55), at(2, 1)), ("kept", at(1, 11) + dt.timedelta(minutes=59, seconds=56), at(2, 1)), ("timeless", None, at(2, 1)), ("old", at(1, 1), at(3, 1))]
    bronze = spark.createDataFrame(mail, "id string, email_timestamp timestamp, kafka_timestamp timestamp")
    dropped = late_data.watermark_drops(bronze)
    assert sorted((r["id"], r["batch_date"].day) for r in dropped.collect()) == [("edge", 2), ("late", 2), ("old", 3)]
    assert {r["watermark"] for r in dropped.collect()} == {at(1, 12) - dt.timedelta(seconds=5)}
    assert rows(late_data.drops_per_batch(dropped), "batch_date") == [(dt.date(2024, 1, 2), 2), (dt.date(2024, 1, 3), 1)]
