"""Calendar and habit jobs against plain Python over the same tables, and small made-up cases."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from mailframe.operators import calendar, exports, habits, retrieval
from mailframe.plans import habit_jobs
from mailframe.plans.common import bronze
from mailframe.plans.common import tables as read_tables
from tests.conftest import data_dir

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def held(spark, root):
    """Meetings that take place, found without Spark's help."""
    latest = {}
    for row in read_tables(spark, root).calendar_changes.collect():
        if row["event_id"] not in latest or (row["changed_at"], row["change_id"]) > (latest[row["event_id"]]["changed_at"], latest[row["event_id"]]["change_id"]):
            latest[row["event_id"]] = row
    return [r for r in latest.values() if r["status"] != "cancelled" and r["starts_at"] and r["ends_at"] and r["ends_at"] > r["starts_at"]]


def test_conflicts_are_all_overlapping_pairs(spark, root, held):
    expected = set()
    for pair in combinations(held, 2):
        a, b = sorted(pair, key=lambda r: (r["starts_at"], r["event_id"]))
        if a["user_email"].lower() == b["user_email"].lower() and b["starts_at"] < a["ends_at"]:
            expected.add((a["user_email"].lower(), a["event_id"], b["event_id"], b["starts_at"], min(a["ends_at"], b["ends_at"])))
    found = habit_jobs.calendar_conflicts(spark, root).collect()
    assert expected and {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_moved_and_cancelled_meetings_withdraw_their_conflicts(spark, tmp_path):
    at = dt.datetime(2025, 3, 3, 9)
    columns = "change_id long, event_id string, user_email string, title string, starts_at timestamp, ends_at timestamp, location string, attendees array<string>, status string, changed_at timestamp"

    def run(number: int, *rows) -> set:
        data = [(number * 10 + k, event, "U@y.example", None, at + start * HOUR, at + (start + 1.5) * HOUR, None, None, status, at + number * HOUR) for k, (event, start, status) in enumerate(rows)]
        spark.createDataFrame(data, columns).write.mode("append").parquet(str(tmp_path / "calendar_changes.parquet"))
        return {(r["first_event_id"], r["second_event_id"]) for r in habit_jobs.calendar_conflicts(spark, str(tmp_path), str(tmp_path / "work")).collect()}

    assert run(1, ("a", 0, None), ("b", 1, "confirmed"), ("c", 2, None)) == {("a", "b"), ("b", "c")}
    assert run(2, ("c", 5, None)) == {("a", "b")}
    assert run(3, ("a", 0, "cancelled")) == set()


def test_day_load_counts_covered_time_once(spark):
    def meeting(event, start, end, place, *people):
        day = dt.datetime(2025, 3, 3)
        return event, "u@y.example", day + start * HOUR, day + end * HOUR, place, list(people)

    rows = [meeting("a", 9, 10, "Room 1", "X ", None), meeting("b", 9.5, 11, " room 1", "x"), meeting("c", 11, 12, "", "z"), meeting("d", 14, 15, None), meeting("e", 23, 25, "Hall")]
    held = spark.createDataFrame(rows, "event_id string, user_email string, starts_at timestamp, ends_at timestamp, location string, attendees array<string>")
    found = {r["date"].day: tuple(r)[2:] for r in calendar.day_load(held).collect()}
    assert found == {3: (5, 5.5, 5.0, 3.0, 2, 2, True), 4: (1, 1.0, 1.0, 1.0, 1, 0, False)}


def test_briefs_list_attendees_who_wrote_before_the_meeting(spark, root, held):
    mail = defaultdict(list)
    for row in bronze(spark, root).where("email_timestamp IS NOT NULL AND user_email IS NOT NULL").collect():
        sender = row["from"].rsplit("<", 1)[-1].split(">")[0] if "<" in row["from"] else row["from"]
        mail[row["user_email"].lower(), sender.strip(" ").lower()].append(row)
    expected = {}
    for m in held:
        owner = m["user_email"].lower()
        for person in {(p or "").strip(" ").lower() for p in m["attendees"] or []} - {"", owner}:
            near = [r for r in mail[owner, person] if m["starts_at"] - 72 * HOUR <= r["email_timestamp"] < m["starts_at"]]
            if near:
                last = max(r["email_timestamp"] for r in near)
                expected[m["event_id"], person] = (len(near), sum(r["is_important"] for r in near), last, min(r["subject"] for r in near if r["email_timestamp"] == last))
    found = {(r["event_id"], r["attendee"]): (r["mails"], r["important_mails"], r["last_mail_at"], r["last_subject"]) for r in habit_jobs.meeting_briefs(spark, root).collect()}
    assert expected and found == expected


def test_patterns_of_the_last_thirty_days(spark, root):
    end = dt.date(2025, 11, 1)
    mail, earlier = defaultdict(list), Counter()
    for row in bronze(spark, root).where("date IS NOT NULL").collect():
        if not {"SENT", "DRAFT"} & set(row["labels"] or []):
            age = (end - row["date"]).days
            if 1 <= age <= 30:
                mail[row["user_email"]].append(row)
            earlier[row["user_email"]] += 31 <= age <= 60
    found = {r["user_email"]: r for r in habit_jobs.mailbox_patterns(spark, root).collect()}
    assert mail and set(found) == set(mail)
    days = Counter((end - dt.timedelta(days=k)).weekday() for k in range(1, 31))
    for owner, rows in mail.items():
        got, n = found[owner], len(rows)
        by_day, by_hour = Counter(r["date"].weekday() for r in rows), Counter(r["email_timestamp"].hour for r in rows)
        means = [by_day[d] / days[d] for d in range(7)]
        peak = max(range(23), key=lambda h: by_hour[h] + by_hour[h + 1])
        domains = sorted(((-c, d) for d, c in Counter(r["sender_domain"] for r in rows if r["sender_domain"]).items()))[:3]
        assert (got["received"], got["weekday_means"], got["busiest_weekday"], got["peak_hour"]) == (n, pytest.approx(means), means.index(max(means)) + 1, peak)
        assert got["peak_percent"] == pytest.approx(100 * (by_hour[peak] + by_hour[peak + 1]) / n)
        assert (got["top_domains"], got["top_percents"]) == ([d for _, d in domains], pytest.approx([-100 * c / n for c, _ in domains]))
        assert got["change_percent"] == (pytest.approx(100 * (n - earlier[owner]) / earlier[owner]) if earlier[owner] else None)


def test_reply_times_match_a_plain_search(spark, root):
    talks = defaultdict(lambda: ([], []))
    for row in read_tables(spark, root).thread_messages.collect():
        labels = set(row["labels"] or [])
        if "SENT" in labels or not {"DRAFT", "SPAM"} & labels:
            talks[row["user_email"].lower(), row["thread_id"]]["SENT" in labels].append(row["sent_at"])
    waits, received, waiting = defaultdict(list), Counter(), Counter()
    for (owner, _), (got, own) in talks.items():
        received[owner] += len(got)
        waiting[owner] += bool(got) and (not own or max(got) > max(own))
        waits[owner] += [(min(later) - g) / HOUR for g in got if (later := [o for o in own if o > g])]
    paces = {owner: round(mean(w), 6) for owner, w in waits.items() if w}
    found = {r["user_email"]: r for r in habit_jobs.reply_times(spark, root).collect()}
    assert set(found) == {owner for owner, n in received.items() if n}
    for owner, row in found.items():
        own = waits[owner]
        assert (row["received"], row["answered"], row["waiting"]) == (received[owner], len(own), waiting[owner])
        assert row["median_hours"] == (pytest.approx(median(own)) if own else None)
        slower = 100 * sum(p > paces[owner] for p in paces.values()) / len(paces) if own else None
        assert row["faster_percent"] == (pytest.approx(slower) if own else None)


def test_a_mailbox_without_answers_has_no_pace(spark):
    rows = [("1", "t", "A@x.example", dt.datetime(2025, 1, 1), "b", None), ("2", "t", "a@x.example", dt.datetime(2025, 1, 1), "a", ["SENT"])]
    messages = spark.createDataFrame(rows, "message_id string, thread_id string, user_email string, sent_at timestamp, sender string, labels array<string>")
    assert tuple(habits.reply_times(messages).first()) == ("a@x.example", 1, 0, None, None, 0, None)


def test_hits_report_counts_requests_without_hits(spark):
    requests = spark.createDataFrame([(1, "HYBRID"), (2, "HYBRID"), (3, "GLOBAL_CONTEXT")], "request_id long, strategy string")
    hits = spark.createDataFrame([(1,), (1,), (1,)], "request_id long")
    assert {tuple(r) for r in retrieval.hits_report(requests, hits).collect()} == {("HYBRID", 2, 1, 50.0, 1.5), ("GLOBAL_CONTEXT", 1, 1, 100.0, 0.0)}


def test_newest_messages_skip_copies(spark):
    rows = [("u", "a", 3), ("u", "a", 3), ("u", "c", 2), ("u", "b", 2), ("u", "d", 1), ("v", "e", 1)]
    newest = exports.newest_messages(spark.createDataFrame(rows, "user_email string, id string, internalDate long"), 3)
    assert sorted((r["user_email"], r["rank"], r["id"]) for r in newest.collect()) == [("u", 1, "a"), ("u", 2, "b"), ("u", 3, "c"), ("v", 1, "e")]
    assert newest.where(F.col("rank") == 1).count() == 2
