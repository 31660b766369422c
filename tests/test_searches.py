"""Searches by criteria and time over hand-built mail, compared with a plain search in Python."""

from __future__ import annotations

import datetime as dt

import pytest

from mailframe.operators import search

MAIL = "email_id string, user_id string, sender string, sender_domain string, date timestamp, is_important boolean, subject string"
REQUESTS = (
    "request_id string, user_id string, strategy string, intent string, period string, specific_date string, asked_at timestamp,"
    " sender string, sender_domain string, from_date date, to_date date, is_important boolean"
)
NOW = dt.datetime(2025, 10, 20, 12)


def rows_of_mail():
    """Made-up mail of two users: several a day, equal instants, no dates, no owner."""
    rows = []
    for n in range(60):
        date = None if n % 11 == 0 else NOW - dt.timedelta(hours=7 * (n // 2))
        important = None if n % 7 == 0 else n % 3 == 0
        rows.append((f"m{n:02d}", "big" if n % 5 else "small", f"Ann{n % 4}@X.example", "x.example" if n % 4 else None, date, important, f"s{n}"))
    return [*rows, ("lost", None, "Ann1@X.example", "x.example", NOW, True, "no owner")]


@pytest.fixture(scope="module")
def index(spark):
    return spark.createDataFrame(rows_of_mail(), MAIL)


def request(name, user="big", **given):
    fields = {"request_id": name, "user_id": user, "asked_at": NOW} | given
    return tuple(fields.get(part.split()[0]) for part in REQUESTS.split(","))


def found(hits):
    ranked = {}
    for row in sorted(hits.collect(), key=lambda r: (r["request_id"], r["rank"])):
        own = ranked.setdefault(row["request_id"], [])
        own.append(row["email_id"])
        assert row["rank"] == len(own)
    return ranked


def expected(user, keep):
    own = [r for r in rows_of_mail() if r[1] == user and keep(r)]
    return [r[0] for r in sorted(own, key=lambda r: (r[4] is None, -(r[4] or NOW).timestamp(), r[0]))]


def test_criteria_search_ranks_all_matches(spark, index):
    requests = spark.createDataFrame(
        [
            request("all", strategy="FILTER_FIRST"),
            request("sender", strategy="HYBRID", sender="ANN1", sender_domain=""),
            request("dates", strategy="HYBRID", from_date=dt.date(2025, 10, 15), to_date=dt.date(2025, 10, 18)),
            request("plain", "small", strategy="FILTER_FIRST", is_important=False),
            request("other", strategy="SEMANTIC"),
            request("nobody", "none", strategy="HYBRID"),
        ],
        REQUESTS,
    )
    assert found(search.criteria_search(requests, index)) == {
        "all": expected("big", lambda r: True),
        "sender": expected("big", lambda r: "ann1" in r[2].lower()),
        "dates": expected("big", lambda r: r[4] and dt.date(2025, 10, 15) <= r[4].date() <= dt.date(2025, 10, 18)),
        "plain": expected("small", lambda r: r[5] is False),
    }


@pytest.mark.parametrize("limit", [None, 3])
def test_important_search_is_newest_first(spark, index, limit):
    requests = spark.createDataFrame([request("a", intent="IMPORTANT"), request("b", "small", intent="IMPORTANT"), request("c", intent="TIME")], REQUESTS)
    assert found(search.important_search(requests, index, limit)) == {"a": expected("big", lambda r: r[5])[:limit], "b": expected("small", lambda r: r[5])[:limit]}


def test_period_and_date_searches(spark, index):
    requests = spark.createDataFrame(
        [
            request("today", period="today"),
            request("yesterday", period="yesterday"),
            request("week", period="last_week"),
            request("day", specific_date="2025-10-17"),
            request("none", period="someday", specific_date="soon"),
        ],
        REQUESTS,
    )
    day = NOW.replace(hour=0)
    assert found(search.period_search(requests, index)) == {
        "today": expected("big", lambda r: r[4] and r[4] >= day),
        "yesterday": expected("big", lambda r: r[4] and day - dt.timedelta(days=1) <= r[4] < day),
        "week": expected("big", lambda r: r[4] and NOW - dt.timedelta(days=7) <= r[4] <= NOW),
    }
    assert found(search.date_search(requests, index)) == {"day": expected("big", lambda r: r[4] and r[4].date() == dt.date(2025, 10, 17))}


def test_criteria_matches_are_never_shuffled(spark, index, capsys):
    search.criteria_search(spark.createDataFrame([request("all", strategy="FILTER_FIRST")], REQUESTS), index).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan[: plan.index("Generate posexplode")]
