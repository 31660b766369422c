"""Reports over ranked hits, with expected values worked out by hand. All mail and chat turns are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from mailframe.operators import  retrieval

NOW = dt.datetime(2025, 10, 20, 12)
HIT = "request_id long, rank int, email_id string, sender string, subject string, date timestamp, similarity double"
MAIL = "email_id string, user_id string, sender string, subject string, body string, date timestamp, is_important boolean"


def rows(df, *order):
    return [tuple(row) for row in df.orderBy(*order).collect()]


def by_words(texts):
    """Model whose answer is the text's first word; it fails for a whole batch if one text says so."""
    if any("broken" in text for text in texts):
        raise RuntimeError("no answer")
    return [(text.split(" ")[0], 0.75) for text in texts]


@pytest.fixture(scope="module")
def hits(spark):
    """Request 1 has seven hits of three senders, the null sender among them; request 2 has one."""
    senders = ["bo", "ann", None, "ann", None, "ann", None]
    subjects = ["lunch", "Critical issue " + "x" * 60, None, "ASAP", "hello", "urgent", "deadline"]
    listed = [(1, n + 1, f"m{n + 1}", senders[n], subjects[n], NOW - dt.timedelta(hours=n), 0.5) for n in range(7)]
    return spark.createDataFrame([*listed, (2, 1, "m1", "bo", "lunch", NOW, 0.5)], HIT)


@pytest.fixture(scope="module")
def index(spark):
    bodies = ["positive news", "", "negative news", "broken", "surprised", None, "y" * 601]
    important = [None, True, False, True, False, False, True]
    return spark.createDataFrame(
        [(f"m{n + 1}", "u", "s", "negative subject", bodies[n], NOW - dt.timedelta(hours=n), important[n]) for n in range(7)], MAIL
    )


def test_selections_outside_the_list_find_nothing(spark, hits):
    chosen = spark.createDataFrame([(1, 1, 2), (2, 1, 0), (3, 1, 8), (4, 2, 1), (5, 7, 1), (6, 1, 2)], "selection_id long, request_id long, hit_position int")
    assert [(r["selection_id"], r["email_id"], r["sender"]) for r in retrieval.select_result(chosen, hits).orderBy("selection_id").collect()] == [
        (1, "m2", "ann"), (4, "m1", "bo"), (6, "m2", "ann"),
    ]
