"""The index stored by user and part: searches find the same mail as in the plain index and leave the vectors in place."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from mailframe.operators import search, vector_search
from mailframe.sources.index_table import write_index_table
from mailframe.sources.tables import SCHEMAS

DAY = dt.datetime(2025, 10, 1)
REQUEST = "request_id long, user_id string, query_embedding array<float>, sender string, sender_domain string, from_date date, to_date date, is_important boolean"


def vector(dice):
    return [dice.uniform(-1, 1) for _ in range(4)]


@pytest.fixture(scope="module")
def index(spark):
    """Made-up mail: one large mailbox, some small ones, mail without an owner and without vectors."""
    dice = random.Random(3)
    users = ["big"] * 250 + [f"u{n % 9}" for n in range(40)] + [None] * 5
    rows = [(f"m{n:03d}", user, f"s{n % 7}@x.example", "r", DAY + dt.timedelta(hours=n), "x.example", n % 3 == 0, "t", "b", vector(dice), vector(dice) if n % 10 else None) for n, user in enumerate(users)]
    return spark.createDataFrame(rows, SCHEMAS["mail_index"])


@pytest.fixture(scope="module")
def stored(spark, index, tmp_path_factory):
    """The same mail in a table that three runs wrote, with at most 20 mails a part."""
    path = str(tmp_path_factory.mktemp("stored") / "mail")
    for run in range(3):
        write_index_table(index.where(F.substring("email_id", 4, 1).cast("int") % 3 == run), "stored_mail", path, mail_per_part=20)
    yield spark.table("stored_mail")
    spark.sql("DROP TABLE stored_mail")


@pytest.fixture(scope="module")
def requests(spark):
    dice = random.Random(5)
    users = ["big"] * 30 + [f"u{n}" for n in range(9)] + ["nobody", None]
    return spark.createDataFrame([(n, user, vector(dice) if n % 8 else None, "S1" if n % 2 else None, "", None, None, None) for n, user in enumerate(users)], REQUEST)


def test_parts_stay_small_while_the_table_grows(index, stored):
    assert stored.count() == index.where("user_id IS NOT NULL").count() == 290
    parts = {(r["user_id"], r["part"]): r["count"] for r in stored.groupBy("user_id", "part").count().collect()}
    assert {part for user, part in parts if user != "big"} == {0}
    assert sum(user == "big" for user, _ in parts) == 13 and max(parts.values()) <= 40


@pytest.mark.parametrize("find", [search.semantic_search, search.l2_search, search.hybrid_search])
@pytest.mark.parametrize("many", [20_000, 10])
def test_searches_find_the_same_mail(monkeypatch, index, stored, requests, find, many):
    monkeypatch.setattr(vector_search, "REQUESTS_PER_PART", many)
    want, got = ([tuple(row) for row in find(requests, table).orderBy("request_id", "rank").collect()] for table in (index, stored))
    assert want and [row[:-1] for row in got] == [row[:-1] for row in want]
    assert [row[-1] for row in got] == pytest.approx([row[-1] for row in want])


def test_no_vector_of_the_table_is_shuffled(stored, requests, capsys):
    search.semantic_search(requests, stored).explain("formatted")
    exchanges = [part for part in capsys.readouterr().out.split("\n\n") if "Exchange" in part.split("\n")[0] and "Input" in part]
    assert exchanges and not any("body_embedding" in part for part in exchanges)
