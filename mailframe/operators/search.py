"""Per-request searches over the mail index.

Every search takes normalized requests (see ``requests.request_normalize``)
and the index, keeps each request to its own user's mail, and returns hits
``request_id, rank, email_id, sender, subject, date, similarity``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailframe.operators.requests import iso_date
from mailframe.operators.vector_search import PART, blocked_top_k, with_mail_criteria, with_request_criteria

HIT_COLUMNS = ["request_id", "rank", "email_id", "sender", "subject", "date", "similarity"]

# Time periods a request may name.
PERIODS = ["today", "yesterday", "last_week"]

# Results kept by the vector searches, and the hybrid score threshold.
TOP_K = 5
HYBRID_MIN_SCORE = 0.1

# A mailbox with more mail than this meets its user's requests in several parts, so that it spreads over many tasks.
MAIL_PER_PART = 20_000

# A mailbox whose filtering requests times its mail exceed this is copied, each copy serving some of the requests, up to so many copies.
PAIRS_PER_COPY = 5_000_000
MOST_COPIES = 32

# The day of mail without a date: before all others.
NO_DAY = -(1 << 31)


def _mail(index: DataFrame) -> DataFrame:
    return index.where(F.col("user_id").isNotNull())


def _layout(index: DataFrame) -> list[str]:
    """The column that tells vector searches how a stored index is laid out, if it has one."""
    return [PART] if PART in index.columns else []


def _newest_first() -> list[Column]:
    return [F.col("date").desc_nulls_last(), F.col("email_id")]


def _ranked(pairs: DataFrame, order: list[Column], limit: int | None = None) -> DataFrame:
    w = Window.partitionBy("request_id").orderBy(*order)
    out = pairs.withColumn("rank", F.row_number().over(w).cast("int"))
    if limit is not None:
        out = out.where(F.col("rank") <= limit)
    return out


def _ranked_by_day(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` ranked newest first within each group, mail without a date last.

    Mail is sorted within its day and placed behind the mail of all newer
    days, so no task sorts a whole group.
    """
    day = F.coalesce(F.unix_date(F.to_date("date")), F.lit(NO_DAY))
    dated = rows.withColumn("_day", day)
    newer_days = Window.partitionBy(group).orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy(group, "_day").agg(F.count("*").alias("_n"))
    newer = days.select(group, "_day", F.coalesce(F.sum("_n").over(newer_days), F.lit(0)).alias("_newer"))
    place = F.row_number().over(Window.partitionBy(group, "_day").orderBy(*_newest_first()))
    placed = dated.withColumn("_place", place).join(newer, [group, "_day"])
    return placed.withColumn("rank", (F.col("_newer") + F.col("_place")).cast("int")).drop("_day", "_place", "_newer")


def _in_parts(requests: DataFrame, mail: DataFrame, index: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``part``: each mail in one part of its mailbox, each request in all of them."""
    sizes = index.groupBy("user_id").agg(F.ceil(F.count("*") / MAIL_PER_PART).alias("_parts"))
    # Few mailboxes have several parts: at most one for every MAIL_PER_PART rows of the index.
    large = sizes.where("_parts > 1 AND user_id IS NOT NULL")
    parts = F.coalesce("_parts", F.lit(1))
    asked = requests.join(large, "user_id", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return asked.drop("_parts"), mail.join(large, "user_id", "left").withColumn("part", F.pmod(F.hash("email_id"), parts)).drop("_parts")


def _hits(df: DataFrame) -> DataFrame:
    return df.select(*HIT_COLUMNS)


def _day() -> Column:
    return F.coalesce(F.unix_date(F.to_date("date")), F.lit(NO_DAY)).alias("day")


def _newest_first_with(*columns: str | Column) -> Column:
    """A mail as a struct that sorts newest first, with what criteria are compared with and ``columns``."""
    age = F.coalesce(-F.unix_micros("date"), F.lit((1 << 63) - 1)).alias("age")
    return F.struct(age, "email_id", "is_important", F.lower("sender").alias("low_sender"), F.lower("sender_domain").alias("low_domain"), *columns)


def _mail_by_day(mail: DataFrame) -> DataFrame:
    """Each user's mail as one list per day, newest first; mail without a date is on ``NO_DAY``."""
    return mail.groupBy("user_id", _day()).agg(F.array_sort(F.collect_list(_newest_first_with("sender", "subject", "date"))).alias("mail"))


def _wanted() -> list[Column]:
    """A request's criteria for sender, domain and importance, as :func:`_matching_mail` takes them."""
    return [
        F.col("is_important").alias("wanted_important"),
        F.coalesce(F.lower("sender"), F.lit("")).alias("wanted_sender"),
        F.coalesce(F.lower("sender_domain"), F.lit("")).alias("wanted_domain"),
    ]


def _in_time(day: Column) -> Column:
    """Whether a mail's day lies within the request's dates."""
    return (F.col("from_date").isNull() | (day >= F.unix_date("from_date"))) & (
        F.col("to_date").isNull() | ((day <= F.unix_date("to_date")) & (day != NO_DAY))
    )


def _matching_mail() -> Column:
    """Of the list ``mail``, what matches the request's sender, domain and importance, in order."""

    def holds(text: Column, wanted: str) -> Column:
        return (F.col(wanted) == "") | F.coalesce(F.contains(text, F.col(wanted)), F.lit(False))

    def matches(m: Column) -> Column:
        important = F.col("wanted_important").isNull() | F.coalesce(m["is_important"] == F.col("wanted_important"), F.lit(False))
        return important & holds(m["low_domain"], "wanted_domain") & holds(m["low_sender"], "wanted_sender")

    return F.filter("mail", matches)


def criteria_search(requests: DataFrame, index: DataFrame, strategies=("FILTER_FIRST", "HYBRID")) -> DataFrame:
    """All of the user's mail matching every given criterion, newest first, no limit; similarity 0.

    Requests meet their user's mail day by day, first to count the matches and
    then to return them, numbered from the count of all newer days.  So only
    requests and mail are shuffled, never the matches, which may be many more.
    """
    asked = requests.where(F.col("strategy").isin(*strategies)).select(
        "request_id", "user_id", "from_date", "to_date", *_wanted()
    )
    by_day = _mail_by_day(_mail(index))
    days = asked.join(by_day.select("user_id", "day"), "user_id").where(_in_time(F.col("day"))).drop("from_date", "to_date")
    counted = days.join(by_day, ["user_id", "day"]).withColumn("matches", F.size(_matching_mail())).drop("mail").where("matches > 0")
    newer_days = Window.partitionBy("request_id").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("newer", F.coalesce(F.sum("matches").over(newer_days), F.lit(0)))
    found = placed.join(by_day, ["user_id", "day"]).select("request_id", "newer", F.posexplode(_matching_mail()).alias("place", "m"))
    rank = (F.col("newer") + F.col("place") + 1).cast("int").alias("rank")
    return found.select("request_id", rank, "m.email_id", "m.sender", "m.subject", "m.date", F.lit(0.0).alias("similarity"))


def with_matching_mail(requests: DataFrame, index: DataFrame, *mail_columns: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Each request with ``found``: the hits of :func:`criteria_search` as one list of ``mail_columns``, in rank order.

    Every request is kept, with its columns ``keep``.  A mailbox is gathered
    as one list and its user's requests go to it, so the shuffle grows with
    requests and mail, not with their matches.  A mailbox with many requests
    gets several copies, each for some of the requests, but never more than
    ``MOST_COPIES``.
    """
    mail = _mail(index).select("user_id", _newest_first_with(_day(), F.struct(*mail_columns).alias("of")).alias("mail"))
    mails, asking = (rows.groupBy("user_id").agg(F.count("*").alias(name)) for rows, name in ((_mail(index), "mails"), (requests, "asking")))
    needed = F.ceil(F.col("asking") * F.col("mails") / PAIRS_PER_COPY)
    copies = asking.join(mails, "user_id").select("user_id", F.least(needed, F.lit(MOST_COPIES)).alias("copies"))
    copied = mail.join(copies, "user_id").select("user_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"), "mail")
    # Dealt by both columns, or all copies of a mailbox would stay in one task.
    mailboxes = copied.repartition("user_id", "copy").groupBy("user_id", "copy").agg(F.array_sort(F.collect_list("mail")).alias("mail"))
    own_copy = F.pmod(F.hash("request_id"), F.coalesce("copies", F.lit(1).cast("long"))).alias("copy")
    asked = requests.join(copies, "user_id", "left").select("request_id", "user_id", own_copy, "from_date", "to_date", *_wanted(), *keep)
    found = F.filter(_matching_mail(), lambda m: _in_time(m["day"]))
    return asked.join(mailboxes, ["user_id", "copy"], "left").select("request_id", *keep, found["of"].alias("found"))


def _period_bounds(requests: DataFrame) -> DataFrame:
    """Each request's period as ``[lo, hi]`` instants (``hi_open`` marks an exclusive bound)."""
    day = F.to_timestamp(F.to_date("asked_at"))
    p = F.col("period")
    lo = F.when(p == "today", day).when(p == "yesterday", day - F.expr("INTERVAL 1 DAY")).when(
        p == "last_week", F.col("asked_at") - F.expr("INTERVAL 7 DAYS")
    )
    hi = F.when(p == "today", day + F.expr("INTERVAL 1 DAY")).when(p == "yesterday", day).when(p == "last_week", F.col("asked_at"))
    return requests.where(p.isin(*PERIODS)).select(
        "request_id", "user_id", lo.alias("lo"), hi.alias("hi"), (p != "last_week").alias("hi_open")
    )


def _day_join(bounds: DataFrame, index: DataFrame) -> DataFrame:
    """Mail within each request's ``[lo, hi]`` range, joined on (user, day) rather than user alone.

    Exploding the few days a range covers turns the range condition into an
    equi-join, so a large mailbox is split over its days instead of meeting
    every request in one task.
    """
    days = bounds.withColumn("day", F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))))
    mail = _mail(index).where(F.col("date").isNotNull()).select(
        "email_id", "user_id", "sender", "subject", "date", F.to_date("date").alias("day")
    )
    joined = days.join(mail, ["user_id", "day"])
    inside = (F.col("date") >= F.col("lo")) & F.when(F.col("hi_open"), F.col("date") < F.col("hi")).otherwise(F.col("date") <= F.col("hi"))
    return joined.where(inside).select("request_id", "email_id", "sender", "subject", "date", F.lit(1.0).alias("similarity"))


def period_search(requests: DataFrame, index: DataFrame, limit: int | None = None) -> DataFrame:
    """Mail of today, yesterday or the last seven days relative to ``asked_at``, newest first."""
    return _hits(_ranked(_day_join(_period_bounds(requests), index), [F.col("date").desc(), F.col("email_id")], limit))


def date_search(requests: DataFrame, index: DataFrame, limit: int | None = None) -> DataFrame:
    """Mail of the request's ``yyyy-MM-dd`` day (UTC), newest first."""
    day = iso_date(F.col("specific_date"))
    bounds = requests.where(day.isNotNull()).select(
        "request_id", "user_id", F.to_timestamp(day).alias("lo"), F.to_timestamp(F.date_add(day, 1)).alias("hi"), F.lit(True).alias("hi_open")
    )
    return _hits(_ranked(_day_join(bounds, index), [F.col("date").desc(), F.col("email_id")], limit))


def _per_user_newest(index: DataFrame, n: int | None, where: Column | None = None) -> DataFrame:
    mail = _mail(index)
    if where is not None:
        mail = mail.where(where)
    mail = mail.select("email_id", "user_id", "sender", "subject", "date")
    if n is None:
        return _ranked_by_day(mail, "user_id")
    w = Window.partitionBy("user_id").orderBy(*_newest_first())
    return mail.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def important_search(requests: DataFrame, index: DataFrame, limit: int | None = None) -> DataFrame:
    """The user's important mail, newest first, for requests routed to IMPORTANT.

    The ranking depends only on the user, so mail is ranked once per user
    and then joined to the requests.
    """
    ranked = _per_user_newest(index, limit, F.coalesce(F.col("is_important"), F.lit(False)))
    r, ranked = _in_parts(requests.where(F.col("intent") == "IMPORTANT").select("request_id", "user_id"), ranked, index)
    return _hits(r.join(ranked, ["user_id", "part"]).withColumn("similarity", F.lit(1.0)))


def recent_messages(requests: DataFrame, index: DataFrame, n: int = 20) -> DataFrame:
    """The user's ``n`` newest mails per request; mail is ranked once per user, then joined."""
    ranked = _per_user_newest(index, n)
    return _hits(requests.select("request_id", "user_id").join(ranked, "user_id").withColumn("similarity", F.lit(1.0)))


def _with_text(top: DataFrame, index: DataFrame) -> DataFrame:
    return top.join(index.select("email_id", "sender", "subject", "date"), "email_id")


def semantic_search(requests: DataFrame, index: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` by 0.3 cos(subject) + 0.7 cos(body) against the query vector; similarity is the score."""
    req = requests.where(F.col("query_embedding").isNotNull()).select("request_id", "user_id", "query_embedding")
    cand = _mail(index).select("email_id", "user_id", "subject_embedding", "body_embedding", *_layout(index))
    top = blocked_top_k(req, cand, kind="weighted_cosine", k=k)
    return _hits(_with_text(top, index).withColumnRenamed("score", "similarity"))


def l2_search(requests: DataFrame, index: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` nearest body vectors; similarity is ``1 - distance`` to three decimals."""
    req = requests.where(F.col("query_embedding").isNotNull()).select("request_id", "user_id", "query_embedding")
    cand = _mail(index).where(F.col("body_embedding").isNotNull()).select("email_id", "user_id", "body_embedding", *_layout(index))
    top = blocked_top_k(req, cand, kind="l2", k=k)
    return _hits(_with_text(top, index).withColumn("similarity", F.round(F.lit(1.0) - F.col("score"), 3)))


def hybrid_search(requests: DataFrame, index: DataFrame, k: int = TOP_K, min_score: float = HYBRID_MIN_SCORE) -> DataFrame:
    """Criteria filter, then weighted cosine, scores of at least ``min_score``, top ``k``."""
    req = requests.where(F.col("query_embedding").isNotNull()).select(
        "request_id", "user_id", "query_embedding", "sender", "sender_domain", "from_date", "to_date", "is_important"
    )
    cand = _mail(index).select(
        "email_id", "user_id", "subject_embedding", "body_embedding", "sender", "sender_domain", "date", "is_important", *_layout(index)
    )
    top = blocked_top_k(with_request_criteria(req), with_mail_criteria(cand), kind="weighted_cosine", k=k, threshold=min_score, with_criteria=True)
    return _hits(_with_text(top, index).withColumnRenamed("score", "similarity"))
