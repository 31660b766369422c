"""Exact top-k vector search for many requests at once, without an all-pairs join.

Each request must be scored against every mail of its user.  Instead of
joining requests to mail (which emits every pair as a row and puts a large
mailbox into one task), both sides are cut into hash blocks whose count is
derived from per-user row counts: a user with ``n`` mails gets
``ceil(n / candidate_block)`` mail blocks, and ``ceil(q / request_block)``
request blocks for ``q`` requests.  Requests are copied to each mail block
of their user and mail to each request block, the pairs of blocks are
co-grouped, and each group is scored as one matrix product in numpy,
keeping only the best ``k`` per request.  A final window keeps the best
``k`` per request across blocks.  Memory per task is bounded by the block
sizes, and a mailbox holding a third of all mail spreads over many tasks.

An index stored in parts (see ``sources.index_table``) needs no new blocks:
requests are sent to the parts of their user, and the mail stays where it is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailframe.functions.vectors import COSINE_EPSILON

# Weights of the subject and body cosine in the combined score.
SUBJECT_WEIGHT = 0.3
BODY_WEIGHT = 0.7

# Column that numbers the parts in which a stored index keeps each user's mail.
PART = "part"

# A user who asks more than this in one run is searched in blocks, also in a stored index, so that no task holds all requests.
REQUESTS_PER_PART = 20_000

_RESULT = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("email_id", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("order_key", T.DoubleType()),
    ]
)


def _matrix(vectors: pd.Series, dim: int | None) -> tuple[np.ndarray, np.ndarray, int | None]:
    """Stack vectors into rows; null or empty vectors become zero rows flagged as missing."""
    present = np.array([v is not None and len(v) > 0 for v in vectors], dtype=bool)
    lengths = {len(v) for v, p in zip(vectors, present) if p}
    if dim is not None:
        lengths.add(dim)
    if len(lengths) > 1:
        raise ValueError(f"vectors of unequal length: {sorted(lengths)}")
    d = lengths.pop() if lengths else (dim or 0)
    out = np.zeros((len(vectors), d), dtype=np.float64)
    for i, (v, p) in enumerate(zip(vectors, present)):
        if p:
            out[i] = np.asarray(v, dtype=np.float64)
    return out, present, d


def _cosine(q: np.ndarray, q_ok: np.ndarray, m: np.ndarray, m_ok: np.ndarray) -> np.ndarray:
    if not q_ok.any() or not m_ok.any():
        return np.zeros((len(q), len(m)))
    qn = np.linalg.norm(q, axis=1)
    mn = np.linalg.norm(m, axis=1)
    cos = (q @ m.T) / (np.outer(qn, mn) + COSINE_EPSILON)
    cos[~q_ok, :] = 0.0
    cos[:, ~m_ok] = 0.0
    return cos


def with_request_criteria(requests: DataFrame) -> DataFrame:
    """Criteria in the form in which blocks compare them: lower-case text, and dates as microseconds."""
    return requests.withColumns({
        "sender": F.coalesce(F.lower("sender"), F.lit("")),
        "sender_domain": F.coalesce(F.lower("sender_domain"), F.lit("")),
        "from_date": F.unix_micros(F.col("from_date").cast("timestamp")).cast("double"),
        "to_date": F.unix_micros(F.date_add("to_date", 1).cast("timestamp")).cast("double"),
        "is_important": F.coalesce(F.col("is_important").cast("int"), F.lit(-1)),
    })


def with_mail_criteria(mail: DataFrame) -> DataFrame:
    """The mail columns that ``with_request_criteria`` is compared with."""
    return mail.withColumns({
        "sender": F.coalesce(F.lower("sender"), F.lit("")),
        "sender_domain": F.coalesce(F.lower("sender_domain"), F.lit("")),
        "date": F.unix_micros("date").cast("double"),
        "is_important": F.coalesce(F.col("is_important").cast("int"), F.lit(-2)),
    })


def _contains(needles: pd.Series, texts: pd.Series) -> np.ndarray:
    """Which texts hold each needle; each distinct needle is sought once in each distinct text. An empty one is in every text."""
    place, distinct = pd.factorize(texts)
    haystack = pa.array(distinct, pa.large_string())
    sought, words = pd.factorize(needles)
    return np.stack([pc.match_substring(haystack, word).to_numpy(zero_copy_only=False)[place] for word in words])[sought]


def _criteria_mask(req: pd.DataFrame, cand: pd.DataFrame) -> np.ndarray:
    """Which candidates pass each request's criteria (null or empty criteria are not applied)."""
    dates = cand["date"].to_numpy(np.float64)[None, :]
    low, high = (req[name].to_numpy(np.float64)[:, None] for name in ("from_date", "to_date"))
    wanted, important = req["is_important"].to_numpy()[:, None], cand["is_important"].to_numpy()[None, :]
    mask = _contains(req["sender"], cand["sender"]) & _contains(req["sender_domain"], cand["sender_domain"])
    return mask & (np.isnan(low) | (dates >= low)) & (np.isnan(high) | (dates < high)) & ((wanted == -1) | (wanted == important))


def _top_k_rows(keys: np.ndarray, ok: np.ndarray, ids: np.ndarray, k: int) -> list[np.ndarray]:
    """Per row, indices of the best ``k`` by key descending, ties by id ascending."""
    picked = []
    for i in range(keys.shape[0]):
        idx = np.nonzero(ok[i])[0]
        row = keys[i, idx]
        if len(idx) > k:
            kth = np.partition(row, len(row) - k)[len(row) - k]
            keep = row >= kth
            idx, row = idx[keep], row[keep]
        order = np.lexsort((ids[idx], -row))[:k]
        picked.append(idx[order])
    return picked


def _scorer(kind: str, k: int, threshold: float | None, with_criteria: bool):
    def score_block(req: pd.DataFrame, cand: pd.DataFrame) -> pd.DataFrame:
        if req.empty or cand.empty:
            return pd.DataFrame({f.name: pd.Series(dtype=object) for f in _RESULT.fields})
        q, q_ok, d = _matrix(req["query_embedding"], None)
        ids = cand["email_id"].to_numpy(dtype=object)
        ok = np.ones((len(req), len(cand)), dtype=bool)
        if with_criteria:
            ok &= _criteria_mask(req, cand)
        if kind == "weighted_cosine":
            s, s_ok, d = _matrix(cand["subject_embedding"], d if q_ok.any() else None)
            b, b_ok, _ = _matrix(cand["body_embedding"], d if (q_ok.any() or s_ok.any()) else None)
            score = SUBJECT_WEIGHT * _cosine(q, q_ok, s, s_ok) + BODY_WEIGHT * _cosine(q, q_ok, b, b_ok)
            keys = np.round(score, 6)
            if threshold is not None:
                ok &= score >= threshold
            picked = _top_k_rows(keys, ok, ids, k)
            rows = [(req["request_id"].iat[i], ids[j], score[i, j], keys[i, j]) for i, js in enumerate(picked) for j in js]
        else:
            b, b_ok, _ = _matrix(cand["body_embedding"], d if q_ok.any() else None)
            if not q_ok.any() or not b_ok.any():
                return pd.DataFrame({f.name: pd.Series(dtype=object) for f in _RESULT.fields})
            sq = np.maximum((q * q).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2.0 * (q @ b.T), 0.0)
            approx = np.sqrt(sq)
            ok &= q_ok[:, None] & b_ok[None, :]
            rows = []
            for i in range(len(req)):
                idx = np.nonzero(ok[i])[0]
                if len(idx) == 0:
                    continue
                # Shortlist by the fast expansion, then rank by the exact distance.
                row = approx[i, idx]
                if len(idx) > k:
                    kth = np.partition(row, k - 1)[k - 1]
                    idx = idx[row <= kth + 1e-6]
                exact = np.sqrt(((b[idx] - q[i]) ** 2).sum(1))
                key = -np.round(exact, 6)
                order = np.lexsort((ids[idx], -key))[:k]
                rows += [(req["request_id"].iat[i], ids[idx[o]], float(exact[o]), float(key[o])) for o in order]
        return pd.DataFrame(rows, columns=[f.name for f in _RESULT.fields])

    return score_block


def _scored_in_parts(requests: DataFrame, candidates: DataFrame, scorer, request_block: int) -> DataFrame:
    """Scores of each request against the parts of its user's mail; only requests are shuffled."""
    places = ["user_id", PART]
    parts = candidates.select("user_id", F.col(PART).alias("_part")).distinct()
    asked = requests.join(parts, "user_id").withColumnRenamed("_part", PART)
    searched = candidates.join(asked.select(*places).distinct(), places, "left_semi")

    def score_part(req: pd.DataFrame, cand: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([scorer(req.iloc[start : start + request_block], cand) for start in range(0, max(len(req), 1), request_block)])

    return asked.groupBy(*places).cogroup(searched.groupBy(*places)).applyInPandas(score_part, _RESULT)


def _scored_in_blocks(requests: DataFrame, candidates: DataFrame, scorer, request_block: int, candidate_block: int) -> DataFrame:
    """Scores of each request against blocks of its user's mail, after both sides are cut into blocks."""
    q_counts = requests.groupBy("user_id").agg(F.count(F.lit(1)).alias("_nq"))
    c_counts = candidates.groupBy("user_id").agg(F.count(F.lit(1)).alias("_nc"))
    blocks = q_counts.join(c_counts, "user_id").select(
        "user_id",
        F.ceil(F.col("_nq") / request_block).cast("int").alias("_rb"),
        F.ceil(F.col("_nc") / candidate_block).cast("int").alias("_cb"),
    )
    req = (
        requests.join(blocks, "user_id")
        .withColumn("rblock", F.pmod(F.xxhash64("request_id"), F.col("_rb")).cast("int"))
        .withColumn("cblock", F.explode(F.sequence(F.lit(0), F.col("_cb") - 1)))
        .drop("_rb", "_cb")
    )
    cand = (
        candidates.join(blocks, "user_id")
        .withColumn("cblock", F.pmod(F.xxhash64("email_id"), F.col("_cb")).cast("int"))
        .withColumn("rblock", F.explode(F.sequence(F.lit(0), F.col("_rb") - 1)))
        .drop("_rb", "_cb")
    )
    keys = ["user_id", "rblock", "cblock"]
    return req.groupBy(*keys).cogroup(cand.groupBy(*keys)).applyInPandas(scorer, _RESULT)


def blocked_top_k(
    requests: DataFrame,
    candidates: DataFrame,
    *,
    kind: str,
    k: int,
    threshold: float | None = None,
    with_criteria: bool = False,
    request_block: int = 512,
    candidate_block: int = 4096,
) -> DataFrame:
    """Best ``k`` candidates per request within the same ``user_id``.

    ``kind`` is ``weighted_cosine`` (score = 0.3 cos(subject) + 0.7 cos(body),
    higher first) or ``l2`` (Euclidean distance on the body vector, nearer
    first; ``score`` is the distance).  Returns ``request_id, email_id,
    score, rank`` with ties broken by ``email_id``.
    """
    scorer = _scorer(kind, k, threshold, with_criteria)
    if PART in candidates.columns:
        asked = requests.groupBy("user_id").count()
        many = asked.where(F.col("count") > REQUESTS_PER_PART).select("user_id")
        scored = _scored_in_parts(requests.join(many, "user_id", "left_anti"), candidates, scorer, request_block)
        if not many.isEmpty():
            rest = _scored_in_blocks(requests.join(many, "user_id", "left_semi"), candidates.drop(PART), scorer, request_block, candidate_block)
            scored = scored.unionByName(rest)
    else:
        scored = _scored_in_blocks(requests, candidates, scorer, request_block, candidate_block)
    order = Window.partitionBy("request_id").orderBy(F.col("order_key").desc(), F.col("email_id"))
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("request_id", "email_id", "score", F.col("rank").cast("int").alias("rank"))
    )
