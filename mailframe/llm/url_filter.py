"""Judge URLs by a list of hosts and paths that is kept as a sorted array of digests.

The list is a set of files that Spark sends to every executor once and that the
Python workers there map into memory: a long list takes disk and shared page
cache, not heap.  Each probe is a binary search for the 64-bit xxhash of a
candidate, made for a whole batch at once.  The stored text then confirms the
hit, so two entries with one digest are never mixed up.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Bytes of text in the longest list that may be sent to every executor. A longer one has to be cut into several lists.
LONGEST_LIST = 1 << 30


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z lower-cased: what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path of a URL: what follows the host up to ``?``, ``#`` or the end, else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class DigestArray:
    """Texts sorted by their digests, in three mapped files: the digests, where each text ends, and the texts."""

    def __init__(self, path: Callable[[str], str], name: str):
        self.keys, self.ends, self.texts = (map_file(path(f"{name}.{part}"), kind) for part, kind in (("keys", "<u8"), ("ends", "<u8"), ("texts", "u1")))

    def text(self, at: int) -> bytes:
        return self.texts[int(self.ends[at - 1]) if at else 0 : int(self.ends[at])].tobytes()

    def find(self, texts: list[bytes]) -> np.ndarray:
        """Place of each text in the array, or -1."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, texts), dtype=np.uint64, count=len(texts))
        first, last = np.searchsorted(self.keys, digests, "left"), np.searchsorted(self.keys, digests, "right")
        found = np.full(len(texts), -1)
        for k in np.flatnonzero(first < last):
            found[k] = next((at for at in range(first[k], last[k]) if self.text(at) == texts[k]), -1)
        return found


def map_file(path: str, kind: str) -> np.ndarray:
    return np.memmap(path, dtype=kind, mode="r") if os.path.getsize(path) else np.empty(0, dtype=kind)


def write_digest_array(path: Callable[[str], str], name: str, texts: list[bytes]) -> np.ndarray:
    """Write the files of a :class:`DigestArray`; returns the order in which it holds the texts."""
    digests = np.fromiter(map(xxhash.xxh64_intdigest, texts), dtype="<u8", count=len(texts))
    order = np.argsort(digests, kind="stable")
    digests[order].tofile(path(f"{name}.keys"))
    np.cumsum([len(texts[k]) for k in order], dtype="<u8").tofile(path(f"{name}.ends"))
    with open(path(f"{name}.texts"), "wb") as out:
        out.writelines(texts[k] for k in order)
    return order


class UrlList(NamedTuple):
    """A list that all executors hold: the name its files start with, its verdicts, and how long its hosts and paths are in bytes."""

    name: str
    verdicts: tuple[str, ...]
    longest_host: int
    path_lengths: tuple[int, ...]


def send_url_list(rules: DataFrame) -> UrlList:
    """Send a list of entries (host, path, verdict) to all executors.

    Hosts are compared in lower case, paths as they are; a null path is empty.
    Of several entries with one host and path, the smallest verdict counts.
    Entries without a host or verdict are left out, and so are paths that don't
    start with ``/``, as no URL has such a path.
    """
    entries = rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    entries = entries.where("host <> '' AND verdict IS NOT NULL AND (path = '' OR path LIKE '/%')")
    entries = entries.groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    size = entries.agg(F.sum(F.octet_length("host") + F.octet_length("path"))).first()[0] or 0
    if size > LONGEST_LIST:
        raise ValueError(f"the list holds {size} bytes of text; at most {LONGEST_LIST} may be sent to every executor")
    rows = [(r["host"].encode(), r["path"].encode(), r["verdict"]) for r in entries.toLocalIterator()]
    name, folder = f"urls-{uuid.uuid4().hex[:12]}", tempfile.mkdtemp(prefix="mailframe-urls-")

    def path(part: str) -> str:
        return os.path.join(folder, f"{name}.{part}")

    verdicts = sorted({verdict for _, _, verdict in rows})
    write_digest_array(path, "hosts", sorted({host for host, _, _ in rows}))
    order = write_digest_array(path, "entries", [host + below for host, below, _ in rows])
    np.array([verdicts.index(rows[k][2]) for k in order], dtype="<i4").tofile(path("verdicts"))
    for file in sorted(os.listdir(folder)):
        rules.sparkSession.sparkContext.addFile(os.path.join(folder, file))
    return UrlList(name, tuple(verdicts), max((len(host) for host, _, _ in rows), default=0), tuple(sorted({len(below) for _, below, _ in rows})))


@lru_cache(maxsize=4)
def open_url_list(name: str) -> tuple[DigestArray, DigestArray, np.ndarray]:
    """The listed hosts, the entries and the entries' verdicts, as a worker's executor holds them."""

    def path(part: str) -> str:
        return SparkFiles.get(f"{name}.{part}")

    return DigestArray(path, "hosts"), DigestArray(path, "entries"), map_file(path("verdicts"), "<i4")


def fitting_entries(hosts: list[bytes], paths: list[bytes], rules: UrlList, listed: DigestArray, entries: DigestArray) -> np.ndarray:
    """For each URL the place of the longest entry that fits it, or -1; of equally long ones, that with the longest host."""
    above: list[tuple[int, bytes]] = []
    for k, host in enumerate(hosts):
        if len(host) > rules.longest_host:
            host = host[-rules.longest_host - 1 :].partition(b".")[2]
        while host:
            above.append((k, host))
            host = host.partition(b".")[2]
    known = listed.find([host for _, host in above]) >= 0
    candidates = [(k, host + paths[k][:n]) for (k, host), there in zip(above, known) if there for n in rules.path_lengths if n <= len(paths[k])]
    best, longest = np.full(len(hosts), -1), [0] * len(hosts)
    for (k, entry), at in zip(candidates, entries.find([entry for _, entry in candidates])):
        if at >= 0 and len(entry) > longest[k]:
            best[k], longest[k] = at, len(entry)
    return best


def judge_urls(table: DataFrame, url: str, rules: UrlList, otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` of a URL column, as fields of one struct column ``judged``.

    An entry fits its host and all hosts below it if the URL's path starts with
    the entry's path.  The longest fitting entry decides; ``rule`` is its host
    and path in one.  Without one, ``rule`` is null and the verdict is
    ``otherwise``.  A null URL, or one without ``://``, has an empty host and
    path, which no entry fits.  Repeated rows each keep their own result, and
    any column named ``judged`` has to be packed away first.
    """

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        listed, entries, verdicts = open_url_list(rules.name)
        best = fitting_entries([h.encode() for h in hosts], [p.encode() for p in paths], rules, listed, entries)
        found = [(entries.text(at).decode(), rules.verdicts[verdicts[at]]) if at >= 0 else (None, otherwise) for at in best]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    host, path = url_host(F.col(url)), url_path(F.col(url))
    judged = judge(host, path)
    return table.withColumn("judged", F.struct(host.alias("host"), path.alias("path"), judged["rule"].alias("rule"), judged["verdict"].alias("verdict")))
