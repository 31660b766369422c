"""URL verdicts against a plain reading of the rules; all hosts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from mailframe.llm import url_filter
from mailframe.llm.url_filter import DigestArray, judge_urls, send_url_list, write_digest_array

RULES = [("net", "/", "block"), ("Example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"), ("org", None, "block"), ("b.org", "/é", "allow")]
RULES += [(None, "/", "block"), ("com", "no-slash", "block"), ("com", "/", None), ("org", "", "deny")]


def plain_verdict(url: str | None) -> tuple:
    """The longest rule that fits, by looking at every rule."""
    rest = (url or "").partition("://")[2]
    end = min((rest.find(mark) for mark in "/?#" if mark in rest), default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].partition("?")[0].partition("#")[0]
    fitting = []
    for rule_host, rule_path, verdict in RULES:
        rule_host, rule_path = (rule_host or "").lower(), rule_path or ""
        if rule_host and verdict and rule_path[:1] in ("", "/") and f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path):
            fitting.append((-len((rule_host + rule_path).encode()), verdict, rule_host + rule_path))
    return (host, path, *((fitting and (min(fitting)[2], min(fitting)[1])) or (None, "allow")))


def test_verdicts_equal_a_plain_reading(spark):
    rng = random.Random(3)
    hosts = ["example.net", "A.EXAMPLE.net", "xexample.net", "net", "b.org", "c.b.org", "org", "com", "", ".net", "net.", "É.org", "x." * 40_000 + "org"]
    paths = ["", "/", "/en", "/en/", "/en/x?y#z", "/é/1", "?q=/en/", "#/en/", "/en/://net/", "/" + "long/" * 20_000]
    urls = [rng.choice(["http://", "", "x://", "://"]) + host + path for host in hosts for path in paths] + [None, "", "http://", "net/", "a\n://net/\n"]
    rules = send_url_list(spark.createDataFrame(RULES, "host string, path string, verdict string"))
    rows = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), "url", rules).select("url", "judged.*").collect()
    assert [tuple(row)[1:] for row in rows] == [plain_verdict(row["url"]) for row in rows]


def test_an_empty_list_and_an_empty_table(spark):
    rules = send_url_list(spark.createDataFrame([], "host string, path string, verdict string"))
    urls = spark.createDataFrame([("http://a.example/",), (None,)], "url string")
    assert [r[0] for r in judge_urls(urls, "url", rules, otherwise="block").select("judged.verdict").collect()] == ["block", "block"]
    assert judge_urls(urls.limit(0), "url", rules).count() == 0


def test_texts_with_one_digest_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda text: len(text))

    def path(part: str) -> str:
        return os.path.join(tmp_path, part)

    order = write_digest_array(path, "list", [b"abc", b"xyz", b"", b"de"])
    stored = DigestArray(path, "list")
    found = stored.find([b"xyz", b"abc", b"abd", b"", b"de", b"long text"])
    assert [order[at] if at >= 0 else None for at in found] == [1, 0, None, 2, 3, None]


def test_a_list_beyond_the_bound_is_refused(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "LONGEST_LIST", 10)
    with pytest.raises(ValueError, match="may be sent"):
        send_url_list(spark.createDataFrame([("a-long-host.example", "/", "block")], "host string, path string, verdict string"))
