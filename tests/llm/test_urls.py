"""Judging addresses by rules against trying every rule, on addresses made up for the tests."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fleetstar.llm import urls

RULES = [
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/es/", "allow"), ("Shop.org/A", "block"),
    ("org", "allow"), ("a.org/xx", "allow"), ("org/xxxx", "block"), ("", "block"), (None, "block"), ("io/", None), ("bücher.de/ä", "block"),
]


def first_of(text, marks):
    return min([text.find(m) for m in marks if m in text], default=len(text))


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def plainly_judged(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = lower(rest[: first_of(rest, "/?#")]), rest[first_of(rest, "/?#") :]
    path = path[: first_of(path, "?#")]
    fitting = []
    for rule, verdict in RULES:
        if rule and verdict:
            of, start = lower(rule[: first_of(rule, "/")]), rule[first_of(rule, "/") :]
            if (host == of or host.endswith("." + of)) and path.startswith(start):
                fitting.append((len(of + start), len(of), verdict, of + start))
    return (host, path, max(fitting)[3], max(fitting)[2]) if fitting else (host, path, None, "allow")


def test_verdicts_equal_trying_every_rule(spark):
    hosts = ["example.com", "WWW.Example.COM", "badexample.com", "x.net", "net", "shop.org", "b.a.org", "bücher.de", "com:80", "", ".com", "io", "com."]
    paths = ["", "/", "/en/", "/en", "/EN/x", "/es/1?q=/en/", "/A", "/xxxx", "#/en/", "?a://b.com/", "/ä/\n/x", "/" + "long/" * 5000]
    addresses = [None, "", "example.com/en/", "://", "a://b://example.com/en/", *(f"http://{h}{p}" for h, p in itertools.product(hosts, paths))]
    pages = spark.createDataFrame([(i, u, "own", 1) for i, u in enumerate([*addresses, addresses[9]])], "page_id long, url string, host string, rule int")
    judge = urls.url_judge(spark.createDataFrame(RULES, "rule string, verdict string"))
    found = [tuple(r["j"]) for r in pages.select("page_id", judge(F.col("url")).alias("j")).orderBy("page_id").collect()]
    assert found == [plainly_judged(u) for u in [*addresses, addresses[9]]]


def test_blocked_pages_go_and_columns_stay(spark):
    pages = spark.createDataFrame([("http://x.net/es/", 1), ("http://x.net/en/", 2), (None, 3)], "url string, verdict int")
    kept = urls.allowed_pages(pages, spark.createDataFrame(RULES[:4], "rule string, verdict string"))
    assert kept.columns == pages.columns and sorted(r["verdict"] for r in kept.collect()) == [2, 3]
    no_rules = spark.createDataFrame([], "rule string, verdict string")
    assert urls.allowed_pages(pages, no_rules).count() == 3 and urls.allowed_pages(pages.limit(0), no_rules).count() == 0


def test_equal_hashes_are_told_apart_by_their_text():
    table = pa.table({"hash": pa.array([1, 5, 5, 5, 9], pa.int64()), "entry": [b"a", b"b", b"c", b"d", b"e"]})
    rows = urls.SortedEntries(table).find([b"d", b"x", b"b", b"e", b"a", b"z"], np.array([5, 5, 5, 9, 2, 10]))
    assert rows.tolist() == [3, -1, 1, 4, -1, -1]
