"""Dated block lists; all hosts are made up."""

from __future__ import annotations

from datetime import datetime

from emporium.llm.url_lists import judge_captures


def test_lists_count_as_of_the_fetch(spark):
    day = lambda d: datetime(2024, 1, d)
    entries = [("s", "Bad.example", day(5), True), ("s", "bad.example", day(10), False), ("s", "bad.example", day(20), True), ("t", "x.bad.example", day(1), True), ("t", None, day(1), True)]
    captures = [
        (1, "http://x.bad.example/a", day(4)), (2, "https://BAD.example:80?q", day(5)), (3, "http://bad.example", day(10)), (4, "http://u:p@y.bad.example/", day(25)),
        (5, "http://notbad.example/", day(25)), (6, None, day(25)), (7, "http://bad.example", None), (8, "http://x.bad.example/a", day(6)), (8, "http://x.bad.example/a", day(6)),
    ]
    c = spark.createDataFrame([(*r, "clash") for r in captures], "page_id long, url string, fetched_at timestamp, domain string")
    e = spark.createDataFrame(entries, "list string, domain string, at timestamp, listed boolean")
    got = sorted((r["page_id"], r["blocked"], ",".join(r["lists"])) for r in judge_captures(c, e).collect())
    assert got == [(1, True, "t"), (2, True, "s"), (3, False, ""), (4, True, "s"), (5, False, ""), (6, False, ""), (7, False, ""), (8, True, "s,t"), (8, True, "s,t")]
    assert judge_captures(c.limit(0), e.limit(0)).collect() == []
