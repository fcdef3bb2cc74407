"""Personal data against plain regular expressions, and learning from contexts.

All addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from emporium.llm.personal_data import KINDS, _running, _without, as_text, personal_data, redact

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(int(c) for c in reversed(digits))) % 10 == 0


def plain(text):
    out = []
    for k, kind in enumerate(KINDS):
        for m in re.finditer(PLAIN[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (12 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            out.append((m.start(), k, m.end()))
    return sorted(out)


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")


def test_base_spans_equal_plain_search(spark):
    rng = random.Random(4)
    parts = ["a@b.com", "x_", "@", ".", "y.z@q", "-", " ", "1.2.3.4", "300.1.1.1", "010", "4111 1111 1111 1111", "+", "+1 (555) 010-9999", "é😀", "\n", "7", "42", "(", ")", "word", "..", "1.2.3.4.5.6.7.8"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(400)]
    texts += [None, "", "a@b.com " * 400, "1" * 5000, "a" * 50_000 + "@", "4111111111111111", "x@y.z" * 50]
    got = {r["doc_id"]: [tuple(s) for s in r["base"]] for r in personal_data(frame(spark, texts)).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_contexts_reveal_unseen_identifiers(spark):
    texts = [f"Please call me on +1 555 010 {i}99{i}." for i in range(1, 9)]
    texts += ["Please call me on 555-010-7788.", "The batch 555-010-7788-1 is done", "lot 900 100 200 300 is due"]
    rows = personal_data(frame(spark, texts)).orderBy("doc_id").select(as_text("base").alias("base"), as_text("spans").alias("spans")).collect()
    assert rows[8]["base"] == "" and rows[8]["spans"] == "phone:18:30"
    assert rows[9]["spans"] == rows[10]["spans"] == ""
    assert all(r["spans"] == r["base"] != "" for r in rows[:8])


def test_revealed_identifiers_count_without_context(spark):
    texts = [f"Please write to u{i}@mail.org." for i in range(1, 9)]
    texts += ["Please write to a (at) b (dot) com, c (at) d (dot) com", "c (at) d (dot) com", "e (at) f (dot) com"]
    rows = personal_data(frame(spark, texts)).orderBy("doc_id").select(as_text("spans").alias("spans")).collect()
    assert [r["spans"] for r in rows[8:]] == ["email:16:34,email:36:54", "email:0:18", ""]


def test_redaction_keeps_the_rest(spark):
    rows = redact(frame(spark, ["Write to é.a@b.com or b@c.org!", "nothing", None]).withColumn("n_chars", F.length("text").cast("long"))).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == ["Write to é<email> or <email>!", "nothing", None]
    assert [r["n_chars"] for r in rows] == [29, 7, None]


def test_running_sums_of_a_long_array(spark):
    df = spark.range(1).select(_running(F.sequence(F.lit(1), F.lit(1000))).alias("s"))
    assert df.first()["s"] == [i * (i + 1) // 2 for i in range(1, 1001)]


def test_empty_table(spark):
    assert personal_data(frame(spark, [])).collect() == []


def test_overlapping_spans_go_as_one(spark):
    rows = spark.createDataFrame([("x" * 1020 + "12345" + "é" * 2000 + "67" + "z", [(1020, 2, 1023), (1021, 3, 1025), (1025, 0, 1026), (3025, 1, 3027)])], "text string, spans array<struct<start:int,kind:int,end:int>>")
    assert rows.select(_without("text", "spans")).first()[0] == "x" * 1020 + "<card><email>" + "é" * 1999 + "<ip>z"


def test_a_long_text_full_of_addresses(spark):
    n = 50_000
    text = "".join(f"mail to u{i}@b.org, " for i in range(n))
    began = time.monotonic()
    row = personal_data(frame(spark, [text])).select(F.size("base").alias("n"), F.size("spans").alias("m")).first()
    assert (row["n"], row["m"]) == (n, n)
    assert redact(frame(spark, [text])).first()["text"] == "mail to <email>, " * n
    assert time.monotonic() - began < 60  # hours, if the work grew with the square
