"""Benchmark overlap against a plain scan for every window."""

from __future__ import annotations

import random
import re

from emporium.llm.decontamination import benchmark_overlap


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    out = []
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            n = min(10, len(w))
            for a in range(len(w) - n + 1) if w else ():
                for b in range(len(own) - n + 1):
                    if own[b : b + n] == w[a : a + n]:
                        hit.update(range(b, b + n))
                        found.add(item)
        out.append((i, len(own), len(hit), len(found - {None}), sorted(str(x) for x in found if x is not None)))
    return sorted(out, key=str)


def found(spark, docs, items):
    d = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, item_id string")
    b = spark.createDataFrame([(i, t, "clash") for i, t in items], "item_id long, text string, doc_id string")
    return sorted((tuple(r) for r in benchmark_overlap(d, b).collect()), key=str)


def test_equals_plain_scan_with_odd_rows(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(12)] + ["École", "x1"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 4, 7, 10, 11, 25])))) for i in range(14)]
    items += [items[9], (80, None), (81, " .,"), (None, "Null item of just ten words that may occur somewhere here"), (9, items[3][1])]
    docs = []
    for i in range(60):
        text = rng.choices(vocabulary + ["other", "more"], k=rng.randrange(40))
        for _ in range(rng.randrange(3)):
            passage = rng.choice(items)[1] or ""
            text.insert(rng.randrange(len(text) + 1), passage.upper() if rng.random() < 0.3 else passage.replace(" ", ", "))
        docs.append((i, " ".join(text)))
    docs += [(100, None), (101, ""), docs[4], docs[4], (None, items[6][1]), (4, items[6][1]), (102, items[6][1] + " " + items[6][1])]
    docs += [(103, "null item of JUST ten words that may occur somewhere here, again")]
    assert found(spark, docs, items) == plain(docs, items)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a b c")]) == []
    assert found(spark, [(1, "a b c")], []) == [(1, 3, 0, 0, [])]
