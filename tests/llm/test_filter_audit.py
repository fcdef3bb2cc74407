"""The audit of filter orders against applying the filters one by one; the texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from emporium.llm.filter_audit import audit_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fails(doc_id, text, smaller):
    words = WORD.findall(text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": smaller[text] < doc_id,
    }


def brute(docs, labels):
    smaller, found = {}, Counter()
    for doc_id, text, _ in docs:
        smaller[text or ""] = min(doc_id, smaller.get(text or "", doc_id))
    failed = {d: fails(d, t or "", smaller) for d, t, _ in docs}
    parts = {lang or "" for _, _, lang in docs}
    for part in parts:
        ids = [d for d, _, lang in docs if (lang or "") == part]
        for order in permutations("ABCDE"):
            kept = set(ids)
            for step, f in enumerate(order, 1):
                bad = {d for d in ids if failed[d][f]}
                gone = bad & kept
                kept -= gone
                key = (part, "".join(order), step)
                found[key] = [
                    len(kept), len(gone), len(bad - gone), sum(list(failed[d].values()).count(True) == 1 for d in bad),
                    sum(labels.get(d, (0, 0))[0] == 1 for d in gone), sum(labels.get(d, (0, 0))[1] == 1 for d in gone),
                ]
        for f in "ABCDE":
            keys = [k for k in found if k[0] == part and k[1][k[2] - 1] == f]
            total = sum(found[k][1] for k in keys)
            for k in keys:
                found[k] = [*found[k], total]
    return dict(found)


def test_every_order_equals_step_by_step_filtering(spark):
    rng = random.Random(4)
    docs = []
    for i in range(80):
        vocabulary = [rng.choice(["x{}", "Y{}", "é{}"]).format(j) for j in range(rng.choice([3, 150, 400]))]
        text = rng.choice([" ", "\t", "\n \x0b", "  "]).join(rng.choices(vocabulary, k=rng.choice([0, 5, 199, 200, 300])))
        docs.append((i, text + rng.choice(["", "", " #"]), rng.choice(["en", "de", None])))
    docs += [(100 + i, docs[i % 5][1], "en") for i in range(20)] + [(200, None, "fr"), (201, "", "fr"), (202, "A" * 50_000 + " b" * 300, "")]
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 120, 2)}
    frame = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, lang string, toxic int")
    marks = spark.createDataFrame([(k, *v, "x") for k, v in labels.items()] + [(0, *labels[0], "x"), (None, 1, 1, "x"), (3, None, None, "x")], "doc_id long, quality int, toxic int, text string")
    rows = audit_documents(frame, marks).collect()
    got = {(r["part"], r["filter_order"], r["step"]): list(r[3:]) for r in rows}
    assert len(rows) == len(got) and got == brute(docs, labels)


def test_no_documents_and_no_labels(spark):
    docs = spark.createDataFrame([(1, "a b", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_documents(docs.limit(0), labels).collect() == []
    assert audit_documents(docs, labels).where("removed = 1 and shapley = 120 and unique_fails = 1").count() == 120
