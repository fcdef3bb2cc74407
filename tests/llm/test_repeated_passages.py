"""Repeated passages against a brute-force search; the texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from emporium.llm import repeated_passages
from emporium.llm.repeated_passages import cut_repeats, merged, repeat_groups


def brute(docs, length):
    """Mark each byte that a string covers which stands earlier."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            part = data[i : i + length]
            if part in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(part)
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(gone)))
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out[doc_id] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def made_up_documents(seed: int):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé ñ", k=rng.randint(2, 9))) for _ in range(300)]
    passage = [" ".join(rng.choices(words, k=n)) for n in (15, 20, 25, 40, 60, 200)]
    docs = []
    for i in range(120):
        parts = [rng.choice(passage) if rng.random() < 0.4 else " ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(rng.randint(0, 9))]
        docs.append((i, " ".join(parts)))
    near = docs[7][1] + " ".join(rng.choices(words, k=300))
    docs += [(200 + i, near[:k] + "X" + near[k:]) for i, k in enumerate(rng.choices(range(len(near)), k=40))]
    docs += [(300 + i, near) for i in range(10)]
    return docs + [(400, None), (401, ""), (402, "a" * 99), (403, "a" * 100), (404, "ab" * 900), (405, "\0" * 300), (406, "x" * 99 + "\0" + "x" * 120)]


def check(spark, docs):
    frame = spark.createDataFrame([(d, t, -1) for d, t in docs], "doc_id long, text string, start int").repartition(5)
    rows = cut_repeats(frame).collect()
    got = {r["doc_id"]: tuple(r[1:5]) for r in rows}
    assert len(rows) == len(docs) and got == brute(docs, 100)


def test_cuts_equal_brute_force(spark):
    check(spark, made_up_documents(1))


def test_seeds_with_many_pieces(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SEED_PIECES", 3)
    check(spark, made_up_documents(2))


def test_repeated_rows_lost_ids_and_no_rows(spark):
    text = " ".join(map(str, range(60)))
    frame = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    rows = sorted((r["doc_id"] or 0, r["n_removed"]) for r in cut_repeats(frame).collect())
    assert rows == [(0, 0), (1, 0), (1, 0), (2, len(text))]
    assert cut_repeats(frame.limit(0)).collect() == []


def test_groups_hold_all_places_of_maximal_repeats():
    texts = [b"1shared words and more|", b"2shared words and more!", b"3shared words or less", b"4none"]
    groups = dict(repeat_groups(texts, [(i, 10 * i) for i in range(4)], 8))
    assert groups == {21: [(0, 1), (1, 11)], 13: [(0, 1), (2, 21)]}


def test_spans_unite():
    spans = merged(np.array([2, 1, 1, 1, 2]), np.array([0, 5, 0, 10, 9]), np.array([3, 5, 4, 2, 1]))
    assert [c.tolist() for c in spans] == [[1, 1, 2, 2], [0, 5, 0, 9], [4, 7, 3, 1]]
