"""Nearest examples against brute force, and accuracy on held-out texts made up for the test."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from emporium.llm.toxicity import BlockMaxIndex, Scorer, toxicity


def test_index_finds_the_exact_nearest():
    rng = np.random.default_rng(6)
    dense = np.zeros((300, 40))
    for row in dense:
        row[rng.choice(40, rng.integers(1, 8), replace=False)] = rng.random()
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    index = BlockMaxIndex([(np.flatnonzero(r), r[r > 0]) for r in dense], np.zeros(300), np.arange(300), 40)
    for q in dense[:50]:
        cosines = np.round(dense @ q, 9)
        _, got = index.nearest(np.flatnonzero(q), q[q > 0], 10)
        assert np.allclose(got, np.sort(cosines)[::-1][:10])


def test_rare_terms_and_skipped_blocks_stay_exact():
    rng = np.random.default_rng(7)
    dense = np.zeros((1500, 400))
    for i, row in enumerate(dense):
        row[rng.choice(40, 5, replace=False)] = rng.random(5) / 4
        row[40 + i // 30 * 7 + rng.choice(7, 3, replace=False)] = 1
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    vectors = [(np.flatnonzero(r), r[r > 0]) for r in dense]
    index = BlockMaxIndex(vectors, np.zeros(1500), np.arange(1500), 400, common=40)
    found = index.nearest_of_each(vectors[:5], 10, [np.array([i]) for i in range(5)])
    for i, (places, got) in enumerate(found):
        cosines = dense @ dense[i]
        cosines[i] = 0
        assert i not in places and np.allclose(got, np.sort(cosines)[::-1][:10]) and np.allclose(cosines[places], got)


def test_blocks_that_cannot_hold_a_nearest_example_are_not_read():
    rng = np.random.default_rng(8)
    topics = rng.random((20, 60)) * (rng.random((20, 60)) < 0.2)
    dense = topics[rng.integers(0, 20, 3000)] + rng.random((3000, 60)) * (rng.random((3000, 60)) < 0.03)
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    vectors = [(np.flatnonzero(r), r[r > 0]) for r in dense]
    index = BlockMaxIndex(vectors, np.zeros(3000), np.arange(3000), 60)
    for i, (_, got) in enumerate(index.nearest_of_each(vectors[:100], 10)):
        assert np.allclose(got, np.sort(dense @ dense[i])[::-1][:10])
    assert index.read < 0.5 * index.seen


def test_copies_find_their_example_without_telling_words(spark):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(30)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(60)], "doc_id long, toxic int")
    nearest = {r["doc_id"]: r["evidence"][:1] for r in toxicity(docs, labels).collect()}
    assert all(nearest[100 + i] == [i] for i in range(60))


def test_learns_what_labels_mark(spark):
    rng = random.Random(1)
    plain, harsh = [f"w{chr(97 + i)}ord{chr(97 + j)}" for i in range(20) for j in range(9)], ["zorgish", "zorgen", "blatly"]
    rows, labels = [], []
    for i in range(900):
        bad = rng.random() < 0.2
        text = rng.choices(plain, k=40) + (rng.choices(harsh, k=2) if bad else [])
        rng.shuffle(text)
        rows.append((i, " ".join(text), 1 - bad))
        labels.append((i, int(bad), "clash"))
    extra = [(2000, None, 0), (2001, "", 0), rows[0], (None, "zorgish blatly", 0)]
    docs = spark.createDataFrame(rows + extra, "doc_id long, text string, toxic int")
    known = spark.createDataFrame(labels[:600] + [(None, 1, ""), (5, None, ""), labels[3]], "doc_id long, toxic int, text string")
    got = [(r["doc_id"], r["score"]) for r in toxicity(docs, known).collect()]
    assert len(got) == len(rows) + 4 and all(0 <= s <= 1 for _, s in got)
    scores = dict(got)
    assert all((scores[i] >= 0.3) == bool(bad) for i, bad, _ in labels[600:])
    assert scores[2000] == scores[2001] < 0.3 < scores[None]


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r["score"] for r in toxicity(docs, labels).collect()] == [0.5]
    assert toxicity(docs.limit(0), labels).collect() == []


def test_the_index_is_built_in_little_memory():
    rng = np.random.default_rng(9)
    rows = [np.unique((50_000 * rng.random(500) ** 4).astype(np.int32)) for _ in range(2000)]
    columns = {"terms": rows, "counts": [np.ones(len(r), np.int32) for r in rows]}
    examples = pa.table({"doc_id": range(2000), "toxic": [0, 1] * 1000} | {n: pa.array(c, pa.list_(pa.int32())) for n, c in columns.items()})
    tracemalloc.start()
    scorer = Scorer([""] * 50_000, np.ones(50_000), 1.0, examples)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert scorer.votes([(rows[7], columns["counts"][7], 0.0)])[0][1][0] == 7
    assert peak < 60 * sum(map(len, rows))


def test_a_search_takes_little_more_memory_than_its_cosines():
    rng = np.random.default_rng(10)
    vectors = [(rng.choice(2000, 200, replace=False), np.full(200, 200**-0.5)) for _ in range(2000)]
    index = BlockMaxIndex(vectors, np.zeros(2000), np.arange(2000), 2000, common=10)
    tracemalloc.start()
    found = index.nearest_of_each(vectors[:128], 5)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [places[0] for places, _ in found] == list(range(128))
    assert peak < 6 * 128 * 2000 * 8
