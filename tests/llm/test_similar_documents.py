"""Near-duplicate linking against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from emporium.llm import similar_documents as sd

SCHEMA = "doc_id long, text string, key string, n string"


def brute_force(rows, width=5):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group, links = list(range(len(rows))), [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                links[i] += 1
                links[j] += 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), ids[g], n) for r, s, g, n in zip(rows, sets, group, links)), key=str)


def texts(seed: int, n: int = 120):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    passage = " ".join(rng.choices(words, k=40))
    out = []
    for _ in range(n):
        if out and rng.random() < 0.6:  # a copy with some words changed
            own = rng.choice(out[-25:]).split(" ")
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
                own[rng.randrange(len(own))] = rng.choice(words)
        else:
            own = rng.choices(words, k=rng.choice([1, 3, 4, 5, 6, 30, 80, 200]))
            own += [passage] if rng.random() < 0.4 else []
        out.append(" ".join(own))
    return out


def found(spark, rows):
    df = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], SCHEMA)
    return sorted((tuple(r) for r in sd.near_duplicates(df).collect()), key=str)


def test_equals_brute_force_with_odd_rows(spark):
    rows = list(enumerate(texts(1)))
    rows += [(900, None), (901, ""), (902, " \n\t"), (903, "É A b C"), (904, "É a B c"), (905, "é a b c"), (0, rows[0][1])]
    rows += [(None, "one two three four five six"), (None, "one two three four five six")]
    rows += [(907, "a b c d e f"), (908, "a b c d e f")]
    assert found(spark, rows) == brute_force(rows)


def test_clusters_split_into_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(sd, "TASK_SHINGLES", 700)
    rows = list(enumerate(texts(2)))
    assert found(spark, rows) == brute_force(rows)


def test_empty_table(spark):
    assert found(spark, []) == []


@pytest.mark.parametrize("n", [1, 2, 4, 5, 9, 10, 37, 500])
def test_cuts_leave_something_to_meet_by(n):
    kept, spare = sd._cuts(n, 80)
    assert 0 <= spare < kept <= n


def test_prefix_tree_finds_every_similar_set():
    rng = np.random.default_rng(3)
    sets = []
    for _ in range(150):
        base = sets[rng.integers(len(sets))] if sets and rng.random() < 0.7 else rng.integers(0, 400, rng.integers(1, 60))
        sets.append(np.unique(np.append(rng.permutation(base)[: max(1, len(base) - rng.integers(3))], rng.integers(0, 400, rng.integers(3)))))
    sets = [np.array(s) for s in {tuple(s.tolist()) for s in sets}]
    _, partners = sd.link_sets(sets, 80)
    for i, a in enumerate(sets):
        want = [j for j, b in enumerate(sets) if j != i and 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))]
        assert partners[i].tolist() == want


def test_lists_sent_to_all_tasks_are_no_longer_than_the_table(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(sd, "broadcast_if_small", lambda df, *size: sent.append(df.count()) or df)
    rows = list(enumerate(texts(3)))
    assert found(spark, rows) == brute_force(rows)
    assert max(sent) <= len(rows)


def test_a_million_rows_are_not_sent_to_all_tasks(spark):
    many = spark.range(1_000_000)
    assert sd.broadcast_if_small(many) is many
