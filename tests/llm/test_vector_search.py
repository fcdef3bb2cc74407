"""Vector search against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from emporium.llm import vector_search as vs


def test_recall_and_order(spark, monkeypatch):
    monkeypatch.setattr(vs, "BLOCK_VECTORS", 300)
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((12, 32))
    vectors = (centres[rng.integers(12, size=900)] + 0.5 * rng.standard_normal((900, 32))).astype(np.float32)
    vectors[7] = vectors[3]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [(2000, None, ""), (2020, [0.0] * 32, ""), (2040, [float("nan")] * 32, ""), (2060, [None] * 32, ""), (2080, [], ""), rows[20], (None, rows[1][1], "")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    found = vs.nearest(df, F.col("vec_id") % 20 == 0).toPandas()
    exact, hits = vectors.astype(float) @ vectors.astype(float).T, 0
    assert set(found.query_id) == set(range(0, 900, 20))
    for q, part in found.groupby("query_id"):
        part = part.sort_values("rank")
        assert part["rank"].tolist() == list(range(1, 21)) and q not in part.vec_id.tolist()
        assert np.allclose(part.score, exact[q, part.vec_id], rtol=0, atol=1e-12)
        best = [i for i in np.lexsort((np.arange(900), -exact[q])) if i != q][:20]
        hits += len(set(best) & set(part.vec_id))
    assert hits >= 0.97 * len(found)


def test_fewer_candidates_than_asked(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in vs.nearest(df, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 2, 2.0), (0, 2, 1, 1.0)]
    assert vs.nearest(df.limit(0), F.col("vec_id") == 0).collect() == []
