"""The filters that drop whole documents keep the clean ones, with all their columns.  All texts are made up."""

from __future__ import annotations

import random

from emporium.llm.decontamination import remove_contaminated
from emporium.llm.similar_documents import one_per_group
from emporium.llm.toxicity import remove_toxic


def _texts(n, words=30):
    rng = random.Random(5)
    return [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words)) for _ in range(n)]


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def _ids(df):
    assert df.columns == ["doc_id", "text", "score"]
    return sorted(r["doc_id"] for r in df.collect())


def test_toxic_documents_go(spark):
    texts = [f"{t} blatly zorgish" if i % 5 == 0 else t for i, t in enumerate(_texts(400))]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    assert _ids(remove_toxic(_documents(spark, [*texts, None, ""]), labels)) == [i for i in range(402) if i % 5 or i >= 400]


def test_one_document_of_each_group_stays(spark):
    first, second = _texts(2, 100)
    kept = _ids(one_per_group(_documents(spark, [first, second, first, f"{first} more", None, "", None])))
    assert len([i for i in kept if i in (0, 2, 3)]) == 1 and {1, 4, 5, 6} <= set(kept)


def test_documents_with_benchmark_passages_go(spark):
    item, clean, other = _texts(3)
    benchmark = spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string")
    texts = [clean, f"{other} {item} {clean}", None, ""]
    assert _ids(remove_contaminated(_documents(spark, texts), benchmark)) == [0, 2, 3]
