"""What each quality filter removes, redoes or loses, in every order of application.

A document's failed filters do not depend on the order in which filters run, so
documents are first summed per part and set of failed filters.  For an order, a
document goes at the least position among its failed filters: the min-plus
product of the failure matrix (0 where a filter fails, else infinity) and the
matrix of filter positions (the inverse permutations).  Weighted scatter counts
of those steps give what every filter removes and what it finds already gone.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import stored

FILTERS = "ABCDE"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _text_failures(text: Column) -> Column:
    """Bits 0 to 3: too short, too repetitive, too many capitals, symbols."""
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\f\r", " " * 5), " "), "")
    few = F.size(words) < 200
    repetitive = 100 * F.size(F.array_distinct(words)) < 50 * F.size(words)
    shouting = 100 * (F.length(text) - F.length(F.translate(text, _UPPER, ""))) > 3 * F.length(text)
    tests = (few, repetitive, shouting, text.rlike("[#$%&*|]"))
    return sum((test.cast("int") * (1 << i) for i, test in enumerate(tests)), F.lit(0))


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows ``part, mask, docs, good, toxic``: documents by language and failed filters.

    Bit i of ``mask`` stands for the i-th of ``FILTERS``; the last one fails for
    every document whose text a smaller ``doc_id`` has too.  Copies agree in all
    other bits, so only the first document of each text is singled out: the
    copies are what all documents leave after taking the first ones away.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    docs = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), _text_failures(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest"))
    docs = docs.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    docs = stored(docs, "filter-failures")

    sums = [F.count(F.lit(1)).alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    every = docs.groupBy("part", "mask").agg(*sums)
    first = docs.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "mask", "good", "toxic")).alias("d")).select("d.*")
    first = first.groupBy("part", "mask").agg(*sums)
    copy = (F.col("mask") + F.lit(1 << 4)).alias("mask")
    away = first.select("part", copy, *((-F.col(c)).alias(c) for c in ("docs", "good", "toxic")))
    parts = every.select("part", copy, "docs", "good", "toxic").union(away).union(first)
    return parts.groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in ("docs", "good", "toxic")))


def removal_steps(masks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """For each mask and order, the step that removes it (the number of filters if none does)."""
    n = positions.shape[1]
    wait = np.where(masks[:, None] >> np.arange(n) & 1, 0, n)
    return np.minimum((wait[:, None, :] + positions[None]).min(axis=2), n)


def _audit(names: str):
    n = len(names)
    orders = np.array(list(permutations(range(n))))
    positions = np.argsort(orders, axis=1)
    labels = ["".join(names[f] for f in order) for order in orders]

    def run(table: pa.Table) -> pa.Table:
        masks = table["mask"].to_numpy()
        docs, good, toxic = (table[c].to_numpy() for c in ("docs", "good", "toxic"))
        steps = removal_steps(masks, positions)
        cells = steps + (n + 1) * np.arange(len(orders))

        def scattered(weights: np.ndarray) -> np.ndarray:
            sums = np.zeros(len(orders) * (n + 1), np.int64)
            np.add.at(sums, cells, np.broadcast_to(weights[:, None], cells.shape))
            return sums.reshape(-1, n + 1)[:, :n]

        removed = scattered(docs)
        fails = np.array([docs[masks >> f & 1 == 1].sum() for f in range(n)])
        alone = np.array([docs[masks == 1 << f].sum() for f in range(n)])
        shares = np.take_along_axis(removed, positions, axis=1).sum(axis=0)
        counts = (docs.sum() - removed.cumsum(axis=1), removed, fails[orders] - removed, alone[orders], scattered(good), scattered(toxic), shares[orders])
        rows = removed.size
        columns = {
            "part": pa.array([table["part"][0].as_py()] * rows, pa.string()),
            "filter_order": pa.array([o for o in labels for _ in range(n)]),
            "step": pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))),
        }
        return pa.table(columns | {name: pa.array(c.ravel().astype(np.int64)) for name, c in zip(_COUNTS, counts, strict=True)})

    return run


def audit_filters(counts: DataFrame, names: str = FILTERS) -> DataFrame:
    """Apply the filters named by the letters of ``names`` in every order.

    ``counts``: part, mask, docs, good, toxic (see ``failure_counts``), at most
    one row per set of filters in each part.  Returns for each part, order and
    step: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its
    filter but are gone), ``unique_fails`` (fail no other filter), ``good_lost``
    and ``toxic_lost`` among the removed, and ``shapley``: what its filter
    removes summed over all orders.
    """
    return counts.groupBy("part").applyInArrow(_audit(names), "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in _COUNTS))


def audit_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the five text filters over whole documents, per language.

    A NULL text is empty and a NULL language the empty string.  Of rows that
    repeat a ``doc_id`` with one text, the smallest row counts as the first and
    the rest as copies; a label that comes twice counts once.  No documents, no
    rows.  Other columns are not read.
    """
    return audit_filters(failure_counts(documents, labels))


def filter_audit_job(spark, folder: str) -> DataFrame:
    """Audit the filters over the documents in ``folder``."""
    return audit_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
