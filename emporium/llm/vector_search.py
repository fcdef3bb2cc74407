"""Nearest neighbours by inner product, over randomly rotated one-bit codes.

Each vector is turned by a fixed random rotation and kept as one sign bit per
dimension, packed, with its length and one correction scalar.  For a query,
the codes give an unbiased estimate of every inner product and a bound on its
error.  Only vectors whose upper bound reaches the k-th best lower bound are
compared with the original vectors.

Vectors and queries are dealt into blocks, and every block of queries meets
every block of vectors in a task of its own.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.storage import stored

K = 20
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 4_096
# Half-width of the error bound in standard errors.
CONFIDENCE = 2.5


@cache
def rotation(dimension: int) -> np.ndarray:
    """The same random orthogonal matrix in every task."""
    q, r = np.linalg.qr(np.random.default_rng(dimension).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


class SignCodes:
    """Packed sign bits of rotated vectors, with what turns them into estimates."""

    def __init__(self, vectors: np.ndarray):
        self.dimension = vectors.shape[1]
        self.lengths = np.linalg.norm(vectors, axis=1)
        turned = (vectors / self.lengths[:, None]) @ rotation(self.dimension)
        self.bits = np.packbits(turned > 0, axis=1)
        # Cosine between a unit vector and its code.
        self.quality = np.abs(turned).sum(axis=1) / np.sqrt(self.dimension)

    def estimate(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of each query with each coded vector, and their error bounds."""
        signs = np.unpackbits(self.bits, axis=1, count=self.dimension).astype(np.float32) * 2 - 1
        turned = (queries @ rotation(self.dimension)).astype(np.float32)
        scale = self.lengths / self.quality
        about = (turned @ signs.T) / np.sqrt(self.dimension) * scale
        spread = np.sqrt(np.maximum(0, 1 - self.quality**2) / max(1, self.dimension - 1)) * scale
        return about, CONFIDENCE * np.linalg.norm(queries, axis=1)[:, None] * spread


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """For each query its ``k`` best in this block, itself excepted: (query, id, score) columns."""
    codes, out = SignCodes(vectors), []
    for first in range(0, len(queries), 256):
        part = queries[first : first + 256]
        about, error = codes.estimate(part)
        for row, query in enumerate(part):
            name = query_ids[first + row]
            other = ids != name
            low, high = (about[row] - error[row])[other], (about[row] + error[row])[other]
            if len(low) > k:
                near = np.flatnonzero(other)[high >= np.partition(low, -k)[-k]]
            else:
                near = np.flatnonzero(other)
            scores = (vectors[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -scores))[:k]
            out.append((np.full(len(best), name), ids[near][best], scores[best]))
    return [np.concatenate(c) for c in zip(*out, strict=True)]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.chunked_array([c.flatten() for c in column.chunks], column.type.value_type).to_numpy()
    return flat.astype(np.float64).reshape(len(column), -1)


def _search(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(vectors) and len(queries):
            found = search_block(vectors["vec_id"].to_numpy(), _matrix(vectors["embedding"]), queries["vec_id"].to_numpy(), _matrix(queries["embedding"]), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    return run


def nearest(embeddings: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """Find the ``k`` nearest other rows of each query row, by inner product.

    ``embeddings`` needs vec_id and embedding; other columns are not read.
    Returns ``query_id, rank, vec_id, score``, ranks from 1, ties to the smaller
    vec_id; scores are computed in double precision on the original vectors.
    Rows with a NULL id, and vectors that are NULL, empty, zero or hold NULL or
    non-finite components, take no part; neither do pairs of different
    dimension.  Of rows that repeat a vec_id the smallest vector counts.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(usable)
    rows = rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("dimension", F.size("embedding"))
    rows = stored(rows, "vectors")
    asked = rows.where(is_query)
    blocks, parts = max(1, -(-rows.count() // BLOCK_VECTORS)), max(1, -(-asked.count() // BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, n: int, facing: str, m: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn(facing, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    keys = ["dimension", "block", "part"]
    left = dealt(rows, "block", blocks, "part", parts).groupBy(*keys)
    right = dealt(asked, "part", parts, "block", blocks).groupBy(*keys)
    found = left.cogroup(right).applyInArrow(_search(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_job(spark, folder: str) -> DataFrame:
    """The 20 nearest rows of every twentieth vector in ``folder``."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
