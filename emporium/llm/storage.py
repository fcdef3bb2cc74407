"""Intermediate tables in the cluster's shared folder, and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side of a join is broadcast only below this many bytes of estimated row data.
BROADCAST_BYTES = 48 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and return it read back.

    This cuts lineage in a way that survives lost executors: the folder is
    shared by the cluster, and each call writes a folder of its own.
    """
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: int = 96) -> DataFrame:
    """Hint a broadcast when ``df`` (best already stored) is counted to be small.

    ``row_bytes`` estimates one row in memory; a few numbers take about 100 bytes in
    the hash table that is sent out.  Beyond ``BROADCAST_BYTES`` the
    frame is returned as it is and Spark joins it by shuffling.
    """
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df
