"""The curated orders table, one current row per order, kept current batch by batch.

Raw rows are appended as they come (see :mod:`~emporium.streaming.order_rows`).
The current rows of the buckets that a batch touches are chosen anew from them
by :func:`~emporium.operators.curation.choose_current` and replace those buckets
of the table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from emporium.operators.curation import choose_current
from emporium.sources.schemas import SHOP_ORDERS
from emporium.streaming import order_rows
from emporium.streaming.order_rows import add_rows, bucket_of, finish_batch, finished_batches, read_buckets, stored_rows

CURATED = StructType([*SHOP_ORDERS.fields, StructField("n_rows", LongType())])


def current_orders(spark: SparkSession, table_dir: str, buckets: Iterable[int] | None = None) -> DataFrame:
    """The curated table, or the given buckets of it."""
    return read_buckets(spark, f"{table_dir}/current", CURATED, buckets).select(CURATED.fieldNames())


def merge_orders(spark: SparkSession, table_dir: str, rows: DataFrame, batch_id: int) -> list[int]:
    """Merge one batch of raw order rows; returns the buckets it touched.  Merging a batch again changes nothing."""
    buckets = add_rows(spark, table_dir, SHOP_ORDERS, rows)
    if buckets:
        current = choose_current(stored_rows(spark, table_dir, SHOP_ORDERS, buckets))
        order_rows.replace_buckets(current.withColumn("bucket", bucket_of()), f"{table_dir}/current")
    return buckets


def upsert_batches(spark: SparkSession, table_dir: str, batches: list[DataFrame]) -> DataFrame:
    """Merge batches in order, going on after those already finished; returns the curated table."""
    done = finished_batches(spark, table_dir)
    for batch_id, rows in enumerate(batches):
        if batch_id not in done:
            merge_orders(spark, table_dir, rows, batch_id)
            finish_batch(spark, table_dir, batch_id)
    return current_orders(spark, table_dir)


def stream_orders(spark: SparkSession, order_stream: DataFrame, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Keep the curated table current from a stream of raw order rows, until the input is drained.

    The stream's checkpoint keeps the progress; a batch that was cut short is merged again.
    """
    query = (
        order_stream.writeStream.foreachBatch(lambda rows, batch_id: merge_orders(spark, table_dir, rows, batch_id) and None)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_orders(spark, table_dir)
