"""Parquet tables of raw rows that grow batch by batch, partitioned by a hash of ``order_id``.

A batch is appended to the buckets its orders fall in.  Equal rows count once when
they are read, so applying a batch again changes nothing, whether it was cut short
or not, and neither split nor order of the batches matters.

Tables derived from the rows are replaced bucket by bucket.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

# A table keeps its number of buckets for life.
BUCKETS = 16
_FINISHED = StructType([StructField("batch", LongType())])


def bucket_of() -> Column:
    """The bucket of a row; a partition of :func:`by_order` holds rows of one bucket."""
    return F.pmod(F.hash("order_id"), F.lit(BUCKETS)).cast("int")


def by_order(rows: DataFrame) -> DataFrame:
    """Rows partitioned by ``order_id`` into a multiple of ``BUCKETS``, so that buckets can be written without another shuffle."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(-(-partitions // BUCKETS) * BUCKETS, "order_id")


def _typed(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("bucket", IntegerType())])


def read_rows(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Rows of a folder, none if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(folder).select(schema.fieldNames())
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_buckets(spark: SparkSession, folder: str, schema: StructType, buckets: Iterable[int] | None = None) -> DataFrame:
    """Rows of a table with their ``bucket``; given buckets go into the partition filter as values."""
    rows = read_rows(spark, folder, _typed(schema))
    return rows if buckets is None else rows.where(F.col("bucket").isin(list(buckets)))


def replace_buckets(rows: DataFrame, folder: str) -> None:
    """Replace the buckets that occur in ``rows``, best partitioned by them; the others stay as they are."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(folder)
    )


def add_rows(spark: SparkSession, folder: str, schema: StructType, rows: DataFrame) -> list[int]:
    """Add a batch of rows to the table in ``folder``; returns the buckets it touched, at most ``BUCKETS``.

    Rows without ``order_id`` belong to no order and are left out.
    """
    new = rows.select(schema.fieldNames()).where(F.col("order_id").isNotNull())
    buckets = sorted(r.bucket for r in new.select(bucket_of().alias("bucket")).distinct().collect())
    if buckets:
        by_order(new).dropDuplicates().withColumn("bucket", bucket_of()).write.mode("append").partitionBy("bucket").parquet(f"{folder}/rows")
    return buckets


def stored_rows(spark: SparkSession, folder: str, schema: StructType, buckets: Iterable[int] | None = None) -> DataFrame:
    """The distinct rows added so far, partitioned by :func:`by_order`."""
    return by_order(read_buckets(spark, f"{folder}/rows", schema, buckets).select(schema.fieldNames())).dropDuplicates()


def finished_batches(spark: SparkSession, folder: str) -> set[int]:
    """Ids of the batches that were applied to the end."""
    return {r.batch for r in read_rows(spark, f"{folder}/finished", _FINISHED).select("batch").distinct().collect()}


def finish_batch(spark: SparkSession, folder: str, batch_id: int) -> None:
    spark.createDataFrame([(batch_id,)], _FINISHED).write.mode("append").parquet(f"{folder}/finished")
