"""The monthly delivered revenue table, kept current from batches of orders and payments.

Every order belongs to one bucket, so each bucket has its own monthly sums.  A
batch computes the sums of the buckets it touches anew from the stored rows,
adds up the months over all buckets (a few rows each) and replaces the months
that changed.  Nothing depends on the split or order of the batches, and
applying one again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from emporium.functions.measures import MONEY, month_of
from emporium.operators.curation import choose_current, delivered_orders
from emporium.sources.schemas import ORDER_PAYMENTS, SHOP_ORDERS
from emporium.streaming.order_rows import add_rows, bucket_of, finish_batch, finished_batches, read_buckets, read_rows, replace_buckets, stored_rows

# ``values`` counts the payments whose value is known.
SUMS = StructType(
    [StructField("order_month", StringType()), StructField("orders", LongType()), StructField("revenue", DecimalType(38, 2)), StructField("values", LongType())]
)


def bucket_sums(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Delivered orders with payment rows and their money, per bucket and month."""
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"), F.count("payment_value").alias("values"))
    return (
        delivered_orders(orders)
        .join(paid, "order_id")
        .groupBy(bucket_of().alias("bucket"), month_of("order_purchase_timestamp").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("paid").cast(MONEY).alias("revenue"), F.sum("values").alias("values"))
    )


def _stored_months(spark: SparkSession, base: str) -> DataFrame:
    return read_rows(spark, f"{base}/months", SUMS)


def _replace_changed_months(spark: SparkSession, base: str) -> None:
    """Add up all buckets and replace the months whose sums differ from the stored ones."""
    names = SUMS.fieldNames()[1:]
    sums = read_buckets(spark, f"{base}/sums", SUMS).groupBy("order_month").agg(*[F.sum(n).alias(n) for n in names])
    same_month = F.col("new.order_month").eqNullSafe(F.col("old.order_month"))
    both = sums.alias("new").join(_stored_months(spark, base).alias("old"), same_month, "full_outer")
    changed = both.where(~(F.struct(*[f"new.{n}" for n in names]).eqNullSafe(F.struct(*[f"old.{n}" for n in names]))))
    # A month that lost all its orders stays, with none.
    rows = changed.select(F.coalesce("new.order_month", "old.order_month"), F.coalesce("new.orders", F.lit(0)), "new.revenue", F.coalesce("new.values", F.lit(0)))
    months = spark.createDataFrame(rows.collect(), SUMS)  # one row a month at most
    months.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_month").parquet(f"{base}/months")


def monthly_table(spark: SparkSession, base: str) -> DataFrame:
    """The monthly report: months with delivered paid orders, revenue NULL when no value is known."""
    return (
        _stored_months(spark, base)
        .where(F.col("orders") > 0)
        .select(
            "order_month",
            F.col("orders").alias("total_orders"),
            F.when(F.col("values") > 0, F.col("revenue")).cast(MONEY).alias("monthly_revenue"),
        )
        .orderBy("order_month")
    )


def merge_month_batch(spark: SparkSession, base: str, order_rows: DataFrame, payment_rows: DataFrame, batch_id: int) -> None:
    """Apply one batch of raw order and payment rows to the stored rows and the monthly table."""
    orders_dir, payments_dir = f"{base}/orders", f"{base}/payments"
    buckets = {*add_rows(spark, orders_dir, SHOP_ORDERS, order_rows), *add_rows(spark, payments_dir, ORDER_PAYMENTS, payment_rows)}
    if not buckets:
        return
    # Both sides lie by order_id already, so the join moves no row again.
    current = choose_current(stored_rows(spark, orders_dir, SHOP_ORDERS, buckets))
    sums = bucket_sums(current, stored_rows(spark, payments_dir, ORDER_PAYMENTS, buckets))
    replace_buckets(sums.hint("rebalance", "bucket"), f"{base}/sums")
    _replace_changed_months(spark, base)


def refresh_batches(spark: SparkSession, base: str, batches: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Apply (orders, payments) batches in order, going on after those already finished; returns the monthly table."""
    done = finished_batches(spark, base)
    for batch_id, (order_rows, payment_rows) in enumerate(batches):
        if batch_id not in done:
            merge_month_batch(spark, base, order_rows, payment_rows, batch_id)
            finish_batch(spark, base, batch_id)
    return monthly_table(spark, base)


def tagged_stream(order_stream: DataFrame, payment_stream: DataFrame) -> DataFrame:
    """Orders and payments as one stream of rows tagged by ``kind``, so one batch holds both."""
    o = order_stream.withColumn("kind", F.lit("order"))
    p = payment_stream.withColumn("kind", F.lit("payment"))
    return o.unionByName(p, allowMissingColumns=True)


def stream_monthly(spark: SparkSession, order_stream: DataFrame, payment_stream: DataFrame, base: str, checkpoint_dir: str) -> DataFrame:
    """Keep the monthly table current from order and payment streams, until both are drained."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        orders = batch.where(F.col("kind") == "order").select(SHOP_ORDERS.fieldNames())
        payments = batch.where(F.col("kind") == "payment").select(ORDER_PAYMENTS.fieldNames())
        merge_month_batch(spark, base, orders, payments, batch_id)

    query = (
        tagged_stream(order_stream, payment_stream)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return monthly_table(spark, base)
