"""Estimates for very large volumes: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
a mergeable quantile summary (``percentile_approx``); both combine map-side
before the shuffle, so memory per group is bounded whatever the group's size.
The relative standard deviation and accuracy below are set well inside the
stated error bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.measures import MONEY, days_between, month_of
from emporium.operators.curation import delivered_orders
from emporium.plans.delivery import DELIVERED_AT, counted_deliveries
from emporium.plans.merchandise import items_with_category
from emporium.plans.sales import payments_per_order

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_by_month(orders: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders (exact) and estimated distinct buying accounts."""
    return (
        delivered_orders(orders)
        .groupBy(month_of("order_purchase_timestamp").alias("order_month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_orders"),
            F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("est_buyers"),
        )
        .orderBy("order_month")
    )


def approx_delivery_days_quantiles(orders: DataFrame) -> DataFrame:
    """Per purchase month: counted orders and estimated 50th, 90th and 99th percentile days."""
    q = F.percentile_approx(
        days_between("order_purchase_timestamp", DELIVERED_AT), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        counted_deliveries(orders)
        .groupBy(month_of("order_purchase_timestamp").alias("order_month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("total_orders"), q.alias("_q"))
        .select(
            "order_month",
            "total_orders",
            F.col("_q")[0].alias("p50_days"),
            F.col("_q")[1].alias("p90_days"),
            F.col("_q")[2].alias("p99_days"),
        )
        .orderBy("order_month")
    )


def approx_median_order_value(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per month: delivered orders with a payment value, estimated median and 90th percentile value."""
    values = (
        delivered_orders(orders)
        .join(payments_per_order(payments), "order_id")
        .where(F.col("paid").isNotNull())
    )
    q = F.percentile_approx("paid", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        values.groupBy(month_of("order_purchase_timestamp").alias("order_month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("total_orders"), q.alias("_q"))
        .select(
            "order_month",
            "total_orders",
            F.col("_q")[0].cast(MONEY).alias("p50_value"),
            F.col("_q")[1].cast(MONEY).alias("p90_value"),
        )
        .orderBy("order_month")
    )


def approx_distinct_products_by_category(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: item rows (repeats included) and estimated distinct products sold."""
    return items_with_category(order_items, products).groupBy("product_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.approx_count_distinct("product_id", DISTINCT_RSD).cast("double").alias("est_products"),
    )


def approx_top_sellers(order_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of all item rows, repeats included, in one pass.

    One built-in sketch tracks 10,000 sellers, which keeps its estimates within
    0.05% of the rows.  At most ``1 / share`` sellers can reach the share, so a
    few more than that are taken from it and the cut is made half a tenth lower.
    """
    most = int(1.2 / share)
    found = order_items.agg(F.expr(f"approx_top_k(seller_id, {most}, 10000)").alias("top"), F.count(F.lit(1)).alias("n"))
    rows = found.select(F.explode("top").alias("t"), "n").where("t.item is not null")
    return rows.where(F.col("t.count") >= 0.95 * share * F.col("n")).select(
        F.col("t.item").alias("seller_id"),
        F.col("t.count").cast("double").alias("est_items"),
        (F.col("t.count") / F.col("n")).cast("double").alias("est_share"),
    )
