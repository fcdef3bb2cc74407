"""Live reports over the tables the streams keep current.

The streams maintain the bronze tables and the curated orders table; each
live report is the batch report evaluated over them, so a late or changed
row is reflected the next time the report is read, and after all input is
processed the live report equals the batch report over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.operators.curation import curated_items, curated_payments
from emporium.plans import delivery, merchandise, sales
from emporium.streaming.curated_orders import current_orders
from emporium.streaming.ingest import bronze_table


def live_order_status_counts(spark: SparkSession, orders_dir: str) -> DataFrame:
    return sales.order_status_summary(current_orders(spark, orders_dir)).select("order_status", "total_orders")


def live_delivery_performance(spark: SparkSession, orders_dir: str) -> DataFrame:
    return delivery.monthly_delivery_performance(current_orders(spark, orders_dir))


def live_business_snapshot(spark: SparkSession, bronze_dir: str) -> DataFrame:
    payments = curated_payments(bronze_table(spark, bronze_dir, "order_payments"))
    return sales.business_snapshot(payments, bronze_table(spark, bronze_dir, "shop_customers"))


def live_top_sellers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return merchandise.top_sellers(curated_items(bronze_table(spark, bronze_dir, "order_items")))


def live_category_revenue(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Items whose product has not arrived yet are kept in bronze and count once it does."""
    items = curated_items(bronze_table(spark, bronze_dir, "order_items"))
    return merchandise.category_revenue(items, bronze_table(spark, bronze_dir, "products"))
