"""The headline figures and the job that runs the thirteen sales reports together."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.measures import one_row
from emporium.operators.curation import Curated
from emporium.plans import customers, delivery, merchandise, sales
from emporium.plans.customers import ONE_TIME_BUYER_RATE_SQL
from emporium.plans.delivery import ON_TIME_DELIVERY_RATE_SQL
from emporium.plans.merchandise import TOP_CATEGORY_SHARE_SQL
from emporium.plans.sales import OVERALL_ORDER_VALUE_SQL
from emporium.sources.tables import Tables
from emporium.sources.writer import write_report


def kpi_summary(c: Curated) -> DataFrame:
    """One row: top-five category share, average order value, one-time buyer and on-time rates."""
    return one_row(
        merchandise.top_category_share(c.items, c.products),
        sales.overall_order_value(c.payments),
        customers.one_time_buyer_rate(c.orders),
        delivery.on_time_delivery_rate(c.orders),
    )


SALES_REPORTS: dict[str, Callable[[Curated], DataFrame]] = {
    "business_snapshot": lambda c: sales.business_snapshot(c.payments, c.customers),
    "top_categories": lambda c: merchandise.top_categories(c.items, c.products),
    "category_profit_margin": lambda c: merchandise.category_profit_margin(c.items, c.products),
    "order_value_stats": lambda c: sales.order_value_stats(c.orders, c.payments, c.items),
    "customer_retention": lambda c: customers.customer_retention(c.orders),
    "monthly_revenue": lambda c: sales.monthly_revenue(c.orders, c.payments),
    "revenue_by_payment_type": lambda c: sales.revenue_by_payment_type(c.payments),
    "top_sellers": lambda c: merchandise.top_sellers(c.items),
    "delivery_performance": lambda c: delivery.delivery_performance(c.orders),
    "top_category_share": lambda c: merchandise.top_category_share(c.items, c.products),
    "overall_order_value": lambda c: sales.overall_order_value(c.payments),
    "one_time_buyer_rate": lambda c: customers.one_time_buyer_rate(c.orders),
    "on_time_delivery_rate": lambda c: delivery.on_time_delivery_rate(c.orders),
}


def sales_report_run(
    spark: SparkSession, tables: Tables, out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Compute the thirteen sales reports on one read of the tables and write each.

    The curated views are checkpointed once and shared.  Each report is
    written to ``<out_dir>/<report>``, replacing the previous run's output; an
    error in any report fails the run.  Returns one row per report with the
    number of rows written, counted from what was written.
    """
    c = Curated(tables).checkpointed()
    counts = []
    for name, build in SALES_REPORTS.items():
        path = write_report(build(c), f"{out_dir}/{name}", fmt)
        written = spark.read.format(fmt).load(path) if fmt != "csv" else spark.read.option("header", True).csv(path)
        counts.append(
            written.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
                F.lit(name).alias("report"), "rows"
            )
        )
    return reduce(DataFrame.unionByName, counts)


# Reference SQL (DuckDB, over the raw tables): the four headline statements side by side.
KPI_SUMMARY_SQL = f"""
SELECT a.top5_revenue_percentage, b.avg_order_value, c.one_time_buyer_percentage,
       d.on_time_delivery_percentage
FROM ({TOP_CATEGORY_SHARE_SQL}) a, ({OVERALL_ORDER_VALUE_SQL}) b,
     ({ONE_TIME_BUYER_RATE_SQL}) c, ({ON_TIME_DELIVERY_RATE_SQL}) d"""
