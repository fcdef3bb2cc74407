"""Delivery performance: delivered orders against their promised date.

On time means ``delivered <= estimated`` on full timestamps, so a parcel at
09:00 on a promised midnight is late.  An order with a NULL estimate counts in
the total but is neither on time nor late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.measures import MONEY, cond_count, micros_between, month_of, pct
from emporium.functions.sql_text import days_sql, month_sql, pct_sql, with_curated
from emporium.operators.curation import delivered_orders
from emporium.operators.order_stats import kth_smallest
from emporium.plans.merchandise import categories

DELIVERED_AT = "order_delivered_customer_date"
PROMISED_AT = "order_estimated_delivery_date"


def on_time() -> Column:
    return F.col(DELIVERED_AT) <= F.col(PROMISED_AT)


def late() -> Column:
    return F.col(DELIVERED_AT) > F.col(PROMISED_AT)


def counted_deliveries(orders: DataFrame) -> DataFrame:
    """Delivered orders with a delivery date."""
    return delivered_orders(orders).where(F.col(DELIVERED_AT).isNotNull())


def delivery_counts() -> list[Column]:
    """Aggregates shared by every delivery-performance report."""
    return [
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        cond_count(on_time()).alias("on_time_deliveries"),
        cond_count(late()).alias("late_deliveries"),
    ]


def delivery_performance(orders: DataFrame) -> DataFrame:
    """One row: counted orders, on-time and late counts, on-time percentage."""
    return counted_deliveries(orders).agg(*delivery_counts()).withColumn(
        "on_time_percentage", pct("on_time_deliveries", "total_orders")
    )


def on_time_delivery_rate(orders: DataFrame) -> DataFrame:
    """One row: the headline on-time percentage of :func:`delivery_performance`."""
    return delivery_performance(orders).select(
        F.col("on_time_percentage").alias("on_time_delivery_percentage")
    )



_MICROS_PER_DAY = 86_400_000_000.0


def mean_days(micros: Column | str) -> Column:
    """Mean of a micro-second duration in days: exact integer sum, then one division."""
    m = F.col(micros) if isinstance(micros, str) else micros
    return (F.sum(m.cast("decimal(38,0)")).cast("double") / F.count(m)) / _MICROS_PER_DAY


def monthly_delivery_performance(orders: DataFrame) -> DataFrame:
    """Per purchase month: counted orders, on-time and late counts, on-time percentage."""
    return (
        counted_deliveries(orders)
        .groupBy(month_of("order_purchase_timestamp").alias("order_month"))
        .agg(*delivery_counts())
        .withColumn("on_time_percentage", pct("on_time_deliveries", "total_orders"))
        .orderBy("order_month")
    )


def seller_delivery_performance(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: counted orders it took part in, late ones, late share, mean days to deliver.

    An order belongs to every seller among its items.  The (order, seller)
    pairs are taken within the ``order_id`` partitioning, without a shuffle.
    """
    counted = counted_deliveries(orders).select(
        "order_id",
        late().alias("_late"),
        micros_between("order_purchase_timestamp", DELIVERED_AT).alias("_micros"),
    )
    pairs = items.select("order_id", "seller_id").dropDuplicates()
    return (
        pairs.join(counted, "order_id")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_orders"),
            cond_count(F.col("_late")).alias("late_orders"),
            mean_days("_micros").alias("avg_delivery_days"),
        )
        .withColumn("late_percentage", pct("late_orders", "total_orders"))
        .select("seller_id", "total_orders", "late_orders", "late_percentage", "avg_delivery_days")
    )


def seller_lead_time(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: the time it is given to ship against how its deliveries turn out.

    Over the counted delivered orders a seller took part in, one row per
    (order, seller): the lead time is the days from purchase to the seller's
    latest shipping limit in that order, the delay the days from the promised
    to the actual delivery (negative when early).  Means skip NULL times.
    Pairs are aggregated per (order, seller) before joining the orders, so an
    order with many items of one seller weighs once.
    """
    counted = counted_deliveries(orders).select(
        "order_id",
        "order_purchase_timestamp",
        late().alias("_late"),
        micros_between("order_purchase_timestamp", DELIVERED_AT).alias("_delivery"),
        micros_between(PROMISED_AT, DELIVERED_AT).alias("_delay"),
    )
    pairs = items.groupBy("order_id", "seller_id").agg(F.max("shipping_limit_date").alias("_limit"))
    return (
        pairs.join(counted, "order_id")
        .withColumn("_lead", micros_between("order_purchase_timestamp", "_limit"))
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_orders"),
            mean_days("_lead").alias("avg_lead_days"),
            mean_days("_delivery").alias("avg_delivery_days"),
            mean_days("_delay").alias("avg_delay_days"),
            cond_count(F.col("_late")).alias("late_orders"),
        )
        .withColumn("late_percentage", pct("late_orders", "total_orders"))
        .select(
            "seller_id", "total_orders", "avg_lead_days", "avg_delivery_days", "avg_delay_days",
            "late_orders", "late_percentage",
        )
    )


def category_delivery_performance(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Per category: counted orders containing it, late ones and the late percentage."""
    counted = counted_deliveries(orders).select("order_id", late().alias("_late"))
    pairs = (
        items.select("order_id", "product_id")
        .join(categories(products), "product_id")
        .select("order_id", "product_category")
        .dropDuplicates()
    )
    return (
        pairs.join(counted, "order_id")
        .groupBy("product_category")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_orders"),
            cond_count(F.col("_late")).alias("late_orders"),
        )
        .withColumn("late_percentage", pct("late_orders", "total_orders"))
    )


def delivery_delay_histogram(orders: DataFrame) -> DataFrame:
    """Counted orders with a promised date by whole days late (negative when early)."""
    delay = F.floor(
        micros_between(PROMISED_AT, DELIVERED_AT).cast("double") / _MICROS_PER_DAY
    ).cast("bigint")
    return (
        counted_deliveries(orders)
        .where(F.col(PROMISED_AT).isNotNull())
        .groupBy(delay.alias("delay_days"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_orders"),
            cond_count(late()).alias("late_orders"),
        )
        .orderBy("delay_days")
    )


def delivery_days_stats(orders: DataFrame) -> DataFrame:
    """Per purchase month: mean, exact median, shortest and longest days from purchase to delivery.

    The median is the ``ceil(n/2)``-th smallest value, found without ranking a
    whole month in one task (see :func:`~emporium.operators.order_stats.kth_smallest`).
    """
    days = counted_deliveries(orders).select(
        month_of("order_purchase_timestamp").alias("order_month"),
        micros_between("order_purchase_timestamp", DELIVERED_AT).alias("_micros"),
    ).withColumn("_days", F.col("_micros").cast("double") / _MICROS_PER_DAY)
    summary = days.groupBy("order_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        mean_days("_micros").alias("avg_days"),
        F.min("_days").alias("min_days"),
        F.max("_days").alias("max_days"),
    )
    median = kth_smallest(days, ["order_month"], "_days", [(1, 2)], few_groups=True)
    return (
        summary.join(median.select("order_month", F.col("q0").alias("median_days")), "order_month")
        .select("order_month", "total_orders", "avg_days", "median_days", "min_days", "max_days")
        .orderBy("order_month")
    )


# Reference SQL (DuckDB, over the raw tables) stating what each report returns.

DELIVERY_PERFORMANCE_SQL = with_curated(
    f""",
dp AS (
    SELECT CAST(count(*) AS BIGINT) AS total_orders,
           CAST(sum(CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date
                         THEN 1 ELSE 0 END) AS BIGINT) AS on_time_deliveries,
           CAST(sum(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date
                         THEN 1 ELSE 0 END) AS BIGINT) AS late_deliveries
    FROM delivered WHERE order_delivered_customer_date IS NOT NULL
)
SELECT total_orders, on_time_deliveries, late_deliveries,
       {pct_sql('on_time_deliveries', 'total_orders')} AS on_time_percentage
FROM dp"""
)

ON_TIME_DELIVERY_RATE_SQL = with_curated(
    f""",
dp AS (
    SELECT count(*) AS total_orders,
           sum(CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date
                    THEN 1 ELSE 0 END) AS on_time_deliveries
    FROM delivered WHERE order_delivered_customer_date IS NOT NULL
)
SELECT {pct_sql('on_time_deliveries', 'total_orders')} AS on_time_delivery_percentage FROM dp"""
)

_COUNTED_CTE = """,
cd AS (SELECT * FROM delivered WHERE order_delivered_customer_date IS NOT NULL)"""

MONTHLY_DELIVERY_PERFORMANCE_SQL = with_curated(
    _COUNTED_CTE
    + f""",
m AS (
    SELECT {month_sql('order_purchase_timestamp')} AS order_month,
           CAST(count(*) AS BIGINT) AS total_orders,
           CAST(sum(CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date
                         THEN 1 ELSE 0 END) AS BIGINT) AS on_time_deliveries,
           CAST(sum(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date
                         THEN 1 ELSE 0 END) AS BIGINT) AS late_deliveries
    FROM cd GROUP BY 1
)
SELECT *, {pct_sql('on_time_deliveries', 'total_orders')} AS on_time_percentage FROM m ORDER BY 1"""
)

SELLER_DELIVERY_PERFORMANCE_SQL = with_curated(
    _COUNTED_CTE
    + f""",
pairs AS (SELECT DISTINCT order_id, seller_id FROM items),
s AS (
    SELECT p.seller_id, CAST(count(*) AS BIGINT) AS total_orders,
           CAST(sum(CASE WHEN cd.order_delivered_customer_date > cd.order_estimated_delivery_date
                         THEN 1 ELSE 0 END) AS BIGINT) AS late_orders,
           CAST(sum(date_diff('microsecond', cd.order_purchase_timestamp,
                              cd.order_delivered_customer_date)) AS DOUBLE) / count(*) / 86400000000.0
               AS avg_delivery_days
    FROM pairs p JOIN cd ON p.order_id = cd.order_id GROUP BY 1
)
SELECT seller_id, total_orders, late_orders,
       {pct_sql('late_orders', 'total_orders')} AS late_percentage, avg_delivery_days
FROM s"""
)

CATEGORY_DELIVERY_PERFORMANCE_SQL = with_curated(
    _COUNTED_CTE
    + f""",
pairs AS (SELECT DISTINCT i.order_id, c.product_category FROM items i JOIN cats c ON i.product_id = c.product_id),
s AS (
    SELECT p.product_category, CAST(count(*) AS BIGINT) AS total_orders,
           CAST(sum(CASE WHEN cd.order_delivered_customer_date > cd.order_estimated_delivery_date
                         THEN 1 ELSE 0 END) AS BIGINT) AS late_orders
    FROM pairs p JOIN cd ON p.order_id = cd.order_id GROUP BY 1
)
SELECT product_category, total_orders, late_orders,
       {pct_sql('late_orders', 'total_orders')} AS late_percentage
FROM s"""
)

DELIVERY_DELAY_HISTOGRAM_SQL = with_curated(
    _COUNTED_CTE
    + """
SELECT CAST(floor(CAST(date_diff('microsecond', order_estimated_delivery_date,
                                 order_delivered_customer_date) AS DOUBLE) / 86400000000.0) AS BIGINT)
           AS delay_days,
       CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date
                     THEN 1 ELSE 0 END) AS BIGINT) AS late_orders
FROM cd WHERE order_estimated_delivery_date IS NOT NULL
GROUP BY 1 ORDER BY 1"""
)

DELIVERY_DAYS_STATS_SQL = with_curated(
    _COUNTED_CTE
    + f""",
d AS (
    SELECT {month_sql('order_purchase_timestamp')} AS order_month,
           date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) AS micros,
           {days_sql('order_purchase_timestamp', 'order_delivered_customer_date')} AS days
    FROM cd
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY order_month ORDER BY days) AS rn,
           count(*) OVER (PARTITION BY order_month) AS n
    FROM d
)
SELECT order_month, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(micros) AS DOUBLE) / count(*) / 86400000000.0 AS avg_days,
       max(CASE WHEN rn = (n + 1) // 2 THEN days END) AS median_days,
       min(days) AS min_days, max(days) AS max_days
FROM r GROUP BY 1 ORDER BY 1"""
)

SELLER_LEAD_TIME_SQL = with_curated(
    _COUNTED_CTE
    + f""",
pairs AS (SELECT order_id, seller_id, max(shipping_limit_date) AS lim FROM items GROUP BY 1, 2),
j AS (
    SELECT p.seller_id,
           date_diff('microsecond', cd.order_purchase_timestamp, p.lim) AS lead_us,
           date_diff('microsecond', cd.order_purchase_timestamp, cd.order_delivered_customer_date) AS delivery_us,
           date_diff('microsecond', cd.order_estimated_delivery_date, cd.order_delivered_customer_date) AS delay_us,
           cd.order_delivered_customer_date > cd.order_estimated_delivery_date AS is_late
    FROM pairs p JOIN cd ON p.order_id = cd.order_id
),
s AS (
    SELECT seller_id, CAST(count(*) AS BIGINT) AS total_orders,
           CAST(sum(lead_us) AS DOUBLE) / count(lead_us) / 86400000000.0 AS avg_lead_days,
           CAST(sum(delivery_us) AS DOUBLE) / count(delivery_us) / 86400000000.0 AS avg_delivery_days,
           CAST(sum(delay_us) AS DOUBLE) / count(delay_us) / 86400000000.0 AS avg_delay_days,
           CAST(sum(CASE WHEN is_late THEN 1 ELSE 0 END) AS BIGINT) AS late_orders
    FROM j GROUP BY 1
)
SELECT seller_id, total_orders, avg_lead_days, avg_delivery_days, avg_delay_days, late_orders,
       {pct_sql('late_orders', 'total_orders')} AS late_percentage
FROM s"""
)
