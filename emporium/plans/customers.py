"""Customer retention: delivered order history and loyalty segments per account.

A customer is ``customer_id`` as given; accounts are not merged (see
:mod:`emporium.plans.persons` for per-person reports).  Orders with a NULL
customer form one pseudo-customer, which the original report lets into some
figures and not others; the docstrings say where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.measures import pct, ratio
from emporium.functions.sql_text import pct_sql, ratio_sql, with_curated
from emporium.operators.curation import delivered_orders

SEGMENTS = ("One-Time Buyer", "Returning Customer", "Loyal Customer")


def segment_of(n: Column | str) -> Column:
    """1 order: One-Time Buyer; 2: Returning Customer; 3 or more: Loyal Customer; else NULL."""
    n = F.col(n) if isinstance(n, str) else n
    return (
        F.when(n == 1, SEGMENTS[0]).when(n == 2, SEGMENTS[1]).when(n >= 3, SEGMENTS[2])
    )


def customer_order_history(orders: DataFrame) -> DataFrame:
    """Per ``customer_id`` (NULL included as one row): delivered orders, first and last purchase."""
    return delivered_orders(orders).groupBy("customer_id").agg(
        F.count("order_id").cast("bigint").alias("total_orders"),
        F.min("order_purchase_timestamp").alias("first_order"),
        F.max("order_purchase_timestamp").alias("last_order"),
    )


def customer_segments(orders: DataFrame) -> DataFrame:
    """:func:`customer_order_history` with its ``customer_segment`` label."""
    return customer_order_history(orders).withColumn(
        "customer_segment", segment_of("total_orders")
    )


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per segment: customers, mean delivered orders and share of customers.

    The NULL-customer group counts in its segment's mean but not in
    ``total_customers``.  Segments without any customer give no row.
    """
    per_segment = customer_segments(orders).groupBy("customer_segment").agg(
        F.count("customer_id").cast("bigint").alias("total_customers"),
        ratio(F.sum("total_orders"), F.count(F.lit(1))).alias("avg_orders"),
    )
    everything = Window.partitionBy()
    return per_segment.withColumn(
        "percentage", pct("total_customers", F.sum("total_customers").over(everything))
    ).orderBy(F.col("total_customers").desc(), F.col("customer_segment").asc_nulls_first())


def one_time_buyer_rate(orders: DataFrame) -> DataFrame:
    """One row: customers with exactly one delivered order, as a percentage of customers.

    As in the original report the NULL-customer group may enter the numerator
    but never the denominator.
    """
    return customer_order_history(orders).agg(
        pct(
            F.sum(F.when(F.col("total_orders") == 1, 1).otherwise(0)),
            F.count("customer_id"),
        ).alias("one_time_buyer_percentage")
    )


# Reference SQL (DuckDB, over the raw tables) stating what each report returns.

_HISTORY_CTE = """,
hist AS (
    SELECT customer_id, CAST(count(order_id) AS BIGINT) AS total_orders,
           min(order_purchase_timestamp) AS first_order,
           max(order_purchase_timestamp) AS last_order
    FROM delivered GROUP BY customer_id
),
seg AS (
    SELECT *, CASE WHEN total_orders = 1 THEN 'One-Time Buyer'
                   WHEN total_orders = 2 THEN 'Returning Customer'
                   WHEN total_orders >= 3 THEN 'Loyal Customer' END AS customer_segment
    FROM hist
)"""

CUSTOMER_ORDER_HISTORY_SQL = with_curated(
    _HISTORY_CTE + "\nSELECT customer_id, total_orders, first_order, last_order FROM hist"
)

CUSTOMER_SEGMENTS_SQL = with_curated(
    _HISTORY_CTE
    + "\nSELECT customer_id, total_orders, first_order, last_order, customer_segment FROM seg"
)

CUSTOMER_RETENTION_SQL = with_curated(
    _HISTORY_CTE
    + f""",
ps AS (
    SELECT customer_segment, CAST(count(customer_id) AS BIGINT) AS total_customers,
           {ratio_sql('sum(total_orders)', 'count(*)')} AS avg_orders
    FROM seg GROUP BY customer_segment
)
SELECT customer_segment, total_customers, avg_orders,
       {pct_sql('total_customers', 'sum(total_customers) OVER ()')} AS percentage
FROM ps
ORDER BY total_customers DESC, customer_segment NULLS FIRST"""
)

ONE_TIME_BUYER_RATE_SQL = with_curated(
    _HISTORY_CTE
    + f"""
SELECT {pct_sql('sum(CASE WHEN total_orders = 1 THEN 1 ELSE 0 END)', 'count(customer_id)')}
       AS one_time_buyer_percentage
FROM hist"""
)
