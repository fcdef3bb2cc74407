"""Where buyers are: delivered orders and money paid per customer state and city.

Orders are first reduced to one row per account (orders, money paid), then
joined to the accounts: both sides of that join have one row per account, so
an account with very many orders cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.measures import MONEY, norm_city, norm_state
from emporium.functions.sql_text import with_curated
from emporium.operators.curation import delivered_orders
from emporium.plans.sales import payments_per_order


def delivered_per_account(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per ``customer_id``: delivered orders and the money paid for them (NULL if none)."""
    return (
        delivered_orders(orders)
        .join(payments_per_order(payments), "order_id", "left")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("paid").alias("paid"))
    )


def _per_place(orders, payments, customers, place) -> DataFrame:
    accounts = customers.select("customer_id", place.alias("_place"))
    return delivered_per_account(orders, payments).join(accounts, "customer_id")


def state_revenue(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state (trimmed, upper-cased): delivered orders, buyers and money paid."""
    return (
        _per_place(orders, payments, customers, norm_state())
        .groupBy(F.col("_place").alias("customer_state"))
        .agg(
            F.sum("orders").cast("bigint").alias("total_orders"),
            F.count_distinct("customer_id").cast("bigint").alias("total_customers"),
            F.sum("paid").cast(MONEY).alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("customer_state").asc_nulls_first())
    )


def city_revenue_top(
    orders: DataFrame, payments: DataFrame, customers: DataFrame, n: int = 20
) -> DataFrame:
    """The ``n`` cities with the most money paid on delivered orders, spellings folded."""
    return (
        _per_place(orders, payments, customers, norm_city())
        .groupBy(F.col("_place").alias("customer_city"))
        .agg(
            F.sum("orders").cast("bigint").alias("total_orders"),
            F.sum("paid").cast(MONEY).alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("customer_city").asc_nulls_first())
        .limit(n)
    )


# Reference SQL (DuckDB, over the raw tables) stating what each report returns.

_PLACE_CTE = """,
pp AS (SELECT order_id, sum(payment_value) AS paid FROM payments GROUP BY 1),
dc AS (
    SELECT o.order_id, c.customer_id, upper(trim(c.customer_state)) AS customer_state,
           lower(trim(regexp_replace(c.customer_city, '\\s+', ' ', 'g'))) AS customer_city, pp.paid
    FROM delivered o JOIN shop_customers c ON o.customer_id = c.customer_id
    LEFT JOIN pp ON o.order_id = pp.order_id
)"""

STATE_REVENUE_SQL = with_curated(
    _PLACE_CTE
    + """
SELECT customer_state, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers,
       CAST(sum(paid) AS DECIMAL(38,2)) AS total_revenue
FROM dc GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST, customer_state NULLS FIRST"""
)

CITY_REVENUE_TOP_SQL = with_curated(
    _PLACE_CTE
    + """
SELECT customer_city, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(paid) AS DECIMAL(38,2)) AS total_revenue
FROM dc GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST, customer_city NULLS FIRST LIMIT 20"""
)
