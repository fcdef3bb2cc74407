"""Monthly trends of delivered orders: revenue by category, seller and method, growth, top-k.

``order_month`` is the purchase time as ``yyyy-MM``; months without rows
give no row.  Items and payments join curated orders on ``order_id``, which
all three are partitioned by, so the join needs no extra shuffle when it is
not broadcast.  Top-k per month uses a rank filter, which Spark turns into a
group limit applied before the window's shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.measures import MONEY, month_of, norm_lower, pct, ratio
from emporium.functions.sql_text import month_sql, pct_sql, ratio_sql, with_curated
from emporium.operators.curation import delivered_orders
from emporium.plans.merchandise import categories
from emporium.plans.sales import monthly_revenue, paid_delivered_orders


def delivered_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Item rows of delivered orders with the order's ``order_month``."""
    months = delivered_orders(orders).select(
        "order_id", month_of("order_purchase_timestamp").alias("order_month")
    )
    return months.join(items, "order_id")


def category_monthly_revenue(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per (month, category): item revenue, distinct orders and item rows."""
    return (
        delivered_items(orders, items)
        .join(categories(products), "product_id")
        .groupBy("order_month", "product_category")
        .agg(
            F.sum("price").cast(MONEY).alias("total_revenue"),
            F.count_distinct("order_id").cast("bigint").alias("total_orders"),
            F.count(F.lit(1)).cast("bigint").alias("total_items"),
        )
    )


def seller_monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per (seller, month): item revenue, freight, distinct orders and item rows."""
    return delivered_items(orders, items).groupBy("seller_id", "order_month").agg(
        F.sum("price").cast(MONEY).alias("total_revenue"),
        F.sum("freight_value").cast(MONEY).alias("total_freight"),
        F.count_distinct("order_id").cast("bigint").alias("total_orders"),
        F.count(F.lit(1)).cast("bigint").alias("total_items"),
    )


def monthly_order_value(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per month: delivered paid orders, money paid, mean and largest order payment total."""
    return (
        paid_delivered_orders(orders, payments)
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_orders"),
            F.sum("paid").cast(MONEY).alias("monthly_revenue"),
            F.max("paid").cast(MONEY).alias("max_order_value"),
        )
        .withColumn("avg_order_value", ratio("monthly_revenue", "total_orders"))
        .select("order_month", "total_orders", "monthly_revenue", "avg_order_value", "max_order_value")
        .orderBy("order_month")
    )


def payment_type_monthly(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per (month, method): distinct orders, money paid and payment rows of delivered orders."""
    months = delivered_orders(orders).select(
        "order_id", month_of("order_purchase_timestamp").alias("order_month")
    )
    return (
        months.join(payments, "order_id")
        .groupBy("order_month", norm_lower("payment_type").alias("payment_method"))
        .agg(
            F.count_distinct("order_id").cast("bigint").alias("total_orders"),
            F.sum("payment_value").cast(MONEY).alias("total_revenue"),
            F.count(F.lit(1)).cast("bigint").alias("payments"),
        )
    )


def _previous_month(month: str) -> F.Column:
    first = F.to_date(F.concat(F.col(month), F.lit("-01")))
    return F.date_format(F.add_months(first, -1), "yyyy-MM")


def revenue_growth_monthly(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """:func:`monthly_revenue` beside the previous calendar month's revenue and the growth.

    The window has no partition key: it runs over one row per month.
    """
    by_month = Window.orderBy("order_month")
    monthly = monthly_revenue(orders, payments)
    prev = F.when(
        F.lag("order_month").over(by_month) == _previous_month("order_month"),
        F.lag("monthly_revenue").over(by_month),
    )
    return (
        monthly.withColumn("prev_month_revenue", prev.cast(MONEY))
        .withColumn(
            "growth_percentage",
            pct(F.col("monthly_revenue") - F.col("prev_month_revenue"), "prev_month_revenue"),
        )
        .orderBy("order_month")
    )


def revenue_running_total(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """:func:`monthly_revenue` with cumulative orders and revenue up to each month."""
    upto = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        monthly_revenue(orders, payments)
        .withColumn("cumulative_orders", F.sum("total_orders").over(upto).cast("bigint"))
        .withColumn("cumulative_revenue", F.sum("monthly_revenue").over(upto).cast(MONEY))
        .orderBy("order_month")
    )


def top_sellers_per_month(orders: DataFrame, items: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` sellers with the most item revenue in each month, then by ``seller_id``."""
    per = delivered_items(orders, items).groupBy("order_month", "seller_id").agg(
        F.sum("price").cast(MONEY).alias("total_revenue"),
        F.count_distinct("order_id").cast("bigint").alias("total_orders"),
    )
    order = Window.partitionBy("order_month").orderBy(
        F.col("total_revenue").desc(), F.col("seller_id").asc_nulls_first()
    )
    return (
        per.withColumn("seller_rank", F.row_number().over(order).cast("bigint"))
        .where(F.col("seller_rank") <= k)
        .select("order_month", "seller_rank", "seller_id", "total_revenue", "total_orders")
    )


def top_categories_per_month(
    orders: DataFrame, items: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """The ``k`` categories with the most item revenue per month and their share of the month."""
    per = (
        delivered_items(orders, items)
        .join(categories(products), "product_id")
        .groupBy("order_month", "product_category")
        .agg(F.sum("price").cast(MONEY).alias("total_revenue"))
    )
    month = Window.partitionBy("order_month")
    order = month.orderBy(F.col("total_revenue").desc(), F.col("product_category").asc_nulls_first())
    return (
        per.withColumn("month_percentage", pct("total_revenue", F.sum("total_revenue").over(month)))
        .withColumn("category_rank", F.row_number().over(order).cast("bigint"))
        .where(F.col("category_rank") <= k)
        .select("order_month", "category_rank", "product_category", "total_revenue", "month_percentage")
    )


# Reference SQL (DuckDB, over the raw tables) stating what each report returns.

_DELIVERED_ITEMS_CTE = f""",
di AS (
    SELECT i.*, {month_sql('o.order_purchase_timestamp')} AS order_month
    FROM delivered o JOIN items i ON o.order_id = i.order_id
)"""

CATEGORY_MONTHLY_REVENUE_SQL = with_curated(
    _DELIVERED_ITEMS_CTE
    + """
SELECT di.order_month, c.product_category,
       CAST(sum(di.price) AS DECIMAL(38,2)) AS total_revenue,
       CAST(count(DISTINCT di.order_id) AS BIGINT) AS total_orders,
       CAST(count(*) AS BIGINT) AS total_items
FROM di JOIN cats c ON di.product_id = c.product_id
GROUP BY 1, 2"""
)

SELLER_MONTHLY_REVENUE_SQL = with_curated(
    _DELIVERED_ITEMS_CTE
    + """
SELECT seller_id, order_month,
       CAST(sum(price) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(freight_value) AS DECIMAL(38,2)) AS total_freight,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(count(*) AS BIGINT) AS total_items
FROM di GROUP BY 1, 2"""
)

_PAID_ORDERS_CTE = f""",
po AS (
    SELECT o.order_id, {month_sql('o.order_purchase_timestamp')} AS order_month,
           sum(p.payment_value) AS paid
    FROM delivered o JOIN payments p ON o.order_id = p.order_id
    GROUP BY o.order_id, o.order_purchase_timestamp
)"""

MONTHLY_ORDER_VALUE_SQL = with_curated(
    _PAID_ORDERS_CTE
    + f""",
m AS (
    SELECT order_month, count(*) AS total_orders, sum(paid) AS monthly_revenue,
           max(paid) AS max_order_value
    FROM po GROUP BY 1
)
SELECT order_month, CAST(total_orders AS BIGINT) AS total_orders,
       CAST(monthly_revenue AS DECIMAL(38,2)) AS monthly_revenue,
       {ratio_sql('monthly_revenue', 'total_orders')} AS avg_order_value,
       CAST(max_order_value AS DECIMAL(38,2)) AS max_order_value
FROM m ORDER BY 1"""
)

PAYMENT_TYPE_MONTHLY_SQL = with_curated(
    f"""
SELECT {month_sql('o.order_purchase_timestamp')} AS order_month,
       lower(trim(p.payment_type)) AS payment_method,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders,
       CAST(sum(p.payment_value) AS DECIMAL(38,2)) AS total_revenue,
       CAST(count(*) AS BIGINT) AS payments
FROM delivered o JOIN payments p ON o.order_id = p.order_id
GROUP BY 1, 2"""
)

_MONTHLY_CTE = _PAID_ORDERS_CTE + """,
m AS (
    SELECT order_month, CAST(count(*) AS BIGINT) AS total_orders,
           CAST(sum(paid) AS DECIMAL(38,2)) AS monthly_revenue
    FROM po GROUP BY 1
)"""

REVENUE_GROWTH_MONTHLY_SQL = with_curated(
    _MONTHLY_CTE
    + f""",
g AS (
    SELECT m.*, prev.monthly_revenue AS prev_month_revenue
    FROM m LEFT JOIN m AS prev
      ON prev.order_month = strftime(CAST(m.order_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
)
SELECT order_month, total_orders, monthly_revenue,
       CAST(prev_month_revenue AS DECIMAL(38,2)) AS prev_month_revenue,
       {pct_sql('monthly_revenue - prev_month_revenue', 'prev_month_revenue')} AS growth_percentage
FROM g ORDER BY 1"""
)

REVENUE_RUNNING_TOTAL_SQL = with_curated(
    _MONTHLY_CTE
    + """
SELECT order_month, total_orders, monthly_revenue,
       CAST(sum(total_orders) OVER (ORDER BY order_month) AS BIGINT) AS cumulative_orders,
       CAST(sum(monthly_revenue) OVER (ORDER BY order_month) AS DECIMAL(38,2)) AS cumulative_revenue
FROM m ORDER BY 1"""
)

TOP_SELLERS_PER_MONTH_SQL = with_curated(
    _DELIVERED_ITEMS_CTE
    + """,
ps AS (
    SELECT order_month, seller_id, CAST(sum(price) AS DECIMAL(38,2)) AS total_revenue,
           CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders
    FROM di GROUP BY 1, 2
),
r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY order_month
                   ORDER BY total_revenue DESC, seller_id NULLS FIRST) AS BIGINT) AS seller_rank
    FROM ps
)
SELECT order_month, seller_rank, seller_id, total_revenue, total_orders FROM r WHERE seller_rank <= 3"""
)

TOP_CATEGORIES_PER_MONTH_SQL = with_curated(
    _DELIVERED_ITEMS_CTE
    + f""",
pc AS (
    SELECT di.order_month, c.product_category, CAST(sum(di.price) AS DECIMAL(38,2)) AS total_revenue
    FROM di JOIN cats c ON di.product_id = c.product_id GROUP BY 1, 2
),
r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY order_month
                   ORDER BY total_revenue DESC, product_category NULLS FIRST) AS BIGINT) AS category_rank,
           sum(total_revenue) OVER (PARTITION BY order_month) AS month_revenue
    FROM pc
)
SELECT order_month, category_rank, product_category, total_revenue,
       {pct_sql('total_revenue', 'month_revenue')} AS month_percentage
FROM r WHERE category_rank <= 5"""
)
