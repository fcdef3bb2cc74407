"""Delivered item revenue cut by month, state and category, and days that stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.measures import MONEY, month_of, norm_state
from emporium.functions.sql_text import with_curated
from emporium.operators.curation import delivered_orders
from emporium.plans.merchandise import items_with_category

DAYS_BEFORE = 28
LEAST_DEVIATION = 3.0


def sales_cube(orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, orders and items for all eight groupings of month, state and category.

    ``by_month``, ``by_state`` and ``by_category`` say which columns a row is
    grouped by.  An order counts once per category and once over all of them:
    one of its categories is marked as its first, and both counts then add up.
    So the cube is built from the finest groups, not from item rows.
    """
    per_order = Window.partitionBy("order_id").orderBy("product_category")
    sold = (
        items_with_category(items, products)
        .groupBy("order_id", "product_category")
        .agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("items"))
        .withColumn("first", (F.row_number().over(per_order) == 1).cast("int"))
    )
    bought = delivered_orders(orders).select("order_id", "customer_id", month_of("order_purchase_timestamp").alias("order_month"))

    def sums(orders_in_category):
        return [F.sum("revenue").alias("revenue"), F.sum("items").alias("items"), F.sum("first").alias("first"), orders_in_category.alias("orders")]

    finest = (
        bought.join(sold, "order_id")
        .groupBy("customer_id", "order_month", "product_category")  # a busy account shrinks before the join
        .agg(*sums(F.count(F.lit(1))))
        .join(customers.select("customer_id", norm_state().alias("customer_state")), "customer_id", "left")
        .groupBy("order_month", "customer_state", "product_category")
        .agg(*sums(F.sum("orders")))
    )
    grouped = {"by_month": "order_month", "by_state": "customer_state", "by_category": "product_category"}
    return (
        finest.cube(*grouped.values())
        .agg(*sums(F.sum("orders")), *[(F.grouping(c) == 0).alias(name) for name, c in grouped.items()])
        .select(
            *grouped,
            *grouped.values(),
            F.col("revenue").cast(MONEY).alias("total_revenue"),
            F.when(F.col("by_category"), F.col("orders")).otherwise(F.col("first")).alias("total_orders"),
            F.col("items").alias("total_items"),
        )
    )


def revenue_anomalies(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Days on which a category's delivered revenue is far from that of the 28 days before.

    ``deviation`` counts sample standard deviations from the mean; days beyond
    three are returned.  Days without sales count as 0, from a category's first
    sale to the last sale of all.  Sums and squares are exact, in cents.
    """
    days = delivered_orders(orders).select("order_id", F.col("order_purchase_timestamp").cast("date").alias("order_date"))
    sold = (
        days.join(items_with_category(items, products), "order_id")
        .groupBy("product_category", "order_date")
        .agg(F.sum("price").cast(MONEY).alias("revenue"))
    )
    last = sold.agg(F.max("order_date").alias("last")).scalar()
    empty = (
        sold.groupBy("product_category")
        .agg(F.min("order_date").alias("first"))
        .select("product_category", F.explode(F.sequence("first", last)).alias("order_date"), F.lit(0).cast(MONEY).alias("revenue"))
    )
    daily = sold.union(empty).groupBy("product_category", "order_date").agg(F.sum("revenue").cast(MONEY).alias("revenue"))

    before = Window.partitionBy("product_category").orderBy("order_date").rowsBetween(-DAYS_BEFORE, -1)
    cents = (F.col("revenue") * 100).cast("decimal(18,0)")
    n = F.lit(DAYS_BEFORE)
    spread = n * F.col("squares") - F.col("total") * F.col("total")
    return (
        daily.withColumns(
            {
                "known": F.count(F.lit(1)).over(before),
                "total": F.sum(cents).over(before).cast("decimal(18,0)"),
                "squares": F.sum(cents * cents).over(before).cast("decimal(36,0)"),
            }
        )
        .where((F.col("known") == DAYS_BEFORE) & (spread > 0))
        .withColumn("expected", F.col("total").cast("double") / (100.0 * DAYS_BEFORE))
        .withColumn("deviation", (F.col("revenue").cast("double") - F.col("expected")) * 100 / F.sqrt(spread.cast("double") / (DAYS_BEFORE * (DAYS_BEFORE - 1))))
        .where(F.abs("deviation") > LEAST_DEVIATION)
        .select("product_category", "order_date", "revenue", "expected", "deviation")
    )


SALES_CUBE_SQL = with_curated("""
SELECT grouping(order_month) = 0 AS by_month, grouping(customer_state) = 0 AS by_state,
       grouping(product_category) = 0 AS by_category, order_month, customer_state, product_category,
       CAST(sum(price) AS DECIMAL(38,2)) AS total_revenue, count(DISTINCT order_id) AS total_orders, count(*) AS total_items
FROM (
    SELECT strftime(d.order_purchase_timestamp, '%Y-%m') AS order_month, upper(trim(c.customer_state)) AS customer_state,
           product_category, price, d.order_id
    FROM delivered d JOIN items USING (order_id) JOIN cats USING (product_id)
    LEFT JOIN shop_customers c ON c.customer_id = d.customer_id
)
GROUP BY CUBE (order_month, customer_state, product_category)
""")

REVENUE_ANOMALIES_SQL = with_curated(""",
sold AS (
    SELECT product_category, CAST(order_purchase_timestamp AS DATE) AS order_date, sum(price) AS revenue
    FROM delivered JOIN items USING (order_id) JOIN cats USING (product_id) GROUP BY ALL
),
calendar AS (
    SELECT product_category, CAST(unnest(generate_series(min(order_date), (SELECT max(order_date) FROM sold), INTERVAL 1 DAY)) AS DATE) AS order_date
    FROM sold GROUP BY product_category
),
daily AS (
    SELECT c.product_category, c.order_date, CAST(coalesce(s.revenue, 0) AS DECIMAL(38,2)) AS revenue
    FROM calendar c LEFT JOIN sold s ON s.order_date = c.order_date AND s.product_category IS NOT DISTINCT FROM c.product_category
),
levels AS (
    SELECT *, count(*) OVER w AS n, avg(CAST(revenue AS DOUBLE)) OVER w AS expected, stddev_samp(CAST(revenue AS DOUBLE)) OVER w AS s
    FROM daily WINDOW w AS (PARTITION BY product_category ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT product_category, order_date, revenue, expected, (CAST(revenue AS DOUBLE) - expected) / s AS deviation
FROM levels WHERE n = 28 AND s > 1e-9 AND abs(CAST(revenue AS DOUBLE) - expected) > 3 * s
""")
