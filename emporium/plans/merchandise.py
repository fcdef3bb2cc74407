"""Category and seller revenue reports over item rows.

Item revenue is the item ``price`` without freight, whatever the order's
status.  Categories are ``product_category_name`` trimmed and lower-cased; a
NULL category is a group like any other.  Items whose product is NULL or
unknown drop out of category reports.

Sum-only reports aggregate items per product before joining the catalogue,
so the join sees one row per product and popular products cannot skew it.
Reports that count distinct orders per category join at item level and let
Spark's two-level distinct aggregation spread each category over
``(category, order_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.measures import MONEY, norm_category, one_row, pct, ratio
from emporium.functions.sql_text import pct_sql, ratio_sql, with_curated
from emporium.operators.order_stats import join_groups, kth_smallest


def categories(products: DataFrame) -> DataFrame:
    """``product_id`` with its normalised ``product_category``."""
    return products.select("product_id", norm_category().alias("product_category"))


def items_with_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Item rows joined to their product's category; NULL or unknown products drop out."""
    return items.join(categories(products), "product_id", "inner")


def category_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: ``total_revenue`` (sum of price) and ``total_orders`` (distinct orders)."""
    return items_with_category(items, products).groupBy("product_category").agg(
        F.sum("price").cast(MONEY).alias("total_revenue"),
        F.count_distinct("order_id").cast("bigint").alias("total_orders"),
    )


def ranked_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`category_revenue` with ``revenue_rank``: ties share a rank and the next skips.

    The rank window has no partition key; it runs over one row per category.
    """
    by_revenue = Window.orderBy(F.col("total_revenue").desc_nulls_last())
    return category_revenue(items, products).withColumn(
        "revenue_rank", F.rank().over(by_revenue).cast("bigint")
    )


def top_categories(items: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` first categories by revenue rank, then name (NULL first).

    ``revenue_percentage`` is the category's share of all categories' revenue,
    taken before the cut.
    """
    everything = Window.partitionBy()
    ranked = ranked_categories(items, products).withColumn(
        "revenue_percentage", pct("total_revenue", F.sum("total_revenue").over(everything))
    )
    return ranked.orderBy(
        F.col("revenue_rank").asc(), F.col("product_category").asc_nulls_first()
    ).limit(n).select(
        "revenue_rank", "product_category", "total_revenue", "total_orders", "revenue_percentage"
    )


def product_totals(items: DataFrame) -> DataFrame:
    """Per ``product_id``: price sum, freight sum, item rows and items with freight."""
    return items.groupBy("product_id").agg(
        F.sum("price").alias("price_sum"),
        F.sum("freight_value").alias("freight_sum"),
        F.count(F.lit(1)).alias("item_rows"),
        F.count("freight_value").alias("freight_rows"),
        F.count(F.when(F.col("freight_value") > F.col("price"), 1)).alias("freight_above_price"),
    )


def category_financials(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: revenue, freight charged and gross profit (revenue minus freight).

    Gross profit is a difference of sums, NULL if either sum is NULL, and may
    be negative; no cost of goods is deducted.
    """
    per_cat = (
        product_totals(items)
        .join(categories(products), "product_id", "inner")
        .groupBy("product_category")
        .agg(
            F.sum("price_sum").cast(MONEY).alias("total_revenue"),
            F.sum("freight_sum").cast(MONEY).alias("total_shipping_cost"),
        )
    )
    return per_cat.withColumn(
        "gross_profit", (F.col("total_revenue") - F.col("total_shipping_cost")).cast(MONEY)
    )


def category_profit_margin(items: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with revenue > 0 that have the highest gross margin percentage."""
    return (
        category_financials(items, products)
        .where(F.col("total_revenue") > 0)
        .withColumn("profit_margin_percentage", pct("gross_profit", "total_revenue"))
        .orderBy(
            F.col("profit_margin_percentage").desc_nulls_last(),
            F.col("product_category").asc_nulls_first(),
        )
        .limit(n)
    )


def top_category_share(items: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Revenue of the ``n`` largest categories as a share of **all** item revenue.

    The denominator includes items with a NULL or unknown product, so this is
    not the sum of :func:`top_categories` percentages.  Ties at the cut do not
    change the sum.
    """
    per_cat = (
        product_totals(items)
        .join(
            categories(products).withColumn("_known", F.lit(True)), "product_id", "left"
        )
        .groupBy("_known", "product_category")
        .agg(F.sum("price_sum").alias("revenue"))
    )
    by_revenue = Window.partitionBy("_known").orderBy(F.col("revenue").desc())
    ranked = per_cat.withColumn("_pos", F.row_number().over(by_revenue))
    top = F.sum(F.when(F.col("_known") & (F.col("_pos") <= n), F.col("revenue")))
    return ranked.agg(pct(top, F.sum("revenue")).alias("top5_revenue_percentage"))


def top_sellers(items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the most item revenue, then by ``seller_id``.

    ``avg_product_price`` is the mean per item row, not per order.  A seller
    holding a large share of rows is combined map-side before the shuffle.
    """
    per_seller = items.groupBy("seller_id").agg(
        F.count_distinct("order_id").cast("bigint").alias("total_orders"),
        F.sum("price").cast(MONEY).alias("total_revenue"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return (
        per_seller.withColumn("avg_product_price", ratio("total_revenue", "_rows"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("seller_id").asc_nulls_first())
        .limit(n)
        .select("seller_id", "total_orders", "total_revenue", "avg_product_price")
    )



def category_revenue_pareto(items: DataFrame, products: DataFrame) -> DataFrame:
    """Every category by revenue (then name, NULL first) with its own and cumulative share."""
    per_cat = (
        product_totals(items)
        .join(categories(products), "product_id")
        .groupBy("product_category")
        .agg(F.sum("price_sum").cast(MONEY).alias("total_revenue"))
    )
    order = Window.orderBy(F.col("total_revenue").desc(), F.col("product_category").asc_nulls_first())
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("total_revenue").over(Window.partitionBy())
    return (
        per_cat.withColumn("position", F.row_number().over(order).cast("bigint"))
        .withColumn("revenue_percentage", pct("total_revenue", total))
        .withColumn("cumulative_percentage", pct(F.sum("total_revenue").over(upto), total))
        .select("position", "product_category", "total_revenue", "revenue_percentage", "cumulative_percentage")
        .orderBy("position")
    )


def freight_share_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: items, freight, freight share of what buyers pay, mean freight per item."""
    per_cat = (
        product_totals(items)
        .join(categories(products), "product_id")
        .groupBy("product_category")
        .agg(
            F.sum("item_rows").cast("bigint").alias("items"),
            F.sum("price_sum").alias("_price"),
            F.sum("freight_sum").cast(MONEY).alias("total_freight"),
            F.sum("freight_rows").alias("_freight_rows"),
            F.sum("freight_above_price").cast("bigint").alias("freight_above_price"),
        )
    )
    return per_cat.select(
        "product_category",
        "items",
        "total_freight",
        pct("total_freight", F.col("_price") + F.col("total_freight")).alias("freight_percentage"),
        ratio("total_freight", "_freight_rows").alias("avg_freight"),
        "freight_above_price",
    )


def category_price_bands(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: item rows and the spread of item prices, with exact quartiles.

    ``q1_price``, ``median_price`` and ``q3_price`` are the ``ceil(n/4)``-th,
    ``ceil(n/2)``-th and ``ceil(3n/4)``-th smallest of the ``n`` non-null
    prices (nearest rank, always an actual price).  They come from
    :func:`~emporium.operators.order_stats.kth_smallest`, so a category with a
    third of all items is never ranked in one task.  A category whose prices
    are all NULL keeps its row with NULL price figures.
    """
    rows = items_with_category(items, products).select("product_category", "price")
    summary = rows.groupBy("product_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_items"),
        F.min("price").cast(MONEY).alias("min_price"),
        F.max("price").cast(MONEY).alias("max_price"),
        ratio(F.sum("price"), F.count("price")).alias("avg_price"),
    )
    quartiles = kth_smallest(rows, ["product_category"], "price", [(1, 4), (1, 2), (3, 4)]).select(
        "product_category",
        F.col("q0").cast(MONEY).alias("q1_price"),
        F.col("q1").cast(MONEY).alias("median_price"),
        F.col("q2").cast(MONEY).alias("q3_price"),
    )
    return join_groups(summary, quartiles, ["product_category"], "left").select(
        "product_category", "total_items", "min_price", "q1_price", "median_price", "q3_price", "max_price",
        "avg_price",
    )


def seller_concentration(items: DataFrame, n_top: int = 10) -> DataFrame:
    """One row: sellers, revenue share of the largest one and ten, and the Herfindahl index.

    The largest sellers come from a distributed top-k, not a global window;
    the index is computed from exact sums of squared cents.
    """
    per_seller = items.groupBy("seller_id").agg(F.sum("price").alias("revenue"))
    cents = (F.col("revenue") * 100).cast("decimal(38,0)")
    totals = per_seller.agg(
        F.count(F.lit(1)).cast("bigint").alias("sellers"),
        F.sum("revenue").alias("_total"),
        F.sum(cents * cents).alias("_squares"),
    )
    top = per_seller.orderBy(F.col("revenue").desc()).limit(n_top)
    tops = top.agg(
        F.max("revenue").alias("_top1"),
        F.sum("revenue").alias("_top10"),
    )
    total_cents = (F.col("_total") * 100).cast("decimal(38,0)").cast("double")
    return one_row(totals, tops).select(
        "sellers",
        pct("_top1", "_total").alias("top1_percentage"),
        pct("_top10", "_total").alias("top10_percentage"),
        F.when(
            F.col("_total") != 0,
            F.col("_squares").cast("double") / (total_cents * total_cents),
        ).alias("herfindahl"),
    )


def order_size_distribution(items: DataFrame) -> DataFrame:
    """Orders by their number of item rows: count, share, price and multi-seller orders."""
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("price").alias("price"),
        F.count_distinct("seller_id").alias("sellers"),
    )
    return (
        per_order.groupBy(F.col("k").cast("bigint").alias("items_per_order"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_orders"),
            F.sum("price").cast(MONEY).alias("total_price"),
            F.count(F.when(F.col("sellers") > 1, 1)).cast("bigint").alias("multi_seller_orders"),
        )
        .withColumn("percentage", pct("total_orders", F.sum("total_orders").over(Window.partitionBy())))
        .select("items_per_order", "total_orders", "percentage", "total_price", "multi_seller_orders")
        .orderBy("items_per_order")
    )


# Reference SQL (DuckDB, over the raw tables) stating what each report returns.

_CATEGORY_REVENUE_CTE = """,
cr AS (
    SELECT c.product_category,
           CAST(sum(i.price) AS DECIMAL(38,2)) AS total_revenue,
           CAST(count(DISTINCT i.order_id) AS BIGINT) AS total_orders
    FROM items i JOIN cats c ON i.product_id = c.product_id
    GROUP BY c.product_category
)"""

CATEGORY_REVENUE_SQL = with_curated(
    _CATEGORY_REVENUE_CTE + "\nSELECT product_category, total_revenue, total_orders FROM cr"
)

RANKED_CATEGORIES_SQL = with_curated(
    _CATEGORY_REVENUE_CTE
    + """
SELECT product_category, total_revenue, total_orders,
       CAST(rank() OVER (ORDER BY total_revenue DESC) AS BIGINT) AS revenue_rank
FROM cr"""
)

TOP_CATEGORIES_SQL = with_curated(
    _CATEGORY_REVENUE_CTE
    + f""",
ranked AS (
    SELECT product_category, total_revenue, total_orders,
           CAST(rank() OVER (ORDER BY total_revenue DESC) AS BIGINT) AS revenue_rank,
           sum(total_revenue) OVER () AS all_revenue
    FROM cr
)
SELECT revenue_rank, product_category, total_revenue, total_orders,
       {pct_sql('total_revenue', 'all_revenue')} AS revenue_percentage
FROM ranked
ORDER BY revenue_rank, product_category NULLS FIRST
LIMIT 5"""
)

_CATEGORY_FINANCIALS_CTE = """,
cf AS (
    SELECT c.product_category,
           CAST(sum(i.price) AS DECIMAL(38,2)) AS total_revenue,
           CAST(sum(i.freight_value) AS DECIMAL(38,2)) AS total_shipping_cost
    FROM items i JOIN cats c ON i.product_id = c.product_id
    GROUP BY c.product_category
)"""

CATEGORY_FINANCIALS_SQL = with_curated(
    _CATEGORY_FINANCIALS_CTE
    + """
SELECT product_category, total_revenue, total_shipping_cost,
       CAST(total_revenue - total_shipping_cost AS DECIMAL(38,2)) AS gross_profit
FROM cf"""
)

CATEGORY_PROFIT_MARGIN_SQL = with_curated(
    _CATEGORY_FINANCIALS_CTE
    + f""",
gp AS (
    SELECT product_category, total_revenue, total_shipping_cost,
           CAST(total_revenue - total_shipping_cost AS DECIMAL(38,2)) AS gross_profit
    FROM cf WHERE total_revenue > 0
)
SELECT product_category, total_revenue, total_shipping_cost, gross_profit,
       {pct_sql('gross_profit', 'total_revenue')} AS profit_margin_percentage
FROM gp
ORDER BY profit_margin_percentage DESC NULLS LAST, product_category NULLS FIRST
LIMIT 10"""
)

TOP_CATEGORY_SHARE_SQL = with_curated(
    _CATEGORY_REVENUE_CTE
    + f""",
top_n AS (SELECT total_revenue FROM cr ORDER BY total_revenue DESC LIMIT 5),
parts AS (
    SELECT (SELECT sum(total_revenue) FROM top_n) AS top_revenue,
           (SELECT sum(price) FROM items) AS all_revenue
)
SELECT {pct_sql('top_revenue', 'all_revenue')} AS top5_revenue_percentage FROM parts"""
)

TOP_SELLERS_SQL = with_curated(
    f""",
ps AS (
    SELECT seller_id, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
           CAST(sum(price) AS DECIMAL(38,2)) AS total_revenue, count(*) AS n
    FROM items GROUP BY seller_id
)
SELECT seller_id, total_orders, total_revenue,
       {ratio_sql('total_revenue', 'n')} AS avg_product_price
FROM ps
ORDER BY total_revenue DESC NULLS LAST, seller_id NULLS FIRST
LIMIT 10"""
)

_PRODUCT_CATEGORY_CTE = """,
pc AS (
    SELECT c.product_category, CAST(sum(i.price) AS DECIMAL(38,2)) AS total_revenue
    FROM items i JOIN cats c ON i.product_id = c.product_id GROUP BY 1
)"""

CATEGORY_REVENUE_PARETO_SQL = with_curated(
    _PRODUCT_CATEGORY_CTE
    + f""",
r AS (
    SELECT *, CAST(row_number() OVER (ORDER BY total_revenue DESC, product_category NULLS FIRST) AS BIGINT)
               AS position,
           sum(total_revenue) OVER () AS total,
           sum(total_revenue) OVER (ORDER BY total_revenue DESC, product_category NULLS FIRST
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto
    FROM pc
)
SELECT position, product_category, total_revenue,
       {pct_sql('total_revenue', 'total')} AS revenue_percentage,
       {pct_sql('upto', 'total')} AS cumulative_percentage
FROM r ORDER BY position"""
)

FREIGHT_SHARE_BY_CATEGORY_SQL = with_curated(
    f""",
f AS (
    SELECT c.product_category, CAST(count(*) AS BIGINT) AS items, sum(i.price) AS price,
           CAST(sum(i.freight_value) AS DECIMAL(38,2)) AS total_freight,
           count(i.freight_value) AS freight_rows,
           CAST(count(CASE WHEN i.freight_value > i.price THEN 1 END) AS BIGINT) AS freight_above_price
    FROM items i JOIN cats c ON i.product_id = c.product_id GROUP BY 1
)
SELECT product_category, items, total_freight,
       {pct_sql('total_freight', 'price + total_freight')} AS freight_percentage,
       {ratio_sql('total_freight', 'freight_rows')} AS avg_freight,
       freight_above_price
FROM f"""
)

SELLER_CONCENTRATION_SQL = with_curated(
    f""",
s AS (SELECT seller_id, sum(price) AS revenue FROM items GROUP BY 1),
t AS (
    SELECT CAST(count(*) AS BIGINT) AS sellers, sum(revenue) AS total,
           sum(CAST(revenue * 100 AS HUGEINT) * CAST(revenue * 100 AS HUGEINT)) AS squares,
           max(revenue) AS top1,
           (SELECT sum(revenue) FROM (SELECT revenue FROM s ORDER BY revenue DESC LIMIT 10)) AS top10
    FROM s
)
SELECT sellers, {pct_sql('top1', 'total')} AS top1_percentage,
       {pct_sql('top10', 'total')} AS top10_percentage,
       CASE WHEN total <> 0 THEN CAST(squares AS DOUBLE)
            / (CAST(CAST(total * 100 AS HUGEINT) AS DOUBLE) * CAST(CAST(total * 100 AS HUGEINT) AS DOUBLE))
       END AS herfindahl
FROM t"""
)

ORDER_SIZE_DISTRIBUTION_SQL = with_curated(
    f""",
po AS (
    SELECT order_id, count(*) AS k, sum(price) AS price, count(DISTINCT seller_id) AS sellers
    FROM items GROUP BY 1
),
d AS (
    SELECT CAST(k AS BIGINT) AS items_per_order, CAST(count(*) AS BIGINT) AS total_orders,
           CAST(sum(price) AS DECIMAL(38,2)) AS total_price,
           CAST(count(CASE WHEN sellers > 1 THEN 1 END) AS BIGINT) AS multi_seller_orders
    FROM po GROUP BY 1
)
SELECT items_per_order, total_orders, {pct_sql('total_orders', 'sum(total_orders) OVER ()')} AS percentage,
       total_price, multi_seller_orders
FROM d ORDER BY 1"""
)

CATEGORY_PRICE_BANDS_SQL = with_curated(
    f""",
ic AS (SELECT c.product_category, i.price FROM items i JOIN cats c ON i.product_id = c.product_id),
s AS (
    SELECT product_category, CAST(count(*) AS BIGINT) AS total_items,
           CAST(min(price) AS DECIMAL(38,2)) AS min_price, CAST(max(price) AS DECIMAL(38,2)) AS max_price,
           {ratio_sql('sum(price)', 'count(price)')} AS avg_price
    FROM ic GROUP BY 1
),
r AS (
    SELECT product_category, price,
           row_number() OVER (PARTITION BY product_category ORDER BY price) AS rn,
           count(*) OVER (PARTITION BY product_category) AS n
    FROM ic WHERE price IS NOT NULL
),
q AS (
    SELECT product_category,
           CAST(max(CASE WHEN rn = (n + 3) // 4 THEN price END) AS DECIMAL(38,2)) AS q1_price,
           CAST(max(CASE WHEN rn = (n + 1) // 2 THEN price END) AS DECIMAL(38,2)) AS median_price,
           CAST(max(CASE WHEN rn = (3 * n + 3) // 4 THEN price END) AS DECIMAL(38,2)) AS q3_price
    FROM r GROUP BY 1
)
SELECT s.product_category, s.total_items, s.min_price, q.q1_price, q.median_price, q.q3_price,
       s.max_price, s.avg_price
FROM s LEFT JOIN q ON s.product_category IS NOT DISTINCT FROM q.product_category"""
)
