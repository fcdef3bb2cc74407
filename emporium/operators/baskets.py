"""Market baskets: categories bought together, counted from each order's own sets.

Each order gives the set of (normalised, non-null) categories of its items.
An order has a few dozen items at most, so the pairs and triples of its
categories are few; they are built with array functions and counted in one
aggregation, which combines before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.sql_text import with_curated
from emporium.plans.merchandise import items_with_category


def order_baskets(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: ``items``, the set of its categories; orders without a category drop out."""
    return (
        items_with_category(items, products)
        .where(F.col("product_category").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_category")).alias("items"))
    )


def frequent_sets(baskets: DataFrame, min_orders: int, largest: int) -> DataFrame:
    """Sets of one to ``largest`` (2 or 3) categories in at least ``min_orders`` baskets, with their count."""
    n = F.size("items")

    def after(i):
        return F.slice("items", i + 2, n)

    sets = [F.transform("items", lambda x: F.array(x)), F.flatten(F.transform("items", lambda x, i: F.transform(after(i), lambda y: F.array(x, y))))]
    if largest == 3:
        triples = F.transform(
            "items", lambda x, i: F.flatten(F.transform(after(i), lambda y, j: F.transform(after(i + j + 1), lambda z: F.array(x, y, z))))
        )
        sets.append(F.flatten(triples))
    counted = baskets.select(F.explode(F.concat(*sets)).alias("items")).groupBy("items").agg(F.count(F.lit(1)).alias("freq"))
    return counted.where(F.col("freq") >= min_orders)


def category_pair_counts(items: DataFrame, products: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs of categories bought together in at least ``min_orders`` orders, with lift."""
    baskets = order_baskets(items, products)
    sets = frequent_sets(baskets, min_orders, 2)
    singles = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("c"), F.col("freq").alias("f"))
    pairs = sets.where(F.size("items") == 2).select(
        F.col("items")[0].alias("category_a"), F.col("items")[1].alias("category_b"), F.col("freq").alias("together")
    )
    a = singles.select(F.col("c").alias("category_a"), F.col("f").alias("orders_a"))
    b = singles.select(F.col("c").alias("category_b"), F.col("f").alias("orders_b"))
    n = baskets.agg(F.count(F.lit(1)).cast("double")).scalar()
    return (
        pairs.join(a, "category_a")
        .join(b, "category_b")
        .select(
            "category_a",
            "category_b",
            "together",
            "orders_a",
            "orders_b",
            (F.col("together") * n / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
        )
    )


def frequent_category_sets(items: DataFrame, products: DataFrame, min_orders: int = 5) -> DataFrame:
    """Sets of 2 or 3 categories in at least ``min_orders`` orders, with the confidence of the
    largest category given the rest."""
    sets = frequent_sets(order_baskets(items, products), min_orders, 3)
    wanted = sets.where(F.size("items") > 1).withColumn("_rest", F.slice("items", F.lit(1), F.size("items") - 1))
    rest = sets.select(F.col("items").alias("_rest"), F.col("freq").alias("_rest_freq"))
    return wanted.join(rest, "_rest").select(
        F.col("items").alias("categories"),
        F.size("items").cast("int").alias("set_size"),
        F.col("freq").alias("orders"),
        (F.col("freq") / F.col("_rest_freq")).cast("double").alias("confidence"),
    )


# Reference SQL (DuckDB, over the raw tables) stating what each report returns.

_BASKET_CTE = """,
b AS (
    SELECT DISTINCT i.order_id, c.product_category AS cat
    FROM items i JOIN cats c ON i.product_id = c.product_id
    WHERE c.product_category IS NOT NULL
),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
s AS (SELECT cat, count(*) AS f FROM b GROUP BY 1)"""

CATEGORY_PAIR_COUNTS_SQL = with_curated(
    _BASKET_CTE
    + """,
p AS (
    SELECT x.cat AS category_a, y.cat AS category_b, count(*) AS together
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.cat < y.cat
    GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT p.category_a, p.category_b, CAST(p.together AS BIGINT) AS together,
       CAST(sa.f AS BIGINT) AS orders_a, CAST(sb.f AS BIGINT) AS orders_b,
       CAST(p.together AS DOUBLE) * CAST((SELECT n FROM n) AS DOUBLE) / CAST(sa.f * sb.f AS DOUBLE) AS lift
FROM p JOIN s sa ON sa.cat = p.category_a JOIN s sb ON sb.cat = p.category_b"""
)

FREQUENT_CATEGORY_SETS_SQL = with_curated(
    _BASKET_CTE
    + """,
p2 AS (
    SELECT [x.cat, y.cat] AS categories, count(*) AS orders, x.cat AS rest1
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.cat < y.cat
    GROUP BY x.cat, y.cat HAVING count(*) >= 5
),
p3 AS (
    SELECT [x.cat, y.cat, z.cat] AS categories, count(*) AS orders, x.cat AS r1, y.cat AS r2
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.cat < y.cat
    JOIN b z ON x.order_id = z.order_id AND y.cat < z.cat
    GROUP BY x.cat, y.cat, z.cat HAVING count(*) >= 5
),
pc AS (
    SELECT x.cat AS r1, y.cat AS r2, count(*) AS f
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.cat < y.cat GROUP BY 1, 2
)
SELECT categories, 2 AS set_size, CAST(orders AS BIGINT) AS orders,
       CAST(orders AS DOUBLE) / CAST(s.f AS DOUBLE) AS confidence
FROM p2 JOIN s ON s.cat = p2.rest1
UNION ALL
SELECT categories, 3 AS set_size, CAST(orders AS BIGINT) AS orders,
       CAST(orders AS DOUBLE) / CAST(pc.f AS DOUBLE) AS confidence
FROM p3 JOIN pc USING (r1, r2)"""
)
