"""Laws and brute-force checks for operators that have no plain SQL twin."""

import math
import random

from pyspark.sql import functions as F

from emporium.operators.curation import clean_orders
from emporium.operators.order_stats import kth_smallest
from emporium.plans import approx, jobs
from emporium.sources.tables import load_tables

from sql_compare import spark_rows


def test_kth_smallest_matches_sorting(spark):
    rnd = random.Random(3)
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(3000)]  # one group holds most rows, with ties
    rows += [(g, rnd.uniform(-5, 5)) for g in ("a", "b") for _ in range(rnd.randint(1, 40))]
    rows += [("single", 1.5), ("nulls", None), (None, 7.0), (None, 2.0), (None, 3.0), (None, None)]
    df = spark.createDataFrame(rows, "g string, v double")
    fractions = [(1, 2), (1, 5), (4, 5), (99, 100)]
    got = {r.g: r for r in kth_smallest(df, ["g"], "v", fractions, accuracy=100).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    for g, values in groups.items():
        values.sort()
        n = len(values)
        for j, (num, den) in enumerate(fractions):
            k = -(-num * n // den)
            assert got[g][f"q{j}"] == values[k - 1], (g, j)
        assert got[g].n == n
    assert "nulls" not in got
    assert None in got, "a NULL group key is a group of its own"


def test_category_price_bands_matches_nearest_rank(spark):
    from decimal import Decimal

    from pyspark.sql.types import StructType

    from emporium.plans.merchandise import category_price_bands
    from emporium.sources.schemas import ORDER_ITEMS, PRODUCTS

    rnd = random.Random(11)
    products = [(1, " Toys "), (2, "toys"), (3, None), (4, "books"), (5, "empty"), (6, "solo")]
    items = []
    for order in range(400):  # toys is the hot category, with many tied prices
        items.append((order, 1, rnd.choice([1, 2]), 9, None, Decimal(rnd.randint(1, 30)), Decimal("1.00")))
    items += [(500 + i, 1, 3, 9, None, Decimal(f"{i}.50"), None) for i in range(7)]  # NULL category
    items += [(600, 1, 4, 9, None, Decimal("12.00"), None), (601, 1, 4, 9, None, None, None)]
    items += [(700, 1, 5, 9, None, None, None)]  # only NULL prices
    items += [(800, 1, 6, 9, None, Decimal("5.25"), None), (801, 1, 99, 9, None, Decimal("1.00"), None)]
    item_df = spark.createDataFrame(items, StructType(ORDER_ITEMS.fields))
    product_df = spark.createDataFrame([(p, c, None, None) for p, c in products], StructType(PRODUCTS.fields))
    got = {r.product_category: r for r in category_price_bands(item_df, product_df).collect()}

    names = {p: (c.strip().lower() if c else None) for p, c in products}
    groups: dict = {}
    for it in items:
        if it[2] in names:
            groups.setdefault(names[it[2]], []).append(it[5])
    assert set(got) == set(groups)
    for cat, prices in groups.items():
        vals = sorted(p for p in prices if p is not None)
        row = got[cat]
        assert row.total_items == len(prices)
        if not vals:
            assert (row.min_price, row.q1_price, row.median_price, row.q3_price, row.avg_price) == (None,) * 5
            continue
        n = len(vals)
        assert row.q1_price == vals[-(-n // 4) - 1]
        assert row.median_price == vals[-(-n // 2) - 1]
        assert row.q3_price == vals[-(-3 * n // 4) - 1]
        assert (row.min_price, row.max_price) == (vals[0], vals[-1])


def test_kth_smallest_without_groups(spark):
    vals = [float(x % 97) for x in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    row = kth_smallest(df, [], "v", [(1, 5), (3, 5)], accuracy=50).collect()[0]
    s = sorted(vals)
    assert row.q0 == s[-(-5000 // 5) - 1] and row.q1 == s[-(-3 * 5000 // 5) - 1]


def test_approx_top_sellers_meets_its_error_bounds(spark, data_root):
    items = load_tables(spark, f"{data_root}/sf0.01").order_items
    n = items.count()
    exact = {r.seller_id: r.c for r in items.groupBy("seller_id").agg(F.count("*").alias("c")).collect()}
    got = {r.seller_id: r.est_items for r in approx.approx_top_sellers(items).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    assert all(abs(e - exact[k]) <= 0.001 * n for k, e in got.items())


def test_approx_distinct_and_quantiles_within_bounds(spark, data_root):
    source = f"{data_root}/sf0.01"
    c = jobs.curated(spark, source)
    est = {r.order_month: r.est_buyers for r in approx.approx_distinct_buyers_by_month(c.orders).collect()}
    delivered = c.orders.where(F.col("order_status") == "delivered")
    exact = {
        r.m: r.c
        for r in delivered.groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("m"))
        .agg(F.count_distinct("customer_id").alias("c"))
        .collect()
    }
    for m, e in est.items():
        assert abs(e - exact[m]) <= 0.05 * exact[m]
    days = (
        delivered.where(F.col("order_delivered_customer_date").isNotNull())
        .select(
            F.date_format("order_purchase_timestamp", "yyyy-MM").alias("m"),
            (F.timestamp_diff("MICROSECOND", "order_purchase_timestamp", "order_delivered_customer_date") / 8.64e10).alias("d"),
        )
        .collect()
    )
    by_month = {}
    for r in days:
        by_month.setdefault(r.m, []).append(r.d)
    for r in approx.approx_delivery_days_quantiles(c.orders).collect():
        values = sorted(by_month[r.order_month])
        n = len(values)
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days), (0.99, r.p99_days)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "estimate must be one of the month's values"
            target = math.ceil(q * n)
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_clean_orders_ignores_repeats_and_partitioning(spark, data_root):
    orders = load_tables(spark, f"{data_root}/odd").shop_orders
    once = spark_rows(clean_orders(orders))
    doubled = spark_rows(clean_orders(orders.unionByName(orders).repartition(3)))
    shouted = spark_rows(clean_orders(orders.withColumn("order_status", F.concat(F.lit("  "), F.upper("order_status")))))
    assert once == doubled == shouted


def test_quarantine_and_passed_rows_cover_every_distinct_row(spark, data_root, scratch):
    from emporium.operators import quality

    t = load_tables(spark, f"{data_root}/odd")
    four = quality.PAYMENT_SHOWN
    quarantined = quality.split_valid(quality.payment_rules(t.order_payments, t.shop_orders), four, scratch).select(four)
    passed = spark.read.parquet(f"{scratch}/passed")
    assert passed.columns == t.order_payments.columns
    assert passed.select(four).intersect(quarantined).count() == 0
    rest = t.order_payments.select(four).distinct().subtract(passed.select(four))
    assert rest.subtract(quarantined).count() == 0
    assert quarantined.count() > 0 and passed.count() > 0
