"""Laws of the stream-maintained tables: splits, order and replays of batches change nothing."""

import os
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium.operators.curation import clean_orders
from emporium.plans import jobs
from emporium.sources.schemas import ORDER_PAYMENTS, SHOP_ORDERS
from emporium.sources.tables import load_tables
from emporium.streaming import curated_orders, monthly, order_rows

from sql_compare import spark_rows


def _split(df, n):
    part = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    return [df.where(part == i) for i in range(n)]


def test_upsert_ignores_batch_order_and_replays(spark, data_root, scratch):
    orders = load_tables(spark, f"{data_root}/odd").shop_orders
    want = spark_rows(clean_orders(orders))
    batches = _split(orders, 4)
    forward = curated_orders.upsert_batches(spark, f"{scratch}/a", batches)
    assert spark_rows(forward) == want
    backward = curated_orders.upsert_batches(spark, f"{scratch}/b", list(reversed(batches)))
    assert spark_rows(backward) == want
    curated_orders.merge_orders(spark, f"{scratch}/a", batches[1], 1)
    assert spark_rows(curated_orders.current_orders(spark, f"{scratch}/a")) == want


def test_upsert_resumes_after_a_stop(spark, data_root, scratch):
    orders = load_tables(spark, f"{data_root}/sf0.001").shop_orders
    batches = _split(orders, 3)
    curated_orders.upsert_batches(spark, scratch, batches[:2])
    assert curated_orders.finished_batches(spark, scratch) == {0, 1}
    done = curated_orders.upsert_batches(spark, scratch, batches)
    assert spark_rows(done) == spark_rows(clean_orders(orders))


def test_a_merge_that_died_while_replacing_buckets_loses_nothing(spark, data_root, scratch, monkeypatch):
    orders = load_tables(spark, f"{data_root}/sf0.001").shop_orders
    batches, replace = _split(orders, 3), order_rows.replace_buckets
    curated_orders.upsert_batches(spark, scratch, batches[:1])

    def die(rows, folder):
        replace(rows.dropDuplicates(["bucket"]), folder)  # all but one row of each bucket are gone
        raise RuntimeError("executor lost")

    monkeypatch.setattr(order_rows, "replace_buckets", die)
    with pytest.raises(RuntimeError):
        curated_orders.upsert_batches(spark, scratch, batches)
    monkeypatch.setattr(order_rows, "replace_buckets", replace)
    assert spark_rows(curated_orders.upsert_batches(spark, scratch, batches)) == spark_rows(clean_orders(orders))


def test_monthly_refresh_matches_the_batch_report(spark, data_root, scratch):
    source = f"{data_root}/odd"
    t = load_tables(spark, source)
    batches = list(zip(_split(t.shop_orders, 3), _split(t.order_payments, 3)))
    got = monthly.refresh_batches(spark, scratch, batches)
    assert spark_rows(got) == spark_rows(jobs.monthly_revenue(spark, source))


def _files(spark, folder):
    return set(spark.read.parquet(folder).inputFiles())


def test_a_small_batch_rewrites_only_its_buckets(spark, data_root, scratch):
    orders = load_tables(spark, f"{data_root}/sf0.001").shop_orders
    curated_orders.merge_orders(spark, scratch, orders, 0)
    before = _files(spark, f"{scratch}/rows"), _files(spark, f"{scratch}/current")
    one = orders.where(F.col("order_id").isNotNull()).orderBy("order_id").limit(1)
    (bucket,) = curated_orders.merge_orders(spark, scratch, one, 1)
    for old, new in zip(before, (_files(spark, f"{scratch}/rows"), _files(spark, f"{scratch}/current"))):
        assert {f for f in old ^ new if f"/bucket={bucket}/" not in f} == set() and old != new
    assert spark_rows(curated_orders.current_orders(spark, scratch)) == spark_rows(clean_orders(orders))


def test_an_order_that_changes_its_month_leaves_the_old_one(spark, scratch):
    day = [datetime(2022, m, 3) for m in (1, 2, 3)]
    early = spark.createDataFrame([(1, 7, "delivered", day[0], day[1], None)], SHOP_ORDERS)
    late = spark.createDataFrame([(1, 7, "delivered", day[1], day[2], None)], SHOP_ORDERS)
    paid = spark.createDataFrame([(1, 1, "card", 1, Decimal("5.00"))], ORDER_PAYMENTS)
    monthly.merge_month_batch(spark, scratch, early, paid, 0)
    assert [r.order_month for r in monthly.monthly_table(spark, scratch).collect()] == ["2022-01"]
    monthly.merge_month_batch(spark, scratch, late, paid.limit(0), 1)
    assert [tuple(r) for r in monthly.monthly_table(spark, scratch).collect()] == [("2022-02", 1, Decimal("5.00"))]


def test_monthly_refresh_with_one_sided_batches(spark, data_root, scratch):
    source = f"{data_root}/odd"
    t = load_tables(spark, source)
    orders, payments = _split(t.shop_orders, 2), _split(t.order_payments, 2)
    none, unpaid = t.shop_orders.limit(0), t.order_payments.limit(0)
    batches = [(orders[0], unpaid), (none, payments[0]), (orders[1], payments[1]), (none, unpaid)]
    want = spark_rows(jobs.monthly_revenue(spark, source))
    assert spark_rows(monthly.refresh_batches(spark, scratch, batches)) == want
    monthly.merge_month_batch(spark, scratch, none, payments[0], 3)
    assert spark_rows(monthly.monthly_table(spark, scratch)) == want


def test_a_batch_adds_rows_without_writing_stored_ones_again(spark, scratch):
    rows = [(i, i, "created", datetime(2022, 3, 1), None, None) for i in range(100)]
    curated_orders.merge_orders(spark, scratch, spark.createDataFrame(rows, SHOP_ORDERS), 0)
    before = _files(spark, f"{scratch}/rows")
    later = [(i, i, "shipped", *rest) for i, _, _, *rest in rows]
    curated_orders.merge_orders(spark, scratch, spark.createDataFrame(later, SHOP_ORDERS), 1)
    assert before < _files(spark, f"{scratch}/rows")
    assert {r.n_rows for r in curated_orders.current_orders(spark, scratch).collect()} == {2}


def test_a_monthly_batch_writes_each_order_once(spark, scratch):
    rows = [(i, i, "delivered", datetime(2022, 3, 1), datetime(2022, 3, 4), None) for i in range(100)]
    paid = [(i, 1, "card", 1, Decimal("2.00")) for i in range(100)]
    monthly.merge_month_batch(spark, scratch, spark.createDataFrame(rows, SHOP_ORDERS), spark.createDataFrame(paid, ORDER_PAYMENTS), 0)
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/orders").count() == 100
    assert [tuple(r) for r in monthly.monthly_table(spark, scratch).collect()] == [("2022-03", 100, Decimal("200.00"))]
