"""Models: held-out quality, purchase-time features only, forecast arithmetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium.plans import jobs, models
from emporium.sources.schemas import RAW_SCHEMAS


def test_late_delivery_model_beats_the_bar_on_held_out_orders(spark, data_root):
    c = jobs.curated(spark, f"{data_root}/sf0.01")
    scores, auc = models.late_delivery_model(c.orders, c.items, c.payments, c.products)
    assert auc >= 0.60
    rows = scores.join(c.orders, "order_id").select("late_probability", "order_purchase_timestamp").collect()
    assert rows and all(0.0 <= r.late_probability <= 1.0 for r in rows)
    assert all(r.order_purchase_timestamp >= datetime(2023, 7, 1) for r in rows)


def test_late_delivery_features_never_read_the_delivery_date():
    assert not any("deliver" in f for f in models.FEATURES if f != "promised_days")


def test_forecast_extends_a_straight_line(spark):
    # Made-up sales: one category selling 100, 110, ..., 210 over twelve months of 2023.
    orders = [(i, 1, "delivered", datetime(2023, i, 5), datetime(2023, i, 9), datetime(2023, i, 20)) for i in range(1, 13)]
    items = [(i, 1, 7, 9, None, Decimal(90 + 10 * i), Decimal("1.00")) for i in range(1, 13)]
    o = spark.createDataFrame(orders, RAW_SCHEMAS["shop_orders"]).withColumn("n_rows", F.lit(1))
    it = spark.createDataFrame(items, RAW_SCHEMAS["order_items"])
    p = spark.createDataFrame([(7, "toys", 1, 1)], RAW_SCHEMAS["products"])
    got = models.monthly_revenue_forecast(o, it, p).orderBy("forecast_month").collect()
    assert [(r.forecast_month, r.forecast_revenue) for r in got] == [
        ("2024-01", Decimal("220.00")),
        ("2024-02", Decimal("230.00")),
        ("2024-03", Decimal("240.00")),
    ]


@pytest.mark.parametrize("k", [3])
def test_every_person_gets_one_cluster(spark, data_root, k):
    c = jobs.curated(spark, f"{data_root}/sf0.001")
    out = models.customer_clusters(c.orders, c.items, c.payments, c.products, c.customers, k=k)
    rows = out.select("customer_unique_id", "cluster").collect()
    assert len({r.customer_unique_id for r in rows}) == len(rows)
    assert {r.cluster for r in rows} <= set(range(k))


@pytest.mark.parametrize("model", [models.customer_clusters, models.repeat_buyer_model])
def test_models_of_persons_read_the_orders_once(spark, data_root, model):
    c = jobs.curated(spark, f"{data_root}/sf0.001")
    orders = c.orders.checkpoint()
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    found = model(orders.mapInArrow(count, orders.schema), c.items, c.payments, c.products, c.customers)
    scores = found[0] if isinstance(found, tuple) else found
    assert scores.count() > 0 and read.value == orders.count()
