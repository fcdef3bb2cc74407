"""Recommended products on made-up browsing, and their hit rate against the most popular products."""

from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from emporium.plans.recommendations import looked_at, product_recommendations
from emporium.sources.schemas import SITE_EVENTS
from emporium.sources.tables import read_table

START = datetime(2023, 1, 1)


def test_lists_are_full_new_and_follow_interests(spark):
    products = [(p, "ABCD"[p // 15] + " ", None, None) for p in range(60)]
    looks = [(c, p) for c in range(30) for p in range(15 * (c % 2), 15 * (c % 2) + 8 + c % 5)]  # even accounts look at a, odd ones at b
    looks += [(100, p) for p in range(55)] + [(101, 0), (101, None), (101, 999), (None, 3)]
    events = [(i, c, START + timedelta(minutes=i), "view", p, None) for i, (c, p) in enumerate(looks + looks[:9])]
    events.append((9999, 102, START + timedelta(days=400), "view", 1, None))
    frame = spark.createDataFrame(events, SITE_EVENTS)
    catalogue = spark.createDataFrame(products, "product_id long, product_category_name string, product_weight_g long, product_photos_qty int")
    found = {}
    for r in product_recommendations(frame, catalogue, START + timedelta(days=300)).orderBy("customer_id", "rank").collect():
        found.setdefault(r["customer_id"], []).append((r["rank"], r["product_id"]))
    seen = {c: {p for k, p in looks if k == c} for c in found}
    assert set(found) == {*range(30), 100, 101}
    assert sorted(p for _, p in found[100]) == [55, 56, 57, 58, 59]
    for account, rows in found.items():
        assert [r for r, _ in rows] == list(range(1, len(rows) + 1)) and len(rows) == (5 if account == 100 else 10)
        assert len({p for _, p in rows}) == len(rows) and not {p for _, p in rows} & seen[account]
    assert {p // 15 for _, p in found[101]} == {0} and found[0][0][1] == 8 and found[1][0][1] // 15 == 1
    assert product_recommendations(frame.limit(0), catalogue, START).collect() == []


def test_offers_are_made_and_ranked_where_an_account_lies(spark, capsys):
    events = spark.createDataFrame([(i, i % 3, START, "view", i % 4, None) for i in range(9)], SITE_EVENTS)
    products = spark.createDataFrame([(p, "ab"[p % 2]) for p in range(6)], "product_id long, product_category_name string")
    product_recommendations(events, products, START + timedelta(days=1)).explain()
    after, found, _ = capsys.readouterr().out.partition("Generate explode")
    assert found and "Window" in after and "Exchange" not in after


def test_hits_more_than_the_most_popular_products(spark, data_root):
    cut = datetime(2023, 7, 1)
    events, products = (read_table(spark, f"{data_root}/sf0.01", name) for name in ("site_events", "products"))
    before, ever = looked_at(events, products, cut).drop("category").cache(), looked_at(events, products, datetime(2100, 1, 1)).drop("category")
    later = looked_at(events.where(F.col("event_time") >= F.lit(cut)), products, datetime(2100, 1, 1)).drop("category")
    new = ever.join(later, ["customer_id", "product_id"], "left_semi").join(before, ["customer_id", "product_id"], "left_anti")
    new = new.join(before.select("customer_id").distinct(), "customer_id").cache()
    most = before.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").limit(200)
    popular = F.broadcast(most).crossJoin(new.select("customer_id").distinct()).join(before, ["customer_id", "product_id"], "left_anti")
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("count"), "product_id"))
    popular = popular.withColumn("place", place).where("place <= 10")
    hits = [new.join(offer, ["customer_id", "product_id"]).select("customer_id").distinct().count() for offer in (product_recommendations(events, products, cut), popular)]
    assert hits[0] >= 1.15 * hits[1] > 0
