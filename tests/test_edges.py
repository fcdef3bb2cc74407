"""Cases at the edges of what the jobs promise: odd text, long histories and large orders."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from emporium.functions.measures import norm_lower
from emporium.operators.baskets import frequent_category_sets
from emporium.plans import approx, models
from emporium.sources.tables import read_table
from emporium.sources.writer import read_report, write_report

ORDERS = (
    "order_id bigint, customer_id bigint, order_status string, order_purchase_timestamp timestamp_ntz, "
    "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
)


def test_csv_report_comes_back_unchanged(spark, scratch):
    rows = [('say "hi", then\nleave', ["a", 'b"c'], " x "), ("", [], None), (None, None, "\\"), ("\t", ["é"], '"')]
    df = spark.createDataFrame(rows, "a string, b array<string>, c string")
    back = read_report(spark, write_report(df, f"{scratch}/r", "csv"), df.schema, "csv")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_csv_input_with_doubled_quotes_and_line_breaks(spark, scratch):
    with open(f"{scratch}/shop_customers.csv", "w") as f:
        f.write('customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n1,1,01000,"sao ""x"", pau\nlo",SP\n')
    assert read_table(spark, scratch, "shop_customers", "csv", multi_line=True).first()["customer_city"] == 'sao "x", pau\nlo'


def test_white_space_of_any_kind_is_trimmed(spark):
    assert spark.range(1).select(norm_lower(F.lit("\t Delivered\r\n"))).first()[0] == "delivered"


def forecast(spark, first_year_price):
    orders = [(m, m, "delivered", datetime(2021 + m // 12, m % 12 + 1, 5), None, None) for m in range(24)]
    items = [(m, 1, 1 + (m == 0), 1, None, Decimal(first_year_price if m < 12 else 100), Decimal(0)) for m in range(24)]
    rows = models.monthly_revenue_forecast(
        spark.createDataFrame(orders, ORDERS),
        spark.createDataFrame(items, "order_id bigint, order_item_id int, product_id bigint, seller_id bigint, shipping_limit_date timestamp_ntz, price decimal(18,2), freight_value decimal(18,2)"),
        spark.createDataFrame([(1, "a"), (2, "b")], "product_id bigint, product_category_name string"),
    ).collect()
    return {(r["product_category"], r["forecast_month"]): r["forecast_revenue"] for r in rows}


def test_forecast_rests_on_every_month(spark):
    level, rising = forecast(spark, 100), forecast(spark, 10)
    assert {c for c, _ in level} == {"a", "b"}  # b sold in the first month alone
    assert rising["a", "2023-01"] > level["a", "2023-01"]


def test_large_orders_make_few_sets(spark):
    items = spark.range(5).select(F.col("id").alias("order_id"), F.explode(F.sequence(F.lit(1), F.lit(20))).alias("product_id"))
    products = spark.range(1, 21).select(F.col("id").alias("product_id"), F.concat(F.lit("c"), F.col("id") + 10).alias("product_category_name"))
    found = {r["set_size"]: r["n"] for r in frequent_category_sets(items, products).groupBy("set_size").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert found == {2: 190, 3: 1140}


def test_approximate_top_sellers_reads_once_without_python(spark, data_root):
    plan = approx.approx_top_sellers(spark.read.parquet(f"{data_root}/sf0.001/order_items.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Python" not in plan and "Pandas" not in plan
