"""Runnable jobs: each reads the raw tables under ``source`` and returns one report.

Every job has the signature ``job(spark, source, fmt="parquet") -> DataFrame``
where ``source`` is a folder holding the five raw tables (or a catalog
database when ``fmt="table"``).  The returned DataFrame is lazy.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import baskets, quality
from emporium.operators.curation import Curated
from emporium.operators.curation import clean_orders as _clean_orders
from emporium.plans import (
    approx,
    browsing,
    headline,
    customers,
    delivery,
    geography,
    merchandise,
    models,
    payments,
    persons,
    recommendations,
    reviews,
    sales,
    slices,
    trends,
)
from emporium.sources.tables import load_tables, read_table, table_row_counts
from emporium.sources.writer import read_report, shared_dir, stable_dir, write_report


def curated(spark: SparkSession, source: str, fmt: str = "parquet") -> Curated:
    """Curated views over tables opened on first use, so each job reads only what it needs."""
    return Curated(load_tables(spark, source, fmt, lazy=True))


def load_tables_job(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Rows read per raw table, after checking and casting the declared schemas."""
    return table_row_counts(load_tables(spark, source, fmt))


def clean_orders(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Curate the raw order snapshots and write them as the curated orders table."""
    curated_orders = _clean_orders(load_tables(spark, source, fmt, lazy=True).shop_orders)
    path = write_report(curated_orders, shared_dir(spark, "curated_orders"))
    return spark.read.parquet(path)


def business_snapshot(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return sales.business_snapshot(c.payments, c.customers)


def top_categories(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return merchandise.top_categories(c.items, c.products)


def category_profit_margin(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return merchandise.category_profit_margin(c.items, c.products)


def order_value_stats(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return sales.order_value_stats(c.orders, c.payments, c.items, fan_out=True)


def order_value_stats_corrected(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return sales.order_value_stats(c.orders, c.payments, c.items, fan_out=False)


def customer_retention(spark, source, fmt="parquet"):
    return customers.customer_retention(curated(spark, source, fmt).orders)


def monthly_revenue(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return sales.monthly_revenue(c.orders, c.payments)


def revenue_by_payment_type(spark, source, fmt="parquet"):
    return sales.revenue_by_payment_type(curated(spark, source, fmt).payments)


def top_sellers(spark, source, fmt="parquet"):
    return merchandise.top_sellers(curated(spark, source, fmt).items)


def delivery_performance(spark, source, fmt="parquet"):
    return delivery.delivery_performance(curated(spark, source, fmt).orders)


def top_category_share(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return merchandise.top_category_share(c.items, c.products)


def overall_order_value(spark, source, fmt="parquet"):
    return sales.overall_order_value(curated(spark, source, fmt).payments)


def one_time_buyer_rate(spark, source, fmt="parquet"):
    return customers.one_time_buyer_rate(curated(spark, source, fmt).orders)


def on_time_delivery_rate(spark, source, fmt="parquet"):
    return delivery.on_time_delivery_rate(curated(spark, source, fmt).orders)


def category_revenue(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return merchandise.category_revenue(c.items, c.products)


def ranked_categories(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return merchandise.ranked_categories(c.items, c.products)


def category_financials(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return merchandise.category_financials(c.items, c.products)


def order_totals(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return sales.order_totals(c.orders, c.payments, c.items, fan_out=True)


def customer_order_history(spark, source, fmt="parquet"):
    return customers.customer_order_history(curated(spark, source, fmt).orders)


def customer_segments(spark, source, fmt="parquet"):
    return customers.customer_segments(curated(spark, source, fmt).orders)


def category_monthly_revenue(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return trends.category_monthly_revenue(c.orders, c.items, c.products)


def seller_monthly_revenue(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return trends.seller_monthly_revenue(c.orders, c.items)


def monthly_order_value(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return trends.monthly_order_value(c.orders, c.payments)


def monthly_delivery_performance(spark, source, fmt="parquet"):
    return delivery.monthly_delivery_performance(curated(spark, source, fmt).orders)


def seller_delivery_performance(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return delivery.seller_delivery_performance(c.orders, c.items)


def seller_lead_time(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return delivery.seller_lead_time(c.orders, c.items)


def category_price_bands(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return merchandise.category_price_bands(c.items, c.products)


def category_delivery_performance(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return delivery.category_delivery_performance(c.orders, c.items, c.products)


def payment_type_monthly(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return trends.payment_type_monthly(c.orders, c.payments)


def revenue_growth_monthly(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return trends.revenue_growth_monthly(c.orders, c.payments)


def revenue_running_total(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return trends.revenue_running_total(c.orders, c.payments)


def category_revenue_pareto(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return merchandise.category_revenue_pareto(c.items, c.products)


def top_sellers_per_month(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return trends.top_sellers_per_month(c.orders, c.items)


def top_categories_per_month(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return trends.top_categories_per_month(c.orders, c.items, c.products)


def order_status_summary(spark, source, fmt="parquet"):
    return sales.order_status_summary(curated(spark, source, fmt).orders)


def person_retention(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return persons.person_retention(c.orders, c.customers)


def customer_lifetime_value(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return persons.customer_lifetime_value(c.orders, c.payments, c.customers)


def cohort_retention(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return persons.cohort_retention(c.orders, c.customers)


def repeat_purchase_interval(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return persons.repeat_purchase_interval(c.orders, c.customers)


def rfm_scores(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return persons.rfm_scores(c.orders, c.payments, c.customers)


def delivery_delay_histogram(spark, source, fmt="parquet"):
    return delivery.delivery_delay_histogram(curated(spark, source, fmt).orders)


def delivery_days_stats(spark, source, fmt="parquet"):
    return delivery.delivery_days_stats(curated(spark, source, fmt).orders)


def split_payment_summary(spark, source, fmt="parquet"):
    return payments.split_payment_summary(curated(spark, source, fmt).payments)


def installment_summary(spark, source, fmt="parquet"):
    return payments.installment_summary(curated(spark, source, fmt).payments)


def seller_concentration(spark, source, fmt="parquet"):
    return merchandise.seller_concentration(curated(spark, source, fmt).items)


def state_revenue(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return geography.state_revenue(c.orders, c.payments, c.customers)


def city_revenue_top(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return geography.city_revenue_top(c.orders, c.payments, c.customers)


def freight_share_by_category(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return merchandise.freight_share_by_category(c.items, c.products)


def order_size_distribution(spark, source, fmt="parquet"):
    return merchandise.order_size_distribution(curated(spark, source, fmt).items)


def validate_orders(spark, source, fmt="parquet"):
    t = load_tables(spark, source, fmt, lazy=True)
    flagged = quality.order_rules(t.shop_orders, t.shop_customers)
    return quality.split_valid(flagged, quality.ORDER_SHOWN, shared_dir(spark, "validate_orders"))


def validate_order_items(spark, source, fmt="parquet"):
    t = load_tables(spark, source, fmt, lazy=True)
    flagged = quality.item_rules(t.order_items, t.shop_orders, t.products)
    return quality.split_valid(flagged, quality.ITEM_SHOWN, shared_dir(spark, "validate_order_items"))


def validate_payments(spark, source, fmt="parquet"):
    t = load_tables(spark, source, fmt, lazy=True)
    flagged = quality.payment_rules(t.order_payments, t.shop_orders)
    return quality.split_valid(flagged, quality.PAYMENT_SHOWN, shared_dir(spark, "validate_payments"))


def orphan_references(spark, source, fmt="parquet"):
    return quality.orphan_references(load_tables(spark, source, fmt, lazy=True))


def payment_reconciliation(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return quality.payment_reconciliation(c.items, c.payments)


def kpi_summary(spark, source, fmt="parquet"):
    return headline.kpi_summary(curated(spark, source, fmt))


def sales_report_run(spark, source, fmt="parquet", out_dir=None):
    """Run the thirteen reports into ``out_dir``, by default one fixed folder; a rerun replaces them."""
    out_dir = out_dir or stable_dir(spark, "sales_report_run")
    return headline.sales_report_run(spark, load_tables(spark, source, fmt, lazy=True), out_dir)


def write_report_job(spark, source, fmt="parquet", out_format="parquet"):
    """Write the top categories report and read it back with its schema."""
    report = top_categories(spark, source, fmt)
    path = write_report(report, shared_dir(spark, "write_report"), out_format)
    return read_report(spark, path, report.schema, out_format)


def approx_distinct_buyers_by_month(spark, source, fmt="parquet"):
    return approx.approx_distinct_buyers_by_month(curated(spark, source, fmt).orders)


def approx_delivery_days_quantiles(spark, source, fmt="parquet"):
    return approx.approx_delivery_days_quantiles(curated(spark, source, fmt).orders)


def approx_median_order_value(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return approx.approx_median_order_value(c.orders, c.payments)


def approx_distinct_products_by_category(spark, source, fmt="parquet"):
    t = load_tables(spark, source, fmt, lazy=True)
    return approx.approx_distinct_products_by_category(t.order_items, t.products)


def approx_top_sellers(spark, source, fmt="parquet"):
    return approx.approx_top_sellers(load_tables(spark, source, fmt, lazy=True).order_items)


def category_pair_counts(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return baskets.category_pair_counts(c.items, c.products)


def frequent_category_sets(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return baskets.frequent_category_sets(c.items, c.products)


def late_delivery_model(spark, source, fmt="parquet", out_dir=None):
    """Late-delivery risk of recent delivered orders.

    The model is kept in ``<out_dir>/model`` and its holdout area under the
    curve in ``<out_dir>/holdout``; by default in one fixed folder.
    """
    out_dir = out_dir or stable_dir(spark, "late_delivery_model")
    c = curated(spark, source, fmt)
    scores, auc = models.late_delivery_model(c.orders, c.items, c.payments, c.products, model_path=f"{out_dir}/model")
    spark.createDataFrame([(auc,)], "holdout_auc double").write.mode("overwrite").parquet(f"{out_dir}/holdout")
    return scores


def repeat_buyer_model(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    scores, _ = models.repeat_buyer_model(
        c.orders, c.items, c.payments, c.products, c.customers,
        model_path=shared_dir(spark, "repeat_buyer_model"),
    )
    return scores


def monthly_revenue_forecast(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return models.monthly_revenue_forecast(c.orders, c.items, c.products)


def customer_clusters(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return models.customer_clusters(c.orders, c.items, c.payments, c.products, c.customers)


def sales_cube(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return slices.sales_cube(c.orders, c.items, c.products, c.customers)


def revenue_anomalies(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return slices.revenue_anomalies(c.orders, c.items, c.products)


def seller_scorecard(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return reviews.seller_scorecard(c.orders, c.items, read_table(spark, source, "order_reviews", fmt))


def complaint_words(spark, source, fmt="parquet"):
    return reviews.complaint_words(read_table(spark, source, "order_reviews", fmt))


def browsing_sessions(spark, source, fmt="parquet"):
    orders = load_tables(spark, source, fmt, lazy=True).shop_orders
    return browsing.browsing_sessions(read_table(spark, source, "site_events", fmt), orders)


def channel_attribution(spark, source, fmt="parquet"):
    c = curated(spark, source, fmt)
    return browsing.channel_attribution(c.orders, c.payments, read_table(spark, source, "site_events", fmt))


def product_recommendations(spark, source, fmt="parquet", before=datetime(2023, 7, 1)):
    events, products = (read_table(spark, source, name, fmt) for name in ("site_events", "products"))
    return recommendations.product_recommendations(events, products, before)
