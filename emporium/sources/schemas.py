"""Declared schemas of the five raw marketplace tables, and of page events and reviews.

Ids are 64-bit integers, money is DECIMAL(18,2) in one currency and times are
local marketplace time without zone.  Every column is nullable; the reports
decide what a NULL means.  Schemas are declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SHOP_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("order_status", StringType()),
    ("order_purchase_timestamp", TimestampNTZType()),
    ("order_delivered_customer_date", TimestampNTZType()),
    ("order_estimated_delivery_date", TimestampNTZType()),
)

ORDER_ITEMS = _schema(
    ("order_id", LongType()),
    ("order_item_id", IntegerType()),
    ("product_id", LongType()),
    ("seller_id", LongType()),
    ("shipping_limit_date", TimestampNTZType()),
    ("price", _MONEY),
    ("freight_value", _MONEY),
)

ORDER_PAYMENTS = _schema(
    ("order_id", LongType()),
    ("payment_sequential", IntegerType()),
    ("payment_type", StringType()),
    ("payment_installments", IntegerType()),
    ("payment_value", _MONEY),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_category_name", StringType()),
    ("product_weight_g", LongType()),
    ("product_photos_qty", IntegerType()),
)

SHOP_CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("customer_unique_id", LongType()),
    ("customer_zip_code_prefix", StringType()),
    ("customer_city", StringType()),
    ("customer_state", StringType()),
)

SITE_EVENTS = _schema(
    ("event_id", LongType()),
    ("customer_id", LongType()),
    ("event_time", TimestampNTZType()),
    ("event_type", StringType()),
    ("product_id", LongType()),
    ("channel", StringType()),
)

ORDER_REVIEWS = _schema(
    ("review_id", LongType()),
    ("order_id", LongType()),
    ("review_score", IntegerType()),
    ("review_comment", StringType()),
    ("review_date", TimestampNTZType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "products": PRODUCTS,
    "shop_customers": SHOP_CUSTOMERS,
}

TABLE_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Tables about visitors, which only a few reports need.
VISITOR_SCHEMAS: dict[str, StructType] = {"site_events": SITE_EVENTS, "order_reviews": ORDER_REVIEWS}
