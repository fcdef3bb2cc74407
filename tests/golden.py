"""A small hand-made marketplace whose report results are worked out by hand.

Ids are small integers: orders 1-7, customers 101-105, products 201-209,
sellers 301-304.  Order 2 arrives exactly on its promise, order 3 later on the
promised day, order 4 has no delivery date, order 5 no promise, order 6 no
payment, and order 7 is paid but canceled.  Product 209 has no catalogue row,
product 204 is free and product 205 costs more to ship than to buy; product
203 has no category and two categories tie for fifth place.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from emporium.sources.schemas import RAW_SCHEMAS
from emporium.sources.tables import Tables


def ts(text: str | None):
    return None if text is None else datetime.fromisoformat(text)


def d(text: str | None):
    return None if text is None else Decimal(text)


ORDERS = [
    (1, 101, "delivered", ts("2020-01-05 10:00:00"), ts("2020-01-08 12:00:00"), ts("2020-01-10 00:00:00")),
    (2, 101, "delivered", ts("2020-01-31 23:59:59"), ts("2020-02-10 00:00:00"), ts("2020-02-10 00:00:00")),
    (3, 101, "delivered", ts("2020-03-01 00:00:00"), ts("2020-03-10 09:00:00"), ts("2020-03-10 00:00:00")),
    (4, 102, "delivered", ts("2020-03-02 08:00:00"), None, ts("2020-03-12 00:00:00")),
    (5, 102, "delivered", ts("2020-03-03 08:00:00"), ts("2020-03-06 15:00:00"), None),
    (6, 103, "delivered", ts("2020-04-01 08:00:00"), ts("2020-04-03 11:00:00"), ts("2020-04-10 00:00:00")),
    (7, 104, "canceled", ts("2020-02-15 08:00:00"), None, ts("2020-02-25 00:00:00")),
]

ITEMS = [
    (1, 1, 201, 301, None, d("60.00"), d("6.00")),
    (1, 2, 201, 301, None, d("40.00"), d("4.00")),
    (2, 1, 202, 302, None, d("50.00"), d("10.00")),
    (3, 1, 203, 302, None, d("50.00"), d("5.00")),
    (4, 1, 205, 303, None, d("30.00"), d("45.00")),
    (5, 1, 206, 303, None, d("20.00"), d("1.00")),
    (5, 2, 204, 303, None, d("0.00"), d("2.00")),
    (6, 1, 207, 301, None, d("20.00"), d("4.00")),
    (7, 1, 209, 304, None, d("30.00"), d("3.00")),
]

PAYMENTS = [
    (1, 1, "credit_card", 1, d("80.00")),
    (1, 2, "voucher", 1, d("20.00")),
    (1, 3, "voucher", 1, d("10.00")),
    (2, 1, "boleto", 1, d("60.00")),
    (3, 1, "credit_card", 2, d("55.00")),
    (4, 1, "credit_card", 3, d("75.00")),
    (5, 1, "boleto", 1, d("21.01")),
    (7, 1, "credit_card", 1, d("33.00")),
]

PRODUCTS = [
    (201, "toys", 100, 1),
    (202, "books", 100, 1),
    (203, None, 100, None),
    (204, "gifts", 100, 1),
    (205, "garden", 100, 1),
    (206, "audio", 100, 1),
    (207, "tools", 100, 1),
]

CUSTOMERS = [(100 + i, 1000 + i, f"0000{i}", "city", "SP") for i in range(1, 6)]


def golden_tables(spark, orders=None, items=None, payments=None, products=None, customers=None) -> Tables:
    rows = {
        "shop_orders": ORDERS if orders is None else orders,
        "order_items": ITEMS if items is None else items,
        "order_payments": PAYMENTS if payments is None else payments,
        "products": PRODUCTS if products is None else products,
        "shop_customers": CUSTOMERS if customers is None else customers,
    }
    return Tables(**{k: spark.createDataFrame(v, RAW_SCHEMAS[k]) for k, v in rows.items()})
