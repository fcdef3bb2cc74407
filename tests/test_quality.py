"""Quality checks on a few made-up rows, with the outcome worked out by hand."""

from collections import Counter
from datetime import datetime
from decimal import Decimal as D

import pytest

from emporium.operators import quality
from emporium.operators.curation import curated_items, curated_payments
from emporium.sources.schemas import RAW_SCHEMAS
from emporium.sources.tables import Tables

DAY = [datetime(2020, 1, d) for d in range(1, 11)]

ROWS = {
    "shop_customers": [(1,), (2,)],
    "products": [(11,), (12,)],
    "shop_orders": [
        (1, 1, " Delivered", DAY[0], DAY[3], DAY[5]),
        (1, 1, " Delivered", DAY[0], DAY[3], DAY[5]),  # a copy counts once
        (2, 9, "delivered", DAY[4], None, None),  # unknown customer, no dates
        (3, None, None, DAY[4], DAY[1], DAY[8]),  # delivered before it was bought
        (4, 2, "lost", DAY[0], None, DAY[5]),
    ],
    "order_items": [
        (1, 1, 11, 5, None, D("10.00"), D("1.00")),
        (1, 1, 12, 5, None, D("10.00"), D("1.00")),  # same position as the row before
        (8, 1, 19, 5, None, D("-1.00"), None),
        (2, 1, None, 5, None, D("3.00"), D("0.00")),
        (2, 2, 12, 5, None, D("3.00"), D("0.00")),
    ],
    "order_payments": [
        (1, 1, "voucher", 1, D("22.00")),
        (1, 2, "shells", 1, D("-1.00")),
        (2, 1, "boleto", 1, None),
        (2, 1, "boleto", 1, D("6.00")),
        (8, 1, None, 1, D("5.00")),
    ],
}


@pytest.fixture(scope="module")
def t(spark):
    def frame(name):
        schema = RAW_SCHEMAS[name]
        rows = [row + (None,) * (len(schema) - len(row)) for row in ROWS[name]]
        return spark.createDataFrame(rows, schema)

    return Tables(**{name: frame(name) for name in RAW_SCHEMAS if name in ROWS}, **{name: spark.createDataFrame([], RAW_SCHEMAS[name]) for name in RAW_SCHEMAS if name not in ROWS})


def _reasons(flagged, *key):
    return Counter((*[row[k] for k in key], row.reason) for row in quality.broken_rules(flagged, list(key)).collect())


def test_order_rules(t):
    assert _reasons(quality.order_rules(t.shop_orders, t.shop_customers), "order_id") == Counter(
        [
            (2, "unknown_customer"),
            (2, "delivered_without_date"),
            (2, "missing_estimate"),
            (3, "null_status"),
            (3, "null_customer"),
            (3, "delivered_before_purchase"),
            (4, "unknown_status"),
        ]
    )


def test_item_rules(t):
    assert _reasons(quality.item_rules(t.order_items, t.shop_orders, t.products), "order_id", "product_id") == Counter(
        [
            (1, 11, "repeated_item"),
            (1, 12, "repeated_item"),
            (8, 19, "unknown_order"),
            (8, 19, "unknown_product"),
            (8, 19, "null_freight"),
            (8, 19, "negative_money"),
            (2, None, "null_product"),
        ]
    )


def test_payment_rules_and_passed_rows(spark, t, scratch):
    flagged = quality.payment_rules(t.order_payments, t.shop_orders)
    assert _reasons(flagged, "order_id", "payment_value") == Counter(
        [
            (1, D("-1.00"), "unknown_method"),
            (1, D("-1.00"), "negative_value"),
            (2, None, "null_value"),
            (2, None, "repeated_payment"),
            (2, D("6.00"), "repeated_payment"),
            (8, D("5.00"), "unknown_order"),
        ]
    )
    assert quality.split_valid(flagged, quality.PAYMENT_SHOWN, scratch).count() == 6
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/passed").collect()] == [ROWS["order_payments"][0]]


def test_orphan_references(t):
    assert {tuple(r) for r in quality.orphan_references(t).collect()} == {
        ("order_items.order_id", 5, 0, 1, 1),
        ("order_items.product_id", 4, 1, 1, 1),
        ("order_payments.order_id", 5, 0, 1, 1),
        ("shop_orders.customer_id", 3, 1, 1, 1),
    }


def test_payment_reconciliation_sorts_no_side(t, capsys):
    quality.payment_reconciliation(curated_items(t.order_items), curated_payments(t.order_payments)).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Sort" not in plan


def test_payment_reconciliation(t):
    got = quality.payment_reconciliation(t.order_items, t.order_payments).collect()
    assert {tuple(r) for r in got} == {
        # order 1: 22.00 due, 21.00 paid; order 8: -1.00 due, 5.00 paid; order 2 is settled
        (1, D("22.00"), D("21.00"), D("-1.00"), "mismatch"),
        (8, D("-1.00"), D("5.00"), D("6.00"), "mismatch"),
    }
