"""Every sales report on the hand-made marketplace, rows and order checked."""

from datetime import datetime
from decimal import Decimal as D

import pytest

from emporium.operators.curation import Curated
from emporium.plans import customers, delivery, merchandise

from golden import ORDERS, golden_tables


@pytest.fixture(scope="module")
def c(spark):
    return Curated(golden_tables(spark))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_categories(c):
    assert rows(merchandise.top_categories(c.items, c.products)) == [
        (1, "toys", D("100.00"), 1, D("37.04")),
        (2, None, D("50.00"), 1, D("18.52")),
        (2, "books", D("50.00"), 1, D("18.52")),
        (4, "garden", D("30.00"), 1, D("11.11")),
        (5, "audio", D("20.00"), 1, D("7.41")),
    ]


def test_category_profit_margin(c):
    assert rows(merchandise.category_profit_margin(c.items, c.products)) == [
        ("audio", D("20.00"), D("1.00"), D("19.00"), D("95.00")),
        (None, D("50.00"), D("5.00"), D("45.00"), D("90.00")),
        ("toys", D("100.00"), D("10.00"), D("90.00"), D("90.00")),
        ("books", D("50.00"), D("10.00"), D("40.00"), D("80.00")),
        ("tools", D("20.00"), D("4.00"), D("16.00"), D("80.00")),
        ("garden", D("30.00"), D("45.00"), D("-15.00"), D("-50.00")),
    ]


def test_customer_retention(c):
    assert rows(customers.customer_retention(c.orders)) == [
        ("Loyal Customer", 1, D("3.00"), D("33.33")),
        ("One-Time Buyer", 1, D("1.00"), D("33.33")),
        ("Returning Customer", 1, D("2.00"), D("33.33")),
    ]


def test_top_sellers(c):
    assert rows(merchandise.top_sellers(c.items)) == [
        (301, 2, D("120.00"), D("40.00")),
        (302, 2, D("100.00"), D("50.00")),
        (303, 2, D("50.00"), D("16.67")),
        (304, 1, D("30.00"), D("30.00")),
    ]


def test_delivery_reports(c):
    assert rows(delivery.delivery_performance(c.orders)) == [(5, 3, 1, D("60.00"))]
    assert rows(delivery.on_time_delivery_rate(c.orders)) == [(D("60.00"),)]


def test_null_customer_enters_numerator_only(spark):
    extra = ORDERS + [(8, None, "delivered", datetime(2020, 5, 1), datetime(2020, 5, 2), datetime(2020, 5, 9))]
    g = Curated(golden_tables(spark, orders=extra))
    assert rows(customers.one_time_buyer_rate(g.orders)) == [(D("66.67"),)]
    one_time = [r for r in rows(customers.customer_retention(g.orders)) if r[0] == "One-Time Buyer"]
    assert one_time == [("One-Time Buyer", 1, D("1.00"), D("33.33"))]


def test_null_freight_is_ignored_in_sums(spark):
    from golden import ITEMS

    items = [r if (r[0], r[1]) != (1, 2) else r[:6] + (None,) for r in ITEMS]
    g = Curated(golden_tables(spark, items=items))
    toys = [r for r in rows(merchandise.category_financials(g.items, g.products)) if r[0] == "toys"]
    assert toys == [("toys", D("100.00"), D("6.00"), D("94.00"))]


def test_status_case_and_spaces_do_not_matter(spark):
    shouty = [r if r[0] != 6 else (6, 103, " Delivered ", *r[3:]) for r in ORDERS]
    g = Curated(golden_tables(spark, orders=shouty))
    assert rows(customers.one_time_buyer_rate(g.orders)) == [(D("33.33"),)]
