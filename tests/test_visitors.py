"""Visits, channels, scorecards, complaint words and unusual days on hand-made rows."""

from datetime import datetime, timedelta
from decimal import Decimal as D

import pytest

from emporium.operators.curation import Curated
from emporium.plans import browsing, reviews, slices
from emporium.sources.schemas import ORDER_REVIEWS, SITE_EVENTS

from golden import golden_tables, ts

# Account 101 orders on 5 January at 10:00, on 31 January just before midnight and on 1 March.
EVENTS = [
    (1, 101, ts("2020-01-04 23:50:00"), " View", 201, None),
    (2, 101, ts("2020-01-05 00:20:00"), "CART", 201, "Email "),
    (2, 101, ts("2020-01-05 00:20:00"), "CART", 201, "Email "),
    (3, 101, ts("2020-01-05 00:50:01"), "view", 202, "search"),
    (4, 101, ts("2020-01-05 09:30:00"), "view", 202, "direct"),
    (5, 101, ts("2020-01-05 09:30:00"), "view", 203, "ads"),
    (6, None, ts("2020-01-05 09:31:00"), "view", 203, "ads"),
    (7, 102, ts("2020-02-01 08:00:00"), "view", 203, "search"),
    (8, 103, ts("2020-03-02 08:00:00"), "checkout", None, "email"),
]


@pytest.fixture(scope="module")
def c(spark):
    return Curated(golden_tables(spark))


def test_visits_reach_over_midnight_and_end_after_half_an_hour(spark, c):
    found = browsing.browsing_sessions(spark.createDataFrame(EVENTS, SITE_EVENTS), c.orders).orderBy("customer_id", "visit_start")
    assert [tuple(r) for r in found.collect()] == [
        (101, ts("2020-01-04 23:50:00"), ts("2020-01-05 00:20:00"), 2, 1, 1, "email", False),
        (101, ts("2020-01-05 00:50:01"), ts("2020-01-05 00:50:01"), 1, 1, 0, "search", False),
        (101, ts("2020-01-05 09:30:00"), ts("2020-01-05 09:30:00"), 2, 2, 0, "ads", True),
        (102, ts("2020-02-01 08:00:00"), ts("2020-02-01 08:00:00"), 1, 1, 0, "search", False),
        (103, ts("2020-03-02 08:00:00"), ts("2020-03-02 08:00:00"), 1, 0, 0, "email", False),
    ]


def test_channels_share_an_order_and_the_latest_touch_takes_it(spark, c):
    found = browsing.channel_attribution(c.orders, c.payments, spark.createDataFrame(EVENTS, SITE_EVENTS)).collect()
    # Orders 1 (110.00) and 2 (60.00) have four channels each.  Order 4 (75.00) comes exactly
    # 30 days after its account's only touch, order 5 (21.01) a day later; order 3 (55.00) has none.
    assert {r["channel"]: (r["touched_orders"], r["last_touch_revenue"], round(r["shared_revenue"], 6)) for r in found} == {
        "email": (2, D("0.00"), 42.5),
        "search": (3, D("75.00"), 117.5),
        "direct": (2, D("0.00"), 42.5),
        "ads": (2, D("170.00"), 42.5),
        None: (2, D("76.01"), 76.01),
    }


REVIEWS = [
    (1, 1, 1, "Caixa QUEBRADA, quebrada!", None),
    (1, 1, 1, "Caixa QUEBRADA, quebrada!", None),
    (2, 5, 2, "caixa tarde", None),
    (3, 5, 5, "Caixa\nboa", None),
    (4, 7, 3, "caixa", None),
    (5, 3, None, "nada", None),
]


def test_scorecards_count_an_order_for_each_of_its_sellers(spark, c):
    found = reviews.seller_scorecard(c.orders, c.items, spark.createDataFrame(REVIEWS, ORDER_REVIEWS)).orderBy("seller_id")
    assert [tuple(r) for r in found.collect()] == [
        (301, 2, D("0.00"), D("0.00"), 1, D("1.00"), D("100.00")),
        (302, 2, D("0.00"), D("50.00"), 0, None, None),
        (303, 2, D("0.00"), D("0.00"), 2, D("3.50"), D("50.00")),
        (304, 1, D("100.00"), None, 1, D("3.00"), D("0.00")),
    ]


def test_complaint_words_fold_case_and_count_once_per_review(spark):
    found = reviews.complaint_words(spark.createDataFrame(REVIEWS, ORDER_REVIEWS)).collect()
    assert [tuple(r)[:3] for r in found] == [("quebrada", 1, 0), ("tarde", 1, 0), ("caixa", 2, 1), ("boa", 0, 1)]


def test_an_unusual_day_stands_out_after_28_known_days(spark):
    first = datetime(2021, 1, 1, 12)
    prices = [D(10 + k % 2) for k in range(29)] + [D(30)]
    orders = [(k, 1, "delivered", first + timedelta(days=k), None, None) for k in range(30)]
    items = [(k, 1, 201, 301, None, p, D(0)) for k, p in enumerate(prices)]
    c = Curated(golden_tables(spark, orders=orders, items=items))
    (found,) = slices.revenue_anomalies(c.orders, c.items, c.products).collect()
    assert (found["product_category"], str(found["order_date"]), found["revenue"], found["expected"]) == ("toys", "2021-01-30", D("30.00"), 10.5)
    assert found["deviation"] == pytest.approx(19.5 / (0.25 * 28 / 27) ** 0.5)


def test_every_level_of_the_cube_has_the_same_revenue(c):
    levels = slices.sales_cube(c.orders, c.items, c.products, c.customers).groupBy("by_month", "by_state", "by_category").agg({"total_revenue": "sum"}).collect()
    assert len(levels) == 8
    assert {r[3] for r in levels} == {D("270.00")}
