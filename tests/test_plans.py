"""Physical plans: no Python evaluation or cartesian products, shuffles where expected."""

import pytest

from emporium.operators.curation import clean_orders
from emporium.plans import jobs
from emporium.sources.tables import load_tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["top_categories", "order_value_stats", "customer_retention", "top_sellers", "monthly_revenue",
     "delivery_days_stats", "rfm_scores", "seller_concentration", "business_snapshot"],
)
def test_no_python_or_cartesian_nodes(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_top_sellers_is_a_distributed_top_k(spark, data_root):
    assert "TakeOrderedAndProject" in plan_text(jobs.top_sellers(spark, f"{data_root}/sf0.001"))


def test_clean_orders_shuffles_once(spark, data_root):
    raw = load_tables(spark, f"{data_root}/sf0.001").shop_orders
    assert plan_text(clean_orders(raw)).count("Exchange") == 1


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(jobs.top_sellers(spark, f"{data_root}/sf0.001"))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "seller_id" in schema and "shipping_limit_date" in schema
    assert "customer_city" not in text
