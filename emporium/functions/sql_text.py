"""DuckDB spellings of the shared measures, for the reference SQL beside each report.

The reference SQL states what a report returns in plain SQL over the raw
tables (registered as views under their own names), independently of the
DataFrame code.  These fragments keep the exact-rounding rule and the
curation of raw rows identical in every statement.
"""

from __future__ import annotations


def ratio_sql(num: str, den: str) -> str:
    """``num / den`` rounded half away from zero to 2 places, exact, NULL on 0 or NULL."""
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
        f"CAST(CAST(CAST(sign({n}) * sign({d}) AS HUGEINT) * ((200 * abs({n}) + abs({d})) "
        f"// (2 * abs({d}))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END)"
    )


def pct_sql(part: str, whole: str) -> str:
    return ratio_sql(f"({part}) * 100", whole)


def days_sql(start: str, end: str) -> str:
    return f"(CAST(date_diff('microsecond', {start}, {end}) AS DOUBLE) / 86400000000.0)"


def month_sql(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m')"


CURATED_CTES = """
co_raw AS (
    SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp,
           order_delivered_customer_date, order_estimated_delivery_date
    FROM shop_orders WHERE order_id IS NOT NULL
),
co_ranked AS (
    SELECT order_id, customer_id, lower(trim(order_status)) AS order_status,
           order_purchase_timestamp, order_delivered_customer_date,
           order_estimated_delivery_date,
           count(*) OVER (PARTITION BY order_id) AS n_rows,
           row_number() OVER (
               PARTITION BY order_id
               ORDER BY CASE WHEN lower(trim(order_status)) = 'delivered' THEN 1 ELSE 0 END DESC,
                        order_delivered_customer_date DESC NULLS LAST,
                        order_estimated_delivery_date DESC NULLS LAST,
                        customer_id DESC NULLS LAST,
                        lower(trim(order_status)) ASC NULLS LAST,
                        order_purchase_timestamp DESC NULLS LAST
           ) AS rn
    FROM co_raw
),
clean_orders AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp,
           order_delivered_customer_date, order_estimated_delivery_date, n_rows
    FROM co_ranked WHERE rn = 1
),
delivered AS (SELECT * FROM clean_orders WHERE order_status = 'delivered'),
items AS (SELECT DISTINCT * FROM order_items),
payments AS (SELECT DISTINCT * FROM order_payments),
cats AS (SELECT product_id, lower(trim(product_category_name)) AS product_category FROM products)
"""


def with_curated(body: str) -> str:
    """Prefix a statement with the curated views: clean_orders, delivered, items, payments, cats."""
    return f"WITH {CURATED_CTES.strip()}{body}"
