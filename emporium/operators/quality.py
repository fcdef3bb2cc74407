"""Data-quality checks: rule-based quarantine, orphan references, payment reconciliation.

Each set of rules flags every raw row with the names of the rules it breaks.
:func:`broken_rules` gives one row per (raw row, broken rule), with the name as
``reason``; :func:`split_valid` writes the flagged rows once and takes both the
quarantined rows and the rows breaking no rule from there.  Raw rows equal in
every column count once.  Parent lookups are left joins against distinct parent
keys; Spark broadcasts the key side when it is small and otherwise shuffles
both sides on the key, with adaptive execution splitting hot keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.measures import MONEY, norm_lower
from emporium.functions.sql_text import with_curated
from emporium.plans.sales import items_per_order, payments_per_order

# Order statuses, payment methods the marketplace knows.
ORDER_STATUSES = (
    "delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved",
)
PAYMENT_METHODS = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")


def _with_parent(df: DataFrame, key: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    keys = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return df.join(keys.withColumn(flag, F.lit(True)), key, "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def _flag(df: DataFrame, rules: list[tuple[str, Column]], columns: list[str]) -> DataFrame:
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return df.select(*columns, F.array_compact(names).alias("reasons"))


def _copies(*key: str) -> Column:
    return F.count(F.lit(1)).over(Window.partitionBy(*key))


def order_rules(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw orders with ``reasons``, the rules each row breaks."""
    raw = orders.dropDuplicates()
    checked = _with_parent(raw, "customer_id", customers, "customer_id", "_known_customer")
    status = norm_lower("order_status")
    delivered_at = F.col("order_delivered_customer_date")
    rules = [
        ("null_status", F.col("order_status").isNull()),
        ("unknown_status", F.col("order_status").isNotNull() & ~status.isin(*ORDER_STATUSES)),
        ("null_customer", F.col("customer_id").isNull()),
        ("unknown_customer", F.col("customer_id").isNotNull() & ~F.col("_known_customer")),
        ("delivered_without_date", (status == "delivered") & delivered_at.isNull()),
        ("delivered_before_purchase", delivered_at < F.col("order_purchase_timestamp")),
        ("missing_estimate", F.col("order_estimated_delivery_date").isNull()),
    ]
    return _flag(checked, rules, orders.columns)


def item_rules(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Raw items with ``reasons``; repeats are counted while rows still lie by order."""
    raw = items.repartition("order_id").dropDuplicates().withColumn("_copies", _copies("order_id", "order_item_id"))
    checked = _with_parent(raw, "order_id", orders, "order_id", "_known_order")
    checked = _with_parent(checked, "product_id", products, "product_id", "_known_product")
    rules = [
        ("unknown_order", ~F.col("_known_order")),
        ("null_product", F.col("product_id").isNull()),
        ("unknown_product", F.col("product_id").isNotNull() & ~F.col("_known_product")),
        ("null_freight", F.col("freight_value").isNull()),
        ("negative_money", (F.col("price") < 0) | (F.col("freight_value") < 0)),
        ("repeated_item", F.col("_copies") > 1),
    ]
    return _flag(checked, rules, items.columns)


def payment_rules(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Raw payments with ``reasons``, the rules each row breaks."""
    raw = payments.repartition("order_id").dropDuplicates().withColumn("_copies", _copies("order_id", "payment_sequential"))
    checked = _with_parent(raw, "order_id", orders, "order_id", "_known_order")
    rules = [
        ("unknown_order", ~F.col("_known_order")),
        ("null_value", F.col("payment_value").isNull()),
        ("negative_value", F.col("payment_value") < 0),
        (
            "unknown_method",
            F.col("payment_type").isNotNull() & ~norm_lower("payment_type").isin(*PAYMENT_METHODS),
        ),
        ("repeated_payment", F.col("_copies") > 1),
    ]
    return _flag(checked, rules, payments.columns)


# What a quarantine shows of a row, beside the reason.
ORDER_SHOWN = ["order_id", "customer_id", "order_status", "order_purchase_timestamp"]
ITEM_SHOWN = ["order_id", "order_item_id", "product_id", "seller_id", "price"]
PAYMENT_SHOWN = ["order_id", "payment_sequential", "payment_type", "payment_value"]


def broken_rules(flagged: DataFrame, shown: list[str]) -> DataFrame:
    """One row per flagged row and rule it breaks, named by ``reason``."""
    return flagged.select(*shown, F.explode("reasons").alias("reason"))


def split_valid(flagged: DataFrame, shown: list[str], folder: str) -> DataFrame:
    """Write the rows breaking no rule to ``folder/passed`` and return the quarantined ones.

    The checks run once: their outcome is written to ``folder/flagged``, and
    ``folder/passed`` and ``folder/quarantine`` are taken from it.
    """
    flagged.write.mode("overwrite").parquet(f"{folder}/flagged")
    checked = flagged.sparkSession.read.parquet(f"{folder}/flagged")
    checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(f"{folder}/passed")
    broken_rules(checked, shown).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return flagged.sparkSession.read.parquet(f"{folder}/quarantine")


# Each reference between tables: (name, child table, column, parent table, parent column).
REFERENCES = (
    ("order_items.order_id", "order_items", "order_id", "shop_orders", "order_id"),
    ("order_items.product_id", "order_items", "product_id", "products", "product_id"),
    ("order_payments.order_id", "order_payments", "order_id", "shop_orders", "order_id"),
    ("shop_orders.customer_id", "shop_orders", "customer_id", "shop_customers", "customer_id"),
)


def orphan_references(tables) -> DataFrame:
    """Per reference: non-null rows, NULL rows, rows and distinct keys with no parent.

    Rows are counted per key first, so that a key meets its parent once however
    many rows hold it.
    """
    parts = []
    for name, child, col, parent, parent_col in REFERENCES:
        per_key = tables.get(child).dropDuplicates().groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))
        checked = _with_parent(per_key, col, tables.get(parent), parent_col, "_found")
        missing = F.col(col).isNotNull() & ~F.col("_found")

        def rows(which: Column) -> Column:
            return F.coalesce(F.sum(F.when(which, F.col("_rows"))), F.lit(0)).cast("bigint")

        parts.append(
            checked.agg(
                rows(F.col(col).isNotNull()).alias("checked_rows"),
                rows(F.col(col).isNull()).alias("null_rows"),
                rows(missing).alias("missing_rows"),
                F.count(F.when(missing, 1)).cast("bigint").alias("missing_keys"),
            ).select(F.lit(name).alias("reference"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from the price plus freight of their items.

    ``issue`` is ``no_payment`` (items, no payment rows), ``no_items``
    (payments, no items) or ``mismatch``.  Both sides are aggregated per order
    within their ``order_id`` partitioning; their totals are then put together by
    another aggregation, which needs no sorting as a join would.
    """
    due = items_per_order(items).where(F.col("order_id").isNotNull())
    paid = payments_per_order(payments).where(F.col("order_id").isNotNull())
    totals = due.unionByName(paid, allowMissingColumns=True)
    both = totals.groupBy("order_id").agg(*[F.max(c).alias(c) for c in totals.columns if c != "order_id"])
    issue = (
        F.when(F.col("payment_rows").isNull(), "no_payment")
        .when(F.col("item_rows").isNull(), "no_items")
        .when(F.col("paid").isNull() | (F.col("paid") != F.col("items_due")), "mismatch")
    )
    return (
        both.withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select(
            "order_id",
            F.col("items_due").cast(MONEY).alias("items_due"),
            F.col("paid").cast(MONEY).alias("paid"),
            (F.col("paid") - F.col("items_due")).cast(MONEY).alias("difference"),
            "issue",
        )
    )


# Reference SQL (DuckDB, over the raw tables) stating what each check returns.

VALIDATE_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL),
f AS (
    SELECT o.*, c.customer_id IS NOT NULL AS known, lower(trim(o.order_status)) AS st
    FROM o LEFT JOIN c ON o.customer_id = c.customer_id
),
r AS (
    SELECT *, unnest([
        CASE WHEN order_status IS NULL THEN 'null_status' END,
        CASE WHEN order_status IS NOT NULL AND st NOT IN ('delivered', 'shipped', 'canceled',
             'unavailable', 'invoiced', 'processing', 'created', 'approved') THEN 'unknown_status' END,
        CASE WHEN customer_id IS NULL THEN 'null_customer' END,
        CASE WHEN customer_id IS NOT NULL AND NOT known THEN 'unknown_customer' END,
        CASE WHEN st = 'delivered' AND order_delivered_customer_date IS NULL THEN 'delivered_without_date' END,
        CASE WHEN order_delivered_customer_date < order_purchase_timestamp THEN 'delivered_before_purchase' END,
        CASE WHEN order_estimated_delivery_date IS NULL THEN 'missing_estimate' END
    ]) AS reason
    FROM f
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, reason FROM r WHERE reason IS NOT NULL
"""

VALIDATE_ORDER_ITEMS_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items),
o AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL),
p AS (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL),
f AS (
    SELECT i.*, o.order_id IS NOT NULL AS known_order, p.product_id IS NOT NULL AS known_product,
           count(*) OVER (PARTITION BY i.order_id, i.order_item_id) AS copies
    FROM i LEFT JOIN o ON i.order_id = o.order_id LEFT JOIN p ON i.product_id = p.product_id
),
r AS (
    SELECT *, unnest([
        CASE WHEN NOT known_order THEN 'unknown_order' END,
        CASE WHEN product_id IS NULL THEN 'null_product' END,
        CASE WHEN product_id IS NOT NULL AND NOT known_product THEN 'unknown_product' END,
        CASE WHEN freight_value IS NULL THEN 'null_freight' END,
        CASE WHEN price < 0 OR freight_value < 0 THEN 'negative_money' END,
        CASE WHEN copies > 1 THEN 'repeated_item' END
    ]) AS reason
    FROM f
)
SELECT order_id, order_item_id, product_id, seller_id, price, reason FROM r WHERE reason IS NOT NULL
"""

VALIDATE_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM order_payments),
o AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL),
f AS (
    SELECT p.*, o.order_id IS NOT NULL AS known_order,
           count(*) OVER (PARTITION BY p.order_id, p.payment_sequential) AS copies
    FROM p LEFT JOIN o ON p.order_id = o.order_id
),
r AS (
    SELECT *, unnest([
        CASE WHEN NOT known_order THEN 'unknown_order' END,
        CASE WHEN payment_value IS NULL THEN 'null_value' END,
        CASE WHEN payment_value < 0 THEN 'negative_value' END,
        CASE WHEN payment_type IS NOT NULL AND lower(trim(payment_type)) NOT IN
             ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined') THEN 'unknown_method' END,
        CASE WHEN copies > 1 THEN 'repeated_payment' END
    ]) AS reason
    FROM f
)
SELECT order_id, payment_sequential, payment_type, payment_value, reason FROM r WHERE reason IS NOT NULL
"""


def _orphan_sql(name: str, child: str, col: str, parent: str, parent_col: str) -> str:
    return f"""
SELECT '{name}' AS reference,
       CAST(count(c.{col}) AS BIGINT) AS checked_rows,
       CAST(count(*) FILTER (WHERE c.{col} IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE c.{col} IS NOT NULL AND k.{parent_col} IS NULL) AS BIGINT) AS missing_rows,
       CAST(count(DISTINCT CASE WHEN c.{col} IS NOT NULL AND k.{parent_col} IS NULL THEN c.{col} END) AS BIGINT)
           AS missing_keys
FROM (SELECT DISTINCT * FROM {child}) c
LEFT JOIN (SELECT DISTINCT {parent_col} FROM {parent}) k ON c.{col} = k.{parent_col}"""


ORPHAN_REFERENCES_SQL = "\nUNION ALL".join(_orphan_sql(*ref) for ref in REFERENCES)

PAYMENT_RECONCILIATION_SQL = with_curated(
    """,
d AS (SELECT order_id, count(*) AS n, sum(price + coalesce(freight_value, 0)) AS items_due
      FROM items WHERE order_id IS NOT NULL GROUP BY 1),
p AS (SELECT order_id, count(*) AS n, sum(payment_value) AS paid
      FROM payments WHERE order_id IS NOT NULL GROUP BY 1),
b AS (
    SELECT coalesce(d.order_id, p.order_id) AS order_id, d.items_due, p.paid, d.n AS dn, p.n AS pn
    FROM d FULL OUTER JOIN p ON d.order_id = p.order_id
),
r AS (
    SELECT *, CASE WHEN pn IS NULL THEN 'no_payment' WHEN dn IS NULL THEN 'no_items'
                   WHEN paid IS NULL OR paid <> items_due THEN 'mismatch' END AS issue
    FROM b
)
SELECT order_id, CAST(items_due AS DECIMAL(38,2)) AS items_due, CAST(paid AS DECIMAL(38,2)) AS paid,
       CAST(paid - items_due AS DECIMAL(38,2)) AS difference, issue
FROM r WHERE issue IS NOT NULL"""
)
