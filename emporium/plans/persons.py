"""Reports per person: accounts of the same ``customer_unique_id`` merged.

Orders whose ``customer_id`` is NULL or unknown to the account table drop
out.  Wherever counts or sums suffice, orders are first reduced to one row per
account and then joined to the accounts, so the join has one row per key on
each side.  Reports that need order-level times join orders to accounts on
``customer_id`` and rely on adaptive execution to split a very busy account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.measures import MONEY, days_between, micros_between, month_of, pct, ratio
from emporium.functions.sql_text import days_sql, month_sql, pct_sql, ratio_sql, with_curated
from emporium.operators.curation import delivered_orders
from emporium.operators.order_stats import global_kth_smallest
from emporium.plans.customers import segment_of
from emporium.plans.sales import payments_per_order


def accounts(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "customer_unique_id")


def person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders with the person behind the account."""
    return delivered_orders(orders).join(accounts(customers), "customer_id")


def person_summary(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person: delivered orders, money paid, orders with a payment, first and last purchase."""
    per_account = (
        delivered_orders(orders)
        .join(payments_per_order(payments), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("paid").alias("paid"),
            F.count("payment_rows").alias("paid_orders"),
            F.min("order_purchase_timestamp").alias("first_order"),
            F.max("order_purchase_timestamp").alias("last_order"),
        )
    )
    return (
        per_account.join(accounts(customers), "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.sum("orders").cast("bigint").alias("total_orders"),
            F.sum("paid").cast(MONEY).alias("total_paid"),
            F.sum("paid_orders").alias("paid_orders"),
            F.min("first_order").alias("first_order"),
            F.max("last_order").alias("last_order"),
        )
    )


def person_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Loyalty segments counted per person: persons, mean delivered orders and share."""
    per_account = delivered_orders(orders).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    per_person = (
        per_account.join(accounts(customers), "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.sum("n").alias("n"))
    )
    return (
        per_person.groupBy(segment_of("n").alias("customer_segment"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_persons"),
            ratio(F.sum("n"), F.count(F.lit(1))).alias("avg_orders"),
        )
        .withColumn("percentage", pct("total_persons", F.sum("total_persons").over(Window.partitionBy())))
        .orderBy(F.col("total_persons").desc(), F.col("customer_segment").asc_nulls_first())
    )


def customer_lifetime_value(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person with a delivered order: orders, money paid, mean order value, first and last purchase."""
    return person_summary(orders, payments, customers).select(
        "customer_unique_id",
        "total_orders",
        "total_paid",
        ratio("total_paid", "paid_orders").alias("avg_order_value"),
        "first_order",
        "last_order",
    )


def _month_index(ts: str) -> F.Column:
    return F.year(ts) * 12 + F.month(ts)


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per first-order month and month offset: persons active again, cohort size, retention."""
    active = (
        person_orders(orders, customers)
        .select("customer_unique_id", _month_index("order_purchase_timestamp").alias("m"))
        .dropDuplicates()
    )
    first = active.groupBy("customer_unique_id").agg(F.min("m").alias("c"))
    offsets = active.join(first, "customer_unique_id").groupBy("c", (F.col("m") - F.col("c")).alias("k")).agg(
        F.count(F.lit(1)).alias("active_persons")
    )
    sizes = first.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    cohort_month = F.format_string(
        "%04d-%02d", F.call_function("div", F.col("c") - 1, F.lit(12)), F.pmod(F.col("c") - 1, F.lit(12)) + 1
    )
    return offsets.join(sizes, "c").select(
        cohort_month.alias("cohort_month"),
        F.col("k").cast("int").alias("month_offset"),
        F.col("cohort_size").cast("bigint"),
        F.col("active_persons").cast("bigint"),
        pct("active_persons", "cohort_size").alias("retention_percentage"),
    )


def repeat_purchase_interval(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person with two or more delivered orders: days from first to second, mean gap.

    The second purchase time is found by aggregation (how many orders share
    the first time, else the least later time), not by ranking a person's
    orders in one window.
    """
    times = person_orders(orders, customers).select(
        "customer_unique_id", F.col("order_purchase_timestamp").alias("t")
    )
    firsts = times.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("t").alias("t1"), F.max("t").alias("tn")
    ).where(F.col("n") >= 2)
    seconds = (
        times.join(firsts, "customer_unique_id")
        .groupBy("customer_unique_id", "n", "t1", "tn")
        .agg(
            F.count(F.when(F.col("t") == F.col("t1"), 1)).alias("at_first"),
            F.min(F.when(F.col("t") > F.col("t1"), F.col("t"))).alias("later"),
        )
    )
    t2 = F.when(F.col("at_first") >= 2, F.col("t1")).otherwise(F.col("later"))
    return seconds.select(
        "customer_unique_id",
        F.col("n").cast("bigint").alias("total_orders"),
        days_between("t1", t2).alias("first_gap_days"),
        (days_between("t1", "tn") / (F.col("n") - 1)).alias("mean_gap_days"),
    )


def rfm_scores(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 for every person with a delivered order.

    With N persons a value's score is ``1 + floor(5 m / N)``, ``m`` the number
    of persons with a strictly smaller value; recency is negated so recent
    scores high.  That equals one plus the number of the four order
    statistics ``x_ceil(sN/5)`` (s = 1..4) lying strictly below the value, which
    :func:`~emporium.operators.order_stats.global_kth_smallest` finds exactly
    without a global sort; only those twelve numbers reach the driver.  The
    reference time is a scalar subquery.
    """
    persons = person_summary(orders, payments, customers)
    ref = delivered_orders(orders).agg(F.max("order_purchase_timestamp")).scalar()
    base = persons.select(
        "customer_unique_id",
        days_between("last_order", ref).alias("recency_days"),
        F.col("total_orders").alias("frequency"),
        F.coalesce(F.col("total_paid"), F.lit(0).cast(MONEY)).cast(MONEY).alias("monetary"),
    ).withColumn("_neg_recency", -F.col("recency_days"))
    # Written once to the reliable checkpoint folder: the boundaries read it three times each.
    base = base.checkpoint(eager=True)
    quintiles = [(s, 5) for s in range(1, 5)]

    def score(value: str) -> F.Column:
        _, bounds = global_kth_smallest(base, value, quintiles)
        if bounds[0] is None:
            return F.lit(1)
        return 1 + sum(F.when(F.col(value) > F.lit(b), 1).otherwise(0) for b in bounds)

    return base.select(
        "customer_unique_id",
        "recency_days",
        F.col("frequency").cast("bigint"),
        "monetary",
        score("_neg_recency").cast("int").alias("r_score"),
        score("frequency").cast("int").alias("f_score"),
        score("monetary").cast("int").alias("m_score"),
    )


# Reference SQL (DuckDB, over the raw tables) stating what each report returns.

_PERSON_CTE = """,
po AS (
    SELECT o.*, c.customer_unique_id
    FROM delivered o JOIN shop_customers c ON o.customer_id = c.customer_id
)"""

PERSON_RETENTION_SQL = with_curated(
    _PERSON_CTE
    + f""",
pn AS (SELECT customer_unique_id, count(*) AS n FROM po GROUP BY 1),
seg AS (
    SELECT CASE WHEN n = 1 THEN 'One-Time Buyer' WHEN n = 2 THEN 'Returning Customer'
                WHEN n >= 3 THEN 'Loyal Customer' END AS customer_segment,
           CAST(count(*) AS BIGINT) AS total_persons, {ratio_sql('sum(n)', 'count(*)')} AS avg_orders
    FROM pn GROUP BY 1
)
SELECT customer_segment, total_persons, avg_orders,
       {pct_sql('total_persons', 'sum(total_persons) OVER ()')} AS percentage
FROM seg ORDER BY total_persons DESC, customer_segment NULLS FIRST"""
)

CUSTOMER_LIFETIME_VALUE_SQL = with_curated(
    _PERSON_CTE
    + f""",
pp AS (SELECT order_id, sum(payment_value) AS paid FROM payments GROUP BY 1),
s AS (
    SELECT po.customer_unique_id, CAST(count(*) AS BIGINT) AS total_orders,
           CAST(sum(pp.paid) AS DECIMAL(38,2)) AS total_paid, count(pp.order_id) AS paid_orders,
           min(po.order_purchase_timestamp) AS first_order, max(po.order_purchase_timestamp) AS last_order
    FROM po LEFT JOIN pp ON po.order_id = pp.order_id GROUP BY 1
)
SELECT customer_unique_id, total_orders, total_paid, {ratio_sql('total_paid', 'paid_orders')} AS avg_order_value,
       first_order, last_order
FROM s"""
)

COHORT_RETENTION_SQL = with_curated(
    _PERSON_CTE
    + f""",
pm AS (
    SELECT DISTINCT customer_unique_id,
           year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) AS m
    FROM po
),
f AS (SELECT customer_unique_id, min(m) AS c FROM pm GROUP BY 1),
a AS (SELECT f.c, pm.m - f.c AS k, count(*) AS active_persons FROM pm JOIN f USING (customer_unique_id) GROUP BY 1, 2),
z AS (SELECT c, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT printf('%04d-%02d', (a.c - 1) // 12, (a.c - 1) % 12 + 1) AS cohort_month,
       CAST(a.k AS INTEGER) AS month_offset, CAST(z.cohort_size AS BIGINT) AS cohort_size,
       CAST(a.active_persons AS BIGINT) AS active_persons,
       {pct_sql('a.active_persons', 'z.cohort_size')} AS retention_percentage
FROM a JOIN z USING (c)"""
)

REPEAT_PURCHASE_INTERVAL_SQL = with_curated(
    _PERSON_CTE
    + f""",
r AS (
    SELECT customer_unique_id, order_purchase_timestamp AS t,
           row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp) AS rn,
           count(*) OVER (PARTITION BY customer_unique_id) AS n
    FROM po
),
g AS (
    SELECT customer_unique_id, any_value(n) AS n,
           min(CASE WHEN rn = 1 THEN t END) AS t1, min(CASE WHEN rn = 2 THEN t END) AS t2, max(t) AS tn
    FROM r GROUP BY 1
)
SELECT customer_unique_id, CAST(n AS BIGINT) AS total_orders,
       {days_sql('t1', 't2')} AS first_gap_days,
       {days_sql('t1', 'tn')} / (n - 1) AS mean_gap_days
FROM g WHERE n >= 2"""
)

RFM_SCORES_SQL = with_curated(
    _PERSON_CTE
    + f""",
pp AS (SELECT order_id, sum(payment_value) AS paid FROM payments GROUP BY 1),
s AS (
    SELECT po.customer_unique_id, max(po.order_purchase_timestamp) AS last_order,
           count(*) AS frequency, CAST(coalesce(sum(pp.paid), 0) AS DECIMAL(38,2)) AS monetary
    FROM po LEFT JOIN pp ON po.order_id = pp.order_id GROUP BY 1
),
b AS (
    SELECT s.*, {days_sql('last_order', '(SELECT max(order_purchase_timestamp) FROM delivered)')} AS recency_days
    FROM s
),
r AS (
    SELECT *, count(*) OVER () AS n,
           rank() OVER (ORDER BY -recency_days) - 1 AS mr,
           rank() OVER (ORDER BY frequency) - 1 AS mf,
           rank() OVER (ORDER BY monetary) - 1 AS mm
    FROM b
)
SELECT customer_unique_id, recency_days, CAST(frequency AS BIGINT) AS frequency, monetary,
       CAST(1 + (5 * mr) // n AS INTEGER) AS r_score,
       CAST(1 + (5 * mf) // n AS INTEGER) AS f_score,
       CAST(1 + (5 * mm) // n AS INTEGER) AS m_score
FROM r"""
)
