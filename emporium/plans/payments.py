"""How orders are paid: split payments and card instalments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.measures import MONEY, norm_lower, pct, ratio
from emporium.functions.sql_text import pct_sql, ratio_sql, with_curated


def split_payment_summary(payments: DataFrame) -> DataFrame:
    """Orders by their number of payment rows: count, money, share and orders using a voucher."""
    per_order = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("p"),
        F.sum("payment_value").alias("paid"),
        F.max(F.when(norm_lower("payment_type") == "voucher", 1).otherwise(0)).alias("voucher"),
    )
    return (
        per_order.where(F.col("order_id").isNotNull())
        .groupBy(F.col("p").cast("bigint").alias("payments_per_order"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_orders"),
            F.sum("paid").cast(MONEY).alias("total_paid"),
            F.sum("voucher").cast("bigint").alias("with_voucher"),
        )
        .withColumn("percentage", pct("total_orders", F.sum("total_orders").over(Window.partitionBy())))
        .select("payments_per_order", "total_orders", "total_paid", "percentage", "with_voucher")
        .orderBy("payments_per_order")
    )


def installment_summary(payments: DataFrame) -> DataFrame:
    """Credit-card payment rows by number of instalments: rows, money and mean payment."""
    return (
        payments.where(norm_lower("payment_type") == "credit_card")
        .groupBy("payment_installments")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("payments"),
            F.sum("payment_value").cast(MONEY).alias("total_value"),
            F.count("payment_value").alias("_values"),
        )
        .withColumn("avg_value", ratio("total_value", "_values"))
        .select("payment_installments", "payments", "total_value", "avg_value")
        .orderBy(F.col("payment_installments").asc_nulls_first())
    )


# Reference SQL (DuckDB, over the raw tables) stating what each report returns.

SPLIT_PAYMENT_SUMMARY_SQL = with_curated(
    f""",
po AS (
    SELECT order_id, count(*) AS p, sum(payment_value) AS paid,
           max(CASE WHEN lower(trim(payment_type)) = 'voucher' THEN 1 ELSE 0 END) AS voucher
    FROM payments WHERE order_id IS NOT NULL GROUP BY 1
),
d AS (
    SELECT CAST(p AS BIGINT) AS payments_per_order, CAST(count(*) AS BIGINT) AS total_orders,
           CAST(sum(paid) AS DECIMAL(38,2)) AS total_paid, CAST(sum(voucher) AS BIGINT) AS with_voucher
    FROM po GROUP BY 1
)
SELECT payments_per_order, total_orders, total_paid,
       {pct_sql('total_orders', 'sum(total_orders) OVER ()')} AS percentage, with_voucher
FROM d ORDER BY 1"""
)

INSTALLMENT_SUMMARY_SQL = with_curated(
    f""",
c AS (
    SELECT payment_installments, CAST(count(*) AS BIGINT) AS payments,
           CAST(sum(payment_value) AS DECIMAL(38,2)) AS total_value, count(payment_value) AS n
    FROM payments WHERE lower(trim(payment_type)) = 'credit_card' GROUP BY 1
)
SELECT payment_installments, payments, total_value, {ratio_sql('total_value', 'n')} AS avg_value
FROM c ORDER BY 1 NULLS FIRST"""
)
