"""Curated views of the raw tables that every report starts from.

Raw order rows are snapshots: an order can appear several times, with
different statuses, and exact copies occur.  :func:`clean_orders` reduces them
to one current row per order.  Item and payment rows that are equal in every
column are copies of one row and count once.

All three curated views are hash-partitioned on ``order_id``.  Deduplication
needs that shuffle anyway, and joins or aggregations by order afterwards reuse
it instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.measures import norm_lower
from emporium.functions.sql_text import with_curated

DELIVERED = "delivered"

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]


def current_row_order(status: Column | str = "order_status") -> list[Column]:
    """Preference among the snapshots of one order, best first.

    Delivered rows first, then the latest delivery date, the latest promised
    date, the largest customer id (NULLs last in each), the smallest status
    (NULL last) and the latest purchase time.
    """
    st = F.col(status) if isinstance(status, str) else status
    return [
        F.when(st == DELIVERED, 1).otherwise(0).desc(),
        F.col("order_delivered_customer_date").desc_nulls_last(),
        F.col("order_estimated_delivery_date").desc_nulls_last(),
        F.col("customer_id").desc_nulls_last(),
        st.asc_nulls_last(),
        F.col("order_purchase_timestamp").desc_nulls_last(),
    ]


def clean_orders(shop_orders: DataFrame) -> DataFrame:
    """One current row per non-null ``order_id``, status trimmed and lower-cased.

    ``n_rows`` is the number of distinct raw rows of the order.  Repeating a
    raw row, or changing the case and surrounding spaces of a status, changes
    nothing.  One shuffle on ``order_id`` serves the copy removal, the count
    and the choice of row.
    """
    return choose_current(shop_orders.select(ORDER_COLUMNS).where(F.col("order_id").isNotNull()).repartition("order_id").dropDuplicates())


def choose_current(distinct_rows: DataFrame) -> DataFrame:
    """The choice and count of :func:`clean_orders` for rows without copies; keeps a partitioning by ``order_id``."""
    by_order = Window.partitionBy("order_id")
    ranked = (
        distinct_rows.withColumn("order_status", norm_lower("order_status"))
        .withColumn("n_rows", F.count(F.lit(1)).over(by_order))
        .withColumn("_pick", F.row_number().over(by_order.orderBy(*current_row_order())))
    )
    return ranked.where(F.col("_pick") == 1).select(*ORDER_COLUMNS, F.col("n_rows").cast("bigint"))


def delivered_orders(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Curated orders whose normalised status is ``status``."""
    return orders.where(F.col("order_status") == status)


def unique_rows(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Drop rows equal in every column, partitioned by ``key`` for later reuse."""
    return df.repartition(key).dropDuplicates()


def curated_items(order_items: DataFrame) -> DataFrame:
    """Item rows with exact copies removed, hash-partitioned on ``order_id``."""
    return unique_rows(order_items)


def curated_payments(order_payments: DataFrame) -> DataFrame:
    """Payment rows with exact copies removed, hash-partitioned on ``order_id``."""
    return unique_rows(order_payments)


class Curated:
    """Curated views of a :class:`~emporium.sources.Tables` bundle, built lazily once each."""

    def __init__(self, tables) -> None:
        self.tables = tables
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def orders(self) -> DataFrame:
        return self._get("orders", lambda: clean_orders(self.tables.shop_orders))

    @property
    def items(self) -> DataFrame:
        return self._get("items", lambda: curated_items(self.tables.order_items))

    @property
    def payments(self) -> DataFrame:
        return self._get("payments", lambda: curated_payments(self.tables.order_payments))

    @property
    def products(self) -> DataFrame:
        return self.tables.products

    @property
    def customers(self) -> DataFrame:
        return self.tables.shop_customers

    def checkpointed(self) -> "Curated":
        """The same views with orders, items and payments checkpointed.

        The checkpoint is written once to the cluster's reliable checkpoint
        folder, so the curation runs once for many reports and a lost
        executor does not force it to run again.  Checkpointed frames keep
        their ``order_id`` partitioning.
        """
        done = Curated(self.tables)
        done._cache = {
            "orders": self.orders.checkpoint(eager=True),
            "items": self.items.checkpoint(eager=True),
            "payments": self.payments.checkpoint(eager=True),
        }
        return done


# Reference SQL (DuckDB, over the raw tables) stating what clean_orders returns.
CLEAN_ORDERS_SQL = with_curated("\nSELECT * FROM clean_orders")
