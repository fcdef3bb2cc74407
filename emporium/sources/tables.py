"""Load the raw tables from Parquet, CSV or the catalog, typed to their declared schemas."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporium.sources.schemas import RAW_SCHEMAS, TABLE_NAMES, VISITOR_SCHEMAS


class MissingColumnError(ValueError):
    """A required column of a raw table is absent."""


class Tables:
    """The five typed raw tables, each read once and shared by every report.

    Each table is given as a DataFrame or as a function returning one; a
    function is called on first use, so a report reads (and lists the files
    of) only the tables it touches.
    """

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]) -> None:
        if set(tables) != set(TABLE_NAMES):
            raise TypeError(f"Tables needs exactly {', '.join(TABLE_NAMES)}; got {', '.join(sorted(tables))}")
        self._given = dict(tables)
        self._read: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._read:
            given = self._given[name]
            self._read[name] = given if isinstance(given, DataFrame) else given()
        return self._read[name]

    @property
    def shop_orders(self) -> DataFrame:
        return self.get("shop_orders")

    @property
    def order_items(self) -> DataFrame:
        return self.get("order_items")

    @property
    def order_payments(self) -> DataFrame:
        return self.get("order_payments")

    @property
    def products(self) -> DataFrame:
        return self.get("products")

    @property
    def shop_customers(self) -> DataFrame:
        return self.get("shop_customers")

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.get(name)) for name in TABLE_NAMES]


def conform(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types.

    Extra columns are dropped and column order is free.  A missing column
    raises :class:`MissingColumnError` naming the table and the column.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(
            f"table {table} lacks required column(s): {', '.join(missing)}"
        )
    return df.select(
        [F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_table(spark: SparkSession, source: str, name: str, fmt: str = "parquet", multi_line: bool = False) -> DataFrame:
    """Read one table with a declared schema.

    ``fmt`` is ``parquet`` (``<source>/<name>.parquet``), ``csv`` (``<source>/<name>.csv``,
    with a header row, every field read as text and then cast, so an empty field is
    NULL; quotes in quoted fields are doubled) or ``table`` (``<source>.<name>`` in the catalog; ``source`` may be empty).
    ``multi_line`` allows line breaks in quoted CSV fields; Spark then cannot split a file.
    """
    schema = (RAW_SCHEMAS | VISITOR_SCHEMAS)[name]
    if fmt == "parquet":
        raw = spark.read.parquet(f"{source}/{name}.parquet")
    elif fmt == "csv":
        raw = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("mode", "FAILFAST")
            .option("escape", '"')
            .option("multiLine", multi_line)
            .csv(f"{source}/{name}.csv")
        )
    elif fmt == "table":
        raw = spark.table(f"{source}.{name}" if source else name)
    else:
        raise ValueError(f"unknown format {fmt!r}; use parquet, csv or table")
    return conform(raw, schema, name)


def load_tables(spark: SparkSession, source: str, fmt: str = "parquet", lazy: bool = False, multi_line: bool = False) -> Tables:
    """Read all five raw tables with their declared schemas; nothing is dropped.

    By default every table is opened and checked now, so a missing column
    fails at once.  With ``lazy=True`` a table is opened when a report first
    uses it (the same check then applies); a report touching two tables then
    lists the files of two tables only.  ``multi_line`` reads CSV files whose
    quoted fields hold line breaks.
    """
    if lazy:
        return Tables(**{name: partial(read_table, spark, source, name, fmt, multi_line) for name in TABLE_NAMES})
    return Tables(**{name: read_table(spark, source, name, fmt, multi_line) for name in TABLE_NAMES})


def table_row_counts(tables: Tables) -> DataFrame:
    """One row per table: ``table_name`` and ``rows``, the number of rows read."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("bigint")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


# Reference SQL (DuckDB) for the rows read per table.
LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {name}"
    for name in TABLE_NAMES
)
