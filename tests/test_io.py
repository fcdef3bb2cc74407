"""Loading raw tables from CSV and Parquet, and writing reports back."""

import pytest
from pyspark.sql import functions as F

from emporium.plans import merchandise
from emporium.operators.curation import Curated
from emporium.sources import MissingColumnError, load_tables, read_report, table_row_counts, write_report
from emporium.sources.schemas import TABLE_NAMES

from sql_compare import spark_rows


def _as_csv(spark, source, target, mutate=lambda name, df: df, **options):
    t = load_tables(spark, source)
    for name, df in t.items():
        mutate(name, df).coalesce(1).write.options(**options).option("header", True).option(
            "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"
        ).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(
            f"{target}/{name}.csv"
        )


def test_csv_with_extra_and_reordered_columns_reads_the_same(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"

    def shuffle_columns(name, df):
        return df.withColumn("extra_note", F.lit("x")).select(list(reversed(df.columns)) + ["extra_note"])

    _as_csv(spark, source, scratch, shuffle_columns)
    a = load_tables(spark, source)
    b = load_tables(spark, scratch, "csv")
    for name in TABLE_NAMES:
        assert b.get(name).schema == a.get(name).schema
        assert spark_rows(b.get(name)) == spark_rows(a.get(name))
    assert spark_rows(table_row_counts(b)) == spark_rows(table_row_counts(a))


def test_missing_column_names_table_and_column(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    _as_csv(spark, source, scratch, lambda name, df: df.drop("price") if name == "order_items" else df)
    with pytest.raises(MissingColumnError, match="order_items.*price"):
        load_tables(spark, scratch, "csv")


def test_lazy_tables_open_on_first_use(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    _as_csv(spark, source, scratch, lambda name, df: df.drop("price") if name == "order_items" else df)
    t = load_tables(spark, scratch, "csv", lazy=True)
    assert t.shop_orders.count() == spark.read.parquet(f"{source}/shop_orders.parquet").count()
    with pytest.raises(MissingColumnError, match="order_items.*price"):
        t.order_items


@pytest.mark.parametrize("lazy", [False, True])
def test_csv_fields_with_line_breaks(spark, data_root, scratch, lazy):
    """The category and city with line breaks and quotes are made up for the test."""
    broken = 'one "two"\nthree, four\r\n"five"'

    def mutate(name, df):
        column = {"products": "product_category_name", "shop_customers": "customer_city"}.get(name)
        return df.withColumn(column, F.when(F.col(df.columns[0]) % 3 == 0, F.lit(broken)).otherwise(F.col(column))) if column else df

    source = f"{data_root}/sf0.001"
    _as_csv(spark, source, scratch, mutate, escape='"')
    got, raw = load_tables(spark, scratch, "csv", lazy=lazy, multi_line=True), load_tables(spark, source)
    for name in TABLE_NAMES:
        assert spark_rows(got.get(name)) == spark_rows(mutate(name, raw.get(name)))


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json", "orc"])
def test_report_round_trip(spark, data_root, scratch, fmt):
    c = Curated(load_tables(spark, f"{data_root}/odd"))
    report = merchandise.top_categories(c.items, c.products)
    path = write_report(report, f"{scratch}/top", fmt)
    back = read_report(spark, path, report.schema, fmt)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in report.schema]
    assert spark_rows(back) == spark_rows(report)
    write_report(report, path, fmt)
    assert read_report(spark, path, report.schema, fmt).count() == report.count()
