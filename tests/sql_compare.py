"""Run a statement in DuckDB over the raw Parquet tables and normalise rows for comparison."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from emporium.sources.schemas import RAW_SCHEMAS, VISITOR_SCHEMAS


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in RAW_SCHEMAS | VISITOR_SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=sort_key)


def spark_rows(df):
    return list(df.columns), sorted((tuple(norm(x) for x in r) for r in df.collect()), key=sort_key)
