"""Write report results to folders or catalog tables and read them back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

FORMATS = ("parquet", "orc", "json", "csv", "table")

# Text formats keep timestamps to the microsecond.
TEXT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# CSV text: quotes are doubled, NULL has a mark of its own, and white space stays.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\\N",
    "timestampNTZFormat": TEXT_TIME_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_NESTED = (ArrayType, MapType, StructType)


def _shared_base(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return f"{base.rstrip('/')}/emporium"


def stable_dir(spark: SparkSession, name: str) -> str:
    """The folder of a job's results under ``spark.checkpoint.dir``, the same for every run."""
    return f"{_shared_base(spark)}/{name}"


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state write there; a machine-local
    temporary folder would be lost with its executor.
    """
    return f"{_shared_base(spark)}/{name}-{uuid.uuid4().hex}"


def write_report(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` to ``path`` (a folder, or a table name when ``fmt='table'``).

    An existing result is replaced.  CSV keeps a header row and stores nested
    columns as JSON; :func:`read_report` restores all types from the schema.
    """
    writer = df.write.mode("overwrite")
    if fmt == "table":
        writer.format("parquet").saveAsTable(path)
    elif fmt == "csv":
        flat = df.select([F.to_json(f.name).alias(f.name) if isinstance(f.dataType, _NESTED) else F.col(f.name) for f in df.schema])
        flat.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        writer.option("timestampNTZFormat", TEXT_TIME_FORMAT).json(path)
    elif fmt in FORMATS:
        writer.format(fmt).save(path)
    else:
        raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")
    return path


def read_report(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a written report back with its original schema and column order."""
    if fmt == "table":
        df = spark.table(path)
    elif fmt == "csv":
        nested = [f.name for f in schema if isinstance(f.dataType, _NESTED)]
        flat = StructType([StructField(f.name, StringType() if f.name in nested else f.dataType) for f in schema])
        df = spark.read.options(**CSV_OPTIONS, multiLine=True).schema(flat).csv(path)
        df = df.withColumns({f.name: F.from_json(f.name, f.dataType) for f in schema if f.name in nested})
    elif fmt == "json":
        df = spark.read.option("timestampNTZFormat", TEXT_TIME_FORMAT).schema(schema).json(path)
    else:
        df = spark.read.format(fmt).load(path)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
