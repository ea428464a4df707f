"""Scans and sinks.

Tables are Parquet files or folders named ``<name>.parquet`` under a data folder. Reads use
the declared schema from ``tabspark.spec`` so that a drifting file fails loudly instead of
being re-inferred, and so that column pruning and filter push-down reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.spec import SCHEMAS

# Field texts that pandas' CSV reader treats as missing by default.
CSV_MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema (if one is known)."""
    schema, path = schema or SCHEMAS.get(name), table_path(data_dir, name)
    if schema is None:
        return spark.read.parquet(path)
    require_columns(spark.read.parquet(path).columns, schema, path)
    return spark.read.schema(schema).parquet(path)


def require_columns(found: Sequence[str], schema: T.StructType, path: str) -> None:
    """Stops with an error when a file lacks a declared column."""
    missing = [c for c in schema.names if c not in found]
    if missing:
        raise ValueError(f"{path} lacks the declared columns {', '.join(missing)}")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a comma-separated file with a header, against a declared schema or, without
    one, with types inferred from the data (an extra pass over the file). Columns are matched
    by the header's names, and quoted fields may hold line breaks.

    Every field is read as text first; the usual missing-value tokens become null and the
    rest is cast with ``try_cast``, so a malformed number is null rather than a failed job.
    A missing file is an analysis error from the reader.
    """
    if schema is None:
        schema = spark.read.csv(
            path, header=True, inferSchema=True, escape='"', nullValue="NA", enforceSchema=False
        ).schema
    raw = spark.read.csv(path, header=True, escape='"', multiLine=True, mode="PERMISSIVE")
    require_columns(raw.columns, schema, path)

    def typed(f: T.StructField):
        value = F.when(~F.col(f.name).isin(CSV_MISSING_TOKENS), F.col(f.name))
        if isinstance(f.dataType, T.StringType):
            return value.alias(f.name)
        return value.try_cast(f.dataType).alias(f.name)

    return raw.select(*[typed(f) for f in schema.fields])


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return a DataFrame reading it back.

    Existing data is never replaced unless the caller passes another ``mode``. Reading the
    written table back cuts the lineage, so later stages (and lost executors) restart
    from the stored files instead of recomputing the job.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_parts(df: DataFrame, path: str, column: str, values: Sequence[str]) -> DataFrame:
    """Write ``df`` as Parquet partitioned by ``column``, which holds only ``values``, and return a DataFrame reading it back.

    Each value's rows are written by a pass of their own. A single partitioned write would sort every
    task's rows by ``column`` first, and keep them all in memory for that.
    """
    for value in values:
        write_table(df.where(F.col(column) == value).drop(column), f"{path}/{column}={value}")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
