"""Reshaping helpers: long format over many columns in one scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_long(
    df: DataFrame,
    columns: Sequence[str],
    ids: Sequence[str] = (),
    name_col: str = "feature",
    value_col: str = "category",
    value_type: str = "string",
) -> DataFrame:
    """One row per (input row, column): ``ids``, the column name and its value cast to one type.

    ``unpivot`` needs a common type, so every value is cast first (integers become their
    decimal text when ``value_type`` is string).
    """
    if not columns:
        raise ValueError("to_long needs at least one column")
    casted = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in columns])
    return casted.unpivot(list(ids), list(columns), name_col, value_col)


def names_frame(df: DataFrame, names: Sequence[str], column: str = "column_name") -> DataFrame:
    """A small frame listing ``names`` in a column, derived from ``df``'s session without a scan."""
    spark = df.sparkSession
    return spark.range(1).select(F.explode(F.array(*[F.lit(n) for n in names])).alias(column))
