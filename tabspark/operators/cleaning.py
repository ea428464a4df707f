"""Cleaning: text normalisation, blank flags, number parsing and 0/1 encodings.

All of these are projections: one ``withColumns`` per operator, no shuffle, and they fuse
into the scan's generated code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.functions.text import is_blank, nan_to_null, parse_number, strip
from tabspark.spec import BINARY_MAP, TARGET_MAP, TableSpec


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the string-typed columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def strip_strings(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove leading and trailing Unicode white space from string columns (all by default)."""
    cols = string_columns(df) if cols is None else list(cols)
    return df.withColumns({c: strip(F.col(c)) for c in cols}) if cols else df


def nan_to_null_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN into null in floating columns (all by default)."""
    cols = double_columns(df) if cols is None else list(cols)
    return df.withColumns({c: nan_to_null(F.col(c)) for c in cols}) if cols else df


def normalize(df: DataFrame) -> DataFrame:
    """Stripped text and NaN-free floats: the form every comparison in an audit uses."""
    return nan_to_null_columns(strip_strings(df))


def flag_blank(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: true where the stripped text of ``col`` is empty (null is not blank)."""
    return df.withColumn(out, is_blank(F.col(col)))


def to_numeric(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: ``col`` parsed as a double, null where it is not a number."""
    return df.withColumn(out, parse_number(F.col(col)))


def fill_missing(df: DataFrame, values: Mapping[str, float]) -> DataFrame:
    """Replace nulls of the given columns by constants."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def select_columns(df: DataFrame, dtype: type[T.DataType] | None = None, exclude: Sequence[str] = ()) -> list[tuple[str, int]]:
    """(name, 1-based position) of the columns of a type, without the excluded ones."""
    return [
        (f.name, i + 1)
        for i, f in enumerate(df.schema.fields)
        if (dtype is None or isinstance(f.dataType, dtype)) and f.name not in exclude
    ]


def mapped(c: Column | str, mapping: Mapping[str, int]) -> Column:
    """Exact, case-sensitive lookup of text in ``mapping``; anything else is null.

    A literal map lookup references the input once, so a costly input expression (such
    as a strip that the optimizer inlined into a pushed-down filter) is evaluated once.
    """
    col = F.col(c) if isinstance(c, str) else c
    table = F.create_map(*[x for key, value in mapping.items() for x in (F.lit(key), F.lit(value))])
    return F.try_element_at(table, col).cast("int")


def encode_target(df: DataFrame, col: str, out: str | None = None, mapping: Mapping[str, int] = TARGET_MAP) -> DataFrame:
    """Map the stripped outcome text to 1/0 (``Yes``/``No``); anything else becomes null."""
    return df.withColumn(out or col, mapped(strip(F.col(col)), mapping))


def encode_binary(df: DataFrame, cols: Sequence[str], mapping: Mapping[str, int] = BINARY_MAP) -> DataFrame:
    """Map two-valued text columns to 0/1 with one shared table; other values become null."""
    return df.withColumns({c: mapped(strip(F.col(c)), mapping) for c in cols})


def prepare_audit(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The audit table: normalised columns plus the blank flag and the parsed number."""
    base = normalize(df)
    return base.withColumns(
        {
            spec.blank_flag_column: is_blank(F.col(spec.raw_number_text), stripped=True),
            spec.number_column: parse_number(F.col(spec.raw_number_text), stripped=True),
        }
    )


def clean_table(df: DataFrame, spec: TableSpec, keep_id: bool = False) -> DataFrame:
    """The modelling table: normalised text, the number column parsed with zero fill,
    the outcome and binary columns as 0/1, and the id dropped unless ``keep_id``.

    No row is removed: unmapped values stay null for the caller to quarantine.
    """
    base = normalize(df)
    out = base.withColumns(
        {
            spec.raw_number_text: F.coalesce(parse_number(F.col(spec.raw_number_text), stripped=True), F.lit(0.0)),
            spec.target: mapped(F.col(spec.target), TARGET_MAP),
            **{c: mapped(F.col(c), BINARY_MAP) for c in spec.mapped_binary},
        }
    )
    return out if keep_id else out.drop(spec.key)


def keep_rows(df: DataFrame, condition: Column, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, with their ``columns`` (all by default) computed once.

    Catalyst pushes a filter beneath the projection that computes its columns and inlines
    the projected expressions into the predicate, so costly cleaning expressions (Unicode
    strips, lookups) would run twice per row, once inside one very large predicate.
    Emitting each kept row through ``inline`` (no row when the condition fails) leaves a
    single projection that computes them.
    """
    row = F.struct(*[F.col(c) for c in columns or df.columns])
    return df.select(F.inline(F.when(condition, F.array(row))))


def modelling_eligible(df: DataFrame, spec: TableSpec) -> Column:
    """Rows of a cleaned table usable for fitting: known outcome, binaries and numbers."""
    required = [spec.target, *spec.binary, *[c for c in spec.numeric if c != spec.raw_number_text]]
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond
