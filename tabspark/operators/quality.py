"""Data-quality checks: shape, duplicates, missing values, cross-column rules, outliers.

Counting checks over one table are fused into a single aggregation pass; duplicate checks
share one grouping over all columns whose (already much smaller) result is regrouped for
the id-only and id-free variants; quantiles use the exact bucketed ranking of
``tabspark.operators.ranking``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.functions.text import is_blank, strip
from tabspark.operators.ranking import exact_quantiles_from_freq, value_frequencies
from tabspark.session import small_tasks, work_dir
from tabspark.sources.tables import write_table
from tabspark.operators.reshape import to_long
from tabspark.spec import Rule, TableSpec


BUCKET_VALUES = 250_000


def _count_if(cond: Column) -> Column:
    return F.count_if(cond)


def table_shape(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """One row: the row count and the number of columns other than ``exclude``."""
    n_cols = len([c for c in df.columns if c not in exclude])
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(n_cols).cast("int").alias("columns"))


def grouped_copies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(cols..., _copies)``: each distinct row over ``cols`` with its number of copies.

    Grouping treats null as equal to null; partial aggregation before the shuffle collapses
    repeated rows, so a hot key or a heavily copied row costs one row per map task.
    """
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))


def row_hash(cols: Sequence[str]) -> list[Column]:
    """Two 64-bit numbers, ``_hash1`` and ``_hash2``, that stand for the values of ``cols``.

    Rows equal in ``cols`` (null equal to null) have the same numbers. Among ten billion different rows, the
    chance that any two share both is below 1 in 10^18. Grouping by them keeps 16 bytes of a row in memory
    instead of all its text.
    """
    values = [*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols]]  # a null alone leaves a hash as it is
    return [F.xxhash64(F.lit(seed), *values).alias(f"_hash{seed}") for seed in (1, 2)]


HASHES = ["_hash1", "_hash2"]


def surplus_from_groups(groups: DataFrame, name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Surplus copies (rows minus distinct rows) from a ``grouped_copies`` result,
    optionally regrouped to the coarser key ``cols``; 0 for an empty table."""
    if cols is not None:
        groups = groups.groupBy(*cols).agg(F.sum("_copies").alias("_copies"))
    return groups.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias(name))


def duplicate_rows(df: DataFrame, cols: Sequence[str] | None = None, name: str = "duplicate_rows") -> DataFrame:
    """Surplus copies of whole rows over ``cols`` (all columns by default)."""
    cols = list(df.columns) if cols is None else list(cols)
    return surplus_from_groups(grouped_copies(df.select(*row_hash(cols)), HASHES), name)


def duplicate_keys(df: DataFrame, key: str, name: str = "duplicate_key") -> DataFrame:
    """Surplus copies of a key column."""
    return surplus_from_groups(grouped_copies(df, [key]), name)


def duplicates_ignoring_key(df: DataFrame, key: str, name: str = "duplicate_rows_excluding_key") -> DataFrame:
    """Surplus copies of rows over every column but the key."""
    return duplicate_rows(df, [c for c in df.columns if c != key], name)


def duplicate_id_report(df: DataFrame, key: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Keys occurring more than once with their row count and number of distinct versions."""
    cols = list(df.columns) if cols is None else list(cols)
    groups = grouped_copies(df.select(key, *row_hash([c for c in cols if c != key])), [key, *HASHES])
    per_key = groups.groupBy(key).agg(
        F.sum("_copies").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("versions")
    )
    return per_key.where(F.col("rows") > 1)


def missing_counts(audit: DataFrame, spec: TableSpec) -> DataFrame:
    """Blank texts and values missing after the numeric parse of the number column."""
    return audit.agg(
        _count_if(F.col(spec.blank_flag_column)).alias(f"blank_{spec.number_label}"),
        _count_if(F.col(spec.number_column).isNull()).alias(f"missing_{spec.number_label}_after_cast"),
    )


def conditional_missing(audit: DataFrame, spec: TableSpec) -> DataFrame:
    """Missing numbers where tenure is 0 (expected) and where it is positive (suspect)."""
    missing = F.col(spec.number_column).isNull()
    t = F.col(spec.tenure)
    return audit.agg(
        _count_if((t == 0) & missing).alias(f"{spec.tenure}_zero_and_missing_{spec.number_label}"),
        _count_if((t > 0) & missing).alias(f"{spec.tenure}_positive_and_missing_{spec.number_label}"),
    )


def as_text(c: str) -> Column:
    """A column as stripped text; numbers become their decimal text."""
    return strip(F.col(c).cast("string"))


def rule_broken(rule: Rule) -> Column:
    """True where ``if_column`` equals ``if_value`` and ``then_column`` is not ``then_value``.

    A null then-value breaks the rule; a null if-value does not trigger it.
    """
    trigger = as_text(rule.if_column) == F.lit(rule.if_value)
    return F.coalesce(trigger, F.lit(False)) & ~as_text(rule.then_column).eqNullSafe(F.lit(rule.then_value))


def rule_violations(df: DataFrame, rule: Rule, name: str | None = None) -> DataFrame:
    """One row: rows breaking ``rule`` (one direction only)."""
    return df.agg(_count_if(rule_broken(rule)).alias(name or f"{rule.name}_mismatches"))


def dependent_rules(spec: TableSpec) -> list[Rule]:
    when_col, when_value = spec.internet_when
    return [Rule(f"{c}_logic", when_col, when_value, c, spec.internet_expected) for c in spec.internet_columns]


def dependent_rule_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per dependent column with its violations, plus a ``total`` row counting cells."""
    rules = dependent_rules(spec)
    counts = df.agg(*[_count_if(rule_broken(r)).alias(r.then_column) for r in rules])
    long = counts.unpivot([], [r.then_column for r in rules], "column_name", "violations")
    total = counts.select(
        F.lit("total").alias("column_name"),
        sum((F.col(r.then_column) for r in rules), F.lit(0)).cast("long").alias("violations"),
    )
    return long.select("column_name", F.col("violations").cast("long")).unionByName(total)


def _numeric_long(audit: DataFrame, cols: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    return to_long(audit, cols, ids, "column_name", "value", "double")


def quantile_values(audit: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[tuple[str, float], float | None]:
    """Exact linearly interpolated quantiles ``{(column, p): value}`` (None without values).

    Distinct values with their counts are written once and ranked in buckets of at most about
    ``BUCKET_VALUES`` values. Only ``len(cols) * len(probs)`` numbers reach the driver, where they
    become constants of the follow-up scans.
    """
    probs = [float(p) for p in probs]
    freq = value_frequencies(_numeric_long(audit, cols), "column_name", "value")
    freq = write_table(freq, work_dir(audit.sparkSession, "value-frequencies"))
    bits = max(1, math.ceil(math.log2(freq.count() / BUCKET_VALUES + 1)))
    rows = exact_quantiles_from_freq(freq, "column_name", "value", probs, bits).collect()
    found = {(r.column_name, r.p): r.quantile for r in rows}
    return {(c, p): found.get((c, p)) for c in cols for p in probs}


def approx_quantile_values(
    audit: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10000
) -> dict[tuple[str, float], float | None]:
    """Quantiles from a bounded sketch (rank error at most n / ``accuracy``), one pass."""
    row = audit.agg(
        *[F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(f"q{i}") for i, c in enumerate(cols)]
    ).collect()[0]
    out: dict[tuple[str, float], float | None] = {}
    for i, c in enumerate(cols):
        values = row[f"q{i}"]
        for j, p in enumerate(probs):
            out[(c, float(p))] = None if values is None else float(values[j])
    return out


def fences(quantiles: dict, cols: Sequence[str], k: float = 1.5) -> dict[str, tuple]:
    """``{column: (q1, q3, lower, upper)}`` from the 0.25 and 0.75 quantiles."""
    out = {}
    for c in cols:
        q1, q3 = quantiles[(c, 0.25)], quantiles[(c, 0.75)]
        if q1 is None or q3 is None:
            out[c] = (None, None, None, None)
        else:
            iqr = q3 - q1
            out[c] = (q1, q3, q1 - k * iqr, q3 + k * iqr)
    return out


def _outside(c: str, lower: float | None, upper: float | None) -> Column:
    if lower is None:
        return F.lit(False)
    v = F.col(c).cast("double")
    return (v < F.lit(lower)) | (v > F.lit(upper))


def outlier_counts(audit: DataFrame, bounds: dict[str, tuple]) -> dict[str, int]:
    """Values strictly outside each column's fences, all columns in one aggregation."""
    row = audit.agg(*[_count_if(_outside(c, b[2], b[3])).alias(f"o{i}") for i, (c, b) in enumerate(bounds.items())]).collect()[0]
    return {c: int(row[f"o{i}"]) for i, c in enumerate(bounds)}


IQR_SCHEMA = "column_name string, q1 double, q3 double, lower double, upper double, outliers bigint"


def iqr_outliers(audit: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Per column: quartiles, fences ``q1 - k*IQR`` and ``q3 + k*IQR``, and values strictly outside."""
    bounds = fences(quantile_values(audit, cols, [0.25, 0.75]), cols, k)
    counts = outlier_counts(audit, bounds)
    return audit.sparkSession.createDataFrame([(c, *bounds[c], counts[c]) for c in cols], IQR_SCHEMA)


def approx_iqr_outliers(audit: DataFrame, cols: Sequence[str], k: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """IQR fences from sketched quartiles; outliers counted exactly against those fences."""
    bounds = fences(approx_quantile_values(audit, cols, [0.25, 0.75], accuracy), cols, k)
    counts = outlier_counts(audit, bounds)
    return audit.sparkSession.createDataFrame([(c, *bounds[c], counts[c]) for c in cols], IQR_SCHEMA)


def _tail_frame(audit: DataFrame, cols: Sequence[str], probs: Sequence[float], quantiles: dict) -> DataFrame:
    names = [f"p{round(p * 100):02d}" for p in probs]
    schema = "column_name string, " + ", ".join(f"{n} double" for n in names)
    return audit.sparkSession.createDataFrame([(c, *[quantiles[(c, float(p))] for p in probs]) for c in cols], schema)


def tail_percentiles(audit: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.01, 0.99)) -> DataFrame:
    """Per column: linearly interpolated tail percentiles (``p01``, ``p99`` by default)."""
    return _tail_frame(audit, cols, probs, quantile_values(audit, cols, probs))


def approx_tail_percentiles(
    audit: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.01, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Tail percentiles from a bounded quantile sketch: rank error at most n / ``accuracy``."""
    return _tail_frame(audit, cols, probs, approx_quantile_values(audit, cols, probs, accuracy))


def outlier_rows(audit: DataFrame, key: str, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Rows whose value in one of ``cols`` lies strictly outside that column's IQR fences."""
    bounds = fences(quantile_values(audit, cols, [0.25, 0.75]), cols, k)
    long = _numeric_long(audit, cols, [key])
    lower = F.lit(None).cast("double")
    upper = F.lit(None).cast("double")
    for c, (_, _, lo, hi) in bounds.items():
        if lo is not None:
            lower = F.when(F.col("column_name") == c, F.lit(lo)).otherwise(lower)
            upper = F.when(F.col("column_name") == c, F.lit(hi)).otherwise(upper)
    with_bounds = long.withColumns({"lower": lower, "upper": upper})
    return with_bounds.where((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).select(
        key, "column_name", "value", "lower", "upper"
    )


def missing_counts_all_columns(df: DataFrame) -> DataFrame:
    """Per column: nulls (NaN counts as null in floating columns) and blank texts."""
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        null = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            null = null | F.isnan(c)
        aggs.append(_count_if(null).alias(f"n{i}"))
        blank = is_blank(c) if isinstance(f.dataType, T.StringType) else F.lit(False)
        aggs.append(_count_if(blank).alias(f"b{i}"))
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("nulls"), F.col(f"b{i}").alias("blanks"))
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return counts.select(F.inline(rows)).select(
        "column_name", F.col("nulls").cast("long"), F.col("blanks").cast("long")
    )


def quality_summary(audit: DataFrame, spec: TableSpec, raw_columns: Sequence[str]) -> DataFrame:
    """All quality checks as ``(metric, value double)`` rows.

    Four passes over the table: one fused aggregation for every counting metric, the exact quantiles, the
    outliers beyond their fences, and one grouping by the id and a hash of the other raw columns. The grouped
    table (one row per distinct row with its copies) then yields the duplicate counts, regrouped by id and
    without the id. More rows make more tasks, not larger ones.
    """
    raw_columns = list(raw_columns)
    key = spec.key
    cols = list(spec.outlier_columns)

    phone = spec.phone_rule
    deps = dependent_rules(spec)
    missing = F.col(spec.number_column).isNull()
    t = F.col(spec.tenure)
    named = [
        ("rows", F.count(F.lit(1))),
        (f"blank_{spec.number_label}", _count_if(F.col(spec.blank_flag_column))),
        (f"missing_{spec.number_label}_after_cast", _count_if(missing)),
        (f"{spec.tenure}_zero_and_missing_{spec.number_label}", _count_if((t == 0) & missing)),
        (f"{spec.tenure}_positive_and_missing_{spec.number_label}", _count_if((t > 0) & missing)),
        (f"{phone.name}_mismatches", _count_if(rule_broken(phone))),
        *[(f"{r.name}_mismatches", _count_if(rule_broken(r))) for r in deps],
    ]
    counts = audit.agg(*[e.alias(f"m{i}") for i, (_, e) in enumerate(named)]).collect()[0]
    values = {n: counts[f"m{i}"] for i, (n, _) in enumerate(named)}

    with small_tasks(audit.sparkSession, values["rows"]):
        quantiles = quantile_values(audit, cols, [0.01, 0.25, 0.75, 0.99])
        bounds = fences(quantiles, cols, 1.5)

        outliers = outlier_counts(audit, bounds)
        groups = grouped_copies(audit.select(key, *row_hash([c for c in raw_columns if c != key])), [key, *HASHES])
        per_row = surplus_from_groups(groups, "d").select(F.lit(0).alias("_part"), "d")
        by_key = surplus_from_groups(groups, "d", [key]).select(F.lit(1).alias("_part"), "d")
        no_key = surplus_from_groups(groups, "d", HASHES).select(F.lit(2).alias("_part"), "d")
        parts = {r["_part"]: r["d"] for r in per_row.union(by_key).union(no_key).collect()}
    values["duplicate_rows"] = parts[0]
    values[f"duplicate_{spec.key_label}"] = parts[1]
    values[f"duplicate_rows_excluding_{spec.key_label}"] = parts[2]
    values["columns"] = len(raw_columns)
    for c, (_, _, lower, upper) in bounds.items():
        values[f"{c}_iqr_lower"] = lower
        values[f"{c}_iqr_upper"] = upper
        values[f"{c}_iqr_outliers"] = outliers[c]
        values[f"{c}_p01"] = quantiles[(c, 0.01)]
        values[f"{c}_p99"] = quantiles[(c, 0.99)]
    order = [
        "rows", "columns", "duplicate_rows", f"duplicate_{spec.key_label}", f"duplicate_rows_excluding_{spec.key_label}",
        *[n for n, _ in named[1:]],
    ]
    for c in cols:
        order += [f"{c}_iqr_lower", f"{c}_iqr_upper", f"{c}_iqr_outliers", f"{c}_p01", f"{c}_p99"]
    rows = [(n, None if values[n] is None else float(values[n])) for n in order]
    return audit.sparkSession.createDataFrame(rows, "metric string, value double")


def version_differences(df: DataFrame, key: str, cols: Sequence[str] | None = None) -> DataFrame:
    """For keys with several distinct rows (versions): each column whose value differs
    between the versions, with the key's version count and that column's distinct values.

    Versions are counted by a hash of the row; the long format of the rows whose key has several is then
    deduplicated per (key, column, value) and counted per (key, column), both with partial
    aggregation, so a key holding many versions does not land whole in one task.
    """
    cols = [c for c in (list(df.columns) if cols is None else cols) if c != key]
    versions = df.select(key, *row_hash(cols)).distinct()
    per_key = versions.groupBy(key).agg(F.count(F.lit(1)).cast("long").alias("versions")).where(F.col("versions") > 1)
    long = to_long(df.join(per_key.select(key), key, "left_semi"), cols, [key], "column_name", "value")
    distinct_values = long.distinct().groupBy(key, "column_name").agg(F.count(F.lit(1)).cast("long").alias("distinct_values"))
    return distinct_values.where(F.col("distinct_values") > 1).join(per_key, key).select(
        key, "column_name", "versions", "distinct_values"
    )
