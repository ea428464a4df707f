"""Distributions and outcome profiles: low-cardinality columns, shares, rare values,
outcome rates per group and histograms.

Many columns are profiled in one scan by reshaping to long format (``unpivot``) and
grouping on ``(feature, category)``; the grouped tables are bounded by the number of
distinct values, so the share windows run over small aggregated data, partitioned by
feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabspark.functions.numeric import round_half_even
from tabspark.operators.cleaning import string_columns
from tabspark.operators.reshape import to_long

# Wide margin over the exact gate: a sketch estimate above this is certainly not low-cardinality.
_SKETCH_MARGIN = 2.0


def approx_distinct_counts(df: DataFrame, cols: Sequence[str], lg_config_k: int = 14) -> DataFrame:
    """Per column: a HyperLogLog sketch estimate of distinct non-null values, and an exact null flag.

    The sketch is a compact binary buffer (2^lg_config_k registers, about 0.8% standard
    error at 14) merged across tasks; small cardinalities are counted exactly.
    """
    agg = df.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).alias(f"d{i}") for i, c in enumerate(cols)],
        *[F.max(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
        # the sketch passes over empty strings, which are a value like any other
        *[F.coalesce(F.max((F.col(c) == "").cast("int")), F.lit(0)).alias(f"e{i}") for i, c in enumerate(cols)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                (F.col(f"d{i}") + F.col(f"e{i}")).cast("long").alias("approx_distinct"),
                F.coalesce(F.col(f"n{i}"), F.lit(False)).alias("has_null"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return agg.select(F.inline(rows))


def low_cardinality_columns(
    df: DataFrame, max_distinct: int = 20, exclude: Sequence[str] = (), cols: Sequence[str] | None = None
) -> DataFrame:
    """String columns with at most ``max_distinct`` distinct values, null counting as one.

    A cheap sketch pass first drops columns whose estimate is far above the gate (the sketch
    is exact at such small counts, and the margin covers its error); the exact count then
    runs only on the remaining candidates.
    """
    cols = [c for c in (string_columns(df) if cols is None else cols) if c not in exclude]
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, distinct_values bigint")
    estimates = approx_distinct_counts(df, cols).collect()
    limit = max_distinct * _SKETCH_MARGIN
    candidates = [r.column_name for r in estimates if r.approx_distinct <= limit]
    if not candidates:
        return df.sparkSession.createDataFrame([], "column_name string, distinct_values bigint")
    long = to_long(df, candidates, (), "column_name", "value")
    distinct = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    counts = distinct.groupBy("column_name").agg(F.count(F.lit(1)).cast("long").alias("distinct_values"))
    return counts.where(F.col("distinct_values") <= max_distinct)


def low_cardinality_counts(df: DataFrame, max_distinct: int = 20, exclude: Sequence[str] = ()) -> DataFrame:
    """``(feature, category, rows)`` for every value of every low-cardinality string column.

    The sketch gate (one small aggregation read on the driver) keeps the candidates; one
    grouping of their long format then gives both the exact distinct counts (rows per
    feature of the grouped table, null included) and the category counts.
    """
    cols = string_columns(df, exclude)
    empty = df.sparkSession.createDataFrame([], "feature string, category string, rows bigint")
    if not cols:
        return empty
    estimates = approx_distinct_counts(df, cols).collect()
    candidates = [r.column_name for r in estimates if r.approx_distinct <= max_distinct * _SKETCH_MARGIN]
    if not candidates:
        return empty
    counts = to_long(df, candidates).groupBy("feature", "category").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    distinct = F.count(F.lit(1)).over(Window.partitionBy("feature"))
    return counts.withColumn("_distinct", distinct).where(F.col("_distinct") <= max_distinct).drop("_distinct")


def shares_from_counts(counts: DataFrame) -> DataFrame:
    """Add ``share``: rows over all rows of the feature (the table's row count)."""
    total = F.sum("rows").over(Window.partitionBy("feature"))
    return counts.select("feature", "category", "rows", (F.col("rows") / total).alias("share"))


def rare_from_shares(shares: DataFrame, threshold: float = 0.01) -> DataFrame:
    rare = shares.where(F.col("share") < F.lit(threshold))
    return rare.select("feature", "category", round_half_even(F.col("share"), 4).alias("share")).orderBy(
        "feature", "share", "category"
    )


def profiled_columns(df: DataFrame, max_distinct: int = 20, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the low-cardinality string columns, in table order (a small driver-side list)."""
    found = {r.column_name for r in low_cardinality_columns(df, max_distinct, exclude).collect()}
    return [c for c in df.columns if c in found]


def category_shares(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per (feature, category): rows and unrounded share of all rows; null is a category."""
    if not cols:
        return df.sparkSession.createDataFrame([], "feature string, category string, rows bigint, share double")
    counts = to_long(df, cols).groupBy("feature", "category").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("feature"))
    return counts.select("feature", "category", F.col("rows").cast("long"), (F.col("rows") / total).alias("share"))


def rare_categories(df: DataFrame, cols: Sequence[str], threshold: float = 0.01) -> DataFrame:
    """Categories whose unrounded share is strictly below ``threshold``; share rounded to 4 places."""
    return rare_from_shares(category_shares(df, cols), threshold)


def target_profile(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Share of each outcome value within each value of each feature, rounded to 4 places.

    Features are compared as text (integers as their decimal text). Unobserved
    (category, outcome) pairs have no row; a null category or outcome is a value.
    """
    long = to_long(df, features, [target]).withColumnRenamed(target, "_outcome")
    counts = long.groupBy("feature", "category", "_outcome").agg(F.count(F.lit(1)).alias("_n"))
    per_category = Window.partitionBy("feature", "category")
    return counts.select(
        "feature",
        "category",
        F.col("_outcome").alias("churn"),
        round_half_even(F.col("_n") / F.sum("_n").over(per_category), 4).alias("share"),
    )


def positive_profile(df: DataFrame, features: Sequence[str], target: str, positive: str) -> DataFrame:
    """Rows of ``target_profile`` for the positive outcome; groups with no positives are absent."""
    return target_profile(df, features, target).where(F.col("churn") == F.lit(positive)).drop("churn")


def class_balance(df: DataFrame, target: str) -> DataFrame:
    """Rows and unrounded share of each outcome value (null included), ordered by value."""
    counts = df.groupBy(F.col(target).alias("churn")).agg(F.count(F.lit(1)).alias("rows"))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.select("churn", F.col("rows").cast("long"), (F.col("rows") / total).alias("share")).orderBy(
        F.col("churn").asc_nulls_first()
    )


def rate_by_group(df: DataFrame, by: str, target: str, positive: str) -> DataFrame:
    """Per group: rows, positives and unrounded positive rate (0 without positives), highest first."""
    agg = df.groupBy(by).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col(target).eqNullSafe(F.lit(positive))).cast("long").alias("churned"),
    )
    return agg.withColumn("churn_rate", F.col("churned") / F.col("rows")).orderBy(F.col("churn_rate").desc())


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bins between the least and greatest value; empty bins kept.

    Edges are ``lo + b*(hi - lo)/bins`` with the last upper edge exactly ``hi``; a value
    belongs to the bin with ``lower <= value < upper`` and the maximum to the last bin. A
    constant column is widened by 0.5 on each side. Bin numbers are computed from the
    scaled value and then corrected against the very edges reported, so a value on an
    edge lands in the same bin as the comparison says.
    """
    values = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = values.agg(F.min("v").alias("_min"), F.max("v").alias("_max"))
    stats = stats.select(
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"),
    )

    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()

    def edge(b, lo=lo, hi=hi):
        return F.when(b >= bins, hi).otherwise(lo + b * (hi - lo) / F.lit(bins))

    guess = F.least(
        F.greatest(F.floor((F.col("v") - lo) * F.lit(bins) / (hi - lo)), F.lit(0)),
        F.lit(bins - 1),
    ).cast("int")
    # lo and hi are scalar subqueries: computed once, then used by every task as constants.
    located = values.withColumn("_b", guess)
    located = located.withColumn(
        "_b",
        F.when(F.col("v") < edge(F.col("_b")), F.col("_b") - 1)
        .when((F.col("_b") < bins - 1) & (F.col("v") >= edge(F.col("_b") + 1)), F.col("_b") + 1)
        .otherwise(F.col("_b")),
    )
    counts = located.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    all_bins = stats.select("lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))

    def table_edge(b):
        return F.when(b >= bins, F.col("hi")).otherwise(F.col("lo") + b * (F.col("hi") - F.col("lo")) / F.lit(bins))

    return (
        all_bins.join(counts, all_bins["bin"] == counts["_b"], "left")
        .select(
            F.col("bin").cast("int"),
            table_edge(F.col("bin")).alias("lower"),
            table_edge(F.col("bin") + 1).alias("upper"),
            F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("count"),
        )
        .orderBy("bin")
    )


def unseen_categories(new: DataFrame, known: DataFrame, features: Sequence[str]) -> DataFrame:
    """Non-null (feature, category) pairs of ``new`` never seen in ``known``, with their rows."""
    new_long = to_long(new, features).where(F.col("category").isNotNull())
    counts = new_long.groupBy("feature", "category").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    seen = to_long(known, features).where(F.col("category").isNotNull()).select("feature", "category").distinct()
    return counts.join(seen, ["feature", "category"], "left_anti")


def band_label(col: str, width: int, top: int) -> tuple:
    """(label, order) of integer bands: negative, 0, 1..width, ..., up to ``top``, then over."""
    c = F.col(col)
    label = (
        F.when(c.isNull(), F.lit(None))
        .when(c < 0, F.lit("negative"))
        .when(c == 0, F.lit("0"))
        .when(c > top, F.lit(f"over {top}"))
    )
    order = F.when(c.isNull(), F.lit(None)).when(c < 0, F.lit(-1)).when(c == 0, F.lit(0)).when(c > top, F.lit(top // width + 1))
    start = (F.floor((c - 1) / width) * width + 1).cast("int")
    label = label.otherwise(F.concat(start.cast("string"), F.lit("-"), (start + width - 1).cast("string")))
    order = order.otherwise(F.floor((c - 1) / width).cast("int") + 1)
    return label, order


def rate_by_band(df: DataFrame, col: str, target: str, positive: str, width: int = 12, top: int = 72) -> DataFrame:
    """Positive rate per band of an integer column (for instance tenure in months)."""
    label, order = band_label(col, width, top)
    banded = df.select(label.alias("band"), order.alias("band_order"), F.col(target))
    return (
        banded.groupBy("band", "band_order")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_if(F.col(target).eqNullSafe(F.lit(positive))).cast("long").alias("churned"),
        )
        .withColumn("churn_rate", F.col("churned") / F.col("rows"))
        .select(F.col("band").alias("tenure_band"), F.col("band_order").cast("int"), "rows", "churned", "churn_rate")
        .orderBy(F.col("band_order").asc_nulls_last())
    )
