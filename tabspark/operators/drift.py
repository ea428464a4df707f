"""Distribution shift between a baseline table and a new batch of the same columns.

Numbers: the shift of the new mean in baseline standard deviations. Categories: the
population stability index sum((new - ref) * ln((new + e) / (ref + e))) over the
categories of either table, null being a category. One aggregation per table for the
numbers; one grouping per table in long format for the categories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.operators.reshape import to_long

SMOOTHING = 1e-4
DRIFT_SCHEMA = "feature string, kind string, baseline_rows bigint, new_rows bigint, mean_shift double, psi double"


def numeric_shift(baseline: DataFrame, new: DataFrame, cols: Sequence[str]) -> DataFrame:
    ref = baseline.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)],
    )
    cur = new.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)])
    ref_n, cur_n = ref.select("_n").scalar(), cur.select("_n").scalar()
    rows = []
    for i, c in enumerate(cols):
        ref_mean, ref_std = ref.select(f"m{i}").scalar(), ref.select(f"s{i}").scalar()
        cur_mean = cur.select(f"m{i}").scalar()
        shift = F.when(ref_std > 0, (cur_mean - ref_mean) / ref_std)
        rows.append(
            F.struct(
                F.lit(c).alias("feature"), F.lit("numeric").alias("kind"), ref_n.cast("long").alias("baseline_rows"),
                cur_n.cast("long").alias("new_rows"), shift.cast("double").alias("mean_shift"),
                F.lit(None).cast("double").alias("psi"),
            )
        )
    return baseline.sparkSession.range(1).select(F.inline(F.array(*rows)))


def category_psi(baseline: DataFrame, new: DataFrame, cols: Sequence[str], smoothing: float = SMOOTHING) -> DataFrame:
    def shares(df: DataFrame, name: str) -> DataFrame:
        counts = to_long(df, cols).groupBy("feature", "category").agg(F.count(F.lit(1)).alias(f"_{name}"))
        total = df.select(F.count(F.lit(1))).scalar()
        return counts.withColumns({f"_{name}_share": F.col(f"_{name}") / total, f"_{name}_rows": total})

    ref, cur = shares(baseline, "ref"), shares(new, "new")
    joined = ref.join(cur, (ref["feature"] == cur["feature"]) & ref["category"].eqNullSafe(cur["category"]), "full")
    p_ref = F.coalesce(F.col("_ref_share"), F.lit(0.0))
    p_new = F.coalesce(F.col("_new_share"), F.lit(0.0))
    term = (p_new - p_ref) * F.log((p_new + smoothing) / (p_ref + smoothing))
    per_feature = joined.select(F.coalesce(ref["feature"], cur["feature"]).alias("feature"), term.alias("_term")).groupBy(
        "feature"
    ).agg(F.sum("_term").alias("psi"))
    ref_rows = baseline.select(F.count(F.lit(1))).scalar()
    new_rows = new.select(F.count(F.lit(1))).scalar()
    return per_feature.select(
        "feature", F.lit("categorical").alias("kind"), ref_rows.cast("long").alias("baseline_rows"),
        new_rows.cast("long").alias("new_rows"), F.lit(None).cast("double").alias("mean_shift"), "psi",
    )


def feature_drift(baseline: DataFrame, new: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """One row per feature: mean shift for numbers, population stability index for categories."""
    return numeric_shift(baseline, new, numeric).unionByName(category_psi(baseline, new, categorical))
