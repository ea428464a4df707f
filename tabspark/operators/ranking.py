"""Running sums and exact order statistics without a single-task window.

A window ordered over a whole column runs in one task. Instead, every group's values are
cut into buckets at approximate quantiles (a bounded sketch), running sums are taken
inside ``(group, bucket)`` window partitions in parallel, and the per-bucket totals (a table
of ``groups x buckets`` rows) supply the offsets. The result is exact; only the balance
of the buckets depends on the sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabspark.session import work_dir
from tabspark.sources.tables import write_table

DEFAULT_BUCKET_BITS = 8
_SKETCH_ACCURACY = 10000


def with_bucket(df: DataFrame, out: str, value: str, cuts: str, bits: int) -> DataFrame:
    """Add ``out``: the number of entries of the sorted array column ``cuts`` (2^bits - 1
    long) strictly below ``value``.

    A binary search of ``bits`` steps, each one projection over the previous step's column,
    so the expression stays small and inside generated code.
    """
    df = df.withColumn(out, F.lit(0))
    step = 1 << (bits - 1)
    while step >= 1:
        probe = F.element_at(F.col(cuts), F.col(out) + F.lit(step))
        df = df.withColumn(out, F.when(probe < F.col(value), F.col(out) + F.lit(step)).otherwise(F.col(out)))
        step >>= 1
    return df


def cumulative_below(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weight_cols: Sequence[str],
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Add ``<w>_below``: the sum of ``w`` over rows of the same group with a smaller order value.

    ``df`` must hold one row per (group, order value), for instance the output of a
    ``groupBy(group + [order]).agg(...)``; the order column must not be null. With no
    group columns the whole table is one group and its cut points are a scalar subquery.
    """
    group_cols = list(group_cols)
    n_buckets = 1 << bucket_bits
    probs = [i / n_buckets for i in range(1, n_buckets)]
    sketch = F.percentile_approx(order_col, probs, _SKETCH_ACCURACY)
    if group_cols:
        cuts = df.groupBy(*group_cols).agg(sketch.alias("_cuts"))
        # One row of cut points per group, joined on the group keys (broadcast by size when small).
        with_cuts = df.join(cuts, group_cols)
    else:
        with_cuts = df.withColumn("_cuts", df.select(sketch).scalar())
    bucketed = with_bucket(with_cuts, "_bucket", order_col, "_cuts", bucket_bits).drop("_cuts")

    inside = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = bucketed.withColumns(
        {f"_{w}_local": F.coalesce(F.sum(w).over(inside), F.lit(0)) for w in weight_cols}
    )

    totals = bucketed.groupBy(*group_cols, "_bucket").agg(
        *[F.sum(w).alias(f"_{w}_total") for w in weight_cols]
    )
    # The totals table has at most groups x 2^bucket_bits rows.
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "_bucket",
        *[F.coalesce(F.sum(f"_{w}_total").over(before), F.lit(0)).alias(f"_{w}_offset") for w in weight_cols],
    )
    joined = local.join(offsets, [*group_cols, "_bucket"])
    return joined.select(
        *df.columns,
        *[(F.col(f"_{w}_offset") + F.col(f"_{w}_local")).alias(f"{w}_below") for w in weight_cols],
    )


def value_frequencies(long_df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """``(group, value, _n)``: each distinct non-null value of a group with its count."""
    values = long_df.where(F.col(value_col).isNotNull())
    return values.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("_n"))


def exact_quantiles_from_freq(
    freq: DataFrame,
    group_col: str,
    value_col: str,
    probs: Sequence[float],
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Linearly interpolated quantiles per group: ``(group, p, quantile)``.

    With the n non-null values of a group sorted as x0..x(n-1), the p quantile lies at
    position p(n-1) between its two neighbours. ``freq`` (from ``value_frequencies``) holds
    repeated values once; it is ranked by ``cumulative_below`` and only the rows holding a
    target rank are picked, by a join against a broadcast table of ``groups x len(probs)``
    target ranks.
    """
    ranked = cumulative_below(freq, [group_col], value_col, ["_n"], bucket_bits)

    sizes = freq.groupBy(group_col).agg(F.sum("_n").alias("_size"))
    targets = sizes.select(
        group_col,
        F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"),
        "_size",
    ).withColumn("_pos", F.col("p") * (F.col("_size") - 1))
    targets = targets.withColumns(
        {"_lo": F.floor("_pos").cast("long"), "_hi": F.ceil("_pos").cast("long")}
    )
    # Each target rank needs the value whose rank interval [below, below + n) contains it.
    rank_pick = F.broadcast(
        targets.select(group_col, "p", "_pos", "_lo", F.col("_lo").alias("_rank"))
        .unionByName(targets.select(group_col, "p", "_pos", "_lo", F.col("_hi").alias("_rank")))
        .dropDuplicates([group_col, "p", "_rank"])
    )
    picked = ranked.alias("r").join(
        rank_pick.alias("t"),
        (F.col(f"r.{group_col}") == F.col(f"t.{group_col}"))
        & (F.col("r._n_below") <= F.col("t._rank"))
        & (F.col("t._rank") < F.col("r._n_below") + F.col("r._n")),
    ).select(
        F.col(f"t.{group_col}").alias(group_col),
        F.col("t.p").alias("p"),
        F.col("t._pos").alias("_pos"),
        F.col("t._lo").alias("_lo"),
        F.col("t._rank").alias("_rank"),
        F.col(f"r.{value_col}").alias("_x"),
    )
    result = picked.groupBy(group_col, "p").agg(
        F.first("_pos").alias("_pos"),
        F.first("_lo").alias("_lo"),
        F.min_by("_x", "_rank").alias("_x_lo"),
        F.max_by("_x", "_rank").alias("_x_hi"),
    )
    low, high, part = F.col("_x_lo"), F.col("_x_hi"), F.col("_pos") - F.col("_lo")
    # Infinite neighbours are weighted one by one: their difference would not be a number.
    between = F.when(F.abs(low) == F.lit(float("inf")), (1 - part) * low + part * high).otherwise(low + part * (high - low))
    return result.select(group_col, "p", F.when((low == high) | (part == 0), low).otherwise(between).alias("quantile"))


def in_ranges(df: DataFrame, *order: Column | str) -> DataFrame:
    """``df`` written in ranges of ``order``, numbered in that order by the column ``_range``.

    Spark samples the cuts and picks the number of ranges by the size of the data, so no range is
    large unless a single value of ``order`` is. The table is written so that later steps see the same cuts.
    """
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    return write_table(ranged, work_dir(df.sparkSession, "ranges"))


def running_sums(
    df: DataFrame, group_cols: Sequence[str], order_col: str, weight_cols: Sequence[str], descending: bool = False
) -> DataFrame:
    """Add ``<w>_before``, the sum of ``w`` over rows of the same group that come earlier, and ``<w>_total``.

    ``df`` holds one row per (group, order value). All groups are cut into ranges together, so neither
    many rows in one group nor many groups make a task large; only one row per range and group is
    summed up along a group.
    """
    groups = list(group_cols)
    order = F.desc(order_col) if descending else F.asc(order_col)
    ranged = in_ranges(df, *[F.asc(g) for g in groups], order)
    parts = ranged.groupBy("_range", *groups).agg(*[F.sum(w).alias(f"_{w}") for w in weight_cols])
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        *[F.col(c).alias(f"_of_{c}") for c in ("_range", *groups)],
        *[F.coalesce(F.sum(f"_{w}").over(earlier), F.lit(0)).alias(f"_{w}_offset") for w in weight_cols],
        *[F.sum(f"_{w}").over(whole).alias(f"{w}_total") for w in weight_cols],
    )
    inside = Window.partitionBy("_range", *groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns({f"_{w}_local": F.coalesce(F.sum(w).over(inside), F.lit(0)) for w in weight_cols})
    same = F.lit(True)
    for c in ("_range", *groups):
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return local.join(offsets, same).select(
        *df.columns,
        *[(F.col(f"_{w}_offset") + F.col(f"_{w}_local")).alias(f"{w}_before") for w in weight_cols],
        *[f"{w}_total" for w in weight_cols],
    )
