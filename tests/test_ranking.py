"""The bucketed exact ranking agrees with a brute-force computation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabspark.operators import quality, ranking
from tabspark.plans import audit
from tabspark.spec import SUBSCRIBERS


def test_cumulative_below_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = []
    for g in ("a", "b", "c"):
        values = np.unique(np.round(rng.normal(size=400 if g != "c" else 3), 3))
        rows += [(g, float(v), int(rng.integers(0, 5))) for v in values]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    got = {(r.g, r.v): r.w_below for r in ranking.cumulative_below(df, ["g"], "v", ["w"], bucket_bits=4).collect()}
    for g, v, _ in rows:
        expected = sum(w for g2, v2, w in rows if g2 == g and v2 < v)
        assert got[(g, v)] == expected


@pytest.mark.parametrize("probs", [[0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]])
def test_exact_quantiles_match_numpy(spark, probs):
    rng = np.random.default_rng(1)
    data = {"x": np.round(rng.exponential(size=1000), 2), "y": np.array([1.0, 2.0, 4.0, 10.0]), "z": np.array([7.0])}
    rows = [(k, float(v)) for k, vs in data.items() for v in vs] + [("y", None)]
    df = spark.createDataFrame(rows, "column_name string, value double")
    freq = ranking.value_frequencies(df, "column_name", "value")
    got = {(r.column_name, r.p): r.quantile for r in ranking.exact_quantiles_from_freq(freq, "column_name", "value", probs, 3).collect()}
    for k, vs in data.items():
        for p in probs:
            assert got[(k, p)] == pytest.approx(float(np.quantile(vs, p)), rel=1e-12, abs=1e-12)
    assert got[("y", 0.25)] == pytest.approx(1.75)
    assert got[("y", 0.75)] == pytest.approx(5.5)
    assert got[("y", 0.01)] == pytest.approx(1.03)


def test_quantiles_equal_the_built_in_percentile(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    table = audit.audit_table(spark, data_dir)
    cols = list(SUBSCRIBERS.outlier_columns)
    probs = [0.01, 0.25, 0.75, 0.99]
    got = quality.quantile_values(table, cols, probs)
    exact = table.agg(*[F.percentile(F.col(c).cast("double"), F.array(*map(F.lit, probs))).alias(c) for c in cols]).first()
    for (column, p), value in got.items():
        assert value == pytest.approx(exact[column][probs.index(p)], rel=1e-12)


def test_infinite_quantiles(spark):
    df = spark.createDataFrame([(1.0,), (float("inf"),), (float("inf"),)], "v double")
    assert quality.quantile_values(df, ["v"], [0.0, 0.25, 0.75]) == {("v", 0.0): 1.0, ("v", 0.25): float("inf"), ("v", 0.75): float("inf")}


def test_quartile_fences_of_small_column(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "v double")
    row = quality.iqr_outliers(df, ["v"]).collect()[0]
    assert (row.q1, row.q3, row.lower, row.upper, row.outliers) == (1.75, 5.5, -3.875, 11.125, 0)
    empty = quality.iqr_outliers(df.where(F.col("v").isNull()), ["v"]).collect()[0]
    assert empty.q1 is None and empty.outliers == 0


def test_cumulative_below_over_the_whole_table(spark):
    values = [float(v) for v in np.unique(np.round(np.random.default_rng(4).normal(size=300), 2))]
    df = spark.createDataFrame([(v, 1 + int(abs(v) * 10) % 3) for v in values], "v double, w long")
    got = {r.v: r.w_below for r in ranking.cumulative_below(df, [], "v", ["w"], bucket_bits=3).collect()}
    rows = [(v, 1 + int(abs(v) * 10) % 3) for v in values]
    for v, _ in rows:
        assert got[v] == sum(w for v2, w in rows if v2 < v)
