"""Property tests: exact quantiles and ROC AUC against brute force on random inputs, and
invariants of shares, splits and fitted statistics."""

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabspark.operators import metrics, quality, ranking
from tabspark.plans import audit, modelling

values = st.lists(st.integers(min_value=-50, max_value=50).map(lambda v: v / 4), min_size=1, max_size=60)
slow = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@slow
@given(data=values, p=st.sampled_from([0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]))
def test_bucketed_quantile_equals_numpy(spark, data, p):
    df = spark.createDataFrame([("x", v) for v in data], "column_name string, value double")
    freq = ranking.value_frequencies(df, "column_name", "value")
    got = ranking.exact_quantiles_from_freq(freq, "column_name", "value", [p], bucket_bits=2).collect()[0].quantile
    assert got == pytest.approx(float(np.quantile(np.array(data), p)), rel=1e-12, abs=1e-12)


@slow
@given(scores=st.lists(st.tuples(st.integers(-5, 5), st.booleans()), min_size=2, max_size=50))
def test_auc_equals_pair_count(spark, scores):
    df = spark.createDataFrame([("g", float(s), int(y)) for s, y in scores], "g string, logit double, label int")
    got = metrics.roc_auc(df, ["g"]).collect()[0]
    pos = [s for s, y in scores if y]
    neg = [s for s, y in scores if not y]
    if not pos or not neg:
        assert got.auc is None
        return
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert got.auc == pytest.approx(pairs / (len(pos) * len(neg)), rel=1e-12)


def test_shares_sum_to_one(spark, data_root):
    shares = audit.category_shares(spark, str(data_root / "odd"))
    sums = shares.groupBy("feature").agg(F.sum("share").alias("s"), F.sum("rows").alias("n")).collect()
    total = audit.subscribers(spark, str(data_root / "odd")).count()
    assert sums and all(math.isclose(r.s, 1.0, rel_tol=1e-9) and r.n == total for r in sums)


def test_iqr_fences_are_consistent_with_outlier_rows(spark, data_root):
    data_dir = str(data_root / "odd")
    counts = {r.column_name: r.outliers for r in audit.iqr_outliers(spark, data_dir).collect()}
    rows = {r.column_name: r["count"] for r in audit.outlier_rows(spark, data_dir).groupBy("column_name").count().collect()}
    assert all(counts[c] == rows.get(c, 0) for c in counts)


def test_splits_are_disjoint_and_complete(spark, data_root):
    data_dir = str(data_root / "odd")
    rows = modelling.eligible(spark, data_dir)
    split = modelling.split_rows(spark, data_dir)
    assert split.count() == rows.count()
    assert {r.split for r in split.select("split").distinct().collect()} == {"train", "val", "test"}
    key = [c for c in rows.columns]
    assert split.select(*key).exceptAll(rows).count() == 0 and rows.exceptAll(split.select(*key)).count() == 0


def test_fitted_statistics_ignore_held_out_rows(spark, data_root, tmp_path):
    from tabspark.operators import features
    from tabspark.spec import SUBSCRIBERS

    data_dir = str(data_root / "odd")
    split = modelling.split_rows(spark, data_dir)
    state = features.fit_encoder(split.where("split = 'train'"), SUBSCRIBERS)
    changed = split.withColumn("tenure", F.when(F.col("split") == "test", F.lit(10_000)).otherwise(F.col("tenure")))
    again = features.fit_encoder(changed.where("split = 'train'"), SUBSCRIBERS)
    assert state == again


def test_quantile_of_empty_column_is_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    assert quality.quantile_values(df, ["v"], [0.25]) == {("v", 0.25): None}
