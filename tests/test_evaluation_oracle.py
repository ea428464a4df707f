"""Evaluation jobs agree with their reference SQL in DuckDB; metric edge cases by hand."""

import math

import numpy as np
import pytest

from tabspark.operators import metrics
from tabspark.plans import evaluation, evaluation_sql
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "positive_class_weight": evaluation_sql.POSITIVE_CLASS_WEIGHT_SQL,
    "predict_label": evaluation_sql.PREDICT_LABEL_SQL,
    "weighted_log_loss": evaluation_sql.WEIGHTED_LOG_LOSS_SQL,
    "roc_auc": evaluation_sql.ROC_AUC_SQL,
    "f1_score": evaluation_sql.F1_SCORE_SQL,
    "classification_report": evaluation_sql.CLASSIFICATION_REPORT_SQL,
    "evaluate_model_runs": evaluation_sql.EVALUATE_MODEL_RUNS_SQL,
    "evaluate_split": evaluation_sql.EVALUATE_SPLIT_SQL,
    "score_calibration": evaluation_sql.SCORE_CALIBRATION_SQL,
    "pr_auc": evaluation_sql.PR_AUC_SQL,
    "tune_decision_threshold": evaluation_sql.TUNE_DECISION_THRESHOLD_SQL,
    "leakage_free_auc": evaluation_sql.LEAKAGE_FREE_AUC_SQL,
    "revenue_at_risk": evaluation_sql.REVENUE_AT_RISK_SQL,
    "export_run_metrics": evaluation_sql.EXPORT_RUN_METRICS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = str(data_root / folder)
    assert_same_rows(getattr(evaluation, name)(spark, data_dir), data_dir, CASES[name])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_binned_auc_within_tolerance(spark, data_root, folder):
    data_dir = str(data_root / folder)
    approx = {(r.run_name, r.split): r for r in evaluation.approx_roc_auc(spark, data_dir).collect()}
    _, exact = duckdb_rows(data_dir, evaluation_sql.ROC_AUC_SQL)
    assert len(approx) == len(exact)
    for run, split, pos, neg, auc in exact:
        got = approx[(run, split)]
        assert (got.positives, got.negatives) == (pos, neg)
        if auc is None:
            assert got.auc is None
        else:
            assert abs(got.auc - auc) <= 0.005


def test_binned_auc_of_scores_close_together_and_tied(spark):
    rng = np.random.default_rng(3)
    close = [("close", 0.3 + i * 1e-9, int(i >= 6)) for i in range(11)]
    narrow = [("narrow", 5.0 + 1e-8 * float(rng.normal() + y), y) for y in rng.integers(0, 2, 4000).tolist()]
    tied = [("tied", float(rng.choice([-700.0, 0.0, 0.0, 0.0, rng.normal() + y, 700.0])), y) for y in rng.integers(0, 2, 4000).tolist()]
    df = spark.createDataFrame([*close, *narrow, *tied, ("one class", 1.0, 1), (None, 1.0, 1), (None, 0.0, 0)], "g string, logit double, label int")
    exact = {r.g: r for r in metrics.roc_auc(df, ["g"]).collect()}
    got = {r.g: r for r in metrics.approx_roc_auc(df, ["g"]).collect()}
    assert got.keys() == exact.keys() and got["close"].auc == 1.0 and got["one class"].auc is None
    for g in exact:
        assert (got[g].positives, got[g].negatives) == (exact[g].positives, exact[g].negatives)
        assert g == "one class" or abs(got[g].auc - exact[g].auc) <= 0.005


def test_metric_edge_cases(spark):
    # Negatives scored 0.1, 0.2, 0.4, 0.5; positives 0.35, 0.5, 0.8 (scores given as logits of those probabilities).
    probs = [(0.1, 0), (0.2, 0), (0.4, 0), (0.5, 0), (0.35, 1), (0.5, 1), (0.8, 1)]
    rows = [("g", math.log(p / (1 - p)), y) for p, y in probs]
    df = spark.createDataFrame(rows, "g string, logit double, label int")
    auc = metrics.roc_auc(df, ["g"]).collect()[0]
    assert auc.auc == pytest.approx(0.791667, abs=1e-6)
    f1 = metrics.f1_score(df, ["g"]).collect()[0]
    assert (f1.tp, f1.fp, f1.fn) == (2, 1, 1)
    assert f1.f1 == pytest.approx(0.666667, abs=1e-6)
    report = {r.item: r for r in metrics.classification_report(df, ["g"]).collect()}
    assert report["macro avg"].f1 == pytest.approx(0.708333, abs=1e-6)
    assert report["weighted avg"].f1 == pytest.approx(0.714286, abs=1e-6)
    weights = metrics.positive_class_weight(df, ["g"])
    assert weights.collect()[0].pos_weight == pytest.approx(4 / 3)
    loss = metrics.weighted_log_loss(df, ["g"], weights, ["g"]).collect()[0]
    assert loss.loss == pytest.approx(0.593423, abs=1e-6)


def test_extreme_logit_loss_is_finite(spark):
    df = spark.createDataFrame([("g", 1000.0, 0), ("g", -5.0, 1)], "g string, logit double, label int")
    weights = spark.createDataFrame([("g", 1.0)], "g string, pos_weight double")
    loss = metrics.weighted_log_loss(df.where("label = 0"), ["g"], weights, ["g"]).collect()[0].loss
    assert loss == pytest.approx(1000.0)
    probs = metrics.predict_label(spark.createDataFrame([(1000.0,), (-1000.0,), (None,)], "logit double")).collect()
    assert [(r.probability, r.prediction) for r in probs] == [(1.0, 1), (0.0, 0), (None, None)]


SCORES = [(0, 0.1), (0, 0.2), (0, 0.4), (0, 0.5), (1, 0.35), (1, 0.5), (1, 0.8)]


def test_ranked_measures_by_hand(spark):
    rows = [("a", *r) for r in SCORES] + [("only", 0, 1.0), ("two", 1, 2.0), ("two", 1, 3.0)]
    df = spark.createDataFrame(rows, "run string, label int, logit double").repartition(4)
    pr = {r.run: (r.rows, r.positives, r.pr_auc) for r in metrics.pr_auc(df, ["run"]).collect()}
    assert pr["a"] == (7, 3, pytest.approx(0.755556, abs=1e-6)) and pr["only"] == (1, 0, None) and pr["two"] == (2, 2, 1.0)
    roc = {r.run: r.auc for r in metrics.roc_auc(df, ["run"]).collect()}
    assert roc == {"a": pytest.approx(0.791667, abs=1e-6), "only": None, "two": None}
    best = {r.run: (r.threshold, r.f1) for r in metrics.best_threshold(df, ["run"]).collect()}
    assert best == {"a": (0.35, 0.75), "only": (1.0, 0.0), "two": (2.0, 1.0)}


def test_left_out_rows_by_hand(spark):
    df = spark.createDataFrame([("a", y, z, z in (0.2, 0.8)) for y, z in SCORES], "run string, label int, logit double, seen boolean")
    row = metrics.auc_without(df, ["run"], "seen").first()
    assert (row["rows"], row.left_out) == (7, 2) and row.auc == pytest.approx(9.5 / 12) and row.auc_kept == pytest.approx(3.5 / 6)
