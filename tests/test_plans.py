"""Physical plans: no Python evaluation outside the network's tasks, no nested-loop or
cartesian joins, and column pruning down to the scans."""

import re

import pytest

from tabspark.plans import audit, changes, evaluation, modelling

JOBS = [
    (audit, n) for n in [
        "strip_strings", "flag_blank", "to_numeric", "fill_missing", "encode_target", "encode_binary", "clean_table",
        "table_shape", "duplicate_rows", "duplicate_keys", "duplicates_ignoring_key", "duplicate_id_report",
        "duplicate_version_diff", "missing_counts", "missing_counts_all_columns", "conditional_missing",
        "rule_violations", "dependent_rule_violations", "table_rule_violations", "outlier_rows",
        "approx_low_cardinality", "category_shares", "rare_categories", "target_profile", "positive_profile",
        "class_balance", "histogram", "rate_by_group", "churn_by_tenure_band", "unseen_categories",
    ]
] + [
    (evaluation, n) for n in [
        "predict_label", "positive_class_weight", "weighted_log_loss", "roc_auc", "approx_roc_auc", "f1_score",
        "classification_report", "evaluate_split", "evaluate_model_runs", "score_calibration",
    ]
] + [(changes, n) for n in ["latest_snapshot_as_of", "late_arrivals_by_day"]] + [
    (modelling, n) for n in ["encode_features", "train_val_test_split", "feature_drift", "load_preprocessor"]
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonMapInArrow", "MapInPandas", "BroadcastNestedLoopJoin", "CartesianProduct"]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_plan_stays_in_the_jvm_without_cross_joins(spark, data_root, module, name):
    df = getattr(module, name)(spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan], name


def test_scans_read_only_needed_columns(spark, data_root):
    plan = audit.rule_violations(spark, str(data_root / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert schema == "struct<PhoneService:string,MultipleLines:string>"
    plan = changes.latest_snapshot_as_of(spark, str(data_root / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(delivered_at" in plan
