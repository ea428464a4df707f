"""Evaluation jobs over stored model scores: per run and split, the class weight of the
run's training split, weighted log loss, exact and binned ROC AUC, F1 and the
classification report."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.functions.numeric import sigmoid
from tabspark.functions.text import nan_to_null, strip
from tabspark.operators import metrics
from tabspark.operators.changefeed import MICROS_PER_DAY, flag_known_keys
from tabspark.session import work_dir
from tabspark.sources.metrics_files import export_metrics
from tabspark.sources.tables import read_table, write_table
from tabspark.spec import PLACEHOLDER_ID, SUBSCRIBERS as SPEC

GROUPS = ["run_name", "split"]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.valid_scores(_scores(spark, data_dir))


def _train_weights(valid: DataFrame) -> DataFrame:
    return metrics.positive_class_weight(valid, ["run_name"], where=F.col("split") == "train")


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _scores(spark, data_dir)
    return metrics.predict_label(df).select("score_id", "run_name", "split", "label", "probability", "prediction")


def positive_class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.positive_class_weight(_scores(spark, data_dir), ["run_name"], where=F.col("split") == "train")


def weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = _valid(spark, data_dir)
    return metrics.weighted_log_loss(valid, GROUPS, _train_weights(valid), ["run_name"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_valid(spark, data_dir), GROUPS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_roc_auc(_valid(spark, data_dir), GROUPS)


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.f1_score(_valid(spark, data_dir), GROUPS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(_valid(spark, data_dir), GROUPS)


def evaluate_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = _valid(spark, data_dir)
    weights = _train_weights(valid)
    result = metrics.evaluate(valid, GROUPS, weights, ["run_name"])
    return result.join(weights.select("run_name", "pos_weight"), "run_name", "left").select(
        "run_name", "split", "rows", "positives", "pos_weight", "loss", "auc", "f1"
    )


def evaluate_split(spark: SparkSession, data_dir: str, run_name: str = "mlp_h128_d30", split: str = "test") -> DataFrame:
    """One row (loss, auc, f1) for one run's split; with no rows: null loss and AUC, F1 0."""
    valid = _valid(spark, data_dir)
    weights = _train_weights(valid).where(F.col("run_name") == run_name)
    rows = valid.where((F.col("run_name") == run_name) & (F.col("split") == split))
    result = metrics.evaluate(rows, ["run_name"], weights, ["run_name"])
    # A global aggregate always yields one row, also when the split has no rows.
    return result.agg(
        F.max("loss").alias("loss"), F.max("auc").alias("auc"), F.coalesce(F.max("f1"), F.lit(0.0)).alias("f1")
    )


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the precision-recall curve per run and split."""
    return metrics.pr_auc(_valid(spark, data_dir), GROUPS)


def tune_decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The threshold with the best validation F1 of each run, and what it brings on test scores against 0."""
    valid = _valid(spark, data_dir)
    best = metrics.best_threshold(valid.where("split = 'val'"), ["run_name"]).withColumnRenamed("f1", "val_f1")
    test = metrics.score_triples(valid.where("split = 'test'"), ["run_name"]).join(best.select("run_name", "threshold"), "run_name")

    def f1(threshold):
        hit, positive, negative = F.col("logit") >= threshold, F.col("_pos"), F.col("_neg")
        total = lambda condition, n: F.sum(F.when(condition, n).otherwise(0))
        return metrics.f1_from_counts(total(hit, positive), total(hit, negative), total(~hit, positive))

    tested = test.groupBy("run_name").agg(f1(F.col("threshold")).alias("test_f1"), f1(F.lit(0.0)).alias("test_f1_default"))
    return best.join(tested, "run_name", "left").select("run_name", "threshold", "val_f1", "test_f1", "test_f1_default")


def leakage_free_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC of each run with and without the customers that it was trained on."""
    test = _valid(spark, data_dir).where("split = 'test'")
    trained = _scores(spark, data_dir).where("split = 'train'").select("run_name", "customerID").distinct()
    flagged = flag_known_keys(test, trained, ["run_name", "customerID"], "leaked")
    return metrics.auc_without(flagged, ["run_name"], "leaked").select(
        "run_name", F.col("rows").alias("test_rows"), F.col("left_out").alias("leaked_rows"), "auc", F.col("auc_kept").alias("auc_unseen"))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue from present subscribers that the best run expects to be lost, per contract type."""
    auc = metrics.roc_auc(_valid(spark, data_dir).where("split = 'val'"), ["run_name"]).where("auc is not null")
    best = auc.agg(F.min_by("run_name", F.struct(-F.col("auc"), F.col("run_name"))))  # one row, null without a run
    scores = _scores(spark, data_dir).where(F.col("logit").isNotNull() & (F.col("run_name") == best.scalar()))
    latest = scores.groupBy(SPEC.key).agg(F.max_by("logit", F.struct("scored_at", "score_id")).alias("logit"))

    present = read_table(spark, data_dir, "subscriber_records").where(strip(SPEC.target) == "No").distinct()
    present = present.select(SPEC.key, strip(SPEC.group_for_rate).alias("Contract"), F.coalesce(nan_to_null(SPEC.charges), F.lit(0.0)).alias("charges"))
    nobody = F.col(SPEC.key) == PLACEHOLDER_ID
    scored = present.where(~nobody).join(latest, SPEC.key, "left").unionByName(present.where(nobody).withColumn("logit", F.lit(None).cast("double")))
    has_score = F.col("logit").isNotNull()
    lost = F.when(has_score, F.col("charges") * sigmoid("logit"))
    return scored.groupBy("Contract").agg(
        F.count("*").alias("subscribers"), F.count("logit").alias("scored"), F.count_if(F.col("logit") >= 0).alias("likely_churners"),
        F.coalesce(F.sum(F.when(has_score, F.col("charges"))), F.lit(0.0)).alias("revenue"), F.coalesce(F.sum(lost), F.lit(0.0)).alias("revenue_at_risk"),
    ).withColumn("run_name", best.scalar()).where("run_name is not null").select(
        "Contract", "run_name", "subscribers", "scored", "likely_churners", "revenue", "revenue_at_risk")


def export_run_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the quality of each run with test scores to the metrics file of the day it last scored on.

    Without ``out_dir`` the files lie in the work folder, apart for each data folder.
    """
    scores, valid = _scores(spark, data_dir), _valid(spark, data_dir)
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.max("scored_at")) / MICROS_PER_DAY).cast("int"))
    files = scores.groupBy("run_name").agg(F.concat(F.lit("metrics_"), F.date_format(day, "yyyyMMdd"), F.lit(".json")).alias("metrics_file"))
    of = lambda split: F.max(F.when(F.col("split") == split, F.col("auc"))).alias(f"{split}_auc")
    auc = metrics.roc_auc(valid.where("split IN ('val', 'test')"), GROUPS).groupBy("run_name").agg(of("val"), of("test"))
    tested = metrics.binary_quality(valid.where("split = 'test'"), ["run_name"])
    runs = files.join(auc, "run_name").join(tested, "run_name").select(
        "run_name", "metrics_file", "val_auc", "test_auc", *[F.col(c).alias(f"test_{c}") for c in ("f1", "precision", "recall", "accuracy")])
    runs = write_table(runs, work_dir(spark, "run_metrics"))
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return export_metrics(runs, out_dir or work_dir(spark, "metrics_files", tag, unique=False), "run_name", "metrics_file")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, split and probability decile: rows, mean predicted probability, observed churn rate."""
    return metrics.calibration_bins(_valid(spark, data_dir), GROUPS, 10)
