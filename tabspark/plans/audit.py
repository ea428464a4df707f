"""Audit jobs on the subscriber file: cleaning views, quality checks, profiles and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.functions.text import is_blank, parse_number, strip
from tabspark.operators import cleaning, profiling, quality, rules, survival
from tabspark.session import output_path
from tabspark.sources.tables import read_csv, read_table, table_path, write_table
from tabspark.spec import SUBSCRIBER_SCHEMA
from tabspark.spec import SUBSCRIBERS as SPEC

SUBSCRIBERS_TABLE = "subscriber_records"


def subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SUBSCRIBERS_TABLE)


def audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised subscriber rows plus the blank flag and the parsed total."""
    return cleaning.prepare_audit(subscribers(spark, data_dir), SPEC)


def normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize(subscribers(spark, data_dir))


# --- cleaning views -------------------------------------------------------------------


def strip_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every string column stripped of edge Unicode white space; other columns unchanged."""
    return cleaning.strip_strings(subscribers(spark, data_dir))


def flag_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the total-charges text is blank (empty after stripping; null is not blank)."""
    df = subscribers(spark, data_dir)
    return df.select(SPEC.key, SPEC.raw_number_text, is_blank(F.col(SPEC.raw_number_text)).alias("total_blank"))


def to_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The total-charges text parsed as a double, null when it is not a number."""
    df = subscribers(spark, data_dir)
    return df.select(SPEC.key, SPEC.raw_number_text, parse_number(F.col(SPEC.raw_number_text)).alias("total_num"))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed total with every unparseable value replaced by 0.0, whatever the tenure."""
    df = subscribers(spark, data_dir)
    parsed = df.select(SPEC.key, SPEC.tenure, parse_number(F.col(SPEC.raw_number_text)).alias("total_filled"))
    return cleaning.fill_missing(parsed, {"total_filled": 0.0})


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The string columns other than the id, with their 1-based positions: what an audit profiles."""
    df = spark.read.parquet(table_path(data_dir, SUBSCRIBERS_TABLE))  # the file's own schema
    picked = cleaning.select_columns(df, T.StringType, exclude=(SPEC.key,))
    return spark.createDataFrame(picked, "column_name string, position int")


def encode_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome text mapped to 1 (Yes) / 0 (No), anything else null."""
    df = subscribers(spark, data_dir).select(SPEC.key, SPEC.target)
    return cleaning.encode_target(df, SPEC.target, "label")


def encode_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five two-valued text columns mapped to 0/1 by one shared table."""
    cols = list(SPEC.mapped_binary)
    df = subscribers(spark, data_dir).select(SPEC.key, *cols)
    return cleaning.encode_binary(df, cols)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20-column modelling table: no id, totals parsed with zero fill, 0/1 encodings."""
    return cleaning.clean_table(subscribers(spark, data_dir), SPEC)


def ingest_subscriber_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the raw file with its declared schema and write the audit table."""
    audit = audit_table(spark, data_dir)
    return write_table(audit, output_path(spark, out_dir, "audit_table"))


def ingest_subscriber_csv(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Read the raw file from CSV, matching columns by the header's names, and write the audit table."""
    audit = cleaning.prepare_audit(read_csv(spark, path, SUBSCRIBER_SCHEMA), SPEC)
    return write_table(audit, output_path(spark, out_dir, "audit_table"))


# --- quality checks -------------------------------------------------------------------


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_shape(subscribers(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_rows(normalized(spark, data_dir), name="duplicate_rows")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(normalized(spark, data_dir), SPEC.key, name="duplicate_customer_id")


def duplicates_ignoring_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicates_ignoring_key(
        normalized(spark, data_dir), SPEC.key, name="duplicate_rows_excluding_customer_id"
    )


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_id_report(normalized(spark, data_dir), SPEC.key)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_counts(audit_table(spark, data_dir), SPEC)


def missing_counts_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_counts_all_columns(subscribers(spark, data_dir))


def conditional_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conditional_missing(audit_table(spark, data_dir), SPEC)


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rule_violations(subscribers(spark, data_dir), SPEC.phone_rule, "phone_logic_mismatches")


def dependent_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dependent_rule_violations(subscribers(spark, data_dir), SPEC)


def table_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.table_rule_violations(subscribers(spark, data_dir), read_table(spark, data_dir, "consistency_rules"))


def rule_violation_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows breaking an active rule, written to a quarantine table for follow-up."""
    rows = rules.rule_violation_rows(subscribers(spark, data_dir), SPEC.key, read_table(spark, data_dir, "consistency_rules"))
    return write_table(rows, output_path(spark, out_dir, "quarantine", "rule_violations"))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.iqr_outliers(audit_table(spark, data_dir), SPEC.outlier_columns)


def tail_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.tail_percentiles(audit_table(spark, data_dir), SPEC.outlier_columns)


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.outlier_rows(audit_table(spark, data_dir), SPEC.key, SPEC.outlier_columns)


def approx_tail_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_tail_percentiles(audit_table(spark, data_dir), SPEC.outlier_columns)


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_iqr_outliers(audit_table(spark, data_dir), SPEC.outlier_columns)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = subscribers(spark, data_dir)
    return quality.quality_summary(cleaning.prepare_audit(raw, SPEC), SPEC, raw.columns)


# --- profiles -------------------------------------------------------------------------


def _profiling_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.strip_strings(subscribers(spark, data_dir))


def low_cardinality_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.low_cardinality_columns(_profiling_input(spark, data_dir), 20, exclude=(SPEC.key,))


def approx_low_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _profiling_input(spark, data_dir)
    return profiling.approx_distinct_counts(df, cleaning.string_columns(df, exclude=(SPEC.key,)))


def _profiled_counts(df: DataFrame) -> DataFrame:
    return profiling.low_cardinality_counts(df, 20, exclude=(SPEC.key,))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.shares_from_counts(_profiled_counts(_profiling_input(spark, data_dir)))


def rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    shares = profiling.shares_from_counts(_profiled_counts(_profiling_input(spark, data_dir)))
    return profiling.rare_from_shares(shares, 0.01)


def target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.target_profile(_profiling_input(spark, data_dir), SPEC.profile_features, SPEC.target)


def positive_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.positive_profile(_profiling_input(spark, data_dir), SPEC.profile_features, SPEC.target, SPEC.positive)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.class_balance(_profiling_input(spark, data_dir), SPEC.target)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.histogram(subscribers(spark, data_dir), SPEC.charges, 30)


def rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.rate_by_group(_profiling_input(spark, data_dir), SPEC.group_for_rate, SPEC.target, SPEC.positive)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    new = cleaning.strip_strings(read_table(spark, data_dir, "scoring_batch"))
    return profiling.unseen_categories(new, _profiling_input(spark, data_dir), SPEC.categorical)


# --- report ---------------------------------------------------------------------------


def eda_report(audit: DataFrame, raw_columns: list[str]) -> DataFrame:
    """The whole exploratory audit as one long table ``(section, feature, category, metric, value)``."""
    metrics = quality.quality_summary(audit, SPEC, raw_columns).select(
        F.lit("quality").alias("section"),
        F.lit(None).cast("string").alias("feature"),
        F.lit(None).cast("string").alias("category"),
        "metric",
        "value",
    )
    text = audit.select(*raw_columns)
    rare = profiling.rare_from_shares(profiling.shares_from_counts(_profiled_counts(text)), 0.01).select(
        F.lit("rare").alias("section"), "feature", "category", F.lit("share").alias("metric"), F.col("share").alias("value")
    )
    profile = profiling.positive_profile(text, SPEC.profile_features, SPEC.target, SPEC.positive).select(
        F.lit("profile").alias("section"), "feature", "category", F.lit("churn_share").alias("metric"), F.col("share").alias("value")
    )
    return metrics.unionByName(rare).unionByName(profile)


def eda_audit_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the exploratory audit of the subscriber file and write the report table."""
    raw = subscribers(spark, data_dir)
    report = eda_report(cleaning.prepare_audit(raw, SPEC), raw.columns)
    return write_table(report, output_path(spark, out_dir, "eda_report"))


def churn_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per tenure band (0, 1-12, ..., 61-72 months, over 72, negative errors, missing)."""
    return profiling.rate_by_band(_profiling_input(spark, data_dir), SPEC.tenure, SPEC.target, SPEC.positive, 12, 72)


def duplicate_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """For subscriber ids with several versions, the columns whose values differ between them."""
    return quality.version_differences(normalized(spark, data_dir), SPEC.key)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract type, the estimated share of subscribers still there after each month of tenure."""
    rows = read_table(spark, data_dir, "subscriber_records").where(F.col(SPEC.tenure) >= 0)
    known = cleaning.encode_target(rows, SPEC.target, "_left").where("_left IS NOT NULL")
    return survival.retention(known.withColumn(SPEC.group_for_rate, strip(F.col(SPEC.group_for_rate))), [SPEC.group_for_rate], SPEC.tenure, F.col("_left") == 1)
