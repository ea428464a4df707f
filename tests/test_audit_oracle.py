"""Audit jobs agree with their reference SQL in DuckDB, on the regular and the odd tables."""

import pytest

from tabspark.plans import audit, audit_sql
from tests.compare import assert_same_rows

CASES = {
    "strip_strings": audit_sql.STRIP_STRINGS_SQL,
    "flag_blank": audit_sql.FLAG_BLANK_SQL,
    "to_numeric": audit_sql.TO_NUMERIC_SQL,
    "fill_missing": audit_sql.FILL_MISSING_SQL,
    "select_columns": audit_sql.SELECT_COLUMNS_SQL,
    "encode_target": audit_sql.ENCODE_TARGET_SQL,
    "encode_binary": audit_sql.ENCODE_BINARY_SQL,
    "clean_table": audit_sql.CLEAN_TABLE_SQL,
    "table_shape": audit_sql.TABLE_SHAPE_SQL,
    "duplicate_rows": audit_sql.DUPLICATE_ROWS_SQL,
    "duplicate_keys": audit_sql.DUPLICATE_KEYS_SQL,
    "duplicates_ignoring_key": audit_sql.DUPLICATES_IGNORING_KEY_SQL,
    "duplicate_id_report": audit_sql.DUPLICATE_ID_REPORT_SQL,
    "missing_counts": audit_sql.MISSING_COUNTS_SQL,
    "missing_counts_all_columns": audit_sql.MISSING_COUNTS_ALL_COLUMNS_SQL,
    "conditional_missing": audit_sql.CONDITIONAL_MISSING_SQL,
    "rule_violations": audit_sql.RULE_VIOLATIONS_SQL,
    "dependent_rule_violations": audit_sql.DEPENDENT_RULE_VIOLATIONS_SQL,
    "table_rule_violations": audit_sql.TABLE_RULE_VIOLATIONS_SQL,
    "rule_violation_rows": audit_sql.RULE_VIOLATION_ROWS_SQL,
    "iqr_outliers": audit_sql.IQR_OUTLIERS_SQL,
    "tail_percentiles": audit_sql.TAIL_PERCENTILES_SQL,
    "outlier_rows": audit_sql.OUTLIER_ROWS_SQL,
    "quality_summary": audit_sql.QUALITY_SUMMARY_SQL,
    "low_cardinality_columns": audit_sql.LOW_CARDINALITY_COLUMNS_SQL,
    "category_shares": audit_sql.CATEGORY_SHARES_SQL,
    "rare_categories": audit_sql.RARE_CATEGORIES_SQL,
    "target_profile": audit_sql.TARGET_PROFILE_SQL,
    "positive_profile": audit_sql.POSITIVE_PROFILE_SQL,
    "class_balance": audit_sql.CLASS_BALANCE_SQL,
    "rate_by_group": audit_sql.RATE_BY_GROUP_SQL,
    "histogram": audit_sql.HISTOGRAM_SQL,
    "unseen_categories": audit_sql.UNSEEN_CATEGORIES_SQL,
    "ingest_subscriber_file": audit_sql.INGEST_SUBSCRIBER_FILE_SQL,
    "eda_audit_report": audit_sql.EDA_AUDIT_REPORT_SQL,
    "churn_by_tenure_band": audit_sql.CHURN_BY_TENURE_BAND_SQL,
    "duplicate_version_diff": audit_sql.DUPLICATE_VERSION_DIFF_SQL,
    "retention_curve": audit_sql.RETENTION_CURVE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = str(data_root / folder)
    assert_same_rows(getattr(audit, name)(spark, data_dir), data_dir, CASES[name])
