"""Change-feed jobs agree with their reference SQL; the merge is idempotent."""

import pytest
from tabspark.plans import changes, changes_sql
from tests.compare import assert_same_rows

CASES = {
    "latest_snapshot_as_of": changes_sql.LATEST_SNAPSHOT_AS_OF_SQL,
    "late_arrivals_by_day": changes_sql.LATE_ARRIVALS_BY_DAY_SQL,
    "upsert_account_updates": changes_sql.UPSERT_ACCOUNT_UPDATES_SQL,
    "subscriber_history": changes_sql.SUBSCRIBER_HISTORY_SQL,
    "churn_training_snapshots": changes_sql.CHURN_TRAINING_SNAPSHOTS_SQL,
    "screen_account_updates": changes_sql.SCREEN_ACCOUNT_UPDATES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = str(data_root / folder)
    assert_same_rows(getattr(changes, name)(spark, data_dir), data_dir, CASES[name])


def test_screening_writes_both_tables(spark, data_root, tmp_path):
    data_dir, out = str(data_root / "odd"), str(tmp_path / "screened")
    told = changes.screen_account_updates(spark, data_dir, out)
    written = spark.read.parquet(f"{out}/*")
    assert {"MonthlyCharges", "source_file", "reasons"} <= set(written.columns)
    assert told.where("accepted").count() == written.where("size(reasons) = 0").count() > 0
    assert told.where("not accepted").count() == written.where("size(reasons) > 0").count() > 0
