"""Jobs over the account change feed: point-in-time snapshots, lateness, and the merge of
the feed into the subscriber file."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.functions.text import INFINITY_PATTERN, NUMBER_PATTERN, strip
from tabspark.operators import changefeed
from tabspark.operators.cleaning import normalize
from tabspark.operators.rules import with_broken_rules
from tabspark.session import output_path
from tabspark.sources.tables import read_table, write_table
from tabspark.spec import ATTRIBUTE_NAMES, BINARY_MAP, PLACEHOLDER_ID, SUBSCRIBERS as SPEC, TARGET_MAP

KEY = "customerID"
SNAPSHOT_MONTHS = tuple(datetime(2026, month, 1, tzinfo=timezone.utc) for month in range(2, 13))
OUTCOME_DAYS = 30
SNAPSHOT_TIME = datetime(2026, 7, 1, tzinfo=timezone.utc)


def latest_snapshot_as_of(spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME) -> DataFrame:
    """Each subscriber's latest known state from deliveries up to ``as_of``."""
    feed = read_table(spark, data_dir, "account_updates")
    return changefeed.snapshot_as_of(feed, KEY, as_of, ["Contract", "MonthlyCharges", "TotalCharges", "Churn"])


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery day: rows, late rows (over 24 hours), worst lag, oldest change."""
    return changefeed.late_arrivals_by_day(read_table(spark, data_dir, "account_updates"))


def upsert_account_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the change feed into the subscriber file and write the merged table."""
    target = read_table(spark, data_dir, "subscriber_records")
    feed = read_table(spark, data_dir, "account_updates")
    merged = changefeed.merge_changes(target, feed, KEY, ATTRIBUTE_NAMES)
    return write_table(merged, output_path(spark, out_dir, "merged_subscribers"))


def subscriber_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of every subscriber's record with the time during which it held."""
    versions = changefeed.histories(read_table(spark, data_dir, "account_updates"), KEY, ATTRIBUTE_NAMES)
    return write_table(versions, output_path(spark, out_dir, "subscriber_history"))


def churn_training_snapshots(spark: SparkSession, data_dir: str, months: Sequence[datetime] = SNAPSHOT_MONTHS, out_dir: str | None = None) -> DataFrame:
    """Write training data without hindsight, one partition for each snapshot time.

    A subscriber's attributes are those known from deliveries up to that time; ``churned`` tells from
    all deliveries whether they left within ``OUTCOME_DAYS`` days.
    """
    feed = read_table(spark, data_dir, "account_updates").where(F.col(KEY) != PLACEHOLDER_ID)
    states = changefeed.states_with_outcome(feed.withColumn("_outcome", strip(SPEC.target)), KEY, months, OUTCOME_DAYS, "_outcome")
    attributes = [c for c in ATTRIBUTE_NAMES if c != SPEC.target]
    images = feed.select("update_id", *attributes).dropDuplicates(["update_id"])
    rows = states.join(images, "update_id").select("snapshot_at", KEY, "update_id", *attributes, "churned")
    return write_table(rows, output_path(spark, out_dir, "churn_training_snapshots"), partition_by=["snapshot_at"])


def screening_reasons() -> dict:
    """What makes a delivered record unfit for merging, by reason; conditions on text without edge white space."""
    total, tenure = F.col(SPEC.raw_number_text), F.col(SPEC.tenure)
    any_of = lambda conditions: F.array_contains(F.array(*conditions), True)
    return {
        "binary": any_of([F.coalesce(~F.col(c).isin(list(BINARY_MAP)), F.lit(True)) for c in SPEC.mapped_binary]),
        "target": F.coalesce(~F.col(SPEC.target).isin(list(TARGET_MAP)), F.lit(True)),
        "number": any_of([F.coalesce(F.col(c) < 0, F.lit(True)) for c in (*SPEC.pre_encoded_binary, SPEC.tenure, SPEC.charges)]),
        "total": (tenure > 0) & ~(total.rlike(NUMBER_PATTERN) | total.rlike(INFINITY_PATTERN)),
    }


def screen_account_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every delivered change before it is merged, and say what is wrong with it.

    One pass gives each change its reasons, among them the consistency rules that it breaks
    (``rule:`` and the rule's id). The result is written once, partitioned by ``accepted``: the clean
    changes, all columns as delivered, lie in ``accepted=true``, the quarantined ones in ``accepted=false``.
    """
    feed = read_table(spark, data_dir, "account_updates")
    delivered = F.struct(*feed.columns)
    once = feed.groupBy("update_id").agg(F.first(delivered).alias("delivered")).select("delivered", "delivered.*")
    checked = with_broken_rules(normalize(once), read_table(spark, data_dir, "consistency_rules"))
    reasons = [F.when(wrong, F.lit(name)) for name, wrong in screening_reasons().items()]
    broken = F.transform("broken_rules.rule_id", lambda i: F.concat(F.lit("rule:"), i.cast("string")))
    found = F.array_sort(F.array_distinct(F.array_compact(F.concat(F.array(*reasons), broken))))
    listed = F.when(F.col("change_type") == "upsert", found).otherwise(F.array().cast("array<string>"))
    screened = checked.select("delivered.*", listed.alias("reasons")).withColumn("accepted", F.size("reasons") == 0)
    path = output_path(spark, out_dir, "screened_updates")
    return write_table(screened, path, partition_by=["accepted"]).select("update_id", KEY, "accepted", "reasons")
