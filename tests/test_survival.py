"""Retention by hand, with a group that nobody has left and one that everybody leaves."""

import pytest
from pyspark.sql import functions as F

from tabspark.operators.survival import retention


def test_retention_by_hand(spark):
    rows = [("a", 1, "Yes"), ("a", 1, "No"), ("a", 2, "Yes"), ("a", 2, "Yes"), ("a", 5, "No"), ("b", 0, "No"), ("b", 7, "No"), (None, 3, "Yes"), (None, 3, "Yes")]
    df = spark.createDataFrame(rows, "g string, months int, left string").repartition(5)
    got = {(r.g, r.months): (r.at_risk, r.churned, r.retained) for r in retention(df, ["g"], "months", F.col("left") == "Yes").collect()}
    assert got == {
        ("a", 1): (5, 1, pytest.approx(0.8)), ("a", 2): (3, 2, pytest.approx(0.8 / 3)), ("a", 5): (1, 0, pytest.approx(0.8 / 3)),
        ("b", 0): (2, 0, 1.0), ("b", 7): (1, 0, 1.0), (None, 3): (2, 2, 0.0)}
    assert retention(df.limit(0), ["g"], "months", F.col("left") == "Yes").count() == 0
