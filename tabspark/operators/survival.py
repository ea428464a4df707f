"""How long customers stay: the Kaplan-Meier estimate from counts per duration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def retention(df: DataFrame, groups: Sequence[str], duration: str, left: Column) -> DataFrame:
    """Per group and duration: ``at_risk`` (rows that lasted at least so long), ``churned`` (those that then
    left) and ``retained``, the estimated share still there afterwards.

    Rows that have not left count as long as they have lasted. The table is reduced to a row for each
    duration before the running sums, so a window holds at most the distinct durations of a group.
    """
    counts = df.groupBy(*groups, duration).agg(F.count("*").alias("_rows"), F.count_if(left).alias("churned"))
    whole = Window.partitionBy(*groups)
    risk = counts.withColumn("at_risk", F.sum("_rows").over(whole.orderBy(F.desc(duration))))
    stays = F.sum(F.log1p(-F.col("churned") / F.col("at_risk"))).over(whole.orderBy(duration))
    # Everyone at risk can leave only at a group's last duration, where the logarithm does not exist.
    retained = F.when(F.col("churned") == F.col("at_risk"), 0.0).otherwise(F.exp(stays))
    return risk.select(*groups, duration, "at_risk", "churned", retained.alias("retained"))
