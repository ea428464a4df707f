"""Dated files of metrics: JSON lines, one object for each model run.

``metrics_20260930.json`` is a folder of versions. An export that changes anything writes the file's
whole content as a new version; readers take the latest one. Files of other dates are not touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.session import latest_version, new_version


def read_metrics(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """The present content of a metrics file; empty if there is none."""
    version = latest_version(spark, f"{folder}/{name}")
    return spark.read.schema(schema).json(version) if version else spark.createDataFrame([], schema)


def export_metrics(metrics: DataFrame, folder: str, key: str, file_column: str) -> DataFrame:
    """Write each row into the file that ``file_column`` names, in place of the row with the same ``key``.

    Returns the exported rows as read back. Only the names of the files, one for each date, reach Spark's driver.
    """
    spark, read_back = metrics.sparkSession, []
    for name in [r[0] for r in metrics.select(file_column).distinct().orderBy(file_column).collect()]:
        new = metrics.where(F.col(file_column) == name)
        old = read_metrics(spark, folder, name, metrics.schema)
        if not new.exceptAll(old).isEmpty():
            content = old.join(new.select(key), key, "left_anti").select(*metrics.columns).unionByName(new)
            content.coalesce(1).write.json(new_version(f"{folder}/{name}"), ignoreNullFields=False)
        read_back.append(read_metrics(spark, folder, name, metrics.schema).join(new.select(key), key, "left_semi"))
    result = spark.createDataFrame([], metrics.schema)
    for rows in read_back:
        result = result.unionByName(rows)
    return result
