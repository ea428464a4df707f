"""Files whose columns are renamed or reordered, and jobs that run twice. All rows are made up."""

import pytest

from tabspark.operators.profiling import approx_distinct_counts
from tabspark.plans import audit
from tabspark.sources.tables import read_csv, read_table


def test_a_renamed_column_is_an_error(spark, tmp_path, sf_dir):
    rows = read_table(spark, sf_dir, "subscriber_records").limit(5).withColumnRenamed("Contract", "Agreement")
    rows.write.parquet(str(tmp_path / "subscriber_records.parquet"))
    with pytest.raises(ValueError, match="Contract"):
        read_table(spark, str(tmp_path), "subscriber_records")
    assert "Agreement" in {r.column_name for r in audit.select_columns(spark, str(tmp_path)).collect()}


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text('b,a\n1,"x, ""y""\nz"\nNA,\n')
    assert [tuple(r) for r in read_csv(spark, str(path), spark.createDataFrame([], "a string, b int").schema).collect()] == [('x, "y"\nz', 1), (None, None)]
    with pytest.raises(ValueError, match="c"):
        read_csv(spark, str(path), spark.createDataFrame([], "a string, c int").schema)


def test_empty_strings_count_as_a_value(spark):
    rows = spark.createDataFrame([("a",), ("b",), ("",), (None,)], "t string")
    assert approx_distinct_counts(rows, ["t"]).first().approx_distinct == 3


def test_a_job_can_write_into_one_folder_twice(spark, tmp_path, sf_dir):
    first, second = (audit.ingest_subscriber_file(spark, sf_dir, str(tmp_path)).count() for _ in range(2))
    assert first == second > 0
