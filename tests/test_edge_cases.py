"""Hand-computed edge cases of the cleaning, quality and profiling operators."""

import pytest
from pyspark.sql import functions as F

from tabspark.functions.numeric import round_half_even
from tabspark.functions.text import is_blank, parse_number, strip
from tabspark import session
from tabspark.operators import cleaning, profiling, quality
from tabspark.sources.tables import read_csv
from tabspark.spec import SUBSCRIBER_SCHEMA, SUBSCRIBERS, Rule


def test_strip_removes_unicode_white_space(spark):
    df = spark.createDataFrame([("\t a b 　",), (" x\n",), (None,), (" \t ",)], "s string")
    assert [r.t for r in df.select(strip("s").alias("t")).collect()] == ["a b", "x", None, ""]


def test_number_parsing_is_strict(spark):
    texts = ["1e3", ".5", "+2", "1d", "1_0", "1,5", "nan", " ", "-Infinity", " 4.25\t", "5.", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.v for r in df.select(parse_number("s").alias("v")).collect()]
    assert got[:8] == [1000.0, 0.5, 2.0, None, None, None, None, None]
    assert got[8] == float("-inf") and got[9] == 4.25 and got[10] == 5.0 and got[11] is None


def test_blank_is_not_missing(spark):
    df = spark.createDataFrame([(" ",), ("",), (None,), ("junk",), ("4.5",)], "s string")
    row = df.agg(F.count_if(is_blank("s")).alias("blank"), F.count_if(parse_number("s").isNull()).alias("missing")).collect()[0]
    assert (row.blank, row.missing) == (2, 4)


def test_rule_with_null_then_value_is_broken(spark):
    df = spark.createDataFrame([("No", None), ("No", "No phone service"), (None, "Yes"), ("Yes", "No phone service")], "a string, b string")
    rule = Rule("phone", "a", "No", "b", "No phone service")
    assert quality.rule_violations(df, rule, "n").collect()[0].n == 1


def test_duplicates_treat_null_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, 3)], "a int, b int")
    assert quality.duplicate_rows(df).collect()[0].duplicate_rows == 2
    assert quality.duplicate_rows(df.where("a > 5")).collect()[0].duplicate_rows == 0


def test_rare_threshold_is_strict(spark):
    hundred = spark.createDataFrame([("x" if i == 0 else "y",) for i in range(100)], "c string")
    assert profiling.rare_categories(hundred, ["c"]).count() == 0
    hundred_one = spark.createDataFrame([("x" if i == 0 else "y",) for i in range(101)], "c string")
    rows = profiling.rare_categories(hundred_one, ["c"]).collect()
    assert [(r.category, r.share) for r in rows] == [("x", 0.0099)]


def test_cardinality_gate_counts_null_as_a_value(spark):
    twenty = [(str(i),) for i in range(20)]
    df = spark.createDataFrame(twenty + twenty, "c string")
    assert profiling.low_cardinality_columns(df).collect()[0].distinct_values == 20
    with_null = spark.createDataFrame(twenty + [(None,)], "c string")
    assert profiling.low_cardinality_columns(with_null).count() == 0


def test_rounding_is_half_even_on_the_scaled_value(spark):
    df = spark.createDataFrame([(1 / 32,), (1 / 160,)], "x double")
    assert [r.r for r in df.select(round_half_even("x", 4).alias("r")).collect()] == [0.0312, 0.0062]


def test_group_without_positives(spark):
    df = spark.createDataFrame([("a", "No"), ("a", "No"), ("b", "Yes"), ("b", "No")], "g string, y string")
    assert {r.category for r in profiling.positive_profile(df, ["g"], "y", "Yes").collect()} == {"b"}
    rates = {r.g: r.churn_rate for r in profiling.rate_by_group(df, "g", "y", "Yes").collect()}
    assert rates == {"a": 0.0, "b": 0.5}


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "v double")
    assert [r["count"] for r in profiling.histogram(df, "v", 2).collect()] == [2, 3]
    const = profiling.histogram(spark.createDataFrame([(1.0,), (1.0,)], "v double"), "v", 2).collect()
    assert (const[0].lower, const[-1].upper, [r["count"] for r in const]) == (0.5, 1.5, [0, 2])


def test_histogram_counts_sum_to_values(spark, data_root):
    from tabspark.plans import audit

    data_dir = str(data_root / "odd")
    hist = audit.histogram(spark, data_dir).collect()
    values = audit.subscribers(spark, data_dir).where(F.col("MonthlyCharges").isNotNull() & ~F.isnan("MonthlyCharges")).count()
    assert sum(r["count"] for r in hist) == values and len(hist) == 30


def test_csv_reader_turns_missing_tokens_into_null(spark, tmp_path):
    # Made-up subscriber rows for the test, with missing-value tokens and junk numbers.
    header = ",".join(f.name for f in SUBSCRIBER_SCHEMA.fields)
    line1 = "C1,Male,0,Yes,No,NA,Yes,No,DSL,No,No,No,No,No,No,One year,Yes,Mailed check,20.5, ,No"
    line2 = "C2,NA,1,No,No,12,No,No phone service,No,No internet service,No internet service,No internet service,No internet service,No internet service,No internet service,Two year,No,Electronic check,junk,100.5,Yes"
    path = tmp_path / "subscribers.csv"
    path.write_text("\n".join([header, line1, line2]) + "\n")
    rows = {r.customerID: r for r in read_csv(spark, str(path), SUBSCRIBER_SCHEMA).collect()}
    assert rows["C1"].tenure is None and rows["C1"].TotalCharges == " " and rows["C1"].MonthlyCharges == 20.5
    assert rows["C2"].gender is None and rows["C2"].MonthlyCharges is None and rows["C2"].tenure == 12


@pytest.mark.parametrize("value,expected", [(1000.0, 1.0), (-1000.0, 0.0), (0.0, 0.5)])
def test_sigmoid_does_not_overflow(spark, value, expected):
    from tabspark.functions.numeric import sigmoid

    assert spark.range(1).select(sigmoid(F.lit(value)).alias("p")).collect()[0].p == expected


def test_csv_reader_infers_types_without_a_schema(spark, tmp_path):
    # Made-up rows for the test.
    path = tmp_path / "small.csv"
    path.write_text("id,amount,note\n1,2.5,a\n2,NA,b\n3,4.0,NA\n")
    df = read_csv(spark, str(path))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "double", "string"]
    assert [tuple(r) for r in df.orderBy("id").collect()] == [(1, 2.5, "a"), (2, None, "b"), (3, 4.0, None)]


def test_drift_by_hand(spark):
    import math

    from tabspark.operators import drift

    baseline = spark.createDataFrame([(1.0, "a"), (3.0, "b")], "x double, c string")
    new = spark.createDataFrame([(4.0, "a"), (4.0, "a")], "x double, c string")
    rows = {r.feature: r for r in drift.feature_drift(baseline, new, ["x"], ["c"]).collect()}
    assert rows["x"].mean_shift == pytest.approx((4.0 - 2.0) / 1.0)
    e = drift.SMOOTHING
    expected = 0.5 * math.log((1 + e) / (0.5 + e)) + (-0.5) * math.log(e / (0.5 + e))
    assert rows["c"].psi == pytest.approx(expected)
    assert (rows["c"].baseline_rows, rows["c"].new_rows) == (2, 2)


def test_version_differences_by_hand(spark):
    df = spark.createDataFrame(
        [("k1", "a", 1), ("k1", "a", 1), ("k1", "b", 1), ("k2", "a", 2), ("k3", None, 3), ("k3", "x", 3)],
        "id string, c string, n int",
    )
    got = {(r.id, r.column_name): (r.versions, r.distinct_values) for r in quality.version_differences(df, "id").collect()}
    assert got == {("k1", "c"): (2, 2), ("k3", "c"): (2, 2)}


def test_duplicates_are_grouped_by_hashes_that_tell_nulls_apart(spark, capsys):
    rows = [("k", None, "a", 0.0), ("k", "a", None, 0.0), ("k", "a", None, -0.0), ("j", None, "a", 0.0), ("j", None, None, None)]
    df = spark.createDataFrame(rows, "id string, x string, y string, z double")
    assert quality.duplicate_rows(df).first().duplicate_rows == 1
    assert quality.duplicates_ignoring_key(df, "id").first()[0] == 2
    assert sorted(map(tuple, quality.duplicate_id_report(df, "id").collect())) == [("j", 2, 2), ("k", 3, 2)]
    quality.duplicate_rows(df).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning" in line]
    assert shuffles and all("_hash1" in line and "x#" not in line for line in shuffles)


def test_more_rows_make_more_tasks_of_the_quality_summary(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes")
    grouped, inside, before = quality.grouped_copies, [], [spark.conf.get(n) for n in names]

    def watched(df, cols):
        inside.append([spark.conf.get(n) for n in names])
        return grouped(df, cols)

    monkeypatch.setattr(quality, "grouped_copies", watched)
    rows = spark.range(200).select(*[(F.col("id") % 150).cast(f.dataType).alias(f.name) for f in SUBSCRIBER_SCHEMA.fields])
    summary = quality.quality_summary(cleaning.prepare_audit(rows, SUBSCRIBERS), SUBSCRIBERS, rows.columns)
    values = {r.metric: r.value for r in summary.collect()}
    assert values["rows"] == 200 and values["duplicate_rows"] == 50
    assert inside == [["20", session.TASK_BYTES, session.TASK_BYTES]]
    assert [spark.conf.get(n) for n in names] == before
