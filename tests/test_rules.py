"""Consistency rules read as rows."""

import pytest

from tabspark.operators.rules import rule_violation_rows, table_rule_violations, with_broken_rules

RULE = "rule_id long, rule_name string, if_column string, if_value string, then_column string, then_value string, active boolean"


def test_thousands_of_rules(spark):
    rows = spark.createDataFrame([(i, f" v{i}", i % 5 if i % 3 else None) for i in range(50)], "id int, kind string, level int")
    rules = spark.createDataFrame([(k, f"r{k}", "kind", f"v{k % 50} ", "level", str(k % 5), k % 2 == 0) for k in range(5000)], RULE)
    got = {r.rule_id: r.violations for r in table_rule_violations(rows, rules).collect()}
    assert got == {k: int((k % 50) % 3 == 0) for k in range(0, 5000, 2)}
    seen = rule_violation_rows(rows, "id", rules.where("rule_id = 6")).collect()
    assert [tuple(r) for r in seen] == [(6, 6, "v6", None)]


def test_no_rules_and_unknown_columns(spark):
    rows = spark.createDataFrame([(1, "a")], "id int, kind string")
    none = spark.createDataFrame([], RULE)
    assert with_broken_rules(rows, none).first().broken_rules == []
    with pytest.raises(ValueError, match="unknown column height"):
        with_broken_rules(rows, spark.createDataFrame([(1, "r", "kind", "a", "height", "2", True)], RULE))
