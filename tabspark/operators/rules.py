"""Consistency rules kept as rows of a table: "if one column has this value, another must have that".

Records meet the rules of a column through a join on its value. Spark sends the rules to the records
when they are few and shuffles both when they are not, so any number of rules works, and no rule is
compiled into the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.functions.text import strip
from tabspark.operators.quality import as_text


def active_rules(rules: DataFrame) -> DataFrame:
    """The rules in force, their values without edge white space."""
    return rules.where("active").select("rule_id", "rule_name", "if_column", strip(F.col("if_value")).alias("if_value"), "then_column", strip(F.col("then_value")).alias("then_value"))


def with_broken_rules(df: DataFrame, rules: DataFrame, out: str = "broken_rules") -> DataFrame:
    """Add ``out``: an array of ``rule_id, if_value_seen, then_value_seen``, one entry for each active rule that the row breaks.

    Values are compared as text without edge white space. A null if-value triggers no rule; a null
    then-value breaks one. Rules about columns that ``df`` lacks are an error.
    """
    rules = active_rules(rules)
    named = rules.select(F.explode(F.array("if_column", "then_column")).alias("name")).distinct()
    missing = named.where(~F.col("name").isin(df.columns))
    columns = sorted(r.name for r in named.where(F.col("name").isin(df.columns)).collect())  # no more than df has
    unknown = missing.first()
    if unknown is not None:
        raise ValueError(f"a rule names the unknown column {unknown.name}")
    if not columns:
        return df.withColumn(out, F.array().cast("array<struct<rule_id:bigint,if_value_seen:string,then_value_seen:string>>"))
    triggers = sorted(r.if_column for r in rules.select("if_column").distinct().collect())
    seen = df.withColumn("_seen", F.create_map(*[part for c in columns for part in (F.lit(c), as_text(c))]))
    due = []
    for i, column in enumerate(triggers):
        then = F.collect_list(F.struct("rule_id", "if_value", "then_column", "then_value")).alias(f"_rules{i}")
        of_value = rules.where(F.col("if_column") == column).groupBy(F.col("if_value").alias(f"_if{i}")).agg(then)
        seen = seen.join(of_value, F.col("_seen")[column] == F.col(f"_if{i}"), "left")
        due.append(F.coalesce(f"_rules{i}", F.array()))
    broken = F.filter(F.concat(*due), lambda r: ~F.col("_seen")[r["then_column"]].eqNullSafe(r["then_value"]))
    told = F.transform(broken, lambda r: F.struct(r["rule_id"].alias("rule_id"), r["if_value"].alias("if_value_seen"), F.col("_seen")[r["then_column"]].alias("then_value_seen")))
    return seen.select(*df.columns, told.alias(out))


def table_rule_violations(df: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per active rule: ``rule_id``, ``rule_name`` and the rows breaking it."""
    broken = with_broken_rules(df, rules).select(F.explode("broken_rules.rule_id").alias("rule_id"))
    counts = broken.groupBy("rule_id").agg(F.count("*").alias("n"))
    return active_rules(rules).join(counts, "rule_id", "left").select("rule_id", "rule_name", F.coalesce("n", F.lit(0)).alias("violations"))


def rule_violation_rows(df: DataFrame, key: str, rules: DataFrame) -> DataFrame:
    """One row per (row, broken rule) with the values seen."""
    return with_broken_rules(df, rules).select(key, F.inline("broken_rules"))
