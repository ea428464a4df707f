"""Dated metrics files: a second export replaces a run's entry and leaves other files alone."""

import json
from pathlib import Path

from tabspark.sources.metrics_files import export_metrics, read_metrics

SCHEMA = "run string, file string, auc double"


def test_export_replaces_entries(spark, tmp_path):
    folder = str(tmp_path / "metrics")

    def export(*rows):
        return sorted(map(tuple, export_metrics(spark.createDataFrame(rows, SCHEMA), folder, "run", "file").collect()))

    def content(name):
        return sorted(map(tuple, read_metrics(spark, folder, name, SCHEMA).collect()))

    first = [("a", "m_1.json", 0.5), ("b", "m_1.json", None), ("c", "m_2.json", 0.7)]
    assert export(*first) == first
    files = sorted(Path(folder).rglob("*"))
    assert export(*first) == first and sorted(Path(folder).rglob("*")) == files
    assert export(("a", "m_1.json", 0.6)) == [("a", "m_1.json", 0.6)]
    assert content("m_1.json") == [("a", "m_1.json", 0.6), ("b", "m_1.json", None)] and content("m_2.json") == [first[2]]
    lines = [json.loads(line) for path in Path(folder, "m_2.json").rglob("part-*.json") for line in path.read_text().splitlines()]
    assert lines == [{"run": "c", "file": "m_2.json", "auc": 0.7}]
    assert export() == []
