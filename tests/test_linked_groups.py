"""Components and splits of linked rows, against a union-find over the same rows."""

from collections import Counter, defaultdict

import pytest

from tabspark.operators import components
from tabspark.operators.components import connected_components, linked_groups
from tabspark.plans import modelling
from tabspark.spec import PLACEHOLDER_ID
from tests.compare import duckdb_rows


def _components(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_components_of_text_and_numbers(spark):
    links = [(i, i + 1) for i in range(40, 70)] + [(100, i) for i in range(101, 180)] + [(3, 3)]
    found = dict(connected_components(spark.createDataFrame([*links, (1, None)], "a long, b long")).collect())
    assert found == {k: v for k, v in _components(links).items() if k != 3}
    words = [("b", "a"), ("c", "b"), ("x", "y")]
    assert dict(connected_components(spark.createDataFrame(words, "a string, b string")).collect()) == _components(words)


def test_rows_linked_through_others(spark):
    rows = [(1, "a1", "p1"), (2, "a2", "p1"), (3, "a2", "p2"), (4, "a3", None), (5, "a3", None), (6, "a4", "p4")]
    df = spark.createDataFrame(rows, "n int, attributes string, person string")
    groups = defaultdict(set)
    for r in linked_groups(df, "attributes", "person").collect():
        groups[r.group_id].add(r.n)
    assert sorted(map(sorted, groups.values())) == [[1, 2, 3], [4, 5], [6]]


def test_rows_that_stand_alone_make_no_links(spark, monkeypatch):
    links = []
    monkeypatch.setattr(components, "connected_components", lambda df: links.extend(df.collect()) or connected_components(df))
    rows = [(f"a{i}", f"p{i}") for i in range(50)] + [("a7", "p8"), ("a9", None)]
    groups = linked_groups(spark.createDataFrame(rows, "attributes string, person string"), "attributes", "person").collect()
    assert len(groups) == 52 and len({r.group_id for r in groups}) == 49
    assert {v for link in links for v in link} == {"a7", "a8"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nobody_stands_in_two_splits(spark, data_root, folder):
    data_dir = str(data_root / folder)
    result = modelling.split_by_subscriber(spark, data_dir)
    rows = result.collect()
    names, stored = duckdb_rows(data_dir, "SELECT * FROM subscriber_records")
    assert result.columns == [*names, "group_id", "split"]
    assert len(rows) == modelling.eligible(spark, data_dir).count()
    plain = lambda v: v.strip() if isinstance(v, str) else None if v != v else v
    attributes = [tuple(map(plain, r[1:-2])) for r in rows]
    links = [(("a", repr(a)), ("p", r.customerID) if r.customerID != PLACEHOLDER_ID else ("a", repr(a))) for r, a in zip(rows, attributes)]
    found = _components(links)
    pairs = {(found[a], r.group_id) for (a, _), r in zip(links, rows)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
    assert len({(r.group_id, r.split) for r in rows}) == len(pairs)
    most = max(Counter(r.group_id for r in rows).values())
    sizes = Counter(r.split for r in rows)
    for split, share in (("train", 0.6), ("val", 0.2), ("test", 0.2)):
        assert abs(sizes[split] - share * len(rows)) <= 3 * most
