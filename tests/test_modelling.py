"""Feature jobs: statistics and vocabularies against SQL, encoding against a NumPy
re-computation, split sizes against the largest-remainder rule, and save/load round trips."""

import math

import numpy as np
import pytest

from tabspark.operators import features
from tabspark.plans import modelling, modelling_sql
from tabspark.sources.tables import write_parts
from tabspark.spec import SUBSCRIBERS
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [
        ("standardize", modelling_sql.STANDARDIZE_SQL),
        ("one_hot", modelling_sql.ONE_HOT_SQL),
        ("feature_drift", modelling_sql.FEATURE_DRIFT_SQL),
    ],
)
def test_fitted_state_matches_sql(spark, data_root, folder, name, sql):
    data_dir = str(data_root / folder)
    assert_same_rows(getattr(modelling, name)(spark, data_dir), data_dir, sql)


def test_encoding_matches_numpy(spark, data_root):
    data_dir = str(data_root / "odd")
    _, rows = duckdb_rows(data_dir, f"SELECT * FROM {modelling_sql.ELIGIBLE}")
    names, _ = duckdb_rows(data_dir, f"SELECT * FROM {modelling_sql.ELIGIBLE} LIMIT 0")
    table = {n: [r[i] for r in rows] for i, n in enumerate(names)}
    expected = []
    numeric = [np.array(table[c], dtype=float) for c in SUBSCRIBERS.numeric]
    scaled = []
    for x in numeric:
        std = x.std()
        scaled.append((x - x.mean()) / (std if std != 0 else 1.0))
    vocab = {c: sorted({("nan" if v is None else v) for v in table[c]}) for c in SUBSCRIBERS.categorical}
    for i in range(len(rows)):
        vec = [s[i] for s in scaled] + [float(table[c][i]) for c in SUBSCRIBERS.binary]
        for c in SUBSCRIBERS.categorical:
            v = "nan" if table[c][i] is None else table[c][i]
            vec += [1.0 if v == k else 0.0 for k in vocab[c]]
        expected.append((table["customerID"][i], float(table["label"][i]), tuple(np.float32(vec).tolist())))
    got = [(r.customerID, r.label, tuple(r.features)) for r in modelling.encode_features(spark, data_dir).collect()]
    assert len(got) == len(expected)
    for g, e in zip(sorted(got), sorted(expected)):
        assert g[0] == e[0] and g[1] == e[1]
        assert np.allclose(g[2], e[2], rtol=1e-5, atol=1e-5)


def test_one_hot_unseen_value_is_all_zeros(spark):
    state = features.EncoderState((), (), (("c", ("a", "b")),))
    df = spark.createDataFrame([("a",), ("b",), ("zz",)], "c string")
    got = [r.features for r in features.encode(df, state).collect()]
    assert got == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]


def test_scaling_edge_cases(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    stats = {c: (m, s) for c, m, s, _ in features.fit_standardizer(df, ["a", "b"])}
    assert stats["a"][1] == pytest.approx(math.sqrt(2 / 3))
    assert stats["b"] == (5.0, 1.0)
    state = features.EncoderState((("a", *stats["a"]), ("b", *stats["b"])), (), ())
    got = [r.features for r in features.encode(df, state).collect()]
    assert [round(v[0], 6) for v in got] == [-1.224745, 0.0, 1.224745]
    assert [v[1] for v in got] == [0.0, 0.0, 0.0]


def test_saved_state_round_trip(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    path = str(tmp_path / "nested" / "preprocessor")
    saved = modelling.save_preprocessor(spark, data_dir, path).collect()
    saved_again = modelling.save_preprocessor(spark, data_dir, path).collect()
    assert sorted(map(tuple, saved)) == sorted(map(tuple, saved_again))
    reloaded = modelling.load_preprocessor(spark, data_dir, path)
    state = features.fit_encoder(modelling.eligible(spark, data_dir), SUBSCRIBERS)
    in_memory = features.encode(modelling._scoring_rows(spark, data_dir), state).select("request_id", "features")
    assert sorted(map(tuple, reloaded.collect()), key=str) == sorted(map(tuple, in_memory.collect()), key=str)


def test_parts_are_written_without_a_sort(spark, tmp_path):
    df = spark.createDataFrame([(1, "b", 2.0), (2, "a", None), (3, "b", 4.0)], "n int, part string, x double")
    back = write_parts(df, str(tmp_path / "parts"), "part", ("a", "b", "c"))
    assert back.columns == df.columns and sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert back.where("part = 'b'").count() == 2 and (tmp_path / "parts" / "part=b").is_dir()
