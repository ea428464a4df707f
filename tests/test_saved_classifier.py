"""Jobs that reuse the saved classifier: explanations of its scores, and retraining with outcomes."""

import numpy as np
import pytest

from tabspark.operators import features


def test_thousands_of_categories(spark):
    names = tuple(sorted(f"c{i}" for i in range(5000)))
    state = features.EncoderState((("x", 1.0, 2.0),), (), (("c", names), ("d", ("nan", "u"))))
    df = spark.createDataFrame([(3.0, names[0], None), (1.0, names[-1], "u"), (1.0, "new", "v"), (None, "c1", "u")], "x double, c string, d string")
    got = [r.features for r in features.encode(df, state).collect()]
    assert [np.flatnonzero(v).tolist() for v in got[:3]] == [[0, 1, 5001], [5000, 5002], []] and got[3] is None
    assert [len(v) for v in got[:3]] == [5003] * 3
