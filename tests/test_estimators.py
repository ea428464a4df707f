"""The encoder and the network as pyspark.ml stages: pipeline fit, transform, save, load."""

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from tabspark.operators import features
from tabspark.operators.estimators import ChurnNetClassifier, FeatureEncoder, FeatureEncoderModel
from tabspark.plans import modelling
from tabspark.spec import SUBSCRIBERS


def test_encoder_stage_matches_operator_and_survives_save(spark, data_root, tmp_path):
    rows = modelling.eligible(spark, str(data_root / "odd"))
    stage = FeatureEncoder(list(SUBSCRIBERS.numeric), list(SUBSCRIBERS.binary), list(SUBSCRIBERS.categorical))
    model = stage.fit(rows)
    direct = features.encode(rows, features.fit_encoder(rows, SUBSCRIBERS))

    def key(df):
        return sorted(map(repr, df.select("customerID", "features").collect()))

    assert key(model.transform(rows)) == key(direct)
    path = str(tmp_path / "encoder")
    model.write().overwrite().save(path)
    assert key(FeatureEncoderModel.load(path).transform(rows)) == key(direct)


def test_pipeline_of_encoder_and_network(spark, tmp_path):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(500):
        y = int(rng.random() < 0.3)
        rows.append((i, float(rng.normal() + 1.2 * y), "a" if (y and rng.random() < 0.7) else "b", y, "train" if i < 350 else "val"))
    df = spark.createDataFrame(rows, "id int, x double, c string, label int, split string")
    pipeline = Pipeline(stages=[FeatureEncoder(["x"], [], ["c"]), ChurnNetClassifier(maxEpochs=3, partitions=3)])
    model = pipeline.fit(df)
    scored = model.transform(df)
    assert {"logit", "probability", "prediction"} <= set(scored.columns)
    path = str(tmp_path / "pipeline")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path).transform(df)
    a = {r.id: r.logit for r in scored.collect()}
    b = {r.id: r.logit for r in again.collect()}
    assert all(abs(a[i] - b[i]) < 1e-4 for i in a)
    assert scored.where(F.col("prediction").isNull()).count() == 0
