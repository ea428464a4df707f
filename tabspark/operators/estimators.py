"""``pyspark.ml`` estimators over the feature encoding and the churn network, so both can
sit in a ``Pipeline`` and be saved and loaded with the usual ``write()`` / ``load()``."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.operators import features, metrics, training
from tabspark.operators.network import TrainConfig


class _EncoderParams(HasOutputCol):
    numericCols = Param(Params._dummy(), "numericCols", "columns scaled by mean and population deviation",
                        typeConverter=TypeConverters.toListString)
    binaryCols = Param(Params._dummy(), "binaryCols", "0/1 columns passed through", typeConverter=TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "columns one-hot encoded",
                            typeConverter=TypeConverters.toListString)

    def __init__(self):
        super().__init__()
        self._setDefault(outputCol="features", numericCols=[], binaryCols=[], categoricalCols=[])


class FeatureEncoder(Estimator, _EncoderParams, MLWritable, MLReadable):
    """Fits the scaling statistics and one-hot vocabularies on a cleaned table."""

    def __init__(self, numericCols=None, binaryCols=None, categoricalCols=None, outputCol="features"):
        super().__init__()
        self._set(**{k: v for k, v in dict(numericCols=numericCols, binaryCols=binaryCols,
                                            categoricalCols=categoricalCols, outputCol=outputCol).items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "FeatureEncoderModel":
        stats = features.fit_standardizer(dataset, self.getOrDefault("numericCols"))
        vocab = features.fit_vocabularies(dataset, self.getOrDefault("categoricalCols"))
        state = features.EncoderState(tuple((c, m, s) for c, m, s, _ in stats), tuple(self.getOrDefault("binaryCols")), tuple(vocab))
        return self._copyValues(FeatureEncoderModel(state))

    def write(self) -> MLWriter:
        return DefaultParamsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return DefaultParamsReader(cls)


class FeatureEncoderModel(Model, _EncoderParams, MLWritable, MLReadable):
    """Adds the float feature array; values outside a vocabulary encode as zeros."""

    def __init__(self, state: features.EncoderState | None = None):
        super().__init__()
        self.state = state

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return features.encode(dataset, self.state, self.getOrDefault("outputCol"))

    def write(self) -> MLWriter:
        return _StateWriter(self, lambda inst, spark, path: features.save_encoder(inst.state, spark, f"{path}/slots"))

    @classmethod
    def read(cls) -> MLReader:
        return _StateReader(cls, lambda spark, path: features.load_encoder(spark, f"{path}/slots"))


class _NetParams(HasFeaturesCol, HasLabelCol):
    splitCol = Param(Params._dummy(), "splitCol", "column naming each row's split", typeConverter=TypeConverters.toString)
    maxEpochs = Param(Params._dummy(), "maxEpochs", "epoch budget", typeConverter=TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of initial weights, dropout and batch order", typeConverter=TypeConverters.toInt)
    partitions = Param(Params._dummy(), "partitions", "parts that learn side by side (0: one for each core)", typeConverter=TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", splitCol="split", maxEpochs=100, seed=42,
                         partitions=0)


class ChurnNetClassifier(Estimator, _NetParams, MLWritable, MLReadable):
    """Trains the network on the ``train`` rows, stopping on the AUC of the ``val`` rows;
    the positive class weight is negatives / positives of the training rows."""

    def __init__(self, maxEpochs: int = 100, seed: int = 42, partitions: int = 0, splitCol: str = "split"):
        super().__init__()
        self._set(maxEpochs=maxEpochs, seed=seed, partitions=partitions, splitCol=splitCol)

    def _fit(self, dataset: DataFrame) -> "ChurnNetModel":
        rows = dataset.select(
            F.col(self.getOrDefault("featuresCol")).alias("features"),
            F.col(self.getOrDefault("labelCol")).alias("label"),
            F.col(self.getOrDefault("splitCol")).alias("_split"),
        )
        train = rows.where(F.col("_split") == "train").drop("_split")
        val = rows.where(F.col("_split") == "val").drop("_split")
        weights = metrics.positive_class_weight(
            train.select(F.lit(0).alias("_g"), F.col("label").cast("int").alias("label")), ["_g"]
        ).collect()
        if not weights or weights[0].pos_weight is None:
            raise ValueError("the training rows have no positive label")
        config = TrainConfig(max_epochs=self.getOrDefault("maxEpochs"), seed=self.getOrDefault("seed"),
                             partitions=self.getOrDefault("partitions") or None)
        fit = training.fit_classifier(train, val, float(weights[0].pos_weight), config)
        model = self._copyValues(ChurnNetModel(fit.state))
        model.history = fit.history
        return model

    def write(self) -> MLWriter:
        return DefaultParamsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return DefaultParamsReader(cls)


class ChurnNetModel(Model, _NetParams, MLWritable, MLReadable):
    """Adds ``logit``, ``probability`` and ``prediction`` (probability at least 0.5)."""

    def __init__(self, state=None):
        super().__init__()
        self.state = state
        self.history: list[dict] = []

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return training.predict(training.score(dataset, self.state, self.getOrDefault("featuresCol")))

    def write(self) -> MLWriter:
        def save(inst, spark, path):
            training.save_model(spark, inst.state, f"{path}/network", {"input_dim": inst.state.input_dim, "dropout": 0.3})

        return _StateWriter(self, save)

    @classmethod
    def read(cls) -> MLReader:
        return _StateReader(cls, lambda spark, path: training.load_model(spark, f"{path}/network")[0])


class _StateWriter(MLWriter):
    """Saves the parameters as metadata and the fitted state as tables beside them."""

    def __init__(self, instance, save_state):
        super().__init__()
        self.instance = instance
        self.save_state = save_state

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        self.save_state(self.instance, self.sparkSession, path)


class _StateReader(MLReader):
    def __init__(self, cls, load_state):
        super().__init__()
        self.cls = cls
        self.load_state = load_state

    def load(self, path: str):
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        instance = self.cls(self.load_state(self.sparkSession, path))
        instance._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(instance, metadata)
        return instance
