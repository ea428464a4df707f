"""Feature encoding: standardised numbers, 0/1 binaries and one-hot blocks in one float array.

Fitting aggregates the training rows (means and population deviations in one pass, the
vocabularies as a distinct over long format); the fitted state is a small table of
feature slots, checked against a size limit, that is kept on the driver and compiled into
one projection. Encoding is therefore a narrow map with no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.operators.reshape import to_long
from tabspark.session import latest_version, new_version
from tabspark.spec import TableSpec

# Text that stands for a missing category, giving nulls a slot of their own.
MISSING_CATEGORY = "nan"
MAX_VOCABULARY = 100_000

SLOT_SCHEMA = "slot int, block string, feature string, category string, mean double, scale double"


@dataclass(frozen=True)
class EncoderState:
    """Fitted statistics: (feature, mean, scale) per number, binary names, vocabularies."""

    numeric: tuple[tuple[str, float, float], ...]
    binary: tuple[str, ...]
    onehot: tuple[tuple[str, tuple[str, ...]], ...]

    @property
    def size(self) -> int:
        return len(self.numeric) + len(self.binary) + sum(len(v) for _, v in self.onehot)

    def slots(self) -> list[tuple]:
        rows: list[tuple] = []
        for name, mean, scale in self.numeric:
            rows.append((len(rows), "numeric", name, None, mean, scale))
        for name in self.binary:
            rows.append((len(rows), "binary", name, None, None, None))
        for name, vocabulary in self.onehot:
            for category in vocabulary:
                rows.append((len(rows), "onehot", name, category, None, None))
        return rows

    def slot_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.slots(), SLOT_SCHEMA)

    @staticmethod
    def from_slots(rows: Sequence) -> "EncoderState":
        rows = sorted(rows, key=lambda r: r[0])
        numeric = tuple((r[2], float(r[4]), float(r[5])) for r in rows if r[1] == "numeric")
        binary = tuple(r[2] for r in rows if r[1] == "binary")
        onehot: dict[str, list[str]] = {}
        for r in rows:
            if r[1] == "onehot":
                onehot.setdefault(r[2], []).append(r[3])
        return EncoderState(numeric, binary, tuple((k, tuple(v)) for k, v in onehot.items()))


def fit_standardizer(df: DataFrame, cols: Sequence[str]) -> list[tuple[str, float, float, int]]:
    """(column, mean, population std or 1.0 when it is 0, rows) for each column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}")]
    row = df.agg(*aggs).collect()[0]
    out = []
    for i, c in enumerate(cols):
        mean = row[f"m{i}"]
        std = row[f"s{i}"]
        scale = 1.0 if std is None or std == 0.0 else float(std)
        out.append((c, None if mean is None else float(mean), scale, int(row["_rows"])))
    return out


def fit_vocabularies(df: DataFrame, cols: Sequence[str]) -> list[tuple[str, tuple[str, ...]]]:
    """Sorted distinct values (null as ``nan``) of each column, in code-point order."""
    long = to_long(df, cols).select("feature", F.coalesce(F.col("category"), F.lit(MISSING_CATEGORY)).alias("category"))
    distinct = long.distinct().limit(MAX_VOCABULARY + 1).collect()
    if len(distinct) > MAX_VOCABULARY:
        raise ValueError(f"one-hot vocabularies exceed {MAX_VOCABULARY} categories")
    by_feature: dict[str, list[str]] = {c: [] for c in cols}
    for r in distinct:
        by_feature[r.feature].append(r.category)
    return [(c, tuple(sorted(by_feature[c]))) for c in cols]


def fit_encoder(df: DataFrame, spec: TableSpec, categories: DataFrame | None = None) -> EncoderState:
    """Fit on a cleaned table of eligible rows: number statistics and vocabularies.

    ``categories`` holds the same rows with their categorical columns, where ``df`` has only the numbers.
    """
    stats = fit_standardizer(df, spec.numeric)
    vocab = fit_vocabularies(df if categories is None else categories, spec.categorical)
    return EncoderState(tuple((c, m, s) for c, m, s, _ in stats), tuple(spec.binary), tuple(vocab))


def feature_vector(state: EncoderState) -> Column:
    """The float feature array of a cleaned row; null when a number or binary is null.

    A category is looked up once in its column's vocabulary, and its block is a piece of one array of
    zeros around a one, so the expression does not grow with the number of categories.
    """
    parts: list[Column] = []
    blocks: list[Column] = []
    required = F.lit(True)
    for name, mean, scale in state.numeric:
        parts.append(((F.col(name) - F.lit(mean)) / F.lit(scale)).cast("float"))
        required = required & F.col(name).isNotNull()
    for name in state.binary:
        parts.append(F.col(name).cast("float"))
        required = required & F.col(name).isNotNull()
    for name, vocabulary in state.onehot:
        value = F.coalesce(F.col(name), F.lit(MISSING_CATEGORY))
        place = F.array_position(F.lit(list(vocabulary)), value).cast("int")  # from 1; 0 for an unseen category
        size = len(vocabulary)
        around = F.lit([0.0] * size + [1.0] + [0.0] * size).cast("array<float>")
        blocks.append(F.slice(around, F.lit(size + 2) - place, F.lit(size)))
    return F.when(required, F.concat(F.array(*parts).cast("array<float>"), *blocks))


def encode(df: DataFrame, state: EncoderState, out: str = "features") -> DataFrame:
    return df.withColumn(out, feature_vector(state))


def save_encoder(state: EncoderState, spark: SparkSession, path: str) -> DataFrame:
    """Save the slot table as a new version under ``path`` (parents created); it supersedes
    any state saved there before, which stays in place. Returns the saved table."""
    version = new_version(path)
    state.slot_frame(spark).coalesce(1).write.parquet(version)
    return spark.read.schema(SLOT_SCHEMA).parquet(version)


def load_encoder(spark: SparkSession, path: str) -> EncoderState:
    """Read the latest saved slot table under ``path`` (a table of ``state.size`` rows)."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no saved encoding state under {path}")
    rows = spark.read.schema(SLOT_SCHEMA).parquet(version).collect()
    return EncoderState.from_slots([tuple(r) for r in rows])
