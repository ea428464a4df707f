"""Feature jobs: eligibility, scaling statistics, vocabularies, encoding, exact stratified
splits, and the saved encoding state reused for new subscribers."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.operators import cleaning, components, features, splitting
from tabspark.session import output_path, work_dir
from tabspark.sources.tables import read_table, write_parts, write_table
from tabspark.spec import PLACEHOLDER_ID, SUBSCRIBERS as SPEC

log = logging.getLogger(__name__)

LABEL = "label"
SEED = 42


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table with the id kept and the outcome renamed to ``label``."""
    df = cleaning.clean_table(read_table(spark, data_dir, "subscriber_records"), SPEC, keep_id=True)
    return df.withColumnRenamed(SPEC.target, LABEL)


def _eligible_condition():
    cond = F.col(LABEL).isNotNull()
    for c in [*SPEC.binary, *[c for c in SPEC.numeric if c != SPEC.raw_number_text]]:
        cond = cond & F.col(c).isNotNull()
    return cond


def eligible(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with a known outcome, mapped binaries and present numbers; copies all kept.

    With ``columns``, only these are read and cleaned, beside those that decide on a row.
    """
    return eligible_rows(cleaned(spark, data_dir), columns)


def eligible_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return cleaning.keep_rows(df, _eligible_condition(), columns)


def _fit_encoder(spark: SparkSession, data_dir: str) -> features.EncoderState:
    """The encoding fitted on all eligible rows of the subscriber file."""
    return features.fit_encoder(eligible(spark, data_dir, SPEC.numeric), SPEC, eligible(spark, data_dir, SPEC.categorical))


def quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that cannot be modelled: unmapped outcome or binary, or a missing number."""
    return cleaning.keep_rows(cleaned(spark, data_dir), ~_eligible_condition())


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation (1.0 when 0) of each number column."""
    stats = features.fit_standardizer(eligible(spark, data_dir, SPEC.numeric), SPEC.numeric)
    return spark.createDataFrame(stats, "column_name string, mean double, scale double, rows long").select(
        "column_name", F.col("rows").cast("long"), "mean", "scale"
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-hot vocabulary of the categorical columns with their feature slot numbers."""
    vocabularies = features.fit_vocabularies(eligible(spark, data_dir, SPEC.categorical), SPEC.categorical)
    state = features.EncoderState(tuple((c, None, None) for c in SPEC.numeric), SPEC.binary, tuple(vocabularies))
    slots = state.slot_frame(spark)
    return slots.where(F.col("block") == "onehot").select("feature", "category", "slot")


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eligible row as one float feature vector, statistics fitted on all eligible rows."""
    rows, state = eligible(spark, data_dir), _fit_encoder(spark, data_dir)
    return features.encode(rows, state).select(SPEC.key, F.col(LABEL).cast("float").alias(LABEL), "features")


def _split_columns(df: DataFrame) -> list[str]:
    return list(df.columns)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 80/20 split keeping class shares; the hold-out has exactly ceil(0.2 n) rows."""
    rows = eligible(spark, data_dir)
    out = splitting.stratified_split(rows, LABEL, _split_columns(rows), 0.2, SEED)
    return out.select(SPEC.key, LABEL, "holdout")


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eligible rows with their split."""
    return _split(eligible(spark, data_dir))


def _split(rows: DataFrame) -> DataFrame:
    return splitting.train_val_test_split(rows, LABEL, _split_columns(rows), 0.2, 0.2, SEED)


def train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 60/20/20 stratified split: test first, then validation from the rest."""
    return split_rows(spark, data_dir).select(SPEC.key, LABEL, "split")


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split and class of the 60/20/20 split."""
    return splitting.split_class_counts(split_rows(spark, data_dir), LABEL)


def split_by_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 60/20/20 split in which nobody stands in two splits, under whatever id.

    Rows with the same id, or with the same attributes, belong to one person, also by way of other
    rows; the placeholder id says nothing. Returns the rows as stored with their group and split.
    """
    stored = read_table(spark, data_dir, "subscriber_records")
    person, attributes = F.col(f"_stored.{SPEC.key}"), [c for c in stored.columns if c != SPEC.key]
    clean = cleaning.normalize(stored.withColumn("_stored", F.struct(*stored.columns)))
    clean = clean.withColumn(SPEC.charges, F.col(SPEC.charges) + F.lit(0.0))  # -0.0 equals 0.0
    named = clean.withColumns({
        "_attributes": F.unhex(F.md5(F.to_json(F.struct(*attributes)))),  # 16 bytes, half of their text
        "_person": F.when(person != PLACEHOLDER_ID, person),
    })
    coded = cleaning.encode_binary(cleaning.encode_target(named, SPEC.target, LABEL), SPEC.mapped_binary)
    rows = cleaning.keep_rows(coded, _eligible_condition(), ["_stored", "_attributes", "_person", LABEL])
    rows = write_table(rows, work_dir(spark, "subscriber_rows"))
    groups = components.linked_groups(rows, "_attributes", "_person").select("_stored", LABEL, "group_id")
    groups = write_table(groups, work_dir(spark, "subscriber_groups"))
    return splitting.split_groups(groups, "group_id", LABEL).select("_stored.*", F.lower(F.hex("group_id")).alias("group_id"), "split")


def save_preprocessor(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit the encoding on all eligible rows and write its slot table to ``path``."""
    state = _fit_encoder(spark, data_dir)
    return features.save_encoder(state, spark, path or work_dir(spark, "preprocessor"))


def _scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    batch = read_table(spark, data_dir, "scoring_batch")
    return cleaning.clean_table(batch.withColumn(SPEC.target, F.lit(None).cast("string")), SPEC, keep_id=True)


def load_preprocessor(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Reload a saved encoding and apply it unchanged to the scoring batch."""
    if path is None:
        path = work_dir(spark, "preprocessor")
        features.save_encoder(_fit_encoder(spark, data_dir), spark, path)
    state = features.load_encoder(spark, path)
    return features.encode(_scoring_rows(spark, data_dir), state).select("request_id", "features")


def prepare_datasets(
    spark: SparkSession, data_dir: str, out_dir: str, more: DataFrame | None = None
) -> tuple[DataFrame, features.EncoderState]:
    """Split 60/20/20 by class, fit the encoding on training rows only, encode every split.

    ``more`` are eligible rows from elsewhere that join those of the subscriber file.
    Writes ``cleaned`` (all rows, so that the text is cleaned once), ``quarantine`` (rows that cannot be
    modelled), ``encoded`` (partitioned by split) and ``preprocessor`` (the fitted state) under ``out_dir``.
    """
    table = write_table(cleaned(spark, data_dir), f"{out_dir}/cleaned")
    write_table(table.where(~_eligible_condition()), f"{out_dir}/quarantine")
    rows = table.where(_eligible_condition())
    rows = _split(rows if more is None else rows.unionByName(more))
    # The split is written once so that fitting and encoding read the same assignment.
    rows = write_table(rows, f"{out_dir}/split_rows")
    state = features.fit_encoder(rows.where(F.col("split") == "train"), SPEC)
    features.save_encoder(state, spark, f"{out_dir}/preprocessor")
    log.info("encoded feature count: %d", state.size)
    encoded = features.encode(rows, state).select(
        SPEC.key, "split", F.col(LABEL).cast("float").alias(LABEL), "features"
    )
    return write_parts(encoded, f"{out_dir}/encoded", "split", ("train", "val", "test")), state


def prepare_feature_datasets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encoded rows of all three splits, fitted on training rows only, as written."""
    encoded, _ = prepare_datasets(spark, data_dir, output_path(spark, out_dir, "feature_datasets"))
    return encoded


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the scoring batch's features have moved from the subscriber file's."""
    from tabspark.operators import drift

    baseline = cleaning.clean_table(read_table(spark, data_dir, "subscriber_records"), SPEC)
    new = _scoring_rows(spark, data_dir)
    return drift.feature_drift(baseline, new, SPEC.numeric, SPEC.categorical)
