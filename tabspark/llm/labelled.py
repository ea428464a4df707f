"""Held-out folds and bounded training samples of labelled documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
SEED = 29


def in_fold(fold: int) -> Column:
    """Whether a document's id falls into a fold; false for rows without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == fold, F.lit(False))


def drawn(share: float | Column) -> Column:
    """Whether a row belongs to a sample that takes ``share`` of all ids, always the same ones."""
    return F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(10**6)) < 1e6 * share


def passage(chars: int) -> Column:
    """A text, or a passage of ``chars`` characters from a drawn place of a longer one."""
    room = F.greatest(F.char_length("text") - chars, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("doc_id", F.lit(SEED + 1)), room) + 1).cast("int")
    return F.substring("text", start, F.lit(chars))


def sample(rows: DataFrame, label: str, per_label: int, chars: int) -> pa.Table:
    """About ``per_label`` rows of each label, drawn by id: columns ``label`` and ``text``.

    Long texts give a passage, so that the sample is bounded by ``per_label * chars`` for each
    label. For fitting classifiers only.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return pa.table({"label": pa.array([], pa.string()), "text": pa.array([], pa.string())})
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))))
    return in_order(rows.where(drawn(share[F.col(label)])).select(F.col(label).alias("label"), passage(chars).alias("text")))


def in_order(rows: DataFrame) -> pa.Table:
    """A small sample on the driver, in an order that doesn't depend on partitions."""
    return rows.toArrow().sort_by([("text", "ascending"), ("label", "ascending")])
