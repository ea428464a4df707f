"""Evaluation metrics of scored tables, per group (for instance per model run and split).

Everything is an aggregation: confusion counts and losses are sums, and the exact ROC AUC
is a rank statistic computed from ``(score, positives, negatives)`` triples with the
running sums over ranges of ``tabspark.operators.ranking`` instead of a sort in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabspark.functions.numeric import sigmoid, softplus
from tabspark.operators.ranking import running_sums, with_bucket
from tabspark.session import work_dir
from tabspark.sources.tables import write_table

# Accuracy of the sketched quantiles that end the bins of the approximate AUC: ranks are off by 1/10,000 at most.
_SKETCH_ACCURACY = 10_000
# Groups whose bins are broadcast: 8 KB each.
_GROUPS_TO_BROADCAST = 4_000


def valid_scores(df: DataFrame, label: str = "label", score: str = "logit") -> DataFrame:
    """Rows usable for evaluation: known label and score."""
    return df.where(F.col(label).isNotNull() & F.col(score).isNotNull())


def predict_label(df: DataFrame, logit: str = "logit", threshold: float = 0.5) -> DataFrame:
    """Add ``probability`` (sigmoid of the logit) and ``prediction`` (1 when probability >= threshold)."""
    p = sigmoid(F.col(logit))
    return df.withColumns(
        {"probability": p, "prediction": F.when(p >= F.lit(threshold), 1).when(p.isNotNull(), 0).cast("int")}
    )


def _prediction(score: str) -> Column:
    return F.col(score) >= F.lit(0.0)


def positive_class_weight(
    df: DataFrame, groups: Sequence[str], label: str = "label", where: Column | None = None
) -> DataFrame:
    """Per group: negatives, positives and ``negatives / positives`` (null without positives)."""
    rows = df.where(F.col(label).isNotNull())
    if where is not None:
        rows = rows.where(where)
    agg = rows.groupBy(*groups).agg(
        F.count_if(F.col(label) == 0).cast("long").alias("negatives"),
        F.count_if(F.col(label) == 1).cast("long").alias("positives"),
    )
    return agg.withColumn("pos_weight", F.try_divide(F.col("negatives").cast("double"), F.col("positives")))


def weighted_log_loss(
    df: DataFrame, groups: Sequence[str], weights: DataFrame, weight_keys: Sequence[str],
    label: str = "label", score: str = "logit",
) -> DataFrame:
    """Per group: rows and mean of ``w*y*softplus(-z) + (1-y)*softplus(z)``, divided by rows.

    ``weights`` supplies ``pos_weight`` per ``weight_keys``; the loss is null where the weight
    is null. Both parts of the loss are summed first, so only sums are joined with weights.
    """
    z, y = F.col(score), F.col(label).cast("double")
    parts = df.groupBy(*dict.fromkeys([*groups, *weight_keys])).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(z * y).alias("_scored"),
        F.sum(y * softplus(-z)).alias("_pos_loss"),
        F.sum((F.lit(1.0) - y) * softplus(z)).alias("_neg_loss"),
    )
    joined = parts.join(weights.select(*weight_keys, "pos_weight"), list(weight_keys), "left")
    total = F.sum(F.col("pos_weight") * F.col("_pos_loss") + F.col("_neg_loss"))
    return joined.groupBy(*groups).agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.when(F.count_if(F.col("pos_weight").isNull()) == 0, F.try_divide(total, F.sum("_scored"))).alias("loss"),
    )


def auc_from_sums(credit: str, positives: str, negatives: str) -> Column:
    """Earned credit as a share of all positive-negative pairs; null when a class is absent."""
    p, n = F.col(positives), F.col(negatives)
    return F.when((p > 0) & (n > 0), F.col(credit) / (p.cast("double") * n))


def pair_credit(positives: str = "_pos", negatives: str = "_neg") -> Column:
    """What the positives of one score earn: each pair with a lower negative 1, with an equal one a half."""
    return F.sum(F.col(positives) * (F.col(f"{negatives}_before") + F.col(negatives) / F.lit(2.0)))


def roc_auc(df: DataFrame, groups: Sequence[str], label: str = "label", score: str = "logit") -> DataFrame:
    """Per group: positives, negatives and the exact ROC AUC, ties counting half.

    AUC = sum over scores of pos(s) * (neg below s + neg(s)/2) / (P * N); null when a class
    is absent. Rows sharing a score collapse to one triple before the ranking.
    """
    groups = list(groups)
    ranked = running_sums(score_triples(df, groups, label, score), groups, score, ["_neg"])
    sums = ranked.groupBy(*groups).agg(
        F.sum("_pos").cast("long").alias("positives"), F.sum("_neg").cast("long").alias("negatives"), pair_credit().alias("_credit")
    )
    return sums.select(*groups, "positives", "negatives", auc_from_sums("_credit", "positives", "negatives").alias("auc"))


def pr_auc(df: DataFrame, groups: Sequence[str], label: str = "label", score: str = "logit") -> DataFrame:
    """Per group: rows, positives and the average precision.

    That is the mean, over the positive rows, of the precision among all rows scored at least as
    high; equal scores enter together. Null without positives.
    """
    groups = list(groups)
    ranked = running_sums(score_triples(df, groups, label, score), groups, score, ["_pos", "_neg"], descending=True)
    hits = F.col("_pos_before") + F.col("_pos")
    precision = hits / (hits + F.col("_neg_before") + F.col("_neg"))
    return ranked.groupBy(*groups).agg(
        F.sum(F.col("_pos") + F.col("_neg")).cast("long").alias("rows"),
        F.sum("_pos").cast("long").alias("positives"),
        F.try_divide(F.sum(F.when(F.col("_pos") > 0, F.col("_pos") * precision).otherwise(0.0)), F.sum("_pos")).alias("pr_auc"),
    )


def best_threshold(df: DataFrame, groups: Sequence[str], label: str = "label", score: str = "logit") -> DataFrame:
    """Per group: the score that, as the lowest predicted positive, gives the best F1, and that F1.

    All distinct scores are tried through running counts; of equally good ones the greatest wins.
    """
    groups = list(groups)
    ranked = running_sums(score_triples(df, groups, label, score), groups, score, ["_pos", "_neg"], descending=True)
    hits, false_alarms = F.col("_pos_before") + F.col("_pos"), F.col("_neg_before") + F.col("_neg")
    f1 = f1_from_counts(hits, false_alarms, F.col("_pos_total") - hits)
    best = ranked.groupBy(*groups).agg(F.max(F.struct(f1.alias("f1"), F.col(score).alias("threshold"))).alias("_best"))
    return best.select(*groups, "_best.threshold", "_best.f1")


def auc_without(df: DataFrame, groups: Sequence[str], left_out: str, label: str = "label", score: str = "logit") -> DataFrame:
    """Per group: rows, rows flagged ``left_out``, and the ROC AUC with and without these, from one ranking."""
    groups, out, y = list(groups), F.col(left_out), F.col(label)
    triples = df.groupBy(*groups, score).agg(
        F.count("*").alias("_rows"), F.count_if(out).alias("_out"),
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"),
        F.count_if(~out & (y == 1)).alias("_pos_kept"), F.count_if(~out & (y == 0)).alias("_neg_kept"),
    )
    sums = running_sums(triples, groups, score, ["_neg", "_neg_kept"]).groupBy(*groups).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("_rows", "_out", "_pos", "_neg", "_pos_kept", "_neg_kept")],
        pair_credit().alias("_credit"), pair_credit("_pos_kept", "_neg_kept").alias("_credit_kept"),
    )
    return sums.select(
        *groups, F.col("_rows").alias("rows"), F.col("_out").alias("left_out"),
        auc_from_sums("_credit", "_pos", "_neg").alias("auc"), auc_from_sums("_credit_kept", "_pos_kept", "_neg_kept").alias("auc_kept"),
    )


def approx_roc_auc(df: DataFrame, groups: Sequence[str], label: str = "label", score: str = "logit") -> DataFrame:
    """Per group: positives, negatives and the ROC AUC from binned scores, within 0.005 of the exact value.

    Bins end at sketched quantiles of both classes, so that besides one score that may recur often a bin
    holds about 1/512 of either class, however close the scores lie. Only pairs that share a bin can be
    misjudged. A group has at most 1,024 bins, whatever the data size, and their running sum is a plain window.
    """
    groups = list(groups)

    def cuts(value: int, n: int) -> Column:
        probabilities = [i / (n + 1) for i in range(1, n + 1)]
        found = F.percentile_approx(F.when(F.col(label) == value, F.col(score)), probabilities, _SKETCH_ACCURACY)
        return F.coalesce(found.cast("array<double>"), F.array_repeat(F.lit(0.0), n))

    ends = df.groupBy(*groups).agg(F.sort_array(F.concat(cuts(1, 511), cuts(0, 512))).alias("_cuts"))
    ends = write_table(ends.select(*[F.col(g).alias(f"_of_{g}") for g in groups], "_cuts"), work_dir(df.sparkSession, "score-bins"))
    if ends.count() <= _GROUPS_TO_BROADCAST:
        ends = F.broadcast(ends)
    same = F.lit(True)
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    binned = with_bucket(df.select(*groups, label, score).join(ends, same), "_bin", score, "_cuts", 10)
    triples = binned.groupBy(*groups, "_bin").agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    below = Window.partitionBy(*groups).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    ranked = triples.withColumn("_neg_before", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    sums = ranked.groupBy(*groups).agg(
        F.sum("_pos").cast("long").alias("positives"), F.sum("_neg").cast("long").alias("negatives"), pair_credit().alias("_credit")
    )
    return sums.select(*groups, "positives", "negatives", auc_from_sums("_credit", "positives", "negatives").alias("auc"))


def confusion_counts(df: DataFrame, groups: Sequence[str], label: str = "label", score: str = "logit") -> DataFrame:
    """Per group: tp, fp, fn, tn of the predictions ``score >= 0`` (probability >= 0.5)."""
    pred, y = _prediction(score), F.col(label)
    return df.groupBy(*groups).agg(
        F.count_if(pred & (y == 1)).cast("long").alias("tp"),
        F.count_if(pred & (y == 0)).cast("long").alias("fp"),
        F.count_if(~pred & (y == 1)).cast("long").alias("fn"),
        F.count_if(~pred & (y == 0)).cast("long").alias("tn"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def f1_from_counts(tp: Column, fp: Column, fn: Column) -> Column:
    """F1 of the positive class, 2tp / (2tp + fp + fn), 0 when undefined."""
    return _ratio(2 * tp, 2 * tp + fp + fn)


def binary_quality(df: DataFrame, groups: Sequence[str], label: str = "label", score: str = "logit") -> DataFrame:
    """Per group: F1, precision and recall of the positive class, and accuracy; 0 when undefined."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return confusion_counts(df, groups, label, score).select(
        *groups, f1_from_counts(tp, fp, fn).alias("f1"), _ratio(tp, tp + fp).alias("precision"), _ratio(tp, tp + fn).alias("recall"),
        _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"))


def f1_score(df: DataFrame, groups: Sequence[str], label: str = "label", score: str = "logit") -> DataFrame:
    counts = confusion_counts(df, groups, label, score)
    return counts.select(*groups, "tp", "fp", "fn", f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"))


def classification_report(
    df: DataFrame, groups: Sequence[str], label: str = "label", score: str = "logit",
    names: tuple[str, str] = ("No Churn", "Churn"),
) -> DataFrame:
    """Per group, five rows: each class's precision, recall, F1 and support; accuracy;
    macro and support-weighted averages. Every ratio is 0 when its denominator is 0."""
    groups = list(groups)
    c = confusion_counts(df, groups, label, score)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))

    def f1(p, r):
        return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    stats = c.select(
        *groups,
        _ratio(tn, tn + fn).alias("p0"), _ratio(tn, tn + fp).alias("r0"), (tn + fp).alias("s0"),
        _ratio(tp, tp + fp).alias("p1"), _ratio(tp, tp + fn).alias("r1"), (tp + fn).alias("s1"),
        _ratio(tp + tn, tp + tn + fp + fn).alias("acc"), (tp + tn + fp + fn).alias("n"),
    ).withColumns({"f0": f1(F.col("p0"), F.col("r0")), "f1": f1(F.col("p1"), F.col("r1"))})

    def row(item, p, r, f, s):
        return F.struct(
            F.lit(item).alias("item"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
            f.cast("double").alias("f1"), s.cast("long").alias("support"),
        )

    p0, r0, f0, s0 = F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")
    p1, r1, f1c, s1 = F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")
    n = F.col("n")

    def weighted(a, b):
        return F.when(n > 0, (a * s0 + b * s1) / n).otherwise(F.lit(0.0))

    items = F.array(
        row(names[0], p0, r0, f0, s0),
        row(names[1], p1, r1, f1c, s1),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1c) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1c), n),
    )
    return stats.select(*groups, F.inline(items))


def score_triples(df: DataFrame, groups: Sequence[str], label: str = "label", score: str = "logit") -> DataFrame:
    """``(groups..., score, _pos, _neg)``: rows collapsed to one per distinct score."""
    return df.groupBy(*groups, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )


_RANGE_SUMS = "top double, pos double, neg double, credit double, pos_loss double, neg_loss double, tp double, fp double"


def _range_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of sums over ``(score, _pos, _neg)`` rows that come in the order of their scores."""
    sums, top = np.zeros(7), None
    for batch in batches:
        if batch.num_rows:
            z, pos, neg = (c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns)
            below = sums[1] + np.cumsum(neg) - neg
            ahead = z >= 0
            sums += [pos.sum(), neg.sum(), pos @ (below + neg / 2), pos @ np.logaddexp(0, -z), neg @ np.logaddexp(0, z), pos @ ahead, neg @ ahead]
            top = z[-1]
    if top is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (top, *sums)], names=["top", "pos", "neg", "credit", "pos_loss", "neg_loss", "tp", "fp"])


def evaluate_whole(
    df: DataFrame, pos_weight: float, label: str = "label", score: str = "logit"
) -> tuple[float | None, float | None, float]:
    """(weighted log loss, exact AUC, F1) of all rows together, in one job that writes nothing.

    The rows are dealt out in ranges of their scores, so equal scores meet in one range, which is summed up
    where it is. One row for each range reaches the driver, where the negatives of lower ranges complete the AUC.
    """
    ranges = score_triples(df.repartitionByRange(score), [], label, score).sortWithinPartitions(score)
    return _whole_from_ranges(ranges.select(F.col(score).cast("double").alias("score"), "_pos", "_neg").mapInArrow(_range_sums, _RANGE_SUMS), pos_weight)


def pack_ranges(scores: np.ndarray, labels: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    """The scores (``double``) and 0/1 labels of each range between ``bounds`` as one row of bytes, for ``evaluate_packed``.

    Rows without a label are left out. Equal scores fall into one range.
    """
    known = ~np.isnan(labels)
    scores, labels = scores[known], labels[known]
    place = np.searchsorted(bounds, scores, side="right")
    order = np.argsort(place, kind="stable")
    ranges, starts = np.unique(place[order], return_index=True)
    pieces = [np.split(column[order], starts[1:]) if len(starts) else [] for column in (scores, labels.astype(np.int8))]
    return pa.RecordBatch.from_arrays(
        [pa.array(ranges, pa.int32()), *[pa.array([x.tobytes() for x in column], pa.binary()) for column in pieces]],
        names=["range", "scores", "labels"],
    )


PACKED_RANGES = "range int, scores binary, labels binary"


def _packed_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of each range, whose rows follow one another."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    for _, pieces in groupby(rows, key=itemgetter(0)):
        _, scores, labels = zip(*pieces)
        z, place = np.unique(np.frombuffer(b"".join(scores)), return_inverse=True)
        label = np.frombuffer(b"".join(labels), np.int8)
        counts = [np.bincount(place[label == k], minlength=len(z)) for k in (1, 0)]
        yield from _range_sums(iter([pa.RecordBatch.from_arrays([pa.array(c) for c in (z, *counts)], names=["score", "_pos", "_neg"])]))


def evaluate_packed(packed: DataFrame, pos_weight: float) -> tuple[float | None, float | None, float]:
    """What ``evaluate_whole`` returns, from rows of ``pack_ranges`` that share their bounds.

    Only the tasks' few rows of bytes are shuffled and nothing is sampled first, which counts where it is done after every epoch.
    """
    return _whole_from_ranges(packed.repartition("range").sortWithinPartitions("range").mapInArrow(_packed_sums, _RANGE_SUMS), pos_weight)


def _whole_from_ranges(ranges: DataFrame, pos_weight: float) -> tuple[float | None, float | None, float]:
    """(weighted log loss, exact AUC, F1) from the sums of all ranges of scores."""
    parts = ranges.collect()
    if not parts:
        return None, None, 0.0
    positives = negatives = tp = fp = 0
    credit = loss = 0.0
    for r in sorted(parts, key=lambda r: r.top):
        credit += r.credit + r.pos * negatives
        loss += pos_weight * r.pos_loss + r.neg_loss
        positives, negatives, tp, fp = positives + int(r.pos), negatives + int(r.neg), tp + int(r.tp), fp + int(r.fp)
    auc = credit / (positives * negatives) if positives and negatives else None
    return loss / (positives + negatives), auc, 2 * tp / (tp + fp + positives) if positives or fp else 0.0


def evaluate(
    df: DataFrame, groups: Sequence[str], weights: DataFrame | None = None, weight_keys: Sequence[str] = (),
    label: str = "label", score: str = "logit", pos_weight: float | None = None,
) -> DataFrame:
    """Per group: rows, positives, weighted log loss, exact AUC and F1 (one row per group).

    The class weight comes from ``weights`` (``pos_weight`` per ``weight_keys``) or is the
    constant ``pos_weight``. The scored rows are read once and collapsed to
    ``(score, positives, negatives)`` triples; every metric is computed from that much
    smaller table.
    """
    groups = list(groups)
    triples = score_triples(df, groups, label, score)
    z = F.col(score)
    pred = z >= F.lit(0.0)
    parts = triples.groupBy(*dict.fromkeys([*groups, *weight_keys])).agg(
        F.sum(F.col("_pos") + F.col("_neg")).alias("rows"),
        F.sum("_pos").alias("positives"),
        F.sum(F.col("_pos") * softplus(-z)).alias("_pos_loss"),
        F.sum(F.col("_neg") * softplus(z)).alias("_neg_loss"),
        F.sum(F.when(pred, F.col("_pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(pred, F.col("_neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~pred, F.col("_pos")).otherwise(0)).alias("fn"),
    )
    # Weights are constant within a part, so they are joined with its sums.
    if weights is None:
        weighted = parts.withColumn("pos_weight", F.lit(pos_weight).cast("double"))
    else:
        weighted = parts.join(weights.select(*weight_keys, "pos_weight"), list(weight_keys), "left")
    w = F.col("pos_weight")
    sums = weighted.groupBy(*groups).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("rows", "positives", "tp", "fp", "fn")],
        F.sum(w * F.col("_pos_loss") + F.col("_neg_loss")).alias("_loss_sum"),
        F.count_if(w.isNull()).alias("_no_weight"),
    )
    ranked = running_sums(triples, groups, score, ["_neg"])
    auc = ranked.groupBy(*groups).agg(F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"), pair_credit().alias("_credit"))
    auc = auc.select(*groups, auc_from_sums("_credit", "_p", "_n").alias("auc"))
    if groups:
        combined = sums.join(auc, groups, "left")
    else:
        # Whole-table metrics: both sides are single rows, so the AUC is a scalar subquery.
        combined = sums.withColumn("auc", auc.select("auc").scalar())
    return combined.select(
        *groups,
        "rows",
        "positives",
        F.when(F.col("_no_weight") == 0, F.col("_loss_sum") / F.col("rows")).alias("loss"),
        "auc",
        f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"),
    )


def calibration_bins(df: DataFrame, groups: Sequence[str], bins: int = 10, label: str = "label", score: str = "logit") -> DataFrame:
    """Per group and equal-width probability bin: rows, mean predicted probability and the
    observed positive rate, the data of a reliability curve."""
    p = sigmoid(F.col(score))
    binned = df.withColumns({"_p": p, "bin": F.least(F.floor(p * F.lit(bins)), F.lit(bins - 1)).cast("int")})
    return binned.groupBy(*groups, "bin").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.avg("_p").alias("mean_probability"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"),
    )
