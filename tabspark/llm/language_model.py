"""Log-likelihood of documents under a gated recurrent language model over words.

Word counts come from every training document. The words seen most often are sorted into classes by
the company they keep; all others, unknown ones included, form one more class. A recurrent layer reads
the classes of the words so far and predicts the class of the next one; within its class a word has the
probability that its count gives it, so all words together, and one place for unknown ones, add up to
one. Documents are read whole: the state is carried from window to window. Only words outside the
frequent ones are shuffled to meet their counts.

A small sample gives the classes and a first recurrent layer. From there every task goes through all its
training documents once, and the layers so learnt are averaged by the tokens they have seen.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm import labelled
from tabspark.llm.gru import Adam, Gru, softmax
from tabspark.llm.quality import context_vectors
from tabspark.llm.text_arrays import Words, slices
from tabspark.session import work_dir

#: Frequent words that every task holds, and the classes they are sorted into.
FREQUENT, CLASSES = 65_536, 40
UNITS, WINDOW, LANES = 16, 32, 512
#: Documents that the classes and the first recurrent layer come from, characters of each, and steps of learning.
SAMPLE_DOCS, SAMPLE_CHARS, STEPS = 3000, 3000, 400
RATE, LATER_RATE = 0.01, 0.004
#: Stands for the end of a document among the words' hashes.
END = np.uint64(0xE4D0F7E87)


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, an end after each, and where each text begins."""
    read = Words(texts)
    return np.insert(read.hashes, read.begins[1:], END), read.begins + np.arange(len(texts) + 1)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n`` over all texts, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            parts = [np.unique(tokens(texts[a:b])[0], return_counts=True) for a, b in slices(texts)]
            found, which = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.intp))
            n = np.bincount(which, np.concatenate([p[1] for p in parts]) if parts else None, len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def classes_by_company(words: np.ndarray, texts: list[str], seed: int = 5) -> np.ndarray:
    """A class for each of some sorted words: alike neighbours, same class; the last one for words not in the texts."""
    read = Words(texts)
    place = np.minimum(np.searchsorted(words, read.hashes), len(words) - 1)
    known = words[place] == read.hashes
    text = np.repeat(np.arange(len(texts)), np.diff(read.begins))
    rows = context_vectors(np.where(known, place + 1, 0), len(words) + 1, text, read.hashes)[1:]
    norm = np.linalg.norm(rows, axis=1, keepdims=True)
    seen = np.flatnonzero(norm[:, 0] > 0)
    out = np.full(len(words), CLASSES - 1)
    if len(seen):
        x = rows[seen] / norm[seen]
        middle = x[np.random.default_rng(seed).choice(len(x), CLASSES - 1)]
        for _ in range(12):
            near = (x @ middle.T).argmax(1)
            for k in range(CLASSES - 1):
                if (near == k).any():
                    total = x[near == k].sum(0)
                    middle[k] = total / max(float(np.linalg.norm(total)), 1e-9)
        out[seen] = near
    return out


class WordModel:
    """Classes, counts and the recurrent layer; ``words`` are the frequent ones, sorted by hash."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, n_tokens: int, n_words: int, texts: list[str]):
        order = np.argsort(words)
        self.words, counts = words[order], counts[order]
        kinds = classes_by_company(self.words, texts) if len(words) else np.zeros(0, np.intp)
        mass = np.bincount(kinds, counts + 0.5, CLASSES)
        self.kinds = np.append(kinds, CLASSES).astype(np.intp)  # one more for all other words
        self.all = n_tokens + 0.5 * (n_words + 1)
        self.rest = max(0.5, self.all - mass.sum())  # counts of the other words, with half a count for each and for unknown ones
        self.base = np.append(np.log10((counts + 0.5) / self.all), -np.log10(self.all))
        self.within = np.append(np.log10((counts + 0.5) / mass[kinds]), -np.log10(self.rest))
        rng = np.random.default_rng(7)
        self.layer = Gru(rng, CLASSES + 2, UNITS)  # the last symbol is the start of a document
        self.out = np.zeros((CLASSES + 1, UNITS), np.float32)
        self.bias = np.log(np.append(mass, self.rest) + 1)[:, None].astype(np.float32)
        rows = self.side_by_side(texts)
        if rows is not None:
            self.learn(rows, Adam(self.weights, RATE), STEPS)

    @property
    def weights(self) -> list[np.ndarray]:
        return [*self.layer.weights, self.out, self.bias]

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Places among the frequent words; the place after the last for all others."""
        if not len(self.words):
            return np.zeros(len(hashes), np.intp)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, len(self.words))

    def side_by_side(self, texts: list[str]) -> np.ndarray | None:
        """The classes of all texts, laid end to end and cut into columns; None if that is too little to learn from."""
        hashes, begins = tokens(texts)
        if len(hashes) <= WINDOW:
            return None
        symbols = np.insert(self.kinds[self.places(hashes)], begins[:-1], CLASSES + 1)
        lanes = max(1, min(256, len(symbols) // (WINDOW + 1)))
        return np.ascontiguousarray(np.resize(symbols, (lanes, -(-len(symbols) // lanes))).T)

    def learn(self, rows: np.ndarray, adam: Adam, steps: int | None = None) -> None:
        """Truncated back-propagation through time: once through all rows, or for some steps at a falling rate."""
        at, state = 0, np.zeros((UNITS, rows.shape[1]), np.float32)
        for step in range(steps or -(-(len(rows) - 1) // WINDOW)):
            if at + 1 >= len(rows):
                at, state = 0, np.zeros_like(state)
            after, notes = rows[at + 1: at + WINDOW + 1], []
            h = self.layer.run(rows[at: at + len(after)], state, notes)
            slope = softmax(self.out @ h + self.bias, 1)
            real = after <= CLASSES  # the start of the next document isn't predicted
            times, lane = np.nonzero(real)
            slope[times, after[times, lane], lane] -= 1
            slope *= real[:, None, :] / np.float32(after.size)
            slopes = [*self.layer.learn(notes, self.out.T @ slope), np.einsum("tcn,tun->cu", slope, h), slope.sum((0, 2))[:, None]]
            adam.update(slopes, min(1.0, 2 * (1 - step / steps)) if steps else 1.0)
            state, at = h[-1], at + WINDOW

    def class_scores(self, kinds: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Log10 probability of each text's row of classes."""
        length, out = np.diff(begins), np.zeros(len(begins) - 1)
        order = np.argsort(-length, kind="stable")
        for first in range(0, len(order), LANES):
            those = order[first: first + LANES]
            state, last = np.zeros((UNITS, len(those)), np.float32), np.full(len(those), CLASSES + 1)
            for at in range(0, int(length[those[0]]), WINDOW):
                live = int((length[those] > at).sum())
                steps = min(WINDOW, int(length[those[0]]) - at)
                there = at + np.arange(steps)[:, None]
                real = there < length[those[:live]]
                after = np.where(real, kinds[np.minimum(begins[those[:live]] + there, len(kinds) - 1)], 0)
                h = self.layer.run(np.concatenate([last[None, :live], after[:-1]]), np.ascontiguousarray(state[:, :live]))
                logits = self.out @ h + self.bias
                chosen = np.take_along_axis(logits, after[:, None, :], 1)[:, 0]
                total = np.log(np.exp(logits, out=logits).sum(1))
                out[those[:live]] += ((chosen - total) * real).sum(0)
                state, last = h[-1], after[-1]
        return out / np.log(10)


def fit(docs: DataFrame, counts: DataFrame) -> tuple[WordModel, int]:
    """The model of some documents, given their word counts, and their number of tokens."""
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    words, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy().astype(float)
    share = min(1.0, SAMPLE_DOCS / max(1.0, float(n[words == END].sum())))
    rows = docs.where(labelled.drawn(share)).select(F.lit(0).alias("label"), labelled.passage(SAMPLE_CHARS).alias("text"))
    return WordModel(words, n, n_tokens, n_words, labelled.in_order(rows)["text"].to_pylist()), n_tokens


def learn_from_all(model: WordModel, docs: DataFrame) -> None:
    """Improves the recurrent layer by every document: each task learns from its own, then the weights are averaged."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = copy.deepcopy(sent.value), 0  # a worker keeps the shared one for its next task
        adam = Adam(model.weights, LATER_RATE)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for first, last in slices(texts, 2_000_000):
                rows = model.side_by_side(texts[first:last])
                if rows is not None:
                    model.learn(rows, adam)
                    seen += rows.size
        if seen:
            values = np.append(np.concatenate([w.ravel() for w in model.weights]).astype(float), 1.0) * seen
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["place", "value"])

    sums = docs.select("text").mapInArrow(learn, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    if sums.num_rows:  # one row for each weight, and the tokens seen
        values = sums.sort_by("place")["value"].to_numpy()
        values, at = values[:-1] / values[-1], 0
        for weight in model.weights:
            weight[...] = values[at: at + weight.size].reshape(weight.shape)
            at += weight.size
    sent.unpersist()


_SCORED = "row long, doc_id long, n_tokens long, n_frequent long, base double, model double, others array<long>"


def score_documents(docs: DataFrame, held_out_fold: int = 1) -> DataFrame:
    """Log10 probability of every whole text, by the model and by word counts alone.

    Learns from all folds but one; rows without an id are scored but not learned from. Returns
    ``doc_id, held_out, n_tokens`` (words and one end), ``n_known`` (seen in training),
    ``train_tokens, base_score, score``. Null texts are scored as empty ones: just their end.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "language-model")
    held_out = labelled.in_fold(held_out_fold)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    learned = rows.where(F.col("doc_id").isNotNull() & ~held_out)
    count_words(learned).write.parquet(f"{folder}/counts")
    counts = spark.read.schema("word long, n long").parquet(f"{folder}/counts")
    model, n_tokens = fit(learned, counts)
    learn_from_all(model, learned)
    sent = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, row = sent.value, TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, last in slices(texts, 2_000_000):
                hashes, begins = tokens(texts[first:last])
                places = model.places(hashes)
                other = places == len(model.words)
                others = np.concatenate([[0], np.cumsum(other)])[begins]
                sums = [np.add.reduceat(part[places], begins[:-1]) for part in (model.base, model.within)]
                n = last - first
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + n)), batch.column(0).slice(first, n), pa.array(np.diff(begins).astype(np.int64)),
                    pa.array((np.diff(begins) - np.diff(others)).astype(np.int64)), pa.array(sums[0]),
                    pa.array(sums[1] + model.class_scores(model.kinds[places], begins)),
                    pa.ListArray.from_arrays(others.astype(np.int32), hashes[other].view(np.int64)),
                ], names=["row", "doc_id", "n_tokens", "n_frequent", "base", "model", "others"])
                row += n

    rows.mapInArrow(score, _SCORED).write.parquet(f"{folder}/scored")
    scored = spark.read.schema(_SCORED).parquet(f"{folder}/scored")
    # What is left of the other words: the logarithm of their counts, which both scores add.
    met = scored.select("row", F.explode("others").alias("word")).join(counts, "word", "left")
    rest = met.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rest"), F.count("n").alias("known"))
    added = F.coalesce("rest", F.lit(0.0))
    return scored.drop("others").join(rest, "row", "left").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", (F.col("n_frequent") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"), (F.col("base") + added).alias("base_score"), (F.col("model") + added).alias("score"))
