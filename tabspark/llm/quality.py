"""Text quality from random-indexing word vectors and a small two-layer network.

Every word has an index vector, a few places of plus and minus one drawn by its hash. The vector of a
word is the sum of the index vectors that stood near it in the training texts; words not met there
take the vector of their last characters. A document is the mean of its words' vectors, together with
the share of words that repeat the one before. The network turns this into a probability, which a
temperature fitted on texts set aside makes honest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm import labelled
from tabspark.llm.gru import Adam, squash
from tabspark.llm.text_arrays import Memo, Spans, Words, mix, slices, text_sums

#: Numbers of a word vector, places that an index vector fills, neighbours to either side.
SIZE, PLACES, NEAR = 48, 4, 2
#: Characters by which the vectors of unknown words are found.
ENDING = 2
HIDDEN, STEPS, BATCH = 16, 600, 256
#: Labelled documents to learn from, and characters of each.
SAMPLE_DOCS, SAMPLE_CHARS = 6000, 2000
THRESHOLD = 0.3
#: Words of an average text that every text is mixed with, so that short ones aren't judged by few words.
PRIOR_WORDS = 6


def index_vector(hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The filled places of the words' index vectors with their signs, one pair of arrays for each."""
    drawn = [mix(hashes + np.uint64(k + 1)) for k in range(PLACES)]
    return [((h % np.uint64(SIZE)).astype(np.intp), np.where(h >> np.uint64(63), 1.0, -1.0)) for h in drawn]


def context_vectors(owner: np.ndarray, n: int, text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Sums of the index vectors near the words of each of ``n`` owners."""
    out, index = np.zeros(n * SIZE), index_vector(hashes)
    for step in range(1, NEAR + 1):
        same = np.flatnonzero(text[step:] == text[:-step])
        for here, there in ((same, same + step), (same + step, same)):
            for place, sign in index:
                out += np.bincount(owner[here] * SIZE + place[there], sign[there], len(out))
    return out.reshape(n, SIZE).astype(np.float32)


def endings(read: Words, at: np.ndarray) -> np.ndarray:
    """Hashes of the last bytes of some words, apart from those of whole words."""
    return mix(Spans(read.flat).hash(np.maximum(read.start[at], read.end[at] - ENDING), read.end[at]))


class WordVectors:
    """Context vectors by word and by ending, as sorted hashes with a row each."""

    def __init__(self, texts: list[str], least: int = 3):
        read = Words(texts, lower=False)
        text = np.repeat(np.arange(len(texts)), np.diff(read.begins))
        words, which, times = np.unique(read.hashes, return_inverse=True, return_counts=True)
        often = times >= least
        owner = np.where(often, np.cumsum(often), 0)[which]  # rare words share place 0
        ends, group = np.unique(endings(read, np.arange(len(read.hashes))), return_inverse=True)
        keys = np.concatenate([words[often], ends])
        rows = np.concatenate([
            context_vectors(owner, int(often.sum()) + 1, text, read.hashes)[1:], context_vectors(group, len(ends), text, read.hashes)])
        order = np.argsort(keys)
        self.keys, self.rows = keys[order], rows[order] / np.maximum(np.linalg.norm(rows[order], axis=1, keepdims=True), 1)

    def find(self, read: Words, at: np.ndarray) -> np.ndarray:
        """Vectors of the words at some places; zeros if even the ending is unknown."""
        out = np.zeros((len(at), SIZE), np.float32)
        if len(self.keys):
            for keys in (endings(read, at), read.hashes[at]):  # whole words last, as they count more
                place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                known = self.keys[place] == keys
                out[known] = self.rows[place[known]]
        return out


class QualityNetwork:
    """Probability that a text is of good quality."""

    def __init__(self, texts: list[str], labels: list[int], seed: int = 6):
        rng = np.random.default_rng(seed)
        self.vectors = WordVectors(texts)
        self.first, self.second = np.eye(SIZE, dtype=np.float32), None
        self.memo = Memo(SIZE)
        pooled, weight = self.pool(texts)
        self.mean, self.spread = pooled.mean(0), pooled.std(0) + 1e-3
        x = ((pooled - self.mean) / self.spread * weight).astype(np.float32)
        y = np.array(labels, np.float32)
        aside = rng.random(len(y)) < 0.2
        w1 = (rng.standard_normal((x.shape[1], HIDDEN)) / 8).astype(np.float32)
        b1, w2, b2 = np.zeros(HIDDEN, np.float32), (rng.standard_normal(HIDDEN) / 5).astype(np.float32), np.zeros(1, np.float32)
        adam, learn = Adam([w1, b1, w2, b2], 0.01), np.flatnonzero(~aside)
        for step in range(STEPS if len(learn) else 0):
            now = rng.choice(learn, BATCH)
            h = np.tanh(x[now] @ w1 + b1)
            slope = (squash(h @ w2 + b2) - y[now]) / BATCH
            back = slope[:, None] * w2 * (1 - h * h)
            adam.update([x[now].T @ back + 1e-4 * w1, back.sum(0), h.T @ slope + 1e-4 * w2, slope.sum(keepdims=True)], 1 - step / STEPS)
        logits = np.tanh(x[aside] @ w1 + b1) @ w2 + b2
        self.temperature = min(np.geomspace(0.5, 8, 40), key=lambda t: float(np.logaddexp(0, -logits / t * (2 * y[aside] - 1)).sum()))
        # Means and the first layer are both sums, so words can be remembered by what they add to the hidden units.
        scaled = w1 / self.spread[:, None]
        self.first, self.repeats = scaled[:-1].astype(np.float32), scaled[-1]
        self.middle, self.bias, self.second, self.last = self.mean @ scaled, b1, w2, b2
        self.memo = Memo(HIDDEN)

    def pool(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each text the mean of its words' rows and, last, the share of words like the one before; and how much that counts."""
        out, counts = [np.zeros((0, self.first.shape[1] + 1))], [np.zeros(0)]
        for start, stop in slices(texts):
            read = Words(texts[start:stop], lower=False)
            distinct, at, which = np.unique(read.hashes, return_index=True, return_inverse=True)
            rows = self.memo.rows(distinct, lambda new: self.vectors.find(read, at[new]) @ self.first)
            again = np.zeros(len(which), np.float32)
            again[1:] = which[1:] == which[:-1]
            begins = read.begins[:-1]
            again[begins[begins < len(again)]] = 0
            n = np.diff(read.begins)
            sums = np.column_stack([text_sums(rows[which], read.begins), text_sums(again, read.begins)])
            out.append(sums / np.maximum(n, 1)[:, None])
            counts.append(n / (n + PRIOR_WORDS))
        return np.concatenate(out), np.concatenate(counts)[:, None]

    def score(self, texts: list[str]) -> np.ndarray:
        pooled, weight = self.pool(texts)
        hidden = np.tanh((pooled[:, :-1] + pooled[:, -1:] * self.repeats - self.middle) * weight + self.bias)
        return squash((hidden @ self.second + self.last) / self.temperature)


def train(docs: DataFrame, labels: DataFrame) -> QualityNetwork | None:
    """Learns from a bounded sample of ``labels`` (``doc_id, quality``); None if there are none."""
    usable = labels.where("doc_id is not null and quality is not null")
    share = min(1.0, SAMPLE_DOCS / max(1, usable.count()))
    chosen = usable.where(labelled.drawn(share)).groupBy("doc_id").agg(F.max("quality").alias("label"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    drawn = labelled.in_order(rows.select("label", labelled.passage(SAMPLE_CHARS).alias("text")))
    return QualityNetwork(drawn["text"].to_pylist(), drawn["label"].to_pylist()) if len(drawn) else None


def score_quality(docs: DataFrame, labels: DataFrame, held_out_fold: int = 0) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every whole text.

    Learns from labels outside the held-out fold. A higher score means that label 1 is likelier;
    ``predicted`` is 1 from ``THRESHOLD`` on. Null texts are scored as empty ones. Without labels
    every score is 0.5.
    """
    held_out = labelled.in_fold(held_out_fold)
    sent = docs.sparkSession.sparkContext.broadcast(train(docs, labels.where(~held_out)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = sent.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            scores = network.score(texts) if network else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    scored = rows.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
