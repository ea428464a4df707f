"""Language identification by a bidirectional gated recurrent network over bytes.

Words are read byte by byte, by one layer forwards and by one backwards; together they label every
position with language probabilities, and a document's probabilities are the mean over all its
positions. A word that occurs again gets the labels that it had before, so each worker runs the
network once for every distinct word. The network is small enough for one driver to train it on a
bounded sample; documents are read whole.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tabspark.llm import labelled
from tabspark.llm.gru import Adam, Gru, softmax
from tabspark.llm.text_arrays import Memo, Words, slices, text_sums

UNITS = 12
#: Bytes that are read in one go; longer words are cut.
LONGEST = 48
#: Documents of each language to learn from, and characters of each.
SAMPLE_DOCS, SAMPLE_CHARS = 1500, 1500
STEPS, BATCH = 500, 384
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


class ByteTagger:
    """Labels each byte with language probabilities."""

    def __init__(self, languages: list[str], seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.ahead, self.back = Gru(rng, 256, UNITS), Gru(rng, 256, UNITS)
        self.out = np.zeros((len(languages), 2 * UNITS), np.float32)
        self.bias = np.zeros((len(languages), 1), np.float32)
        self.memo = Memo(len(languages))

    def states(self, x: np.ndarray, notes: tuple = (None, None)) -> np.ndarray:
        """States of both layers at each byte; ``x`` is (position, word)."""
        start = np.zeros((UNITS, x.shape[1]), np.float32)
        return np.concatenate([self.ahead.run(x, start, notes[0]), self.back.run(x[::-1], start, notes[1])[::-1]], 1)

    def fit(self, texts: list[str], labels: list[str], steps: int = STEPS, seed: int = 4) -> None:
        """Learns the language of each position from words of equal length at a time."""
        rng = np.random.default_rng(seed)
        read = Words(texts, lower=False, longest=LONGEST)
        y = np.repeat([self.languages.index(label) for label in labels], np.diff(read.begins))
        length = read.end - read.start
        groups = {}
        for n in np.unique(length):
            by_language = [w for k in range(len(self.languages)) if len(w := np.flatnonzero((length == n) & (y == k)))]
            groups[int(n)] = by_language
        sizes = np.array(list(groups))
        chance = np.array([n * sum(map(len, groups[n])) for n in groups], float)
        adam = Adam([*self.ahead.weights, *self.back.weights, self.out, self.bias], 0.02)
        for step in range(steps if len(y) else 0):
            n = int(rng.choice(sizes, p=chance / chance.sum()))
            drawn = np.concatenate([rng.choice(w, -(-BATCH // len(groups[n]))) for w in groups[n]])
            x, notes = read.flat[read.start[drawn] + np.arange(n)[:, None]], ([], [])
            h = self.states(x, notes)
            slope = softmax(self.out @ h + self.bias, 1)
            slope[:, y[drawn], np.arange(len(drawn))] -= 1
            slope /= np.float32(x.size)
            back = self.out.T @ slope
            adam.update([
                *self.ahead.learn(notes[0], back[:, :UNITS]), *self.back.learn(notes[1], back[::-1, UNITS:]),
                np.einsum("tln,tun->lu", slope, h), slope.sum((0, 2))[:, None],
            ], min(1.0, 2 * (1 - step / steps)))

    def label_words(self, flat: np.ndarray, start: np.ndarray, length: np.ndarray, lanes: int = 512) -> np.ndarray:
        """Sum of the position probabilities of each word, by language."""
        out = np.zeros((len(start), len(self.languages)), np.float32)
        for n in np.unique(length):
            those = np.flatnonzero(length == n)
            for k in range(0, len(those), lanes):
                now = those[k: k + lanes]
                h = self.states(flat[start[now] + np.arange(n)[:, None]])
                out[now] = softmax(self.out @ h + self.bias, 1).sum(0).T
        return out

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Mean of the position probabilities of each text, by language; zeros for empty texts."""
        out = [np.zeros((0, len(self.languages)))]
        for first, last in slices(texts):
            read = Words(texts[first:last], lower=False, longest=LONGEST)
            distinct, at, which = np.unique(read.hashes, return_index=True, return_inverse=True)
            length = read.end - read.start
            rows = self.memo.rows(distinct, lambda new: self.label_words(read.flat, read.start[at[new]], length[at[new]]))
            n_bytes = text_sums(length, read.begins)
            out.append(text_sums(rows[which], read.begins) / np.maximum(n_bytes, 1)[:, None])
        return np.concatenate(out)


def train(docs: DataFrame) -> ByteTagger | None:
    """Learns from documents with ``text`` and ``lang``; None if there are none.

    The sample is bounded, so one task learns from all of it; the driver only passes it on.
    """
    drawn = labelled.sample(docs.where("text is not null and lang is not null"), "lang", SAMPLE_DOCS, SAMPLE_CHARS)
    if not len(drawn):
        return None
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast((drawn["text"].to_pylist(), drawn["label"].to_pylist()))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = sent.value
        for _ in batches:
            tagger = ByteTagger(sorted(set(labels)))
            tagger.fit(texts, labels)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tagger)])], names=["tagger"])

    return pickle.loads(spark.range(0, 1, 1, 1).mapInArrow(learn, "tagger binary").first().tagger)


def identify(docs: DataFrame, tagger: ByteTagger | None, into: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``docs`` with language and score of each whole ``text`` in the columns ``into``, in place of columns of these names.

    The language is ``und`` with score 0 for null texts, texts without a letter, and without a
    tagger. The tagger's few kilobytes go along with the tasks.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tagger)
    docs = docs.drop(*into)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = sent.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            lettered = [i for i, t in enumerate(texts) if tagger and t and LETTER.search(t)]
            if lettered:
                p = tagger.probabilities([texts[i] for i in lettered])
                scores[lettered] = p.max(1).clip(0, 1)
                for i, k in zip(lettered, p.argmax(1).tolist()):
                    names[i] = tagger.languages[k]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores)], names=[*batch.schema.names, *into])

    return docs.mapInArrow(label, StructType([*docs.schema.fields, StructField(into[0], StringType()), StructField(into[1], DoubleType())]))


def identify_languages(docs: DataFrame, held_out_fold: int = 0) -> DataFrame:
    """Learns from all folds but one and labels every document: ``doc_id, held_out, lang_pred, score``."""
    held_out = labelled.in_fold(held_out_fold)
    tagger = train(docs.where(F.col("doc_id").isNotNull() & ~held_out))
    return identify(docs.select("doc_id", "text"), tagger).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
