"""Token counts of byte-level BPE tokenizers from compiled finite-state transducers.

Two deterministic transducers do the work. The first splits text into the pieces that are
tokenized one by one (words with their leading space, numbers, runs of signs, white space,
English contractions). It has a dozen states, so the text is cut into many chunks that are read
side by side from every state at once; each chunk gives a map from entry to exit state, and a
parallel prefix scan composes these maps to tell each chunk's true entry state.

The second reads a piece byte by byte and says with every transition by how many tokens the
encoding grows or shrinks. A state holds what later tokens can depend on: for every place where
an unfinished token may have begun, its bytes so far, the token before it and the tokens up to
there. States are made when first met and shared by all pieces.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.text_arrays import Memo, Spans, slices

#: Symbols of one chunk that is read from every state.
CHUNK = 256
#: Transitions that a worker remembers; beyond it starts afresh.
REMEMBERED = 500_000

# Classes of characters that the splitting pattern tells apart; END follows each text.
LETTER, DIGIT, SIGN, SPACE, BLANK, QUOTE, S_T_M_D, R_V, L, E, END = range(11)
# States: nothing read, in a run, after one white character or several, after a quote that begins
# a piece, after "'r" or "'v", after "'l", after a whole contraction.
(NONE, WORD, NUMBER, SIGNS, ONE_SPACE, ONE_BLANK, SPACES, BLANKS, QUOTED, QUOTED_R_V, QUOTED_L, CONTRACTED) = range(12)
# What a transition says: a piece begins at this character, at the one before.
HERE, BEFORE = 1, 2


def split_step(state: int, kind: int) -> tuple[int, int]:
    """Next state and what is said when a character of class ``kind`` is read in ``state``."""
    letter = kind in (LETTER, S_T_M_D, R_V, L, E)
    run = WORD if letter else {DIGIT: NUMBER, SIGN: SIGNS, QUOTE: SIGNS}.get(kind)
    fresh = {SPACE: ONE_SPACE, BLANK: ONE_BLANK, QUOTE: QUOTED}.get(kind, run)
    late = state in (QUOTED_R_V, QUOTED_L)  # the letter after the quote begins a word unless the contraction is complete
    if kind == END:
        return NONE, HERE | (BEFORE if late else 0)
    if state == run and state != NONE:
        return run, 0
    if state in (ONE_SPACE, ONE_BLANK, SPACES, BLANKS) and kind in (SPACE, BLANK):
        return (SPACES if kind == SPACE else BLANKS), 0
    if state == ONE_SPACE:
        return run, 0
    if state == SPACES:
        return run, BEFORE
    if state == BLANKS:
        return fresh, BEFORE | HERE
    if state == QUOTED and kind in (S_T_M_D, R_V, L, SIGN, QUOTE):
        return {S_T_M_D: CONTRACTED, R_V: QUOTED_R_V, L: QUOTED_L}.get(kind, SIGNS), 0
    if (state, kind) in ((QUOTED_R_V, E), (QUOTED_L, L)):
        return CONTRACTED, 0
    if late:
        return (WORD, BEFORE) if letter else (fresh, BEFORE | HERE)
    return fresh, HERE


@lru_cache(maxsize=1)
def split_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Next states and sayings by ``state * 11 + class``, and the class of every code point."""
    steps = np.array([split_step(s, k) for s in range(12) for k in range(11)])
    kinds = np.full(0x110000, SIGN, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT), (r"\s+", BLANK)):
        for m in regex.finditer(pattern, every):
            kinds[ord(m[0][0]): ord(m[0][-1]) + 1] = kind
    for chars, kind in ((" ", SPACE), ("'", QUOTE), ("stmd", S_T_M_D), ("rv", R_V), ("l", L), ("e", E)):
        kinds[[ord(c) for c in chars]] = kind
    return steps[:, 0].astype(np.intp), steps[:, 1].astype(np.uint8), kinds


def piece_starts(kinds: np.ndarray, chunk: int = CHUNK) -> np.ndarray:
    """Where pieces begin in a row of classes; each END is a piece of its own."""
    step, says, _ = split_tables()
    n = len(kinds)
    lanes = -(-n // chunk)
    padded = np.full(lanes * chunk, END, np.intp)
    padded[:n] = kinds
    by_step = np.ascontiguousarray(padded.reshape(lanes, chunk).T)

    maps = np.repeat(np.arange(12)[:, None], lanes, 1)  # exit state by entry state and chunk
    for kind in by_step:
        maps = step[maps * 11 + kind]
    reach = 1
    while reach < lanes:  # after each round a map covers twice as many chunks
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach], 0)
        reach *= 2
    state = np.concatenate([[NONE], maps[NONE, :-1]])

    said = np.empty((chunk, lanes), np.uint8)
    for k, kind in enumerate(by_step):
        at = state * 11 + kind
        said[k], state = says[at], step[at]
    said = said.T.reshape(-1)[:n]
    begins = (said & HERE).astype(bool)
    begins[:-1] |= (said[1:] & BEFORE).astype(bool)
    return np.flatnonzero(begins)


#: How a token that is a single byte was made: by no merge.
BYTE = (-1, b"", b"")


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class CountingTransducer:
    """Counts the BPE tokens of byte strings; compiled from the merges as pieces need it."""

    def __init__(self, vocabulary: set[bytes], merges: dict[tuple[bytes, bytes], int]):
        self.vocabulary, self.merges = vocabulary, merges
        self.unfinished = {t[:k] for t in vocabulary for k in range(1, len(t))}
        self.made = {a + b: (rank, a, b) for (a, b), rank in merges.items()}
        self.together: dict[tuple[bytes, bytes], bool] = {}
        self.restart()

    def restart(self) -> None:
        start = ((b"", None, 0),)
        self.states, self.numbers, self.steps = [start], {start: 0}, {}

    def stay_apart(self, a: bytes, b: bytes) -> bool:
        """Whether token ``b`` can follow token ``a``: no merge ever joins them.

        The merges that made both are taken back, the latest first. What then faces each other at
        the border would have been joined if its own merge came before the one just taken back; of
        equal merges the one further left comes first.
        """
        known = self.together.get((a, b))
        if known is not None:
            return known
        key, before, never = (a, b), len(self.merges), len(self.merges)
        while True:
            known = self.merges.get((a, b), never) >= before
            (made_a, _, right), (made_b, left, _) = self.made.get(a, BYTE), self.made.get(b, BYTE)
            if not known or made_a == made_b == -1:
                break
            if made_a > made_b:
                a, before = right, made_a
            else:
                b, before = left, made_b + 1
        if len(self.together) > REMEMBERED:
            self.together.clear()
        self.together[key] = known
        return known

    def step(self, state: int, byte: int) -> tuple[int, int]:
        """Makes the transition: the next state and the change in the number of tokens."""
        longer = [(begun + bytes([byte]), last, tokens) for begun, last, tokens in self.states[state]]
        token, tokens = next((t, n + 1) for t, last, n in longer if t in self.vocabulary and (last is None or self.stay_apart(last, t)))
        after = ((b"", token, 0), *((t, last, n - tokens) for t, last, n in longer if t in self.unfinished))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        self.steps[state << 8 | byte] = number, tokens
        return number, tokens

    def count(self, data: bytes) -> int:
        if len(self.steps) > REMEMBERED:
            self.restart()
        state, total, steps = 0, 0, self.steps
        for byte in data:
            found = steps.get(state << 8 | byte)
            state, change = found or self.step(state, byte)
            total += change
        return total


class TokenCounter:
    """Token counts of whole texts for a byte-level BPE tokenizer file in JSON."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        pre, model = spec["pre_tokenizer"], spec["model"]
        if spec["normalizer"] or pre["type"] != "ByteLevel" or pre["add_prefix_space"] or model["type"] != "BPE":
            raise ValueError("only byte-level BPE without normalizer and added space is supported")
        added = spec.get("added_tokens") or []
        if any(t[flag] for t in added for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.added = regex.compile("|".join(regex.escape(t["content"]) for t in sorted(added, key=lambda t: -len(t["content"])))) if added else None
        of = byte_characters()
        plain = {t["content"] for t in added}
        as_bytes = {t: bytes(of[c] for c in t) for t in model["vocab"] if t not in plain}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        merges = {(as_bytes[a], as_bytes[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.transducer = CountingTransducer(set(as_bytes.values()), merges)
        self.memo = Memo(1)

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; strings of added tokens inside a text count as one."""
        out = np.zeros(len(texts), np.int64)
        parts, owner = texts, np.arange(len(texts))
        if self.added and self.added.search("\n".join(texts)):
            cut = [self.added.split(t) for t in texts]
            out += [len(c) - 1 for c in cut]
            parts, owner = [p for c in cut for p in c], np.repeat(owner, [len(c) for c in cut])
        for first, last in slices(parts):
            np.add.at(out, owner[first:last], self._count(parts[first:last]))
        return out

    def _count(self, texts: list[str]) -> np.ndarray:
        flat = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = split_tables()[2][flat]
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        kinds[ends] = END
        start = piece_starts(kinds)
        stop = np.append(start[1:], len(flat))
        real = kinds[start] != END
        start, stop = start[real], stop[real]
        hashes, first, which = np.unique(Spans(flat).hash(start, stop), return_index=True, return_inverse=True)

        def count(new: np.ndarray) -> np.ndarray:
            pieces = (flat[start[i]: stop[i]].tobytes().decode("utf-32-le", "surrogatepass") for i in first[new].tolist())
            return np.array([[self.transducer.count(p.encode("utf-8", "surrogatepass"))] for p in pieces])

        counts = self.memo.rows(hashes, count)[:, 0].astype(np.int64)
        sums = np.concatenate([[0], np.cumsum(counts[which])])
        upto = np.searchsorted(start, ends)
        return np.diff(sums[np.concatenate([[0], upto])])


@lru_cache(maxsize=2)
def token_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every text.

    Counts equal those of the tokenizer itself without begin and end tokens. Null texts count as
    empty. The tokenizer file is read once by the driver and sent along with the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(definition.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(counter.count(texts))],
                names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
