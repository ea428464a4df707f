"""SentencePiece encoding by sampling without replacement, and decoding.

A text has many segmentations into pieces. They form a lattice, and a piece's score gives each of them
a probability. The sampler emits distinct segmentations as if they were drawn one after another without
putting any back: each one has its log probability perturbed by Gumbel noise, and the largest perturbed
values win. Nothing is enumerated. A best-first search keeps regions of the lattice, "like this
segmentation up to some piece, but different there", each with its largest perturbed value as an exact
bound; the best region is opened, its best segmentation is drawn, and what is left of it is split again.

Pieces never reach over the start of a word, so the lattice of a text is a chain of word lattices, and
a batch builds each distinct word's only once. Noise comes from hashes of the row key and the place in
the text, so a row gets the same samples wherever and however often it is worked on. Copies of a row that
follow each other are numbered, and each has noise of its own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.text_arrays import Spans, mix, slices

#: Segmentations of each text, and how sharply likely ones are preferred.
SAMPLES, SHARPNESS = 2, 1.0
#: What a character outside the vocabulary costs more than the least likely piece.
BYTE_PENALTY = 10.0
SPACE = 0x2581
#: Edges of known words' lattices beyond which a worker starts afresh.
REMEMBERED = 3_000_000
#: Characters that are worked on together; each takes a few hundred bytes of a worker's memory.
SLICE_CHARS = 250_000


def read_pieces(model_file: str) -> tuple[list[str], np.ndarray, np.ndarray, bool]:
    """What a model file says: pieces, their log probabilities, their types (1 normal, 6 byte, others never sampled), and whether a space goes before each text.

    Unigram models have log probabilities. BPE models only have ranks; by Zipf's law a piece's
    probability falls with its rank.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
        raise ValueError("only models that leave texts as they are are supported")
    if not model.trainer_spec.byte_fallback:
        raise ValueError("only models with byte fallback are supported")
    pieces, kinds = [p.piece for p in model.pieces], np.array([p.type for p in model.pieces])
    if any("▁" in p.lstrip("▁") for p in pieces):
        raise ValueError("only models whose pieces stay within words are supported")
    scores = np.array([p.score for p in model.pieces])
    if model.trainer_spec.model_type == model.trainer_spec.BPE:
        rank = np.where(scores < -len(pieces), len(pieces), -scores)
        scores = -np.log(rank + 3)
    normal = kinds == 1
    return pieces, scores - np.log(np.exp(scores[normal]).sum()), kinds, rules.add_dummy_prefix


class Lattice:
    """The lattices of distinct words: every character is a node, and so is every word's end.

    The edges of node ``i`` are ``edge[i]`` to ``edge[i + 1]``, shortest piece first: their ``size``,
    piece (``ids``, -1 for a character that is spelled in bytes), log probability given the node
    (``chance``) and running sum of probabilities (``upto``).
    """

    def __init__(self) -> None:
        self.size, self.ids = np.zeros(0, np.int8), np.zeros(0, np.int32)
        self.chance, self.upto = np.zeros(0, np.float32), np.zeros(0, np.float32)
        self.edge, self.nodes = np.zeros(1, np.int64), 0
        self.keys, self.places = np.zeros(1 << 20, np.uint64), np.zeros(1 << 20, np.int64)

    def first_nodes(self, codec: PieceCodec, hashes: np.ndarray, flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The first node of each of some distinct words; words that were met before are still there."""
        slot = (hashes & np.uint64(len(self.keys) - 1)).astype(np.intp)
        out = self.places[slot]
        new = np.flatnonzero(self.keys[slot] != hashes)
        if len(new):
            size = length[new]
            inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            out[new] = self.add(codec, flat[np.repeat(start[new], size) + inside], size)
            self.keys[slot[new]], self.places[slot[new]] = hashes[new], out[new]
        return out

    def put(self, name: str, used: int, values: np.ndarray) -> None:
        """Puts values behind the used ones of an array, which grows by half when it is full."""
        held = getattr(self, name)
        if used + len(values) > len(held):
            larger = np.empty(max(used + len(values), len(held) * 3 // 2), held.dtype)
            larger[:used] = held[:used]
            setattr(self, name, held := larger)
        held[used: used + len(values)] = values

    def add(self, codec: PieceCodec, chars: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Builds the lattices of words that are laid end to end in ``chars``."""
        first = np.cumsum(length + 1) - (length + 1)
        left = np.repeat(first + length, length + 1) - np.arange(int((length + 1).sum()))  # characters up to the word's end
        padded = np.zeros(len(left), np.uint32)
        padded[left > 0] = chars
        spans = Spans(padded)
        at, found = np.flatnonzero(left > 0), []
        for size in range(1, codec.longest + 1):
            at = at[left[at] >= size]
            ids = codec.find(spans.hash(at, at + size))
            known = ids >= 0 if size > 1 else slice(None)  # every character is an edge
            found.append((at[known], np.full(len(at[known]), size, np.int32), ids[known]))
        source, size, ids = map(np.concatenate, zip(*found))
        order = np.lexsort((size, source, left[source]))  # from the ends of the words backwards
        source, size, ids = source[order], size[order], ids[order]
        scores = np.where(ids >= 0, codec.scores[ids], codec.byte_score)
        begins = np.flatnonzero(np.diff(source, prepend=-1))
        nodes, beyond, chance = source[begins], np.zeros(len(left)), np.empty(len(source))
        levels = np.concatenate([np.flatnonzero(np.diff(left[nodes], prepend=-1)), [len(nodes)]])
        edges = np.append(begins, len(source))
        for a, b in pairwise(levels.tolist()):
            lo, hi = edges[a], edges[b]
            total = scores[lo:hi] + beyond[source[lo:hi] + size[lo:hi]]
            starts, counts = edges[a:b] - lo, np.diff(edges[a: b + 1])
            most = np.maximum.reduceat(total, starts)
            sums = most + np.log(np.add.reduceat(np.exp(total - np.repeat(most, counts)), starts))
            beyond[nodes[a:b]] = sums
            chance[lo:hi] = total - np.repeat(sums, counts)
        back = np.argsort(source, kind="stable")
        chance = chance[back]
        edge = np.concatenate([[0], np.cumsum(np.bincount(source, minlength=len(left)))])
        sums = np.concatenate([[0], np.cumsum(np.exp(chance))])
        upto = sums[1:] - np.repeat(sums[edge[:-1]], np.diff(edge))
        upto[edge[1:][np.diff(edge) > 0] - 1] = np.inf  # the last edge takes what rounding leaves
        used = int(self.edge[self.nodes])
        for name, values in (("size", size[back]), ("ids", ids[back]), ("chance", chance), ("upto", upto)):
            self.put(name, used, values)
        self.put("edge", self.nodes, edge + used)
        self.nodes += len(left)
        return first + self.nodes - len(left)

    def draw(self, nodes: np.ndarray, drawn: np.ndarray) -> np.ndarray:
        """An edge of each node, picked by a number between 0 and 1."""
        edge = self.edge[nodes]
        going = np.arange(len(nodes))
        while len(going):
            going = going[self.upto[edge[going]] < drawn[going]]
            edge[going] += 1
        return edge


class PieceCodec:
    """Samples segmentations of texts, and puts pieces together again."""

    def __init__(self, pieces: list[str], scores: np.ndarray, kinds: np.ndarray, lead: bool, sharpness: float = SHARPNESS):
        self.made_from = pieces, scores, kinds, lead, sharpness
        self.lead = " " if lead else ""
        self.lattice = Lattice()
        self.scores = (scores * sharpness).astype(np.float32)
        normal = np.flatnonzero(kinds == 1)
        self.byte_score = float(self.scores[normal].min()) - BYTE_PENALTY
        self.longest = max(len(pieces[i]) for i in normal)
        self.byte_ids = np.array([pieces.index(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.bytes = [p.replace("▁", " ").encode() if k == 1 else b"" for p, k in zip(pieces, kinds.tolist())]
        for b, i in enumerate(self.byte_ids.tolist()):
            self.bytes[i] = bytes([b])
        flat = np.frombuffer("".join(pieces[i] for i in normal).encode("utf-32-le"), np.uint32)
        size = np.array([len(pieces[i]) for i in normal])
        end = np.cumsum(size)
        hashes = Spans(flat).hash(end - size, end)
        # Two tables by different bits of the hash: what finds its place taken in the first goes to the second.
        self.keys, self.places = np.zeros((2, 1 << 20), np.uint64), np.full((2, 1 << 20), -1, np.int32)
        for table, shift in enumerate((0, 24)):
            slot = (hashes >> np.uint64(shift)) & np.uint64((1 << 20) - 1)
            self.keys[table, slot], self.places[table, slot] = hashes, normal
            lost = self.keys[table, slot] != hashes
            hashes, normal = hashes[lost], normal[lost]
        if len(hashes):
            raise ValueError("too many pieces")

    def __reduce__(self):  # it is sent to workers small, and each builds it once
        return PieceCodec, self.made_from

    def find(self, hashes: np.ndarray) -> np.ndarray:
        out = np.full(len(hashes), -1, np.int32)
        for table, shift in enumerate((0, 24)):
            slot = (hashes >> np.uint64(shift)) & np.uint64((1 << 20) - 1)
            hit = self.keys[table, slot] == hashes
            out[hit] = self.places[table, slot[hit]]
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.bytes[i] for i in ids]).decode("utf-8", "replace").removeprefix(self.lead)

    def sample(self, texts: list[str], keys: np.ndarray, samples: int = SAMPLES) -> Iterator[tuple[int, int, np.ndarray, float, float]]:
        """Up to ``samples`` distinct segmentations of each text, likeliest to be drawn first.

        Yields text, number of the sample, piece ids, log probability, and the log of the probability
        that the segmentation is among those drawn. ``keys`` seed the noise of each text.
        """
        texts = [self.lead + t if t else t for t in texts]
        length = np.array([len(t) for t in texts])
        begins = np.concatenate([[0], np.cumsum(length)])
        flat = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).copy()
        flat[flat == 32] = SPACE
        space = flat == SPACE
        cut = np.ones(len(flat) + 1, bool)
        cut[1:-1] = space[1:] & ~space[:-1]
        cut[begins] = True
        word = np.flatnonzero(cut[:-1])
        stop = np.append(word[1:], len(flat))
        distinct, at, which = np.unique(Spans(flat).hash(word, stop), return_index=True, return_inverse=True)
        if self.lattice.edge[self.lattice.nodes] > REMEMBERED:
            self.lattice = Lattice()
        lattice = self.lattice
        node = np.repeat(lattice.first_nodes(self, distinct, flat, word[at], (stop - word)[at])[which] - word, stop - word) + np.arange(len(flat))  # node of each character
        seeds = mix(keys.astype(np.uint64) + np.uint64(0x5EED))

        def noise(texts_: np.ndarray, places: np.ndarray, salt: int) -> np.ndarray:
            drawn = mix(seeds[texts_] + mix((places.astype(np.uint64) << np.uint64(16)) + np.uint64(salt)))
            return ((drawn >> np.uint64(11)).astype(float) + 0.5) / 2.0**53

        text = np.repeat(np.arange(len(texts)), length)  # of each character
        chosen = np.full(len(flat), -1)  # the edge taken at each character where a piece begins
        turn, barred = np.full(len(texts), -1), [[] for _ in texts]
        value = -np.log(-np.log(noise(np.arange(len(texts)), np.zeros(len(texts)), 1)))
        regions: list[list] = [[] for _ in texts]
        found: list[list] = [[] for _ in texts]
        live, start, end = list(range(len(texts))), word, stop
        for number in range(samples):
            while len(start):  # one more piece in every word
                edge = lattice.draw(node[start], noise(text[start], start - begins[text[start]], 4 * number + 2))
                chosen[start] = edge
                after = start + lattice.size[edge]
                start, end = after[after < end], end[after < end]
            places = np.flatnonzero(chosen >= 0)
            edges, owner = chosen[places], text[places]
            chance = lattice.chance[edges].astype(float)
            bounds, sums = np.searchsorted(places, begins), np.concatenate([[0], np.cumsum(chance)])
            # What is left of each region: other pieces at each place from where the path left the one before.
            left, options = -np.expm1(np.minimum(chance, 0)), lattice.edge[node[places] + 1] - lattice.edge[node[places]] - 1
            for i in live if number else ():
                k = int(np.searchsorted(places, turn[i]))
                left[k] -= np.exp(lattice.chance[barred[i]].astype(float)).sum()
                options[k] -= len(barred[i])
            mass = np.log(np.maximum(left, 1e-300)) + sums[:-1] - sums[bounds[owner]]
            gumbel = mass - np.log(-np.log(noise(owner, places - begins[owner], 4 * number + 3)))
            highest = -np.logaddexp(-value[owner], -gumbel)
            highest[(options <= 0) | (left <= 0) | (places < turn[owner])] = -np.inf
            more, still = [], []
            for i in live:
                a, b = int(bounds[i]), int(bounds[i + 1])
                found[i].append((places[a:b], edges[a:b], sums[b] - sums[a]))
                best = highest[a:b]
                for _ in range(min(samples - number, b - a)):
                    k = int(best.argmax())
                    if best[k] == -np.inf:
                        break
                    used = [int(edges[a + k]), *(barred[i] if places[a + k] == turn[i] else ())]
                    heapq.heappush(regions[i], (-float(best[k]), number, k, int(places[a + k]), used))
                    best[k] = -np.inf
                if number + 1 == samples or not regions[i]:
                    continue
                bound, origin, k, place, used = heapq.heappop(regions[i])
                value[i], turn[i], barred[i] = -bound, place, used
                path, taken, _ = found[i][origin]
                chosen[begins[i]: begins[i + 1]] = -1
                chosen[path[:k]] = taken[:k]
                lo, hi = lattice.edge[node[place]], lattice.edge[node[place] + 1]
                open_ = np.exp(lattice.chance[lo:hi].astype(float))
                open_[np.array(used) - lo] = 0
                upto = np.cumsum(open_)
                drawn = noise(np.array([i]), np.array([place - begins[i]]), 4 * number + 5)[0] * upto[-1]
                edge = int(lo + min(np.searchsorted(upto, drawn, "right"), np.flatnonzero(open_)[-1]))
                chosen[place] = edge
                w, last = int(np.searchsorted(word, place, "right")) - 1, int(np.searchsorted(word, begins[i + 1]))
                after = place + int(lattice.size[edge])
                again = slice(w + (after >= stop[w]), last)
                starts = word[again].copy()
                if after < stop[w]:
                    starts[0] = after
                more.append((starts, stop[again]))
                still.append(i)
            live = still
            resting = np.ones(len(texts), bool)
            resting[live] = False
            chosen[resting[text]] = -1
            start, end = map(np.concatenate, zip(*more)) if more else (np.zeros(0, np.intp),) * 2
        for i, paths in enumerate(found):
            cut_off = -regions[i][0][0] if regions[i] else -np.inf  # the value that the next one would have had
            for number, (places, edges, chance) in enumerate(paths):
                over = chance - cut_off
                inclusion = 0.0 if over > 700 else over if over < -30 else float(np.log(-np.expm1(-np.exp(over))))
                yield i, number, self.spell(lattice.ids[edges], flat[places]), float(chance), inclusion

    def spell(self, ids: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Piece ids, with the bytes of characters that have no piece."""
        unknown = np.flatnonzero(ids < 0)
        if not len(unknown):
            return ids
        spelled = [self.byte_ids[list(chr(c).encode("utf-8", "surrogatepass"))] for c in chars[unknown].tolist()]
        parts, before = [], 0
        for at, more in zip(unknown.tolist(), spelled):
            parts += [ids[before:at], more]
            before = at + 1
        return np.concatenate([*parts, ids[before:]])


def number_copies(ids: np.ndarray, last: tuple[int, int]) -> np.ndarray:
    """How many equal ids stand right before each; ``last`` is the id before the first, and its number."""
    new = np.diff(ids, prepend=last[0]) != 0
    at = np.arange(len(ids))
    begin = np.maximum.accumulate(np.where(new, at, -1))
    return np.where(begin < 0, last[1] + 1 + at, at - begin)


def sample_pieces(docs: DataFrame, model_file: str, samples: int = SAMPLES, sharpness: float = SHARPNESS) -> DataFrame:
    """Distinct sampled segmentations of every whole text, one row for each.

    Returns ``doc_id, sample`` (from 0), ``pieces`` (ids), ``log_prob``, ``log_inclusion`` (log of the
    probability to be among the samples) and ``restored``, whether decoding gives the text again. Null
    and empty texts have one segmentation, without pieces; a text with fewer segmentations than
    ``samples`` has them all. The noise is seeded by ``doc_id``, and by the number of rows with the same
    one (or without one) right before, so that a repeated document gets other samples each time.
    """
    sent = docs.sparkSession.sparkContext.broadcast(PieceCodec(*read_pieces(model_file), sharpness))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, before = sent.value, (0, -1)
        for batch in batches:
            if not batch.num_rows:
                continue
            texts, ids = batch.column(1).to_pylist(), batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False)
            copy = number_copies(ids, before)
            before = int(ids[-1]), int(copy[-1])
            seeds = np.where(copy > 0, mix(ids.view(np.uint64) + mix(copy.astype(np.uint64))), ids.view(np.uint64))
            for first, last in slices(texts, SLICE_CHARS):
                rows = list(codec.sample(texts[first:last], seeds[first:last], samples))
                text, number, pieces, chance, inclusion = zip(*rows)
                ends = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.array(text) + first)), pa.array(number, pa.int32()),
                    pa.ListArray.from_arrays(ends, np.concatenate(pieces).astype(np.int32)), pa.array(chance, pa.float64()), pa.array(inclusion, pa.float64()),
                    pa.array([codec.decode(p.tolist()) == texts[first + i] for i, p in zip(text, pieces)]),
                ], names=["doc_id", "sample", "pieces", "log_prob", "log_inclusion", "restored"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, sample int, pieces array<int>, log_prob double, log_inclusion double, restored boolean")
