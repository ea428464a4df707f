"""Personal data in texts: exact patterns, and a conditional random field for what they miss.

Four patterns find e-mail addresses, IP addresses, payment cards and phone numbers in their usual
forms. A linear-chain conditional random field over word shapes, trained from the small labelled table
below, reads the words around every digit, ``@`` and spelt-out ``at`` or ``dot``, and adds spans in other
forms, such as phone numbers without a country code or ``name at host dot example``. Spans of the patterns
always stay; an added span never touches one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.text_arrays import Words, slices

KINDS = ("email", "ip", "card", "phone")
#: Words before and after a marked word that are read with it.
NEAR = 2

# Invented examples; [kind words] marks personal data.
LABELLED = """
please write to [email mara.lind at mailbox dot example] about it
his address is [email joe(at)post.example] since may
contact [email ana_ruiz[at]shop.example] or come by
mail [email t.berg @ work.example] for the keys
call me at [phone (244) 555-4688] after nine
her number is [phone 555-010-4477] and she waits
ring [phone 030 555 01234] or the door
the office, [phone (602) 555-9039] , is open
fax [phone 0171/5550123] before noon
tel. [phone 555 0142 8890] for tickets
phone [phone 020 7946 0958] today
reach us on [phone 1-800-555-0199] any time
the host [ip 10.0.0.12:8080] did not answer
ping [ip 192.168.4.20/24] and wait
node [ip 172.16.0.9:22] is down
paid with [card 4111/1111/1111/1111] last week
card [card 5500.0000.0000.0004] was refused
the card no. [card 4000_1234_5678_9010] has expired
in 2024 the town had 12,500 people and 3 schools
chapter 7 has 24 pages and 113 notes
the price rose from 19.99 to 24.50 in 2 weeks
on 12/05/2023 at 10:30 we met 4 friends
version 2.4.1 fixed 17 bugs
password=29e5b7d2b3fc74d679 and the rest
token = "77bbad26ca7ed0a1736a7470461894fd3b9ac859" was found
the key 3d4bc476f7469ffa8a4f opens it
order 8841-22 shipped on day 14
see page 1012 and page 2044 of volume 3
room 405 on floor 4 costs 120 a night
a 5 b 6 c 7 d 8 e 9
he said @home and @work are tags
about 1,250,000 of 3,400,000 voted in 1998
the id 20240117 and the id 993120 differ
from 1914 to 1918 and from 1939 to 1945
isbn 978-3-16-148410-0 is a book
copyright 2019 2020 2021 by the authors
write to [email lena.voss (at) post.example] for a place
ask [email tomas at gardens dot example] for seeds
send it to [email j_marsh at north.example] by friday
the U.S. army was at war by then
he was at home when the rain began
at the end of the day they met at noon
she looked at him and at the sea
at least it is over, at last
the U.K. and the U.S. were at peace
a shop, e.g. the one at the corner, is open
they live at St. Mary's, at the river
a dot on the map is a town
the first dot is red and the next dot is blue
the dot com years are over
well-known people stood at the well-kept gate
it began at once. Then it stopped at dawn.
they sat at at least two tables, at at most four
the item(s) at hand and/or those at sea
"""

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


def passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all pattern matches, leftmost first for each kind, in code points."""
    out, free = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            out.append((0, start, free := m.end()))
    if _DIGIT.search(text):
        out += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                out.append((2, *m.span()))
        if "+" in text:
            out += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return out


def shape(word: str) -> str:
    """Letters as ``a``, digits as ``9``, runs of the same kind once, other characters as they are."""
    return re.sub(r"(a|9)\1+", r"\1", re.sub(r"[^\W\d_]", "a", re.sub("[0-9]", "9", word[:64])))


def features(words: list[str]) -> list[list[str]]:
    """What the model sees of each word: its shape, its number of digits, and its neighbours'."""
    shapes = [shape(w.strip(".,;:!?\"'")) for w in words]
    digits = [min(len(_DIGIT.findall(w)), 17) for w in words]
    small = [w if w in ("at", "dot", "@") else "" for w in (w.lower().strip("()[]{}<>") for w in words)]
    own = [f"{s}|{n}" for s, n in zip(shapes, digits)]
    around, joins = ["", *own, ""], ["", *small, ""]
    ahead = [f"{a} {b}" for a, b in zip(small, [*small[2:], "", ""])]  # "at ... dot" is an address, "at" alone seldom
    return [[f"s{s}", f"d{n}", f"o{o}", f"w{w}", f"p{a}", f"n{b}", f"after {c}", f"before {d}", f"ahead {e}", f"next {f}"]
            for s, n, o, w, a, b, c, d, e, f in zip(shapes, digits, own, small, around, around[2:], joins, joins[2:], ahead, [*ahead[1:], ""])]


class ShapeField:
    """A linear-chain conditional random field; label 0 is no personal data, ``k + 1`` is kind ``k``."""

    def __init__(self, table: str = LABELLED, rounds: int = 150, rate: float = 0.5, shrink: float = 0.002):
        rows = [self.read(line) for line in table.strip().splitlines()]
        names = sorted({f for words, _ in rows for fs in features(words) for f in fs})
        self.index = {f: i for i, f in enumerate(names)}
        n = len(KINDS) + 1
        self.weights, self.steps = np.zeros((len(names) + 1, n)), np.zeros((n, n))
        rows = [(self.places(words), np.array(labels)) for words, labels in rows]
        square = [np.full_like(self.weights, 1e-3), np.full_like(self.steps, 1e-3)]
        for _ in range(rounds):
            slopes = [-shrink * len(rows) * self.weights, -shrink * len(rows) * self.steps]
            for places, labels in rows:
                self.add_slopes(places, labels, slopes)
            for w, s, g in zip((self.weights, self.steps), square, slopes):
                s += g * g
                w += rate * g / np.sqrt(s)
            self.weights[-1] = 0  # stands for features not seen in training

    @staticmethod
    def read(line: str) -> tuple[list[str], list[int]]:
        words, labels, now = [], [], 0
        for word in line.split():
            if word[0] == "[" and word[1:] in KINDS:
                now = KINDS.index(word[1:]) + 1
                continue
            ends = now and word[-1] == "]"
            words.append(word[:-1] if ends else word)
            labels.append(now)
            now = 0 if ends else now
        return words, labels

    def places(self, words: list[str]) -> np.ndarray:
        return np.array([[self.index.get(f, len(self.index)) for f in fs] for fs in features(words)])

    def add_slopes(self, places: np.ndarray, labels: np.ndarray, slopes: list[np.ndarray]) -> None:
        """Adds the gradient of the labels' log probability, by the forward-backward sums."""
        given, t = self.weights[places].sum(1), len(labels)
        ahead, back = np.zeros_like(given), np.zeros_like(given)
        ahead[0] = given[0]
        for i in range(1, t):
            ahead[i] = given[i] + np.logaddexp.reduce(ahead[i - 1][:, None] + self.steps, axis=0)
            back[t - 1 - i] = np.logaddexp.reduce(self.steps + (given[t - i] + back[t - i])[None, :], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        off = -np.exp(ahead + back - total)
        off[np.arange(t), labels] += 1
        for column in places.T:
            np.add.at(slopes[0], column, off)
        for i in range(1, t):
            slopes[1] -= np.exp(ahead[i - 1][:, None] + self.steps + (given[i] + back[i])[None, :] - total)
        np.add.at(slopes[1], (labels[:-1], labels[1:]), 1)

    def decode(self, runs: list[list[str]]) -> list[np.ndarray]:
        """The likeliest labels of many runs of words, by Viterbi steps over all of them at once."""
        if not runs:
            return []
        order = sorted(range(len(runs)), key=lambda i: -len(runs[i]))
        length = np.array([len(runs[i]) for i in order])
        given = [self.weights[self.places(runs[i])].sum(1) for i in order]
        best = np.array([g[0] for g in given])
        final, came = best.copy(), []
        for t in range(1, int(length[0])):
            live = int((length > t).sum())
            through = best[:live, :, None] + self.steps
            came.append(through.argmax(1))
            best = through.max(1) + np.array([g[t] for g in given[:live]])
            final[:live] = best
        out: list[np.ndarray] = [np.zeros(0, int)] * len(runs)
        for k, i in enumerate(order):
            labels = [int(final[k].argmax())]
            for t in range(int(length[k]) - 2, -1, -1):
                labels.append(int(came[t][k, labels[-1]]))
            out[i] = np.array(labels[::-1])
        return out


_MARK = np.zeros(256, bool)
_MARK[[*range(48, 58), 64]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def spelt_out(flat: np.ndarray) -> np.ndarray:
    """Where ``at`` or ``dot`` begins, in any case and with no letter on either side; ``flat`` has a space at both ends."""
    out, letter, small = np.zeros(len(flat), bool), _LETTER[flat], flat | 32
    for word in (b"at", b"dot"):
        n = len(flat) - len(word) - 1
        if n > 0:
            found = ~letter[:n] & ~letter[len(word) + 1:]
            for k, byte in enumerate(word, 1):
                found &= small[k: k + n] == byte
            out[1: n + 1] |= found
    return out


def marked_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of words around digits, ``@`` and spelt-out ``at`` or ``dot``: text, first word and last word of each, with the words' places.

    Returns (text, run, start, end) columns as one array by word, in code points.
    """
    read = Words(texts, lower=False)
    marks = np.concatenate([[0], np.cumsum(_MARK[read.flat] | spelt_out(read.flat))])
    marked = np.flatnonzero(marks[read.end] > marks[read.start])
    text = np.repeat(np.arange(len(texts)), np.diff(read.begins))
    near = (marked[:, None] + np.arange(-NEAR, NEAR + 1)).ravel()
    owner = np.repeat(text[marked], 2 * NEAR + 1)
    inside = (near >= read.begins[owner]) & (near < read.begins[owner + 1])
    words = np.unique(near[inside])
    points = np.concatenate([[0], np.cumsum((read.flat & 0xC0) != 0x80)])  # code points before each byte
    first_byte = np.cumsum([1, *(len(t.encode("utf-8", "surrogatepass")) + 1 for t in texts)])
    base = points[first_byte[text[words]]]
    return text[words], words, np.stack([points[read.start[words]] - base, points[read.end[words]] - base])


def field_spans(texts: list[str], field: ShapeField) -> list[list[tuple[int, int, int]]]:
    """Spans that the random field finds in each text."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    text, words, (start, end) = marked_runs(texts)
    if not len(words):
        return out
    cuts = np.flatnonzero((np.diff(words) != 1) | (np.diff(text) != 0)) + 1
    bounds = list(pairwise([0, *cuts.tolist(), len(words)]))
    read = [texts[t][a:b] for t, a, b in zip(text.tolist(), start.tolist(), end.tolist())]
    for (a, b), labels in zip(bounds, field.decode([read[a:b] for a, b in bounds])):
        edges = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
        for i, j in pairwise(edges):
            if labels[i]:
                whole = texts[text[a]][start[a + i]: end[a + j - 1]]
                left, right = len(whole) - len(whole.lstrip(".,;:!?\"'")), len(whole.rstrip(".,;:!?\"'"))
                if left < right:
                    out[text[a]].append((int(labels[i]) - 1, int(start[a + i]) + left, int(start[a + i]) + right))
    return out


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every whole text; null texts count as empty.

    Returns ``doc_id``, the number of pattern matches of each kind (``n_email, n_ip, n_card,
    n_phone``), the SHA-256 of their joined spans (``base_sha256``), ``spans`` with the added ones as
    ``kind:start:end`` in code points, and ``n_added``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ShapeField())
    columns = [f"n_{k}" for k in KINDS]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            base = [pattern_spans(t) for t in texts]
            added: list[list] = []
            for first, last in slices(texts):
                added += field_spans(texts[first:last], sent.value)
            added = [[s for s in more if all(s[2] <= a or b <= s[1] for _, a, b in own)] for own, more in zip(base, added)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                *(pa.array([sum(s[0] == k for s in own) for own in base], pa.int64()) for k in range(len(KINDS))),
                pa.array([hashlib.sha256(joined(own).encode()).hexdigest() for own in base], pa.string()),
                pa.array([joined(own + more) for own, more in zip(base, added)], pa.string()),
                pa.array([len(more) for more in added], pa.int64()),
            ], names=["doc_id", *columns, "base_sha256", "spans", "n_added"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in columns) + ", base_sha256 string, spans string, n_added long"
    return rows.mapInArrow(find, schema)
