"""Token alignment against whole texts encoded by the tokenizers themselves. All texts are made up."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabspark.llm.token_alignment import align_tokens, coalesce
from tabspark.llm.token_counts import byte_characters
from tests.llm.rows import documents, odd_texts

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spelled_tokens(texts):
    """``(id, bytes)`` of the tokens of both tokenizers for each text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    of = byte_characters()
    for text in texts:
        ids = a.encode(" " + text, add_special_tokens=False).ids
        left = [(i, bytes(of[c] for c in a.id_to_token(i))) for i in ids]
        right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
        whole = (" " + text).encode()
        ok = text and b"".join(t for _, t in left) == whole == b"".join(t for _, t in right)
        yield (left, right) if ok else ([], [])


def places(tokens):
    at, out = 0, []
    for i, data in tokens:
        out.append((i, at, at + len(data)))
        at += len(data)
    return out


def expected(texts):
    rows, linked_in, all_links = [], Counter(), []
    for left, right in spelled_tokens(texts):
        left, right = places(left), places(right)
        links = [(a, b) for a, s, e in left for b, s2, e2 in right if s < e2 and s2 < e]
        linked_in.update(set(links))
        all_links.append(links)
        cuts = sorted({e for *_, e in left} & {e for *_, e in right})
        groups = []
        for lo, hi in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(i) for i, s, _ in side if lo <= s < hi) for side in (left, right)))
        rows.append([len(left), len(right), len(groups), len(links), sha256(";".join(groups).encode()).hexdigest() if groups else ""])
    best = defaultdict(int)
    for (a, _), n in linked_in.items():
        best[a] = max(best[a], n)
    for row, links in zip(rows, all_links):
        row[4:4] = [sum(linked_in[p] == best[p[0]] for p in links), sum(linked_in[p] for p in links)]
    return [tuple(r) for r in rows]


@pytest.mark.parametrize("frequent", [3, 1 << 17])
def test_agrees_with_brute_force(spark, frequent):
    texts = [t or "" for t in odd_texts(4)][:30]
    texts = [t[:400] for t in texts] + [" two  spaces ", "a▁b", "it's <|endoftext|> here", "<s> x</s>", "naïve façade—ok", "a  b 　c", "tab\tand \n lines\n\n", "don't 's 12 345", "😀 ok 👩‍👩‍👧"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "two words"), (3, "two words"), (3, "two words"), (7, None)]
    got = align_tokens(documents(spark, rows).repartition(3).withColumn("n_a", F.lit("clash")), *FILES, frequent=frequent).collect()
    want = expected([t or "" for _, t in rows])
    assert Counter((r[0], *r[1:]) for r in got) == Counter((i, *w) for (i, _), w in zip(rows, want))


def test_empty_table(spark):
    assert align_tokens(documents(spark, []), *FILES).count() == 0


def test_intervals_with_gaps():
    a, b = np.array([[0, 3], [5, 6], [6, 9]]), np.array([[2, 5], [6, 7], [7, 12]])
    group_a, group_b, first, count = coalesce(a[:, 0], a[:, 1], b[:, 0], b[:, 1])
    assert group_a.tolist() == [0, 1, 2] and group_b.tolist() == [0, 2, 2]
    assert first.tolist() == [0, 1, 1] and count.tolist() == [1, 0, 2]
