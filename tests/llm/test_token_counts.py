"""Token counts against the tokenizer itself."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from tabspark.llm import token_counts
from tests.llm.rows import SCHEMA, documents, odd_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def hard_texts():
    rng = random.Random(1)
    fixed = ["it's 'tis 're're we've I'd ''s 's 'l 'r 'v 'll", "<|endoftext|> a<|endoftext|>", "日本語 123４５ ☃☃ !!'s\n'll", "a'r", "a'l", "x" * 5000, "\x85 \x1c 　y"]
    return fixed + ["".join(rng.choice("ab strevmld'' \n\t.1é") for _ in range(rng.randrange(60))) for _ in range(1500)]


def test_counts_equal_the_tokenizer(spark):
    texts = odd_texts() + hard_texts()
    want = [len(e.ids) for e in Tokenizer.from_file(FILE).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = {r.doc_id: r for r in token_counts.count_tokens(documents(spark, list(enumerate(texts))), FILE).collect()}
    assert [got[i].n_tokens for i in range(len(texts))] == want
    assert all(got[i].n_bytes == len((t or "").encode()) and got[i].over_limit == (want[i] > 512) for i, t in enumerate(texts))
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA), FILE).count() == 0


def test_chunks_do_not_change_the_pieces():
    kinds = np.random.default_rng(2).integers(0, 11, 5000)
    whole = token_counts.piece_starts(kinds, 5000)
    assert all((token_counts.piece_starts(kinds, c) == whole).all() for c in (1, 7, 64, 1000))
