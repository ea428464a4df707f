"""Small document tables for tests, with odd rows. All texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    """A table from ``(doc_id, text)`` or full tuples."""
    full = [r if len(r) == 5 else (r[0], r[1], "en", f"s{(r[0] or 0) % 3}", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def sentence(rng: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def odd_texts(seed: int = 1) -> list:
    rng = random.Random(seed)
    long = sentence(rng, 3000)
    texts = [None, "", " \n\t ", "one", "Ünï çode ☃ 日本語", long, long + " end", long, "a b c d", "a  b\tc d", "x" * 3000]
    return texts + [sentence(rng, rng.randrange(1, 60)) for _ in range(40)]
