"""Document fingerprints from closed syncmers, with DataFrame functions only.

A text is read as a row of words. Every window of ``2 * inner`` words holds ``inner + 1``
shorter substrings of ``inner`` words; the window is an anchor when the substring with the
smallest hash lies at its first or last place. Whether a window is chosen depends on its own
words alone, so a passage keeps its anchors wherever it stands and whatever surrounds it. The
fingerprint keeps all anchors with their places, so passages can be found and aligned; the share
of anchors that two fingerprints have in common tells how far the texts overlap.

In scripts written without spaces, and in runs of more than ``WORD_CHARS`` characters without
white space, every character is a word, so that an insertion changes only the anchors around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words of an inner substring; an anchor is twice as long.
INNER_WORDS = 2
#: Longest run without white space that counts as one word.
WORD_CHARS = 24
#: Characters that words are made of: all but white space and the scripts without spaces (Thai to Myanmar, Khmer, Chinese, Japanese).
IN_WORDS = "\\x21-\\u0DFF\\u10A0-\\u177F\\u1800-\\u2E7F\\u3130-\\u318F\\uA000-\\uF8FF\\uFB00-\\x{1FFFF}\\x{40000}-\\x{10FFFF}\\x00-\\x08\\x0E-\\x1F"
#: A short run of these as a whole, or else one character.
WORD = f"(?<![{IN_WORDS}])[{IN_WORDS}]{{1,{WORD_CHARS}}}+(?![{IN_WORDS}])|[^\\x20\\x09-\\x0D]"
#: Rows that make a block worth while when documents are put in order, and the most blocks.
BLOCK_ROWS = 5_000
BLOCKS_AT_MOST = 4_096


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also inside lambdas of array functions."""
    return F.transform(F.array(value), use)[0]


def syncmer_anchors(text: Column, inner: int = INNER_WORDS) -> Column:
    """The closed syncmers of ``text`` in text order: ``hash``, and ``word``, the place of its first word from 0.

    A text without any (fewer words than a window and its neighbours need) has one anchor,
    its own hash; an empty text has none.
    """
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    substrings = bind(words, lambda w: F.transform(
        w, lambda word, i: F.xxhash64(word, *[F.get(w, i + k) for k in range(1, inner)])))

    def anchors(h: Column) -> Column:
        def anchor(first: Column, i: Column) -> Column:
            last = F.get(h, i + inner)
            between = [F.get(h, i + k) for k in range(1, inner)]
            least = F.least(first, last)
            chosen = F.lit(True)
            for b in between:
                chosen = chosen & (least <= b)
            return F.when(chosen, F.struct(F.xxhash64(first, last).alias("hash"), i.alias("word")))

        # the last substrings run past the end of the text and start no window
        return F.filter(F.transform(F.slice(h, 1, F.greatest(F.size(h) - 2 * inner + 1, F.lit(0))), anchor), lambda a: a.isNotNull())

    return bind(bind(substrings, anchors), lambda a: F.when((F.size(a) > 0) | (text == ""), a).otherwise(
        F.array(F.struct(F.xxhash64(text).alias("hash"), F.lit(0).alias("word")))))


def fingerprint(text: Column, inner: int = INNER_WORDS) -> Column:
    """All anchors of a text with their places; null counts as empty."""
    return syncmer_anchors(F.coalesce(text, F.lit("")), inner)


def as_text(anchors: Column) -> Column:
    """A fingerprint written as ``hash:word`` for each anchor, joined by commas; the hash is in hexadecimal."""
    return F.array_join(F.transform(anchors, lambda a: F.concat(F.lower(F.hex(a["hash"])), F.lit(":"), a["word"].cast("string"))), ",")


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct anchor hashes that two fingerprinted texts have in common, 0 to 1.

    Two empty texts are alike (1), an empty text and any other are not (0).
    """
    a, b = a["hash"], b["hash"]
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b)))


def with_next(docs: DataFrame, columns: list[str], most_blocks: int = BLOCKS_AT_MOST) -> DataFrame:
    """Adds ``next``, a struct of ``columns`` of the document that follows by ascending ``doc_id``.

    The last document is followed by the first. Quantiles of the ids cut the table into blocks
    that are put in order side by side; the first document of each block is also laid at the end
    of the block before, so that no block needs another one. Rows without an id come first, and
    rows that share an id follow each other in the order of ``columns``.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    n, least = docs.select(F.count("*"), F.min(key)).first()
    blocks = min(most_blocks, max(1, n // BLOCK_ROWS))
    steps = [k / blocks for k in range(1, blocks)]
    cuts = docs.select(F.percentile_approx(key, steps, 100 * blocks)).first()[0] if steps else []
    starts = F.lit(sorted({least, *cuts}) if n else [0])  # the ids that begin a block
    own = F.size(F.filter(starts, lambda s: s <= key)) - 1
    before = F.pmod(own - 1, F.size(starts))
    places = F.when(F.array_contains(starts, key), F.array(F.struct(own.alias("block"), F.lit(False).alias("copy")), F.struct(before.alias("block"), F.lit(True).alias("copy"))))
    rows = docs.withColumn("place", F.explode(places.otherwise(F.array(F.struct(own.alias("block"), F.lit(False).alias("copy"))))))
    order = Window.partitionBy("place.block").orderBy("place.copy", key, *columns)
    return rows.withColumn("next", F.lead(F.struct(*columns)).over(order)).where(~F.col("place.copy")).drop("place")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text and of an edited version of it.

    The edited text has the last ``floor(n / 2)`` of its ``n`` code points replaced by as many
    (or all) of the first ones of the next document by id. Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint``, the likeness of the text's fingerprint to
    that of its edited version (``near_edited``) and to the next document's (``near_next``).
    Fingerprints are text, ``hash:word`` for each anchor.
    Null texts count as empty; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts, ["text"])  # fingerprints come after, so that only texts are moved
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next.text", F.lit(1), half))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), "text", F.col("next.text").alias("following"), edited.alias("edited"))
    rows = rows.select("doc_id", "n_chars", "edited", *(fingerprint(F.col(c)).alias(p) for c, p in (("text", "own"), ("edited", "other"), ("following", "after"))))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"),
        likeness(F.col("own"), F.col("after")).alias("near_next"),
    )
