"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. Each of its documents is expected ``target / size``
times; the expected copies are summed up along the source, one random offset is added, and a
document is taken once for every whole number that the sum crosses there. Documents are lined up
by size, so that each stretch of equal sizes is thinned or repeated evenly and the words taken
come close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabspark.session import work_dir

#: Words are runs of these.
WORD = "[^\\x20\\x09-\\x0D]+"
#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix, as a share of all words, and the most that a source is repeated.
SHARE, REPEATS = 1.5, 2.0
#: Documents that are lined up in one window.
BLOCK_ROWS = 100_000
SEED = 17


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, repeats: float = REPEATS) -> DataFrame:
    """Target words of each source: ``source, source_size, n_docs, target``.

    ``sizes`` has one row for each source, which a single task can hold. The words to give out,
    ``share`` of all, are shared by weight; no source gets more than ``repeats`` times its size,
    and what is left over is shared again among the others. Lined up by how soon they fill, the
    sources up to some place are full and all others share the rest, which running sums tell.
    """
    everything = Window.partitionBy(F.lit(0))
    rank = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("most", repeats * F.col("source_size"))
    rows = rows.withColumn("fills_at", F.col("most") / F.col("weight")).withColumn("all", share * F.sum("source_size").over(everything))
    full_first = everything.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, after = full_first.rowsBetween(Window.unboundedPreceding, -1), full_first.rowsBetween(0, Window.unboundedFollowing)
    # the level if all before this source are full and the others share the rest
    level = (F.col("all") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    rows = rows.withColumn("level", level)
    open_level = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(everything)["level"]
    target = F.least(F.coalesce(open_level * F.col("weight"), F.col("most")), F.col("most"))
    return rows.select("source", "source_size", "n_docs", target.alias("target"))


def take_copies(docs: DataFrame, seed: int = SEED, keep: tuple[str, ...] = ()) -> DataFrame:
    """How often each document is taken: ``doc_id, source, size, source_size, target, copies``.

    Texts count by their words; null texts have none. A null source is a source of its own. The
    result depends on ids, sources and sizes alone, not on how rows are spread. Rows that share
    id, source and size are taken in turn, in the order of the columns ``keep``, which are returned too.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "source-mix")
    docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), *keep).write.parquet(f"{folder}/sizes")
    rows = spark.read.parquet(f"{folder}/sizes")

    # Sizes of about a tenth more than the one before share a band; bands of many rows are dealt out by id.
    band = F.floor(F.log(1.1, F.col("size") + 1)).cast("int")
    bands = rows.withColumn("band", band).groupBy("source", "band").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    totals = bands.groupBy("source").agg(F.sum("words").alias("source_size"), F.sum("n").alias("n_docs"))
    most = bands.agg(F.max("n")).first()[0] or 0
    parts = -(-most // BLOCK_ROWS) or 1
    rows = rows.withColumn("band", band).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(parts)).cast("int"))

    blocks = rows.groupBy("source", "band", "part").agg(F.count("*").alias("n"))
    along = Window.partitionBy("source").orderBy("band", "part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(along), F.lit(0))).drop("n")
    rates = source_targets(totals).withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    offset = F.pmod(F.xxhash64("b.source", F.lit(seed)), F.lit(2**20)) / 2.0**20  # few binary digits keep the sums exact
    blocks = blocks.alias("b").join(rates.alias("r"), F.col("b.source").eqNullSafe(F.col("r.source"))).select(
        "b.*", "source_size", "target", "rate", offset.alias("offset"))
    blocks.write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    place = Window.partitionBy("source", "band", "part").orderBy("size", F.xxhash64("doc_id", F.lit(seed)), "doc_id", *keep)
    rows = rows.withColumn("place", F.row_number().over(place))
    same = F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.band") == F.col("b.band")) & (F.col("d.part") == F.col("b.part"))
    rank = F.col("before") + F.col("place")
    crossed = F.floor(rank * F.col("rate") + F.col("offset")) - F.floor((rank - 1) * F.col("rate") + F.col("offset"))
    return rows.alias("d").join(blocks.alias("b"), same).select(
        "d.doc_id", "d.source", "d.size", "b.source_size", "b.target", crossed.cast("long").alias("copies"), *(f"d.{c}" for c in keep))
