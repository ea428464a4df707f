"""Connected components of a table of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.session import work_dir
from tabspark.sources.tables import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node, component``.

    ``links`` has two columns of nodes of one type (numbers or text), in any direction; repeated links
    and links to itself do no harm, links with a null are left out. Each round hangs every node's larger
    neighbours on its smallest one and then every node on the smallest of its smaller ones, which keeps
    components and ends in one star for each. Every round is written to the shared folder. The smallest
    neighbours are written before they are joined, so that both sides of the join come from a shuffle
    and adaptive execution can spread the links of a single node over tasks.
    """
    folder = work_dir(links.sparkSession, "components")
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()

    def state(rows: DataFrame):
        return rows.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    pairs, number = write_table(pairs, f"{folder}/0"), 0
    before, now = None, state(pairs)
    while now != before and now[0]:
        number += 1
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        least = write_table(least, f"{folder}/{number}-least")
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = write_table(large.distinct(), f"{folder}/{number}-large")
        # A node has few smaller neighbours left, since its neighbours handed it their smallest ones.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = write_table(small.union(least.select("u", "m")).distinct(), f"{folder}/{number}-small")
        before, now = now, state(pairs)
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(pairs.select("v", "v").distinct())


def linked_groups(df: DataFrame, node: str, other: str, out: str = "group_id") -> DataFrame:
    """Add ``out``, equal for rows that share a value of ``node`` or ``other``, also by way of other rows.

    ``node`` is a digest and never null; a null ``other`` links nothing. Only values of ``other`` that meet
    several nodes make links, from each of these nodes to the smallest, so rows that stand alone take no
    part in the search for components. The group's name is its smallest node.
    """
    pairs = df.where(F.col(other).isNotNull()).select(node, other).distinct()
    smallest = pairs.groupBy(other).agg(F.min(node).alias("_least"), F.count("*").alias("_nodes")).where("_nodes > 1")
    found = connected_components(pairs.join(smallest, other).select(node, "_least"))
    joined = df.join(found.withColumnRenamed("node", node), node, "left")
    return joined.select(*df.columns, F.coalesce("component", node).alias(out))
