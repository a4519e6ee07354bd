"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.tables import checkpointed, join_groups


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row per linked node: ``node`` and ``component``, the smallest node it can reach.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours on the smallest node it sees, then its smaller ones. Each
    step is a grouped minimum, pre-aggregated in each task, and a join that
    leaves the links of the busiest nodes where they are. Links are read in both
    directions; links to itself, repeated links and links with a NULL end
    change nothing. Nodes without any link are not returned.
    """
    low, high = F.least(F.col(a), F.col(b)), F.greatest(F.col(a), F.col(b))
    usable = F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    stars = checkpointed(links.where(usable).select(high.alias("node"), low.alias("to")).distinct())
    state = _signature(stars)
    while state[0]:
        stars = checkpointed(_hang_smaller(checkpointed(_hang_larger(stars).distinct())).distinct())
        before, state = state, _signature(stars)
        if state == before:
            break
    roots = stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return stars.select("node", F.col("to").alias("component")).unionByName(roots)


def _signature(links: DataFrame) -> tuple:
    """Number of links and a digest of them, equal for equal sets."""
    digest = F.xxhash64("node", "to")
    return tuple(links.agg(F.count("*"), F.bit_xor(digest), F.sum(digest.bitwiseAND(F.lit(0xFFFFFFFF)))).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    return (
        join_groups(both, _lowest(both), ["node"], "links")
        .where(F.col("to") > F.col("node"))
        .select(F.col("to").alias("node"), F.least("node", "low").alias("to"))
    )


def _lowest(links: DataFrame) -> DataFrame:
    return checkpointed(links.groupBy("node").agg(F.min("to").alias("low"), F.count("*").alias("links")))


def _hang_smaller(links: DataFrame) -> DataFrame:
    lowest = _lowest(links)
    moved = join_groups(links, lowest, ["node"], "links").where(F.col("to") != F.col("low"))
    return moved.select(F.col("to").alias("node"), F.col("low").alias("to")).unionByName(
        lowest.select("node", F.col("low").alias("to"))
    )
