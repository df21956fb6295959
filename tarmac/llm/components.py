"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored


def _oriented(links: DataFrame) -> DataFrame:
    return (links.where("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Re-hang the neighbours of every node on its smallest neighbour.

    The smallest neighbour comes from an aggregation and a join, so no node's
    neighbours are gathered in one row, however many there are.
    """
    edges = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) \
        if both_ways else links
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    joined = edges.join(lowest, "a").select("a", "b", F.least("a", "low").alias("low"))
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            joined.select("a", F.col("low").alias("b")))
    return _oriented(moved)


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); component is its smallest id.

    Alternates two re-hanging steps (large-star and small-star) until nothing
    moves; the number of passes grows with the logarithm of the longest chain.
    Self-links and repeated links are ignored; no links give no rows. Every
    pass is written to the shared folder.
    """
    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = stored(_oriented(links), "links")
    before = mark(links)
    while before[0]:
        links = stored(_to_smallest(_to_smallest(links, True), False), "links")
        now = mark(links)
        if now == before:
            break
        before = now
    ends = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        ends.select("id", F.col("id").alias("component")))
