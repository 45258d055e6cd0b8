"""Connected components of a link table, as a few joins over small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalrecs.llm.common import stored


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Star step: join each node's larger (or smaller) neighbours to its smallest one."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("n"), F.least("a", "m").alias("m")
    )
    side = F.col("b") > F.col("a") if larger else F.col("b") < F.col("a")
    moved = both.where(side).join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        moved = moved.unionByName(least.select(F.col("n").alias("a"), F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to over any number of links.

    Alternating star steps shorten every path by a constant factor a round, so
    long chains of links take few rounds. Nodes without links do not appear.
    The smallest neighbour of a node is a partial aggregate, so a node with
    very many neighbours costs no single task.
    """
    edges = stored(
        links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .where("a != b").distinct(), "links",
    )
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = stored(_towards_smallest(_towards_smallest(edges, True), False), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
