"""Connected components of a table of links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.session import scratch_path


def _written(links: DataFrame) -> DataFrame:
    path = scratch_path(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def _to_smallest(links: DataFrame, all_neighbours: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every node, and itself, to the smallest of them."""
    pointed = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    if all_neighbours:
        pointed = pointed.union(pointed.select("v", "u"))
    smallest = pointed.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = pointed.join(smallest, "u")
    moved = moved.where("v > u") if all_neighbours else moved
    found = moved.select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not all_neighbours:
        found = found.union(smallest.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return found.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node, root: for every node of a link (a, b), the smallest node that links connect it with.

    Links are turned towards smaller nodes until each component is a star around its smallest node.  The number of rounds
    grows with the logarithm of the longest path, and a node with very many links is never gathered in one row.
    """
    links = _written(links.select("a", "b").where("a != b").distinct())
    state = None
    while True:
        links = _written(_to_smallest(_to_smallest(links, all_neighbours=True), all_neighbours=False))
        reached = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if reached == state:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        state = reached
