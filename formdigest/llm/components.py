"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


TASK_ROWS = 20_000


def tasks_for(rows: int) -> int:
    """How many tasks should read so many narrow rows, however many wrote them."""
    return rows // TASK_ROWS + 1


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that is not the smallest of its component.

    ``edges`` has two long columns, ``node`` and ``root``, in any direction. In
    turn, every node points its larger and then its smaller neighbours to the
    smallest one it knows, until all edges are stars (Kiveris and others,
    2014). Minima are partial aggregates, so a node may have any number of edges.
    """
    edges = edges.where("node <> root").select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
    edges = edges.distinct().checkpoint()
    before, after = None, _state(edges)
    while before != after:
        # No step makes more edges than it reads. In one task, a small graph is not shuffled at all.
        tasks = tasks_for(after[0])
        edges = edges.coalesce(tasks)
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root"))).coalesce(tasks)
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        moved = large.join(lowest, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = moved.unionByName(lowest.withColumnRenamed("low", "root")).coalesce(tasks).distinct().checkpoint()
        before, after = after, _state(edges)
    return edges
