"""Connected components of a graph too large for one machine.

Every round turns the edges into smaller stars: first each node hands its
larger neighbours to its smallest one, then each node hands all its smaller
neighbours to the smallest of them. The rounds needed grow with the logarithm
of the longest path. Minima are combined before the shuffle and joined back,
so the neighbours of a hub are never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderkpi.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for
    each node that an edge joins to another one.

    ``edges`` has the columns ``a`` and ``b`` of one sortable type. Repeated
    edges and loops change nothing; an edge with a null end is no edge.
    """
    checkpoint_dir(edges.sparkSession)
    stars = (edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
             .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
             .distinct().checkpoint())
    before = None
    while (now := _summary(stars)) != before:
        stars, before = _small_stars(_large_stars(stars)).checkpoint(), now
    lows = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.withColumnRenamed("low", "component").unionAll(lows)


def _summary(stars: DataFrame) -> tuple[int, int]:
    row = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
    return row[0], row[1]


def _large_stars(edges: DataFrame) -> DataFrame:
    """Join every larger neighbour of a node to the node's smallest neighbour."""
    smallest = edges.groupBy("node").agg(F.min("low").alias("least"))
    upper = edges.select(F.col("low").alias("node"), F.col("node").alias("high"))
    return (upper.join(smallest, "node", "left")
            .select(F.col("high").alias("node"), F.coalesce("least", "node").alias("low"))
            .distinct())


def _small_stars(edges: DataFrame) -> DataFrame:
    """Join a node and all its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("low").alias("least"))
    return (edges.join(smallest, "node")
            .select(F.when(F.col("low") == F.col("least"), F.col("node")).otherwise(F.col("low")).alias("node"),
                    F.col("least").alias("low"))
            .distinct())
