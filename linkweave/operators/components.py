"""Connected components of an undirected graph given as an edge table.

Every round hangs each node's neighbours on the smallest node it knows (once over all neighbours, once over the
smaller ones), which shrinks the distances in every component by a constant factor. Only minima are aggregated, so
a node with very many neighbours is combined before the shuffle. The edges are stored in the shared work folder
after every half round, so a lost executor never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.session import new_run_dir


def _stored(edges: DataFrame) -> DataFrame:
    path = new_run_dir(edges.sparkSession, "components")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def _hang(pairs: DataFrame, reach: DataFrame) -> DataFrame:
    """For each ``(u, v)`` of ``pairs``, the pair of v and the smallest of u and the nodes it reaches."""
    lowest = reach.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    return pairs.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).filter("u > v").distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node that has an edge to another; ``component`` is the smallest node reachable.

    Self-links and rows with a null end are ignored, so an isolated node has no row.
    """
    down = _stored(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v")))
        .distinct()
    )
    state = None
    while True:
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        wide = _stored(_hang(both.filter("v > u"), both))
        own = wide.groupBy("u").agg(F.min("v").alias("v"))
        down = _stored(_hang(wide, wide).unionByName(own).distinct())
        now = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            roots = down.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return down.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
        state = now
