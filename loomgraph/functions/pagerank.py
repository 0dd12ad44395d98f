"""PageRank over an edge table, as iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomgraph.session import stage

ROUNDS_PER_WRITE = 4


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
             error: float = 0.0005) -> DataFrame:
    """``(id, rank)`` of every vertex ``id``; ranks sum to 1.

    Every row of ``edges(src, dst)`` is one link.  A vertex without links passes its rank to all
    vertices alike.  That share, like the random jump, is the same for every vertex, so it only
    scales the result: ranks are solved as ``x = 1 + damping * (x passed along the links)`` and
    divided by their sum at the end.

    ``x`` grows by ``step`` in each round.  Once no step exceeds ``error / (1 + error)``, no ``x``
    is more than the factor ``1 + error`` below its final value, so rounds go on until then.
    Only vertices with incoming links are kept; for all others ``x`` is 1.
    """
    degrees = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    links = stage(edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("k")).join(degrees, "src")
                  .select("src", "dst", (F.lit(damping) * F.col("k") / F.col("n")).alias("share")),
                  "pagerank-links")
    ranks = stage(links.groupBy(F.col("dst").alias("id"))
                  .agg((F.sum("share") + 1).alias("x"), F.sum("share").alias("step")), "pagerank")
    while (ranks.agg(F.max("step")).first()[0] or 0.0) > error / (1 + error):
        for _ in range(ROUNDS_PER_WRITE):
            ranks = (links.join(ranks.withColumnRenamed("id", "src"), "src", "left")
                     .groupBy(F.col("dst").alias("id"))
                     .agg((F.sum(F.col("share") * F.coalesce("x", F.lit(1.0))) + 1).alias("x"),
                          F.sum(F.col("share") * F.coalesce("step", F.lit(0.0))).alias("step")))
        ranks = stage(ranks, "pagerank")
    solved = stage(vertices.select("id").distinct().join(ranks, "id", "left")
                   .select("id", F.coalesce("x", F.lit(1.0)).alias("x")), "pagerank")
    total = solved.agg(F.sum("x")).first()[0]
    return solved.select("id", (F.col("x") / F.lit(total)).alias("rank"))
