"""Triangles of an undirected graph, without listing the pairs of neighbours of its hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomgraph.functions.components import undirected
from loomgraph.session import stage


def count_triangles(edges: DataFrame) -> DataFrame:
    """``id, n_neighbours, n_triangles`` of every vertex with an edge to another one.

    Directions, repeats and self-loops in ``edges`` (``src, dst``) do not matter.  Every link is kept
    at its end with fewer neighbours (on a tie, the smaller id).  No vertex then keeps more than the
    square root of twice the number of links, hubs least of all, and each triangle is found once: at
    its first vertex's link to the second, as a vertex that both keep.
    """
    links = stage(undirected(edges), "triangle-links")
    degrees = stage(links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n")), "degrees")
    rank = lambda end: degrees.select(F.col("id").alias(end), F.struct("n", "id").alias(f"{end}_rank"))
    kept = stage(links.filter("src < dst").join(rank("src"), "src").join(rank("dst"), "dst").select(
        F.least("src_rank", "dst_rank")["id"].alias("a"), F.greatest("src_rank", "dst_rank")["id"].alias("b")),
        "kept-links")
    lists = stage(kept.groupBy("a").agg(F.collect_list("b").alias("kept")), "kept-lists")
    closing = F.array_intersect("of_a", "of_b")
    found = (kept.join(lists.select("a", F.col("kept").alias("of_a")), "a")
             .join(lists.select(F.col("a").alias("b"), F.col("kept").alias("of_b")), "b")
             .select("a", "b", closing.alias("c")).filter(F.size("c") > 0))
    part = lambda vertex, n: F.struct(vertex.alias("id"), n.cast("long").alias("n"))
    corners = F.concat(F.array(part(F.col("a"), F.size("c")), part(F.col("b"), F.size("c"))),
                       F.transform("c", lambda c: part(c, F.lit(1))))
    triangles = (found.select(F.explode(corners).alias("corner")).groupBy(F.col("corner.id").alias("id"))
                 .agg(F.sum("corner.n").alias("n_triangles")))
    return degrees.join(triangles, "id", "left").select(
        "id", F.col("n").alias("n_neighbours"), F.coalesce("n_triangles", F.lit(0)).cast("long").alias("n_triangles"))
