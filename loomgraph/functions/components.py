"""Connected components and breadth-first reach over edge tables, as iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomgraph.session import stage


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge ``(src, dst)``, self-loops removed, distinct."""
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.filter(F.col("src") != F.col("dst")).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``id, root`` of every vertex with an edge; vertices share a root if they are connected.

    Randomised contraction (Boegeholz, Brand and Todor, 2020).  Each round puts the vertices in
    a new pseudo-random order, merges each into the first of its neighbours and itself, and
    keeps the edges between merged vertices.  The graph shrinks by a constant factor per round
    whatever its shape, so long chains need few rounds, and rounds go on until no edge is left.
    The merges are then followed back from the last round to the first.  Every round is written
    to the work folder, so a lost executor costs one round at most.  Both sides of each join are
    plain shuffles of written tables, which lets Spark split a vertex with very many edges.
    """
    live = stage(undirected(edges), "cc-edges")
    merges: list[DataFrame] = []
    while not live.isEmpty():
        rank = lambda c: F.xxhash64(c, F.lit(len(merges)))
        first = live.groupBy(F.col("src").alias("id")).agg(
            F.min(F.struct(rank("dst").alias("rank"), F.col("dst").alias("to"))).alias("near"))
        stays = F.struct(rank("id").alias("rank"), F.col("id").alias("to"))
        merged = stage(first.select("id", F.least("near", stays)["to"].alias("to")), "cc-merges")
        ends = (live.join(merged.withColumnRenamed("id", "src").withColumnRenamed("to", "a"), "src")
                .join(merged.withColumnRenamed("id", "dst").withColumnRenamed("to", "b"), "dst"))
        live = stage(ends.filter("a != b").select(F.col("a").alias("src"), F.col("b").alias("dst"))
                     .distinct(), "cc-edges")
        merges.append(merged)
    if not merges:
        return live.select(F.col("src").alias("id"), F.col("dst").alias("root"))
    roots = merges.pop().withColumnRenamed("to", "root")
    while merges:
        later = roots.withColumnRenamed("id", "to")
        roots = stage(merges.pop().join(later, "to", "left")
                      .select("id", F.coalesce("root", "to").alias("root")), "cc-roots")
    return roots


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex ``id`` with the smallest id of its connected component."""
    roots = component_roots(edges)
    smallest = stage(roots.groupBy("root").agg(F.min("id").alias("component")), "cc-smallest")
    labels = roots.join(smallest, "root").select("id", "component")
    return (vertices.select("id").distinct().join(labels, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def within_hops(edges: DataFrame, start: str, k: int) -> DataFrame:
    """Vertices whose shortest undirected path from ``start`` has at most ``k`` edges."""
    spark = edges.sparkSession
    edges2 = stage(undirected(edges), "bfs-edges")
    visited = spark.createDataFrame([(start, 0)], "iri string, hops int")
    frontier = visited
    for hop in range(1, k + 1):
        keys = frontier.select(F.col("iri").alias("src"))
        reached = edges2.join(keys, "src", "left_semi").select(F.col("dst").alias("iri")).distinct()
        frontier = stage(reached.join(visited, "iri", "left_anti")
                         .withColumn("hops", F.lit(hop)), "bfs-frontier")
        visited = stage(visited.unionByName(frontier), "bfs-visited")
    return visited
