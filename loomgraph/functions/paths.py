"""Shortest paths between two vertices, searched from both ends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomgraph.functions.components import undirected
from loomgraph.session import stage


class _Side:
    """The vertices reached from one end, in layers of equal distance."""

    def __init__(self, links: DataFrame, end: str) -> None:
        self.links = links
        self.layers = [links.sparkSession.createDataFrame([(end,)], "id string")]
        self.size = 1

    def grow(self) -> None:
        """Add the next layer.  Its vertices are neighbours of the last one and in neither of the last
        two, which suffices because links lead both ways."""
        reached = (self.links.join(self.layers[-1].withColumnRenamed("id", "src"), "src", "left_semi")
                   .select(F.col("dst").alias("id")).distinct())
        for layer in self.layers[-2:]:
            reached = reached.join(layer, "id", "left_anti")
        self.layers.append(stage(reached, "path-layer"))
        self.size = self.layers[-1].count()

    def back_from(self, meeting: DataFrame) -> list[DataFrame]:
        """The vertices of each layer that lie on a shortest path from the end to ``meeting``."""
        on_path = [meeting]
        for layer in reversed(self.layers[:-1]):
            before = (self.links.join(on_path[-1].withColumnRenamed("id", "src"), "src", "left_semi")
                      .select(F.col("dst").alias("id")).distinct())
            on_path.append(stage(layer.join(before, "id", "left_semi"), "path-vertices"))
        return on_path[::-1]


def shortest_path_edges(edges: DataFrame, start: str, end: str) -> DataFrame:
    """The rows of ``edges`` (src, dst and further columns) on any shortest path from ``start`` to
    ``end``, with ``step`` from 1 and ``forward``, which is false where the path runs from dst to src.

    The side with the smaller last layer grows by one layer per round until both meet or one ends.
    No rows if there is no path, or if start and end are equal.
    """
    links = stage(undirected(edges), "path-links")
    sides = [_Side(links, start), _Side(links, end)]
    nothing = edges.limit(0).select(F.lit(0).alias("step"), "*", F.lit(True).alias("forward"))
    if start == end:
        return nothing
    while True:
        side = min(sides, key=lambda s: s.size)
        side.grow()
        if not side.size:
            return nothing
        meeting = stage(sides[0].layers[-1].join(sides[1].layers[-1], "id", "left_semi"), "path-meeting")
        if not meeting.isEmpty():
            break
    order = sides[0].back_from(meeting) + sides[1].back_from(meeting)[::-1][1:]
    places = order[0].withColumn("at", F.lit(0))
    for i, layer in enumerate(order[1:], 1):
        places = places.unionByName(layer.withColumn("at", F.lit(i)))
    places = stage(places, "path-places")
    ends = (edges.join(places.select(F.col("id").alias("src"), F.col("at").alias("_a")), "src")
            .join(places.select(F.col("id").alias("dst"), F.col("at").alias("_b")), "dst")
            .filter(F.abs(F.col("_a") - F.col("_b")) == 1))
    return ends.select(F.greatest("_a", "_b").alias("step"), *edges.columns, (F.col("_a") < F.col("_b")).alias("forward"))
