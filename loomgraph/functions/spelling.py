"""Pairs of nearly equal strings, found without comparing all pairs.

Two strings at most d edits apart become equal when up to d characters are deleted from each.  So
every string is listed under all its forms with up to d deletions, and only strings that share a form
are compared.  However common a beginning or an ending is, such a form is shared by close strings
only.  A long string has too many forms.  It is listed by its d + 1 pieces instead: d edits leave one
of them as it is, moved by at most d places.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomgraph.sources.workers import ship_package

LONG = 40


def pieces(length: int, count: int) -> list[tuple[int, int]]:
    """``(start, end)`` of ``count`` pieces of nearly equal length."""
    ends = [length * i // count for i in range(count + 1)]
    return list(zip(ends, ends[1:]))


def keys(text: str, edits: int, long: int, wanted: bool) -> set[str]:
    """The keys of a string.  Long strings look for the pieces of the others if ``wanted``."""
    n, out = len(text), set()
    if n <= long + edits:
        for gone in range(min(edits, n) + 1):
            for cut in combinations(range(n), gone):
                out.add("".join(text[a + 1:b] for a, b in zip((-1, *cut), (*cut, n))))
    if n > long:
        for length in range(max(long + 1, n - edits), n + edits + 1) if wanted else (n,):
            for i, (start, end) in enumerate(pieces(length, edits + 1)):
                for shift in range(-edits, edits + 1) if wanted else (0,):
                    if 0 <= start + shift and end + shift <= n:
                        out.add(f"{length}\0{i}\0{text[start + shift:end + shift]}")
    return out


def similar_pairs(left: DataFrame, right: DataFrame, edits: int = 2, long: int = LONG) -> DataFrame:
    """``a, b, distance`` of all pairs of ``left.a`` and ``right.b`` at most ``edits`` apart.

    The distance is the smallest number of characters to insert, delete or replace.  NULLs match
    nothing and repeats change nothing.  ``long`` must exceed ``edits``.
    """
    spark = left.sparkSession
    ship_package(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def listed(df: DataFrame, name: str, wanted: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    rows = [(t, k) for t in batch[name][at:at + 1000].to_pylist() for k in keys(t, edits, long, wanted)]
                    yield pa.RecordBatch.from_pydict({name: pa.array([r[0] for r in rows], pa.string()),
                                                      "key": pa.array([r[1] for r in rows], pa.string())})

        # The strings take little room, so Spark would leave them in few tasks; their forms take much.
        strings = df.select(name).filter(F.col(name).isNotNull()).distinct().repartition(tasks, F.xxhash64(name))
        listing = strings.mapInArrow(run, f"{name} string, key string")
        return listing.select(name, F.xxhash64("key").alias("key"))

    distance = F.levenshtein("a", "b", edits)  # -1 beyond the threshold
    # Few strings have very many forms, which Spark does not foresee: without the hint it broadcasts them.
    return (listed(left, "a", True).join(listed(right, "b", False).hint("merge"), "key")
            .select("a", "b", distance.alias("distance")).filter("distance >= 0").distinct())
