"""Shards of nearly equal size that never separate equal texts.

Groups of equal texts stand in the order of their hash.  A binary search finds the smallest capacity
up to which a greedy left-to-right filling needs no more than the wanted number of shards.  The order
is cut within that capacity, each time as near to an equal share as the groups allow.  Only a group
larger than a whole share stands apart and has a shard to itself.  The driver sees the groups as at
most 65,536 ranges of the hash, so what it holds is bounded for any corpus, and one range is the
finest cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomgraph.functions.ranking import global_rank
from loomgraph.session import stage

RANGE_BITS = 16


def fits(before: np.ndarray, shards: int, capacity: int) -> bool:
    """Whether greedy filling up to ``capacity`` needs no more than ``shards`` shards.

    ``before`` holds the total size before each group, and the total of all at its end.
    """
    at = 0
    for _ in range(shards):
        at = int(np.searchsorted(before, before[at] + capacity, side="right")) - 1
    return at == len(before) - 1


def minimax_cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """End index of each of ``shards`` contiguous runs whose largest total is as small as possible."""
    before = np.concatenate([[0], np.cumsum(sizes)]).astype("int64")
    total = int(before[-1])
    low, high = max(int(sizes.max(initial=0)), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(before, shards, middle) else (middle + 1, high)
    earliest = [len(sizes)]  # where each run must end at least, so that the later ones can hold the rest
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(before, before[earliest[-1]] - low)))
    cuts, at = [], 0
    for i, least in enumerate(reversed(earliest), 1):
        most = int(np.searchsorted(before, before[at] + low, side="right")) - 1
        even = int(np.abs(before - total * i / shards).argmin())
        at = min(max(even, least, at), most)
        cuts.append(at)
    return np.array(cuts)


def place_groups(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each group.  One larger than an equal share of what is left has a shard to itself."""
    shard, rest, left = np.zeros(len(sizes), int), np.ones(len(sizes), bool), int(sizes.sum())
    first = 0
    for i in np.argsort(-sizes, kind="stable"):
        if sizes[i] * (shards - first) <= left:
            break
        shard[i], rest[i] = first, False
        first, left = first + 1, left - int(sizes[i])
    if rest.any():
        cuts = minimax_cuts(sizes[rest], shards - first)
        shard[rest] = first + np.searchsorted(cuts, np.arange(np.count_nonzero(rest)), side="right")
    return shard


def shard_documents(docs: DataFrame, shards: int = 24, row_bytes: int = 8) -> DataFrame:
    """Place every document: ``doc_id, size, text_crc32, shard, slot``.

    A document weighs its UTF-8 bytes (NULL: none) plus ``row_bytes``.  Slots number the rows of
    a shard from 0 without gaps.  A group of copies larger than a shard's share has
    one to itself, and the others share the rest evenly.  Rows that repeat an id are placed each by
    their own text; those with a NULL id too.  An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stage(docs.select(
        "doc_id", (F.octet_length(text) + row_bytes).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.shiftrightunsigned(F.xxhash64(text), 1).alias("place")),
        "sized")
    span = F.shiftright("place", 63 - RANGE_BITS).cast("int")
    totals = (rows.groupBy(span.alias("range")).agg(F.sum("size"), F.count(F.lit(1)))
              .orderBy("range").collect())
    ranges, sizes, counts = (np.array([r[i] for r in totals], "int64") for i in range(3))
    shard, skipped = place_groups(sizes, shards), np.cumsum(counts) - counts
    for i in range(shards):  # rows of other shards that rank before each range
        own = counts[shard == i]
        skipped[shard == i] -= np.cumsum(own) - own
    places = docs.sparkSession.createDataFrame(pa.table({
        "range": pa.array(ranges, pa.int32()), "shard": pa.array(shard, pa.int32()),
        "skipped": pa.array(skipped, pa.int64())}))
    ranked = global_rank(rows, ["place", "doc_id"], "rank").withColumn("range", span)
    return ranked.join(F.broadcast(places), "range").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - 1 - F.col("skipped")).alias("slot"))
