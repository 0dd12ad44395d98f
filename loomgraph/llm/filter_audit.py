"""How document filters interact: what each one removes first, removes again, or removes alone.

A document's failed filters form a bit mask, and counts of masks can be added up, so one pass over
the texts answers for every order in which the filters could run.  One filter drops texts that equal
an earlier document's.  A counting Bloom filter comes before it: every task counts the positions that
its texts hash to, the sketches are merged, and a text with a position counted only once is unique
for certain.  Only the others are shuffled to find the smallest id with exactly that text.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Callable, Iterator
from itertools import permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomgraph.session import stage
from loomgraph.sources.workers import ship_package

BLOCK = 1 << 16  # counters in one block of the sketch
HASHES = 3
COUNTERS_PER_TEXT = 16
MAX_COUNTERS = 1 << 30  # 128 MB of merged filter; more texts only make it send more rows to the shuffle
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Text(NamedTuple):
    """A whole text as the filters see it; words are runs of characters other than ASCII white space."""

    n_chars: int
    utf8: bytes
    words: list[bytes]


# Each tells whether a text fails.
TEXT_FILTERS: dict[str, Callable[[Text], bool]] = {
    "A": lambda t: len(t.words) < 200,
    "B": lambda t: 100 * len(set(t.words)) < 50 * len(t.words),
    "C": lambda t: 100 * (len(t.utf8) - len(t.utf8.translate(None, CAPITALS))) > 2 * t.n_chars,
    "D": lambda t: len(t.utf8.translate(None, b"#$%&*|")) < len(t.utf8),
}


def test_texts(docs: DataFrame, part: str, tests: list[Callable[[Text], bool]]) -> DataFrame:
    """``doc_id, part, failed, digest``: bit i of ``failed`` is set if test i fails the text."""
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed, digests = [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                utf8 = text.encode()
                seen = Text(len(text), utf8, utf8.split())
                failed.append(sum(test(seen) << i for i, test in enumerate(tests)))
                digests.append(hashlib.sha256(utf8).digest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], pa.array(failed, pa.int32()), pa.array(digests, pa.binary())],
                ["doc_id", "part", "failed", "digest"])

    named = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    return named.mapInArrow(run, f"doc_id {kind}, part string, failed int, digest binary")


def positions(digests: pa.Array, counters: int) -> np.ndarray:
    """The sketch positions of each digest, one row each."""
    words = np.frombuffer(b"".join(digests.to_pylist()), "<u4").reshape(-1, 8)
    return words[:, :HASHES] & np.uint32(counters - 1)


def repeated_positions(rows: DataFrame, counters: int) -> DataFrame:
    """Merged counting sketches: ``block, repeated`` with a bit for every position counted twice.

    A task sends each position once, as two bytes, with a bit that says whether it met it again.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, times = np.unique(positions(batch["digest"], counters), return_counts=True)
            blocks, starts = np.unique(at // BLOCK, return_index=True)
            cut = [*starts.tolist(), len(at)]
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(blocks.astype("i4")),
                "at": pa.array([(at[a:b] % BLOCK).astype("<u2").tobytes() for a, b in zip(cut, cut[1:])], pa.binary()),
                "again": pa.array([np.packbits(times[a:b] > 1).tobytes() for a, b in zip(cut, cut[1:])], pa.binary())})

    def merge(key: tuple, sketches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BLOCK, "u1")
        for batch in sketches:
            for at, again in zip(batch["at"].to_pylist(), batch["again"].to_pylist()):
                places = np.frombuffer(at, "<u2")
                twice = np.unpackbits(np.frombuffer(again, "u1"), count=len(places))
                counts[places] = np.minimum(counts[places] + 1 + twice, 2)
        yield pa.RecordBatch.from_pydict({"block": pa.array([key[0].as_py()], pa.int32()),
                                          "repeated": pa.array([np.packbits(counts > 1).tobytes()], pa.binary())})

    return (rows.select("digest").mapInArrow(count, "block int, at binary, again binary")
            .groupBy("block").applyInArrow(merge, "block int, repeated binary"))


def clear_unique(rows: DataFrame) -> DataFrame:
    """``rows`` with the digest set to NULL where the text occurs only once for certain."""
    spark = rows.sparkSession
    wanted = max(BLOCK, rows.count() * COUNTERS_PER_TEXT)
    counters = min(MAX_COUNTERS, 1 << (wanted - 1).bit_length())
    bits = np.zeros((counters // BLOCK, BLOCK // 8), "u1")
    for block, repeated in repeated_positions(rows, counters).toLocalIterator():
        bits[block] = np.frombuffer(repeated, "u1")
    shared = spark.sparkContext.broadcast(bits.tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = np.frombuffer(shared.value, "u1")
        for batch in batches:
            at = positions(batch["digest"], counters)
            maybe = (repeated[at >> 3] >> (7 - (at & 7)) & 1).all(1)
            digests = pa.array([d if m else None for d, m in zip(batch["digest"].to_pylist(), maybe)], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("digest"), "digest", digests)

    return rows.mapInArrow(run, rows.schema)


def mask_counts(rows: DataFrame, labels: DataFrame, copy_bit: int) -> DataFrame:
    """``part, failed, n, good, toxic``: documents per combination of failed filters.

    ``copy_bit`` is set where a smaller ``doc_id`` has the same text.
    """
    tested = stage(clear_unique(rows), "tested-texts")
    maybe = tested.filter("digest IS NOT NULL")
    first = maybe.groupBy("digest").agg(F.min("doc_id").alias("first"))
    later = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).cast("int")
    flagged = (tested.filter("digest IS NULL").select("doc_id", "part", "failed")
               .unionByName(maybe.join(first, "digest").select(
                   "doc_id", "part", (F.col("failed") + later * copy_bit).alias("failed"))))
    one = lambda c: F.max((F.col(c) == 1).cast("int")).alias(c)
    judged = labels.groupBy("doc_id").agg(one("quality"), one("toxic"))
    return (flagged.join(judged, "doc_id", "left").groupBy("part", "failed")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("quality") == 1).alias("good"),
                 F.count_if(F.col("toxic") == 1).alias("toxic")))


def all_orders(counts: DataFrame, names: str) -> DataFrame:
    """The report for each part, order of the filters and step, from counts of masks."""
    bit = {name: 1 << i for i, name in enumerate(names)}
    steps = [{"filter_order": "".join(order), "step": i + 1, "own": bit[name],
              "earlier": sum(bit[x] for x in order[:i])}
             for order in permutations(names) for i, name in enumerate(order)]
    parsed = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, earlier int>>")
    own, earlier = F.col("s.own"), F.col("s.earlier")

    def total(value: Callable[[Column], Column], where: Callable[[Column], Column]) -> Column:
        return F.aggregate(F.filter("masks", lambda m: where(m["failed"])), F.lit(0).cast("long"),
                           lambda sum_, m: sum_ + value(m))

    fails = lambda mask: mask.bitwiseAND(own) != 0
    gone = lambda mask: mask.bitwiseAND(earlier) != 0
    here = lambda mask: fails(mask) & ~gone(mask)
    # Of the filters that a document fails, each comes first in equally many orders.
    share = lambda m: (m["n"] * math.factorial(len(names)) / F.bit_count(m["failed"])).cast("long")
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("masks"))
    return parts.withColumn("s", F.explode(parsed)).select(
        "part", "s.filter_order", "s.step",
        total(lambda m: m["n"], lambda mask: ~fails(mask) & ~gone(mask)).alias("kept"),
        total(lambda m: m["n"], here).alias("removed"),
        total(lambda m: m["n"], lambda mask: fails(mask) & gone(mask)).alias("redundant"),
        total(lambda m: m["n"], lambda mask: mask == own).alias("unique_fails"),
        total(lambda m: m["good"], here).alias("good_lost"),
        total(lambda m: m["toxic"], here).alias("toxic_lost"),
        total(share, fails).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source", copies: str = "E",
                  tests: dict[str, Callable[[Text], bool]] = TEXT_FILTERS) -> DataFrame:
    """One row per value of ``part``, order of the filters and step, with document counts.

    ``kept``: left after the step; ``removed``: removed by it; ``redundant``: failing its filter but
    removed before; ``unique_fails``: failing its filter only; ``good_lost`` and ``toxic_lost``:
    removed by it and labelled ``quality`` or ``toxic`` 1; ``shapley``: removed by its filter, summed
    over all orders.  ``tests`` has a one-letter name for each filter on texts; ``copies`` names the
    filter on texts that equal those of a smaller ``doc_id``, removed or not.

    NULL texts count as empty and a NULL part as ''.  Repeated rows count separately; rows that share
    an id are no copies of each other, and a row without an id neither is a copy nor has copies.
    Repeated labels count as 1 if any of them is.  An empty table gives no rows, and other columns
    are ignored.
    """
    rows = stage(test_texts(docs, part, list(tests.values())), "failed-filters")
    return all_orders(mask_counts(rows, labels, 1 << len(tests)), "".join(tests) + copies)
