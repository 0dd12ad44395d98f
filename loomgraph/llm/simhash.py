"""Near-duplicate groups by SimHash fingerprints and anchor points of a covering code.

Anchors are the code words of the perfect Hamming code on bits 1 to 63, with bit 0 kept as it is:
every 64-bit fingerprint lies within one bit of exactly one anchor, its home.  Two fingerprints
that differ in at most two bits have a point between them within one bit of both, and the home
of that point is within two bits of each.  So each fingerprint is copied to the homes of all
points within one bit of it (at most 33), and fingerprints are compared only with those at the
same anchor.  At most 2,081 different fingerprints can meet there, in any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomgraph.functions.components import component_roots
from loomgraph.session import stage
from loomgraph.sources.workers import ship_package

MAX_BITS = 2
BLOCK = 1 << 16
# The syndrome of x is the XOR of the positions of its set bits; bit j of it is the parity of the
# bits whose position has bit j.  Flipping the bit at the syndrome's position gives the home of x.
PARITY_MASKS = [sum(1 << p for p in range(1, 64) if p >> j & 1) for j in range(6)]


def signed(x: int) -> int:
    """A 64-bit pattern as Spark's signed long."""
    return x - (1 << 64) if x >> 63 else x


def simhash(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash over the word shingles of a text; 0 if it has no word.

    A-Z are lower-cased, words are split at ASCII white space, repeats count, and a text with
    fewer words than a shingle is one shingle.  A bit is set if more than half the hashes set it.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    stops = ends[shingle_words - 1:] or ends[-1:]
    counts = np.zeros(64, "int64")
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(stops), BLOCK):
        part = np.array([digest(joined[a:b - 1], seed) for a, b in
                         zip(starts[i:i + BLOCK], stops[i:i + BLOCK])], "<u8")
        counts += np.unpackbits(part.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="int64")
    return int(np.packbits(counts * 2 > len(stops), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fp`` (the fingerprint as a signed long) of every whole text; NULL counts as empty."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [signed(simhash(t.as_py() or "", shingle_words)) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks, pa.int64())],
                                             ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fp bigint")


def anchors_sql() -> str:
    """SQL for the anchors of column ``fp``: the homes of all points within one bit of it."""
    syndrome = " + ".join(f"((bit_count(fp & {signed(m)}L) & 1) << {j})"
                          for j, m in enumerate(PARITY_MASKS))
    flip = "if({0} = 0, 0L, shiftleft(1L, {0}))"
    near = (f"transform(sequence(0, 63), b -> fp ^ {flip.format('b')} ^ "
            f"{flip.format('(b ^ s)')})")
    home = f"fp ^ {flip.format('s')}"
    return (f"transform(array(cast({syndrome} as int)), "
            f"s -> array_distinct(array_append({near}, ({home}) ^ 1L)))[0]")


def spanning_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what pairs within ``max_bits`` connect: fewer than there are members."""
    links, rest = [], np.asarray(members)
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            links += [(int(at), int(x)) for x in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def near_links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``src, dst`` that connect different fingerprints ``fp`` within ``max_bits`` bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors cover distances up to {MAX_BITS} bits")
    met = (marks.select("fp", F.explode(F.expr(anchors_sql())).alias("anchor"))
           .groupBy("anchor").agg(F.collect_list("fp").alias("members")).filter("size(members) > 1"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = {k for m in batch["members"]
                     for k in spanning_links(m.values.to_numpy(zero_copy_only=False), max_bits)}
            ends = np.array(sorted(links), "int64").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])],
                                             ["src", "dst"])

    return met.select("members").mapInArrow(run, "src bigint, dst bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fp, component_id`` per document; a group is named by its smallest ``doc_id``.

    Fingerprints within ``max_bits`` bits link, also through others.  Documents without words
    share fingerprint 0 and link like any other.
    """
    docs_fp = stage(fingerprints(docs, shingle_words), "fingerprints")
    marks = stage(docs_fp.groupBy("fp").agg(F.min("doc_id").alias("first")), "fingerprint-set")
    roots = component_roots(near_links(marks, max_bits)).withColumnRenamed("id", "fp")
    rooted = stage(marks.join(roots, "fp", "left")
                   .select("fp", "first", F.coalesce("root", "fp").alias("root")), "fingerprint-roots")
    named = stage(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "named-roots")
    groups = stage(rooted.join(named, "root").select("fp", "component_id"), "fingerprint-groups")
    return docs_fp.join(groups, "fp").select("doc_id", "fp", "component_id")
