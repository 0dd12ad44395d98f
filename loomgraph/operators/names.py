"""Names of known entities that occur in document texts without being tagged.

Every name is searched in every text, so neither side can be small.  Names are cut into words, white
space and single signs, and all their beginnings are hashed into two bitmaps: one for beginnings, one
for whole names.  The bitmaps have a bounded size and are sent to every task, which walks on from each
word of a text as long as what it has read may begin a name.  What may be a whole name is then joined
with the real names, so a wrong hit of the bitmaps costs a row and never changes the result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomgraph.model import WHITESPACE
from loomgraph.session import stage
from loomgraph.sources.workers import ship_package

# Group 1 is a word; names begin and end only where no word goes on.
PART = r"([\p{L}\p{M}\p{Nd}]+)|[" + WHITESPACE + r"]+|."
BITS_PER_NAME = 64
MAX_BITS = 1 << 29  # 64 MB for each bitmap
BUCKET = 1 << 15  # bits in one row of a bitmap aggregated by Spark


def parts(text: str) -> list[tuple[str, int, bool]]:
    """Words, white space (as one space) and other signs with their place; the flag marks words."""
    return [(" " if m[0][0] in WHITESPACE else m[0], m.start(), m.lastindex == 1)
            for m in regex.finditer(PART, text, regex.S)]


def known_names(named: DataFrame) -> DataFrame:
    """``name, entities``: every name, white space as single spaces, with the ids that bear it."""
    spaced = F.regexp_replace("name", f"[{WHITESPACE}]+", " ")
    return (named.filter("name != ''").groupBy(spaced.alias("name"))
            .agg(F.array_sort(F.collect_set("xml_id")).alias("entities")))


def name_bitmaps(names: DataFrame, bits: int) -> np.ndarray:
    """Two bitmaps of ``bits`` bits: hashes of all beginnings of names, and of whole names."""
    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for name in batch["name"].to_pylist():
                code = 0
                for part, _, _ in parts(name):
                    code = zlib.crc32(part.encode(), code)
                    found.add((0, code % bits))
                found.add((1, code % bits))
            kinds, at = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_pydict({"kind": pa.array(kinds, pa.int32()), "at": pa.array(at, pa.int64())})

    place = F.col("at") + 1  # Spark counts bits from 1
    rows = (names.select("name").mapInArrow(marks, "kind int, at bigint")
            .groupBy("kind", F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap")))
    out = np.zeros((2, bits // BUCKET, BUCKET // 8), "u1")
    for kind, bucket, bitmap in rows.toLocalIterator():
        out[kind, bucket - 1] = np.frombuffer(bitmap, "u1")
    return out.reshape(2, -1)


def possible_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``doc_id, node_id, start, surface, name`` of every stretch of text that may be a name."""
    spark = texts.sparkSession
    ship_package(spark)
    wanted = max(BUCKET, names.count() * BITS_PER_NAME)
    bits = min(MAX_BITS, 1 << (wanted - 1).bit_length())
    shared = spark.sparkContext.broadcast(name_bitmaps(names, bits))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begins, whole = map(memoryview, shared.value)
        for batch in batches:
            rows, starts, surfaces, found = [], [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                cut = parts(text)
                for i, (_, start, _) in enumerate(cut):
                    if i and cut[i - 1][2]:
                        continue
                    code = 0
                    for j in range(i, len(cut)):
                        code = zlib.crc32(cut[j][0].encode(), code)
                        at = code % bits
                        if not begins[at >> 3] >> (at & 7) & 1:
                            break
                        if whole[at >> 3] >> (at & 7) & 1 and not (j + 1 < len(cut) and cut[j + 1][2]):
                            rows.append(row)
                            starts.append(start)
                            surfaces.append(text[start:cut[j + 1][1] if j + 1 < len(cut) else None])
                            found.append("".join(p for p, _, _ in cut[i:j + 1]))
            keys = batch.select(["doc_id", "node_id"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*keys.columns, pa.array(starts, pa.int32()), pa.array(surfaces, pa.string()),
                 pa.array(found, pa.string())], ["doc_id", "node_id", "start", "surface", "name"])

    return texts.select("doc_id", "node_id", "text").mapInArrow(
        scan, "doc_id string, node_id int, start int, surface string, name string")


def without_overlaps(matches: DataFrame) -> DataFrame:
    """From the left of each text run, the longest match at the first place, then on behind it."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, free = None, 0
        for batch in batches:
            keep = []
            for doc_id, node_id, start, length in zip(*(batch[c].to_pylist() for c in (
                    "doc_id", "node_id", "start", "length"))):
                if (doc_id, node_id) != run:
                    run, free = (doc_id, node_id), 0
                keep.append(start >= free)
                if keep[-1]:
                    free = start + length
            yield batch.filter(pa.array(keep, pa.bool_()))

    ordered = (matches.withColumn("length", F.char_length("surface")).repartition("doc_id", "node_id")
               .sortWithinPartitions("doc_id", "node_id", "start", F.desc("length")))
    return ordered.mapInArrow(pick, ordered.schema).drop("length")


def untagged_names(body: DataFrame, mentions: DataFrame, named: DataFrame) -> DataFrame:
    """``doc_id, node_id, start, surface, entities`` of every name in running text.

    ``body`` carries ``path_ids``, ``mentions`` are its tagged elements and ``named`` all entities with
    their names.  Text inside a mention is tagged already; quotations are searched.  Upper and lower
    case differ, any white space equals any other, and a name is no part of a longer word.
    """
    texts = body.filter("kind = 'text'")
    tagged = mentions.filter("css_class IS DISTINCT FROM 'quote'").select("doc_id", F.col("node_id").alias("outer_id"))
    inside = (texts.select("doc_id", "node_id", F.explode("path_ids").alias("outer_id"))
              .join(tagged, ["doc_id", "outer_id"], "left_semi"))
    names = stage(known_names(named), "names")
    possible = possible_names(texts.join(inside, ["doc_id", "node_id"], "left_anti"), names)
    return (without_overlaps(possible.join(names, "name").drop("name"))
            .select("doc_id", "node_id", "start", "surface", "entities"))
