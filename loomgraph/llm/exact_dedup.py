"""Exact duplicates by two-pass Bloom filtering, as SQL expressions only.

The first pass finds the positions of a fixed-size bitmap that more than one row sets.  In the
second pass a row whose positions are all among them is possibly repeated; only such rows are
shuffled and grouped by their full digest.  All others are unique for certain and pass through.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomgraph.session import stage

BITS_PER_ROW = 16
MAX_BITS = 1 << 30
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def positions(digest: Column, bits: int, count: int) -> list[Column]:
    """``count`` bitmap positions of a digest, each from 1 to ``bits``."""
    return [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(bits)) + 1 for i in range(count)]


def repeated_positions(rows: DataFrame, bits: int, count: int) -> DataFrame:
    """Bitmaps ``bucket, bitmap`` of the positions that two or more rows set.

    There are at most ``bits / 32768`` rows of 4 KB each, whatever the size of the corpus.
    """
    seen = (rows.select(F.explode(F.array(*positions(F.col("digest"), bits, count))).alias("at"))
            .groupBy("at").count().filter("count > 1"))
    return (seen.groupBy(F.bitmap_bucket_number("at").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bitmap")))


def is_set(bitmap: Column, at: Column) -> Column:
    """Whether a bitmap (NULL: empty) has the bit of position ``at``."""
    bit = F.bitmap_bit_position(at)
    byte = F.conv(F.hex(F.substr(bitmap, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return F.coalesce(F.getbit(byte.cast("int"), (bit % 8).cast("int")) == 1, F.lit(False))


def exact_duplicates(docs: DataFrame, bits: int | None = None, hash_count: int = 2) -> DataFrame:
    """One row per document with the document that its group of equal texts keeps.

    Texts are equal when identical without white space (NULL counts as empty).  The row with the
    longest original text stays, then the smallest ``doc_id``.  The broadcast filter has
    ``bits`` bits, by default 16 a row and at most 2^30 (128 MB).  A corpus too large for it sends
    more rows to the shuffle and gets the same result.  Rows that repeat a ``doc_id`` count as separate copies
    but share its verdict when their texts tie.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stage(docs.select(
        "doc_id", F.char_length(text).alias("n"),
        F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest")), "digests")
    if bits is None:
        bits = min(MAX_BITS, 1 << (BITS_PER_ROW * max(rows.count(), 1 << 12) - 1).bit_length())
    filters = stage(repeated_positions(rows, bits, hash_count), "repeated-bits")
    tested = rows
    hits = []
    for i, at in enumerate(positions(F.col("digest"), bits, hash_count)):
        part = filters.select(F.col("bucket").alias(f"bucket{i}"), F.col("bitmap").alias(f"map{i}"))
        tested = tested.join(F.broadcast(part), F.bitmap_bucket_number(at) == F.col(f"bucket{i}"),
                             "left")
        hits.append(is_set(F.col(f"map{i}"), at))
    maybe = stage(tested.select("doc_id", "n", "digest",
                                reduce(Column.__and__, hits).alias("maybe")), "tested-digests")
    repeated = maybe.filter("maybe")
    groups = stage(repeated.groupBy("digest").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct((-F.col("n")).alias("n"), "doc_id")).alias("best"))
        .select("digest", "group_size", F.col("best.doc_id").alias("keep_id")), "copy-groups")
    single = maybe.filter("NOT maybe").select("doc_id", F.col("doc_id").alias("keep_id"),
                                              F.lit(1).cast("long").alias("group_size"), "digest")
    grouped = repeated.join(groups, "digest").select("doc_id", "keep_id", "group_size", "digest")
    return single.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
