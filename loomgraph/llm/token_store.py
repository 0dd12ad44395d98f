"""Token ids in compact files: frequency-ranked, byte-aligned, with separate control bytes.

A file row is one block of whole documents in id order.  Within it token ids are replaced by
their rank among the block's ids, most frequent first, so most ranks take one byte.  Each rank is
stored in 1 to 4 bytes; a control byte holds the lengths of four ranks, two bits each.  Control
bytes stand apart from the data, so a table of 256 byte masks decodes a whole block at once.  A
block carries its own rank table and can be read alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomgraph.llm.fragment_bpe import shared_encoder, text_parts
from loomgraph.sources.workers import ship_package

BLOCK_TOKENS = 1 << 20
# Which of the 16 bytes of four little-endian integers are stored, for each control byte.
STORED = np.array([[(control >> 2 * i & 3) >= byte for i in range(4) for byte in range(4)]
                   for control in range(256)])


def encode(ids: np.ndarray) -> dict[str, bytes]:
    """Rank table, control bytes and data bytes of unsigned 32-bit ids."""
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    place = np.zeros(len(counts), "<u4")
    place[ranked] = np.arange(len(ranked))
    padded = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    padded[:len(ids)] = place[ids]
    code = ((padded > 0xFF).astype("u1") + (padded > 0xFFFF) + (padded > 0xFFFFFF)).reshape(-1, 4)
    control = (code << np.array([0, 2, 4, 6], "u1")).sum(1, dtype="u1")
    data = padded.view("u1")[STORED[control].ravel()]
    return {"ranked": ranked.astype("<u4").tobytes(), "control": control.tobytes(),
            "data": data.tobytes()}


def decode(ranked: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ids that ``encode`` stored."""
    spread = np.zeros(len(control) * 16, "u1")
    spread[STORED[np.frombuffer(control, "u1")].ravel()] = np.frombuffer(data, "u1")
    return np.frombuffer(ranked, "<u4")[spread.view("<u4")[:count]] if count else np.zeros(0, "<u4")


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 1) -> None:
    """Tokenise every whole text, append ``end_id`` and write the blocks to the new folder ``path``.

    Documents stand in ascending ``doc_id`` order (NULL first) over shards and blocks.  NULL and
    empty texts are just the end id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(tokenizer_json)
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, before = shared_encoder(definition.value, special=False), TaskContext.get().partitionId(), 0
        keys: list = []
        held: list[bytes] = []

        def block(id_type: pa.DataType) -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            row = {"shard": pa.array([shard], pa.int32()), "before": pa.array([before], pa.int64()),
                   "tokens": pa.array([len(ids)], pa.int64()),
                   "doc_ids": pa.array([keys], pa.list_(id_type)),
                   "lengths": pa.array([[len(x) // 4 for x in held]], pa.list_(pa.int64()))}
            return pa.RecordBatch.from_pydict(row | {k: pa.array([v], pa.binary())
                                                     for k, v in encode(ids).items()})

        size = 0
        for batch in batches:
            for part in text_parts(batch):
                for key, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                    keys.append(key)
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= BLOCK_TOKENS:
                        yield block(batch["doc_id"].type)
                        before, size, keys, held = before + size, 0, [], []
        if keys:
            yield block(batch["doc_id"].type)

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select("doc_id", "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, f"shard int, before bigint, tokens bigint, doc_ids array<{kind}>, "
                      "lengths array<bigint>, ranked binary, control binary, data binary")
     .write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` per stored document; ``start`` counts all ids before it.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    ship_package(spark)
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    # One row per shard, that is per task of the writing job.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (blocks.groupBy("shard").agg(F.sum("tokens").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                r = {k: batch[k][row] for k in batch.schema.names}
                ids = decode(*(r[k].as_py() for k in ("ranked", "control", "data", "tokens"))).tobytes()
                lengths = r["lengths"].values.to_numpy(zero_copy_only=False)
                ends = np.cumsum(lengths)
                first = r["offset"].as_py() + r["before"].as_py()
                cut = [ids[(e - n) * 4:e * 4] for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [r["doc_ids"].values, pa.array(first + ends - lengths), pa.array(cut, pa.binary())],
                    ["doc_id", "start", "ids"])

    return (blocks.join(F.broadcast(shards), "shard")
            .mapInArrow(run, f"doc_id {kind}, start bigint, ids binary"))
