"""Pack token ids of documents into fixed-length training sequences, online in bounded space.

Each task keeps a fixed number of open sequences.  A document is cut only where it exceeds a
whole sequence.  Each piece goes to the fullest open sequence with room for it; if none has room,
the fullest one is emitted and a new one opened.  The few sequences still open when a task ends
are packed again together with those of other tasks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomgraph.llm.fragment_bpe import shared_encoder, text_parts
from loomgraph.session import stage
from loomgraph.sources.workers import ship_package

FIELDS = "start bigint, length bigint, doc_tokens bigint, ids binary"
FLUSH_BYTES = 8 << 20


def pack(pieces: Iterable[tuple], size_at: int, capacity: int, open_windows: int
         ) -> Iterator[tuple[list[tuple], bool]]:
    """Yield ``(pieces of a sequence, whether it was still open at the end)``.

    ``piece[size_at]`` is a piece's length, from 1 to ``capacity``.
    """
    free: list[tuple[int, int]] = []  # (room left, window number), sorted
    held: dict[int, list[tuple]] = {}
    made = 0
    for piece in pieces:
        need = piece[size_at]
        at = bisect_left(free, (need, -1))
        if at < len(free):
            room, window = free.pop(at)
        else:
            if len(free) >= open_windows:
                yield held.pop(free.pop(0)[1]), False
            room, window = capacity, made
            held[window], made = [], made + 1
        held[window].append(piece)
        if room == need:
            yield held.pop(window), False
        else:
            insort(free, (room - need, window))
    for _, window in free:
        yield held[window], True


def placed(windows: Iterable[tuple[list[tuple], bool]], level: int, id_type: pa.DataType
           ) -> Iterator[pa.RecordBatch]:
    """Rows for the pieces of each window, under ids that no other task or level uses."""
    base = (level << 61) | (TaskContext.get().partitionId() << 36)
    names = ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset", "open"]
    types = [id_type, *[pa.int64()] * 3, pa.binary(), pa.int64(), pa.int64(), pa.bool_()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    rows, size = [], 0
    for n, (pieces, left_open) in enumerate(windows):
        offset = 0
        for piece in pieces:
            rows.append((*piece, base | n, offset, left_open))
            offset += piece[2]
        size += offset * 4
        if size >= FLUSH_BYTES:
            yield batch(rows)
            rows, size = [], 0
    if rows:
        yield batch(rows)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 2, capacity: int = 4096,
                   open_windows: int = 64, merge_tasks: int = 32) -> DataFrame:
    """Tokenise every text, append ``end_id`` and pack: one row per piece, with its ids.

    ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``: ``ids`` holds little-endian
    unsigned 32-bit integers, ``start`` counts the document's ids before the piece, ``offset``
    those before it in its sequence.  NULL and empty texts are just the end id.  Open sequences
    of ``merge_tasks`` tasks meet in one task: at most ``open_windows * merge_tasks`` of them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(tokenizer_json)
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = shared_encoder(definition.value, special=False)
        for batch in batches:
            for part in text_parts(batch):
                for key, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                    ids += end
                    total = len(ids) // 4
                    for at in range(0, total, capacity):
                        cut = ids[at * 4:(at + capacity) * 4]
                        yield key, at, len(cut) // 4, total, cut

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        head = next(batches, None)
        if head is not None:
            both = (b for part in ((head,), batches) for b in part)
            yield from placed(pack(pieces(both), 2, capacity, open_windows), 0,
                              head.schema.field("doc_id").type)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[tuple] = []
        for batch in batches:
            rest += zip(*(batch[i].to_pylist() for i in range(5)))
        if rest:
            rest.sort(key=lambda p: (-p[2], p[0] is None, p[0] or 0, p[1]))
            yield from placed(pack(rest, 2, capacity, len(rest)), 1, batch.schema.field("doc_id").type)

    schema = f"doc_id {kind}, {FIELDS}, sequence_id bigint, offset bigint, open boolean"
    packed = stage(docs.select("doc_id", "text").mapInArrow(first, schema), "packed")
    task = F.shiftright("sequence_id", 36)
    tasks = packed.select(F.max(task)).first()[0]
    left = packed.filter("open").select("doc_id", "start", "length", "doc_tokens", "ids",
                                        (task / merge_tasks).cast("int").alias("meet"))
    merged = (left.repartitionById((tasks or 0) // merge_tasks + 1, "meet").drop("meet")
              .mapInArrow(again, schema))
    return packed.filter("NOT open").unionByName(merged).drop("open")
