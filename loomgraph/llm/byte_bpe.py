"""Byte-level BPE as a finite-state transducer, and streaming decoding.

A token sequence is the BPE encoding of its bytes exactly if each two neighbours stay apart when
their joined bytes are encoded.  Read as a nondeterministic transducer: after each byte the
current token may end or go on, and it may only end if it stays apart from the token before.
``Transducer`` runs all these possibilities at once.  It builds the deterministic states as texts
need them and emits a token as soon as every possibility agrees on it, which is at most a few
token lengths after its last byte.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from math import inf

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from loomgraph.sources.workers import ship_package

# The split pattern that belongs to the vocabulary; ``\\s`` is Unicode's White_Space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

# One possibility: the last ended token (-1: none), ended tokens not yet emitted, bytes since.
Path = tuple[int, tuple[int, ...], bytes]


def read_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Token ranks of a file with a base64 token and its rank on each line."""
    return {base64.b64decode(t): int(r) for t, r in (x.split() for x in lines if x.strip())}


# A part at the edge of a token, and the rank at which it merges away from that edge.
Edge = tuple[bytes, float]


def merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[list[bytes], list[Edge], list[Edge]]:
    """BPE by definition: join the neighbours whose joined bytes rank first until none is left.

    Returns the tokens and the parts that stood at the left and at the right edge meanwhile.
    """
    parts = [piece[i:i + 1] for i in range(len(piece))]
    left: list[Edge] = []
    right: list[Edge] = []
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in
                       enumerate(zip(parts, parts[1:])))
        if rank == len(ranks):
            break
        if at == 0:
            left.append((parts[0], rank))
        if at == len(parts) - 2:
            right.append((parts[-1], rank))
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts, [*left, (parts[0], inf)], [*right, (parts[-1], inf)]


class Transducer:
    """Encodes pieces of text; memory is bounded by ``max_states`` and ``max_pieces``."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = 300_000,
                 max_pieces: int = 300_000) -> None:
        self.ranks = ranks
        self.tokens = {r: t for t, r in ranks.items()}
        self.prefixes = {t[:i] for t in ranks for i in range(1, len(t))}
        merged = {r: merge(t, ranks) for t, r in ranks.items()}
        self.edges = {r: (left, right) for r, (parts, left, right) in merged.items() if len(parts) == 1}
        self.apart: dict[tuple[int, int], bool] = {}
        self.max_states, self.max_pieces = max_states, max_pieces
        self.pieces: dict[str, bytes] = {}
        self.reset()

    def reset(self) -> None:
        """Forget all states but the first."""
        self.states: list[tuple[Path, ...]] = [((-1, (), b""),)]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}
        self.apart.clear()

    def may_follow(self, left: int, right: int) -> bool:
        """Whether ``right`` may stand after ``left`` (-1: at the start).

        It may unless two parts that meet at the border would merge with each other before
        either merges away from it.  Of equal ranks the leftmost pair merges first.
        """
        if left < 0 or right not in self.edges:
            return right in self.edges
        key = (left, right)
        if key not in self.apart:
            get = self.ranks.get
            self.apart[key] = not any(
                (m := get(a + b)) is not None and m < a_gone and m <= b_gone
                for a, a_gone in self.edges[left][1] for b, b_gone in self.edges[right][0])
        return self.apart[key]

    def step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Build the transition of a state: the next state and the tokens that are now certain."""
        paths: list[Path] = []
        for last, pending, part in self.states[state]:
            part += bytes([byte])
            if part in self.prefixes:
                paths.append((last, pending, part))
            token = self.ranks.get(part)
            if token is not None and self.may_follow(last, token):
                paths.append((token, (*pending, token), b""))
        sure = 0
        first = paths[0][1]
        while all(len(p[1]) > sure and p[1][sure] == first[sure] for p in paths):
            sure += 1
            if sure == len(first):
                break
        after = tuple((last, pending[sure:], part) for last, pending, part in paths)
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
        self.steps[state << 8 | byte] = found = (self.numbers[after], first[:sure])
        return found

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece of the split text."""
        if len(self.states) > self.max_states:
            self.reset()
        out: list[int] = []
        state, steps = 0, self.steps
        for byte in piece:
            found = steps.get(state << 8 | byte) or self.step(state, byte)
            state = found[0]
            if found[1]:
                out += found[1]
        out += next(pending for _, pending, part in self.states[state] if not part)
        return out

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        pieces = regex.findall(SPLIT, text)
        if len(self.pieces) > self.max_pieces:
            self.pieces.clear()
        new = set(pieces).difference(self.pieces)
        for piece in new:
            self.pieces[piece] = np.array(self.encode_piece(piece.encode()), "<u4").tobytes()
        ids = b"".join(map(self.pieces.__getitem__, pieces))
        for piece in new:
            if len(piece) > 48:
                del self.pieces[piece]
        return ids


class StreamDecoder:
    """Turns ids into text as they arrive; a character is released once all its bytes are there.

    Bytes that are no UTF-8 become U+FFFD.
    """

    def __init__(self, tokens: dict[int, bytes]) -> None:
        self.tokens = tokens
        self.utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        """Text that is complete after these ids."""
        return self.utf8.decode(b"".join(map(self.tokens.__getitem__, ids)), last)


def decode(ids: bytes, tokens: dict[int, bytes], chunk: int = 1 << 16) -> str:
    """The text of little-endian 32-bit ids, decoded as a stream."""
    stream, numbers = StreamDecoder(tokens), np.frombuffer(ids, "<u4")
    parts = [stream.feed(numbers[i:i + chunk].tolist()) for i in range(0, len(numbers), chunk)]
    return "".join([*parts, stream.feed([], last=True)])


_transducers: dict[int, Transducer] = {}


def shared_transducer(lines: str) -> Transducer:
    """The transducer of this Python worker for a rank file's content, kept between tasks."""
    key = hash(lines)
    if key not in _transducers:
        _transducers.clear()
        _transducers[key] = Transducer(read_ranks(lines.splitlines()))
    return _transducers[key]


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, ids, decoded`` of every whole text; ``ranks`` is the content of a rank file.

    ``ids`` holds little-endian unsigned 32-bit integers and ``decoded`` the text they decode to.
    NULL counts as empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    lines = spark.sparkContext.broadcast(ranks)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared_transducer(lines.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [machine.encode(t.as_py() or "") for t in part["text"]]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(ids, pa.binary()),
                     pa.array([decode(i, machine.tokens) for i in ids], pa.string())],
                    ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary, decoded string")
