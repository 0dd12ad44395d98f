"""Passages that repeat themselves: runs of words with a period, found by descending-LCP Kruskal.

All suffixes of a document's word sequence are sorted, and the length of the common prefix (LCP) of
each neighbouring pair is an edge between them.  Edges are taken from the longest down.  Union-find
keeps the classes of suffixes that share at least that many words, each with its positions in order.
When two classes are united, positions that become neighbours in the joint order and lie no further
apart than the LCP are the seed of a run: their distance is its smallest period, and distance plus
LCP is its length.  A seed whose preceding words agree too belongs to a run that starts earlier.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loomgraph.sources.workers import ship_package

RUN = "struct<start: bigint, length: bigint, period: bigint>"
FLUSH_CHARS = 8 << 20


def repeats_somewhere(words: np.ndarray, span: int) -> bool:
    """Whether some ``span`` consecutive words (a power of two) may occur twice.

    Equal passages have equal hashes, so a document without a repeated hash has no repeat.
    """
    if len(words) <= span:
        return False
    hashes, width = words.astype("u8") * np.uint64(0x9E3779B97F4A7C15), 1
    while width < span:
        hashes = (hashes[:-width] ^ (hashes[:-width] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[width:]
        width *= 2
    hashes = np.sort(hashes)
    return bool((hashes[1:] == hashes[:-1]).any())


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array, and the LCP of each suffix with the one before it (0 for the first).

    Ranks by the first 1, 2, 4, ... words are kept; comparing them from the widest down gives LCPs.
    """
    n, width = len(words), 1
    ranks = [np.unique(words, return_inverse=True)[1].astype("i8") + 1]
    while True:
        after = np.zeros(n, "i8")
        after[:max(0, n - width)] = ranks[-1][width:]
        keys = ranks[-1] * (n + 1) + after
        order = np.argsort(keys, kind="stable")
        steps = np.append(1, (np.diff(keys[order]) != 0).astype("i8"))
        rank = np.empty(n, "i8")
        rank[order] = np.cumsum(steps)
        width *= 2
        if steps.all():
            break
        ranks.append(rank)
    lcp, a, b = np.zeros(n, "i8"), order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        width = 1 << level
        fits = np.flatnonzero(np.maximum(a, b) + width <= n)
        same = fits[ranks[level][a[fits]] == ranks[level][b[fits]]]
        lcp[same + 1] += width
        a[same] += width
        b[same] += width
    return order, lcp


def find_runs(words: np.ndarray, min_length: int = 24, min_repeats: int = 3) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``min_length`` words and ``min_repeats``
    periods, in order; ``words`` holds a number for each word.

    A run's seed has an LCP of its length less its period, which bounds the LCPs that matter.
    """
    least = min(max(min_length - q, (min_repeats - 1) * q) for q in range(1, min_length + 1))
    if not repeats_somewhere(words, 1 << max(0, least.bit_length() - 1)):
        return []
    order, lcp = suffix_order(words)
    edges = np.flatnonzero(lcp >= max(least, 1))
    edges = edges[np.argsort(-lcp[edges], kind="stable")]
    text, place = words.tolist(), order.tolist()
    parent = list(range(len(place)))
    positions: dict[int, list[int]] = {}
    runs = []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def seed(i: int, j: int, common: int) -> None:
        period = j - i
        length = period + common
        if (period <= common and length >= max(min_length, min_repeats * period)
                and (i == 0 or text[i - 1] != text[j - 1])):
            runs.append((i, length, period))

    for edge, common in zip(edges.tolist(), lcp[edges].tolist()):
        a, b = root(edge - 1), root(edge)
        few, many = positions.pop(a, None) or [place[a]], positions.pop(b, None) or [place[b]]
        if len(few) > len(many):
            few, many, a, b = many, few, b, a
        parent[a] = b
        for k, i in enumerate(few):
            at = bisect_left(many, i)
            # The neighbour before may come from ``few`` itself; such a pair is not new.
            if at and not (k and many[at - 1] == few[k - 1]):
                seed(many[at - 1], i, common)
            if at < len(many) and not (k + 1 < len(few) and few[k + 1] < many[at]):
                seed(i, many[at], common)
            many.insert(at, i)
        positions[b] = many
    return sorted(runs)


def without_repeats(count: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of ``count`` words stay when each run keeps only its first period."""
    edges = np.zeros(count + 1, "i8")
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return np.cumsum(edges[:-1]) == 0


def periodic_runs(docs: DataFrame, min_length: int = 24, min_repeats: int = 3) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` of every row of ``docs``.

    A word is a run of characters other than ASCII white space.  A run is a stretch of words with
    smallest period q, of at least ``min_length`` words and ``min_repeats * q``, that cannot be
    extended; ``runs`` lists them by start and period, counting words from 0.  ``collapsed`` has the
    words that lie in no run behind its first q words, with one space between them.  NULL, empty and
    blank texts have no words.  Repeated rows and rows without an id are treated like all others, and
    other columns are ignored.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size, done = [], 0, 0

            def flush() -> pa.RecordBatch:
                counts, runs, texts = zip(*rows)
                return pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(done, len(rows)), pa.array(counts, pa.int64()),
                     pa.array([[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in runs], run_type),
                     pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

            for text in batch["text"]:
                words = (text.as_py() or "").encode().split()
                numbers = dict(zip(words, range(len(words))))
                runs = find_runs(np.fromiter(map(numbers.__getitem__, words), "i8", len(words)),
                                 min_length, min_repeats)
                kept = words
                if runs:
                    kept = [words[i] for i in np.flatnonzero(without_repeats(len(words), runs)).tolist()]
                rows.append((len(words), runs, b" ".join(kept)))
                size += len(rows[-1][2])
                if size >= FLUSH_CHARS:
                    yield flush()
                    rows, size, done = [], 0, done + len(rows)
            if rows:
                yield flush()

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words bigint, runs array<{RUN}>, collapsed string")
