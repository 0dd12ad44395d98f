"""Quality classifier learned from overlapping heuristics, without hand-made labels.

For each kind of defect three heuristics vote on every document.  Expectation maximisation over
the counts of their vote patterns estimates how often each one fires on defective and on sound
documents, and from that the probability that a document with a given pattern is defective.
These posterior labels train a linear scorer on hashed words, which then judges every text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from operator import eq
from string import punctuation as PUNCTUATION
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomgraph.sources.workers import ship_package

HASH_BITS = 20
KINDS = ("symbols", "shouting", "repetition", "toxicity")
SYMBOLS = frozenset("%&$#*|!^~<>{}[]\\")
INSULTS = frozenset("""idiot moron stupid loser clown imbecile bastard dumbass trash scum pathetic worthless
disgusting vermin asshole bitch retard cretin filth whore""".split())
LEXICONS = 3
PASSAGE = 40


def toxicity_votes(text: str, lexicons: list[frozenset[str]]) -> list[bool]:
    """Whether listed words are frequent, close together, and spread over most of the text.

    Each heuristic has a list of its own.  One listed word in a long text fires none of them.
    """
    words = [w.strip(PUNCTUATION) for w in text.lower().split()]
    n = len(words)
    often, near, spread = ([i for i, w in enumerate(words) if w in x] for x in lexicons)
    return [len(often) > 0.01 * n,
            bool(near) and (n < PASSAGE or any(b - a < PASSAGE for a, b in pairwise(near))),
            2 * len({i // 100 for i in spread}) > -(-n // 100)]


def vote(text: str, lexicons: list[frozenset[str]]) -> int:
    """One bit per heuristic, three per kind of defect in the order of ``KINDS``."""
    words = text.split()
    if not words:
        return 0
    n, chars, distinct = len(words), len(text), len(set(words))
    capitals = [w for w in words if w.isupper() and len(w) > 1]
    again = sum(map(eq, words, words[1:]))
    fired = [sum(map(text.count, SYMBOLS)) > 0.04 * chars,
             sum(text.count(s * 2) for s in SYMBOLS) > 0.2 * n,
             sum(w[-1] in SYMBOLS for w in words) > 0.2 * n,
             len(capitals) > 0.3 * n, sum(map(len, capitals)) > 0.2 * chars, text.count("!!") > 0.1 * n,
             n > 20 and distinct < 0.15 * n, n > 10 and again > 0.2 * n, n > 20 and distinct ** 2 < 4 * n,
             *toxicity_votes(text, lexicons)]
    return sum(1 << i for i, x in enumerate(fired) if x)


def toxic_lexicons(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, contexts: int = 5
                   ) -> list[frozenset[str]]:
    """Three overlapping word lists, each from two thirds of a sample of labelled documents.

    A word is listed if it follows at least ``contexts`` different words in toxic documents and
    hardly any in others.  Counting contexts instead of documents keeps a passage that was copied
    many times from looking like many uses.  ``labels`` has ``doc_id, toxic``; about
    ``sample_rows`` of it are used, chosen by a hash of the id.
    """
    total = max(1, labels.count())
    sample = labels.filter("toxic IS NOT NULL").filter(
        F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(total)) < sample_rows).select("doc_id", "toxic")
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: w != "")
    pairs = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", words.alias("w"))
             .select("toxic", F.explode(F.array_distinct(F.transform("w", lambda x, i: F.struct(
                 x.alias("word"), F.get("w", i - 1).alias("after"))))).alias("p"))
             .select("toxic", "p.word", "p.after").distinct())
    part = F.pmod(F.xxhash64("after"), F.lit(LEXICONS))
    uses = [F.count_if((F.col("toxic") == toxic) & (part != i)) for i in range(LEXICONS) for toxic in (1, 0)]
    listed = [(hit >= contexts) & (miss * 20 <= hit) for hit, miss in zip(uses[::2], uses[1::2])]
    found = (pairs.groupBy("word").agg(F.array(*listed).alias("listed"))
             .filter(F.array_contains("listed", True)).collect())
    return [INSULTS | {r["word"] for r in found if r["listed"][i]} for i in range(LEXICONS)]


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Probability of a defect for each vote pattern ``[pattern, heuristic]``, seen ``counts`` times.

    Given the true state, heuristics are taken to vote independently; each has its own rate of
    firing on defective and on sound documents.
    """
    share, fires = 0.1, np.stack([np.full(patterns.shape[1], p) for p in (0.8, 0.02)])
    posterior = np.zeros(len(patterns))
    for _ in range(rounds):
        odds = [np.where(patterns, f, 1 - f).prod(1) for f in fires]
        posterior = share * odds[0] / (share * odds[0] + (1 - share) * odds[1])
        weights = np.stack([posterior * counts, (1 - posterior) * counts])
        share = float(np.clip(weights[0].sum() / counts.sum(), 1e-6, 0.5))
        fires = np.clip((weights @ patterns + [[0.8], [0.02]]) / (weights.sum(1, keepdims=True) + 1),
                        1e-6, 1 - 1e-6)
    return posterior


def defect_labels(counted: dict[int, int]) -> dict[int, float]:
    """Probability that a document with these vote bits has any defect."""
    votes, counts = np.array(list(counted), int), np.array(list(counted.values()), float)
    sound = np.ones(len(votes))
    for kind in range(len(KINDS)):
        pattern = votes[:, None] >> (3 * kind + np.arange(3)) & 1
        if pattern.any():
            sound *= 1 - estimate(pattern.astype(bool), counts)
    return dict(zip(votes.tolist(), (1 - sound).tolist()))


def features(text: str, votes: int, lexicons: list[frozenset[str]]) -> np.ndarray:
    """Hashed features of a text: its different words, and which heuristics fired.

    Listed words count only through the heuristics, as a single one says little about a text.

    Each feature has two places among the weights, so that a rare word which shares one place
    with a telling one carries only half of its weight.
    """
    names, listed = set(text.lower().split()), frozenset().union(*lexicons)
    names = {w for w in names if w.strip(PUNCTUATION) not in listed}
    names.update(f"\0{i}" for i in range(votes.bit_length()) if votes >> i & 1)
    codes = np.array([xxhash.xxh64_intdigest(x.encode()) for x in names], "u8")
    mask = np.uint64((1 << HASH_BITS) - 1)
    places = np.concatenate([codes & mask, codes >> np.uint64(HASH_BITS) & mask]).astype("int64")
    return np.append(places, 1 << HASH_BITS)  # the last weight is the bias


def train_scorer(rows: list[np.ndarray], labels: list[float], epochs: int = 4, rate: float = 0.2,
                 sparsity: float = 1.5) -> np.ndarray:
    """Weights of a logistic scorer, by follow-the-regularised-leader with a lasso penalty."""
    z, n = np.zeros((1 << HASH_BITS) + 1), np.zeros((1 << HASH_BITS) + 1)
    weigh = lambda z, n: np.where(np.abs(z) <= sparsity, 0, (np.sign(z) * sparsity - z)
                                  * rate / (1 + np.sqrt(n)))
    for _ in range(epochs):
        for x, label in zip(rows, labels):
            zx, nx = z[x], n[x]
            w = weigh(zx, nx)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[x] += slope - (np.sqrt(nx + slope * slope) - np.sqrt(nx)) / rate * w
            n[x] += slope * slope
    return weigh(z, n).astype("float32")


class QualityModel(NamedTuple):
    """What ``judge_quality`` needs: the scorer's weights and the word lists of the heuristics."""

    weights: np.ndarray
    lexicons: list[frozenset[str]]


def train_quality(docs: DataFrame, labels: DataFrame | None = None, sample_rows: int = 6000) -> QualityModel:
    """Learn to score documents from ``docs`` (``doc_id, text``).

    Vote patterns are counted over all documents; there are at most 4,096.  The scorer is trained
    on about ``sample_rows`` documents chosen by a hash of the id, or of the text where there is no
    id.  ``labels`` only adds words to the lists that the toxicity heuristics look for.
    """
    ship_package(docs.sparkSession)
    lexicons = toxic_lexicons(docs, labels) if labels is not None else [INSULTS] * LEXICONS

    def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(vote(t.as_py() or "", lexicons) for b in batches for t in b["text"])
        yield pa.RecordBatch.from_pydict({"votes": pa.array(list(seen), pa.int32()),
                                          "n": pa.array(list(seen.values()), pa.int64())})

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            votes = [vote(t, lexicons) for t in texts]
            yield pa.RecordBatch.from_pydict({
                "x": pa.array([features(t, v, lexicons) for t, v in zip(texts, votes)], pa.list_(pa.int64())),
                "votes": pa.array(votes, pa.int32())})

    counts = docs.select("text").mapInArrow(count_votes, "votes int, n bigint").groupBy("votes").agg(F.sum("n"))
    counted = dict(map(tuple, counts.collect()))
    labelled = defect_labels(counted) if counted else {}
    total = max(1, sum(counted.values()))
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id", F.lit(1)))
    sample = (docs.filter(F.pmod(key, F.lit(total)) < sample_rows)
              .select("text").mapInArrow(describe, "x array<bigint>, votes int").toPandas())
    rows = sorted(((np.sort(np.array(x, "int64")), labelled[int(v)]) for x, v in zip(sample.x, sample.votes)),
                  key=lambda r: xxhash.xxh64_intdigest(r[0].tobytes()))
    return QualityModel(train_scorer([x for x, _ in rows], [label for _, label in rows]), lexicons)


def judge_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """All rows and columns of ``docs`` with ``defect`` (0 to 1) and ``accepted`` added.

    Empty and NULL texts show no defect and are accepted.  Columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def defect(texts: pd.Series) -> pd.Series:
        weights, lexicons = shared.value
        sums = [weights[features(t, vote(t, lexicons), lexicons)].sum() if t else -np.inf for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -700, 30))))

    return docs.withColumn("defect", defect("text")).withColumn("accepted", F.col("defect") < threshold)
