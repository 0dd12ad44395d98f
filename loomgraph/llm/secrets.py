"""Secret scan: a pattern finds candidates, and a random forest removes the false ones.

The forest looks at a candidate's length, its character transitions, how much of it is made of
dictionary words, the document's path and the neighbouring words.  It is trained from labelled
findings.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loomgraph.sources.workers import ship_package

# A value assigned to a telling name, which may be quoted, or a long run of key characters with a
# digit among its first 257.  Of NAME=value the run is only the value.
CANDIDATE = re.compile(
    r"(?i:(?<=key)|(?<=token)|(?<=secret)|(?<=password)|(?<=passwd))[\"']?\s{0,3}[:=]\s{0,3}[\"']?([^\s\"',;]{8,})"
    r"|(?<![\w+/-])(?=[\w+/-])(?![A-Za-z_][\w-]*=[\w+/-])(?=[A-Za-z_+/=-]{0,256}\d)[\w+/=-]{16,}",
    re.ASCII)
TELLING = re.compile(r"(?i)key|token|secret|passw|pwd|auth|credential|bearer")
HARMLESS = re.compile(r"(?i)commit|sha\d*|md5|hash|checksum|digest|uuid|guid|revision|integrity|order|isbn|card")
PLACEHOLDER = re.compile(r"(?i)example|sample|dummy|placeholder|your|test|fake|changeme|xxxx|\*\*\*\*|<|\$\{")
QUIET_PATH = re.compile(r"(?i)test|example|sample|fixture|mock|docs?/|\.lock|\.md$")
AROUND = 40


class Finding(NamedTuple):
    """A candidate with what stands around it; ``secret`` is the label, if known."""

    value: str
    before: str
    after: str
    path: str
    secret: bool = False


def describe(f: Finding, dictionary: frozenset[str]) -> list[float]:
    """Features of a finding."""
    v, n = f.value, max(1, len(f.value))
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "s" for c in v]
    changes = sum(a != b for a, b in pairwise(kinds))
    vowels = sum(a in "aeiouAEIOU" and b.isalpha() and b not in "aeiouAEIOU" for a, b in pairwise(v))
    covered, at = 0, 0
    lower = v.lower()
    while at < len(lower):
        size = next((k for k in range(12, 3, -1) if lower[at:at + k] in dictionary), 0)
        covered, at = covered + size, at + (size or 1)
    return [n, changes / n, vowels / n, covered / n, kinds.count("d") / n, kinds.count("u") / n,
            kinds.count("s") / n, len(set(v)) / min(n, 40), bool(re.fullmatch(r"[0-9a-fA-F]+", v)),
            bool(TELLING.search(f.before)), bool(HARMLESS.search(f.before)),
            bool(PLACEHOLDER.search(f.before + v)), f.before.rstrip(" \"'").endswith(("=", ":")),
            bool(QUIET_PATH.search(f.path))]


def labelled_findings(count: int = 3000, seed: int = 7) -> list[Finding]:
    """Findings with labels to train on.  All values are random and made up; none is a credential."""
    rng = random.Random(seed)
    text = lambda alphabet, *sizes: "".join(rng.choices(alphabet, k=rng.choice(sizes)))
    hexa, letters = "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"
    mixed = letters + letters.upper() + "0123456789"
    word = lambda: rng.choice(["config", "server", "module", "version", "release", "report", "number",
                               "window", "message", "document", "archive", "station", "picture"])
    prose = lambda: " ".join(text(letters, 2, 4, 7, 9) for _ in range(4))
    quote = lambda: rng.choice(['"', "'", ""])
    out = []
    for i in range(count):
        path = rng.choice(["", "", "src3", "src/app.py", "deploy/settings.yml", "crawl/page17"])
        random_value = rng.choice([text(hexa, 32, 40, 64), text(mixed, 20, 24, 40, 64),
                                   "AKIA" + text(letters.upper() + "234567", 16),
                                   text(hexa, 40).upper(), text(mixed + "+/", 40) + "=="])
        name = rng.choice(["token", "api_key", "secret", "password", "auth_token", "client_secret",
                           "TOKEN", "access key"])
        assign = f"{name}{rng.choice([' = ', '=', ': '])}{quote()}"
        if i % 2:
            password = rng.choice([word() + text("0123456789", 1, 2, 4) + text(letters, 1, 2, 3),
                                   text(mixed, 8, 10, 12) + text("0123456789", 1)])
            bare = rng.choice(["AKIA" + text(letters.upper() + "234567", 16), "ghp_" + text(mixed, 36),
                               text(mixed, 32, 40, 64)])
            value, before = rng.choice([
                (random_value, f"{prose()} {assign}"),
                (rng.choice([random_value, password]), f"{prose()}\n{name.upper().replace(' ', '_')}="),
                (rng.choice([random_value, password]), f'{{"{text(letters, 4, 7)}": 1, "{name}": "'),
                (password, f"{prose()} {assign}"),
                (bare, prose() + " ")])
            out.append(Finding(value, before, f" {prose()}", path, True))
            continue
        words = "_".join(word() for _ in range(rng.randint(2, 4))) + text("0123456789", 1, 2)
        value, before, path = rng.choice([
            (text("0123456789", 16, 17, 20), prose() + " ", path),
            (words, prose() + " ", path),
            (words.replace("_", "/"), prose() + " ", path),
            (words, f"{prose()} {assign}", path),
            (rng.choice(["international", "information", "something", "required", "available"]), f"{prose()} {assign}", path),
            (text(hexa, 40, 64), f"{prose()} {rng.choice(['commit', 'sha256', 'checksum', 'hash'])}"
             + rng.choice([" ", "=", ": "]), path),
            ("-".join(text(hexa, k) for k in (8, 4, 4, 4, 12)), prose() + " uuid ", path),
            ("your_" + words, f"{prose()} {assign}", path),
            ("x" * rng.randint(12, 30) + text("0123456789", 4), f"{prose()} {assign}", path),
            (random_value, f"{prose()} example {assign}", rng.choice(["tests/test_a.py", "docs/use.md"])),
        ])
        out.append(Finding(value, before, f" {prose()}", path, False))
    return out


class Forest:
    """Binary random forest: bootstrap samples, random feature subsets, splits by Gini impurity."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 25, depth: int = 8, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.trees = [self.grow(x[rows], y[rows], depth, rng)
                      for rows in (rng.integers(0, len(x), len(x)) for _ in range(trees))]

    def grow(self, x: np.ndarray, y: np.ndarray, depth: int, rng: np.random.Generator):
        """A leaf's share of positives, or ``(feature, threshold, low branch, high branch)``."""
        best = None
        if depth and 0 < y.sum() < len(y):
            for f in rng.choice(x.shape[1], max(1, round(x.shape[1] ** 0.5)), replace=False):
                order = np.argsort(x[:, f], kind="stable")
                value, hits = x[order, f], np.cumsum(y[order])
                cuts = np.flatnonzero(np.diff(value)) + 1
                if len(cuts):
                    low, high = hits[cuts - 1], hits[-1] - hits[cuts - 1]
                    impurity = low * (1 - low / cuts) + high * (1 - high / (len(y) - cuts))
                    at = int(np.argmin(impurity))
                    if best is None or impurity[at] < best[0]:
                        best = impurity[at], f, (value[cuts[at] - 1] + value[cuts[at]]) / 2
        if best is None:
            return float(y.mean())
        low = x[:, best[1]] <= best[2]
        return (int(best[1]), float(best[2]), self.grow(x[low], y[low], depth - 1, rng),
                self.grow(x[~low], y[~low], depth - 1, rng))

    def score(self, row: list[float]) -> float:
        """Mean share of positives in the leaves that a row reaches."""
        total = 0.0
        for node in self.trees:
            while isinstance(node, tuple):
                node = node[2] if row[node[0]] <= node[1] else node[3]
            total += node
        return total / len(self.trees)


def train_forest(findings: list[Finding], dictionary: frozenset[str]) -> Forest:
    """Forest for labelled findings."""
    return Forest(np.array([describe(f, dictionary) for f in findings], float),
                  np.array([f.secret for f in findings], float))


def scan_secrets(docs: DataFrame, dictionary: frozenset[str], findings: list[Finding] | None = None,
                 threshold: float = 0.5, path_column: str = "source", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with ``findings`` and ``redacted`` added, in one pass without a shuffle.

    ``findings`` lists every candidate with its place in characters, its score and whether it is
    taken as a secret.  ``redacted`` is the text with the secrets replaced by ``mask``.  NULL
    stays NULL and has no findings.  ``docs`` needs ``text`` and may have a path column; columns
    named like the added ones are replaced.
    """
    docs = docs.drop("findings", "redacted")
    spark = docs.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(
        (train_forest(findings or labelled_findings(), dictionary), dictionary))
    item = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("score", pa.float64()),
                      ("secret", pa.bool_())])

    def scan(text: str, path: str) -> tuple[list[dict], str]:
        forest, words = model.value
        found, parts, done = [], [], 0
        for m in CANDIDATE.finditer(text):
            start, end = m.span(1) if m[1] else m.span()
            about = Finding(text[start:end], text[max(0, start - AROUND):start], text[end:end + AROUND], path)
            score = forest.score(describe(about, words))
            found.append({"start": start, "length": end - start, "score": score, "secret": score >= threshold})
            if score >= threshold:
                parts += [text[done:start], mask]
                done = end
        return found, "".join([*parts, text[done:]]) if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                paths = (part[path_column].to_pylist() if path_column in part.schema.names
                         else [None] * part.num_rows)
                pairs = [([], None) if t is None else scan(t, str(p or "")) for t, p in
                         zip(part["text"].to_pylist(), paths)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([f for f, _ in pairs], pa.list_(item)),
                     pa.array([r for _, r in pairs], pa.string())],
                    [*part.schema.names, "findings", "redacted"])

    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, findings array<struct<start:bigint,length:bigint,"
                                "score:double,secret:boolean>>, redacted string")
