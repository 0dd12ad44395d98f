"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text in segments, labels every byte position with a probability per language,
and pools them over the whole document.  It is small enough to be trained in numpy, by
backpropagation through time, on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomgraph.sources.workers import ship_package

SEGMENT = 192
Layer = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function, computed in place."""
    np.multiply(x, 0.5, out=x)
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def run_layer(p: Layer, symbols: np.ndarray, active: list[int], keep: bool = False):
    """States ``[time, unit, sequence]`` of one gated recurrent layer.

    ``symbols[t]`` holds byte ``t`` of each sequence; the first ``active[t]`` sequences have one,
    so sequences are sorted by falling length.  ``keep`` also returns what training needs.
    """
    size = p["u"].shape[1]
    steps, width = symbols.shape
    states = np.zeros((steps, size, width), "float32")
    kept = []
    before = np.zeros((size, width), "float32")
    for t in range(steps):
        n = active[t]
        h = before[:, :n]
        x = p["w"][:, symbols[t, :n]]
        gates = p["u"][:2 * size] @ h
        gates += x[:2 * size]
        sigmoid(gates)
        z, r = gates[:size], gates[size:]
        c = p["u"][2 * size:] @ (r * h)
        c += x[2 * size:]
        np.tanh(c, out=c)
        new = states[t, :, :n]
        np.subtract(c, h, out=new)
        new *= z
        new += h
        if keep:
            kept.append((h, z, r, c))
        before = states[t]
    return (states, kept) if keep else states


def train_layer(p: Layer, symbols: np.ndarray, kept: list, grads: np.ndarray) -> Layer:
    """Backpropagation through time: parameter gradients from those of the states."""
    size = p["u"].shape[1]
    out = {k: np.zeros_like(v) for k, v in p.items()}
    carry = np.zeros(grads.shape[1:], "float32")
    for t in reversed(range(len(symbols))):
        h, z, r, c = kept[t]
        d = grads[t] + carry
        dc = d * z * (1 - c * c)
        drh = p["u"][2 * size:].T @ dc
        dz, dr = d * (c - h) * z * (1 - z), drh * h * r * (1 - r)
        both = np.concatenate([dz, dr])
        out["u"] += np.concatenate([both @ h.T, dc @ (r * h).T])
        np.add.at(out["w"].T, symbols[t], np.concatenate([both, dc]).T)
        carry = d * (1 - z) + drh * r + p["u"][:2 * size].T @ both
    return out


class ByteNetwork:
    """Two gated recurrent layers, one per direction, and a softmax at every position."""

    def __init__(self, languages: list[str], units: int = 6, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        make = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype("float32")
        self.layers = [{"w": make(3 * units, 256, scale=0.3), "u": make(3 * units, units, scale=0.3)}
                       for _ in range(2)]
        self.top = {"v": make(len(languages), 2 * units, scale=0.3),
                    "b": np.zeros((len(languages), 1), "float32")}

    def fit(self, texts: list[bytes], labels: np.ndarray, rounds: int, batch: int = 128,
            rate: float = 0.01, seed: int = 0) -> None:
        """Train on ``rounds`` batches of equally long byte strings with Adam.

        Every position learns the label of its text.
        """
        symbols = np.frombuffer(b"".join(texts), "u1").reshape(len(texts), -1).T
        rng = np.random.default_rng(seed)
        params = [*self.layers, self.top]
        moments = [{k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()} for p in params]
        units = self.layers[0]["u"].shape[1]
        for step in range(1, rounds + 1):
            rows = rng.choice(len(texts), min(batch, len(texts)), replace=False)
            x, full = symbols[:, rows], [len(rows)] * len(symbols)
            (ahead, kept_a), (back, kept_b) = (
                run_layer(p, s, full, True) for p, s in zip(self.layers, (x, x[::-1])))
            both = np.concatenate([ahead, back[::-1]], 1)
            wrong = self.label(both)
            wrong[:, labels[rows], np.arange(len(rows))] -= 1
            wrong /= wrong.shape[0] * wrong.shape[2]
            down = np.matmul(self.top["v"].T, wrong)
            grads = [train_layer(self.layers[0], x, kept_a, down[:, :units]),
                     train_layer(self.layers[1], x[::-1], kept_b, down[::-1, units:]),
                     {"v": np.einsum("tls,tus->lu", wrong, both), "b": wrong.sum((0, 2))[:, None]}]
            for p, g, m in zip(params, grads, moments):
                for k in p:
                    first, second = m[k]
                    first += 0.1 * (g[k] - first)
                    second += 0.01 * (g[k] ** 2 - second)
                    p[k] -= rate * (first / (1 - 0.9 ** step)) / (
                        np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)

    def label(self, states: np.ndarray) -> np.ndarray:
        """Probability ``[time, language, sequence]`` of every position."""
        scores = np.matmul(self.top["v"], states)
        scores += self.top["b"]
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def documents(self, texts: list[bytes], sequences: int = 1024) -> np.ndarray:
        """Mean probability ``[text, language]`` over all positions of each whole text."""
        cut = [(i, t[at:at + SEGMENT]) for i, t in enumerate(texts) for at in range(0, len(t), SEGMENT)]
        cut.sort(key=lambda c: -len(c[1]))
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(cut), sequences):
            owners, segments = zip(*cut[at:at + sequences])
            labels, mask = self.positions(list(segments))
            np.add.at(total, list(owners), np.einsum("tls,ts->sl", labels, mask.astype("float32")))
        return total / np.maximum(1, [[len(t)] for t in texts])

    def positions(self, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities ``[time, language, segment]`` and which of them stand for a byte.

        Segments come longest first.
        """
        lengths = np.array([len(s) for s in segments])
        mask = np.arange(lengths[0]) < lengths[:, None]
        grid, flipped = np.zeros(mask.shape, "u1"), np.zeros(mask.shape, "u1")
        grid[mask] = np.frombuffer(b"".join(segments), "u1")
        flipped[mask] = np.frombuffer(b"".join(s[::-1] for s in segments), "u1")
        active = mask.sum(0).tolist()
        ahead, back = (run_layer(p, np.ascontiguousarray(g.T), active)
                       for p, g in zip(self.layers, (grid, flipped)))
        # Position t of a segment of length n is step n - 1 - t of the backward layer.
        step = np.maximum(lengths - 1 - np.arange(len(ahead))[:, None], 0)
        back = np.take_along_axis(back, step[:, None, :], 0)
        return self.label(np.concatenate([ahead, back], 1)), mask.T


def train_network(docs: DataFrame, usable: Column | bool = True, per_language: int = 600,
                  rounds: int = 120) -> ByteNetwork:
    """Train on the labelled rows of ``docs`` (``doc_id, text, lang``) for which ``usable`` holds.

    Each language gives about ``per_language`` rows, chosen by a hash of id and text, and of each row
    one excerpt of 192 bytes, so the sample is bounded for any corpus.  A text shorter than that
    is repeated.  Without labelled rows the network knows no language.
    """
    labelled = docs.filter(F.lit(usable) if isinstance(usable, bool) else usable).filter("lang IS NOT NULL")
    rows = labelled.filter("length(text) > 0")
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    times = F.floor(F.lit(SEGMENT) / F.octet_length("text")).cast("int") + 1
    body = F.encode(F.repeat("text", times), "utf-8")
    at = F.pmod(F.xxhash64("text"), F.octet_length(body) - SEGMENT + 1).cast("int") + 1
    sample = (rows.join(F.broadcast(counts), "lang")  # one row per language
              .filter(F.pmod(F.xxhash64("doc_id", "text"), F.col("n")) < per_language)
              .select("lang", F.substring(body, at, SEGMENT).alias("part")).collect())
    sample.sort(key=lambda r: (r["part"], r["lang"]))
    languages = sorted({r["lang"] for r in sample})
    network = ByteNetwork(languages)
    if sample:
        network.fit([bytes(r["part"]) for r in sample],
                    np.array([languages.index(r["lang"]) for r in sample]), rounds)
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text; ``score`` is the pooled probability.

    The prediction is ``und`` with score 0 for NULL and for texts without a letter.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part["text"].to_pylist()]
                known = [bool(model.languages and regex.search(r"\p{L}", t)) for t in texts]
                scores = model.documents([t.encode() if k else b"" for t, k in zip(texts, known)])
                names = [model.languages[row.argmax()] if k else "und" for row, k in zip(scores, known)]
                best = [float(min(row.max(), 1)) if k else 0.0 for row, k in zip(scores, known)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(names, pa.string()), pa.array(best, pa.float64())],
                    ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double")
