"""BPE encoding with end-of-word marks, cut at forced boundaries.

A merge puts two neighbouring symbols into one token, so two neighbours that stand side by side in
no token of the vocabulary are never merged.  The text can therefore be cut between them for
certain.  A word's last byte is a symbol of its own and begins no pair, so words end at such cuts
too.  The fragments between cuts are encoded independently, all new ones of a batch of texts at once
in numpy, and their ids are put together again.  Text without spaces, such as Chinese, is cut within
its long runs too.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from loomgraph.sources.workers import ship_package

END = 256  # added to a byte that ends a word
# Ranges of letters, and of characters that are neither letters, digits nor white space.
LATIN = "\u00df-\u00f6\u00f8-\u024f"
DASHES_AND_QUOTES = "\u2010-\u2027"
SCHEMA = "ids array<int>, decoded string"


def byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary, in byte order.

    Printable Latin-1 characters stand for themselves; the others have the letters from U+0100 on.
    """
    plain = [b for b in range(256) if chr(b) in ByteLevel.alphabet()]
    moved = iter(range(256, 512))
    return "".join(chr(b) if b in plain else chr(next(moved)) for b in range(256))


class Merges:
    """The merges of a BPE model, applied to many fragments at once.

    ``pairs`` lists the ids that each merge joins, most urgent first, and ``made`` the id it gives.
    They are found through a hash table with open addressing.
    """

    EMPTY = np.uint64(2**64 - 1)
    BLOCK = 1 << 18

    def __init__(self, pairs: np.ndarray, made: np.ndarray) -> None:
        self.none = len(pairs)  # urgency of a pair that does not merge
        self.made = made
        bits = (4 * len(pairs) + 4).bit_length()
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, self.EMPTY)
        self.rank = np.full(1 << bits, self.none, "i8")
        keys = self.key(pairs[:, 0], pairs[:, 1])
        left, slots = np.arange(len(keys)), self.slot(keys)
        while len(left):
            free = self.keys[slots] == self.EMPTY
            self.keys[slots[free]] = keys[left[free]]
            placed = self.keys[slots] == keys[left]
            self.rank[slots[placed]] = left[placed]
            left, slots = left[~placed], (slots[~placed] + 1) & self.mask

    @staticmethod
    def key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.astype("u8") << np.uint64(32) | b.astype("u8")

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype("i8")

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Urgency of each pair; the smallest merges first."""
        keys = self.key(a, b)
        slots = self.slot(keys)
        held = self.keys[slots]
        ranks = np.where(held == keys, self.rank[slots], self.none)
        left = np.flatnonzero((held != keys) & (held != self.EMPTY))
        while len(left):
            slots[left] = (slots[left] + 1) & self.mask
            held = self.keys[slots[left]]
            same = held == keys[left]
            ranks[left[same]] = self.rank[slots[left[same]]]
            left = left[~same & (held != self.EMPTY)]
        return ranks

    def apply(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The merged ids of fragments that begin at ``starts``, and where in ``ids`` each stood.

        Whole fragments with about ``BLOCK`` ids are merged at once, as that takes some 100 bytes an id.
        """
        firsts = np.searchsorted(starts, np.arange(0, len(ids), self.BLOCK))
        bounds = np.append(starts, len(ids))
        merged, kept = [], []
        for a, b in pairwise(np.unique([*firsts, len(starts)]).tolist()):
            found, places = self.merge(ids[bounds[a]:bounds[b]], starts[a:b] - bounds[a])
            merged.append(found)
            kept.append(places + bounds[a])
        return np.concatenate(merged), np.concatenate(kept)

    def merge(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``apply`` for one block.

        Every round makes the most urgent merge of each fragment, the leftmost one among equals.
        """
        n = len(ids)
        ids = np.append(ids, 2**32 - 1)  # stands behind and before every fragment
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[starts[1:] - 1] = after[n - 1] = before[starts] = n
        rank = np.append(self.find(ids[:n], ids[after[:n]]), self.none)
        alive = np.ones(n, bool)
        lengths, places = np.diff(starts, append=n), np.arange(n)
        while len(places):
            best = np.minimum.reduceat(rank[places] << 32 | places, np.cumsum(lengths) - lengths)
            merging = best >> 32 < self.none
            places, lengths = places[np.repeat(merging, lengths)], lengths[merging]
            at = best[merging] & 0xFFFFFFFF
            gone = after[at]
            ids[at] = self.made[rank[at]]
            alive[gone], rank[gone] = False, self.none
            after[at] = follows = after[gone]
            before[follows] = at
            rank[at] = self.find(ids[at], ids[follows])
            previous = before[at]
            rank[previous] = self.find(ids[previous], ids[at])
            rank[n] = self.none
        kept = np.flatnonzero(alive)
        return ids[kept], kept


class FragmentEncoder:
    """Encodes and decodes whole texts as the tokenizer of ``definition`` does.

    ``definition`` is the JSON of a byte-level BPE tokenizer with an end-of-word suffix and without a
    decoder.  Special tokens spelled out in a text become their ids if ``special``, which is the
    tokenizer's default, and are ordinary text otherwise.  At most ``2 * max_words`` words of up to
    ``long_word`` bytes are kept; those not used for longest go first.
    """

    def __init__(self, definition: str, special: bool = True, max_words: int = 120_000, long_word: int = 48) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.definition, spec = definition, json.loads(definition)
        model, self.suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        vocabulary = model["vocab"]
        # Only normalises and splits, so it needs no vocabulary.
        self.splitter = Tokenizer.from_str(json.dumps(
            spec | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}))
        self.letters = byte_letters()
        self.to_byte = {ord(c): b for b, c in enumerate(self.letters)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]} if special else {}
        self.at_special = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        self.tokens = {i: t for t, i in [*vocabulary.items(), *self.special.items()]}
        splitting = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        digits = splitting.replace(r"\p{N}", "0-9")
        self.ascii_pieces = re.compile(digits.replace(r"\p{L}", "a-z").encode()).findall
        self.latin_pieces = re.compile(digits.replace(r"\p{L}", f"a-z{LATIN}")).findall
        self.latin = re.compile(f"[!-~{LATIN}{DASHES_AND_QUOTES}]*").fullmatch
        self.joined = self.neighbours(vocabulary)
        self.symbol_ids = np.array([vocabulary[c + end] for end in ("", self.suffix) for c in self.letters])
        self.merges = Merges(np.array([[vocabulary[a], vocabulary[b]] for a, b in model["merges"]]),
                             np.array([vocabulary[a + b] for a, b in model["merges"]]))
        self.max_words, self.long_word = max_words, long_word
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def neighbours(self, vocabulary: dict[str, int]) -> np.ndarray:
        """Which pairs of symbols stand side by side inside some token."""
        joined = np.zeros((2 * END, 2 * END), bool)
        for token in vocabulary:
            body = token.removesuffix(self.suffix).translate(self.to_byte).encode("latin-1")
            symbols = np.frombuffer(body, "u1").astype("<u2")
            if len(body) and token.endswith(self.suffix):
                symbols[-1] += END
            joined[symbols[:-1], symbols[1:]] = True
        return joined

    @cached_property
    def single(self) -> tuple[Tokenizer, Tokenizer]:
        """Tokenizers for one long fragment, inside a word and at its end.

        Their time does not grow with the square of the length.
        """
        spec = json.loads(self.definition)
        bare = spec | {"normalizer": None, "pre_tokenizer": None, "added_tokens": [], "truncation": None,
                       "padding": None}
        inner = bare | {"model": bare["model"] | {"end_of_word_suffix": None}}
        return Tokenizer.from_str(json.dumps(inner)), Tokenizer.from_str(json.dumps(bare))

    def pieces(self, words: list[bytes]) -> tuple[list[bytes], list[int]]:
        """The pieces that the tokenizer encodes separately, and how many bytes of them each word has.

        White space ends a piece, so one search finds those of many words.  ASCII words come first.
        """
        plain, others = [w for w in words if w.isascii()], [w.decode() for w in words if not w.isascii()]
        pieces, sizes = self.ascii_pieces(b" ".join(plain)), list(map(len, plain))
        normal = iter(self.splitter.normalizer.normalize_str(
            " ".join(t for t in others if len(t.split()) == 1)).split(" "))
        for text in others:
            # White space beyond ASCII would be mistaken for an end of the word in the joined text.
            text = next(normal) if len(text.split()) == 1 else self.splitter.normalizer.normalize_str(text)
            if self.latin(text):
                own = [p.encode() for p in self.latin_pieces(text)]
            else:
                own = [p.translate(self.to_byte).encode("latin-1")
                       for p, _ in self.splitter.pre_tokenizer.pre_tokenize_str(text)]
            pieces += own
            sizes.append(sum(map(len, own)))
        return pieces, sizes

    def encode_fragments(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all fragments of ``symbols``, and the place of each id's first symbol."""
        starts = np.append(0, np.flatnonzero(~self.joined[symbols[:-1], symbols[1:]]) + 1)
        lengths = np.diff(starts, append=len(symbols))
        long = lengths > self.long_word
        short = np.repeat(~long, lengths)
        places = np.flatnonzero(short)
        ids, kept = np.zeros(0, "i8"), places
        if len(places):
            own = lengths[~long]
            ids, kept = self.merges.apply(self.symbol_ids[symbols[places]], np.cumsum(own) - own)
            kept = places[kept]
        if long.any():
            found, at = [ids], [kept]
            for start, length in zip(starts[long].tolist(), lengths[long].tolist()):
                part = symbols[start:start + length]
                text = part.astype("u1").tobytes().decode("latin-1").translate(self.letters)
                found.append(self.single[int(part[-1] >= END)].encode(text, add_special_tokens=False).ids)
                at.append(np.full(len(found[-1]), start))
            ids, kept = np.concatenate(found), np.concatenate(at)
            order = np.argsort(kept, kind="stable")
            ids, kept = ids[order], kept[order]
        return ids, kept

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Ids of each word, in bytes."""
        words = sorted(words, key=bytes.isascii, reverse=True)
        pieces, sizes = self.pieces(words)
        if not pieces:
            return dict.fromkeys(words, b"")
        symbols = np.frombuffer(b"".join(pieces), "u1").astype("u2")
        symbols[np.cumsum(np.fromiter(map(len, pieces), "i8", len(pieces))) - 1] += END
        ids, places = self.encode_fragments(symbols)
        raw, upto = ids.astype("<u4").tobytes(), (4 * np.searchsorted(places, np.cumsum(sizes))).tolist()
        return {w: raw[a:b] for w, a, b in zip(words, [0, *upto], upto)}

    def learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of ``words``, which are not in ``recent``; all but the long ones are put there."""
        found = {w: self.older[w] for w in words if w in self.older}
        found |= self.encode_words(words.difference(found))
        if len(self.recent) > self.max_words:
            self.older, self.recent = self.recent, {}
        self.recent.update((w, ids) for w, ids in found.items() if len(w) <= self.long_word)
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; NULL counts as empty."""
        cut, marks = [], []
        for text in texts:
            text = text or ""
            marks.append([self.special[m] for m in self.at_special.findall(text)] if self.special else [])
            parts = self.at_special.split(text) if marks[-1] else [text]
            cut.append([p.encode().lower().split() for p in parts])  # lowers ASCII only
        words = [part for parts in cut for part in parts]
        ids = [list(map(self.recent.get, part)) for part in words]
        gaps = [[i for i, known in enumerate(part) if known is None] for part in ids]
        new = self.learn({part[i] for part, gap in zip(words, gaps) for i in gap})
        for part, known, gap in zip(words, ids, gaps):
            for i in gap:
                known[i] = new[part[i]]
        joined = map(b"".join, ids)
        return [next(joined) + b"".join(m.to_bytes(4, "little") + next(joined) for m in special) for special in marks]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids`` with a space between them, which is how a tokenizer without a
        decoder decodes."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def shared_encoder(definition: str, special: bool = True) -> FragmentEncoder:
    """The encoder of this Python worker, kept between tasks."""
    return FragmentEncoder(definition, special)


def text_parts(batch: pa.RecordBatch, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts with about ``limit`` bytes of ``text``, so that little is held at once."""
    size, start = 0, 0
    for i, length in enumerate(pc.binary_length(batch["text"]).to_pylist(), 1):
        size += length or 0
        if size >= limit or i == batch.num_rows:
            yield batch.slice(start, i - start)
            size, start = 0, i


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, ids, decoded``: the token ids of every whole text, and the text they decode to.

    NULL, empty and blank texts have no ids.  Every row is encoded on its own: repeated rows and
    rows without an id give a row each, and other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(tokenizer_json)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition.value)
        for batch in batches:
            for part in text_parts(batch):
                ids = [np.frombuffer(i, "<i4") for i in encoder.encode(part["text"].to_pylist())]
                ends = np.cumsum([0, *map(len, ids)], dtype="i4")
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                     pa.array([encoder.decode(i) for i in ids], pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {SCHEMA}")
