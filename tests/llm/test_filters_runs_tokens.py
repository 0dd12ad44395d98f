"""Filter audit, periodic runs and fragment-wise BPE against plain-Python versions.

The rows are made up here: words of random letters, and odd texts of every kind.
"""

import math
import random
import tracemalloc
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loomgraph.llm import filter_audit, fragment_bpe, periodic_runs
from loomgraph.llm import queries as q

SCHEMA = "doc_id bigint, text string, source string, part string, digest string, runs string, ids string"
RNG = random.Random(4)


def words(n, letters="abdeinorst"):
    return [" ".join("".join(RNG.choices(letters, k=RNG.randrange(1, 9))) for _ in range(n))][0]


BASE = words(300)
TEXTS = [None, "", " \n\t", "word", BASE, BASE, BASE + " end", "x" * 5000, "row " * 400, "SHOUT " * 5 + BASE,
         "漢字かな交じり文、" * 30, "it's 'd 12³ l'été! 　 \x85 \x1c \U0001F642 İ Σ", "price $5 " + BASE,
         "a<|endoftext|>B <|ENDOFTEXT|>", "'" * 60 + "s", words(20000), words(30) + " ha ha" * 40 + " end",
         " ".join([words(7)] * 9), *(words(150 + 20 * i) for i in range(8))]
ROWS = [(i * 3, t, s, "clash", "clash", "clash", "clash") for i, (t, s) in
        enumerate(zip(TEXTS, ["a", None, "", "b"] * 9))]
ROWS += [ROWS[4], ROWS[5], (None, BASE, "a", *["clash"] * 4), (None, "lone", "b", *["clash"] * 4), ROWS[8]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tables(docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i * 3, i % 2, i % 3 % 2) for i in range(20)] + [(9, 0, 1), (None, 1, 1)]
    docs.sparkSession.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return folder, labels


def failed(text, doc_id):
    split = text.encode().split()
    return "".join(name for name, fails in (
        ("A", len(split) < 200), ("B", 100 * len(set(split)) < 50 * len(split)),
        ("C", 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text)), ("D", any(c in "#$%&*|" for c in text)),
        ("E", doc_id is not None and any(r[0] is not None and r[0] < doc_id and (r[1] or "") == text for r in ROWS)))
        if fails)


def test_filter_audit_equals_running_the_filters_in_every_order(spark, tables):
    folder, labels = tables
    good = {d for d, quality, _ in labels if quality == 1 and d is not None}
    toxic = {d for d, _, t in labels if t == 1 and d is not None}
    want, first_removals = Counter(), Counter()
    fails = [(r[2] or "", r[0], failed(r[1] or "", r[0])) for r in ROWS]
    for order in map("".join, permutations("ABCDE")):
        for part, doc_id, own in fails:
            gone = False
            for step, name in enumerate(order, 1):
                key = (part, order, step)
                here = name in own and not gone
                want[key, "removed"] += here
                want[key, "redundant"] += name in own and gone
                want[key, "unique_fails"] += own == name
                want[key, "good_lost"] += here and doc_id in good
                want[key, "toxic_lost"] += here and doc_id in toxic
                first_removals[part, name] += here
                gone |= here
                want[key, "kept"] += not gone
    rows = q.filter_interactions(spark, folder).collect()
    assert len(rows) == 3 * math.factorial(5) * 5
    for r in rows:
        key = (r["part"], r["filter_order"], r["step"])
        assert {c: r[c] for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")} == {
            c: want[key, c] for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")}, key
        assert r["shapley"] == first_removals[r["part"], r["filter_order"][r["step"] - 1]]


def test_filter_audit_keeps_its_result_when_the_sketch_is_full(docs, tables, monkeypatch):
    labels = docs.sparkSession.read.parquet(f"{tables[0]}/labels.parquet")
    want = sorted(filter_audit.audit_filters(docs, labels).collect())
    monkeypatch.setattr(filter_audit, "positions", lambda digests, counters: np.zeros((len(digests), 3), "u4"))
    assert sorted(filter_audit.audit_filters(docs, labels).collect()) == want
    assert filter_audit.audit_filters(docs.filter("false"), labels).count() == 0


def test_the_sketch_clears_unique_texts(docs):
    rows = filter_audit.test_texts(docs, "source", [])
    cleared = filter_audit.clear_unique(rows).filter("digest IS NULL").count()
    copies = Counter(r[1] or "" for r in ROWS)
    assert cleared == sum(n == 1 for n in copies.values())


def plain_runs(text, min_length, min_repeats):
    found, n = [], len(text)
    for period in range(1, n // min_repeats + 1):
        i = 0
        while i < n - period:
            j = i
            while j < n - period and text[j] == text[j + period]:
                j += 1
            length = j - i + period
            shorter = any(all(text[k] == text[k + p] for k in range(i, i + length - p)) for p in range(1, period))
            if j > i and length >= max(min_length, min_repeats * period) and not shorter:
                found.append((i, length, period))
            i = max(j, i + 1)
    return sorted(found)


@pytest.mark.parametrize("limits", [(24, 3), (2, 2), (10, 3), (5, 4)])
def test_runs_equal_a_search_for_every_period(limits):
    for _ in range(300):
        text = RNG.choices(range(RNG.choice([1, 2, 3, 5])), k=RNG.randrange(80))
        at, period = RNG.randrange(80), RNG.randrange(1, 9)
        text = [w if i < at else text[at + (i - at) % period] if at + period < len(text) else w
                for i, w in enumerate(text)]
        assert periodic_runs.find_runs(np.array(text, "i8"), *limits) == plain_runs(text, *limits)


def test_repeating_passages_are_found_and_collapsed(docs):
    got = periodic_runs.periodic_runs(docs).collect()
    assert len(got) == len(ROWS)
    texts = {r[0]: (r[1] or "").split() for r in ROWS if r[0] is not None and "\x85" not in (r[1] or "")}
    for r in got:
        if r["doc_id"] not in texts or r["n_words"] > 2000:
            continue
        own = texts[r["doc_id"]]
        runs = plain_runs(own, 24, 3)
        dropped = {i for s, length, p in runs for i in range(s + p, s + length)}
        assert [tuple(x) for x in r["runs"]] == runs
        assert r["collapsed"] == " ".join(w for i, w in enumerate(own) if i not in dropped)
    assert periodic_runs.periodic_runs(docs.filter("false")).count() == 0


def test_repeating_passages_name_the_run_with_most_repeats(spark):
    text = " ".join(["a b"] * 20 + ["gap"] + ["c"] * 30 + ["gap"] + ["d"] * 30)
    row = q.repeating_passages(spark.createDataFrame([(1, text), (2, "one")], "doc_id int, text string")).orderBy(
        "doc_id").collect()
    assert row[0][:6] == (1, 3, 41, 30, 1, 30000) and row[1][:6] == (2, 0, None, None, None, None)


def test_fragments_encode_and_decode_like_the_tokenizer(docs):
    definition = q.tokenizer_file("word_bpe_49k.json")
    whole = Tokenizer.from_str(definition)
    got = fragment_bpe.encode_documents(docs, definition).collect()
    assert len(got) == len(ROWS)
    texts = {r[0]: r[1] or "" for r in ROWS if r[0] is not None}
    for r in got:
        if r["doc_id"] is not None:
            ids = whole.encode(texts[r["doc_id"]], add_special_tokens=False).ids
            assert r["ids"] == ids and r["decoded"] == whole.decode(ids, skip_special_tokens=False)
    assert fragment_bpe.encode_documents(docs.filter("false"), definition).count() == 0


@pytest.mark.parametrize("special", [True, False])
def test_odd_words_are_encoded_right_with_a_small_memory(special):
    definition = q.tokenizer_file("word_bpe_49k.json")
    encoder = fragment_bpe.FragmentEncoder(definition, special, max_words=5)
    whole = Tokenizer.from_str(definition)
    whole.encode_special_tokens = not special
    odd = ["b" * 49, "c" * 48 + "!", "漢" * 40, "x" * 100 + " y " + "z" * 70 + "'s", "ab" * 3000, "\x00\x01 \x7f",
           "x\u0301y é’s “Ünï” ÷ ×½ª º", "In İstanbul, İ. \u0958\u093f\u0932\u093e, \ufb2a.", "\u2028a\u2003b",
           "".join(map(chr, range(32, 1500))), " ".join(map(chr, range(32, 9000)))]
    for text in TEXTS + odd:
        want = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == want, (text or "")[:60]


def test_new_words_merge_alike_in_small_blocks(monkeypatch):
    definition = q.tokenizer_file("word_bpe_49k.json")
    encode = lambda: fragment_bpe.FragmentEncoder(definition).encode(TEXTS)
    whole = encode()
    monkeypatch.setattr(fragment_bpe.Merges, "BLOCK", 7)
    assert encode() == whole


def test_encoding_a_large_batch_takes_little_memory():
    encoder = fragment_bpe.FragmentEncoder(q.tokenizer_file("word_bpe_49k.json"))
    texts = [" ".join(f"{i * 400 + j:x}word" for j in range(400)) for i in range(1000)]  # made up for the test
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(1000)), "text": pa.array(texts)})
    tracemalloc.start()
    try:
        sizes = [len(ids) for part in fragment_bpe.text_parts(batch) for ids in encoder.encode(part["text"].to_pylist())]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(sizes) == 1000 and min(sizes) > 0
    assert peak < 200e6


def test_new_words_of_many_texts_are_cut_in_one_search():
    definition = q.tokenizer_file("word_bpe_49k.json")
    encoder, whole = fragment_bpe.FragmentEncoder(definition), Tokenizer.from_str(definition)
    searches, find = [], encoder.ascii_pieces
    encoder.ascii_pieces = lambda words: searches.append(words) or find(words)
    texts = ["it's 's's '' ''s x1'2 'reve", "s ' s we'll'd été", None, "n't it's"]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
    assert got == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert len(searches) == 1
