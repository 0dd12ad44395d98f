"""Word search and triangle counts against plain-Python versions."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
import regex

from plain_xml import TEI, body_blocks, current, parse, table

from loomgraph.functions.triangles import count_triangles
from loomgraph.operators import graph as G
from loomgraph.operators.search import WordIndex
from loomgraph.plans import queries
from loomgraph.session import fresh_path


def words(text):
    return regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text.lower())


def plain_search(blocks, terms):
    """``{doc_id: (n_hits, score)}`` by reading every text for every term; blocks are lists of words."""
    phrases = {tuple(words(t)) for t in terms} - {()}
    lengths = {d: sum(map(len, parts)) for d, parts in blocks.items()}
    mean, out = sum(lengths.values()) / len(lengths), {}
    for phrase in phrases:
        hits = Counter({d: sum(tuple(p[i:i + len(phrase)]) == phrase for p in parts for i in range(len(p)))
                        for d, parts in blocks.items()})
        hits = +hits
        for d, f in hits.items():
            idf = math.log(1 + (len(blocks) - len(hits) + 0.5) / (len(hits) + 0.5))
            n, score = out.get(d, (0, 0.0))
            out[d] = (n + f, score + idf * 2.2 * f / (f + 0.3 + 0.9 * lengths[d] / mean))
    return out


def found(df):
    return {r["doc_id"]: (r["n_hits"], pytest.approx(r["score"], rel=1e-9)) for r in df.collect()}


def test_search_equals_reading_every_document(spark, sf0001):
    rules = [r for r in table(sf0001, "render_rules") if r["type"] is None and r["html_tag"] != "span"]
    separating = {TEI + r["tag"] for r in rules}
    roots = {r["doc_id"]: parse(r["xml"]) for r in current(table(sf0001, "tei_docs"))}
    blocks = {d: body_blocks(root, separating) for d, root in roots.items() if root is not None}
    blocks = {d: [words(p) for p in parts] for d, parts in blocks.items() if parts is not None}
    want = plain_search(blocks, ["varnholm", "customs office"])
    assert want and found(queries.search_documents(spark, sf0001)) == want


def test_phrases_stay_within_blocks_and_terms_count_once(spark):
    texts = [("a", 0, "New new York, new-york"), ("a", 5, "York new"), ("b", 0, "york"), ("b", 1, "new"),
             ("c", 0, " . "), ("e", 0, "İstanbul 12 o'clock " + "filler " * 500)]
    blocks = {d: [words(t) for e, _, t in texts if e == d] for d in "abcde"}
    index = WordIndex(spark, fresh_path(spark, "test-index")).write(
        spark.createDataFrame([(d,) for d in "abcde"], "doc_id string"),
        spark.createDataFrame(texts, "doc_id string, block int, text string").repartition(3))
    for terms in (["new york"], ["NEW York", "new  york", "york"], ["new new", "absent"], ["york new york"],
                  ["o'clock", "filler filler"], ["?!"], []):
        assert found(index.search(terms)) == plain_search(blocks, terms), terms
    plan = index.search(["york"])._jdf.queryExecution().toString()
    assert "EqualTo(word,york)" in plan or "In(word" in plan


def test_an_empty_index_finds_nothing(spark):
    index = WordIndex(spark, fresh_path(spark, "test-index")).write(
        spark.createDataFrame([], "doc_id string"), spark.createDataFrame([], "doc_id string, block int, text string"))
    assert index.search(["word"]).collect() == []


def plain_clustering(vertices, edges):
    near = {v: set() for v in vertices}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    out = {}
    for v, around in near.items():
        closed = sum(b in near[a] for a, b in combinations(around, 2))
        pairs = len(around) * (len(around) - 1) // 2
        out[v] = (len(around), closed, closed / pairs if pairs else None)
    return out


def test_triangles_equal_trying_all_pairs_of_neighbours(spark):
    rng = random.Random(3)
    vertices = [f"v{i}" for i in range(120)] + ["alone"]
    edges = [("v0", v) for v in vertices[:-1]] + [tuple(rng.choices(vertices[:-1], k=2)) for _ in range(500)]
    edges += edges[:40] + [(b, a) for a, b in edges[40:90]]
    got = G.entity_clustering(spark.createDataFrame([(v,) for v in vertices], "iri string"),
                              spark.createDataFrame(edges, "src string, dst string").repartition(5)).collect()
    assert {r["iri"]: tuple(r)[1:] for r in got} == plain_clustering(vertices, edges) and len(got) == 121
    assert count_triangles(spark.createDataFrame([("a", "a")], "src string, dst string")).collect() == []


def test_clustering_of_the_merged_graph(spark, sf0001):
    vertices = [r["iri"] for r in queries.graph_vertices(spark, sf0001).select("iri").collect()]
    edges = [tuple(r) for r in queries.graph_edges(spark, sf0001).select("src", "dst").collect()]
    got = {r["iri"]: tuple(r)[1:] for r in queries.entity_clustering(spark, sf0001).collect()}
    assert got == plain_clustering(vertices, edges)
