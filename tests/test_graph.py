"""Graph operators against brute-force versions on small made-up graphs."""

from collections import defaultdict, deque

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import rows
from loomgraph.functions.components import connected_components, within_hops
from loomgraph.functions.ranking import global_rank
from loomgraph.operators import graph as G
from loomgraph.sources.tables import read_table

KB = "http://example.org/kb/"
T5 = "subject string, predicate string, object string, object_kind string, datatype string"


def union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


edge_lists = st.lists(st.tuples(st.integers(0, 25), st.integers(0, 25)), max_size=40)


@settings(max_examples=8, deadline=None)
@given(edge_lists, st.integers(0, 25))
def test_components_match_union_find(spark, edges, extra):
    name = lambda i: f"v{i:02d}"
    verts = {name(a) for e in edges for a in e} | {name(extra)}
    es = [(name(a), name(b)) for a, b in edges]
    vdf = spark.createDataFrame([(v,) for v in sorted(verts)], "id string")
    edf = spark.createDataFrame(es, "src string, dst string") if es else spark.createDataFrame([], "src string, dst string")
    got = dict(rows(connected_components(vdf, edf)))
    assert got == union_find(verts, es)


def test_chain_needs_many_rounds(spark):
    n = 40
    es = [(f"v{i:03d}", f"v{i + 1:03d}") for i in range(n)][::-1]
    vdf = spark.createDataFrame([(f"v{i:03d}",) for i in range(n + 1)], "id string")
    got = dict(rows(connected_components(vdf, spark.createDataFrame(es, "src string, dst string"))))
    assert set(got.values()) == {"v000"}


def bfs(edges, start, k):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    seen = {start: 0}
    q = deque([start])
    while q:
        v = q.popleft()
        if seen[v] == k:
            continue
        for w in adj[v]:
            if w not in seen:
                seen[w] = seen[v] + 1
                q.append(w)
    return seen


@settings(max_examples=6, deadline=None)
@given(edge_lists, st.integers(0, 3))
def test_hops_match_bfs(spark, edges, k):
    es = [(f"v{a}", f"v{b}") for a, b in edges]
    edf = spark.createDataFrame(es, "src string, dst string") if es else spark.createDataFrame([], "src string, dst string")
    got = dict(rows(within_hops(edf, "v0", k)))
    assert got == bfs(es, "v0", k)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.text("ab", max_size=3)), unique=True, max_size=30))
def test_global_rank_matches_sort(spark, keys):
    df = spark.createDataFrame(keys, "a int, b string") if keys else spark.createDataFrame([], "a int, b string")
    got = sorted(tuple(r) for r in
                 global_rank(df, ["a", "b"], partitions=3).select("position", "a", "b").collect())
    assert got == [(i + 1, a, b) for i, (a, b) in enumerate(sorted(keys))]


def g(spark, items):
    return spark.createDataFrame(items, T5)


def test_merge_is_a_set_union(spark):
    a = g(spark, [("s", "p", "o", "iri", ""), ("s", "p", "o", "literal", "")])
    b = g(spark, [("s", "p", "o", "iri", ""), ("s", "p", "1900", "literal", "x#gYear")])
    ab, ba = rows(G.merge_graphs(a, b)), rows(G.merge_graphs(b, a))
    assert ab == ba and len(ab) == 3
    assert rows(G.merge_graphs(a, a, a)) == rows(G.distinct_triples(a))


def test_compact_terms(spark, sf0001):
    prefixes = read_table(spark, sf0001, "prefix_map")
    items = [(KB + "a-1", "http://www.w3.org/1999/02/22-rdf-syntax-ns#type",
              "https://schema.org/City", "iri", ""),
             (KB + "-bad", KB + "p", 'x"y\\z\n', "literal", "http://www.w3.org/2001/XMLSchema#date"),
             (KB + "supplier#1", KB + "q", KB, "iri", "")]
    got = {r["subject"]: (r["subject_term"], r["predicate_term"], r["object_term"])
           for r in G.compact_iris(g(spark, items), prefixes).collect()}
    assert got[KB + "a-1"] == ("kb:a-1", "a", "schema:City")
    assert got[KB + "-bad"] == ("<http://example.org/kb/-bad>", "kb:p", '"x\\"y\\\\z\\n"^^xsd:date')
    assert got[KB + "supplier#1"] == ("<http://example.org/kb/supplier#1>", "kb:q",
                                      "<http://example.org/kb/>")


def test_order_subjects_and_blocks(spark, sf0001):
    prefixes = read_table(spark, sf0001, "prefix_map")
    items = [(KB + "a", KB + "p", KB + "b", "iri", ""), (KB + "c", KB + "p", KB + "b", "iri", ""),
             (KB + "b", KB + "z", "2", "literal", ""), (KB + "b", KB + "z", "10", "literal", ""),
             (KB + "b", "http://www.w3.org/1999/02/22-rdf-syntax-ns#type", KB + "T", "iri", ""),
             (KB + "c", KB + "p", KB + "a", "iri", "")]
    order = rows(G.order_subjects(g(spark, items)))
    assert order == [(KB + "a", 1, 2), (KB + "b", 2, 3), (KB + "c", 0, 1)]
    blocks = dict(rows(G.subject_blocks(G.compact_iris(g(spark, items), prefixes))))
    assert blocks[KB + "b"] == 'kb:b a kb:T ;\n    kb:z "10",\n        "2" .\n'


def test_conflicts_and_clusters(spark):
    same = "http://www.w3.org/2002/07/owl#sameAs"
    wd = "http://www.wikidata.org/entity/"
    items = [("x", same, wd + "Q1", "iri", ""), ("x", same, wd + "Q2", "iri", ""),
             ("y", same, wd + "Q2", "iri", ""), ("z", same, "v", "iri", ""),
             ("x", "http://www.w3.org/1999/02/22-rdf-syntax-ns#type", "B", "iri", ""),
             ("x", "http://www.w3.org/1999/02/22-rdf-syntax-ns#type", "A", "iri", "")]
    t = g(spark, items)
    assert rows(G.sameas_conflicts(t)) == [("x", 2, [wd + "Q1", wd + "Q2"])]
    assert rows(G.class_conflicts(t)) == [("x", ["A", "B"])]
    clusters = {r[0]: (r[1], r[2]) for r in rows(G.sameas_clusters(t))}
    assert clusters[wd + "Q1"] == (wd + "Q1", 4) and clusters["y"] == (wd + "Q1", 4)
    assert clusters["v"] == ("v", 2)


def test_edges_vertices_and_approx(spark):
    items = [(KB + "a", KB + "p", KB + "b", "iri", ""), (KB + "a", KB + "p", "http://x/y", "iri", ""),
             (KB + "a", "http://xmlns.com/foaf/0.1/name", "Z", "literal", ""),
             (KB + "a", "https://schema.org/name", "A", "literal", ""),
             (KB + "a", "http://www.w3.org/1999/02/22-rdf-syntax-ns#type", "C", "iri", "")]
    t = g(spark, items)
    edges = G.graph_edges(t)
    assert rows(edges) == [(KB + "a", KB + "p", KB + "b")]
    assert rows(G.graph_vertices(t, edges)) == [(KB + "a", "A", "C", 1, 0), (KB + "b", None, None, 0, 1)]
    many = spark.range(5000).select(F.concat(F.lit("s"), F.col("id").cast("string")).alias("subject"),
                                    F.lit("http://www.w3.org/1999/02/22-rdf-syntax-ns#type").alias("predicate"),
                                    F.lit("C").alias("object"))
    est = G.approx_subjects_per_class(many).collect()[0]["approx_subjects"]
    assert abs(est - 5000) <= 250
