"""Exploration tables of a real merged graph against plain-Python versions over its triples."""

from collections import Counter, defaultdict, deque

import pyarrow.parquet as pq
import pytest
import regex

from helpers import rows

from loomgraph.operators import graph as G
from loomgraph.plans import queries
from loomgraph.session import stage
from loomgraph.sources.tables import read_table

BASE = "http://example.org/kb/"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
SAME_AS = "http://www.w3.org/2002/07/owl#sameAs"
NAMES = {"http://xmlns.com/foaf/0.1/name", "https://schema.org/name"}
WIKIDATA = "http://www.wikidata.org/entity/"
XSD = "http://www.w3.org/2001/XMLSchema#"
LOCAL = regex.compile(r"[\p{L}\p{N}_][\p{L}\p{N}_-]*")


@pytest.fixture(scope="module")
def graphs(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = stage(queries.tei_to_graph(spark, folder), "test-docs")
    facts = stage(queries.facts_to_graph(spark, folder), "test-facts")
    merged = stage(G.merge_graphs(docs, facts), "test-merged")
    as_set = {k: set(map(tuple, df.collect()))
              for k, df in (("docs", docs), ("facts", facts), ("merged", merged))}
    return folder, docs, facts, merged, as_set


def components(vertices, edges):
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
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def brute_edges(t):
    return {(s, p, o) for s, p, o, k, _ in t
            if k == "iri" and p not in (RDF_TYPE, SAME_AS) and o.startswith(BASE)}


def test_edges_and_vertices(graphs):
    _, _, _, merged, t = graphs
    edges = brute_edges(t["merged"])
    assert set(rows(G.graph_edges(merged))) == edges
    ids = {s for s, *_ in t["merged"]} | {s for s, _, _ in edges} | {o for _, _, o in edges}
    names, classes = defaultdict(list), defaultdict(list)
    for s, p, o, k, _ in t["merged"]:
        if p in NAMES and k == "literal":
            names[s].append(o)
        if p == RDF_TYPE:
            classes[s].append(o)
    outs, ins = Counter(s for s, _, _ in edges), Counter(o for _, _, o in edges)
    want = {(v, min(names[v]) if names[v] else None, min(classes[v]) if classes[v] else None,
             outs[v], ins[v]) for v in ids}
    assert set(rows(G.graph_vertices(merged, G.graph_edges(merged)))) == want


def test_components_and_neighbourhood(graphs):
    _, _, _, merged, t = graphs
    edges = brute_edges(t["merged"])
    ids = {s for s, *_ in t["merged"]} | {s for s, _, _ in edges} | {o for _, _, o in edges}
    comp = components(ids, [(s, o) for s, _, o in edges])
    got = G.entity_components(G.graph_vertices(merged, G.graph_edges(merged)),
                              G.graph_edges(merged))
    assert set(rows(got)) == {(v, c, n) for v, (c, n) in comp.items()}
    adj = defaultdict(set)
    for s, _, o in edges:
        if s != o:
            adj[s].add(o)
            adj[o].add(s)
    start = BASE + "varnholm"
    hops, queue = {start: 0}, deque([start])
    while queue:
        v = queue.popleft()
        if hops[v] < 2:
            for w in adj[v]:
                if w not in hops:
                    hops[w] = hops[v] + 1
                    queue.append(w)
    assert set(rows(G.entity_neighbourhood(G.graph_edges(merged), start, 2))) == set(hops.items())


def test_sameas_clusters_and_conflicts(graphs):
    _, _, _, merged, t = graphs
    links = [(s, o) for s, p, o, k, _ in t["merged"] if p == SAME_AS and k == "iri"]
    comp = components({x for link in links for x in link}, links)
    assert set(rows(G.sameas_clusters(merged))) == {(v, c, n) for v, (c, n) in comp.items()}
    items, classes = defaultdict(set), defaultdict(set)
    for s, p, o, _, _ in t["merged"]:
        if p == SAME_AS and o.startswith(WIKIDATA):
            items[s].add(o)
        if p == RDF_TYPE:
            classes[s].add(o)
    got = {(s, n, tuple(i)) for s, n, i in rows(G.sameas_conflicts(merged))}
    assert got == {(s, len(v), tuple(sorted(v))) for s, v in items.items() if len(v) > 1}
    got = {(s, tuple(c)) for s, c in rows(G.class_conflicts(merged))}
    assert got == {(s, tuple(sorted(v))) for s, v in classes.items() if len(v) > 1}


def test_counts_and_cross_source(graphs):
    _, docs, facts, _, t = graphs
    d, f, m = t["docs"], t["facts"], t["merged"]
    assert m == d | f and max(len(d), len(f)) <= len(m) <= len(d) + len(f)
    got = set(rows(G.cross_source_subjects(docs, facts)))
    by_doc, by_fact = Counter(x[0] for x in d), Counter(x[0] for x in f)
    shared = Counter(x[0] for x in d & f)
    assert got == {(s, by_doc[s], by_fact[s], shared[s]) for s in set(by_doc) & set(by_fact)}


def test_used_prefixes(graphs):
    folder, _, _, merged, t = graphs
    prefix_map = pq.read_table(f"{folder}/prefix_map.parquet").to_pylist()
    stems = sorted(((r["prefix"], r["stem"]) for r in prefix_map), key=lambda r: -len(r[1]))

    def prefix_of(iri):
        hit = next(((p, s) for p, s in stems if iri.startswith(s)), None)
        if hit and LOCAL.fullmatch(iri[len(hit[1]):]):
            return hit[0]
        return None

    used = set()
    for s, p, o, k, dt in t["merged"]:
        terms = [s] + ([p] if p != RDF_TYPE else []) + ([o] if k == "iri" else [])
        terms += [dt] if dt else []
        used |= {prefix_of(x) for x in terms} - {None}
    stem = dict(stems)
    if any(dt for *_, dt in t["merged"]):
        used.add("xsd")
        stem.setdefault("xsd", XSD)
    want = [(i, p, stem[p], f"@prefix {p}: <{stem[p]}> .") for i, p in enumerate(sorted(used), 1)]
    got = rows(G.used_prefixes(merged, read_table(merged.sparkSession, folder, "prefix_map")))
    assert got == want
