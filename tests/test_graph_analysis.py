"""Fusing, comparing, dating and ranking graphs; prefixes taken from files."""

import pytest
from fixtures import FOAF, KB, SAME, SCHEMA, XSD, iri, lit
from helpers import triples

from loomgraph.functions.pagerank import pagerank
from loomgraph.operators import graph as G
from loomgraph.plans.pipelines import merge_source_prefixes

VIAF = "https://viaf.org/viaf/1"


def graph(spark, items):
    return spark.createDataFrame(sorted(items), "subject string, predicate string, object string, "
                                                "object_kind string, datatype string")


def test_fused_entities_share_the_shortest_iri(spark):
    items = {iri(KB + "long-name", SAME, VIAF), iri(KB + "b", SAME, VIAF), iri(KB + "a", SAME, KB + "b"),
             lit(KB + "long-name", FOAF + "name", "Long"), lit(KB + "b", FOAF + "name", KB + "b"),
             iri(KB + "c", SCHEMA + "about", KB + "b"), iri(KB + "a", SCHEMA + "about", KB + "b")}
    df = graph(spark, items)
    fused = G.fuse_entities(df, G.identical_entities(df))
    expected = {iri(KB + "a", SAME, VIAF), lit(KB + "a", FOAF + "name", "Long"),
                lit(KB + "a", FOAF + "name", KB + "b"), iri(KB + "c", SCHEMA + "about", KB + "a"),
                iri(KB + "a", SCHEMA + "about", KB + "a")}
    assert triples(fused) == expected
    assert triples(G.fuse_entities(fused, G.identical_entities(fused))) == expected


def test_graph_changes(spark):
    kept, old, new = (lit(KB + "a", KB + "p", v) for v in ("kept", "old", "new"))
    got = {tuple(r) for r in G.graph_changes(graph(spark, [kept, old]), graph(spark, [kept, new])).collect()}
    assert got == {("removed", *old), ("added", *new)}


@pytest.mark.parametrize(("value", "date"), [
    ("1900", (1900, None, None)), ("1900-02", (1900, 2, None)), ("2000-02-29", (2000, 2, 29)),
    ("-0004-02-29", (-4, 2, 29)), ("0000", (0, None, None)), ("1900-02-29", (None,) * 3),
    ("1900-13-45", (None,) * 3), ("spring 1900", (None,) * 3), ("1900\n", (None,) * 3),
    ("", (None,) * 3), ("19000", (None,) * 3), ("1900-00", (None,) * 3), ("1901-04-31", (None,) * 3)])
def test_timeline(spark, value, date):
    df = graph(spark, [lit(KB + "a", KB + "d", value, XSD + "date"), lit(KB + "a", FOAF + "name", "B"),
                       lit(KB + "a", FOAF + "name", "A"), lit(KB + "a", KB + "d", "1900")])
    assert [tuple(r) for r in G.entity_timeline(df).collect()] == [
        (KB + "a", "A", KB + "d", value, XSD + "date", *date)]


@pytest.mark.parametrize("edges", [
    [("a", "b"), ("a", "b"), ("a", "c"), ("b", "b"), ("c", "a"), ("d", "a")],
    [("a", "b"), ("b", "a")], []])
def test_pagerank_equals_power_iteration(spark, edges):
    ids = "abcde"
    expected = dict.fromkeys(ids, 1 / len(ids))
    for _ in range(300):
        loose = sum(r for v, r in expected.items() if v not in {s for s, _ in edges})
        passed = dict.fromkeys(ids, loose / len(ids))
        for src, dst in edges:
            passed[dst] += expected[src] / sum(s == src for s, _ in edges)
        expected = {v: 0.15 / len(ids) + 0.85 * passed[v] for v in ids}
    got = dict(pagerank(spark.createDataFrame([(v,) for v in ids], "id string"),
                        spark.createDataFrame(edges, "src string, dst string")).collect())
    assert got == pytest.approx(expected, rel=1e-3)
