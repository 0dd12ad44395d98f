"""Files with equal graphs against matching blank nodes in every possible way."""

import random
from itertools import combinations, permutations

from loomgraph.functions.blank_nodes import canonical_names
from loomgraph.operators.equality import equal_files


def relabelled(triples, names):
    return sorted((names[s], p, names[o]) for s, p, o in triples)


def same_graph(one, two, nodes):
    return any(relabelled(one, dict(zip(nodes, order))) == sorted(two) for order in permutations(nodes))


def named(triples):
    return relabelled(triples, canonical_names([(*t, True, True) for t in triples]))


def test_names_tell_apart_exactly_the_different_graphs():
    pick, nodes, graphs = random.Random(3), "abcde", []
    pairs = [(a, p, b) for a in nodes for b in nodes for p in "pq"]
    for size in (2, 3, 4, 4, 5, 5, 5, 6) * 4:
        graph = pick.sample([t for t in pairs if t[1] == "p"], size)
        order = dict(zip(nodes, pick.sample(nodes, 5)))
        graphs += [graph, relabelled(graph, order), graph[1:] + [pick.choice([t for t in pairs if t not in graph])]]
    for one, two in combinations(graphs, 2):
        if len(one) == len(two):
            assert (named(one) == named(two)) == same_graph(one, two, nodes)


def ring(nodes):
    return [t for a, b in zip(nodes, nodes[1:] + nodes[:1]) for t in ((a, "p", b), (b, "p", a))]


def test_graphs_whose_nodes_all_look_alike():
    assert named(ring("abcdef")) == named(ring("fbdcea"))
    assert named(ring("abcdef")) != named(ring("abc") + ring("def"))
    clique = lambda nodes: [(a, "p", b) for a in nodes for b in nodes if a != b]
    assert named(clique("abcdefghij")) == named(clique("jihgfedcba"))
    assert named(clique("abcdefghij")) != named(clique("abcdefghij")[1:])


def test_equal_files(spark):
    head = "@prefix k: <http://example.org/kb/> .\n"
    genid = "<http://example.org/.well-known/genid/{}/1>"
    texts = {
        "a1": head + 'k:a k:p [ k:q "x" ; k:r [ k:q "y" ] ], [ k:q "x" ] .',
        "a2": head + '_:n k:q "y" . _:m k:r _:n ; k:q "x" . k:a k:p _:o, _:m, _:m . _:o k:q "x", "x" .',
        "a3": head + '_:n k:q "y" . _:m k:q "x" . k:a k:p _:o, _:m . _:o k:q "x" . _:n k:r _:m .',
        "b1": '<http://example.org/kb/a> <http://example.org/kb/p> "x", <x> .',
        "b2": head + 'k:a k:p <x> . k:a k:p "x" .',
        "b3": head + 'k:a k:p <x>, "x"@en .',
        "c1": head + "k:a k:p [] .",
        "c2": head + "k:a k:p " + genid.format("c2") + " .",
        "c3": head + "k:a k:p " + genid.format("c1") + " .",
        "c4": head + "k:a k:p [], [] .",
        "e1": "", "e2": head + "# nothing", "bad": "k:a k:p 1 .",
        "r1": head + "_:a k:p _:b . _:b k:p _:c . _:c k:p _:d . _:d k:p _:a .",
        "r2": head + "_:a k:p _:b . _:b k:p _:a . _:c k:p _:d . _:d k:p _:c .",
        "r3": head + "_:x k:p _:b . _:d k:p _:c . _:b k:p _:d . _:c k:p _:x .",
    }
    files = spark.createDataFrame(list(texts.items()), "file_path string, ttl string").repartition(3)
    found = {r["file_path"]: (r["equal_to"], r["n_files"]) for r in equal_files(files).collect()}
    groups = ["a1 a2", "a3", "b1 b2", "b3", "c1", "c2", "c3", "c4", "e1 e2", "r1 r3", "r2"]
    assert found == {path: (g.split()[0], len(g.split())) for g in groups for path in g.split()}
