"""Untagged names, spellings, lifetimes, derived statements and paths against plain-Python versions."""

import calendar
import random
from collections import defaultdict, deque
from itertools import product

import pytest
import regex

from fixtures import CRM, KB, RDF_TYPE, SCHEMA, iri
from helpers import triples

from loomgraph.functions.intervals import count_covering
from loomgraph.functions.paths import shortest_path_edges
from loomgraph.functions.spelling import similar_pairs
from loomgraph.model import WHITESPACE
from loomgraph.operators import graph as G
from loomgraph.operators import names as N
from loomgraph.operators import reasoning as RS
from loomgraph.operators import render as H
from loomgraph.plans import queries
from loomgraph.plans.documents import current_nodes
from loomgraph.session import stage
from loomgraph.sources.tables import read_table

FOAF = "http://xmlns.com/foaf/0.1/"
DC_DATE = "http://purl.org/dc/terms/date"
RNG = random.Random(7)


@pytest.fixture(scope="module")
def merged(spark, sf0001):
    return stage(queries.build_knowledge_graph(spark, sf0001), "test-merged")


def plain_names(text, names):
    """``(start, surface)`` of the longest names from the left, by trying every name everywhere."""
    space = f"[{WHITESPACE}]+"
    patterns = [regex.compile(space.join(map(regex.escape, regex.split(space, n))) + r"(?![\p{L}\p{M}\p{Nd}])")
                for n in names]
    found, at = [], 0
    while at < len(text):
        ends = [m.end() for p in patterns if (m := p.match(text, at))]
        if ends and not (at and regex.match(r"[\p{L}\p{M}\p{Nd}]", text[at - 1])):
            found.append((at, text[at:max(ends)]))
            at = max(ends)
        else:
            at += 1
    return found


def test_untagged_names_equal_a_search_for_every_name(spark, sf0001):
    nodes = current_nodes(spark, sf0001)
    named = queries.resolve_names(spark, sf0001).collect()
    bearers = defaultdict(set)
    for r in named:
        bearers[regex.sub(f"[{WHITESPACE}]+", " ", r["name"])].add(r["xml_id"])
    bearers.pop("", None)
    body = H.select_body(nodes, with_attrs=True)
    tagged = {(r["doc_id"], r["node_id"]) for r in
              H.mention_elements(body, read_table(spark, sf0001, "render_rules")).collect() if r["css_class"] != "quote"}
    want = set()
    for r in body.filter("kind = 'text'").collect():
        if not any((r["doc_id"], i) in tagged for i in r["path_ids"]):
            words = set(regex.findall(r"\w+", r["text"]))
            likely = [n for n in bearers if not regex.search(r"\w", n) or regex.search(r"\w+", n)[0] in words]
            for start, surface in plain_names(r["text"], likely):
                ids = bearers[regex.sub(f"[{WHITESPACE}]+", " ", surface)]
                want.add((r["doc_id"], r["node_id"], start, surface, tuple(sorted(ids))))
    got = queries.untagged_names(spark, sf0001).collect()
    assert len(got) == len(want) > 0
    assert {(*r[:4], tuple(r["entities"])) for r in got} == want


def test_names_in_odd_texts(spark, monkeypatch):
    names = ["Ann", "Ann Lee", "Lee Ann Ray", "'t Hof", "St. Jo.", "Zöe", "漢字", "A"]
    texts = ["Ann  Lee\nAnn Ray", "Anna, Ann-Lee, (Ann)", "in 't Hof; tin't Hof", "St. Jo. St. Jo.x", "Zoe Zöe",
             "漢字 漢字漢", "Lee Ann Rays", "Á A A1 A", "", "\U0001F642Ann Lee"]
    named = spark.createDataFrame([(f"id{i}", n) for i, n in enumerate(names)] + [("twin", "Ann"), ("none", "")],
                                  "xml_id string, name string")
    body = spark.createDataFrame([("d", i, "text", t, [0]) for i, t in enumerate(texts)],
                                 "doc_id string, node_id int, kind string, text string, path_ids array<int>")
    mentions = spark.createDataFrame([], "doc_id string, node_id int, css_class string")
    want = sorted((i, *hit) for i, t in enumerate(texts) for hit in plain_names(t, names))
    for bits in (1 << 29, 1 << 15):
        monkeypatch.setattr(N, "MAX_BITS", bits)
        got = N.untagged_names(body, mentions, named).collect()
        assert sorted((r["node_id"], r["start"], r["surface"]) for r in got) == want
        assert {tuple(r["entities"]) for r in got if r["surface"] == "Ann"} == {("id0", "twin")}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def changed(word):
    for _ in range(RNG.randrange(4)):
        i = RNG.randrange(len(word) + 1)
        word = RNG.choice([word[:i] + word[i + 1:], word[:i] + "c" + word[i:], word[:i] + "b" + word[i + 1:]])
    return word


@pytest.mark.parametrize("long", [6, 40])
def test_similar_pairs_equal_comparing_all(spark, long):
    left = ["".join(RNG.choices("ab漢\U0001F642", k=RNG.randrange(22))) for _ in range(120)]
    right = [changed(RNG.choice(left)) for _ in range(120)] + ["", left[0]]
    got = similar_pairs(spark.createDataFrame([(t,) for t in [*left, None]], "a string"),
                        spark.createDataFrame([(t,) for t in [*right, None]], "b string"), 2, long).collect()
    want = {(a, b, edits(a, b)) for a in left for b in right if edits(a, b) <= 2}
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_forms_of_few_strings_are_not_broadcast(spark):
    pairs = similar_pairs(spark.sql("VALUES ('varnholm') AS t(a)"), spark.sql("VALUES ('varnhulm') AS t(b)"))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in pairs.collect()] == [("varnholm", "varnhulm", 1)]


def test_misspelled_labels_are_close_to_registered_ids(spark, sf0001):
    ids = {r[0] for r in read_table(spark, sf0001, "entity_registry").select("xml_id").collect()}
    unknown = {r["iri"].removeprefix(KB) for r in queries.mint_iris(spark, sf0001).select("iri").distinct().collect()} - ids
    sample = RNG.sample(sorted(unknown), min(60, len(unknown)))
    want = {(KB + a, b, edits(a, b)) for a in sample for b in ids if abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2}
    got = {tuple(r) for r in queries.match_misspelled_labels(spark, sf0001).collect()}
    assert {r for r in got if r[0].removeprefix(KB) in sample} == want
    assert not {r[0].removeprefix(KB) for r in got} & ids


def test_covering_intervals_are_counted(spark):
    intervals = [tuple(sorted(RNG.choices(range(40), k=2))) for _ in range(300)] + [(0, 62)] * 5
    points = [(i, RNG.randrange(45), RNG.randrange(45)) for i in range(200)]
    got = count_covering(spark.createDataFrame(intervals, "low int, high int"),
                         spark.createDataFrame(points, "id int, first int, last int"), 6).collect()
    assert {r["id"]: r["n"] for r in got} == {
        i: sum(low <= first and high >= last for low, high in intervals) for i, first, last in points}


def span(year, month, day):
    """First and last day that a date may mean, as sortable tuples."""
    months = calendar.mdays if year % 4 or (year % 100 == 0 and year % 400) else [0, 31, 29, *calendar.mdays[3:]]
    return (year, month or 1, day or 1), (year, month or 12, day or months[month or 12])


def test_people_alive_at_events(spark, merged):
    days, classes = defaultdict(list), defaultdict(set)
    for r in G.entity_timeline(merged).filter("year IS NOT NULL").collect():
        days[r["subject"], r["predicate"]] += span(r["year"], r["month"], r["day"])
    for r in merged.filter(merged.predicate == RDF_TYPE).collect():
        classes[r["object"]].add(r["subject"])
    of = lambda s, p: (min(days[s, p]), max(days[s, p]))
    people = [of(s, SCHEMA + "birthDate") + of(s, SCHEMA + "deathDate") for s in classes[FOAF + "Person"]
              if (s, SCHEMA + "birthDate") in days and (s, SCHEMA + "deathDate") in days]
    want = {}
    for s in classes[CRM + "E5_Event"]:
        if (s, DC_DATE) in days:
            a, b = of(s, DC_DATE)
            want[s] = (sum(b2 <= a and b <= d1 for _, b2, d1, _ in people),
                       sum(max(a, b1) <= min(b, d2) for b1, _, _, d2 in people if b1 <= d2))
    got = G.people_alive_at_events(merged).collect()
    assert len(got) == len(want) > 0 and {r[0]: (r[1], r[2]) for r in got} == want
    assert G.people_alive_at_events(merged.limit(0)).count() == 0


def closure(graph, rules):
    known = set(graph)
    while True:
        new = set()
        for kind, p, q in rules:
            if kind == "subclass":
                new |= {(s, RDF_TYPE, q) for s, r, o in known if r == RDF_TYPE and o == p}
            elif kind == "inverse":
                new |= {(o, q, s) for s, r, o in known if r == p} | {(o, p, s) for s, r, o in known if r == q}
            else:
                own = [(s, o) for s, r, o in known if r == p]
                after = defaultdict(set)
                for s, o in own:
                    after[s].add(o)
                new |= {(s, p, z) for s, o in own for z in after[o]}
        if new <= known:
            return known - set(graph)
        known |= new


def test_derived_statements_are_the_closure(spark, merged):
    rules = [("transitive", "in", "in"), ("inverse", "in", "holds"), ("inverse", "near", "near"),
             ("subclass", "City", "Place"), ("subclass", "Place", "Thing"), ("subclass", "Thing", "Place")]
    graph = {(f"v{i}", "in", f"v{i + 1}") for i in range(12)} | {("v5", "in", "v2"), ("v3", "near", "v3")}
    graph |= {("a", "near", "b"), ("a", RDF_TYPE, "City"), ("b", "holds", "v1"), ("c", "other", "d")}
    table = lambda g: spark.createDataFrame([iri(*t) for t in g] + [("a", "in", "text", "literal", "")], merged.schema)
    frame = spark.createDataFrame(rules, RS.RULE_COLUMNS)
    got = RS.derive_statements(table(graph), frame).collect()
    assert len(got) == len({t[:3] for t in got}) and {t[:3] for t in got} == closure(graph, rules)
    assert RS.derive_statements(table(graph | {t[:3] for t in got}), frame).count() == 0
    real = {t[:3] for t in triples(merged) if t[3] == "iri"}
    derived = RS.derive_statements(merged, spark.createDataFrame(RS.RULES, RS.RULE_COLUMNS))
    assert {t[:3] for t in triples(derived)} == closure(real, RS.RULES)


def distances(edges, start):
    near = defaultdict(set)
    for s, _, d in edges:
        near[s].add(d)
        near[d].add(s)
    found, queue = {start: 0}, deque([start])
    while queue:
        v = queue.popleft()
        for w in near[v] - found.keys():
            found[w] = found[v] + 1
            queue.append(w)
    return found


def plain_paths(edges, start, end):
    a, b = distances(edges, start), distances(edges, end)
    if end not in a or start == end:
        return set()
    length = a[end]
    return {(i + 1, s, p, d, forward) for (s, p, d), forward in product(edges, (True, False))
            for i in [a.get(s if forward else d, -9)] if i + 1 + b.get(d if forward else s, 1 << 30) == length}


def test_shortest_paths_have_all_their_edges(spark):
    edges = {(f"c{i}", "next", f"c{i + 1}") for i in range(7)} | {("c3", "also", "c2"), ("c0", "x", "y"), ("y", "x", "c2")}
    edges |= {("hub", "to", f"l{i}") for i in range(30)} | {("c1", "self", "c1"), ("l1", "to", "c7")}
    frame = stage(spark.createDataFrame(sorted(edges), "src string, predicate string, dst string"), "test-edges")
    for start, end in (("c0", "c7"), ("l3", "c0"), ("c0", "c1"), ("c0", "c0"), ("c0", "nowhere"), ("nowhere", "c0")):
        got = shortest_path_edges(frame, start, end).collect()
        assert sorted(map(tuple, got)) == sorted(plain_paths(edges, start, end))


def test_connection_paths_of_the_merged_graph(spark, merged, sf0001):
    edges = {tuple(r) for r in G.graph_edges(merged).collect()}
    want = plain_paths(edges, KB + "varnholm", KB + "varnholm-harbour-gazette")
    assert {tuple(r) for r in queries.connection_paths(spark, sf0001).collect()} == want
