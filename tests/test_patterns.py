"""Triple patterns against trying every triple for every pattern."""

import pytest

from loomgraph.model import TRIPLE_COLUMNS
from loomgraph.operators.patterns import match_patterns
from loomgraph.plans import queries


def plain_matches(triples, patterns):
    found = [{}]
    for pattern in patterns:
        step = []
        for known in found:
            for s, p, o, kind, datatype in triples:
                filled = dict(known)
                for term, value in zip(pattern, ((s, "iri", ""), (p, "iri", ""), (o, kind, datatype))):
                    if isinstance(term, str) and term.startswith("?"):
                        if filled.setdefault(term[1:], value) != value:
                            break
                    elif value != ((term, "iri", "") if isinstance(term, str) else (term[0], "literal", term[1])):
                        break
                else:
                    step.append(filled)
        found = step
    return {tuple(sorted((name, value[0]) for name, value in known.items())) for known in found}


def matches(df):
    rows = [tuple(sorted(r.asDict().items())) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


TRIPLES = [("a", "knows", "b", "iri", ""), ("b", "knows", "a", "iri", ""), ("b", "knows", "b", "iri", ""),
           ("a", "name", "b", "literal", ""), ("b", "name", "x", "literal", "en"), ("c", "name", "x", "literal", ""),
           ("c", "knows", "a", "iri", ""), ("knows", "name", "x", "literal", "")]


@pytest.mark.parametrize("patterns", [
    [("?x", "knows", "?y"), ("?y", "knows", "?x")],
    [("?x", "knows", "?x")],
    [("?x", "?p", "?o"), ("?p", "name", "?n")],
    [("?x", "name", "?n"), ("?y", "name", "?n")],
    [("?x", "knows", "?y"), ("?x", "name", "?y")],
    [("?x", "name", ("x", "")), ("?y", "knows", "b")],
    [("?x", "name", "x")],
    [("a", "knows", "b"), ("?x", "knows", "a")],
    [("a", "knows", "c"), ("?x", "knows", "a")],
])
def test_patterns_equal_trying_every_triple(spark, patterns):
    df = spark.createDataFrame(TRIPLES, ", ".join(f"{c} string" for c in TRIPLE_COLUMNS))
    want = plain_matches(TRIPLES, patterns)
    assert matches(match_patterns(df, patterns)) == want == matches(match_patterns(df, patterns[::-1]))


def test_who_worked_where_and_wrote_for_whom(spark, sf0001):
    graph = [tuple(r) for r in queries.build_knowledge_graph(spark, sf0001).select(*TRIPLE_COLUMNS).collect()]
    used = [t for t in graph if t[1] in {p for _, p, _ in queries.WORKS_AND_PLACES}]
    found = queries.query_graph(spark, sf0001)
    assert found.columns == ["person", "place", "work", "publisher"]
    assert matches(found) == plain_matches(used, queries.WORKS_AND_PLACES)
