"""Reading and writing edge cases: long fields, odd line ends, quoted strings, replaced output."""

import pytest
from pyspark.sql import functions as F

from loomgraph.functions.components import connected_components
from loomgraph.operators.graph import count_triples
from loomgraph.sinks.html import write_html
from loomgraph.sources.csv_files import parse_csv_text
from loomgraph.sources.xml import problem

TRIPLE = "subject string, predicate string, object string, object_kind string, datatype string"
P = "http://example.org/p"


def test_long_fields_and_lone_carriage_returns_stay_whole():
    long = "x" * 200_000
    text = f'subject,predicate,object\r\na\rb,p,{long}\r\n"c\r\nd",p,e\n'
    assert parse_csv_text(text) == (None, [(1, "a\rb", "p", long), (2, "c\r\nd", "p", "e")])


def test_a_long_chain_is_one_component(spark):
    n = 400
    chain = [1, *range(n, 1, -1)]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src int, dst int")
    found = connected_components(spark.range(1, n + 2).select(F.col("id").cast("int")), edges)
    assert {r["id"]: r["component"] for r in found.collect()} == {**dict.fromkeys(range(1, n + 1), 1), n + 1: n + 1}


def test_doctype_in_a_comment_is_no_declaration():
    assert problem("<a><!-- <!DOCTYPE x> --><b></a>") == "malformed"
    assert problem("<!DOCTYPE a [<!ENTITY b 'c'>]><a>&b;</a>") == "doctype"


def test_triples_are_counted_once(spark):
    t = ("s", P, "o", "literal", "")
    assert count_triples(spark.createDataFrame([t, t, (*t[:2], "x", *t[3:])], TRIPLE)).first()[0] == 2
