"""Linked pages, entities mentioned together, and folders of source files.  All texts are made up."""

import re

from fixtures import KB, SAMPLE_BODY, SAMPLE_GRAPH, SAMPLE_XML, WD
from helpers import docs_df, mapping, triples

from loomgraph.operators import render as H
from loomgraph.plans.documents import shred_documents
from loomgraph.plans.pipelines import FactMapping, folder_to_graph, publish_linked_pages
from loomgraph.session import fresh_path
from loomgraph.sources.tables import read_table


def test_mentions_link_to_wikidata(spark, sf0001):
    nested = SAMPLE_XML.replace(">Mira</persName>", ">Mira of <placeName ref='#port-elm'>Elm</placeName></persName>")
    docs = (docs_df(spark, [("d", SAMPLE_XML), ("nested", nested), ("bad", "<x")])
            .selectExpr("*", "timestamp'2025-01-01' AS received_at", "'2025-01-01' AS batch_date"))
    pages = publish_linked_pages(docs, read_table(spark, sf0001, "render_rules"), mapping(spark, sf0001),
                                 fresh_path(spark, "linked"))
    got = {r["doc_id"]: r for r in pages.collect()}
    assert set(got) == {"d", "nested"}
    body = got["d"]["body_html"]
    assert f'<span class="person"><a href="{WD}Q901">Mira</a></span>' in body
    assert re.sub("</?a[^>]*>", "", body) == SAMPLE_BODY
    assert (f'<a href="{WD}Q901">Mira of <span class="place">Elm</span></a></span>'
            in got["nested"]["body_html"])
    page = got["d"]["html"]
    assert page.count(body) == 1 and page.count("<table>") == 2
    assert "<td>Mira Holt</td><td>servedIn</td><td>Port Elm</td>" in page


def test_entities_mentioned_together(spark, sf0001):
    name = '<persName ref="#{}">x</persName>'.format
    paragraphs = [name("b") + name("a") + name("a") + name("unknown"), name("a") + f"<q>{name('b')}</q>",
                  name("c") + f"<p>{name('a')}</p>"]
    xml = ('<TEI xmlns="http://www.tei-c.org/ns/1.0"><text><body>' + name("a") + name("c")
           + "".join(f"<p>{p}</p>" for p in paragraphs) + "</body></text></TEI>")
    body = H.select_body(shred_documents(docs_df(spark, [("1", xml), ("2", xml)])), with_attrs=True)
    registry = spark.createDataFrame([("a",), ("b",), ("c",)], "xml_id string")
    mentions = H.mention_elements(body, read_table(spark, sf0001, "render_rules"))
    assert [tuple(r) for r in H.entity_cooccurrence(body, mentions, registry).collect()] == [
        (KB + "a", KB + "b", 4, 2)]


def test_folder_of_sources(spark, sf0001, tmp_path):
    (tmp_path / "x" / "y").mkdir(parents=True)
    (tmp_path / "x" / "one.xml").write_bytes(b"\xef\xbb\xbf" + SAMPLE_XML.encode())
    (tmp_path / "x" / "y" / "copy.xml").write_text(SAMPLE_XML)
    (tmp_path / "broken.xml").write_bytes(b"<x>\xff</x>")
    (tmp_path / "note.txt").write_text("ignored")
    (tmp_path / "x" / "facts.csv").write_bytes("﻿object,subject,predicate\r\nPort Elm,Ada,was born in\r\n".encode())
    (tmp_path / "bad.csv").write_bytes(b"\xff")
    facts = FactMapping(read_table(spark, sf0001, "phrase_vocab"), read_table(spark, sf0001, "class_vocab"))
    out = fresh_path(spark, "folder")
    got = triples(folder_to_graph(spark, str(tmp_path), mapping(spark, sf0001), facts,
                                  read_table(spark, sf0001, "prefix_map"), out))
    assert got > SAMPLE_GRAPH
    assert {(s, o) for s, _, o, _, _ in got - SAMPLE_GRAPH} == {(KB + "ada", KB + "port-elm")}
    assert [r["doc_id"].rsplit("/", 1)[1] for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["broken.xml"]
