"""Turtle exports of large subjects, merged exports end to end, reports on entities, staged tables.

All documents, ids and graphs below are made up.
"""

import threading

from fixtures import FOAF, KB, SAMPLE_XML, SKOS, lit
from helpers import docs_df, mapping, rows

from loomgraph.model import ENTITY_TAGS
from loomgraph.operators import entities as E
from loomgraph.operators import render as H
from loomgraph.plans.documents import shred_documents
from loomgraph.plans.pipelines import combine_exports
from loomgraph.session import folder_exists, stage, temporary_stages
from loomgraph.sources.tables import read_table


def sample(spark, sf0001):
    more = ('<idno type="OCLC"> 12 </idno><idno type="ISBN">978</idno><idno type="ISBN"> </idno><idno>plain</idno>'
            '<idno type="VIAF">')
    xml = SAMPLE_XML.replace('<idno type="VIAF">', more)
    nodes = shred_documents(docs_df(spark, [("d", xml), ("e", xml.replace("M. Holt", "Mira H."))]))
    return nodes, E.select_entities(nodes, mapping(spark, sf0001).registry, KB, with_flags=True)


def test_entity_index_lists_every_identifier(spark, sf0001):
    nodes, found = sample(spark, sf0001)
    index = {r["xml_id"]: r for r in H.entity_index(nodes, E.resolve_names(nodes, found)).filter("doc_id = 'd'").collect()}
    assert index["mira-holt"][1:] == ("mira-holt", "Mira Holt", FOAF + "Person", [
        ":plain", "ISBN:978", "OCLC:12", "VIAF:https://viaf.org/viaf/77",
        "Wikidata:https://www.wikidata.org/wiki/Q901/"])
    assert index["tides"][1:] == ("tides", "Tides", SKOS + "Concept", [])
    assert index["chart"]["identifiers"] == ["Wikidata:Q903"] and set(index) == {"mira-holt", "tides", "chart", "port-elm"}


def test_reports_count_entities(spark, sf0001):
    nodes, found = sample(spark, sf0001)
    assert rows(H.documents_per_entity(found)) == [(i, 2, 2) for i in ("chart", "mira-holt", "port-elm", "tides")]
    registry = spark.createDataFrame([("tides",), ("chart",)], "xml_id string")
    assert rows(H.unregistered_ids(nodes, registry, ENTITY_TAGS)) == [("mira-holt", "person", 2), ("port-elm", "place", 2)]
    variants = H.name_variants(nodes, found).collect()
    assert [(r["xml_id"], r["variants"], r["n_documents"], r["n_variants"]) for r in variants] == [
        ("mira-holt", ["M. Holt", "Mira H.", "Mira Holt"], 2, 3)]
    mentions = H.classify_mentions(H.select_body(nodes, with_attrs=True), read_table(spark, sf0001, "render_rules"))
    assert rows(H.entity_mention_counts(mentions)) == [(i, 2, 2, 1) for i in ("mira-holt", "port-elm", "tides")]


def test_pages_have_tables_even_without_rows(spark):
    bodies = spark.createDataFrame([("d", "<p>x</p>")], "doc_id string, body_html string")
    index = spark.createDataFrame([], "doc_id string, xml_id string, name string, class_iri string, identifiers array<string>")
    related = spark.createDataFrame([], "doc_id string, node_id int, active_name string, name string, passive_name string")
    page = H.render_linked_pages(bodies, index, related).first()["html"]
    assert page.count("<table>") == 2 and page.count("<tr><th>") == 2 and "<td>" not in page


def test_a_job_removes_only_its_own_staged_tables(spark):
    begun, ended, paths = threading.Event(), threading.Event(), {}

    def path(df):
        return df.inputFiles()[0].rsplit("/", 1)[0]

    def other():
        with temporary_stages():
            paths["other"] = path(stage(spark.range(3), "other"))
            begun.set()
            ended.wait(60)
            paths["kept"] = folder_exists(spark, paths["other"])

    thread = threading.Thread(target=other)
    with temporary_stages():
        thread.start()
        begun.wait(60)
        paths["own"] = path(stage(spark.range(3), "own"))
    ended.set()
    thread.join()
    assert paths["kept"] and not folder_exists(spark, paths["own"]) and not folder_exists(spark, paths["other"])
