"""Documents to graph: the hand-derived sample and one case per mapping rule."""

import pytest

from fixtures import KB, SAMPLE_GRAPH, SAMPLE_XML, iri, lit
from helpers import docs_df, mapping, triples

from loomgraph.model import (FOAF_NAME, FOAF_PERSON, OWL_SAME_AS, RDF_TYPE, SCHEMA_NAME,
                             XSD_DATE, XSD_GYEAR)
from loomgraph.operators import entities as E
from loomgraph.operators import relations as R
from loomgraph.plans.documents import document_graph, document_triples, shred_documents

TEI = 'xmlns="http://www.tei-c.org/ns/1.0"'


def graph(spark, vocab_dir, docs, registry=None, assertions=()):
    m = mapping(spark, vocab_dir, registry=registry or [
        ("e", FOAF_PERSON, False), ("f", FOAF_PERSON, False), ("w", FOAF_PERSON, True)],
        assertions=list(assertions))
    nodes = shred_documents(docs_df(spark, docs), keep_text_rows=False)
    return triples(document_graph(nodes, m)), nodes, m


def person(body, xml_id="e"):
    return f'<TEI {TEI}><text><back><person xml:id="{xml_id}">{body}</person></back></text></TEI>'


def test_sample_document(spark, vocab_dir):
    got, _, _ = graph(spark, vocab_dir, [("d1", SAMPLE_XML)],
                      registry=__import__("fixtures").REGISTRY,
                      assertions=__import__("fixtures").ASSERTIONS)
    assert got == SAMPLE_GRAPH


def test_per_document_graph_unions_to_corpus_graph(spark, vocab_dir):
    import fixtures
    docs = [("d1", SAMPLE_XML), ("d2", SAMPLE_XML.replace("Mira Holt", "Mira H."))]
    m = mapping(spark, vocab_dir, fixtures.REGISTRY, fixtures.ASSERTIONS)
    nodes = shred_documents(docs_df(spark, docs), keep_text_rows=False)
    whole = triples(document_graph(nodes, m))
    per_doc = document_triples(nodes, m)
    assert triples(per_doc) == whole
    assert {r["doc_id"] for r in per_doc.select("doc_id").distinct().collect()} == {"d1", "d2"}


def names_of(got, subject=KB + "e"):
    return {t[2] for t in got if t[0] == subject and t[1] in (FOAF_NAME, SCHEMA_NAME)}


@pytest.mark.parametrize("body,expected", [
    ("<title>T</title><persName>P</persName>", {"P"}),
    ("<persName/><persName>P</persName><title>T</title>", {"T"}),
    ("<persName> <forename>F</forename></persName>", set()),
    ("<persName><forename>F</forename></persName>", {"e"}),
    ("<objectIdentifier><objectName> On </objectName></objectIdentifier>", {"On"}),
    ("<x:persName xmlns:x='urn:x'>X</x:persName>", {"e"}),
])
def test_name_priority(spark, vocab_dir, body, expected):
    got, _, _ = graph(spark, vocab_dir, [("d", person(body))])
    assert names_of(got) == expected


def test_nested_name_children_become_fields(spark, vocab_dir):
    got, _, _ = graph(spark, vocab_dir, [("d", person("<persName> <forename>F</forename></persName>"))])
    assert lit(KB + "e", KB + "forename", "F") in got


def test_two_elements_one_id(spark, vocab_dir):
    docs = [("d", f'<TEI {TEI}><back><person xml:id="e"><persName>A</persName></person>'
                  f'<person xml:id="e"><persName>B</persName></person></back></TEI>')]
    got, _, _ = graph(spark, vocab_dir, docs)
    assert names_of(got) == {"A", "B"}
    assert len([t for t in got if t[1] == RDF_TYPE]) == 1


@pytest.mark.parametrize("body,expected", [
    ('<idno type="Wikidata"> </idno><idno type="Wikidata">Q1</idno>', set()),
    ('<idno type="Wikidata">https://www.wikidata.org/wiki/Q7//</idno>', {"http://www.wikidata.org/entity/Q7"}),
    ('<idno type="Wikidata">https://x.example/wiki/Special:EntityPage/Q8</idno>',
     {"http://www.wikidata.org/entity/Q8"}),
    ('<idno type="wikidata">Q9</idno>', set()),
    ('<idno type="VIAF"> https://viaf.org/viaf/5 </idno>', {"https://viaf.org/viaf/5"}),
    ('<idno type="OCLC">123</idno><idno type="ISBN">978</idno>', set()),
])
def test_authority_links(spark, vocab_dir, body, expected):
    got, _, _ = graph(spark, vocab_dir, [("d", person(body))])
    assert {t[2] for t in got if t[1] == OWL_SAME_AS} == expected


def test_withheld_entity_keeps_viaf_only(spark, vocab_dir):
    body = '<idno type="Wikidata">Q1</idno><idno type="VIAF">V1</idno>'
    got, _, _ = graph(spark, vocab_dir, [("d", person(body, "w"))])
    assert {t[2] for t in got if t[1] == OWL_SAME_AS} == {"V1"}


def test_nested_entities_share_fields_unless_pruned(spark, vocab_dir):
    inner = '<person xml:id="f"><country>Norland</country></person>'
    plain = person(inner)
    noted = person(f"<note>{inner}</note>")
    got, _, _ = graph(spark, vocab_dir, [("d", plain)])
    country = "https://schema.org/addressCountry"
    assert {t[0] for t in got if t[1] == country} == {KB + "e", KB + "f"}
    got, _, _ = graph(spark, vocab_dir, [("d", noted)])
    assert {t[0] for t in got if t[1] == country} == {KB + "f"}


@pytest.mark.parametrize("body,expected", [
    ('<birth type="approx" when="1900"/>', lit(KB + "e", KB + "birth_approx", "1900")),
    ('<date when="1921-05"/>', lit(KB + "e", "http://purl.org/dc/terms/date", "1921-05", XSD_GYEAR)),
    ('<date when="a-b-c"/>', lit(KB + "e", "http://purl.org/dc/terms/date", "a-b-c", XSD_DATE)),
    ('<death when=" 1950-01-01"/>', lit(KB + "e", "https://schema.org/deathDate", " 1950-01-01",
                                        XSD_DATE)),
    ('<occupation>pi<!-- c -->lot<lb/> boat</occupation>',
     lit(KB + "e", "https://schema.org/jobTitle", "pilot")),
])
def test_field_values(spark, vocab_dir, body, expected):
    got, _, _ = graph(spark, vocab_dir, [("d", person(body))])
    assert expected in got


def test_ranges_and_pruned_tags_give_nothing(spark, vocab_dir):
    body = '<date from="1900" to="1901"/><desc><date when="1"/></desc><note>n</note>'
    got, _, _ = graph(spark, vocab_dir, [("d", person(body))])
    assert {t[1] for t in got} == {RDF_TYPE, FOAF_NAME}


def test_plain_and_typed_literals_are_different_triples(spark, vocab_dir):
    body = '<date type="x" when="1900"/><date when="1900"/>'
    got, _, _ = graph(spark, vocab_dir, [("d", person(body))])
    assert lit(KB + "e", KB + "date_x", "1900") in got
    assert lit(KB + "e", "http://purl.org/dc/terms/date", "1900", XSD_GYEAR) in got


def rel(name, active, passive):
    attrs = f'name="{name}"' if name is not None else ""
    if active is not None:
        attrs += f' active="{active}"'
    if passive is not None:
        attrs += f' passive="{passive}"'
    return f"<relation {attrs}/>"


def test_relations(spark, vocab_dir):
    back = ('<person xml:id="e"/><person xml:id="f"/>'
            + rel("servedIn", "#e", "##f") + rel("issued", "#e", "#f")
            + rel("servedIn", "#e", "#e #f") + rel("servedIn", "#e", None)
            + rel("likes", "#e", "#f") + rel("servedIn", "#e", "#g")
            + rel("servedIn", "#e", "#e"))
    docs = [("d", f'<TEI {TEI}><back>{back}</back></TEI>'),
            ("d2", f'<TEI {TEI}><back><person xml:id="g"/></back></TEI>')]
    got, nodes, m = graph(spark, vocab_dir, docs, registry=[
        ("e", FOAF_PERSON, False), ("f", FOAF_PERSON, False), ("g", FOAF_PERSON, False)])
    edges = {t for t in got if t[1] not in (RDF_TYPE, FOAF_NAME)}
    assert edges == {iri(KB + "e", "https://schema.org/workLocation", KB + "f"),
                     iri(KB + "f", "http://purl.org/dc/terms/creator", KB + "e"),
                     iri(KB + "e", "https://schema.org/workLocation", KB + "e")}
    ents = E.select_entities(nodes, m.registry, with_flags=True)
    dropped = {(r["passive"], r["name"], r["reason"]) for r in
               R.dropped_relations(R.extract_relations(nodes), m.relation_vocab, ents).collect()}
    assert dropped == {("e #f", "servedIn", "unresolved endpoint"),
                       ("", "servedIn", "missing pointer"),
                       ("f", "likes", "unknown name"),
                       ("g", "servedIn", "unresolved endpoint")}


def test_assertions_need_a_found_entity(spark, vocab_dir):
    docs = [("d", person("<persName>P</persName>"))]
    got, _, _ = graph(spark, vocab_dir, docs, assertions=[
        ("e", "https://schema.org/award", "Medal", "literal"),
        ("e", "https://schema.org/award", "Medal", "literal"),
        ("zz", "https://schema.org/award", "Other", "literal")])
    assert {t for t in got if t[1] == "https://schema.org/award"} == {
        lit(KB + "e", "https://schema.org/award", "Medal")}


def test_unregistered_parent_is_skipped_and_header_entity_found(spark, vocab_dir):
    import fixtures
    got, _, _ = graph(spark, vocab_dir, [("d1", fixtures.SAMPLE_XML)],
                      registry=fixtures.REGISTRY, assertions=fixtures.ASSERTIONS)
    assert not any(t[0] == KB + "topics" for t in got)
    assert iri(KB + "tides", RDF_TYPE, "http://www.w3.org/2004/02/skos/core#Concept") in got
