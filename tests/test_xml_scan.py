"""Shredding: order, namespaces, mixed content and refusal, against the standard library's
ElementTree as a brute-force check."""

import tracemalloc
import xml.etree.ElementTree as ET

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loomgraph.sources.tables import read_table
from loomgraph.sources.xml import (_shredder, current_documents, latest_revisions, problem,
                                   quarantine_documents, scan_xml_nodes, shred)


def test_mixed_content_comments_cdata_and_namespaces():
    xml = ('\ufeff<?xml version="1.0"?><TEI xmlns="http://www.tei-c.org/ns/1.0" xmlns:f="urn:f">'
           '<text><body><p>pi<!-- c -->lot<lb/> boat <f:x a="1">y</f:x><![CDATA[<z>]]></p>'
           '</body></text><back><person xml:id="a&amp;b" xml:lang="en"><persName> </persName>'
           '</person></back></TEI>')
    nodes = shred(xml)
    by_id = {n[0]: n for n in nodes}
    p = next(n for n in nodes if n[6] == "p")
    assert p[8] == "pilot"
    texts = [n[8] for n in nodes if n[4] == "text" and n[2] == p[0]]
    assert texts == ["pilot", " boat ", "<z>"]
    x = next(n for n in nodes if n[6] == "x")
    assert x[5] == "urn:f" and x[7] == {"a": "1"}
    person = next(n for n in nodes if n[6] == "person")
    assert person[7] == {"xml:id": "a&b", "lang": "en"}
    assert by_id[0][1] == len(nodes) - 1 and by_id[0][2] is None and by_id[0][3] == 0
    assert [n[0] for n in nodes] == list(range(len(nodes)))


@pytest.mark.parametrize("xml,reason", [
    (None, "missing"),
    ("<a>", "malformed"),
    ("", "malformed"),
    ("<a>&nbsp;</a>", "malformed"),
    ('<!DOCTYPE a [<!ENTITY e "x">]><a>&e;</a>', "doctype"),
    ("<!DOCTYPE a><a>", "doctype"),
    ("\ufeff<a/>", None),
    ("<a><b/></a>", None),
])
def test_problem(xml, reason):
    assert problem(xml) == reason


def _elementtree_elements(xml):
    out = []
    for el in ET.fromstring(xml.lstrip("\ufeff").encode("utf-8")).iter():
        if not isinstance(el.tag, str):
            continue
        ns, _, local = el.tag[1:].rpartition("}") if el.tag.startswith("{") else ("", "", el.tag)
        attrs = {}
        for k, v in el.attrib.items():
            if k == "{http://www.w3.org/XML/1998/namespace}id":
                attrs["xml:id"] = v
            else:
                attrs[k.rpartition("}")[2]] = v
        text = el.text if (el.text is not None and el.text != "") else None
        out.append((ns, local, attrs, text))
    return out


def test_nodes_match_elementtree_on_real_documents(spark, sf0001):
    docs = current_documents(read_table(spark, sf0001, "tei_docs")).collect()
    nodes = scan_xml_nodes(spark.createDataFrame(docs, "doc_id string, xml string"))
    got = {}
    for r in nodes.filter(F.col("kind") == "element").orderBy("doc_id", "node_id").collect():
        got.setdefault(r["doc_id"], []).append((r["ns"], r["tag"], dict(r["attrs"]), r["text"]))
    checked = 0
    for d in docs:
        if problem(d["xml"]) is not None:
            assert d["doc_id"] not in got
            continue
        assert got[d["doc_id"]] == _elementtree_elements(d["xml"])
        checked += 1
    assert checked > 0


def test_text_rows_rebuild_document_text(spark, sf0001):
    docs = current_documents(read_table(spark, sf0001, "tei_docs")).collect()
    good = [d for d in docs if problem(d["xml"]) is None]
    nodes = scan_xml_nodes(spark.createDataFrame(good, "doc_id string, xml string"))
    texts = {}
    for r in nodes.filter(F.col("kind") == "text").orderBy("doc_id", "node_id").collect():
        texts[r["doc_id"]] = texts.get(r["doc_id"], "") + r["text"]
    for d in good:
        root = ET.fromstring(d["xml"].lstrip("\ufeff").encode("utf-8"))
        assert texts.get(d["doc_id"], "") == "".join(root.itertext())


def test_latest_revision_rules(spark):
    rows = [("d", "<a>1</a>", "2025-01-02 00:00:00", "2025-01-02"),
            ("d", "<a>2</a>", "2025-01-03 00:00:00", "2025-01-01"),
            ("d", "<a>3</a>", "2025-01-03 00:00:00", "2025-01-09"),
            ("d", None, "2025-01-03 00:00:00", "2025-01-10"),
            ("e", None, "2025-01-01 00:00:00", "2025-01-01")]
    df = (spark.createDataFrame(rows, "doc_id string, xml string, received_at string, "
                                      "batch_date string")
          .withColumn("received_at", F.to_timestamp("received_at")))
    got = {r["doc_id"]: r for r in latest_revisions(df).collect()}
    assert got["d"]["xml"] == "<a>3</a>" and got["d"]["batch_date"] == "2025-01-09"
    assert got["d"]["n_deliveries"] == 4
    assert got["e"]["xml"] is None and got["e"]["n_deliveries"] == 1


def test_quarantine_keeps_repeats(spark):
    rows = [("a", None), ("a", None), ("b", "<x>"), ("c", "<x/>"), ("d", "<!DOCTYPE x><x/>")]
    df = (spark.createDataFrame(rows, "doc_id string, xml string")
          .withColumn("received_at", F.current_timestamp()))
    got = sorted((r["doc_id"], r["reason"]) for r in quarantine_documents(df).collect())
    assert got == [("a", "missing"), ("a", "missing"), ("b", "malformed"), ("d", "doctype")]


def test_memory_does_not_follow_the_documents_of_a_batch():
    def peak(n):
        texts = [f"<a><!--{'x' * 50_000}-->{'<b/>' * 100}</a>"] * n
        batch = pa.RecordBatch.from_pydict({"doc_id": [str(i) for i in range(n)], "xml": texts})
        tracemalloc.start()
        assert sum(b.num_rows for b in _shredder(False)(iter([batch]))) == 101 * n
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(400) < 1.5 * peak(100)
