"""Document bodies to HTML."""

from fixtures import SAMPLE_BODY, SAMPLE_XML
from helpers import docs_df, rows

from loomgraph.operators import render as H
from loomgraph.plans.documents import shred_documents
from loomgraph.plans.pipelines import write_and_read_html
from loomgraph.session import fresh_path
from loomgraph.sources.tables import read_table

TEI = 'xmlns="http://www.tei-c.org/ns/1.0"'


def render(spark, sf0001, docs):
    nodes = shred_documents(docs_df(spark, docs))
    return dict(rows(H.render_body(nodes, read_table(spark, sf0001, "render_rules"))))


def test_sample_body(spark, sf0001):
    assert render(spark, sf0001, [("d", SAMPLE_XML)])["d"] == SAMPLE_BODY


def test_foreign_namespace_notes_and_escaping(spark, sf0001):
    xml = (f'<TEI {TEI} xmlns:x="urn:x"><teiHeader><p>hidden</p></teiHeader><text><body>'
           '<p>a &lt;b&gt; &amp; <x:persName>X</x:persName> <note>n<!-- c --></note> '
           '<head>H</head> <rs type="ship">s</rs></p></body><back><p>gone</p></back></text></TEI>')
    assert render(spark, sf0001, [("d", xml)])["d"] == (
        "<p>a &lt;b&gt; &amp; X n <h2>H</h2> s</p>")


def test_no_body_gives_empty_string(spark, sf0001):
    got = render(spark, sf0001, [("d", f"<TEI {TEI}><text><front/></text></TEI>"),
                                 ("e", "<broken")])
    assert got == {"d": ""}


def test_mentions(spark, sf0001):
    nodes = shred_documents(docs_df(spark, [("d", SAMPLE_XML)]))
    body = H.select_body(nodes, with_attrs=True)
    got = {(r["tag"], r["css_class"], r["target"], r["surface"]) for r in
           H.classify_mentions(body, read_table(spark, sf0001, "render_rules")).collect()}
    assert got == {("persName", "person", "mira-holt", "Mira"),
                   ("placeName", "place", "port-elm", "Port Elm"),
                   ("quote", "quote", None, "salt & tides"),
                   ("rs", "object", "tides", "tides")}


def test_pages_round_trip(spark, sf0001):
    bodies = spark.createDataFrame([("a/b.xml", "<p>x</p>"), ("c", "é")],
                                   "doc_id string, body_html string")
    pages = H.render_pages(bodies)
    expected = dict(rows(pages.select("doc_id", "html")))
    assert all(h.count(b) == 1 for (_, b), h in zip(sorted(rows(bodies)), [expected[k] for k in sorted(expected)]))
    back = dict(rows(write_and_read_html(pages, fresh_path(spark, "pages-test"))))
    assert back == expected


def test_each_page_is_one_file_whatever_its_id(spark, tmp_path):
    ids = ["a b", "c+d", "50%2F", "e/f", "é=1", "x.html", None]
    pages = spark.createDataFrame([(i, f"<p>{i}\r\n</p>\n") for i in ids], "doc_id string, html string")
    back = write_and_read_html(pages, str(tmp_path / "all pages"))
    assert {tuple(r) for r in back.collect()} == {tuple(r) for r in pages.collect()}
    written = [f for f in (tmp_path / "all pages").rglob("*") if "doc_id" in str(f)]
    assert len(written) == len(ids) and all(f.is_file() for f in written)  # no folders or checksums beside them
