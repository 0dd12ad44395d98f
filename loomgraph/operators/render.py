"""Document bodies to HTML, and entity tables for readers of the documents.

The stylesheet's work becomes a rule table joined to the node table.  Rendering emits one
token per opening tag, text run and closing tag, each with a sort key in document order, and
concatenates them per document: an opening tag and a text run sort by ``(node_id, 0)``, a
closing tag by ``(end_id, 1, -depth)`` so that inner elements close first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomgraph.functions.text import escape_attribute, escape_html, strip
from loomgraph.model import BASE_IRI, FOAF_PERSON, TEI_NS
from loomgraph.operators.nodes import attr, elements, tei_elements

BODY_COLUMNS = ("doc_id", "node_id", "end_id", "depth", "kind", "ns", "tag", "text")


def parsed_documents(nodes: DataFrame) -> DataFrame:
    """The doc_id of every document that was shredded."""
    return nodes.filter(F.col("node_id") == 0).select("doc_id")


def body_ranges(nodes: DataFrame) -> DataFrame:
    """Per document, the node range of the first TEI body under the root's TEI text."""
    roots = elements(nodes).filter(F.col("parent_id").isNull()).select(
        "doc_id", F.col("node_id").alias("root_id"))
    texts = (tei_elements(nodes, ["text"])
             .select("doc_id", F.col("parent_id").alias("root_id"), F.col("node_id").alias("text_id"))
             .join(roots, ["doc_id", "root_id"]))
    bodies = (tei_elements(nodes, ["body"])
              .select("doc_id", F.col("parent_id").alias("text_id"), "node_id", "end_id")
              .join(texts, ["doc_id", "text_id"]))
    first = bodies.groupBy("doc_id").agg(F.min(F.struct("node_id", "end_id")).alias("b"))
    return first.select("doc_id", F.col("b.node_id").alias("body_start"),
                        F.col("b.end_id").alias("body_end"))


def select_body(nodes: DataFrame, with_attrs: bool = False) -> DataFrame:
    """Nodes of each document's body subtree, the body element included."""
    cols = list(BODY_COLUMNS) + (["attrs", "path_ids"] if with_attrs else [])
    return (nodes.join(body_ranges(nodes), "doc_id")
            .filter(F.col("node_id").between(F.col("body_start"), F.col("body_end")))
            .select(*cols))


def _rules(render_rules: DataFrame) -> DataFrame:
    return (render_rules.dropDuplicates(["tag", "type"])
                       .select("tag", F.col("type").alias("rule_type"), "html_tag", "css_class"))


def ruled_elements(body: DataFrame, render_rules: DataFrame) -> DataFrame:
    """Body elements in the TEI namespace with the rule that renders them.

    A rule without a type matches on the tag; a typed rule also needs the element's type
    attribute to equal it exactly.  A typed match wins over an untyped one.
    """
    rules = _rules(render_rules)
    els = (body.filter((F.col("kind") == "element") & (F.col("ns") == TEI_NS))
           .withColumn("etype", attr("type")))
    typed = rules.filter(F.col("rule_type").isNotNull()).select(
        "tag", F.col("rule_type").alias("etype"), F.col("html_tag").alias("t_html"),
        F.col("css_class").alias("t_css"))
    untyped = rules.filter(F.col("rule_type").isNull()).select(
        "tag", F.col("html_tag").alias("u_html"), F.col("css_class").alias("u_css"))
    joined = els.join(typed, ["tag", "etype"], "left").join(untyped, "tag", "left")
    use_typed = F.col("t_html").isNotNull()
    return (joined.withColumn("html_tag", F.when(use_typed, F.col("t_html")).otherwise(F.col("u_html")))
            .withColumn("css_class", F.when(use_typed, F.col("t_css")).otherwise(F.col("u_css")))
            .withColumn("typed_rule", use_typed)
            .filter(F.col("html_tag").isNotNull())
            .drop("t_html", "t_css", "u_html", "u_css"))


def map_structure(body: DataFrame, render_rules: DataFrame) -> DataFrame:
    """Divisions, headings and paragraphs: untyped rules that are not spans."""
    return (ruled_elements(body, render_rules)
            .filter(~F.col("typed_rule") & (F.col("html_tag") != "span"))
            .select("doc_id", "node_id", "tag", "html_tag", "css_class"))


def _surfaces(body: DataFrame, mentions: DataFrame) -> DataFrame:
    texts = (body.filter(F.col("kind") == "text")
             .select("doc_id", F.col("node_id").alias("text_id"), "text",
                     F.explode("path_ids").alias("node_id")))
    return (texts.join(mentions.select("doc_id", "node_id"), ["doc_id", "node_id"])
            .groupBy("doc_id", "node_id")
            .agg(F.array_sort(F.collect_list(F.struct("text_id", "text"))).alias("runs"))
            .select("doc_id", "node_id",
                    F.array_join(F.transform("runs", lambda r: r["text"]), "").alias("surface")))


def mention_elements(body: DataFrame, render_rules: DataFrame) -> DataFrame:
    """Inline elements matching a span rule, with target and ancestors.

    ``body`` must carry ``attrs`` and ``path_ids`` (``select_body(nodes, with_attrs=True)``).
    """
    return (ruled_elements(body, render_rules).filter(F.col("html_tag") == "span")
            .select("doc_id", "node_id", "tag", "css_class",
                    F.regexp_replace(F.coalesce(attr("ref"), attr("ana")), "^#+", "")
                    .alias("target"), "path_ids"))


def classify_mentions(body: DataFrame, render_rules: DataFrame) -> DataFrame:
    """The mention elements of ``body`` with target and surface text."""
    spans = mention_elements(body, render_rules)
    return (spans.join(_surfaces(body, spans), ["doc_id", "node_id"], "left")
            .select("doc_id", "node_id", "tag", "css_class", "target",
                    F.coalesce(F.col("surface"), F.lit("")).alias("surface")))


def entity_cooccurrence(body: DataFrame, mentions: DataFrame, registry: DataFrame,
                        base: str = BASE_IRI) -> DataFrame:
    """Pairs of registered entities mentioned in one paragraph, with how many paragraphs and
    documents do so.

    A mention belongs to the nearest TEI paragraph around it.  Repeats within a paragraph are
    removed before pairs are formed, and pairs are counted per document first.
    """
    paragraphs = tei_elements(body, ["p"]).select("doc_id", F.col("node_id").alias("p_id"))
    known = (mentions.join(registry.select(F.col("xml_id").alias("target")), "target", "left_semi")
             .select("doc_id", "node_id", "target", F.explode("path_ids").alias("p_id")))
    placed = (known.join(paragraphs, ["doc_id", "p_id"]).groupBy("doc_id", "node_id", "target")
              .agg(F.max("p_id").alias("p_id")).select("doc_id", "p_id", "target").distinct())
    a = placed.withColumnRenamed("target", "a")
    b = placed.withColumnRenamed("target", "b")
    per_document = (a.join(b, ["doc_id", "p_id"]).filter("a < b").groupBy("a", "b", "doc_id")
                    .agg(F.count(F.lit(1)).alias("n")))
    return (per_document.groupBy("a", "b")
            .agg(F.sum("n").alias("n_paragraphs"), F.count(F.lit(1)).alias("n_documents"))
            .select(F.concat(F.lit(base), "a").alias("entity_a"),
                    F.concat(F.lit(base), "b").alias("entity_b"), "n_paragraphs", "n_documents"))


def outermost_links(mentions: DataFrame, linked: DataFrame) -> DataFrame:
    """``(doc_id, node_id, href)`` of the linked mentions that lie in no other linked mention."""
    links = linked.filter(F.col("href").isNotNull()).select("doc_id", "node_id", "href")
    around = links.select("doc_id", F.col("node_id").alias("outer_id"))
    inside = (mentions.select("doc_id", "node_id", F.explode("path_ids").alias("outer_id"))
              .join(around, ["doc_id", "outer_id"], "left_semi"))
    return links.join(inside, ["doc_id", "node_id"], "left_anti")


def render_body(nodes: DataFrame, render_rules: DataFrame, links: DataFrame | None = None
                ) -> DataFrame:
    """``(doc_id, body_html)`` for every parsed document; '' when it has no body.

    With ``links(doc_id, node_id, href)`` the content of those elements becomes a link.
    """
    body = select_body(nodes, with_attrs=True)
    ruled = ruled_elements(body, render_rules)
    link_open = link_close = F.lit("")
    if links is not None:
        ruled = ruled.join(links, ["doc_id", "node_id"], "left")
        is_link = F.col("href").isNotNull()
        link_open = F.when(is_link, F.concat(F.lit('<a href="'), escape_attribute(F.col("href")),
                                             F.lit('">'))).otherwise("")
        link_close = F.when(is_link, "</a>").otherwise("")
    cls = F.when(F.col("css_class").isNotNull(),
                 F.concat(F.lit(' class="'), F.col("css_class"), F.lit('"'))).otherwise(F.lit(""))
    opens = ruled.select("doc_id", F.col("node_id").alias("k1"), F.lit(0).alias("k2"),
                         F.lit(0).alias("k3"),
                         F.concat(F.lit("<"), F.col("html_tag"), cls, F.lit(">"), link_open).alias("tok"))
    closes = ruled.select("doc_id", F.col("end_id").alias("k1"), F.lit(1).alias("k2"),
                          (-F.col("depth")).alias("k3"),
                          F.concat(link_close, F.lit("</"), F.col("html_tag"), F.lit(">")).alias("tok"))
    texts = body.filter(F.col("kind") == "text").select(
        "doc_id", F.col("node_id").alias("k1"), F.lit(0).alias("k2"), F.lit(0).alias("k3"),
        escape_html(F.col("text")).alias("tok"))
    html = (opens.unionByName(closes).unionByName(texts).groupBy("doc_id")
            .agg(F.array_sort(F.collect_list(F.struct("k1", "k2", "k3", "tok"))).alias("toks"))
            .select("doc_id", F.array_join(F.transform("toks", lambda t: t["tok"]), "")
                    .alias("body_html")))
    return (parsed_documents(nodes).join(html, "doc_id", "left")
            .select("doc_id", F.coalesce(F.col("body_html"), F.lit("")).alias("body_html")))


PAGE_TITLE = "Annotated dossier"

PAGE_STYLE = """body { font-family: Georgia, serif; max-width: 46em; margin: 2em auto; line-height: 1.5; }
h2 { font-size: 1.2em; margin-top: 1.5em; }
div.section { margin-bottom: 1.5em; }
span.person { background: #e3f0ff; }
span.place { background: #e6f7e6; }
span.work { font-style: italic; background: #fbeee0; }
span.organization { background: #f1e6fa; }
span.object { background: #fff6cc; }
span.quote { color: #555; }
span.quote::before { content: "\\201C"; }
span.quote::after { content: "\\201D"; }
ul.legend span { padding: 0 .3em; }"""

PAGE_LEGEND = ('<ul class="legend"><li><span class="person">person</span></li>'
               '<li><span class="place">place</span></li>'
               '<li><span class="work">work</span></li>'
               '<li><span class="organization">organization</span></li>'
               '<li><span class="object">object, event or concept</span></li>'
               '<li><span class="quote">quotation</span></li></ul>')

PAGE_HEAD = ('<!DOCTYPE html>\n<html lang="en">\n<head>\n<meta charset="utf-8">\n<title>'
             + PAGE_TITLE + '</title>\n<style>\n' + PAGE_STYLE + '\n</style>\n</head>\n<body>\n'
             '<header><h1>' + PAGE_TITLE + '</h1><p>Names of people, places, works, '
             'organizations and other entities are highlighted by kind.</p>'
             + PAGE_LEGEND + '</header>\n<main>\n')
PAGE_TAIL = '\n</main>\n</body>\n</html>\n'


def render_pages(bodies: DataFrame) -> DataFrame:
    """Wrap each body in a complete page with a constant title, style and class legend."""
    return bodies.select("doc_id", "body_html",
                         F.concat(F.lit(PAGE_HEAD), F.col("body_html"), F.lit(PAGE_TAIL))
                         .alias("html"))


def _page_table(docs: DataFrame, rows: DataFrame, order: str, caption: str, cells: dict) -> DataFrame:
    """``(doc_id, table)``: one HTML table per document of ``docs``, a row per row of ``rows``."""
    head = "".join(f"<th>{title}</th>" for title in cells)
    line = F.concat(F.lit("<tr>"), *[F.concat(F.lit("<td>"), escape_html(F.coalesce(value, F.lit(""))),
                                              F.lit("</td>")) for value in cells.values()], F.lit("</tr>\n"))
    lines = (rows.groupBy("doc_id")
             .agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("k"), line.alias("line")))).alias("lines"))
             .select("doc_id", F.array_join(F.transform("lines", lambda r: r["line"]), "").alias("lines")))
    return (docs.select("doc_id").join(lines, "doc_id", "left")
            .select("doc_id", F.concat(F.lit(f"<table>\n<caption>{caption}</caption>\n<tr>{head}</tr>\n"),
                                       F.coalesce("lines", F.lit("")), F.lit("</table>\n")).alias("table")))


def render_linked_pages(bodies: DataFrame, index: DataFrame, relations: DataFrame) -> DataFrame:
    """Pages with the document's entity index and relations table below the body."""
    entities = _page_table(bodies, index, "xml_id", "Entities", {
        "Name": F.col("name"), "Class": F.col("class_iri"),
        "Identifiers": F.array_join("identifiers", ", ")}).withColumnRenamed("table", "entities")
    related = _page_table(bodies, relations, "node_id", "Relations", {
        "Entity": F.col("active_name"), "Relation": F.col("name"),
        "Related entity": F.col("passive_name")}).withColumnRenamed("table", "related")
    return (bodies.join(entities, "doc_id").join(related, "doc_id")
            .select("doc_id", "body_html", F.concat(
                F.lit(PAGE_HEAD), F.col("body_html"), F.lit("\n"), F.col("entities"), F.col("related"),
                F.lit(PAGE_TAIL)).alias("html")))


def entity_index(nodes: DataFrame, named: DataFrame) -> DataFrame:
    """Per document and id: name and class of its first element and all authority ids."""
    first = (named.groupBy("doc_id", "xml_id")
             .agg(F.min(F.struct("node_id", "name", "class_iri")).alias("f"))
             .select("doc_id", "xml_id", F.col("f.node_id").alias("node_id"),
                     F.col("f.name").alias("name"), F.col("f.class_iri").alias("class_iri")))
    value = strip(F.col("text"))
    idnos = (tei_elements(nodes, ["idno"])
             .select("doc_id", F.col("parent_id").alias("node_id"),
                     F.concat(F.coalesce(attr("type"), F.lit("")), F.lit(":"), value).alias("id"),
                     value.alias("v"))
             .filter(F.col("v").isNotNull() & (F.col("v") != "")))
    ids = idnos.groupBy("doc_id", "node_id").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    return (first.join(ids, ["doc_id", "node_id"], "left")
            .select("doc_id", "xml_id", "name", "class_iri",
                    F.coalesce(F.col("ids"), F.array().cast("array<string>")).alias("identifiers")))


def link_mentions(mentions: DataFrame, entities: DataFrame, wikidata: DataFrame,
                  base: str = BASE_IRI) -> DataFrame:
    """Mentions with the Wikidata IRI of the entity they point at, when it is in the same
    document and linkable."""
    present = (entities.select("doc_id", F.col("xml_id").alias("target")).distinct()
               .withColumn("_here", F.lit(True)))
    links = (wikidata.groupBy("subject").agg(F.min("object").alias("_href"))
             .select(F.col("subject").alias("_iri"), "_href"))
    rows = (mentions.join(present, ["doc_id", "target"], "left")
            .withColumn("_iri", F.concat(F.lit(base), F.col("target")))
            .join(links, "_iri", "left"))
    return rows.select("doc_id", "node_id", "css_class", "target",
                       F.when(F.col("_here"), F.col("_href")).alias("href"))


def relations_table(resolved: DataFrame, named: DataFrame) -> DataFrame:
    """Resolved relations with the names of both ends, as written (not oriented)."""
    names = (named.groupBy("doc_id", "xml_id")
             .agg(F.min(F.struct("node_id", "name")).alias("f"))
             .select("doc_id", "xml_id", F.col("f.name").alias("name")))
    act = names.select("doc_id", F.col("xml_id").alias("active"), F.col("name").alias("active_name"))
    pas = names.select("doc_id", F.col("xml_id").alias("passive"),
                       F.col("name").alias("passive_name"))
    return (resolved.join(act, ["doc_id", "active"], "left").join(pas, ["doc_id", "passive"], "left")
            .select("doc_id", "node_id", "active_name", "name", "passive_name"))


def entity_mention_counts(mentions: DataFrame) -> DataFrame:
    """Per mention target: mentions, documents and distinct surface strings."""
    return (mentions.filter(F.col("target").isNotNull()).groupBy("target")
            .agg(F.count(F.lit(1)).alias("n_mentions"),
                 F.count_distinct("doc_id").alias("n_documents"),
                 F.count_distinct("surface").alias("n_surfaces")))


def unresolved_mentions(mentions: DataFrame, entities: DataFrame, registry: DataFrame
                        ) -> DataFrame:
    """Mention targets that name no entity of the mentioning document, per target.

    A mention resolves when its document has an entity element whose id equals the target.
    The rest are what the registry or the documents lack: ``registered`` tells whether the
    registry knows the id (so the document lacks the element) or not (so the registry lacks
    the entity).  Counts: mentions, documents and distinct surface strings; ``surface`` is
    the smallest surface string, as an example.
    """
    targets = mentions.filter(F.col("target").isNotNull() & (F.col("target") != ""))
    here = entities.select("doc_id", F.col("xml_id").alias("target"))
    unresolved = targets.join(here, ["doc_id", "target"], "left_anti")
    known = registry.select(F.col("xml_id").alias("target"), F.lit(True).alias("_known"))
    counts = (unresolved.groupBy("target")
              .agg(F.count(F.lit(1)).alias("n_mentions"),
                   F.count_distinct("doc_id").alias("n_documents"),
                   F.count_distinct("surface").alias("n_surfaces"),
                   F.min("surface").alias("surface")))
    return (counts.join(known, "target", "left")
            .select("target", F.coalesce(F.col("_known"), F.lit(False)).alias("registered"),
                    "n_mentions", "n_documents", "n_surfaces", "surface"))


def documents_per_entity(entities: DataFrame) -> DataFrame:
    """Per registered id found: documents and elements carrying it."""
    return (entities.groupBy("xml_id")
            .agg(F.count_distinct("doc_id").alias("n_documents"),
                 F.count(F.lit(1)).alias("n_elements")))


def name_variants(nodes: DataFrame, entities: DataFrame, person_class: str = FOAF_PERSON
                  ) -> DataFrame:
    """Every distinct non-empty persName text of each person, across current documents.

    The graph keeps one name per element; this keeps them all, with their languages.
    """
    people = entities.filter(F.col("class_iri") == person_class).select(
        "doc_id", F.col("node_id").alias("parent_id"), "iri", "xml_id")
    names = (tei_elements(nodes, ["persName"])
             .select("doc_id", "parent_id", strip(F.col("text")).alias("variant"),
                     F.coalesce(attr("lang"), F.lit("")).alias("lang"))
             .filter(F.col("variant").isNotNull() & (F.col("variant") != "")))
    found = people.join(names, ["doc_id", "parent_id"])
    return (found.groupBy("iri", "xml_id")
            .agg(F.array_sort(F.collect_set("variant")).alias("variants"),
                 F.array_sort(F.collect_set(F.when(F.col("lang") != "", F.col("lang"))))
                 .alias("languages"),
                 F.count_distinct("doc_id").alias("n_documents"))
            .withColumn("n_variants", F.size("variants").cast("bigint")))


def unregistered_ids(nodes: DataFrame, registry: DataFrame, entity_tags) -> DataFrame:
    """Ids on entity-declaring elements that the registry lacks."""
    ids = (elements(nodes).filter(F.col("tag").isin(list(entity_tags))
                                  & attr("xml:id").isNotNull())
           .select("doc_id", "tag", attr("xml:id").alias("xml_id")))
    missing = ids.join(registry.select("xml_id"), "xml_id", "left_anti")
    return (missing.groupBy("xml_id")
            .agg(F.min("tag").alias("tag"), F.count_distinct("doc_id").alias("n_documents")))
