"""Every job of the library as a function of ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``{name}.parquet``: ``tei_docs``, ``fact_rows``,
``fact_files``, ``turtle_exports``, ``entity_registry``, ``curated_assertions`` and the
vocabularies ``prefix_map``, ``relation_vocab``, ``field_vocab``, ``phrase_vocab``,
``class_vocab`` and ``render_rules``.  Jobs that write output write it below a fresh folder
in the session's work folder and return the main table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from loomgraph.functions.pagerank import pagerank
from loomgraph.functions.paths import shortest_path_edges
from loomgraph.functions.spelling import similar_pairs
from loomgraph.model import BASE_IRI, ENTITY_TAGS, NODE_COLUMNS, TRIPLE_COLUMNS
from loomgraph.operators import entities as E
from loomgraph.operators import equality as EQ
from loomgraph.operators import facts as FX
from loomgraph.operators import graph as G
from loomgraph.operators import names as N
from loomgraph.operators import patterns as PT
from loomgraph.operators import reasoning as RS
from loomgraph.operators import relations as R
from loomgraph.operators import render as H
from loomgraph.operators import search as S
from loomgraph.plans import pipelines as P
from loomgraph.plans.documents import DocumentMapping, current_nodes
from loomgraph.plans.revisions import entity_revision_history as _entity_revision_history
from loomgraph.plans.revisions import revision_changes as _revision_changes
from loomgraph.plans.revisions import revision_text_changes as _revision_text_changes
from loomgraph.plans.store import DocumentGraphStore
from loomgraph.session import fresh_path, stage
from loomgraph.sources import csv_files as CSV
from loomgraph.sources import xml as X
from loomgraph.sources.tables import read_table
from loomgraph.streaming import conflicts as SC
from loomgraph.streaming import documents as SD
from loomgraph.streaming import facts as SF


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _fact_mapping(spark, data_dir) -> P.FactMapping:
    return P.FactMapping(_t(spark, data_dir, "phrase_vocab"), _t(spark, data_dir, "class_vocab"))


def _facts_args(spark, data_dir):
    return (_t(spark, data_dir, "fact_rows"), _t(spark, data_dir, "phrase_vocab"),
            _t(spark, data_dir, "class_vocab"))


def _entities(spark, data_dir, nodes):
    return E.select_entities(nodes, _t(spark, data_dir, "entity_registry"), BASE_IRI,
                             with_flags=True)


# ---------------------------------------------------------------- document revisions

def latest_document_revisions(spark, data_dir):
    """The current revision of every delivered document, with its delivery count."""
    return X.latest_revisions(_t(spark, data_dir, "tei_docs"))


def quarantine_documents(spark, data_dir):
    """Delivered rows that are NULL, not well-formed or carry a DOCTYPE, with the reason."""
    return X.quarantine_documents(_t(spark, data_dir, "tei_docs"))


def scan_xml_nodes(spark, data_dir):
    """Node table of the current documents: elements and text runs in document order."""
    return current_nodes(spark, data_dir, keep_text_rows=True).select(*NODE_COLUMNS)


# ---------------------------------------------------------------- entities

def select_entities(spark, data_dir):
    """Registered entity elements anywhere in the current documents."""
    nodes = current_nodes(spark, data_dir, keep_text_rows=False)
    return E.select_entities(nodes, _t(spark, data_dir, "entity_registry"))


def entity_type_triples(spark, data_dir):
    """One class triple per entity found."""
    nodes = current_nodes(spark, data_dir, keep_text_rows=False)
    return E.entity_type_triples(_entities(spark, data_dir, nodes))


def resolve_names(spark, data_dir):
    """Display name of every entity element, by tag priority."""
    nodes = current_nodes(spark, data_dir, keep_text_rows=False)
    named = E.resolve_names(nodes, _entities(spark, data_dir, nodes))
    return named.select("doc_id", "node_id", "xml_id", "iri", "class_iri", "name")


def entity_name_triples(spark, data_dir):
    """Name literals, foaf:name for people and organizations, schema:name otherwise."""
    nodes = current_nodes(spark, data_dir, keep_text_rows=False)
    return E.entity_name_triples(E.resolve_names(nodes, _entities(spark, data_dir, nodes)))


def linkable_entities(spark, data_dir):
    """Entity elements whose Wikidata link the registry does not withhold."""
    nodes = current_nodes(spark, data_dir, keep_text_rows=False)
    return E.linkable_entities(_entities(spark, data_dir, nodes))


def wikidata_links(spark, data_dir):
    """sameAs links to Wikidata items from the first Wikidata idno of linkable entities."""
    nodes = current_nodes(spark, data_dir, keep_text_rows=False)
    return E.wikidata_links(nodes, E.linkable_entities(_entities(spark, data_dir, nodes)))


def viaf_links(spark, data_dir):
    """sameAs links to VIAF records from the first VIAF idno."""
    nodes = current_nodes(spark, data_dir, keep_text_rows=False)
    return E.viaf_links(nodes, _entities(spark, data_dir, nodes))


def _descendants(spark, data_dir):
    nodes = current_nodes(spark, data_dir, keep_text_rows=False)
    return E.entity_descendants(nodes, _entities(spark, data_dir, nodes))


def entity_descendants(spark, data_dir):
    """(entity element, descendant element) pairs outside pruned subtrees."""
    return _descendants(spark, data_dir).select("doc_id", "entity_node_id", "iri", "node_id", "tag")


def extract_fields(spark, data_dir):
    """Key and value fields of entity descendants."""
    return E.extract_fields(_descendants(spark, data_dir))


def map_fields(spark, data_dir):
    """Fields with their predicate, minted for unknown keys, and date flag."""
    return E.map_fields(E.extract_fields(_descendants(spark, data_dir)),
                        _t(spark, data_dir, "field_vocab"))


def typed_literal_triples(spark, data_dir):
    """Field literals, dates typed by their hyphen count."""
    return E.typed_literal_triples(E.map_fields(E.extract_fields(_descendants(spark, data_dir)),
                                                _t(spark, data_dir, "field_vocab")))


def asserted_triples(spark, data_dir):
    """Curated statements about entities that the documents contain."""
    nodes = current_nodes(spark, data_dir, keep_text_rows=False)
    return E.asserted_triples(_t(spark, data_dir, "curated_assertions"),
                              _entities(spark, data_dir, nodes))


# ---------------------------------------------------------------- relations

def extract_relations(spark, data_dir):
    """Every relation element, pointers without their leading '#'."""
    return R.extract_relations(current_nodes(spark, data_dir, keep_text_rows=False))


def map_relations(spark, data_dir):
    """Relations with a known name, with predicate and direction."""
    nodes = current_nodes(spark, data_dir, keep_text_rows=False)
    return R.map_relations(R.extract_relations(nodes), _t(spark, data_dir, "relation_vocab"))


def _resolved(spark, data_dir, nodes):
    mapped = R.map_relations(R.extract_relations(nodes), _t(spark, data_dir, "relation_vocab"))
    return R.resolve_endpoints(mapped, _entities(spark, data_dir, nodes))


def resolve_endpoints(spark, data_dir):
    """Relations whose two ends are entities of their own document."""
    return _resolved(spark, data_dir, current_nodes(spark, data_dir, keep_text_rows=False))


def orient_relations(spark, data_dir):
    """Relation edges in their mapped direction."""
    nodes = current_nodes(spark, data_dir, keep_text_rows=False)
    return R.orient_relations(_resolved(spark, data_dir, nodes))


def dropped_relations(spark, data_dir):
    """Relations that give no edge, with the reason."""
    nodes = current_nodes(spark, data_dir, keep_text_rows=False)
    return R.dropped_relations(R.extract_relations(nodes), _t(spark, data_dir, "relation_vocab"),
                               _entities(spark, data_dir, nodes))


def relations_table(spark, data_dir):
    """Resolved relations with readable endpoint names."""
    nodes = current_nodes(spark, data_dir, keep_text_rows=False)
    named = E.resolve_names(nodes, _entities(spark, data_dir, nodes))
    return H.relations_table(_resolved(spark, data_dir, nodes), named)


# ---------------------------------------------------------------- document graph

def _mapping(spark, data_dir) -> DocumentMapping:
    return DocumentMapping.load(spark, data_dir)


def tei_to_graph(spark, data_dir):
    """Distinct triples of the current documents; also writes the quarantine."""
    return P.tei_to_graph(_t(spark, data_dir, "tei_docs"), _mapping(spark, data_dir),
                          fresh_path(spark, "tei-to-graph"))


def unregistered_ids(spark, data_dir):
    """Ids on entity elements that the registry lacks."""
    return H.unregistered_ids(current_nodes(spark, data_dir, keep_text_rows=False),
                              _t(spark, data_dir, "entity_registry"), ENTITY_TAGS)


def documents_per_entity(spark, data_dir):
    """Documents and elements per registered id found."""
    nodes = current_nodes(spark, data_dir, keep_text_rows=False)
    return H.documents_per_entity(_entities(spark, data_dir, nodes))


def name_variants(spark, data_dir):
    """Every name variant of each person across the current documents."""
    nodes = current_nodes(spark, data_dir, keep_text_rows=False)
    return H.name_variants(nodes, _entities(spark, data_dir, nodes))


def entity_index(spark, data_dir):
    """Entities per document with name, class and all authority identifiers."""
    nodes = current_nodes(spark, data_dir, keep_text_rows=False)
    return H.entity_index(nodes, E.resolve_names(nodes, _entities(spark, data_dir, nodes)))


def revision_changes(spark, data_dir):
    """Triples the latest revision of each document added or removed."""
    return _revision_changes(_t(spark, data_dir, "tei_docs"), _mapping(spark, data_dir))


def entity_revision_history(spark, data_dir):
    """Per subject, the document revisions that changed its triples over time."""
    return _entity_revision_history(_t(spark, data_dir, "tei_docs"), _mapping(spark, data_dir))


def revision_text_changes(spark, data_dir):
    """Words that each document's latest revision added to or removed from its text."""
    return _revision_text_changes(_t(spark, data_dir, "tei_docs"), _t(spark, data_dir, "render_rules"))


def refresh_graph_batch(spark, data_dir, batch_date: str | None = None):
    """Upsert one load batch into a document graph built from the earlier batches.

    Without ``batch_date`` the latest batch is applied.  The store is built from the rows
    of earlier batches as one initial load, then batch ``batch_date`` is applied; applying it
    again changes nothing.
    """
    docs = _t(spark, data_dir, "tei_docs")
    if batch_date is None:
        batch_date = docs.agg(F.max("batch_date")).first()[0]
    store = DocumentGraphStore(spark, fresh_path(spark, "document-store"),
                               _mapping(spark, data_dir))
    store.apply(docs.filter(F.col("batch_date") < batch_date), "0000-00-00")
    store.apply(docs.filter(F.col("batch_date") == batch_date), batch_date)
    return store.graph()


def compact_document_store(spark, data_dir):
    """Load all deliveries, one batch date after another, compact the store and list what it holds."""
    store = DocumentGraphStore(spark, fresh_path(spark, "document-store"),
                               DocumentMapping.load(spark, data_dir))
    store.apply_in_order(_t(spark, data_dir, "tei_docs"), "batch_date")
    store.compact()
    return store.contents()


def stream_documents_to_graph(spark, data_dir):
    """Ingest tei_docs as a stream and return the resulting document graph."""
    return SD.stream_documents_to_graph(spark, f"{data_dir.rstrip('/')}/tei_docs.parquet",
                                        _mapping(spark, data_dir),
                                        fresh_path(spark, "document-stream"))


# ---------------------------------------------------------------- rendering

def _body(spark, data_dir):
    return H.select_body(current_nodes(spark, data_dir, keep_text_rows=True), with_attrs=True)


def select_body(spark, data_dir):
    """The body subtree of each current document."""
    return _body(spark, data_dir).select(*H.BODY_COLUMNS)


def map_structure(spark, data_dir):
    """Body divisions, headings and paragraphs with their HTML blocks."""
    return H.map_structure(_body(spark, data_dir), _t(spark, data_dir, "render_rules"))


def classify_mentions(spark, data_dir):
    """Typed inline mentions in document bodies, with target and surface text."""
    return H.classify_mentions(_body(spark, data_dir), _t(spark, data_dir, "render_rules"))


def render_body(spark, data_dir):
    """Body HTML of every current document that parses."""
    return H.render_body(current_nodes(spark, data_dir, keep_text_rows=True),
                         _t(spark, data_dir, "render_rules"))


def tei_to_html(spark, data_dir):
    """Complete HTML pages of the current documents; also writes one file per page."""
    return P.tei_to_html(_t(spark, data_dir, "tei_docs"), _t(spark, data_dir, "render_rules"),
                         fresh_path(spark, "tei-to-html"))


def write_html(spark, data_dir):
    """Write one page per current document and read the pages back."""
    pages = P.tei_to_html(_t(spark, data_dir, "tei_docs"), _t(spark, data_dir, "render_rules"))
    return P.write_and_read_html(stage(pages, "pages"), fresh_path(spark, "html"))


def entity_mention_counts(spark, data_dir):
    """Mentions, documents and surface forms per mention target."""
    return H.entity_mention_counts(classify_mentions(spark, data_dir))


def unresolved_mentions(spark, data_dir):
    """Body mention targets that are not entities of their own document, per target."""
    nodes = current_nodes(spark, data_dir, keep_text_rows=True)
    mentions = H.classify_mentions(H.select_body(nodes, with_attrs=True),
                                   _t(spark, data_dir, "render_rules"))
    registry = _t(spark, data_dir, "entity_registry")
    return H.unresolved_mentions(mentions, E.select_entities(nodes, registry), registry)


def entity_cooccurrence(spark, data_dir):
    """Registered entities that documents mention together in one paragraph."""
    body = _body(spark, data_dir)
    mentions = H.mention_elements(body, _t(spark, data_dir, "render_rules"))
    return H.entity_cooccurrence(body, mentions, _t(spark, data_dir, "entity_registry"))


def publish_linked_pages(spark, data_dir):
    """Pages with linked mentions, an entity index and a relations table, one file each."""
    return P.publish_linked_pages(_t(spark, data_dir, "tei_docs"), _t(spark, data_dir, "render_rules"),
                                  _mapping(spark, data_dir), fresh_path(spark, "linked-pages"))


def untagged_names(spark, data_dir):
    """Names of known entities in document texts that nobody has tagged."""
    nodes = current_nodes(spark, data_dir, keep_text_rows=True)
    body = H.select_body(nodes, with_attrs=True)
    return N.untagged_names(body, H.mention_elements(body, _t(spark, data_dir, "render_rules")),
                            E.resolve_names(nodes, _entities(spark, data_dir, nodes)))


def search_documents(spark, data_dir, terms=("varnholm", "customs office")):
    """Documents with any of the words or phrases, the most relevant with the highest score.

    Writes a word index first; ``WordIndex(spark, path).search`` answers further searches from it.
    """
    body = stage(_body(spark, data_dir), "bodies")
    structure = H.map_structure(body, _t(spark, data_dir, "render_rules"))
    index = S.WordIndex(spark, fresh_path(spark, "word-index"))
    return index.write(body.select("doc_id"), S.text_blocks(body, structure)).search(terms)


def link_mentions(spark, data_dir):
    """Body mentions with the Wikidata IRI of the entity they point at."""
    nodes = current_nodes(spark, data_dir, keep_text_rows=True)
    ents = _entities(spark, data_dir, nodes)
    mentions = H.classify_mentions(H.select_body(nodes, with_attrs=True),
                                   _t(spark, data_dir, "render_rules"))
    links = E.wikidata_links(nodes, E.linkable_entities(ents))
    return H.link_mentions(mentions, ents, links)


# ---------------------------------------------------------------- facts

def clean_facts(spark, data_dir):
    """Fact rows with a subject, all three fields stripped."""
    return FX.clean_facts(_t(spark, data_dir, "fact_rows"))


def mint_iris(spark, data_dir):
    """Entity IRI of every subject label and link object label."""
    return FX.mint_iris(_t(spark, data_dir, "fact_rows"), _t(spark, data_dir, "phrase_vocab"))


def match_misspelled_labels(spark, data_dir, edits: int = 2):
    """Fact labels that name no registered entity, with the registered ids up to ``edits`` edits away."""
    ids = _t(spark, data_dir, "entity_registry").select(F.col("xml_id").alias("b"))
    labels = mint_iris(spark, data_dir).select(F.substring("iri", len(BASE_IRI) + 1, 1 << 30).alias("a")).distinct()
    unknown = stage(labels.join(ids.withColumnRenamed("b", "a"), "a", "left_anti"), "unknown-labels")
    return similar_pairs(unknown, ids, edits).select(
        F.concat(F.lit(BASE_IRI), "a").alias("iri"), F.col("b").alias("xml_id"), "distance")


def fact_type_triples(spark, data_dir):
    """Class membership triples from 'has type' facts."""
    return FX.fact_type_triples(*_facts_args(spark, data_dir))


def fact_label_triples(spark, data_dir):
    """Name literals from 'has title' facts."""
    return FX.fact_label_triples(*_facts_args(spark, data_dir))


def fact_identifier_triples(spark, data_dir):
    """Wikidata sameAs links from 'has identifier' facts."""
    return FX.fact_identifier_triples(*_facts_args(spark, data_dir))


def fact_link_triples(spark, data_dir):
    """Edges between entities from relationship phrases."""
    return FX.fact_link_triples(*_facts_args(spark, data_dir))


def rejected_facts(spark, data_dir):
    """Fact rows that cannot be mapped, with the reason."""
    return FX.rejected_facts(*_facts_args(spark, data_dir))


def rejected_facts_summary(spark, data_dir):
    """Rejected fact rows per source file and reason."""
    return FX.rejected_facts_summary(FX.rejected_facts(*_facts_args(spark, data_dir)))


def facts_to_graph(spark, data_dir):
    """Distinct triples of all mappable fact rows; also writes the rejected rows."""
    return P.facts_to_graph(_t(spark, data_dir, "fact_rows"), _fact_mapping(spark, data_dir),
                            fresh_path(spark, "facts-to-graph"))


def predicate_counts(spark, data_dir):
    """Distinct fact triples per predicate."""
    return FX.predicate_counts(FX.facts_to_graph(*_facts_args(spark, data_dir)))


def subject_spellings(spark, data_dir):
    """Raw spellings and rows that collapse onto each fact subject IRI."""
    return FX.subject_spellings(_t(spark, data_dir, "fact_rows"))


def stream_facts_to_graph(spark, data_dir):
    """Ingest fact_rows as a stream and return the resulting fact graph."""
    return SF.stream_facts_to_graph(spark, f"{data_dir.rstrip('/')}/fact_rows.parquet",
                                    _t(spark, data_dir, "phrase_vocab"),
                                    _t(spark, data_dir, "class_vocab"),
                                    fresh_path(spark, "fact-stream"))


def _parsed_csv(spark, data_dir):
    return CSV.parse_fact_files(_t(spark, data_dir, "fact_files"))


def scan_csv_facts(spark, data_dir):
    """Records of the uploaded CSV files, by header name."""
    return CSV.scan_csv_facts(_parsed_csv(spark, data_dir))


def rejected_fact_files(spark, data_dir):
    """CSV files whose header lacks a required column."""
    return CSV.rejected_fact_files(_parsed_csv(spark, data_dir))


def fact_files_to_graph(spark, data_dir):
    """Distinct triples of the uploaded CSV files; also writes rejected files and rows."""
    return P.fact_files_to_graph(_t(spark, data_dir, "fact_files"), _fact_mapping(spark, data_dir),
                                 fresh_path(spark, "fact-files-to-graph"))


# ---------------------------------------------------------------- Turtle exports


def equal_exports(spark, data_dir):
    """For every readable exported file, the first file that holds the same graph and how many do."""
    return EQ.equal_files(_t(spark, data_dir, "turtle_exports"))


def combine_exports(spark, data_dir):
    """Merged graph of all accepted exports; also writes rejects and the Turtle export."""
    return P.combine_exports(_t(spark, data_dir, "turtle_exports"),
                             _t(spark, data_dir, "prefix_map"), fresh_path(spark, "combine"))


def merge_source_prefixes(spark, data_dir):
    """Prefix lines of the merged exports, taken from the files; also writes that export."""
    return P.merge_source_prefixes(_t(spark, data_dir, "turtle_exports"),
                                   fresh_path(spark, "merge-prefixes"))


# ---------------------------------------------------------------- merged graph

def _graphs(spark, data_dir):
    out = fresh_path(spark, "graphs")
    docs = P.tei_to_graph(_t(spark, data_dir, "tei_docs"), _mapping(spark, data_dir),
                          f"{out}/documents")
    fct = P.facts_to_graph(_t(spark, data_dir, "fact_rows"), _fact_mapping(spark, data_dir),
                           f"{out}/facts")
    return docs, fct


def _merged(spark, data_dir):
    docs, fct = _graphs(spark, data_dir)
    return stage(G.merge_graphs(docs, fct), "merged")


def build_knowledge_graph(spark, data_dir):
    """Merged document and fact graph; writes the table, Turtle files and the count."""
    merged, _ = P.build_knowledge_graph(
        _t(spark, data_dir, "tei_docs"), _t(spark, data_dir, "fact_rows"),
        _mapping(spark, data_dir), _fact_mapping(spark, data_dir),
        _t(spark, data_dir, "prefix_map"), fresh_path(spark, "knowledge-graph"))
    return merged


def count_triples(spark, data_dir):
    """Distinct triples of the document graph, the fact graph and their merge."""
    docs, fct = _graphs(spark, data_dir)
    merged = G.merge_graphs(docs, fct)
    parts = [G.count_triples(g).select(F.lit(name).alias("graph"), "n_triples")
             for name, g in (("documents", docs), ("facts", fct), ("merged", merged))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def used_prefixes(spark, data_dir):
    """The @prefix lines a Turtle export of the merged graph needs."""
    return G.used_prefixes(_merged(spark, data_dir), _t(spark, data_dir, "prefix_map"))


def graph_edges(spark, data_dir):
    """Entity-to-entity edges of the merged graph."""
    return G.graph_edges(_merged(spark, data_dir))


def graph_vertices(spark, data_dir):
    """Vertices of the merged graph with name, class and degrees."""
    merged = _merged(spark, data_dir)
    return G.graph_vertices(merged, G.graph_edges(merged))


def cross_source_subjects(spark, data_dir):
    """Subjects described by both the documents and the fact rows."""
    docs, fct = _graphs(spark, data_dir)
    return G.cross_source_subjects(docs, fct)


def sameas_conflicts(spark, data_dir):
    """Subjects linked to more than one Wikidata item."""
    return G.sameas_conflicts(_merged(spark, data_dir))


def watch_identity_conflicts(spark, data_dir):
    """Watch documents and fact rows arrive and return the alerts for entities with several Wikidata items."""
    facts = _fact_mapping(spark, data_dir)
    watch = SC.ConflictWatch(spark, fresh_path(spark, "identity-conflicts"), _mapping(spark, data_dir),
                             facts.phrase_vocab, facts.class_vocab)
    folder = data_dir.rstrip("/")
    SC.start_conflict_watch(watch, f"{folder}/tei_docs.parquet", f"{folder}/fact_rows.parquet").awaitTermination()
    return watch.alerts()


def class_conflicts(spark, data_dir):
    """Subjects with more than one class after merging."""
    return G.class_conflicts(_merged(spark, data_dir))


def sameas_clusters(spark, data_dir):
    """IRIs grouped by transitive owl:sameAs links."""
    return G.sameas_clusters(_merged(spark, data_dir))


def entity_components(spark, data_dir):
    """Connected groups of entities through entity-to-entity edges."""
    merged = _merged(spark, data_dir)
    edges = stage(G.graph_edges(merged), "edges")
    return G.entity_components(G.graph_vertices(merged, edges), edges)


def entity_neighbourhood(spark, data_dir, start: str = BASE_IRI + "varnholm", k: int = 2):
    """Everything within ``k`` hops of ``start`` in the merged graph."""
    return G.entity_neighbourhood(G.graph_edges(_merged(spark, data_dir)), start, k)


def approx_subjects_per_class(spark, data_dir):
    """Estimated distinct subjects per class of the merged graph."""
    return G.approx_subjects_per_class(_merged(spark, data_dir))


def entity_pagerank(spark, data_dir):
    """How central every entity is in the merged graph's network of links."""
    merged = _merged(spark, data_dir)
    edges = stage(G.graph_edges(merged), "edges")
    vertices = G.graph_vertices(merged, edges).select(F.col("iri").alias("id"))
    return pagerank(vertices, edges).withColumnRenamed("id", "iri")


def entity_clustering(spark, data_dir):
    """How many neighbours of every entity of the merged graph are linked to each other."""
    merged = _merged(spark, data_dir)
    edges = stage(G.graph_edges(merged), "edges")
    return G.entity_clustering(G.graph_vertices(merged, edges), edges)


def entity_timeline(spark, data_dir):
    """Dated statements of the merged graph with the year, month and day they name."""
    return G.entity_timeline(_merged(spark, data_dir))


def fuse_identical_entities(spark, data_dir):
    """The merged graph with one IRI per real thing; also writes the replaced IRIs."""
    merged = _merged(spark, data_dir)
    return G.fuse_entities(merged, stage(G.identical_entities(merged), "replaced-iris"))


def graph_release_changes(spark, data_dir, since: str = "2026-05-01 00:00:00+00:00"):
    """Triples of the merged graph added or removed by what was delivered from ``since`` on."""
    moment = F.lit(since).cast("timestamp")
    deliveries, facts = _t(spark, data_dir, "tei_docs"), _t(spark, data_dir, "fact_rows")
    mapping, out = _mapping(spark, data_dir), fresh_path(spark, "releases")

    def release(name, docs, rows):
        return G.merge_graphs(
            P.tei_to_graph(docs, mapping, f"{out}/{name}/documents"),
            P.facts_to_graph(rows, _fact_mapping(spark, data_dir), f"{out}/{name}/facts"))

    old = release("old", deliveries.filter(F.col("received_at") < moment),
                  facts.filter(F.col("loaded_at") < moment))
    return G.graph_changes(old, release("new", deliveries, facts))



def people_alive_at_events(spark, data_dir):
    """For each event of the merged graph, how many people surely and possibly lived at its time."""
    return G.people_alive_at_events(_merged(spark, data_dir))


def derive_statements(spark, data_dir, rules=RS.RULES):
    """Statements that follow from the merged graph by rules for inverses, chains and subclasses."""
    return RS.derive_statements(_merged(spark, data_dir), spark.createDataFrame(rules, RS.RULE_COLUMNS))


WORKS_AND_PLACES = [("?person", "https://schema.org/workLocation", "?place"),
                    ("?work", "https://schema.org/author", "?person"),
                    ("?work", "https://schema.org/publisher", "?publisher")]


def query_graph(spark, data_dir, patterns=WORKS_AND_PLACES):
    """Answers of the merged graph to triple patterns; by default who worked where and wrote what for whom."""
    return PT.match_patterns(_merged(spark, data_dir), patterns)


def connection_paths(spark, data_dir, start: str = BASE_IRI + "varnholm",
                     end: str = BASE_IRI + "varnholm-harbour-gazette"):
    """Every link of the merged graph on a shortest path between two entities."""
    edges = stage(G.graph_edges(_merged(spark, data_dir)), "edges")
    return shortest_path_edges(edges, start, end)
