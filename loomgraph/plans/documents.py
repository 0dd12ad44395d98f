"""Documents to graph: current revisions, shredding once, and the union of all mappings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loomgraph.model import BASE_IRI, TRIPLE_COLUMNS
from loomgraph.operators import entities as E
from loomgraph.operators import relations as R
from loomgraph.session import stage_clustered
from loomgraph.sources.tables import read_table
from loomgraph.sources.xml import current_documents, scan_xml_nodes


@dataclass
class DocumentMapping:
    """The tables that drive the document mapping."""

    registry: DataFrame
    assertions: DataFrame
    relation_vocab: DataFrame
    field_vocab: DataFrame
    base: str = BASE_IRI

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, base: str = BASE_IRI
             ) -> "DocumentMapping":
        return cls(read_table(spark, data_dir, "entity_registry"),
                   read_table(spark, data_dir, "curated_assertions"),
                   read_table(spark, data_dir, "relation_vocab"),
                   read_table(spark, data_dir, "field_vocab"), base)


def shred_documents(docs: DataFrame, keep_text_rows: bool = True) -> DataFrame:
    """Parse ``docs(doc_id, xml)`` once and stage the node table clustered by doc_id.

    Every tree step joins on doc_id, so clustering the staged table lets those joins and
    groupings run without another shuffle of the nodes.  Pass ``docs`` partitioned by doc_id,
    as an aggregation on it leaves them: then every bucket is one file.
    """
    return stage_clustered(scan_xml_nodes(docs, keep_text_rows), "nodes", "doc_id")


def current_nodes(spark: SparkSession, data_dir: str, keep_text_rows: bool = True
                  ) -> DataFrame:
    """Node table of the current revision of every document in ``tei_docs``."""
    return shred_documents(current_documents(read_table(spark, data_dir, "tei_docs")),
                           keep_text_rows)


def graph_parts(nodes: DataFrame, mapping: DocumentMapping, per_document: bool = False,
                distinct: bool = True) -> dict[str, DataFrame]:
    """Each family of document triples, by name.

    With ``distinct=False`` the families keep their repeats; a caller that merges them
    removes repeats once, in a single partially aggregated shuffle, instead of once per
    family and again after the union.
    """
    base = mapping.base
    entities = E.select_entities(nodes, mapping.registry, base, with_flags=True)
    named = E.resolve_names(nodes, entities)
    descendants = E.entity_descendants(nodes, entities)
    fields = E.map_fields(E.extract_fields(descendants), mapping.field_vocab, base)
    relations = R.resolve_endpoints(
        R.map_relations(R.extract_relations(nodes), mapping.relation_vocab), entities)
    return {
        "types": E.entity_type_triples(entities, per_document, distinct),
        "names": E.entity_name_triples(named, per_document, distinct),
        "wikidata": E.wikidata_links(nodes, E.linkable_entities(entities), per_document,
                                     distinct),
        "viaf": E.viaf_links(nodes, entities, per_document, distinct),
        "fields": E.typed_literal_triples(fields, per_document, distinct),
        "relations": R.orient_relations(relations, base, per_document, distinct),
        "assertions": E.asserted_triples(mapping.assertions, entities, base, per_document,
                                         distinct),
    }


def document_triples(nodes: DataFrame, mapping: DocumentMapping) -> DataFrame:
    """``(doc_id, triple)`` rows: the graph of each document on its own."""
    parts = list(graph_parts(nodes, mapping, per_document=True, distinct=False).values())
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def document_graph(nodes: DataFrame, mapping: DocumentMapping) -> DataFrame:
    """Distinct triples of all documents; equal to merging each document's own graph."""
    parts = list(graph_parts(nodes, mapping, distinct=False).values())
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*TRIPLE_COLUMNS).distinct()
