"""The end-to-end jobs.  Each reads DataFrames, writes its outputs below ``out`` and returns
the main written table read back."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomgraph.model import TRIPLE_COLUMNS
from loomgraph.operators import entities as E
from loomgraph.operators import facts as FX
from loomgraph.operators import graph as G
from loomgraph.operators import relations as R
from loomgraph.operators import render as H
from loomgraph.plans.documents import DocumentMapping, document_graph, shred_documents
from loomgraph.session import stage, temporary_stages
from loomgraph.sinks.html import read_html, write_html
from loomgraph.sinks.turtle import write_turtle
from loomgraph.sources.csv_files import (as_fact_rows, parse_fact_files, rejected_fact_files,
                                         scan_csv_facts)
from loomgraph.sources.files import read_text_files
from loomgraph.sources.turtle import parse_turtle, parse_turtle_prefixes, read_turtle_folder
from loomgraph.sources.xml import current_documents, quarantine_documents


@dataclass
class FactMapping:
    """The vocabularies that drive the fact mapping."""

    phrase_vocab: DataFrame
    class_vocab: DataFrame


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@temporary_stages()
def tei_to_graph(tei_docs: DataFrame, mapping: DocumentMapping, out: str) -> DataFrame:
    """Quarantine bad deliveries, keep current revisions, write the document graph."""
    quarantine_documents(tei_docs).write.mode("overwrite").parquet(f"{out}/quarantine")
    nodes = shred_documents(current_documents(tei_docs), keep_text_rows=False)
    return _write(document_graph(nodes, mapping), f"{out}/triples")


def facts_to_graph(facts: DataFrame, mapping: FactMapping, out: str,
                   on_error: str = "skip") -> DataFrame:
    """Write rejected rows with reasons and the distinct triples of the rest.

    In strict mode the job fails before writing anything if any row is rejected.  Mapping is
    a per-row projection with two broadcast lookups, so the rejects and the triples each
    map the input again from a pruned scan; that is cheaper than writing every mapped row
    out and reading it back.
    """
    mapped = FX.map_facts(facts, mapping.phrase_vocab, mapping.class_vocab)
    rejects = (mapped.filter(F.col("reason").isNotNull())
               .select("source_file", "line_no", "subject", "predicate", "object", "reason"))
    if on_error == "strict" and rejects.limit(1).count():
        raise ValueError("fact rows were rejected; rerun with on_error='skip' to set them aside")
    rejects.write.mode("overwrite").parquet(f"{out}/rejected")
    triples = (mapped.filter(F.col("reason").isNull())
               .select(*[F.col("t_" + c).alias(c) for c in TRIPLE_COLUMNS]).distinct())
    return _write(triples, f"{out}/triples")


@temporary_stages()
def fact_files_to_graph(files: DataFrame, mapping: FactMapping, out: str) -> DataFrame:
    """Read each CSV file by header name, list rejected files and rows, write the triples."""
    parsed = stage(parse_fact_files(files), "parsed-csv")
    rejected_fact_files(parsed).write.mode("overwrite").parquet(f"{out}/rejected_files")
    return facts_to_graph(as_fact_rows(scan_csv_facts(parsed)), mapping, out)


@temporary_stages()
def combine_exports(files: DataFrame, prefixes: DataFrame, out: str,
                    n_files: int | None = None) -> DataFrame:
    """Merge the graphs of all accepted Turtle files and export the merge as Turtle."""
    triples, rejected = parse_turtle(files, staged=True)
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    merged = _write(G.distinct_triples(triples), f"{out}/triples")
    write_turtle(merged, f"{out}/turtle", prefixes, n_files, distinct=True)
    return merged


@temporary_stages()
def merge_source_prefixes(files: DataFrame, out: str) -> DataFrame:
    """Merge Turtle files and export the merge under the prefixes that the files bind.

    Returns the prefix table of the export.
    """
    triples, rejected, bindings = parse_turtle_prefixes(files)
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    prefixes = _write(G.choose_prefixes(bindings), f"{out}/prefixes")
    write_turtle(triples, f"{out}/turtle", prefixes, declare_all=True)
    return prefixes


@temporary_stages()
def folder_to_graph(spark: SparkSession, folder: str, mapping: DocumentMapping,
                    fact_mapping: FactMapping, prefixes: DataFrame, out: str) -> DataFrame:
    """Turn the XML documents and fact CSV files below ``folder`` into one distinct graph.

    Every ``.xml`` file is one document.  Files that cannot be read and fact rows that cannot be
    mapped are listed below ``out`` with the reason; the graph is also written as Turtle.
    """
    documents = read_text_files(spark, folder, "*.xml").select(
        F.col("path").alias("doc_id"), F.col("text").alias("xml"), F.col("modified").alias("received_at"))
    quarantine_documents(documents).write.mode("overwrite").parquet(f"{out}/quarantine")
    nodes = shred_documents(documents.select("doc_id", "xml").repartition("doc_id"), keep_text_rows=False)
    tables = read_text_files(spark, folder, "*.csv").select(
        F.col("path").alias("file_path"), F.col("text").alias("csv_text"))
    facts = fact_files_to_graph(tables, fact_mapping, f"{out}/facts")
    merged = _write(G.merge_graphs(document_graph(nodes, mapping), facts), f"{out}/triples")
    write_turtle(merged, f"{out}/turtle", prefixes, distinct=True)
    return merged


@temporary_stages()
def publish_linked_pages(tei_docs: DataFrame, render_rules: DataFrame, mapping: DocumentMapping,
                         out: str) -> DataFrame:
    """Pages whose mentions link to Wikidata, with an entity index and a relations table."""
    nodes = shred_documents(current_documents(tei_docs), keep_text_rows=True)
    entities = E.select_entities(nodes, mapping.registry, mapping.base, with_flags=True)
    named = E.resolve_names(nodes, entities)
    mentions = H.mention_elements(H.select_body(nodes, with_attrs=True), render_rules)
    linked = H.link_mentions(mentions, entities, E.wikidata_links(nodes, E.linkable_entities(entities)),
                             mapping.base)
    relations = R.resolve_endpoints(
        R.map_relations(R.extract_relations(nodes), mapping.relation_vocab), entities)
    bodies = H.render_body(nodes, render_rules, H.outermost_links(mentions, linked))
    pages = _write(H.render_linked_pages(bodies, H.entity_index(nodes, named),
                                         H.relations_table(relations, named)), f"{out}/pages")
    write_html(pages, f"{out}/html")
    return pages


def read_back_turtle(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Triples and rejects of every Turtle file written below ``path``."""
    return parse_turtle(read_turtle_folder(spark, path))


@temporary_stages()
def build_knowledge_graph(tei_docs: DataFrame, facts: DataFrame, mapping: DocumentMapping,
                          fact_mapping: FactMapping, prefixes: DataFrame, out: str
                          ) -> tuple[DataFrame, int]:
    """Merge the document and fact graphs, write the table and Turtle, count the triples."""
    docs = tei_to_graph(tei_docs, mapping, f"{out}/documents")
    fct = facts_to_graph(facts, fact_mapping, f"{out}/facts")
    merged = _write(G.merge_graphs(docs, fct), f"{out}/triples")
    write_turtle(merged, f"{out}/turtle", prefixes, distinct=True)
    n = merged.count()
    merged.sparkSession.createDataFrame([(n,)], "n_triples bigint").write.mode(
        "overwrite").parquet(f"{out}/count")
    return merged, n


def tei_to_html(tei_docs: DataFrame, render_rules: DataFrame, out: str | None = None
                ) -> DataFrame:
    """Pages of the current documents; with ``out`` also written, one file per page."""
    nodes = shred_documents(current_documents(tei_docs), keep_text_rows=True)
    pages = H.render_pages(H.render_body(nodes, render_rules))
    if out is None:
        return pages
    pages = _write(pages, f"{out}/pages")
    write_html(pages, f"{out}/html")
    return pages


def write_and_read_html(pages: DataFrame, out: str) -> DataFrame:
    """Write one page per document and read the pages back."""
    write_html(pages, out)
    return read_html(pages.sparkSession, out)
