"""Builders for small test inputs."""

from fixtures import ASSERTIONS, REGISTRY

from loomgraph.plans.documents import DocumentMapping
from loomgraph.sources.tables import read_table

REGISTRY_SCHEMA = "xml_id string, class_iri string, link_withheld boolean"
ASSERTION_SCHEMA = "xml_id string, predicate string, object string, object_kind string"
FACT_SCHEMA = "source_file string, line_no int, subject string, predicate string, object string"


def docs_df(spark, docs):
    return spark.createDataFrame(docs, "doc_id string, xml string")


def mapping(spark, vocab_dir, registry=REGISTRY, assertions=ASSERTIONS):
    return DocumentMapping(spark.createDataFrame(registry, REGISTRY_SCHEMA),
                           spark.createDataFrame(assertions, ASSERTION_SCHEMA),
                           read_table(spark, vocab_dir, "relation_vocab"),
                           read_table(spark, vocab_dir, "field_vocab"))


def ordered(items):
    """Sort rows that may hold NULLs."""
    return sorted((tuple(r) for r in items), key=repr)


def rows(df):
    return ordered(df.collect())


def triples(df):
    return {tuple(r) for r in df.select("subject", "predicate", "object", "object_kind",
                                        "datatype").collect()}
