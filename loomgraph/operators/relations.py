"""Relation elements to oriented edges between entities of the same document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomgraph.model import BASE_IRI
from loomgraph.operators.entities import entity_ids
from loomgraph.operators.nodes import attr, tei_elements

REASON_UNKNOWN = "unknown name"
REASON_POINTER = "missing pointer"
REASON_UNRESOLVED = "unresolved endpoint"


def _pointer(name: str):
    return F.regexp_replace(F.coalesce(attr(name), F.lit("")), "^#+", "")


def extract_relations(nodes: DataFrame) -> DataFrame:
    """Every TEI relation element; leading '#' removed from both pointers, '' if absent."""
    return (tei_elements(nodes, ["relation"])
            .select("doc_id", "node_id", F.coalesce(attr("name"), F.lit("")).alias("name"),
                    _pointer("active").alias("active"), _pointer("passive").alias("passive")))


def map_relations(relations: DataFrame, relation_vocab: DataFrame) -> DataFrame:
    """Relations with a known name, with its predicate and direction."""
    vocab = (relation_vocab.select("name", "predicate", "reverse"))
    return relations.join(vocab, "name").select(
        "doc_id", "node_id", "name", "active", "passive", "predicate", "reverse")


def _ends(entities: DataFrame, column: str) -> DataFrame:
    return entity_ids(entities, True).withColumnRenamed("xml_id", column)


def resolve_endpoints(mapped: DataFrame, entities: DataFrame) -> DataFrame:
    """Relations whose two ends are entities of their own document."""
    return (mapped.join(_ends(entities, "active"), ["doc_id", "active"], "left_semi")
            .join(_ends(entities, "passive"), ["doc_id", "passive"], "left_semi")
            .select("doc_id", "node_id", "name", "active", "passive", "predicate", "reverse"))


def orient_relations(resolved: DataFrame, base: str = BASE_IRI, per_document: bool = False,
                     distinct: bool = True) -> DataFrame:
    """Edges active -> passive, or passive -> active for reversed names."""
    src = F.when(F.col("reverse"), F.col("passive")).otherwise(F.col("active"))
    dst = F.when(F.col("reverse"), F.col("active")).otherwise(F.col("passive"))
    cols = ([F.col("doc_id")] if per_document else []) + [
        F.concat(F.lit(base), src).alias("subject"), "predicate",
        F.concat(F.lit(base), dst).alias("object"), F.lit("iri").alias("object_kind"),
        F.lit("").alias("datatype")]
    out = resolved.select(*cols)
    return out.distinct() if distinct else out


def dropped_relations(relations: DataFrame, relation_vocab: DataFrame, entities: DataFrame
                      ) -> DataFrame:
    """Relations that give no edge, with the first reason that applies."""
    names = (relation_vocab.select("name").withColumn("_known", F.lit(True)))
    act = _ends(entities, "active").withColumn("_a", F.lit(True))
    pas = _ends(entities, "passive").withColumn("_b", F.lit(True))
    rows = (relations.join(names, "name", "left")
            .join(act, ["doc_id", "active"], "left")
            .join(pas, ["doc_id", "passive"], "left"))
    reason = (F.when(F.col("_known").isNull(), F.lit(REASON_UNKNOWN))
              .when((F.col("active") == "") | (F.col("passive") == ""), F.lit(REASON_POINTER))
              .when(F.col("_a").isNull() | F.col("_b").isNull(), F.lit(REASON_UNRESOLVED)))
    return (rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("doc_id", "node_id", "name", "active", "passive", "reason"))
