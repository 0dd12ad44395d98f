"""Small expressions and shapes over the node table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomgraph.model import TEI_NS


def attr(name: str) -> Column:
    """Attribute value, NULL when absent."""
    return F.col("attrs").getItem(name)


def elements(nodes: DataFrame) -> DataFrame:
    """Element rows only."""
    return nodes.filter(F.col("kind") == "element")


def tei_elements(nodes: DataFrame, tags: Sequence[str] | None = None) -> DataFrame:
    """Element rows in the TEI namespace, optionally limited to some local names."""
    rows = elements(nodes).filter(F.col("ns") == TEI_NS)
    return rows.filter(F.col("tag").isin(list(tags))) if tags else rows


def first_children(nodes: DataFrame, tags: Sequence[str], type_of: str | None = None
                   ) -> DataFrame:
    """The first direct TEI child with each tag, per parent element, in document order.

    Columns: doc_id, parent_id, tag, type, node_id, text.  With ``type_of`` the children
    are told apart by that tag's ``type`` attribute too (so the first ``idno`` of each type).
    """
    typ = (F.when(F.col("tag") == type_of, F.coalesce(attr("type"), F.lit("")))
           .otherwise(F.lit(""))) if type_of else F.lit("")
    kids = (tei_elements(nodes, tags).filter(F.col("parent_id").isNotNull())
            .select("doc_id", "parent_id", "tag", typ.alias("type"), "node_id", "text"))
    first = kids.groupBy("doc_id", "parent_id", "tag", "type").agg(
        F.min(F.struct("node_id", "text")).alias("f"))
    return first.select("doc_id", "parent_id", "tag", "type",
                        F.col("f.node_id").alias("node_id"), F.col("f.text").alias("text"))
