"""Entities of a document corpus and the triples that describe them.

An entity is an element, anywhere in a document, whose ``xml:id`` is registered.  Its IRI is
the base plus the id, so one id found in many documents is one subject.  Names, authority
links and fields come from tree steps that are equi-joins on ``(doc_id, node id)``: children
by ``parent_id``, descendants by the ancestor ids each node carries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomgraph.functions.text import count_char, strip
from loomgraph.model import (BASE_IRI, FOAF_NAME, FOAF_ORGANIZATION, FOAF_PERSON, NAME_TAGS,
                             OWL_SAME_AS, PRUNE_TAGS, RDF_TYPE, SCHEMA_NAME, SILENT_TAGS,
                             WIKIDATA_ENTITY, XSD_DATE, XSD_GYEAR)
from loomgraph.operators.nodes import attr, elements, first_children


def _triple(subject, predicate, obj, kind: str, datatype=None, doc: bool = False):
    cols = [F.col("doc_id")] if doc else []
    return cols + [subject.alias("subject"), predicate.alias("predicate"), obj.alias("object"),
                   F.lit(kind).alias("object_kind"),
                   (datatype if datatype is not None else F.lit("")).alias("datatype")]


def select_entities(nodes: DataFrame, registry: DataFrame, base: str = BASE_IRI,
                    with_flags: bool = False) -> DataFrame:
    """Registered elements: doc_id, node_id, xml_id, iri, class_iri (and link_withheld)."""
    ids = (elements(nodes).filter(attr("xml:id").isNotNull())
           .select("doc_id", "node_id", attr("xml:id").alias("xml_id")))
    reg = registry.select("xml_id", "class_iri", "link_withheld")
    found = ids.join(reg, "xml_id")
    cols = ["doc_id", "node_id", "xml_id", F.concat(F.lit(base), F.col("xml_id")).alias("iri"),
            "class_iri"]
    return found.select(*(cols + (["link_withheld"] if with_flags else [])))


def linkable_entities(entities: DataFrame) -> DataFrame:
    """Entities whose registry entry does not withhold the Wikidata link."""
    return (entities.filter(~F.col("link_withheld"))
            .select("doc_id", "node_id", "xml_id", "iri", "class_iri"))


def _distinct(df: DataFrame, distinct: bool) -> DataFrame:
    """``df`` without repeats, or unchanged when a later merge removes them anyway."""
    return df.distinct() if distinct else df


def entity_type_triples(entities: DataFrame, per_document: bool = False,
                        distinct: bool = True) -> DataFrame:
    """One class triple per entity."""
    out = entities.select(*_triple(F.col("iri"), F.lit(RDF_TYPE), F.col("class_iri"), "iri",
                                   doc=per_document))
    return _distinct(out, distinct)


# Direct children that names and authority links are read from.  All of them come from
# one aggregation, whose shuffle the name, Wikidata and VIAF branches of a job share.
LOOKUP_CHILD_TAGS = NAME_TAGS + ("objectIdentifier", "objectName", "idno")


def _first_children(nodes: DataFrame) -> DataFrame:
    """First direct TEI child per parent and tag, and per type for idno."""
    return first_children(nodes, LOOKUP_CHILD_TAGS, type_of="idno")


def resolve_names(nodes: DataFrame, entities: DataFrame) -> DataFrame:
    """Each entity element with its display name.

    The first direct TEI child of each name tag is tried in priority order; the first one
    that has leading text wins, stripped (white space alone gives '').  After the name tags
    comes the first objectName of the first objectIdentifier, and last the id itself.
    """
    kids = _first_children(nodes)
    prio = F.array_position(F.array(*[F.lit(t) for t in NAME_TAGS]), F.col("tag")) - 1
    named = (kids.filter(F.col("tag").isin(list(NAME_TAGS)))
             .select("doc_id", "parent_id", prio.cast("int").alias("prio"), "text"))
    holders = (kids.filter(F.col("tag") == "objectIdentifier")
               .select("doc_id", F.col("parent_id").alias("owner"),
                       F.col("node_id").alias("holder")))
    object_names = (kids.filter(F.col("tag") == "objectName")
                    .select("doc_id", F.col("parent_id").alias("holder"), "text"))
    nested = (holders.join(object_names, ["doc_id", "holder"])
              .select("doc_id", F.col("owner").alias("parent_id"),
                      F.lit(len(NAME_TAGS)).alias("prio"), "text"))
    best = (named.unionByName(nested).filter(F.col("text").isNotNull())
            .groupBy("doc_id", "parent_id").agg(F.min(F.struct("prio", "text")).alias("b"))
            .select("doc_id", F.col("parent_id").alias("node_id"),
                    strip(F.col("b.text")).alias("_name")))
    return (entities.join(best, ["doc_id", "node_id"], "left")
            .withColumn("name", F.coalesce(F.col("_name"), F.col("xml_id"))).drop("_name"))


def entity_name_triples(named: DataFrame, per_document: bool = False,
                        distinct: bool = True) -> DataFrame:
    """Name literals: foaf:name for people and organizations, schema:name otherwise."""
    pred = (F.when(F.col("class_iri").isin(FOAF_PERSON, FOAF_ORGANIZATION), F.lit(FOAF_NAME))
            .otherwise(F.lit(SCHEMA_NAME)))
    return _distinct(named.filter(F.col("name") != "")
                     .select(*_triple(F.col("iri"), pred, F.col("name"), "literal",
                                      doc=per_document)), distinct)


def _first_idno(nodes: DataFrame, entities: DataFrame, idno_type: str) -> DataFrame:
    ids = (_first_children(nodes)
           .filter((F.col("tag") == "idno") & (F.col("type") == idno_type))
           .select("doc_id", F.col("parent_id").alias("node_id"),
                   strip(F.col("text")).alias("value")))
    return entities.join(ids, ["doc_id", "node_id"])


def wikidata_links(nodes: DataFrame, linkable: DataFrame, per_document: bool = False,
                   distinct: bool = True) -> DataFrame:
    """owl:sameAs to the Wikidata item named by the last path segment of the first
    Wikidata idno; later Wikidata idno children are never tried."""
    found = _first_idno(nodes, linkable, "Wikidata")
    item = F.substring_index(F.rtrim(F.col("value"), F.lit("/")), "/", -1)
    return _distinct(found.withColumn("item", item)
                     .filter(F.col("item").isNotNull() & (F.col("item") != ""))
                     .select(*_triple(F.col("iri"), F.lit(OWL_SAME_AS),
                                      F.concat(F.lit(WIKIDATA_ENTITY), F.col("item")), "iri",
                                      doc=per_document)), distinct)


def viaf_links(nodes: DataFrame, entities: DataFrame, per_document: bool = False,
               distinct: bool = True) -> DataFrame:
    """owl:sameAs to the stripped text of the first VIAF idno, withheld or not."""
    found = _first_idno(nodes, entities, "VIAF")
    return _distinct(found.filter(F.col("value").isNotNull() & (F.col("value") != ""))
                     .select(*_triple(F.col("iri"), F.lit(OWL_SAME_AS), F.col("value"), "iri",
                                      doc=per_document)), distinct)


def entity_descendants(nodes: DataFrame, entities: DataFrame,
                       prune_tags: Sequence[str] = PRUNE_TAGS) -> DataFrame:
    """Pairs (entity element E, element D) with D below E outside pruned subtrees.

    Every element carries its ancestor ids, so one explode and one equi-join on
    ``(doc_id, ancestor id)`` pair it with each enclosing entity.  The deepest pruned element
    on D's path (D included) must not lie below E; pruning is therefore relative to E, and a
    nested entity does not stop the walk.  Extra columns: D's leading text and its type and
    when attributes, for field extraction.
    """
    prune = list(prune_tags)
    on_path = F.filter(F.arrays_zip("path_ids", "path_tags"),
                       lambda x: x["path_tags"].isin(prune))
    deepest_above = F.array_max(F.transform(on_path, lambda x: x["path_ids"]))
    floor = F.greatest(F.coalesce(deepest_above, F.lit(-1)),
                       F.when(F.col("tag").isin(prune), F.col("node_id")).otherwise(F.lit(-1)))
    rows = (elements(nodes)
            .select("doc_id", "node_id", "tag", "text", attr("type").alias("type"),
                    attr("when").alias("when"), floor.alias("floor"),
                    F.explode("path_ids").alias("entity_node_id")))
    ents = entities.select("doc_id", F.col("node_id").alias("entity_node_id"), "iri")
    return (rows.join(ents, ["doc_id", "entity_node_id"])
            .filter(F.col("floor") <= F.col("entity_node_id"))
            .select("doc_id", "entity_node_id", "iri", "node_id", "tag", "text", "type", "when"))


def extract_fields(descendants: DataFrame, silent_tags: Sequence[str] = SILENT_TAGS
                   ) -> DataFrame:
    """Key and value per descendant: leading text stripped, else the when attribute."""
    key = (F.when(F.col("type").isNotNull() & (F.col("type") != ""),
                  F.concat(F.col("tag"), F.lit("_"), F.col("type")))
           .otherwise(F.col("tag")))
    text = strip(F.col("text"))
    value = (F.when(text != "", text)
             .when(F.col("when").isNotNull() & (F.col("when") != ""), F.col("when")))
    return (descendants.filter(~F.col("tag").isin(list(silent_tags)))
            .select("doc_id", "entity_node_id", "iri", "node_id", key.alias("key"),
                    value.alias("value"))
            .filter(F.col("value").isNotNull()))


def map_fields(fields: DataFrame, field_vocab: DataFrame, base: str = BASE_IRI) -> DataFrame:
    """Predicate and is_date per field; an unknown key mints base + key, not a date."""
    vocab = (field_vocab.select("key", F.col("predicate").alias("_pred"),
                                           F.col("is_date").alias("_date")))
    return (fields.join(vocab, "key", "left")
            .select("doc_id", "entity_node_id", "iri", "node_id", "key", "value",
                    F.coalesce(F.col("_pred"), F.concat(F.lit(base), F.col("key")))
                    .alias("predicate"),
                    F.coalesce(F.col("_date"), F.lit(False)).alias("is_date")))


def typed_literal_triples(mapped: DataFrame, per_document: bool = False,
                          distinct: bool = True) -> DataFrame:
    """Field literals; a date field is xsd:date with exactly two hyphens, else xsd:gYear."""
    datatype = (F.when(~F.col("is_date"), F.lit(""))
                .when(count_char(F.col("value"), "-") == 2, F.lit(XSD_DATE))
                .otherwise(F.lit(XSD_GYEAR)))
    return _distinct(mapped.select(*_triple(F.col("iri"), F.col("predicate"), F.col("value"),
                                            "literal", datatype, doc=per_document)), distinct)


def entity_ids(entities: DataFrame, per_document: bool) -> DataFrame:
    """Distinct ids found, per document or over the corpus."""
    cols = ["doc_id", "xml_id"] if per_document else ["xml_id"]
    return entities.select(*cols).distinct()


def asserted_triples(assertions: DataFrame, entities: DataFrame, base: str = BASE_IRI,
                     per_document: bool = False, distinct: bool = True) -> DataFrame:
    """Curated statements about entities that the documents contain."""
    stated = assertions.select("xml_id", "predicate", "object", "object_kind")
    if per_document:
        found = stated.join(entity_ids(entities, True), "xml_id")
    else:
        found = stated.join(entity_ids(entities, False), "xml_id", "left_semi")
    subject = F.concat(F.lit(base), F.col("xml_id"))
    cols = ([F.col("doc_id")] if per_document else []) + [
        subject.alias("subject"), "predicate", "object", "object_kind",
        F.lit("").alias("datatype")]
    return _distinct(found.select(*cols), distinct)
