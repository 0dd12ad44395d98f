"""Schemas, IRIs and fixed term sets shared by every operator."""

from __future__ import annotations

from pyspark.sql import types as T

# Characters removed by stripping: every code point for which Python's str.isspace() holds.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Namespace of TEI elements.
TEI_NS = "http://www.tei-c.org/ns/1.0"

# Default base IRI of the dataset's own entities.
BASE_IRI = "http://example.org/kb/"

# IRIs the mapping emits directly.
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
OWL_SAME_AS = "http://www.w3.org/2002/07/owl#sameAs"
FOAF_NAME = "http://xmlns.com/foaf/0.1/name"
SCHEMA_NAME = "https://schema.org/name"
FOAF_PERSON = "http://xmlns.com/foaf/0.1/Person"
FOAF_ORGANIZATION = "http://xmlns.com/foaf/0.1/Organization"
WIKIDATA_ENTITY = "http://www.wikidata.org/entity/"
XSD = "http://www.w3.org/2001/XMLSchema#"
# A language-tagged string has this datatype, followed by its lower-case tag.
LANGUAGE = "https://www.w3.org/ns/i18n#"
# A blank node read from a file becomes an IRI that starts with this.
GENID = "http://example.org/.well-known/genid/"
XSD_DATE = XSD + "date"
XSD_GYEAR = XSD + "gYear"

# Tags whose whole subtree is hidden from an entity's field walk.
PRUNE_TAGS = ("note", "desc", "geo", "pubPlace", "author", "publisher", "respStmt")

# Tags that emit no field themselves while their children are still walked.
SILENT_TAGS = (
    "idno", "persName", "placeName", "orgName", "title", "head", "catDesc",
    "objectIdentifier", "objectName", "respStmt",
)

# Direct-child tags tried for an entity's display name, in priority order.
NAME_TAGS = ("persName", "placeName", "orgName", "title", "head", "catDesc")

# Element names that declare entities in TEI back matter and header.
ENTITY_TAGS = ("person", "place", "org", "bibl", "event", "object", "category")

TRIPLE_COLUMNS = ("subject", "predicate", "object", "object_kind", "datatype")

TRIPLES = T.StructType([
    T.StructField("subject", T.StringType(), False),
    T.StructField("predicate", T.StringType(), False),
    T.StructField("object", T.StringType(), False),
    T.StructField("object_kind", T.StringType(), False),
    T.StructField("datatype", T.StringType(), False),
])

# Node table: one row per element and per maximal run of character data.  ``path_ids`` and
# ``path_tags`` list the ancestor elements from the root down to the parent, so tree walks
# become equi-joins on (doc_id, ancestor id) instead of recursion.
NODES = T.StructType([
    T.StructField("doc_id", T.StringType(), True),
    T.StructField("node_id", T.IntegerType(), True),
    T.StructField("end_id", T.IntegerType(), True),
    T.StructField("parent_id", T.IntegerType(), True),
    T.StructField("depth", T.IntegerType(), True),
    T.StructField("kind", T.StringType(), True),
    T.StructField("ns", T.StringType(), True),
    T.StructField("tag", T.StringType(), True),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType()), True),
    T.StructField("text", T.StringType(), True),
    T.StructField("path_ids", T.ArrayType(T.IntegerType()), True),
    T.StructField("path_tags", T.ArrayType(T.StringType()), True),
])

NODE_COLUMNS = ("doc_id", "node_id", "end_id", "parent_id", "depth", "kind", "ns", "tag",
                "attrs", "text")
