"""Fact rows to triples.

A fact is a row of three strings whose predicate is an English phrase.  The phrase
vocabulary gives each phrase a predicate IRI and a role: ``class`` rows become class
membership with the object looked up in the class vocabulary, ``literal`` rows become name
literals, ``authority`` rows become Wikidata sameAs links and ``link`` rows become edges
between minted entity IRIs.  Every row maps on its own, so the whole mapping is one scan with
two broadcast lookups, followed by one distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomgraph.functions.text import mint_iri, strip
from loomgraph.model import BASE_IRI, RDF_TYPE, TRIPLE_COLUMNS, WHITESPACE, WIKIDATA_ENTITY

REASON_MISSING = "missing field"
REASON_PHRASE = "unknown phrase"
REASON_CLASS = "unknown class"


def _blank(col):
    return col.isNull() | (col == F.lit(""))


def clean_facts(facts: DataFrame) -> DataFrame:
    """Drop rows whose subject is NULL or blank and strip all three fields."""
    return (facts.filter(~_blank(strip("subject")))
            .select("source_file", "line_no",
                    strip("subject").alias("subject"),
                    strip("predicate").alias("predicate"),
                    strip("object").alias("object")))


def map_facts(facts: DataFrame, phrase_vocab: DataFrame, class_vocab: DataFrame,
              base: str = BASE_IRI) -> DataFrame:
    """Every non-blank-subject row with its stripped fields, reason and triple.

    ``reason`` is NULL for a mappable row, whose triple columns are then filled; otherwise
    the triple columns are NULL.
    """
    phrases = (phrase_vocab.select(F.col("phrase").alias("_p"),
                                              F.col("predicate").alias("_pred"),
                                              F.col("role").alias("_role")))
    classes = (class_vocab.select(F.col("label").alias("_o"),
                                             F.col("class_iri").alias("_class")))
    rows = (facts.filter(~_blank(strip("subject")))
            .withColumn("_s", strip("subject"))
            .withColumn("_p", strip("predicate"))
            .withColumn("_o", strip("object")))
    joined = rows.join(phrases, "_p", "left").join(classes, "_o", "left")
    role = F.col("_role")
    reason = (F.when(_blank(F.col("_p")) | _blank(F.col("_o")), F.lit(REASON_MISSING))
              .when(role.isNull(), F.lit(REASON_PHRASE))
              .when((role == "class") & F.col("_class").isNull(), F.lit(REASON_CLASS)))
    obj = (F.when(role == "class", F.col("_class"))
           .when(role == "literal", F.col("_o"))
           .when(role == "authority", F.concat(F.lit(WIKIDATA_ENTITY), F.col("_o")))
           .when(role == "link", mint_iri(F.col("_o"), base)))
    kind = F.when(role == "literal", F.lit("literal")).otherwise(F.lit("iri"))
    mapped = F.col("_reason").isNull()
    return (joined.withColumn("_reason", reason)
            .select("source_file", "line_no", "subject", "predicate", "object",
                    F.col("_s").alias("clean_subject"), F.col("_p").alias("clean_predicate"),
                    F.col("_o").alias("clean_object"), F.col("_role").alias("role"),
                    F.col("_reason").alias("reason"),
                    F.when(mapped, mint_iri(F.col("_s"), base)).alias("t_subject"),
                    F.when(mapped, F.col("_pred")).alias("t_predicate"),
                    F.when(mapped, obj).alias("t_object"),
                    F.when(mapped, kind).alias("t_object_kind"),
                    F.when(mapped, F.lit("")).alias("t_datatype")))


def _triples_of(mapped: DataFrame, role: str | None = None) -> DataFrame:
    rows = mapped.filter(F.col("reason").isNull())
    if role is not None:
        rows = rows.filter(F.col("role") == role)
    return rows.select(*[F.col("t_" + c).alias(c) for c in TRIPLE_COLUMNS]).distinct()


def fact_type_triples(facts, phrase_vocab, class_vocab, base=BASE_IRI) -> DataFrame:
    """Class membership triples from phrases of role ``class``."""
    return _triples_of(map_facts(facts, phrase_vocab, class_vocab, base), "class")


def fact_label_triples(facts, phrase_vocab, class_vocab, base=BASE_IRI) -> DataFrame:
    """Name literals from phrases of role ``literal``, whatever the entity's class."""
    return _triples_of(map_facts(facts, phrase_vocab, class_vocab, base), "literal")


def fact_identifier_triples(facts, phrase_vocab, class_vocab, base=BASE_IRI) -> DataFrame:
    """Wikidata sameAs links from phrases of role ``authority``, value kept as written."""
    return _triples_of(map_facts(facts, phrase_vocab, class_vocab, base), "authority")


def fact_link_triples(facts, phrase_vocab, class_vocab, base=BASE_IRI) -> DataFrame:
    """Edges between minted IRIs from phrases of role ``link``; endpoints are not checked."""
    return _triples_of(map_facts(facts, phrase_vocab, class_vocab, base), "link")


def rejected_facts(facts, phrase_vocab, class_vocab, base=BASE_IRI) -> DataFrame:
    """Rows that cannot be mapped, with the raw fields and the reason."""
    return (map_facts(facts, phrase_vocab, class_vocab, base)
            .filter(F.col("reason").isNotNull())
            .select("source_file", "line_no", "subject", "predicate", "object", "reason"))


def facts_to_graph(facts, phrase_vocab, class_vocab, base=BASE_IRI,
                   on_error: str = "skip") -> DataFrame:
    """Distinct triples of all mappable rows.

    ``on_error="strict"`` raises before anything is returned if any row is rejected; the
    default ``"skip"`` sets rejected rows aside (see ``rejected_facts``).
    """
    mapped = map_facts(facts, phrase_vocab, class_vocab, base)
    if on_error == "strict":
        bad = mapped.filter(F.col("reason").isNotNull()).limit(1).collect()
        if bad:
            row = bad[0]
            raise ValueError(f"fact {row['source_file']}:{row['line_no']} rejected: "
                             f"{row['reason']}")
    elif on_error != "skip":
        raise ValueError("on_error must be 'skip' or 'strict'")
    return _triples_of(mapped)


def mint_iris(facts, phrase_vocab, base=BASE_IRI) -> DataFrame:
    """Each distinct subject label, and each object label of a link phrase, with its IRI."""
    clean = clean_facts(facts)
    links = (phrase_vocab.filter(F.col("role") == "link")
                        .select(F.col("phrase").alias("predicate")))
    subjects = clean.select(F.col("subject").alias("label"))
    objects = clean.join(links, "predicate", "left_semi").select(F.col("object").alias("label"))
    labels = subjects.unionByName(objects).filter(F.col("label").isNotNull()
                                                  & (F.col("label") != "")).distinct()
    return labels.select("label", mint_iri(F.col("label"), base).alias("iri"))


def subject_spellings(facts, base=BASE_IRI) -> DataFrame:
    """Per subject IRI: distinct raw spellings and rows that collapse onto it."""
    rows = facts.filter(~_blank(strip("subject")))
    return (rows.groupBy(mint_iri(strip("subject"), base).alias("iri"))
            .agg(F.count_distinct("subject").alias("n_spellings"),
                 F.count(F.lit(1)).alias("n_rows")))


def predicate_counts(triples: DataFrame) -> DataFrame:
    """Distinct triples per predicate."""
    return triples.groupBy("predicate").agg(F.count(F.lit(1)).alias("n_triples"))


def rejected_facts_summary(rejects: DataFrame) -> DataFrame:
    """Rejected rows per source file and reason, repeats counted."""
    return rejects.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


# DuckDB statements that state the same results directly over the tables, for testing.
_WS = WHITESPACE


def _t(col: str) -> str:
    return f"trim({col}, '{_WS}')"


CLEAN_FACTS_SQL = f"""
SELECT source_file, line_no, {_t('subject')} AS subject, {_t('predicate')} AS predicate,
       {_t('object')} AS object
FROM fact_rows
WHERE subject IS NOT NULL AND {_t('subject')} <> ''
"""

_MAPPED_SQL = f"""
WITH c AS (
  SELECT source_file, line_no, subject AS raw_subject, predicate AS raw_predicate,
         object AS raw_object, {_t('subject')} AS s, {_t('predicate')} AS p,
         {_t('object')} AS o
  FROM fact_rows WHERE subject IS NOT NULL AND {_t('subject')} <> ''
), m AS (
  SELECT c.*, v.predicate AS pred, v.role, k.class_iri,
         CASE WHEN p IS NULL OR p = '' OR o IS NULL OR o = '' THEN 'missing field'
              WHEN v.role IS NULL THEN 'unknown phrase'
              WHEN v.role = 'class' AND k.class_iri IS NULL THEN 'unknown class' END AS reason
  FROM c LEFT JOIN phrase_vocab v ON v.phrase = c.p LEFT JOIN class_vocab k ON k.label = c.o
), t AS (
  SELECT role, reason, '{BASE_IRI}' || replace(lower(s), ' ', '-') AS subject,
         pred AS predicate,
         CASE role WHEN 'class' THEN class_iri WHEN 'literal' THEN o
                   WHEN 'authority' THEN '{WIKIDATA_ENTITY}' || o
                   ELSE '{BASE_IRI}' || replace(lower(o), ' ', '-') END AS object,
         CASE role WHEN 'literal' THEN 'literal' ELSE 'iri' END AS object_kind,
         '' AS datatype
  FROM m
)
"""

_TRIPLES_SELECT = "SELECT DISTINCT subject, predicate, object, object_kind, datatype FROM t"

FACT_TYPE_TRIPLES_SQL = _MAPPED_SQL + _TRIPLES_SELECT + " WHERE reason IS NULL AND role = 'class'"
FACT_LABEL_TRIPLES_SQL = (_MAPPED_SQL + _TRIPLES_SELECT
                          + " WHERE reason IS NULL AND role = 'literal'")
FACT_IDENTIFIER_TRIPLES_SQL = (_MAPPED_SQL + _TRIPLES_SELECT
                               + " WHERE reason IS NULL AND role = 'authority'")
FACT_LINK_TRIPLES_SQL = _MAPPED_SQL + _TRIPLES_SELECT + " WHERE reason IS NULL AND role = 'link'"
FACTS_TO_GRAPH_SQL = _MAPPED_SQL + _TRIPLES_SELECT + " WHERE reason IS NULL"
PREDICATE_COUNTS_SQL = (_MAPPED_SQL + "SELECT predicate, count(*) AS n_triples FROM ("
                        + _TRIPLES_SELECT + " WHERE reason IS NULL) GROUP BY predicate")
REJECTED_FACTS_SQL = (_MAPPED_SQL.replace("), t AS (", "), unused AS (")
                      + "SELECT source_file, line_no, raw_subject AS subject, "
                        "raw_predicate AS predicate, raw_object AS object, reason "
                        "FROM m WHERE reason IS NOT NULL")
REJECTED_FACTS_SUMMARY_SQL = ("SELECT source_file, reason, count(*) AS n_rows FROM ("
                              + REJECTED_FACTS_SQL + ") GROUP BY source_file, reason")
MINT_IRIS_SQL = f"""
WITH c AS ({CLEAN_FACTS_SQL}), l AS (
  SELECT subject AS label FROM c
  UNION SELECT object FROM c WHERE predicate IN (SELECT phrase FROM phrase_vocab
                                                 WHERE role = 'link')
)
SELECT DISTINCT label, '{BASE_IRI}' || replace(lower(label), ' ', '-') AS iri
FROM l WHERE label IS NOT NULL AND label <> ''
"""
SUBJECT_SPELLINGS_SQL = f"""
SELECT '{BASE_IRI}' || replace(lower({_t('subject')}), ' ', '-') AS iri,
       count(DISTINCT subject) AS n_spellings, count(*) AS n_rows
FROM fact_rows WHERE subject IS NOT NULL AND {_t('subject')} <> ''
GROUP BY 1
"""
