"""Statements that follow from a graph by inverse, transitive and subclass rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomgraph.model import RDF_TYPE
from loomgraph.session import stage

# (rule, premise, conclusion).  An inverse holds both ways; premise and conclusion of a transitive
# property are the same.
RULES = [
    ("transitive", "http://www.cidoc-crm.org/cidoc-crm/P15_was_influenced_by",
     "http://www.cidoc-crm.org/cidoc-crm/P15_was_influenced_by"),
    ("inverse", "https://schema.org/colleague", "https://schema.org/colleague"),
    ("inverse", "https://schema.org/parentOrganization", "https://schema.org/subOrganization"),
    ("subclass", "https://schema.org/City", "https://schema.org/Place"),
    ("subclass", "https://schema.org/Museum", "https://schema.org/Place"),
]
RULE_COLUMNS = "rule string, premise string, conclusion string"


def touched(triples: DataFrame, rules: DataFrame) -> DataFrame:
    """``s, p, o`` of the IRI triples that a rule may use or conclude."""
    terms = rules.select("rule", F.explode(F.array("premise", "conclusion")).alias("term")).distinct()
    links = triples.filter("object_kind = 'iri'").select(
        F.col("subject").alias("s"), F.col("predicate").alias("p"), F.col("object").alias("o"))
    properties = terms.filter("rule != 'subclass'").select(F.col("term").alias("p"))
    classes = terms.filter("rule = 'subclass'").select(F.lit(RDF_TYPE).alias("p"), F.col("term").alias("o"))
    return (links.join(properties, "p", "left_semi").select("s", "p", "o")
            .unionByName(links.join(classes, ["p", "o"], "left_semi").select("s", "p", "o")).distinct())


def consequences(new: DataFrame, known: DataFrame, rules: DataFrame) -> DataFrame:
    """What follows in one step from ``new`` triples, alone or with a ``known`` one."""
    by_rule = lambda name: rules.filter(F.col("rule") == name).select("premise", "conclusion")
    pairs = by_rule("inverse")
    inverse = pairs.unionByName(pairs.select(F.col("conclusion").alias("premise"), F.col("premise").alias("conclusion")))
    turned = (new.join(inverse.distinct(), F.col("p") == F.col("premise"))
              .select(F.col("o").alias("s"), F.col("conclusion").alias("p"), F.col("s").alias("o")))
    wider = (new.filter(F.col("p") == RDF_TYPE).join(by_rule("subclass"), F.col("o") == F.col("premise"))
             .select("s", "p", F.col("conclusion").alias("o")))
    chains = by_rule("transitive").select(F.col("premise").alias("p")).distinct()

    def chained(first: DataFrame, second: DataFrame) -> DataFrame:
        left = first.join(chains, "p", "left_semi").select("s", "p", F.col("o").alias("middle"))
        return left.join(second.select(F.col("s").alias("middle"), "p", "o"), ["p", "middle"]).select("s", "p", "o")

    return turned.unionByName(wider).unionByName(chained(new, known)).unionByName(chained(known, new)).distinct()


def derive_statements(triples: DataFrame, rules: DataFrame) -> DataFrame:
    """Every triple that follows from ``triples`` and that they lack.

    Semi-naive evaluation: each round applies the rules only where a triple of the round before takes
    part, and goes on until nothing new follows.  Chains double in length per round, so long ones need
    few rounds; cycles end because known triples are not derived again.  Each round is written to the
    work folder.
    """
    given = new = stage(touched(triples, rules), "premises")
    rounds = []
    while not new.isEmpty():
        known = given
        for derived in rounds:
            known = known.unionByName(derived)
        new = stage(consequences(new, known, rules).join(known, ["s", "p", "o"], "left_anti"), "derived")
        rounds.append(new)
    out = given.limit(0)
    for derived in rounds:
        out = out.unionByName(derived)
    return out.select(F.col("s").alias("subject"), F.col("p").alias("predicate"), F.col("o").alias("object"),
                      F.lit("iri").alias("object_kind"), F.lit("").alias("datatype"))
