"""Questions to a graph as triple patterns with variables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Term = str | tuple[str, str]  # "?name": a variable; other text: an IRI; (text, datatype): a literal
Pattern = tuple[Term, Term, Term]


def _is_variable(term: Term) -> bool:
    return isinstance(term, str) and term.startswith("?")


def _matches(triples: DataFrame, pattern: Pattern) -> DataFrame:
    """One column per variable of the pattern, with the whole term: text, kind and datatype."""
    term = lambda text, kind, datatype: F.struct(text.alias("text"), kind.alias("kind"), datatype.alias("datatype"))
    iri = lambda name: term(F.col(name), F.lit("iri"), F.lit(""))
    columns: dict[str, Column] = {}
    for wanted, name in zip(pattern, ("subject", "predicate", "object")):
        value = term(F.col("object"), F.col("object_kind"), F.col("datatype")) if name == "object" else iri(name)
        if not _is_variable(wanted):
            text, kind, datatype = (wanted, "iri", "") if isinstance(wanted, str) else (wanted[0], "literal", wanted[1])
            triples = triples.filter(F.col(name) == text)
            if name == "object":
                triples = triples.filter((F.col("object_kind") == kind) & (F.col("datatype") == datatype))
            elif kind == "literal":
                triples = triples.filter(F.lit(False))
        elif wanted[1:] in columns:
            triples = triples.filter(columns[wanted[1:]] == value)
        else:
            columns[wanted[1:]] = value
    return triples.select(*[value.alias(name) for name, value in columns.items()])


def match_patterns(triples: DataFrame, patterns: list[Pattern]) -> DataFrame:
    """Every way to fill the variables so that each pattern becomes one of the distinct ``triples``.

    One string column per variable, in order of appearance, and one row per distinct combination of texts.
    A variable stands for one term, datatype included, wherever it occurs.  Patterns are joined on the
    variables they share; only groups of patterns that share none combine freely, as the result asks.
    """
    names = list(dict.fromkeys(term[1:] for pattern in patterns for term in pattern if _is_variable(term)))
    if not names:
        raise ValueError("the patterns need a variable")
    left = [_matches(triples, pattern) for pattern in patterns]
    fixed = [part for part in left if not part.columns]
    left = [part for part in left if part.columns]
    groups = []
    while left:
        found = left.pop(0)
        while linked := [part for part in left if set(part.columns) & set(found.columns)]:
            shared = [name for name in found.columns if name in linked[0].columns]
            found = found.join(linked[0], shared)
            left = [part for part in left if part is not linked[0]]
        groups.append(found.distinct())
    solutions = reduce(DataFrame.crossJoin, groups)
    if any(part.isEmpty() for part in fixed):
        solutions = solutions.filter(F.lit(False))
    return solutions.select(*[F.col(f"`{name}`.text").alias(name) for name in names]).distinct()
