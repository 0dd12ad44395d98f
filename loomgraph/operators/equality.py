"""Files that hold the same graph, whatever their blank nodes are called."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomgraph.functions.blank_nodes import canonical_names
from loomgraph.session import stage
from loomgraph.sources.turtle import parse_turtle_nodes
from loomgraph.sources.workers import ship_package

TERMS = "file_path string, subject string, predicate string, object string, subject_blank boolean, object_blank boolean"


def _rename(rows: pd.DataFrame) -> pd.DataFrame:
    """One file's triples with blank nodes, under names that depend only on the graph."""
    ends = list(zip(rows["subject"], rows["predicate"], rows["object"], rows["subject_blank"], rows["object_blank"]))
    names = canonical_names(ends)
    return rows.assign(subject=[names[s] if blank else s for s, _, _, blank, _ in ends],
                       object=[names[o] if blank else o for _, _, o, _, blank in ends])


def graph_digests(triples: DataFrame) -> DataFrame:
    """``file_path, digest``: equal for equal sets of triples, up to the names of blank nodes.

    ``triples`` come from ``parse_turtle_nodes``.  Only those with blank nodes are brought together by
    file, which was read as one text before.  The digest adds up the triples' hashes, so a file of any
    size is reduced where its triples lie.
    """
    whole = F.to_json(F.array("object_kind", "datatype", "object"))
    terms = triples.select("file_path", "subject", "predicate",
                           F.when(F.col("object_blank"), F.col("object")).otherwise(whole).alias("object"),
                           "subject_blank", "object_blank")
    blank = F.col("subject_blank") | F.col("object_blank")
    named = terms.filter(~blank).unionByName(
        terms.filter(blank).groupBy("file_path").applyInPandas(_rename, TERMS))
    marks = [F.col(c).cast("string") for c in ("subject_blank", "object_blank")]
    hashed = named.select("file_path", F.sha2(F.to_json(F.array("subject", "predicate", "object", *marks)), 256)
                          .alias("hash"))
    parts = [F.sum(F.conv(F.substring("hash", 1 + 15 * i, 15), 16, 10).cast("decimal(20,0)")).cast("string")
             for i in range(4)]
    return hashed.groupBy("file_path").agg(F.concat_ws(" ", F.count(F.lit(1)).cast("string"), *parts).alias("digest"))


def equal_files(files: DataFrame) -> DataFrame:
    """``file_path, equal_to, n_files`` of every readable Turtle file of ``files(file_path, ttl)``.

    ``equal_to`` is the smallest path among the files with the same graph, the file itself included, and
    ``n_files`` their number.  Layout, prefixes and repeated triples do not matter.  Files without
    triples are equal.
    """
    ship_package(files.sparkSession)
    triples, rejected = parse_turtle_nodes(files)
    digests = stage(files.select("file_path").distinct().join(rejected, "file_path", "left_anti")
                    .join(graph_digests(triples), "file_path", "left")
                    .select("file_path", F.coalesce("digest", F.lit("")).alias("digest")), "graph-digests")
    groups = digests.groupBy("digest").agg(F.min("file_path").alias("equal_to"), F.count(F.lit(1)).alias("n_files"))
    return digests.join(groups, "digest").select("file_path", "equal_to", "n_files")
