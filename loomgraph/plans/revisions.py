"""What each revision of a document changed against the one before it."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomgraph.functions.alignment import common_words
from loomgraph.model import TRIPLE_COLUMNS
from loomgraph.operators.render import map_structure, select_body
from loomgraph.operators.search import text_blocks
from loomgraph.plans.documents import DocumentMapping, document_triples, shred_documents
from loomgraph.session import stage
from loomgraph.sources.workers import ship_package

_SEP = "\u0000rev"
TEXT_CHANGES = ("doc_id string, n_kept bigint, n_removed bigint, n_added bigint, "
                "changes array<struct<change:string,position:int,word:string>>")


def last_two_revisions(tei_docs: DataFrame) -> DataFrame:
    """Per doc_id with two or more distinct delivery times: the latest revision (rank 1)
    and the best one at the next lower time (rank 2); ties go to the greatest xml.

    Only delivery times are ranked; texts are read for the two that count.
    """
    newest = Window.partitionBy("doc_id").orderBy(F.col("received_at").desc())
    times = (tei_docs.select("doc_id", "received_at").distinct()
             .withColumn("rank", F.row_number().over(newest)).filter("rank <= 2"))
    times = times.join(times.filter("rank = 2").select("doc_id"), "doc_id", "left_semi")
    return (tei_docs.join(times, ["doc_id", "received_at"]).groupBy("doc_id", "rank")
            .agg(F.max(F.struct(F.col("xml").isNotNull().alias("has"), "xml")).alias("b"))
            .select("doc_id", "rank", F.col("b.xml").alias("xml")))


def revision_changes(tei_docs: DataFrame, mapping: DocumentMapping) -> DataFrame:
    """Triples only in the latest revision ('added') or only in the previous ('removed').

    Each revision is mapped on its own, as if it were the only document.
    """
    revs = last_two_revisions(tei_docs)
    units = revs.select(F.concat("doc_id", F.lit(_SEP), F.col("rank").cast("string"))
                        .alias("doc_id"), "xml")
    trip = document_triples(shred_documents(units.repartition("doc_id"), keep_text_rows=False), mapping)
    split = F.split(F.col("doc_id"), _SEP)
    per = stage(trip.select(split.getItem(0).alias("doc_id"),
                            split.getItem(1).cast("int").alias("rank"), *TRIPLE_COLUMNS),
                "revision-triples")
    latest = per.filter(F.col("rank") == 1).drop("rank")
    previous = per.filter(F.col("rank") == 2).drop("rank")
    keys = ["doc_id", *TRIPLE_COLUMNS]
    added = latest.join(previous, keys, "left_anti").withColumn("change", F.lit("added"))
    removed = previous.join(latest, keys, "left_anti").withColumn("change", F.lit("removed"))
    return added.unionByName(removed).select("doc_id", "change", *TRIPLE_COLUMNS)


def revision_text_changes(tei_docs: DataFrame, render_rules: DataFrame) -> DataFrame:
    """Words that the latest revision of each document took out of or put into its text.

    Compares the bodies of the same two revisions as ``revision_changes`` and keeps as many words in
    their order as possible.  ``changes`` lists the others: removed ones with their place in the
    previous text, added ones with theirs in the latest.  A revision without a readable body has no words.
    """
    ship_package(tei_docs.sparkSession)
    revs = stage(last_two_revisions(tei_docs), "two-revisions")
    units = revs.select(F.concat("doc_id", F.lit(_SEP), F.col("rank").cast("string")).alias("doc_id"), "xml")
    body = stage(select_body(shred_documents(units.repartition("doc_id")), with_attrs=True), "revision-bodies")
    blocks = text_blocks(body, map_structure(body, render_rules))
    unit = F.split(F.col("doc_id"), _SEP)
    texts = (blocks.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("block", "text"))).alias("blocks"))
             .select(unit.getItem(0).alias("doc_id"), unit.getItem(1).cast("int").alias("rank"),
                     F.array_join("blocks.text", " ").alias("text")))
    text_of = lambda rank: F.coalesce(F.max(F.when(F.col("rank") == rank, F.col("text"))), F.lit(""))
    pairs = (revs.select("doc_id", "rank").join(texts, ["doc_id", "rank"], "left")
             .groupBy("doc_id").agg(text_of(2).alias("previous"), text_of(1).alias("latest")))
    return pairs.mapInArrow(_compare_texts, TEXT_CHANGES)


def _compare_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    change = pa.list_(pa.struct([("change", pa.string()), ("position", pa.int32()), ("word", pa.string())]))
    for batch in batches:
        counts, changes = [], []
        for previous, latest in zip(batch["previous"].to_pylist(), batch["latest"].to_pylist()):
            old, new = previous.split(), latest.split()
            kept = common_words(old, new)
            counts.append((len(kept), len(old) - len(kept), len(new) - len(kept)))
            changes.append([{"change": name, "position": i, "word": word}
                            for name, words, stay in (("removed", old, {i for i, _ in kept}),
                                                      ("added", new, {j for _, j in kept}))
                            for i, word in enumerate(words) if i not in stay])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array([c[i] for c in counts], pa.int64()) for i in range(3)),
             pa.array(changes, change)], ["doc_id", "n_kept", "n_removed", "n_added", "changes"])


def all_revisions(tei_docs: DataFrame) -> DataFrame:
    """Every distinct delivery time of every document as a numbered revision.

    ``version`` counts a document's delivery times from 1, oldest first; at one time the
    greatest xml is the revision (NULL lowest).  Exact redeliveries collapse before the
    numbering, with partial aggregation, so repeats of one document do not pile up.
    """
    per_time = (tei_docs.groupBy("doc_id", "received_at")
                .agg(F.max(F.struct(F.col("xml").isNotNull().alias("has"), F.col("xml")))
                     .alias("b")))
    order = Window.partitionBy("doc_id").orderBy("received_at")
    return per_time.select("doc_id", "received_at", F.row_number().over(order).alias("version"),
                           F.col("b.xml").alias("xml"))


def entity_revision_history(tei_docs: DataFrame, mapping: DocumentMapping) -> DataFrame:
    """Per subject, each document revision that added or removed some of its triples.

    Every revision is mapped on its own, as if it were the only document, and compared with
    the revision before it (the first with nothing).  Columns: subject, doc_id, version,
    received_at, n_added, n_removed.
    """
    revs = stage(all_revisions(tei_docs), "revisions")
    units = revs.select(F.concat("doc_id", F.lit(_SEP), F.col("version").cast("string"))
                        .alias("doc_id"), "xml")
    trip = document_triples(shred_documents(units.repartition("doc_id"), keep_text_rows=False), mapping)
    split = F.split(F.col("doc_id"), _SEP)
    per = stage(trip.select(split.getItem(0).alias("doc_id"),
                            split.getItem(1).cast("int").alias("version"), *TRIPLE_COLUMNS),
                "revision-triples")
    keys = ["doc_id", "version", *TRIPLE_COLUMNS]
    before = per.withColumn("version", F.col("version") + 1)
    versions = revs.select("doc_id", "version", "received_at")
    added = per.join(before, keys, "left_anti").withColumn("change", F.lit(1))
    removed = (before.join(per, keys, "left_anti").join(versions, ["doc_id", "version"],
                                                          "left_semi")
               .withColumn("change", F.lit(-1)))
    changes = added.unionByName(removed)
    return (changes.groupBy("subject", "doc_id", "version")
            .agg(F.sum((F.col("change") == 1).cast("long")).alias("n_added"),
                 F.sum((F.col("change") == -1).cast("long")).alias("n_removed"))
            .join(versions, ["doc_id", "version"])
            .select("subject", "doc_id", "version", "received_at", "n_added", "n_removed"))
