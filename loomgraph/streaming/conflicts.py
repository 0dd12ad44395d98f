"""Alerts for entities that arriving documents and fact rows link to more than one Wikidata item.

Both tables are read by one stream.  A micro-batch looks again only at the entities that its fact rows or
its documents (in any revision) link to an item, and appends to the log of alerts what changed for them: a
first alert, further or fewer items, or none left.  Every batch writes its own partitions, by overwrite, so
a batch that is replayed after a stop neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomgraph.model import OWL_SAME_AS, WIKIDATA_ENTITY
from loomgraph.operators.facts import map_facts
from loomgraph.plans.documents import DocumentMapping
from loomgraph.plans.store import DocumentGraphStore
from loomgraph.session import folder_exists, stage, temporary_stages
from loomgraph.streaming.documents import TEI_DOCS
from loomgraph.streaming.facts import FACT_ROWS
from loomgraph.streaming.sources import as_stream_path

LINKS = "subject string, item string"
ALERTS = "subject string, n_items bigint, items array<string>"


def item_links(triples: DataFrame) -> DataFrame:
    """``subject, item`` of the triples that link an entity to a Wikidata item."""
    return (triples.filter((F.col("predicate") == OWL_SAME_AS) & F.col("object").startswith(WIKIDATA_ENTITY))
            .select("subject", F.col("object").alias("item")))


class ConflictWatch:
    """Alerts and what they rest on, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str, mapping: DocumentMapping, phrase_vocab: DataFrame,
                 class_vocab: DataFrame):
        self.spark, self.root = spark, root.rstrip("/")
        self.documents = DocumentGraphStore(spark, f"{self.root}/documents", mapping)
        self.vocabularies = phrase_vocab, class_vocab

    def _log(self, name: str, schema: str) -> DataFrame:
        path, schema = f"{self.root}/{name}", f"{schema}, batch bigint"
        if not folder_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def alert_log(self) -> DataFrame:
        """``subject, n_items, items, batch``: what each batch changed; fewer than two items end an alert."""
        return self._log("alerts", ALERTS)

    def alerts(self, before: int | None = None) -> DataFrame:
        """``subject, n_items, items`` of the alerts in force, now or before a batch."""
        log = self.alert_log() if before is None else self.alert_log().filter(F.col("batch") < before)
        return (log.groupBy("subject").agg(F.max(F.struct("batch", "n_items", "items")).alias("last"))
                .select("subject", "last.n_items", "last.items").filter("n_items > 1"))

    @temporary_stages()
    def apply(self, docs: DataFrame, facts: DataFrame, batch: int) -> None:
        """Take in a batch of deliveries and fact rows and log the alerts that it changes."""
        load = f"{batch:012d}"
        mapped = map_facts(facts, *self.vocabularies).filter("reason IS NULL")
        links = item_links(mapped.select(F.col("t_subject").alias("subject"), F.col("t_predicate").alias("predicate"),
                                         F.col("t_object").alias("object"))).distinct()
        links.write.mode("overwrite").parquet(f"{self.root}/links/batch={batch}")
        if not docs.isEmpty():
            self.documents.apply(docs, load)
        known = self._log("links", LINKS)
        touched = stage(known.filter(F.col("batch") == batch).select("subject")
                        .unionByName(item_links(self.documents.triples_of_load(load)).select("subject"))
                        .distinct(), "touched-entities")
        found = item_links(self.documents.document_triples()).unionByName(known.select("subject", "item"))
        items = (found.join(touched, "subject", "left_semi").distinct().groupBy("subject")
                 .agg(F.count(F.lit(1)).alias("n_items"), F.array_sort(F.collect_list("item")).alias("items")))
        before = self.alerts(before=batch).select("subject", F.col("items").alias("old"))
        now = touched.join(items, "subject", "left").join(before, "subject", "left")
        conflict = F.coalesce(F.col("n_items") > 1, F.lit(False))
        changed = F.when(conflict, ~F.col("items").eqNullSafe(F.col("old"))).otherwise(F.col("old").isNotNull())
        (now.filter(changed).select("subject", F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
                                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
         .write.mode("overwrite").parquet(f"{self.root}/alerts/batch={batch}"))


def start_conflict_watch(watch: ConflictWatch, documents: str, facts: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start watching the Parquet files at ``documents`` and ``facts``; returns the streaming query."""
    def rows(source: str, schema: str, name: str) -> DataFrame:
        reader = watch.spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(as_stream_path(source)).select(F.struct("*").alias(name))

    both = rows(documents, TEI_DOCS, "doc").unionByName(rows(facts, FACT_ROWS, "fact"), allowMissingColumns=True)

    def load(batch: DataFrame, number: int) -> None:
        part = lambda name: batch.filter(F.col(name).isNotNull()).select(f"{name}.*")
        watch.apply(part("doc"), part("fact"), number)

    writer = both.writeStream.foreachBatch(load).option("checkpointLocation", f"{watch.root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()
