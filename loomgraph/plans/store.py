"""A document graph that takes loads of new deliveries and stays equal to the graph of the
latest revision of every document.

The store keeps logs, each partitioned by load id, in its own folder:

* ``revisions``: the deliveries that were newer than all known ones in that load;
* ``triples``: the graph of each such delivery on its own (doc_id plus the triple);
* ``quarantine``: the load's deliveries that cannot be processed, with the reason;
* ``applied``: one row per completed load, written last.

A load compares each delivery with the current revision from other loads and keeps only
newer ones, so an older revision arriving late, or an exact redelivery, changes nothing.
Only the load's own partitions are written, by overwrite, and a load counts once its
``applied`` row exists: rerunning a load, or resuming after a stop mid-load, gives the same
state.  A load id stands for one set of deliveries.  The current graph takes, per document,
the triples of its latest revision, whatever order the loads came in.

Writes are proportional to the load.  Revisions are compared by time and digest; texts are read
again only where one document has different texts with the same time.  ``compact`` replaces all
loads by one that holds the current revisions alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomgraph.model import TRIPLE_COLUMNS
from loomgraph.plans.documents import DocumentMapping, document_triples, shred_documents
from loomgraph.session import folder_exists, remove_folder, stage, temporary_stages
from loomgraph.sources.xml import latest_revisions, quarantine_documents

REVISIONS = ("doc_id string, received_at timestamp, digest string, xml string, "
             "batch_date string, load string")
TRIPLES = ("doc_id string, subject string, predicate string, object string, "
           "object_kind string, datatype string, load string")
APPLIED = "n_current bigint, replaces array<string>, load string"
QUARANTINE = "doc_id string, received_at timestamp, reason string, load string"
LOGS = ("quarantine", "triples", "revisions", "applied")
UNIT = "\x1f"  # stands between load and document where one job maps the revisions of many loads


class DocumentGraphStore:
    """Per-document triples under ``root``, upserted one load at a time."""

    def __init__(self, spark: SparkSession, root: str, mapping: DocumentMapping):
        self.spark = spark
        self.root = root.rstrip("/")
        self.mapping = mapping
        self._made: set[str] = set()  # folders that did not exist before this object wrote them

    def _log(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        try:
            return (self.spark.read.schema(schema).option("basePath", path)
                    .parquet(f"{path}/load=*"))
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    def _write(self, df: DataFrame, log: str, load: str) -> None:
        path = f"{self.root}/{log}/load={load}"
        if not folder_exists(self.spark, path):
            self._made.add(path)
        df.write.mode("overwrite").parquet(path)

    def _finish(self, load: str, replaces: list[str]) -> int:
        n = self.spark.read.parquet(f"{self.root}/revisions/load={load}").count()
        self._write(self.spark.createDataFrame([(n, replaces)], "n_current bigint, replaces array<string>"),
                    "applied", load)
        return n

    def applied_loads(self) -> DataFrame:
        """Load ids whose writes are complete and that no compaction has replaced."""
        done = self._log("applied", APPLIED)
        replaced = done.select(F.explode("replaces").alias("load"))
        return done.select("load").distinct().join(replaced, "load", "left_anti")

    def current_revisions(self, apart_from: str | DataFrame | None = None) -> DataFrame:
        """``doc_id, received_at, digest, load`` of the current revision of every document.

        ``apart_from`` names a load to leave out, or holds several in its column ``load``.
        """
        revs = self._log("revisions", REVISIONS).join(self.applied_loads(), "load", "left_semi")
        if isinstance(apart_from, DataFrame):
            revs = revs.join(apart_from, "load", "left_anti")
        elif apart_from is not None:
            revs = revs.filter(F.col("load") != apart_from)
        time, text = ["doc_id", "received_at"], F.struct("digest", "load")
        last = stage(revs.groupBy(*time).agg(F.min(text).alias("low"), F.max(text).alias("high"))
                     .groupBy("doc_id").agg(F.max(F.struct("received_at", "low", "high")).alias("last"))
                     .select("doc_id", "last.*"), "latest-revisions")
        tied = last.filter("low.digest != high.digest").select(*time)
        found = last.filter("low.digest = high.digest").select(*time, "high.*")
        if tied.isEmpty():
            return found
        rivals = revs.join(tied, time, "left_semi")
        loads = [r["load"] for r in rivals.select("load").distinct().collect()]
        best = (rivals.filter(F.col("load").isin(loads)).groupBy(*time)
                .agg(F.max(F.struct("xml", "digest", "load")).alias("best")))
        return found.unionByName(best.select(*time, "best.digest", "best.load"))

    @temporary_stages()
    def apply(self, deliveries: DataFrame, load: str) -> int:
        """Upsert ``deliveries`` (rows shaped like tei_docs) as load ``load``.

        Returns the number of deliveries kept as new revisions.
        """
        digest = F.when(F.col("xml").isNull(), "").otherwise(F.sha2("xml", 256))
        found = latest_revisions(deliveries).drop("n_deliveries").withColumn("digest", digest)
        known = self.current_revisions(apart_from=load).select(
            "doc_id", F.struct("received_at", "digest").alias("known"))
        newer = (F.col("known").isNull() | (F.col("received_at") > F.col("known.received_at"))
                 | ((F.col("received_at") == F.col("known.received_at"))
                    & (F.col("digest") != F.col("known.digest"))))
        kept = stage(found.join(known, "doc_id", "left").filter(newer).drop("known"), "new-revisions")
        nodes = shred_documents(kept.select("doc_id", "xml").repartition("doc_id"), keep_text_rows=False)
        self._write(quarantine_documents(deliveries), "quarantine", load)
        self._write(document_triples(nodes, self.mapping), "triples", load)
        self._write(kept.select("doc_id", "received_at", "digest", "xml", "batch_date"), "revisions", load)
        return self._finish(load, [])

    @temporary_stages()
    def apply_in_order(self, deliveries: DataFrame, load: str) -> None:
        """Apply one load for every value of the column ``load``, in their order, in a single job.

        The store then holds the loads that ``apply`` would have left one after another: of every
        document, the revisions that were newer than all before them.  Meant for taking over a history of
        deliveries, where many loads are small.  The loads must be new to the store, or all of
        them are repeated together after a stop.
        """
        unit = F.concat(F.col(load).cast("string"), F.lit(UNIT), F.col("doc_id"))
        of_unit = {"load": F.substring_index("doc_id", UNIT, 1),
                   "doc_id": F.expr(f"substring(doc_id, instr(doc_id, '{UNIT}') + 1)")}
        units = deliveries.withColumn("doc_id", unit)
        found = stage(latest_revisions(units).drop("n_deliveries").withColumns(of_unit).withColumn(
            "digest", F.when(F.col("xml").isNull(), "").otherwise(F.sha2("xml", 256))), "delivered-revisions")
        loads = deliveries.select(F.col(load).cast("string").alias("load")).distinct()
        known = self.current_revisions(apart_from=loads).select(
            "doc_id", "received_at", "digest", F.lit("").alias("load"))
        earlier = F.max(F.struct("received_at", "digest")).over(
            Window.partitionBy("doc_id").orderBy("load").rowsBetween(Window.unboundedPreceding, -1))
        now, before = F.struct("received_at", "digest"), F.col("before")
        newer = before.isNull() | (F.col("received_at") >= before["received_at"]) & (now != before)
        times = (found.select("doc_id", "received_at", "digest", "load").unionByName(known)
                 .withColumn("before", earlier).filter((F.col("load") != "") & newer).select("doc_id", "load"))
        kept = stage(found.join(times, ["doc_id", "load"], "left_semi"), "new-revisions")
        texts = kept.select(F.concat("load", F.lit(UNIT), "doc_id").alias("doc_id"), "xml").repartition("doc_id")
        triples = document_triples(shred_documents(texts, keep_text_rows=False), self.mapping)
        counts = kept.groupBy("load").agg(F.count(F.lit(1)).alias("n_current"))
        applied = loads.join(counts, "load", "left").select(
            F.coalesce("n_current", F.lit(0)).cast("long").alias("n_current"),
            F.array().cast("array<string>").alias("replaces"), "load")
        paths = [f"{self.root}/{log}/load={r['load']}" for r in loads.collect() for log in LOGS]
        self._made.update(path for path in paths if not folder_exists(self.spark, path))
        for log, rows in (("quarantine", quarantine_documents(units).withColumns(of_unit)),
                          ("triples", triples.withColumns(of_unit)),
                          ("revisions", kept.select("doc_id", "received_at", "digest", "xml", "batch_date", "load")),
                          ("applied", applied)):
            (rows.repartition("load").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("load").parquet(f"{self.root}/{log}"))

    @temporary_stages()
    def compact(self) -> list[str]:
        """Replace all loads by one that holds only current revisions, their triples and problems.

        A stop midway leaves the earlier loads in force.  Replaced folders that this object made
        are removed; the others are returned, for the store's owner to delete.  DataFrames read
        from the store before must be read again.
        """
        loads = sorted(r["load"] for r in self.applied_loads().collect())  # one short id per load
        if not loads:
            return []
        load, current = f"compacted-{uuid.uuid4().hex}", stage(self.current_revisions(), "current-revisions")
        for log, schema, key in (("quarantine", QUARANTINE, "received_at"), ("triples", TRIPLES, "load"),
                                 ("revisions", REVISIONS, "load")):
            rows = self._log(log, schema).join(self.applied_loads(), "load", "left_semi")
            kept = rows.join(current, ["doc_id", key], "left_semi").drop("load")
            self._write(kept.distinct() if log == "quarantine" else kept, log, load)
        self._finish(load, loads)
        old = [f"{self.root}/{log}/load={x}" for log in LOGS for x in loads]
        for path in self._made.intersection(old):
            remove_folder(self.spark, path)
        left = [path for path in old if path not in self._made]
        self._made.difference_update(old)
        return left

    def document_triples(self) -> DataFrame:
        """``(doc_id, triple)`` of the current revision of every document."""
        return self._log("triples", TRIPLES).join(
            self.current_revisions(), ["doc_id", "load"], "left_semi").drop("load")

    def triples_of_load(self, load: str) -> DataFrame:
        """Triples of the documents that a load gave a new revision, those of older revisions included."""
        renewed = self._log("revisions", REVISIONS).filter(F.col("load") == load).select("doc_id").distinct()
        return self._log("triples", TRIPLES).join(renewed, "doc_id", "left_semi")

    def contents(self) -> DataFrame:
        """``doc_id, received_at, n_triples`` of the current revision of every document."""
        current = self.current_revisions()
        counts = (self._log("triples", TRIPLES).join(current, ["doc_id", "load"], "left_semi")
                  .groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")))
        return current.join(counts, "doc_id", "left").select(
            "doc_id", "received_at", F.coalesce("n", F.lit(0)).cast("long").alias("n_triples"))

    def graph(self) -> DataFrame:
        """The current document graph: distinct triples."""
        return self.document_triples().select(*TRIPLE_COLUMNS).distinct()

    def quarantine(self) -> DataFrame:
        """Deliveries that could not be processed, with their load."""
        return self._log("quarantine", QUARANTINE).join(self.applied_loads(), "load", "left_semi")
