"""Documents as a stream: every micro-batch is one load of the document graph store.

The stream's checkpoint records which micro-batches completed; a restarted query replays the
last unfinished one with the same id and the same rows, and the store's loads are idempotent,
so the final graph equals the batch graph of the latest revisions whatever the order and the
split of the arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomgraph.plans.documents import DocumentMapping
from loomgraph.streaming.sources import as_stream_path
from loomgraph.plans.store import DocumentGraphStore

TEI_DOCS = "doc_id string, xml string, received_at timestamp, batch_date string"


def start_document_stream(spark: SparkSession, source: str, mapping: DocumentMapping,
                          state_dir: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Start ingesting the Parquet files at ``source``; returns the streaming query."""
    store = DocumentGraphStore(spark, f"{state_dir}/store", mapping)
    reader = spark.readStream.schema(TEI_DOCS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(as_stream_path(source))

    def load(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, f"{batch_id:012d}")

    writer = (stream.writeStream.foreachBatch(load)
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_documents_to_graph(spark: SparkSession, source: str, mapping: DocumentMapping,
                              state_dir: str, max_files_per_trigger: int | None = None
                              ) -> DataFrame:
    """Run the stream over everything available, then return the current graph."""
    query = start_document_stream(spark, source, mapping, state_dir, max_files_per_trigger)
    query.awaitTermination()
    return DocumentGraphStore(spark, f"{state_dir}/store", mapping).graph()
