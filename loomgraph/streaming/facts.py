"""Fact rows as a stream.

Every row maps to a triple or a rejection on its own, so the stream is stateless except for
one de-duplication of triples (its state is the graph itself; no watermark, so late rows
always count).  Both outputs use the file sink, whose log gives exactly-once appends across
restarts from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomgraph.model import TRIPLE_COLUMNS
from loomgraph.operators.facts import map_facts
from loomgraph.streaming.sources import as_stream_path

FACT_ROWS = ("source_file string, line_no int, subject string, predicate string, "
             "object string, loaded_at timestamp")


def start_fact_streams(spark: SparkSession, source: str, phrase_vocab: DataFrame,
                       class_vocab: DataFrame, state_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the graph and quarantine streams; returns both streaming queries."""
    reader = spark.readStream.schema(FACT_ROWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    mapped = map_facts(reader.parquet(as_stream_path(source)), phrase_vocab, class_vocab)
    triples = (mapped.filter(F.col("reason").isNull())
               .select(*[F.col("t_" + c).alias(c) for c in TRIPLE_COLUMNS])
               .dropDuplicates(list(TRIPLE_COLUMNS)))
    rejects = (mapped.filter(F.col("reason").isNotNull())
               .select("source_file", "line_no", "subject", "predicate", "object", "reason"))
    queries = []
    for df, name in ((triples, "graph"), (rejects, "quarantine")):
        w = (df.writeStream.format("parquet").outputMode("append")
             .option("path", f"{state_dir}/{name}")
             .option("checkpointLocation", f"{state_dir}/checkpoint-{name}"))
        w = w.trigger(availableNow=True) if available_now else w
        queries.append(w.start())
    return queries


def stream_facts_to_graph(spark: SparkSession, source: str, phrase_vocab: DataFrame,
                          class_vocab: DataFrame, state_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run both streams over everything available, then return the fact graph."""
    for q in start_fact_streams(spark, source, phrase_vocab, class_vocab, state_dir,
                                max_files_per_trigger):
        q.awaitTermination()
    return spark.read.parquet(f"{state_dir}/graph").select(*TRIPLE_COLUMNS).distinct()
