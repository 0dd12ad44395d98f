"""Batch upserts and streams end equal to the batch graph of the latest revisions."""

import os

from pyspark.sql import functions as F

from fixtures import SAMPLE_XML
from helpers import mapping, rows, triples

from loomgraph.operators import facts as FX
from loomgraph.plans import queries
from loomgraph.plans.documents import DocumentMapping, current_nodes, document_graph, document_triples
from loomgraph.plans.store import DocumentGraphStore
from loomgraph.session import fresh_path
from loomgraph.sources.tables import read_table
from loomgraph.sources.xml import latest_revisions
from loomgraph.streaming.documents import start_document_stream
from loomgraph.streaming.facts import start_fact_streams

DOCS = "doc_id string, xml string, received_at timestamp, batch_date string"


def deliveries(spark, items):
    return (spark.createDataFrame(items, "doc_id string, xml string, received_at string, "
                                         "batch_date string")
            .withColumn("received_at", F.to_timestamp("received_at")))


def test_store_upserts(spark, vocab_dir):
    import fixtures
    m = mapping(spark, vocab_dir, fixtures.REGISTRY, fixtures.ASSERTIONS)
    newer = SAMPLE_XML.replace("Mira Holt</persName>", "Mira Holt-Vane</persName>")
    store = DocumentGraphStore(spark, fresh_path(spark, "store-test"), m)
    store.apply(deliveries(spark, [("d", SAMPLE_XML, "2025-01-01 00:00:00", "2025-01-01")]), "1")
    before = triples(store.graph())
    assert before == fixtures.SAMPLE_GRAPH
    store.apply(deliveries(spark, [("d", newer, "2025-02-01 00:00:00", "2025-02-01")]), "2")
    after = triples(store.graph())
    assert ("http://example.org/kb/mira-holt", "http://xmlns.com/foaf/0.1/name",
            "Mira Holt-Vane", "literal", "") in after
    # An older revision that arrives late, and an exact redelivery, change nothing.
    assert store.apply(deliveries(spark, [("d", SAMPLE_XML, "2025-01-01 00:00:00", "2025-03-01"),
                                          ("d", newer, "2025-02-01 00:00:00", "2025-03-01")]), "3") == 0
    assert triples(store.graph()) == after
    # Rerunning a load gives the same state.
    store.apply(deliveries(spark, [("d", newer, "2025-02-01 00:00:00", "2025-02-01")]), "2")
    assert triples(store.graph()) == after
    # Compaction changes no result, leaves one load, and later loads go on from it.
    assert store.compact() == [] and triples(store.graph()) == after
    assert len(os.listdir(store.root.removeprefix("file:") + "/revisions")) == 1
    assert store.apply(deliveries(spark, [("d", SAMPLE_XML, "2025-01-01 00:00:00", "2025-03-02")]), "3b") == 0
    # Of two texts with one time the greater one counts, whichever comes first.
    tied = newer.replace("Holt-Vane", "Holt-Aster")
    store.apply(deliveries(spark, [("d", tied, "2025-02-01 00:00:00", "2025-03-03")]), "3c")
    assert triples(store.graph()) == after
    # A newer unparsable revision removes the document's triples and is quarantined.
    store.apply(deliveries(spark, [("d", "<broken", "2025-04-01 00:00:00", "2025-04-01")]), "4")
    assert triples(store.graph()) == set()
    assert [r["reason"] for r in store.quarantine().collect()] == ["malformed"]


def test_compacted_store_holds_the_current_revisions(spark, sf0001):
    m = DocumentMapping.load(spark, sf0001)
    counts = dict(document_triples(current_nodes(spark, sf0001, keep_text_rows=False), m)
                  .groupBy("doc_id").count().collect())
    latest = latest_revisions(read_table(spark, sf0001, "tei_docs")).collect()
    got = {tuple(r) for r in queries.compact_document_store(spark, sf0001).collect()}
    assert got == {(r["doc_id"], r["received_at"], counts.get(r["doc_id"], 0)) for r in latest}


def test_loads_taken_over_together_equal_single_loads(spark, vocab_dir):
    texts = [SAMPLE_XML.replace("Mira Holt<", f"Mira Holt {name}<") for name in "ABCD"]
    history = [("d", texts[1], "2025-01-02 00:00:00", "1"), ("d", texts[0], "2025-01-01 00:00:00", "2"),
               ("d", texts[1], "2025-01-02 00:00:00", "3"), ("d", texts[2], "2025-01-02 00:00:00", "4"),
               ("e", None, "2025-01-01 00:00:00", "4"), ("d", texts[3], "2025-01-03 00:00:00", "5"),
               ("d", "<broken", "2025-01-02 12:00:00", "5"), ("d", texts[0], "2025-01-01 00:00:00", "6")]
    m, stores = mapping(spark, vocab_dir), []
    for together in (True, False):
        store = DocumentGraphStore(spark, fresh_path(spark, "store-test"), m)
        store.apply(deliveries(spark, [("f", SAMPLE_XML, "2025-01-01 00:00:00", "0")]), "0")
        if together:
            store.apply_in_order(deliveries(spark, history), "batch_date")
        else:
            for date in "123456":
                store.apply(deliveries(spark, [h for h in history if h[3] == date]), date)
        stores.append(store)
    state = lambda s: (rows(s.contents()), rows(s.document_triples()), rows(s.quarantine()), rows(s.applied_loads()))
    assert state(stores[0]) == state(stores[1])
    before = triples(stores[0].graph())
    assert stores[0].compact() == [] and triples(stores[0].graph()) == before


def _split_into_files(df, folder, parts, seed):
    chunks = df.randomSplit([1.0] * parts, seed)
    for chunk in chunks[::-1]:
        chunk.write.mode("append").parquet(folder)
    return chunks


def test_document_stream_equals_batch_graph(spark, sf001):
    m = DocumentMapping.load(spark, sf001)
    expected = triples(document_graph(current_nodes(spark, sf001, keep_text_rows=False), m))
    docs = read_table(spark, sf001, "tei_docs")
    folder = fresh_path(spark, "stream-source")
    state = fresh_path(spark, "stream-state")
    first, second = docs.randomSplit([1.0, 1.0], 7)
    _split_into_files(first, folder, 3, 1)
    q = start_document_stream(spark, folder, m, state, max_files_per_trigger=1)
    q.awaitTermination()
    # More files arrive; the restarted query resumes from its checkpoint.
    again = spark.createDataFrame(first.orderBy("doc_id", "received_at").limit(5).collect(),
                                  docs.schema)
    _split_into_files(second.unionByName(again), folder, 2, 2)
    q = start_document_stream(spark, folder, m, state, max_files_per_trigger=1)
    q.awaitTermination()
    store = DocumentGraphStore(spark, f"{state}/store", m)
    assert triples(store.graph()) == expected


def test_fact_stream_equals_batch_graph(spark, sf001):
    fr = read_table(spark, sf001, "fact_rows")
    pv, cv = read_table(spark, sf001, "phrase_vocab"), read_table(spark, sf001, "class_vocab")
    expected = triples(FX.facts_to_graph(fr, pv, cv))
    folder = fresh_path(spark, "fact-source")
    state = fresh_path(spark, "fact-state")
    a, b = fr.randomSplit([1.0, 1.0], 3)
    _split_into_files(a, folder, 2, 4)
    for q in start_fact_streams(spark, folder, pv, cv, state, max_files_per_trigger=1):
        q.awaitTermination()
    repeats = spark.createDataFrame(a.orderBy("source_file", "line_no").limit(50).collect(),
                                    fr.schema)
    _split_into_files(b.unionByName(repeats), folder, 2, 5)
    for q in start_fact_streams(spark, folder, pv, cv, state, max_files_per_trigger=1):
        q.awaitTermination()
    graph = spark.read.parquet(f"{state}/graph")
    assert graph.count() == len(expected)
    assert triples(graph) == expected
    n_rejected = FX.rejected_facts(fr, pv, cv).count()
    assert spark.read.parquet(f"{state}/quarantine").count() == n_rejected + FX.rejected_facts(
        repeats, pv, cv).count()
