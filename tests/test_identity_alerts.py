"""Alerts of the live watch for conflicting identities.  All documents and facts are made up for the test."""

from pyspark.sql import functions as F

from fixtures import KB, SAMPLE_XML, WD
from helpers import mapping, rows

from loomgraph.session import fresh_path
from loomgraph.sources.tables import read_table
from loomgraph.streaming.conflicts import ConflictWatch, start_conflict_watch

MIRA = KB + "mira-holt"
OTHER = SAMPLE_XML.replace("Q901", "Q911")


def deliveries(spark, *items):
    return spark.createDataFrame([(d, xml, day, day) for d, xml, day in items],
                                 "doc_id string, xml string, received_at string, batch_date string").withColumn(
        "received_at", F.to_timestamp("received_at"))


def facts(spark, *items):
    return spark.createDataFrame([("f.csv", i, "Mira Holt", "has identifier", item) for i, item in enumerate(items)],
                                 "source_file string, line_no int, subject string, predicate string, object string"
                                 ).withColumn("loaded_at", F.lit("2025-01-01").cast("timestamp"))


def new_watch(spark, vocab_dir, root):
    return ConflictWatch(spark, root, mapping(spark, vocab_dir), read_table(spark, vocab_dir, "phrase_vocab"),
                         read_table(spark, vocab_dir, "class_vocab"))


def items(*numbers):
    return (MIRA, len(numbers), [WD + n for n in numbers])


def test_alerts_are_raised_updated_and_withdrawn(spark, vocab_dir):
    watch = new_watch(spark, vocab_dir, fresh_path(spark, "watch-test"))
    docs = deliveries(spark, ("a", SAMPLE_XML, "2025-01-01"))
    no_docs, no_facts = docs.limit(0), facts(spark, "x").limit(0)
    log = lambda: [tuple(r) for r in watch.alert_log().orderBy("batch", "subject").collect()]
    watch.apply(docs, no_facts, 0)
    assert log() == []
    second = (no_docs, facts(spark, "Q905", "Q905"))
    watch.apply(*second, 1)
    watch.apply(*second, 1)  # the same batch again, as after a stop
    watch.apply(*second, 2)  # the same facts delivered again
    assert log() == [(*items("Q901", "Q905"), 1)]
    watch.apply(deliveries(spark, ("b", OTHER, "2025-02-01")), no_facts, 3)
    watch.apply(deliveries(spark, ("b", "<late", "2025-01-15")), no_facts, 4)
    assert log()[1:] == [(*items("Q901", "Q905", "Q911"), 3)]
    calm = SAMPLE_XML.replace("Q901", "Q905")
    watch.apply(deliveries(spark, ("a", calm, "2025-03-01"), ("b", "<broken", "2025-03-01")), no_facts, 5)
    assert log()[2:] == [(*items("Q905"), 5)] and watch.alerts().isEmpty()


def test_a_restarted_watch_goes_on(spark, vocab_dir):
    root = fresh_path(spark, "watch-test")
    docs, lines = f"{root}/in/docs", f"{root}/in/facts"
    deliveries(spark, ("a", SAMPLE_XML, "2025-01-01")).write.parquet(docs)
    facts(spark, "Q901").write.parquet(lines)
    for later in (deliveries(spark, ("b", OTHER, "2025-02-01")), None):
        watch = new_watch(spark, vocab_dir, f"{root}/state")
        start_conflict_watch(watch, docs, lines, max_files_per_trigger=1).awaitTermination()
        if later is not None:
            assert watch.alerts().isEmpty()
            later.write.mode("append").parquet(docs)
    assert rows(watch.alerts()) == [items("Q901", "Q911")]
