"""Word and phrase search over document texts, answered from an index of word positions.

The index is two Parquet tables: the places of every word in every document, and the number of words
of every document.  The first is sorted by word, so Spark skips all files and row groups that hold
none of a search's words, and a very common word spreads over many files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def words_of(text: Column) -> Column:
    """The words of a text in lower case: runs of letters, marks and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def text_blocks(body: DataFrame, structure: DataFrame) -> DataFrame:
    """``doc_id, block, text``: the text between one start or end of a structural element and the next.

    ``body`` holds the nodes of the bodies, ``structure`` the elements (``doc_id, node_id``) that
    separate words.  Other elements do not: their text continues the one before.
    """
    marks = body.join(structure.select("doc_id", "node_id"), ["doc_id", "node_id"], "left_semi").select(
        "doc_id", F.explode(F.array(F.col("node_id"), F.col("end_id") + 1)).alias("at"),
        F.lit(None).cast("string").alias("text"))
    texts = body.filter("kind = 'text'").select("doc_id", F.col("node_id").alias("at"), "text")
    # Ends are placed at the next node, so at equal places marks come before texts.
    before = Window.partitionBy("doc_id").orderBy("at", F.col("text").isNotNull())
    mark = F.when(F.col("text").isNull(), F.col("at"))
    return (marks.unionByName(texts).withColumn("block", F.coalesce(F.last(mark, True).over(before), F.lit(-1)))
            .filter("text IS NOT NULL").groupBy("doc_id", "block")
            .agg(F.array_sort(F.collect_list(F.struct("at", "text"))).alias("runs"))
            .select("doc_id", "block", F.array_join(F.col("runs.text"), "").alias("text")))


class WordIndex:
    """An index below ``path``, written once with ``write`` and searched any number of times."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, documents: DataFrame, blocks: DataFrame) -> WordIndex:
        """Index ``blocks`` (``doc_id, block, text``) of ``documents`` (``doc_id``), which may have none.

        Places number the words of a document and leave one number free between blocks, so words
        follow each other in a phrase exactly if their places do.
        """
        found = blocks.select("doc_id", "block", words_of(F.col("text")).alias("words"))
        earlier = Window.partitionBy("doc_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        first = F.coalesce(F.sum(F.size("words") + 1).over(earlier), F.lit(0))
        (found.withColumn("first", first).select("doc_id", "first", F.posexplode("words").alias("i", "word"))
         .groupBy("word", "doc_id").agg(F.collect_list((F.col("first") + F.col("i")).cast("int")).alias("places"))
         .repartitionByRange("word", "doc_id").sortWithinPartitions("word", "doc_id")
         .write.parquet(f"{self.path}/places"))
        counts = (self.spark.read.parquet(f"{self.path}/places").groupBy("doc_id")
                  .agg(F.sum(F.size("places")).alias("n_words")))
        (documents.select("doc_id").distinct().join(counts, "doc_id", "left")
         .select("doc_id", F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"))
         .write.parquet(f"{self.path}/documents"))
        return self

    def search(self, terms: Iterable[str]) -> DataFrame:
        """``doc_id, n_hits, score`` of every document with at least one of the words or phrases.

        The score is BM25 with k1 = 1.2 and b = 0.75.  Terms that differ only in case or in the signs
        between their words are one term, and a term without a word is found nowhere.
        """
        asked = self.spark.createDataFrame([(t,) for t in terms], "term string")
        phrases = sorted({tuple(r[0]) for r in asked.select(words_of(F.col("term"))).collect() if r[0]})
        wanted = self.spark.createDataFrame(
            [(i, len(p), at, word) for i, p in enumerate(phrases) for at, word in enumerate(p)],
            "term int, length int, at int, word string")
        words = sorted({word for phrase in phrases for word in phrase})
        # Where a phrase would start for each of its words: it does where all of them agree.
        starts = F.transform("places", lambda place: place - F.col("at"))
        agreed = F.aggregate(F.slice("starts", 2, F.greatest(F.size("starts") - 1, F.lit(0))),
                             F.get("starts", F.lit(0)), F.array_intersect)
        hits = (self.spark.read.parquet(f"{self.path}/places").filter(F.col("word").isin(words))
                .join(F.broadcast(wanted), "word")
                .groupBy("term", "length", "doc_id").agg(F.collect_list(starts).alias("starts"))
                .filter(F.size("starts") == F.col("length"))
                .select("term", "doc_id", F.size(agreed).cast("long").alias("f")).filter("f > 0"))
        documents = self.spark.read.parquet(f"{self.path}/documents")
        total, mean = documents.agg(F.count(F.lit(1)), F.avg("n_words")).first()
        with_term = hits.groupBy("term").agg(F.count(F.lit(1)).alias("n"))  # one row per term
        n, f = F.col("n"), F.col("f")
        weight = F.log(1 + (F.lit(total) - n + 0.5) / (n + 0.5))
        length = F.col("n_words") / F.lit(mean or 1.0)
        return (hits.join(F.broadcast(with_term), "term").join(documents, "doc_id")
                .groupBy("doc_id").agg(F.sum("f").alias("n_hits"),
                                       F.sum(weight * 2.2 * f / (f + 0.3 + 0.9 * length)).alias("score")))
