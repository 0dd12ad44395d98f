"""Turn the ``documents`` table into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the stage before it
kept.  Between stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomgraph.llm import exact_dedup, packing, quality, secrets, simhash
from loomgraph.llm.queries import dictionary_words, tokenizer_file
from loomgraph.session import stage
from loomgraph.sources.tables import read_table


def set_aside(docs: DataFrame, *added: str) -> tuple[DataFrame, list]:
    """``docs`` with columns named like those that an operator adds renamed, and how to restore them."""
    names = {c: f"_input_{c}" if c.lower() in added else c for c in docs.columns}
    return docs.withColumnsRenamed(names), [F.col(f"`{new}`").alias(old) for old, new in names.items()]


def accept_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train_quality(docs, read_table(spark, data_dir, "labels"))
    renamed, restored = set_aside(docs, "defect", "accepted")
    return quality.judge_quality(renamed, model).filter("accepted").select(restored)


def number_rows(docs: DataFrame) -> DataFrame:
    """The documents with a number ``_row`` each, which tells rows apart that share an id or have none."""
    return stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def by_row(numbered: DataFrame) -> DataFrame:
    """Numbered documents whose ``doc_id`` holds the row number too, as a tie-break within equal ids."""
    return numbered.select(F.struct("doc_id", "_row").alias("doc_id"), "text")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    numbered = number_rows(docs)
    dropped = exact_dedup.exact_duplicates(by_row(numbered)).filter("NOT kept").select("doc_id._row")
    return numbered.join(dropped, "_row", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    numbered = number_rows(docs)
    dropped = (simhash.near_duplicates(by_row(numbered)).filter("doc_id._row != component_id._row")
               .select("doc_id._row"))
    return numbered.join(dropped, "_row", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    renamed, restored = set_aside(docs, "findings", "redacted")
    return (secrets.scan_secrets(renamed, dictionary_words())
            .withColumn("n_chars", F.when(F.col("text") == F.col("redacted"), F.col("n_chars"))
                        .otherwise(F.char_length("redacted").cast(docs.schema["n_chars"].dataType)))
            .withColumn("text", F.col("redacted")).select(restored))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the token ids of the documents into sequences of 4,096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [("quality", accept_quality), ("exact copies", drop_copies), ("near copies", drop_near_copies),
          ("secrets", mask_secrets), ("packing", pack_sequences)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
