"""The operators applied to the ``documents`` table of a dataset folder.

Each function takes ``(spark, data_dir)``.  Tokenizer files come from the folder named by the
environment variable ``TOKENIZER_DIR``; only the Spark driver reads them.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomgraph.llm import (byte_bpe, exact_dedup, filter_audit, fragment_bpe, language, packing,
                           periodic_runs, quality, secrets, sharding, simhash, token_store, winnowing)
from loomgraph.session import fresh_path
from loomgraph.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """Content of a file in the tokenizer folder."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def dictionary_words() -> frozenset[str]:
    """Whole words of four letters or more in a public word-piece vocabulary."""
    vocabulary = json.loads(tokenizer_file("word_bpe_49k.json"))["model"]["vocab"]
    words = (t.removesuffix("</w>") for t in vocabulary if t.endswith("</w>"))
    return frozenset(w for w in words if len(w) > 3 and w.isascii() and w.isalpha())


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winnowed fingerprints of all documents, of their edited texts, and how alike they are."""
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return winnowing.edited_fingerprints(read_table(spark, data_dir, "documents"), groups)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, copies together."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect probability of every document, and whether it is accepted for training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.judge_quality(docs, model).select("doc_id", "defect", "accepted")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read the files back and describe what they hold."""
    path = fresh_path(spark, "token-store")
    token_store.write_tokens(read_table(spark, data_dir, "documents"), path,
                             tokenizer_file("word_bpe_49k.json"))
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = language.train_network(docs, ~held_out)
    return (language.identify_languages(docs, network)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret candidate of the documents with its place, score and verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return (secrets.scan_secrets(docs, dictionary_words()).select("doc_id", F.explode("findings").alias("f"))
            .select("doc_id", "f.start", "f.length", "f.score", "f.secret"))


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as digests."""
    coded = byte_bpe.encode_documents(read_table(spark, data_dir, "documents"),
                                      tokenizer_file("byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, one row per piece."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"),
                                    tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays, and how many copies there are."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove from each source, in every order they could run in."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-piece ids of every document and the text they decode to, as digests."""
    coded = fragment_bpe.encode_documents(read_table(spark, data_dir, "documents"),
                                          tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeating_passages(docs: DataFrame) -> DataFrame:
    """The runs of repeating words in every text: their number, the one with most repeats, and digests
    of all runs and of the text without the repeats."""
    found = periodic_runs.periodic_runs(docs)
    run = F.struct(*(F.col("runs")[0][name].alias(name) for name in ("start", "length", "period")))
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.aggregate("runs", run, lambda held, r: F.when(more(r, held), r).otherwise(held))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return (found.withColumn("best", F.when(F.size("runs") > 0, best)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))
