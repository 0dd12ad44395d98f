"""Folders of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """``(path, text, modified)`` of the files at any depth below ``folder`` whose name matches.

    Texts are kept exactly, byte-order marks and line ends included.  A file that is not valid
    UTF-8 gives a NULL text.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(folder))
    return files.select("path", F.try_validate_utf8(F.col("content").cast("string")).alias("text"),
                        F.col("modificationTime").alias("modified"))
