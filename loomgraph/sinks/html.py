"""One UTF-8 HTML page per document."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote, unquote, urlparse

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loomgraph.sources.workers import ship_package

_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of rows without a value


def _local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as a folder of the local (or mounted) file system; None if it lies elsewhere."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = urlparse(folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder).toUri().toString())
    return unquote(uri.path) if uri.scheme == "file" else None


def _save_pages(rows: Iterator[Row], folder: str) -> None:
    """Write rows sorted by doc_id.  A file appears under its name only when it is whole."""
    for doc_id, pages in groupby(rows, key=lambda row: row.doc_id):
        draft = os.path.join(folder, f".{uuid.uuid4().hex}")
        with open(draft, "w", encoding="utf-8", newline="") as file:
            file.writelines(f"{page.html or ''}\n" for page in pages)
        os.replace(draft, os.path.join(folder, f"doc_id={quote(doc_id, safe='') or _NO_VALUE}.html"))


def write_html(pages: DataFrame, path: str) -> None:
    """Write each page's ``html`` as its own file below ``path``, replacing earlier output.

    Pages are clustered by doc_id, so each document has exactly one file.  On a local file system
    Hadoop starts a process for every new file to set its permissions, and a folder for each page
    takes long to list, so there the tasks write the files themselves, all into one folder.
    """
    spark, folder = pages.sparkSession, _local_folder(pages.sparkSession, path)
    pages = pages.select("doc_id", "html")
    if folder is None:
        (pages.repartition("doc_id").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("doc_id").text(path))
        return
    ship_package(spark)
    spark.createDataFrame([], "value string").write.mode("overwrite").text(path)
    (pages.withColumn("doc_id", F.coalesce("doc_id", F.lit(""))).repartition("doc_id")
     .sortWithinPartitions("doc_id").foreachPartition(lambda rows: _save_pages(rows, folder)))


def read_html(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, html)`` read back from ``write_html`` output.

    Each page ends with one line feed, which is removed again here.
    """
    def decoded(name: Column) -> Column:
        return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))

    # The name is encoded once in the file system and once more in the path that Spark gives.
    name = F.regexp_extract(F.input_file_name(), r"/doc_id=([^/]*?)(?:\.html|/[^/]*)$", 1)
    pages = (spark.read.schema("value string").option("recursiveFileLookup", "true").text(path, wholetext=True)
             .select(decoded(decoded(name)).alias("doc_id"), F.regexp_replace("value", r"\n\z", "").alias("html")))
    # The empty file that marks a finished write or an empty output holds no page.
    return pages.filter("doc_id != ''").withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_VALUE)))
