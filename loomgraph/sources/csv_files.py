"""Uploaded CSV files, stored as text, to fact rows by header name.

Each file is parsed on its own with the standard library's CSV reader inside ``mapInArrow``:
comma separator, double-quote quoting with doubled quotes, quoted commas and line breaks,
LF or CRLF line ends, an optional byte-order mark and final newline.  The first non-empty
record is the header; later empty lines are skipped.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUIRED = ("object", "predicate", "subject")

PARSED = ("file_path string, row_no int, subject string, predicate string, object string, "
          "missing string")


def parse_csv_text(text: str) -> tuple[list[str] | None, list[tuple]]:
    """``(missing header names or None, [(row_no, subject, predicate, object), ...])``."""
    import csv
    import io

    csv.field_size_limit(sys.maxsize)
    text = text.removeprefix("\ufeff")
    # Only LF and CRLF end a line, but the reader also takes a lone CR for an end.  A character
    # that the text does not hold stands in for it meanwhile.
    stand_in = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in text)
    lines = io.StringIO(re.sub(r"\r(?!\n)", stand_in, text), newline="")
    records = ([v.replace(stand_in, "\r") for v in r] for r in csv.reader(lines, strict=False) if r)
    header = next(records, [])
    position = {name: i for i, name in enumerate(header)}
    missing = [n for n in REQUIRED if n not in position]
    if missing:
        return missing, []
    cols = [position["subject"], position["predicate"], position["object"]]
    out = []
    for row_no, record in enumerate(records, start=1):
        values = [record[c] if c < len(record) else None for c in cols]
        out.append((row_no, *values))
    return None, out


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(i, 1) for b in batches for i in range(b.num_rows)):  # one file's rows at a time
        paths = batch.column("file_path").to_pylist()
        texts = batch.column("csv_text").to_pylist()
        cols: list[list] = [[] for _ in range(6)]
        for path, text in zip(paths, texts):
            missing, rows = parse_csv_text(text or "")
            if missing:
                for c, v in zip(cols, (path, None, None, None, None, ",".join(sorted(missing)))):
                    c.append(v)
            for row in rows:
                for c, v in zip(cols, (path, *row, None)):
                    c.append(v)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cols[0], pa.string()), pa.array(cols[1], pa.int32()),
             pa.array(cols[2], pa.string()), pa.array(cols[3], pa.string()),
             pa.array(cols[4], pa.string()), pa.array(cols[5], pa.string())],
            names=["file_path", "row_no", "subject", "predicate", "object", "missing"])


def parse_fact_files(files: DataFrame) -> DataFrame:
    """Parsed records and header rejections of ``files(file_path, csv_text)``.

    A rejected file gives one row with ``missing`` set and ``row_no`` NULL.
    """
    from loomgraph.sources.workers import ship_package

    ship_package(files.sparkSession)
    return files.select("file_path", "csv_text").mapInArrow(_parse, PARSED)


def scan_csv_facts(parsed: DataFrame) -> DataFrame:
    """Fact rows: file_path, row_no, subject, predicate, object, fields unchanged."""
    return (parsed.filter(F.col("missing").isNull())
            .select("file_path", "row_no", "subject", "predicate", "object"))


def rejected_fact_files(parsed: DataFrame) -> DataFrame:
    """Files whose header lacks subject, predicate or object, with the absent names."""
    return parsed.filter(F.col("missing").isNotNull()).select("file_path", "missing")


def as_fact_rows(facts: DataFrame) -> DataFrame:
    """Scanned CSV records in the shape of the fact table (source_file, line_no, ...)."""
    return facts.select(F.col("file_path").alias("source_file"),
                        F.col("row_no").alias("line_no"), "subject", "predicate", "object")
