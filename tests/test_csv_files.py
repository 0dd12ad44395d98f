"""CSV files stored as text: reading by header name."""

from helpers import rows
from loomgraph.sources.csv_files import (parse_csv_text, parse_fact_files, rejected_fact_files,
                                         scan_csv_facts)


def test_header_order_extra_columns_quotes_and_line_ends():
    text = ('\ufeffobject,note,subject,predicate\r\n"a, ""b""\nc",x,S1,has title\r\n\r\n'
            'o2,,S2,p2,extra\nlast,n')
    missing, records = parse_csv_text(text)
    assert missing is None
    assert records == [(1, "S1", "has title", 'a, "b"\nc'), (2, "S2", "p2", "o2"),
                       (3, None, None, "last")]


def test_missing_and_capitalised_headers():
    assert parse_csv_text("Subject,predicate\na,b\n")[0] == ["object", "subject"]
    assert parse_csv_text("")[0] == ["object", "predicate", "subject"]


def test_as_dataframe(spark):
    files = spark.createDataFrame(
        [("good.csv", "subject,predicate,object\na,b,c\n"),
         ("bad.csv", "Subject,Predicate,object\na,b,c\n")], "file_path string, csv_text string")
    parsed = parse_fact_files(files)
    assert rows(scan_csv_facts(parsed)) == [("good.csv", 1, "a", "b", "c")]
    assert rows(rejected_fact_files(parsed)) == [("bad.csv", "predicate,subject")]


def test_same_content_any_layout(spark):
    a = "subject,predicate,object\nx,has title,y\n"
    b = "\ufeffobject,subject,predicate,more\r\ny,x,has title,1"
    files = spark.createDataFrame([("a", a), ("b", b)], "file_path string, csv_text string")
    got = rows(scan_csv_facts(parse_fact_files(files)).drop("file_path"))
    assert got == [(1, "x", "has title", "y"), (1, "x", "has title", "y")]


def test_real_files_match_the_csv_module(spark, data_root):
    import csv
    import io

    import pyarrow.parquet as pq

    from loomgraph.plans import queries

    folder = f"{data_root}/sf0.1"
    want = []
    for f in pq.read_table(f"{folder}/fact_files.parquet").to_pylist():
        text = f["csv_text"][1:] if f["csv_text"].startswith("\ufeff") else f["csv_text"]
        records = list(csv.reader(io.StringIO(text, newline="")))
        header = records[0] if records else []
        if not {"subject", "predicate", "object"} <= set(header):
            continue
        cols = [header.index(c) for c in ("subject", "predicate", "object")]
        body = [r for r in records[1:] if r != []]
        for n, r in enumerate(body, 1):
            want.append((f["file_path"], n) + tuple(r[i] if i < len(r) else None for i in cols))
    assert want
    assert rows(queries.scan_csv_facts(spark, folder)) == sorted(want, key=repr)
