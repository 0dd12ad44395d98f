"""Reads tables and XML documents without Spark, for plain-Python versions of jobs."""

import xml.etree.ElementTree as ET

import pyarrow.parquet as pq

from loomgraph.sources.xml import problem

TEI = "{http://www.tei-c.org/ns/1.0}"
XML_ID = "{http://www.w3.org/XML/1998/namespace}id"


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def local(tag):
    return tag.rpartition("}")[2]


def current(rows):
    """The latest delivery of each document; of equal times the greatest text, NULL lowest."""
    ordered = sorted(rows, key=lambda r: (r["received_at"], r["xml"] is not None, r["xml"] or ""))
    return list({r["doc_id"]: r for r in ordered}.values())


def parse(xml):
    """The root element, or None for a document that cannot be processed."""
    return None if problem(xml) else ET.fromstring(xml.removeprefix("\ufeff"))


def body_blocks(root, separating):
    """The texts of a document's body between starts and ends of separating elements; None without a body."""
    parts = [""]

    def walk(element):
        apart = element.tag in separating
        parts.extend([""] * apart)
        parts[-1] += element.text or ""
        for child in element:
            walk(child)
            parts[-1] += child.tail or ""
        parts.extend([""] * apart)

    body = root.find(f"{TEI}text/{TEI}body")
    if body is None:
        return None
    body.tail = None
    walk(body)
    return parts
