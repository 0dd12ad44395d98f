"""XML corpora: current revisions, quarantine and the ordered node table.

Shredding is the only step that runs Python on the executors.  Each document is parsed on
its own with the standard library's expat parser (event based, so deep trees need no
recursion) inside ``mapInArrow``; every later step is a Catalyst plan over the node table.
Documents are refused when NULL, not well-formed or carrying a document type declaration,
which rules out entity expansion attacks and external entities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from xml.parsers.expat import ExpatError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from loomgraph.model import NODES

XML_NAMESPACE = "http://www.w3.org/XML/1998/namespace"
REASON_MISSING = "missing"
REASON_DOCTYPE = "doctype"
REASON_MALFORMED = "malformed"
_DOCTYPE = re.compile(r"<!DOCTYPE\b")
_QUOTED = re.compile(r"(?s)<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)")  # comments and CDATA sections
_ROWS_PER_BATCH = 5_000


class DoctypeRefused(ValueError):
    """The document declares a document type, which is refused."""


def _refuse_doctype(*_args):
    raise DoctypeRefused("document type declaration")


def _split(name: str) -> tuple[str, str]:
    ns, sep, local = name.rpartition(" ")
    return (ns, local) if sep else ("", name)


def _attr_key(name: str) -> str:
    ns, local = _split(name)
    return "xml:" + local if ns == XML_NAMESPACE and local == "id" else local


def shred(xml: str, keep_text_rows: bool = True) -> list[tuple]:
    """Parse one document into node tuples in pre-order.

    Tuple fields follow ``NODES`` after ``doc_id``.  Raises on any parse failure, so a
    document yields all of its nodes or none.
    """
    from xml.parsers import expat

    parser = expat.ParserCreate(encoding="utf-8", namespace_separator=" ")
    parser.buffer_text = True
    parser.buffer_size = 1 << 16
    nodes: list[list] = []
    stack: list[int] = []
    path_ids: list[int] = []
    path_tags: list[str] = []
    seen_child: list[bool] = []
    pending: list[str] = []

    def flush() -> None:
        if not pending:
            return
        run = "".join(pending)
        pending.clear()
        if not stack:
            return
        parent = stack[-1]
        if not seen_child[-1] and nodes[parent][8] is None:
            nodes[parent][8] = run
        if keep_text_rows:
            nid = len(nodes)
            nodes.append([nid, nid, parent, len(stack), "text", None, None, {}, run,
                          list(path_ids), list(path_tags)])

    def start(name, attrs):
        flush()
        if seen_child:
            seen_child[-1] = True
        ns, local = _split(name)
        nid = len(nodes)
        parent = stack[-1] if stack else None
        nodes.append([nid, nid, parent, len(stack), "element", ns, local,
                      {_attr_key(k): v for k, v in attrs.items()}, None,
                      list(path_ids), list(path_tags)])
        stack.append(nid)
        path_ids.append(nid)
        path_tags.append(local)
        seen_child.append(False)

    def end(_name):
        flush()
        nid = stack.pop()
        path_ids.pop()
        path_tags.pop()
        seen_child.pop()
        nodes[nid][1] = len(nodes) - 1

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = pending.append
    parser.StartDoctypeDeclHandler = _refuse_doctype
    parser.Parse(xml.encode("utf-8", "surrogatepass"), True)
    return [tuple(n) for n in nodes]


def problem(xml: str | None) -> str | None:
    """Why a document cannot be processed: missing, doctype or malformed; None if fine."""
    if xml is None:
        return REASON_MISSING
    from xml.parsers import expat

    parser = expat.ParserCreate(encoding="utf-8", namespace_separator=" ")
    parser.StartDoctypeDeclHandler = _refuse_doctype
    try:
        parser.Parse(xml.encode("utf-8", "surrogatepass"), True)
    except DoctypeRefused:
        return REASON_DOCTYPE
    except Exception:
        return REASON_DOCTYPE if _DOCTYPE.search(_QUOTED.sub("", xml)) else REASON_MALFORMED
    return None


@arrow_udf(T.StringType())
def xml_problem(xml: pa.Array) -> pa.Array:
    """Arrow-batched form of ``problem``, with one document at a time as a Python string."""
    return pa.array((problem(x.as_py()) for x in xml), pa.string())


def _node_batch(rows: list[tuple]) -> pa.RecordBatch:
    cols = list(zip(*rows)) if rows else [[] for _ in range(12)]
    return pa.RecordBatch.from_arrays([
        pa.array(cols[0], pa.string()),
        pa.array(cols[1], pa.int32()),
        pa.array(cols[2], pa.int32()),
        pa.array(cols[3], pa.int32()),
        pa.array(cols[4], pa.int32()),
        pa.array(cols[5], pa.string()),
        pa.array(cols[6], pa.string()),
        pa.array(cols[7], pa.string()),
        pa.array([list(m.items()) for m in cols[8]], pa.map_(pa.string(), pa.string())),
        pa.array(cols[9], pa.string()),
        pa.array(cols[10], pa.list_(pa.int32())),
        pa.array(cols[11], pa.list_(pa.string())),
    ], schema=pa.schema([(f.name, t) for f, t in zip(NODES.fields, [
        pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.string(),
        pa.string(), pa.string(), pa.map_(pa.string(), pa.string()), pa.string(),
        pa.list_(pa.int32()), pa.list_(pa.string())])]))


def _shredder(keep_text_rows: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for batch in batches:
            for doc_id, xml in zip(batch.column("doc_id"), batch.column("xml")):
                doc_id, xml = doc_id.as_py(), xml.as_py()  # one document at a time
                if xml is None:
                    continue
                try:
                    nodes = shred(xml, keep_text_rows)
                except (DoctypeRefused, ExpatError):
                    continue
                out.extend((doc_id,) + n for n in nodes)
                if len(out) >= _ROWS_PER_BATCH:
                    yield _node_batch(out)
                    out = []
        if out:
            yield _node_batch(out)
    return run


def scan_xml_nodes(docs: DataFrame, keep_text_rows: bool = True) -> DataFrame:
    """Shred ``docs(doc_id, xml)`` into the node table; refused documents give no rows.

    ``keep_text_rows=False`` omits the character-data rows, which the graph mapping does not
    read (element rows keep their leading text).  Filter ``docs`` before calling: Catalyst
    cannot push predicates through the parse.
    """
    from loomgraph.sources.workers import ship_package

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "xml").mapInArrow(_shredder(keep_text_rows), NODES)


def latest_revisions(tei_docs: DataFrame) -> DataFrame:
    """One row per doc_id: the delivery with the latest ``received_at``.

    Ties go to the greatest xml, NULL lowest.  ``n_deliveries`` counts every row of the
    doc_id.  The aggregate is partial on the map side, so a doc_id delivered very often
    still sends one candidate per partition through the shuffle.
    """
    best = F.max(F.struct(F.col("received_at"), F.col("xml").isNotNull().alias("has_xml"),
                          F.col("xml"), F.col("batch_date"))).alias("best")
    return (tei_docs.groupBy("doc_id")
            .agg(best, F.count(F.lit(1)).alias("n_deliveries"))
            .select("doc_id", F.col("best.xml").alias("xml"),
                    F.col("best.received_at").alias("received_at"),
                    F.col("best.batch_date").alias("batch_date"), "n_deliveries"))


def current_documents(tei_docs: DataFrame) -> DataFrame:
    """``(doc_id, xml)`` of the current revision of every document."""
    return latest_revisions(tei_docs).select("doc_id", "xml")


def quarantine_documents(tei_docs: DataFrame) -> DataFrame:
    """Every delivered row that cannot be processed, with the reason."""
    from loomgraph.sources.workers import ship_package

    ship_package(tei_docs.sparkSession)
    reason = F.when(F.col("xml").isNull(), F.lit(REASON_MISSING)).otherwise(xml_problem("xml"))
    return (tei_docs.select("doc_id", "received_at", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))
