"""Revision history of real documents against numbering and comparing them in plain Python."""

from collections import Counter, defaultdict
from datetime import timezone

import pytest

from helpers import rows
from plain_xml import table

from loomgraph.model import TRIPLE_COLUMNS
from loomgraph.plans import queries
from loomgraph.plans.documents import DocumentMapping, document_triples, shred_documents


def revision_graphs(spark, folder):
    """Delivery time and graph of each ``(doc_id, version)``, every revision mapped on its own."""
    best = {}
    for r in sorted(table(folder, "tei_docs"), key=lambda r: (r["xml"] is not None, r["xml"] or "")):
        best[(r["doc_id"], r["received_at"])] = r["xml"]
    seen, revisions = Counter(), []
    for (doc, at), xml in sorted(best.items(), key=lambda item: item[0]):
        seen[doc] += 1
        revisions.append((doc, seen[doc], at, xml))
    units = spark.createDataFrame([(str(i), r[3]) for i, r in enumerate(revisions)], "doc_id string, xml string")
    graphs = defaultdict(set)
    for r in document_triples(shred_documents(units), DocumentMapping.load(spark, folder)).collect():
        graphs[int(r["doc_id"])].add(tuple(r[c] for c in TRIPLE_COLUMNS))
    return {(doc, version): (at, graphs[i]) for i, (doc, version, at, _) in enumerate(revisions)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_matches_brute_force(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    graphs = revision_graphs(spark, folder)
    counts = Counter()
    for (doc, version), (_, graph) in graphs.items():
        previous = graphs.get((doc, version - 1), (None, set()))[1]
        for t in graph - previous:
            counts[(t[0], doc, version, 1)] += 1
        for t in previous - graph:
            counts[(t[0], doc, version, -1)] += 1
    want = {(s, doc, v, graphs[(doc, v)][0], counts[(s, doc, v, 1)], counts[(s, doc, v, -1)])
            for s, doc, v, _ in counts}
    # Spark returns naive local times and pyarrow aware UTC ones; compare the instants.
    got = {r[:3] + (r[3].astimezone(timezone.utc),) + r[4:]
           for r in rows(queries.entity_revision_history(spark, folder))}
    assert want and got == want
