"""Word changes between revisions against the texts themselves and a plain length table."""

import random
import time
from datetime import datetime

import pytest

from plain_xml import TEI, body_blocks, current, parse, table

from loomgraph.functions import alignment
from loomgraph.plans import queries
from loomgraph.plans.revisions import revision_text_changes
from loomgraph.sources.tables import read_table


def common_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


@pytest.mark.parametrize("table_bits", [1, 50, alignment.TABLE_BITS])
def test_alignment_keeps_as_many_words_as_possible(monkeypatch, table_bits):
    monkeypatch.setattr(alignment, "TABLE_BITS", table_bits)
    rng = random.Random(table_bits)
    for _ in range(300):
        a, b = (rng.choices("abcde"[:rng.randint(1, 5)], k=rng.randint(0, 30)) for _ in range(2))
        pairs = alignment.common_words(a, b)
        assert len(pairs) == common_length(a, b) and all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))


def test_long_texts_without_much_in_common_are_compared_whole():
    rng = random.Random(1)
    a, b = ([f"w{rng.randint(0, 3000)}" for _ in range(30_000)] for _ in range(2))
    start = time.process_time()
    assert len(alignment.common_words(a, b)) > 500 and time.process_time() - start < 60


def apply_changes(old, row):
    """The latest text, from the previous one and the changes."""
    removed = {c["position"] for c in row["changes"] if c["change"] == "removed"}
    assert all(old[c["position"]] == c["word"] for c in row["changes"] if c["change"] == "removed")
    text = [w for i, w in enumerate(old) if i not in removed]
    assert len(text) == row["n_kept"] and len(removed) == row["n_removed"]
    for c in sorted((c for c in row["changes"] if c["change"] == "added"), key=lambda c: c["position"]):
        text.insert(c["position"], c["word"])
    assert len(text) == row["n_kept"] + row["n_added"]
    return text


def test_changes_turn_the_previous_text_into_the_latest(spark, sf001):
    separating = {TEI + r["tag"] for r in table(sf001, "render_rules")
                  if r["type"] is None and r["html_tag"] != "span"}

    def text(row):
        root = parse(row["xml"])
        return " ".join((body_blocks(root, separating) if root is not None else None) or []).split()

    rows = table(sf001, "tei_docs")
    latest = {r["doc_id"]: r for r in current(rows)}
    previous = {r["doc_id"]: r for r in current(
        [r for r in rows if r["received_at"] < latest[r["doc_id"]]["received_at"]])}
    found = {r["doc_id"]: r for r in queries.revision_text_changes(spark, sf001).collect()}
    assert found.keys() == previous.keys() and found
    for doc_id, row in found.items():
        old, new = text(previous[doc_id]), text(latest[doc_id])
        assert apply_changes(old, row) == new
        assert row["n_kept"] == len(alignment.common_words(old, new))


def test_small_revisions(spark, sf0001):
    tei = lambda body: f'<TEI xmlns="{TEI[1:-1]}"><text><body>{body}</body></text></TEI>'
    day = lambda n: datetime(2026, 1, n)
    docs = [("a", tei("<p>one two</p><p>three <hi>fo</hi>ur</p>"), day(1)), ("a", tei("<p>one</p><p>two four five</p>"), day(2)),
            ("a", None, day(2)), ("once", tei("<p>x</p>"), day(1)), ("once", tei("<p>y</p>"), day(1)),
            ("broken", tei("<p>x y</p>"), day(1)), ("broken", "<TEI", day(3)), ("same", tei("<p>x</p>"), day(1)),
            ("same", tei("<p>x</p>"), day(2)), ("gone", None, day(1)), ("gone", None, day(2))]
    frame = spark.createDataFrame(docs, "doc_id string, xml string, received_at timestamp")
    rules = read_table(spark, sf0001, "render_rules")
    found = {r["doc_id"]: (*r[1:4], {tuple(c) for c in r["changes"]}) for r in revision_text_changes(frame, rules).collect()}
    assert found == {
        "a": (3, 1, 1, {("removed", 2, "three"), ("added", 3, "five")}),
        "broken": (0, 2, 0, {("removed", 0, "x"), ("removed", 1, "y")}), "same": (1, 0, 0, set()), "gone": (0, 0, 0, set())}
    assert revision_text_changes(frame.filter("false"), rules).count() == 0
