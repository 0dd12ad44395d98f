"""Rendered bodies of real corpora against a plain-Python renderer built on ElementTree."""

import html as htmllib
import re

import pytest

from helpers import rows
from plain_xml import TEI, XML_ID, current, local, parse, table

from loomgraph.plans import queries


def rule_for(el, rules):
    """``(html_tag, css_class)`` of the rule an element matches, else None."""
    if not el.tag.startswith(TEI):
        return None
    tag = local(el.tag)
    for r in rules:
        if r["tag"] == tag and (r["type"] is None or r["type"] == el.get("type")):
            return r["html_tag"], r["css_class"]
    return None


def escape(text):
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def content(el, rules):
    out = [escape(el.text or "")]
    for child in el:
        inner = content(child, rules)
        rule = rule_for(child, rules)
        if rule is None:
            out.append(inner)
        else:
            html_tag, css = rule
            cls = f' class="{css}"' if css is not None else ""
            out.append(f"<{html_tag}{cls}>{inner}</{html_tag}>")
        out.append(escape(child.tail or ""))
    return "".join(out)


def body_of(root):
    for text in root:
        if text.tag == TEI + "text":
            for body in text:
                if body.tag == TEI + "body":
                    return body
    return None


def brute_force_bodies(folder):
    rules = table(folder, "render_rules")
    out = {}
    for row in current(table(folder, "tei_docs")):
        root = parse(row["xml"])
        if root is not None:
            body = body_of(root)
            out[row["doc_id"]] = "" if body is None else content(body, rules)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_bodies_match_brute_force(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    want = brute_force_bodies(folder)
    got = dict(rows(queries.render_body(spark, folder)))
    assert want and got == want


def test_removing_tags_gives_body_text(data_root):
    folder = f"{data_root}/sf0.01"
    for row in current(table(folder, "tei_docs")):
        root = parse(row["xml"])
        body = None if root is None else body_of(root)
        if body is None:
            continue
        html = content(body, table(folder, "render_rules"))
        assert htmllib.unescape(re.sub(r"<[^>]+>", "", html)) == "".join(body.itertext())


def test_pages_hold_their_body_once(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pages = rows(queries.tei_to_html(spark, folder))
    assert {doc for doc, _, _ in pages} == set(brute_force_bodies(folder))
    for _, body, html in pages:
        assert html.startswith("<!DOCTYPE html>") and body in html
        if len(body) >= 40:
            assert html.count(body) == 1


def test_unresolved_mentions_match_brute_force(spark, data_root):
    from collections import defaultdict


    folder = f"{data_root}/sf0.01"
    registry = {r["xml_id"] for r in table(folder, "entity_registry")}
    rules = [r for r in table(folder, "render_rules") if r["html_tag"] == "span"]
    found = defaultdict(list)
    for row in current(table(folder, "tei_docs")):
        root = parse(row["xml"])
        body = None if root is None else body_of(root)
        if body is None:
            continue
        ids = {el.get(XML_ID) for el in root.iter()} & registry
        for el in body.iter():
            if rule_for(el, rules) is None:
                continue
            ref = el.get("ref") if el.get("ref") is not None else el.get("ana")
            target = None if ref is None else ref.lstrip("#")
            if target and target not in ids:
                found[target].append((row["doc_id"], "".join(el.itertext())))
    want = {(t, t in registry, len(m), len({d for d, _ in m}), len({s for _, s in m}),
             min(s for _, s in m)) for t, m in found.items()}
    got = set(rows(queries.unresolved_mentions(spark, folder)))
    assert want and got == want
