"""Names for blank nodes that depend only on the graph around them."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

Triple = tuple[str, str, str, bool, bool]  # subject, predicate, object; is the subject, the object a blank node


def _digest(value: object) -> str:
    return sha256(repr(value).encode("utf-8", "surrogatepass")).hexdigest()


def _refine(near: dict[str, list], colours: dict[str, str]) -> dict[str, str]:
    """Tell nodes apart by their neighbours' colours until that separates no more of them."""
    kinds = len(set(colours.values()))
    while True:
        colours = {node: _digest((colours[node], sorted(
            (way, predicate, blank, colours[end] if blank else end) for way, predicate, end, blank in links)))
            for node, links in near.items()}
        if len(set(colours.values())) == kinds:
            return colours
        kinds = len(set(colours.values()))


def _tied(colours: dict[str, str]) -> list[str]:
    """The nodes of the smallest group that share a colour; none if all colours differ."""
    shared = [(n, colour) for colour, n in Counter(colours.values()).items() if n > 1]
    return sorted(node for node in colours if colours[node] == min(shared)[1]) if shared else []


def _single_out(near: dict[str, list], colours: dict[str, str], node: str) -> dict[str, str]:
    return _refine(near, colours | {node: _digest(("chosen", colours[node]))})


def _certificate(near: dict[str, list], colours: dict[str, str]) -> str:
    return _digest(sorted((colours[node], sorted(
        (way, predicate, blank, colours[end] if blank else end) for way, predicate, end, blank in links))
        for node, links in near.items()))


def _canonical(near: dict[str, list], colours: dict[str, str]) -> tuple[str, dict[str, str]]:
    """The smallest certificate that singling out tied nodes one after another can give.

    Tied nodes that lead to equal certificates can take each other's place, so one of them is enough.
    """
    tied = _tied(colours)
    if not tied:
        return _certificate(near, colours), colours
    distinct = {}
    for node in tied:
        trial = _single_out(near, colours, node)
        while more := _tied(trial):
            trial = _single_out(near, trial, more[0])
        distinct.setdefault(_certificate(near, trial), node)
    return min((_canonical(near, _single_out(near, colours, node)) for node in distinct.values()),
               key=lambda found: found[0])


def _connected(near: dict[str, list]) -> list[list[str]]:
    """The nodes in groups that links between blank nodes hold together."""
    groups, seen = [], set()
    for start in near:
        if start in seen:
            continue
        seen.add(start)
        group = [start]
        for node in group:
            for _, _, end, blank in near[node]:
                if blank and end not in seen:
                    seen.add(end)
                    group.append(end)
        groups.append(group)
    return groups


def canonical_names(triples: list[Triple]) -> dict[str, str]:
    """A name for every blank node of a graph; ``triples`` are the distinct ones that hold blank nodes.

    Two graphs are equal but for their blank nodes' names exactly if renaming makes their triples equal as
    multisets.  Nodes that the same links hold together are named as one group, and groups of equal shape
    get equal names.  In a group without cycles, neighbours alone settle the shape, so nodes that can take
    each other's place share a name.  Only groups with cycles need tied nodes singled out; that takes time
    with the third power of the number of tied nodes or more, but such groups are rare and small.
    """
    near = defaultdict(list)
    for subject, predicate, end, from_blank, to_blank in triples:
        if from_blank and to_blank and subject == end:
            near[subject].append(("self", predicate, "", False))
            continue
        if from_blank:
            near[subject].append(("to", predicate, end, to_blank))
        if to_blank:
            near[end].append(("from", predicate, subject, from_blank))
    names = {}
    for group in _connected(near):
        part = {node: near[node] for node in group}
        colours = _refine(part, dict.fromkeys(group, ""))
        links = sum(blank for node in group for *_, blank in near[node]) // 2
        if links >= len(group):
            shape, colours = _canonical(part, colours)
        else:
            shape = _certificate(part, colours)
        names.update((node, _digest((shape, colours[node]))) for node in group)
    return names
