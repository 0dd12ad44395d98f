"""The longest common subsequence of two word lists, exact for lists of any length.

One row of the usual length table is kept as the bits of one integer, so a word costs a few operations
on long integers instead of one step for every word of the other list.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

TABLE_BITS = 1 << 27  # rows of 16 MB are kept at once; longer lists are halved first


def _rows(a: list[str], b: list[str]):
    """The table's row after each word of ``a``: bit j is 0 where word j of ``b`` adds to the length."""
    where = defaultdict(int)
    for j, word in enumerate(b):
        where[word] |= 1 << j
    full = (1 << len(b)) - 1
    row = full
    for word in a:
        hit = row & where.get(word, 0)
        if hit:
            row = (row + hit | row - hit) & full
        yield row


def _lengths(a: list[str], b: list[str]) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and each beginning of ``b``."""
    row = (1 << len(b)) - 1
    for row in _rows(a, b):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), "u1"), bitorder="little")
    return np.concatenate([[0], np.cumsum(1 - bits[:len(b)].astype("int64"))])


def common_words(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of places ``(in a, in b)`` of as many equal words as possible, in the order of both."""
    pairs, parts = [], [(0, len(a), 0, len(b))]
    while parts:
        a0, a1, b0, b1 = parts.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        if a1 - a0 > 1 and (a1 - a0) * (b1 - b0) > TABLE_BITS:
            half = (a0 + a1) // 2
            before = _lengths(a[a0:half], b[b0:b1])
            behind = _lengths(a[half:a1][::-1], b[b0:b1][::-1])[::-1]
            cut = b0 + int((before + behind).argmax())
            parts += [(a0, half, b0, cut), (half, a1, cut, b1)]
            continue
        rows = list(_rows(a[a0:a1], b[b0:b1]))
        i, j = a1 - a0 - 1, b1 - b0 - 1
        while i >= 0 and j >= 0:
            if rows[i] >> j & 1:
                j -= 1
            elif i and not rows[i - 1] >> j & 1:
                i -= 1
            else:
                pairs.append((a0 + i, b0 + j))
                i, j = i - 1, j - 1
    return sorted(pairs)
