"""Suffix trees of number sequences, and how far two of their suffixes agree."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """The suffixes of a sequence of positive numbers in order, with the length of any two's common start.

    The tree is built number by number with Ukkonen's algorithm and then walked
    once. A tour of it passes, between two leaves, their lowest common ancestor
    as the shallowest node. So it is enough to keep the shallowest depth between
    each leaf and the next, and its minima over spans of powers of two: two of
    these cover any stretch of the tour. ``rank`` has the place of each suffix
    in order; the empty suffix, at the end, comes first.
    """

    def __init__(self, numbers: np.ndarray) -> None:
        text = [*numbers.tolist(), 0]
        order, between = _tour(*_grow(text), len(text))
        self.rank = np.empty(len(text), np.int64)
        self.rank[order] = np.arange(len(text))
        spans = [np.array(between, np.int32)]
        while 2 << (len(spans) - 1) <= len(text):
            half = 1 << (len(spans) - 1)
            spans.append(np.minimum(spans[-1][:-half], spans[-1][half:]))
        self.spans = spans

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many numbers the suffixes at each two different places have in common from their starts on."""
        a, b = self.rank[one], self.rank[other]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.zeros(len(low), np.int64)
        for k in np.unique(level):
            own = level == k
            found[own] = np.minimum(self.spans[k][low[own]], self.spans[k][high[own] - (1 << k)])
        return found


def _grow(text: list[int]) -> tuple[dict[int, int], list[int], list[int], int]:
    """The tree's edges (parent and first number, as one key, to child), where each node's edge starts and ends, and the key's base."""
    base, size = max(text) + 1, len(text)
    child: dict[int, int] = {}
    start, end, link = [0], [0], [0]
    # The longest suffix that is not a leaf yet ends ``along`` numbers down the edge that starts like text[at], below ``node``.
    node = at = along = open_suffixes = 0
    for place, number in enumerate(text):
        open_suffixes += 1
        unlinked = 0
        while open_suffixes:
            if not along:
                at = place
            key = node * base + text[at]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                start.append(place)
                end.append(size)
                link.append(0)
                split = node
            else:
                edge = end[below] - start[below]
                if along >= edge:
                    node, at, along = below, at + edge, along - edge
                    continue
                middle = start[below] + along
                if text[middle] == number:
                    along += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                split = len(start)
                child[key] = split
                child[split * base + text[middle]] = below
                child[split * base + number] = split + 1
                start += [start[below], place]
                end += [middle, size]
                link += [0, 0]
                start[below] = middle
            if unlinked:
                link[unlinked] = split
            unlinked = split if below is not None else 0
            open_suffixes -= 1
            if node:
                node = link[node]
            elif along:
                along -= 1
                at = place - open_suffixes + 1
    return child, start, end, base


def _tour(child: dict[int, int], start: list[int], end: list[int], base: int, size: int) -> tuple[list[int], list[int]]:
    """The suffixes in the order of the leaves, and the least depth on the way to each from the leaf before it."""
    keys = np.fromiter(child.keys(), np.int64, len(child))
    in_order = np.argsort(keys)
    nodes = np.fromiter(child.values(), np.int64, len(child))[in_order].tolist()
    first = np.searchsorted(keys[in_order] // base, np.arange(len(start) + 1)).tolist()
    order, between, ahead = [], [], [(0, 0, 0)]
    while ahead:
        node, depth, least = ahead.pop()
        a, b = first[node], first[node + 1]
        if a == b:
            order.append(size - depth)
            between.append(least)
            continue
        for k in range(b - 1, a, -1):
            below = nodes[k]
            ahead.append((below, depth + end[below] - start[below], depth))
        below = nodes[a]
        ahead.append((below, depth + end[below] - start[below], least))
    return order, between
