"""Hashed character n-grams of words, found with array operations over a text's bytes."""

from __future__ import annotations

import numpy as np

# True for the bytes that belong to words: letters, digits and all of UTF-8 beyond ASCII.
WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
MULTIPLIER = np.uint32(0x01000193)
# Characters handled at once, so that a very long text needs no more memory than a short one.
PART_CHARS = 1 << 20


def word_ngrams(text: str, sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The word number and the hash bucket of every n-gram, and the number of words.

    The text is lower-cased. A word is a run of letters and digits; its
    n-grams may include one boundary at either end, so short words and word
    ends have n-grams of their own. ``buckets`` is a power of two.
    """
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    inside = WORD_BYTE[data]
    data = np.where(inside, data, 32).astype(np.uint32)
    word = np.cumsum(inside[1:] & ~inside[:-1]) - 1
    ends = np.flatnonzero(~inside)
    # For every position, the first boundary after it.
    boundary = np.repeat(ends, np.diff(ends, prepend=0))
    words, found, value = [], [], data
    for size in range(2, max(sizes) + 1):
        value = value[:-1] * MULTIPLIER + data[size - 1 :]
        if size in sizes:
            start = np.flatnonzero(inside[1 : len(value) + 1] & (boundary[1 : len(value) + 1] >= np.arange(size - 1, len(value) + size - 1)))
            mixed = value[start] * np.uint32(0x9E3779B1)
            words.append(word[start])
            found.append(((mixed ^ (mixed >> np.uint32(15))) & np.uint32(buckets - 1)).astype(np.int64))
    return np.concatenate(words), np.concatenate(found), int(word[-1]) + 1


def parts(text: str) -> list[str]:
    """The whole text in parts of bounded length, cut at spaces where there are any."""
    found, start = [], 0
    while len(text) - start > PART_CHARS:
        space = text.rfind(" ", start + 1, start + PART_CHARS)
        found.append(text[start : space if space > 0 else start + PART_CHARS])
        start += len(found[-1])
    return [*found, text[start:]]
