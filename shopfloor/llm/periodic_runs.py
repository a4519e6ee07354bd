"""Passages that repeat themselves: runs of words with a period.

A run is a stretch of words in which each word equals the one a period before
it, and which cannot be made longer. Every run holds a Lyndon word of its
period's length, the longest one that starts at its place, in the order of the
words or in the reversed order. So each place of a text names two candidates.
Suffix trees of the text and of its reversal tell at once how far a candidate
goes on to the right and to the left.

Most texts have no run, and trees are costly. Every eight successive words of a
run occur in it again, so trees are only built for stretches made of such words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.suffix_tree import SuffixTree
from shopfloor.llm.tables import whole_text

# A run has at least so many words and so many periods. Every GRAM successive words of it then occur in it again.
SHORTEST, PERIODS = 24, 3
GRAM = 8
MIX = np.uint64(0x9E3779B97F4A7C15)
BATCH_BYTES = 8 << 20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``runs`` and ``collapsed``.

    ``runs`` has the ``start`` (in words, from 0), ``length`` and smallest
    ``period`` of every run of at least 24 words and three periods, by start and
    period. ``collapsed`` is the text with only the first period of each run, its
    words joined by single spaces. Words are parted at ASCII white space; a NULL
    text counts as empty and has none. Repeated rows and NULL doc_ids are treated
    like any others; an empty table gives no rows. A task needs about a kilobyte
    for each word of the longest stretch that repeats itself.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), whole_text(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_rows, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, runs, texts, size = 0, [], [], 0
        for k, text in enumerate(batch.column("text")):
            words = text.as_py().encode().split()
            found = find_runs(words)
            runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found])
            texts.append(b" ".join(collapse(words, found)).decode())
            size += len(texts[-1])
            if size > BATCH_BYTES or k + 1 == batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(runs)), pa.array(runs, pa.list_(RUN)), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"]
                )
                first, runs, texts, size = k + 1, [], [], 0


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[k] for k in np.flatnonzero(keep)]


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by start and period."""
    found = []
    if len(words) >= SHORTEST:
        hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        for start, end in repeated_stretches(hashes):
            numbers: dict[bytes, int] = {}
            own = np.array([numbers.setdefault(w, len(numbers) + 1) for w in words[start:end]])
            found += [(start + int(s), int(n), int(p)) for s, n, p in runs_of(own)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeated_stretches(hashes: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of all stretches in which every word belongs to ``GRAM`` words that occur again in the same stretch.

    No run reaches over the end of such a stretch. Words with equal hashes may
    make one longer than need be, but never shorter.
    """
    done, ahead = [], [(0, len(hashes))]
    while ahead:
        start, end = ahead.pop()
        if end - start < SHORTEST:
            continue
        grams, width = hashes[start:end], 1
        while width < GRAM:
            grams = (grams[:-width] * MIX) ^ (grams[width:] + (grams[:-width] >> np.uint64(29)))
            width *= 2
        in_order = np.sort(grams)
        again = in_order[1:][in_order[1:] == in_order[:-1]]
        if not len(again):
            continue
        place = np.searchsorted(again, grams)
        repeated = again[np.minimum(place, len(again) - 1)] == grams
        changes = np.zeros(end - start + 1, np.int64)
        changes[: len(grams)] += repeated
        changes[GRAM : GRAM + len(grams)] -= repeated
        covered = np.append(0, changes.cumsum() > 0).astype(np.int8)
        edges = np.flatnonzero(np.diff(covered))
        parts = [(start + int(a), start + int(b)) for a, b in zip(edges[::2], edges[1::2], strict=True)]
        if parts == [(start, end)]:
            done += parts
        else:
            ahead += parts
    return done


def runs_of(numbers: np.ndarray) -> np.ndarray:
    """Start, length and period of every run of a sequence of positive numbers, one row each, each once."""
    size = len(numbers)
    onward, backward = SuffixTree(numbers), SuffixTree(numbers[::-1])
    # The longest Lyndon word at a place ends before the next smaller suffix; in the reversed order, before the next larger one.
    place = np.arange(size)
    candidates = []
    for rank in (onward.rank, -onward.rank):
        after = np.array(_next_smaller(rank.tolist()))[:-1]
        usable = (after > 0) & ((after - place) * PERIODS <= size)
        candidates.append(np.stack([place[usable], (after - place)[usable]]))
    place, period = np.concatenate(candidates, axis=1)
    right = onward.common(place, place + period)
    left = backward.common(size - place, size - place - period)
    length = left + period + right
    long = length >= np.maximum(SHORTEST, PERIODS * period)
    return np.unique(np.stack([place - left, length, period], axis=1)[long], axis=0)


def _next_smaller(values: list[int]) -> list[int]:
    """For each value the place of the next smaller one; 0 if there is none."""
    found, waiting = [0] * len(values), []
    for k, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            found[waiting.pop()] = k
        waiting.append(k)
    return found
