"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint has 64 bits; bit i is 1 if more than half of the
hashes of its word shingles have it. Documents whose fingerprints differ in
few bits are near copies. To find such pairs without comparing all of them,
distinct fingerprints are spread over the leaves of a vantage-point tree.
Each level of the tree measures the Hamming distance to a vantage point on
a slice of the bits of its own and parts the fingerprints into two halves. Two
fingerprints at distance r differ by at most r over all slices together, so
by the triangle inequality a fingerprint needs to cross only the borders
whose distances add up to r or less; it is sent to those leaves as a visitor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.components import connected_components
from shopfloor.llm.exact_dedup import repeat_filter, with_repeat_flag
from shopfloor.llm.tables import checkpointed, join_groups, whole_text
from shopfloor.sources.workspace import stored

SEED = 42
LANES = np.uint64(0x0101010101010101)
# Fingerprints that live in a leaf on average, and the most, visitors included, that one task compares at once.
LEAF_ROWS, BLOCK_ROWS = 8192, 1 << 17
# Fingerprints compared with each other at once; their distances fit into a processor's cache.
TILE_ROWS, TILE_COLUMNS = 64, 4096
# Fingerprints from which the tree takes its vantage points and cuts, and the points tried for each level.
TREE_SAMPLE, TRIES = 4096, 16


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The fingerprint of a text as an unsigned number.

    A-Z are lower-cased and words are parted at ASCII white space. A text
    with fewer words than a shingle is one shingle; one without words has
    fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(width)), strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    total, ones = 0, np.zeros(64, np.int64)
    while len(part := np.fromiter(islice(hashes, 255 * 256), np.uint64)):
        total += len(part)
        part = np.concatenate([part, np.zeros(-len(part) % 255, np.uint64)]).reshape(-1, 255)
        for bit in range(8):
            # One byte lane counts one bit position; 255 hashes cannot overflow it.
            lanes = ((part >> np.uint64(bit)) & LANES).sum(axis=1, dtype=np.uint64)
            ones[bit::8] += lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > total))


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 3, name: str = "fingerprint") -> DataFrame:
    """Add the signed 64-bit fingerprint of each whole text; a NULL text counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return docs.withColumn(name, of(whole_text(text)))


def simhash_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    Documents are linked when their fingerprints differ in ``max_bits`` bits
    or fewer; ``component_id`` is the smallest doc_id that links reach, the
    document itself included. Texts without words all have fingerprint 0 and
    are linked like any others. A repeated row is repeated in the result. A
    row with a NULL id is returned and linked, but never names a component
    unless all of its component's ids are NULL. An empty table gives no rows.
    """
    ids = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
    prints = stored(with_fingerprint(ids, "text", shingle_words).drop("text"), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "distinct-fingerprints")
    linked = connected_components(near_links(classes.select("fingerprint"), max_bits), "a", "b")
    rooted = classes.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", "copies", F.coalesce("component", "fingerprint").alias("root")
    )
    lowest = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("members")), "components")
    named = stored(join_groups(rooted, lowest, ["root"], "members").select("fingerprint", "component_id", "copies"), "named-fingerprints")
    return join_groups(prints, named, ["fingerprint"], "copies").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect exactly the distinct fingerprints which chains of pairs within ``max_bits`` connect.

    Each leaf returns a spanning forest of the pairs found in it, not the
    pairs: a dense group gives one row per fingerprint and leaf. A leaf with
    more than ``BLOCK_ROWS`` fingerprints is compared in pairs of blocks, in
    several tasks.
    """
    total = prints.count()
    depth = min(32, max(0, math.ceil(math.log2(max(1, total) / LEAF_ROWS))))
    sample = prints.orderBy(F.xxhash64("fingerprint")).limit(TREE_SAMPLE).collect() if depth else []
    levels = tree_levels(np.array([r[0] for r in sample], np.int64).view(np.uint64), depth)
    routed = prints.mapInArrow(partial(_route, levels=levels, max_bits=max_bits), "leaf long, fingerprint long, lives_here boolean")
    sizes = checkpointed(routed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    blocks = (
        join_groups(routed, sizes, ["leaf"], "blocks")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where((F.col("other") != F.col("own")) | (F.col("blocks") == 1))
        .select("leaf", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "fingerprint", "lives_here")
    )
    return blocks.groupBy("leaf", "x", "y").applyInPandas(partial(_forest, max_bits=max_bits), "a long, b long")


def tree_levels(sample: np.ndarray, depth: int) -> list[tuple[int, int, int]]:
    """For each level its vantage point, the mask of its bit slice, and the largest distance on the inner side."""
    levels = []
    for k in range(depth):
        low, high = 64 * k // depth, 64 * (k + 1) // depth
        mask, best = (1 << high) - (1 << low), (2.0, 0, 0)
        for vantage in map(int, sample[k * TRIES % len(sample) :][:TRIES]):
            inner = np.cumsum(np.bincount(_distance(sample, vantage, mask), minlength=high - low + 1)) / len(sample)
            cut = int(np.abs(inner[:-1] - 0.5).argmin())
            best = min(best, (abs(inner[cut] - 0.5), vantage, cut))
        levels.append((best[1], mask, best[2]))
    return levels


def _distance(prints: np.ndarray, vantage: int, mask: int) -> np.ndarray:
    return np.bitwise_count((prints ^ np.uint64(vantage)) & np.uint64(mask)).astype(np.int64)


def leaves(prints: np.ndarray, levels: list[tuple[int, int, int]], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint's own leaf, then the later leaves that may hold others within ``max_bits``: row indexes, leaves."""
    row, leaf, spent = np.arange(len(prints)), np.zeros(len(prints), np.int64), np.zeros(len(prints), np.int64)
    for vantage, mask, cut in levels:
        far = _distance(prints[row], vantage, mask)
        outer = far > cut
        cost = spent + np.where(outer, far - cut, cut + 1 - far)
        cross = cost <= max_bits
        leaf = np.concatenate([2 * leaf + outer, 2 * leaf[cross] + ~outer[cross]])
        row, spent = np.concatenate([row, row[cross]]), np.concatenate([spent, cost[cross]])
    # Of two leaves with a pair across their border, only the later one needs the visitor.
    keep = (np.arange(len(row)) < len(prints)) | (leaf > leaf[: len(prints)][row])
    return row[keep], leaf[keep]


def _route(batches: Iterator[pa.RecordBatch], levels: list[tuple[int, int, int]], max_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        row, leaf = leaves(prints.view(np.uint64), levels, max_bits)
        lives_here = np.arange(len(row)) < len(prints)
        yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(prints[row]), pa.array(lives_here)], ["leaf", "fingerprint", "lives_here"])


def _forest(group: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links that join the fingerprints of a leaf as its pairs do; pairs of two visitors belong to other leaves."""
    prints, lives_here = group["fingerprint"].to_numpy(np.int64).view(np.uint64), group["lives_here"].to_numpy(bool)
    linked, near = np.zeros(len(prints), bool), np.zeros(len(prints), np.int64)
    for rows, part, close in _tiles(prints, np.flatnonzero(lives_here), prints, max_bits):
        near[rows] += close.sum(axis=1)
        linked[part] |= close.any(axis=0) & ~lives_here[part]
    # Every fingerprint is near itself.
    linked |= near > 1
    # Most fingerprints have no neighbour; the search starts from the others.
    left, a, b = prints[linked], [], []
    while len(left):
        root, frontier, left = left[0], left[:1], left[1:]
        while len(frontier) and len(left):
            hit = np.zeros(len(left), bool)
            for _, part, close in _tiles(frontier, np.arange(len(frontier)), left, max_bits):
                hit[part] |= close.any(axis=0)
            frontier, left = left[hit], left[~hit]
            a.append(frontier)
            b.append(np.full(len(frontier), root))
    found = [np.concatenate(x).view(np.int64) if x else np.zeros(0, np.int64) for x in (a, b)]
    return pd.DataFrame({"a": found[0], "b": found[1]})


def _tiles(some: np.ndarray, rows: np.ndarray, others: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Compare ``rows`` of ``some`` with all ``others``, tile by tile; only tiles with a pair within ``max_bits`` are returned."""
    for k in range(0, len(rows), TILE_ROWS):
        own = rows[k : k + TILE_ROWS]
        for start in range(0, len(others), TILE_COLUMNS):
            part = slice(start, start + TILE_COLUMNS)
            close = np.bitwise_count(some[own, None] ^ others[None, part]) <= max_bits
            if close.any():
                yield own, part, close


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near copies: of each component the one with the smallest doc_id stays, with all its columns.

    Of repeated rows with that doc_id all stay. Rows with a NULL id stay.
    A Bloom filter of the dropped ids lets nearly all other rows pass where
    they are, so hardly any text is shuffled that stays.
    """
    found = simhash_components(docs.select("doc_id", "text"), "doc_id", "text", shingle_words, max_bits)
    of_id = F.col("doc_id").cast("string").alias("digest")
    copies = stored(found.where(F.col("doc_id") != F.col("component_id")).select(of_id).distinct(), "near-copies")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), of_id)
    flagged = with_repeat_flag(rows, *repeat_filter(copies, rows=1))
    checked = flagged.where("may_repeat").join(copies, "digest", "left_anti")
    return flagged.where("NOT may_repeat").select("row").unionByName(checked.select("row")).select("row.*")
