"""Exact deduplication of texts with a Bloom filter of repeated hashes.

The first pass sets two bits for every text's hash and remembers the bits
that two or more texts set. The second pass tests every text against that
filter: a text whose bits were not both set twice occurs only once and passes
straight through. Only the others are shuffled and grouped by their digest,
so a false alarm of the filter costs a little shuffling and never a wrong
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.tables import join_groups, whole_text
from shopfloor.sources.workspace import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
HASH_SEEDS = (1, 2)
BITS_PER_ROW = 16
# Bits in one stored bitmap, as the bitmap functions cut them.
BITMAP_BITS = 8 * 4096
# The filter is broadcast, so its size has a bound. It is reached at 130
# million texts; at a billion, 37% of the single texts still go to the exact comparison.
MAX_FILTER_BYTES = 256 << 20


def text_digest(text: str = "text") -> Column:
    """Lower-case hex SHA-256 of the text with each run of ASCII white space as one space; NULL counts as empty."""
    return F.sha2(F.regexp_replace(whole_text(text), WHITE_SPACE, " "), 256)


def repeat_filter(digests: DataFrame, max_bytes: int = MAX_FILTER_BYTES, rows: int = 2) -> tuple[DataFrame, int]:
    """Bitmaps of the bits that at least so many ``rows`` of ``digest`` set, and the filter's number of bits."""
    wanted = digests.count() * BITS_PER_ROW
    bits = BITMAP_BITS * max(1, min(max_bytes * 8, wanted) // BITMAP_BITS)
    positions = digests.select(F.explode(F.array(*(_position("digest", seed, bits) for seed in HASH_SEEDS))).alias("bit"))
    repeated = positions.groupBy("bit").agg(F.count("*").alias("rows")).where(F.col("rows") >= rows)
    # Moving the few repeated bits first keeps each bitmap in one task, instead of parts of it in all.
    return (
        repeated.select(F.bitmap_bucket_number("bit").alias("bucket"), F.bitmap_bit_position("bit").alias("at"))
        .repartition("bucket")
        .groupBy("bucket")
        .agg(F.bitmap_construct_agg("at").alias("bitmap"))
    ), bits


def with_repeat_flag(rows: DataFrame, bitmaps: DataFrame, bits: int) -> DataFrame:
    """Add ``may_repeat``: false only if no other row has the same ``digest``."""
    rows = rows.withColumn("may_repeat", F.lit(True))
    for seed in HASH_SEEDS:
        position = _position("digest", seed, bits)
        at = F.bitmap_bit_position(position)
        byte = F.conv(F.hex(F.substring("bitmap", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        is_set = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
        rows = (
            rows.withColumn("bucket", F.bitmap_bucket_number(position))
            .join(F.broadcast(bitmaps), "bucket", "left")
            .withColumn("may_repeat", F.col("may_repeat") & is_set)
            .drop("bucket", "bitmap")
        )
    return rows


def _position(digest: str, seed: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(digest)), F.lit(bits)) + 1


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical after each run of ASCII white
    space is read as one space; NULL equals the empty text. ``keep_id`` is
    the smallest doc_id of the equal texts. Repeated rows with that id are
    all marked kept; a NULL id is kept only if its group has no other id. An
    empty table gives no rows.
    """
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), text_digest(text).alias("digest")), "text-digests")
    flagged = with_repeat_flag(rows, *repeat_filter(rows.select("digest")))
    single = flagged.where(~F.col("may_repeat")).select(
        "doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    shuffled = flagged.where("may_repeat").select("doc_id", "digest")
    groups = stored(
        shuffled.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "equal-texts"
    )
    return (
        join_groups(shuffled, groups, ["digest"], "group_size")
        .unionByName(single)
        .select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts: that with the smallest doc_id, NULL last.

    Texts that occur once are not shuffled. All columns are kept as they are.
    """
    digests = stored(docs.select(text_digest().alias("digest")), "text-digests")
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), text_digest().alias("digest"))
    flagged = with_repeat_flag(whole, *repeat_filter(digests))
    order = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"), F.col("row.text"))
    first = flagged.where("may_repeat").groupBy("digest").agg(F.min_by("row", order).alias("row"))
    return flagged.where(~F.col("may_repeat")).select("row").unionByName(first.select("row")).select("row.*")
