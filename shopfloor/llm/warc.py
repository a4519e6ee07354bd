"""Web archives (WARC 1.1): writing pages as records, and a reader that salvages damaged archives.

Writing uses Spark's text writer with the blank lines between records as
its line separator, so archives can go to any store that Spark writes to.
Equal payloads are stored once: later copies become revisit records.

The reader checks every record: version line, header fields, length, the
blank lines after the record and the payload's digest. After a failed check
it searches for the next version line (in a compressed archive, for the next
valid gzip member), goes on from there, and reports the bytes in between.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import logging
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.exact_dedup import repeat_filter, with_repeat_flag
from shopfloor.llm.tables import join_groups, whole_text
from shopfloor.sources.workspace import stored

BLANK = "\r\n\r\n"
SHORTEST_REVISIT = 1000
# A file is read by one task, so archives are cut into files of about this size.
FILE_BYTES = 32 << 20
BATCH_BYTES = 16 << 20
VERSION_LINE = re.compile(rb"WARC/[0-9]\.[0-9]+\r\n")
GZIP_START = b"\x1f\x8b\x08"
RECORD_SCHEMA = (
    "path string, position long, length long, problem string, record_type string, record_id string, "
    "target_uri string, refers_to string, payload_digest string, digest_checked boolean, payload_length long, payload binary"
)
DIGESTS = ("md5", "sha1", "sha256", "sha512")
log = logging.getLogger(__name__)


def write_warc(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", shortest_revisit: int = SHORTEST_REVISIT) -> None:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as one record to files in the new folder ``path``.

    The payload is the html in UTF-8; NULL is an empty payload. Of equal
    payloads of at least ``shortest_revisit`` bytes, the one with the largest
    page_id is a response and the others are revisits of it; shorter ones are
    all responses. Rows that repeat that page_id are all responses, and so
    is a row with a NULL id. A NULL url leaves the address out. An empty table writes no
    records.
    """
    rows = pages.select("page_id", "url", whole_text("html").alias("html")).withColumn("digest", F.sha2("html", 256))
    long = F.octet_length("html") >= shortest_revisit
    repeated = stored(
        rows.where(long).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1"),
        "repeated-payloads",
    )
    # Pages whose payload surely occurs once stay where they are; only the others are shuffled.
    flagged = with_repeat_flag(rows, *repeat_filter(rows.select("digest")))
    single = flagged.where(~F.col("may_repeat")).withColumn("original", F.lit(None).cast(repeated.schema["original"].dataType))
    joined = join_groups(flagged.where("may_repeat"), repeated, ["digest"], "copies", "left").drop("copies").withColumn(
        "original", F.when(F.col("page_id") != F.col("original"), F.col("original"))
    ).unionByName(single)
    size = rows.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    joined.select(_record(date)).write.option("lineSep", BLANK).option(
        "maxRecordsPerFile", max(1, int(FILE_BYTES / (size + 600)))
    ).text(path)


def _record(date: str) -> Column:
    """The text of one record, without the blank lines after it."""
    revisit = F.col("original").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html"), F.lit(BLANK)
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    # Control characters and spaces would break the header line.
    url = F.regexp_replace(F.col("url"), r"[\x00-\x20\x7F]", "%20")
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("original").cast("string"), F.lit(">")),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.sha1("html")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    return F.concat(F.concat_ws("\r\n", *fields), F.lit(BLANK), block).alias("value")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record and every damaged stretch of the archives under ``path``, plain or gzip-compressed.

    Good records have a NULL ``problem``. A damaged stretch is a row with
    its ``problem``, ``position`` and ``length`` in bytes and no other
    fields. Positions in a compressed archive are those of the gzip member.
    ``payload_length`` and ``payload_digest`` are those of the full payload,
    also for revisits, whose ``payload`` is NULL. Digests in hex or base32 are
    returned as lower-case hex. ``digest_checked`` is false where the payload
    is not there or its digest has an unknown form.
    """
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(_read, RECORD_SCHEMA)


def good_records(spark: SparkSession, path: str, gaps: str) -> DataFrame:
    """The good records under ``path``, without their payloads.

    The damaged stretches (``path``, ``position``, ``length``, ``problem``) are
    written to the new folder ``gaps`` as Parquet, and their number is logged,
    so that lost records can be looked up and fetched again.
    """
    found = stored(read_warc(spark, path).drop("payload"), "archive-records")
    damaged = found.where(F.col("problem").isNotNull()).select("path", "position", "length", "problem")
    damaged.write.parquet(gaps)
    count, size = spark.read.schema(damaged.schema).parquet(gaps).agg(F.count("*"), F.sum("length")).first()
    if count:
        log.warning("%d damaged stretches with %d bytes are listed in %s", count, size, gaps)
    return found.where(F.col("problem").isNull()).drop("problem")


def page_number(record_id: Column) -> Column:
    """The page_id in a record id that ``write_warc`` made; NULL for other ids."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    of = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    kinds = [of[field.split()[1]] for field in RECORD_SCHEMA.split(", ")]

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], k) for n, k in zip(names, kinds, strict=True)], names)

    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
            rows, size, where = [], 0, path.as_py()
            for record in salvage(content.as_py()):
                rows.append(record | {"path": where})
                size += 500 + len(record.get("payload") or b"")
                if size > BATCH_BYTES:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)


def salvage(data: bytes) -> Iterator[dict]:
    """The records and damaged stretches of one archive file, in order."""
    if data.startswith(GZIP_START) or (GZIP_START in data and not VERSION_LINE.search(data)):
        yield from _members(data)
    else:
        yield from _records(data)


def _records(data: bytes) -> Iterator[dict]:
    at = 0
    while at < len(data):
        record = _parse(data, at)
        if "problem" not in record:
            yield record
            at += record["length"]
            continue
        following = at + 1
        while (found := VERSION_LINE.search(data, following)) and "problem" in _parse(data, found.start()):
            following = found.end()
        end = found.start() if found else len(data)
        yield {"problem": record["problem"], "position": at, "length": end - at}
        at = end


def _parse(data: bytes, at: int) -> dict:
    """The record that starts at ``at``, or the ``problem`` with it."""
    if not (version := VERSION_LINE.match(data, at)):
        return {"problem": "no version line"}
    if (head := data.find(b"\r\n\r\n", at)) < 0:
        return {"problem": "header does not end"}
    lines = data[version.end() : head].decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")) or not fields.get("warc-type"):
        return {"problem": "header lacks a length or type"}
    start, end = head + 4, head + 4 + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        return {"problem": "record does not end where its length says"}
    revisit, block = fields["warc-type"] == "revisit", data[start:end]
    is_http = fields.get("content-type", "").startswith("application/http")
    http, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    method, digest = _digest(fields.get("warc-payload-digest", ""))
    if not revisit and method and hashlib.new(method, payload).hexdigest() != digest:
        return {"problem": "payload does not match its digest"}
    stated = re.search(rb"(?i)\r\ncontent-length: *([0-9]{1,18})", http)
    return {
        "position": at, "length": end + 4 - at, "record_type": fields["warc-type"], "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"), "payload_digest": digest or None, "digest_checked": bool(method) and not revisit,
        "payload_length": int(stated[1]) if revisit and stated else None if revisit else len(payload), "payload": None if revisit else payload,
    }


def _digest(stated: str) -> tuple[str | None, str]:
    """The hash function and the lower-case hex digits of a digest in hex or base32; no function if the form is unknown."""
    label, _, value = stated.rpartition(":")
    method = label.lower().replace("-", "") or "sha1"
    if method in DIGESTS:
        size = hashlib.new(method).digest_size
        for decode, text in ((bytes.fromhex, value), (base64.b32decode, value.upper().rstrip("=") + "=" * (-len(value.rstrip("=")) % 8))):
            try:
                if len(found := decode(text)) == size:
                    return method, found.hex()
            except (ValueError, binascii.Error):
                continue
    return None, stated


def _members(data: bytes) -> Iterator[dict]:
    at, damaged = 0, None
    while at < len(data):
        text, used = _inflate(data, at)
        if text is None:
            damaged = at if damaged is None else damaged
            at = found if (found := data.find(GZIP_START, at + 1)) >= 0 else len(data)
            continue
        if damaged is not None:
            yield {"problem": "no valid gzip member", "position": damaged, "length": at - damaged}
            damaged = None
        for record in _records(text):
            yield record | {"position": at, "length": used}
        at += used
    if damaged is not None:
        yield {"problem": "no valid gzip member", "position": damaged, "length": len(data) - damaged}


def _inflate(data: bytes, at: int) -> tuple[bytes | None, int]:
    """The text of the gzip member at ``at`` and its compressed length; no text if it is damaged."""
    member = zlib.decompressobj(wbits=31)
    parts, end = [], at
    try:
        while not member.eof and end < len(data):
            parts.append(member.decompress(data[end : end + (1 << 20)]))
            end += 1 << 20
    except zlib.error:
        return None, 0
    return (b"".join(parts), min(end, len(data)) - len(member.unused_data) - at) if member.eof else (None, 0)
