"""Packing token sequences: documents are laid end to end and cut into windows of one length.

Two passes find each document's place in the one long row of tokens. The
first tokenizes every document, notes its offset within its own partition
and stores the tokens; the second adds the summed totals of all earlier
partitions. Windows then start at the multiples of the window length, so
only the last one is not full.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.tables import whole_text
from shopfloor.sources.workspace import stored

# The split pattern of the byte-level vocabulary, published with it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
END_OF_DOCUMENT = 0
# Bytes of tokens handed on at once, so that long documents do not fill a task's memory together.
BATCH_BYTES = 8 << 20

_encodings: dict[int, tiktoken.Encoding] = {}


def read_ranks(tokenizer_dir: str, name: str = "byte_bpe_50k") -> bytes:
    """The vocabulary file ``name`` of ``tokenizer_dir`` (about 1 MB)."""
    with open(os.path.join(tokenizer_dir, f"{name}.tiktoken"), "rb") as file:
        return file.read()


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level BPE encoder of a vocabulary file, built once in each Python process."""
    key = hash(ranks)
    if key not in _encodings:
        pairs = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(piece): int(rank) for piece, rank in pairs}
        _encodings[key] = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens=SPECIAL_TOKENS)
    return _encodings[key]


def token_ids(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """The tokens that a document takes up in the sequences: those of its text and the end token."""
    return np.append(encoder.encode_to_numpy(text, allowed_special="all"), END_OF_DOCUMENT)


def pack(docs: DataFrame, tokenizer_dir: str, window: int = 1024, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut all documents into pieces that fill windows of ``window`` tokens.

    Every document is its tokens followed by one end token (id 0); a NULL
    text has only that. One row per piece: ``doc_id``; ``start``, the number
    of the document's tokens before it; ``length``; ``doc_tokens``, the
    document's number of tokens with the end token; ``sequence_id`` and
    ``offset``, its window and place there; ``tokens``, its ids as
    little-endian unsigned 32-bit numbers. Repeated rows are packed as often
    as they occur, a row with a NULL id like any other; an empty table gives
    no rows.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(tokenizer_dir))
    id_type = docs.select(doc_id).schema[0].dataType.simpleString()
    tokens = stored(
        docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text")).mapInArrow(
            partial(_tokenize, ranks=ranks), f"part int, doc_id {id_type}, before long, length long, tokens binary"
        ),
        "tokens",
    )
    # One row per partition of the first pass.
    totals = dict(tokens.groupBy("part").agg(F.sum("length")).collect())
    order = sorted(totals)
    before = np.cumsum([0, *(totals[part] for part in order)])[:-1]
    starts = spark.sparkContext.broadcast({part: int(n) for part, n in zip(order, before, strict=True)})
    return tokens.mapInArrow(
        partial(_cut, starts=starts, window=window),
        f"doc_id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary",
    )


def _tokenize(batches: Iterator[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    encoder = encoding(ranks.value)
    small = encoder.n_vocab <= 1 << 16
    part, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        first, rows, size = 0, [], 0
        for k, text in enumerate(batch.column("text")):
            ids = token_ids(encoder, text.as_py())
            rows.append((part, before, len(ids), ids.astype("<u2" if small else "<u4").tobytes()))
            before, size = before + len(ids), size + len(ids) * 4
            if size > BATCH_BYTES or k + 1 == batch.num_rows:
                parts, starts, lengths, tokens = map(list, zip(*rows, strict=True))
                ids_of = batch.column("doc_id").slice(first, len(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts, pa.int32()), ids_of, pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(tokens, pa.binary())],
                    ["part", "doc_id", "before", "length", "tokens"],
                )
                first, rows, size = k + 1, [], 0


def _cut(batches: Iterator[pa.RecordBatch], starts, window: int) -> Iterator[pa.RecordBatch]:
    names = ["start", "length", "doc_tokens", "sequence_id", "offset"]

    def piece_batch(ids: pa.Array, source: list[int], columns: list[np.ndarray], tokens: list[bytes]) -> pa.RecordBatch:
        numbers = [pa.array(c, pa.int64()) for c in np.concatenate(columns, axis=1)]
        return pa.RecordBatch.from_arrays([ids.take(pa.array(source, pa.int64())), *numbers, pa.array(tokens, pa.binary())], ["doc_id", *names, "tokens"])

    for batch in batches:
        ids = batch.column("doc_id")
        source, columns, tokens, size = [], [], [], 0
        for k, (part, before, length, data) in enumerate(zip(*(batch.column(c) for c in ("part", "before", "length", "tokens")), strict=True)):
            data, length = data.as_py(), length.as_py()
            wide = np.frombuffer(data, "<u2" if len(data) == 2 * length else "<u4").astype("<u4")
            at = starts.value[part.as_py()] + before.as_py()
            cuts = np.arange(at // window * window, at + length, window)
            cuts[0] = at
            ends = np.append(cuts[1:], at + length)
            columns.append(np.stack([cuts - at, ends - cuts, np.full(len(cuts), length), cuts // window, cuts % window]))
            tokens += [wide[a - at : b - at].tobytes() for a, b in zip(cuts.tolist(), ends.tolist(), strict=True)]
            source += [k] * len(cuts)
            size += 4 * length
            if size > BATCH_BYTES:
                yield piece_batch(ids, source, columns, tokens)
                source, columns, tokens, size = [], [], [], 0
        if tokens:
            yield piece_batch(ids, source, columns, tokens)
