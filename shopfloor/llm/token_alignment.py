"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut the same bytes, so their tokens can be matched by place.
The start of each token lies in exactly one token of the other side, which a
search for the last start at or before it finds. Searched from both sides, this
gives every pair of overlapping tokens. Where two of them end at the same byte,
the text can be cut without cutting a token: such ends part it into groups that
say the same in both vocabularies, and link their last tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.bpe import Remembered
from shopfloor.llm.packing import encoding, read_ranks
from shopfloor.llm.tables import whole_text

SPACE = "▁"
# Stands for all tokens of a text that the tokenizer changes before it cuts it.
CHANGED = 0xFFFFFFFF
REMEMBERED_WORDS = 1 << 17
# Bytes of text aligned at once; a longer text is aligned alone.
GROUP_BYTES = 1 << 18
# Links are stored as little-endian unsigned 32-bit numbers, and those of so many documents are counted at once.
LINK, LINKED_DOCS = "<u4", 512
COUNTS = ["n_a", "n_b", "n_groups", "n_overlaps"]

_pieces: dict[int, Pieces] = {}


class ByteTokens:
    """Encoder of the byte-level vocabulary, for which a text is nothing but its bytes."""

    def __init__(self, ranks: bytes) -> None:
        self.encoder = encoding(ranks)
        self.lengths = np.array([len(self.encoder.decode_single_token_bytes(k)) for k in range(self.encoder.n_vocab)])

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; the strings of special tokens are ordinary text."""
        return self.encoder.encode_to_numpy(text, allowed_special=set(), disallowed_special=())


class Pieces:
    """Encoder of a vocabulary of pieces, in which a space belongs to the word after it."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        self.bytes_of = [bytes([int(n[3:5], 16)]) if self.model.is_byte(k) else n.replace(SPACE, " ").encode() for k, n in enumerate(names)]
        self.lengths = np.array([len(x) for x in self.bytes_of])
        # If no piece reaches over the start of a word, words can be encoded apart, and common ones only once.
        self.apart = not any(SPACE in n.lstrip(SPACE) for n in names)
        self.words = Remembered(self._encode, REMEMBERED_WORDS)

    def _encode(self, text: str) -> bytes:
        ids = self.model.encode(text, num_threads=1)
        same = b"".join(map(self.bytes_of.__getitem__, ids)) == b" " + text.encode()
        return np.array(ids if same else [CHANGED], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text, which gets a space before it, as little-endian unsigned 32-bit numbers.

        One of them is ``CHANGED`` if the tokens' bytes are not those of the text.
        """
        if not text or not self.apart or SPACE in text:
            return self._encode(text)
        # A word without any text before its space stands for spaces that belong to the next word.
        parts, words, spaces = text.split(" "), [], ""
        for part in parts[:-1]:
            if part:
                words.append(spaces + part)
                spaces = ""
            else:
                spaces += " "
        words.append(spaces + parts[-1])
        if words[-1] == "" and len(parts) > 1:
            # The encoder adds no space to an empty text, so a single last space is looked up as a piece.
            words.pop()
            return b"".join(map(self.words.__getitem__, words)) + np.array([self.model.piece_to_id(SPACE)], "<u4").tobytes()
        return b"".join(map(self.words.__getitem__, words))


def pieces_of(model: bytes) -> Pieces:
    """The encoder of a model file, built once in each Python process."""
    key = hash(model)
    if key not in _pieces:
        _pieces[key] = Pieces(model)
    return _pieces[key]


def aligned(docs: DataFrame, tokenizer_dir: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: how the tokens of a byte-level vocabulary (A) and of one of pieces (B) match.

    Both encode the text with a space before it; the strings of special tokens
    are ordinary text. Columns: ``doc_id``; ``n_a`` and ``n_b``, the numbers of
    tokens; ``n_groups``; ``n_overlaps``, the pairs of tokens that share bytes;
    ``groups``, the ids as ``a1,a2|b1;a3|b2,b3``; ``links``, the pairs of ids
    that end at the same byte, each as A's id times the size of B's vocabulary
    plus B's id, in 32 bits. A text that is NULL,
    empty, or changed by one of the tokenizers has no tokens: its counts are 0,
    ``groups`` is NULL and ``links`` is empty. Repeated rows and NULL doc_ids
    are aligned like any others; an empty table gives no rows.
    """
    spark = docs.sparkSession
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as file:
        files = spark.sparkContext.broadcast((read_ranks(tokenizer_dir), file.read()))
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), whole_text(text).alias("text"))
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return rows.mapInArrow(partial(_align_rows, files=files), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {counts}, groups string, links binary")


def _align_rows(batches: Iterator[pa.RecordBatch], files: Broadcast) -> Iterator[pa.RecordBatch]:
    a, b = ByteTokens(files.value[0]), pieces_of(files.value[1])
    if len(a.lengths) * len(b.lengths) > 1 << 32:
        raise ValueError("the two vocabularies are too large for links of 32 bits")
    names = group_names(a, b)
    for batch in batches:
        first, texts, size = 0, [], 0
        for k, text in enumerate(batch.column("text")):
            texts.append(text.as_py())
            size += len(texts[-1])
            if size > GROUP_BYTES or k + 1 == batch.num_rows:
                counts, groups, links = align(texts, a, b, names)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), *map(pa.array, counts), pa.array(groups, pa.string()), pa.array(links, pa.binary())],
                    ["doc_id", *COUNTS, "groups", "links"],
                )
                first, texts, size = k + 1, [], 0


def group_names(a: ByteTokens, b: Pieces) -> list[str]:
    """How each id is written inside a group and at the end of one: A's ids, A's last, B's ids, B's last."""
    sizes = len(a.lengths), len(b.lengths)
    return [f"{k}{mark}" for size, marks in zip(sizes, (",|", ",;"), strict=True) for mark in marks for k in range(size)]


def align(texts: list[str], a: ByteTokens, b: Pieces, names: list[str]) -> tuple[np.ndarray, list[str | None], list[bytes]]:
    """The counts, groups and links of each text."""
    sides: tuple[list[np.ndarray], ...] = [], []
    for text in texts:
        found = [a.encode(" " + text), np.frombuffer(b.encode(text), "<u4")]
        # A's tokens are bytes of the text itself, so only B can differ from it.
        usable = bool(text) and not (found[1] == CHANGED).any()
        for side, ids in zip(sides, found, strict=True):
            side.append(ids if usable else ids[:0])
    counts = np.array([[len(ids) for ids in side] for side in sides])
    ids, frames = [np.concatenate(side).astype(np.int64) for side in sides], []
    for k, tokenizer in enumerate((a, b)):
        lengths = tokenizer.lengths[ids[k]]
        ends = lengths.cumsum()
        starts = ends - lengths
        frames.append(pd.DataFrame({"start": starts, "end": ends, "doc": np.repeat(np.arange(len(texts)), counts[k]), f"token_{k}": np.arange(len(ends))}))
    one, other = overlaps(*frames)
    together = frames[0]["end"].to_numpy()[one] == frames[1]["end"].to_numpy()[other]
    last = one[together], other[together]
    doc = frames[0]["doc"].to_numpy()
    of_doc = [np.bincount(doc[x], minlength=len(texts)) for x in (last[0], one)]
    links = (ids[0][last[0]] * len(b.lengths) + ids[1][last[1]]).astype(LINK)
    cuts = np.append(0, of_doc[0].cumsum())
    links = [links[start:end].tobytes() for start, end in zip(cuts[:-1], cuts[1:], strict=True)]
    return np.stack([*counts, *of_doc]), _written(ids, last, counts, names, len(a.lengths), len(b.lengths)), links


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens of the same ``doc`` that share bytes, as row numbers, in the order of the text.

    Of two tokens that overlap, one starts inside the other: that one's start finds the other as the last to start by then.
    """
    keys = ["start", "doc"]
    from_a = pd.merge_asof(a[[*keys, "token_0"]], b[[*keys, "token_1"]], on="start", by="doc")
    from_b = pd.merge_asof(b[[*keys, "token_1"]], a[[*keys, "token_0"]], on="start", by="doc")
    # Tokens that start together find each other from both sides.
    from_b = from_b[a["start"].to_numpy()[from_b["token_0"].to_numpy()] < b["start"].to_numpy()]
    one, other = (np.concatenate([f[c].to_numpy() for f in (from_a, from_b)]) for c in ("token_0", "token_1"))
    # Both numbers only ever grow along the text, so their sum puts the pairs in order.
    order = np.argsort(one + other, kind="stable")
    return one[order], other[order]


def _written(ids: list[np.ndarray], last: tuple[np.ndarray, np.ndarray], counts: np.ndarray, names: list[str], a_size: int, b_size: int) -> list[str | None]:
    """The groups of each text; ``last`` has the last tokens of every group."""
    codes = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
    for k, (base, size) in enumerate(((0, a_size), (2 * a_size, b_size))):
        is_last = np.zeros(len(ids[k]), np.int64)
        is_last[last[k]] = 1
        group = is_last.cumsum() - is_last
        # Before A's tokens of a group stand B's of all earlier groups; before B's stand A's of this one too.
        other = np.concatenate([[0], last[1 - k] + 1])
        codes[np.arange(len(ids[k])) + other[group + k]] = base + ids[k] + is_last * size
    cuts = np.concatenate([[0], counts.sum(axis=0).cumsum()])
    codes = codes.tolist()
    return ["".join(map(names.__getitem__, codes[s:e]))[:-1] if e > s else None for s, e in zip(cuts[:-1], cuts[1:], strict=True)]


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many ``links`` of the whole table hold each pair of ids: ``link``, ``n``.

    Of two tokens that end together, one ends with the other's bytes. So the
    vocabularies alone bound the number of pairs, a few for each token,
    however many documents there are.
    """
    return aligned.select("links").mapInArrow(_count_links, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def _links_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """The links of a few documents at a time, with their rows."""
    for batch in batches:
        for first in range(0, batch.num_rows, LINKED_DOCS):
            part = batch.slice(first, LINKED_DOCS)
            yield np.frombuffer(b"".join(part.column("links").to_pylist()), LINK).astype(np.int64), part


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for new, _ in _links_of(batches):
        links, place = np.unique(np.concatenate([links, new]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, np.ones(len(new), np.int64)]), len(links)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], ["link", "n"])


def with_link_counts(aligned: DataFrame, tokenizer_dir: str) -> DataFrame:
    """A stored table of ``aligned`` documents with, instead of its links, how common they are in it.

    ``count_sum`` adds up how often each link's pair occurs; ``n_best`` counts
    the links whose pair is the most frequent one of its B token, ties included.
    """
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as file:
        size = len(pieces_of(file.read()).lengths)
    # Bounded by the vocabularies, see ``link_counts``.
    found = link_counts(aligned).toPandas().sort_values("link")
    best = found["n"] == found.groupby(found["link"] % size)["n"].transform("max")
    table = aligned.sparkSession.sparkContext.broadcast((found["link"].to_numpy(np.int64), found["n"].to_numpy(np.int64), best.to_numpy(np.int64)))
    fields = "n_best long, count_sum long"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, is_best = table.value
        for own, part in _links_of(batches):
            place, cuts = np.searchsorted(links, own), np.append(0, pc.binary_length(part.column("links")).to_numpy().cumsum() // 4)
            sums = [np.append(0, values[place].cumsum()) for values in (is_best, counts)]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), *(pa.array(np.diff(x[cuts]), pa.int64()) for x in sums)], [*names, "n_best", "count_sum"])

    names = [c for c in aligned.columns if c != "links"]
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links")
    return aligned.mapInArrow(score, f"{kept}, {fields}")
