"""Exact byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Merging pairs one after the other takes longer the longer a word is. Here every
prefix of a word is given its last token instead: an automaton of the whole
vocabulary reports the tokens that are suffixes of the prefix, and exactly one
of them can stand after the last token of what remains before it. Whether two
tokens can stand side by side follows from how each was merged. The word's
tokens are then read off from its end.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.packing import SPLIT_PATTERN
from shopfloor.llm.tables import whole_text

# Words, also with their punctuation, whose tokens a process remembers, and the longest of them in characters.
REMEMBERED, LONGEST = 1 << 19, 64
# Pairs of tokens of which a process remembers whether they can stand side by side.
REMEMBERED_PAIRS = 1 << 20
# No word of the split pattern reaches over a space that a visible character follows, unless it begins there.
WORD_SPACE = re.compile(r" (?=\S)")
# Bytes of token ids and text handed on at once.
BATCH_BYTES = 8 << 20

# Stands for the token before a single byte, which was there from the start.
NO_TOKEN = (-1, -1)

_codecs: dict[int, Codec] = {}


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file, with its byte.

    Printable Latin-1 bytes stand for themselves, the others for the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(own))
    return {chr(b): b for b in own} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Remembered(dict):
    """The results of ``make`` for short texts, worked out when first asked for.

    At most ``size`` are kept. Once half as many are new, those not asked for
    since the last such time are forgotten, so common texts stay.
    """

    def __init__(self, make: Callable[[str], bytes], size: int = REMEMBERED) -> None:
        self.make, self.size = make, size
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self.make(word)
        if len(word) <= LONGEST:
            if len(self) >= self.size // 2:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found


class Codec:
    """Encoder and decoder of one vocabulary, given as the JSON text of its file."""

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        characters, vocabulary = byte_characters(), parsed["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.bytes_of: dict[int, bytes] = {
            k: bytes(characters[c] for c in t) for t, k in vocabulary.items() if t not in self.special
        }
        self.bytes_of |= {k: t.encode() for t, k in self.special.items()}
        self.lengths = np.array([len(self.bytes_of.get(k, b"")) for k in range(max(self.bytes_of) + 1)])
        # Two tokens that merge, with the turn at which they do; and the two that a token was merged from.
        self.turns: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        for turn, merge in enumerate(parsed["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[left], vocabulary[right]
            self.turns[pair] = turn
            self.halves.setdefault(vocabulary[left + right], pair)
        # A token is merged after both of its halves, so the edges of these are known by then.
        self.ends, self.starts = ({k: [(k, float("inf"))] for k in self.bytes_of} for _ in range(2))
        stable = {k for k, data in self.bytes_of.items() if len(data) == 1}
        for token, (left, right) in self.halves.items():
            turn = self.turns[left, right]
            self.ends[token] += [(right, turn), *self.ends[right][1:]]
            self.starts[token] += [(left, turn), *self.starts[left][1:]]
            # Only such tokens can result: merging their own bytes leads to them.
            if left in stable and right in stable and self._first_meeting(left, right) == turn:
                stable.add(token)
        self.suffixes = ahocorasick.Automaton()
        for token in stable:
            self.suffixes.add_word(self.bytes_of[token].decode("latin-1"), (len(self.bytes_of[token]), token))
        self.suffixes.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.words = Remembered(self._encode_part)
        self.split = regex.compile(SPLIT_PATTERN)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _first_meeting(self, left: int, right: int) -> float:
        """The turn at which some merge joins the two tokens across their border; infinite if none does.

        ``ends`` and ``starts`` list the tokens at a token's border while it was
        merged, each with the turn at which the next merge took it. They are
        gone through from the last turn to the first, so that only tokens that
        stood side by side are looked at. Of two merges at the same turn, the
        one further left comes first.
        """
        first, turns = float("inf"), self.turns
        ends, starts = iter(self.ends[left]), iter(self.starts[right])
        (a, a_until), (b, b_until) = next(ends), next(starts)
        a_before, b_before = next(ends, NO_TOKEN), next(starts, NO_TOKEN)
        while True:
            turn = turns.get((a, b))
            if turn is not None and turn < a_until and turn <= b_until:
                first = turn
            if a_before[1] > b_before[1]:
                (a, a_until), a_before = a_before, next(ends, NO_TOKEN)
            elif b_before is not NO_TOKEN:
                (b, b_until), b_before = b_before, next(starts, NO_TOKEN)
            else:
                return first

    def encode_word(self, word: str) -> array:
        """The tokens of one word, as the split pattern cuts them."""
        data = word.encode().decode("latin-1")
        last, compatible, done = array("I", bytes(4 * len(data) + 4)), self.compatible, -1
        for end, (size, token) in self.suffixes.iter(data):
            # Longer tokens are reported first; once one fits, the others ending here cannot.
            if end == done:
                continue
            start = end + 1 - size
            if start:
                pair = last[start], token
                fits = compatible.get(pair)
                if fits is None:
                    fits = compatible[pair] = self._first_meeting(*pair) == float("inf")
                if not fits:
                    continue
            last[end + 1], done = token, end
        found, at = array("I"), len(data)
        while at:
            found.append(last[at])
            at -= len(self.bytes_of[last[at]])
        found.reverse()
        return found

    def _encode_part(self, text: str) -> bytes:
        """The token ids of some words; letters after a space are one word, which the split pattern need not cut."""
        words = [text] if text[:1] == " " and text[1:].isalpha() else self.split.findall(text)
        return self.encode_word(text).tobytes() if len(words) == 1 else b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """The token ids of a text as little-endian unsigned 32-bit numbers; special tokens in it keep their own ids."""
        parts = self.marks.split(text) if self.marks else [text]
        if len(self.compatible) > REMEMBERED_PAIRS:
            self.compatible.clear()
        found = []
        for k, part in enumerate(parts):
            if k % 2:
                found.append(np.array([self.special[part]], "<u4").tobytes())
            else:
                start, *others = WORD_SPACE.split(part)
                found += [self._encode_part(start), *map(self.words.__getitem__, map(" ".__add__, others))]
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def read_vocabulary(tokenizer_dir: str, name: str = "byte_bpe_50k") -> str:
    """The vocabulary file ``name`` of ``tokenizer_dir`` (about 2 MB)."""
    with open(os.path.join(tokenizer_dir, f"{name}.json"), encoding="utf-8") as file:
        return file.read()


def codec_of(definition: str) -> Codec:
    """The codec of a vocabulary, built once in each Python process."""
    key = hash(definition)
    if key not in _codecs:
        _codecs[key] = Codec(definition)
    return _codecs[key]


def encoded(docs: DataFrame, tokenizer_dir: str, doc_id: str = "doc_id", text: str = "text", decode: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``ids``, its token ids as little-endian unsigned 32-bit numbers.

    A NULL text counts as empty and has no ids. Repeated rows and NULL doc_ids
    are encoded like any others; an empty table gives no rows. Texts are
    encoded whole, however long they are. With ``decode``, ``decoded`` is the
    text that the ids give back.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), whole_text(text).alias("value"))
    return _convert(rows, tokenizer_dir, {"ids": "binary"} | ({"decoded": "string"} if decode else {}))


def decoded(tokens: DataFrame, tokenizer_dir: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """One row per row of ``tokens``: ``doc_id`` and ``decoded``, the text that its ``ids`` stand for; NULL counts as no ids."""
    rows = tokens.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{ids}`"), F.lit(b"")).alias("value"))
    return _convert(rows, tokenizer_dir, {"decoded": "string"})


def _convert(rows: DataFrame, tokenizer_dir: str, results: dict[str, str]) -> DataFrame:
    definition = rows.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))
    schema = ", ".join(f"{name} {kind}" for name, kind in ({"doc_id": rows.schema["doc_id"].dataType.simpleString()} | results).items())
    return rows.mapInArrow(partial(_rows, definition=definition, results=list(results)), schema)


def _rows(batches: Iterator[pa.RecordBatch], definition: Broadcast, results: list[str]) -> Iterator[pa.RecordBatch]:
    codec = codec_of(definition.value)
    for batch in batches:
        first, found, size = 0, [], 0
        for k, value in enumerate(batch.column(1)):
            ids = codec.encode(value.as_py()) if "ids" in results else value.as_py()
            row = [ids] * ("ids" in results) + [codec.decode(ids)] * ("decoded" in results)
            found.append(row)
            size += sum(map(len, row))
            if size > BATCH_BYTES or k + 1 == batch.num_rows:
                columns = [pa.array(c) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(found)), *columns], ["doc_id", *results])
                first, found, size = k + 1, [], 0
