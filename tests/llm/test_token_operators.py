"""Encoding, alignment of two vocabularies and periodic runs against brute force, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfloor.llm import bpe, jobs, periodic_runs, token_alignment
from shopfloor.llm.suffix_tree import SuffixTree

PARTS = ["a", "aa", "é", "é", "😀", " ", "  ", "\n", "\t", "the", "ing", "<|endoftext|>", "'s", "1", "=-", "漢", "\x00", "ба", "<s>", "▁", "<0x41>"]
LONG_WORD = "ab" * 3000


def texts(count: int, seed: int = 1) -> list[str | None]:
    draw = random.Random(seed)
    return [None, "", " ", "a ", LONG_WORD, *("".join(draw.choices(PARTS, k=draw.randint(1, 40))) for _ in range(count))]


@pytest.fixture(scope="module")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    found = [(k, t) for k, t in enumerate(texts(300))]
    return [*found, found[9], (None, "no id")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The last columns clash with names that the operators use themselves.
    return spark.createDataFrame([(*r, "q", 7) for r in rows], "doc_id long, text string, ids string, links long").repartition(3)


@pytest.fixture()
def data_dir(docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    return scratch


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def same_rows(got, want):
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_encoding_equals_the_tokenizer(spark, data_dir, docs, rows, tokenizer_dir):
    tokenizer, want = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json")), []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(tokenizer.decode(ids, skip_special_tokens=False))))
    same_rows(jobs.round_trip_job(spark, data_dir).collect(), want)
    back = bpe.decoded(bpe.encoded(docs, tokenizer_dir), tokenizer_dir)
    same_rows(back.collect(), [(k, t or "") for k, t in rows])
    assert bpe.encoded(docs.limit(0), tokenizer_dir).count() == 0


def test_bytes_that_are_no_text_become_replacement_characters(tokenizer_dir):
    codec, tokenizer = bpe.codec_of(bpe.read_vocabulary(tokenizer_dir)), Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    ids = tokenizer.encode("漢", add_special_tokens=False).ids[:1] + tokenizer.encode("a", add_special_tokens=False).ids
    assert codec.decode(np.array(ids, "<u4").tobytes()) == tokenizer.decode(ids, skip_special_tokens=False)


def test_common_words_are_worked_out_once():
    made = []
    words = bpe.Remembered(lambda word: made.append(word) or word.encode(), size=8)
    for k in range(100):
        assert words["the"] == b"the" and words[f"rare{k}"] == f"rare{k}".encode()
        assert len(words) + len(words.older) <= 8
    assert made.count("the") == 1


def test_words_between_odd_spaces_equal_the_tokenizer(tokenizer_dir):
    codec, tokenizer = bpe.codec_of(bpe.read_vocabulary(tokenizer_dir)), Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    draw = random.Random(4)
    for _ in range(3000):
        text = "".join(draw.choices([" ", " ", "  ", "\n", "\x1c", "\x85", "\xa0", "\u3000", "\u200b", "a", "the", "é", "1", ".", "'s"], k=draw.randint(1, 12)))
        assert codec.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def tokens_of(text: str | None, tokenizer: Tokenizer, a: bpe.Codec, b: token_alignment.Pieces) -> list[list[tuple[int, int, int]]]:
    """Each side's tokens as start, end and id; none where a side does not give back the text."""
    sides = []
    for side, ids in ((a, tokenizer.encode(f" {text or ''}", add_special_tokens=False).ids), (b, b.model.encode(text or ""))):
        ends = np.cumsum([0] + [len(side.bytes_of[k]) for k in ids]).tolist()
        if not text or b"".join(side.bytes_of[k] for k in ids) != f" {text}".encode():
            return [[], []]
        sides.append(list(zip(ends[:-1], ends[1:], ids, strict=True)))
    return sides


def test_alignment_equals_comparing_all_tokens(spark, data_dir, docs, rows, tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as file:
        a, b = bpe.codec_of(bpe.read_vocabulary(tokenizer_dir)), token_alignment.pieces_of(file.read())
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    found, counts = [], {}
    for doc_id, text in rows:
        one, other = tokens_of(text, tokenizer, a, b)
        links = [(x[2], y[2]) for x in one for y in other if x[1] == y[1]] if text != LONG_WORD else \
            [(x[2], y[2]) for x in one for y in [{y[1]: y for y in other}.get(x[1])] if y]
        overlaps = sum(min(x[1], y[1]) > max(x[0], y[0]) for x in one for y in other)
        ends, groups = sorted({x[1] for x in one} & {y[1] for y in other}), []
        for start, end in zip([0, *ends], ends, strict=False):
            groups.append("|".join(",".join(str(t[2]) for t in side if start < t[1] <= end) for side in (one, other)))
        found.append((doc_id, len(one), len(other), len(ends), links, sha(";".join(groups)) if one else "", overlaps))
        for link in links:
            counts[link] = counts.get(link, 0) + 1
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(n, best.get(y, 0))
    want = [(k, n, m, g, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest, o)
            for k, n, m, g, links, digest, o in found]
    same_rows(jobs.token_alignment_job(spark, data_dir).collect(), want)
    assert sum(w[1] > 0 for w in want) > 100
    empty = token_alignment.aligned(docs.limit(0), tokenizer_dir)
    assert token_alignment.with_link_counts(empty, tokenizer_dir).count() == 0


def test_suffixes_are_in_order():
    draw = random.Random(2)
    for _ in range(50):
        numbers = draw.choices(range(1, 4), k=draw.randint(1, 40))
        tree, places = SuffixTree(np.array(numbers)), range(len(numbers) + 1)
        assert [int(tree.rank[k]) for k in sorted(places, key=lambda k: numbers[k:])] == list(places)
        pairs = [(i, j) for i in places for j in places if i != j]
        common = [len(os.path.commonprefix([numbers[i:], numbers[j:]])) for i, j in pairs]
        assert tree.common(*np.array(pairs).T).tolist() == common


def runs_by_comparison(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        equal = [words[k] == words[k + period] for k in range(len(words) - period)] + [False]
        start = None
        for k, same in enumerate(equal):
            if same and start is None:
                start = k
            elif not same and start is not None:
                if k - start + period >= max(24, 3 * period):
                    # A longer period of the same stretch is a multiple of its smallest.
                    found.setdefault((start, k - start + period), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_comparing_all_periods(spark):
    draw, rows = random.Random(3), [(0, None), (1, ""), (2, "x " * 23), (3, "x\t" * 24), (4, "no run here")]
    while len(rows) < 400:
        words = []
        while len(words) < draw.randint(5, 160):
            words += (draw.choices("abc", k=draw.randint(1, 9)) * draw.randint(1, 12))[: draw.randint(1, 80)]
        rows.append((len(rows), " ".join(words)))
    docs, want = spark.createDataFrame([*rows, (None, rows[9][1])], "doc_id long, text string"), []
    for doc_id, text in [*rows, (None, rows[9][1])]:
        words = (text or "").split()
        runs = runs_by_comparison(words)
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        s, n, p = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else (None,) * 3
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        want.append((doc_id, len(runs), s, n, p, 1000 * n // p if runs else None, sha("".join(f"{s},{n},{p}\n" for s, n, p in runs)), sha(kept)))
    same_rows(jobs.run_digests(docs).collect(), want)
    assert sum(w[1] > 1 for w in want) > 20
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_a_run_of_many_words_is_one_row(spark):
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("up and down "), 20_000).alias("text"))
    (row,) = periodic_runs.periodic_runs(docs).collect()
    assert [tuple(r) for r in row.runs] == [(0, 60_000, 3)] and row.collapsed == "up and down"
