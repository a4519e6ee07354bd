"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopfloor.llm import embedding_dedup, exact_dedup, mixing, packing, pii, quality, simhash, tables, toxicity, url_filter, warc
from shopfloor.llm.components import connected_components
from shopfloor.llm.url_examples import labelled_urls

# Made-up texts: NULL, empty, white space only, repeats, a very long one.
WORDS = "the quick brown fox jumps over a lazy dog while seven ships sail north to the cold harbour of home".split()
LONG = " ".join(WORDS[(k * k + k // 7) % len(WORDS)] + str(k % 97) for k in range(30_000))
ROWS = [
    (1, None, "x"), (2, "", "y"), (3, " \t\n", None), (4, "a  b\tc", "x"), (5, "a b c", "x"), (5, "a b c", "x"),
    (6, LONG, "x"), (7, LONG + " tail", "x"), (None, "no id", "x"), (8, "Ünïcode 😀 text", "z"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # The last columns clash with names that the operators use themselves.
    return spark.createDataFrame([(*r, 9, "q", "w") for r in ROWS], "doc_id long, text string, lang string, length long, digest string, tokens string")


def same_rows(got, want):
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_components_reach_the_smallest_node(spark):
    links = [(5, 4), (4, 3), (3, 9), (7, 8), (8, 7), (6, 6), (None, 1)] + [(k, k + 1) for k in range(20, 60)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert found == {3: 3, 4: 3, 5: 3, 9: 3, 7: 7, 8: 7} | dict.fromkeys(range(20, 61), 20)


def test_components_of_a_long_chain(spark):
    links = spark.range(5000).selectExpr("id AS a", "id + 1 AS b")
    found = connected_components(links, "a", "b")
    assert found.count() == 5001 and found.where("component != 0").isEmpty()


def test_large_and_small_groups_join_alike(spark, monkeypatch):
    monkeypatch.setattr(tables, "LARGEST_GROUPS", 2)
    # One group with a third of the rows, three of equal size, and one that is missing on the other side.
    rows = spark.createDataFrame([(k, k % 3 and 1 + k % 4) for k in range(60)], "id long, key long")
    groups = rows.where("key != 4").groupBy("key").count()
    for how in ("inner", "left"):
        same_rows(tables.join_groups(rows, groups, ["key"], "count", how).collect(), rows.join(groups, "key", how).collect())


def test_exact_copies(docs):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_copies(docs).collect()}
    assert got == {
        (1, 1, 2, True), (2, 1, 2, False), (3, 3, 1, True), (4, 4, 3, True), (5, 4, 3, False), (6, 6, 1, True), (7, 7, 1, True),
        (None, None, 1, True), (8, 8, 1, True),
    }
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    same_rows([r.doc_id for r in kept.collect()], [1, 3, 4, 6, 7, None, 8])
    assert exact_dedup.exact_copies(docs.limit(0)).count() == 0


def test_a_full_filter_costs_no_copy(spark):
    rows = spark.range(40_000).selectExpr("sha2(cast(id % 30000 as string), 256) AS digest")
    flagged = exact_dedup.with_repeat_flag(rows, *exact_dedup.repeat_filter(rows, max_bytes=4096))
    assert flagged.groupBy("digest").count().where("count > 1").join(flagged.where("NOT may_repeat"), "digest").count() == 0


def test_fingerprint_is_a_majority_of_shingle_hashes():
    import xxhash

    for text, shingles in (("", []), ("A b", ["a b"]), ("One two\tthree  FOUR", ["one two three", "two three four"])):
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_tree_loses_no_link(spark, monkeypatch):
    random = np.random.default_rng(3)
    base = random.integers(0, 2**63, 1500, dtype=np.uint64)
    near = base[:300] ^ (np.uint64(1) << random.integers(0, 64, 300).astype(np.uint64))
    near = np.concatenate([near, near[:200] ^ (np.uint64(1) << random.integers(0, 64, 200).astype(np.uint64))])
    dense = base[0] ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))
    prints = np.unique(np.concatenate([base, near, dense]))
    # Small leaves and blocks, so that both borders and split leaves occur.
    monkeypatch.setattr(simhash, "LEAF_ROWS", 50)
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 300)
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    got = {}
    for node, root in connected_components(simhash.near_links(table, 2), "a", "b").collect():
        got.setdefault(root, set()).add(node)
    group = {int(p): {int(p)} for p in prints.view(np.int64)}
    for k, p in enumerate(prints):
        for q in prints[k + 1 :][np.bitwise_count(prints[k + 1 :] ^ p) <= 2]:
            a, b = (group[int(x.view(np.int64))] for x in (p, q))
            if a is not b:
                a |= b
                group.update(dict.fromkeys(b, a))
    same_rows([sorted(s) for s in got.values()], {str(sorted(s)): sorted(s) for s in group.values() if len(s) > 1}.values())


def test_near_copies_keep_the_smallest_id(docs):
    got = {(r.doc_id, r.component_id) for r in simhash.simhash_components(docs).collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 6), (7, 6), (None, None), (8, 8)}
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    same_rows([r.doc_id for r in kept.collect()], [1, 4, 6, None, 8])


def test_packing_round_trip(docs):
    window = 64
    pieces = packing.pack(docs.repartition(4), os.environ["TOKENIZER_DIR"], window).collect()
    pieces.sort(key=lambda p: (p.sequence_id, p.offset))
    assert [p.sequence_id * window + p.offset for p in pieces] == list(np.cumsum([0] + [p.length for p in pieces])[:-1])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text, _ in {r for r in ROWS if r[0] != 5}:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.tokens for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] and own[0].doc_tokens == len(ids)
    assert sum(p.start == 0 for p in pieces) == len(ROWS)


def test_archive_round_trip(spark, scratch):
    body = "<p>" + "é" * 600 + "\r\n\r\nWARC/1.1\r\n"
    pages = [(1, "http://a/ b\n", body), (2, None, body), (3, "http://c/", "short"), (4, "u", "short"), (5, "u", None), (6, "u", body)]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(1), f"{scratch}/w")
    got = warc.read_warc(spark, f"{scratch}/w").withColumn("page_id", warc.page_number("record_id")).collect()
    assert not any(r.problem for r in got)
    for page_id, _, html in pages:
        (record,) = (r for r in got if r.page_id == page_id)
        data = (html or "").encode()
        assert (record.payload_length, record.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert record.record_type == ("revisit" if page_id in (1, 2) else "response")
        assert record.payload == (None if page_id in (1, 2) else data)
        assert record.refers_to == ("<urn:page:6>" if page_id in (1, 2) else None)


def record(k: int, text: bytes) -> bytes:
    head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{k}>\r\nWARC-Payload-Digest: sha1:{hashlib.sha1(text).hexdigest()}"
    return f"{head}\r\nContent-Length: {len(text)}\r\n\r\n".encode() + text + b"\r\n\r\n"


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reader_salvages_records_after_damage(pack):
    whole = [pack(record(k, b"text %d " % k * 50)) for k in range(5)]
    # Deliberately corrupted: one record has changed bytes, another has lost its end.
    half = len(whole[1]) // 2
    damaged = [whole[0], whole[1][:half] + b"####" + whole[1][half + 4 :], whole[2], whole[3][:half], whole[4]]
    found = list(warc.salvage(b"".join(damaged)))
    assert [r["record_id"] for r in found if not r.get("problem")] == [f"<urn:page:{k}>" for k in (0, 2, 4)]
    assert [(r["position"], r["length"]) for r in found if r.get("problem")] == [
        (len(whole[0]), len(whole[1])), (sum(map(len, damaged[:3])), half),
    ]


def test_personal_data_equals_whole_text_search():
    # All of these items are made up.
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    random = np.random.default_rng(5)
    pieces = ["a.b@c.de", "x@y", "@", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (017) 555-7713", "+", "é", " ", ".", "7", "-", "@z.org"]
    for _ in range(300):
        text = "".join(random.choice(pieces, 12))
        for kind, start, end in (found := pii.find_spans(text)):
            assert kind not in patterns or re.fullmatch(patterns[kind], text[start:end])
        matches = {(kind, m.start(), m.end()) for kind, p in patterns.items() for m in re.finditer(p, text)}
        kept = {m for m in matches if valid(m[0], text[m[1] : m[2]])}
        assert {s for s in found if s[0] in patterns} == kept


def valid(kind: str, item: str) -> bool:
    digits = re.sub("[^0-9]", "", item)
    luhn = sum(int(d) if k % 2 == 0 else int("0246813579"[int(d)]) for k, d in enumerate(reversed(digits))) % 10 == 0
    return {
        "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in item.split(".")),
        "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15,
    }[kind]


def test_personal_data_finds_accounts_and_user_addresses(docs):
    text = "IBAN: DE89 3704 0044 0532 0130 00, iban DE00 3704 0044 0532 0130 00 and ftp://me:pw@host"
    assert [(k, text[a:b]) for k, a, b in pii.find_spans(text)] == [
        ("address", "ftp://me:pw@host"), ("account", "DE89 3704 0044 0532 0130 00"),
    ]
    assert pii.personal_data(docs).where("size(spans) = 0").count() == len(ROWS)


def test_toxicity_generalises_to_misspellings(docs):
    # Made-up texts; the insults are mild on purpose.
    random = np.random.default_rng(1)
    insults = ["blockhead", "numbskull", "dimwit"]
    texts = [" ".join(random.choice(WORDS, 40)) for _ in range(240)]
    label = np.arange(240) % 3 == 0
    texts = [f"{t} {random.choice(insults)} {random.choice(WORDS)} {random.choice(insults)}" if bad else t for t, bad in zip(texts, label, strict=True)]
    model = toxicity.train(texts[:180], label[:180])
    assert np.mean([(model.score(t) >= 0.5) == bad for t, bad in zip(texts[180:], label[180:], strict=True)]) > 0.95
    assert model.score("you blockheadd") > model.score("you harbour")
    scores = [r.toxicity for r in toxicity.with_toxicity(docs, model).collect()]
    assert len(scores) == len(ROWS) and all(0 <= s <= 1 for s in scores)


def test_quality_tells_junk_from_prose(docs):
    random = np.random.default_rng(2)
    texts = [" ".join(random.choice(WORDS, random.integers(5, 200))) for _ in range(200)]
    good = np.arange(200) % 4 > 0
    texts = [t if ok else t.replace(" ", "$$ ") for t, ok in zip(texts, good, strict=True)]
    model = quality.train(texts[:150], good[:150])
    assert np.mean((model.scores(texts[150:]) >= 0.5) == good[150:]) > 0.95
    # Every byte lies in some chunk.
    assert sum(c.astype(bool).sum() for c in quality.chunks("x" * 5000)) >= 5000
    assert quality.with_quality(docs, model).where("quality BETWEEN 0 AND 1").count() == len(ROWS)


def test_single_label_gives_its_share():
    assert toxicity.train(["a", "b"], np.array([0, 0])).score("a") < 0.5 < quality.train(["a", "b"], np.array([1, 1])).scores(["a"])[0]


def test_url_verdicts(spark):
    rules = [url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow")]
    urls = ["HTTP://WWW.Example.NET/en/1?x#y", "http://example.net/de/", "http://badexample.net", "http://cheap-pills.example/x", "no scheme", None, "http://library.example/a"]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")
    model = url_filter.fit_url_model(spark.createDataFrame(labelled_urls(), "url string, blocked int"))
    got = [tuple(r)[1:5] for r in url_filter.judge_urls(pages, rules, model).orderBy("page_id").collect()]
    assert got[:4] == [
        ("www.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de/", "net/", "block"),
        ("badexample.net", "", None, got[2][3]), ("cheap-pills.example", "/x", None, "block"),
    ]
    assert [g[:3] for g in got[4:6]] == [("", "", None)] * 2 and got[6][3] == "allow"


def test_mixing_meets_its_targets(spark):
    # Two made-up languages, unevenly spread.
    random = np.random.default_rng(4)
    texts = [(k, " ".join(random.choice(["la", "casa", "verde"] if k % 5 == 0 else WORDS, 30)), "b" if k % 5 == 0 else "a") for k in range(300)]
    docs = spark.createDataFrame([*texts, (None, None, None)], "doc_id long, text string, domain string")
    rates = mixing.document_rates(docs.drop("domain"), docs, {"a": 1, "b": 1}, os.environ["TOKENIZER_DIR"]).toPandas()
    packed = packing.pack(docs, os.environ["TOKENIZER_DIR"]).where("start = 0").select("doc_id", "doc_tokens").toPandas()
    lengths = rates[["doc_id"]].merge(packed, on="doc_id").doc_tokens
    tokens = {d: sum(p[d] * r * n for p, r, n in zip(rates.posteriors, rates.rate, lengths, strict=True)) for d in "ab"}
    assert tokens["a"] == pytest.approx(tokens["b"], rel=1e-3) and rates.rate.min() >= 0 and len(rates) == 301
    mixed = mixing.mix(docs, docs, {"a": 1, "b": 1}, os.environ["TOKENIZER_DIR"])
    counts = packing.pack(mixed, os.environ["TOKENIZER_DIR"], doc_id="domain").groupBy("doc_id").agg({"length": "sum"}).collect()
    counts = dict(map(tuple, counts))
    assert mixed.columns == docs.columns and mixed.where("domain = 'a'").count() >= 240 and counts["b"] == pytest.approx(counts["a"], rel=0.05)
    assert mixing.mix(docs.limit(0), docs, {"a": 1, "b": 1}, os.environ["TOKENIZER_DIR"]).count() == 0


def test_near_vectors_equal_brute_force(spark):
    random = np.random.default_rng(6)
    centers = random.normal(size=(40, 16))
    rows = [(k, (centers[k % 40] + random.normal(size=16) * 0.12).astype(np.float32).tolist(), k % 2) for k in range(900)]
    rows += [(2000 + k, rows[3][1], 1) for k in range(30)]
    odd = [(5000, None, 1), (5001, [0.0] * 16, 1), (5002, [1.0, None], 1), (5003, [float("nan")] * 16, 1), (5004, rows[0][1], None), (5005, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_vectors(table).collect()}
    unit = np.array([r[1] for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array([r[2] for r in rows])[:, None] == np.array([r[2] for r in rows]))
    np.fill_diagonal(near, False)
    true = near.sum(axis=1)
    assert sum(got[r[0]][0] for r in rows) >= 0.98 * true.sum() and all(got[r[0]][0] <= n for r, n in zip(rows, true, strict=True))
    assert all(got[r[0]] == (0, r[0], True) for r in odd) and len(got) == len(rows) + len(odd)


def test_near_vectors_link_tight_groups(spark):
    # Made-up groups of near copies at cosine 0.999 in pairs at 0.986: more links inside each than a list has room for.
    random, rows = np.random.default_rng(8), []
    for pair in range(30):
        center, aside = np.linalg.qr(random.normal(size=(16, 2)))[0].T
        for middle in (center, center + aside * 0.169):
            rows += [(len(rows) + k, (middle + random.normal(size=16) * 0.004).tolist(), pair % 2) for k in range(12)]
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.98) & (np.array([r[2] for r in rows])[:, None] == np.array([r[2] for r in rows]))
    assert (true.sum(axis=1) >= 24).all()
    got = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).orderBy("vec_id").collect()
    assert [r.n_links for r in got] == (true.sum(axis=1) - 1).tolist()
    assert sum(r.kept for r in got) == 30


def test_audit_sees_small_groups_beside_a_large_one(spark):
    # Made-up vectors: a third are near copies of each other, the others are pairs, none of which was found.
    random = np.random.default_rng(9)
    center, others = random.normal(size=16), random.normal(size=(300, 16))
    vectors = [*(center + random.normal(size=(300, 16)) * 0.01), *others, *(others * 1.5)]
    nodes = spark.createDataFrame([(k, v.tolist(), 1, 1) for k, v in enumerate(vectors)], "node long, embedding array<double>, label int, copies long")
    found = spark.createDataFrame([(k, 299) for k in range(300)], "node long, links long")
    assert embedding_dedup._audit(nodes, found, 900, 0.98) < 0.1


def test_checksums_are_those_of_the_token_ids(docs):
    piece = packing.pack(docs.where("doc_id = 5"), os.environ["TOKENIZER_DIR"]).selectExpr("crc32(tokens) AS c", "tokens").first()
    assert piece.c == zlib.crc32(piece.tokens)
