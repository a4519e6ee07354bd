"""The values that the corpus jobs return, compared with plain Python on small tables made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from shopfloor.llm import jobs, simhash, toxicity, url_filter, warc
from shopfloor.llm.url_examples import labelled_urls

# Made-up texts with spaces of all kinds, repeats, NULL and made-up personal data.
TEXTS = [None, "", " \t ", "a  b", "a\x0bb", "a\u00a0b", "a b ", "mail jo@site.example or +49 (30) 1234567 from 10.0.0.300 and 10.0.0.3", "é a@b.c", "a b"]
# Made-up insults and ordinary words, to learn labels from.
RUDE, KIND = "gronk splat", "the crew checks the press before noon"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    texts = dict(enumerate(TEXTS)) | {k: f"{KIND} {RUDE if k % 3 == 0 else 'again'} {k % 7}" for k in range(100, 220)}
    docs = spark.createDataFrame([(k, t, "en", "s", 1) for k, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(k, int(k % 3 != 0), int(k % 3 == 0)) for k in range(100, 220)] + [(0, 1, 0), (1, None, None)], "doc_id long, quality int, toxic int")
    html = [None, "", "short", "short", "x" * 1000, "x" * 1000, "é" * 600, "x" * 1000]
    pages = spark.createDataFrame([(k, f"http://site.example/{k}", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    for name, table in (("documents", docs), ("labels", labels), ("pages", pages)):
        table.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path, texts, dict(enumerate(html))


@pytest.mark.parametrize("job, parts, part, cut", [(jobs.toxicity_job, 5, 0, 0.5), (jobs.quality_job, 4, 2, 0.7)], ids=["toxicity", "quality"])
def test_scores(spark, folder, job, parts, part, cut):
    path, texts, _ = folder
    found = job(spark, path).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == part)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= cut)


def test_toxic_words_are_found(spark, folder):
    path, texts, _ = folder
    found = {r.doc_id: r.predicted for r in jobs.toxicity_job(spark, path).collect()}
    assert all(found[k] == (k % 3 == 0) for k in texts if k >= 100)


def test_exact_copies_equal_brute_force(spark, folder):
    path, texts, _ = folder
    groups: dict[str, list[int]] = {}
    for k, t in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(k)
    want = {(k, min(ids), len(ids), k == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for k in ids}
    assert {tuple(r) for r in jobs.exact_copies_job(spark, path).collect()} == want


def components(ids: list[int], linked) -> dict[int, int]:
    """The smallest id that links reach from each id, by trying all pairs."""
    low = {k: k for k in ids}
    for a in ids:
        for b in ids:
            if a < b and low[a] != low[b] and linked(a, b):
                old, new = max(low[a], low[b]), min(low[a], low[b])
                low = {k: new if v == old else v for k, v in low.items()}
    return low


def test_near_copies_equal_brute_force(spark, folder):
    path, texts, _ = folder
    prints = {}
    for k, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        prints[k] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    low = components(list(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {tuple(r) for r in jobs.near_copies_job(spark, path).collect()} == {(k, f"{prints[k]:016x}", low[k]) for k in texts}


def test_near_vectors_equal_brute_force(spark, tmp_path):
    random = np.random.default_rng(3)
    centers = random.normal(size=(12, 8))
    # Made-up vectors: loose groups in two labels, whose outer members are linked only through others, and copies of one.
    rows = [(k, (centers[k % 12] + random.normal(size=8) * 0.15).astype(np.float32).tolist(), k % 2) for k in range(240)]
    rows += [(300 + k, rows[5][1], 1) for k in range(12)]
    odd = [(400, None, 1), (401, [0.0] * 8, 1), (402, rows[0][1], None), (403, [1.0, None], 0)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    unit = np.array([r[1] for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    at = {r[0]: k for k, r in enumerate(rows)}
    low = components(list(at), lambda a, b: near[at[a], at[b]])
    want = {(k, int(near[at[k]].sum()), low[k], low[k] == k) for k in at} | {(r[0], 0, r[0], True) for r in odd}
    assert {tuple(r)[:4] for r in jobs.near_vectors_job(spark, str(tmp_path)).select("vec_id", "n_links", "component_id", "kept").collect()} == want


def test_packed_pieces_are_whole(spark, folder):
    path, texts, _ = folder
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = {}, {}
    for r in jobs.packing_job(spark, path).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(pieces) == sorted(texts)
    for k, own in pieces.items():
        ids, at = np.array([*tokenizer.encode(texts[k] or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for r in sorted(own, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_personal_data(spark, folder):
    found = {r.doc_id: r for r in jobs.personal_data_job(spark, folder[0]).collect()}
    text = TEXTS[7]
    at = lambda kind, part: f"{kind}:{text.index(part)}:{text.index(part) + len(part)}"
    spans = [at("email", "jo@site.example"), f"ip:{len(text) - 8}:{len(text)}", at("phone", "+49 (30) 1234567")]
    r = found[7]
    assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == (1, 1, 0, 1)
    assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest() and set(spans) <= set(r.spans.split(","))
    assert found[8].spans.split(",")[0] == "email:2:7"
    assert (found[0].n_email, found[0].base_sha256, found[0].spans) == (0, hashlib.sha256(b"").hexdigest(), "")


def test_archive(spark, folder):
    path, _, html = folder
    want = set()
    for k, h in html.items():
        data = (h or "").encode()
        last = max(j for j, other in html.items() if (other or "") == (h or ""))
        revisit = len(data) >= 1000 and last != k
        want.add((k, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", last if revisit else None))
    assert {tuple(r)[:5] for r in jobs.archive_job(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()} == want


def record(k: int, text: bytes, digest: str) -> bytes:
    head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{k}>\r\nWARC-Payload-Digest: {digest}\r\nContent-Length: {len(text)}\r\n\r\n"
    return head.encode() + text + b"\r\n\r\n"


def test_digests_of_all_forms_are_checked():
    sha1, sha256 = hashlib.sha1(b"text"), hashlib.sha256(b"text")
    forms = ["sha1:" + sha1.hexdigest(), "SHA1:" + sha1.hexdigest().upper(), "sha1:" + base64.b32encode(sha1.digest()).decode(), "sha-256:" + sha256.hexdigest()]
    for form in forms:
        good, = warc.salvage(record(1, b"text", form))
        assert good["digest_checked"] and good["payload_digest"] in (sha1.hexdigest(), sha256.hexdigest())
        damaged, = warc.salvage(record(1, b"tExt", form))
        assert damaged["problem"] == "payload does not match its digest"
    unknown, = warc.salvage(record(1, b"text", "crc:12"))
    assert not unknown["digest_checked"] and unknown["payload_digest"] == "crc:12"


def test_damaged_stretches_are_listed(spark, tmp_path):
    # A made-up archive with noise between two good records.
    good = record(1, b"one", ""), record(2, b"two", "")
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(good[0] + b"noise" + good[1])
    records = warc.good_records(spark, str(tmp_path / "in"), str(tmp_path / "gaps"))
    assert [warc_id for warc_id, in records.orderBy("position").select("record_id").collect()] == ["<urn:page:1>", "<urn:page:2>"]
    gap, = spark.read.parquet(str(tmp_path / "gaps")).collect()
    assert (gap.position, gap.length, gap.problem) == (len(good[0]), 5, "no version line")


def test_addresses_are_judged_as_in_plain_python(spark):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("org", "/fr/"): "allow"}
    urls = [f"{scheme}{host}{rest}" for scheme in ("https://", "x:", "a://b://") for host in ("Example.NET", "a.org", "borg", "badexample.net", "")
            for rest in ("", "/en/1", "/fr/?q=://", "#/en/", "?/fr/")] + [None]
    model = url_filter.train([])
    judged = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), [url_filter.Rule(*r, v) for r, v in rules.items()], model)
    for r in judged.collect():
        rest = (urls[r.page_id] or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = host.lower()
        fits = [(h + p, v) for (h, p), v in rules.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *max(fits, key=lambda f: len(f[0]), default=(None, "block")))


def test_address_model_on_held_out_addresses():
    rows = [(*re.match(r"https://([^/?]*)([^?]*)", url).groups(), blocked) for url, blocked in labelled_urls()]
    model = url_filter.train(rows[:2400])
    assert sum((model.score(host, path) >= 0.5) == blocked for host, path, blocked in rows[2400:]) >= 0.95 * 600


def test_rows_are_dropped_whatever_their_columns_are_called(spark):
    # Made-up rows with a dot in one name and the operators' own names in others.
    long = " ".join(f"word{k}" for k in range(400))
    rows = [(1, KIND, 5, "a", "b"), (2, RUDE, 5, "a", "b"), (3, long, 5, "a", "b"), (4, long + " ", 5, "a", "b"), (None, long, 5, "a", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `n.chars` long, toxicity string, digest string")
    model = toxicity.train([KIND, f"{KIND} {RUDE}"] * 40, [0, 1] * 40)
    calm = toxicity.drop_toxic(docs, model)
    assert calm.columns == docs.columns and sorted(map(str, calm.collect())) == sorted(map(str, docs.where("doc_id IS NULL OR doc_id != 2").collect()))
    single = simhash.drop_near_copies(docs)
    assert single.columns == docs.columns and sorted(map(str, single.collect())) == sorted(map(str, docs.where("doc_id IS NULL OR doc_id != 4").collect()))
