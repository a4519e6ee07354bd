"""Jobs over a data folder: each takes the session and the folder, reads whole tables and returns a table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import bpe, embedding_dedup, exact_dedup, mixing, packing, periodic_runs, pii, quality, simhash, token_alignment, toxicity, url_filter, warc
from shopfloor.llm.tables import training_sample
from shopfloor.llm.url_examples import labelled_urls
from shopfloor.sources.tables import read_table
from shopfloor.sources.workspace import new_run_dir, stored

DOMAIN_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
URL_RULES = (
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: one of ``parts`` shares, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def labelled_documents(spark: SparkSession, data_dir: str, use: Column | None = None, max_rows: int = 4000) -> DataFrame:
    """A training sample of documents with a row in ``labels``, of those whose doc_id meets ``use``."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality", "toxic")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.col("lang").alias("domain"))
    return training_sample(docs, labels if use is None else labels.where(use), max_rows)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from four fifths of the labels."""
    held = held_out(5, 0)
    model = toxicity.fit_toxicity(labelled_documents(spark, data_dir, ~held))
    scored = toxicity.with_toxicity(read_table(spark, data_dir, "documents").select("doc_id", "text"), model, name="score")
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from three quarters of the labels."""
    held = held_out(4, 2)
    model = quality.fit_quality(labelled_documents(spark, data_dir, ~held))
    scored = quality.with_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"), model, name="score")
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's token ids."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")


def archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives, and what a reader finds there."""
    path = new_run_dir(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), path)
    records = warc.good_records(spark, path, new_run_dir(spark, "warc-gaps"))
    return records.select(
        warc.page_number(F.col("record_id")).alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest",
        "record_type", warc.page_number(F.col("refers_to")).alias("refers_to"),
    )


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each text."""
    return exact_dedup.exact_copies(read_table(spark, data_dir, "documents"))


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    examples = spark.createDataFrame(labelled_urls(), "url string, blocked int")
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES, url_filter.fit_url_model(examples))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.personal_data(read_table(spark, data_dir, "documents"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = ("email", "ip", "card", "phone")
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of(*base)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.simhash_components(read_table(spark, data_dir, "documents"))


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that the languages match their target weights."""
    labelled = labelled_documents(spark, data_dir, max_rows=2000)
    return mixing.document_rates(read_table(spark, data_dir, "documents"), labelled, DOMAIN_WEIGHTS, os.environ["TOKENIZER_DIR"])


def near_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return embedding_dedup.near_vectors(read_table(spark, data_dir, "embeddings"))


def token_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how common their links are in all of them."""
    found = token_alignment.aligned(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
    # Stored without the written groups, which are several times as long as the texts.
    found = stored(found.select(
        "doc_id", "n_a", "n_b", "n_groups", (F.length("links") / 4).cast("long").alias("n_links"), "n_overlaps",
        F.coalesce(F.sha2("groups", 256), F.lit("")).alias("groups_sha256"), "links",
    ), "aligned-tokens")
    return token_alignment.with_link_counts(found, os.environ["TOKENIZER_DIR"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps"
    )


def round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, with a digest of both."""
    found = bpe.encoded(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"], decode=True)
    return found.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the one with most periods, and digests of all runs and of the collapsed text."""
    rank = lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    found = periodic_runs.periodic_runs(docs).withColumn("best", F.array_max(F.transform("runs", rank)))
    start, length, period = -F.col("best.start"), F.col("best.length"), -F.col("best.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        ((1000 * length - F.pmod(1000 * length, period)) / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
