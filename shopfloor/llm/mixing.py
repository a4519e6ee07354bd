"""Mixing a corpus to target weights with soft domain membership.

A classifier trained on a labelled table gives every document a probability
for each domain, so a text between two domains counts for both. Document
rates (how often a document is used on average) then start at 1 and move
against the gradient of the squared gap between the expected tokens of each
domain and their targets, never below the lowest rate allowed. Tokens are
those that packing makes of a document, its end token included. The steps are
added up before they are cut at that rate, so a rate follows from the
document's own probabilities and one number per domain; nothing else has to
be kept or collected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.packing import encoding, read_ranks, token_ids
from shopfloor.llm.subwords import parts, word_ngrams
from shopfloor.llm.tables import whole_text
from shopfloor.sources.workspace import stored

SIZES, BUCKETS = (3,), 1 << 11


@dataclass(frozen=True)
class DomainModel:
    """A softmax regression on the shares of hashed character trigrams."""

    domains: tuple[str, ...]
    weights: np.ndarray

    def posteriors(self, texts: list[str]) -> np.ndarray:
        """The probability of each text for each domain."""
        return _softmax(np.stack([trigram_shares(t) for t in texts]) @ self.weights if texts else np.zeros((0, len(self.domains))))


def trigram_shares(text: str) -> np.ndarray:
    """The scaled share of each trigram bucket, followed by a constant."""
    counts = np.zeros(BUCKETS + 1)
    for part in parts(text):
        _, found, _ = word_ngrams(part, SIZES, BUCKETS)
        counts[:BUCKETS] += np.bincount(found, minlength=BUCKETS)
    counts[:BUCKETS] = np.sqrt(counts[:BUCKETS] / max(1, counts.sum()))
    counts[BUCKETS] = 1
    return counts


def _softmax(logits: np.ndarray) -> np.ndarray:
    share = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf if logits.size else 0))
    return share / share.sum(axis=1, keepdims=True)


def train(texts: list[str], domain: list[str], domains: tuple[str, ...], steps: int = 150) -> DomainModel:
    """Fit by gradient descent; without texts all domains are equally likely."""
    weights = np.zeros((BUCKETS + 1, len(domains)))
    if texts:
        shares = np.stack([trigram_shares(t) for t in texts])
        wanted = np.array([[d == name for name in domains] for d in domain], float)
        for _ in range(steps):
            weights -= 8 * (shares.T @ (_softmax(shares @ weights) - wanted) / len(texts) + 1e-5 * weights)
    return DomainModel(domains, weights)


def fit_domains(labelled: DataFrame, domains: tuple[str, ...]) -> DomainModel:
    """Train on ``text`` and ``domain`` of a bounded sample, such as ``training_sample`` takes.

    Rows of other domains or none are not used.
    """
    rows = sorted(labelled.where(F.col("domain").isin(*domains)).select(whole_text(), "domain").collect())
    return train([r[0] for r in rows], [r[1] for r in rows], domains)


@dataclass(frozen=True)
class Mixture:
    """What a document's rate follows from: the classifier, one pull per domain, and the lowest rate."""

    model: DomainModel
    pulls: tuple[float, ...]
    lowest: float

    def rate(self) -> Column:
        """The rate of a row that has ``posteriors``."""
        return _rate(self.pulls, self.lowest)


def _rate(pulls: tuple[float, ...], lowest: float) -> Column:
    moved = reduce(add, (F.col("posteriors")[k] * F.lit(float(pull)) for k, pull in enumerate(pulls)), F.lit(1.0))
    return F.greatest(F.lit(float(lowest)), moved)


def with_posteriors(docs: DataFrame, model: DomainModel, text: str = "text") -> DataFrame:
    """Add ``posteriors``, the probability of each domain; NULL counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def domains(texts: pd.Series) -> pd.Series:
        return pd.Series([p for k in range(0, len(texts), 256) for p in shared.value.posteriors(texts.iloc[k : k + 256].tolist())], dtype=object)

    return docs.withColumn("posteriors", domains(whole_text(text)))


def with_tokens(docs: DataFrame, tokenizer_dir: str, text: str = "text") -> DataFrame:
    """Add ``tokens``, the number of tokens that packing makes of the document; NULL counts as empty."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoder = encoding(ranks.value)
        return pd.Series([len(token_ids(encoder, t)) for t in texts], dtype="int64")

    return docs.withColumn("tokens", count(whole_text(text)))


def fit_mixture(scored: DataFrame, model: DomainModel, targets: dict[str, float], keep_all: bool = False, steps: int = 40) -> Mixture:
    """Find the rates at which the expected tokens of each domain match ``targets`` (weights, in any unit).

    The total stays that of the table. With ``keep_all`` no rate falls below
    1, and the total grows as far as the most plentiful domain needs.
    Each step is one aggregation of ``scored`` (``tokens``, ``posteriors``)
    to a few sums. A domain that no document belongs to cannot reach its
    target; the others still do.
    """
    size, lowest = len(model.domains), float(keep_all)
    weights = np.array([targets[d] for d in model.domains], float)
    tokens, of = F.col("tokens").cast("double"), [F.col("posteriors")[k] for k in range(size)]
    present = np.array([x or 0.0 for x in scored.agg(*(F.sum(tokens * p) for p in of)).first()])
    total = (present / weights).max() * weights.sum() if keep_all else present.sum()
    wanted, pulls, best = total * weights / weights.sum(), np.zeros(size), None
    step = 1.0
    for _ in range(steps):
        rate = _rate(tuple(pulls), lowest)
        free = F.when(rate > lowest, tokens).otherwise(0.0) if best else tokens
        pairs = [(i, j) for i in range(size) for j in range(i, size)]
        sums = scored.agg(*(F.sum(rate * tokens * p) for p in of), *(F.sum(free * of[i] * of[j]) for i, j in pairs)).first()
        sums = np.array([x or 0.0 for x in sums])
        gap = wanted - sums[:size]
        off = np.abs(gap).sum() / max(1.0, total)
        if best is None or off < best[0]:
            best, step = (off, pulls, gap, sums), min(1.0, 2 * step)
        else:
            step /= 2
        if best[0] < 1e-6 or step < 1e-3:
            break
        _, pulls, gap, sums = best
        curve = np.zeros((size, size))
        for (i, j), value in zip(pairs, sums[size:], strict=True):
            curve[i, j] = curve[j, i] = value
        # Scaling the gradient by the domains' overlaps lets a few steps do.
        pulls = pulls + step * (np.linalg.pinv(curve, rcond=1e-9, hermitian=True) @ gap)
    return Mixture(model, tuple(map(float, best[1])), lowest)


def copies(rate: Column, key: Column) -> Column:
    """How often a row with this rate is used: its rate, rounded up or down by the hash of ``key``."""
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 40)) / float(1 << 40)
    return F.floor(rate + draw).cast("int")


def document_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], tokenizer_dir: str, keep_all: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``tokens``, ``posteriors`` by domain, ``rate`` and ``copies``.

    Rows with a NULL id or text are mixed like any others; a text without
    words has the classifier's prior probabilities.
    """
    model = fit_domains(labelled, tuple(targets))
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), whole_text().alias("text"))
    scored = stored(with_tokens(with_posteriors(rows, model), tokenizer_dir).drop("text"), "domain-posteriors")
    rate = fit_mixture(scored, model, targets, keep_all).rate()
    named = F.map_from_arrays(F.array(*map(F.lit, model.domains)), F.col("posteriors"))
    return scored.select("doc_id", "tokens", named.alias("posteriors"), rate.alias("rate"), copies(rate, F.col("key")).alias("copies"))


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], tokenizer_dir: str) -> DataFrame:
    """``docs`` mixed to the target weights: every row stays, and rows of scarce domains are repeated.

    Rates are worked out anew for every row, so texts are not shuffled.
    """
    model = fit_domains(labelled, tuple(targets))
    scored = stored(with_tokens(with_posteriors(docs.select("text"), model), tokenizer_dir).select("tokens", "posteriors"), "domain-posteriors")
    rate = fit_mixture(scored, model, targets, keep_all=True).rate()
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")
    times = F.greatest(F.lit(1), copies(rate, F.xxhash64("row.doc_id", "text")))
    return with_posteriors(whole, model).select("row", F.explode(F.sequence(F.lit(1), times))).select("row.*")
