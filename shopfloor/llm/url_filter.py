"""Blocking web pages by their address: explicit rules first, a learned model for all other addresses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.logistic import sigmoid
from shopfloor.llm.subwords import word_ngrams

SIZES, BUCKETS = (3, 4, 5), 1 << 14


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: str = "url") -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: str = "url") -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression on hashed character n-grams of host and path."""

    weights: np.ndarray
    bias: float

    def score(self, host: str, path: str) -> float:
        """The probability that a page at this address should be blocked."""
        found = ngrams(host, path)
        return float(sigmoid(np.array(self.weights[found].sum() / np.sqrt(max(1, len(found))) + self.bias)))


def ngrams(host: str, path: str) -> np.ndarray:
    """Buckets of the n-grams of the host, and in a range of their own those of the path."""
    parts = [np.unique(word_ngrams(text, SIZES, BUCKETS)[1]) + k * BUCKETS for k, text in enumerate((host, path))]
    return np.concatenate(parts)


def train(labelled: Sequence[tuple[str, str, int]], steps: int = 300, rate: float = 4.0, decay: float = 1e-4) -> UrlModel:
    """Fit on (host, path, blocked) rows by gradient descent; without rows every address scores one half."""
    weights, bias = np.zeros(2 * BUCKETS), 0.0
    if not labelled:
        return UrlModel(weights, bias)
    buckets = [ngrams(host, path) for host, path, _ in labelled]
    row, flat = np.repeat(np.arange(len(buckets)), list(map(len, buckets))), np.concatenate(buckets)
    scale = 1 / np.sqrt(np.maximum(1, list(map(len, buckets))))
    blocked = np.array([b for *_, b in labelled], float)
    for _ in range(steps):
        score = np.bincount(row, weights[flat], minlength=len(buckets)) * scale + bias
        error = (sigmoid(score) - blocked) / len(buckets)
        weights -= rate * (np.bincount(flat, (error * scale)[row], minlength=len(weights)) * 8 + decay * weights)
        bias -= rate * error.sum()
    return UrlModel(weights, bias)


def fit_url_model(labelled: DataFrame, max_rows: int = 20_000) -> UrlModel:
    """Train on ``url`` and ``blocked`` (0 or 1) of at most ``max_rows`` rows; rows with a NULL label are left out."""
    rows = labelled.where(F.col("blocked").isNotNull()).select(url_host(), url_path(), F.col("blocked").cast("int"), "url")
    return train([tuple(r)[:3] for r in rows.orderBy(F.xxhash64("url"), "url").limit(max_rows).collect()])


def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5) -> DataFrame:
    """Each row of ``pages`` reduced to ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    Of the rules that fit, the longest decides. Without one, ``rule`` is NULL
    and the address is blocked if its score reaches ``threshold``. A NULL
    url, or one without ``://``, has an empty host and path. Each rule adds a
    condition to the plan, so the list should stay in the hundreds.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(h, p) for h, p in zip(hosts, paths, strict=True)], dtype=float)

    parsed = pages.select("page_id", url_host().alias("host"), url_path().alias("path")).withColumn("score", score("host", "path"))
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    learned = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return parsed.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "score")
