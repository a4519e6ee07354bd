"""Toxicity scores from subword-bag embeddings.

Each word is the bag of its character n-grams. Their vectors are averaged
and fed to a linear softmax; vectors and softmax are trained jointly. A
misspelt insult shares most n-grams with the known one and so its score. A
long text may hold only a few toxic words, which an average over the whole
text would drown; so words are scored one by one and the text's score comes
from its most toxic words, wherever they stand.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.logistic import fit_logistic, sigmoid
from shopfloor.llm.subwords import parts, word_ngrams
from shopfloor.llm.tables import whole_text

SIZES = (3, 4, 5)
BUCKETS, WIDTH, TOP_WORDS = 1 << 17, 8, 3
# Words whose n-grams are found, and n-grams that are summed, at once in training.
WORDS_AT_ONCE, NGRAMS_AT_ONCE = 1 << 14, 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """The score of each n-gram bucket, and how a text's top word scores make its own."""

    ngram_scores: np.ndarray
    bias: float
    weights: np.ndarray

    def score(self, text: str) -> float:
        """The probability that the text is toxic; that of no toxic words for a text without words."""
        return float(sigmoid(_features(self._top(text)[None]) @ self.weights)[0])

    def _top(self, text: str) -> np.ndarray:
        best = np.full(TOP_WORDS, -np.inf)
        for part in parts(text):
            words, ngrams, count = word_ngrams(part, SIZES, BUCKETS)
            if count:
                size = np.maximum(np.bincount(words, minlength=count), 1)
                scores = np.bincount(words, self.ngram_scores[ngrams], minlength=count) / size + self.bias
                best = np.sort(np.concatenate([best, np.partition(scores, -min(count, TOP_WORDS))[-TOP_WORDS:]]))[-TOP_WORDS:]
        return best[::-1]


def _features(top: np.ndarray) -> np.ndarray:
    """Intercept, highest word score and mean of the top scores; a text with fewer words repeats its last one."""
    top = np.where(np.isneginf(top), top.max(axis=1, keepdims=True, initial=-8), top).clip(-8, 8)
    return np.column_stack([np.ones(len(top)), top[:, 0], top.mean(axis=1)])


def train(texts: list[str], toxic: np.ndarray, steps: int = 25, seed: int = 7) -> ToxicityModel:
    """Fit a model on labelled texts.

    A label says only that a text is toxic, not which words are. Training
    starts with all its words as suspects; in a second turn only its most
    toxic words keep the label. The last fit, of texts on word scores, uses
    texts that the word model has not seen. Without both labels every score
    is the share of toxic texts.
    """
    toxic = np.asarray(toxic, float)
    if len(set(toxic)) < 2:
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, np.array([np.log(share / (1 - share)), 0, 0]))
    order = np.random.default_rng(seed).permutation(len(texts))
    held = np.zeros(len(texts), bool)
    held[order[::4]] = True
    vocabulary: dict[str, int] = {}
    rows, words = [], []
    for k in np.flatnonzero(~held):
        own = {"".join(c if c.isalnum() else " " for c in w) for w in texts[k].lower().split()}
        own = {w for part in own for w in part.split()}
        rows.append(np.full(len(own), k))
        words.append(np.fromiter((vocabulary.setdefault(w, len(vocabulary)) for w in sorted(own)), np.int64, len(own)))
    row, word = np.concatenate(rows), np.concatenate(words)
    owner, ngrams, count = _vocabulary_ngrams(list(vocabulary))
    model = _Softmax(owner, ngrams, count, seed)
    suspect = toxic[row] > 0
    for _ in range(2):
        positive = np.bincount(word[suspect], minlength=count)
        model.fit(positive, np.bincount(word[~suspect], minlength=count), steps)
        scores = model.word_scores()
        ranked = np.lexsort((-scores[word], row))
        rank = np.arange(len(row)) - np.searchsorted(row[ranked], row[ranked])
        suspect = np.zeros(len(row), bool)
        suspect[ranked[rank < 2 * TOP_WORDS]] = True
        suspect &= (toxic[row] > 0) & (scores[word] > 0)
    bare = ToxicityModel(*model.collapsed(), np.zeros(3))
    top = np.array([bare._top(texts[k]) for k in np.flatnonzero(held)])
    return ToxicityModel(bare.ngram_scores, bare.bias, fit_logistic(_features(top), toxic[held]))


def _vocabulary_ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """``word_ngrams`` of all words, found in parts and kept in half the memory."""
    owners, found, count = [], [], 0
    for start in range(0, len(words), WORDS_AT_ONCE):
        owner, ngrams, size = word_ngrams(" ".join(words[start : start + WORDS_AT_ONCE]), SIZES, BUCKETS)
        owners.append((owner + count).astype(np.int32))
        found.append(ngrams.astype(np.int32))
        count += size
    return np.concatenate([np.zeros(0, np.int32), *owners]), np.concatenate([np.zeros(0, np.int32), *found]), count


class _Softmax:
    """N-gram vectors averaged per word into a two-class softmax, fitted with Adagrad on word counts."""

    def __init__(self, owner: np.ndarray, ngrams: np.ndarray, words: int, seed: int) -> None:
        random = np.random.default_rng(seed)
        seen = np.zeros(BUCKETS, bool)
        seen[ngrams] = True
        self.used, self.ngrams = np.flatnonzero(seen), (np.cumsum(seen, dtype=np.int32) - 1)[ngrams]
        self.owner, self.size = owner, np.maximum(np.bincount(owner, minlength=words), 1)
        self.vectors = random.normal(0, 0.1, (len(self.used), WIDTH))
        self.output, self.bias = random.normal(0, 0.1, (WIDTH, 2)), np.zeros(2)
        self.squares = [np.full(x.shape, 1e-8) for x in (self.vectors, self.output, self.bias)]

    def _means(self) -> np.ndarray:
        return _summed(self.vectors, self.ngrams, self.owner, len(self.size)) / self.size[:, None]

    def fit(self, positive: np.ndarray, negative: np.ndarray, steps: int, rate: float = 0.3, decay: float = 1e-4) -> None:
        seen = np.stack([negative, positive], axis=1).astype(float)
        seen /= seen.sum(axis=0).clip(1)
        for _ in range(steps):
            means = self._means()
            logits = means @ self.output + self.bias
            share = np.exp(logits - logits.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            error = share * seen.sum(axis=1, keepdims=True) - seen
            back = (error @ self.output.T) / self.size[:, None]
            into = _summed(back, self.owner, self.ngrams, len(self.used))
            slopes = (into + decay * self.vectors / len(self.used), means.T @ error + decay * self.output, error.sum(axis=0))
            for value, slope, square in zip((self.vectors, self.output, self.bias), slopes, self.squares, strict=True):
                square += slope**2
                value -= rate * slope / np.sqrt(square)

    def word_scores(self) -> np.ndarray:
        return self._means() @ (self.output[:, 1] - self.output[:, 0]) + self.bias[1] - self.bias[0]

    def collapsed(self) -> tuple[np.ndarray, float]:
        """For two classes the softmax needs one number per n-gram: its vector's share of the difference."""
        scores = np.zeros(BUCKETS, np.float32)
        scores[self.used] = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        return scores, float(self.bias[1] - self.bias[0])


def _summed(values: np.ndarray, source: np.ndarray, target: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` targets the sum of the rows of ``values`` that its n-grams come from."""
    sums = np.zeros((size, values.shape[1]))
    columns = np.ascontiguousarray(values.T)
    for start in range(0, len(source), NGRAMS_AT_ONCE):
        part = slice(start, start + NGRAMS_AT_ONCE)
        rows, into = source[part], target[part].astype(np.int64)
        low = int(into.min())
        into -= low
        width = int(into.max()) + 1
        for k, column in enumerate(columns):
            sums[low : low + width, k] += np.bincount(into, column[rows], minlength=width)
    return sums


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Train on ``text`` and ``toxic`` (0 or 1) of a bounded sample, such as ``training_sample`` takes.

    Rows with a NULL label are not used.
    """
    rows = sorted(labelled.where(F.col("toxic").isNotNull()).select(whole_text(), F.col("toxic").cast("int")).collect())
    return train([r[0] for r in rows], np.array([r[1] for r in rows]))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add the probability that each whole text is toxic; a NULL text counts as empty.

    Repeated rows get equal scores, and an empty table stays empty. A column
    called ``name`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return docs.withColumn(name, score(whole_text(text)))


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose toxicity is below ``limit``, with all their columns, whatever their names."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), whole_text().alias("text"))
    return with_toxicity(rows, model).where(F.col("toxicity") < limit).select("row.*")
