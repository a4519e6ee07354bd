"""Text quality by a small convolutional network over bytes.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it.
Learned filters slide over each chunk, the strongest response of each filter
is kept, and the mean of these over all chunks gives one probability.
Junk such as symbol noise, shouting, tables or endless repeats leaves a
different set of strongest responses than running text does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.logistic import fit_logistic, sigmoid
from shopfloor.llm.tables import whole_text

# Bytes of a chunk and of its overlap with the next; a filter's length and step; numbers per byte; filters.
CHUNK, OVERLAP, FILTER, STEP, DEPTH, FILTERS = 512, 32, 8, 2, 4, 24
CHUNKS_AT_ONCE = 256


@dataclass
class QualityModel:
    """Numbers of each byte value, the filters with their biases, and the weights of the pooled responses."""

    bytes_in: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is good; an empty text is one chunk of padding."""
        return sigmoid(_with_intercept(self.pooled(texts)) @ self.weights)

    def pooled(self, texts: list[str]) -> np.ndarray:
        """Mean over a text's chunks of each filter's strongest response."""
        sums, counts = np.zeros((len(texts), FILTERS)), np.zeros(len(texts))
        for owner, chunk in _batches(texts):
            strongest, _, _ = self.respond(chunk)
            np.add.at(sums, owner, strongest)
            np.add.at(counts, owner, 1)
        return sums / counts.clip(1)[:, None]

    def respond(self, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's strongest response in each chunk, its place, and the windows."""
        numbers = self.bytes_in[chunk].reshape(len(chunk), -1)
        windows = np.lib.stride_tricks.sliding_window_view(numbers, FILTER * DEPTH, axis=1)[:, :: STEP * DEPTH]
        responses = (np.ascontiguousarray(windows).reshape(-1, FILTER * DEPTH) @ self.filters).reshape(len(chunk), -1, FILTERS)
        place = responses.argmax(axis=1)
        return np.maximum(np.take_along_axis(responses, place[:, None], 1)[:, 0] + self.biases, 0), place, windows


def _with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def chunks(text: str) -> np.ndarray:
    """All overlapping chunks of a text, the last one padded with zero bytes."""
    data = np.frombuffer(text.encode(), np.uint8)
    count = max(1, -(-(len(data) - OVERLAP) // (CHUNK - OVERLAP)))
    padded = np.zeros(count * (CHUNK - OVERLAP) + OVERLAP, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[:: CHUNK - OVERLAP]


def _batches(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Chunks of all texts with their texts' numbers, ``CHUNKS_AT_ONCE`` at a time."""
    owners, found = [], []
    for k, text in enumerate(texts):
        own = chunks(text)
        for start in range(0, len(own), CHUNKS_AT_ONCE):
            found.append(own[start : start + CHUNKS_AT_ONCE])
            owners.append(np.full(len(found[-1]), k))
            if sum(map(len, found)) >= CHUNKS_AT_ONCE:
                yield np.concatenate(owners), np.concatenate(found)
                owners, found = [], []
    if found:
        yield np.concatenate(owners), np.concatenate(found)


def train(texts: list[str], good: np.ndarray, epochs: int = 12, seed: int = 7) -> QualityModel:
    """Fit the network with Adam on all chunks of labelled texts, then its last layer on whole texts.

    While the filters are learned, both labels weigh the same, and so do all
    texts of a label, however long. Without both labels every score is the
    share of good texts.
    """
    random = np.random.default_rng(seed)
    values = [random.normal(0, s, n).astype(np.float32) for s, n in ((0.5, (256, DEPTH)), (0.2, (FILTER * DEPTH, FILTERS)), (0.1, FILTERS), (0.1, FILTERS), (0.1, 1))]
    good = np.asarray(good, float)
    model = QualityModel(*values[:3], np.zeros(FILTERS + 1))
    if len(set(good)) < 2:
        share = (good.sum() + 0.5) / (len(good) + 1)
        model.weights[0] = np.log(share / (1 - share))
        return model
    own = [chunks(text) for text in texts]
    counts, chunk = np.array([len(o) for o in own]), np.concatenate(own)
    label = np.repeat(good, counts).astype(np.float32)
    balance = np.where(good > 0, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    weight = np.repeat(balance / counts * counts.mean(), counts).astype(np.float32)
    moments, step = [[np.zeros_like(v), np.zeros_like(v)] for v in values], 0
    for _ in range(epochs):
        order = random.permutation(len(chunk))
        for rows in np.array_split(order, max(1, len(order) // 128)):
            step += 1
            for value, slope, (mean, square) in zip(values, _slopes(model, values, chunk[rows], label[rows], weight[rows]), moments, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                value -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    model.weights = fit_logistic(_with_intercept(model.pooled(texts)), good, penalty=0.1)
    return model


def _slopes(model: QualityModel, values: list[np.ndarray], chunk: np.ndarray, label: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Gradients of the weighted log loss; only each filter's strongest window takes part."""
    _, filters, _, output, bias = values
    strongest, place, windows = model.respond(chunk)
    error = (sigmoid(strongest @ output + bias) - label) * weight / len(chunk)
    back = error[:, None] * output * (strongest > 0)
    window = windows[np.arange(len(chunk))[:, None], place]
    into_numbers = (back[..., None] * filters.T).reshape(-1, DEPTH)
    positions = place[..., None] * STEP + np.arange(FILTER)
    of_byte = chunk[np.arange(len(chunk))[:, None, None], positions].ravel()
    table = np.stack([np.bincount(of_byte, into_numbers[:, k], minlength=256) for k in range(DEPTH)], axis=1)
    return [table.astype(np.float32), np.einsum("bf,bfw->wf", back, window), back.sum(axis=0), strongest.T @ error, error.sum(keepdims=True)]


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Train on ``text`` and ``quality`` (0 or 1) of a bounded sample, such as ``training_sample`` takes.

    Rows with a NULL label are not used.
    """
    rows = sorted(labelled.where(F.col("quality").isNotNull()).select(whole_text(), F.col("quality").cast("int")).collect())
    return train([r[0] for r in rows], np.array([r[1] for r in rows]))


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "quality") -> DataFrame:
    """Add the probability that each whole text is good; a NULL text counts as empty.

    Repeated rows get equal scores, and an empty table stays empty. A column
    called ``name`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts.tolist()), dtype=float)

    return docs.withColumn(name, score(whole_text(text)))
