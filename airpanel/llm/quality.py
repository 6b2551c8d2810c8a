"""Text quality classifier: logistic regression over hashed word n-grams, trained with
follow-the-regularised-leader updates and scored as sparse dot products."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpanel.llm import rolling
from airpanel.llm.shared import text_bytes

_SPACE, _WORD, _MARK = 0, 1, 2
_KIND = np.array([_SPACE if c in b" \t\n\v\f\r" else _WORD if c >= 128 or chr(c).isalnum() else _MARK for c in range(256)], np.int8)
_REPEATED = np.uint64(0xA5A5A5A5A5A5A5A5)
#: Bytes of text whose features are found at a time; working memory is about fifty times as much.
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class Settings:
    """``bits``: size of the feature space as a power of two. ``scale``: the sum of a text's feature values.
    ``alpha``, ``beta``, ``l1``, ``l2``: the learning rate and penalties of the updates.
    ``max_rows``: labelled texts to learn from at most. ``shards``: models trained side by side and averaged."""

    bits: int = 18
    scale: float = 30.0
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.001
    l2: float = 0.0
    epochs: int = 2
    max_rows: int = 12_000
    shards: int = 4


def features(texts: list[bytes], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts in turn, and the index of each text's first (and one past the last).

    Tokens are runs of letters and digits and runs of other marks. Each token is a feature and so is
    each pair of neighbours; a token that follows itself is the same feature whatever the token.
    """
    data, starts = rolling.join_texts(texts)
    kind = _KIND[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([_SPACE], kind))))
    begin, end = edges, np.append(edges[1:], len(data))
    token = kind[begin] != _SPACE
    begin, end = begin[token], end[token]
    single = rolling.Stretches(rolling.byte_codes(data)).hashes(begin, end)
    first = np.searchsorted(begin, starts)
    pair = np.full(len(single), _REPEATED)
    if len(single):
        other = single[1:] != single[:-1]
        pair[:-1][other] = rolling.mix(single[:-1] * np.uint64(3) + single[1:])[other]
        pair[first[1:][first[1:] > 0] - 1] = 0  # the last token of a text has no next one
    both = np.stack([single, pair], axis=1).ravel() >> np.uint64(64 - bits)
    return both.astype(np.int64), first * 2


def _in_batches(texts: list[bytes], bits: int):
    for part in rolling.in_chunks(np.array([len(t) for t in texts]), _CHUNK_BYTES):
        yield part, *features(texts[part], bits)


def _train(rows: pd.DataFrame, settings: Settings) -> np.ndarray:
    """Weights after the updates over the rows; the last weight is the constant's."""
    size = (1 << settings.bits) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(z, n):
        step = (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
        return np.where(np.abs(z) <= settings.l1, 0.0, (np.sign(z) * settings.l1 - z) / step)

    rows = rows.sort_values("draw", kind="stable")
    labels, examples = rows["label"].to_numpy(float), []
    for part, found, first in _in_batches(text_bytes(rows["text"]), settings.bits):
        for a, b in zip(first[:-1], first[1:]):
            number, times = np.unique(found[a:b], return_counts=True)
            examples.append((np.append(number, size - 1), np.append(times * (settings.scale / max(1, b - a)), 1.0)))
    for _ in range(settings.epochs):
        for (i, x), label in zip(examples, labels):
            w = weights(z[i], n[i])
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            grown = n[i] + slope * slope
            z[i] += slope - (np.sqrt(grown) - np.sqrt(n[i])) / settings.alpha * w
            n[i] = grown
    return weights(z, n)


def fit(documents: DataFrame, labels: DataFrame, settings: Settings = Settings(), key: str = "doc_id",
        text: str = "text", label: str = "quality") -> np.ndarray:
    """Weights learnt from the labelled documents, at most ``settings.max_rows`` of them.

    Rows without a key, a label or a document are left out. Without any rows all weights are 0, and
    every text scores 0.5. The rows are those with the smallest hashes of their keys.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("_key"), F.col(label).cast("double").alias("label"), F.xxhash64(key).alias("draw"))
        .orderBy("draw").limit(settings.max_rows)
    )
    sample = documents.select(F.col(key).alias("_id"), F.col(text).alias("text")).join(
        F.broadcast(chosen), F.col("_id") == F.col("_key")).select("draw", "text", "label")  # max_rows bounds it
    shards = settings.shards
    trained = sample.groupBy(F.pmod("draw", F.lit(shards)).alias("shard")).applyInPandas(
        lambda rows: pd.DataFrame({"weights": [_train(rows, settings).astype(np.float32).tobytes()]}), "weights binary")
    found = [np.frombuffer(r.weights, np.float32) for r in trained.collect()]  # one row of fixed size per shard
    return np.mean(found, axis=0) if found else np.zeros((1 << settings.bits) + 1, np.float32)


def score(text: Column, weights: np.ndarray, spark, settings: Settings = Settings()) -> Column:
    """The probability that a text has label 1. Missing and empty texts get the constant's."""
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        w, out = shared.value, np.zeros(len(texts))
        for part, found, first in _in_batches(text_bytes(texts), settings.bits):
            sums = np.concatenate(([0.0], np.cumsum(w[found], dtype=np.float64)))
            out[part] = (sums[first[1:]] - sums[first[:-1]]) * settings.scale / np.maximum(1, np.diff(first))
        return pd.Series(1 / (1 + np.exp(-np.clip(out + w[-1], -35, 35))))

    return scored(text)
