"""Removing long word sequences that occur more than once in a corpus, by level-wise doubling."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.llm import rolling
from airpanel.llm.blocks import Corpus, Mentions, combined
from airpanel.llm.shared import text_bytes

_CHUNK_BYTES = 1 << 17


def doubled_lengths(length: int, shortest: int = 9) -> list[int]:
    """Lengths up to ``length``, each at most twice the one before."""
    out = [length]
    while out[0] > shortest:
        out.insert(0, -(-out[0] // 2))
    return out


def block_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of the texts, and the index of each text's first one (and one past the last)."""
    hashes, first, total = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for part in rolling.in_chunks(np.array([len(t) for t in texts]), _CHUNK_BYTES):
        own, start = rolling.hashed_words(texts[part])
        hashes.append(own)
        first.append(start[1:] + total)
        total += len(own)
    return np.concatenate(hashes), np.concatenate(first)


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Where a window of the length starts without leaving its text."""
    counts = np.maximum(0, np.diff(first) - length + 1)
    before = np.cumsum(counts) - counts
    return np.repeat(first[:-1] - before, counts) + np.arange(counts.sum())


def repeated_windows(codes: np.ndarray, first: np.ndarray, lengths: list[int], answers: list[np.ndarray]) -> np.ndarray | Mentions:
    """The windows of the last length that may still be repeated after the levels answered so far; before the
    last answer, the keys to ask for at the next level instead.

    At each level, a window stands or falls with one shorter sequence inside it: the one with the smallest
    hash. Equal windows choose it at the same place, so a window repeats only if its choice does, and neighbouring
    windows mostly share theirs. At the last level the sequence is the window itself.
    """
    starts, stretches, length = window_starts(first, lengths[-1]), rolling.Stretches(codes), lengths[-1]
    for level, shorter in enumerate(lengths):
        hashes = stretches.windows(shorter)
        chosen = rolling.anchors(hashes, length - shorter + 1)[starts] if len(starts) else starts
        new = np.diff(chosen, prepend=-1) != 0
        keys = rolling.mix(hashes[chosen[new]])
        mentions, place = combined(keys, np.ones(len(keys), np.int64), np.add)
        if level == len(answers):
            return mentions
        starts = starts[(answers[level][place] > 0)[np.cumsum(new) - 1]]
    return starts


def covered(starts: np.ndarray, length: int | np.ndarray, total: int) -> np.ndarray:
    """Which of ``total`` symbols lie in a stretch of the given length from one of the starts."""
    depth = np.zeros(total + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.subtract.at(depth, starts + length, 1)
    return np.cumsum(depth, out=depth)[:total] > 0


def remove_repeated_passages(documents: DataFrame, length: int = 35, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space.

    Words are split at ASCII white space. Every word in a sequence of ``length`` words that also starts anywhere
    else, in the same document or another, is removed. Candidates are sequences repeated at a shorter length, which
    is doubled until the full one. Sequences are compared by 64-bit hashes. Missing and empty texts have no words;
    a row that occurs twice repeats itself. Keys are integers or null.
    """
    corpus, lengths = Corpus(documents, key, text), doubled_lengths(length)
    for _ in lengths:
        corpus.ask(lambda rows, found: repeated_windows(*block_words(text_bytes(rows["text"])), lengths, found),
                   np.add, lambda total, own: total > 1)

    def cut(rows: pd.DataFrame, found: list[np.ndarray]) -> pd.DataFrame:
        texts = text_bytes(rows["text"])
        codes, first = block_words(texts)
        keep = ~covered(repeated_windows(codes, first, lengths, found), length, len(codes))
        kept = [b" ".join(compress(t.split(), keep[a:b].tolist())).decode("utf-8", "replace") for t, a, b in zip(texts, first[:-1], first[1:])]
        left = np.concatenate(([0], np.cumsum(keep)))
        words = np.diff(first)
        return pd.DataFrame({"key": rows["key"], "n_words": words, "n_removed": words - np.diff(left[first]), "kept": kept})

    return corpus.restored(corpus.map(cut, "key long, n_words long, n_removed long, kept string"), key)
