"""A hidden Markov language model over word classes, trained by Baum-Welch and scored exactly.

Each latent state prefers some word classes, and each class spreads its probability over its words by their
counts. So the states stay few and their tables small whatever the vocabulary, while every word of the
corpus is counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpanel.llm import rolling
from airpanel.llm.blocks import NO_KEY, Corpus, Mentions, added, combined
from airpanel.llm.shared import text_bytes

#: Word classes; class 0 is the end of a text. A power of two, since a word's key ends with its class.
CLASSES = 1024
_CHUNK_BYTES, _BATCH_TOKENS = 1 << 17, 500_000


class Model(NamedTuple):
    """Probabilities: of the first state, of the next state by state, and of the states' classes (by class)."""

    first: np.ndarray
    next: np.ndarray
    emits: np.ndarray


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens and the index of each text's first one (and one past the last).

    The words are lower-cased (A-Z) and each text has an end token. The low bits of a key are the word's class, taken
    from its first and last two bytes; the others are its hash.
    """
    keys, first, total = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for part in rolling.in_chunks(np.array([len(t) for t in texts]), _CHUNK_BYTES):
        data, starts = rolling.join_texts([t.lower() for t in texts[part]])
        begin, end = rolling.word_bounds(data)
        letters = data.astype(np.uint64)
        shape = letters[begin] << np.uint64(16) | letters[np.maximum(end - 2, begin)] << np.uint64(8) | letters[end - 1]
        kind = rolling.mix(shape + np.uint64(1)) % np.uint64(CLASSES - 1) + np.uint64(1)
        hashes = rolling.Stretches(rolling.byte_codes(data)).hashes(begin, end)
        ends = np.searchsorted(begin, starts[1:])
        keys.append(np.insert(hashes & ~np.uint64(CLASSES - 1) | kind, ends, np.uint64(0)))
        first.append(ends + np.arange(1, len(ends) + 1) + total)
        total += len(keys[-1])
    return np.concatenate(keys), np.concatenate(first)


def _batches(first: np.ndarray):
    """All texts, longest first, in batches of bounded size: their numbers and lengths."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    for part in rolling.in_chunks(sizes[order], _BATCH_TOKENS):
        yield order[part], sizes[order[part]]


def likelihoods(kinds: np.ndarray, first: np.ndarray, model: Model) -> np.ndarray:
    """The natural log-probability of each text's classes, by the scaled forward recursion."""
    out = np.zeros(len(first) - 1)
    for texts, sizes in _batches(first):
        at, state = first[texts], np.tile(model.first, (len(texts), 1))
        live = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
        for step, n in enumerate(live):
            state = (state[:n] @ model.next if step else state) * model.emits[kinds[at[:n] + step]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            out[texts[:n]] += np.log(scale)
    return out


def expected_counts(kinds: np.ndarray, first: np.ndarray, model: Model) -> Model:
    """How often each state begins a text, follows another and emits each class in the texts, in expectation."""
    begins, follows, emits = (np.zeros_like(x) for x in model)
    onward, table = np.ascontiguousarray(model.next.T), np.ascontiguousarray(model.emits.T)
    for texts, sizes in _batches(first):
        live = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
        cuts = np.concatenate(([0], np.cumsum(live)))  # the first tokens of all texts come first, then the second ones
        seen = np.concatenate([kinds[first[texts[:n]] + step] for step, n in enumerate(live)])
        emitted = table[:, seen]
        ahead, behind, scales = np.empty_like(emitted), np.ones_like(emitted), np.empty(len(seen))
        state = np.repeat(model.first[:, None], len(texts), axis=1)
        for step, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            state = (onward @ state[:, : b - a] if step else state) * emitted[:, a:b]
            scales[a:b] = state.sum(axis=0)
            state /= scales[a:b]
            ahead[:, a:b] = state
        emitted /= scales
        for a, b, c in zip(cuts[-3::-1], cuts[-2:0:-1], cuts[:1:-1]):
            emitted[:, b:c] *= behind[:, b:c]
            behind[:, a : a + c - b] = model.next @ emitted[:, b:c]
        before = np.arange(len(texts), len(seen)) - np.repeat(live[:-1], live[1:])
        follows += model.next * (ahead[:, before] @ emitted[:, len(texts):].T)
        ahead *= behind
        begins += ahead[:, : len(texts)].sum(axis=1)
        for state, weight in enumerate(ahead):
            emits[:, state] += np.bincount(seen, weight, minlength=len(emits))
    return Model(begins, follows, emits)


def start_model(states: int) -> Model:
    """Lasting states with slightly different classes, the same on every call."""
    draw = np.random.default_rng(7)
    emits = draw.uniform(0.5, 1.5, (CLASSES, states))
    return Model(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), emits / emits.sum(axis=0))


def reestimated(counts: Model) -> Model:
    """The model that fits expected counts best, with a small count added so that nothing is impossible."""
    begins, follows, emits = (x + 0.01 for x in counts)
    return Model(begins / begins.sum(), follows / follows.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def score_texts(documents: DataFrame, learn: Column, states: int = 6, rounds: int = 9, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the
    log10 probabilities ``base_score``, by single token counts, and ``score``, by the hidden Markov model.

    ``learn`` says of a key, as column ``key``, whether the model learns from its text. Every such text is counted, and
    each of the Baum-Welch ``rounds`` runs over all of them. Words are split at ASCII white space. Unseen words share
    one count in their class. Missing texts are empty and have the end token alone. With nothing to learn from, all
    tokens are unseen.
    """
    learned = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text).alias("text"))
    marked = learned.withColumn("text", F.concat(F.when(F.coalesce(learn, F.lit(False)), "1").otherwise("0"), F.coalesce("text", F.lit(""))))
    corpus = Corpus(marked, "key", "text")

    def read(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marked = text_bytes(rows["text"])
        return *tokens([t[1:] for t in marked]), np.array([t[:1] == b"1" for t in marked])

    def classes(rows: pd.DataFrame, found: list[np.ndarray]) -> pd.DataFrame:
        keys, first, train = read(rows)
        sizes = np.diff(first)
        kinds = (keys % np.uint64(CLASSES)).astype(np.uint16)[np.repeat(train, sizes)]
        return pd.DataFrame({"kinds": [kinds.tobytes()], "sizes": [sizes[train].tobytes()]})

    learned_classes = corpus.map(classes, "kinds binary, sizes binary").persist(StorageLevel.DISK_ONLY)

    def named(rows: pd.DataFrame, found: list[np.ndarray]) -> Mentions:
        keys, first, train = read(rows)
        return combined(keys, np.repeat(train, np.diff(first)).astype(np.int64), np.add)[0]

    def by_class(words: Mentions) -> np.ndarray:
        kind, known = (words.keys % np.uint64(CLASSES)).astype(np.int64), words.values > 0
        return np.concatenate([np.bincount(kind, words.values, CLASSES), np.bincount(kind, known, CLASSES)])

    sums = np.zeros(2 * CLASSES) + corpus.ask(named, np.add, lambda total, own: total, "i8", by_class)
    counts, words = sums.reshape(2, CLASSES)

    model = start_model(states)
    shapes = [x.shape for x in model]
    cuts = np.cumsum([x.size for x in model])[:-1]
    for _ in range(rounds):
        def expect(batches: Iterator[pd.DataFrame], model=model) -> Iterator[pd.DataFrame]:
            for rows in batches:  # several blocks at a time, as a step costs little more for many texts than for few
                kinds, sizes = (np.frombuffer(b"".join(rows[c]), kind) for c, kind in (("kinds", np.uint16), ("sizes", np.int64)))
                counts = expected_counts(kinds, np.concatenate(([0], np.cumsum(sizes))), model)
                yield pd.DataFrame({"counts": [np.concatenate([x.ravel() for x in counts]).tobytes()]})

        total = np.zeros(sum(x.size for x in model)) + added(learned_classes.mapInPandas(expect, "counts binary"))
        model = reestimated(Model(*(x.reshape(s) for x, s in zip(np.split(total, cuts), shapes))))

    def score(rows: pd.DataFrame, found: list[np.ndarray]) -> pd.DataFrame:
        keys, first, _ = read(rows)
        _, place = combined(keys, np.zeros(len(keys), np.int64), np.add)
        seen, kinds, sizes = found[0][place], (keys % np.uint64(CLASSES)).astype(np.int64), np.diff(first)
        each = np.log10(seen + 1)
        by_text = lambda x: np.add.reduceat(x, first[:-1])
        base = by_text(each) - sizes * np.log10(counts.sum() + words.sum() + 1)
        classes = likelihoods(kinds, first, model) / np.log(10)
        return pd.DataFrame({"key": rows["key"], "n_tokens": sizes, "n_known": by_text((seen > 0).astype(np.int64)), "train_tokens": int(counts.sum()),
                             "base_score": base, "score": classes + by_text(each - np.log10(counts + words + 1)[kinds])})

    kinds = "key long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return corpus.restored(corpus.map(score, kinds), key)
