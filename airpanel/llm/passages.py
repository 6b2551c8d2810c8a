"""Removing byte passages that occurred earlier in a corpus, matched by hashes of sampled prefixes.

No suffix array is built: nothing is sorted in text order. Windows with the same sampled place form runs. A run is
followed only while its sampled prefix, first a short and then a long one, also occurs elsewhere; what is left is
compared as a whole for which comes first. The sample is chosen by content: of the prefixes in each window, the one
with the smallest hash. Equal windows so sample the same place.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from airpanel.llm import rolling
from airpanel.llm.blocks import Corpus, Mentions, combined
from airpanel.llm.shared import text_bytes
from airpanel.llm.substrings import covered, window_starts

_CHUNK_BYTES = 1 << 17
#: Lengths of the short and long prefixes as shares of the passage length.
_SHORT, _LONG = 0.24, 0.8


class Runs(NamedTuple):
    """Neighbouring windows with the same sampled place: the first and last start, the name of the sampled
    prefix, and the name of all that the windows cover."""

    first: np.ndarray
    last: np.ndarray
    sample: np.ndarray
    whole: np.ndarray


def window_runs(data: np.ndarray, starts: np.ndarray, length: int, short: int) -> Runs:
    """The runs of all windows of the texts that start at ``starts``, in order."""
    found = [Runs(*np.zeros((2, 0), np.int64), *np.zeros((2, 0), np.uint64))]
    for part in rolling.in_chunks(np.diff(starts), _CHUNK_BYTES):
        begin, end = starts[part.start], starts[part.stop]
        own = window_starts(starts[part.start : part.stop + 1] - begin, length + 1)  # each text ends with a line feed
        if not len(own):
            continue
        stretches = rolling.Stretches(rolling.byte_codes(data[begin:end]))
        hashes = stretches.windows(short)
        place = rolling.anchors(hashes, length - short + 1)[own]
        new = np.flatnonzero(np.diff(place, prepend=-1))
        first, last, place = own[new], own[np.append(new[1:], len(own)) - 1], place[new]
        whole = stretches.hashes(first, last + length) + (place - first).astype(np.uint64)
        found.append(Runs(first + begin, last + begin, rolling.mix(hashes[place]), rolling.mix(whole)))
    return Runs(*map(np.concatenate, zip(*found)))


def _earliest(names: np.ndarray, documents: np.ndarray) -> tuple[Mentions, np.ndarray, np.ndarray]:
    """The names with their first documents, each name's place among them, and whether it is the first here."""
    mentions, place = combined(names, documents, np.minimum)
    first = np.zeros(len(names), bool)
    first[np.unique(place, return_index=True)[1]] = True
    return mentions, place, first


class Block:
    """Follows the windows of one block of texts through the levels of names."""

    def __init__(self, rows: pd.DataFrame, length: int):
        self.length, self.keys = length, rows["key"].to_numpy()
        self.data, self.starts = rolling.join_texts(text_bytes(rows["text"]))

    def _document(self, at: np.ndarray) -> np.ndarray:
        return self.keys[np.searchsorted(self.starts, at, side="right") - 1]

    def follow(self, answers: list[np.ndarray]) -> Mentions | np.ndarray:
        """The names to ask for next, or after four answers which bytes are in passages that occurred earlier."""
        length, level = self.length, len(answers)
        first, last, sample, whole = window_runs(self.data, self.starts, length, max(1, int(length * _SHORT)))
        mentions, place = combined(sample, np.ones(len(sample), np.int64), np.add)
        if level == 0:
            return mentions
        shared = answers[0][place] > 0  # windows repeat only where their sampled prefix does
        first, last, whole = first[shared], last[shared], whole[shared]

        mentions, place, here = _earliest(whole, self._document(first))
        if level == 1:
            return mentions
        fresh = here & (answers[1][place] > 0)  # the others repeat an earlier run as a whole
        out = covered(first[~fresh], last[~fresh] - first[~fresh] + length, len(self.data))
        first, last = first[fresh], last[fresh]

        sizes = last - first + length  # what is left is short: each run's text by itself
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        at = np.repeat(first - bounds[:-1], sizes) + np.arange(bounds[-1])
        stretches, own = rolling.Stretches(rolling.byte_codes(self.data[at])), window_starts(bounds, length)
        long = max(1, int(length * _LONG))
        hashes = stretches.windows(long)
        chosen = rolling.anchors(hashes, length - long + 1)[own] if len(own) else own
        new = np.diff(at[chosen], prepend=-1) != 0
        mentions, place = combined(rolling.mix(hashes[chosen[new]]), np.ones(int(new.sum()), np.int64), np.add)
        if level == 2:
            return mentions
        own = own[(answers[2][place] > 0)[np.cumsum(new) - 1]]

        mentions, place, here = _earliest(stretches.hashes(own, own + length), self._document(at[own]))
        if level == 3:
            return mentions
        again = ~(here & (answers[3][place] > 0))
        return out | covered(at[own[again]], length, len(self.data))


def remove_earlier_passages(documents: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text",
                            carry: Sequence[str] = (), as_text: bool = False) -> DataFrame:
    """One row per document: its key, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes left;
    and the columns named in ``carry``. With ``as_text``, ``kept`` is a string, and of a character cut in two
    nothing stays in it.

    Every byte in a string of ``length`` bytes that also starts earlier is removed: in a document with a smaller
    key, or earlier in the same one. Strings are compared by 64-bit hashes, on the input. Missing and empty texts
    have no bytes. Of rows with equal key and text the first counts as earlier; between different texts with the same
    key neither does. Keys are integers; rows without one come last.
    """
    corpus = Corpus(documents, key, text, carry)
    more, first = (lambda total, own: total > 1), (lambda total, own: total == own)
    for combine, answer in ((np.add, more), (np.minimum, first), (np.add, more), (np.minimum, first)):
        corpus.ask(lambda rows, found: Block(rows, length).follow(found), combine, answer)

    carried = corpus.carried

    def cut(rows: pd.DataFrame, found: list[np.ndarray]) -> pd.DataFrame:
        block = Block(rows, length)
        gone, starts = block.follow(found), block.starts
        begins = gone & ~np.concatenate(([False], gone[:-1]))
        left, sizes = block.data[~gone].tobytes(), np.diff(starts) - 1
        n_removed, spans = (np.add.reduceat(x, starts[:-1], dtype=np.int64) for x in (gone, begins))
        ends = np.cumsum(sizes + 1 - n_removed)  # with the line feed after each text
        kept = [left[b - n - 1 + r : b - 1] for b, n, r in zip(ends.tolist(), sizes.tolist(), n_removed.tolist())]
        if as_text:
            kept = [k.decode("utf-8", "ignore") for k in kept]
        return pd.DataFrame({"key": rows["key"], "n_bytes": sizes, "n_removed": n_removed, "n_spans": spans, "kept": kept}).join(rows[carried])

    out = corpus.map(cut, "key long, n_bytes long, n_removed long, n_spans long, kept " + ("string" if as_text else "binary") + corpus.carried_types)
    return corpus.restored(out, key)
