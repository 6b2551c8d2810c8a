"""Packing tokenised documents into training sequences by minimum bin slack.

The packing depends only on how many pieces there are of each length, of which there are at most as many
as a sequence has tokens. So the plan is made from that short table, and Spark deals the pieces to it.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterable
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.llm.shared import numbered, text_bytes
from airpanel.session import ensure_checkpoint_dir


class WordIds:
    """Token ids of texts, as little-endian unsigned 32-bit numbers, with those of words met before looked up.

    Made for byte-level tokenizers that ignore case, drop white space and tell letters from marks, so that each
    word is encoded by itself and each run of lower-case letters goes to the tokenizer's model as it is.
    """

    _LETTERS_THEN_MARKS = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]*)")

    def __init__(self, path: str, most: int = 300_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.most, self.known, self.older = Tokenizer.from_file(path), most, {}, {}
        self.model = self.tokenizer.model
        special = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(special) or b"(?!)", re.I)
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}  # bytes that stand for themselves; the others follow 255
        self.letters = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in shown)}

    def _spelled(self, word: bytes) -> tuple[str, bytes] | None:
        """The word's letters as the model spells them, and the marks after them; None for other words."""
        if word.isalpha():  # ASCII letters
            return word.decode(), b""
        if word[:-1].isalpha():
            if word[-1] in b".,;:!?":
                return word[:-1].decode(), word[-1:]
        found = self._LETTERS_THEN_MARKS.fullmatch(word.decode("utf-8", "replace"))
        if found and ((letters := found[1]).isascii() or letters.isalpha() and letters.lower() == letters and is_normalized("NFC", letters)):
            return letters.encode().decode("latin-1").translate(self.letters), found[2].encode()
        return None

    def _learn(self, words: Iterable[bytes]) -> None:
        """Adds the ids of new words to those known."""
        split, whole, known = [], set(), self.known
        for word in words:
            if spelled := self._spelled(word):
                split.append((word, *spelled))
                if spelled[1] and spelled[1] not in known:
                    whole.add(spelled[1])
            else:
                whole.add(word)
        whole = list(whole)
        for word, found in zip(whole, self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in whole], add_special_tokens=False)):
            known[word] = array("I", found.ids).tobytes()
        stems: dict[str, bytes] = {}  # a word often comes with and without marks
        for word, letters, marks in split:
            if (ids := stems.get(letters)) is None:
                ids = stems[letters] = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
            known[word] = ids + known[marks] if marks else ids

    def _words(self, text: bytes) -> list[bytes]:
        """Lower-cased words, but as they are if that could make a special token of them."""
        if self.special.search(text):
            return [w if self.special.search(w) else w.lower() for w in text.split()]
        return text.lower().split()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        words = [self._words(t) for t in texts]
        if len(self.known) > self.most:  # those not met since the last time are forgotten
            self.known, self.older = {}, self.known
        new = set().union(*words).difference(self.known)
        met = new & self.older.keys()
        self.known.update(zip(met, map(self.older.__getitem__, met)))
        self._learn(new - met)
        return [b"".join(map(self.known.__getitem__, ws)) for ws in words]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordIds:
    """One for each worker process, so that later tasks find the words of earlier ones."""
    return WordIds(path)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int, key: str, text: str) -> DataFrame:
    """One row per piece of each tokenised document: key, ``piece``, ``start``, ``length`` and ``ids_crc32``."""
    def run(frames):
        encoder = _encoder(tokenizer)
        for frame in frames:
            rows = []
            end = np.array([end_id], "<u4").tobytes()
            texts = text_bytes(frame["text"])
            for at in range(0, len(texts), 256):
                for name, ids in zip(frame["key"][at : at + 256], encoder.encode(texts[at : at + 256])):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start : start + 4 * capacity]
                        rows.append((name, piece, start // 4, len(own) // 4, zlib.crc32(own)))
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text")).mapInPandas(
        run, "key string, piece int, start long, length long, ids_crc32 long")


def fullest(counts: np.ndarray, room: int) -> list[int]:
    """Lengths, longest first, whose sum comes closest to ``room`` from below, given how many there are of each.

    Bit s of a number tells whether a sum s can be reached; one such number is kept for each step, to trace
    the lengths of the best sum back.
    """
    sums, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        left, take = min(int(counts[length]), room // length), 1
        while left and not sums >> room:
            take = min(take, left)  # 1, 2, 4, ... copies reach every number of copies
            steps.append((sums, length, take))
            sums |= (sums << (length * take)) & mask
            left, take = left - take, take * 2
        if sums >> room:
            break
    best, chosen = sums.bit_length() - 1, []
    for before, length, take in reversed(steps):
        if not before >> best & 1:
            chosen += [length] * take
            best -= length * take
    return sorted(chosen, reverse=True)


def plan(counts: np.ndarray, capacity: int) -> pd.DataFrame:
    """How pieces fill sequences: each row says that the pieces of ``length`` numbered ``first`` to
    ``first + times - 1`` go, one each, to the sequences from ``sequence`` on, at ``offset``.

    Each sequence takes the longest piece left and the combination that fills the rest best. The same
    combination is used as often as the pieces allow, so the plan has a bounded number of rows at any data size.
    """
    left, used, sequence, rows = counts.copy(), np.zeros_like(counts), 0, []
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        lengths = [longest, *fullest(left, capacity - longest)]
        left[longest] += 1
        kinds, each = np.unique(lengths, return_counts=True)
        times = int((left[kinds] // each).min())
        left[kinds] -= each * times
        offset = 0
        for length in lengths:
            rows.append((length, int(used[length]), times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "times", "sequence", "offset"])


def pack(documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Packs all documents into few sequences of at most ``capacity`` tokens; one row per piece.

    Each document is tokenised without special tokens and ends with ``end_id``; only those longer than a
    sequence are cut. Columns: the key, ``piece``, ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` (place in the sequence, without gaps). Missing texts are empty
    and have the end token alone. Repeated rows are packed like others. ``tokenizer`` is a file that the
    executors can read, of a kind that drops white space.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    pieces = token_pieces(documents, tokenizer, capacity, end_id, key, text).checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per length up to the capacity
        counts[row["length"]] = row["count"]
    table = plan(counts, capacity)
    by_length = {int(k): v[["first", "sequence", "offset"]].to_numpy() for k, v in table.groupby("length")}
    shared = documents.sparkSession.sparkContext.broadcast(by_length)

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for kind, rows in length.groupby(length).indices.items():
            first, sequence, offset = shared.value[kind].T
            own = number.to_numpy()[rows]
            at = np.searchsorted(first, own, side="right") - 1
            out[rows, 0], out[rows, 1] = sequence[at] + own - first[at], offset[at]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    ranked = numbered(pieces, "length", ["key", "piece", "ids_crc32"], "number")
    return ranked.withColumn("at", placed("length", "number")).select(
        F.col("key").cast(documents.schema[key].dataType).alias(key), "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
