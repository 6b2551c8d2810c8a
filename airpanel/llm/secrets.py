"""Finding passwords, keys and tokens in texts: by their known forms, and by how little they resemble anything.

A string near a word like "password" is measured by the bytes that it adds to a compressed text. The compressor
knows the surrounding text and the commonest identifiers of the corpus beforehand, so names and words add little,
and a string made at random adds about its own length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpanel.llm.shared import text_bytes

#: Kinds of findings, in the order of those that start at the same place.
KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
_HEX = re.compile("[0-9a-f]{32,}")
#: Words that announce a secret, which starts at most so many characters later in the same line.
_SENSITIVE = re.compile(r"pass(?:word|wd|phrase|code)|secret|token|credential|authorization|bearer|signature|(?:api|access|private)[ _-]?key", re.I | re.A)
_REACH = 40
#: A string that may be a secret; it also has letters and digits.
_CANDIDATE = re.compile("[A-Za-z0-9+/_.~!@#$%^&*-]{12,}={0,2}")
_LETTER, _DIGIT = re.compile("[A-Za-z]"), re.compile("[0-9]")
#: Characters on either side of a candidate that the compressor knows.
_AROUND = 1000
_LETTERS = bytes(b if chr(b).isalpha() and b < 128 else 32 for b in range(256))


def common_identifiers(documents: DataFrame, text: str = "text", most: int = 4096, shortest: int = 4) -> bytes:
    """The commonest runs of letters in all texts, joined by spaces, the very commonest last: ``most`` words.

    ``shortest`` is the least number of letters. All texts are counted; what goes to the driver is as long as asked.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        table = lambda: pd.DataFrame(list(counts.items()), columns=["word", "times"])
        for frame in frames:
            for body in text_bytes(frame["text"]):
                counts.update(body.translate(_LETTERS).split())
            if len(counts) > 200_000:  # hands on what it has and goes on with a new count
                yield table()
                counts.clear()
        yield table()

    counts = documents.select(F.col(text).alias("text")).mapInPandas(run, "word binary, times long").where(F.length("word") >= shortest)
    top = counts.groupBy("word").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "word").limit(most).collect()
    return b" ".join(bytes(row["word"]) for row in reversed(top))


class Novelty:
    """Measures what strings add to compressed text, with the identifiers as the compressor's dictionary."""

    def __init__(self, identifiers: bytes):
        words = {"dict_data": zstandard.ZstdCompressionDict(identifiers, dict_type=zstandard.DICT_TYPE_RAWCONTENT)} if len(identifiers) >= 8 else {}
        self.compressor = zstandard.ZstdCompressor(level=3, **words)

    def share(self, text: str, start: int, end: int) -> float:
        """The bytes that a stretch of the text adds to its surroundings, as a share of its length.

        Other places with the same string do not make it less of a secret, so they are taken out first.
        """
        own, before, after = text[start:end], text[max(0, start - _AROUND) : start], text[end : end + _AROUND]
        size = lambda *parts: len(self.compressor.compress("".join(parts).encode("utf-8", "surrogatepass")))
        before, after = before.replace(own, ""), after.replace(own, "")
        return (size(before, own, after) - size(before, after)) / len(own)


def secrets_in(text: str, novelty: Novelty, least_added: float) -> list[tuple[int, int, int]]:
    """Start, number of the kind and end of each finding, in order."""
    known = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    known += [(m.start(), kind, m.end()) for kind, form in ((1, _ACCESS), (2, _HEX)) for m in form.finditer(text)]
    known.sort()
    novel, at, reached = [], 0, 0
    for m in _CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reached, at = max(reached, known[at][2]), at + 1
        if m.start() < reached:
            continue  # found by its form
        before = text[max(0, m.start() - _REACH) : m.start()].rpartition("\n")[2]
        if _SENSITIVE.search(before) and _LETTER.search(m[0]) and _DIGIT.search(m[0]):
            if novelty.share(text, m.start(), m.end()) >= least_added:
                novel.append((m.start(), 3, m.end()))
    return sorted(known + novel)


def find_secrets(text: Column, identifiers: bytes, spark, least_added: float = 0.8) -> Column:
    """The secrets of a text as an array of structs: ``kind``, ``start`` and ``end`` in characters, ``end`` exclusive.

    ``assign``, ``access`` and ``hex`` are found by their forms: values of at least 8 characters assigned to names
    such as "password", access keys, and hexadecimal strings of at least 32 characters. ``novel`` strings follow a
    sensitive word in the same line, touch none of the others, and add at least ``least_added`` of their length to
    the compressed text. Findings are in order of ``start``, then of their kinds as listed here. Whole texts are
    searched; missing and empty ones have an empty array. ``identifiers`` are those of ``common_identifiers``, or
    any other words, or none.
    """
    shared = spark.sparkContext.broadcast(identifiers)

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def found(texts: pd.Series) -> pd.Series:
        novelty = Novelty(shared.value)
        return pd.Series([[(KINDS[kind], a, b) for a, kind, b in secrets_in(t, novelty, least_added)] if isinstance(t, str) else [] for t in texts], dtype=object)

    return found(text)
