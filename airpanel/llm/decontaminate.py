"""Finding benchmark items in documents despite small edits.

By the pigeonhole principle, an item found with at most k edits has one of k+1 pieces of it intact. So
documents are searched for exact pieces, and only the places around hits are compared with the item.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Items that a task searches for at a time; a longer benchmark takes several searches.
ITEMS_PER_SEARCH = 20_000


def plain(text) -> str:
    """Lower-cased, with single spaces between words."""
    return " ".join(text.lower().split()) if isinstance(text, str) else ""


def closest_end(pattern: str, text: str, whole: bool = False) -> tuple[int, int]:
    """The least edit distance between the pattern and any stretch of the text, and where the first such
    stretch ends, by bit-parallel dynamic programming: one bit per character of the pattern.

    With ``whole``, the distance to all of the text instead."""
    size = len(pattern)
    full, top, where = (1 << size) - 1, 1 << (size - 1), {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    up, down, distance, best = full, 0, size, (size, 0)
    for at, c in enumerate(text, 1):
        same = where.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(right & top) - bool(left & top)
        right, left = (right << 1 | whole) & full, left << 1 & full
        up, down = left | (full & ~(diagonal | right)), right & diagonal
        if distance < best[0]:
            best = distance, at
    return (distance, len(text)) if whole else best


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """The item cut into ``edits`` + 1 pieces of nearly equal length, each with its offset."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def between_words(text: str, at: int) -> bool:
    return not (text[max(0, at - 1) : at].isalnum() and text[at : at + 1].isalnum())


def closest_words(item: str, text: str, begin: int, edits: int) -> tuple[int, int] | None:
    """The fewest edits, up to ``edits``, that turn the item into whole words of the text from about ``begin`` on, and where these end."""
    begins = [a for a in range(max(0, begin - edits), begin + edits + 1) if between_words(text, a)]
    spans = [(a, b) for a in begins for b in range(a + len(item) - edits, min(len(text), a + len(item) + edits) + 1) if between_words(text, b)]
    found = min(((closest_end(item, text[a:b], whole=True)[0], b) for a, b in spans), default=(edits + 1, 0))
    return found if found[0] <= edits else None


class Search:
    """Finds any of the given items in texts, those of fewer than ``min_chars`` characters only as whole words."""

    def __init__(self, items: dict[int, str], error_rate: float, min_chars: int):
        self.items, self.min_chars, found = items, min_chars, {}
        self.edits = {k: int(len(v) * error_rate) for k, v in items.items()}
        for key, item in items.items():
            for offset, piece in pieces(item, self.edits[key]):
                found.setdefault(piece, []).append((key, offset))
        self.pieces = ahocorasick.Automaton()
        for piece, places in found.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """Items in the text: the fewest edits, and the offset after the first stretch with so few."""
        places: dict[int, set[int]] = {}
        for last, (size, owners) in self.pieces.iter(text):
            for key, offset in owners:
                places.setdefault(key, set()).add(last + 1 - size - offset)
        out = {}
        for key, begins in places.items():
            item, edits, best = self.items[key], self.edits[key], None
            if len(item) < self.min_chars:
                if found := [f for a in begins if (f := closest_words(item, text, a, edits))]:
                    out[key] = min(found)
                continue
            spans: list[list[int]] = []
            for begin in sorted(begins):  # hits near each other are compared in one stretch
                a, b = max(0, begin - edits), begin + len(item) + edits
                if spans and a <= spans[-1][1]:
                    spans[-1][1] = b
                else:
                    spans.append([a, b])
            for a, b in spans:
                if text.startswith(item, a + edits) and a + edits in begins:
                    distance, end = 0, edits + len(item)
                else:
                    distance, end = closest_end(item, text[a:b])
                if distance <= edits and (best is None or distance < best[0]):
                    best = distance, a + end
                if best and not best[0]:
                    break
            if best:
                out[key] = best
        return out


def items_in(text: Column, benchmark: DataFrame, error_rate: float = 0.05, min_chars: int = 50,
             item_key: str = "item_id", item_text: str = "text") -> Column:
    """The benchmark items that a text holds, as an array of structs: the ``item`` key, ``edits``, ``end``, the
    offset after the found stretch in the plain text, and ``chars``.

    Case and white space do not count. Up to ``error_rate`` edits per character of the item are allowed. Items
    of fewer than ``min_chars`` characters may stand within other words by chance, so they count as whole words
    only. Items without a key or text are left out. Missing and empty texts hold nothing. Of several stretches
    the first with the fewest edits counts. ``chars`` is the length of the plain item.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(item_key).cast("long").alias("item"), F.col(item_text).alias("text")).dropna().distinct()

    def search(block: list[tuple[int, str]]) -> Column:
        shared = spark.sparkContext.broadcast(block)

        @F.pandas_udf("array<array<long>>")
        def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            names, texts = zip(*shared.value)
            finder = Search(dict(enumerate(texts)), error_rate, min_chars)
            for batch in batches:
                yield pd.Series([[[names[n], *at, len(texts[n])] for n, at in finder.find(plain(body)).items()] for body in batch], dtype=object)
        return found(text)

    searches, block = [F.array().cast("array<array<long>>")], []
    for row in items.toLocalIterator():  # the driver holds one search's items at a time
        if body := plain(row["text"]):
            block.append((row["item"], body))
        if len(block) == ITEMS_PER_SEARCH:
            searches.append(search(block))
            block = []
    if block:
        searches.append(search(block))
    return F.transform(F.concat(*searches), lambda x: F.struct(x[0].alias("item"), x[1].cast("int").alias("edits"), x[2].alias("end"), x[3].cast("int").alias("chars")))


def find_items(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """One row per document and benchmark item that it holds: ``key``, ``item``, ``edits`` and ``end`` as in ``items_in``.

    Repeated documents are found each by itself; so are items that share a key and differ in text.
    """
    found = documents.select(F.col(key), F.explode(items_in(F.col(text), benchmark, **settings)).alias("_found"))
    return found.select(key, "_found.item", "_found.edits", "_found.end")
