"""Finding what repeats across a whole corpus, one block of documents against all others.

Documents are dealt into blocks of bounded size. Each block names the keys that it holds, such as hashes of
words or passages, once each and in order. The keys are shuffled by range, so that all blocks' mentions of a
key meet, are sorted, combined and answered. A key that stands in very many places costs one mention per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.llm.shared import shuffle_width
from airpanel.session import ensure_checkpoint_dir

#: Stands for a missing document key, and comes after all others.
NO_KEY = (1 << 63) - 1
#: Bytes of text whose keys meet in one task, about.
_PART_BYTES = 32 << 20


class Mentions(NamedTuple):
    """The keys of a block, sorted and unique, with a number each."""

    keys: np.ndarray
    values: np.ndarray


def combined(keys: np.ndarray, values: np.ndarray, combine: np.ufunc) -> tuple[Mentions, np.ndarray]:
    """Each key once with its values combined, and the place of every given key among them."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))[: len(keys)]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    values = combine.reduceat(values[order], np.flatnonzero(new)) if len(keys) else values
    return Mentions(ordered[new], values), place


def added(arrays: DataFrame) -> np.ndarray | float:
    """The sum of a column of equally long arrays of doubles, held as binary; 0 if there are none.

    Each task adds its own, then groups of tasks add theirs, so what is sent stays one row a task.
    """
    plus = lambda a, b: a + b
    return arrays.rdd.map(lambda row: np.frombuffer(row[0])).treeAggregate(0.0, plus, plus)


Work = Callable[[pd.DataFrame, list[np.ndarray]], pd.DataFrame]


class Corpus:
    """The texts of a table in blocks of about ``block_bytes``, read once and kept on the executors' disks.

    A block holds the rows whose key and text fall to it by hash, so a lost one is made again as it was.
    A missing key becomes ``NO_KEY``; ``restored`` undoes that. The other columns in ``carry`` stay with their rows
    under the names in ``carried``, which cannot clash; long integers among them travel as text.
    """

    def __init__(self, documents: DataFrame, key: str, text: str, carry: Sequence[str] = (), block_bytes: int = 4 << 20):
        self.spark = documents.sparkSession
        ensure_checkpoint_dir(self.spark)
        self.kept = [(c, dict(documents.dtypes)[c]) for c in carry]
        self.carried = [f"_{i}" for i in range(len(self.kept))]
        rows = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text).alias("text"),
                                *[F.col(c).cast("string" if kind == "bigint" else kind).alias(f"_{i}") for i, (c, kind) in enumerate(self.kept)])
        size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.width = shuffle_width(documents)
        self.parts = max(self.width, size // _PART_BYTES)
        dealt = rows.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(size // block_bytes + 1)).cast("int"))
        self.table = dealt.repartition(self.width, "block").persist(StorageLevel.DISK_ONLY)
        self.carried_types = "".join(f", {name} {kind}" for name, kind in rows.dtypes if name in self.carried)
        self.answers = self.spark.createDataFrame([], "block int, level int, part int, found binary")
        self.kinds: list[str] = []

    def map(self, work: Work, schema: str) -> DataFrame:
        """Runs ``work`` on each block: its rows in order of key and text, and the answers to the keys that it
        named, by level."""
        kinds = self.kinds

        def run(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
            levels = {level: b"".join(own.sort_values("part")["found"]) for level, own in answers.groupby("level")}
            found = [np.frombuffer(levels.get(i, b""), kind) for i, kind in enumerate(kinds)]
            return work(rows.sort_values(["key", "text"], ignore_index=True), found)

        return self.table.groupBy("block").cogroup(self.answers.groupBy("block")).applyInPandas(run, schema)

    def ask(self, name: Callable[[pd.DataFrame, list[np.ndarray]], Mentions], combine: np.ufunc,
            answer: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str = "u1",
            summary: Callable[[Mentions], np.ndarray] | None = None) -> np.ndarray | float | None:
        """Combines the values of equal keys over all blocks and keeps ``answer(combined, own)`` for each block.

        ``summary`` turns the keys that meet in a task, with their combined values, into numbers; their sums
        over all tasks are returned, or 0 without any key.
        """
        parts, level = self.parts, len(self.kinds)

        def named(rows: pd.DataFrame, found: list[np.ndarray]) -> pd.DataFrame:
            block, (keys, values) = rows["block"].iloc[0], name(rows, found)
            part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [len(part)]))
            return pd.DataFrame([(block, part[a], keys[a:b].tobytes(), values[a:b].astype(np.int64).tobytes())
                                 for a, b in zip(cuts[:-1], cuts[1:]) if b > a], columns=["block", "part", "keys", "values"])

        def met(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("block", ignore_index=True)
            keys, own = np.frombuffer(b"".join(rows["keys"]), np.uint64), np.frombuffer(b"".join(rows["values"]), np.int64)
            total, place = combined(keys, own, combine)
            cuts = np.cumsum(rows["keys"].map(len) // 8)[:-1]
            answers = np.split(answer(total.values[place], own).astype(kind), cuts)
            out = pd.DataFrame({"block": rows["block"], "level": level, "part": rows["part"], "found": [a.tobytes() for a in answers]})
            out["summary"] = None
            if summary:
                out.at[0, "summary"] = summary(total).astype(float).tobytes()
            return out

        asked = self.map(named, "block int, part int, keys binary, values binary")
        met_parts = asked.repartition(self.parts, "part").groupBy("part").applyInPandas(
            met, "block int, level int, part int, found binary, summary binary").checkpoint()
        self.answers = self.answers.unionAll(met_parts.drop("summary"))
        self.kinds = [*self.kinds, kind]
        if summary:
            return added(met_parts.select("summary").dropna())
        return None

    def restored(self, result: DataFrame, key: str) -> DataFrame:
        """A result with the documents' key, null where it was missing, and the carried columns under their names."""
        own = [c for c in result.columns if c != "key" and c not in self.carried]
        return result.select(F.nullif("key", F.lit(NO_KEY)).alias(key), *[F.col(c) for c in own],
                             *[F.col(name).cast(kind).alias(c) for name, (c, kind) in zip(self.carried, self.kept)])
