"""Ranked lexical search: the best documents for each of many queries, by exact inner products.

A document is a vector of impacts, one for each query term that it holds; a query is a vector of term weights.
A task orders its documents by the length of their vectors and takes them bucket by bucket. By the
Cauchy-Schwarz inequality a bucket cannot hold anything for a query whose best documents so far score more than
the product of both lengths. Inside a bucket, the heaviest coordinates of the query are added up first and the
others bounded in the same way. What survives is scored exactly, in integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpanel.llm.shared import text_bytes
from airpanel.session import ensure_checkpoint_dir

#: Queries that are searched for in one pass over the documents; more of them take several passes.
QUERIES_PER_PASS = 5_000
#: Impacts that a task holds at a time, about.
_BLOCK_IMPACTS = 1 << 21
#: Documents in the first bucket; each further bucket has twice as many.
_BUCKET = 256
#: Share of a query's squared length that its heaviest terms make up, before the other terms are bounded.
_HEAVY = 0.9
#: Stands for a missing key, and comes after all others.
_NO_KEY = (1 << 63) - 1
#: Lower-cases A-Z, keeps digits and all bytes of other letters, and turns the rest into spaces.
_AS_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """Runs of letters, digits and all that is not ASCII, with A-Z lower-cased."""
    return text.translate(_AS_TERMS).split()


class Best:
    """The highest-scoring documents for each query among those seen so far; equal scores by ascending key."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, most: int):
        self.queries, self.weights, self.most = queries, weights, most
        self.order = [q[np.argsort(-weights[q], kind="stable")] for q in queries]
        self.squares = [np.cumsum(weights[q].astype(float) ** 2) for q in self.order]
        self.keys = [np.zeros(0, np.int64) for _ in queries]
        self.scores = [np.zeros(0, np.int64) for _ in queries]

    def add(self, keys: np.ndarray, sizes: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Takes in documents with their keys, their numbers of impacts, and the impacts' terms and values in turn."""
        owner = np.repeat(np.arange(len(keys)), sizes)
        length = np.sqrt(np.bincount(owner, impact.astype(float) ** 2, len(keys)))
        longest_first = np.argsort(-length, kind="stable")
        place = np.empty(len(keys), np.int64)
        place[longest_first] = np.arange(len(keys))
        keys, length, owner = keys[longest_first], length[longest_first], place[owner]
        order = np.lexsort((owner, term))
        term, owner, impact = term[order], owner[order], impact[order]
        first = np.searchsorted(term, np.arange(len(self.weights) + 1))
        for query in range(len(self.queries)):
            begin, size = 0, _BUCKET
            while begin < len(keys) and length[begin] > 0:
                floor = self.scores[query][-1] if len(self.scores[query]) == self.most else 1
                if np.sqrt(self.squares[query][-1]) * length[begin] * (1 + 1e-9) < floor:
                    break  # nor can any of the later, shorter ones
                found, scores = self._bucket(query, slice(begin, begin + size), floor, first, owner, impact, length)
                if len(found):
                    self._keep(query, keys[found], scores)
                begin, size = begin + size, size * 2

    def _bucket(self, query: int, bucket: slice, floor: int, first, owner, impact, length) -> tuple[np.ndarray, np.ndarray]:
        """The documents of the bucket that score at least ``floor``, with their scores."""
        order, squares, count = self.order[query], self.squares[query], len(length[bucket])
        spans = []
        for t in order.tolist():
            a, b = first[t], first[t + 1]
            spans.append((a + np.searchsorted(owner[a:b], bucket.start), a + np.searchsorted(owner[a:b], bucket.stop)))
        heavy = int(np.searchsorted(squares, _HEAVY * squares[-1])) + 1
        scores, seen = np.zeros(count, np.int64), np.zeros(count)
        for t, (a, b) in zip(order[:heavy].tolist(), spans):
            at = owner[a:b] - bucket.start  # a document holds a term once
            scores[at] += self.weights[t] * impact[a:b]
            seen[at] += impact[a:b].astype(float) ** 2
        rest = np.sqrt(max(0.0, squares[-1] - squares[heavy - 1])) * np.sqrt(np.maximum(length[bucket] ** 2 * (1 + 1e-9) - seen, 0))
        alive = (scores + rest) * (1 + 1e-9) >= floor
        for t, (a, b) in zip(order[heavy:].tolist(), spans[heavy:]):
            at = owner[a:b] - bucket.start
            own = alive[at]
            scores[at[own]] += self.weights[t] * impact[a:b][own]
        found = np.flatnonzero(alive & (scores >= floor))
        return found + bucket.start, scores[found]

    def _keep(self, query: int, keys: np.ndarray, scores: np.ndarray) -> None:
        keys, scores = np.concatenate((self.keys[query], keys)), np.concatenate((self.scores[query], scores))
        best = np.lexsort((keys, -scores))[: self.most]
        self.keys[query], self.scores[query] = keys[best], scores[best]


def _counted(documents: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """Of each document with terms: ``n``, their number with repeats, and those ``known``, with their ``times``."""
    shared = documents.sparkSession.sparkContext.broadcast(known)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value
        for frame in frames:
            rows = []
            for key, text in zip(frame["key"], text_bytes(frame["text"])):
                if counts := Counter(terms(text)):
                    own = counts.keys() & number.keys()
                    rows.append((key, counts.total(), [number[t] for t in own], [counts[t] for t in own]))
            yield pd.DataFrame(rows, columns=["key", "n", "terms", "times"])

    return documents.mapInPandas(run, "key long, n long, terms array<int>, times array<long>")


def _ranked(vectors: DataFrame, queries: list[tuple[int, np.ndarray]], weights: np.ndarray, most: int) -> DataFrame:
    """The best documents of each task for each query number."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, weights))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, own = zip(*shared.value[0])
        best, waiting, held = Best(list(own), shared.value[1], most), [], 0

        def flush():
            rows = pd.concat(waiting, ignore_index=True)
            sizes = rows["terms"].map(len).to_numpy()
            term, times = np.concatenate(rows["terms"].to_list()), np.concatenate(rows["times"].to_list()).astype(np.int64)
            norm = np.repeat(rows["norm"].to_numpy(), sizes)
            best.add(rows["key"].to_numpy(), sizes, term, 1_000_000_000 * times // (1000 * times + 20 * norm))

        for frame in frames:
            waiting.append(frame)
            held += int(frame["terms"].map(len).sum())
            if held >= _BLOCK_IMPACTS:
                flush()
                waiting, held = [], 0
        if held:
            flush()
        for name, keys, scores in zip(names, best.keys, best.scores):
            if len(keys):
                yield pd.DataFrame({"query": name, "key": keys, "score": scores})

    return vectors.mapInPandas(run, "query long, key long, score long")


def best_documents(documents: DataFrame, queries: DataFrame, most: int = 50, key: str = "doc_id", text: str = "text",
                   query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``most`` highest-scoring documents for each query: ``query_key``, ``rank`` from 1, ``key`` and ``score``.

    Scores are integers and grow with how often a document holds the query's terms, how rare these are, and how
    short the document is. Only documents that score above 0 are ranked; equal scores rank by ascending key,
    missing keys last. Missing and empty texts, and texts of marks alone, hold no terms: such documents do not
    count, and such queries find nothing. Repeated documents and repeated queries count each by themselves, so a
    query's copies have rows of their own. Keys are whole numbers. Empty tables give no rows.

    All documents are counted and searched in each pass. A pass takes ``QUERIES_PER_PASS`` queries, which bounds
    what is sent to every task; the driver holds one pass's queries at a time.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(_NO_KEY)).alias("key"), F.col(text).alias("text"))
    found, names, block = [], [], []

    def search() -> None:
        if not any(block):
            return
        known = {t: i for i, t in enumerate(dict.fromkeys(t for q in block for t in q))}
        counted = _counted(texts, known).checkpoint()
        n, total = counted.agg(F.count("*"), F.sum("n")).first()
        held = counted.select(F.explode("terms").alias("term")).groupBy("term").count()  # one row for each known term
        weights = np.zeros(len(known), np.int64)
        for row in held.select("term", F.floor(1000 * F.log((2.0 * n + 2) / (2 * F.col("count") + 1))).alias("weight")).collect():
            weights[row["term"]] = row["weight"]
        norm = F.expr(f"50 + (cast(n as decimal(18, 0)) * {50 * n}) div {total or 1}").cast("long")
        vectors = counted.where(F.size("terms") > 0).select("key", "terms", "times", norm.alias("norm"))
        own = [(i, np.array(sorted({known[t] for t in q}), np.int64)) for i, q in enumerate(block) if q]
        best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
        ranked = _ranked(vectors, own, weights, most).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
        labels = documents.sparkSession.createDataFrame(list(enumerate(names)), "number long, name long")
        found.append(ranked.join(F.broadcast(labels), F.col("query") == F.col("number")).select(  # one pass's queries at most
            F.col("name").alias(query_key), "rank", F.nullif("key", F.lit(_NO_KEY)).alias(key), "score"))

    for row in queries.select(F.col(query_key).cast("long"), query_text).toLocalIterator():
        names.append(row[0])
        block.append(terms(text_bytes([row[1]])[0]))
        if len(block) == QUERIES_PER_PASS:
            search()
            names, block = [], []
    search()
    if not found:
        return documents.sparkSession.createDataFrame([], f"`{query_key}` long, rank int, `{key}` long, score long")
    return reduce(DataFrame.unionAll, found)
