"""Near-duplicate vectors by an exact metric range join."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.llm.shared import connected, shuffle_width
from airpanel.session import ensure_checkpoint_dir

_LINKS = "node long, root long, links long"


def unit_rows(vectors: pd.Series, size: int) -> np.ndarray:
    """The vectors as rows of length 1 in double precision; shorter ones are filled up with zeros."""
    rows = np.zeros((len(vectors), size))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, initial=0, keepdims=True)  # squares then stay in range
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _roots(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For links between two sets, a number for the connected group of each row and column that has any."""
    rows, columns, none = np.arange(len(linked)), np.full(linked.shape[1], len(linked)), len(linked)
    while True:
        columns = np.where(linked, rows[:, None], none).min(axis=0, initial=none)
        best = np.minimum(rows, np.where(linked, columns[None, :], none).min(axis=1, initial=none))
        if np.array_equal(best, rows):
            return rows, columns
        rows = best


def _compare(size: int, threshold: float):
    """Compares the members of each cell block, which come first, with each other and with its guests."""
    def links(a: pd.DataFrame, left: np.ndarray, b: pd.DataFrame, right: np.ndarray, same: bool) -> pd.DataFrame:
        near = left @ right.T >= threshold
        if same:
            np.fill_diagonal(near, False)
        i, j = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        near = near[np.ix_(i, j)]
        rows, columns = _roots(near | np.eye(len(i), dtype=bool) if same else near)  # a row is also its own column
        node = a["node"].to_numpy()[i]
        out = pd.DataFrame({"node": node, "root": node[rows], "links": near @ b["copies"].to_numpy()[j]})
        if same:
            return out
        return pd.concat([out, pd.DataFrame({"node": b["node"].to_numpy()[j], "root": node[columns], "links": a["copies"].to_numpy()[i] @ near})])

    def run(frames):
        block, members, left = None, [], None
        for frame in frames:
            for name, rows in frame.groupby(["cell", "block"], sort=False):
                if name != block:
                    if members:
                        own = pd.concat(members, ignore_index=True)
                        yield links(own, x := unit_rows(own["vector"], size), own, x, True)
                    block, members, left = name, [], None
                if len(own := rows[~rows["guest"]]):
                    members.append(own)
                guests = rows[rows["guest"]]
                if len(guests) and members:
                    if left is None:
                        home = pd.concat(members, ignore_index=True)
                        left = unit_rows(home["vector"], size)
                    for at in range(0, len(guests), 2048):
                        some = guests.iloc[at : at + 2048]
                        yield links(home, left, some, unit_rows(some["vector"], size), False)
        if members:
            own = pd.concat(members, ignore_index=True)
            yield links(own, x := unit_rows(own["vector"], size), own, x, True)
    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.9, key: str = "vec_id", vector: str = "embedding",
                 cell_rows: int = 2048, most_cells: int = 4096) -> DataFrame:
    """One row per vector: its key, ``n_links``, the number of other vectors with a cosine of at least
    ``threshold``, and ``component_id``, the smallest key that is reachable by such links, itself included.

    Vectors of length 1 belong to the nearest of some pivots. A vector also visits the cells of those pivots that are
    farther by at most twice the search radius, since only they can hold neighbours; of two cells one visits the other. Each
    cell is dealt into blocks of about ``cell_rows`` members, and each block meets in a stream the guests of its cell and
    the members of the earlier blocks.
    Equal vectors are compared once. Vectors that are missing or zero, or hold missing or non-finite numbers, link with
    nothing, and neither do rows without a key. Keys are integers.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    valid = rows.where(finite & F.col("key").isNotNull())
    distinct = valid.groupBy("vector").agg(F.min("key").alias("node"), F.count("*").alias("copies")).checkpoint()
    count, size = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    cells = min(most_cells, -(-count // cell_rows)) or 1
    pivots = unit_rows(distinct.orderBy(F.xxhash64("node")).limit(cells).toPandas()["vector"], size or 1)  # at most most_cells
    radius = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6

    @F.pandas_udf("array<int>")
    def visits(vector: pd.Series) -> pd.Series:
        far = np.sqrt(np.maximum(0, 2 - 2 * (unit_rows(vector, size) @ pivots.T)))
        home = far.argmin(axis=1)
        other = np.arange(len(pivots))
        turn = ((home[:, None] + other) % 2 == 0) == (home[:, None] < other)
        near = (far <= far[np.arange(len(far)), home][:, None] + 2 * radius) & turn & (home[:, None] != other)
        return pd.Series([[h, *np.flatnonzero(n)] for h, n in zip(home.tolist(), near)])

    placed = distinct.select("node", "copies", "vector", F.posexplode(visits("vector")).alias("order", "cell")).withColumn("guest", F.col("order") > 0)
    dealt = F.broadcast(placed.where("not guest").groupBy("cell").agg(F.ceil(F.count("*") / cell_rows).cast("int").alias("blocks")))  # at most most_cells
    own = F.when(F.col("guest"), 0).otherwise(F.pmod(F.xxhash64("node"), F.col("blocks"))).cast("int")
    met = (
        placed.join(dealt, "cell").withColumn("own", own).withColumn("block", F.explode(F.sequence("own", F.col("blocks") - 1)))
        .select("cell", "block", (F.col("guest") | (F.col("block") > F.col("own"))).alias("guest"), "node", "copies", "vector")
        .repartition(shuffle_width(vectors), "cell", "block").sortWithinPartitions("cell", "block", "guest")
    )
    links = met.mapInPandas(_compare(size or 1, threshold), _LINKS).where("links > 0").checkpoint()
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    found = distinct.join(counts, "node", "left").join(groups, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    out = valid.join(found, "vector").select("key", "n_links", "component_id")
    alone = rows.where(~F.coalesce(finite, F.lit(False)) | F.col("key").isNull()).select("key", F.lit(0).cast("long"), "key")
    return out.unionAll(alone).withColumnRenamed("key", key)
