"""DataFrame building blocks of the corpus operators: numbering, linked groups, block splitting."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpanel.session import ensure_checkpoint_dir


def text_bytes(values) -> list[bytes]:
    """Texts as UTF-8; missing ones are empty."""
    return [v.encode("utf-8", "surrogatepass") if isinstance(v, str) else b"" for v in values]


def shuffle_width(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def numbered(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Adds ``name``: a number from 0 without gaps for each row of its ``group``.

    A group is dealt over as many buckets as the session has shuffle partitions, so that a group with
    a large share of all rows is still numbered by many tasks; rows of a bucket follow those of the
    earlier ones. ``order`` tells rows apart; rows equal in it get neighbouring numbers in any order.
    """
    rows = df.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.pmod(F.xxhash64(*order), F.lit(shuffle_width(df))).alias("bucket"))
    earlier = Window.partitionBy("of_group").orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(F.col("group").alias("of_group"), F.col("bucket").alias("of")).count()
        .select("of_group", "of", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("group", "bucket").orderBy(*[F.col("row")[c] for c in order])
    return (
        rows.withColumn("number", F.row_number().over(within))
        .join(offsets, F.col("group").eqNullSafe(F.col("of_group")) & (F.col("bucket") == F.col("of")))
        .select(*[F.col("row")[c].alias(c) for c in df.columns if c != name], (F.col("before") + F.col("number") - 1).alias(name))
    )


def nearest_root(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first member of each row's connected group."""
    root, none = np.arange(len(linked), dtype=np.int32), np.int32(len(linked))
    while True:
        best = np.minimum(root, np.where(linked, root[None, :], none).min(axis=1, initial=none))
        best = best[best]
        if np.array_equal(best, root):
            return root
        root = best


def connected(links: DataFrame) -> DataFrame:
    """The connected groups of a graph given by links (``a``, ``b``): one row (``node``, ``root``) for
    each linked node, ``root`` being the smallest node that it reaches.

    Alternates two steps that hang the neighbours of every node below the smallest of them: first the
    larger neighbours, then the smaller ones. Only minima are gathered per node, so a node with very many
    links costs one aggregate row per task. The number of steps grows with the logarithm of the group size.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pair = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = links.where("a <> b").select(*pair("a", "b")).distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        seen = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("of")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.join(least, F.col("a") == F.col("of")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        lowest = larger.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, F.col("a") == F.col("of")).select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = smaller.select("e.a", "e.b").where("a <> b").distinct().checkpoint()


def paired_blocks(df: DataFrame, group: list[str], member: str, block_rows: int) -> DataFrame:
    """Deals large groups out for comparing all members: adds ``_i`` and ``_j``, the pair of blocks.

    A group of up to ``block_rows`` rows is one block. A larger one is dealt into blocks by a hash of
    ``member``, and each block meets every block of its group once, in a row set of its own; so any two
    members share some (``_i``, ``_j``), and no task gets more than two blocks of a group.
    """
    sizes = df.groupBy(*[F.col(c).alias(f"_of_{c}") for c in group]).agg(F.count("*").alias("_n")).where("_n > 1")
    same = [F.col(c) == F.col(f"_of_{c}") for c in group]
    blocks = F.ceil(F.col("_n") / F.lit(block_rows)).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    return (
        df.join(sizes, same).withColumn("_blocks", blocks).withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumns({"_i": F.least("_own", "_other"), "_j": F.greatest("_own", "_other")})
        .drop("_n", "_blocks", "_own", "_other", *[f"_of_{c}" for c in group])
    )
