"""Merkle manifests: one digest for a whole table, and for each row the proof that it belongs to it.

Rows hash to leaves. Runs of neighbouring nodes hash to their parent until one node is left, first within
each group of rows and then over the groups. A window over each parent spreads its children into one column
per slot: all of them together make the parent, and all but a row's own are its siblings on the way up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpanel.operators.ordering import POS, global_index
from airpanel.session import ensure_checkpoint_dir

#: Children of a node.
FANOUT = 3
#: Levels that are climbed within a task; a task's block then has FANOUT ** LEVELS nodes at most.
LEVELS = 5
_NO_STEPS = "cast(array() as array<struct<left: string, right: string>>)"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the values, each led by its length in bytes and a colon; a null counts as ``-``."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path; it equals the manifest's only if neither was changed."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf's to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _climbed(nodes: DataFrame) -> DataFrame:
    """Replaces ``node`` by its ancestor up to LEVELS levels above and sets ``path`` to the steps there.

    ``at`` is a node's place in its ``tree`` and ``size`` the number of nodes there. Blocks of neighbours are
    dealt over the tasks, so a large tree is climbed by many of them. Adds ``block``, the place of the ancestor.
    """
    kept = [f"`{c}`" for c in nodes.columns if c != "node"]
    nodes = nodes.selectExpr(*kept, "node", f"at div {FANOUT ** LEVELS} as block", f"{_NO_STEPS} as path").repartition("tree", "block")
    slots = [f"slot{i}" for i in range(FANOUT)]
    for level in range(LEVELS):
        slot, siblings = f"at div {FANOUT ** level} % {FANOUT}", f"partition by tree, block, at div {FANOUT ** (level + 1)}"
        spread = nodes.selectExpr("*", f"{slot} as slot", *[f"max(if({slot} = {i}, node, null)) over ({siblings}) as {s}" for i, s in enumerate(slots)])
        left, right = (", ".join(f"if({i} {side} slot, {s}, null)" for i, s in enumerate(slots)) for side in "<>")
        several = f"size > {FANOUT ** level}"
        nodes = spread.selectExpr(
            *kept, f"if({several}, sha2(concat_ws('', {', '.join(slots)}), 256), node) as node", "block",
            f"if({several}, concat(path, array(named_struct('left', concat_ws('', {left}), 'right', concat_ws('', {right})))), path) as path")
    return nodes


def _tops(climbed: DataFrame) -> DataFrame:
    """One node for each block, as the nodes of a smaller tree."""
    first = climbed.where(F.expr(f"at % {FANOUT ** LEVELS} = 0"))
    return first.select("tree", F.col("block").alias("at"), F.ceil(F.col("size") / FANOUT ** LEVELS).alias("size"), "node").checkpoint()


def _joined(climbed: DataFrame, tops: DataFrame) -> DataFrame:
    """Continues each path with that of its block's top."""
    tops = tops.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("path").alias("_path"),
                       *[F.col(c).alias(f"_{c}") for c in ("top", "root") if c in tops.columns])
    both = climbed.join(tops, (F.col("tree") == F.col("_tree")) & (F.col("block") == F.col("_at")))
    return both.withColumns({"path": F.concat("path", "_path"), **{c[1:]: F.col(c) for c in tops.columns[3:]}}).drop("block", *tops.columns)


def _proven(nodes: DataFrame) -> DataFrame:
    """Adds the ``path`` of each node to the ``top`` of its tree."""
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        return nodes.withColumns({"path": F.expr(_NO_STEPS), "top": F.col("node")})
    climbed = _climbed(nodes)
    return _joined(climbed, _proven(_tops(climbed)))


def manifest(table: DataFrame, leaf: Column, key: str, group: str, carry: Sequence[str] = ()) -> DataFrame:
    """Each row's key and carried columns with its ``leaf``, ``subroot``, ``root`` and ``path``.

    The rows of each ``group`` make a tree in order of ``key``, whose top is the ``subroot``; the subroots, in
    order of the groups as text, make the tree of the ``root``. Nulls come first in both orders, and rows of
    the same key follow their leaves. A group of one row has its leaf as subroot. ``path`` holds the siblings
    on the way from the leaf to the root as ``left`` and ``right`` of each step, for ``folded``. Repeated rows
    are leaves of their own. An empty table gives no rows. Carried columns may have any names but those above.
    """
    ensure_checkpoint_dir(table.sparkSession)
    kept = {f"kept{i}": c for i, c in enumerate([key, *carry])}
    leaves = table.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), leaf.alias("node"),
                          *[F.col(c).alias(name) for name, c in kept.items()]).checkpoint()  # texts are read once
    ordered = global_index(leaves, ["tree", "kept0", "node"])
    trees = ordered.groupBy(F.col("tree").alias("_tree")).agg(F.min(POS).alias("_first"), F.count("*").alias("size"))
    placed = ordered.join(trees, F.col("tree") == F.col("_tree")).withColumns(
        {"at": F.col(POS) - F.col("_first"), "leaf": F.col("node")}).drop(POS, "_tree", "_first")

    climbed = _climbed(placed)
    tops = _proven(_tops(climbed)).withColumnRenamed("top", "subroot")
    subroots = global_index(tops.where("at = 0").select("tree", F.col("subroot").alias("node")), ["tree"])
    whole = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col(POS).alias("at"), "node").checkpoint()
    roots = _proven(whole.withColumn("size", F.lit(whole.count()))).select(F.col("of").alias("_of"), F.col("path").alias("_up"), F.col("top").alias("root"))
    tops = tops.join(roots, F.col("tree") == F.col("_of")).select(
        "tree", "at", F.concat("path", "_up").alias("path"), F.col("subroot").alias("top"), "root")
    return _joined(climbed, tops).select(*[F.col(name).alias(c) for name, c in kept.items()], "leaf", F.col("top").alias("subroot"), "root", "path")
