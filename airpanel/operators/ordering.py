"""Global row order without a single-partition window.

A window with no PARTITION BY runs in one task. The operators that need a
position in the whole table (row lags across stations, fills that carry a
value across the table, positional splits) instead use:

1. ``global_index``: range-partition on the order, sort within partitions,
   number rows inside each partition, and add the running total of earlier
   partitions' counts. The offset table has one row per range partition, so
   its size is fixed by the partition count and it is broadcast.
2. ``halo_blocks``: cut the index into blocks of ``block_rows`` and copy the
   last ``halo`` rows of each block into the next one, so a window over
   ``(block, position)`` sees every predecessor it needs. Blocks are of equal
   size whatever the key distribution, so one hot key cannot overload a task.
3. ``carry_forward``: the value a block inherits from the blocks before it,
   computed on the small per-block table.

The ordered table is stored, each row with its partition and its place there, before it
is counted and numbered: a second range shuffle would sample its own bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpanel.session import stored

POS = "_gidx"
BLOCK = "_blk"
HALO = "_halo"
DEFAULT_BLOCK_ROWS = 1 << 20
_LOCAL_BITS = 33


def _sort_cols(order):
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def global_index(df: DataFrame, order, num_partitions: int | None = None) -> DataFrame:
    """``df`` with ``_gidx``, the 0-based position of each row under ``order`` (nulls first).

    Rows equal in every order column are numbered in an arbitrary but
    consistent way; callers break ties by putting enough columns in ``order``.
    """
    spark = df.sparkSession
    n = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    cols = _sort_cols([c for c in order if not isinstance(c, str) or c in df.columns])
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    x = stored(ranged.withColumn("_mid", F.monotonically_increasing_id()), "ordered").withColumns({
        "_part": F.shiftright(F.col("_mid"), _LOCAL_BITS),
        "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    })
    counts = x.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        x.join(F.broadcast(offsets), "_part")
        .withColumn(POS, F.col("_offset") + F.col("_local"))
        .drop("_mid", "_part", "_local", "_offset")
    )


def halo_blocks(indexed: DataFrame, halo: int, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Assign ``_blk`` = position div ``block_rows``; the last ``halo`` rows of each block
    are also emitted into the next block with ``_halo`` = true."""
    if block_rows < max(halo, 1):
        raise ValueError("block_rows must be at least the halo")
    g = F.col(POS)
    blk = F.floor(g / F.lit(block_rows)).cast("bigint")
    own = F.struct(blk.alias(BLOCK), F.lit(False).alias(HALO))
    nxt = F.struct((blk + 1).alias(BLOCK), F.lit(True).alias(HALO))
    tail = (g - blk * F.lit(block_rows)) >= F.lit(block_rows - halo)
    copies = F.when(F.lit(halo > 0) & tail, F.array(own, nxt)).otherwise(F.array(own))
    return indexed.select("*", F.inline(copies))


def block_window(*extra_keys) -> Window:
    """Window over one block in position order."""
    return Window.partitionBy(*extra_keys, BLOCK).orderBy(POS)


def with_blocks(indexed: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``_blk`` without halo copies. Rows that have their block keep it, and so stay where they are."""
    return indexed if BLOCK in indexed.columns else indexed.withColumn(BLOCK, F.floor(F.col(POS) / F.lit(block_rows)).cast("bigint"))


def lagged(value: str, k: int, key: str | None = None) -> Column:
    """``value`` k positions earlier inside the halo block window, null across ``key`` changes."""
    w = block_window()
    v = F.lag(F.col(value), k).over(w)
    if key is not None:
        v = F.when(F.lag(F.col(key), k).over(w).eqNullSafe(F.col(key)), v)
    return v


def forward_fill(indexed: DataFrame, cols, group: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Nulls in ``cols`` take the nearest earlier non-null of the same ``group`` in position
    order, then the nearest later one, then 0.

    Within a block a running ``last(ignorenulls)`` fills; the value carried into a
    block comes from a window over the per-(group, block) table, and the backward
    fill is the group's first non-null value, since after the forward fill only
    leading nulls remain. That table is stored first, so it is sent to the rows.
    """
    b = with_blocks(indexed, block_rows)
    g = F.col(POS)
    running = Window.partitionBy(group, BLOCK).orderBy(POS).rowsBetween(Window.unboundedPreceding, 0)
    per_block = b.groupBy(group, BLOCK).agg(*[
        end(F.col(c), F.when(F.col(c).isNotNull(), g)).alias(f"{name}_{c}") for c in cols for name, end in (("_last", F.max_by), ("_start", F.min_by))
    ])
    blocks = Window.partitionBy(group).orderBy(BLOCK)
    before = blocks.rowsBetween(Window.unboundedPreceding, -1)
    whole = blocks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = stored(per_block.select(group, BLOCK, *[
        F.coalesce(F.last(F.col(f"_last_{c}"), ignorenulls=True).over(before),
                   F.first(F.col(f"_start_{c}"), ignorenulls=True).over(whole)).alias(f"_carry_{c}") for c in cols
    ]), "block_values")
    filled = b.withColumns({
        c: F.last(F.col(c), ignorenulls=True).over(running) for c in cols
    })
    out = filled.join(carry, [group, BLOCK], "left")
    return out.withColumns({
        c: F.coalesce(F.col(c), F.col(f"_carry_{c}"), F.lit(0).cast(indexed.schema[c].dataType))
        for c in cols
    }).drop(BLOCK, *[f"_carry_{c}" for c in cols])
