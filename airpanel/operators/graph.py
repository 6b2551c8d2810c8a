"""Station graph from pairwise correlation of daily series.

All-pairs correlation is a matrix product, so it is computed block by block:
stations are numbered and cut into blocks of ``block_size``; each block pair
is one task that pivots its two blocks into (date × station) matrices and
derives every pair's pairwise-complete Pearson r from masked products. A task
holds at most 2 × block_size series, and no per-date pair rows are emitted:
each station pair appears once, with its aggregate statistics.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR_SCHEMA = "stationid string, neighbour string, r double, days bigint"


def _centred_r(x: np.ndarray, y: np.ndarray) -> float:
    """Pearson r of two series from values centred on their own means; NaN if either is constant."""
    if np.ptp(x) == 0 or np.ptp(y) == 0:
        return np.nan
    x, y = ((v := s - s[0]) - v.mean() for s in (x, y))
    x, y = x / np.abs(x).max(), y / np.abs(y).max()
    return float(np.clip(x @ y / np.sqrt((x @ x) * (y @ y)), -1.0, 1.0))


def _block_pair_stats(min_days: int):
    def run(key, pdf: pd.DataFrame) -> pd.DataFrame:
        bi, bj = int(key[0]), int(key[1])
        wide = pdf.pivot_table(index="date", columns="stationid", values="v", aggfunc="first")
        blocks = pdf.drop_duplicates("stationid").set_index("stationid")["blk"]
        left = [s for s in wide.columns if blocks[s] == bi]
        right = [s for s in wide.columns if blocks[s] == bj]
        if not left or not right:
            return pd.DataFrame({"stationid": [], "neighbour": [], "r": [], "days": []})
        a = wide[left].to_numpy(dtype=float)
        b = wide[right].to_numpy(dtype=float)
        raw_a, raw_b = a, b
        a = a - np.nanmean(a, axis=0)
        b = b - np.nanmean(b, axis=0)
        ma, mb = ~np.isnan(a), ~np.isnan(b)
        a0, b0 = np.where(ma, a, 0.0), np.where(mb, b, 0.0)
        fa, fb = ma.astype(float), mb.astype(float)
        n = fa.T @ fb
        sx, sy = a0.T @ fb, fa.T @ b0
        sxx, syy = (a0 * a0).T @ fb, fa.T @ (b0 * b0)
        sxy = a0.T @ b0
        vx = n * sxx - sx * sx
        vy = n * syy - sy * sy
        enough = n >= max(min_days, 2)
        precise = (vx > 1e-9 * np.maximum(n * sxx, 1e-300)) & (vy > 1e-9 * np.maximum(n * syy, 1e-300))
        with np.errstate(invalid="ignore", divide="ignore"):
            r = np.clip((n * sxy - sx * sy) / np.sqrt(vx * vy), -1.0, 1.0)
        # sums over nearly flat shared days far from a station's mean cancel out, so those pairs are centred anew
        for i, j in np.argwhere(enough & ~precise):
            shared = ma[:, i] & mb[:, j]
            r[i, j] = _centred_r(raw_a[shared, i], raw_b[shared, j])
        ii, jj = np.nonzero(enough & ~np.isnan(r))
        la, rb = np.array(left, dtype=object)[ii], np.array(right, dtype=object)[jj]
        # within one block each unordered pair is kept once and mirrored, so r(a, b) = r(b, a) exactly
        keep = (la < rb) if bi == bj else (la != rb)
        la, rb, rv, nv = la[keep], rb[keep], r[ii, jj][keep], n[ii, jj][keep].astype("int64")
        fwd = pd.DataFrame({"stationid": la, "neighbour": rb, "r": rv, "days": nv})
        back = pd.DataFrame({"stationid": rb, "neighbour": la, "r": rv, "days": nv})
        return pd.concat([fwd, back], ignore_index=True)

    return run


def correlation_pairs(daily: DataFrame, key: str = "stationid", value: str = "pm2_5_mean",
                      min_days: int = 30, block_size: int = 256) -> DataFrame:
    """(station, neighbour, r, days) for every ordered pair with ≥ ``min_days`` shared days and defined r."""
    vals = daily.where(F.col(value).isNotNull()).select(F.col(key).alias("stationid"), "date", F.col(value).alias("v"))
    ids = vals.select("stationid").distinct()
    # One row per station: numbering them in one partition is bounded by the station count.
    rank = F.row_number().over(Window.orderBy("stationid")) - 1
    ids = ids.withColumn("blk", F.floor(rank / F.lit(block_size)).cast("long"))
    nblk = ids.agg(F.max("blk") + 1).scalar()
    v = vals.join(ids, "stationid")
    others = F.explode(F.sequence(F.lit(0).cast("long"), (nblk - 1).cast("long"))).alias("_o")
    rep = v.select("stationid", "date", "v", "blk", others).select(
        "stationid", "date", "v", "blk",
        F.least(F.col("blk"), F.col("_o")).alias("bi"), F.greatest(F.col("blk"), F.col("_o")).alias("bj"),
    )
    return rep.groupBy("bi", "bj").applyInPandas(_block_pair_stats(min_days), PAIR_SCHEMA)


def top_neighbours(pairs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` neighbours with the highest r per station (ties: neighbour ascending)."""
    w = Window.partitionBy("stationid").orderBy(F.col("r").desc(), F.col("neighbour"))
    return pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "stationid", "rank", "neighbour", "r", "days"
    )
