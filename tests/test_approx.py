"""Approximate quantiles stay within their rank tolerance of the exact ones."""

import os

import numpy as np
import pandas as pd
from conftest import data_root

from airpanel.plans import calibration, profiling


def _rank_ok(values: np.ndarray, got: float, target_rank: float) -> bool:
    """got is one of the values, with a rank within 1 % of n of the target rank (1-based)."""
    v = np.sort(values)
    n = len(v)
    tol = 0.01 * n
    lo_rank = np.searchsorted(v, got, side="left") + 1
    hi_rank = np.searchsorted(v, got, side="right")
    return got in set(v) and hi_rank >= np.floor(target_rank - tol) and lo_rank <= np.ceil(target_rank + tol)


def test_approx_city_daily_median(spark, sf_dir):
    from airpanel.operators.calibrate import fill_labels
    from airpanel.sources.feeds import clean_readings

    got = calibration.approx_city_daily_median(spark, sf_dir).toPandas()
    exact = calibration.city_daily_median(spark, sf_dir).toPandas()
    assert len(got) == len(exact)
    merged = got.merge(exact, on=["city", "date"])
    assert (merged["readings_x"] == merged["readings_y"]).all()
    vals = fill_labels(clean_readings(spark, sf_dir), ("city",)).toPandas()
    vals["date"] = pd.to_datetime(vals["timestamp"]).dt.date
    groups = {k: g["pm2_5"].dropna().to_numpy() for k, g in vals.groupby(["city", "date"])}
    for r in got.itertuples():
        v = groups[(r.city, r.date)]
        if len(v) == 0:
            assert pd.isna(r.approx_median)
        else:
            assert _rank_ok(v, r.approx_median, (len(v) + 1) / 2)


def test_approx_summary_stats(spark):
    root = os.path.join(data_root(), "odd")
    got = profiling.approx_summary_stats(spark, root).toPandas().set_index("column")
    exact = profiling.summary_stats(spark, root).toPandas().set_index("column")
    from airpanel.sources.feeds import clean_readings

    r = clean_readings(spark, root).toPandas()
    for c in got.index:
        for f in ("count", "mean", "min", "max", "std"):
            a, b = got.loc[c, f], exact.loc[c, f]
            assert (pd.isna(a) and pd.isna(b)) or np.isclose(a, b, rtol=1e-9), (c, f)
        v = r[c].dropna().to_numpy()
        for f, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            if len(v) == 0:
                assert pd.isna(got.loc[c, f])
            else:
                assert _rank_ok(v, got.loc[c, f], (len(v) - 1) * q + 1), (c, f)
