"""Shared Spark session and table folders for the test suite."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("airpanel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
    )
    session = builder.getOrCreate()
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="airpanel-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table under ``root`` as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


def _norm(pdf, cols):
    import pandas as pd

    import datetime

    pdf = pdf[cols].copy()
    for c in cols:
        first = pdf[c].dropna().iloc[0] if pdf[c].notna().any() else None
        import numpy as np

        if isinstance(first, (list, tuple, np.ndarray)):
            pdf[c] = pdf[c].map(lambda a: None if a is None else tuple(None if x is None or x is np.ma.masked or x != x else round(float(x), 6) for x in a))
        if isinstance(first, datetime.date) and not isinstance(first, datetime.datetime):
            pdf[c] = pd.to_datetime(pdf[c])
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            pdf[c] = pdf[c].astype("datetime64[us]")
    return pdf.sort_values(cols, na_position="first").reset_index(drop=True)


def assert_same_rows(got, want, float_tol: float = 1e-6):
    """Two pandas frames hold the same multiset of rows, floats within tolerance."""
    import numpy as np
    import pandas as pd

    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    g = _norm(got, cols)
    w = _norm(want, cols)
    for c in cols:
        a, b = g[c], w[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = a.astype(float).to_numpy()
            b = b.astype(float).to_numpy()
            assert np.array_equal(np.isnan(a), np.isnan(b)), c
            m = ~np.isnan(a)
            assert np.allclose(a[m], b[m], rtol=float_tol, atol=float_tol), c
        else:
            assert a.astype(object).where(a.notna(), None).tolist() == b.astype(object).where(b.notna(), None).tolist(), c
