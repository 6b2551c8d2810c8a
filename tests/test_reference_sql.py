"""Every query that has reference SQL returns the same rows as DuckDB over the same tables."""

import importlib
import os

import pytest
from conftest import assert_same_rows, data_root, duck

from airpanel.reference_sql import available, reference_sql

MODULES = ["readings", "profiling", "calibration", "features", "sequences", "devices", "jobs", "streams", "places"]


def _query(name):
    for m in MODULES:
        try:
            mod = importlib.import_module(f"airpanel.plans.{m}")
        except ModuleNotFoundError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    return None


CASES = [n for n in available() if _query(n) is not None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, name, folder):
    root = os.path.join(data_root(), folder)
    got = _query(name)(spark, root).toPandas()
    want = duck(root).execute(reference_sql(name)).df()
    assert_same_rows(got, want)
