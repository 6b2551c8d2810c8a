import pytest
from conftest import assert_same_rows, duck

from airpanel.plans import calibration
from airpanel.reference_sql import reference_sql


@pytest.mark.parametrize("name", ["station_bias"])
def test_against_reference_sql(spark, sf_dir, name):
    got = getattr(calibration, name)(spark, sf_dir).toPandas()
    want = duck(sf_dir).execute(reference_sql(name)).df()
    assert_same_rows(got, want)
