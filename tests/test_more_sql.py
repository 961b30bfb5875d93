import pytest

from lakeshow.plans import fact
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def env(request):
    d = data_dir(request.param)
    return d, duck(d)


def test_fact_rows(spark, env):
    d, con = env
    assert_same_rows(fact.fact_from_raw(spark, d).drop("_created_at"), con, fact.FACT_SHOW_DATA_ROWS_SQL)


def test_fact_rows_salted(spark, env):
    d, con = env
    assert_same_rows(fact.fact_from_raw(spark, d, rows_per_task=500).drop("_created_at"), con, fact.FACT_SHOW_DATA_ROWS_SQL)
