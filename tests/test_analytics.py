import pytest
from lakeshow.plans import versions as V
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def env(request):
    d = data_dir(request.param)
    return d, duck(d)


def test_show_status_history_merge_equals_full_build(spark, env):
    d, con = env
    assert_same_rows(V.build_show_status_history(spark, d), con, V.SHOW_STATUS_HISTORY_SQL)
