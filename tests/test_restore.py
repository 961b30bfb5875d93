"""Tables taken back together to what they showed at an earlier time."""

import datetime as dt

import pytest

from lakeshow.operators.storage import Lakehouse

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
TABLES = [("silver", "a"), ("gold", "b")]


def test_tables_go_back_together_or_not_at_all(spark):
    today = [DAY]
    lake = Lakehouse(spark, prefix="restore_", clock=lambda: today[0])

    def day(n):
        return DAY + dt.timedelta(days=n)

    def shown():
        return [lake.table(*t).count() for t in TABLES]

    for n in (0, 2):
        today[0] = day(n)
        lake.write(spark.range(n + 1), "silver", "a")
        lake.write(spark.range(n + 5).toDF(f"c{n}"), "gold", "b")
    today[0] = day(4)
    for _ in range(2):
        lake.restore(TABLES, day(1))
        assert shown() == [1, 5] and lake.table("gold", "b").columns == ["c0"]
    # What was shown between the second write and the return, and after the return.
    today[0] = day(6)
    lake.restore(TABLES, day(3))
    assert shown() == [3, 7]
    today[0] = day(8)
    lake.restore(TABLES, day(5))
    assert shown() == [1, 5]
    lake.write(spark.range(9), "gold", "late")
    with pytest.raises(LookupError):
        lake.restore([*TABLES, ("gold", "late")], day(3))
    assert shown() == [1, 5]
