import datetime as dt

from lakeshow.operators.storage import Lakehouse, scratch_dir
from lakeshow.streaming import jobs


def test_episodes_are_late_by_landing_not_by_air_date(spark):
    root, lake = scratch_dir(spark, "late"), Lakehouse(spark, prefix="late_test_")
    schema = "id long, airdate string, landed_at timestamp"
    landings = [
        [(1, "2025-06-02", dt.datetime(2025, 6, 1)), (2, "1999-01-01", dt.datetime(2025, 6, 1))],
        [(3, "1999-01-01", dt.datetime(2025, 5, 20)), (4, "2025-06-02", dt.datetime(2025, 3, 1)), (5, None, dt.datetime(2025, 6, 2))],
    ]
    for rows in landings:
        df = spark.createDataFrame(rows, schema)
        df.coalesce(1).write.mode("append").parquet(f"{root}/landing")
        jobs.run(jobs.late_episode_counts_query(jobs.read_stream(spark, f"{root}/landing", df.schema), lake, f"{root}/checkpoint"))
    found = jobs.late_episode_counts(lake.table("silver", "stream_air_weeks")).collect()
    # Episode 4 landed three months before the latest landing.
    assert {r.window_start.year: (r.episodes, r.approx_ids) for r in found} == {1998: (2, 2), 2025: (1, 1)}
