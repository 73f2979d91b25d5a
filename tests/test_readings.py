"""Readings jobs against their equivalent SQL on the small, odd and mid-size tables."""

from __future__ import annotations

import pytest

from tests.compare import check_against_sql, duckdb_over
from tidewater.plans import readings_jobs as jobs

CASES = [
    (jobs.readings_clean_load, jobs.READINGS_CLEAN_LOAD_SQL),
    (jobs.readings_load_observed_totals, jobs.READINGS_LOAD_OBSERVED_TOTALS_SQL),
    (jobs.hourly_metric_stats, jobs.HOURLY_METRIC_STATS_SQL),
    (jobs.metric_value_summary, jobs.METRIC_VALUE_SUMMARY_SQL),
    (jobs.late_reading_report, jobs.LATE_READING_REPORT_SQL),
    (jobs.top_devices_by_readings, jobs.TOP_DEVICES_BY_READINGS_SQL),
    (jobs.distinct_reading_rows, jobs.DISTINCT_READING_ROWS_SQL),
    (jobs.sensor_statistics_load, jobs.SENSOR_STATISTICS_LOAD_SQL),
    (jobs.sensor_range_report, jobs.SENSOR_RANGE_REPORT_SQL),
    (jobs.sensor_statistics_table, jobs.SENSOR_STATISTICS_TABLE_SQL),
    (jobs.sensor_month_report, jobs.SENSOR_MONTH_REPORT_SQL),
    (jobs.correlation_pearson_spearman, jobs.CORRELATION_PEARSON_SPEARMAN_SQL),
    (jobs.readings_with_device_area, jobs.READINGS_WITH_DEVICE_AREA_SQL),
    (jobs.devices_current_snapshot, jobs.DEVICES_CURRENT_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    check_against_sql(job(spark, data_dir), duckdb_over(data_dir), sql, context=job.__name__)


def test_sensor_range_report_has_rows(spark, sf_mid):
    out = jobs.sensor_range_report(spark, sf_mid)
    n = check_against_sql(out, duckdb_over(sf_mid), jobs.SENSOR_RANGE_REPORT_SQL, context="range report")
    assert n > 0


def test_range_scan_pushes_bounds(spark, sf_small):
    from pyspark.sql import functions as F

    from tidewater.operators import sensor_stats
    from tidewater.session import read_table, run_folder

    path = sensor_stats.cells_path(run_folder(spark, "plan_check"))
    sensor_stats.write_monthly_cells(
        sensor_stats.sensor_statistics_cells(read_table(spark, sf_small, "readings")), path
    )
    start, stop = sensor_stats.key_bounds("3001", 20260311)
    scan = sensor_stats.scan_cells(spark, path, "sensor_statistics_202603", start, stop)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "row_key" in plan.split("PushedFilters")[1]
    assert "PartitionFilters" in plan
    assert scan.filter(F.col("row_key") >= stop).count() == 0


def test_statistics_move_as_groups_and_files_hold_ranges_of_keys(spark, sf_mid):
    from pyspark.sql import functions as F

    from tidewater.operators import sensor_stats
    from tidewater.session import read_table, run_folder

    cells = sensor_stats.sensor_statistics_cells(read_table(spark, sf_mid, "readings"))
    path = sensor_stats.cells_path(run_folder(spark, "ranges_check"))
    sensor_stats.write_monthly_cells(cells, path)
    plan = cells._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate explode") < plan.index("rangepartitioning")
    name = F.col("_metadata.file_path").alias("file")
    files = spark.read.parquet(path).select(name, "row_key").groupBy("file").agg(F.min("row_key").alias("first"), F.max("row_key").alias("last"))
    found = files.orderBy("first").collect()
    assert len(found) > 1
    assert all(a["last"] < b["first"] for a, b in zip(found, found[1:]))


def test_readings_of_a_device_meet_when_copies_are_removed(spark):
    import datetime as dt

    from tests.compare import assert_same_rows
    from tidewater.operators import readings, sensor_stats

    at = dt.datetime(2026, 3, 11, 8, tzinfo=dt.timezone.utc)
    # Made-up readings: copies, an id that repeats with another value or time, and nulls.
    rows = [(i, f"{i % 7:016X}", "3001", "t", at + dt.timedelta(minutes=i), str(i)) for i in range(300)]
    rows += rows[:40] + [(5, rows[5][1], "3001", "t", at, "5"), (5, rows[5][1], "3001", "t", at, "5.0")]
    rows += 2 * [(None, None, None, None, None, None), (6, None, "3001", "t", None, ""), (6, None, "3001", None, at, None)]
    raw = spark.createDataFrame(
        rows, "reading_id long, device_id string, device_type string, metric string, reading_ts timestamp, value string"
    )
    near = readings.distinct_readings(raw, near=["device_id", "reading_ts"])
    assert_same_rows([tuple(r) for r in near.collect()], [tuple(r) for r in raw.distinct().collect()], context="near")
    plan = sensor_stats.sensor_statistics_cells(raw)._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "Exchange" in line]
    # From the last move to the first: groups by row key, groups by hash, readings by device and time.
    assert [("rangepartitioning" in line, "reading_id" in line) for line in moves] == [(True, False), (False, False), (True, True)]


def test_time_helpers_ignore_session_time_zone(spark):
    import datetime as dt

    from tidewater.functions.parsing import utc_day, utc_hour_start, whole_seconds_between

    utc = dt.timezone.utc
    moments = [dt.datetime(2026, 3, 10, 23, 59, 59, tzinfo=utc), dt.datetime(2026, 3, 11, 0, 30, tzinfo=utc)]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([(m, m + dt.timedelta(seconds=90.5)) for m in moments], "a timestamp, b timestamp")
        rows = df.select(
            utc_day("a").alias("day"),
            utc_hour_start("a").alias("hour"),
            whole_seconds_between("a", "b").alias("late"),
            whole_seconds_between("b", "a").alias("early"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [r.day for r in rows] == [20260310, 20260311]
    hours = [r.hour.replace(tzinfo=None) if r.hour.tzinfo else r.hour for r in rows]
    expected = [m.replace(minute=0, second=0).astimezone().replace(tzinfo=None) for m in moments]
    assert hours == expected
    assert [r.late for r in rows] == [90, 90] and [r.early for r in rows] == [-91, -91]


def test_month_bounds_reach_the_scan(spark):
    import datetime as dt
    import os
    import tempfile

    from tidewater.operators.readings import in_month

    utc = dt.timezone.utc
    moments = [dt.datetime(2025, 12, 1, tzinfo=utc), dt.datetime(2025, 12, 31, 23, 59, 59, 999999, tzinfo=utc), dt.datetime(2026, 1, 1, tzinfo=utc)]
    path = os.path.join(tempfile.mkdtemp(prefix="tidewater-run-"), "readings")
    spark.createDataFrame([(i, m) for i, m in enumerate(moments)], "i int, reading_ts timestamp").write.parquet(path)
    december = in_month(spark.read.parquet(path), 202512)
    assert sorted(r.i for r in december.collect()) == [0, 1]
    assert "GreaterThanOrEqual(reading_ts" in december._jdf.queryExecution().executedPlan().toString()
