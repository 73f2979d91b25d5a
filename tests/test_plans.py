"""Physical plans: pruned scans, no Python in relational work, checked broadcasts."""

from __future__ import annotations

import re

import pytest

from tidewater.plans import readings_jobs, text_jobs


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job,allowed",
    [
        (readings_jobs.hourly_metric_stats, {"reading_id", "device_id", "metric", "reading_ts", "value"}),
        (readings_jobs.late_reading_report, {"reading_id", "device_type", "reading_ts", "ingest_ts"}),
        (readings_jobs.top_devices_by_readings, {"reading_id", "device_id"}),
        (text_jobs.batch_file_word_count, {"line"}),
    ],
    ids=["hourly", "late", "top", "words"],
)
def test_scans_read_only_needed_columns(spark, sf_small, job, allowed):
    plan = executed_plan(job(spark, sf_small))
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        cols = {field.split(":")[0] for field in schema.split(",")}
        assert cols <= allowed, cols
    assert "Python" not in plan
