"""Quantiles from daily summaries, and rank correlation of exact values."""

from __future__ import annotations

import bisect
import collections

from pyspark.sql import functions as F

from tests.compare import duckdb_over
from tidewater.operators import quantiles, readings, stats
from tidewater.plans import readings_jobs


def close_enough(values: list[float], found: float, share: float) -> bool:
    """Whether ``found`` is one of the sorted values and at most 1 percent of ranks off."""
    below, up_to = bisect.bisect_left(values, found), bisect.bisect_right(values, found)
    return found in values and below <= (share + 0.01) * len(values) and up_to >= (share - 0.01) * len(values)


def test_weekly_percentiles_have_small_rank_errors(spark, sf_mid):
    sql = f"""SELECT upper(trim(device_id, {readings_jobs._WS})), metric,
                     CAST(strftime(date_trunc('week', timezone('UTC', reading_ts) + INTERVAL 1 DAY) - INTERVAL 1 DAY, '%Y%m%d') AS INTEGER),
                     list({readings_jobs._VALUE_NUM}) FILTER (WHERE {readings_jobs._VALUE_NUM} IS NOT NULL) AS v
              FROM (SELECT DISTINCT * FROM readings) GROUP BY ALL HAVING len(v) > 0"""
    expected = {row[:3]: sorted(row[3]) for row in duckdb_over(sf_mid).sql(sql).fetchall()}
    found = readings_jobs.reading_percentiles_weekly(spark, sf_mid).collect()
    assert {(r.device_id, r.metric, r.week_start): r.n for r in found} == {key: len(own) for key, own in expected.items()}
    for r in found:
        own = expected[r.device_id, r.metric, r.week_start]
        assert close_enough(own, r.median, 0.5) and close_enough(own, r.p99, 0.99) and r.median <= r.p99


def test_merged_summaries_of_many_values_stay_accurate(spark):
    values = spark.range(300_000).select((F.xxhash64("id") % 1_000_003).cast("double").alias("v"), (F.col("id") % 30).cast("int").alias("day"), F.lit("a").alias("k"))
    daily = quantiles.daily_summaries(values, ["k"], "day", "v")
    assert daily.select(F.max(F.length("sketch"))).first()[0] < 100_000
    own = collections.defaultdict(list)
    for r in values.collect():
        own[r.day < 20].append(r.v)
    for r in quantiles.quantiles(daily, [(F.col("day") < 20).alias("early")], {"median": 0.5, "p99": 0.99}).collect():
        assert close_enough(sorted(own[r.early]), r.median, 0.5) and close_enough(sorted(own[r.early]), r.p99, 0.99)


def test_close_values_have_ranks_of_their_own(spark):
    rows = [(1.0, 4.0), (1.0 + 1e-12, 3.0), (1.0 + 2e-12, 2.0), (1.0 + 3e-12, 1.0)]
    assert abs(stats.pearson_spearman(spark.createDataFrame(rows, "x double, y double"), "x", "y").first()["spearman"] + 1) < 1e-9


def test_equal_means_are_equal_in_any_order(spark):
    rows = [(1, 0.1), (2, 0.1), (2, 0.1), (2, 0.1), (3, 0.3), (3, -0.1), (3, 0.1), (4, 2e12), (5, None)]
    means = spark.createDataFrame(rows, "k int, v double").groupBy("k").agg(readings.exact_mean(F.col("v")).alias("m")).collect()
    assert {r.k: r.m for r in means} == {1: 0.1, 2: 0.1, 3: 0.1, 4: 2e12, 5: None}
