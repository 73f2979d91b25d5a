"""Jobs over the raw readings table.

Each job takes a session and the folder that holds the tables and returns a
DataFrame. Jobs that load tables write them below the shared work folder of
the session (see ``tidewater.session.run_folder``) and return what they wrote,
read back. The ``*_SQL`` constants state the same results in plain SQL over
the raw tables; the tests compare both.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import device_key, utc_day, utc_hour_start
from tidewater.operators import readings as ops
from tidewater.operators import quantiles, sensor_stats
from tidewater.session import read_table, run_folder

# SQL building blocks shared by the equivalent SQL statements below.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_NUM_RE = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"
_VALUE_NUM = (
    f"CASE WHEN regexp_full_match(trim(value, {_WS}), {_NUM_RE}) "
    f"THEN CAST(trim(value, {_WS}) AS DOUBLE) END"
)
_DISTINCT_READINGS = "(SELECT DISTINCT * FROM readings)"
_UTC_DAY = "CAST(strftime(timezone('UTC', {ts}), '%Y%m%d') AS INTEGER)"


# --------------------------------------------------------------------------
# Clean load
# --------------------------------------------------------------------------


def write_clean_readings(clean: DataFrame, folder: str) -> str:
    """Write the clean table partitioned by day; keep raw text only for bad rows.

    Returns the table path. The quarantine is then a pushed-down filter on the
    written table, so the de-duplication runs once.
    """
    path = posixpath.join(folder, "readings_clean")
    out = clean.withColumn("raw_value", F.when(~F.col("value_ok"), F.col("raw_value")))
    # Rows of a day meet in few tasks first, or every task would write a file for every day.
    out.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path)
    return path


def write_quarantine(spark: SparkSession, clean_path: str, folder: str) -> str:
    """Rows whose value is not numeric, with their raw value."""
    path = posixpath.join(folder, "readings_quarantine")
    (
        spark.read.parquet(clean_path)
        .filter(~F.col("value_ok"))
        .select("reading_id", "device_id", "metric", "reading_ts", "batch_no", "raw_value", "day")
        .write.mode("overwrite")
        .parquet(path)
    )
    return path


def readings_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw readings into the clean day-partitioned table and quarantine bad values."""
    folder = run_folder(spark, "readings_clean_load")
    clean = ops.clean_readings(read_table(spark, data_dir, "readings"))
    clean_path = write_clean_readings(clean, folder)
    write_quarantine(spark, clean_path, folder)
    return spark.read.parquet(clean_path).select(*ops.CLEAN_COLUMNS)


READINGS_CLEAN_LOAD_SQL = f"""
SELECT reading_id, upper(trim(device_id, {_WS})) AS device_id, device_type, metric,
       reading_ts, ingest_ts, batch_no,
       {_VALUE_NUM} AS value_num,
       ({_VALUE_NUM}) IS NOT NULL AS value_ok,
       {_UTC_DAY.format(ts="reading_ts")} AS day,
       CAST(floor((epoch_us(ingest_ts) - epoch_us(reading_ts)) / 1000000.0) AS BIGINT) AS lateness_s
FROM {_DISTINCT_READINGS}
"""


def readings_load_observed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table and report totals gathered during that same write.

    The observed write runs in a child session of the same context: a
    session that has used an ``Observation`` keeps a listener that later
    MLlib closures would capture and fail to serialize.
    """
    folder = run_folder(spark, "readings_load_observed_totals")
    writer_session = spark.newSession()
    clean = ops.clean_readings(read_table(writer_session, data_dir, "readings"))
    totals = Observation("clean_load_totals")
    observed = clean.observe(
        totals,
        F.count(F.lit(1)).alias("rows_written"),
        F.sum("value_num").alias("value_sum"),
        F.count(F.when(~F.col("value_ok"), F.lit(1))).alias("bad_values"),
    )
    write_clean_readings(observed, folder)
    got = totals.get
    return spark.createDataFrame(
        [(int(got["rows_written"]), got["value_sum"], int(got["bad_values"]))],
        "rows_written bigint, value_sum double, bad_values bigint",
    )


READINGS_LOAD_OBSERVED_TOTALS_SQL = f"""
SELECT count(*) AS rows_written, sum({_VALUE_NUM}) AS value_sum,
       count(*) FILTER (WHERE ({_VALUE_NUM}) IS NULL) AS bad_values
FROM {_DISTINCT_READINGS}
"""


# --------------------------------------------------------------------------
# Rollups and reports
# --------------------------------------------------------------------------


def hourly_metric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly count, min, max and mean of valid values per device and metric."""
    return ops.hourly_metric_stats(read_table(spark, data_dir, "readings"))


HOURLY_METRIC_STATS_SQL = f"""
SELECT device_id, metric, hour_start, count(*) AS n, min(v) AS min_value,
       max(v) AS max_value, avg(v) AS mean_value
FROM (
  SELECT upper(trim(device_id, {_WS})) AS device_id, metric,
         timezone('UTC', date_trunc('hour', timezone('UTC', reading_ts))) AS hour_start,
         {_VALUE_NUM} AS v
  FROM {_DISTINCT_READINGS}
) WHERE v IS NOT NULL
GROUP BY ALL
"""


def metric_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column statistics of valid reading values per metric."""
    return ops.metric_value_summary(read_table(spark, data_dir, "readings"))


METRIC_VALUE_SUMMARY_SQL = f"""
SELECT metric, count(*) AS n, max(v) AS max_value, min(v) AS min_value, avg(v) AS mean,
       var_samp(v) AS variance, count(*) FILTER (WHERE v <> 0) AS num_nonzeros,
       sum(abs(v)) AS norm_l1, sqrt(sum(v * v)) AS norm_l2
FROM (SELECT metric, {_VALUE_NUM} AS v FROM {_DISTINCT_READINGS}) WHERE v IS NOT NULL
GROUP BY metric
"""


def late_reading_report(spark: SparkSession, data_dir: str, late_after_s: int = 3600) -> DataFrame:
    """Per day and device type: late readings and the worst lateness."""
    return ops.late_reading_report(read_table(spark, data_dir, "readings"), late_after_s)


LATE_READING_REPORT_SQL = f"""
SELECT day, device_type, count(*) AS n, count(*) FILTER (WHERE lateness > 3600) AS n_late,
       max(lateness) AS max_lateness_s,
       CAST(count(*) FILTER (WHERE lateness > 3600) AS DOUBLE) / count(*) AS late_share
FROM (
  SELECT {_UTC_DAY.format(ts="reading_ts")} AS day, device_type,
         CAST(floor((epoch_us(ingest_ts) - epoch_us(reading_ts)) / 1000000.0) AS BIGINT) AS lateness
  FROM {_DISTINCT_READINGS}
) GROUP BY day, device_type
"""


def top_devices_by_readings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The devices with the most distinct readings."""
    return ops.top_devices(read_table(spark, data_dir, "readings"), k)


TOP_DEVICES_BY_READINGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, device_id) AS INTEGER) AS rank, device_id, n
FROM (
  SELECT upper(trim(device_id, {_WS})) AS device_id, count(*) AS n
  FROM {_DISTINCT_READINGS} GROUP BY 1
) ORDER BY n DESC, device_id LIMIT 10
"""


def distinct_reading_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings, distinct rows among them, and the re-deliveries."""
    return ops.distinct_row_counts(read_table(spark, data_dir, "readings"))


DISTINCT_READING_ROWS_SQL = """
SELECT (SELECT count(*) FROM readings) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM readings)) AS n_distinct,
       (SELECT count(*) FROM readings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM readings)) AS n_redelivered
"""


# --------------------------------------------------------------------------
# Sensor statistics cells and the range report
# --------------------------------------------------------------------------


def sensor_statistics_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings into the monthly sensor-statistics cells and write them."""
    folder = run_folder(spark, "sensor_statistics_load")
    path = sensor_stats.cells_path(folder)
    cells = sensor_stats.sensor_statistics_cells(read_table(spark, data_dir, "readings"))
    sensor_stats.write_monthly_cells(cells, path)
    return spark.read.parquet(path).select(*sensor_stats.CELL_COLUMNS)


_SENSOR_GROUPS = f"""
  SELECT device_type, {_UTC_DAY.format(ts="reading_ts")} AS day,
         upper(trim(device_id, {_WS})) AS device_id, metric, {_VALUE_NUM} AS v
  FROM {_DISTINCT_READINGS}
"""

SENSOR_STATISTICS_LOAD_SQL = f"""
WITH r AS ({_SENSOR_GROUPS}),
g AS (
  SELECT device_type, day, device_id, metric, max(v) AS vmax, min(v) AS vmin, count(v) AS vcount
  FROM r WHERE metric IN ('t', 'hn', 'wl', 'wp') GROUP BY ALL
),
keys AS (
  SELECT DISTINCT device_type, day, device_id,
         device_type || '_' || CAST(day AS VARCHAR) || '_' || device_id AS row_key,
         'sensor_statistics_' || CAST(day // 100 AS VARCHAR) AS table_name
  FROM r
)
SELECT table_name, row_key, 'info' AS family, 'devid' AS qualifier, device_id AS value FROM keys
UNION ALL
SELECT k.table_name, k.row_key, 'info', g.metric || s.suffix,
       CASE s.suffix WHEN 'max' THEN CAST(g.vmax AS VARCHAR) WHEN 'min' THEN CAST(g.vmin AS VARCHAR)
                     ELSE CAST(g.vcount AS VARCHAR) END
FROM g JOIN keys k USING (device_type, day, device_id)
CROSS JOIN (VALUES ('max'), ('min'), ('count')) s(suffix)
WHERE g.vcount > 0
"""


def sensor_range_report(
    spark: SparkSession, data_dir: str, device_type: str = "3001", day: int = 20260311
) -> DataFrame:
    """Temperature range and count per device of one type and day, by key-range scan.

    Builds the month's statistics cells, writes them sorted by row key, and reads back
    only the key range of the requested type and day.
    """
    folder = run_folder(spark, "sensor_range_report")
    path = sensor_stats.cells_path(folder)
    cells = sensor_stats.sensor_statistics_cells(ops.in_month(read_table(spark, data_dir, "readings"), day // 100))
    sensor_stats.write_monthly_cells(cells, path)
    start, stop = sensor_stats.key_bounds(device_type, day)
    table_name = f"sensor_statistics_{day // 100}"
    return sensor_stats.range_report(sensor_stats.scan_cells(spark, path, table_name, start, stop))


SENSOR_RANGE_REPORT_SQL = f"""
WITH r AS ({_SENSOR_GROUPS}),
keys AS (
  SELECT DISTINCT device_id, device_type || '_' || CAST(day AS VARCHAR) || '_' || device_id AS row_key
  FROM r WHERE device_type = '3001' AND day = 20260311
),
t AS (
  SELECT device_id, max(v) - min(v) AS t_range, count(v) AS tcount
  FROM r WHERE device_type = '3001' AND day = 20260311 AND metric = 't' AND v IS NOT NULL
  GROUP BY device_id
)
SELECT k.row_key, k.device_id, t.t_range, t.tcount
FROM keys k LEFT JOIN t USING (device_id)
WHERE k.row_key >= '3001_20260311_0000000000000000' AND k.row_key < '3001_20260311_FFFFFFFFFFFFFFFF'
"""


def sensor_month_report(spark: SparkSession, data_dir: str, month: int = 202603) -> DataFrame:
    """Temperature range and count for every row key of one month's statistics table.

    The month is a partition of the stored cells, so only that folder is read.
    """
    folder = run_folder(spark, "sensor_month_report")
    path = sensor_stats.cells_path(folder)
    cells = sensor_stats.sensor_statistics_cells(ops.in_month(read_table(spark, data_dir, "readings"), month))
    sensor_stats.write_monthly_cells(cells, path)
    month_cells = spark.read.parquet(path).filter(F.col("table_name") == f"sensor_statistics_{month}")
    return sensor_stats.range_report(month_cells.drop("table_name"))


SENSOR_MONTH_REPORT_SQL = f"""
WITH r AS ({_SENSOR_GROUPS}),
keys AS (
  SELECT DISTINCT device_type, day, device_id,
         device_type || '_' || CAST(day AS VARCHAR) || '_' || device_id AS row_key
  FROM r WHERE day // 100 = 202603
),
t AS (
  SELECT device_type, day, device_id, max(v) - min(v) AS t_range, count(v) AS tcount
  FROM r WHERE day // 100 = 202603 AND metric = 't' AND v IS NOT NULL GROUP BY ALL
)
SELECT k.row_key, k.device_id, t.t_range, t.tcount
FROM keys k LEFT JOIN t USING (device_type, day, device_id)
"""


def sensor_statistics_table(spark: SparkSession, data_dir: str, month: int = 202603) -> DataFrame:
    """One month's statistics cells decoded into a typed table, one row per row key."""
    folder = run_folder(spark, "sensor_statistics_table")
    path = sensor_stats.cells_path(folder)
    cells = sensor_stats.sensor_statistics_cells(ops.in_month(read_table(spark, data_dir, "readings"), month))
    sensor_stats.write_monthly_cells(cells, path)
    month_cells = spark.read.parquet(path).filter(F.col("table_name") == f"sensor_statistics_{month}")
    return sensor_stats.statistics_table(month_cells)


SENSOR_STATISTICS_TABLE_SQL = f"""
WITH r AS ({_SENSOR_GROUPS}),
keys AS (SELECT DISTINCT device_type, day, device_id FROM r WHERE day // 100 = 202603),
g AS (
  SELECT device_type, day, device_id, metric, max(v) AS vmax, min(v) AS vmin, count(v) AS vcount
  FROM r WHERE v IS NOT NULL AND day // 100 = 202603 GROUP BY ALL
)
SELECT k.device_type || '_' || CAST(k.day AS VARCHAR) || '_' || k.device_id AS row_key, k.device_id AS devid,
       max(vmax) FILTER (WHERE metric = 't') AS tmax, max(vmin) FILTER (WHERE metric = 't') AS tmin,
       max(vcount) FILTER (WHERE metric = 't') AS tcount,
       max(vmax) FILTER (WHERE metric = 'hn') AS hnmax, max(vmin) FILTER (WHERE metric = 'hn') AS hnmin,
       max(vcount) FILTER (WHERE metric = 'hn') AS hncount,
       max(vmax) FILTER (WHERE metric = 'wl') AS wlmax, max(vmin) FILTER (WHERE metric = 'wl') AS wlmin,
       max(vcount) FILTER (WHERE metric = 'wl') AS wlcount,
       max(vmax) FILTER (WHERE metric = 'wp') AS wpmax, max(vmin) FILTER (WHERE metric = 'wp') AS wpmin,
       max(vcount) FILTER (WHERE metric = 'wp') AS wpcount
FROM keys k LEFT JOIN g USING (device_type, day, device_id)
GROUP BY k.device_type, k.day, k.device_id
"""


# --------------------------------------------------------------------------
# Statistics across metrics
# --------------------------------------------------------------------------


def correlation_pearson_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman correlation of hourly mean temperature and humidity."""
    from tidewater.operators.stats import pearson_spearman

    values = ops.valid_values(read_table(spark, data_dir, "readings"), ["device_id", "metric", "reading_ts"])
    pairs = (
        values.filter(F.col("metric").isin("t", "hn"))
        .groupBy("device_id", utc_hour_start("reading_ts").alias("hour_start"))
        .agg(*(ops.exact_mean(F.when(F.col("metric") == metric, F.col("value_num"))).alias(name) for metric, name in (("t", "x"), ("hn", "y"))))
        .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    )
    # Both coefficients read the pairs; storing them once keeps the readings
    # pipeline from running twice.
    path = posixpath.join(run_folder(spark, "correlation_pearson_spearman"), "pairs")
    pairs.write.mode("overwrite").parquet(path)
    return pearson_spearman(spark.read.parquet(path), "x", "y")


CORRELATION_PEARSON_SPEARMAN_SQL = f"""
WITH r AS (
  SELECT upper(trim(device_id, {_WS})) AS device_id, metric,
         date_trunc('hour', timezone('UTC', reading_ts)) AS h, {_VALUE_NUM} AS v
  FROM {_DISTINCT_READINGS}
),
p AS (
  SELECT device_id, h, avg(v) FILTER (WHERE metric = 't') AS x, avg(v) FILTER (WHERE metric = 'hn') AS y
  FROM r WHERE v IS NOT NULL AND metric IN ('t', 'hn') GROUP BY ALL
  HAVING x IS NOT NULL AND y IS NOT NULL
),
q AS (SELECT x, y, round(x, 12) AS qx, round(y, 12) AS qy FROM p),
rk AS (SELECT x, y, rank() OVER (ORDER BY qx) + (count(*) OVER (PARTITION BY qx) - 1) / 2.0 AS rx,
              rank() OVER (ORDER BY qy) + (count(*) OVER (PARTITION BY qy) - 1) / 2.0 AS ry FROM q)
SELECT count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson,
       CASE WHEN count(*) >= 2 AND stddev_samp(rx) > 0 AND stddev_samp(ry) > 0
            THEN covar_samp(rx, ry) / (stddev_samp(rx) * stddev_samp(ry)) END AS spearman
FROM rk
"""


def reading_percentiles_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 99th percentile per device, metric and week (from Sunday), merged from stored daily summaries."""
    values = ops.valid_values(read_table(spark, data_dir, "readings"), ["device_id", "metric", "reading_ts"])
    daily = quantiles.daily_summaries(values.withColumn("day", utc_day("reading_ts")), ["device_id", "metric"], "day", "value_num")
    path = posixpath.join(run_folder(spark, "reading_percentiles"), "daily")
    daily.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    day = F.to_date(F.col("day").cast("string"), "yyyyMMdd")
    week = F.date_format(F.date_sub(day, F.dayofweek(day) - 1), "yyyyMMdd").cast("int")
    stored = spark.read.schema(daily.schema).parquet(path)
    return quantiles.quantiles(stored, ["device_id", "metric", week.alias("week_start")], {"median": 0.5, "p99": 0.99})


# --------------------------------------------------------------------------
# Registry snapshots
# --------------------------------------------------------------------------


def readings_with_device_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the registry snapshot in force when each reading was measured."""
    from tidewater.operators.registry import snapshot_in_force

    readings = ops.distinct_readings(
        read_table(spark, data_dir, "readings"), ["device_id", "metric", "reading_ts"]
    ).withColumn("device_id", device_key("device_id"))
    devices = read_table(spark, data_dir, "devices")
    return snapshot_in_force(readings, devices, "reading_ts").select(
        "reading_id", "device_id", "metric", "reading_ts", "snapshot_no", "first_areaid", "second_areaid", "third_areaid"
    )


READINGS_WITH_DEVICE_AREA_SQL = f"""
SELECT reading_id, device_id, metric, reading_ts, snapshot_no, first_areaid, second_areaid, third_areaid
FROM (
  SELECT r.reading_id, r.device_id, r.metric, r.reading_ts, d.snapshot_no, d.first_areaid,
         d.second_areaid, d.third_areaid,
         row_number() OVER (PARTITION BY r.reading_id ORDER BY d.valid_from DESC, d.snapshot_no DESC) AS rn
  FROM (SELECT reading_id, upper(trim(device_id, {_WS})) AS device_id, metric, reading_ts
        FROM {_DISTINCT_READINGS}) r
  JOIN devices d ON upper(trim(d.device_id, {_WS})) = r.device_id AND d.valid_from <= r.reading_ts
) WHERE rn = 1
"""


def devices_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest registry snapshot of every device."""
    from tidewater.operators.registry import current_snapshot

    return current_snapshot(read_table(spark, data_dir, "devices"))


DEVICES_CURRENT_SNAPSHOT_SQL = """
SELECT device_id, snapshot_no, valid_from, device_type, first_areaid, second_areaid, third_areaid,
       device_name, installed_at, lower(status) AS status
FROM devices
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY snapshot_no DESC, valid_from DESC) = 1
"""


SILENT_AFTER_S = 24 * 3600


def device_silence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of more than a day without a reading, by device, also those still going on."""
    devices = read_table(spark, data_dir, "devices")
    return ops.silences(read_table(spark, data_dir, "readings"), devices, SILENT_AFTER_S)


DEVICE_SILENCE_REPORT_SQL = f"""
WITH r AS (
  SELECT upper(trim(device_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS device_id, reading_ts
  FROM readings WHERE reading_ts IS NOT NULL AND device_id IS NOT NULL
),
newest AS (SELECT max(reading_ts) AS until FROM readings),
d AS (
  SELECT upper(trim(device_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS device_id, min(valid_from) AS since
  FROM devices WHERE device_id IS NOT NULL GROUP BY 1
),
gaps AS (
  SELECT device_id, reading_ts AS silent_from, lead(reading_ts) OVER (PARTITION BY device_id ORDER BY reading_ts) AS silent_to FROM r
  UNION ALL
  SELECT device_id, since, NULL FROM d WHERE device_id NOT IN (SELECT device_id FROM r)
),
lengths AS (SELECT *, epoch_us(coalesce(silent_to, until)) - epoch_us(silent_from) AS us FROM gaps, newest)
SELECT device_id, silent_from, silent_to, us // 1000000 AS silent_s FROM lengths WHERE us > {SILENT_AFTER_S * 1_000_000}
"""

OUTLIER_DEVIATIONS = 3.0


def reading_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than three standard deviations from the mean of their device and metric."""
    return ops.outliers(read_table(spark, data_dir, "readings"), OUTLIER_DEVIATIONS)


READING_OUTLIER_REPORT_SQL = rf"""
WITH d AS (
  SELECT DISTINCT reading_id, upper(trim(device_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS device_id,
         metric, reading_ts, trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS v
  FROM readings
),
n AS (
  SELECT reading_id, device_id, metric, reading_ts, CAST(v AS DOUBLE) AS value_num
  FROM d WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
),
s AS (
  SELECT device_id, metric, avg(value_num) AS mean_value, stddev_samp(value_num) AS stddev
  FROM n GROUP BY ALL HAVING min(value_num) < max(value_num)
)
SELECT reading_id, n.device_id, n.metric, reading_ts, value_num, mean_value, stddev, (value_num - mean_value) / stddev AS deviation
FROM n JOIN s ON n.device_id IS NOT DISTINCT FROM s.device_id AND n.metric IS NOT DISTINCT FROM s.metric
WHERE abs(value_num - mean_value) > {OUTLIER_DEVIATIONS} * stddev
"""
