"""Operators over raw sensor readings.

Raw readings arrive with exact re-deliveries (same ``reading_id``), device ids
in mixed case, and values as text. Every operator here first reduces the input
to the columns it needs and then to one row per ``reading_id``; the
de-duplication shuffles on ``reading_id``, which spreads evenly even when one
device sends a large share of all rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.parsing import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    device_key,
    plain_decimal_value,
    utc_day,
    utc_hour_start,
    whole_seconds_between,
)


def distinct_readings(
    raw: DataFrame, columns: Iterable[str] | None = None, near: Iterable[str] | None = None
) -> DataFrame:
    """One row per ``reading_id``, keeping only ``columns`` (all when None).

    Copies of a reading are identical, so the distinct projected rows are one
    per reading. Grouping on the projected columns runs as a hash aggregate;
    keeping the first value of text columns per id would need a sort-based
    aggregate over all rows.

    With ``near`` (some of ``columns``), readings close to each other in these
    columns meet in one task, so that grouping them next moves few rows. Tasks get
    ranges of even size, which also divide a device with many readings. Copies are
    then found by sorting: ``distinct`` after such a move would hold all rows of a
    task in two hash tables.
    """
    cols = list(dict.fromkeys(["reading_id", *(columns or raw.columns)]))
    rows = raw.select(*cols)
    if near is None:
        return rows.distinct()
    copies = Window.partitionBy(*cols).orderBy("reading_id")
    seen = F.lag(F.lit(True)).over(copies)
    return rows.repartitionByRange(*near, "reading_id").withColumn("seen", seen).where("seen IS NULL").drop("seen")


def in_month(raw: DataFrame, month: int) -> DataFrame:
    """Readings measured in one UTC month (``yyyyMM``), as bounds that the scan can use to skip data."""
    year, number = divmod(month, 100)
    first, after = (dt.datetime(year + n // 12, n % 12 + 1, 1, tzinfo=dt.timezone.utc) for n in (number - 1, number))
    return raw.filter((F.col("reading_ts") >= F.lit(first)) & (F.col("reading_ts") < F.lit(after)))


def with_clean_fields(df: DataFrame) -> DataFrame:
    """Normalise the device id and parse the value of distinct readings."""
    out = df
    if "device_id" in df.columns:
        out = out.withColumn("device_id", device_key("device_id"))
    if "value" in df.columns:
        out = out.withColumn("value_num", plain_decimal_value("value"))
    return out


def clean_readings(raw: DataFrame) -> DataFrame:
    """The clean readings table: typed value, UTC day and lateness.

    ``value_ok`` is true exactly when the trimmed value is a plain decimal
    number; the raw value is kept in ``value`` so that bad rows can be
    quarantined from the same pass.
    """
    distinct = distinct_readings(
        raw,
        ["device_id", "device_type", "metric", "reading_ts", "ingest_ts", "batch_no", "value"],
    )
    return with_clean_fields(distinct).select(
        "reading_id",
        "device_id",
        "device_type",
        "metric",
        "reading_ts",
        "ingest_ts",
        "batch_no",
        "value_num",
        F.col("value_num").isNotNull().alias("value_ok"),
        utc_day("reading_ts").alias("day"),
        whole_seconds_between("reading_ts", "ingest_ts").alias("lateness_s"),
        F.col("value").alias("raw_value"),
    )


CLEAN_COLUMNS = [
    "reading_id",
    "device_id",
    "device_type",
    "metric",
    "reading_ts",
    "ingest_ts",
    "batch_no",
    "value_num",
    "value_ok",
    "day",
    "lateness_s",
]


def valid_values(raw: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Distinct readings whose value is a plain decimal number, as ``value_num``."""
    cols = list(dict.fromkeys([*columns, "value"]))
    out = with_clean_fields(distinct_readings(raw, cols))
    return out.filter(F.col("value_num").isNotNull()).drop("value")


def exact_mean(value: Column) -> Column:
    """Mean of a double column that doesn't depend on the order of the rows.

    Values are added up as decimals with 12 places, so means that are equal in
    exact arithmetic are equal; groups with values of 10^12 or more are added
    up as doubles.
    """
    decimal = F.avg(value.try_cast("decimal(26,12)")).cast("double")
    return F.when(F.max(F.abs(value)) < 1e12, decimal).otherwise(F.avg(value))


def hourly_metric_stats(raw: DataFrame) -> DataFrame:
    """Count, min, max and mean of valid values per device, metric and UTC hour."""
    valid = valid_values(raw, ["device_id", "metric", "reading_ts"])
    return (
        valid.withColumn("hour_start", utc_hour_start("reading_ts"))
        .groupBy("device_id", "metric", "hour_start")
        .agg(
            F.count("*").alias("n"),
            F.min("value_num").alias("min_value"),
            F.max("value_num").alias("max_value"),
            F.avg("value_num").alias("mean_value"),
        )
    )


def column_summary(df: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """Max, min, mean, sample variance, non-zeros, L1 and L2 norm of ``value`` per key.

    Every metric is a plain aggregate, so the work is a partial aggregation
    on each partition followed by one small shuffle of the partial states.
    """
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.max(v).alias("max_value"),
        F.min(v).alias("min_value"),
        F.avg(v).alias("mean"),
        F.var_samp(v).alias("variance"),
        F.count(F.when(v != 0, F.lit(1))).alias("num_nonzeros"),
        F.sum(F.abs(v)).alias("norm_l1"),
        F.sqrt(F.sum(v * v)).alias("norm_l2"),
    )


def metric_value_summary(raw: DataFrame) -> DataFrame:
    """Column statistics of valid reading values per metric."""
    valid = valid_values(raw, ["metric"])
    out = column_summary(valid, "value_num", ["metric"])
    # var_samp gives NaN for a single value; the statistic is undefined there.
    return out.withColumn("variance", F.when(F.col("n") > 1, F.col("variance")))


def late_reading_report(raw: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per UTC day and device type: readings, late readings and the worst lateness."""
    distinct = distinct_readings(raw, ["device_type", "reading_ts", "ingest_ts"])
    lateness = whole_seconds_between("reading_ts", "ingest_ts")
    return (
        distinct.select(utc_day("reading_ts").alias("day"), "device_type", lateness.alias("lateness"))
        .groupBy("day", "device_type")
        .agg(
            F.count("*").alias("n"),
            F.count(F.when(F.col("lateness") > late_after_s, F.lit(1))).alias("n_late"),
            F.max("lateness").alias("max_lateness_s"),
        )
        .withColumn("late_share", F.col("n_late") / F.col("n"))
    )


def top_devices(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with the most distinct readings, ties by device id.

    The count is a partial aggregation; the final top-k keeps only ``k`` rows
    per partition (``TakeOrderedAndProject``), so nothing unbounded reaches
    one task.
    """
    counts = (
        distinct_readings(raw, ["device_id"])
        .select(device_key("device_id").alias("device_id"))
        .groupBy("device_id")
        .agg(F.count("*").alias("n"))
    )
    top = counts.orderBy(F.desc("n"), F.asc("device_id")).limit(k)
    # The rank needs the k rows in one place; there are at most k of them.
    w = Window.orderBy(F.desc("n"), F.asc("device_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "device_id", "n")


def distinct_row_counts(raw: DataFrame) -> DataFrame:
    """Rows, distinct rows over all columns (null equals null) and their difference."""
    # Grouping on every column treats null as equal to null. The group sizes
    # summed give all rows, the number of groups the distinct rows.
    groups = raw.groupBy(*raw.columns).agg(F.count("*").alias("copies"))
    return groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count("*").alias("n_distinct"),
    ).withColumn("n_redelivered", F.col("n_rows") - F.col("n_distinct"))


def silences(raw: DataFrame, devices: DataFrame, longest_s: int) -> DataFrame:
    """Periods longer than ``longest_s`` (a day or more) in which a device sent nothing.

    A silence that lasts until the newest reading of all has no end. A registered
    device without readings is silent from its first snapshot on. Readings without
    a device or time don't count.

    No silence fits inside one UTC day, so each device's readings shrink to the
    first and last of every day before any are put in order; a device that sends a
    large share of all readings then has one row a day like the others.
    """
    if longest_s * MICROS_PER_SECOND < MICROS_PER_DAY:
        raise ValueError("longest_s must be a day or more")
    at = F.unix_micros("reading_ts")
    seen = raw.select(device_key("device_id").alias("device_id"), at.alias("at")).where("at IS NOT NULL")
    until = seen.agg(F.max("at")).first()[0]
    seen = seen.where("device_id IS NOT NULL")
    days = seen.groupBy("device_id", F.floor(F.col("at") / MICROS_PER_DAY).alias("day")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    following = F.lead("first").over(Window.partitionBy("device_id").orderBy("day"))
    between = days.select("device_id", F.col("last").alias("since"), following.alias("to"))
    registered = devices.select(device_key("device_id").alias("device_id"), F.unix_micros("valid_from").alias("at"))
    registered = registered.where("device_id IS NOT NULL").groupBy("device_id").agg(F.min("at").alias("since"))
    never = registered.join(seen.select("device_id").distinct(), "device_id", "left_anti")
    gaps = between.union(never.select("device_id", "since", F.lit(None).cast("bigint")))
    length = F.coalesce("to", F.lit(until).cast("bigint")) - F.col("since")
    return gaps.where(length > longest_s * MICROS_PER_SECOND).select(
        "device_id",
        F.timestamp_micros("since").alias("silent_from"),
        F.timestamp_micros("to").alias("silent_to"),
        F.floor(length / MICROS_PER_SECOND).cast("bigint").alias("silent_s"),
    )


def outliers(raw: DataFrame, deviations: float) -> DataFrame:
    """Valid readings further than ``deviations`` standard deviations from the mean of their device and metric.

    The statistics are partial aggregates; a device with many readings is split
    as a skewed key when they are joined back.
    """
    valid = valid_values(raw, ["device_id", "metric", "reading_ts"])
    usual = valid.groupBy(F.col("device_id").alias("d"), F.col("metric").alias("m")).agg(
        F.avg("value_num").alias("mean_value"),
        F.stddev_samp("value_num").alias("stddev"),
        (F.min("value_num") < F.max("value_num")).alias("varies"),
    )
    same = F.col("device_id").eqNullSafe(F.col("d")) & F.col("metric").eqNullSafe(F.col("m"))
    away = F.col("value_num") - F.col("mean_value")
    found = valid.join(usual.where("varies"), same).where(F.abs(away) > deviations * F.col("stddev"))
    kept = "reading_id", "device_id", "metric", "reading_ts", "value_num", "mean_value", "stddev"
    return found.select(*kept, (away / F.col("stddev")).alias("deviation"))
