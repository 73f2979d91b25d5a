"""Monthly sensor-statistics cells and the row-key range report over them.

Statistics are stored the way a wide-column store keeps them: one cell per
(row key, qualifier) in family ``info``, with row keys
``<device_type>_<yyyyMMdd>_<DEVICE_ID>`` so that one device type and day is a
contiguous key range. Cells are written as Parquet, one folder per month,
range-partitioned and sorted by row key; a key-range scan then prunes the
month folders and skips row groups through the pushed-down bounds.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import day_string, utc_day
from tidewater.operators.readings import distinct_readings, with_clean_fields

# The metrics kept as cells, in qualifier order: temperature, humidity,
# water level and water pressure.
SENSOR_METRICS = ["t", "hn", "wl", "wp"]

STATS_FAMILY = "info"
CELL_COLUMNS = ["table_name", "row_key", "family", "qualifier", "value"]


def sensor_row_key(device_type, day, device_id):
    """``<device_type>_<yyyyMMdd>_<device id>`` as a column expression."""
    return F.concat_ws("_", device_type, day_string(day), device_id)


def sensor_statistics_cells(raw: DataFrame) -> DataFrame:
    """Aggregate readings into statistics cells: max, min and count per metric.

    Groups are device type, UTC day and normalised device id. Every group gets
    its ``devid`` cell; each metric with at least one counted value adds
    ``<m>max``, ``<m>min`` and ``<m>count``. One grouped aggregation computes
    all metrics with conditional aggregates, and one explode turns each group into
    its cells. Readings of a device and day are brought together when copies are
    removed, so nearly every group is one partial state before the next shuffle.

    The cells come in ranges of row keys. Groups are moved to their range as one
    row each and become cells only there. The number of ranges is fixed because
    merging ranges by the small size of the groups would leave a task with many
    more cells to sort.
    """
    readings = with_clean_fields(
        distinct_readings(
            raw, ["device_id", "device_type", "metric", "reading_ts", "value"], near=["device_id", "reading_ts"]
        )
    )
    stats = []
    for m in SENSOR_METRICS:
        v = F.when(F.col("metric") == m, F.col("value_num"))
        stats += [F.max(v).alias(f"{m}max"), F.min(v).alias(f"{m}min"), F.count(v).alias(f"{m}count")]
    groups = readings.groupBy("device_type", utc_day("reading_ts").alias("day"), "device_id").agg(*stats)

    def cell(qualifier: str, value) -> Column:
        return F.struct(F.lit(qualifier).alias("q"), value.alias("v"))

    cells = [cell("devid", F.col("device_id"))]
    for m in SENSOR_METRICS:
        counted = F.col(f"{m}count") > 0
        for suffix in ("max", "min", "count"):
            cells.append(cell(f"{m}{suffix}", F.when(counted, F.col(f"{m}{suffix}").cast("string"))))
    key = sensor_row_key(F.col("device_type"), F.col("day"), F.col("device_id"))
    table_name = F.concat(F.lit("sensor_statistics_"), (F.col("day") / 100).cast("int").cast("string"))
    ranges = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        groups.withColumns({"table_name": table_name, "row_key": key})
        .repartitionByRange(ranges, "table_name", "row_key")
        .select("table_name", "row_key", F.explode(F.array(*cells)).alias("cell"))
        .filter(F.col("cell.v").isNotNull())
        .select(
            "table_name",
            "row_key",
            F.lit(STATS_FAMILY).alias("family"),
            F.col("cell.q").alias("qualifier"),
            F.col("cell.v").alias("value"),
        )
    )


def write_monthly_cells(cells: DataFrame, path: str) -> None:
    """Write cells as one folder per month table, sorted by row key.

    Cells come from ``sensor_statistics_cells`` in ranges of row keys, which gives
    every output file a disjoint key range, so min/max statistics of a file prune a
    key-range scan.
    """
    (
        cells.sortWithinPartitions("table_name", "row_key", "qualifier")
        .write.mode("overwrite")
        .partitionBy("table_name")
        .parquet(path)
    )


def scan_cells(spark: SparkSession, path: str, table_name: str, start: str, stop: str) -> DataFrame:
    """Cells of one month table with ``start <= row_key < stop``, bytewise.

    The month is a partition filter and the bounds become Parquet filters.
    """
    cells = spark.read.parquet(path)
    return cells.filter(
        (F.col("table_name") == table_name) & (F.col("row_key") >= start) & (F.col("row_key") < stop)
    ).drop("table_name")


# Per row key of scanned statistics cells: the device id, the temperature range
# (text cells subtracted as numbers; bad text gives null) and the count.
RANGE_REPORT_QUERY = """
SELECT row_key, device_id, try_cast(tmax AS DOUBLE) - try_cast(tmin AS DOUBLE) AS t_range,
       try_cast(tcount AS BIGINT) AS tcount
FROM (
  SELECT row_key,
         max(CASE WHEN qualifier = 'devid' THEN value END) AS device_id,
         max(CASE WHEN qualifier = 'tmax' THEN value END) AS tmax,
         max(CASE WHEN qualifier = 'tmin' THEN value END) AS tmin,
         max(CASE WHEN qualifier = 'tcount' THEN value END) AS tcount
  FROM {cells}
  WHERE qualifier IN ('devid', 'tmax', 'tmin', 'tcount')
  GROUP BY row_key
)
"""


def range_report(cells: DataFrame) -> DataFrame:
    """Per row key: device id, temperature range ``tmax - tmin`` and ``tcount``.

    SQL over the scanned cells, passed as a DataFrame argument so no
    session-wide view is registered.
    """
    return cells.sparkSession.sql(RANGE_REPORT_QUERY, cells=cells)


def statistics_table(cells: DataFrame) -> DataFrame:
    """Decode statistics cells into one typed row per row key.

    Columns: ``row_key``, ``devid`` and, for each metric, its maximum,
    minimum (double) and count (bigint); an absent cell is null.
    """
    qualifiers = ["devid"] + [f"{m}{s}" for m in SENSOR_METRICS for s in ("max", "min", "count")]
    wide = cells.filter(F.col("qualifier").isin(qualifiers)).groupBy("row_key").agg(
        *[F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in qualifiers]
    )
    typed = [F.col("row_key"), F.col("devid")]
    for m in SENSOR_METRICS:
        typed += [
            F.col(f"{m}max").try_cast("double").alias(f"{m}max"),
            F.col(f"{m}min").try_cast("double").alias(f"{m}min"),
            F.col(f"{m}count").try_cast("bigint").alias(f"{m}count"),
        ]
    return wide.select(*typed)


def key_bounds(device_type: str, day: int) -> tuple[str, str]:
    """Scan bounds covering every device id of one type and day."""
    prefix = f"{device_type}_{day:08d}_"
    return prefix + "0" * 16, prefix + "F" * 16


def cells_path(root: str) -> str:
    return posixpath.join(root, "sensor_statistics")
