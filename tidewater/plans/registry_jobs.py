"""Jobs around the device registry: import from delimited files, and its history as a wide-column table."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import widecolumn as wide
from tidewater.operators.relational import broadcast_if_small
from tidewater.session import read_table, run_folder

REGISTRY_SCHEMA = (
    "device_id string, snapshot_no int, valid_from timestamp, device_type string, first_areaid bigint, "
    "second_areaid bigint, third_areaid bigint, device_name string, installed_at timestamp, status string"
)


def area_paths(areas: DataFrame) -> DataFrame:
    """Every path through the three levels of the area hierarchy, as the registry names them."""

    def level(n: int, own: str, parent: str) -> DataFrame:
        return areas.where(F.col("level") == n).select(F.col("area_id").alias(own), F.col("parent_id").alias(parent))

    third = level(3, "third_areaid", "second_areaid")
    second = level(2, "second_areaid", "first_areaid")
    first = level(1, "first_areaid", "above").drop("above")
    return third.join(second, "second_areaid").join(first, "first_areaid").distinct()


REGISTRY_FAMILY = "info"
REGISTRY_CELLS = ["device_type", "first_areaid", "second_areaid", "third_areaid", "device_name", "installed_at", "status"]


def device_registry_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry as a wide-column table: a row per device, its snapshots as cell versions.

    The table is created only if it isn't there; its schema records the family and
    how many versions a cell keeps. Of snapshots with the same time the last counts.
    """
    devices = read_table(spark, data_dir, "devices").where("device_id IS NOT NULL AND valid_from IS NOT NULL")
    devices = devices.withColumn("installed_at", F.unix_millis("installed_at"))
    schema = wide.WideSchema([REGISTRY_FAMILY], max_versions=3)
    cells = wide.to_cells(devices, "device_id", {REGISTRY_FAMILY: REGISTRY_CELLS}, F.unix_millis("valid_from"), order="snapshot_no")
    path = posixpath.join(run_folder(spark, "device_registry"), "table")
    wide.write_table(wide.put(spark.createDataFrame([], wide.CELL_SCHEMA), cells, schema), path, schema, mode="ignore")
    return wide.read_table(spark, path)[0]


DEVICE_REGISTRY_WIDE_TABLE_SQL = """
WITH cells AS (
  UNPIVOT (
    SELECT device_id AS row_key, snapshot_no, epoch_ms(valid_from) AS ts, device_type, first_areaid::VARCHAR AS first_areaid,
           second_areaid::VARCHAR AS second_areaid, third_areaid::VARCHAR AS third_areaid, device_name,
           epoch_ms(installed_at)::VARCHAR AS installed_at, status
    FROM devices WHERE device_id IS NOT NULL AND valid_from IS NOT NULL
  ) ON device_type, first_areaid, second_areaid, third_areaid, device_name, installed_at, status INTO NAME qualifier VALUE value
),
last AS (
  SELECT * FROM cells QUALIFY row_number() OVER (PARTITION BY row_key, qualifier, ts ORDER BY snapshot_no DESC NULLS LAST, value DESC) = 1
)
SELECT row_key, 'info' AS family, qualifier, ts, value FROM last
QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY ts DESC) <= 3
"""
