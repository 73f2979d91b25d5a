"""Device registry snapshots: the current snapshot and the snapshot in force.

The registry keeps several snapshots per device, each valid from a point in
time. Matching a reading to "the snapshot in force when it was measured" is an
as-of join. Instead of joining every snapshot and ranking per reading, each
snapshot is first given the interval ``[valid_from, next valid_from)``, so the
join is an equi-join on the device with a range condition that matches at most
one snapshot. No per-reading ranking shuffle is needed, and adaptive skew-join
handling splits the partitions of a device that sends a large share of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.parsing import device_key

REGISTRY_COLUMNS = [
    "device_id",
    "snapshot_no",
    "valid_from",
    "device_type",
    "first_areaid",
    "second_areaid",
    "third_areaid",
    "device_name",
    "installed_at",
    "status",
]


def current_snapshot(devices: DataFrame) -> DataFrame:
    """Latest snapshot per device: greatest ``snapshot_no``, then later ``valid_from``.

    ``status`` is lower-cased so that case variants are one status. A keyed
    ``max_by`` aggregates partially on every partition, so no device's
    snapshots are gathered into one task.
    """
    latest = devices.groupBy("device_id").agg(
        F.max_by(F.struct(*REGISTRY_COLUMNS), F.struct("snapshot_no", "valid_from")).alias("row")
    )
    return latest.select("row.*").withColumn("status", F.lower("status"))


def snapshot_intervals(devices: DataFrame) -> DataFrame:
    """Snapshots keyed by normalised device id with their validity interval.

    At equal ``valid_from`` the greater ``snapshot_no`` wins, so each
    (device, valid_from) keeps one snapshot. ``valid_to`` is the next
    ``valid_from`` of the device, or null for the newest snapshot.
    """
    keyed = devices.withColumn("device_key", device_key("device_id"))
    one_per_start = keyed.groupBy("device_key", "valid_from").agg(
        F.max_by(F.struct(*[c for c in keyed.columns if c not in ("device_key", "valid_from")]), F.col("snapshot_no")).alias(
            "row"
        )
    )
    w = Window.partitionBy("device_key").orderBy("valid_from")
    return one_per_start.select(
        "device_key", "valid_from", F.lead("valid_from").over(w).alias("valid_to"), "row.*"
    ).drop("device_id")


def snapshot_in_force(
    df: DataFrame, devices: DataFrame, ts_col: str, key_col: str = "device_id", how: str = "inner"
) -> DataFrame:
    """Join each row to the snapshot of its device valid at ``df[ts_col]``.

    ``df[key_col]`` must already be normalised (trimmed, upper case). The
    snapshot in force is the one with the greatest ``valid_from`` not later
    than the time; rows with none are dropped (``how='inner'``) or kept with
    null snapshot columns (``how='left'``).
    """
    snaps = snapshot_intervals(devices)
    s = snaps.alias("s")
    d = df.alias("d")
    cond = (
        (F.col(f"d.{key_col}") == F.col("s.device_key"))
        & (F.col("s.valid_from") <= F.col(f"d.{ts_col}"))
        & (F.col("s.valid_to").isNull() | (F.col(f"d.{ts_col}") < F.col("s.valid_to")))
    )
    snap_cols = [c for c in snaps.columns if c not in ("device_key", "valid_to") and c not in df.columns]
    return d.join(s, cond, how).select("d.*", *[F.col(f"s.{c}") for c in snap_cols])
