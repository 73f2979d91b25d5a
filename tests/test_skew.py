"""A device holding a third of all rows: rollups and the as-of join stay exact."""

from __future__ import annotations

import datetime as dt
import random

from tests.compare import assert_same_rows
from tidewater.operators import readings as ops
from tidewater.operators.registry import snapshot_in_force

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 1, tzinfo=UTC)


def made_up_readings(n: int = 3000, seed: int = 5):
    """Made-up readings: a third from device HOT, copies, case variants and bad values."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        device = "00000000000000AA" if i % 3 == 0 else f"{rnd.randint(1, 40):016X}"
        if rnd.random() < 0.05:
            device = " " + device.lower()
        value = rnd.choice([f"{rnd.uniform(0, 40):.2f}", " 21.50 ", "+3.20", "NaN", "err", None])
        ts = START + dt.timedelta(minutes=rnd.randint(0, 3 * 24 * 60))
        row = (i, device, rnd.choice(["t", "hn"]), ts, value, ts + dt.timedelta(minutes=2))
        rows.append(row)
        if rnd.random() < 0.03:
            rows.append(row)
    return rows


SCHEMA = "reading_id long, device_id string, metric string, reading_ts timestamp, value string, ingest_ts timestamp"


def _num(v):
    if v is None:
        return None
    t = v.strip()
    try:
        return float(t) if t.replace("+", "", 1).replace("-", "", 1).replace(".", "", 1).isdigit() else None
    except ValueError:
        return None


def test_hourly_rollup_with_hot_device(spark):
    rows = made_up_readings()
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = ops.hourly_metric_stats(df).collect()
    distinct = {r[0]: r for r in rows}.values()
    groups = {}
    for rid, dev, metric, ts, value, _ in distinct:
        v = _num(value)
        if v is None:
            continue
        hour = ts.replace(minute=0, second=0, microsecond=0)
        groups.setdefault((dev.strip().upper(), metric, hour), []).append(v)
    expected = [(k[0], k[1], k[2], len(v), min(v), max(v), sum(v) / len(v)) for k, v in groups.items()]
    assert_same_rows([tuple(r) for r in got], expected, context="hourly with hot device")


def test_as_of_join_with_hot_device(spark):
    rows = made_up_readings()
    readings = spark.createDataFrame(rows, SCHEMA).select(
        "reading_id", ops.device_key("device_id").alias("device_id"), "reading_ts"
    ).distinct()
    snaps = [
        ("00000000000000AA", 1, START, 10),
        ("00000000000000AA", 2, START + dt.timedelta(days=1), 20),
        ("00000000000000AA", 3, START + dt.timedelta(days=1), 30),
        (" 00000000000000aa", 4, START + dt.timedelta(days=2), 40),
        (f"{7:016X}", 1, START + dt.timedelta(hours=12), 70),
    ]
    devices = spark.createDataFrame(snaps, "device_id string, snapshot_no int, valid_from timestamp, third_areaid long")
    got = snapshot_in_force(readings, devices, "reading_ts").select(
        "reading_id", "snapshot_no", "third_areaid"
    ).collect()
    expected = []
    for rid, dev, _, ts, _, _ in {r[0]: r for r in rows}.values():
        key = dev.strip().upper()
        cands = [s for s in snaps if s[0].strip().upper() == key and s[2] <= ts]
        if cands:
            best = max(cands, key=lambda s: (s[2], s[1]))
            expected.append((rid, best[1], best[3]))
    assert_same_rows([tuple(r) for r in got], expected, context="as-of with hot device")
