"""Reports on silence, outliers, copies and recurring faults, and typed loads, against their equivalent SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from tidewater.plans import member_jobs
from tidewater.operators import readings


def test_silence_of_exactly_a_day_is_none(spark):
    start = dt.datetime(2026, 3, 1, 12)
    hours = {"a": [0, 24, 49], "b": [0]}
    raw = [(d, start + dt.timedelta(hours=h)) for d, own in hours.items() for h in own]
    devices = spark.createDataFrame([("c", start), ("a", start)], "device_id string, valid_from timestamp")
    found = readings.silences(spark.createDataFrame(raw, "device_id string, reading_ts timestamp"), devices, 86400)
    assert {(r.device_id, r.silent_to is None, r.silent_s) for r in found.collect()} == {("A", False, 90000), ("B", True, 176400), ("C", True, 176400)}


def test_staff_documents_by_declared_types(spark):
    # Made-up documents, some deliberately malformed.
    docs = {
        '{"name":"A","age":3}': ("A", 3),
        ' {"age":4,"x":{"y":[1]}} ': (None, 4),
        "{}": (None, None),
        '{"name":null,"age":null}': (None, None),
        '{"name":"A","name":"B"}': ("B", None),
        '{"Name":"A"}': (None, None),
        '{"name":1}': "quarantine",
        '{"age":3.0}': "quarantine",
        '{"age":1e2}': "quarantine",
        '{"age":"3"}': "quarantine",
        '{"age":99999999999999999999}': "quarantine",
        "[]": "quarantine",
        '{"name":"A"} x': "quarantine",
        '{"name":"A"': "quarantine",
        "": "quarantine",
    }
    rows = spark.createDataFrame(list(enumerate(docs)), "record_id long, json string")
    found = {r.json: (r.name, r.age) if r.fits else "quarantine" for r in member_jobs.read_staff(rows).collect()}
    assert found == docs
