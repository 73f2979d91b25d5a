"""Vector statistics against equivalent SQL; fitted models by their invariants."""

from __future__ import annotations

import math

import pytest
from tidewater.operators import ml


def test_libsvm_parse_edge_cases(spark):
    from tidewater.operators.vectors import parse_libsvm_lines

    # Made-up vector lines for the test, including malformed ones.
    lines = spark.createDataFrame(
        [(1, "1 1:0.5 3:2 "), (2, "0.0"), (3, ""), (4, "1 3:1 2:1"), (5, "1 21:1"), (6, "# c"), (7, "1 2:1  3:1"),
         (8, "x 1:1"), (9, "1 0:1")],
        "row_id long, line string",
    )
    got = {r.row_id: r for r in parse_libsvm_lines(lines, 20).collect()}
    assert sorted(k for k, r in got.items() if r._valid) == [1, 2]
    assert got[1].indices == [0, 2] and got[1].values == [0.5, 2.0] and got[2].indices == []


def test_indicator_vectors_hold_no_names(spark):
    seen = [("A", "x"), ("A", None), ("", "x")]
    rows = spark.createDataFrame([*seen, ("new", "x"), (None, None)], "device string, site string")
    places = ml.number_values(spark.createDataFrame(seen, rows.schema), ["device", "site"]).persist()
    at = {(r.name, r.value): r.place for r in places.collect()}
    assert sorted(at) == [("device", ""), ("device", "A"), ("site", "x")] and sorted(at.values()) == [0, 1, 2]
    found = ml.indicator_features(rows, ["device", "site"], places)
    # Names in the schema would go to every task of a fit.
    assert found.schema["features"].metadata == {}
    for r in found.collect():
        flags = {at[pair] for pair in (("device", r.device), ("site", r.site)) if pair in at}
        assert r.features.size == 3 and set(r.features.indices.tolist()) == flags and set(r.features.values) <= {1.0}
