"""The generated outlier table: bounds, tail and repeatability."""

from __future__ import annotations

import hashlib

from tidewater.operators.synthetic import synthetic_table


def _draw(seed, column, row, lo, hi):
    digest = hashlib.md5(f"{seed}:{column}:{row}".encode()).hexdigest()
    return lo + int(digest[:8], 16) % (hi - lo + 1)


def test_bounds_and_tail(spark):
    rows = {r.id: r for r in synthetic_table(spark, 1000, 7).collect()}
    assert len(rows) == 1000
    for i, r in rows.items():
        if i >= 990:
            assert 0 <= r.range <= 14 and 20 <= r.times <= 39
            assert r.range == _draw(7, "range", i, 0, 14)
        else:
            assert 1 <= r.range <= 2 and 20 <= r.times <= 22
            assert r.times == _draw(7, "times", i, 20, 22)


def test_same_rows_under_other_partitioning(spark):
    a = sorted(tuple(r) for r in synthetic_table(spark, 500, 3).collect())
    b = sorted(tuple(r) for r in synthetic_table(spark, 500, 3).repartition(7).collect())
    assert a == b
