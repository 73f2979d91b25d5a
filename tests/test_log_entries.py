"""Log entries of several lines."""

from __future__ import annotations

import pytest

from tests.compare import check_against_sql, duckdb_over
from tidewater.operators import log_entries
from tidewater.plans import text_jobs


@pytest.mark.parametrize("which", ["sf_small", "sf_mid"])
def test_entries_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert check_against_sql(text_jobs.spool_log_entries(spark, data_dir), duckdb_over(data_dir), text_jobs.SPOOL_LOG_ENTRIES_SQL)


def test_entries_cross_stretches_and_take_the_callers_rule(spark, monkeypatch):
    monkeypatch.setattr(log_entries, "STRETCH", 3)
    texts = {"a": [" x", "\tb", "one", " 1", "", " 2", " 3", " 4", " 5", "two", "three", " 6"], "b": ["> q", "", "r"]}
    lines = spark.createDataFrame([(file, i, line) for file, own in texts.items() for i, line in enumerate(own, 1)], "file_path string, line_no int, line string")
    found = sorted(map(tuple, log_entries.log_entries(lines).collect()))
    assert found == [
        ("a", 1, 2, " x\n\tb"),
        ("a", 3, 7, "one\n 1\n\n 2\n 3\n 4\n 5"),
        ("a", 10, 1, "two"),
        ("a", 11, 2, "three\n 6"),
        ("b", 1, 2, "> q\n"),
        ("b", 3, 1, "r"),
    ]
    quoted = log_entries.log_entries(lines.where("file_path = 'b'"), lambda line: line.startswith(">"))
    assert [tuple(r) for r in quoted.collect()] == [("b", 1, 3, "> q\n\nr")]
    assert log_entries.log_entries(lines.limit(0)).count() == 0
