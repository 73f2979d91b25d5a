"""Text and file jobs against their equivalent SQL, plus tokenizer edge cases."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.compare import check_against_sql, duckdb_over
from tidewater.plans import text_jobs as jobs

CASES = [
    (jobs.batch_file_word_count, jobs.BATCH_FILE_WORD_COUNT_SQL),
    (jobs.word_count_weighted, jobs.WORD_COUNT_WEIGHTED_SQL),
    (jobs.word_count_text_export, jobs.WORD_COUNT_TEXT_EXPORT_SQL),
    (jobs.char_frequency, jobs.CHAR_FREQUENCY_SQL),
    (jobs.reports_mentioning_term, jobs.REPORTS_MENTIONING_TERM_SQL),
    (jobs.file_text_concat, jobs.FILE_TEXT_CONCAT_SQL),
    (jobs.whole_file_roundtrip, jobs.WHOLE_FILE_ROUNDTRIP_SQL),
    (jobs.device_report_ids, jobs.DEVICE_REPORT_IDS_SQL),
    (jobs.category_text_by_key_write, jobs.CATEGORY_TEXT_BY_KEY_WRITE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    check_against_sql(job(spark, data_dir), duckdb_over(data_dir), sql, context=job.__name__)


def test_word_count_order_is_total(spark, sf_small):
    rows = jobs.batch_file_word_count(spark, sf_small).collect()
    keys = [(-r.n, r.word.encode("utf-8")) for r in rows]
    assert keys == sorted(keys)


def test_space_tokens_edge_cases(spark):
    from tidewater.operators.relational import word_count

    # Made-up lines for the test.
    lines = spark.createDataFrame(
        [("",), ("   ",), (" a  b ",), ("a\tb a",), ("Ñu 😀 ñu",)], "line string"
    )
    got = {r.word: r.n for r in word_count(lines, "line").collect()}
    assert got == {"": 3, "a": 2, "b": 1, "a\tb": 1, "Ñu": 1, "😀": 1, "ñu": 1}


def test_char_frequency_counts_code_points(spark):
    from tidewater.operators.relational import char_frequency

    lines = spark.createDataFrame([("a😀a",), ("",), (" \t",)], "line string")
    got = {r.ch: r.n for r in char_frequency(lines, "line").collect()}
    assert got == {"a": 2, "😀": 1, " ": 1, "\t": 1}
