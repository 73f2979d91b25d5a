"""Member and JSON document jobs against their equivalent SQL."""

from __future__ import annotations

import pytest

from tests.compare import check_against_sql, duckdb_over
from tidewater.plans import member_jobs as jobs

CASES = [
    (jobs.member_line_parse, jobs.MEMBER_LINE_PARSE_SQL),
    (jobs.member_warehouse_overwrite, jobs.MEMBER_WAREHOUSE_OVERWRITE_SQL),
    (jobs.table_drop_if_exists, jobs.TABLE_DROP_IF_EXISTS_SQL),
    (jobs.person_json_adults, jobs.PERSON_JSON_ADULTS_SQL),
    (jobs.person_json_classify, jobs.PERSON_JSON_CLASSIFY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    check_against_sql(job(spark, data_dir), duckdb_over(data_dir), sql, context=job.__name__)


def test_member_parse_edge_cases(spark):
    # Made-up member lines for the test, including malformed ones.
    lines = spark.createDataFrame(
        [
            (1, "1 Ana F 23 "),
            (2, "2  Bo M 24"),
            (3, "3\tCy\tM\t30"),
            (4, "4 Di F"),
            (5, "5 Ed M x"),
            (6, "-6 Fa m -1"),
            (7, "99999999999999999999 Gi F 3"),
            (8, ""),
        ],
        "line_id long, line string",
    )
    got = {r.line_id: r for r in jobs.parse_member_lines(lines).collect()}
    assert sorted(k for k, r in got.items() if r._valid) == [1, 6]
    assert (got[6].id, got[6].gender, got[6].age) == (-6, "m", -1)


def test_json_classify_edge_cases(spark, tmp_path):
    # Made-up documents for the test, including malformed JSON.
    docs = spark.createDataFrame(
        [(1, ' {"a": 1, "a": 2} '), (2, "null"), (3, ""), (4, '{"a": 1'), (5, "[1]"), (6, '{"A": 1, "a": 2}')],
        "record_id long, json string",
    )
    path = str(tmp_path / "person_json.parquet")
    docs.write.parquet(path)
    out = {r.record_id: (r.status, r.n_keys) for r in jobs.person_json_classify(spark, str(tmp_path)).collect()}
    assert out == {
        1: ("object", 1),
        2: ("other", None),
        3: ("failed", None),
        4: ("failed", None),
        5: ("other", None),
        6: ("object", 2),
    }


def test_json_with_more_than_one_value_fails(spark):
    texts = ['{"a":1}', '{"a":1} x', "1 2", "{'a':1}", '{"a":"it\'s"}', "[1,2]", "", '{"a":1}, 2', None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, json string")
    found = jobs.json_fields(df).orderBy("i").collect()
    assert [r._doc is not None for r in found] == [True, False, False, False, True, True, False, False, False]


def test_json_schema_names_nested_fields(spark):
    # Made-up documents for the test, including malformed JSON.
    texts = [
        ' {"a": 1, "b": {"c/d": [{"x": 1}], "~": null}} ',
        '{"a": 1.0, "A": true, "a": 2e3, "\\u0061b": "x"}',
        f'{{"a": {"9" * 5000}, "b": {{}}}}',
        '{"a": NaN}',
        '{"a": 1} x',
        "[1]",
        "",
        None,
    ]
    found = jobs.json_schema(spark.createDataFrame([(t,) for t in texts], "json string")).collect()
    assert sorted(map(tuple, found)) == [
        ("/A", "boolean", 1),
        ("/a", "decimal", 1),
        ("/a", "integer", 2),
        ("/ab", "string", 1),
        ("/b", "object", 2),
        ("/b/c~1d", "array", 1),
        ("/b/~0", "null", 1),
    ]
