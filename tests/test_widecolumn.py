"""Wide-column operators against a brute-force dictionary model of the store."""

from __future__ import annotations

import random

import pytest

from tests.compare import assert_same_rows, check_against_sql, duckdb_over
from tidewater.operators import widecolumn as wide
from tidewater.plans import profile_jobs as jobs
from tidewater.session import read_table

OPS_SCHEMA = "op_id long, op string, row_key string, family string, qualifier string, ts long, value string"


def model_replay(ops, max_versions=3):
    """Apply operations one by one to nested dictionaries."""
    store: dict[tuple, dict[int, str]] = {}
    for op_id, op, row, fam, qual, ts, value in sorted(ops, key=lambda o: o[0]):
        if op == "put":
            if fam is None or qual is None or ts is None:
                continue
            cell = store.setdefault((row, fam, qual), {})
            cell[ts] = value
            if len(cell) > max_versions:
                del cell[min(cell)]
        elif op == "delete_column":
            cell = store.get((row, fam, qual))
            if fam is not None and qual is not None and cell:
                del cell[max(cell)]
        elif op == "delete_family":
            if fam is not None:
                for key in [k for k in store if k[0] == row and k[1] == fam]:
                    del store[key]
        elif op == "delete_row":
            for key in [k for k in store if k[0] == row]:
                del store[key]
    return [(*k, ts, v) for k, cell in store.items() for ts, v in cell.items()]


def model_latest(versions):
    best = {}
    for row, fam, qual, ts, value in versions:
        key = (row, fam, qual)
        if key not in best or ts > best[key][0]:
            best[key] = (ts, value)
    return [(*k, ts, v) for k, (ts, v) in best.items()]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_replay_matches_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    ops = read_table(spark, data_dir, "cell_ops").select(
        "op_id", "op", "row_key", "family", "qualifier", "ts", "value"
    )
    expected = model_replay([tuple(r) for r in ops.collect()])
    got = jobs.wide_table_replay(spark, data_dir).select(*wide.CELL_COLUMNS).collect()
    assert_same_rows(got, expected, context="replay")
    assert_same_rows(
        jobs.wide_scan_latest(spark, data_dir).collect(), model_latest(expected), context="scan latest"
    )


def test_random_sequences_match_model(spark):
    # Made-up operations: few rows, families and times so that ties,
    # out-of-order times and deletes of absent cells all occur.
    rnd = random.Random(7)
    ops = []
    for op_id in range(1, 1500):
        kind = rnd.choices(["put", "delete_column", "delete_family", "delete_row"], [70, 15, 8, 3])[0]
        row = f"r{rnd.randint(0, 5)}"
        fam = rnd.choice(["info", "metric"])
        qual = rnd.choice(["a", "A", "b"])
        if kind == "put":
            ops.append((op_id, kind, row, fam, qual, rnd.randint(1, 8), f"v{op_id}"))
        elif kind == "delete_column":
            ops.append((op_id, kind, row, fam, qual, None, None))
        elif kind == "delete_family":
            ops.append((op_id, kind, row, fam, None, None, None))
        else:
            ops.append((op_id, kind, row, None, None, None, None))
    df = spark.createDataFrame(ops, OPS_SCHEMA).repartition(5)
    got = wide.replay_mutations(df).collect()
    assert_same_rows(got, model_replay(ops), context="random replay")


def test_gets_deletes_and_alter(spark, sf_small):
    cells = jobs.wide_table_replay(spark, sf_small)
    versions = [tuple(r) for r in cells.select(*wide.CELL_COLUMNS).collect()]
    latest = model_latest(versions)
    keys = {r[0] for r in read_table(spark, sf_small, "fault_reports").select("device_id").collect()}

    rows = [r for r in latest if r[0] in keys]
    assert_same_rows(jobs.wide_get_rows(spark, sf_small).collect(), rows, context="get rows")
    fam = [(r[0], r[2], r[3], r[4]) for r in rows if r[1] == "info"]
    assert_same_rows(jobs.wide_get_family(spark, sf_small).collect(), fam, context="get family")
    col = [(r[0], r[3], r[4]) for r in rows if r[1] == "metric" and r[2] == "t"]
    assert_same_rows(jobs.wide_get_column(spark, sf_small).collect(), col, context="get column")

    t_versions = sorted((r for r in versions if r[0] in keys and r[1] == "metric" and r[2] == "t"),
                        key=lambda r: (r[0], -r[3]))
    ranked, last, n = [], None, 0
    for r in t_versions:
        n = n + 1 if r[0] == last else 1
        last = r[0]
        ranked.append((r[0], n, r[3], r[4]))
    assert_same_rows(jobs.wide_get_versions(spark, sf_small).collect(), ranked, context="get versions")

    in_range = [r for r in latest if "4" <= r[0] < "8"]
    assert_same_rows(jobs.wide_scan_range(spark, sf_small).collect(), in_range, context="scan range")

    table = {}
    for row, fam_, qual, ts, value in latest:
        if fam_ == "metric" and qual in jobs.METRIC_QUALIFIERS:
            table.setdefault(row, {})[qual] = value
    expected_table = [(row, *[q.get(x) for x in jobs.METRIC_QUALIFIERS]) for row, q in table.items()]
    got_table = jobs.wide_to_table(spark, sf_small).select("row_key", *jobs.METRIC_QUALIFIERS).collect()
    assert_same_rows(got_table, expected_table, context="to table")

    altered = [r for r in versions if r[1] != "meta"]
    assert_same_rows(jobs.wide_alter_families(spark, sf_small).collect(), altered, context="alter")

    remaining = {}
    newest = {}
    for row, fam_, qual, ts, value in versions:
        if fam_ == "metric" and qual == "t" and row in keys:
            newest[row] = max(newest.get(row, ts), ts)
    for row, fam_, qual, ts, value in versions:
        if fam_ == "metric" and qual == "t" and not (row in keys and newest[row] == ts):
            if row not in remaining or ts > remaining[row][0]:
                remaining[row] = (ts, value)
    expected_delete = [(row, ts, value) for row, (ts, value) in remaining.items()]
    assert_same_rows(jobs.wide_delete_latest_column(spark, sf_small).collect(), expected_delete, context="delete")


def test_put_rejects_undeclared_family(spark):
    schema = wide.WideSchema(["info", "metric", "meta"])
    cells = spark.createDataFrame([("r1", "info", "name", 1, "a")], wide.CELL_SCHEMA)
    altered, new_schema = wide.alter_families(cells, schema, add=["status", "info"], remove=["meta"])
    assert new_schema.families == ["info", "metric", "status"]
    puts = spark.createDataFrame([("r1", "meta", "x", 2, "b")], wide.CELL_SCHEMA)
    with pytest.raises(wide.UndeclaredFamilyError):
        wide.put(altered, puts, new_schema)
    ok = spark.createDataFrame([("r1", "info", "name", 1, "c"), ("r1", "info", "name", 5, "d")], wide.CELL_SCHEMA)
    got = sorted(tuple(r) for r in wide.put(altered, ok, new_schema).collect())
    assert got == [("r1", "info", "name", 1, "c"), ("r1", "info", "name", 5, "d")]


def test_row_delete_then_put_is_visible(spark):
    ops = [
        (1, "put", "k", "info", "q", 10, "old"),
        (2, "delete_row", "k", None, None, None, None),
        (3, "put", "k", "info", "q", 5, "new"),
    ]
    got = [tuple(r) for r in wide.replay_mutations(spark.createDataFrame(ops, OPS_SCHEMA)).collect()]
    assert got == [("k", "info", "q", 5, "new")]


def test_to_cells_round_trip(spark):
    wide_rows = spark.createDataFrame(
        [("d1", 1.5, None, "x"), ("d2", None, 2.0, None)], "device string, t double, hn double, note string"
    )
    cells = wide.to_cells(wide_rows, "device", {"metric": ["t", "hn"], "meta": ["note"]}, 1000)
    got = sorted(tuple(r) for r in cells.collect())
    assert got == [
        ("d1", "meta", "note", 1000, "x"),
        ("d1", "metric", "t", 1000, "1.5"),
        ("d2", "metric", "hn", 1000, "2.0"),
    ]
    back = wide.to_table(cells, "metric", ["t", "hn"]).orderBy("row_key").collect()
    assert [tuple(r) for r in back] == [("d1", "1.5", None), ("d2", None, "2.0")]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_segments_across_many_chunks(spark, monkeypatch, seed):
    # Made-up operations; a small chunk makes delete numbering span many chunks.
    monkeypatch.setattr(wide, "SEGMENT_CHUNK", 37)
    rnd = random.Random(seed)
    ops = []
    for op_id in range(1, 800):
        kind = rnd.choices(["put", "delete_column", "delete_family"], [60, 35, 5])[0]
        qual = rnd.choice(["a", "b"])
        if kind == "put":
            ops.append((op_id, kind, "hot", "metric", qual, rnd.randint(1, 12), f"v{op_id}"))
        elif kind == "delete_column":
            ops.append((op_id, kind, "hot", "metric", qual, None, None))
        else:
            ops.append((op_id, kind, "hot", "metric", None, None, None))
    df = spark.createDataFrame(ops, OPS_SCHEMA).repartition(4)
    assert_same_rows(wide.replay_mutations(df).collect(), model_replay(ops), context="chunked replay")


def test_table_as_of_matches_model_prefix(spark, sf_small):
    ops = read_table(spark, sf_small, "cell_ops").select(
        "op_id", "op", "row_key", "family", "qualifier", "ts", "value"
    )
    rows = [tuple(r) for r in ops.collect()]
    cut = int(max(r[0] for r in rows) * 0.5)
    expected = model_replay([r for r in rows if r[0] <= cut])
    got = jobs.wide_table_as_of(spark, sf_small).select(*wide.CELL_COLUMNS).collect()
    assert_same_rows(got, expected, context="as of")


SQL_JOBS = [
    "wide_table_replay",
    "wide_scan_latest",
    "wide_get_rows",
    "wide_get_family",
    "wide_get_column",
    "wide_get_versions",
    "wide_scan_range",
    "wide_to_table",
    "wide_alter_families",
    "wide_delete_latest_column",
    "wide_table_as_of",
]


@pytest.mark.parametrize("name", SQL_JOBS)
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_profile_jobs_match_sql_fold(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    sql = getattr(jobs, name.upper() + "_SQL")
    check_against_sql(getattr(jobs, name)(spark, data_dir), duckdb_over(data_dir), sql, context=name)


def test_replay_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Made-up operation lists: two cells of one row, few times, many ties and deletes.
    op = st.one_of(
        st.tuples(st.just("put"), st.sampled_from(["a", "b"]), st.integers(1, 5)),
        st.tuples(st.just("delete_column"), st.sampled_from(["a", "b"]), st.none()),
        st.tuples(st.just("delete_family"), st.none(), st.none()),
    )

    @settings(max_examples=12, deadline=None)
    @given(st.lists(op, min_size=1, max_size=40))
    def check(seq):
        ops = []
        for i, (kind, qual, ts) in enumerate(seq, start=1):
            value = f"v{i}" if kind == "put" else None
            ops.append((i, kind, "r", "metric", qual, ts, value))
        got = wide.replay_mutations(spark.createDataFrame(ops, OPS_SCHEMA)).collect()
        assert_same_rows(got, model_replay(ops), context="property")

    check()


def test_replay_keeps_exact_times_and_the_first_operation(spark):
    rows = [
        (0, "put", "r", "info", "a", 9007199254740993, "x"),
        (1, "put", "r", "info", "a", 9007199254740995, "y"),
        (2, "delete_column", "r", "info", "a", None, None),
    ]
    ops = spark.createDataFrame(rows, "op_id bigint, op string, row_key string, family string, qualifier string, ts bigint, value string")
    from tidewater.operators.widecolumn import replay_mutations

    assert [(r.ts, r.value) for r in replay_mutations(ops).collect()] == [(9007199254740993, "x")]


def test_log_is_filtered_in_the_scan_and_wipes_stay(spark, sf_small):
    from tidewater.session import read_table

    # Plans cut long lists of pushed filters off otherwise.
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    ops = read_table(spark, sf_small, "cell_ops")
    keys = spark.createDataFrame([(r.row_key,) for r in ops.select("row_key").distinct().limit(3).collect()], "row_key string")
    part = wide.log_of(ops, keys, start="0", family="metric", qualifiers=["t"])
    pushed = part._jdf.queryExecution().executedPlan().toString().split("PushedFilters")[1]
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(row_key,0)" in pushed and "Or(IsNull(family)" in pushed and "Or(IsNull(qualifier)" in pushed
    kinds = {r.op for r in wide.log_of(ops, family="metric", qualifiers=["t"]).select("op").distinct().collect()}
    assert kinds == {"put", "delete_column", "delete_family", "delete_row"}
