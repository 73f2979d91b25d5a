"""Jobs over the device-profile wide-column table.

The table is rebuilt from its mutation log (``cell_ops``) with three versions
per cell, then persisted partitioned by family and sorted by row key. Bulk
gets use the devices that have fault reports as row keys, matched exactly.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import widecolumn as wide
from tidewater.session import read_table, run_folder

PROFILE_SCHEMA = wide.WideSchema(["info", "metric", "meta"], 3)

# The same replay in SQL: operations after each cell's last wipe are folded
# one step at a time by a recursive query; the state is a list of versions.
_REPLAY_SQL = """
WITH RECURSIVE
ops AS (
  SELECT * FROM cell_ops
  WHERE (op = 'put' AND family IS NOT NULL AND qualifier IS NOT NULL AND ts IS NOT NULL)
     OR (op = 'delete_column' AND family IS NOT NULL AND qualifier IS NOT NULL)
     OR (op = 'delete_family' AND family IS NOT NULL)
     OR op = 'delete_row'
),
row_wipes AS (SELECT row_key, max(op_id) AS w FROM ops WHERE op = 'delete_row' GROUP BY row_key),
family_wipes AS (SELECT row_key, family, max(op_id) AS w FROM ops WHERE op = 'delete_family' GROUP BY ALL),
seq AS (
  SELECT o.row_key, o.family, o.qualifier, o.op, o.ts, o.value,
         row_number() OVER (PARTITION BY o.row_key, o.family, o.qualifier ORDER BY o.op_id) AS step
  FROM ops o
  LEFT JOIN row_wipes r ON r.row_key = o.row_key
  LEFT JOIN family_wipes f ON f.row_key = o.row_key AND f.family = o.family
  WHERE o.op IN ('put', 'delete_column') AND o.op_id > greatest(coalesce(r.w, -1), coalesce(f.w, -1))
),
fold(row_key, family, qualifier, step, state) AS (
  SELECT DISTINCT row_key, family, qualifier, 0, []::STRUCT(ts BIGINT, value VARCHAR)[] FROM seq
  UNION ALL
  SELECT f.row_key, f.family, f.qualifier, f.step + 1,
         CASE WHEN s.op = 'put'
              THEN list_slice(list_sort(list_append(list_filter(f.state, lambda e: e.ts <> s.ts),
                                                    {'ts': s.ts, 'value': s.value}), 'DESC'), 1, 3)
              ELSE list_slice(list_sort(f.state, 'DESC'), 2, 3) END
  FROM fold f JOIN seq s
    ON s.row_key = f.row_key AND s.family = f.family AND s.qualifier = f.qualifier AND s.step = f.step + 1
),
final AS (
  SELECT row_key, family, qualifier, state FROM fold
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY step DESC) = 1
),
versions AS (
  SELECT row_key, family, qualifier, v.ts AS ts, v.value AS value
  FROM (SELECT row_key, family, qualifier, unnest(state) AS v FROM final)
),
latest AS (
  SELECT row_key, family, qualifier, ts, value FROM versions
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) = 1
),
report_keys AS (SELECT DISTINCT device_id AS row_key FROM fault_reports)
"""

WIDE_TABLE_REPLAY_SQL = _REPLAY_SQL + "SELECT row_key, family, qualifier, ts, value FROM versions"
WIDE_SCAN_LATEST_SQL = _REPLAY_SQL + "SELECT row_key, family, qualifier, ts, value FROM latest"
WIDE_GET_ROWS_SQL = _REPLAY_SQL + "SELECT * FROM latest WHERE row_key IN (SELECT row_key FROM report_keys)"
WIDE_GET_FAMILY_SQL = _REPLAY_SQL + (
    "SELECT row_key, qualifier, ts, value FROM latest "
    "WHERE family = 'info' AND row_key IN (SELECT row_key FROM report_keys)"
)
WIDE_GET_COLUMN_SQL = _REPLAY_SQL + (
    "SELECT row_key, ts, value FROM latest "
    "WHERE family = 'metric' AND qualifier = 't' AND row_key IN (SELECT row_key FROM report_keys)"
)
WIDE_GET_VERSIONS_SQL = _REPLAY_SQL + (
    "SELECT row_key, CAST(row_number() OVER (PARTITION BY row_key ORDER BY ts DESC) AS INTEGER) AS version, "
    "ts, value FROM versions "
    "WHERE family = 'metric' AND qualifier = 't' AND row_key IN (SELECT row_key FROM report_keys)"
)
WIDE_SCAN_RANGE_SQL = _REPLAY_SQL + (
    "SELECT * FROM latest WHERE row_key >= '4' AND row_key < '8'"
)
WIDE_TO_TABLE_SQL = _REPLAY_SQL + (
    "SELECT row_key, max(value) FILTER (WHERE qualifier = 't') AS t, max(value) FILTER (WHERE qualifier = 'hn') AS hn, "
    "max(value) FILTER (WHERE qualifier = 'wl') AS wl, max(value) FILTER (WHERE qualifier = 'wp') AS wp "
    "FROM latest WHERE family = 'metric' AND qualifier IN ('t', 'hn', 'wl', 'wp') GROUP BY row_key"
)
WIDE_ALTER_FAMILIES_SQL = _REPLAY_SQL + "SELECT * FROM versions WHERE family <> 'meta'"
WIDE_DELETE_LATEST_COLUMN_SQL = _REPLAY_SQL + """,
t AS (SELECT * FROM versions WHERE family = 'metric' AND qualifier = 't'),
remaining AS (
  SELECT * FROM t
  QUALIFY NOT (row_key IN (SELECT row_key FROM report_keys)
               AND row_number() OVER (PARTITION BY row_key ORDER BY ts DESC) = 1)
)
SELECT row_key, ts, value FROM remaining
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY ts DESC) = 1
"""
METRIC_QUALIFIERS = ["t", "hn", "wl", "wp"]


def replay_profile(spark: SparkSession, data_dir: str, job: str, **part) -> tuple[DataFrame, wide.WideSchema, str]:
    """Replay the mutation log, persist the table, and return it read back.

    ``part`` says which cells are asked for (see ``log_of``); only their operations are replayed.
    """
    path = posixpath.join(run_folder(spark, job), "device_profile")
    versions = wide.replay_mutations(wide.log_of(read_table(spark, data_dir, "cell_ops"), **part), PROFILE_SCHEMA)
    wide.write_table(versions, path, PROFILE_SCHEMA)
    cells, schema = wide.read_table(spark, path)
    return cells, schema, path


def report_device_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct device ids of fault reports, as row keys (case kept)."""
    return read_table(spark, data_dir, "fault_reports").select(F.col("device_id").alias("row_key")).distinct()


def wide_table_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every retained cell version of the profile table after the whole log."""
    cells, _, _ = replay_profile(spark, data_dir, "wide_table_replay")
    return cells


def wide_scan_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every cell of the profile table."""
    cells, _, _ = replay_profile(spark, data_dir, "wide_scan_latest")
    return wide.scan(cells)


def wide_get_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cells of every profile row whose device has a fault report."""
    keys = report_device_keys(spark, data_dir)
    cells, _, _ = replay_profile(spark, data_dir, "wide_get_rows", keys=keys)
    return wide.get_rows(cells, keys)


def wide_get_family(spark: SparkSession, data_dir: str, family: str = "info") -> DataFrame:
    """Latest cells of one family for rows whose device has a fault report."""
    keys = report_device_keys(spark, data_dir)
    cells, _, _ = replay_profile(spark, data_dir, "wide_get_family", keys=keys, family=family)
    got = wide.get_family(cells, keys, family)
    return got.select("row_key", "qualifier", "ts", "value")


def wide_get_column(spark: SparkSession, data_dir: str, family: str = "metric", qualifier: str = "t") -> DataFrame:
    """Latest temperature cell for rows whose device has a fault report."""
    keys = report_device_keys(spark, data_dir)
    cells, _, _ = replay_profile(spark, data_dir, "wide_get_column", keys=keys, family=family, qualifiers=[qualifier])
    got = wide.get_column(cells, keys, family, qualifier)
    return got.select("row_key", "ts", "value")


def wide_get_versions(
    spark: SparkSession, data_dir: str, family: str = "metric", qualifier: str = "t", n: int = 3
) -> DataFrame:
    """Up to the newest ``n`` temperature versions for rows whose device has a fault report."""
    keys = report_device_keys(spark, data_dir)
    cells, _, _ = replay_profile(spark, data_dir, "wide_get_versions", keys=keys, family=family, qualifiers=[qualifier])
    got = wide.get_versions(cells, keys, family, qualifier, n)
    return got.select("row_key", "version", "ts", "value")


SCAN_START = "4"
SCAN_STOP = "8"


def wide_scan_range(spark: SparkSession, data_dir: str, start: str = SCAN_START, stop: str = SCAN_STOP) -> DataFrame:
    """Latest cells of profile rows in the half-open key range ``[start, stop)``."""
    cells, _, _ = replay_profile(spark, data_dir, "wide_scan_range", start=start, stop=stop)
    return wide.scan_range(cells, start, stop)


def wide_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric family as a table: one column per known qualifier."""
    cells, _, _ = replay_profile(spark, data_dir, "wide_to_table", family="metric", qualifiers=METRIC_QUALIFIERS)
    return wide.to_table(cells, "metric", METRIC_QUALIFIERS)


def wide_alter_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove family ``meta`` with its data and add ``status`` (and ``info``) if absent.

    The altered table is written with its new family list; a put to ``meta``
    is then rejected.
    """
    cells, schema, path = replay_profile(spark, data_dir, "wide_alter_families")
    altered, new_schema = wide.alter_families(cells, schema, add=["status", "info"], remove=["meta"])
    altered_path = path + "_altered"
    wide.write_table(altered, altered_path, new_schema)
    out, _ = wide.read_table(spark, altered_path)
    return out


def wide_delete_latest_column(
    spark: SparkSession, data_dir: str, family: str = "metric", qualifier: str = "t"
) -> DataFrame:
    """Delete the newest temperature version of rows with fault reports; newest remaining per row."""
    cells, schema, path = replay_profile(spark, data_dir, "wide_delete_latest_column", family=family, qualifiers=[qualifier])
    after = wide.delete_latest(cells, report_device_keys(spark, data_dir), family, qualifier)
    after_path = path + "_after_delete"
    wide.write_table(after, after_path, schema)
    stored, _ = wide.read_table(spark, after_path)
    column = stored.filter((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return wide.latest_cells(column).select("row_key", "ts", "value")


def wide_table_as_of(spark: SparkSession, data_dir: str, share: float = 0.5) -> DataFrame:
    """Retained versions of the profile table after the first part of its mutation log.

    The cut is the op id at ``share`` of the largest op id; only operations up
    to it are replayed, which gives the table as it stood at that point.
    """
    ops = read_table(spark, data_dir, "cell_ops")
    last = ops.agg(F.max("op_id")).head()[0] or 0
    cut = int(last * share)
    path = posixpath.join(run_folder(spark, "wide_table_as_of"), "device_profile")
    versions = wide.replay_mutations(ops.filter(F.col("op_id") <= cut), PROFILE_SCHEMA)
    wide.write_table(versions, path, PROFILE_SCHEMA)
    cells, _ = wide.read_table(spark, path)
    return cells


WIDE_TABLE_AS_OF_SQL = _REPLAY_SQL.replace(
    "SELECT * FROM cell_ops",
    "SELECT * FROM (SELECT * FROM cell_ops WHERE op_id <= "
    "(SELECT CAST(floor(max(op_id) * 0.5) AS BIGINT) FROM cell_ops)) AS first_half",
    1,
) + "SELECT row_key, family, qualifier, ts, value FROM versions"
