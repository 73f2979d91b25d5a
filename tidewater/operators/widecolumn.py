"""Wide-column tables as cell DataFrames.

A wide-column table is stored as cells ``(row_key, family, qualifier, ts,
value)``: a sparse table with fixed families, dynamic qualifiers and
timestamped versions. Every operation is a function from cell DataFrames to
cell DataFrames; persisted tables are Parquet partitioned by family and
sorted by row key, so key-range scans prune files.

Replaying a mutation log works in steps. Row and family deletes wipe every
version before them, so for each cell only the puts and column deletes after
its last wipe matter; that cut is an aggregation and a join. Column deletes
split a cell's history into segments; within a segment only the newest puts
matter, found by partial aggregation. Cells without column deletes are
finished there; cells with deletes are folded in write order over a handful
of items per delete, streaming with constant memory per cell.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]
CELL_SCHEMA = "row_key string, family string, qualifier string, ts bigint, value string"


@dataclass
class WideSchema:
    """Declared families of a wide-column table and the versions each cell keeps."""

    families: list[str] = field(default_factory=lambda: ["info", "metric", "meta"])
    max_versions: int = 3

    def altered(self, add: list[str] = (), remove: list[str] = ()) -> "WideSchema":
        kept = [f for f in self.families if f not in set(remove)]
        return WideSchema(kept + [f for f in add if f not in kept], self.max_versions)


class UndeclaredFamilyError(ValueError):
    """A put named a family the table does not declare."""


# --------------------------------------------------------------------------
# Replaying a mutation log
# --------------------------------------------------------------------------


def well_formed_ops(ops: DataFrame) -> DataFrame:
    """Operations that carry the fields their kind needs; others are ignored."""
    op = F.col("op")
    ok = (
        ((op == "put") & F.col("family").isNotNull() & F.col("qualifier").isNotNull() & F.col("ts").isNotNull())
        | ((op == "delete_column") & F.col("family").isNotNull() & F.col("qualifier").isNotNull())
        | ((op == "delete_family") & F.col("family").isNotNull())
        | (op == "delete_row")
    )
    return ops.filter(F.coalesce(ok, F.lit(False)))


# Write-order ids per chunk when numbering delete segments: a window never
# holds more than one chunk of one cell.
SEGMENT_CHUNK = 1_000_000


def _fold_segments(max_versions: int):
    """Per-partition fold over reduced items sorted by cell, segment and kind.

    Items of kind 0 are the newest puts of a segment, kind 1 the column
    delete that closes it.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        versions: dict[int, str] = {}
        out: list[tuple] = []

        def flush():
            if current is not None:
                for ts, value in versions.items():
                    out.append((*current, ts, value))

        for batch in batches:
            for row_key, family, qualifier, kind, ts, value in zip(
                batch["row_key"], batch["family"], batch["qualifier"], batch["kind"], batch["ts"], batch["value"]
            ):
                key = (row_key, family, qualifier)
                if key != current:
                    flush()
                    current, versions = key, {}
                if kind == 0:
                    versions[int(ts)] = value
                    if len(versions) > max_versions:
                        del versions[min(versions)]
                elif versions:
                    del versions[max(versions)]
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=CELL_COLUMNS)
                out = []
        flush()
        if out:
            yield pd.DataFrame(out, columns=CELL_COLUMNS)

    return run


def _newest_per_group(puts: DataFrame, group: list[str], n: int) -> DataFrame:
    """The ``n`` greatest ``ts`` per group; at equal ``ts`` the latest write wins.

    Both steps reduce before shuffling: ``max_by`` aggregates partially and
    the row-number limit is applied per partition before the exchange.
    """
    per_ts = puts.groupBy(*group, "ts").agg(F.max_by("value", "op_id").alias("value"))
    w = Window.partitionBy(*group).orderBy(F.desc("ts"))
    return per_ts.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n).drop("_rank")


def _with_segments(cell_ops: DataFrame) -> DataFrame:
    """Number each operation by the column deletes before it in its cell.

    A two-level prefix count: deletes are counted per cell and chunk of
    write order, summed over earlier chunks, and counted within the chunk.
    """
    is_delete = (F.col("op") == "delete_column").cast("int")
    chunked = cell_ops.withColumn("_chunk", F.floor(F.col("op_id") / F.lit(SEGMENT_CHUNK)))
    per_chunk = chunked.groupBy(*CELL_KEY, "_chunk").agg(F.sum(is_delete).alias("_chunk_deletes"))
    earlier = Window.partitionBy(*CELL_KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(
        *CELL_KEY, "_chunk", F.coalesce(F.sum("_chunk_deletes").over(earlier), F.lit(0)).alias("_before_chunk")
    )
    local = Window.partitionBy(*CELL_KEY, "_chunk").orderBy("op_id").rowsBetween(Window.unboundedPreceding, -1)
    numbered = chunked.withColumn("_before_local", F.coalesce(F.sum(is_delete).over(local), F.lit(0)))
    return numbered.join(offsets, [*CELL_KEY, "_chunk"]).select(
        *CELL_KEY, "op_id", "op", "ts", "value", (F.col("_before_chunk") + F.col("_before_local")).alias("segment")
    )


def _fold_cells(cell_ops: DataFrame, max_versions: int) -> DataFrame:
    """Retained versions from the puts and column deletes after each cell's last wipe.

    Between two column deletes only the newest ``max_versions`` puts of a
    segment can matter, because keeping the newest versions of a union
    equals keeping the newest of each part. A cell without column deletes is
    therefore just its newest puts; only cells with deletes are folded in
    write order, over at most ``max_versions + 1`` items per delete.
    """
    # Several branches read the numbered operations; checkpointing writes them
    # once to the shared checkpoint folder instead of re-deriving them per branch.
    segmented = _with_segments(cell_ops).checkpoint()
    puts = segmented.filter(F.col("op") == "put")
    deletes = segmented.filter(F.col("op") == "delete_column").select(*CELL_KEY, "segment")
    cells_with_deletes = deletes.select(*CELL_KEY).distinct()

    without = _newest_per_group(puts.join(cells_with_deletes, CELL_KEY, "left_anti"), CELL_KEY, max_versions)
    newest = _newest_per_group(
        puts.join(cells_with_deletes, CELL_KEY, "left_semi"), [*CELL_KEY, "segment"], max_versions
    )
    items = newest.select(*CELL_KEY, "segment", F.lit(0).alias("kind"), "ts", "value").unionByName(
        deletes.select(
            *CELL_KEY,
            "segment",
            F.lit(1).alias("kind"),
            # Not null, as a column with nulls would reach the fold as floats.
            F.lit(0).cast("bigint").alias("ts"),
            F.lit(None).cast("string").alias("value"),
        )
    )
    ordered = items.repartition(*CELL_KEY).sortWithinPartitions(*CELL_KEY, "segment", "kind")
    folded = ordered.mapInPandas(_fold_segments(max_versions), CELL_SCHEMA)
    return without.select(*CELL_COLUMNS).unionByName(folded)


def replay_mutations(ops: DataFrame, schema: WideSchema | None = None) -> DataFrame:
    """Apply a mutation log in ``op_id`` order; return every retained version.

    Semantics: a put adds a version at its ``ts`` (replacing one at the same
    ``ts``) and the cell keeps its ``max_versions`` newest; ``delete_column``
    removes only the newest version; ``delete_family`` and ``delete_row``
    remove every version of the family or row.
    """
    schema = schema or WideSchema()
    ops = well_formed_ops(ops).select("op_id", "op", "row_key", "family", "qualifier", "ts", "value")
    row_wipes = ops.filter(F.col("op") == "delete_row").groupBy("row_key").agg(F.max("op_id").alias("row_wipe"))
    family_wipes = (
        ops.filter(F.col("op") == "delete_family")
        .groupBy("row_key", "family")
        .agg(F.max("op_id").alias("family_wipe"))
    )
    last_wipe = F.greatest("row_wipe", "family_wipe")
    cell_ops = (
        ops.filter(F.col("op").isin("put", "delete_column"))
        .join(row_wipes, "row_key", "left")
        .join(family_wipes, ["row_key", "family"], "left")
        .filter(last_wipe.isNull() | (F.col("op_id") > last_wipe))
        .select("row_key", "family", "qualifier", "op_id", "op", "ts", "value")
    )
    # The segment numbering reads these operations twice; store them once.
    checkpoint_root(cell_ops.sparkSession)
    cell_ops = cell_ops.checkpoint()
    return _fold_cells(cell_ops, schema.max_versions)


def log_of(
    ops: DataFrame,
    keys: DataFrame | None = None,
    start: str | None = None,
    stop: str | None = None,
    family: str | None = None,
    qualifiers: list[str] | None = None,
) -> DataFrame:
    """The part of a mutation log that decides the cells asked for; replay it instead of the whole log.

    Operations on other rows, families and columns go, while deletes of whole rows
    and families, which name no column, stay. Rows are given by ``keys`` (their
    ``row_key``) or from ``start`` up to, not including, ``stop``.
    """
    if start is not None:
        ops = ops.filter(F.col("row_key") >= start)
    if stop is not None:
        ops = ops.filter(F.col("row_key") < stop)
    if family is not None:
        ops = ops.filter(F.col("family").isNull() | (F.col("family") == family))
    if qualifiers is not None:
        ops = ops.filter(F.col("qualifier").isNull() | F.col("qualifier").isin(qualifiers))
    return ops if keys is None else rows_with_keys(ops, keys)


def to_cells(df: DataFrame, key: str, families: dict[str, list[str]], ts, order: str | None = None) -> DataFrame:
    """Cells of a wide table from an ordinary one: one cell per non-null value.

    ``families`` maps each family to the columns it holds; column names become
    qualifiers and values are stored as text with time ``ts`` (a column or an
    epoch-millisecond literal fixed once for the whole call). With ``order``, that
    column comes along as ``op_id``, which tells ``put`` whose value wins a tie.
    """
    ts_col = ts if not isinstance(ts, int) else F.lit(ts)
    entries = [
        F.struct(F.lit(fam).alias("family"), F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value"))
        for fam, cols in families.items()
        for c in cols
    ]
    op_id = [F.col(order).alias("op_id")] if order else []
    return (
        df.select(F.col(key).cast("string").alias("row_key"), ts_col.cast("bigint").alias("ts"), F.explode(F.array(*entries)).alias("c"), *op_id)
        .filter(F.col("c.value").isNotNull())
        .select("row_key", "c.family", "c.qualifier", "ts", "c.value", *(["op_id"] if order else []))
    )


# --------------------------------------------------------------------------
# Reads
# --------------------------------------------------------------------------


def latest_cells(versions: DataFrame) -> DataFrame:
    """The newest version of every cell (a partial ``max_by`` per cell)."""
    return versions.groupBy(*CELL_KEY).agg(
        F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value")
    ).select(*CELL_COLUMNS)


def rows_with_keys(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Cells whose ``row_key`` is one of ``keys.row_key`` (semi join)."""
    return cells.join(keys.select("row_key").distinct(), "row_key", "left_semi")


def get_rows(versions: DataFrame, keys: DataFrame) -> DataFrame:
    """Latest cells of the given rows."""
    return latest_cells(rows_with_keys(versions, keys))


def get_family(versions: DataFrame, keys: DataFrame, family: str) -> DataFrame:
    """Latest cells of one family of the given rows."""
    return get_rows(versions.filter(F.col("family") == family), keys)


def get_column(versions: DataFrame, keys: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Latest cell of one column of the given rows."""
    cells = versions.filter((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return get_rows(cells, keys)


def get_versions(versions: DataFrame, keys: DataFrame, family: str, qualifier: str, n: int) -> DataFrame:
    """Up to ``n`` newest retained versions of one column of the given rows."""
    cells = rows_with_keys(
        versions.filter((F.col("family") == family) & (F.col("qualifier") == qualifier)), keys
    )
    w = Window.partitionBy(*CELL_KEY).orderBy(F.desc("ts"))
    return cells.withColumn("version", F.row_number().over(w)).filter(F.col("version") <= n)


def scan(versions: DataFrame) -> DataFrame:
    """Latest cells of every row."""
    return latest_cells(versions)


def scan_range(versions: DataFrame, start: str, stop: str) -> DataFrame:
    """Latest cells of rows with ``start <= row_key < stop`` (bytewise)."""
    return latest_cells(versions.filter((F.col("row_key") >= start) & (F.col("row_key") < stop)))


def to_table(versions: DataFrame, family: str, qualifiers: list[str]) -> DataFrame:
    """One row per row key, one column per qualifier of ``family``; absent cells are null."""
    latest = latest_cells(
        versions.filter((F.col("family") == family) & F.col("qualifier").isin(qualifiers))
    )
    return latest.groupBy("row_key").agg(
        *[F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in qualifiers]
    )


# --------------------------------------------------------------------------
# Writes
# --------------------------------------------------------------------------


def put(versions: DataFrame, puts: DataFrame, schema: WideSchema) -> DataFrame:
    """Upsert cells; same-``ts`` puts replace, and each cell keeps its newest versions.

    Rejects puts to families the schema does not declare. ``puts`` carries
    ``row_key, family, qualifier, ts, value``; a later row of ``puts`` wins
    over an earlier one at the same cell and ``ts`` when it has an ``op_id``.
    """
    families = [r[0] for r in puts.select("family").distinct().collect()]
    undeclared = sorted(f for f in families if f not in schema.families)
    if undeclared:
        raise UndeclaredFamilyError(f"families not declared: {undeclared}")
    order = F.col("op_id") if "op_id" in puts.columns else F.lit(1)
    incoming = puts.select(*CELL_COLUMNS, order.alias("_order"), F.lit(1).alias("_new"))
    existing = versions.select(*CELL_COLUMNS, F.lit(0).alias("_order"), F.lit(0).alias("_new"))
    merged = existing.unionByName(incoming).groupBy(*CELL_KEY, "ts").agg(
        F.max_by("value", F.struct("_new", "_order", "value")).alias("value")
    )
    w = Window.partitionBy(*CELL_KEY).orderBy(F.desc("ts"))
    return (
        merged.withColumn("_v", F.row_number().over(w))
        .filter(F.col("_v") <= schema.max_versions)
        .select(*CELL_COLUMNS)
    )


def alter_families(
    versions: DataFrame, schema: WideSchema, add: list[str] = (), remove: list[str] = ()
) -> tuple[DataFrame, WideSchema]:
    """Add families if absent; remove families together with their data."""
    kept = versions.filter(~F.col("family").isin(list(remove))) if remove else versions
    return kept, schema.altered(add, remove)


def delete_rows(versions: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove whole rows."""
    return versions.join(keys.select("row_key").distinct(), "row_key", "left_anti")


def delete_family(versions: DataFrame, keys: DataFrame, family: str) -> DataFrame:
    """Remove every version of one family of the given rows."""
    target = keys.select("row_key").distinct().withColumn("family", F.lit(family))
    return versions.join(target, ["row_key", "family"], "left_anti")


def delete_latest(versions: DataFrame, keys: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Remove only the newest version of one column of the given rows."""
    newest = (
        rows_with_keys(versions.filter((F.col("family") == family) & (F.col("qualifier") == qualifier)), keys)
        .groupBy(*CELL_KEY)
        .agg(F.max("ts").alias("ts"))
    )
    return versions.join(newest, [*CELL_KEY, "ts"], "left_anti")


# --------------------------------------------------------------------------
# Persistence
# --------------------------------------------------------------------------


def write_table(versions: DataFrame, path: str, schema: WideSchema, mode: str = "errorifexists") -> None:
    """Persist cells partitioned by family and sorted by row key, with the schema beside them."""
    spark = versions.sparkSession
    (
        versions.select(*CELL_COLUMNS)
        .repartitionByRange("family", "row_key")
        .sortWithinPartitions("family", "row_key", "qualifier", F.desc("ts"))
        .write.mode(mode)
        .partitionBy("family")
        .parquet(posixpath.join(path, "cells"))
    )
    meta = json.dumps({"families": schema.families, "max_versions": schema.max_versions})
    spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode(mode).text(
        posixpath.join(path, "schema")
    )


def read_table(spark: SparkSession, path: str) -> tuple[DataFrame, WideSchema]:
    """Read persisted cells and their declared schema."""
    meta = json.loads(spark.read.text(posixpath.join(path, "schema")).head()[0])
    cells = spark.read.schema(CELL_SCHEMA).parquet(posixpath.join(path, "cells")).select(*CELL_COLUMNS)
    return cells, WideSchema(meta["families"], meta["max_versions"])
