"""Incidents on a stream: events of a key that follow each other closely, reported closed after a quiet time.

Each batch merges its events into the incidents found so far and writes those that
changed. An event may come late, so it can extend an incident that was closed, or
join two. How time passes is told by when events arrive, not by when they happened,
so no event is too late to count.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.functions.parsing import device_key
from tidewater.operators.alarms import parse_alarm_lines, valid_alarm_rows
from tidewater.plans.alarm_jobs import DEVICE_ALARM_ROWS_SQL
from tidewater.streaming import sinks

QUIET = dt.timedelta(hours=24)
#: What a change says of an incident; one that was joined is now part of another.
OPEN, CLOSED, JOINED = "open", "closed", "joined"
#: Changes of incidents. Times are in microseconds.
CHANGES = "key string, started bigint, ended bigint, n bigint, total bigint, status string"


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def batch_spans(events: DataFrame, quiet: dt.timedelta = QUIET) -> DataFrame:
    """Events ``(key, at, amount, arrived_at)`` summed up by key and span of ``quiet``.

    Events of one span are closer than ``quiet``, so they belong to one incident. A
    key has few spans, however many events it has.
    """
    at = F.unix_micros("at")
    return events.groupBy("key", F.floor(at / F.lit(_micros(quiet))).alias("span")).agg(
        F.min(at).alias("started"),
        F.max(at).alias("ended"),
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("total"),
        F.max(F.unix_micros("arrived_at")).alias("arrived"),
    )


def incident_changes(spans: DataFrame, before: DataFrame, now: int | None, quiet: dt.timedelta = QUIET) -> DataFrame:
    """What new ``spans`` and the time ``now`` change in the incidents of ``before``; both are of ``CHANGES``."""
    parts = ["key", "started", "ended", "n", "total"]
    rows = spans.select(*parts, F.lit(None).cast("string").alias("status")).unionByName(before)
    ordered = Window.partitionBy("key").orderBy("started")
    last_end = F.max("ended").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("started") > last_end + _micros(quiet), F.lit(True)).cast("int")
    numbered = rows.withColumn("begins", begins).withColumn("incident", F.sum("begins").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("key", "incident").agg(
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.bool_or(F.col("status").isNull()).alias("grew"),
        F.bool_or(F.col("status") == CLOSED).alias("was_closed"),
        F.collect_list(F.when(F.col("status").isNotNull(), F.col("started"))).alias("were"),
    )
    over = F.coalesce(F.col("ended") + _micros(quiet) < F.lit(now).cast("bigint"), F.lit(False))
    merged = merged.withColumn("closed", over | (~F.col("grew") & F.col("was_closed")))

    def change(started: Column, status: Column | str, known: bool) -> Column:
        values = [F.col(c) if known else F.lit(None).cast("bigint") for c in ("ended", "n", "total")]
        return F.struct(started.alias("started"), *(v.alias(c) for v, c in zip(values, ("ended", "n", "total"))), status.alias("status"))

    own = change(F.col("started"), F.when(F.col("closed"), CLOSED).otherwise(OPEN), True)
    joined = F.transform(F.filter("were", lambda s: s != F.col("started")), lambda s: change(s, F.lit(JOINED), False))
    changed = merged.where(F.col("grew") | (F.col("closed") != F.col("was_closed")))
    return changed.select("key", F.explode(F.concat(F.array(own), joined)).alias("change")).select("key", "change.*")


def standing(spark: SparkSession, work_dir: str, before: int) -> DataFrame:
    """All incidents as they stood ``before`` a batch, as rows of ``CHANGES``."""
    if before == 0:
        return spark.createDataFrame([], CHANGES)
    batch = F.col(sinks.BATCH_COLUMN)
    # The last batch before the newest one read that wrote all incidents, or -1.
    whole = (before - 1) // sinks.WHOLE_EVERY * sinks.WHOLE_EVERY - 1
    changes = sinks.read_batches(spark, posixpath.join(work_dir, "out"), CHANGES).where((batch > whole) & (batch < before))
    if whole >= 0:
        changes = changes.unionByName(sinks.read_batches(spark, posixpath.join(work_dir, "whole"), CHANGES).where(batch == whole))
    last = F.max_by(F.struct("ended", "n", "total", "status"), batch).alias("last")
    return changes.groupBy("key", "started").agg(last).where(F.col("last.status") != JOINED).select("key", "started", "last.*")


def incident_sink(work_dir: str, quiet: dt.timedelta = QUIET) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that writes a batch's changes of incidents.

    Every ``sinks.WHOLE_EVERY`` batches all incidents are written too, which bounds what
    later batches read. A batch that is replayed reads only those before it.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spans = batch_spans(batch, quiet).persist()
        try:
            now = spans.agg(F.max("arrived")).head()[0]
            changes = incident_changes(spans, standing(spark, work_dir, batch_id), now, quiet)
            sinks.write_batch(changes, posixpath.join(work_dir, "out"), batch_id)
        finally:
            spans.unpersist()
        if batch_id % sinks.WHOLE_EVERY == sinks.WHOLE_EVERY - 1:
            sinks.write_batch(standing(spark, work_dir, batch_id + 1), posixpath.join(work_dir, "whole"), batch_id)

    return run


def track_incidents(spark: SparkSession, events: DataFrame, work_dir: str, quiet: dt.timedelta = QUIET) -> DataFrame:
    """Follow the stream as far as it goes and return all incidents as they stand.

    ``events`` is ``(key, at, amount, arrived_at)``; those at most ``quiet`` apart belong to
    one incident. ``arrived_at`` must not go back from one batch to the next. Returns
    ``(key, started_at, ended_at, n, total, closed)``. A restart with the same
    ``work_dir`` goes on where the last run stopped.
    """
    sinks.run_available(events, incident_sink(work_dir, quiet), posixpath.join(work_dir, "checkpoint"))
    last = sinks.read_batches(spark, posixpath.join(work_dir, "out"), CHANGES).agg(F.max(sinks.BATCH_COLUMN)).head()[0]
    now = standing(spark, work_dir, 0 if last is None else last + 1)
    times = [F.timestamp_micros(c).alias(name) for c, name in (("started", "started_at"), ("ended", "ended_at"))]
    return now.select("key", *times, "n", "total", (F.col("status") == CLOSED).alias("closed"))


def alarm_events(lines: DataFrame) -> DataFrame:
    """Alarm lines as events for ``track_incidents``: device, time and critical alarms.

    Lines that don't parse or have no real date and time are left out. A line
    arrives with its partition, at the end of that day.
    """
    rows = valid_alarm_rows(parse_alarm_lines(lines))
    text = F.when(F.col("date_info") > 0, F.col("date_info").cast("string"))
    at = F.when(F.length(text) == 14, F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyyMMddHHmmssX")))
    arrived = F.try_to_timestamp(F.concat(F.col("datefmt").cast("string"), F.lit("235959Z")), F.lit("yyyyMMddHHmmssX"))
    events = rows.select(device_key("deviceid").alias("key"), at.alias("at"), F.coalesce("critical", F.lit(0)).cast("bigint").alias("amount"), arrived.alias("arrived_at"))
    return events.where(F.col("at").isNotNull())


ALARM_INCIDENTS_SQL = f"""
WITH a AS (
  SELECT upper(deviceid) AS device_id, try_strptime(CAST(date_info AS VARCHAR), '%Y%m%d%H%M%S') AS t, critical
  FROM ({DEVICE_ALARM_ROWS_SQL}) WHERE date_info > 0 AND length(CAST(date_info AS VARCHAR)) = 14
),
b AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY device_id ORDER BY t) > INTERVAL 24 HOUR, true) AS begins FROM a WHERE t IS NOT NULL),
c AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY device_id ORDER BY t) AS i FROM b)
SELECT device_id, timezone('UTC', min(t)) AS started_at, timezone('UTC', max(t)) AS ended_at, count(*) AS n_lines,
       CAST(coalesce(sum(critical), 0) AS BIGINT) AS critical
FROM c GROUP BY device_id, i
"""
