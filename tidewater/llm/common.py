"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import posixpath

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import run_folder


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def stored(df: DataFrame, job: str, name: str = "rows") -> DataFrame:
    """Write ``df`` below the shared folder and read it back, which cuts its lineage.

    A lost executor then costs a re-read, not a recomputation, and values such
    as row ids that depend on how rows were dealt out stay as they are.
    """
    spark: SparkSession = df.sparkSession
    path = posixpath.join(run_folder(spark, job), name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, order: list[Column], number: str, job: str) -> DataFrame:
    """``rows`` with a column ``number``: 0, 1, 2... in the given order over the whole table.

    The rows are dealt out in ranges of the order and counted range by range, so no
    task sees more than its range; only one count for each range passes the
    driver. Give an order that tells rows apart, or one range may hold many.
    """
    part, place, first = (free_name(rows, name) for name in ("part", "place", "first"))
    rows = stored(rows, job, "unnumbered")
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # Within a partition, the lower 33 bits of these ids count its rows.
    counted = dealt.select("*", F.spark_partition_id().alias(part), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias(place))
    counted = stored(counted, job, "ranges")
    sizes = sorted((row[part], row["count"]) for row in counted.groupBy(part).count().collect())
    starts = accumulate((size for _, size in sizes), initial=0)
    starts = rows.sparkSession.createDataFrame([(own, start) for (own, _), start in zip(sizes, starts)], f"{part} int, {first} long")
    return counted.join(F.broadcast(starts), part).select(*rows.columns, (F.col(first) + F.col(place)).alias(number))
