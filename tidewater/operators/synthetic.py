"""A generated table with a tail of outliers, reproducible from a seed.

Rows 1 to ``n`` draw ``range`` and ``times`` from small bounds, except the
rows from ``n - 10`` on, which draw from wide bounds. Draws come from a hash
of seed, row id and column, so any engine that hashes the same way reproduces
the table, and recomputing a lost partition gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bounds of the draws: usual rows, then the outlier tail.
USUAL_RANGE = (1, 2)
USUAL_TIMES = (20, 22)
TAIL_RANGE = (0, 14)
TAIL_TIMES = (20, 39)
TAIL_ROWS = 11


def _draw(seed: int, column: str, lo: int, hi: int) -> Column:
    """An integer in ``[lo, hi]`` from the first 8 hex digits of md5(seed:column:id)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(column), F.col("id").cast("string")))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (F.lit(lo) + F.pmod(value, F.lit(hi - lo + 1))).cast("int")


def synthetic_table(spark: SparkSession, n: int = 1000, seed: int = 7) -> DataFrame:
    """``(id, range, times)`` for ids 1 to ``n`` with an outlier tail."""
    tail = F.col("id") >= F.lit(n - TAIL_ROWS + 1)
    return spark.range(1, n + 1).select(
        "id",
        F.when(tail, _draw(seed, "range", *TAIL_RANGE)).otherwise(_draw(seed, "range", *USUAL_RANGE)).alias("range"),
        F.when(tail, _draw(seed, "times", *TAIL_TIMES)).otherwise(_draw(seed, "times", *USUAL_TIMES)).alias("times"),
    )
