"""Column statistics and correlation.

Pearson correlation is a single aggregation (co-moments combine across
partitions). Spearman correlation needs ranks; the MLlib implementation ranks
with a distributed sort and gives tied values their average rank.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pearson_expr(x: str, y: str) -> Column:
    """Sample covariance over the product of sample standard deviations.

    Null with fewer than two rows or when either side is constant, where SQL
    ``corr`` would raise in ANSI mode or return NaN.
    """
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    return F.when((F.count(F.lit(1)) >= 2) & (sx > 0) & (sy > 0), F.covar_samp(x, y) / (sx * sy))


def spearman_value(pairs: DataFrame, x: str, y: str) -> float | None:
    """Spearman correlation of two columns, or None when it is undefined."""
    assembled = VectorAssembler(inputCols=[x, y], outputCol="_xy").transform(pairs.select(x, y))
    matrix = Correlation.corr(assembled, "_xy", "spearman").head()[0]
    value = float(matrix[0, 1])
    return None if value != value else value


def pearson_spearman(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """One row: number of pairs, Pearson and Spearman correlation of ``x`` and ``y``.

    Values are ranked as they are: only equal ones tie.
    """
    pairs = pairs.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    head = pairs.agg(F.count(F.lit(1)).alias("n"), pearson_expr("x", "y").alias("pearson")).head()
    n, pearson = int(head["n"]), head["pearson"]
    spearman = spearman_value(pairs, "x", "y") if pearson is not None else None
    spark = pairs.sparkSession
    return spark.createDataFrame(
        [(n, pearson, spearman)], "n_pairs bigint, pearson double, spearman double"
    )
