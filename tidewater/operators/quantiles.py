"""Quantiles over any range of days, from small summaries kept for each day.

A summary is a quantile sketch: a few thousand of the values at most, whatever
their number. Sketches of several days merge into one without the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Accuracy of the sketches: ranks are off by about 0.3 percent at most, merged ones too.
ACCURACY = 1024


def daily_summaries(values: DataFrame, keys: list[str], day: str, value: str) -> DataFrame:
    """One row per ``keys`` and ``day``: the number of values (``n``) and their ``sketch``. Null values don't count."""
    counted = values.where(F.col(value).isNotNull())
    return counted.groupBy(*keys, day).agg(F.count("*").alias("n"), F.kll_sketch_agg_double(value, ACCURACY).alias("sketch"))


def quantiles(summaries: DataFrame, keys: list[str | Column], shares: dict[str, float]) -> DataFrame:
    """Number of values and quantiles per ``keys``, merged from the daily summaries.

    ``shares`` names each quantile and says what share of the values lies below it.
    """
    merged = summaries.groupBy(*keys).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", ACCURACY).alias("sketch"))
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in shares.items()]
    return merged.select(*(c for c in merged.columns if c != "sketch"), *found)
