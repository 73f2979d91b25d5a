"""Relational building blocks: lookups, word and character counts, keyed collections.

Joins with a small lookup table broadcast it only after checking its size;
beyond the bound the planner's shuffle join is used. Counting operators
aggregate partially on each partition before the shuffle, so a frequent word
or a hot key never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import code_points, space_tokens

# Largest lookup, in rows, that is broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast when it has at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows, so checking a large table
    stops early.
    """
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup


def join_lookup(df: DataFrame, lookup: DataFrame, on, how: str = "left", max_rows: int = BROADCAST_MAX_ROWS):
    """Enrich ``df`` from ``lookup``; every row of ``df`` is kept with ``how='left'``."""
    return df.join(broadcast_if_small(lookup, max_rows), on, how)


def word_count(df: DataFrame, col: str | Column, word: str = "word") -> DataFrame:
    """Occurrences of each space-separated token (empty tokens included)."""
    return (
        df.select(F.explode(space_tokens(col)).alias(word))
        .groupBy(word)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def ordered_word_count(df: DataFrame, col: str | Column) -> DataFrame:
    """Word counts, most frequent first, ties by word (code point order)."""
    return word_count(df, col).orderBy(F.desc("n"), F.asc("word"))


def weighted_word_count(df: DataFrame, col: str | Column, weight: int = 2) -> DataFrame:
    """Word frequencies multiplied by ``weight``, ordered by word."""
    return (
        word_count(df, col)
        .select("word", (F.col("n") * F.lit(weight)).cast("bigint").alias("n"))
        .orderBy("word")
    )


def char_frequency(df: DataFrame, col: str | Column) -> DataFrame:
    """Occurrences of each Unicode code point."""
    return (
        df.select(F.explode(code_points(col)).alias("ch"))
        .groupBy("ch")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def collect_sorted_by_key(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """All values of each key as one sorted array, duplicates kept.

    Each key's list must fit in one row; the collection is built from partial
    lists on every partition, so the raw rows of a hot key are not shipped as
    rows to one task.
    """
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(out)).withColumn(
        "n", F.size(out).cast("bigint")
    )


def pair_text_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """Render rows as ``[a,b]`` text lines; null prints as ``null``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns]
    return df.select(F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]")).alias("value"))
