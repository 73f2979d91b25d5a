"""Labelled sparse vectors: LIBSVM text parsing and vector columns.

Parsing is pure column expressions with higher-order functions, so malformed
lines are detected without leaving the JVM. Narrow vectors (here 20
dimensions) are densified with a map lookup; MLlib estimators then take the
``features`` column built by ``array_to_vector``.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parsing import PLAIN_DECIMAL, strip_ws

_DECIMAL_BODY = PLAIN_DECIMAL[1:-1]
# A whole line: a decimal label, then single-space separated ``index:value`` pairs.
_LINE = rf"^{_DECIMAL_BODY}( [0-9]+:{_DECIMAL_BODY})*$"


def parse_libsvm_lines(lines: DataFrame, num_features: int, col: str = "line") -> DataFrame:
    """Parse ``label i:v ...`` lines; adds ``_valid``, ``label``, ``indices``, ``values``, ``size``.

    Valid: the trimmed line is a decimal label followed by single-space
    separated pairs, 1-based indices strictly increasing within
    ``1..num_features``, decimal values. Indices are returned 0-based. The
    shape is checked by one anchored pattern and the fields are pulled out
    with ``regexp_extract_all``.
    """
    text = strip_ws(col)
    label_text = F.substring_index(text, " ", 1)
    idx = F.regexp_extract_all(text, F.lit(r" ([0-9]+):"), 1).try_cast("array<int>")
    vals = F.regexp_extract_all(text, F.lit(rf":({_DECIMAL_BODY})"), 1).try_cast("array<double>")
    in_range = (F.size(idx) == 0) | ((F.array_min(idx) >= 1) & (F.array_max(idx) <= num_features))
    increasing = (F.array_sort(idx) == idx) & (F.size(F.array_distinct(idx)) == F.size(idx))
    shaped = text.rlike(_LINE)
    valid = F.coalesce(shaped & ~F.exists(idx, lambda i: i.isNull()) & in_range & increasing, F.lit(False))
    parsed = lines.withColumn("_valid", valid)
    return parsed.select(
        "*",
        F.when(valid, label_text.try_cast("double")).alias("label"),
        F.lit(num_features).cast("int").alias("size"),
        F.when(valid, F.transform(idx, lambda i: i - 1)).alias("indices"),
        F.when(valid, vals).alias("values"),
    )


def dense_array(indices: Column | str, values: Column | str, size: int) -> Column:
    """A ``size``-long array<double> with ``values`` at ``indices`` and 0 elsewhere.

    Apply it to stored arrays: inside the lambda every reference to
    ``indices`` and ``values`` is evaluated again.
    """
    idx = F.col(indices) if isinstance(indices, str) else indices
    vals = F.col(values) if isinstance(values, str) else values
    def at(i: Column) -> Column:
        pos = F.array_position(idx, i).cast("int")
        return F.coalesce(F.when(pos > 0, F.element_at(vals, pos)), F.lit(0.0))

    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)), at)


def with_dense_features(parsed: DataFrame, size: int, out: str = "features") -> DataFrame:
    """Adds a dense vector column built from ``indices`` and ``values``."""
    return parsed.withColumn(out, array_to_vector(dense_array("indices", "values", size)))


def vector_element(vec: Column | str, i: int) -> Column:
    """Element ``i`` of a vector column."""
    return vector_to_array(F.col(vec) if isinstance(vec, str) else vec)[i]
