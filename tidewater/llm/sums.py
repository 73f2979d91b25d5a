"""Sum one fixed-size array per partition over a whole DataFrame, without a hot reducer."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK = 1 << 16
_CODEC = "zstd"
_SCHEMA = "block long, kind string, sums binary"


def _packed(block: int, values: np.ndarray) -> pa.RecordBatch:
    data = pa.compress(values.tobytes(), _CODEC, asbytes=True)
    columns = [pa.array([block], pa.int64()), pa.array([values.dtype.str]), pa.array([data], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["block", "kind", "sums"])


def _unpacked(kind: str, data: bytes, size: int) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(data, width * size, _CODEC, asbytes=True), kind)


def summed(
    rows: DataFrame,
    partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    finish: Callable[[np.ndarray], np.ndarray] = lambda sums: sums,
) -> np.ndarray:
    """Add up the flat array of ``size`` numbers that ``partial`` makes of each partition.

    The arrays are cut into blocks; every block is added up in one task, and
    ``finish`` is applied to it there. Only the result, whose size doesn't depend
    on the rows, comes back. An empty table gives zeros.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partial(batches)
        for block in range(0, size, _BLOCK):
            own = values[block : block + _BLOCK]
            if own.any():
                yield _packed(block, own)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, kind, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = _unpacked(kind, data, min(_BLOCK, size - block))
                wide = np.float64 if own.dtype.kind == "f" else np.int64
                sums[block] = sums.get(block, 0) + own.astype(wide)
        for block, values in sums.items():
            yield _packed(block, finish(values))

    found = rows.mapInArrow(blocks, _SCHEMA).repartition("block").mapInArrow(total, _SCHEMA).collect()
    out = np.zeros(size, found[0].kind if found else np.float64)
    for block, kind, data in found:
        own = _unpacked(kind, data, min(_BLOCK, size - block))
        out[block : block + len(own)] = own
    return out


def slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The first ``bits`` bits of 64-bit hashes."""
    return hashes.view(np.uint64) >> np.uint64(64 - bits)


def marked(hashes: DataFrame, bits: int) -> np.ndarray:
    """A filter of 2 to the power ``bits`` bits that knows every hash in a one-column table.

    Its size is fixed: a fuller filter only lets more strangers through.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        marks = np.zeros(1 << bits, np.uint8)
        for batch in batches:
            marks[slots(batch.column(0).to_numpy(zero_copy_only=False), bits)] = 1
        return marks

    return np.packbits(summed(hashes, mark, 1 << bits, lambda sums: (sums > 0).astype(np.uint8)) > 0)


def known(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter may know; it never misses one that it does."""
    slot = slots(hashes, int(np.log2(len(marks))) + 3)
    return (marks[slot >> np.uint64(3)] >> (np.uint64(7) - (slot & np.uint64(7))).astype(np.uint8)) & 1 > 0


def asked_for(hashes: DataFrame, bits: int) -> Callable[..., Column]:
    """A test of hashes that all in a one-column table pass, and few others.

    It keeps rows that nobody asks for out of a shuffle.
    """
    marks = marked(hashes, bits)

    @F.arrow_udf("boolean")
    def maybe(own: pa.Array) -> pa.Array:
        return pa.array(known(marks, own.to_numpy(zero_copy_only=False)))

    return maybe
