"""Removal of passages that occur before, by overlapping windows of three lines or sentences.

Every text is cut into pieces: lines, and in them sentences. Windows of consecutive
pieces are hashed, windows that occur anywhere before are found over the whole
table, and the pieces that such repeats cover go.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm import words
from tidewater.llm.common import free_name, stored
from tidewater.llm.sums import asked_for

WINDOW = 3
#: Fewer pieces make a window if they have more words than this.
LONG_PASSAGE = 50
#: 2 to this power bits tell which windows repeat, and which documents hold repeats.
FILTER_BITS = 22

_EXACT = words.byte_values(words.SPACE, lower=False)
_STOPS, _CLOSING = (np.isin(np.arange(256), list(chars)) for chars in (b".!?", b"\"')]"))
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: What a window is: the first of its kind, a repeat within its own text, a repeat of an earlier text.
FIRST, OWN, OTHER = 0, 1, 2


class Pieces(NamedTuple):
    """Pieces of a chunk of texts: first byte, number of line and of words, hashes; where each text's begin."""

    starts: np.ndarray
    lines: np.ndarray
    n_words: np.ndarray
    hashes: tuple[np.ndarray, np.ndarray]
    bounds: np.ndarray


def pieces(chunk: words.Chunk) -> Pieces:
    """Cut texts at line breaks and sentence ends; white space belongs to the piece before it."""
    found = words.words(chunk, _EXACT)
    n = len(found.hashes)
    if not n:
        none = np.empty(0, np.int64)
        return Pieces(none, none, none, (found.hashes, found.hashes), np.zeros(len(chunk.offsets), np.int64))
    spaces = np.flatnonzero(_EXACT[chunk.data] == 0)
    ends = np.append(found.starts[1:], len(chunk.data))
    # A word ends where the first white space after its start is, or the next word (of the next text) begins.
    after = np.append(spaces, len(chunk.data))[np.searchsorted(spaces, found.starts)]
    last = np.minimum(after, ends) - 1
    stops = _STOPS[chunk.data[last]] | (_CLOSING[chunk.data[last]] & _STOPS[chunk.data[last - 1]] & (last > found.starts))
    lines = np.searchsorted(np.flatnonzero(chunk.data == ord("\n")), found.starts)
    begins = np.ones(n, bool)
    begins[1:] = stops[:-1] | (lines[1:] != lines[:-1])
    begins[found.bounds[:-1][np.diff(found.bounds) > 0]] = True
    first = np.flatnonzero(begins)
    n_words = np.diff(first, append=n)
    place = (np.arange(n) - np.repeat(first, n_words)).astype(np.uint64) * _STEP
    mixed = words.mix(found.hashes + place)
    hashes = np.add.reduceat(mixed, first), np.add.reduceat(words.mix(mixed ^ _STEP), first)
    return Pieces(found.starts[first], lines[first], n_words, hashes, np.searchsorted(first, found.bounds))


def windows(own: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First piece, size in pieces and 128-bit hash of every window.

    From each piece on, a window is the shortest run that has ``WINDOW`` pieces or
    more than ``LONG_PASSAGE`` words; a text of fewer pieces is a window as a whole.
    """
    n = len(own.starts)
    counts = np.diff(own.bounds)
    left = np.repeat(own.bounds[1:], counts) - np.arange(n)
    sizes, held = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for k in range(WINDOW):
        follows = left > k
        held[: n - k][follows[: n - k]] += own.n_words[k:][follows[: n - k]]
        sizes[follows & (sizes == 0) & ((held > LONG_PASSAGE) | (k == WINDOW - 1))] = k + 1
    whole = own.bounds[:-1][(counts > 0) & (counts < WINDOW)]
    sizes[whole] = np.where(sizes[whole] == 0, left[whole], sizes[whole])
    first = np.flatnonzero(sizes)
    sizes = sizes[first]
    out = []
    for hashes in own.hashes:
        total = sizes.astype(np.uint64)
        for k in range(WINDOW):
            some = sizes > k
            total[some] += words.mix(hashes[first[some] + k] + np.uint64(k + 1) * _STEP)
        out.append(words.mix(total).view(np.int64))
    return first, sizes, *out


def _all_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in words.chunks(batch.column(2)):
            own = pieces(chunk)
            first, sizes, a, b = windows(own)
            rows = np.searchsorted(own.bounds, first, "right") - 1
            take = pa.array(rows + chunk.first)
            numbers = [pa.array((first - own.bounds[rows]).astype(np.int32)), pa.array(sizes.astype(np.int32)), pa.array(a), pa.array(b)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(take), batch.column(1).take(take), *numbers], ["key", "text_hash", "place", "size", "a", "b"])


def repeated_windows(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Windows that occur more than once, by document.

    Occurrences are ordered by key, text hash and place. Returns ``key``,
    ``text_hash`` and the array ``places``: ``place`` of a window's first piece, its
    ``size`` in pieces, and whether it is the ``FIRST`` of its kind or repeats
    one of its ``OWN`` text or of an ``OTHER``. Documents without repeats are left out.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    found = stored(rows.mapInArrow(_all_windows, f"key {kind}, text_hash long, place int, size int, a long, b long"), "line_dedup", "windows")
    first = found.groupBy("a", "b").agg(F.min(F.struct("key", "text_hash", "place")).alias("first"), F.count("*").alias("n"))
    # Stored, so that Spark can split a window with very many places among tasks.
    first = stored(first.where("n > 1").drop("n"), "line_dedup", "first")
    repeated = found.where(asked_for(first.select("a"), FILTER_BITS)("a")).join(first, ["a", "b"])
    same_text = F.struct("key", "text_hash").eqNullSafe(F.struct("first.key", "first.text_hash"))
    what = F.when(~same_text, OTHER).when(F.col("place") == F.col("first.place"), FIRST).otherwise(OWN)
    places = repeated.groupBy("key", "text_hash").agg(F.collect_set(F.struct("place", "size", what.alias("what"))).alias("places"))
    return places.where(F.exists("places", lambda p: p.what != FIRST))


def _without(data: np.ndarray, starts: np.ndarray, lines: np.ndarray, places: list[dict]) -> tuple[str, int]:
    """A text without its repeats, and how many lines went whole."""
    covered = np.zeros((3, len(starts)), bool)
    for p in places:
        covered[p["what"], p["place"] : p["place"] + p["size"]] = True
    gone = covered[OTHER] | (covered[OWN] & ~covered[FIRST])
    kept = np.flatnonzero(~gone)
    lost = len(np.unique(lines)) - len(np.unique(lines[kept]))
    # White space before the first piece belongs to it.
    ends = np.append(starts[1:], len(data))
    begins = np.append(0, starts[1:])
    out = []
    for i, piece in enumerate(kept):
        own = data[begins[piece] : ends[piece]].tobytes()
        following = kept[i + 1] if i + 1 < len(kept) else None
        if following == piece + 1 or piece == len(starts) - 1:
            out.append(own)
            continue
        own = own[: own.rfind(b"\n")] if lines[piece + 1] != lines[piece] else own.rstrip(words.SPACE)
        out.append(own if following is None else own + (b" " if lines[following] == lines[piece] else b"\n"))
    return b"".join(out).decode(), lost


@F.arrow_udf(StructType().add("text", "string").add("lost", "integer"))
def _left(texts: pa.Array, places: pa.Array) -> pa.Array:
    """What is left of each text."""
    left, lost = [], []
    for chunk in words.chunks(texts):
        own = pieces(chunk)
        for i, (begin, end) in enumerate(zip(own.bounds[:-1], own.bounds[1:], strict=True)):
            at, until = chunk.offsets[i : i + 2]
            text, n = _without(chunk.data[at:until], own.starts[begin:end] - at, own.lines[begin:end], places[chunk.first + i].as_py())
            left.append(text)
            lost.append(n)
    return pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(lost, pa.int32())], ["text", "lost"])


# Else a filter on the result would work every text out a second time.
_left = _left.asNondeterministic()


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", removed: str | None = None) -> DataFrame:
    """``docs`` without the passages that occurred before.

    A window is three consecutive pieces, or fewer if they have over ``LONG_PASSAGE``
    words or are the whole text. Pieces are the sentences of every line; blank lines
    and the amount of white space don't count. Of equal windows anywhere in the
    table the first (by key, then place) stays, and the pieces that later ones cover
    go; where a window repeats within its text and overlaps itself, what its first place
    covers stays. All rows and columns stay; a text may become empty. With
    ``removed``, a column of that name tells how many lines went whole. Null and
    blank texts stay. Rows that repeat both key and text are treated alike, as
    one document. An empty table stays empty.
    """
    own_key, own_hash, places, left = (free_name(docs, name) for name in ("key_of_places", "hash_of_places", "places", "left"))
    found = stored(repeated_windows(docs, key, text), "line_dedup", "places").toDF(own_key, own_hash, places)
    # Texts without repeats needn't be shuffled to meet their places.
    maybe = asked_for(found.select(own_hash), FILTER_BITS)(F.xxhash64(text))
    match = docs[key].eqNullSafe(found[own_key]) & (F.xxhash64(docs[text]) == found[own_hash])
    joined = docs.where(maybe).join(found, match, "left").withColumn(left, F.when(F.col(places).isNotNull(), _left(text, F.coalesce(places, F.array()))))
    repeats = F.col(places).isNotNull()
    columns = [F.when(repeats, F.col(left).text).otherwise(F.col(text)).alias(text) if name == text else F.col(name) for name in docs.columns]
    unchanged = docs.where(~maybe)
    if removed:
        columns.append(F.coalesce(F.col(left).lost, F.lit(0)).alias(removed))
        unchanged = unchanged.withColumn(removed, F.lit(0))
    return joined.select(columns).union(unchanged)
