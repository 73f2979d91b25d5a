"""Find benchmark passages in training documents, also with words replaced.

A spaced seed hashes some words of a run and ignores the others, by a fixed mask,
so a replaced word breaks only the seeds that look at it. Seeds of the documents
meet seeds of the benchmark in a join; where they meet, the two texts are laid
side by side and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm import words
from tidewater.llm.common import free_name, stored
from tidewater.llm.sums import known, marked

#: Words that a seed looks at (1) and ignores (0).
MASKS = ("11101101", "110100111", "1100110101")
#: Words of the shortest mask.
SHORTEST = min(map(len, MASKS))
#: An overlap counts from this many words (or the whole passage, if shorter) ...
LEAST_WORDS = 20
#: ... of which this share is equal, place by place.
LEAST_PERCENT = 80
#: 2 to this power bits tell which seeds the benchmark may have.
FILTER_BITS = 24


def _seeds(found: words.Words, masks: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the first word of every run of its length within a text, and the seed."""
    ends = np.repeat(found.bounds[1:], np.diff(found.bounds))
    for mask in masks:
        number = int(mask, 2)
        runs = max(len(found.hashes) - len(mask) + 1, 0)
        factors = words.mix(np.arange(1, len(mask) + 1, dtype=np.uint64) * np.uint64(2 * number + 1)) | np.uint64(1)
        sums = np.full(runs, number, np.uint64)
        for k, seen in enumerate(mask):
            if seen == "1":
                sums += found.hashes[k : k + runs] * factors[k : k + 1]
        inside = np.flatnonzero(np.arange(runs) + len(mask) <= ends[:runs])
        yield inside, words.mix(sums[inside])


def _benchmark_seeds(passages: DataFrame) -> DataFrame:
    """Seeds of all passages; one that is shorter than every mask has all its words as its seed."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in words.chunks(batch.column(1)):
                found = words.words(chunk, words.PLAIN)
                counts = np.diff(found.bounds)
                text = np.repeat(np.arange(len(counts)), counts)
                short = ["1" * n for n in range(1, SHORTEST)]
                for mask, (place, seed) in zip([*MASKS, *short], _seeds(found, [*MASKS, *short]), strict=True):
                    rows = text[place]
                    if mask in short:
                        some = counts[rows] == len(mask)
                        rows, place, seed = rows[some], place[some], seed[some]
                    ids = batch.column(0).take(pa.array(rows + chunk.first))
                    own = pa.array((place - found.bounds[rows]).astype(np.int64))
                    size = pa.array(np.full(len(rows), len(mask), np.int32))
                    yield pa.RecordBatch.from_arrays([ids, own, size, pa.array(seed.view(np.int64))], ["passage", "at", "size", "seed"])

    return passages.select("passage", "passage_text").mapInArrow(seeds, "passage long, at long, size int, seed long")


def _candidates(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """(row_key, text_hash, passage, shifts) where a document and a passage share seeds."""

    marks = marked(seeds.select("seed"), FILTER_BITS)
    # At most one more mask for each length below the shortest.
    lengths = seeds.where(F.col("size") < SHORTEST).select("size").distinct().collect()
    masks = [*MASKS, *("1" * row["size"] for row in lengths)]

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in words.chunks(batch.column(2)):
                found = words.words(chunk, words.PLAIN)
                for place, seed in _seeds(found, masks):
                    some = np.flatnonzero(known(marks, seed))
                    if not len(some):
                        continue
                    rows = np.searchsorted(found.bounds, place[some], "right") - 1
                    take = pa.array(rows + chunk.first)
                    own = pa.array((place[some] - found.bounds[rows]).astype(np.int64))
                    columns = [batch.column(0).take(take), batch.column(1).take(take), own, pa.array(seed[some].view(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, ["row_key", "text_hash", "place", "seed"])

    kind = docs.schema["row_key"].dataType.simpleString()
    hits = docs.select("row_key", "text_hash", "row_text").mapInArrow(shared, f"row_key {kind}, text_hash long, place long, seed long")
    shift = F.col("place") - F.col("at")
    return hits.join(seeds, "seed").groupBy("row_key", "text_hash", "passage").agg(F.collect_set(shift).alias("shifts"))


def _longest(equal: np.ndarray) -> tuple[int, int]:
    """The longest run, as begin and end, of which ``LEAST_PERCENT`` or more is equal."""
    sums = np.concatenate(([0], np.cumsum(np.where(equal, 100 - LEAST_PERCENT, -LEAST_PERCENT))))
    lows = np.minimum.accumulate(sums)
    begins = np.searchsorted(-lows, -sums, "left")
    lengths = np.arange(len(sums)) - begins
    end = int(lengths.argmax())
    return int(begins[end]), end


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The longest overlap of each document and passage, over all shifts at which they share a seed."""
    names = ["row_key", "text_hash", "passage", "start", "n_words", "n_equal"]
    for batch in batches:
        rows, longest = [], []
        texts, passages = batch.column("row_text"), batch.column("passage_text")
        for i, shifts in enumerate(batch.column("shifts")):
            own, other = (words.words(next(words.chunks(x.slice(i, 1))), words.PLAIN).hashes for x in (texts, passages))
            found = []
            for shift in shifts.as_py():
                first, last = max(0, -shift), min(len(other), len(own) - shift)
                equal = own[first + shift : last + shift] == other[first:last]
                begin, end = _longest(equal)
                if end - begin >= min(LEAST_WORDS, len(other)):
                    found.append((end - begin, int(equal[begin:end].sum()), -(first + begin + shift)))
            if found:
                rows.append(i)
                longest.append(max(found))
        own = batch.select(names[:3]).take(pa.array(rows, pa.int64()))
        n_words, n_equal, back = np.array(longest, np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays([*own.columns, pa.array(-back), pa.array(n_words), pa.array(n_equal)], names)


def _overlaps(docs: DataFrame, benchmark: DataFrame, key: str, text: str, item: str, item_text: str) -> DataFrame:
    rows = docs.select(F.col(key).alias("row_key"), F.xxhash64(text).alias("text_hash"), F.lower(text).alias("row_text"))
    passages = benchmark.select(F.col(item).alias("item"), F.lower(item_text).alias("passage_text")).distinct()
    # Numbered, as items may have no id; stored, so that the numbers stay.
    passages = stored(passages.withColumn("passage", F.monotonically_increasing_id()), "decontamination", "passages")
    seeds = stored(_benchmark_seeds(passages), "decontamination", "seeds")
    found = stored(_candidates(rows, seeds), "decontamination", "candidates").withColumnsRenamed({"row_key": "k", "text_hash": "h"})
    both = rows.join(found, rows.row_key.eqNullSafe(found.k) & (rows.text_hash == found.h)).drop("k", "h")
    both = both.join(passages, "passage").select("row_key", "text_hash", "passage", "shifts", "row_text", "passage_text")
    kind = docs.schema[key].dataType.simpleString()
    schema = f"row_key {kind}, text_hash long, passage long, start long, n_words long, n_equal long"
    # Rows that repeat key and text give equal overlaps.
    return both.mapInArrow(_verify, schema).distinct().join(passages.select("passage", "item"), "passage")


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Documents that hold a benchmark passage, one row for each document and passage.

    Returns the docs' key, the passage's id, ``start`` (word where the longest
    overlap begins in the document), ``n_words`` (its length) and ``n_equal``
    (words of it that are equal). Words are runs of letters, digits and non-ASCII
    characters; case doesn't count. An overlap has ``LEAST_WORDS`` words, or the whole
    passage if that is shorter, at least ``LEAST_PERCENT`` of them equal; of passages
    shorter than every mask all words must be. Null and empty texts overlap with
    nothing. Rows that repeat key and text count once, and so do passages that
    repeat id and text; ids may be null. Empty tables give an empty result.
    """
    found = _overlaps(docs, benchmark, key, text, item, item_text)
    return found.select(F.col("row_key").alias(key), F.col("item").alias(item), "start", "n_words", "n_equal")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns."""
    found = _overlaps(docs, benchmark, key, text, item, item_text).select("row_key", "text_hash").distinct()
    own_key, own_hash = free_name(docs, "row_key"), free_name(docs, "text_hash")
    found = found.toDF(own_key, own_hash)
    match = docs[key].eqNullSafe(found[own_key]) & (F.xxhash64(docs[text]) == found[own_hash])
    return docs.join(found, match, "left_anti")
