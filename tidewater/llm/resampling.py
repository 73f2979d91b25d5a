"""Draw the documents that look most like a target text collection, by importance weights.

Word runs of one to three words are counted in hashed buckets, over all documents and
over the target texts. A document's weight is the sum, over its runs, of how much
likelier the target has the run's bucket. With Gumbel noise added, the highest scores
are a draw without replacement in proportion to the weights.

Who is drawn is decided by a threshold: the scores are stored, and exact counts of the
rows above trial thresholds narrow it down, first the score, then the key among the
rows that tie with it. Only drawn rows are then sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import numbered, stored
from tidewater.llm.sums import summed

BUCKETS = 10_000
#: Longest run of words that counts.
LONGEST = 3
#: Weights and scores are whole thousandths.
SCALE = 1000
#: Thresholds that one pass over the scores tries; each pass narrows the range so many times.
TRIALS = 63
JOB = "resampling"

_KEPT = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(128, 256))
#: Lower-cases A-Z and turns every byte that belongs to no word into a space.
_PLAIN = bytes(b if b in _KEPT else ord(" ") for b in bytes(range(256)).lower())
#: Texts are taken in pieces of so many bytes, cut between words.
_PIECE = 1 << 20


def text_buckets(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of a text, its number of words and the buckets of the runs that end in it."""
    data = (text or "").encode().translate(_PLAIN)
    begin, before = 0, []
    while begin < len(data):
        end = data.find(b" ", begin + _PIECE)
        end = len(data) if end < 0 else end
        new = data[begin:end].split()
        begin = end
        # The checksum of a longer run goes on from that of the run without its last word.
        words = before + new
        sums = list(map(zlib.crc32, words))
        hashes = sums[len(before) :]
        follow = [b" " + word for word in words]
        for length in range(1, LONGEST):
            sums = list(map(zlib.crc32, follow[length:], sums))
            hashes += sums[max(len(before) - length, 0) :]
        before = words[1 - LONGEST :]
        yield len(new), np.array(hashes, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame, text: str) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                for _, buckets in text_buckets(value.as_py()):
                    counts += np.bincount(buckets, minlength=BUCKETS)
        return counts

    return summed(texts.select(text), count, BUCKETS).astype(np.int64)


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a run in each bucket adds to a weight: the log ratio of its shares, each bucket counted once more."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = ((t + 1) * all_source / ((s + 1) * all_target) for s, t in zip(source.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios], np.int64)


def _noise(key: Column, seed: int) -> Column:
    """Gumbel noise that depends on seed and key only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(share)))


def weighted(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text", seed: int = 42) -> DataFrame:
    """``key``, ``n_words``, ``n_features`` (word runs), ``weight`` and ``score`` of every document."""
    gain = gains(bucket_counts(docs, text), bucket_counts(target, target_text))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                pieces = [(n, len(buckets), int(gain[buckets].sum())) for n, buckets in text_buckets(value.as_py())]
                rows.append([sum(column) for column in zip(*pieces)] or [0, 0, 0])
            columns = [pa.array(column, pa.int64()) for column in np.array(rows, np.int64).reshape(-1, 3).T]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["key", "n_words", "n_features", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(key, text).mapInArrow(weigh, f"key {kind}, n_words long, n_features long, weight long")
    return rows.withColumn("score", F.col("weight") + _noise(F.col("key"), seed)).withColumnRenamed("key", key)


def _threshold(rows: DataFrame, value: Column, wanted: int) -> int:
    """The smallest whole number that at least ``wanted`` of the rows' values don't exceed."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        step = max((high - low) // (TRIALS + 1), 1)
        trials = list(range(low, high, step))
        counts = rows.agg(*(F.count_if(value <= trial) for trial in trials)).first()
        enough = next((trial for trial, count in zip(trials, counts, strict=True) if count >= wanted), high)
        low, high = max([trial + 1 for trial in trials if trial < enough], default=low), enough
    return low


def drawn(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text", percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Every document with its weight, and its ``rank`` (1, 2, 3...) if it is drawn.

    Returns ``key`` (a whole number), ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank``. Of the documents with ``least_words`` words or more,
    ``percent`` percent are drawn, rounded down: those with the highest scores, of
    equal ones those with the smaller keys, null keys last. Words are runs of ASCII
    letters, digits and other than ASCII characters; A-Z count as a-z. Texts without
    words, null ones too, weigh nothing. Rows that repeat a key are documents of
    their own, of which some may be drawn. An empty table gives an empty result;
    without target texts, runs that are rare in the documents weigh most.
    """
    rows = stored(weighted(docs, target, key, text, target_text, seed), JOB, "scores")
    may = rows.where(F.col("n_words") >= least_words)
    wanted = may.count() * percent // 100
    no_rank = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return rows.select("*", no_rank)
    down, name = -F.col("score"), F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1))
    last = _threshold(may, down, wanted)
    tied = may.where(down == last)
    last_name = _threshold(tied, name, wanted - may.where(down < last).count())
    chosen = (F.col("n_words") >= least_words) & ((down < last) | ((down == last) & (name <= last_name)))
    ranked = numbered(rows.where(chosen), [down, name, F.col("n_words")], "rank", JOB)
    # Rows that repeat the last score and key may be more than are wanted.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") < wanted, F.col("rank") + 1))
    return rows.where(~chosen).select("*", no_rank).union(ranked)
