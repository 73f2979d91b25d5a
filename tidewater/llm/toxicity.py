"""Toxicity by a chain of linear classifiers, one category after another.

The model of a category sees a document's telling words and the chances that the
chain gave the categories before it. While the chain is fitted, those chances come
from models that did not see the document (out-of-fold), as they will when it
meets new documents. Each model is a ridge regression whose normal equations are
summed over partitions, by fold, so one pass over the training rows gives the
models of all folds.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm import words
from tidewater.llm.common import stored
from tidewater.llm.sums import slots, summed

#: Words that name a category; a toxic document with one of them is labelled with it.
CATEGORIES = {
    "insult": ("idiot", "moron", "loser", "clown", "scum", "stupid"),
    "contempt": ("pathetic", "worthless", "disgusting", "trash"),
}
#: Labelled documents that the chain is fitted on, at most; chosen by hash.
TRAINING_ROWS = 20_000
#: 2 to this power slots hold the counts of hashed words and word beginnings.
SLOT_BITS = 22
N_WORDS = 400
FOLDS = 3
RIDGE = 1.0
_STEM = 4


def _slots(chunk: words.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Text number and slot of every word and of every longer word's first bytes."""
    found = words.words(chunk, words.PLAIN)
    text = np.repeat(np.arange(len(chunk.offsets) - 1), np.diff(found.bounds))
    ends = np.append(found.starts[1:], len(chunk.data))
    long_enough = np.flatnonzero(ends - found.starts > _STEM)
    stems = np.zeros(len(long_enough), np.uint64)
    for k in range(_STEM):
        stems = words.mix(stems + words.PLAIN[chunk.data[found.starts[long_enough] + k]] + np.uint64(k + 1))
    every = np.concatenate([found.hashes, stems])
    return np.concatenate([text, text[long_enough]]), slots(every, SLOT_BITS).astype(np.int64)


def _present(texts: pa.Array, place: np.ndarray) -> np.ndarray:
    """Which telling words each text has; the last two columns are "any" and a constant."""
    out = np.zeros((len(texts), N_WORDS + 2))
    for chunk in words.chunks(texts):
        text, slot = _slots(chunk)
        column = place[slot]
        some = column >= 0
        out[text[some] + chunk.first, column[some]] = 1
    out[:, -2] = out[:, :-2].any(axis=1)
    out[:, -1] = 1
    return out


def _telling_slots(training: DataFrame) -> np.ndarray:
    """For every slot its feature number, or -1: slots that toxic documents fill far more often."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((2, 1 << SLOT_BITS), np.uint32)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False) > 0.5
            for chunk in words.chunks(batch.column("text")):
                text, slot = _slots(chunk)
                once = np.unique(text << SLOT_BITS | slot)
                own = toxic[(once >> SLOT_BITS) + chunk.first].astype(np.int64)
                np.add.at(counts, (own, once & ((1 << SLOT_BITS) - 1)), np.uint32(1))
        return counts.ravel()

    clean, toxic = summed(training.select("text", "toxic"), count, 2 << SLOT_BITS).reshape(2, -1)
    share = (toxic + 0.1) / max(toxic.max(), 1) / ((clean + 1) / max(clean.max(), 1))
    # Frequent among toxic documents, and at least ten times as frequent as among others.
    weight = np.where((toxic >= 3) & (share >= 10), toxic * np.log(share), 0)
    best = np.argsort(-weight, kind="stable")[:N_WORDS]
    best = best[weight[best] > 0]
    place = np.full(1 << SLOT_BITS, -1, np.int16)
    place[best] = np.arange(len(best))
    return place


class Chain(NamedTuple):
    """Fitted chain: feature number by slot, and each category's weights, in order."""

    place: np.ndarray
    weights: tuple[np.ndarray, ...]

    def chances(self, texts: pa.Array) -> np.ndarray:
        """One column for each category, in the chain's order."""
        rows = _present(texts, self.place)
        found = np.empty((len(rows), 0))
        for weights in self.weights:
            own = np.clip(np.column_stack([rows, found]) @ weights, 0, 1)
            found = np.column_stack([found, own])
        return found


def fit(training: DataFrame, categories: tuple[str, ...]) -> Chain:
    """Fit the chain on ``text``, ``fold`` (0 to ``FOLDS`` - 1), ``toxic`` and a 0/1 column for each category."""
    place = _telling_slots(training)
    full: list[np.ndarray] = []
    by_fold: list[np.ndarray] = []
    for number, category in enumerate(categories):
        width = N_WORDS + 2 + number
        before = tuple(by_fold)

        def equations(batches: Iterator[pa.RecordBatch], width=width, category=category, before=before) -> np.ndarray:
            sums = np.zeros((FOLDS, width, width + 1))
            for batch in batches:
                rows = _present(batch.column("text"), place)
                fold = batch.column("fold").to_numpy(zero_copy_only=False)
                for weights in before:
                    # Each row's own fold had no part in these weights.
                    chance = np.clip(np.einsum("ij,ij->i", rows, weights[fold]), 0, 1)
                    rows = np.column_stack([rows, chance])
                label = batch.column(category).to_numpy(zero_copy_only=False)
                for k in range(FOLDS):
                    own = fold == k
                    sums[k] += rows[own].T @ np.column_stack([rows[own], label[own]])
            return sums.ravel()

        columns = list(dict.fromkeys(["text", "fold", category]))
        sums = summed(training.select(*columns), equations, FOLDS * width * (width + 1)).reshape(FOLDS, width, -1)
        solve = lambda a: np.linalg.solve(a[:, :-1] + RIDGE * np.eye(len(a)), a[:, -1])
        full.append(solve(sums.sum(0)))
        by_fold.append(np.stack([solve(sums.sum(0) - sums[k]) for k in range(FOLDS)]))
    return Chain(place, tuple(full))


def training_rows(
    docs: DataFrame, labels: DataFrame, categories: Mapping[str, tuple[str, ...]], key: str, text: str, label: str, most: int
) -> DataFrame:
    """Texts of at most ``most`` labelled documents with their fold and categories."""
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).cast("double").alias("toxic"))
    known = known.orderBy(F.xxhash64(key), key).limit(most).withColumnRenamed(key, "known_key")
    # At most ``most`` narrow rows, so the texts needn't be shuffled to meet them.
    own = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(known), F.col("key") == F.col("known_key"))
    for category, seeds in categories.items():
        named = F.lower("text").rlike(rf"\b({'|'.join(seeds)})\b")
        own = own.withColumn(category, F.when(named, F.col("toxic")).otherwise(0.0))
    fold = F.pmod(F.xxhash64("key", F.lit("fold")), F.lit(FOLDS)).cast("int")
    return own.withColumn("fold", fold).drop("key", "known_key")


def toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    categories: Mapping[str, tuple[str, ...]] = CATEGORIES,
    least: float = 0.4,
    most: int = TRAINING_ROWS,
) -> DataFrame:
    """Chance of every category, and of toxicity at all, for every document.

    Returns the key, one column for each category, ``toxic`` (the chain's last
    link) and ``is_toxic`` (1 from ``least`` up), one row per input row. Whole texts
    are read. Null and empty texts have no telling word. Without labels all
    chances are 0. Other columns aren't read. An empty table gives an empty result.
    """
    training = stored(training_rows(docs, labels, categories, key, text, label, most), "toxicity", "training")
    order = (*categories, "toxic")
    chain = fit(training, order)

    @F.arrow_udf("array<double>")
    def chances(texts: pa.Array) -> pa.Array:
        found = chain.chances(texts)
        bounds = np.arange(0, found.size + 1, len(order), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.ravel()))

    scored = docs.select(F.col(key).alias("key"), chances(text).alias("found"))
    columns = [F.col("found")[i].alias(name) for i, name in enumerate(order)]
    return scored.select(F.col("key").alias(key), *columns, (F.col("found")[len(order) - 1] >= least).cast("int").alias("is_toxic"))
