"""Document quality from text statistics: random Fourier features, ridge regression, isotonic scores.

Every document is reduced to a few statistics of its whole text. Random cosine
features of them approximate a Gaussian kernel, so a linear fit is a kernel fit.
Its normal equations are sums over documents: each partition adds up its own,
and the sums, whose size depends only on the number of features, are solved once.
An isotonic curve, fitted on labelled documents that the regression didn't see,
turns the fitted value into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm import words
from tidewater.llm.common import stored
from tidewater.llm.sums import summed

#: Kinds of bytes that are counted in a text, each by its members.
_KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    b"#*$%&|<>=_~^@\\{}[]/+",
    b".,;:",
    b"!?",
    b"\n",
    bytes(range(128, 256)),
)
N_STATISTICS = len(_KINDS) + 5
N_FEATURES = 256
#: Width of the Gaussian kernel, in standard deviations of the statistics.
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
_BINS = 2000


def statistics(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of ``N_STATISTICS`` numbers for each text; null counts as empty."""
    kind = np.full(256, len(_KINDS), np.int64)
    for i, members in enumerate(_KINDS):
        kind[np.frombuffer(members, np.uint8)] = i
    width, out = len(_KINDS) + 1, []
    for chunk in words.chunks(texts):
        n = len(chunk.offsets) - 1
        sizes = np.diff(chunk.offsets)
        cells = np.repeat(np.arange(n) * width, sizes) + kind[chunk.data]
        counts = np.bincount(cells, minlength=n * width).reshape(n, width)[:, :-1]
        found = words.words(chunk)
        total = np.diff(found.bounds)
        runs = np.concatenate(([False], found.hashes[1:] == found.hashes[:-1]))
        runs = np.diff(np.concatenate(([0], np.cumsum(runs)))[found.bounds])
        distinct = np.array([len(np.unique(found.hashes[a:b])) for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)])
        some = np.maximum(total, 1)
        more = [np.log1p(total), sizes / some, np.log1p(distinct), distinct / some, runs / some]
        out.append(np.column_stack([np.sqrt(counts / np.maximum(sizes, 1)[:, None]), *more]))
    return np.concatenate(out) if out else np.empty((0, N_STATISTICS))


class QualityModel(NamedTuple):
    """A fitted scorer; small, whatever it was fitted on."""

    centre: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    values: np.ndarray
    chances: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random cosine features and a constant."""
        near = np.clip((stats - self.centre) / self.scale, -8, 8)
        waves = np.cos(near @ self.waves + self.phases) * np.sqrt(2 / N_FEATURES)
        return np.column_stack([waves, np.ones(len(stats))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of statistics."""
        return np.interp(self.features(stats) @ self.weights, self.values, self.chances)


def _isotonic(values: np.ndarray, ones: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing shares of ones by value, pooled over adjacent violators; one point a pool."""
    pools: list[list[float]] = []
    for value, one, n in zip(values, ones, total, strict=True):
        pools.append([value * n, one, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    sums = np.array(pools)
    # One half of a case of either label keeps the chances off 0 and 1.
    return sums[:, 0] / sums[:, 2], (sums[:, 1] + 0.5) / (sums[:, 2] + 1)


def _stats(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch.column("stats").flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(-1, N_STATISTICS)


def fit(fitting: DataFrame, calibration: DataFrame, seed: int = 17) -> QualityModel:
    """Fit on ``stats`` (array of doubles) and ``label`` (0 to 1) of all rows of the two tables.

    Without any label every score is 1, so that a filter keeps all; with labels
    in only one table, that table serves both ends.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((3, N_STATISTICS))
        for batch in batches:
            stats = _stats(batch)
            sums += np.stack([np.full(N_STATISTICS, len(stats)), stats.sum(0), (stats**2).sum(0)])
        return sums.ravel()

    columns = ("stats", "label")
    fitting, calibration = fitting.select(*columns), calibration.select(*columns)
    count, first, second = summed(fitting, moments, 3 * N_STATISTICS).reshape(3, -1)
    if not count[0]:
        if calibration.isEmpty():
            none = np.zeros(N_STATISTICS)
            flat = np.zeros((N_STATISTICS, N_FEATURES))
            return QualityModel(none, none + 1, flat, flat[0], np.zeros(N_FEATURES + 1), np.zeros(1), np.ones(1))
        return fit(calibration, calibration, seed)
    if calibration.isEmpty():
        calibration = fitting
    centre = first / count
    scale = np.sqrt(np.maximum(second / count - centre**2, 0)) + 1e-6
    random = np.random.default_rng(seed)
    waves = random.normal(size=(N_STATISTICS, N_FEATURES)) / KERNEL_WIDTH
    phases = random.uniform(0, 2 * np.pi, N_FEATURES)
    model = QualityModel(centre, scale, waves, phases, np.zeros(N_FEATURES + 1), np.zeros(1), np.ones(1))

    def equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((N_FEATURES + 1, N_FEATURES + 2))
        for batch in batches:
            rows = model.features(_stats(batch))
            sums += rows.T @ np.column_stack([rows, batch.column("label").to_numpy(zero_copy_only=False)])
        return sums.ravel()

    sums = summed(fitting, equations, (N_FEATURES + 1) * (N_FEATURES + 2)).reshape(N_FEATURES + 1, -1)
    ridge = RIDGE * count[0] / N_FEATURES * np.eye(N_FEATURES + 1)
    model = model._replace(weights=np.linalg.solve(sums[:, :-1] + ridge, sums[:, -1]))

    def curve(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((2, _BINS))
        for batch in batches:
            value = model.features(_stats(batch)) @ model.weights
            bins = np.clip((value + 0.5) * (_BINS / 2), 0, _BINS - 1).astype(np.int64)
            label = batch.column("label").to_numpy(zero_copy_only=False)
            sums += np.stack([np.bincount(bins, minlength=_BINS), np.bincount(bins, label, minlength=_BINS)])
        return sums.ravel()

    total, ones = summed(calibration, curve, 2 * _BINS).reshape(2, -1)
    full = total > 0
    middle = (np.arange(_BINS) + 0.5) * (2 / _BINS) - 0.5
    values, chances = _isotonic(middle[full], ones[full], total[full])
    return model._replace(values=values, chances=chances)


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``stats`` of every row; reads the whole texts once and moves no text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = statistics(batch.column(1))
            bounds = pa.array(np.arange(0, stats.size + 1, N_STATISTICS, dtype=np.int32))
            lists = pa.ListArray.from_arrays(bounds, pa.array(stats.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], [key, "stats"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(measure, f"`{key}` {kind}, stats array<double>")


def fold(key: str) -> Column:
    """0 to 4, fixed for a key; fold 0 is held out from all fitting."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 5


def fit_labelled(stats: DataFrame, labels: DataFrame, label: str, key: str = "doc_id") -> QualityModel:
    """Fit on folds 2 to 4 of the labelled documents and calibrate on fold 1.

    Null labels and keys are left out; of repeated labels of a key the mean counts.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.avg(label).alias("label"))
    rows = stats.join(known, key).withColumn("fold", fold(key))
    rows = stored(rows.where("fold > 0").select("stats", "label", "fold"), "quality", "labelled")
    return fit(rows.where("fold > 1"), rows.where("fold = 1"))


def quality_scores(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", least: float = 0.3) -> DataFrame:
    """Score every document: the key, ``held_out``, ``score`` and ``predicted`` (1 from ``least`` up).

    One row per input row, in the docs' own key; repeated keys stay repeated. A
    null or empty text has the statistics of an empty text and is scored like
    any other. Only the text counts; other columns aren't read. An empty table
    gives an empty result.
    """
    stats = stored(text_statistics(docs, key, text), "quality", "statistics")
    model = fit_labelled(stats, labels, label, key)

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        flat = rows.flatten().to_numpy(zero_copy_only=False)
        return pa.array(model.score(flat.reshape(-1, N_STATISTICS)))

    scored = stats.select(key, (fold(key) == 0).alias("held_out"), score("stats").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all their columns unchanged."""
    stats = stored(text_statistics(docs, key, text), "quality", "statistics")
    model = fit_labelled(stats, labels, label, key)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(statistics(texts)))

    return docs.where(score(text) >= least)
