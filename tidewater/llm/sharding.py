"""Shards of nearly equal size, cut from one order of the documents, copies kept together.

Documents with equal texts form a group, which no cut may part. The groups are put
into one order, and the shards are consecutive stretches of it. The largest shard
shall be as small as possible: the least capacity is found by binary search, where
each try fills shard after shard as far as the capacity goes.

The sizes stay on the cluster. The search sees sums of runs of groups; runs in which
a cut may fall are then split and summed again, until the cuts are known to the
group. The driver so holds a number of sums that depends on the shards only.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import numbered, stored

#: Runs that the search looks at: this many at least, and so many for each pair of shards.
LEAST_RUNS = 1 << 16
RUNS_PER_PAIR = 32
#: Groups for each shard that are dealt out one by one to even the shards out.
DEALT = 64
JOB = "sharding"


def fill(sums: np.ndarray, capacity: int, shards: int) -> np.ndarray:
    """Ends of the shards (places in ``sums``, sizes added up from 0) when each is filled to ``capacity``."""
    ends = np.zeros(shards + 1, np.int64)
    for i in range(shards):
        ends[i + 1] = np.searchsorted(sums, sums[ends[i]] + capacity, "right") - 1
    return ends[1:]


def least_capacity(sizes: np.ndarray, shards: int) -> int:
    """The smallest capacity at which consecutive sizes fit into ``shards`` shards."""
    sums = np.concatenate(([0], np.cumsum(sizes)))
    low = max(int(sizes.max(initial=0)), -(-int(sums[-1]) // shards))
    high = low + int(sizes.max(initial=0))
    while low < high:
        middle = (low + high) // 2
        if fill(sums, middle, shards)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return low


def _open_runs(begins: np.ndarray, sizes: np.ndarray, largest: int, shards: int) -> np.ndarray:
    """Which runs of several groups may hold a cut, whatever the least capacity turns out to be.

    It lies between an even split and what whole runs allow. The first cuts
    no earlier than whole runs filled to the lower bound, the second no later
    than groups of any size filled to the upper one; both hold for all later cuts too.
    """
    sums = np.concatenate(([0], np.cumsum(sizes)))
    low, high = max(largest, -(-int(sums[-1]) // shards)), least_capacity(sizes, shards)
    first = fill(sums, low, shards)
    last = np.searchsorted(sums, np.minimum(np.arange(1, shards + 1) * high, sums[-1]), "left")
    marks = np.zeros(len(sizes) + 1, np.int64)
    np.add.at(marks, np.minimum(first, len(sizes)), 1)
    np.add.at(marks, np.maximum(last, first), -1)
    return (np.cumsum(marks)[:-1] > 0) & (np.diff(begins) > 1)


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """The places at which shards end, for ``groups`` with ``place`` (0, 1, 2...) and ``size``.

    No split of the places into ``shards`` stretches has a smaller largest one.
    """
    n, largest = groups.agg(F.count("*"), F.max("size")).first()
    if not n:
        return [0] * shards
    runs = max(LEAST_RUNS, RUNS_PER_PAIR * shards**2)
    begins, sizes, unknown, bits = np.array([0, n]), np.array([0]), np.array([True]), n.bit_length()
    while unknown.any():
        # Runs are 2 to the power ``bits`` places long; those that may hold a cut are split.
        wanted = groups
        if len(sizes) > 1:
            numbers = [(int(begin) >> bits,) for begin in begins[:-1][unknown]]
            wanted = groups.join(F.broadcast(groups.sparkSession.createDataFrame(numbers, "run long")), F.shiftright("place", bits) == F.col("run")).drop("run")
        open_places = int(np.diff(begins)[unknown].sum())
        bits = min(bits - 1, (-(-open_places // runs) - 1).bit_length())
        found = wanted.groupBy(F.shiftright("place", bits).alias("run")).agg(F.sum("size").alias("size")).collect()
        begins = np.concatenate((begins[:-1][~unknown], [row["run"] << bits for row in found]))
        order = np.argsort(begins)
        sizes = np.concatenate((sizes[~unknown], [row["size"] for row in found]))[order]
        begins = np.append(begins[order], n)
        unknown = _open_runs(begins, sizes, largest, shards)
    ends = fill(np.concatenate(([0], np.cumsum(sizes))), least_capacity(sizes, shards), shards)
    return begins[ends].tolist()


def deal(sizes: list[int], rest: int, hands: int) -> tuple[list[int], list[float]]:
    """Deal the largest groups out, each to the hand that has least.

    ``sizes`` fall. Returns each one's hand, and for the groups still to come, which
    sum up to ``rest``, where each hand's share of them ends so that all become equal.
    """
    heap, own = [(0, hand) for hand in range(hands)], []
    for size in sizes:
        load, hand = heap[0]
        own.append(hand)
        heapq.heapreplace(heap, (load + size, hand))
    # The level to which the rest fills the hands; a hand above it gets none.
    loads, level = sorted(load for load, _ in heap), 0.0
    for n, load in enumerate(accumulate(loads), 1):
        level = (load + rest) / n
        if n == hands or level <= loads[n]:
            break
    lacks = [max(level - load, 0.0) for load, _ in sorted(heap, key=lambda held: held[1])]
    return own, [end / (sum(lacks) or 1) for end in accumulate(lacks)]


def _placed(groups: DataFrame, shards: int) -> DataFrame:
    """``groups`` with their ``shard``."""
    ranked = numbered(groups, [F.desc("size"), F.col("a"), F.col("b")], "rank", JOB)
    total = ranked.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    largest = [row["size"] for row in ranked.where(F.col("rank") < DEALT * shards).select("size", "rank").orderBy("rank").collect()]
    # A group larger than an even share of what is left fills a shard alone.
    alone = 0
    while alone < min(shards - 1, len(largest)) and largest[alone] * (shards - alone) > total:
        total -= largest[alone]
        alone += 1
    own, ends = deal(largest[alone:], total - sum(largest[alone:]), shards - alone)
    dealt = groups.sparkSession.createDataFrame(list(enumerate(own, alone)), "rank long, dealt int")
    # Multiples of the golden ratio spread small groups over the hands, whatever their shares.
    spread = F.col("rank") * ((5**0.5 - 1) / 2) % 1
    hand = F.coalesce("dealt", F.size(F.filter(F.lit(ends[:-1]), lambda end: end <= spread)))
    # The hands lie one after the other, with their largest groups in the middle, so that cuts fall among small ones.
    others = ranked.where(F.col("rank") >= alone).join(F.broadcast(dealt), "rank", "left")
    order = [hand, F.when(F.col("rank") % 2 == 0, F.col("rank")).otherwise(-F.col("rank"))]
    others = stored(numbered(others, order, "place", JOB), JOB, "places")
    cuts = minimax_cuts(others, shards - alone)
    shard = alone + F.size(F.filter(F.lit(cuts), lambda end: end <= F.col("place")))
    single = ranked.where(F.col("rank") < alone).select("a", "b", F.col("rank").cast("int").alias("shard"))
    return stored(others.select("a", "b", shard.cast("int").alias("shard")).union(single), JOB, "shards")


def even_shards(
    docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", overhead: int = 16, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """``key`` and the columns ``keep`` of ``docs`` with ``size``, ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0).

    The shards' sizes are as equal as groups of equal texts allow. A document's size is
    the bytes of its text in UTF-8 and ``overhead``; null and empty texts are alike.
    Rows that repeat a key, and null keys, are documents of their own; slots follow
    the key. Texts and other columns travel only if they are in ``keep``, which may
    hold none named like a new one. An empty table stays empty. The driver keeps 32 sums for each pair of
    shards: split into thousands of shards in two steps.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    size = (F.octet_length(whole) + overhead).cast("long")
    rows = docs.select(F.struct(key, *keep).alias("own"), size.alias("size"), F.xxhash64(whole).alias("a"), F.xxhash64(F.lit(1), whole).alias("b"))
    rows = stored(rows, JOB, "rows")
    groups = _placed(rows.groupBy("a", "b").agg(F.sum("size").alias("size")), shards)
    placed = rows.join(groups, ["a", "b"])
    found = stored(numbered(placed, [F.col("shard"), F.col("own")[key], F.col("a"), F.col("b")], "number", JOB), JOB, "slots")
    first = found.groupBy("shard").agg(F.min("number").alias("first"))
    return found.join(F.broadcast(first), "shard").select("own.*", "size", "shard", (F.col("number") - F.col("first")).alias("slot"))
