"""Hash trees over a dataset: manifest, proofs of single rows, and their check.

The rows of a group are the leaves of one tree, in order of their key; the roots
of all groups are the leaves of one more tree, whose root stands for the dataset.

A tree is kept as an append log. A node is written as soon as its last leaf is,
after all nodes below it (postorder), so whoever writes needs only the open runs.
Writers work side by side: each takes an aligned stretch of 4096 leaves,
whose nodes are one segment of the log. The segments' last nodes are the leaves
of the next, far smaller log, until one segment holds all.

Where a node stands in its segment follows from the sizes of the subtrees before
it, so a proof reads a row's siblings by address and searches nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import free_name, numbered, stored

#: Nodes that one parent holds, as a power of 2.
ARITY_BITS = 4
ARITY = 1 << ARITY_BITS
#: Levels above the leaves of a full segment, which so has 4096 leaves.
HEIGHT = 3
JOB = "merkle"
PROOF = "array<struct<before:string,after:string>>"


def leaf(*columns: str | Column) -> Column:
    """Digest of some values of a row: hexadecimal SHA-256 over each value's length and text.

    A null counts as ``-``, so it differs from an empty text; lengths are in
    bytes of UTF-8, so values can't run into each other.
    """
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


class Shape(NamedTuple):
    """A segment's number of leaves and of levels above them."""

    leaves: int
    height: int

    @classmethod
    def of(cls, leaves: int, whole: bool, height: int = HEIGHT) -> Shape:
        """The shape of a segment; one that holds its tree ``whole`` ends at the root."""
        while whole and height and leaves <= ARITY ** (height - 1):
            height -= 1
        return cls(leaves, height)

    def width(self, level: int) -> int:
        """How many nodes a level has."""
        return -(-self.leaves >> ARITY_BITS * level)

    def finished(self, leaves: int) -> int:
        """How many nodes are complete with the first ``leaves`` leaves: full subtrees of every level."""
        return sum(leaves >> ARITY_BITS * level for level in range(self.height + 1))

    def position(self, level: int, index: int) -> int:
        """Where the log holds a node: after all that was complete before its last leaf, and those below it."""
        end = (index + 1) << ARITY_BITS * level
        if end <= self.leaves:
            return self.finished(end - 1) + level
        # The last node of a level may have too few leaves; such nodes close the log, from below.
        first_open = next(k for k in range(1, level + 1) if self.leaves & ((1 << ARITY_BITS * k) - 1))
        return self.finished(self.leaves) + level - first_open


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def append_all(leaves: Sequence[str], shape: Shape) -> list[str]:
    """The log of one segment: every node's digest in the order in which the nodes are completed."""
    log: list[str] = []
    open_runs: list[list[str]] = [[] for _ in range(shape.height + 1)]

    def add(level: int, digest: str) -> None:
        log.append(digest)
        open_runs[level].append(digest)
        if level < shape.height and len(open_runs[level]) == ARITY:
            close(level)

    def close(level: int) -> None:
        run = "".join(open_runs[level])
        open_runs[level].clear()
        add(level + 1, _digest(run))

    for digest in leaves:
        add(0, digest)
    for level in range(shape.height):
        if open_runs[level]:
            close(level)
    return log


def siblings(log: Sequence[str], shape: Shape, above: Sequence[dict]) -> tuple[list[str], list[str]]:
    """What stands before and after each leaf, and each node above it, in its parent's run.

    Leaf by leaf, and for each from the leaf up; ``above`` has the same for the segment's own root.
    """
    runs = []
    for level in range(shape.height):
        own = [log[shape.position(level, i)] for i in range(shape.width(level))]
        runs.append(["".join(own[i : i + ARITY]) for i in range(0, len(own), ARITY)])
    upper_before, upper_after = ([step[side] for step in above] for side in ("before", "after"))
    before, after = [], []
    for i in range(shape.leaves):
        for level, own in enumerate(runs):
            index = i >> ARITY_BITS * level
            run, cut = own[index >> ARITY_BITS], 64 * (index & (ARITY - 1))
            before.append(run[:cut])
            after.append(run[cut + 64 :])
        before += upper_before
        after += upper_after
    return before, after


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write the segments of rows that come sorted by tree and place, one at a time."""
    names = ["tree", "segment", "whole", "height"]
    own: list[str] = []
    at: tuple | None = None

    def written() -> pa.RecordBatch:
        log = append_all(own, Shape.of(len(own), *at[2:]))
        return pa.RecordBatch.from_arrays([*(pa.array([value]) for value in at), pa.array([log], pa.list_(pa.string()))], [*names, "log"])

    for batch in batches:
        for *key, digest in zip(*(batch.column(name).to_pylist() for name in (*names, "digest")), strict=True):
            if tuple(key) != at:
                if own:
                    yield written()
                own, at = [], tuple(key)
            own.append(digest)
    if own:
        yield written()


def _proofs(rows: pa.Table, segment: pa.Table) -> pa.Table:
    """The siblings of every leaf of a segment, followed by those of the segment's own root."""
    log, subroot, above, *kind = (segment.column(name)[0].as_py() for name in ("log", "subroot", "above", "whole", "height"))
    rows, shape = rows.sort_by("place"), Shape.of(len(rows), *kind)
    before, after = siblings(log, shape, above)
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    ends = [i * (shape.height + len(above)) for i in range(len(rows) + 1)]
    proof = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)
    return pa.table([rows.column("own"), pa.array([subroot] * len(rows), pa.string()), proof], ["own", "subroot", "proof"])


class Tier(NamedTuple):
    """Leaves (``tree``, ``place``, ``digest``, ``own``) and the segments of the log over them."""

    leaves: DataFrame
    segments: DataFrame


class Manifest(NamedTuple):
    """The logs of all groups' trees, the logs of the tree over their roots, and its root."""

    groups: list[Tier]
    top: list[Tier]
    root: str | None


def _grown(leaves: DataFrame, sizes: DataFrame, height: int) -> list[Tier]:
    """The log over ``leaves``, the log over its segments' roots, and so on.

    ``sizes`` has the number of leaves (``n``) of every tree.
    """
    tiers, length = [], ARITY**height
    while True:
        rows = leaves.join(sizes, "tree").withColumn("segment", F.floor(F.col("place") / length)).withColumn("whole", F.col("n") <= length)
        rows = stored(rows.drop("n"), JOB, "leaves")
        dealt = rows.select("tree", "segment", "whole", F.lit(height).cast("long").alias("height"), "place", "digest")
        dealt = dealt.repartition("tree", "segment").sortWithinPartitions("tree", "place")
        segments = stored(dealt.mapInArrow(_segments, "tree long, segment long, whole boolean, height long, log array<string>"), JOB, "log")
        tiers.append(Tier(rows, segments))
        if segments.where("not whole").isEmpty():
            return tiers
        leaves = segments.where("not whole").select("tree", F.col("segment").alias("place"), F.element_at("log", -1).alias("digest"), F.struct("tree", "segment").alias("own"))
        sizes = stored(leaves.groupBy("tree").agg(F.count("*").alias("n")), JOB, "sizes")


def build(leaves: DataFrame, group: str = "source", key: str = "doc_id", digest: str = "leaf", height: int = HEIGHT) -> Manifest:
    """The hash trees over the digests in ``leaves``.

    Leaves stand in order of key, then digest; groups in order of ``group``; nulls
    first, texts by their bytes. Every 16 nodes (the last run may have fewer)
    make a parent, until one node is left. Rows that repeat everything are
    leaves of their own. An empty table has no root. Other columns stay with their
    leaves. One writer takes 16 to the power ``height`` leaves at a time.
    """
    own = leaves.select(F.struct("*").alias("own"))
    order = [F.asc_nulls_first(F.col("own").getField(name)) for name in (group, key, digest)]
    rows = stored(numbered(own, order, "number", JOB), JOB, "numbered")
    # A tree is known by the number of its first leaf, which also orders the trees.
    named = F.col("own").getField(group)
    trees = stored(rows.groupBy(named.alias("named")).agg(F.min("number").alias("tree"), F.count("*").alias("n")), JOB, "trees")
    rows = rows.join(trees, named.eqNullSafe(F.col("named"))).select("tree", (F.col("number") - F.col("tree")).alias("place"), F.col("own").getField(digest).alias("digest"), "own")
    groups = _grown(rows, trees.select("tree", "n"), height)
    roots = _whole(groups).select(F.col("tree").alias("group"), F.element_at("log", -1).alias("subroot"))
    roots = numbered(roots, [F.col("group")], "place", JOB)
    roots = roots.select(F.lit(0).cast("long").alias("tree"), "place", F.col("subroot").alias("digest"), F.struct("group", "subroot").alias("own"))
    top = _grown(roots, roots.groupBy("tree").agg(F.count("*").alias("n")), height)
    last = _whole(top).select(F.element_at("log", -1)).first()
    return Manifest(groups, top, last and last[0])


def _whole(tiers: list[Tier]) -> DataFrame:
    """The segments that end in the root of their tree."""
    found = tiers[0].segments.where("whole")
    for tier in tiers[1:]:
        found = found.union(tier.segments.where("whole"))
    return found


def _proven(tiers: list[Tier], above: DataFrame) -> DataFrame:
    """Proofs of the leaves of the lowest tier, from the top down.

    ``above`` has ``tree``, ``subroot`` and the ``proof`` of each tree's root.
    """
    found = None
    for tier in reversed(tiers):
        roots = tier.segments.where("whole").join(above, "tree").select("tree", "segment", "whole", "height", "log", "subroot", F.col("proof").alias("above"))
        if found is not None:
            upper = found.select("own.tree", "own.segment", "subroot", F.col("proof").alias("above"))
            roots = roots.union(tier.segments.where("not whole").join(upper, ["tree", "segment"]).select(roots.columns))
        kind = tier.leaves.schema["own"].dataType.simpleString()
        both = tier.leaves.groupBy("tree", "segment").cogroup(roots.groupBy("tree", "segment"))
        found = both.applyInArrow(_proofs, f"own {kind}, subroot string, proof {PROOF}")
        if tier is not tiers[0]:
            found = stored(found, JOB, "proofs")
    return found


def proofs(manifest: Manifest) -> DataFrame:
    """Every row that the manifest was built from, with what proves that it belongs to the dataset.

    Adds ``subroot`` (root of the row's group), ``root`` and ``proof``: for each
    level from the leaf to the root, the digests ``before`` and ``after`` the
    node in its parent's run.
    """
    none = manifest.top[0].leaves.select("tree").distinct().select("tree", F.lit(None).cast("string").alias("subroot"), F.array().cast(PROOF).alias("proof"))
    above = stored(_proven(manifest.top, none), JOB, "subroots").select(F.col("own.group").alias("tree"), "own.subroot", "proof")
    found = _proven(manifest.groups, above)
    return found.select("own.*", "subroot", F.lit(manifest.root).cast("string").alias("root"), "proof")


def folded(digest: str | Column, proof: str | Column) -> Column:
    """The root that follows from a leaf's digest and its proof; equal to the true one only if the leaf is."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, start, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))
