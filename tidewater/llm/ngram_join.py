"""Similarity join on word n-gram sets: a prefix join over groups of equal prefixes.

The shingles of a document are put into one global order, rare ones first. Two
sets that are similar enough must then share a shingle among the first few of
each (the prefix), so only documents that meet in a prefix shingle are compared.

1. Shingles are counted over all documents in a table of fixed size; the counts
   only set the order, so a collision there costs time, never a link.
2. Documents with the same prefix and set size form one group, which takes part
   in the join once. Exact copies always fall into one group.
3. Groups that share a prefix shingle are expanded into their distinct sets.
4. In every bucket of a shingle, each set is first compared with one hub. Sets
   that prove linked fall into one component; only sets still in different
   components are then compared pair by pair, exactly. A group of thousands of
   near copies so costs about one comparison per copy, and no link between
   components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidewater.llm import words
from tidewater.llm.common import free_name, stored
from tidewater.llm.components import components
from tidewater.llm.sums import asked_for, known, marked, summed

#: 2 to this power counters hold the shingle counts that set the order.
COUNTER_BITS = 22
#: 2 to this power bits tell whose texts a comparison needs.
FILTER_BITS = 22
JOB = "ngram_join"


class Rule(NamedTuple):
    """What links two documents: shingle size in words, least similarity in percent."""

    size: int = 5
    percent: int = 80


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The sorted distinct shingle hashes of each text, a few texts at a time, with the place of the first."""
    for chunk in words.chunks(texts):
        found, bounds = words.shingles(words.words(chunk), size)
        yield chunk.first, [np.unique(found[begin:end]) for begin, end in zip(bounds[:-1], bounds[1:], strict=True)]


def shingle_levels(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """Order of magnitude (base 2) of how many documents hold a shingle, by counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counters = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            for _, sets in _sets(batch.column(0), size):
                for own in sets:
                    np.add.at(counters, own >> np.uint64(64 - COUNTER_BITS), np.uint32(1))
        return counters

    def magnitude(counts: np.ndarray) -> np.ndarray:
        return np.frexp(counts.astype(np.float64))[1].astype(np.uint8)

    return summed(docs.select(text), count, 1 << COUNTER_BITS, magnitude)


def _fingerprint(own: np.ndarray) -> tuple[int, int]:
    """128 bits of a set, whatever its order."""
    first = words.mix(own + np.uint64(1)).sum(dtype=np.uint64)
    second = words.mix(own ^ np.uint64(0x5DEECE66D5DEECE6)).sum(dtype=np.uint64)
    return int(first.view(np.int64)), int(second.view(np.int64))


def signatures(docs: DataFrame, key: str, text: str, rule: Rule) -> DataFrame:
    """Per document: a row id, the size and fingerprint of its set, and its prefix."""
    levels = shingle_levels(docs, text, rule.size)
    size, percent = rule

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for first, sets in _sets(batch.column(1), size):
                prints, prefixes = [_fingerprint(own) for own in sets], []
                for own in sets:
                    if n := len(own):
                        order = np.lexsort((own, levels[own >> np.uint64(64 - COUNTER_BITS)]))
                        own = own[order[: n + percent * n // -100 + 1]]
                    prefixes.append(own.view(np.int64))
                bounds = np.concatenate(([0], np.cumsum([len(p) for p in prefixes]))).astype(np.int32)
                columns = [
                    pa.array(np.arange(row, row + len(sets))),
                    batch.column(0).slice(first, len(sets)),
                    batch.column(2).slice(first, len(sets)),
                    pa.array([len(own) for own in sets], pa.int64()),
                    pa.array([a for a, _ in prints], pa.int64()),
                    pa.array([b for _, b in prints], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(prefixes))),
                ]
                row += len(sets)
                yield pa.RecordBatch.from_arrays(columns, ["row", "key", "text_hash", "n", "print_a", "print_b", "prefix"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"row long, key {kind}, text_hash long, n long, print_a long, print_b long, prefix array<long>"
    return docs.select(key, text, F.xxhash64(text)).mapInArrow(sign, schema)


def _buckets(signed: DataFrame, members: DataFrame) -> DataFrame:
    """(token, place, node, n, copies) for prefix shingles that several distinct sets hold."""
    groups = members.groupBy("group").agg(F.count("*").alias("sets"))
    own = signed.select(F.col("row").alias("group"), "n", "prefix").join(groups, "group")
    tokens = own.select("group", "n", "sets", F.posexplode("prefix").alias("place", "token"))
    shared = tokens.groupBy("token").agg(F.sum("sets").alias("holders")).where("holders > 1")
    grouped = tokens.join(shared, "token").select("token", "place", "group")
    return grouped.join(members.select("group", "node", "n", "copies"), "group").drop("group")


def _node_sets(docs: DataFrame, key: str, text: str, nodes: DataFrame, size: int) -> DataFrame:
    """The whole shingle set of every node, made again from the text of one of its documents.

    Texts aren't shuffled to find those asked for: a few strangers that pass the
    filter only cost their sets, which no node's fingerprint then meets.
    """
    marks = marked(nodes.select(F.xxhash64("key")), FILTER_BITS)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Filtering here, not in a function of its own, halves the Python workers of the stage.
            asked = batch.column(0).filter(pa.array(known(marks, batch.column(1).to_numpy(zero_copy_only=False))))
            for _, own in _sets(asked, size):
                prints = [_fingerprint(x) for x in own]
                columns = [
                    pa.array([a for a, _ in prints], pa.int64()),
                    pa.array([b for _, b in prints], pa.int64()),
                    pa.array([x.tobytes() for x in own], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["print_a", "print_b", "shingles"])

    found = docs.select(text, F.xxhash64(key)).mapInArrow(sets, "print_a long, print_b long, shingles binary")
    found = found.dropDuplicates(["print_a", "print_b"])
    return nodes.select("node", "print_a", "print_b").join(found, ["print_a", "print_b"]).select("node", "shingles")


@F.arrow_udf(LongType())
def _common(left: pa.Array, right: pa.Array) -> pa.Array:
    """Sizes of the intersections of two columns of sets."""
    sets = zip(left, right, strict=True)
    both = ((np.frombuffer(x.as_buffer(), np.uint64) for x in pair) for pair in sets)
    return pa.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in both], pa.int64())


def _verified(pairs: DataFrame, members: DataFrame, docs: DataFrame, key: str, text: str, rule: Rule) -> DataFrame:
    """The pairs (node, near) whose whole sets are similar enough."""
    pairs = stored(pairs.select("node", "near"), JOB, "pairs")
    if pairs.isEmpty():
        return pairs
    ends = pairs.select("node").union(pairs.select("near")).distinct()
    sets = stored(_node_sets(docs, key, text, members.join(ends, "node"), rule.size), JOB, "sets")
    near = sets.select(F.col("node").alias("near"), F.col("shingles").alias("other"))
    both = pairs.join(sets, "node").join(near, "near").withColumn("common", _common("shingles", "other"))
    union = (F.length("shingles") + F.length("other")) / 8 - F.col("common")
    return stored(both.where(F.col("common") * 100 >= union * rule.percent).select("node", "near"), JOB, "links")


def _open_buckets(buckets: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Bucket rows with their component, of buckets that still hold several components."""
    if labels is None:
        return buckets.withColumn("component", F.col("node"))
    rows = buckets.join(labels, "node", "left")
    rows = rows.withColumn("component", F.coalesce("component", "node"))
    mixed = rows.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return rows.join(mixed.where("low < high").select("token"), "token")


def _least_shared(n_a: Column, n_b: Column, percent: int) -> Column:
    """How many prefix shingles two sets of these sizes share at least, if they are similar enough.

    They have so many shingles in common that few of either are missing in the
    other, and the shorter-reaching prefix lies within the other's reach.
    """
    overlap = F.ceil((n_a + n_b) * percent / (100 + percent))
    return overlap - F.ceil(F.greatest(n_a, n_b) * percent / 100) + 1


def _hub_pairs(rows: DataFrame, percent: int, shift: float) -> DataFrame:
    """For every node the hub that it shares most prefix shingles with, if they may be similar.

    A bucket has a hub for each band of set sizes, so that hub and node can
    reach the similarity; it is the set with most exact copies.
    """
    band = F.floor(F.log("n") / float(-np.log(percent / 100)) + shift)
    rows = rows.withColumn("band", band)
    hubs = rows.groupBy("token", "band").agg(F.max(F.struct("copies", "node", "component", F.col("n").alias("size"))).alias("hub"))
    pairs = rows.join(hubs, ["token", "band"]).where("hub.component <> component")
    counted = pairs.groupBy("node", "n", "hub.node", "hub.size").agg(F.count("*").alias("shared")).toDF("node", "n", "near", "size", "shared")
    counted = counted.where(F.col("shared") >= _least_shared(F.col("n"), F.col("size"), percent))
    best = counted.groupBy("node").agg(F.max(F.struct("shared", "near")).alias("best"))
    return best.select("node", F.col("best.near").alias("near"))


def _all_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Every pair of nodes in different components that can still be similar enough.

    Two sets with so many shingles in common share one that either has early
    enough for the others to follow it; a pair without one goes. That depends on
    both sizes, so it is stricter than the prefixes themselves.
    """
    left, right = (rows.select("token", *(F.col(c).alias(c + end) for c in ("place", "node", "n", "component"))) for end in ("_a", "_b"))
    overlap = F.ceil((F.col("n_a") + F.col("n_b")) * percent / (100 + percent))
    early = (F.col("n_a") - F.col("place_a") >= overlap) & (F.col("n_b") - F.col("place_b") >= overlap)
    pairs = left.join(right, "token").where((F.col("component_a") < F.col("component_b")) & early)
    return pairs.select(F.col("node_a").alias("node"), F.col("node_b").alias("near")).distinct()


def _sharing_enough(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The pairs whose prefixes have enough in common; prefixes are far smaller than whole sets."""
    pairs = stored(pairs, JOB, "met")
    maybe = asked_for(pairs.select(F.xxhash64("node")).union(pairs.select(F.xxhash64("near"))), FILTER_BITS)
    asked = signed.where(maybe(F.xxhash64("row")))
    own = asked.select(F.col("row").alias("node"), "n", "prefix")
    other = asked.select(F.col("row").alias("near"), F.col("n").alias("size"), F.col("prefix").alias("other"))
    shared = F.size(F.array_intersect("prefix", "other"))
    both = pairs.join(own, "node").join(other, "near")
    return both.where(shared >= _least_shared(F.col("n"), F.col("size"), percent)).select("node", "near")


def _labelled(docs: DataFrame, key: str, text: str, rule: Rule) -> DataFrame:
    """Every row's set size and the first row of its component, as ``head`` (null without shingles).

    The first row is the one with the smallest key; null keys come last.
    """
    signed = stored(signatures(docs, key, text, rule), JOB, "signatures")
    full = signed.where("n > 0")
    sets = full.groupBy("n", "print_a", "print_b", F.xxhash64("prefix").alias("same")).agg(
        F.min(F.struct("row", "key")).alias("first"),
        F.count("*").alias("copies"),
        F.min(F.struct(F.col("key").isNull().alias("nameless"), "key", "row")).alias("head"),
    )
    sets = sets.select("*", F.col("first.row").alias("node"), F.col("first.key").alias("key")).drop("first")
    groups = sets.groupBy("n", "same").agg(F.min("node").alias("group"))
    members = stored(sets.join(groups, ["n", "same"]).drop("same"), JOB, "members")

    buckets = stored(_buckets(signed, members), JOB, "buckets")

    links, labels, shift = None, None, 0.0
    while True:
        rows = _open_buckets(buckets, labels)
        found = _verified(_hub_pairs(rows, rule.percent, shift), members, docs, key, text, rule)
        if found.isEmpty():
            break
        links = found if links is None else links.union(found)
        labels = stored(components(links, JOB), JOB, "labels")
        shift = 0.5 - shift
    rest = _verified(_sharing_enough(_all_pairs(rows, rule.percent), signed, rule.percent), members, docs, key, text, rule)
    if not rest.isEmpty():
        labels = components(rest if links is None else links.union(rest), JOB)

    if labels is None:
        named = members.withColumn("component", F.col("node"))
    else:
        named = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    heads = named.groupBy("component").agg(F.min("head").alias("head"))
    named = named.drop("head").join(heads, "component").select("n", "print_a", "print_b", "head")
    return signed.drop("prefix").join(named, ["n", "print_a", "print_b"], "left")


def similar_components(docs: DataFrame, key: str = "doc_id", text: str = "text", rule: Rule = Rule()) -> DataFrame:
    """Components of documents whose shingle sets reach the rule's Jaccard similarity.

    Returns one row per input row: the key column, ``n_shingles`` (size of its
    set) and ``component_id``, the smallest key that links lead to, its own
    included. Words are runs of anything but ASCII white space; A-Z count as a-z.
    A text with fewer words than a shingle has one shingle, all its words. Null
    and empty texts have no shingles and link with nothing, not even each other.
    Rows that repeat a key are documents of their own; null keys link like any
    other and never name a component that has another key. Other columns are
    not read. An empty table gives an empty result.
    """
    rows = _labelled(docs, key, text, rule)
    component = F.when(F.col("head").isNull(), F.col("key")).otherwise(F.col("head.key")).alias("component_id")
    return rows.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), component)


def keep_one_of_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", rule: Rule = Rule()) -> DataFrame:
    """``docs`` with one row of every component, the one with the smallest key.

    Rows without shingles all stay. Columns stay as they are.
    """
    rows = stored(_labelled(docs, key, text, rule), JOB, "rows")
    kept = F.col("head").isNull() | (F.col("row") == F.col("head.row"))
    same = rows.groupBy("key", "text_hash").agg(
        F.max(kept).alias("kept"), (F.count("*") > 1).alias("repeated"), F.max("n").alias("n")
    )
    same = stored(same, JOB, "decisions")

    def those(which: str) -> DataFrame:
        return same.where(which).select(F.col("key").alias(own_key), F.col("text_hash").alias(own_hash))

    def meets(found: DataFrame):
        return docs[key].eqNullSafe(found[own_key]) & (F.xxhash64(docs[text]) == found[own_hash])

    own_key, own_hash = free_name(docs, "row_key"), free_name(docs, "row_hash")
    repeated = those("kept and repeated and n > 0")
    if repeated.isEmpty():
        lost = those("not kept")
        return docs.join(lost, meets(lost), "left_anti")
    lost = those("not kept or (repeated and n > 0)")
    single = docs.join(lost, meets(lost), "left_anti")
    return single.union(docs.join(repeated, meets(repeated), "left_semi").dropDuplicates([key, text]))
