"""Pack token sequences of documents into as few fixed-size training sequences as possible.

Best fit in bulk: every round, the documents still open and the gaps of all
sequences are put into one order by size, largest first. Going down that order, a
document takes the smallest gap seen so far that nobody took. Which gap that is
follows from counts alone: gaps raise a level, documents lower it, and a document
takes the last gap that reached its level. So a round is a few counts and sorts of
narrow rows. Then the gaps shrink, and the next round places what is left.
"""

from __future__ import annotations

import base64
import functools
import posixpath
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import stored

VOCABULARY = "byte_bpe_50k"
#: How the vocabulary's tokenizer splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Its one special token, which it also recognises inside a text.
SPECIAL = "<|endoftext|>"
SPECIAL_ID = 50256
#: The id after each document.
END = 0
#: White space of more characters than this goes to the slower encoder.
LONG_SPACE = 100_000
#: Equal sizes are dealt over so many ranks lists, so that one common size isn't one task.
_SALTS = 16


@functools.lru_cache(maxsize=2)
def _encoding(folder: str):
    import tiktoken

    with open(posixpath.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(VOCABULARY, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: SPECIAL_ID})


@functools.lru_cache(maxsize=2)
def _tokenizer(folder: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(posixpath.join(folder, f"{VOCABULARY}.json"))


def encode(text: str | None, folder: str) -> np.ndarray:
    """Token ids of a text and the id that ends a document."""
    text = text or ""
    # The fast encoder fails on very long runs of white space; the slower one gives the same ids.
    if len(text) > LONG_SPACE and any(run.end() - run.start() > LONG_SPACE for run in re.finditer(r"\s+", text)):
        ids = _tokenizer(folder).encode(text, add_special_tokens=False).ids
    else:
        ids = _encoding(folder).encode(text, allowed_special="all", disallowed_special=())
    return np.array([*ids, END], np.uint32)


def token_pieces(docs: DataFrame, folder: str, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's tokens as pieces of ``capacity`` ids; only the first piece may be shorter.

    Returns ``item`` (a row number of its own), the key, ``piece``, ``start``,
    ``length`` and ``ids_crc32`` (of the ids as little-endian 32-bit numbers).
    ``folder`` holds the vocabulary and must be readable on every executor.
    """
    names = ["item", "key", "piece", "start", "length", "ids_crc32"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = TaskContext.get().partitionId() << 36
        for batch in batches:
            rows, numbers = [], []
            for row, own in enumerate(batch.column(1)):
                ids = encode(own.as_py(), folder)
                end, start = (len(ids) - 1) % capacity + 1, 0
                for piece in range(-(-len(ids) // capacity)):
                    rows.append(row)
                    numbers.append((item, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    item, start, end = item + 1, end, end + capacity
            items, *rest = (pa.array(x) for x in np.array(numbers, np.int64).reshape(-1, 5).T)
            rest[0] = rest[0].cast(pa.int32())
            yield pa.RecordBatch.from_arrays([items, batch.column(0).take(pa.array(rows, pa.int64())), *rest], names)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"item long, key {kind}, piece int, start long, length long, ids_crc32 long"
    return docs.select(key, text).mapInArrow(pieces, schema)


def _matched(items: DataFrame, gaps: DataFrame, capacity: int, largest: int) -> DataFrame:
    """``items`` with the ``sequence`` that this round gives each, or null.

    A gap that holds several of the largest open item offers so many places.
    """
    places = F.greatest(F.lit(1), F.floor(F.col("free") / largest)).cast("int")
    offered = gaps.select("sequence", F.col("free").alias("size"), F.explode(F.sequence(F.lit(1), places)).alias("place"))
    offered = offered.select("size", F.lit(1).alias("gap"), F.lit(None).cast("long").alias("item"), "sequence", F.pmod(F.xxhash64("sequence", "place"), F.lit(_SALTS)).alias("salt"))
    open_items = items.select(F.col("length").alias("size"), F.lit(0).alias("gap"), "item", F.lit(None).cast("long").alias("sequence"), F.pmod(F.xxhash64("item"), F.lit(_SALTS)).alias("salt"))
    rows = offered.union(open_items)

    # Groups of equal rows, at most 2 * capacity * _SALTS whatever the number of documents.
    group = ["size", "gap", "salt"]
    order = [F.desc("size"), F.desc("gap"), "salt"]
    change = F.when(F.col("gap") == 1, F.col("n")).otherwise(-F.col("n"))
    counts = rows.groupBy(*group).agg(F.count("*").alias("n"))
    counts = counts.withColumn("turn", F.row_number().over(Window.orderBy(*order)))
    counts = counts.withColumn("sum", F.sum(change).over(Window.orderBy("turn")))
    lowest = F.least(F.lit(0), F.min("sum").over(Window.orderBy("turn")))
    counts = counts.withColumn("after", F.col("sum") - lowest)
    counts = counts.withColumn("before", F.lag("after", 1, 0).over(Window.orderBy("turn"))).select(*group, "turn", "before")

    rank = F.row_number().over(Window.partitionBy(*group).orderBy("item", "sequence"))
    rows = rows.withColumn("rank", rank).join(counts, group)
    level = F.when(F.col("gap") == 1, F.col("before") + F.col("rank")).otherwise(F.col("before") - F.col("rank") + 1)
    rows = rows.withColumn("level", level)
    # Below level 1 no gap is left; such rows are spread, as nothing pairs them.
    met = rows.where("level > 0")
    taken = F.lag("sequence").over(Window.partitionBy("level").orderBy("turn"))
    met = met.withColumn("taken", taken).where("gap = 0").select("item", F.col("size").alias("length"), F.col("taken").alias("sequence"))
    missed = rows.where("gap = 0 and level <= 0").select("item", F.col("size").alias("length"), F.lit(None).cast("long").alias("sequence"))
    return met.union(missed)


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """Give every row (``item``, ``length`` from 1 to ``capacity``) a ``sequence`` and an ``offset``."""
    job = "packing"
    alone = F.col("length") * 2 > capacity
    first = items.select("item", "length", F.col("item").alias("sequence"), F.lit(0).alias("round")).where(alone)
    placed = [first]
    gaps = stored(first.where(F.col("length") < capacity).select("sequence", (capacity - F.col("length")).alias("free")), job, "gaps")
    items = stored(items.select("item", "length").where(~alone), job, "open")
    turn, opened = 0, -1
    while True:
        tokens, largest, smallest = items.agg(F.sum("length"), F.max("length"), F.min("length")).first()
        if not tokens:
            break
        turn += 1
        gaps = gaps.where(F.col("free") >= smallest)
        room, widest = gaps.agg(F.sum("free"), F.max("free")).first()
        # What can't fit into the gaps, in sum or by size, needs new sequences.
        wide = items.where(F.col("length") > (widest or 0)).agg(F.sum("length")).first()[0]
        missing = max(tokens - (room or 0), wide or 0)
        if missing > 0:
            spark, n = items.sparkSession, -(-missing // capacity)
            fresh = spark.range(opened - n + 1, opened + 1).select(F.col("id").alias("sequence"), F.lit(capacity).cast("long").alias("free"))
            gaps, opened = gaps.union(fresh), opened - n
        found = stored(_matched(items, gaps, capacity, largest), job, "round")
        now = found.where("sequence is not null")
        placed.append(now.select("item", "length", "sequence", F.lit(turn).alias("round")))
        used = now.groupBy("sequence").agg(F.sum("length").alias("used"))
        free = (F.col("free") - F.coalesce("used", F.lit(0))).alias("free")
        gaps = stored(gaps.join(used, "sequence", "left").select("sequence", free).where("free > 0"), job, "gaps")
        items = found.where("sequence is null").select("item", "length")
    rows = functools.reduce(DataFrame.union, placed)
    before = Window.partitionBy("sequence").orderBy("round", "item").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).select("item", "sequence", "offset")


def packed_documents(docs: DataFrame, folder: str, capacity: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents with the sequence and offset where each lies.

    Returns the key, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``
    and ``offset``; sequences hold at most ``capacity`` ids, without gaps from 0. A
    null or empty text is one piece with only the id that ends a document. Rows
    that repeat a key or a text are packed each on its own. Other columns aren't
    read. An empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, folder, capacity, key, text), "packing", "pieces")
    whole = pieces.join(pack(pieces, capacity), "item")
    return whole.select(F.col("key").alias(key), "piece", "start", "length", "ids_crc32", F.col("sequence").alias("sequence_id"), "offset")
