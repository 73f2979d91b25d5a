"""Shards against a plain search for the least capacity."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest

from tidewater.llm import sharding


def fits(sizes: list[int], capacity: int, shards: int) -> bool:
    used, left = 1, capacity
    for size in sizes:
        if size > capacity:
            return False
        if size > left:
            used, left = used + 1, capacity
        left -= size
    return used <= shards


def test_cuts_have_the_least_capacity(spark, monkeypatch):
    rng = random.Random(1)
    # Few runs, so that the search must split them several times.
    monkeypatch.setattr(sharding, "LEAST_RUNS", 64)
    for n, shards in ((5000, 3), (700, 5), (4, 6)):
        sizes = [rng.choice((1, 5, rng.randint(1, 400))) for _ in range(n)]
        groups = spark.createDataFrame(list(enumerate(sizes)), "place long, size long")
        ends = sharding.minimax_cuts(groups, shards)
        least = next(c for c in range(max(max(sizes), sum(sizes) // shards), sum(sizes) + 1) if fits(sizes, c, shards))
        assert ends == sorted(ends) and ends[-1] == n
        assert max(sum(sizes[a:b]) for a, b in zip([0, *ends], ends)) == least == sharding.least_capacity(np.array(sizes), shards)


def test_documents_are_spread_evenly_with_copies_together(spark):
    rng = random.Random(2)
    texts = [f"{i} " + "é" * int(rng.paretovariate(1.2) * 10 % 900) for i in range(600)]
    rows = [(i, text, 7) for i, text in enumerate(texts + rng.choices(texts, k=200))] + [(None, None, 7), (1, texts[1], 7), (900, "", 7), (901, None, 7)]
    rows += [(1000 + i, "hot " * 100, 7) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, number int")
    found = sharding.even_shards(docs, 8, keep=["text", "number"]).collect()
    assert collections.Counter((r.doc_id, r.text, r.number) for r in found) == collections.Counter(rows)
    assert all(r["size"] == len((r.text or "").encode()) + 16 for r in found)
    shards, of_text = collections.defaultdict(list), collections.defaultdict(set)
    for r in found:
        shards[r.shard].append(r)
        of_text[r.text or ""].add(r.shard)
    assert sorted(shards) == list(range(8)) and all(len(own) == 1 for own in of_text.values())
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())
    # One text fills a shard alone; the others share the rest evenly.
    assert {r.text for r in shards[0]} == {"hot " * 100}
    sums = [sum(r["size"] for r in shards[i]) for i in range(1, 8)]
    assert max(sums) - min(sums) <= 0.02 * max(sums)


def test_fewer_documents_than_shards(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert sorted(r.slot for r in sharding.even_shards(docs, 5).collect()) == [0, 0]
    assert sharding.even_shards(docs.limit(0), 5).count() == 0


def test_largest_groups_are_dealt_evenly():
    own, ends = sharding.deal([90, 50, 40, 30, 20], 100, 3)
    assert own == [0, 1, 2, 2, 1]
    assert ends == pytest.approx([0.2, 0.6, 1.0])
    assert sharding.deal([90, 10], 20, 3)[1] == pytest.approx([0, 1 / 4, 1])
    assert sharding.deal([], 0, 2) == ([], [0, 0])
