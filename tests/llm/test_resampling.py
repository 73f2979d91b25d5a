"""Weights, scores and the draw against plain Python."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np

from tidewater.llm import resampling


def buckets(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def test_long_texts_are_taken_in_pieces(monkeypatch):
    monkeypatch.setattr(resampling, "_PIECE", 7)
    for text in (None, "", "  ,, ", "one", "a b", "Ünï code É1 x-y_z  and more words, Still " * 5, "w" * 50 + " v"):
        found = list(resampling.text_buckets(text))
        n_words, expected = buckets(text)
        assert sum(n for n, _ in found) == n_words
        assert sorted(np.concatenate([own for _, own in found] or [[]])) == sorted(expected)


def test_draw_matches_plain_python(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}é" for i in range(60)] + ["The", "of"]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60))), "x") for i in range(900)]
    rows += [(2000, None, "x"), (2001, "", "x"), (2002, "A " * 50_000, "x")]
    target = [(0, " ".join(vocabulary[:20])), (1, None), (2, "the of The OF")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = resampling.drawn(docs, spark.createDataFrame(target, "item_id long, text string"), percent=20).collect()

    own = {key: buckets(text) for key, text, _ in rows}
    s = collections.Counter(b for _, many in own.values() for b in many)
    t = collections.Counter(b for _, text in target for b in buckets(text)[1])
    all_s, all_t = s.total() + 10_000, t.total() + 10_000

    def gain(b: int) -> int:
        return math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))

    expected, order = {}, []
    for key, (n_words, many) in own.items():
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, many))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[key] = [n_words, len(many), weight, score, None]
        if n_words >= 20:
            order.append((-score, key))
    for rank, (_, key) in enumerate(sorted(order)[: len(order) * 20 // 100], 1):
        expected[key][-1] = rank
    assert {r.doc_id: list(r)[1:] for r in found} == expected


def test_ties_go_to_smaller_keys(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_noise", lambda key, seed: key * 0)
    docs = spark.createDataFrame([(i % 50 if i < 90 else 300 + i, "a " * 30) for i in range(200)], "doc_id long, text string")
    found = resampling.drawn(docs, docs.limit(0), percent=33).collect()
    drawn = sorted((r["rank"], r.doc_id) for r in found if r["rank"])
    assert drawn == list(enumerate(sorted(r.doc_id for r in found)[:66], 1)) and len(found) == 200
    assert resampling.drawn(docs.limit(0), docs).count() == 0
