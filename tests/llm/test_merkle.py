"""Hash trees against the definition: concatenate, hash, repeat."""

from __future__ import annotations

import collections
import hashlib

import pytest
from pyspark.sql import functions as F

from tidewater.llm import merkle


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    """All levels of a tree, from its leaves to its root."""
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i : i + 16])) for i in range(0, len(out[-1]), 16)])
    return out


def path(tree: list[list[str]], index: int) -> list[tuple[str, str]]:
    out = []
    for own in tree[:-1]:
        first = index // 16 * 16
        out.append(("".join(own[first:index]), "".join(own[index + 1 : first + 16])))
        index //= 16
    return out


@pytest.mark.parametrize("n", [1, 2, 15, 16, 17, 255, 256, 257, 4095, 4096])
def test_log_holds_every_node_at_its_position(n):
    nodes = [digest(str(i)) for i in range(n)]
    tree, shape = levels(nodes), merkle.Shape.of(n, True)
    log = merkle.append_all(nodes, shape)
    assert shape.height == len(tree) - 1 and len(log) == sum(map(len, tree))
    assert [[log[shape.position(level, i)] for i in range(len(own))] for level, own in enumerate(tree)] == tree
    assert log[-1] == tree[-1][0]


def test_dataset_root_and_proofs(spark):
    rows = [(key, "abcé"[key % 7 % 4], f"text {key}") for key in range(700)] + [(1000 + i, f"s{i:02}", None) for i in range(20)]
    rows += [(None, "a", "no key"), (3, None, ""), (3, None, ""), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("leaf", merkle.leaf("doc_id", "text")).repartition(7)
    # Short segments, so that few rows fill logs of several tiers.
    manifest = merkle.build(docs, height=1)
    found = merkle.proofs(manifest).withColumn("folded", merkle.folded("leaf", "proof")).withColumn("wrong", merkle.folded(F.sha2("leaf", 256), "proof")).collect()

    def counted(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = collections.defaultdict(list)
    for key, source, text in rows:
        groups[source].append((key is not None, key or 0, digest(counted(key) + counted(text))))
    order = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: levels([leaf for *_, leaf in sorted(groups[name])]) for name in order}
    top = levels([trees[name][-1][0] for name in order])
    expected = collections.Counter()
    for place, name in enumerate(order):
        for i, leaf in enumerate(trees[name][0]):
            expected[name, leaf, trees[name][-1][0], tuple(path(trees[name], i) + path(top, place))] += 1
    assert manifest.root == top[-1][0]
    assert collections.Counter((r.source, r.leaf, r.subroot, tuple(map(tuple, r.proof))) for r in found) == expected
    assert all(r.root == r.folded == manifest.root != r.wrong for r in found)


def test_small_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, "x")], "doc_id long, source string, leaf string")
    [row] = merkle.proofs(merkle.build(docs)).collect()
    assert (row.leaf, row.subroot, row.root, row.proof) == ("x", "x", "x", [])
    manifest = merkle.build(docs.limit(0))
    assert manifest.root is None and merkle.proofs(manifest).count() == 0
