"""Merkle manifests against a tree built in plain Python. All rows are made up for the tests."""

import hashlib

import pytest

from clickforge.llm import merkle


def hashed(nodes):
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def tree(nodes):
    """The root and, per leaf, the digests beside its way up."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, i in enumerate(at):
            first = i - i % 16
            paths[k].append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 16])))
            at[k] = i // 16
        nodes = [hashed(nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


@pytest.mark.parametrize("n", [1, 2, 16, 17, 33, 256, 257, 300])
def test_log_holds_each_node_where_the_formula_says(n):
    leaves = [hashed([str(i)]) for i in range(n)]
    levels = merkle.height(n)
    log = merkle.completed(leaves, levels)
    nodes, total = leaves, 0
    for level in range(levels + 1):
        for i, digest in enumerate(nodes):
            assert log[merkle.position(n, levels, level, i)] == digest
        total += len(nodes)
        nodes = [hashed(nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    assert len(log) == total and log[-1] == tree(leaves)[0]


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs(spark, levels):
    """One group is deeper than a builder's block when ``levels`` is 1; others hold one row or none by name."""
    rows = [(i, "a" if i % 7 else None if i % 2 else "é", f"text {i}", "x") for i in range(400)]
    rows += [(1000, "lonely", None, None), (1, "a", "text 1", "x"), (None, "a", "", None)]
    data = spark.createDataFrame(rows, "id long, source string, text string, root string").repartition(5)
    leaf = merkle.row_digest(*[data[c] for c in ("id", "source", "text")])
    got = merkle.with_proofs(data.withColumn("leaf", leaf), "source", "id", "leaf", levels=levels)
    assert got.columns == ["id", "source", "text", "leaf", "path", "subroot", "root"]

    def digest(row):
        return hashed("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3])

    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, digest(r))):
        groups.setdefault(row[1], []).append(digest(row))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree(groups[s]) for s in order}
    root, tops = tree([trees[s][0] for s in order])
    want = sorted((leaf, trees[s][0], root, path + top) for s, top in zip(order, tops)
                  for leaf, path in zip(groups[s], trees[s][1]))
    result = got.withColumn("folded", merkle.folded(got["leaf"], got["path"])).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in result) == want
    assert {r.folded for r in result} == {root}


def test_no_rows(spark):
    empty = spark.createDataFrame([], "id long, source string, leaf string")
    assert merkle.with_proofs(empty, "source", "id", "leaf").count() == 0
