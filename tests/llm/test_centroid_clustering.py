import hashlib

import numpy as np
import pytest

from bizlens.llm.centroid_clustering import clusters

SCHEMA = "vec_id long, embedding array<float>, chunk int, block string"


def lloyd(rows, dims, count, rounds):
    """The same clusters step by step, over plain lists."""
    kept = [(i, [int(np.floor(1024 * float(np.float32(x)))) for x in e]) for i, e in rows
            if e is not None and len(e) == dims and all(x is not None and np.isfinite(x) for x in e)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest()))
    centroids = [e for _, e in order[:count]]
    for step in range(rounds + 1):
        found = []
        for i, e in kept:
            apart = [sum((a - b) ** 2 for a, b in zip(e, c)) for c in centroids]
            found.append((i, apart.index(min(apart)), min(apart), e))
        for k in range(len(centroids) if step < rounds else 0):
            own = [e for _, c, _, e in found if c == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    return [f[:3] for f in found], centroids


@pytest.mark.parametrize("dims, block", [(6, 4), (6, 32)])
def test_clusters_are_those_of_plain_steps(spark, dims, block):
    random = np.random.default_rng(1)
    rows = [(i, random.normal(i % 5, 0.3, dims).astype(np.float32).tolist()) for i in range(300)]
    rows += rows[:3] + [(900 + i, [0.5] * dims) for i in range(150)]  # repeated rows, and one vector of many ids
    rows += [(1000, None), (1001, [1.0] * (dims - 1)), (1002, [float("nan")] + [0.0] * (dims - 1)),
             (1003, [float("inf")] * dims), (1004, [None] * dims), (1005, []), (None, [2.0] * dims)]
    table = spark.createDataFrame([(i, e, 7, "clash") for i, e in rows], SCHEMA)
    found, centroids = clusters(table, dims, count=4, rounds=3, block_dims=block)
    expected, moved = lloyd(rows, dims, 4, 3)
    def by_id(row):
        return row[0] is None, row

    assert sorted(map(tuple, found.collect()), key=by_id) == sorted(expected, key=by_id)
    assert centroids.tolist() == moved


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(1, [0.5, -0.5], 0, "")], SCHEMA)
    found, centroids = clusters(one, dims=2)
    assert [tuple(r) for r in found.collect()] == [(1, 0, 0)] and centroids.tolist() == [[512, -512]]
    found, centroids = clusters(one.where("false"), dims=2)
    assert found.collect() == [] and len(centroids) == 0


def test_components_without_exact_distances_fail(spark):
    with pytest.raises(Exception, match="no exact distance"):
        clusters(spark.createDataFrame([(1, [1e30, 0.0], 0, "")], SCHEMA), dims=2)
