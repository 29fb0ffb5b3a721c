"""Nearest vectors against brute force, on made-up clusters."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlake.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(vectors, query, k):
    scores = {i: float((vectors[i].astype(np.float64) * vectors[query].astype(np.float64)).sum()) for i in vectors if i != query}
    return sorted(scores, key=lambda i: (-scores[i], i))[:k]


@pytest.fixture(scope="module")
def clustered():
    """Vectors of different lengths around 60 centres, with repeated ones."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 16)) * rng.uniform(0.5, 2, size=(60, 1))
    rows = (centres[rng.integers(60, size=3000)] + rng.normal(size=(3000, 16)) * 0.15).astype(np.float32)
    rows[100:130] = rows[100]
    return dict(enumerate(rows))


def test_most_true_neighbours_are_found_in_a_part_of_the_rows(spark, clustered, monkeypatch):
    visited = []
    search = nearest.search

    def watched(queries, placed, tree, leaves, k):
        for r in queries.collect():
            visited.append(tree.rows[tree.visit(np.array(r["embedding"], float), leaves, k + 1)].sum() / len(clustered))
        return search(queries, placed, tree, leaves, k)

    monkeypatch.setattr(nearest, "search", watched)
    vectors = spark.createDataFrame([(i, v.tolist(), "clashes") for i, v in clustered.items()], SCHEMA).repartition(4)
    found = {}
    for r in nearest.nearest(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert {q: len(near) for q, near in found.items()} == {q: 20 for q in range(0, 3000, 20)}
    recall = np.mean([len({*near} & {*brute(clustered, q, 20)}) / 20 for q, near in found.items()])
    assert recall >= 0.9
    assert np.mean(visited) < 1 / 3


def test_small_and_odd_tables(spark):
    rows = [(0, [1.0, 0.0], ""), (1, [0.5, 0.5], ""), (2, [0.5, 0.5], ""), (3, None, ""), (4, [0.0, 0.0], ""), (5, [1.0, None], ""), (6, [float("nan"), 1.0], ""), (7, [1.0], ""), (None, [1.0, 1.0], "")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = nearest.nearest(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 0.5), (0, 2, 2, 0.5)]
    assert nearest.nearest(vectors.limit(0), F.col("vec_id") == 0).collect() == []


def test_a_walk_goes_on_until_its_leaves_hold_enough_rows(clustered):
    rows = np.stack(list(clustered.values())).astype(np.float64)
    tree = nearest.ClusterTree(rows, np.sqrt((rows**2).sum(axis=1).max()))
    tree.rows = np.bincount(tree.place(rows), minlength=tree.leaves)
    for query in rows[::100]:
        assert tree.rows[tree.visit(query, 1, 200)].sum() >= 200
    assert len(tree.visit(rows[0], 1, 10**9)) == tree.leaves


def test_a_tree_of_more_rows_has_larger_leaves_not_more():
    rows = np.random.default_rng(2).normal(size=(16_000, 8))
    few, many = nearest.ClusterTree(rows[:4000], 9.0), nearest.ClusterTree(rows, 9.0)
    assert many.leaves < 1.5 * few.leaves


def test_split_shelves_and_crowds_give_the_same_neighbours(spark, clustered, monkeypatch):
    """A third of the rows are copies of the longest vector, so that their shelf is split."""
    longest = max(clustered.values(), key=np.linalg.norm)
    same = {i: longest if i % 3 == 0 else v for i, v in clustered.items()}
    vectors = spark.createDataFrame([(i, v.tolist(), "") for i, v in same.items()], SCHEMA).repartition(4)
    found = lambda: sorted(map(tuple, nearest.nearest(vectors, F.col("vec_id") % 20 == 0).collect()))
    whole = found()
    assert len(whole) == 150 * 20
    assert [r[2] for r in whole if r[0] == 60] == [i for i in range(0, 63, 3) if i != 60]
    monkeypatch.setattr(nearest, "SHELF_ROWS", 70)
    assert found() == whole
