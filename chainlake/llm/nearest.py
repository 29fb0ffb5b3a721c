"""Nearest vectors by inner product, searched through a tree of k-means clusters.

The tree is fitted on a bounded sample; then every vector is put into a leaf. A query walks the tree
best bin first: a priority queue holds the branches seen so far by how near their centres are, and the
nearest is opened next. Vectors get one more coordinate, which makes all of them equally long, so that the
largest inner product is also the smallest distance: clusters are formed and visited by the same measure.

How many leaves a query visits is calibrated: some queries are answered by brute force over all rows, and
visits are widened until the tree finds enough of their true neighbours. A query whose leaves hold too few
rows visits further ones.

Neighbouring leaves are kept together on shelves of about equal size. A query goes once to each shelf that holds
one of its leaves, and is compared there with the rows of those leaves alone. A shelf with many equal vectors is
split, so that they do not meet in one task. Where vectors form no clusters, a high recall needs a fixed share of all rows, and
comparisons grow with the square of the table; what is sent between tasks grows with the table as long as a
shelf is no longer than `SHELF_ROWS`.

Defined results: vectors that are null, zero, of another length than most, or that hold null, NaN or infinite components take no
part; equal scores go to the smaller id; with fewer candidates than asked for, all are returned; an
empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import stored

SAMPLE = 20_000
BRANCHES = 8
LEAF_SAMPLE = 24
# Larger samples get larger leaves instead of more than some times this number, as each walk passes most of them.
LEAVES = 256
CALIBRATION_QUERIES = 64
RECALL = 0.95
SHELVES = 32
SHELF_ROWS = 65_536
# Products of queries and rows held at a time.
PRODUCTS = 1 << 20
FOUND = "query_id long, vec_id long, score double"


class ClusterTree:
    """k-means clusters of clusters. Node i has a centre and children; leaves are numbered from 0.

    `longest` is the length of the longest vector that will be placed."""

    def __init__(self, vectors: np.ndarray, longest: float, seed: int = 3):
        self.longest = longest
        vectors = self._lifted(vectors)
        self.rng = np.random.default_rng(seed)
        self.full = max(LEAF_SAMPLE, len(vectors) // LEAVES)
        self.children: list[np.ndarray | None] = []
        self.centres: list[np.ndarray] = []
        self.leaf: list[int] = []
        self.leaves = 0
        self._grow(vectors, vectors.mean(axis=0))
        self.table = np.array(self.centres)
        self.squares = (self.table**2).sum(axis=1) / 2
        self.rows = np.zeros(self.leaves, np.int64)  # that each leaf holds, once all are placed

    def _lifted(self, rows: np.ndarray) -> np.ndarray:
        more = np.sqrt(np.maximum(self.longest**2 - (rows**2).sum(axis=1), 0))
        return np.column_stack([rows, more])

    def _grow(self, rows: np.ndarray, centre: np.ndarray) -> int:
        node = len(self.children)
        self.children.append(None)
        self.centres.append(centre)
        self.leaf.append(-1)
        parts = self._cluster(rows) if len(rows) > self.full else []
        if len(parts) > 1:
            self.children[node] = np.array([self._grow(p, p.mean(axis=0)) for p in parts])
        else:
            self.leaf[node], self.leaves = self.leaves, self.leaves + 1
        return node

    def _cluster(self, rows: np.ndarray) -> list[np.ndarray]:
        centres = rows[self.rng.choice(len(rows), BRANCHES, replace=False)]
        for _ in range(8):
            near = nearest_centre(rows, centres)
            centres = np.array([rows[near == i].mean(axis=0) if (near == i).any() else centres[i] for i in range(BRANCHES)])
        near = nearest_centre(rows, centres)
        return [rows[near == i] for i in range(BRANCHES) if (near == i).any()]

    def place(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest centre at every level."""
        rows = self._lifted(rows)
        out, todo = np.zeros(len(rows), np.int64), [(0, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            if self.children[node] is None:
                out[at] = self.leaf[node]
            elif len(at):
                near = nearest_centre(rows[at], self.table[self.children[node]])
                todo += [(int(child), at[near == i]) for i, child in enumerate(self.children[node])]
        return out

    def visit(self, query: np.ndarray, leaves: int, least: int = 0) -> list[int]:
        """The first leaves that a best-bin-first walk reaches: so many, and more until they hold `least` rows."""
        far = self.squares - self.table[:, :-1] @ (query * (self.longest / np.sqrt((query**2).sum())))
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < leaves or held < least):
            node = heapq.heappop(queue)[1]
            if self.children[node] is None:
                found.append(self.leaf[node])
                held += self.rows[self.leaf[node]]
            else:
                for child in self.children[node].tolist():
                    heapq.heappush(queue, (far[child], child))
        return found


def nearest_centre(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) / 2 - rows @ centres.T).argmin(axis=1)


def best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows for each query, scored in double precision in the same order of summation for all.

    If the rows have a leaf, a query is compared with those in its `leaves` only."""
    if "leaf" in rows:
        rows = rows.sort_values("leaf")
        leaves, first = np.unique(rows["leaf"], return_index=True)
        slices = list(zip(first, [*first[1:], len(rows)], strict=True))
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(np.float64)
    keep, size, out = min(k, len(ids)), max(1, PRODUCTS // len(ids)), []
    for start in range(0, len(queries), size):
        some = queries.iloc[start : start + size]
        names, wanted = some["query_id"].to_numpy(), np.stack(some["embedding"]).astype(np.float64)
        if "leaf" in rows:
            rough = np.full((len(some), len(ids)), -np.inf)
            lengths = some["leaves"].map(len).to_numpy()
            visits = np.zeros((len(leaves), len(some)), bool)
            asked = np.concatenate(some["leaves"].to_list())
            at = np.minimum(np.searchsorted(leaves, asked), len(leaves) - 1)
            here = leaves[at] == asked
            visits[at[here], np.repeat(np.arange(len(some)), lengths)[here]] = True
            for (a, b), visitors in zip(slices, visits, strict=True):
                rough[visitors, a:b] = wanted[visitors] @ vectors[a:b].T
        else:
            rough = wanted @ vectors.T
        rough[names[:, None] == ids] = -np.inf
        least = np.partition(rough, len(ids) - keep, axis=1)[:, len(ids) - keep]
        query, row = np.nonzero((rough >= (least - 1e-9 * (1 + abs(least)))[:, None]) & (rough > -np.inf))
        # Equal vectors can make these many.
        score = [(vectors[row[i : i + 8192]] * wanted[query[i : i + 8192]]).sum(axis=1) for i in range(0, len(row), 8192)]
        score = np.concatenate([np.zeros(0), *score])
        order = np.lexsort((ids[row], -score, query))
        order = order[np.arange(len(order)) - np.searchsorted(query, query) < k]  # `query` ascends already
        out.append(pd.DataFrame({"query_id": names[query[order]], "vec_id": ids[row[order]], "score": score[order]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def ranked_best(found: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of the k best per query; Spark keeps no more than k of a query in each task before the shuffle."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def by_brute_force(queries: pd.DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Compares a few queries with all rows, a batch at a time."""

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield best(queries, batch, k)

    return ranked_best(rows.select("vec_id", "embedding").mapInPandas(compared, FOUND), k)


def shelves(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For leaves that hold so many rows, the shelf of each, and into how many parts each shelf is split."""
    size = min(SHELF_ROWS, max(1, -(-int(rows.sum()) // SHELVES)))
    shelf = np.unique((np.cumsum(rows) - rows) // size, return_inverse=True)[1]
    held = np.bincount(shelf, weights=rows).astype(np.int64)
    return shelf, np.maximum(1, held // size)


def search(queries: DataFrame, placed: DataFrame, tree: ClusterTree, leaves: int, k: int) -> DataFrame:
    """The k best of `placed` (vec_id, embedding, leaf) for queries (query_id, embedding), visiting so many leaves each."""
    spark = queries.sparkSession
    shelf, parts = shelves(tree.rows)
    crowds = max(1, -(-queries.count() // SHELF_ROWS))

    def walked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for name, vector in zip(batch["query_id"], batch["embedding"], strict=True):
                visited = np.sort(shared.value.visit(np.asarray(vector, float), leaves, k + 1))  # one may be the query itself
                on, first = np.unique(shelf[visited], return_index=True)
                found += [(name, vector, int(s), some) for s, some in zip(on, np.split(visited, first[1:]), strict=True)]
            yield pd.DataFrame(found, columns=["query_id", "embedding", "shelf", "leaves"])

    shared = spark.sparkContext.broadcast(tree)
    spread = lambda name, n: F.pmod(F.xxhash64(name), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n.cast("int") - 1))
    plan = spark.createDataFrame([(i, int(s), int(parts[s])) for i, s in enumerate(shelf)], "leaf long, shelf int, parts int")
    split = F.broadcast(plan.select("shelf", "parts").distinct())
    visits = queries.select("query_id", "embedding").mapInPandas(walked, "query_id long, embedding array<float>, shelf int, leaves array<int>")
    left = visits.join(split, "shelf").withColumn("crowd", spread("query_id", F.lit(crowds))).withColumn("part", every(F.col("parts")))
    right = placed.join(F.broadcast(plan), "leaf").withColumn("part", spread("vec_id", F.col("parts"))).withColumn("crowd", every(F.lit(crowds)))
    keys = ["shelf", "part", "crowd"]
    both = left.select(*keys, "query_id", "embedding", "leaves").groupBy(keys).cogroup(right.select(*keys, "vec_id", "embedding", "leaf").groupBy(keys))
    found = both.applyInPandas(lambda q, r: best(q, r, k) if len(q) and len(r) else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}), FOUND)
    return ranked_best(found, k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = RECALL) -> DataFrame:
    """For each row of `vectors` (vec_id, embedding) that is a query, its k nearest other rows."""
    usable = F.exists("embedding", lambda x: x != 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.coalesce(usable, F.lit(False)) & F.col("vec_id").isNotNull())
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("count"), F.sqrt(F.max(square)).alias("longest"))
    shape = sizes.orderBy(F.desc("count"), "size").first()
    if shape is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    rows = rows.where(F.size("embedding") == shape["size"])
    draw = lambda n, of, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(1 << 30)) < int(min(1.0, n / max(of, 1)) * (1 << 30))
    sample = rows.where(draw(SAMPLE, shape["count"], 1)).select("vec_id", "embedding").toPandas().sort_values("vec_id")
    if not len(sample):
        sample = rows.select("vec_id", "embedding").limit(1).toPandas()
    tree = ClusterTree(np.stack(sample["embedding"]).astype(np.float64), shape["longest"])
    shared = vectors.sparkSession.sparkContext.broadcast(tree)

    def put(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=shared.value.place(np.stack(batch["embedding"]).astype(np.float64)))

    placed = stored(rows.select("vec_id", "embedding").mapInPandas(put, "vec_id long, embedding array<float>, leaf long"), "leaves")
    for row in placed.groupBy("leaf").count().collect():
        tree.rows[row["leaf"]] = row["count"]
    queries = placed.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding")
    number = queries.count()
    trial = queries.where(F.pmod(F.xxhash64("query_id", F.lit(2)), F.lit(1 << 30)) < int(min(1.0, CALIBRATION_QUERIES / max(number, 1)) * (1 << 30))).toPandas()
    leaves = max(4, tree.leaves // 32)
    if len(trial):
        true = by_brute_force(trial, placed, k).toPandas()
        homes = placed.join(F.broadcast(vectors.sparkSession.createDataFrame(true[["vec_id"]].drop_duplicates())), "vec_id").select("vec_id", "leaf").toPandas()
        true = true.merge(homes, on="vec_id")
        order = {q: {leaf: i for i, leaf in enumerate(tree.visit(np.asarray(v, float), tree.leaves))} for q, v in zip(trial["query_id"], trial["embedding"], strict=True)}
        reached = np.array([order[q][leaf] for q, leaf in zip(true["query_id"], true["leaf"], strict=True)])
        while leaves < tree.leaves and len(reached) and (reached < leaves).mean() < recall:
            leaves = min(tree.leaves, leaves + max(1, leaves // 4))
    return search(queries, placed, tree, leaves, k)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth row of the embeddings table."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
