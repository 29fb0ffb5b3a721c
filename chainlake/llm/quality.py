"""A quality classifier over statistics of whole documents.

Random Fourier features turn a Gaussian kernel over the statistics into a linear model. Each partition
sums its part of the ridge regression's normal equations, so that fitting shuffles a matrix of fixed
size for each task, whatever the number of rows. An isotonic fit turns scores into probabilities.

Defined results: a null or empty text has all statistics 0 and a score like any other; repeated rows
count and are scored each; labels other than 0 and 1 teach nothing; without labels all score 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .language import held_out
from .tables import stored
from .text import blocks, hashes, raw_bytes, release_memory, split, sums

FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
BINS = 400
THRESHOLD = 0.3

# Bytes by kind: upper-case letters, digits, symbols of markup and spam, punctuation, line ends, parts of non-ASCII letters.
_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>=_~^{}[]\\/@+", b".,;:'\"()-", b"!?", b"\n", bytes(range(128, 256)))
STATISTICS = 14


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text."""
    data, offsets = raw_bytes(texts)
    words = split(texts)
    n, size = np.maximum(words.counts, 1), np.maximum(np.diff(offsets), 1)
    columns = []
    for kind in _KINDS:
        table = np.zeros(256, bool)
        table[list(kind)] = True
        columns.append(np.sqrt(sums(table[data], offsets) / size))
    keys, length = hashes(words), words.end - words.start
    again = np.zeros(len(keys), bool)
    again[1:] = keys[1:] == keys[:-1]
    columns += [sums(again, words.first) / n, sums(length, words.first) / n / 10, sums(length <= 3, words.first) / n]
    spread = np.sqrt(np.maximum(sums(length * length, words.first) / n - (sums(length, words.first) / n) ** 2, 0))
    # Repetition: distinct words, and distinct runs of three words.
    runs = keys.copy()
    runs[2:] = (keys[2:] * np.uint64(3) + keys[1:-1]) * np.uint64(5) + keys[:-2]
    distinct = np.zeros((len(n), 2))
    bounds = words.first.tolist()
    for i in range(len(n)):
        a, b = bounds[i], bounds[i + 1]
        distinct[i] = len(np.unique(keys[a:b])), len(np.unique(runs[a + 2 : b])) if b - a > 2 else b - a
    columns += [np.minimum(spread / 10, 5), distinct[:, 0] / n, np.minimum(distinct[:, 1] / np.maximum(n - 2, 1), 1), np.log1p(words.counts) / 5]
    return np.stack(columns, axis=1)


def with_statistics(documents: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every document, read once and stored."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            values = statistics(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * STATISTICS, pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "statistics"])

    return stored(documents.select("doc_id", "text").mapInArrow(measured, f"doc_id {kind}, statistics array<double>"), "document-statistics")


@dataclass
class Classifier:
    """Scores rows of statistics; `knots` and `levels` are the isotonic fit."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    knots: np.ndarray | None = None
    levels: np.ndarray | None = None

    def features(self, rows: np.ndarray) -> np.ndarray:
        x = np.clip((rows - self.mean) / self.scale, -8, 8)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(x @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(rows), 0.5)
        return np.clip(np.interp(self.raw(rows), self.knots, self.levels), 0, 1)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The batches in smaller ones, as features take far more memory than statistics."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)
    release_memory()


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("statistics").flatten()).reshape(-1, STATISTICS)


def isotonic(places: np.ndarray, counts: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising fit of hits / counts over sorted places, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for place, n, hit in zip(places, counts, hits, strict=True):
        pools.append([place * n, n, hit])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    table = np.array(pools)
    return table[:, 0] / table[:, 1], table[:, 2] / table[:, 1]


def fit(labelled: DataFrame, seed: int = 7) -> Classifier:
    """A classifier from `labelled` (statistics, label 0 or 1), using all rows."""
    labelled = labelled.where(F.col("label").isin(0, 1))
    rng = np.random.default_rng(seed)
    moments = [f(F.get("statistics", F.lit(i))) for i in range(STATISTICS) for f in (F.avg, F.stddev_pop)]
    found = labelled.agg(*(m.alias(str(i)) for i, m in enumerate(moments))).first()
    model = Classifier(
        np.array([found[2 * i] or 0.0 for i in range(STATISTICS)]),
        np.array([max(found[2 * i + 1] or 0.0, 1e-3) for i in range(STATISTICS)]),
        rng.normal(0, 1 / KERNEL_WIDTH, (STATISTICS, FEATURES)),
        rng.uniform(0, 2 * np.pi, FEATURES),
    )
    if found[0] is None:
        return model
    width = FEATURES + 1

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width + 1))
        for batch in _slices(batches):
            x = model.features(_rows(batch))
            total += x.T @ np.column_stack([x, batch.column("label").to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = labelled.select("statistics", F.col("label").cast("double")).mapInArrow(summed, "cell long, value double")
    equations = np.zeros(width * (width + 1))
    for cell, value in cells.groupBy("cell").agg(F.sum("value")).collect():
        equations[cell] = value
    equations = equations.reshape(width, width + 1)
    rows = equations[-1, -2]
    model.weights = np.linalg.solve(equations[:, :-1] + RIDGE * rows / FEATURES * np.eye(width), equations[:, -1])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            bins = np.clip((model.raw(_rows(batch)) + 0.5) / 2 * BINS, 0, BINS - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column("label")], names=["bin", "label"])

    pairs = labelled.select("statistics", F.col("label").cast("double")).mapInArrow(binned, "bin long, label double")
    bins = np.array(sorted(map(tuple, pairs.groupBy("bin").agg(F.count("*"), F.sum("label")).collect())), dtype=float)
    model.knots, model.levels = isotonic((bins[:, 0] + 0.5) * 2 / BINS - 0.5, bins[:, 1], bins[:, 2])
    return model


def scored(measured: DataFrame, model: Classifier) -> DataFrame:
    """`doc_id` with its score, from stored statistics."""
    shared = measured.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.score(_rows(batch)))], names=["doc_id", "score"])

    return measured.mapInArrow(score, f"doc_id {measured.schema['doc_id'].dataType.simpleString()}, score double")


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (0: reject) of all documents, learning from the labels of four fifths."""
    measured = with_statistics(documents)
    taught = measured.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id").where(~held_out(5, 0))
    found = scored(measured, fit(stored(taught, "labelled-statistics")))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document."""
    return quality_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
