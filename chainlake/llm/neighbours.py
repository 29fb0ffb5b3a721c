"""Near duplicates: an exact Jaccard join over sets of word shingles, by their rarest shingles.

Two texts whose sets of sizes n and m have a Jaccard similarity of s share at least
T = s / (1 + s) * (n + m) shingles. Of a set's inverted lists, DivideSkip merges the short ones and only
probes the T - 1 longest. Here every document therefore enters the lists of its rarest shingles only;
documents that meet in one are candidates, and the shingles left out are probed in the candidates' whole
sets. No link can be missed, as two texts that never meet share fewer than T shingles.

1. Copies, which have equal sets, collapse into one representative.
2. A count of bounded size over all shingles orders them from rare to common.
3. Every list links its members to one centre, the member with the fewest rarer shingles.
4. Only members of different components need to be compared any further: those outside of a list's
   largest component with all others. A group of copies thus costs links in proportion to its size.

Long lists are salted, and no list is ever gathered in one task's memory.

Defined results: a null, empty or blank text has no shingles and is a component of its own; a text of
fewer than five words is one shingle; rows that share a doc_id are one document, each row keeping its
place in the result; a null doc_id has no component; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import among, stored
from .text import blocks, hashes, mix, split

SHINGLE_WORDS = 5
# Shingles are counted in so many cells. A shingle in one of a million documents is still told from a rare one.
CELL_BITS = 22
BLOCK_BITS = 12
# A list expected to be longer than this is dealt out in parts, each with a centre of its own.
LIST_ROWS = 50_000
VERIFY_ROUNDS = 6


@dataclass(frozen=True)
class Similarity:
    """Links texts whose common shingles are at least so many per cent of all their shingles."""

    percent: int = 75

    def linked(self, shared: Column, both_sizes: Column) -> Column:
        """Whether so many common shingles link two sets, given the sum of their sizes."""
        return shared * (100 + self.percent) >= both_sizes * self.percent


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For every text the sorted hashes of its distinct shingles."""
    words = split(texts)
    keys = hashes(words)
    runs = mix(keys + np.uint64(SHINGLE_WORDS))
    for i in range(1, SHINGLE_WORDS):
        runs[: len(keys) - i] = mix(runs[: len(keys) - i] ^ keys[i:])
    bounds = words.first.tolist()
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= SHINGLE_WORDS:
            found = np.sort(runs[a : b - SHINGLE_WORDS + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif b > a:
            whole = np.uint64(b - a)
            for i in range(a, b):
                whole = mix(np.array([whole ^ keys[i]]))[0]
            yield np.array([whole])
        else:
            yield np.zeros(0, np.uint64)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document with its set's size and digest; at the end a row for each block of the shingle count."""
    cells = np.zeros(1 << CELL_BITS, np.uint32)
    names = ["doc_id", "n_shingles", "digest_a", "digest_b", "block", "counts"]
    for batch in blocks(batches):
        size, first, second = [], [], []
        for found in shingle_sets(batch.column("text")):
            size.append(len(found))
            first.append(np.add.reduce(mix(found)))
            second.append(np.add.reduce(mix(found ^ np.uint64(0x5851F42D4C957F2D))))
            np.add.at(cells, (found >> np.uint64(64 - CELL_BITS)).astype(np.intp), 1)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(size, pa.int64()), _signed(first), _signed(second), pa.nulls(len(size), pa.int32()), pa.nulls(len(size), pa.binary())], names=names)
    # Two bytes a cell: beyond that a shingle is common anyway, and counts only set an order.
    blocked = np.minimum(cells, 65_535).astype(np.uint16).reshape(-1, 1 << BLOCK_BITS)
    used = np.flatnonzero(blocked.any(axis=1))
    none = pa.nulls(len(used), pa.int64())
    yield pa.RecordBatch.from_arrays([none, none, none, none, pa.array(used.astype(np.int32)), pa.array([blocked[i].tobytes() for i in used])], names=names)


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of all tasks added up, each as its number of binary digits."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            total[block] = total.get(block, 0) + np.frombuffer(counts, np.uint16).astype(np.int64)
    if total:
        levels = [np.frexp(counts.astype(np.float64))[1].astype(np.uint8).tobytes() for counts in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(levels)], names=["block", "levels"])


def shingle_levels(summary: DataFrame) -> np.ndarray:
    """For every cell how common its shingles are, in binary digits: 4 MB, whatever the corpus."""
    levels = np.zeros((1 << CELL_BITS - BLOCK_BITS, 1 << BLOCK_BITS), np.uint8)
    counts = summary.where("block is not null").select("block", "counts").repartition("block")
    for block, found in counts.mapInArrow(_levels, "block int, levels binary").collect():
        levels[block] = np.frombuffer(found, np.uint8)
    return levels.ravel()


def postings(documents: DataFrame, levels: np.ndarray, similarity: Similarity) -> DataFrame:
    """(token, part, doc_id, n, rarer): each document in the lists of its rarest shingles; rarer: how many of its own are rarer."""
    shared = documents.sparkSession.sparkContext.broadcast(levels)

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = shared.value
        for batch in blocks(batches):
            rows = []
            for doc, found in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text")), strict=True):
                if n := len(found):
                    order = np.sort(levels[(found >> np.uint64(64 - CELL_BITS)).astype(np.intp)].astype(np.uint64) << np.uint64(58) | (found & np.uint64((1 << 58) - 1)))
                    # A partner has at least `percent` of n shingles, so that with fewer left the search may end.
                    rarest = order[: n * (100 - similarity.percent) // 100 + 1]
                    rows.append((doc, n, rarest))
            if not rows:
                continue
            sizes = [len(r[2]) for r in rows]
            tokens = np.concatenate([r[2] for r in rows])
            doc = np.repeat(np.array([r[0] for r in rows], np.int64), sizes)
            expected = np.exp2((tokens >> np.uint64(58)).astype(np.float64))
            parts = np.ceil(expected / LIST_ROWS).astype(np.uint64)
            part = np.where(parts > 1, (mix(doc.view(np.uint64)) % np.maximum(parts, 1)).astype(np.int64), -1)
            rarer = np.concatenate([np.arange(s) for s in sizes])
            yield pa.RecordBatch.from_arrays(
                [_signed(tokens), pa.array(part.astype(np.int32)), pa.array(doc), pa.array(np.repeat([r[1] for r in rows], sizes).astype(np.int32)), pa.array(rarer.astype(np.int32))],
                names=["token", "part", "doc_id", "n", "rarer"],
            )

    return documents.select("doc_id", "text").mapInArrow(posted, "token long, part int, doc_id long, n int, rarer int")


def outline(found: np.ndarray) -> bytes | None:
    """How many of a set's sorted hashes fall into each of about size / 4 equal ranges; None if a byte can't hold a count."""
    bits = max(4, (len(found) // 4).bit_length())
    counts = np.bincount((found >> np.uint64(64 - bits)).astype(np.intp), minlength=1 << bits)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else None


def most_shared(one: bytes, other: bytes) -> int:
    """No two sets with these outlines share more elements than this."""
    x, y = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    return int(np.minimum(x, y.reshape(len(x), -1).sum(axis=1)).sum())


def _sets(documents: DataFrame) -> DataFrame:
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = list(shingle_sets(batch.column("text")))
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32))
            columns = [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, _signed(np.concatenate(found))), pa.array([outline(x) for x in found], pa.binary()), pa.array([len(x) for x in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "shingles", "outline", "size"])

    return documents.select("doc_id", "text").mapInArrow(listed, "doc_id long, shingles array<long>, outline binary, size long")


def possible(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs (a, b) without those whose outlines rule a link out. An outline weighs a thirtieth of its set."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("outline").alias(f"{name}_outline"), F.col("size").alias(f"{name}_size"))

    def left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outlines = zip(*(batch.column(f"{name}_outline").to_pylist() for name in "ab"), strict=True)
            both = (batch.column("a_size").to_numpy() + batch.column("b_size").to_numpy()).tolist()
            kept = [x is None or y is None or similarity.linked(most_shared(x, y), n) for (x, y), n in zip(outlines, both, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_outline", "b_outline", "a_size", "b_size").mapInArrow(left, "a long, b long")


def verified(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Of the pairs (a, b) those that are linked, by their whole sets.

    Sets weigh more than the texts they come from, so only pairs that their outlines leave possible fetch them,
    and many pairs are compared in rounds: each frees its shuffle files before the next."""
    pairs = stored(possible(pairs, sets, similarity), "pairs")
    rounds = VERIFY_ROUNDS if pairs.count() > 20_000 else 1
    part = F.pmod(F.xxhash64("b"), F.lit(rounds))
    return reduce(DataFrame.union, [stored(_compared(pairs.where(part == i), sets, similarity), "verified") for i in range(rounds)])


def _compared(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    sides = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a").join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
    return sides.where(similarity.linked(F.size(F.array_intersect("of_a", "of_b")), F.size("of_a") + F.size("of_b"))).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component): for every document in a link (a, b) the smallest id that links reach.

    Each round moves all documents to their smallest neighbour and keeps the links between different
    ones, so that the number of links falls quickly."""
    links = stored(links, "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().withColumn("component", F.col("doc_id"))
    while not links.isEmpty():
        ends = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = stored(ends.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "moved")
        labels = stored(labels.join(moved, labels["component"] == moved["a"], "left").select("doc_id", F.coalesce("to", "component").alias("component")), "labels")
        links = links.join(moved, "a").select(F.col("to").alias("c"), "b").join(moved.withColumnRenamed("a", "b"), "b").select(F.col("c").alias("a"), F.col("to").alias("b"))
        links = stored(links.where("a <> b").distinct(), "links")
    return labels


def near_duplicates(documents: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of `documents` (doc_id long, text)."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summary = stored(documents.mapInArrow(_summaries, "doc_id long, n_shingles long, digest_a long, digest_b long, block int, counts binary"), "shingle-summaries")
    sized = summary.where("block is null").drop("block", "counts")
    digest = ["digest_a", "digest_b", "n_shingles"]
    first = sized.where("n_shingles > 0").groupBy(digest).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1 and first is not null")
    copies = stored(sized.join(first, digest).where("doc_id <> first").select("doc_id", "first").distinct(), "copies")

    # Lists with one member, or without members of fitting sizes, link nothing.
    rare = postings(among(documents.where("doc_id is not null"), copies.select("doc_id"), "left_anti"), shingle_levels(summary), similarity)
    whole = Window.partitionBy("token", "part")
    lists = rare.withColumns({"members": F.count("*").over(whole), "least": F.min("n").over(whole), "centre": F.min(F.struct("rarer", "doc_id", "n")).over(whole)})
    fits = similarity.linked(F.col("n") - F.col("rarer"), F.col("n") + F.col("least"))
    lists = stored(lists.where(((F.col("members") > 1) & fits) | (F.col("part") >= 0)).drop("members", "least", "part"), "lists")
    members = stored(lists.select("doc_id").union(lists.select("centre.doc_id")).distinct(), "members")
    sets = stored(_sets(among(documents, members, "left_semi")), "sets")

    near = similarity.linked(F.least("n", "centre.n"), F.col("n") + F.col("centre.n"))
    to_centres = lists.where((F.col("doc_id") != F.col("centre.doc_id")) & near).select(F.col("doc_id").alias("a"), F.col("centre.doc_id").alias("b")).distinct()
    joined = stored(components(verified(to_centres, sets, similarity)), "joined")

    # What is left: members of one list in different components.
    placed = lists.drop("centre").join(joined, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    shares = placed.groupBy("token", "component").agg(F.count("*").alias("members"))
    largest = shares.groupBy("token").agg(F.max(F.struct("members", "component"))["component"].alias("largest"), F.count("*").alias("components")).where("components > 1")
    mixed = stored(placed.join(largest.drop("components"), "token"), "mixed-lists")
    x, y = mixed.where("component <> largest").alias("x"), mixed.alias("y")
    left = F.least(F.col("x.n") - F.col("x.rarer"), F.col("y.n") - F.col("y.rarer"))
    apart = (F.col("x.component") != F.col("y.component")) & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.doc_id") < F.col("y.doc_id")))
    met = (F.col("x.token") == F.col("y.token")) & apart & similarity.linked(left, F.col("x.n") + F.col("y.n"))
    across = x.join(y, met).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    across = verified(across, sets, similarity)

    links = across.union(joined.select(F.col("doc_id").alias("a"), F.col("component").alias("b")).where("a <> b"))
    links = links.union(copies.select("doc_id", "first"))
    found = components(links)
    return sized.select("doc_id", "n_shingles").join(found, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
