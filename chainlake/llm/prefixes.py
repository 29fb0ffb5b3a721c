"""The prefix tree of conversations: which turns many of them begin with, and what sharing those would save.

Conversations are dealt to shards of bounded size. A shard indexes every (position, turn) to a bitmap of the
conversations that have it there, and walks its tree depth first: the members of a node intersected with the
bitmaps of their next turns are its children, and counting bits counts conversations. A node of all shards is
known by a digest of its turns, so that counts of shards add up however common a beginning is.

Sums over whole subtrees need no round for every depth. Each node counts in one of the shards that hold it, in
which all nodes above it lie as well; there its subtree is one run of the walk.

Defined results: a null role or text is empty; a row with a null position only names its conversation, which may
have no turns; turns of one conversation at the same position follow each other in a fixed order; repeated rows
are turns each; rows with a null conv_id are left out; no conversations have no tree; other columns are not read.
One conversation's digests, 40 bytes a turn, must fit into a task's memory.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored, word_count
from .text import mix

SHARD_CONVERSATIONS = 4_096
SHARD_TURNS = 50_000

PATH = ["path_a", "path_b"]
NODES = "path_a long, path_b long, shard long, at int, size int, up int, depth long, n long, least long, words long, ends array<long>"


def _whole_conversations(batches: Iterator[pa.RecordBatch], turns: int) -> Iterator[pa.Table]:
    """The rows, sorted by conv_id, in tables of about so many; no conversation is cut."""
    held, limit = [], turns
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < limit:
            continue
        table = pa.Table.from_batches(held)
        ids = table["conv_id"].to_numpy()
        last = int(np.searchsorted(ids, ids[-1]))
        if last:
            yield table.slice(0, last)
        held = table.slice(last).combine_chunks().to_batches()
        limit = max(turns, 2 * (len(ids) - last))
    if held:
        yield pa.Table.from_batches(held)


class Shard:
    """Some conversations: row start[c] + d - 1 of `keys` is turn d of conversation c, which has length[c] turns."""

    def __init__(self, keys: list[tuple[int, int]], start: list[int], length: list[int]):
        self.keys, self.start, self.length = keys, start, length
        self.having: dict[tuple, int] = {}
        self.ended: dict[int, int] = {}
        for c, (first, turns) in enumerate(zip(start, length, strict=True)):
            bit = 1 << c
            self.ended[turns] = self.ended.get(turns, 0) | bit
            for d in range(1, turns + 1):
                turn = (d, *keys[first + d - 1])
                self.having[turn] = self.having.get(turn, 0) | bit

    def walk(self) -> Iterator[tuple[int, int, int, int, int, int]]:
        """Runs of nodes in depth-first order: (first member, depth, nodes, members, run above, bitmap of those that
        end in the last node). A single conversation's own turns are one run, all other nodes a run each."""
        stack, runs = [((1 << len(self.start)) - 1, 0, -1)], 0
        while stack:
            members, depth, above = stack.pop()
            first = (members & -members).bit_length() - 1
            if members.bit_count() == 1:
                yield first, depth, self.length[first] - depth + 1, 1, above, members
            else:
                ends = members & self.ended.get(depth, 0)
                yield first, depth, 1, members.bit_count(), above, ends
                left, children = members & ~ends, []
                while left:
                    c = (left & -left).bit_length() - 1
                    child = members & self.having[(depth + 1, *self.keys[self.start[c] + depth])]
                    children.append((child, depth + 1, runs))
                    left &= ~child
                stack += reversed(children)
            runs += 1


def _bits(bitmap: int) -> list[int]:
    found = []
    while bitmap:
        low = bitmap & -bitmap
        found.append(low.bit_length() - 1)
        bitmap ^= low
    return found


def _nodes(table: pa.Table, number: int) -> pa.RecordBatch:
    """The nodes of one shard in the order of the walk, with their places in it."""
    ids = table["conv_id"].to_numpy()
    turn = table["position"].is_valid().to_numpy()
    opens = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    conversations = ids[opens]
    # Rows that only name their conversation are dropped, after every conversation has its place.
    length = np.add.reduceat(turn.astype(np.int64), opens)
    start = np.cumsum(length) - length
    lanes = [table[name].to_numpy()[turn].view(np.uint64) for name in ("key_a", "key_b")]
    words = table["words"].to_numpy()[turn]

    place = (np.arange(len(words)) - np.repeat(start, length)).astype(np.uint64)
    paths = []
    for keys in lanes:
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(keys ^ mix(place + np.uint64(1))), dtype=np.uint64)])
        paths.append(total[1:] - np.repeat(total[start], length))

    walked = list(Shard(list(zip(*(x.tolist() for x in lanes), strict=True)), start.tolist(), length.tolist()).walk())
    first, depth, nodes, members, above = np.array([run[:5] for run in walked], np.int64).T
    begin = np.cumsum(nodes) - nodes
    below = nodes.copy()
    for i in range(len(walked) - 1, 0, -1):
        below[above[i]] += below[i]

    run = np.repeat(np.arange(len(walked)), nodes)
    at = np.arange(len(run))
    inside = at - begin[run]
    up = np.where(inside > 0, at - 1, np.where(above[run] >= 0, begin[above[run]], -1))
    deep = depth[run] + inside
    row = start[first[run]] + deep - 1
    of_turn = lambda values: np.where(deep > 0, values[np.maximum(row, 0)], np.zeros(1, values.dtype)) if len(values) else np.zeros(len(deep), values.dtype)

    ends = [_bits(run[5]) for run in walked]
    ending = np.zeros(len(run) + 1, np.int64)
    ending[begin + nodes] = [len(x) for x in ends]
    listed = pa.ListArray.from_arrays(pa.array(np.cumsum(ending).astype(np.int32)), pa.array(conversations[[c for x in ends for c in x]]))
    columns = [of_turn(p).view(np.int64) for p in paths]
    columns += [np.full(len(run), number), at.astype(np.int32), (below[run] - inside).astype(np.int32), up.astype(np.int32), deep, members[run], conversations[first[run]], of_turn(words)]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), listed], names=[field.split(" ")[0] for field in NODES.split(", ")])


def shard_trees(turns: DataFrame, conversations: int = SHARD_CONVERSATIONS, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The tree of every shard of `turns` (conv_id, position, role, text), a row for each node."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    keyed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "position", F.xxhash64(role, text).alias("key_a"), F.xxhash64(F.lit(1), text, role).alias("key_b"), word_count(text).alias("words")
    )

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for table in _whole_conversations((b for b in batches if b.num_rows), shard_turns):
            ids = table["conv_id"].to_numpy()
            opens = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))[::conversations].tolist()
            for a, b in zip(opens, [*opens[1:], len(ids)], strict=True):
                yield _nodes(table.slice(a, b - a), number)
                number += 1

    return keyed.repartition("conv_id").sortWithinPartitions("conv_id", "position", "key_a", "key_b").mapInArrow(trees, NODES)


def _subtree_sums(shard: pa.Table) -> pa.Table:
    """Of one shard's nodes those sums that count here: children, leaves and saved words."""
    shard = shard.sort_by("at")
    value = {name: shard[name].to_numpy() for name in ("at", "size", "up", "conv_id", "counts", "leaf", "saved")}
    at, up, stop = value["at"], value["up"], value["at"] + value["size"]

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values.astype(np.int64))])
        return total[stop] - total[at]

    children = np.bincount(up[(up >= 0) & value["counts"]], minlength=len(at))
    parent = pa.array(value["conv_id"][np.maximum(up, 0)], mask=up < 0)
    kept = shard.select([*PATH, "depth", "conv_id", "n_convs"])
    for name, column in (("parent_conv_id", parent), ("n_children", children), ("n_leaves", below(value["leaf"])), ("saved_tokens", below(value["saved"]))):
        kept = kept.append_column(name, pa.array(column))
    return kept


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each node's conversations from rows sorted by node and conversation; a node's rows may span batches."""
    node, digest = None, None
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=[*PATH, "ends_sha256"])
    for batch in batches:
        a, b, ids = (batch.column(i).to_numpy() for i in range(3))
        edges = [0, *(np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1).tolist(), len(a)]
        done = []
        for i, j in itertools.pairwise(edges) if len(a) else ():
            listed = ",".join(map(str, ids[i:j].tolist())).encode()
            if node == (a[i], b[i]):
                digest.update(b"," + listed)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a[i], b[i]), hashlib.sha256(listed)
        if done:
            yield batch_of(done)
    if node:
        yield batch_of([(*node, digest.hexdigest())])


def prefix_tree(turns: DataFrame, conversations: int = SHARD_CONVERSATIONS, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """A row for each distinct beginning of the conversations `turns` (conv_id, position, role, text), the empty one
    included: conv_id, its smallest member; depth, its turns; parent_conv_id, the parent's conv_id; n_convs; n_children;
    n_leaves, the nodes without children in its subtree; saved_tokens, the words that its subtree's conversations need not
    repeat; ends_sha256 of the comma-joined ids of the conversations that end here."""
    nodes = stored(shard_trees(turns, conversations, shard_turns), "prefix-shards")
    whole = nodes.groupBy(PATH).agg(F.sum("n").alias("n_convs"), F.min("least").alias("conv_id"), F.min_by("shard", "least").alias("home"), F.max("size").alias("_size"))
    counts = F.col("shard") == F.col("home")
    placed = nodes.drop("ends").join(whole, PATH).select(
        *PATH, "shard", "at", "size", "up", "depth", "conv_id", "n_convs", counts.alias("counts"), (counts & (F.col("_size") == 1)).alias("leaf"),
        F.when(counts, (F.col("n_convs") - 1) * F.col("words")).otherwise(0).alias("saved"),
    )
    sums = ["n_children", "n_leaves", "saved_tokens"]
    keys = [*PATH, "depth", "conv_id", "n_convs", "parent_conv_id"]
    summed = placed.groupBy("shard").applyInArrow(_subtree_sums, ", ".join(f"{name} long" for name in keys + sums)).groupBy(keys).agg(*(F.sum(name).alias(name) for name in sums))

    ended = nodes.select(*PATH, F.explode("ends").alias("conv_id")).repartition(*PATH).sortWithinPartitions(*PATH, "conv_id")
    digests = ended.mapInArrow(_end_digests, "path_a long, path_b long, ends_sha256 string")
    nobody = F.sha2(F.lit(""), 256)
    return summed.join(digests, PATH, "left").select("conv_id", "depth", "parent_conv_id", "n_convs", *sums, F.coalesce("ends_sha256", nobody).alias("ends_sha256"))
