"""A hidden Markov language model: the exact log10 probability of whole texts.

A token is a word, or the end of a text. The commonest words are symbols of their own; all others are
grouped into symbols by their last letters. Latent states emit symbols, and a word within its group has
the share of its count. So the forward recursion needs no table of all words, and the counts of rare
words are joined apart.

1. Words are counted over all training texts.
2. Baum-Welch: tasks sum expected counts of states and symbols, which are added up across partitions.
   Every round goes over all training texts, whose symbols are stored once.
3. For speed a text is cut into stretches. Each has a matrix that leads from the state before it to the state
   at its end; multiplied in order, they carry the recursions over the whole text, whatever its length.
   Both training and scoring do so.

Defined results: a null or empty text has the end as its only token; repeated rows count and are scored
each; without training texts every token is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .language import held_out
from .tables import stored
from .text import Words, blocks, hashes, mix, raw_bytes, split, sums

STATES = 8
COMMON = 4096
GROUPS = 1024
END = COMMON + GROUPS
SYMBOLS = END + 1
STRETCH = 256
# Steps of a stretch between two scalings that each precision can hold.
SCALED_EVERY = {np.float32: 4, np.float64: 16}
# Counts of at most so many of the commonest words are looked up in each task, 4 MB; those of all others are joined.
LOOKED_UP = 1 << 18
# Words are told apart by count in so many steps for each doubling.
COUNT_STEPS = 16
ROUNDS = 9
# Symbols are taken in blocks of so many bytes, two for each.
LINE_BYTES = 1 << 19


def _groups(words: Words, at: np.ndarray) -> np.ndarray:
    """The symbol of each word by its last three bytes."""
    last = np.zeros(len(at), np.uint64)
    for i in (1, 2, 3):
        place = words.end[at] - i
        last = last * np.uint64(256) + np.where(place >= words.start[at], words.data[np.maximum(place, 0)], 0).astype(np.uint64)
    return COMMON + (mix(last) % np.uint64(GROUPS)).astype(np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, symbol, n) over all texts; a word is named by its hash."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, size=4 << 20):
            words = split(batch.column("text"))
            keys, at, n = np.unique(hashes(words), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(_groups(words, at).astype(np.int32)), pa.array(n)], names=["word", "symbol", "n"])

    found = texts.select("text").mapInArrow(counted, "word long, symbol int, n long")
    return stored(found.groupBy("word").agg(F.first("symbol").alias("symbol"), F.sum("n").alias("n")), "word-counts")


@dataclass
class Model:
    """Counts of the commonest words (sorted by hash), sizes of the groups, and the hidden Markov model."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    group_sizes: np.ndarray
    ends: int
    moves: np.ndarray
    emits: np.ndarray

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, symbol and count of each word; the count is -1 if it must be joined."""
        keys, at, which = np.unique(hashes(words), return_index=True, return_inverse=True)
        symbols, counts = _groups(words, at), np.full(len(keys), -1)
        if len(self.words):
            place = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
            found = self.words[place] == keys
            symbols[found], counts[found] = self.symbols[place[found]], self.counts[place[found]]
        return keys[which], symbols[which], counts[which]

    def start(self) -> np.ndarray:
        """The lasting shares of the states, from which every text starts."""
        return np.linalg.matrix_power(self.moves, 256)[0]


def stretches(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts with their ends, and start and length of the stretches, in order."""
    with_ends = np.insert(symbols, first[1:], END)
    bounds = first + np.arange(len(first))
    number = -(-np.diff(bounds) // STRETCH)
    within = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    start = np.repeat(bounds[:-1], number) + within * STRETCH
    return with_ends, start, np.minimum(np.repeat(bounds[1:], number) - start, STRETCH)


def passages(model: Model, line: np.ndarray, start: np.ndarray, length: np.ndarray, kind: type = np.float64) -> tuple[np.ndarray, np.ndarray]:
    """A matrix for each stretch, from the state before it to the state at its end, scaled; and the logarithm of its scale."""
    order = np.argsort(-length, kind="stable")
    passed = np.tile(np.eye(STATES, dtype=kind), (len(start), 1, 1))
    scale = -np.log(SYMBOLS) * length[order]
    # Chances relative to those of evenly spread symbols stay near 1, so that a few steps need no scaling.
    moves, emits = model.moves.astype(kind), np.ascontiguousarray(SYMBOLS * model.emits.T, dtype=kind)
    longest = int(length.max()) if len(length) else 0
    for i in range(longest):
        live = int(np.searchsorted(-length[order], -i, side="left"))
        now = (passed[:live].reshape(-1, STATES) @ moves).reshape(live, STATES, STATES)
        np.multiply(now, emits[line[start[order[:live]] + i]][:, None, :], out=passed[:live])
        if i % SCALED_EVERY[kind] == 0 or i == longest - 1:
            # The last time, stretches that ended since are scaled too.
            rows = slice(None) if i == longest - 1 else slice(live)
            total = passed[rows].sum(axis=(1, 2))
            passed[rows] /= total[:, None, None]
            scale[rows] += np.log(total)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return passed[place], scale[place]


def log_likelihood(model: Model, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The natural logarithm of each text's probability as a sequence of symbols."""
    passed, scale = passages(model, *stretches(symbols, first))
    number = -(-(np.diff(first) + 1) // STRETCH)
    begin = np.cumsum(number) - number
    state, out = np.tile(model.start(), (len(number), 1)), np.zeros(len(number))
    for i in range(int(number.max()) if len(number) else 0):
        live = np.flatnonzero(number > i)
        at = begin[live] + i
        now = np.einsum("is,ist->it", state[live], passed[at])
        total = now.sum(axis=1)
        state[live] = now / total[:, None]
        out[live] += np.log(total) + scale[at]
    return out


def borders(model: Model, line: np.ndarray, start: np.ndarray, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each stretch takes over from the rest of its text: the shares of the states before it, given all that
    precedes, and the chance of all that follows by the state at its end. Text t has number[t] stretches."""
    before, after = np.tile(model.start().astype(np.float32), (len(start), 1)), np.ones((len(start), STATES), np.float32)
    several = np.repeat(number > 1, number)
    if several.any():
        passed = np.empty((len(start), STATES, STATES), np.float32)
        passed[several] = passages(model, line, start[several], length[several], np.float32)[0]
        begin = np.cumsum(number) - number
        later = [begin[number > i] + i for i in range(1, int(number.max()))]
        for at in later:
            state = np.einsum("is,ist->it", before[at - 1], passed[at - 1])
            before[at] = state / state.sum(axis=1, keepdims=True)
        for at in reversed(later):
            chance = np.einsum("ist,it->is", passed[at], after[at])
            after[at - 1] = chance / (before[at] * chance).sum(axis=1, keepdims=True)
    return before, after


def expected_counts(model: Model, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Expected moves between states, then emissions by state, over all texts."""
    line, start, length = stretches(symbols, first)
    number = -(-(np.diff(first) + 1) // STRETCH)
    entry, leave = borders(model, line, start, length, number)
    goes_on = np.ones(len(start), dtype=bool)
    goes_on[np.cumsum(number) - number] = False
    order = np.argsort(-length, kind="stable")
    start, length, entry, leave, goes_on = start[order], length[order], entry[order].T, leave[order].T, goes_on[order]
    live = np.searchsorted(-length, -np.arange(length.max() if len(length) else 0), side="left")
    # Symbol i of all stretches that have one stands in columns bounds[i] to bounds[i + 1].
    bounds = np.concatenate([[0], np.cumsum(live)]).astype(np.int64)
    steps = [slice(*pair) for pair in zip(bounds[:-1], bounds[1:])]
    at = np.concatenate([line[start[:n] + i] for i, n in enumerate(live)] or [line])
    # A row for each state. Shares are scaled at every step, so that single precision holds them; sums are double.
    back = model.moves.astype(np.float32)
    onward = model.emits.astype(np.float32).take(at, axis=1)
    ahead, behind = np.empty_like(onward), np.ones_like(onward)
    behind[:, bounds[length - 1] + np.arange(len(length))] = leave
    for i, now in enumerate(steps):
        state = back.T @ (ahead[:, bounds[i - 1] : bounds[i - 1] + live[i]] if i else entry) * onward[:, now]
        scale = 1 / state.sum(axis=0)
        np.multiply(state, scale, out=ahead[:, now])
        onward[:, now] *= scale
    # With the scales of the way ahead, ahead * behind adds up to 1 over the states.
    moves = np.zeros((STATES, STATES))
    for i in range(len(steps) - 1, 0, -1):
        before = slice(bounds[i - 1], bounds[i - 1] + live[i])
        after = onward[:, steps[i]] * behind[:, steps[i]]
        moves += ahead[:, before] @ after.T
        behind[:, before] = back @ after
    if steps:
        moves += entry[:, goes_on] @ (onward[:, steps[0]] * behind[:, steps[0]])[:, goes_on].T
    ahead *= behind
    return np.concatenate([(model.moves * moves).ravel(), *(np.bincount(at, share, SYMBOLS) for share in ahead)])


def symbol_lines(texts: DataFrame, model: Model) -> DataFrame:
    """The symbols of each text as 16-bit numbers, stored so that no round has to split and look up words."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = split(batch.column("text"))
            data = shared.value.look_up(words)[1].astype("<i2")
            offsets = (2 * words.first).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])], names=["symbols"])

    return stored(texts.select("text").mapInArrow(looked_up, "symbols binary"), "model-symbols")


def baum_welch_round(lines: DataFrame, model: Model) -> None:
    """Re-estimates the model in place from the expected counts over all lines of symbols."""
    shared = lines.sparkSession.sparkContext.broadcast(model)

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(STATES * (STATES + SYMBOLS))
        for batch in blocks(batches, "symbols", LINE_BYTES):
            data, offsets = raw_bytes(batch.column("symbols"))
            total += expected_counts(shared.value, data.view("<i2"), offsets // 2)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["cell", "value"])

    total = np.zeros(STATES * (STATES + SYMBOLS))
    cells = lines.mapInArrow(expected, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total[cells["cell"]] = cells["value"]
    moves, emitted = total[: STATES**2].reshape(STATES, STATES) + 0.1, total[STATES**2 :].reshape(STATES, SYMBOLS)
    model.moves = moves / moves.sum(axis=1, keepdims=True)
    smooth = emitted + 5 * (emitted.sum(axis=0) + 0.5) / (emitted.sum() + 0.5 * SYMBOLS)
    model.emits = smooth / smooth.sum(axis=1, keepdims=True)


def commonest(counts: DataFrame) -> DataFrame:
    """The words of the highest counts, at most LOOKED_UP of them; words of nearly equal counts are taken or left together."""
    step = F.floor(F.log2("n") * COUNT_STEPS)
    taken, least = 0, None
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        taken += row["count"]
        if taken > LOOKED_UP:
            break
        least = row["step"]
    return counts.where(step >= least if least is not None else F.lit(False))


def fit(texts: DataFrame, counts: DataFrame, seed: int = 1) -> Model:
    """A model of `texts` (doc_id, text), given their word counts."""
    top = commonest(counts).toPandas().astype("int64").sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    own = min(COMMON, len(top))
    top.loc[: own - 1, "symbol"] = np.arange(own)
    n, word = (int(top[c].iloc[own - 1]) for c in ("n", "word")) if own else (np.inf, 0)
    rare = (F.col("n") < n) | ((F.col("n") == n) & (F.col("word") > word))
    sizes = np.full(GROUPS, 0.5)
    for symbol, n, kinds in counts.where(rare).groupBy("symbol").agg(F.sum("n"), F.count("*")).collect():
        sizes[symbol - COMMON] = n + 0.5 * (kinds + 1)
    keys = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    number = texts.count()
    rng = np.random.default_rng(seed)
    moves = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
    emits = rng.gamma(2.0, size=(STATES, SYMBOLS))
    model = Model(keys[order], top["n"].to_numpy(np.int64)[order], top["symbol"].to_numpy(np.int64)[order], sizes, number, moves, emits / emits.sum(axis=1, keepdims=True))
    if number:
        lines = symbol_lines(texts, model)
        for _ in range(ROUNDS):
            baum_welch_round(lines, model)
    return model


def scored(documents: DataFrame, counts: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, base (sum of log10(count + 0.5)) and score of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with all that the task can tell, then one for each of its words whose count is to be joined."""
        rows = TaskContext.get().partitionId() << 40
        for batch in blocks(batches):
            model, words = shared.value, split(batch.column("text"))
            keys, symbols, counts = model.look_up(words)
            logs = np.where(counts >= 0, np.log10(np.maximum(counts, 0) + 0.5), 0.0)
            group = symbols >= COMMON
            within = np.where(group, logs - np.log10(model.group_sizes[np.maximum(symbols - COMMON, 0) % GROUPS]), 0.0)
            score = log_likelihood(model, symbols, words.first) / np.log(10) + sums(within, words.first)
            ids, n = batch.column("doc_id"), words.counts
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(n), pa.int64()), pa.array(rows + np.arange(len(n))), ids, pa.array(n + 1), pa.array(sums(counts > 0, words.first) + (model.ends > 0)), pa.array(sums(logs, words.first) + np.log10(model.ends + 0.5)), pa.array(score)],
                names=names,
            )
            joined = np.flatnonzero(counts < 0)
            none = pa.nulls(len(joined), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[joined].view(np.int64)), pa.array(rows + np.repeat(np.arange(len(n)), n)[joined]), pa.nulls(len(joined), ids.type), none, none, pa.nulls(len(joined), pa.float64()), pa.nulls(len(joined), pa.float64())],
                names=names,
            )
            rows += len(n)

    names = ["word", "row", "doc_id", "n_tokens", "n_known", "base", "score"]
    found = stored(documents.select("doc_id", "text").mapInArrow(local, f"word long, row long, doc_id {kind}, n_tokens long, n_known long, base double, score double"), "local-scores")
    rare = found.where("word is not null").select("word", "row").join(counts.select("word", "n"), "word", "left")
    log = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    rare = rare.groupBy("row").agg(F.count("n").alias("more_known"), F.sum(log).alias("more"))
    return found.where("word is null").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), *((F.col(c) + F.coalesce("more", F.lit(0.0))).alias(c) for c in ("base", "score"))
    )


def likelihoods(documents: DataFrame, teaches: Column) -> DataFrame:
    """Scores of all documents by a model of those that teach; base_score is that of single words by their counts."""
    texts = documents.where(teaches)
    counts = count_words(texts)
    model = fit(texts, counts)
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = total + model.ends, kinds + (model.ends > 0)
    base = F.col("base") - F.col("n_tokens") * float(np.log10(total + 0.5 * (kinds + 1)))
    return scored(documents, counts, model).select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document; a fifth of them, marked held_out, teach nothing."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return likelihoods(documents, ~held_out(5, 1)).withColumn("held_out", held_out(5, 1))
