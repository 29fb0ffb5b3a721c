"""Collocations: phrases of two to four words that occur together far more often than their parts would alone.

A phrase's 64-bit key begins with bits of its first two words, so that sorted keys lie in the order of a trie of word
ids. Each task counts phrases in containers below a shallow trie: a container that grows too large bursts into one for
each next word id, and when the task holds too many phrases, its largest subtree is spilled as a sorted run. Runs of all
tasks meet by prefix, where they are merged.

Most phrases are rare, and a frequent one has only frequent parts. So words are counted first, then pairs of frequent
words, then phrases of frequent pairs. What is frequent is handed to the next step as a bitmap of bounded size: it lets some
rare phrases through, whose counts then tell, and never holds a frequent one back.

Defined results: a null or empty text has no words; a null language is `und`; texts of any length are read whole;
repeated rows count each time; an empty table has no collocations; other columns are not read. Two phrases that begin
with the same words share a key with a chance of one in 2^52.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import stored
from .text import blocks, hashes, mix, split, sums

LONGEST = 4
LEAST_COUNT = 30
BEST_CUT = 2_000_000
# A candidate goes if a longer one holds it and is at least so frequent, in per cent.
COVERED_PERCENT = 80

# Punctuation and line ends part a text into pieces, spaces and tabs a piece into words.
PIECE_ENDS = ".,;:!?\n\v\f\r"
WORDS = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
_ENDS_PIECE = np.isin(np.arange(256), list(PIECE_ENDS.encode()))
_IN_WORD = ~_ENDS_PIECE & ~np.isin(np.arange(256), [9, 32])

# Bits of a key that name the first and the second word.
WORD_BITS = 6
BURST_KEYS = 1 << 16
TASK_KEYS = 3 << 20
# Words of the corpus for each partition in which runs are merged.
MERGED_WORDS = 2_000_000
MOST_BITMAP_BITS = 28
# Phrases of which a task remembers that it has named them.
REMEMBERED_KEYS = 1_000_000


class Phrases:
    """The phrases of some texts: word i begins the phrase keys[n - 1][i] of n words, if fits[n - 1][i]."""

    def __init__(self, texts: pa.Array, language: np.ndarray, longest: int):
        self.words = split(texts, _IN_WORD)
        self.row = np.repeat(np.arange(len(texts)), self.words.counts)
        word = mix(hashes(self.words) ^ language[self.row])
        piece = np.concatenate([[0], np.cumsum(_ENDS_PIECE[self.words.data])])[self.words.start] + self.row
        top = np.uint64(64 - WORD_BITS)
        self.keys, self.fits, joined = [word], [np.ones(len(word), bool)], word
        for n in range(2, longest + 1):
            joined = mix(joined[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ word[n - 1 :]) if len(joined) else joined
            first, second = (word[i : i + len(joined)] >> top << np.uint64(64 - (i + 1) * WORD_BITS) for i in (0, 1))
            self.keys.append(first | second[: len(joined)] | joined >> np.uint64(2 * WORD_BITS))
            self.fits.append(piece[: len(joined)] == piece[n - 1 :] if len(joined) else np.zeros(0, bool))

    def among(self, n: int, known: np.ndarray) -> np.ndarray:
        """Which words begin a phrase of n words that the bitmap holds."""
        cell = self.keys[n - 1] & np.uint64(len(known) * 8 - 1)
        return self.fits[n - 1] & (known[(cell >> np.uint64(3)).astype(np.intp)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")  # fast for a few sorted runs
    keys, counts = keys[order], counts[order]
    opens = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.intp)
    return keys[opens], sums(counts, np.append(opens, len(keys))) if len(keys) else counts


class Container:
    """Counts of the phrases below one node of the trie; new ones wait until they are worth a merge."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.merged = 0

    @property
    def size(self) -> int:
        return sum(len(keys) for keys, _ in self.parts)

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        if len(self.parts) > 1:
            self.parts = [_summed(*(np.concatenate(x) for x in zip(*self.parts, strict=True)))]
        self.merged = self.size
        return self.parts[0]

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        if self.size > 2 * self.merged + 1024:
            self.merge()


class PhraseTrie:
    """Counts of phrases in containers, each from its own lowest key up to the next one's."""

    def __init__(self, burst_keys: int = BURST_KEYS, most_keys: int = TASK_KEYS):
        self.burst_keys, self.most_keys = burst_keys, most_keys
        self.clear()

    def clear(self) -> None:
        self.lowest, self.depth, self.containers = [0], [0], [Container()]

    def _burst(self, i: int) -> None:
        """Replaces a container by one for every id of the next word."""
        keys, counts = self.containers[i].merge()
        depth = self.depth[i] + 1
        step = 1 << 64 - depth * WORD_BITS
        lowest = [self.lowest[i] + k * step for k in range(1 << WORD_BITS)]
        cuts = np.searchsorted(keys, np.array(lowest[1:], np.uint64)).tolist()
        parts = []
        for a, b in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            parts.append(Container())
            parts[-1].add(keys[a:b], counts[a:b])
        self.lowest[i : i + 1], self.depth[i : i + 1], self.containers[i : i + 1] = lowest, [depth] * len(parts), parts

    def add(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Counts the keys, and yields the sorted runs that are spilled."""
        keys, counts = np.unique(keys, return_counts=True)
        cuts = [0, *np.searchsorted(keys, np.array(self.lowest[1:], np.uint64)).tolist(), len(keys)]
        for i in range(len(self.containers) - 1, -1, -1):
            if cuts[i] < cuts[i + 1]:
                self.containers[i].add(keys[cuts[i] : cuts[i + 1]], counts[cuts[i] : cuts[i + 1]])
                if self.containers[i].size > self.burst_keys and self.depth[i] < 2:
                    self._burst(i)
        while sum(c.size for c in self.containers) > self.most_keys:
            yield self._spill()

    def _spill(self) -> tuple[np.ndarray, np.ndarray]:
        """Takes out all that lies below the first word id with most phrases."""
        ids = [low >> 64 - WORD_BITS for low in self.lowest]
        sizes = np.bincount(ids, [c.size for c in self.containers])
        a, b = (f(ids, int(sizes.argmax())) for f in (list.index, bisect_right))
        taken = [c.merge() for c in self.containers[a:b] if c.parts]
        self.containers[a:b] = [Container() for _ in range(a, b)]
        return tuple(np.concatenate(x) for x in zip(*taken, strict=True))

    def rest(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        taken = [c.merge() for c in self.containers if c.parts]
        self.clear()
        if taken:
            yield tuple(np.concatenate(x) for x in zip(*taken, strict=True))


def _merged(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The frequent phrases of runs that are sorted by prefix; one prefix is held at a time."""

    def frequent(runs: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        keys, counts = _summed(np.frombuffer(b"".join(r[0] for r in runs), np.uint64), np.frombuffer(b"".join(r[1] for r in runs), np.uint32))
        kept = counts >= least
        return pa.RecordBatch.from_arrays([pa.array(keys[kept].view(np.int64)), pa.array(counts[kept].astype(np.int64))], names=["key", "f"])

    at, runs = None, []
    for batch in batches:
        for prefix, *run in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if prefix != at and runs:
                yield frequent(runs)
                runs = []
            at = prefix
            runs.append(run)
    if runs:
        yield frequent(runs)


def count_phrases(texts: DataFrame, sizes: list[int], known: dict[int, np.ndarray], partitions: int, least: int) -> DataFrame:
    """(key, f) of all phrases of these sizes in `texts` (text, language) that occur `least` times or more.

    `known` has bitmaps of the frequent phrases of fewer words; phrases without them are not counted."""
    shared = texts.sparkSession.sparkContext.broadcast(known)
    shift = np.uint64(64 - min(48, partitions.bit_length() + 4))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def cut(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            prefix = (keys >> shift).astype(np.int64)
            opens = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]])).tolist()
            ranges = list(zip(opens, [*opens[1:], len(keys)], strict=True))
            counts = counts.astype(np.uint32)
            return pa.RecordBatch.from_arrays([pa.array(prefix[opens]), pa.array([keys[a:b].tobytes() for a, b in ranges]), pa.array([counts[a:b].tobytes() for a, b in ranges])], names=["prefix", "keys", "counts"])

        trie = PhraseTrie()
        for batch in blocks(batches):
            found = Phrases(batch.column("text"), batch.column("language").to_numpy().view(np.uint64), max(sizes))
            inside = {n: found.among(n, bits) for n, bits in shared.value.items()}
            for n in sizes:
                fits = found.fits[n - 1]
                if inside:
                    part = max(k for k in inside if k < n)
                    fits = reduce(np.logical_and, (inside[part][i : i + len(fits)] for i in range(n - part + 1)), fits)
                if fits.any():
                    for run in trie.add(found.keys[n - 1][fits]):
                        yield cut(*run)
        for run in trie.rest():
            yield cut(*run)

    dealt = texts.select("text", "language").mapInArrow(runs, "prefix long, keys binary, counts binary").repartition(partitions, "prefix").sortWithinPartitions("prefix")
    return stored(dealt.mapInArrow(lambda batches: _merged(batches, least), "key long, f long"), "frequent-phrases")


def bitmap(keys: DataFrame) -> np.ndarray:
    """A bit for each key, by its lowest bits: 16 bits a key, and 32 MB at most."""
    bits = min(MOST_BITMAP_BITS, max(16, (16 * keys.count()).bit_length()))
    cell = keys.select(F.col("key").bitwiseAND(F.lit((1 << bits) - 1)).alias("cell")).withColumn("block", F.shiftright("cell", 15))

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            cells, of = (column.to_numpy() for column in batch.columns)
            for block in np.unique(of).tolist():
                found.setdefault(block, np.zeros(1 << 15, bool))[cells[of == block] & 0x7FFF] = True
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(list(found)), pa.array([np.packbits(x, bitorder="little").tobytes() for x in found.values()])], names=["block", "bits"])

    whole = np.zeros(1 << bits - 3, np.uint8)
    for block, part in cell.repartition("block").mapInArrow(filled, "block long, bits binary").collect():
        whole[block << 12 : block + 1 << 12] = np.frombuffer(part, np.uint8)
    return whole


def spelled(texts: DataFrame, known: dict[int, np.ndarray], wanted: np.ndarray) -> DataFrame:
    """(key, lang, phrase) of the wanted phrases; a task gives most of them once."""
    shared = texts.sparkSession.sparkContext.broadcast((known, wanted))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known, wanted), seen = shared.value, set()
        for batch in blocks(batches):
            found = Phrases(batch.column("text"), batch.column("language").to_numpy().view(np.uint64), LONGEST)
            parts, rows = None, []
            for n, bits in known.items():
                # A phrase is looked up only if both of its parts are frequent, so that few rare ones slip through.
                inside = found.among(n, bits)
                parts = inside if parts is None else inside & parts[: len(inside)] & parts[1:]
                at = np.flatnonzero(parts & found.among(n, wanted))
                keys, first = np.unique(found.keys[n - 1][at], return_index=True)
                rows += ((k, i, n) for k, i in zip(keys.tolist(), at[first].tolist(), strict=True) if k not in seen)
            if not rows:
                continue
            if len(seen) > REMEMBERED_KEYS:
                seen.clear()
            seen.update(row[0] for row in rows)
            phrases = [b" ".join(found.words.text(j) for j in range(i, i + n)).decode("utf-8", "replace") for _, i, n in rows]
            keys, at = np.array([row[0] for row in rows], np.uint64), found.row[[row[1] for row in rows]]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("lang").take(pa.array(at)), pa.array(phrases)], names=["key", "lang", "phrase"])

    return texts.mapInArrow(written, "key long, lang string, phrase string")


def named(texts: DataFrame, phrases: DataFrame, known: dict[int, np.ndarray], words: int) -> DataFrame:
    """(key, f, lang, phrase) of the counted phrases (key, f).

    Common phrases lie in every part of the corpus, so most are named from a small part of it. Only those still without a
    name are looked for in a larger part, and the last ones in all texts."""
    share, names, left = min(1.0, 2 * MERGED_WORDS / max(words, 1)), [], phrases.select("key")
    while True:
        part = texts if share >= 1 else texts.where(F.rand(0) < share)
        found = spelled(part, known, bitmap(left)).groupBy("key").agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase"))
        names.append(stored(found.join(left, "key", "left_semi"), "phrase-names"))
        if share >= 1:
            return phrases.join(reduce(DataFrame.union, names), "key")
        left, share = stored(left.join(names[-1], "key", "left_anti"), "phrases-without-name"), min(1.0, 32 * share)


def frequent_phrases(documents: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, f) of all phrases of up to four words that occur `least` times or more in a language, words
    joined by spaces and A to Z in lower case; and (lang, n), all word occurrences of each language."""
    lang = F.coalesce("lang", F.lit("und"))
    texts = documents.select("text", lang.alias("lang"), F.xxhash64(lang).alias("language"))
    totals = stored(texts.groupBy("lang").agg(F.coalesce(F.sum(F.regexp_count("text", F.lit(WORDS))), F.lit(0)).cast("long").alias("n")), "words-by-language")
    size = totals.agg(F.sum("n")).first()[0] or 0
    partitions = size // MERGED_WORDS + 1
    words = count_phrases(texts, [1], {}, partitions, least)
    known = {1: bitmap(words)}
    pairs = count_phrases(texts, [2], known, partitions, least)
    known[2] = bitmap(pairs)
    longer = count_phrases(texts, [3, 4], known, partitions, least)
    known |= dict.fromkeys((3, 4), bitmap(longer))
    counted = stored(words.union(pairs).union(longer), "counted-phrases")
    return stored(named(texts, counted, known, size).select("lang", "phrase", "f"), "phrases"), totals


def _exact(count: Column) -> Column:
    return count.cast("decimal(20,0)")


def scored(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of the phrases (lang, phrase, f) of two or more words. A phrase is cut into the two
    parts, of counts l and r, that give the lowest score 2,000,000 * a / (l + r), rounded down."""
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    cuts = F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda k: F.struct(k.alias("k"), part(F.lit(1), k).alias("first"), part(k + 1, F.size(words) - k).alias("rest")))
    cut = phrases.where(F.size(words) > 1).select("lang", "phrase", F.col("f").alias("a"), F.inline(cuts))
    counts = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    both = cut.join(counts("first", "l"), ["lang", "first"]).join(counts("rest", "r"), ["lang", "rest"])
    whole = both.withColumn("times", _exact(F.col("a")) * BEST_CUT).withColumn("apart", _exact(F.col("l")) + F.col("r"))
    return whole.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("times div apart").alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def without_covered(candidates: DataFrame) -> DataFrame:
    """The candidates (lang, phrase, a, ...) but those within a longer one that is nearly as frequent."""
    words = F.split("phrase", " ")
    size = F.size(words)
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))))
    within = candidates.where(size > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    covered = _exact(F.col("longer")) * 100 >= _exact(F.col("a")) * COVERED_PERCENT
    return candidates.join(within, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False))).drop("longer")


def collocations(documents: DataFrame, best: int = 2_000, least: int = LEAST_COUNT) -> DataFrame:
    """The `best` collocations of every language in `documents` (text, lang): lang, rank, phrase, a, l, r, n, score."""
    phrases, totals = frequent_phrases(documents, least)
    found = without_covered(stored(scored(phrases), "phrase-scores"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    return top.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best collocations of every language."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet").select("text", "lang"))
