"""Pack tokenised documents into training sequences of a fixed length.

Each partition keeps a bounded number of open windows. A document goes to the window that it fills
best. If none has room and no more may be opened, the fullest is closed: the document's first tokens
fill it up, and the rest is placed again. At the end of a partition the open windows are merged into
full ones. What then remains is cut into sequences whose lengths are powers of two, which loaders
batch without padding.

Nothing is shuffled, and a task holds no more than its open windows and one block of texts; a lost
task is packed again with the same result.

Defined results: a null or empty text has the end token alone; a text of any length is cut as often
as needed; repeated rows are packed each; an empty table has no pieces; other columns are not read.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import Words, blocks, hashes, mix, raw_bytes, split

LENGTH = 4096
OPEN_WINDOWS = 64
# A window with less room than this is closed with padding, as shorter pieces are of no use.
LEAST_PIECE = 16
# A worker remembers the ids of the words it met last: of so many at least, and of twice as many at most.
# Most words of a large corpus are rare; those that come again soon are far fewer.
CACHED_WORDS = 150_000
# Words tokenised at a time: the tokenizer's own result for a word takes many times the memory of its ids.
BATCHED_WORDS = 4_000
# Bytes of text taken at a time, as the arrays made of them take some fifty times as much.
BLOCK_BYTES = 1 << 18
# Sequences handed to Spark at a time.
BATCHED_SEQUENCES = 64

_LETTER = np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))
_MARK = np.isin(np.arange(256), list(b".,;:!?"))


def _cut_words(words: Words) -> Words:
    """The words, cut between a letter and a punctuation mark, so that fewer of them differ."""
    opens, closes = np.zeros((2, len(words.data) + 1), bool)
    opens[1:-1] = closes[1:-1] = _LETTER[words.data[:-1]] & _MARK[words.data[1:]]
    opens[words.start], closes[words.end] = True, True
    start = np.flatnonzero(opens)
    return Words(words.data, words.offsets, start, np.flatnonzero(closes), np.searchsorted(start, words.offsets))


class WordTokens:
    """Token ids of texts, by tokenising each distinct word once.

    Holds for tokenizers that ignore case and white space, and that join no letter to a punctuation mark after it.
    Names of special tokens, which do have a case, are tokenised as they are."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[int, bytes] = {}  # ids as 32-bit numbers
        self.earlier: dict[int, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, keys: list[int], text: Callable[[int], bytes]) -> None:
        """Sees to it that the ids of all keys are known; text(i) is the word of keys[i]."""
        if len(self.known) > CACHED_WORDS:
            self.known, self.earlier = {}, self.known
        known, earlier = self.known, self.earlier
        missing = [i for i, k in enumerate(keys) if k not in known]
        known.update((keys[i], earlier[keys[i]]) for i in missing if keys[i] in earlier)
        new = [i for i in missing if keys[i] not in known]
        for i in range(0, len(new), BATCHED_WORDS):
            some = new[i : i + BATCHED_WORDS]
            known.update(zip((keys[i] for i in some), self._ids([text(i).decode("utf-8", "replace") for i in some]), strict=True))

    def encode(self, texts: pa.Array, end: int) -> Iterator[np.ndarray]:
        """For every text its ids, then `end`."""
        words = _cut_words(split(texts))
        hashed, written = hashes(words), words
        special = np.flatnonzero((words.data[:-1] == ord("<")) & (words.data[1:] == ord("|")))
        if len(special):
            # A word with the name of a special token is told from the same name in another case.
            written = replace(words, data=raw_bytes(texts)[0])
            of = np.unique(np.searchsorted(words.start, special, side="right") - 1)
            hashed[of] = mix(hashed[of] ^ hashes(replace(written, start=words.start[of], end=words.end[of])))
        keys, at, which = np.unique(hashed, return_index=True, return_inverse=True)
        keys, at = keys.tolist(), at.tolist()
        self._learn(keys, lambda i: written.text(at[i]))
        ids = [self.known[k] for k in keys] + [array("I", [end]).tobytes()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        # The end is a word of its own after each text.
        order = np.insert(which, words.first[1:], len(keys))
        length, begin = sizes[order], (np.cumsum(sizes) - sizes)[order]
        stop = np.cumsum(length)
        tokens = flat[np.repeat(begin - (stop - length), length) + np.arange(int(length.sum()))]
        bounds = np.concatenate([[0], stop])[words.first + np.arange(len(words.first))]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            yield tokens[a:b]


@lru_cache(2)
def word_tokens(path: str) -> WordTokens:
    """One for each Python worker, as loading a tokenizer takes a while."""
    return WordTokens(path)


class Packer:
    """The open windows of one partition. A piece is (document, start, tokens, tokens of the document)."""

    def __init__(self, length: int = LENGTH, windows: int = OPEN_WINDOWS, least_piece: int = LEAST_PIECE):
        self.length, self.windows, self.least_piece = length, windows, least_piece
        self.room: list[tuple[int, int]] = []  # sorted: room left, window
        self.pieces: dict[int, list] = {}
        self.opened = 0

    def _put(self, window: int, room: int, piece: tuple) -> Iterator[list]:
        self.pieces[window].append(piece)
        if room := room - len(piece[2]):
            insort(self.room, (room, window))
        else:
            yield self.pieces.pop(window)

    def add(self, document: object, tokens: np.ndarray) -> Iterator[list]:
        """Places a document, and yields the sequences that are complete, each a list of pieces."""
        start, total = 0, len(tokens)
        while total - start >= self.length:
            yield [(document, start, tokens[start : start + self.length], total)]
            start += self.length
        while start < total:
            i = bisect_left(self.room, (total - start, -1))
            if i == len(self.room) and i < self.windows:
                self.opened += 1
                self.pieces[self.opened] = []
                room, window = self.length, self.opened
            else:
                room, window = self.room.pop(i if i < len(self.room) else 0)
            if room < total - start and room < self.least_piece:
                yield self.pieces.pop(window)
                continue
            stop = min(total, start + room)
            yield from self._put(window, room, (document, start, tokens[start:stop].copy(), total))
            start = stop

    def rest(self) -> Iterator[list]:
        """Merges the open windows into full sequences, then into ever shorter powers of two."""
        left = [p for pieces in self.pieces.values() for p in pieces]
        total, i, used = sum(len(p[2]) for p in left), 0, 0
        while total:
            size = self.length if total >= self.length else 1 << total.bit_length() - 1
            total, room, sequence = total - size, size, []
            while room:
                document, start, tokens, all_tokens = left[i]
                part = tokens[used : used + room]
                sequence.append((document, start + used, part, all_tokens))
                room, used = room - len(part), used + len(part)
                if used == len(tokens):
                    i, used = i + 1, 0
            yield sequence


def pack(documents: DataFrame, tokenizer: str, end: int, length: int = LENGTH, windows: int = OPEN_WINDOWS) -> DataFrame:
    """One row per piece of `documents` (doc_id, text): start and doc_tokens within the document, sequence_id and
    offset in the sequence, and its ids as `tokens`, little-endian unsigned 32-bit numbers.

    `tokenizer` is the path of a tokenizers file at every executor; each document ends with the id `end`."""
    schema = T.StructType(
        [documents.schema["doc_id"]]
        + [T.StructField(n, T.LongType()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")]
        + [T.StructField("tokens", T.BinaryType())]
    )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = word_tokens(tokenizer), Packer(length, windows)
        number, id_type = TaskContext.get().partitionId() << 40, None
        rows: list[tuple] = []

        def sequences() -> Iterator[list]:
            nonlocal id_type
            for batch in blocks(batches, size=BLOCK_BYTES):
                id_type = batch.column("doc_id").type
                for document, tokens in zip(batch.column("doc_id").to_pylist(), words.encode(batch.column("text"), end), strict=True):
                    yield from packer.add(document, tokens)
            yield from packer.rest()

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            return pa.RecordBatch.from_arrays([pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:6]), pa.array(columns[6], pa.binary())], names=schema.names)

        for sequence in sequences():
            offset = 0
            for document, start, tokens, total in sequence:
                rows.append((document, start, len(tokens), total, number, offset, tokens.astype("<u4").tobytes()))
                offset += len(tokens)
            number += 1
            if number % BATCHED_SEQUENCES == 0:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    return documents.select("doc_id", "text").mapInArrow(packed, schema)


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Every piece of the documents in sequences of 4,096 tokens, with a checksum in place of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(documents, tokenizer, end=2)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, packed."""
    return packed_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"))
