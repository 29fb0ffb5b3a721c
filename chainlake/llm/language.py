"""Language identification by cross-parsing.

A suffix automaton over labelled words of a language knows all their substrings. Parsing a text with
it takes the longest known match again and again; the fewer such phrases, the closer the text is to
the language. Phrases end at word boundaries, so that each distinct word of a block of texts is parsed
once; scripts without blanks and encoded data are parsed in pieces of LONGEST_WORD bytes. The language that needs the fewest phrases per letter wins.

The automata are fitted on a bounded sample (SAMPLE_TEXTS texts, SAMPLE_CHARACTERS characters of each, and
SAMPLE_LETTERS letters of distinct words a language); every text is then scored whole, in one pass without a shuffle.

Defined results: a null text, or one without any letter, is `und` with score 0; ties go to the first
language by name; rows with a null language teach nothing; without any labelled text all are `und`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import blocks, hashes, split, sums

SAMPLE_TEXTS = 300
SAMPLE_CHARACTERS = 5_000
SAMPLE_LETTERS = 15_000
LONGEST_WORD = 512
UNKNOWN = "und"

_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[97:123] = _IN_WORD[128:] = True


class SuffixAutomaton:
    """All substrings of a byte string: `step[state, symbol[byte]]` is the next state, or -1. State 0 is the start."""

    def __init__(self, text: bytes):
        links, lengths, moves, last = [-1], [0], [{}], 0
        for byte in text:
            new = len(moves)
            lengths.append(lengths[last] + 1)
            links.append(0)
            moves.append({})
            at = last
            while at >= 0 and byte not in moves[at]:
                moves[at][byte] = new
                at = links[at]
            if at >= 0:
                found = moves[at][byte]
                if lengths[found] > lengths[at] + 1:
                    copy = len(moves)
                    lengths.append(lengths[at] + 1)
                    links.append(links[found])
                    moves.append(dict(moves[found]))
                    links[found] = copy
                    while at >= 0 and moves[at].get(byte) == found:
                        moves[at][byte] = copy
                        at = links[at]
                    found = copy
                links[new] = found
            last = new
        self.symbol = np.zeros(256, np.intp)
        known = sorted(set(text))
        self.symbol[known] = np.arange(1, len(known) + 1)
        self.step = np.full((len(moves), len(known) + 1), -1, np.int32)
        for state, onward in enumerate(moves):
            for byte, then in onward.items():
                self.step[state, self.symbol[byte]] = then

    def phrases(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Longest-match phrases of each word data[start:end], with a blank on either side."""
        blank = self.symbol[32]
        count = np.ones(len(start), np.int64)
        state = np.full(len(start), max(self.step[0, blank], 0), np.int32)
        order = np.argsort(start - end, kind="stable")  # longest first
        start, length = start[order], (end - start)[order]
        for i in range(int(length[0]) + 1 if len(length) else 0):
            live = int(np.searchsorted(-length, -i, side="right"))
            at = start[:live] + np.minimum(i, length[:live] - 1)
            byte = np.where(length[:live] == i, blank, self.symbol[data[at]])
            then = self.step[state[:live], byte]
            ends = then < 0
            count[:live] += ends | (state[:live] == 0)  # an unknown letter is a phrase of its own
            state[:live] = np.where(ends, np.maximum(self.step[0, byte], 0), then)
        out = np.empty_like(count)
        out[order] = count
        return out


def _words(texts: list[str]) -> bytes:
    """Distinct words of the texts up to the sample size, with blanks around each."""
    words, letters = {}, 0
    for text in texts:
        found = split(pa.array([text]), _IN_WORD, LONGEST_WORD)
        for i in range(len(found.start)):
            word = found.text(i)
            if word not in words:
                words[word] = None
                letters += len(word)
        if letters >= SAMPLE_LETTERS:
            break
    return b" " + b" ".join(words) + b" "


def fit(labelled: DataFrame) -> dict[str, SuffixAutomaton]:
    """An automaton for each language of `labelled` (doc_id, text, lang), by name."""
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return {}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    chosen = F.lit(False)
    for lang, n in counts.items():
        chosen |= (F.col("lang") == lang) & (draw < int(min(1.0, SAMPLE_TEXTS / n) * (1 << 30)))
    rows = labelled.where(chosen).select("lang", F.lower(F.substring("text", 1, SAMPLE_CHARACTERS)).alias("text"), draw.alias("draw")).collect()
    rows.sort(key=lambda r: (r["lang"], r["draw"], r["text"]))
    return {lang: SuffixAutomaton(_words([r["text"] for r in rows if r["lang"] == lang])) for lang in sorted({r["lang"] for r in rows})}


def identified(documents: DataFrame, languages: dict[str, SuffixAutomaton]) -> DataFrame:
    """`doc_id` with lang_pred, score (0 to 1, how clearly it wins) and phrase_rate (phrases per letter of the winner)."""
    model = documents.sparkSession.sparkContext.broadcast(languages)

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, automata = list(model.value), list(model.value.values())
        for batch in blocks(batches):
            words = split(batch.column("text"), _IN_WORD, LONGEST_WORD)
            _, at, which = np.unique(hashes(words), return_index=True, return_inverse=True)
            start, end = words.start[at], words.end[at]
            phrases = np.stack([sums(a.phrases(words.data, start, end)[which], words.first) for a in automata], axis=1)
            letters = np.maximum(sums(words.end - words.start, words.first), 1)
            best = phrases.argmin(axis=1)
            fewest = phrases.min(axis=1)
            score = 1 / np.exp(np.minimum(fewest[:, None] - phrases, 0)).sum(axis=1)
            some = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([names[i] if ok else UNKNOWN for i, ok in zip(best.tolist(), some.tolist(), strict=True)], pa.string()),
                    pa.array(np.where(some, score, 0.0)),
                    pa.array(np.where(some, fewest / letters, 1.0)),
                ],
                names=["doc_id", "lang_pred", "score", "phrase_rate"],
            )

    if not languages:
        return documents.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(1.0).alias("phrase_rate"))
    text = F.coalesce(F.lower("text"), F.lit(""))
    lowered = documents.select("doc_id", text.alias("text"), text.rlike(r"\p{L}").alias("has_letter"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return lowered.mapInArrow(parsed, f"doc_id {kind}, lang_pred string, score double, phrase_rate double")


def held_out(divisor: int, remainder: int) -> Column:
    """Whether a document is kept from learning, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor == remainder


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a third of them, marked held_out, teach nothing."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    found = identified(documents, fit(documents.where(~held_out(3, 1))))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "phrase_rate")
