"""Corpus operators on small tables against plain Python versions. All texts are made up for the tests."""

import collections
import itertools
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chainlake.llm import divergence, language, licences, likelihood, mixing, neighbours, packing, quality, text

SCHEMA = "doc_id long, text string, lang string, source string, size int"


@pytest.fixture(scope="module")
def rows():
    """Documents with null, empty, blank and long texts, copies and near copies, and a clashing column `size`."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéo", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    for text in texts[:20]:
        changed = text.split(" ")
        changed[len(changed) // 2] = "changed"
        texts += [text.upper().lower(), " \n".join(changed)]
    texts += [None, "", " \t\n", "one two", "One  TWO", "x" * 5000, " ".join(words * 20), "12 34 !!"]
    texts += ["<|ENDOFTEXT|> a<|endoftext|>b <|EndOfText|>", "<|endoftext|>", "It's, isn't?! o',x .;a 3.5,b é.à,", "end", ".,;"]
    return [(i, t, [None, "en", "fr"][i % 3], [None, "b", "a", "B"][i % 4], 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def tokens(text):
    return (text or "").encode().lower().split()


def test_near_duplicates_equal_brute_force(documents, rows):
    sets = {}
    for i, text, *_ in rows:
        w = tokens(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in neighbours.near_duplicates(documents).collect()}
    assert found == {i: (len(s), root(i)) for i, s in sets.items()}
    assert neighbours.near_duplicates(documents.limit(0)).count() == 0


def test_outlines_never_rule_out_what_sets_share():
    rng = np.random.default_rng(6)
    for size in (1, 3, 40, 700, 9000):
        for other in (1, 30, 800, 9000):
            a, b = (np.unique(rng.integers(0, 2**64, n, dtype=np.uint64)) for n in (size, other))
            b = np.unique(np.concatenate([b, a[: len(a) // 2]]))
            bound = neighbours.most_shared(neighbours.outline(a), neighbours.outline(b))
            assert len(np.intersect1d(a, b)) <= bound <= min(len(a), len(b))
    a, b = (rng.integers(0, 2**64, 2000, dtype=np.uint64) for _ in range(2))
    assert neighbours.most_shared(neighbours.outline(a), neighbours.outline(b)) < 1600  # far from a link
    assert neighbours.outline(np.arange(3000, dtype=np.uint64)) is None


def test_packing_remembers_a_bounded_number_of_words():
    tokens = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for start in range(0, 600_000, 20_000):
        texts = pa.array([" ".join(np.base_repr(i, 36) for i in range(start, start + 20_000))])
        assert len(next(tokens.encode(texts, 2))) > 20_000
        assert len(tokens.known) + len(tokens.earlier) < 350_000


def test_packing_is_an_exact_round_trip(documents, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = Tokenizer.from_file(path)
    pieces = packing.pack(documents, path, end=2, length=64, windows=4).collect()
    texts, sequences = collections.defaultdict(dict), collections.defaultdict(dict)
    for p in pieces:
        texts[p["doc_id"]][p["start"]] = np.frombuffer(p["tokens"], "<u4")
        sequences[p["sequence_id"]][p["offset"]] = p["length"]
    for i, text, *_ in rows:
        whole = np.concatenate([texts[i][s] for s in sorted(texts[i])])
        assert whole.tolist() == [*encoder.encode(text or "", add_special_tokens=False).ids, 2]
    for parts in sequences.values():
        at = 0
        for offset in sorted(parts):
            assert offset == at
            at += parts[offset]
        assert at <= 64


def test_mix_meets_targets(documents, rows):
    weights = mixing.cycled_weights(documents)
    assert {r["source"]: r["weight"] for r in weights.collect()} == {"B": 3.0, "a": 1.0, "b": 2.0, None: 3.0}
    mixed = mixing.mix(documents, weights, share=1.5).cache()
    per_source = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size")).collect()
    assert mixed.count() == len(rows)
    assert sum(r["target"] for r in per_source) == pytest.approx(1.5 * sum(r["size"] for r in per_source))
    assert all(abs(r["taken"] - r["target"]) <= 3 and r["target"] <= 2 * r["size"] for r in per_source)
    copies = {r["doc_id"]: r["n"] for r in mixing.repeated(mixed).groupBy("doc_id").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    assert copies == {r["doc_id"]: r["taken"] for r in mixed.collect() if r["taken"]}


def test_the_pipeline_mixes_whole_texts(spark, documents, rows):
    mixed = corpus_pipeline.mixed_documents(spark, documents.withColumn("n_chars", F.length("text")), "")
    texts = {i: text for i, text, *_ in rows}
    found = mixed.select("doc_id", "text").collect()
    assert found and all(r["text"] == texts[r["doc_id"]] for r in found)


def test_rule_counts_equal_plain_python(spark, documents, rows):
    line = "a repeated line of exactly nine words it is"
    more = spark.createDataFrame([(900, f"{line}\n{line}\nend # *", None, None, 1)], SCHEMA)
    found = {r["doc_id"]: r for r in divergence.judged(documents.union(more)).collect()}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = collections.Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        again = {k + j for k in range(len(w) - 7) if seen[tuple(w[k : k + 8])] > 1 for j in range(8)}
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_repeat_words"]) == (len(w), sum(map(len, w)), len(again))
    assert (found[900]["n_dup_lines"], found[900]["n_repeat_words"], found[900]["n_symbols"]) == (1, 18, 2)


@pytest.fixture(scope="module")
def verdicts(spark):
    """Which documents are kept of many in English, some in Russian, a few in Greek, and two of random words."""
    rng = random.Random(7)

    def text(letters, common=()):
        return " ".join(rng.choice(common) if common and rng.random() < 0.4 else "".join(rng.choices(letters, k=5)) for _ in range(80))

    rows = [(i, text("abcdefghi", ("the", "of", "and", "to")), "en") for i in range(4000)]
    rows += [(5000 + i, text("абвгдежзи", ("и", "в", "не", "на")), "ru") for i in range(30)] + [(6000 + i, text("αβγδεζηθι"), "el") for i in range(3)]
    rows += [(7000, text("abcdefghi"), "en"), (7001, text("абвгдежзи", ("и", "в", "не", "на")), None), (7002, text("абвгдежзи"), None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({"common": F.lit(7), "characters": F.lit("kept")})
    judged = divergence.judged(documents)
    assert judged.select("common", "characters").distinct().collect() == [(7, "kept")]
    return {r["doc_id"]: r["kept"] for r in judged.select("doc_id", "kept").collect()}


def test_small_languages_are_not_measured_against_large_ones(verdicts):
    assert all(verdicts[i] for i in [*range(5000, 5030), *range(6000, 6003), 7001])


def test_one_language_must_be_near_in_both_histograms(verdicts):
    assert not verdicts[7000] and not verdicts[7002]


def test_common_words_are_learned_from_each_language(spark):
    texts = ["the cat of x{0}", "the dog of y{0}", "und der hund z{0}"]
    rows = [(text.format(i), lang) for i in range(30) for text, lang in zip(texts, ("en", "en", "de"))] + [("rare words", "fr"), (None, "en"), ("the " * 99, None)]
    found = divergence.common_words(spark.createDataFrame(rows, "text string, lang string"))
    assert found == ["cat", "der", "dog", "hund", "of", "the", "und"]
    assert divergence.common_words(spark.createDataFrame([], "text string, lang string")) == []


def test_base_likelihood_equals_plain_python(documents, rows):
    teaches = F.col("doc_id") % 2 == 0
    found = {r["doc_id"]: r for r in likelihood.likelihoods(documents, teaches).collect()}
    counts = collections.Counter(w for i, t, *_ in rows if i % 2 == 0 for w in [*tokens(t), None])
    total, kinds = sum(counts.values()), len(counts)
    for i, text, *_ in rows:
        w = [*tokens(text), None]
        assert found[i]["base_score"] == pytest.approx(sum(np.log10((counts[x] + 0.5) / (total + 0.5 * (kinds + 1))) for x in w))
        assert found[i]["n_known"] == sum(counts[x] > 0 for x in w) and found[i]["score"] < 0


def test_every_round_of_the_likelihood_model_sees_all_texts(spark, monkeypatch):
    texts, seen = spark.range(6000).selectExpr("id AS doc_id", "concat('word', id % 7) AS text"), []
    monkeypatch.setattr(likelihood, "baum_welch_round", lambda lines, model: seen.append(lines.count()))
    likelihood.fit(texts, likelihood.count_words(texts))
    assert len(seen) > 1 and set(seen) == {6000}


@pytest.mark.parametrize("stretch", [256, 2])
def test_likelihoods_and_expected_counts_equal_sums_over_all_paths(monkeypatch, stretch):
    monkeypatch.setattr(likelihood, "STRETCH", stretch)
    rng = np.random.default_rng(3)
    moves, emits = rng.random((likelihood.STATES, likelihood.STATES)), rng.random((likelihood.STATES, likelihood.SYMBOLS))
    model = likelihood.Model(*[None] * 4, 3, moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=1, keepdims=True))
    texts = [[5, 9, 7, 9], [], [9], [8, 8]]
    symbols, first = np.array(sum(texts, [])), np.array([0, 4, 4, 5, 7])
    moved, emitted, total = np.zeros_like(moves), np.zeros_like(emits), []
    for line in ([*text, likelihood.END] for text in texts):
        paths = np.array(list(itertools.product(range(likelihood.STATES), repeat=len(line))))
        chance = model.start()[paths[:, 0]] * np.prod(model.emits[paths, line], axis=1) * np.prod(model.moves[paths[:, :-1], paths[:, 1:]], axis=1)
        total.append(np.log(chance.sum()))
        for i, symbol in enumerate(line):
            np.add.at(emitted, (paths[:, i], symbol), chance / chance.sum())
            if i:
                np.add.at(moved, (paths[:, i - 1], paths[:, i]), chance / chance.sum())
    assert likelihood.log_likelihood(model, symbols, first) == pytest.approx(total)
    assert likelihood.expected_counts(model, symbols, first) == pytest.approx(np.concatenate([moved.ravel(), emitted.ravel()]), abs=1e-5)


def test_commonest_words_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "LOOKED_UP", 10)
    counts = spark.range(1000).selectExpr("id AS word", "0 AS symbol", "IF(id < 7, 50 + id * 50, 3) AS n")
    assert sorted(r["word"] for r in likelihood.commonest(counts).collect()) == list(range(7))
    assert likelihood.commonest(counts.where("n = 3")).count() == 0


def test_language_and_quality_cover_odd_texts(documents, rows):
    found = {r["doc_id"]: r for r in language.identified(documents, language.fit(documents)).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        assert (found[i]["lang_pred"] == "und") == (not any(c.isalpha() for c in text or ""))
    labels = documents.select("doc_id", (F.length("text") > 200).cast("int").alias("quality"))
    scores = quality.quality_scores(documents, labels).collect()
    assert len(scores) == len(rows) and all(0 <= r["score"] <= 1 for r in scores)
    assert language.identified(documents, {}).where("lang_pred <> 'und'").count() == 0


def test_suffix_automaton_takes_longest_matches():
    text = b" banana bandana "
    words = [b"banana", b"bandit", b"xyz", b"ana"]
    data = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words])

    def phrases(word):
        rest, n = b" " + word + b" ", 0
        while rest:
            size = max([k for k in range(1, len(rest) + 1) if rest[:k] in text], default=1)
            rest, n = rest[size:], n + 1
        return n

    found = language.SuffixAutomaton(text).phrases(data, ends - [len(w) for w in words], ends)
    assert found.tolist() == [phrases(w) for w in words]


def test_licences_ignore_spelling_and_copyright_lines(spark):
    known = spark.createDataFrame(list(licences.KNOWN), "licence string, text string")
    text = "Copyright (c) 2020 Nobody\n\n" + licences.MIT.upper().replace("LICENSE", "LICENCE")
    docs = spark.createDataFrame([(1, text), (2, None), (3, "Some text.\nreleased under the MIT licence")], "doc_id long, text string")
    found = {r["doc_id"]: (r["licence"], r["notices"]) for r in licences.scan(docs, known).collect()}
    assert found == {1: ("MIT", []), 2: (None, []), 3: (None, ["MIT"])}


def test_longer_licences_their_headers_and_reserved_rights_are_found(spark):
    known = spark.createDataFrame(list(licences.KNOWN), "licence string, text string")
    names = ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Unlicense")
    whole = {name: next(text for licence, text in licences.KNOWN if licence == name and len(text) > 1000) for name in names}
    header = """Some text.

# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# More text."""
    texts = {**{name: f"Copyright (c) 2020 Nobody\nAll rights reserved.\n\n{text}" for name, text in whole.items()}, "header": header, "line": "Some text.\nAll rights reserved.", "same line": "Text.\n(c) 2020 Nobody. All rights reserved."}
    found = {r["doc_id"]: (r["licence"], r["notices"]) for r in licences.scan(spark.createDataFrame(list(texts.items()), "doc_id string, text string"), known).collect()}
    assert {name: found[name][0] for name in names} == {name: name for name in names}
    assert found["header"] == (None, ["GPL-3.0"]) and found["line"] == found["same line"] == (None, ["All-Rights-Reserved"])


def test_checksum_decides_what_is_held_out(documents):
    found = {r[0]: r[1] for r in documents.select("doc_id", language.held_out(3, 1)).collect()}
    assert found == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in found}


def test_licences_and_languages_take_long_lines_and_words(spark):
    """A line or word of a million characters takes about as long as many short ones."""
    digits = "Copyright 2020 " + "1, " * 350_000
    texts = [digits + "\nReleased under the MIT License.", digits + "all rights reserved.", "ab" * 500_000, "é" * 600_000 + " the cat"]
    long = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame(list(licences.KNOWN), "licence string, text string")
    started = time.monotonic()
    found = {r["doc_id"]: r["licence"] for r in licences.scan(long, known).collect()}
    assert found == {0: "MIT", 1: "All-Rights-Reserved", 2: None, 3: None}
    models = {"en": language.SuffixAutomaton(b" the cat sat on a mat "), "xx": language.SuffixAutomaton(b" ababababababab ")}
    assert language.identified(long, models).where("doc_id = 2").first()["lang_pred"] == "xx"
    assert time.monotonic() - started < 60


def test_long_words_are_cut_into_pieces():
    words = text.split(pa.array(["abcdefg hi", None, "", "abc abcd"]), longest=3)
    assert [words.text(i) for i in range(len(words.start))] == [b"abc", b"def", b"g", b"hi", b"abc", b"abc", b"d"]
    assert words.first.tolist() == [0, 4, 4, 4, 7]
