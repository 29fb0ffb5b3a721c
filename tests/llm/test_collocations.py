"""Collocations against plain Python. All texts are made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest

from chainlake.llm import collocations


def plain(rows, least, best):
    """All counts and rules by strings, without any shortcut."""
    found = []
    for lang in {lang or "und" for _, lang in rows}:
        counts, n = collections.Counter(), 0
        for text in (t for t, x in rows if (x or "und") == lang):
            lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                counts.update(" ".join(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
        candidates = {p: a for p, a in counts.items() if " " in p and a >= least}
        top = []
        for p, a in candidates.items():
            w = p.split(" ")
            if any(f" {p} " in f" {q} " and q != p and 100 * b >= 80 * a for q, b in candidates.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k in range(1, len(w)) for l, r in [(counts[" ".join(w[:k])], counts[" ".join(w[k:])])])
            top.append((-score, -a, p.encode(), l, r))
        found += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(top)[:best])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Few words, so that many phrases repeat; odd white space, empty texts, and a language that only its case tells apart."""
    rng = random.Random(9)
    words = ["a", "The", "of", "ñandú", "é", "x-y", "Ünder", "new", "york", "city", "\x85", "🙂"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".\n", " ; ", "\x0b"]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60))) for _ in range(120)]
    texts += [None, "", " .. ", "New York City " * 300, "New York city hall"]
    return [(t, rng.choice(["en", "EN", "fr", None])) for t in texts]


@pytest.mark.parametrize("least, best", [(30, 2000), (3, 25)])
def test_equals_plain_python(spark, rows, least, best):
    found = collocations.collocations(spark.createDataFrame(rows, "text string, lang string").repartition(3), best, least).collect()
    assert sorted(map(tuple, found)) == plain(rows, least, best)


def test_names_are_found_in_ever_larger_parts(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "MERGED_WORDS", 50)
    found = collocations.collocations(spark.createDataFrame(rows, "text string, lang string").repartition(3), 25, 3).collect()
    assert sorted(map(tuple, found)) == plain(rows, 3, 25)


def test_no_documents_have_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_counts_survive_bursts_and_spills():
    rng = np.random.default_rng(1)
    trie, runs, all_keys = collocations.PhraseTrie(burst_keys=50, most_keys=900), [], []
    for _ in range(40):
        keys = rng.integers(0, 3000, 400, dtype=np.uint64) * np.uint64(0x01F3_5A7B_0000_1D01) % np.uint64(2**63)
        all_keys.append(keys)
        runs += trie.add(keys)
    assert len(trie.containers) > 64 and len(runs) > 3
    runs += trie.rest()
    assert all((np.diff(keys.astype(object)) > 0).all() for keys, _ in runs)
    found = collections.Counter()
    for keys, counts in runs:
        found.update(dict(zip(keys.tolist(), counts.tolist())))
    assert found == collections.Counter(np.concatenate(all_keys).tolist())


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 4 * 10**17 + 1, 9 * 10**17 + 7, 5 * 10**17 + 3
    phrases = spark.createDataFrame([("en", "new york", a), ("en", "new", l), ("en", "york", r)], "lang string, phrase string, f long")
    assert collocations.scored(phrases).first()["score"] == 2_000_000 * a // (l + r)
