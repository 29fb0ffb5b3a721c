"""Secret scans against plain Python. All texts and credentials are made up for the tests."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from chainlake.llm import secrets

# Invented, none of these was ever valid.
KEY = "AKIA" + "Q7Z2" * 4
DIGEST = hashlib.sha256(b"made up").hexdigest()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = ["".join(rng.choices(string.ascii_lowercase + "é", k=rng.randint(1, 9))) for _ in range(400)]
    parts = [
        'Token = "abc123"', "secret:token: abcdefgh", "api-key=12345678", "API_KEY='a+b/c==.' ", "passwd=short", "token=token=abcdef1", "password :  =x-long-enough",
        KEY, "AKIA", "AKIAAKIA" + "B" * 12, "AKIA" + "b" * 20, DIGEST, DIGEST[:23] + "g", DIGEST[:24], "ß😀 secret=ünot ", "token=" + DIGEST, "secret=" + KEY + "\n",
    ]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 30)) + rng.choices(parts, k=rng.randint(0, 6)) + rng.choices(words, k=3)) for _ in range(150)]
    texts += [None, "", " ", "token=abcdef " * 3000, "a" * 50_000, "-" * 50_000, "token" + " " * 20_000]
    return list(enumerate(texts)) + [(3, texts[3])]


@pytest.fixture(scope="module")
def found(spark, rows):
    documents = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, secrets string")
    return secrets.with_secrets(documents, secrets.fit(documents)).collect()


def plain(text):
    rules = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [(m.start(), k, m.end(), kind) for k, (kind, (p, group, least)) in enumerate(rules.items()) for m in re.finditer(p, text or "") if len(m[group]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(spans)]


def test_patterns_equal_plain_python(rows, found):
    texts = dict(rows)
    assert len(found) == len(rows)
    for r in found:
        assert [tuple(s) for s in r["secrets"] if s["kind"] != secrets.RANDOM] == plain(texts[r["doc_id"]]), texts[r["doc_id"]]


def test_model_spans_are_apart_from_all_others(found):
    for r in found:
        for a, b in zip(r["secrets"], r["secrets"][1:]):
            assert secrets.RANDOM not in (a["kind"], b["kind"]) or a["end"] <= b["start"]


def test_models_tell_new_random_strings_from_identifiers(spark, rows):
    rng = random.Random(12)
    documents = spark.createDataFrame([(i, " ".join("".join(rng.choices(["tion", "er", "the", "User", "get", "file", "in", "on", "_", "id", "al", "list", "20", "name"], k=rng.randint(2, 7))) for _ in range(60))) for i in range(50)], "doc_id long, text string")
    ratios = secrets.fit(documents)
    chance = ["".join(rng.choices(string.ascii_letters + string.digits, k=32)) for _ in range(200)]
    named = ["_".join(rng.choices(["user", "filename", "getting", "listener", "other", "nation", "ideal"], k=5)) for _ in range(200)]
    texts = spark.createDataFrame([(i, f"see {s} there") for i, s in enumerate(chance + named)], "doc_id long, text string")
    hits = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in secrets.with_secrets(texts, ratios).collect()}
    assert sum(hits[i] == [(4, 36, secrets.RANDOM)] for i in range(200)) >= 198
    assert sum(bool(hits[i]) for i in range(200, 400)) <= 2


def test_running_total(spark):
    frame = spark.createDataFrame([(list(range(n)),) for n in (0, 1, 2, 3, 8, 1000)], "x array<int>")
    for r in frame.select("x", secrets.running_total(F.col("x"), F.size("x")).alias("total")).collect():
        assert r["total"] == [sum(r["x"][: i + 1]) for i in range(len(r["x"]))]


def test_an_empty_table_has_no_secrets(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert secrets.with_secrets(empty, secrets.fit(empty)).count() == 0
