"""Find secrets in texts: by fixed patterns, and by character Markov models for strings that no pattern names.

Two models give each character's probability after the one before it: in random strings, and in ordinary
words and identifiers. A long string is taken for a secret if the random model explains it so much better that
one in a million ordinary strings would pass. Both models are taught by labelled samples, (text, random).

Only built-in functions run, and nothing is shuffled but the samples' character counts.

Defined results: a null or empty text holds no secret; texts of any length are read whole; repeated rows are
searched each; an empty table gives an empty result; other columns pass through, one named `secrets` is
replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import stored

# Per kind: the pattern, the group whose length counts, and the length it must have.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
STRING = "[A-Za-z0-9+/_=-]"
# Shorter strings are left to the patterns: too few characters to tell chance from language.
LEAST_LENGTH = 20
LEAST_RATIO = math.log(1e6)

# Weight, in pairs, of a character's own frequency.
BACK_OFF = 10

# The models learn from so many random strings, and from the words of about so many documents.
SAMPLE_STRINGS = 3_000
SAMPLE_DOCUMENTS = 3_000


def running_total(values: Column, size: Column) -> Column:
    """For each number of an array of that size the sum up to and including it, in log2(size) passes over the array."""
    passes = F.sequence(F.lit(0), F.ceil(F.log2(size + 1)).cast("int"))

    def doubled(totals: Column, i: Column) -> Column:
        reach = F.pow(F.lit(2), i).cast("int")
        return F.transform(totals, lambda x, at: x + F.coalesce(F.get(totals, at - reach), F.lit(0)))

    return F.reduce(passes, values, doubled)


def _spans(kind: str, text: Column, pattern: str, found: Column) -> Column:
    """(start, end, kind) of every match of `found`, which are all matches of the pattern in the text."""
    between = F.split(text, pattern, -1)
    steps = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda gap, match: F.length(gap) + F.length(match))
    spans = F.zip_with(running_total(steps, F.size(found)), found, lambda end, match: F.struct((end - F.length(match)).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), match.alias("match")))
    return F.coalesce(F.when(F.size(found) > 0, spans), F.array().cast("array<struct<start:int,end:int,kind:string,match:string>>"))


def _of_kind(kind: str, text: Column, found: Column) -> Column:
    pattern, group, least = PATTERNS[kind]
    return F.filter(_spans(kind, text, pattern, found), lambda s: F.length(F.regexp_extract(s["match"], pattern, group)) >= least)


def random_strings(spark: SparkSession, number: int = SAMPLE_STRINGS) -> DataFrame:
    """Random strings as keys are written: digests in hexadecimal, in base 64, and in capitals with digits."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    coded = F.base64(F.unhex(digest))
    forms = F.array(digest, coded, F.regexp_replace(F.upper(coded), "[^A-Z0-9]", ""))
    return spark.range(number).select(F.get(forms, F.pmod("id", F.lit(3)).cast("int")).alias("text"), F.lit(True).alias("random"))


def ordinary_strings(documents: DataFrame, number: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """The distinct words and identifiers of a seeded sample of about so many documents, without what the patterns find."""
    text = F.coalesce("text", F.lit(""))
    for pattern, _, _ in PATTERNS.values():
        text = F.regexp_replace(text, pattern, " ")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = documents.where(draw < number / max(number, documents.count()))
    words = sample.select(F.explode(F.regexp_extract_all(text, F.lit(f"{STRING}{{3,}}"), F.lit(0))).alias("text"))
    return words.distinct().select("text", F.lit(False).alias("random"))


def log_ratios(samples: DataFrame) -> list[float]:
    """ln P(character | the one before) in random strings, less the same in ordinary ones, for every pair of
    characters; the pairs of one row begin with the same character, and the first row's with none."""
    letters = samples.select("random", F.split("text", "").alias("letters"))
    pairs = letters.select("random", F.explode(F.transform("letters", lambda x, i: F.concat(F.coalesce(F.get("letters", i - 1), F.lit("")), x))).alias("pair"))
    counts = {(r["random"], r["pair"]): r["count"] for r in pairs.groupBy("random", "pair").count().collect()}
    alone = {}
    for random in (True, False):
        single = {x: 0.5 + sum(n for (kind, pair), n in counts.items() if kind == random and pair[-1] == x) for x in ALPHABET}
        alone[random] = {x: n / sum(single.values()) for x, n in single.items()}

    def logs(random: bool, first: str) -> list[float]:
        # Pairs never seen lean on how common the second character is by itself.
        seen = [counts.get((random, first + x), 0) + BACK_OFF * alone[random][x] for x in ALPHABET]
        return [math.log(n / sum(seen)) for n in seen]

    return [a - b for first in ("", *ALPHABET) for a, b in zip(logs(True, first), logs(False, first), strict=True)]


def log_likelihood_ratio(text: Column, ratios: list[float]) -> Column:
    """How much likelier the string is under the random model, as a natural logarithm."""
    table = F.split(F.lit(" ".join(map(repr, ratios))), " ").cast("array<double>")  # folded to one constant

    def moved(state: Column, letter: Column) -> Column:
        at = F.position(letter, F.lit(ALPHABET))
        return F.struct(at.alias("before"), (state["sum"] + F.coalesce(F.get(table, state["before"] * len(ALPHABET) + at - 1), F.lit(0.0))).alias("sum"))

    start = F.struct(F.lit(0).alias("before"), F.lit(0.0).alias("sum"))
    return F.reduce(F.split(text, ""), start, moved, lambda state: state["sum"])


def with_secrets(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """`documents` (text, ...) with `secrets`: (start, end, kind) of each by start, in characters, end exclusive.

    Patterns of different kinds may overlap. A string found by the models alone has the kind `random`, and
    overlaps no other secret."""
    text = F.coalesce("text", F.lit(""))
    string = f"{STRING}{{{LEAST_LENGTH},}}"
    patterns = {kind: pattern for kind, (pattern, _, _) in PATTERNS.items()} | {RANDOM: string}
    found = documents.withColumns({f"_{kind}": F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for kind, pattern in patterns.items()})
    named = found.withColumn("_named", F.concat(*(_of_kind(kind, text, F.col(f"_{kind}")) for kind in PATTERNS)))
    apart = lambda s: ~F.exists("_named", lambda n: (n["start"] < s["end"]) & (s["start"] < n["end"]))
    others = F.filter(_spans(RANDOM, text, string, F.col(f"_{RANDOM}")), lambda s: apart(s) & (log_likelihood_ratio(s["match"], ratios) >= LEAST_RATIO))
    order = F.array(*map(F.lit, patterns))
    keyed = F.transform(F.concat("_named", others), lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind")))
    secrets = F.transform(F.sort_array(keyed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return named.withColumn("secrets", secrets).drop("_named", *(f"_{kind}" for kind in patterns))


def fit(documents: DataFrame) -> list[float]:
    """The models' ratios, taught by random strings and by the ordinary words of the documents."""
    return log_ratios(stored(random_strings(documents.sparkSession).union(ordinary_strings(documents)), "string-samples"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its secrets: how many of each pattern, where they are, and a digest of the patterns' spans."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = with_secrets(documents, fit(documents)).select("doc_id", "secrets")
    of_kind = lambda kind: F.filter("secrets", lambda s: s["kind"] == kind)
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(written(F.filter("secrets", lambda s: s["kind"] != RANDOM)), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
