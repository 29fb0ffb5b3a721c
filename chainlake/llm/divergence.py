"""Quality rules for documents: counts of tell-tale features, and divergence from ordinary language.

Two histograms describe a text: the classes of its characters, and how often it uses the commonest
words of each language. These words are learned: of each language, those that most of its labelled documents
hold. A language's reference is the same pair of histograms over all documents
labelled with it. A document is kept if some language's references lie near both of its histograms by
Jensen-Shannon distance (square root of the divergence in bits: 0 equal, 1 disjoint).

Short texts have noisy histograms, so each comparison counts only from a minimum length on.
Only built-in functions run; nothing is shuffled but one row of sums per task and language, and word counts.

Defined results: a null, empty or blank text has all counts 0 and fails the base rules; a text whose
language has too few documents for a reference passes the comparison, and one without a label is compared
with all references; repeated rows are judged one by one. Columns of the documents that are named like
a result are replaced by it; all others but the text are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import GAP, WORD, stored

SYMBOLS = "#*$%&|<>"
# Characters are counted in these classes, after lower-case letters and white space and before all others.
RARE_CLASSES = ("[A-Z]+", "[0-9]+", r"[#*$%&|<>=_~^{}\[\]\\/@+]+", r"""[.,;:!?'"()-]+""")

# So many of the commonest words of each language are counted.
WORDS_EACH = 6

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# The mean of so many documents is far less noisy than the texts compared with it.
LEAST_DOCUMENTS = 20

# Distances beyond which a text is no ordinary language: base + noise / sqrt(words), as short texts have noisy histograms.
MIN_COMPARED_WORDS = 50
CHARACTER_LIMIT = (0.13, 0.75)
COMMON_WORD_LIMIT = (0.2, 0.5)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once for each row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(keys: Column) -> Column:
    """How many words lie in windows of eight words that occur twice or more in the text; `keys` are the words' hashes."""
    assert WINDOW == 8  # a window's key combines keys of 1, 2 and 4 words

    def joined(keys: Column, step: int) -> Column:
        return _let(keys, lambda k: F.transform(k, lambda x, i: F.xxhash64(x, F.get(k, i + step))))

    windows = joined(joined(joined(keys, 1), 2), 4)
    windows = F.when(F.size(keys) > WINDOW, F.slice(windows, F.lit(1), F.size(keys) - WINDOW + 1))

    def covered(found: Column) -> Column:
        pairs = F.sort_array(F.transform(found, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        twice = _let(pairs, lambda s: F.filter(s, lambda x, j: F.get(s, j - 1)["k"].eqNullSafe(x["k"]) | F.get(s, j + 1)["k"].eqNullSafe(x["k"])))
        places = F.sort_array(F.transform(twice, lambda x: x["i"]))
        steps = _let(places, lambda p: F.transform(p, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    counted = _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.coalesce(counted, F.lit(0))


def common_words(documents: DataFrame, language: str = "lang") -> list[str]:
    """The words that most documents of a language hold, a few for every language with enough labelled documents.

    Words are counted before the shuffle, and each task keeps only its first few of a language."""
    words = F.explode(F.array_distinct(F.split("text", GAP)))
    counts = documents.where(F.col(language).isNotNull()).select(F.col(language).alias("language"), words.alias("word")).where("word <> ''").groupBy("language", "word").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "word"))
    first = counts.where(F.col("n") >= LEAST_DOCUMENTS).withColumn("place", place).where(F.col("place") <= WORDS_EACH)
    return sorted(row["word"] for row in first.select("word").distinct().collect())


def measured(documents: DataFrame, common: list[str]) -> DataFrame:
    """`documents` (text, ...) with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and two histograms
    as counts: `_characters` by class, and `_common` by word of `common`. A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    split = documents.withColumns({"_words": F.filter(F.split(text, GAP), lambda w: w != ""), "_length": F.length(text), "_rest": F.regexp_replace(text, "[a-z]+", "")})
    split = split.withColumns({"_rare": F.regexp_replace("_rest", GAP, ""), "_keys": F.transform("_words", lambda w: F.xxhash64(w)), "_known": F.filter("_words", lambda w: w.isin(*common))})
    # Lower-case letters and white space are gone from the rare characters, so that these passes are short.
    classes = [F.length("_rare") - F.length(F.regexp_replace("_rare", pattern, "")) for pattern in RARE_CLASSES]
    counts = {
        "n_words": F.size("_words").cast("long"),
        "word_chars": (F.col("_length") - F.length("_rest") + F.length("_rare")).cast("long"),
        "n_symbols": F.length(F.regexp_replace("_rare", f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_keys")).cast("long"),
        "_characters": F.array(F.col("_length") - F.length("_rest"), F.length("_rest") - F.length("_rare"), *classes),
        "_common": F.array(*(F.size("_known") - F.size(F.array_remove("_known", w)) for w in common)).cast("array<int>"),
    }
    counted = split.withColumns(counts).drop("_words", "_length", "_rest", "_rare", "_keys", "_known")
    total = lambda counts: F.aggregate(counts, F.lit(0), lambda a, b: a + b)
    return counted.withColumns(
        {
            "_characters": F.concat("_characters", F.array((F.col("word_chars") + F.get("_characters", F.lit(1)) - total(F.col("_characters"))).cast("int"))),
            "_common": F.concat("_common", F.array((F.col("n_words") - total(F.col("_common"))).cast("int"))),
        }
    )


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.transform(counts, lambda x: F.coalesce(F.try_divide(x.cast("double"), total), F.lit(0.0)))


def references(measures: DataFrame, common: list[str], language: str = "lang") -> DataFrame:
    """One row with `_references`: language and mean histograms of every language with enough labelled documents."""
    names = ("characters", "common")
    width = {"characters": len(RARE_CLASSES) + 3, "common": len(common) + 1}
    shares = measures.where(F.col(language).isNotNull() & (F.col("n_words") >= MIN_WORDS)).select(F.col(language).alias("language"), *(_shares(F.col(f"_{c}")).alias(c) for c in names))
    means = shares.groupBy("language").agg(F.count("*").alias("n"), *(F.avg(F.get(c, F.lit(i))).alias(f"{c}_{i}") for c in names for i in range(width[c])))
    known = means.where(F.col("n") >= LEAST_DOCUMENTS).select(F.struct("language", *(F.array(*(f"{c}_{i}" for i in range(width[c]))).alias(c) for c in names)).alias("reference"))
    return stored(known.agg(F.sort_array(F.collect_list("reference")).alias("_references")), "language-references")


def jensen_shannon(shares: Column, reference: Column) -> Column:
    """The distance of two distributions, from 0 to 1."""

    def part(p: Column, q: Column) -> Column:
        gain = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
        return (gain(p) + gain(q)) / 2

    total = F.aggregate(F.zip_with(shares, reference, part), F.lit(0.0), lambda a, b: a + b)
    return F.sqrt(F.greatest(total, F.lit(0.0)))


def judged(documents: DataFrame, language: str = "lang") -> DataFrame:
    """`documents` (text, lang, ...) with the counts, the distances to the nearest language, base_failed and kept."""
    common = common_words(documents, language)
    measures = stored(measured(documents, common).drop("text"), "rule-measures")
    compared = F.col(language).isNull() | F.exists("_references", lambda r: r["language"] == F.col(language))
    shared = measures.crossJoin(F.broadcast(references(measures, common, language))).withColumns({f"_{c}": _shares(F.col(f"_{c}")) for c in ("characters", "common")})
    # Both distances are to the same language: the one whose limits the text meets best, or exceeds least.
    limits = {c: base + noise / F.sqrt(F.greatest("n_words", F.lit(1))) for c, (base, noise) in (("characters", CHARACTER_LIMIT), ("common", COMMON_WORD_LIMIT))}
    distances = F.transform("_references", lambda r: F.struct(*(jensen_shannon(F.col(f"_{c}"), r[c]).alias(c) for c in limits)))
    ordered = F.transform(distances, lambda d: F.struct(F.greatest(*(d[c] - limit for c, limit in limits.items())).alias("beyond"), *(d[c].alias(c) for c in limits)))
    shared = shared.withColumn("_nearest", F.when(compared, F.array_min(ordered)))
    shared = shared.withColumns({f"{c}_distance": F.coalesce(F.col("_nearest")[c], F.lit(0.0)) for c in limits})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    odd = (F.col("n_words") >= MIN_COMPARED_WORDS) & (F.coalesce(F.col("_nearest")["beyond"], F.lit(0.0)) > 0)
    return shared.withColumns({"base_failed": failed, "kept": ~failed & ~odd}).drop("_characters", "_common", "_references", "_nearest")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its counts, its distances from ordinary language, and whether the rules keep it."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    return judged(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "characters_distance", "common_distance"
    )
