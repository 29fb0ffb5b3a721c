"""Mix the sources of a corpus to target weights by capped water-filling.

Each source gets a share of the words asked for in proportion to its weight. No source may be
repeated more than `max_epochs` times: what a source cannot take is shared among the others by
weight, until none is above its limit. The mix then repeats every document of a source as often as
the target holds whole copies of the source, and takes the rest from documents in a seeded order.

Only built-in functions run; the driver sees three sums per round of sharing.

Defined results: a null or blank text has size 0 and is taken 0 times; a null source is a source of
its own; repeated rows count each time; an empty table gives an empty mix; other columns pass through.
Columns named like an output (size, source_size, target, taken) are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import GAP, WORD, ranked, stored, word_count

# Documents of a source are taken by the order of a seeded hash, in so many steps. In the step where the
# target ends, each document gives the same part of its words.
STEPS = 1024


def water_fill(sources: DataFrame, total: float) -> DataFrame:
    """`sources` (limit, weight > 0, ...) with `target`: weight times one common level, or the limit if
    that is less, so that the targets add up to `total` (or to all limits, if they hold less).

    Each round raises the level by sharing the excess of the sources that reached their limit."""
    full, level = -1, 0.0
    while True:
        at_limit = F.col("limit") <= F.col("weight") * F.lit(level)
        now = sources.agg(
            F.count(F.when(at_limit, 1)).alias("full"),
            F.coalesce(F.sum(F.when(at_limit, F.col("limit"))), F.lit(0)).alias("held"),
            F.coalesce(F.sum(F.when(~at_limit, F.col("weight"))), F.lit(0)).alias("open"),
        ).first()
        if now["full"] == full or not now["open"]:
            break
        full, level = now["full"], (total - now["held"]) / now["open"]
    target = F.least(F.col("limit").cast("double"), F.col("weight") * F.lit(level)) if now["open"] else F.col("limit")
    return sources.withColumn("target", target.cast("double"))


def mix(documents: DataFrame, weights: DataFrame, share: float, max_epochs: float = 2.0, seed: int = 0, whole: bool = False) -> DataFrame:
    """`documents` (doc_id, source, text, ...) with size, source_size, target and taken, all in words.

    `weights` (source, weight) names every source once; `share` is the size of the mix as a part of
    all words. taken = whole copies of the document, plus all or a part of its words once more. With `whole`,
    no document is taken in part: where the target ends, a seeded draw takes or leaves each one."""
    step = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(STEPS))
    sized = documents.drop("source_size", "target", "taken").withColumns({"size": word_count(F.col("text")), "_step": step})
    steps = stored(sized.groupBy("source", "_step").agg(F.sum("size").alias("_words")), "mix-steps")
    sizes = steps.groupBy("source").agg(F.sum("_words").alias("source_size"))
    weighed = sizes.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    weighed = stored(weighed.withColumn("limit", F.col("source_size") * F.lit(max_epochs)), "mix-sources")
    total = weighed.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0] * share
    targets = water_fill(weighed, total).drop("weight", "limit")
    targets = targets.withColumn("_copies", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    targets = targets.withColumn("_rest", F.col("target") - F.col("_copies") * F.col("source_size"))

    # The step in which the rest of the target ends, and the part that it gives.
    before = F.sum("_words").over(Window.partitionBy("_source").orderBy("_step")) - F.col("_words")
    ends = (
        steps.withColumnRenamed("source", "_source").withColumn("_before", before)
        .join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .where((F.col("_before") < F.col("_rest")) & (F.col("_words") > 0))
        .groupBy("_source")
        .agg(F.max("_step").alias("_last"), F.max_by(F.least(F.lit(1.0), (F.col("_rest") - F.col("_before")) / F.col("_words")), "_step").alias("_part"))
    )
    plan = stored(targets.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "_rest").withColumnRenamed("source", "_source"), "mix-plan")
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    last = F.when(draw < F.col("_part"), F.col("size")).otherwise(0) if whole else F.round(F.col("size") * F.col("_part"))
    once_more = F.when(F.col("_step") < F.col("_last"), F.col("size")).when(F.col("_step") == F.col("_last"), last).otherwise(0)
    taken = (F.col("_copies") * F.col("size") + once_more).cast("long")
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("taken", taken)
        .drop("_source", "_step", "_copies", "_last", "_part")
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, one row per copy; the last copy may hold only the first words of the text."""
    copies = F.ceil(F.try_divide("taken", "size"))
    rows = mixed.where("taken > 0").withColumn("_left", F.explode(F.transform(F.sequence(F.lit(0), copies.cast("int") - 1), lambda i: F.col("taken") - i * F.col("size"))))
    words = F.split("text", rf"(?<={GAP[:-1]})(?={WORD[:-1]})")
    lead = F.when(F.col("text").rlike(f"^{GAP[:-1]}"), 1).otherwise(0)
    part = F.array_join(F.slice(words, F.lit(1), (F.col("_left") + lead).cast("int")), "")
    return rows.withColumn("text", F.when(F.col("_left") < F.col("size"), part).otherwise(F.col("text"))).drop("_left")


def cycled_weights(documents: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """(source, weight): the given weights in turn over the sources by code point, null last."""
    sources = ranked(documents.select("source").distinct(), F.col("source").asc_nulls_last())
    turn = F.pmod("rank", F.lit(len(weights))).cast("int")
    return sources.select("source", F.get(F.array(*map(F.lit, weights)), turn).alias("weight"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 150 % of all words takes, with at most two epochs a source."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    mixed = mix(documents, cycled_weights(documents), share=1.5)
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken")
