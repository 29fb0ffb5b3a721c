"""Small helpers of the corpus operators: stored tables, distributed ranks, native word expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.session import work_dir

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"

WRITE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}

# Ids of documents are broadcast up to this number, 8 MB; beyond, texts are joined by shuffle.
BROADCAST_IDS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared work folder and read back: later steps neither recompute them nor
    depend on an executor that may be lost, and the planner knows their size.

    During the write, its shuffle files are freed as soon as they are done with, and Python workers get texts
    in small batches."""
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    before = {key: spark.conf.get(key, None) for key in WRITE_SETTINGS}
    for key, value in WRITE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def among(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Documents whose doc_id is (left_semi), or is not (left_anti), in a stored table of ids."""
    return documents.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how)


def word_count(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ranked(df: DataFrame, order: Column, name: str = "rank") -> DataFrame:
    """The rows with their position from 0 in a total order of distinct keys.

    Rows are dealt by ranges of the order; only one count per range meets in one task."""
    dealt = stored(df.repartitionByRange(order).withColumn("_range", F.spark_partition_id()), "ranked")
    ranges = dealt.groupBy("_range").agg(F.count("*").alias("_n"))
    before = ranges.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(order)) - 1
    return dealt.withColumn(name, within).join(before, "_range").withColumn(name, F.col(name) + F.col("_before")).drop("_range", "_before")
