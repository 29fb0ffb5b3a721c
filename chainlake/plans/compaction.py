"""Folding the many small files of frequent ingest batches together."""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from chainlake.session import work_dir
from chainlake.sources import lake

# Below the table, but hidden from its readers.
_NOTE = "_compaction"
_NOTE_SCHEMA = StructType().add("pending", StringType())
TARGET_ROWS = 100_000


def day_files(table: DataFrame, day: str) -> DataFrame:
    """Rows and data files of each day of a table."""
    files = table.groupBy(day, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
    return files.groupBy(day).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))


def _note(spark: SparkSession, path: str, staging: str | None) -> None:
    text = json.dumps({"staging": staging})
    lake.replace_table(spark.range(0, 1, 1, 1).select(F.lit(text).alias("pending")), f"{path}/{_NOTE}")


def _swap_in(spark: SparkSession, path: str, staging: str, day: str) -> None:
    staged = spark.read.parquet(staging)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows of one part meet in one task, so that each part becomes one file at most.
    rows = staged.repartition(tasks, day, "_part").drop("_part")
    lake.replace_partitions(rows, path, [day], spread=None)
    _note(spark, path, None)


def finish_compaction(spark: SparkSession, path: str, day: str = "ingest_date") -> None:
    """Complete the replacement of days that an interrupted compaction left half done, if any."""
    try:
        notes = lake.read(spark, f"{path}/{_NOTE}", _NOTE_SCHEMA).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # never compacted before
            raise
        return
    for note in notes:
        if staging := json.loads(note.pending)["staging"]:
            _swap_in(spark, path, staging, day)


def compact_days(spark: SparkSession, path: str, target_rows: int = TARGET_ROWS, day: str = "ingest_date") -> DataFrame:
    """Rewrite the days of a table that have more files than their rows need; report every day.

    A day needs one file for each ``target_rows`` rows. Its rows are staged,
    noted, and then replace it; an interrupted run is finished by the next, and
    loses or repeats no row. Returns the day, rows, files_before and files_after.
    """
    finish_compaction(spark, path, day)
    report = work_dir(spark, "day-files")
    lake.replace_table(day_files(spark.read.parquet(path), day), report)
    before = spark.read.parquet(report)
    crowded = before.select(day, F.ceil(F.col("rows") / target_rows).alias("_parts"), "files").where("files > _parts").drop("files")
    days = [row[day] for row in crowded.select(day).collect()]
    if days:
        table = spark.read.parquet(path)
        part = F.pmod(F.xxhash64(*table.columns), F.col("_parts"))
        rows = table.where(F.col(day).isin(days)).join(crowded, day).withColumn("_part", part).select(*table.columns, "_part")
        staging = work_dir(spark, "compacted-days")
        lake.replace_table(rows, staging, partition_by=[day], spread="hash")
        _note(spark, path, staging)
        _swap_in(spark, path, staging, day)
    after = day_files(spark.read.parquet(path), day).select(day, F.col("files").alias("files_after"))
    return before.withColumnRenamed("files", "files_before").join(after, day)
