"""Landing events into Bronze from JSONL files and broker messages.

Accepted lines or messages become Bronze rows (the wire fields, the event
time parsed to a UTC instant, and the UTC ``ingest_date``); the rest go to a
rejects table with the raw value and the reason of their first failing check.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from chainlake.functions.timestamps import utc_date
from chainlake.schemas import BRONZE_SCHEMA, EVENT_FIELDS, LANDED_SCHEMA
from chainlake.sources import lake
from chainlake.sources.messages import classify_values

_BLANK = r"^\s*$"


def ingest_day(day: dt.date | None = None) -> Column:
    """The UTC ingest date: ``day`` if given, else the UTC date of the run."""
    if day is not None:
        return F.lit(day)
    return utc_date(F.current_timestamp())


def classify_lines(
    lines: DataFrame, keep: list[str] | None = None, fields: list[tuple[str, DataType]] = EVENT_FIELDS
) -> DataFrame:
    """Classify non-blank text lines (column ``value``) as events or rejects."""
    keep = keep or []
    nonblank = lines.where(~F.col("value").rlike(_BLANK))
    return classify_values(nonblank, "value", keep, fields)


def accepted(
    classified: DataFrame, keep: list[str], day: Column, fields: list[tuple[str, DataType]] = EVENT_FIELDS
) -> DataFrame:
    """Bronze rows of the accepted values: ``keep``, the declared fields, ``ingest_date``."""
    names = [name for name, _ in fields]
    return classified.where(F.col("reason").isNull()).select(*keep, *names, day.alias("ingest_date"))


def rejected(classified: DataFrame, keep: list[str], value_col: str, day: Column) -> DataFrame:
    """Reject rows: identifying columns, the raw value, reason and ingest date."""
    return classified.where(F.col("reason").isNotNull()).select(
        *keep, F.col(value_col).alias("raw_value"), "reason", day.alias("ingest_date")
    )


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a JSONL landing file as raw text; a missing file is an error."""
    return spark.read.text(path)


def land_jsonl(
    spark: SparkSession,
    path: str,
    bronze_path: str,
    rejects_path: str,
    fail_fast: bool = False,
    day: dt.date | None = None,
    fields: list[tuple[str, DataType]] = EVENT_FIELDS,
) -> None:
    """Append a JSONL file's events to Bronze and its bad lines to rejects.

    Blank lines are skipped. With ``fail_fast`` the first rejected line stops
    the load before anything is written. Empty input writes nothing.
    ``fields`` declares the event fields (the wire record by default).
    """
    lines = read_jsonl(spark, path)
    nonblank = lines.where(~F.col("value").rlike(_BLANK))
    if nonblank.isEmpty():
        return
    classified = classify_lines(lines, [], fields)
    stamp = ingest_day(day)
    bad = rejected(classified, [], "value", stamp)
    if fail_fast:
        first = bad.limit(1).collect()
        if first:
            raise ValueError(f"rejected line ({first[0].reason}): {first[0].raw_value!r}")
    lake.append(accepted(classified, [], stamp, fields), bronze_path, ["ingest_date"])
    if not fail_fast:
        lake.append(bad, rejects_path, ["ingest_date"])


def read_bronze(spark: SparkSession, path: str, extra: StructType | None = None) -> DataFrame:
    """Bronze as written by the landing jobs."""
    schema = BRONZE_SCHEMA if extra is None else StructType(extra.fields + BRONZE_SCHEMA.fields)
    return lake.read(spark, path, schema)


def widen_folder(spark: SparkSession, root: str, schema: StructType = LANDED_SCHEMA) -> DataFrame:
    """Discover every Parquet file under ``root`` and read them as one wide table.

    Parquet schema merging unions the columns of all files in one scan (a
    column with conflicting types fails the read); the declared columns are
    then selected, absent ones as null.
    """
    df = (
        spark.read.option("mergeSchema", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(root)
    )
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_by_types(spark: SparkSession, root: str, threads: int = 16) -> list[DataFrame]:
    """Every Parquet file under ``root``, one DataFrame for each set of columns and types that files store.

    Spark reads the footer of each file to tell its types. The driver holds
    the names of the files, so fold small ones together before there are
    millions.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(root)
    )
    paths = sorted(r.path for r in files.select("path").collect())
    groups = defaultdict(list)
    with ThreadPoolExecutor(threads) as pool:
        for path, schema in zip(paths, pool.map(lambda p: spark.read.parquet(p).schema, paths), strict=True):
            groups[tuple(sorted((f.name, f.dataType.simpleString()) for f in schema.fields))].append(path)
    return [spark.read.parquet(*group) for group in groups.values()]
