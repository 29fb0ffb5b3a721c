"""Parquet tables of the lake: Silver, Gold, rejects and warehouse tables.

Writes that replace data use dynamic partition overwrite, so only the
partitions present in the written DataFrame are replaced and every other
partition stays byte-identical.

Before a partitioned write the rows are clustered so each task writes few
files (``spread``):

* ``"range"`` (the default): range partitioning on the partition and sort
  columns spreads one large date over several tasks, whether it holds many
  events (Silver) or many suppliers (Gold, daily facts);
* ``"hash"``: one task per partition value, without the sampling pass, for
  tables whose partitions are known to be small;
* ``None`` when the input is already clustered (a copy of a staged table).

The task count is ``spark.sql.shuffle.partitions``, which the cluster sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _writer(
    df: DataFrame,
    partition_by: list[str],
    sort_by: list[str],
    spread: str | None,
    observe: tuple[Observation, list[Column]] | None = None,
    drop: list[str] | None = None,
):
    # An explicit task count: adaptive coalescing would otherwise merge small
    # inputs into one task that writes every partition folder serially.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if partition_by and spread == "range":
        df = df.repartitionByRange(tasks, *partition_by, *sort_by)
    elif partition_by and spread == "hash":
        df = df.repartition(tasks, *partition_by)
    if observe is not None:
        # Observed after the range shuffle: the boundary sampling job runs the
        # plan below it once more, which would count rows twice.
        observation, metrics = observe
        df = df.observe(observation, *metrics)
    if drop:
        # Columns only the metrics need are removed after observing.
        df = df.drop(*drop)
    if partition_by or sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    sort_by: list[str] | None = None,
    spread: str | None = "range",
    observe: tuple[Observation, list[Column]] | None = None,
    drop: list[str] | None = None,
) -> None:
    """Replace the partitions present in ``df``; leave all others untouched.

    ``observe`` (an observation and its metric columns) gathers counts while
    the rows are written, without another pass; ``drop`` names columns that
    only the metrics use and that are not written.
    """
    (
        _writer(df, partition_by, sort_by or [], spread, observe, drop)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .save(path)
    )


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
    observe: tuple[Observation, list[Column]] | None = None,
    spread: str | None = "range",
) -> None:
    """Write ``df`` as the whole content of the table at ``path``."""
    (
        _writer(df, partition_by or [], sort_by or [], spread, observe)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .save(path)
    )


def append(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    observe: tuple[Observation, list[Column]] | None = None,
) -> None:
    """Append ``df`` to the table at ``path``."""
    _writer(df, partition_by or [], [], None, observe).mode("append").save(path)


def append_sorted(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    sort_by: list[str],
    observe: tuple[Observation, list[Column]] | None = None,
) -> None:
    """Append ``df`` clustered like :func:`replace_partitions` writes (few sorted files)."""
    _writer(df, partition_by, sort_by, "range", observe).mode("append").save(path)


def read(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a lake table; with ``schema``, partition columns keep their types."""
    reader = spark.read.format("parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty DataFrame of ``schema``, built in the JVM (no Python workers)."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def create_empty(spark: SparkSession, path: str, schema: StructType, partition_by: list[str] | None = None) -> None:
    """Create an empty table at ``path`` so later reads and merges find it."""
    writer = empty(spark, schema).write.format("parquet").mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
