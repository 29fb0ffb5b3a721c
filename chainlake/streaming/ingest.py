"""Streaming ingest into Bronze from the event topic or a landing folder.

Accepted events and rejects are written by Spark's file sink, which commits
each micro-batch exactly once through its metadata log: after a stop or a
crash the query resumes from its checkpoint without losing or repeating
rows, however the input was split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DataType

from chainlake.functions.timestamps import utc_date
from chainlake.schemas import EVENT_FIELDS
from chainlake.sources.bronze import accepted, rejected
from chainlake.sources.messages import classify_values

# Broker metadata copied into Bronze, renamed from a Kafka source's columns.
_BROKER_RENAMES = {"partition": "kafka_partition", "offset": "kafka_offset", "timestamp": "msg_ts"}
_BROKER_KEEP = ["kafka_partition", "kafka_offset", "msg_ts"]


def kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = 100_000,
) -> DataFrame:
    """The event topic as a stream from the earliest offset.

    ``max_offsets_per_trigger`` bounds the size of each micro-batch. Needs
    the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def landing_lines(spark: SparkSession, folder: str, max_files_per_trigger: int = 200) -> DataFrame:
    """JSONL files dropped into ``folder`` as a stream of raw lines.

    The file source records processed files in the checkpoint, so each file
    is read once across restarts; ``max_files_per_trigger`` bounds a batch.
    Every batch has fixed costs of about a second (offsets, commits, listing),
    so a bound of few small files would leave a stream behind its input.
    """
    return (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .load(folder)
    )


def _ingest_time_date():
    return utc_date(F.current_timestamp())


def classify_messages(messages: DataFrame, fields: list[tuple[str, DataType]] = EVENT_FIELDS) -> DataFrame:
    """Broker messages with partition, offset and append time, classified."""
    framed = messages.select(*[F.col(k).alias(v) for k, v in _BROKER_RENAMES.items()], F.col("value"))
    return classify_values(framed, "value", _BROKER_KEEP, fields)


def _sink(df: DataFrame, path: str, checkpoint: str, trigger: dict, name: str) -> DataStreamWriter:
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("ingest_date")
        .outputMode("append")
        .queryName(name)
        .trigger(**trigger)
    )


def broker_to_bronze(
    messages: DataFrame,
    bronze_path: str,
    rejects_path: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    fields: list[tuple[str, DataType]] = EVENT_FIELDS,
) -> list[StreamingQuery]:
    """Start ingesting topic messages into Bronze and rejects.

    Bronze rows carry ``kafka_partition``, ``kafka_offset`` and ``msg_ts``;
    a message sent twice at two offsets gives two rows. Rejects keep the
    partition, offset, raw value and reason. ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (default: every 60 seconds).
    """
    trigger = trigger or {"processingTime": "60 seconds"}
    classified = classify_messages(messages, fields)
    day = _ingest_time_date()
    good = accepted(classified, _BROKER_KEEP, day, fields)
    bad = rejected(classified, ["kafka_partition", "kafka_offset"], "value", day)
    return [
        _sink(good, bronze_path, f"{checkpoint_dir}/bronze", trigger, "broker_bronze").start(),
        _sink(bad, rejects_path, f"{checkpoint_dir}/rejects", trigger, "broker_rejects").start(),
    ]


def landing_to_bronze(
    lines: DataFrame,
    bronze_path: str,
    rejects_path: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    fields: list[tuple[str, DataType]] = EVENT_FIELDS,
) -> list[StreamingQuery]:
    """Start ingesting landing-folder lines into Bronze and rejects.

    Blank lines are skipped; repeated lines stay repeated.
    """
    trigger = trigger or {"processingTime": "60 seconds"}
    nonblank = lines.where(~F.col("value").rlike(r"^\s*$"))
    classified = classify_values(nonblank, "value", [], fields)
    day = _ingest_time_date()
    good = accepted(classified, [], day, fields)
    bad = rejected(classified, [], "value", day)
    return [
        _sink(good, bronze_path, f"{checkpoint_dir}/bronze", trigger, "landing_bronze").start(),
        _sink(bad, rejects_path, f"{checkpoint_dir}/rejects", trigger, "landing_rejects").start(),
    ]


def drain(queries: list[StreamingQuery]) -> None:
    """Wait for run-once queries to finish, raising the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")
