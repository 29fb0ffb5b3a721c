"""Reading the landed and warehouse tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a folder laid out as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def landed_events(spark: SparkSession, root: str) -> DataFrame:
    """Landed event lines (``supply_events``): the wire record plus ``received_at``."""
    return read_table(spark, root, "supply_events")


def event_messages(spark: SparkSession, root: str) -> DataFrame:
    """Broker records of the event topic, renamed to a Kafka source's columns."""
    return read_table(spark, root, "event_messages").select(
        "msg_key",
        "msg_value",
        "topic",
        "kafka_partition",
        "kafka_offset",
        "msg_ts",
    )
