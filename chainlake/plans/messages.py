"""Jobs over broker messages (``event_messages``): decoding and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.session import configure
from chainlake.sources.messages import classify_values, decode_values
from chainlake.sources.tables import read_table

_IDS = ["kafka_partition", "kafka_offset"]


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    """Every message decoded into the wide event record, with a ``decoded`` flag."""
    configure(spark)
    messages = read_table(spark, root, "event_messages")
    return decode_values(messages, "msg_value", _IDS)


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot become Bronze events, with their first failing check."""
    configure(spark)
    messages = read_table(spark, root, "event_messages")
    classified = classify_values(messages, "msg_value", _IDS)
    return classified.where(F.col("reason").isNotNull()).select(
        *_IDS, "reason", F.col("msg_value").alias("raw_value")
    )
