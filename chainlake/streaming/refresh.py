"""Continuous refresh: keep deduplicated records, Gold and daily facts current.

Each micro-batch of topic messages is decoded, its events are merged into a
record table partitioned by event date (one row per distinct record with the
earliest message time), and Gold is recomputed for exactly the event dates
the batch touched, from all records of those dates. Late events therefore
update their own date whenever they arrive, and the result does not depend
on how the stream is split into batches.

The lake tables are the state: there is no watermark and no state store, so
no copy is ever dropped for lateness and state is not bounded by executor
memory. Records are only appended, and only when unseen, so a replayed batch
(after a failure or restart) appends nothing; Gold partitions are recomputed
from the records, so rewriting them again gives the same rows.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType, TimestampType

from chainlake.functions.timestamps import utc_date
from chainlake.operators import gold, silver
from chainlake.schemas import DATED_GOLD_SCHEMAS, EVENT_COLUMNS, SILVER_SCHEMA
from chainlake.sources import lake
from chainlake.streaming.ingest import broker_to_bronze, classify_messages

log = logging.getLogger(__name__)

GOLD_TABLES = ["gold_orders_created", "gold_orders_delayed", "gold_inventory_alerts"]

# One row per distinct record: the event fields, the earliest message time
# among its copies, and the UTC event date (the partition column).
RECORDS_SCHEMA = StructType(
    [f for f in SILVER_SCHEMA.fields if f.name != "date"]
    + [StructField("first_msg_ts", TimestampType()), StructField("date", DateType())]
)



class EventStore:
    """Distinct event records by event date, and the dated Gold built from them.

    The record table is append-only: a batch appends only records not stored
    yet (or copies that arrived earlier than the stored one), found with a
    null-safe anti-join against the touched dates. Nothing already written is
    rewritten, so a busy date costs each micro-batch only its new rows, and a
    replayed batch appends nothing. Readers take the earliest message time
    per record; :meth:`compact` folds superseded copies away.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.records_path = f"{self.root}/records"

    def gold_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def create(self) -> EventStore:
        """Create the empty record and Gold tables of a new store."""
        lake.create_empty(self.spark, self.records_path, RECORDS_SCHEMA, ["date"])
        for name, schema in DATED_GOLD_SCHEMAS.items():
            lake.create_empty(self.spark, self.gold_path(name), schema, ["date"])
        return self

    def gold(self, name: str) -> DataFrame:
        return lake.read(self.spark, self.gold_path(name), DATED_GOLD_SCHEMAS[name])

    def stored_rows(self) -> DataFrame:
        """The record table as written (a record may appear with several times)."""
        return lake.read(self.spark, self.records_path, RECORDS_SCHEMA)

    def records(self, days: list[dt.date] | None = None) -> DataFrame:
        """One row per distinct record with its earliest message time."""
        rows = self.stored_rows()
        if days is not None:
            rows = rows.where(F.col("date").isin(days))
        return _earliest(rows)

    def absorb(self, events: DataFrame, batch_id: int) -> list[dt.date]:
        """Append a batch's unseen records; return the event dates it touched.

        ``events`` has the eleven event fields (time parsed, non-null) and
        ``first_msg_ts``. Only the list of touched dates reaches the driver.
        """
        batch = _earliest(events.withColumn("date", utc_date("timestamp")))
        days = sorted(r.date for r in batch.select("date").distinct().collect())
        if not days:
            return []
        stored = self.stored_rows().where(F.col("date").isin(days))
        fresh = silver.unseen(batch, stored, [*EVENT_COLUMNS, "date"], time_col="first_msg_ts")
        lake.append_sorted(fresh.select(*RECORDS_SCHEMA.fieldNames()), self.records_path, ["date"], ["timestamp"])
        return days

    def compact(self, days: list[dt.date]) -> None:
        """Rewrite the given dates with one row per record (staged, then swapped in)."""
        stage = f"{self.root}/_staging/compact-{uuid.uuid4().hex[:12]}"
        lake.replace_table(self.records(days), stage, partition_by=["date"], sort_by=["timestamp"])
        staged = lake.read(self.spark, stage, RECORDS_SCHEMA)
        lake.replace_partitions(staged, self.records_path, ["date"], spread=None)

    def refresh_gold(self, days: list[dt.date]) -> dict[str, DataFrame]:
        """Recompute dated Gold for ``days`` from all their records; return it."""
        if not days:
            return {}
        records = self.records(days).persist()  # read and deduplicated once for all tables
        out = {}
        try:
            for name, table in gold.dated_gold(records).items():
                key = "sku" if "sku" in table.columns else "supplier"
                lake.replace_partitions(table, self.gold_path(name), ["date"], [key])
                out[name] = self.gold(name).where(F.col("date").isin(days))
        finally:
            records.unpersist()
        return out


def _earliest(rows: DataFrame) -> DataFrame:
    """One row per record (event fields and date) with its earliest message time."""
    return rows.groupBy(*EVENT_COLUMNS, "date").agg(F.min("first_msg_ts").alias("first_msg_ts")).select(
        *RECORDS_SCHEMA.fieldNames()
    )


def batch_events(messages: DataFrame) -> DataFrame:
    """Events of a batch of messages: accepted, with id, type and a valid time."""
    classified = classify_messages(messages)
    usable = (
        F.col("reason").isNull()
        & F.col("event_id").isNotNull()
        & F.col("event_type").isNotNull()
        & F.col("timestamp").isNotNull()
    )
    return classified.where(usable).select(*EVENT_COLUMNS, F.col("msg_ts").alias("first_msg_ts"))


def refresh_batch(
    store: EventStore,
    messages: DataFrame,
    batch_id: int,
    warehouse=None,
    load_time: Column | None = None,
) -> list[dt.date]:
    """One micro-batch: absorb its events, refresh Gold, merge the daily facts."""
    events = batch_events(messages).persist()
    try:
        days = store.absorb(events, batch_id)
    finally:
        events.unpersist()
    tables = store.refresh_gold(days)
    if warehouse is not None and tables:
        from chainlake.plans.warehouse import load_time_now, publish

        publish(warehouse, tables, load_time if load_time is not None else load_time_now(), report=False)
    log.info("batch %s refreshed %d event dates", batch_id, len(days))
    return days


def continuous_refresh(
    messages: DataFrame,
    store: EventStore,
    checkpoint_dir: str,
    trigger: dict | None = None,
    warehouse=None,
    bronze: tuple[str, str] | None = None,
    ingest_only: bool = False,
) -> list[StreamingQuery]:
    """Start keeping Gold (and, with ``warehouse``, the daily facts) current.

    ``trigger`` defaults to every 60 seconds; ``{"availableNow": True}``
    processes all available input once and stops. With ``bronze`` (Bronze
    and rejects paths) messages are also landed; ``ingest_only`` lands them
    without refreshing.
    """
    trigger = trigger or {"processingTime": "60 seconds"}
    queries: list[StreamingQuery] = []
    if bronze is not None or ingest_only:
        if bronze is None:
            raise ValueError("ingest-only mode needs Bronze and rejects paths")
        queries += broker_to_bronze(messages, bronze[0], bronze[1], f"{checkpoint_dir}/ingest", trigger)
    if not ingest_only:
        refresh = (
            messages.writeStream.foreachBatch(
                lambda batch, batch_id: refresh_batch(store, batch, batch_id, warehouse)
            )
            .option("checkpointLocation", f"{checkpoint_dir}/refresh")
            .queryName("continuous_refresh")
            .trigger(**trigger)
        )
        queries.append(refresh.start())
    return queries
