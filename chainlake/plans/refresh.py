"""Batch refresh from landed events to the warehouse, and incremental Silver.

A refresh diverts unusable rows to a rejects table, merges the usable ones
into Silver (touching only the event dates they contain), recomputes Gold for
exactly those dates from all their Silver rows, and merges that Gold into the
warehouse. A late event therefore never overwrites a complete day with a
partial count. Row counts for monitoring are observed while the tables are
written, with no extra pass.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chainlake.functions.timestamps import is_iso_instant, utc_date
from chainlake.operators import gold, silver
from chainlake.plans.warehouse import SCHEMAS, Warehouse, load_time_now, publish
from chainlake.schemas import DATED_GOLD_SCHEMAS, REQUIRED_COLUMNS, SILVER_SCHEMA
from chainlake.session import configure, work_dir
from chainlake.sources import lake
from chainlake.sources.tables import landed_events

log = logging.getLogger(__name__)


class Lake:
    """Silver, rejects and dated Gold tables kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def create(self) -> Lake:
        """Create the empty Silver table of a new lake."""
        lake.create_empty(self.spark, self.path("silver"), SILVER_SCHEMA, ["date"])
        for name, schema in DATED_GOLD_SCHEMAS.items():
            lake.create_empty(self.spark, self.path(name), schema, ["date"])
        return self

    def silver(self) -> DataFrame:
        return lake.read(self.spark, self.path("silver"), SILVER_SCHEMA)

    def gold(self, name: str) -> DataFrame:
        return lake.read(self.spark, self.path(name), DATED_GOLD_SCHEMAS[name])

    def compact(self, days: list[dt.date]) -> None:
        """Rewrite the given Silver dates as few sorted files (staged, then swapped in).

        Merges append files to the dates they touch; compaction folds them
        together without changing any row.
        """
        stage = work_dir(self.spark, "silver-compact")
        rows = self.silver().where(F.col("date").isin(days))
        lake.replace_table(rows, stage, partition_by=["date"], sort_by=["timestamp"])
        lake.replace_partitions(lake.read(self.spark, stage, SILVER_SCHEMA), self.path("silver"), ["date"], spread=None)

    def gold_of_day(self, day: dt.date) -> dict[str, DataFrame]:
        """The three Gold tables of one event date (the day prunes partitions)."""
        return {name: self.gold(name).where(F.col("date") == F.lit(day)) for name in DATED_GOLD_SCHEMAS}


def touched_dates(batch: DataFrame) -> list[dt.date | None]:
    """Event dates a landed batch touches in Silver (null for invalid times).

    A scan that only parses the time: no deduplication is needed to know
    which dates a batch touches. The list is bounded by the calendar.
    """
    complete = batch.dropna(how="any", subset=REQUIRED_COLUMNS)
    dates = silver.parse_event_time(complete.select("timestamp")).select(utc_date("timestamp").alias("date"))
    return [r.date for r in dates.distinct().collect()]


def merge_into_silver(
    lk: Lake, batch: DataFrame, observation: tuple[Observation, list[Column]] | None = None
) -> list[dt.date]:
    """Merge a landed batch into Silver; return the event dates it touched.

    Only records Silver does not hold yet are appended, found with a
    null-safe anti-join against the stored rows of the touched dates, so
    Silver equals a clean rebuild over all input. Files already written are
    never rewritten: untouched dates stay byte-identical, a busy date costs a
    load only its new rows, and a replayed batch appends nothing.
    ``observation`` counts the appended rows.
    """
    new_rows = silver.bronze_to_silver(batch)
    days = touched_dates(batch)
    if not days:
        return []
    known = [d for d in days if d is not None]
    touched = F.col("date").isin(known) if known else F.lit(False)
    if None in days:
        touched = touched | F.col("date").isNull()
    stored = lk.silver().where(touched)
    fresh = new_rows if stored.isEmpty() else silver.unseen(new_rows, stored, new_rows.columns)
    lake.append_sorted(fresh, lk.path("silver"), ["date"], ["timestamp"], observe=observation)
    return days


def refresh_gold(lk: Lake, days: list[dt.date]) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Recompute dated Gold for ``days`` from all their Silver rows.

    Returns the refreshed Gold rows and how many rows each table received.
    """
    known = [d for d in days if d is not None]
    rows = lk.silver().where(F.col("date").isin(known))
    tables, counts = {}, {}
    for name, table in gold.dated_gold(rows).items():
        obs = Observation(f"{name}_rows")
        lake.replace_partitions(
            table,
            lk.path(name),
            ["date"],
            ["sku" if "sku" in table.columns else "supplier"],
            observe=(obs, [F.count(F.lit(1)).alias("rows")]),
        )
        counts[name] = int(obs.get.get("rows", 0))
        tables[name] = lk.gold(name).where(F.col("date").isin(known))
    return tables, counts


def refresh(
    spark: SparkSession,
    landed: DataFrame,
    lk: Lake,
    wh: Warehouse | None,
    load_time: Column | None = None,
    load_id: str | None = None,
) -> dict[str, int]:
    """Refresh all layers from one landed batch; return the layer row counts.

    Rows missing a required field or with an invalid event time go to the
    rejects table with the reason; the rest enter Silver. Gold is recomputed
    for every touched event date; with a warehouse, it is then merged into
    the dimensions and daily facts. Landing counts are observed while the
    rejects are written, Silver and Gold counts while those are written.
    Rejects are kept by ``load_id``: a load repeated under its id replaces
    its own; without an id, they are added.
    """
    missing = F.lit(False)
    for c in REQUIRED_COLUMNS:
        missing = missing | F.col(c).isNull()
    bad_time = ~missing & ~is_iso_instant("timestamp")
    reason = F.when(missing, F.lit(silver.MISSING_REQUIRED)).when(bad_time, F.lit(silver.BAD_TIMESTAMP))
    landing = Observation("landing")
    metrics = [
        F.count(F.lit(1)).alias("landed"),
        F.count_if(missing).alias("dropped_incomplete"),
        F.count_if(bad_time).alias("rejected"),
    ]
    tagged = landed.withColumn("reason", reason).observe(landing, *metrics)
    rejects = tagged.where(F.col("reason").isNotNull()).withColumn("load_id", F.lit(load_id or f"load-{uuid.uuid4().hex}"))
    lake.replace_partitions(rejects, lk.path("rejects"), ["load_id"], spread=None)
    usable = landed.where(~missing & ~bad_time)
    written = Observation("silver_rows")
    days = merge_into_silver(lk, usable, (written, [F.count(F.lit(1)).alias("rows")]))
    tables, gold_counts = refresh_gold(lk, days) if days else ({}, {})
    counts = {
        "landed": int(landing.get["landed"]),
        "dropped_incomplete": int(landing.get["dropped_incomplete"]),
        "rejected": int(landing.get["rejected"]),
        "silver": int(written.get.get("rows", 0)) if days else 0,
        **gold_counts,
    }
    if wh is not None and tables:
        publish(wh, tables, load_time if load_time is not None else load_time_now(), report=False)
    return counts


def refresh_batches(
    spark: SparkSession, batches: dict[str, DataFrame], lk: Lake, wh: Warehouse | None
) -> dict[str, dict[str, int] | None]:
    """Refresh several landed inputs in turn; a failing one is logged and skipped.

    The name of an input is its load id.
    """
    results: dict[str, dict[str, int] | None] = {}
    for name, batch in batches.items():
        try:
            results[name] = refresh(spark, batch, lk, wh, load_id=name)
        except Exception:
            log.exception("refresh of %s failed; continuing with the next input", name)
            results[name] = None
    return results


def recover_rejects(lk: Lake, wh: Warehouse | None, load_time: Column | None = None) -> DataFrame:
    """Bring rejected rows whose time merely lacks an offset back, read as UTC; return the records this adds.

    They enter Silver unless it holds them already, Gold and the daily facts
    are recomputed for every date they touch, and last they leave the rejects
    table. A recovery that dies can be repeated, and a second one adds nothing.
    """
    spark, path = lk.spark, work_dir(lk.spark, "recovered")
    rejects = spark.read.parquet(lk.path("rejects"))
    rows = silver.recoverable(rejects).drop("reason", "load_id")
    records = silver.bronze_to_silver(rows)
    days = touched_dates(rows)
    stored = lk.silver().where(F.col("date").isin(days))
    lake.replace_table(silver.unseen(records, stored, records.columns), path)
    added = lake.read(spark, path, SILVER_SCHEMA)
    if not days:
        return added
    lake.append_sorted(added, lk.path("silver"), ["date"], ["timestamp"])
    tables, _ = refresh_gold(lk, days)
    if wh is not None:
        publish(wh, tables, load_time if load_time is not None else load_time_now(), report=False)
    # What stays is staged first, as a table cannot be read while it is replaced.
    staging = work_dir(spark, "kept-rejects")
    kept = rejects.join(silver.recoverable(rejects).select("load_id").distinct(), "load_id", "left_semi")
    recovered = (F.col("reason") == silver.BAD_TIMESTAMP) & is_iso_instant(F.concat("timestamp", F.lit("Z")))
    lake.replace_table(kept.where(~F.coalesce(recovered, F.lit(False))), staging)
    left = lake.read(spark, staging, rejects.schema)
    lake.replace_partitions(left, lk.path("rejects"), ["load_id"], spread=None)
    return added


# --- jobs ------------------------------------------------------------------------------------


def _run_full_refresh(spark: SparkSession, root: str, warehouse_tables: list[str]) -> tuple[Lake, Warehouse, dict]:
    configure(spark)
    lk = Lake(spark, work_dir(spark, "lake")).create()
    wh = Warehouse(spark, work_dir(spark, "warehouse")).import_tables(root, warehouse_tables)
    counts = refresh_batches(spark, {"supply_events": landed_events(spark, root)}, lk, wh)["supply_events"]
    if counts is None:
        raise RuntimeError("the landed events could not be refreshed; the log has the reason")
    return lk, wh, counts


def refresh_all_layers(spark: SparkSession, root: str) -> DataFrame:
    """Refresh Silver, Gold, rejects and the warehouse; return named created-order facts."""
    _, wh, _ = _run_full_refresh(spark, root, list(SCHEMAS))
    facts = wh.read("orders_created_daily")
    names = wh.read("supplier_registry").select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier"))
    return facts.join(names, "supplier_id", "inner").select("day", "supplier", "total_orders", "total_qty")


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows each layer of a full refresh received, dropped, rejected and produced."""
    _, _, counts = _run_full_refresh(spark, root, list(SCHEMAS))
    order = [
        "landed",
        "dropped_incomplete",
        "rejected",
        "silver",
        "gold_orders_created",
        "gold_orders_delayed",
        "gold_inventory_alerts",
    ]
    return spark.createDataFrame([(s, counts.get(s, 0)) for s in order], "stage string, rows bigint")


def merge_batch_into_silver(spark: SparkSession, silver_root: str, batch: DataFrame) -> DataFrame:
    """Merge a landed batch into the Silver kept under ``silver_root``; return Silver."""
    configure(spark)
    lk = Lake(spark, silver_root)
    merge_into_silver(lk, batch)
    return lk.silver()


def strict_load(spark: SparkSession, landed: DataFrame, silver_path: str, report_path: str) -> DataFrame:
    """Load only batches whose event times all read; return the refused ones' invalid values.

    A batch is one supplier's rows of one landing day. Refused batches leave
    no rows in Silver and do not stop the others.
    """
    found = silver.refused_batches(landed)
    lake.replace_table(found, report_path)
    refused = lake.read(spark, report_path, found.schema)
    rows = silver.bronze_to_silver(silver.accepted_batches(landed, refused))
    lake.replace_partitions(rows, silver_path, ["date"], ["timestamp"])
    return refused


def strict_supplier_load(spark: SparkSession, root: str) -> DataFrame:
    """Silver of all landed events in strict mode."""
    configure(spark)
    path = work_dir(spark, "strict-silver")
    strict_load(spark, landed_events(spark, root), path, work_dir(spark, "refused-batches"))
    return lake.read(spark, path, SILVER_SCHEMA)


def recover_quarantined_events(spark: SparkSession, root: str) -> DataFrame:
    """Refresh all layers, then recover rejected events without an offset; return the records added to Silver."""
    lk, wh, _ = _run_full_refresh(spark, root, list(SCHEMAS))
    return recover_rejects(lk, wh)
