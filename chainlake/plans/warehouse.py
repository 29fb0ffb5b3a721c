"""Warehouse jobs: loading Gold into the star schema, and serving it.

:class:`Warehouse` keeps the five tables under one folder. Loads write
dimensions before facts, stage each merged fact before replacing its touched
days, and are replayable: a rerun finds no unseen names, rewrites the same
days with the same values and keeps every id.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from chainlake.functions.delays import mean_half_away
from chainlake.operators import gold, serving, silver
from chainlake.operators.warehouse import (
    FACT_TABLES,
    INSERT,
    KEEP,
    INVENTORY_ALERTS_DAILY,
    ORDERS_CREATED_DAILY,
    ORDERS_DELAYED_DAILY,
    SKUS,
    SUPPLIERS,
    UPDATE,
    DimensionTable,
    FactTable,
    fact_drift,
    integrity_report,
    merge_fact,
    new_dimension_rows,
    resolve_ids,
)
from chainlake.operators.warehouse import member_spellings as find_spellings
from chainlake.schemas import (
    DATED_GOLD_SCHEMAS,
    INVENTORY_ALERTS_DAILY_SCHEMA,
    ORDERS_CREATED_DAILY_SCHEMA,
    ORDERS_DELAYED_DAILY_SCHEMA,
    SILVER_SCHEMA,
    SKUS_SCHEMA,
    SUPPLIERS_SCHEMA,
)
from chainlake.session import configure, work_dir
from chainlake.sources import lake
from chainlake.sources.tables import landed_events, read_table

log = logging.getLogger(__name__)

SCHEMAS = {
    "supplier_registry": SUPPLIERS_SCHEMA,
    "sku_registry": SKUS_SCHEMA,
    "orders_created_daily": ORDERS_CREATED_DAILY_SCHEMA,
    "orders_delayed_daily": ORDERS_DELAYED_DAILY_SCHEMA,
    "inventory_alerts_daily": INVENTORY_ALERTS_DAILY_SCHEMA,
}
FACTS = {f.name: f for f in FACT_TABLES}
PENDING_SWAPS_SCHEMA = StructType().add("swaps", StringType())


def _cast_to(df: DataFrame, name: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


class Warehouse:
    """The dimension and daily fact tables kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        return lake.read(self.spark, self.path(name), SCHEMAS[name])

    def create(self) -> Warehouse:
        """Create all five tables empty (a new warehouse)."""
        for name, schema in SCHEMAS.items():
            lake.create_empty(self.spark, self.path(name), schema, ["day"] if name in FACTS else None)
        self._note([])
        return self

    def import_tables(self, source_dir: str, names: list[str]) -> Warehouse:
        """Load existing table exports (``<source_dir>/<name>.parquet``) into the warehouse."""
        for name in names:
            df = _cast_to(read_table(self.spark, source_dir, name), name)
            if name in FACTS:
                lake.replace_table(df, self.path(name), partition_by=["day"], sort_by=[FACTS[name].dim_key])
            else:
                lake.replace_table(df, self.path(name))
        return self

    # -- loads -------------------------------------------------------------------

    def upsert_dimension(self, dim: DimensionTable, candidates: DataFrame) -> int:
        """Append unseen names from ``candidates`` (column ``dim.name_col``); return how many."""
        rows = new_dimension_rows(self.read(dim.name), candidates, dim.name_col)
        seen = Observation(f"{dim.name}_insert")
        lake.append(rows, self.path(dim.name), observe=(seen, [F.count(F.lit(1)).alias("n")]))
        return int(seen.get["n"])

    def merge(self, fact: FactTable, load: DataFrame, load_time: Column) -> tuple[int, int]:
        """Merge a keyed load into one fact; return (inserted, updated) key counts."""
        return self.merge_all({fact.name: load}, load_time)[fact.name]

    def merge_all(
        self, loads: dict[str, DataFrame], load_time: Column, rebuild: list[dt.date] | None = None
    ) -> dict[str, tuple[int, int]]:
        """Merge a keyed load into each named fact, all of them or none; return (inserted, updated) key counts.

        The merged days of all facts are first written to staging tables, then
        one note commits to them, and then they replace their partitions. A
        load that dies before the note changes nothing; one that dies later is
        finished by the next. Only a single fact's days that hold no rows yet
        are written directly.

        With ``rebuild``, the facts hold on those days the rows of the load and
        no others.
        """
        self.finish_swap()
        with ThreadPoolExecutor(len(loads)) as pool:
            done = list(pool.map(lambda item: self._stage(FACTS[item[0]], item[1], load_time, rebuild, len(loads) > 1), loads.items()))
        self._swap_in([swap for _, swap in done if swap])
        return {name: counts for name, (counts, _) in zip(loads, done, strict=True)}

    def _stage(
        self, fact: FactTable, load: DataFrame, load_time: Column, rebuild: list[dt.date] | None, together: bool
    ) -> tuple[tuple[int, int], dict | None]:
        """Write a fact's merged days; return its key counts and what is left to swap in."""
        current = self.read(fact.name)
        days = rebuild if rebuild is not None else [r.day for r in load.select("day").distinct().collect()]
        merged = merge_fact(current, load, fact, load_time, days)
        if rebuild is not None:
            merged = merged.where(F.col("_action") != KEEP)
        counts = Observation(f"{fact.name}_merge")
        metrics = [
            F.count_if(F.col("_action") == INSERT).alias("inserted"),
            F.count_if(F.col("_action") == UPDATE).alias("updated"),
        ]
        stored = current.where(F.col("day").isin(days))
        if not together and rebuild is None and (not days or stored.isEmpty()):
            # Nothing can be lost, so the merged rows go straight into their partitions.
            lake.replace_partitions(
                merged.select(*fact.columns, "_action"),
                self.path(fact.name),
                ["day"],
                [fact.dim_key],
                observe=(counts, metrics),
                drop=["_action"],
            )
            swap = None
        else:
            staging = work_dir(self.spark, f"staging-{fact.name}")
            lake.replace_table(merged, staging, partition_by=["day"], sort_by=[fact.dim_key], observe=(counts, metrics))
            swap = {"fact": fact.name, "staging": staging, "emptied": []}
            if rebuild is not None:
                left = lake.read(self.spark, staging, SCHEMAS[fact.name]).select("day").distinct()
                gone = stored.select("day").distinct().join(left, "day", "left_anti").collect()
                swap["emptied"] = [r.day.isoformat() for r in gone]
        return (int(counts.get["inserted"]), int(counts.get["updated"])), swap

    def _note(self, swaps: list[dict]) -> None:
        """Record which staged days are about to replace those of the facts, or that none are."""
        note = self.spark.range(0, 1, 1, 1).select(F.lit(json.dumps(swaps)).alias("swaps"))
        lake.replace_table(note, self.path("pending_swaps"))

    def _swap_in(self, swaps: list[dict]) -> None:
        if not swaps:
            return
        self._note(swaps)

        def replace(swap: dict) -> None:
            fact = FACTS[swap["fact"]]
            staged = lake.read(self.spark, swap["staging"], SCHEMAS[fact.name]).select(*fact.columns)
            lake.replace_partitions(staged, self.path(fact.name), ["day"], spread=None)
            for day in swap["emptied"]:
                nothing = lake.empty(self.spark, SCHEMAS[fact.name]).drop("day")
                lake.replace_table(nothing, f"{self.path(fact.name)}/day={day}")

        with ThreadPoolExecutor(len(swaps)) as pool:
            list(pool.map(replace, swaps))
        self._note([])

    def finish_swap(self) -> None:
        """Complete the replacement of days that an interrupted load left half done, if any."""
        try:
            notes = lake.read(self.spark, self.path("pending_swaps"), PENDING_SWAPS_SCHEMA).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # no load has taken a note yet
                raise
            return
        for note in notes:
            if swaps := json.loads(note.swaps):
                log.warning("finishing the interrupted load of %s", ", ".join(swap["fact"] for swap in swaps))
                self._swap_in(swaps)

    def count(self, name: str) -> int:
        return self.read(name).count()


# --- Gold loads --------------------------------------------------------------------------


def _by_day(table: DataFrame) -> DataFrame:
    """Gold keyed by ``day``, from a date or its text; rows without one are no daily facts."""
    return table.withColumn("date", F.to_date("date")).withColumnRenamed("date", "day").where(F.col("day").isNotNull())


def created_load(created: DataFrame, suppliers: DataFrame) -> DataFrame:
    return resolve_ids(_by_day(created), suppliers, "supplier", "name", "supplier_id")


def delayed_load(delays: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Delay Gold (with sum and count of delays) keyed by day and supplier id."""
    g = _by_day(delays).withColumn("avg_delay_days", mean_half_away("delay_sum", "delay_count"))
    return resolve_ids(g, suppliers, "supplier", "name", "supplier_id")


def inventory_load(alerts: DataFrame, skus: DataFrame) -> DataFrame:
    return resolve_ids(_by_day(alerts), skus, "sku", "sku_code", "sku_id")


def supplier_candidates(tables: dict[str, DataFrame]) -> DataFrame:
    """Supplier names of created and delayed orders (the Gold keys hold each once)."""
    return (
        tables["gold_orders_created"]
        .select(F.col("supplier").alias("name"))
        .unionByName(tables["gold_orders_delayed"].select(F.col("supplier").alias("name")))
    )


def sku_candidates(tables: dict[str, DataFrame]) -> DataFrame:
    return tables["gold_inventory_alerts"].select(F.col("sku").alias("sku_code"))


def load_time_now() -> Column:
    """The load time, fixed once per load so retried tasks write the same value."""
    return F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")


def _gold_key(table: DataFrame) -> str:
    return "sku" if "sku" in table.columns else "supplier"


def store_gold(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write dated Gold tables (replacing their dates) and return them read back."""
    stored = {}
    for name, table in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        lake.replace_partitions(table, path, ["date"], [_gold_key(table)])
        stored[name] = lake.read(spark, path, DATED_GOLD_SCHEMAS.get(name))
    return stored


def _fact_loads(wh: Warehouse, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    suppliers, skus = wh.read(SUPPLIERS.name), wh.read(SKUS.name)
    return {
        ORDERS_CREATED_DAILY.name: created_load(tables["gold_orders_created"], suppliers),
        ORDERS_DELAYED_DAILY.name: delayed_load(tables["gold_orders_delayed"], suppliers),
        INVENTORY_ALERTS_DAILY.name: inventory_load(tables["gold_inventory_alerts"], skus),
    }


def publish(
    wh: Warehouse, tables: dict[str, DataFrame], load_time: Column | None = None, report: bool = True
) -> DataFrame | None:
    """Load dated Gold into the warehouse; report what each table received.

    Dimensions are written before facts, and the three facts change together.
    Returns ``table_name, rows_before,
    inserted, updated, rows_after``; with ``report=False`` the table counts
    are skipped (as a continuous refresh does each micro-batch) and nothing
    is returned.
    """
    spark = wh.spark
    load_time = load_time if load_time is not None else load_time_now()
    before = {name: wh.count(name) for name in SCHEMAS} if report else {}
    inserted = {
        SUPPLIERS.name: wh.upsert_dimension(SUPPLIERS, supplier_candidates(tables)),
        SKUS.name: wh.upsert_dimension(SKUS, sku_candidates(tables)),
    }
    updated = {SUPPLIERS.name: 0, SKUS.name: 0}
    for name, counts in wh.merge_all(_fact_loads(wh, tables), load_time).items():
        inserted[name], updated[name] = counts
    if not report:
        return None
    rows = [(name, before[name], inserted[name], updated[name], before[name] + inserted[name]) for name in SCHEMAS]
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, inserted bigint, updated bigint, rows_after bigint"
    )


def _stored_snapshot(wh: Warehouse, totals: DataFrame, snapshot_day: dt.date) -> DataFrame:
    """Undated totals dated with the snapshot day, written once as several steps of a load read them."""
    dated, path = totals.withColumn("date", F.lit(snapshot_day)), work_dir(wh.spark, "snapshot")
    lake.replace_table(dated, path)
    return lake.read(wh.spark, path, dated.schema)


def publish_inventory_snapshot_load(
    wh: Warehouse, psilver: DataFrame, snapshot_day: dt.date, load_time: Column | None = None
) -> tuple[int, int]:
    """Store undated per-SKU low-stock totals as the snapshot of ``snapshot_day``."""
    load_time = load_time if load_time is not None else load_time_now()
    alerts = _stored_snapshot(wh, gold.inventory_alerts(psilver), snapshot_day)
    wh.upsert_dimension(SKUS, alerts.select(F.col("sku").alias("sku_code")))
    return wh.merge(INVENTORY_ALERTS_DAILY, inventory_load(alerts, wh.read(SKUS.name)), load_time)


def publish_delay_snapshot_load(
    wh: Warehouse, psilver: DataFrame, snapshot_day: dt.date, load_time: Column | None = None
) -> tuple[int, int]:
    """Store undated per-supplier delay totals as the snapshot of ``snapshot_day``."""
    load_time = load_time if load_time is not None else load_time_now()
    delays = _stored_snapshot(wh, gold.orders_delayed(psilver, with_parts=True), snapshot_day)
    wh.upsert_dimension(SUPPLIERS, delays.select(F.col("supplier").alias("name")))
    load = delayed_load(delays, wh.read(SUPPLIERS.name))
    return wh.merge(ORDERS_DELAYED_DAILY, load, load_time)


# --- jobs ----------------------------------------------------------------------------------


def _new_warehouse(spark: SparkSession, root: str, names: list[str]) -> Warehouse:
    configure(spark)
    return Warehouse(spark, work_dir(spark, "warehouse")).import_tables(root, names)


def _stored_silver(spark: SparkSession, root: str) -> DataFrame:
    """Pipeline Silver of the landed events, written once and read back."""
    path = work_dir(spark, "silver") + "/silver"
    lake.replace_partitions(silver.pipeline_silver(landed_events(spark, root)), path, ["date"], ["timestamp"])
    return lake.read(spark, path, SILVER_SCHEMA)


def _stored_gold(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return store_gold(spark, gold.dated_gold(_stored_silver(spark, root)), work_dir(spark, "gold"))


def _with_name(facts: DataFrame, dim: DataFrame, key: str, name_col: str, alias: str) -> DataFrame:
    names = dim.select(F.col("id").alias(key), F.col(name_col).alias(alias))
    return facts.join(names, key, "inner")


def upsert_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Add supplier names seen in created or delayed orders; existing ids never change."""
    wh = _new_warehouse(spark, root, [SUPPLIERS.name])
    wh.upsert_dimension(SUPPLIERS, supplier_candidates(_stored_gold(spark, root)))
    return wh.read(SUPPLIERS.name)


def upsert_skus(spark: SparkSession, root: str) -> DataFrame:
    """Add SKU codes seen in low-stock events; existing ids never change."""
    wh = _new_warehouse(spark, root, [SKUS.name])
    wh.upsert_dimension(SKUS, sku_candidates(_stored_gold(spark, root)))
    return wh.read(SKUS.name)


def upsert_orders_created(spark: SparkSession, root: str) -> DataFrame:
    """Merge created-order Gold into the daily created-orders fact."""
    wh = _new_warehouse(spark, root, [SUPPLIERS.name, ORDERS_CREATED_DAILY.name])
    tables = _stored_gold(spark, root)
    wh.upsert_dimension(SUPPLIERS, supplier_candidates(tables))
    suppliers = wh.read(SUPPLIERS.name)
    wh.merge(ORDERS_CREATED_DAILY, created_load(tables["gold_orders_created"], suppliers), load_time_now())
    out = _with_name(wh.read(ORDERS_CREATED_DAILY.name), suppliers, "supplier_id", "name", "supplier")
    return out.select("id", "day", "supplier_id", "supplier", "total_orders", "total_qty", "created_at")


def upsert_orders_delayed(spark: SparkSession, root: str) -> DataFrame:
    """Merge dated delay Gold into the daily delay fact (mean stored at 4 decimals)."""
    wh = _new_warehouse(spark, root, [SUPPLIERS.name, ORDERS_DELAYED_DAILY.name])
    tables = _stored_gold(spark, root)
    wh.upsert_dimension(SUPPLIERS, supplier_candidates(tables))
    suppliers = wh.read(SUPPLIERS.name)
    wh.merge(ORDERS_DELAYED_DAILY, delayed_load(tables["gold_orders_delayed"], suppliers), load_time_now())
    out = _with_name(wh.read(ORDERS_DELAYED_DAILY.name), suppliers, "supplier_id", "name", "supplier")
    return out.select("id", "day", "supplier_id", "supplier", "delayed_orders", "avg_delay_days", "created_at")


def upsert_inventory_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Merge dated low-stock Gold into the daily inventory-alert fact."""
    wh = _new_warehouse(spark, root, [SKUS.name, INVENTORY_ALERTS_DAILY.name])
    tables = _stored_gold(spark, root)
    wh.upsert_dimension(SKUS, sku_candidates(tables))
    skus = wh.read(SKUS.name)
    wh.merge(INVENTORY_ALERTS_DAILY, inventory_load(tables["gold_inventory_alerts"], skus), load_time_now())
    out = _with_name(wh.read(INVENTORY_ALERTS_DAILY.name), skus, "sku_id", "sku_code", "sku_code")
    return out.select("id", "day", "sku_id", "sku_code", "low_stock_alerts", "min_threshold", "created_at")


def publish_delay_snapshot(spark: SparkSession, root: str, snapshot_day: dt.date = dt.date(2026, 3, 10)) -> DataFrame:
    """Publish undated delay totals as the snapshot of ``snapshot_day``; return that day."""
    wh = _new_warehouse(spark, root, [SUPPLIERS.name, ORDERS_DELAYED_DAILY.name])
    publish_delay_snapshot_load(wh, _stored_silver(spark, root), snapshot_day)
    day_rows = wh.read(ORDERS_DELAYED_DAILY.name).where(F.col("day") == F.lit(snapshot_day))
    out = _with_name(day_rows, wh.read(SUPPLIERS.name), "supplier_id", "name", "supplier")
    return out.select("id", "day", "supplier_id", "supplier", "delayed_orders", "avg_delay_days", "created_at")


def publish_inventory_snapshot(
    spark: SparkSession, root: str, snapshot_day: dt.date = dt.date(2026, 3, 10)
) -> DataFrame:
    """Publish undated low-stock totals as the snapshot of ``snapshot_day``; return that day."""
    wh = _new_warehouse(spark, root, [SKUS.name, INVENTORY_ALERTS_DAILY.name])
    publish_inventory_snapshot_load(wh, _stored_silver(spark, root), snapshot_day)
    day_rows = wh.read(INVENTORY_ALERTS_DAILY.name).where(F.col("day") == F.lit(snapshot_day))
    out = _with_name(day_rows, wh.read(SKUS.name), "sku_id", "sku_code", "sku_code")
    return out.select("id", "day", "sku_id", "sku_code", "low_stock_alerts", "min_threshold", "created_at")


def _audited(facts: DataFrame, fact: FactTable, day: str, member: str) -> DataFrame:
    (events, _), (measure, _) = fact.measures
    return facts.where(F.col(member).isNotNull()).select(
        F.lit(fact.name).alias("table_name"),
        F.col(day).alias("day"),
        F.col(member).alias("member"),
        F.col(events).cast("bigint").alias("events"),
        F.coalesce(F.col(measure).cast("decimal(24,4)"), F.lit(0).cast("decimal(24,4)")).alias("measure"),
    )


def warehouse_drift_audit(spark: SparkSession, root: str) -> DataFrame:
    """Where the stored daily facts disagree with all landed events; only reads the warehouse."""
    configure(spark)
    psilver = _stored_silver(spark, root)
    tables = gold.dated_gold(psilver)
    delays = tables["gold_orders_delayed"].withColumn("avg_delay_days", mean_half_away("delay_sum", "delay_count"))
    actual = (
        _audited(tables["gold_orders_created"], ORDERS_CREATED_DAILY, "date", "supplier")
        .unionByName(_audited(delays, ORDERS_DELAYED_DAILY, "date", "supplier"))
        .unionByName(_audited(tables["gold_inventory_alerts"], INVENTORY_ALERTS_DAILY, "date", "sku"))
    )
    stored = None
    for fact in FACT_TABLES:
        dim = SUPPLIERS if fact.dim_key == "supplier_id" else SKUS
        named = _with_name(read_table(spark, root, fact.name), read_table(spark, root, dim.name), fact.dim_key, dim.name_col, "member")
        rows = _audited(named, fact, "day", "member")
        stored = rows if stored is None else stored.unionByName(rows)
    return fact_drift(stored, actual, psilver.select(F.col("date").alias("day")))


def named_facts(wh: Warehouse) -> DataFrame:
    """All rows of the three facts in one shape: table_name, day, member, events and measure."""
    rows = []
    for fact in FACT_TABLES:
        dim = SUPPLIERS if fact.dim_key == "supplier_id" else SKUS
        named = _with_name(wh.read(fact.name), wh.read(dim.name), fact.dim_key, dim.name_col, "member")
        rows.append(_audited(named, fact, "day", "member"))
    return reduce(DataFrame.unionByName, rows)


def repair_days(
    wh: Warehouse, psilver: DataFrame, first_day: dt.date, last_day: dt.date, load_time: Column | None = None
) -> list[dt.date]:
    """Rebuild the daily facts of a range of days from all records; return the days rebuilt.

    Only days with at least one record are rebuilt, so history whose events
    are gone is kept. Stored rows of those days that no record supports are
    removed; keys that stay keep their id and ``created_at``. The three facts
    change together or not at all.
    """
    records = psilver.where(F.col("date").between(F.lit(first_day), F.lit(last_day)))
    days = sorted(r.date for r in records.select("date").distinct().collect())
    if not days:
        return []
    tables = store_gold(wh.spark, gold.dated_gold(records), work_dir(wh.spark, "repair-gold"))
    wh.upsert_dimension(SUPPLIERS, supplier_candidates(tables))
    wh.upsert_dimension(SKUS, sku_candidates(tables))
    wh.merge_all(_fact_loads(wh, tables), load_time if load_time is not None else load_time_now(), rebuild=days)
    return days


def repair_warehouse_days(
    spark: SparkSession, root: str, first_day: dt.date = dt.date(2026, 2, 20), last_day: dt.date = dt.date(2026, 3, 10)
) -> DataFrame:
    """Rebuild the daily facts of a range of days from all landed events; return all facts."""
    wh = _new_warehouse(spark, root, list(SCHEMAS))
    repair_days(wh, _stored_silver(spark, root), first_day, last_day)
    return named_facts(wh)


def member_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Supplier names and SKU codes that differ only in case or outer white space; nothing is changed."""
    configure(spark)
    records = silver.pipeline_silver(landed_events(spark, root))
    suppliers = read_table(spark, root, SUPPLIERS.name), SUPPLIERS.name_col
    skus = read_table(spark, root, SKUS.name), SKUS.name_col
    return find_spellings(*suppliers, records, "supplier", "supplier").unionByName(find_spellings(*skus, records, "sku", "sku"))


def gold_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load the Gold of all landed events into the warehouse; report per table."""
    wh = _new_warehouse(spark, root, list(SCHEMAS))
    return publish(wh, _stored_gold(spark, root))


def check_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Unique keys, filled columns and existing dimension rows, 18 checks."""
    configure(spark)
    facts = {f.name: read_table(spark, root, f.name) for f in FACT_TABLES}
    return integrity_report(read_table(spark, root, "supplier_registry"), read_table(spark, root, "sku_registry"), facts)


# --- serving over the stored tables --------------------------------------------------------


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, name)


def orders_summary(spark: SparkSession, root: str) -> DataFrame:
    """Created-order totals and the mean per supplier over all stored days."""
    return serving.orders_summary(_t(spark, root, "orders_created_daily"))


ORDERS_SUMMARY_SQL = (
    "SELECT coalesce(sum(o), 0)::BIGINT AS total_orders, coalesce(sum(q), 0)::BIGINT AS total_qty, "
    "avg(o)::DOUBLE AS avg_orders_per_supplier FROM (SELECT supplier_id, sum(total_orders) AS o, "
    "sum(total_qty) AS q FROM orders_created_daily GROUP BY supplier_id)"
)


def orders_daily_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Created orders and units per stored day, oldest first."""
    return serving.orders_daily_evolution(_t(spark, root, "orders_created_daily"))


ORDERS_DAILY_EVOLUTION_SQL = (
    "SELECT day, sum(total_orders)::BIGINT AS total_orders, sum(total_qty)::BIGINT AS total_qty "
    "FROM orders_created_daily GROUP BY day ORDER BY day"
)


def orders_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Created-order totals per supplier name."""
    return serving.orders_by_supplier(_t(spark, root, "orders_created_daily"), _t(spark, root, "supplier_registry"))


ORDERS_BY_SUPPLIER_SQL = (
    "SELECT s.name AS supplier, sum(f.total_orders)::BIGINT AS total_orders, sum(f.total_qty)::BIGINT AS total_qty "
    "FROM orders_created_daily f JOIN supplier_registry s ON f.supplier_id = s.id GROUP BY s.name "
    "ORDER BY total_orders DESC, supplier"
)


def delays_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total delayed orders and the plain mean of stored daily means."""
    return serving.delays_summary(_t(spark, root, "orders_delayed_daily"))


DELAYS_SUMMARY_SQL = (
    "SELECT coalesce(sum(delayed_orders), 0)::BIGINT AS delayed_orders, avg(avg_delay_days)::DOUBLE AS avg_delay_days "
    "FROM orders_delayed_daily"
)


def v_delays_top_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers by mean daily delay, with their total delayed orders."""
    return serving.v_delays_top_suppliers(_t(spark, root, "orders_delayed_daily"), _t(spark, root, "supplier_registry"))


V_DELAYS_TOP_SUPPLIERS_SQL = (
    "SELECT s.name AS supplier, sum(f.delayed_orders)::BIGINT AS delayed_events, avg(f.avg_delay_days)::DOUBLE AS avg_delay_days "
    "FROM orders_delayed_daily f JOIN supplier_registry s ON f.supplier_id = s.id GROUP BY s.name "
    "ORDER BY avg_delay_days DESC, delayed_events DESC"
)


def top_delayed_suppliers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` suppliers with the longest mean daily delay, ranked."""
    return serving.top_delayed_suppliers(
        _t(spark, root, "orders_delayed_daily"), _t(spark, root, "supplier_registry"), k
    )


TOP_DELAYED_SUPPLIERS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY avg_delay_days DESC, delayed_events DESC, supplier) AS INTEGER) AS rank, * "
    "FROM (" + V_DELAYS_TOP_SUPPLIERS_SQL + ") ORDER BY rank LIMIT 10"
)


def supplier_delay_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly delayed orders and mean daily delay per supplier."""
    return serving.supplier_delay_trend(_t(spark, root, "orders_delayed_daily"), _t(spark, root, "supplier_registry"))


SUPPLIER_DELAY_TREND_SQL = (
    "SELECT s.name AS supplier, CAST(date_trunc('week', f.day) AS DATE) AS week_start, count(*) AS days, "
    "sum(f.delayed_orders)::BIGINT AS delayed_orders, avg(f.avg_delay_days)::DOUBLE AS avg_delay_days "
    "FROM orders_delayed_daily f JOIN supplier_registry s ON f.supplier_id = s.id GROUP BY ALL "
    "ORDER BY supplier, week_start"
)


def inventory_by_sku(spark: SparkSession, root: str) -> DataFrame:
    """Alerts and the lowest threshold per SKU code."""
    return serving.inventory_by_sku(_t(spark, root, "inventory_alerts_daily"), _t(spark, root, "sku_registry"))


INVENTORY_BY_SKU_SQL = (
    "SELECT s.sku_code, sum(f.low_stock_alerts)::BIGINT AS alerts, min(f.min_threshold)::BIGINT AS min_threshold "
    "FROM inventory_alerts_daily f JOIN sku_registry s ON f.sku_id = s.id GROUP BY s.sku_code "
    "ORDER BY alerts DESC, sku_code"
)


def v_orders_created_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily created-order facts with supplier names, newest day first."""
    return serving.v_orders_created_daily(_t(spark, root, "orders_created_daily"), _t(spark, root, "supplier_registry"))


V_ORDERS_CREATED_DAILY_SQL = (
    "SELECT f.day, s.name AS supplier, f.total_orders::BIGINT AS total_orders, f.total_qty::BIGINT AS total_qty "
    "FROM orders_created_daily f JOIN supplier_registry s ON f.supplier_id = s.id ORDER BY f.day DESC, supplier"
)


def v_inventory_risk(spark: SparkSession, root: str) -> DataFrame:
    """Alerts and lowest threshold per day and SKU code."""
    return serving.v_inventory_risk(_t(spark, root, "inventory_alerts_daily"), _t(spark, root, "sku_registry"))


V_INVENTORY_RISK_SQL = (
    "SELECT f.day, s.sku_code, sum(f.low_stock_alerts)::BIGINT AS alerts, min(f.min_threshold)::BIGINT AS min_threshold "
    "FROM inventory_alerts_daily f JOIN sku_registry s ON f.sku_id = s.id GROUP BY f.day, s.sku_code "
    "ORDER BY f.day DESC, alerts DESC"
)


def get_orders_created(
    spark: SparkSession,
    root: str,
    supplier: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    supplier_id: int | None = None,
) -> DataFrame:
    """Created-order facts for an optional supplier and inclusive day range."""
    return serving.get_orders_created(
        _t(spark, root, "orders_created_daily"), _t(spark, root, "supplier_registry"), supplier, start, end, supplier_id
    )


def get_orders_delayed(
    spark: SparkSession,
    root: str,
    supplier: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    supplier_id: int | None = None,
) -> DataFrame:
    """Daily delay facts for an optional supplier and inclusive day range."""
    return serving.get_orders_delayed(
        _t(spark, root, "orders_delayed_daily"), _t(spark, root, "supplier_registry"), supplier, start, end, supplier_id
    )


def get_inventory_alerts(
    spark: SparkSession,
    root: str,
    sku: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    sku_id: int | None = None,
) -> DataFrame:
    """Daily low-stock facts for an optional SKU and inclusive day range."""
    return serving.get_inventory_alerts(
        _t(spark, root, "inventory_alerts_daily"), _t(spark, root, "sku_registry"), sku, start, end, sku_id
    )


def list_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Every supplier with its id."""
    return serving.list_suppliers(_t(spark, root, "supplier_registry"))


LIST_SUPPLIERS_SQL = "SELECT id, name FROM supplier_registry"


def list_skus(spark: SparkSession, root: str) -> DataFrame:
    """Every SKU with its id."""
    return serving.list_skus(_t(spark, root, "sku_registry"))


LIST_SKUS_SQL = "SELECT id, sku_code FROM sku_registry"

_DUP = "SELECT '{t}' AS table_name, '{c}' AS check_name, coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS violations FROM (SELECT count(*) AS n FROM {t} GROUP BY {k})"
_NULL = "SELECT '{t}' AS table_name, 'null_value' AS check_name, count(*) FILTER (WHERE {cond})::BIGINT AS violations FROM {t}"
_MISS = "SELECT '{t}' AS table_name, 'missing_dimension' AS check_name, count(*)::BIGINT AS violations FROM {t} f WHERE NOT EXISTS (SELECT 1 FROM {d} d WHERE d.id = f.{k})"


def _null_cond(cols: list[str]) -> str:
    return " OR ".join(f"{c} IS NULL" for c in cols)


CHECK_INTEGRITY_SQL = " UNION ALL ".join(
    [
        _DUP.format(t="supplier_registry", c="duplicate_id", k="id"),
        _DUP.format(t="supplier_registry", c="duplicate_name", k="name"),
        _NULL.format(t="supplier_registry", cond=_null_cond(["id", "name"])),
        _DUP.format(t="sku_registry", c="duplicate_id", k="id"),
        _DUP.format(t="sku_registry", c="duplicate_code", k="sku_code"),
        _NULL.format(t="sku_registry", cond=_null_cond(["id", "sku_code"])),
    ]
    + [
        q
        for f, d in (
            (ORDERS_CREATED_DAILY, "supplier_registry"),
            (ORDERS_DELAYED_DAILY, "supplier_registry"),
            (INVENTORY_ALERTS_DAILY, "sku_registry"),
        )
        for q in (
            _DUP.format(t=f.name, c="duplicate_id", k="id"),
            _DUP.format(t=f.name, c="duplicate_key", k=f"day, {f.dim_key}"),
            _NULL.format(t=f.name, cond=_null_cond(f.columns)),
            _MISS.format(t=f.name, d=d, k=f.dim_key),
        )
    ]
)
