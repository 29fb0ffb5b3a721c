"""Jobs over landed events: Silver, Gold, dashboard headlines and event checks.

Every job reads ``supply_events`` from the given table folder. Constants
ending in ``_SQL`` state the same results in DuckDB SQL over the same tables;
the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chainlake.functions.delays import delay_days
from chainlake.functions.timestamps import parse_iso_instant, utc_date
from chainlake.operators import gold, serving, silver
from chainlake.plans.expected_sql import (
    EVENT_FIELDS_SQL,
    PARSED_EVENTS_SQL,
    PIPELINE_SILVER_CTE,
    SILVER_CTE,
    delayed_cte,
    iso_instant,
)
from chainlake.schemas import DATED_GOLD_SCHEMAS, LANDED_SCHEMA, SILVER_SCHEMA
from chainlake.session import configure, work_dir
from chainlake.sources import lake
from chainlake.sources.tables import landed_events


def _silver(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return silver.bronze_to_silver(landed_events(spark, root))


def _pipeline_silver(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return silver.pipeline_silver(landed_events(spark, root))


# --- event time checks ---------------------------------------------------------


def parse_event_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row's event time as text, UTC instant and UTC date."""
    configure(spark)
    return silver.parse_event_timestamps(landed_events(spark, root))


PARSE_EVENT_TIMESTAMPS_SQL = (
    "SELECT event_id, timestamp AS timestamp_text, received_at, ts AS event_ts, CAST(ts AS DATE) AS event_date "
    "FROM (SELECT *, " + iso_instant("timestamp") + " AS ts FROM supply_events)"
)


def validate_event_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Every non-null event or delivery time that does not parse."""
    configure(spark)
    return silver.invalid_times(landed_events(spark, root))


VALIDATE_EVENT_TIMESTAMPS_SQL = " UNION ALL ".join(
    f"SELECT event_id, received_at, '{f}' AS field, {f} AS raw_value FROM supply_events "
    f"WHERE {f} IS NOT NULL AND {iso_instant(f)} IS NULL"
    for f in ("timestamp", "old_delivery", "new_delivery")
)


def quarantine_bad_events(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows that cannot enter Silver, appended to a rejects table.

    The rejects table lives beside Silver; the job returns what it appended.
    """
    configure(spark)
    rejects = silver.quarantine(landed_events(spark, root))
    path = work_dir(spark, "rejects") + "/event_rejects"
    lake.append(rejects, path)
    return lake.read(spark, path, StructType(LANDED_SCHEMA.fields + [StructField("reason", StringType())]))


QUARANTINE_BAD_EVENTS_SQL = (
    "SELECT * FROM (SELECT *, CASE WHEN event_id IS NULL OR event_type IS NULL OR timestamp IS NULL "
    "THEN 'missing_required' WHEN " + iso_instant("timestamp") + " IS NULL THEN 'bad_timestamp' END AS reason "
    "FROM supply_events) WHERE reason IS NOT NULL"
)

# --- Silver ------------------------------------------------------------------------


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Clean landed events into Silver, write it by date and return it.

    Silver is written partitioned by event date, sorted by time within each
    date, replacing only the dates present; rerunning leaves it unchanged.
    """
    rows = _silver(spark, root)
    path = work_dir(spark, "silver") + "/silver"
    lake.replace_partitions(rows, path, ["date"], ["timestamp"])
    return lake.read(spark, path, SILVER_SCHEMA)


BRONZE_TO_SILVER_SQL = "WITH " + SILVER_CTE + " SELECT * FROM silver"


def dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """Landed records once each, with the earliest ``received_at`` of their copies."""
    configure(spark)
    return silver.dedup_events(landed_events(spark, root))


DEDUP_EVENTS_SQL = (
    "SELECT " + EVENT_FIELDS_SQL + ", min(received_at) AS received_at FROM ("
    + PARSED_EVENTS_SQL + ") GROUP BY ALL"
)


def dedup_first_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The first record of each event id (for producers with trusted ids)."""
    configure(spark)
    return silver.dedup_first_per_key(landed_events(spark, root))


DEDUP_FIRST_PER_KEY_SQL = (
    "SELECT " + EVENT_FIELDS_SQL + ", received_at, CAST(timestamp AS DATE) AS date FROM ("
    "SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY timestamp, received_at, "
    "event_type NULLS FIRST, supplier NULLS FIRST, sku NULLS FIRST, qty NULLS FIRST, order_id NULLS FIRST, "
    "expected_delivery NULLS FIRST, old_delivery NULLS FIRST, new_delivery NULLS FIRST, threshold NULLS FIRST) AS rn "
    "FROM (" + PARSED_EVENTS_SQL + ") WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND timestamp IS NOT NULL"
    ") WHERE rn = 1"
)


def late_event_touched_days(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day, the event days its arrivals touch and how many rows."""
    configure(spark)
    return silver.touched_days(landed_events(spark, root))


LATE_EVENT_TOUCHED_DAYS_SQL = (
    "SELECT CAST(timezone('UTC', received_at) AS DATE) AS ingest_date, CAST(timestamp AS DATE) AS event_date, "
    "count(*) AS events FROM (" + PARSED_EVENTS_SQL + ") WHERE event_id IS NOT NULL AND event_type IS NOT NULL "
    "AND timestamp IS NOT NULL GROUP BY ALL"
)

# --- Gold ----------------------------------------------------------------------------


def order_delay_days(spark: SparkSession, root: str) -> DataFrame:
    """Each delayed order's delay in whole days."""
    return gold.order_delay_days(_silver(spark, root))


ORDER_DELAY_DAYS_SQL = (
    "WITH " + SILVER_CTE + ", " + delayed_cte("silver")
    + " SELECT event_id, supplier, order_id, date, old_ts, new_ts, delay_days FROM delayed"
)


def gold_orders_created(spark: SparkSession, root: str) -> DataFrame:
    """Created orders and units per supplier and UTC event date."""
    return gold.orders_created(_silver(spark, root))


GOLD_ORDERS_CREATED_SQL = (
    "WITH " + SILVER_CTE + " SELECT supplier, date, count(*) AS total_orders, "
    "coalesce(sum(qty), 0)::BIGINT AS total_qty FROM silver WHERE event_type = 'order_created' GROUP BY ALL"
)


def gold_orders_delayed(spark: SparkSession, root: str) -> DataFrame:
    """Delayed orders and mean delay per supplier over all input."""
    return gold.orders_delayed(_silver(spark, root))


GOLD_ORDERS_DELAYED_SQL = (
    "WITH " + SILVER_CTE + ", " + delayed_cte("silver")
    + " SELECT supplier, count(*) AS delayed_orders, avg(delay_days) AS avg_delay_days FROM delayed GROUP BY ALL"
)


def gold_inventory_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Low-stock alerts and the lowest threshold per SKU."""
    return gold.inventory_alerts(_silver(spark, root))


GOLD_INVENTORY_ALERTS_SQL = (
    "WITH " + SILVER_CTE + " SELECT sku, count(*) AS low_stock_alerts, min(threshold) AS min_threshold "
    "FROM silver WHERE event_type = 'inventory_low' GROUP BY ALL"
)


def gold_orders_delayed_daily(spark: SparkSession, root: str) -> DataFrame:
    """Delayed orders and mean delay per supplier and event date (pipeline Silver)."""
    return gold.orders_delayed_daily(_pipeline_silver(spark, root))


GOLD_ORDERS_DELAYED_DAILY_SQL = (
    "WITH " + PIPELINE_SILVER_CTE + ", " + delayed_cte("psilver")
    + " SELECT supplier, date, count(*) AS delayed_orders, avg(delay_days) AS avg_delay_days FROM delayed GROUP BY ALL"
)


def gold_inventory_alerts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Low-stock alerts and the lowest threshold per SKU and event date."""
    return gold.inventory_alerts_daily(_pipeline_silver(spark, root))


GOLD_INVENTORY_ALERTS_DAILY_SQL = (
    "WITH " + PIPELINE_SILVER_CTE + " SELECT sku, date, count(*) AS low_stock_alerts, min(threshold) AS min_threshold "
    "FROM psilver WHERE event_type = 'inventory_low' GROUP BY ALL"
)


def silver_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Write the three Gold tables from Silver; return created orders.

    Silver is written first and read back, so the three aggregates share one
    materialised input instead of recomputing the deduplication three times.
    Created orders are replaced by date; the undated tables are replaced whole
    for the batch. A metric whose columns Silver lacks is skipped.
    """
    rows = _silver(spark, root)
    base = work_dir(spark, "gold")
    lake.replace_partitions(rows, f"{base}/silver", ["date"], ["timestamp"])
    stored = lake.read(spark, f"{base}/silver", SILVER_SCHEMA)
    tables = gold.silver_to_gold(stored)
    for name, table in tables.items():
        if "date" in table.columns:
            key = "sku" if "sku" in table.columns else "supplier"
            lake.replace_partitions(table, f"{base}/{name}", ["date"], [key])
        else:
            lake.replace_table(table, f"{base}/{name}")
    created_path = f"{base}/gold_orders_created"
    created = lake.read(spark, created_path, DATED_GOLD_SCHEMAS["gold_orders_created"])
    return created.select("supplier", "date", "total_orders", "total_qty")


SILVER_TO_GOLD_SQL = GOLD_ORDERS_CREATED_SQL

# --- dashboard --------------------------------------------------------------------------


def kpi_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total created orders and units in created-orders Gold."""
    return serving.kpi_order_totals(gold.orders_created(_silver(spark, root)))


KPI_ORDER_TOTALS_SQL = (
    "WITH " + SILVER_CTE + ", g AS (SELECT supplier, date, count(*) AS total_orders, coalesce(sum(qty), 0) AS total_qty "
    "FROM silver WHERE event_type = 'order_created' GROUP BY ALL) "
    "SELECT coalesce(sum(total_orders), 0)::BIGINT AS total_orders, coalesce(sum(total_qty), 0)::BIGINT AS total_qty FROM g"
)


def kpi_avg_orders_per_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Mean over suppliers of their summed created orders."""
    return serving.kpi_avg_orders_per_supplier(gold.orders_created(_silver(spark, root)))


KPI_AVG_ORDERS_PER_SUPPLIER_SQL = (
    "WITH " + SILVER_CTE + ", g AS (SELECT supplier, count(*) AS n FROM silver "
    "WHERE event_type = 'order_created' GROUP BY ALL) SELECT avg(n)::DOUBLE AS avg_orders_per_supplier FROM g"
)


def kpi_delays(spark: SparkSession, root: str) -> DataFrame:
    """Total delayed orders and the unweighted mean of supplier means."""
    return serving.kpi_delays(gold.orders_delayed(_silver(spark, root)))


KPI_DELAYS_SQL = (
    "WITH " + SILVER_CTE + ", " + delayed_cte("silver")
    + ", g AS (SELECT supplier, count(*) AS delayed_orders, avg(delay_days) AS avg_delay_days FROM delayed GROUP BY ALL)"
    " SELECT coalesce(sum(delayed_orders), 0)::BIGINT AS delayed_orders, avg(avg_delay_days) AS avg_delay_days FROM g"
)


def kpi_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Total low-stock alerts and the lowest threshold across SKUs."""
    return serving.kpi_inventory(gold.inventory_alerts(_silver(spark, root)))


KPI_INVENTORY_SQL = (
    "WITH " + SILVER_CTE + " SELECT coalesce(count(*), 0)::BIGINT AS low_stock_alerts, min(threshold) AS min_threshold "
    "FROM silver WHERE event_type = 'inventory_low'"
)


def orders_series(spark: SparkSession, root: str) -> DataFrame:
    """Created orders and units per event date, one series per supplier."""
    return serving.orders_series(gold.orders_created(_silver(spark, root)))


ORDERS_SERIES_SQL = GOLD_ORDERS_CREATED_SQL + " ORDER BY supplier NULLS FIRST, date NULLS FIRST"


def delays_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Delayed orders per supplier, most first."""
    return serving.delays_by_supplier(gold.orders_delayed(_silver(spark, root)))


DELAYS_BY_SUPPLIER_SQL = (
    "WITH " + SILVER_CTE + " SELECT supplier, count(*) AS delayed_orders FROM silver "
    "WHERE event_type = 'order_delayed' GROUP BY ALL ORDER BY delayed_orders DESC, supplier NULLS LAST"
)


def alerts_by_sku(spark: SparkSession, root: str) -> DataFrame:
    """Low-stock alerts and minimum threshold per SKU."""
    return serving.alerts_by_sku(gold.inventory_alerts(_silver(spark, root)))


ALERTS_BY_SKU_SQL = GOLD_INVENTORY_ALERTS_SQL


def supplier_daily_overview(spark: SparkSession, root: str) -> DataFrame:
    """Created orders, units and delays per named supplier and event date."""
    return gold.supplier_daily_overview(_pipeline_silver(spark, root))


SUPPLIER_DAILY_OVERVIEW_SQL = (
    "WITH " + PIPELINE_SILVER_CTE + ", " + delayed_cte("psilver")
    + ", c AS (SELECT supplier, date, count(*) AS total_orders, coalesce(sum(qty), 0) AS total_qty FROM psilver "
    "WHERE event_type = 'order_created' AND supplier IS NOT NULL GROUP BY ALL), "
    "d AS (SELECT supplier, date, count(*) AS delayed_orders, avg(delay_days) AS avg_delay_days FROM delayed "
    "WHERE supplier IS NOT NULL GROUP BY ALL) "
    "SELECT coalesce(c.supplier, d.supplier) AS supplier, coalesce(c.date, d.date) AS date, "
    "coalesce(c.total_orders, 0)::BIGINT AS total_orders, coalesce(c.total_qty, 0)::BIGINT AS total_qty, "
    "coalesce(d.delayed_orders, 0)::BIGINT AS delayed_orders, d.avg_delay_days "
    "FROM c FULL OUTER JOIN d ON c.supplier = d.supplier AND c.date = d.date"
)


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of delay days per supplier."""
    return gold.delay_quantiles(_silver(spark, root))


def daily_dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard headlines per landing day, from that day's landed rows alone.

    Rows are split by the UTC date of ``received_at`` and deduplicated once
    within it. One aggregation then serves all three kinds of event: created
    and delayed orders by supplier, low-stock alerts by SKU.
    """
    configure(spark)
    landed = landed_events(spark, root).withColumn("ingest_date", utc_date("received_at"))
    kind = F.col("event_type")
    complete = landed.dropna(how="any", subset=["event_id", "event_type", "timestamp"])
    used = complete.where(kind.isin(gold.ORDER_CREATED, gold.ORDER_DELAYED, gold.INVENTORY_LOW))
    records = silver.parse_event_time(used).drop("received_at").dropDuplicates()
    delays = records.withColumns({c: parse_iso_instant(c) for c in ("old_delivery", "new_delivery")})
    by_member = delays.groupBy(
        "ingest_date", "event_type", F.when(kind == gold.INVENTORY_LOW, F.col("sku")).otherwise(F.col("supplier")).alias("member")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("qty").alias("qty"),
        F.avg(delay_days("old_delivery", "new_delivery")).alias("delay"),
        F.min("threshold").alias("threshold"),
    )

    def of(event_type: str, column: str) -> Column:
        return F.when(kind == event_type, F.col(column))

    headlines = by_member.groupBy("ingest_date").agg(
        F.sum(of(gold.ORDER_CREATED, "events")).alias("total_orders"),
        F.sum(of(gold.ORDER_CREATED, "qty")).alias("total_qty"),
        F.avg(of(gold.ORDER_CREATED, "events")).alias("avg_orders_per_supplier"),
        F.sum(of(gold.ORDER_DELAYED, "events")).alias("delayed_orders"),
        F.avg(of(gold.ORDER_DELAYED, "delay")).alias("avg_delay_days"),
        F.sum(of(gold.INVENTORY_LOW, "events")).alias("low_stock_alerts"),
        F.min(of(gold.INVENTORY_LOW, "threshold")).alias("min_threshold"),
    )
    out = landed.select("ingest_date").distinct().join(headlines, "ingest_date", "left")
    return out.select(
        "ingest_date",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("total_qty", F.lit(0)).cast("bigint").alias("total_qty"),
        F.col("avg_orders_per_supplier").cast("double"),
        F.coalesce("delayed_orders", F.lit(0)).cast("bigint").alias("delayed_orders"),
        F.col("avg_delay_days").cast("double"),
        F.coalesce("low_stock_alerts", F.lit(0)).cast("bigint").alias("low_stock_alerts"),
        F.col("min_threshold").cast("bigint"),
    )


_DAY_SILVER = (
    "dsilver AS (SELECT DISTINCT ingest_date, " + EVENT_FIELDS_SQL + ", CAST(timestamp AS DATE) AS date FROM ("
    "SELECT CAST(timezone('UTC', received_at) AS DATE) AS ingest_date, * EXCLUDE (received_at) FROM ("
    + PARSED_EVENTS_SQL + " WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND timestamp IS NOT NULL)))"
)

DAILY_DASHBOARD_KPIS_SQL = (
    "WITH " + _DAY_SILVER + ", " + delayed_cte("dsilver")
    + ", days AS (SELECT DISTINCT CAST(timezone('UTC', received_at) AS DATE) AS ingest_date FROM supply_events), "
    "c AS (SELECT ingest_date, supplier, count(*) AS orders, coalesce(sum(qty), 0) AS qty FROM dsilver "
    "WHERE event_type = 'order_created' GROUP BY ALL), "
    "ck AS (SELECT ingest_date, sum(orders) AS total_orders, sum(qty) AS total_qty, avg(orders) AS a FROM c GROUP BY ALL), "
    "d AS (SELECT ingest_date, supplier, count(*) AS n, avg(delay_days) AS m FROM delayed GROUP BY ALL), "
    "dk AS (SELECT ingest_date, sum(n) AS n, avg(m) AS m FROM d GROUP BY ALL), "
    "i AS (SELECT ingest_date, sku, count(*) AS n, min(threshold) AS t FROM dsilver WHERE event_type = 'inventory_low' GROUP BY ALL), "
    "ik AS (SELECT ingest_date, sum(n) AS n, min(t) AS t FROM i GROUP BY ALL) "
    "SELECT days.ingest_date, coalesce(ck.total_orders, 0)::BIGINT AS total_orders, coalesce(ck.total_qty, 0)::BIGINT AS total_qty, "
    "ck.a::DOUBLE AS avg_orders_per_supplier, coalesce(dk.n, 0)::BIGINT AS delayed_orders, dk.m::DOUBLE AS avg_delay_days, "
    "coalesce(ik.n, 0)::BIGINT AS low_stock_alerts, ik.t::BIGINT AS min_threshold FROM days "
    "LEFT JOIN ck USING (ingest_date) LEFT JOIN dk USING (ingest_date) LEFT JOIN ik USING (ingest_date)"
)


# --- monitoring and risk reports ------------------------------------------------------


def sku_alert_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive days with low-stock alerts per SKU (pipeline Silver)."""
    return gold.alert_streaks(gold.inventory_alerts_daily(_pipeline_silver(spark, root)))


SKU_ALERT_STREAKS_SQL = (
    "WITH " + PIPELINE_SILVER_CTE + ", d AS (SELECT sku, date, count(*) AS n, min(threshold) AS t FROM psilver "
    "WHERE event_type = 'inventory_low' AND sku IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY sku ORDER BY date) AS INTEGER) AS run FROM d) "
    "SELECT sku, min(date) AS start_date, max(date) AS end_date, count(*) AS days, sum(n)::BIGINT AS alerts, "
    "min(t)::BIGINT AS min_threshold FROM r GROUP BY sku, run"
)


def arrival_lateness_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per landing day and lateness band, with the largest lateness in hours."""
    configure(spark)
    return silver.arrival_lateness(landed_events(spark, root))


_LATE_US = "(epoch_us(received_at) - epoch_us(timestamp))"

ARRIVAL_LATENESS_BY_DAY_SQL = (
    "SELECT CAST(timezone('UTC', received_at) AS DATE) AS ingest_date, "
    "CASE WHEN " + _LATE_US + " < 0 THEN 'ahead' WHEN " + _LATE_US + " < 3600000000 THEN 'under_1h' "
    "WHEN " + _LATE_US + " < 86400000000 THEN '1h_to_1d' WHEN " + _LATE_US + " < 864000000000 THEN '1d_to_10d' "
    "ELSE 'over_10d' END AS band, count(*) AS events, max(" + _LATE_US + ") / 3600000000.0 AS max_hours "
    "FROM (" + PARSED_EVENTS_SQL + ") WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND timestamp IS NOT NULL "
    "GROUP BY ALL"
)


def order_delivery_promises(spark: SparkSession, root: str) -> DataFrame:
    """Every created order's first and current delivery promise, and how far it slipped."""
    configure(spark)
    return gold.delivery_promises(silver.pipeline_silver(landed_events(spark, root)))


def replenishment_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Units still on order and the next promised arrival, for each SKU and date with low-stock alerts."""
    configure(spark)
    return gold.replenishment_outlook(_pipeline_silver(spark, root))


def critical_delays(spark: SparkSession, root: str) -> DataFrame:
    """Postponed deliveries whose SKU ran low on stock while the goods were overdue."""
    configure(spark)
    return gold.critical_delays(_pipeline_silver(spark, root))


def gold_revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state each daily Gold figure passed through as events landed, stored by metric."""
    configure(spark)
    history = gold.revision_history(silver.first_landings(landed_events(spark, root)))
    path = work_dir(spark, "gold-history")
    lake.replace_table(history, path, partition_by=["metric"], sort_by=["date", "member", "known_on"])
    return lake.read(spark, path, history.schema).select(*history.columns)
