"""Serving: dashboard headlines, chart datasets, warehouse views and API lists.

Facts are pre-aggregated by dimension id before they meet the (much smaller)
dimension, so a join handles one row per id instead of one per fact. Names
and codes are unique in their dimension, so grouping by id equals grouping by
name. Which join strategy runs is left to the planner and adaptive execution,
which broadcast a side only when its measured size is under the configured
threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# --- dashboard headlines over Gold -----------------------------------------


def kpi_order_totals(created: DataFrame) -> DataFrame:
    """Total created orders and units (0 and 0 when Gold is empty)."""
    return created.agg(
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("total_qty"), F.lit(0)).cast("bigint").alias("total_qty"),
    )


def kpi_avg_orders_per_supplier(created: DataFrame) -> DataFrame:
    """Plain mean over suppliers of their summed orders (null when empty)."""
    per_supplier = created.groupBy("supplier").agg(F.sum("total_orders").alias("orders"))
    return per_supplier.agg(F.avg("orders").cast("double").alias("avg_orders_per_supplier"))


def kpi_delays(delayed: DataFrame) -> DataFrame:
    """Total delayed orders and the unweighted mean of supplier means."""
    return delayed.agg(
        F.coalesce(F.sum("delayed_orders"), F.lit(0)).cast("bigint").alias("delayed_orders"),
        F.avg("avg_delay_days").cast("double").alias("avg_delay_days"),
    )


def kpi_inventory(alerts: DataFrame) -> DataFrame:
    """Total low-stock alerts and the lowest threshold."""
    return alerts.agg(
        F.coalesce(F.sum("low_stock_alerts"), F.lit(0)).cast("bigint").alias("low_stock_alerts"),
        F.min("min_threshold").cast("bigint").alias("min_threshold"),
    )


# --- chart datasets over Gold -----------------------------------------------


def orders_series(created: DataFrame) -> DataFrame:
    """Orders and units per date, one series per supplier."""
    return created.select("supplier", "date", "total_orders", "total_qty").orderBy(
        F.col("supplier").asc_nulls_first(), F.col("date").asc_nulls_first()
    )


def delays_by_supplier(delayed: DataFrame) -> DataFrame:
    """Delayed orders per supplier, most first."""
    return delayed.select("supplier", "delayed_orders").orderBy(
        F.col("delayed_orders").desc(), F.col("supplier").asc_nulls_last()
    )


def alerts_by_sku(alerts: DataFrame) -> DataFrame:
    """Alerts and minimum threshold per SKU."""
    return alerts.select("sku", "low_stock_alerts", "min_threshold")


# --- warehouse summaries -----------------------------------------------------


def orders_summary(orders_created_daily: DataFrame) -> DataFrame:
    """Totals of created orders and the mean per supplier of their sums."""
    per_supplier = orders_created_daily.groupBy("supplier_id").agg(
        F.sum("total_orders").alias("orders"), F.sum("total_qty").alias("qty")
    )
    return per_supplier.agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("total_qty"),
        F.avg("orders").cast("double").alias("avg_orders_per_supplier"),
    )


def orders_daily_evolution(orders_created_daily: DataFrame) -> DataFrame:
    """Created orders and units per stored day, all suppliers together."""
    return (
        orders_created_daily.groupBy("day")
        .agg(
            F.sum("total_orders").cast("bigint").alias("total_orders"),
            F.sum("total_qty").cast("bigint").alias("total_qty"),
        )
        .orderBy("day")
    )


def _exact_mean(total: Column, count: Column) -> Column:
    """Mean of decimals in double precision; Spark's own keeps few decimals."""
    return total.cast("double") / F.when(count > 0, count)


def _named(per_id: DataFrame, dim: DataFrame, id_col: str, name_col: str, alias: str) -> DataFrame:
    """Replace a dimension id by its name; ids without a dimension row drop out."""
    names = dim.select(F.col("id").alias(id_col), F.col(name_col).alias(alias))
    return per_id.join(names, id_col, "inner").drop(id_col)


def orders_by_supplier(orders_created_daily: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Created orders and units per supplier name over all days."""
    per_id = orders_created_daily.groupBy("supplier_id").agg(
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.sum("total_qty").cast("bigint").alias("total_qty"),
    )
    named = _named(per_id, suppliers, "supplier_id", "name", "supplier").groupBy("supplier").agg(
        F.sum("total_orders").alias("total_orders"), F.sum("total_qty").alias("total_qty")
    )
    return named.orderBy(F.col("total_orders").desc(), F.col("supplier").asc())


def delays_summary(orders_delayed_daily: DataFrame) -> DataFrame:
    """Total delayed orders and the plain mean of stored daily means."""
    return orders_delayed_daily.agg(
        F.coalesce(F.sum("delayed_orders"), F.lit(0)).cast("bigint").alias("delayed_orders"),
        _exact_mean(F.sum("avg_delay_days"), F.count("avg_delay_days")).alias("avg_delay_days"),
    )


def v_delays_top_suppliers(orders_delayed_daily: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier name: summed delays and the unweighted mean of daily means.

    A day with 1 delay of 10 days and a day with 9 delays of 2 days give 6.0.
    Ordered by mean delay, then delayed events, both descending.
    """
    per_id = orders_delayed_daily.groupBy("supplier_id").agg(
        F.sum("delayed_orders").cast("bigint").alias("delayed_events"),
        F.sum("avg_delay_days").alias("total"),
        F.count("avg_delay_days").alias("days"),
    )
    named = _named(per_id, suppliers, "supplier_id", "name", "supplier").groupBy("supplier").agg(
        F.sum("delayed_events").alias("delayed_events"),
        _exact_mean(F.sum("total"), F.sum("days")).alias("avg_delay_days"),
    )
    return named.orderBy(F.col("avg_delay_days").desc(), F.col("delayed_events").desc())


def top_delayed_suppliers(orders_delayed_daily: DataFrame, suppliers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` suppliers with the longest mean daily delay, ranked 1..k.

    Ties go to more delayed events, then the smaller name by code point. The
    top ``k`` are taken per task and merged, so only ``k`` rows are numbered.
    """
    ranked = v_delays_top_suppliers(orders_delayed_daily, suppliers)
    order = [F.col("avg_delay_days").desc(), F.col("delayed_events").desc(), F.col("supplier").asc()]
    top = ranked.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "supplier",
        "delayed_events",
        "avg_delay_days",
    ).orderBy("rank")


def inventory_by_sku(inventory_alerts_daily: DataFrame, skus: DataFrame) -> DataFrame:
    """Alerts and the lowest threshold per SKU code over all days."""
    per_id = inventory_alerts_daily.groupBy("sku_id").agg(
        F.sum("low_stock_alerts").cast("bigint").alias("alerts"),
        F.min("min_threshold").cast("bigint").alias("min_threshold"),
    )
    named = _named(per_id, skus, "sku_id", "sku_code", "sku_code").groupBy("sku_code").agg(
        F.sum("alerts").alias("alerts"), F.min("min_threshold").alias("min_threshold")
    )
    return named.orderBy(F.col("alerts").desc(), F.col("sku_code").asc())


def v_orders_created_daily(orders_created_daily: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Daily created-order facts with the supplier name, newest day first."""
    facts = orders_created_daily.select(
        "day",
        "supplier_id",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("total_qty").cast("bigint").alias("total_qty"),
    )
    return _named(facts, suppliers, "supplier_id", "name", "supplier").select(
        "day", "supplier", "total_orders", "total_qty"
    ).orderBy(F.col("day").desc(), F.col("supplier").asc())


def v_inventory_risk(inventory_alerts_daily: DataFrame, skus: DataFrame) -> DataFrame:
    """Alerts and the lowest threshold per day and SKU code, newest and most first."""
    per_id = inventory_alerts_daily.groupBy("day", "sku_id").agg(
        F.sum("low_stock_alerts").cast("bigint").alias("alerts"),
        F.min("min_threshold").cast("bigint").alias("min_threshold"),
    )
    named = _named(per_id, skus, "sku_id", "sku_code", "sku_code").groupBy("day", "sku_code").agg(
        F.sum("alerts").alias("alerts"), F.min("min_threshold").alias("min_threshold")
    )
    return named.orderBy(F.col("day").desc(), F.col("alerts").desc())


def supplier_delay_trend(orders_delayed_daily: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier name and ISO week (starting Monday): delayed orders and the
    plain mean of the stored daily mean delays, to show whether a supplier is
    getting worse. Ordered by supplier, then week."""
    week = F.date_trunc("week", F.col("day")).cast("date").alias("week_start")
    per_id = orders_delayed_daily.groupBy("supplier_id", week).agg(
        F.sum("delayed_orders").cast("bigint").alias("delayed_orders"),
        F.sum("avg_delay_days").alias("total"),
        F.count(F.lit(1)).alias("days"),
    )
    named = _named(per_id, suppliers, "supplier_id", "name", "supplier").groupBy("supplier", "week_start").agg(
        F.sum("days").alias("days"),
        F.sum("delayed_orders").alias("delayed_orders"),
        _exact_mean(F.sum("total"), F.sum("days")).alias("avg_delay_days"),
    )
    return named.orderBy("supplier", "week_start")


# --- API lists ---------------------------------------------------------------


def _day_range(facts: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    if start is not None:
        facts = facts.where(F.col("day") >= F.lit(start))
    if end is not None:
        facts = facts.where(F.col("day") <= F.lit(end))
    return facts


def _by_dimension(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    name_col: str,
    name: str | None,
    dim_id: int | None,
) -> DataFrame:
    wanted = dim
    if name:
        wanted = wanted.where(F.col(name_col) == F.lit(name))
    if dim_id is not None:  # an id stands for its name, which other ids may share
        wanted = wanted.join(dim.where(F.col("id") == F.lit(dim_id)).select(name_col), name_col, "left_semi")
    return facts if wanted is dim else facts.join(wanted.select(F.col("id").alias(fact_key)), fact_key, "left_semi")


def get_orders_created(
    orders_created_daily: DataFrame,
    suppliers: DataFrame,
    supplier: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    supplier_id: int | None = None,
) -> DataFrame:
    """Created-order facts for an optional supplier name (or id) and day range.

    ``None`` or ``""`` means no supplier filter; ``start`` and ``end`` are
    inclusive and independent; an unknown name gives no rows. Newest first.
    """
    facts = _day_range(orders_created_daily, start, end)
    facts = _by_dimension(facts, suppliers, "supplier_id", "name", supplier, supplier_id)
    return facts.select(
        "id",
        "day",
        "supplier_id",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("total_qty").cast("bigint").alias("total_qty"),
    ).orderBy(F.col("day").desc())


def get_orders_delayed(
    orders_delayed_daily: DataFrame,
    suppliers: DataFrame,
    supplier: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    supplier_id: int | None = None,
) -> DataFrame:
    """Daily delay facts filtered like :func:`get_orders_created`; mean as double."""
    facts = _day_range(orders_delayed_daily, start, end)
    facts = _by_dimension(facts, suppliers, "supplier_id", "name", supplier, supplier_id)
    return facts.select(
        "id",
        "day",
        "supplier_id",
        F.col("delayed_orders").cast("bigint").alias("delayed_orders"),
        F.col("avg_delay_days").cast("double").alias("avg_delay_days"),
    ).orderBy(F.col("day").desc())


def get_inventory_alerts(
    inventory_alerts_daily: DataFrame,
    skus: DataFrame,
    sku: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    sku_id: int | None = None,
) -> DataFrame:
    """Daily low-stock facts for an optional SKU code (or id) and day range."""
    facts = _day_range(inventory_alerts_daily, start, end)
    facts = _by_dimension(facts, skus, "sku_id", "sku_code", sku, sku_id)
    return facts.select(
        "id",
        "day",
        "sku_id",
        F.col("low_stock_alerts").cast("bigint").alias("low_stock_alerts"),
        F.col("min_threshold").cast("bigint").alias("min_threshold"),
    ).orderBy(F.col("day").desc())


def list_suppliers(suppliers: DataFrame) -> DataFrame:
    return suppliers.select("id", "name")


def list_skus(skus: DataFrame) -> DataFrame:
    return skus.select("id", "sku_code")
