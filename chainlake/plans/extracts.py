"""Loading daily totals that another tool hands over into the daily facts.

Such extracts carry names instead of ids, and dates as text or not at all.
Everything that could stop the load is settled before the first write: a date
that names no day, or a key given twice, leaves the warehouse as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chainlake.operators.warehouse import (
    INVENTORY_ALERTS_DAILY,
    ORDERS_CREATED_DAILY,
    ORDERS_DELAYED_DAILY,
    SKUS,
    SUPPLIERS,
    FactTable,
    resolve_ids,
)
from chainlake.plans.warehouse import Warehouse, load_time_now
from chainlake.session import work_dir
from chainlake.sources import lake


def extract_day(extract: DataFrame) -> Column:
    """The day of an extract's ``date``: a date, or text yyyy-MM-dd; null if it names none."""
    if not isinstance(extract.schema["date"].dataType, StringType):
        return F.to_date("date")
    return F.when(F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date("date", "yyyy-MM-dd"))


def settled(extract: DataFrame, member: str, fact: FactTable, snapshot_day: dt.date | None) -> DataFrame:
    """An extract's rows with their ``day`` and measures, one for each day and member.

    Rows without a member are left out. Rows without a date go to
    ``snapshot_day``, unless a dated row has that key; without a snapshot day
    they are left out too. Mean delays are rounded to four decimals, halves
    away from zero. Fails if a date names no day or a key occurs twice.
    """
    names = [name for name, _ in fact.measures]
    rows = extract.where(F.col(member).isNotNull()).select(member, "date", extract_day(extract).alias("day"), *names)
    bad = rows.where(F.col("date").isNotNull() & F.col("day").isNull()).limit(3).collect()
    if bad:
        raise ValueError(f"{fact.name}: no date: " + ", ".join(f"{r.date!r} ({r[member]})" for r in bad))
    twice = rows.groupBy(member, "day").count().where("count > 1").limit(3).collect()
    if twice:
        raise ValueError(f"{fact.name}: given twice: " + ", ".join(f"{r[member]} on {r.day}" for r in twice))
    rounded = {m: F.round(F.col(m).cast("decimal(38,18)"), 4) for m, kind in fact.measures if kind.startswith("decimal")}
    dated = F.col("day").isNotNull()
    placed = rows.withColumns(rounded).withColumn("_dated", dated).withColumn("day", F.coalesce("day", F.lit(snapshot_day).cast("date")))
    one = F.max_by(F.struct(*names), "_dated").alias("_row")
    return placed.where(F.col("day").isNotNull()).groupBy(member, "day").agg(one).select(member, "day", *[f"_row.{m}" for m in names])


def load_extract(
    wh: Warehouse,
    created: DataFrame,
    delays: DataFrame,
    alerts: DataFrame,
    snapshot_day: dt.date,
    load_time: Column | None = None,
) -> dict[str, tuple[int, int]]:
    """Load daily totals (supplier or sku, date, measures) into the three facts; return their key counts.

    Unseen names join the dimensions. A row replaces the measures of its day
    and member or is added; all other rows stay. Created orders without a date
    are skipped, delays and alerts without one form the snapshot of
    ``snapshot_day``.
    """
    spark = wh.spark
    inputs = {
        ORDERS_CREATED_DAILY: (created, "supplier", SUPPLIERS, None),
        ORDERS_DELAYED_DAILY: (delays, "supplier", SUPPLIERS, snapshot_day),
        INVENTORY_ALERTS_DAILY: (alerts, "sku", SKUS, snapshot_day),
    }
    rows = {}
    for fact, (extract, member, _, undated) in inputs.items():
        table, path = settled(extract, member, fact, undated), work_dir(spark, f"extract-{fact.name}")
        lake.replace_table(table, path)
        rows[fact] = lake.read(spark, path, table.schema)
    names = {SUPPLIERS: [ORDERS_CREATED_DAILY, ORDERS_DELAYED_DAILY], SKUS: [INVENTORY_ALERTS_DAILY]}
    for dim, facts in names.items():
        for fact in facts:
            wh.upsert_dimension(dim, rows[fact].select(F.col(inputs[fact][1]).alias(dim.name_col)))
    loads = {
        fact.name: resolve_ids(rows[fact], wh.read(dim.name), member, dim.name_col, fact.dim_key)
        for fact, (_, member, dim, _) in inputs.items()
    }
    return wh.merge_all(loads, load_time if load_time is not None else load_time_now())
