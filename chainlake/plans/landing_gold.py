"""Gold kept separately for each landing day, as a dashboard opens it.

Unlike the dated Gold of the warehouse, a landing day's tables count only what
landed on that day, so they never change afterwards. Each table is partitioned
by landing day: one day can be opened or written again without touching others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from chainlake.functions.timestamps import utc_date
from chainlake.operators import gold, silver
from chainlake.session import configure, work_dir
from chainlake.sources import lake
from chainlake.sources.tables import landed_events

_DAY = StructField("ingest_date", DateType())
SCHEMAS = {
    "gold_orders_created": StructType(
        [StructField("supplier", StringType()), StructField("date", DateType()), StructField("total_orders", LongType()), StructField("total_qty", LongType()), _DAY]
    ),
    "gold_orders_delayed": StructType(
        [StructField("supplier", StringType()), StructField("delayed_orders", LongType()), StructField("avg_delay_days", DoubleType()), _DAY]
    ),
    "gold_inventory_alerts": StructType(
        [StructField("sku", StringType()), StructField("low_stock_alerts", LongType()), StructField("min_threshold", LongType()), _DAY]
    ),
}


class LandingGold:
    """The three Gold tables by landing day, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def create(self) -> LandingGold:
        """Create the three tables empty."""
        for name, schema in SCHEMAS.items():
            lake.create_empty(self.spark, self.path(name), schema, ["ingest_date"])
        return self

    def read(self, name: str) -> DataFrame:
        return lake.read(self.spark, self.path(name), SCHEMAS[name])

    def of_day(self, day: dt.date) -> dict[str, DataFrame]:
        """The Gold of one landing day; no other day's files are read."""
        return {name: self.read(name).where(F.col("ingest_date") == F.lit(day)) for name in SCHEMAS}

    def write(self, landed: DataFrame) -> list[dt.date]:
        """Compute and store the Gold of every landing day in ``landed`` (whole days); return the days.

        The tables of those days are replaced, also where a table now has no
        rows for a day. Other days keep their files.
        """
        dated = landed.withColumn("landing_day", utc_date("received_at"))
        days = sorted(r.landing_day for r in dated.select("landing_day").distinct().collect())
        for name, table in gold.landing_day_gold(silver.bronze_to_silver(dated)).items():
            rows = table.withColumnRenamed("landing_day", "ingest_date").select(*SCHEMAS[name].fieldNames())
            lake.replace_partitions(rows, self.path(name), ["ingest_date"], [rows.columns[0]])
            self._clear(name, days, rows)
        return days

    def _clear(self, name: str, days: list[dt.date], rows: DataFrame) -> None:
        """Empty the days of a table for which nothing was computed."""
        stored = self.read(name).where(F.col("ingest_date").isin(days)).select("ingest_date").distinct()
        stale = stored.join(rows.select("ingest_date").distinct(), "ingest_date", "left_anti")
        schema = StructType([f for f in SCHEMAS[name].fields if f is not _DAY])
        for row in stale.collect():
            lake.replace_table(lake.empty(self.spark, schema), f"{self.path(name)}/ingest_date={row.ingest_date}")

    def all_rows(self) -> DataFrame:
        """Every Gold row of every day in one shape; columns a metric lacks are null."""
        shapes = {
            "orders_created": ("supplier", "total_orders"),
            "orders_delayed": ("supplier", "delayed_orders"),
            "inventory_alerts": ("sku", "low_stock_alerts"),
        }
        columns = {"date": "date", "total_qty": "bigint", "avg_delay_days": "double", "min_threshold": "bigint"}
        out = None
        for metric, (member, events) in shapes.items():
            table = self.read(f"gold_{metric}")
            measure = {c: F.col(c) if c in table.columns else F.lit(None).cast(kind) for c, kind in columns.items()}
            rows = table.select(
                "ingest_date", F.lit(metric).alias("metric"), F.col(member).alias("member"), measure["date"].alias("date"),
                F.col(events).alias("events"), *[measure[c].alias(c) for c in columns if c != "date"],
            )
            out = rows if out is None else out.unionByName(rows)
        return out


def gold_by_landing_day(spark: SparkSession, root: str) -> DataFrame:
    """Write the Gold of every landing day of all landed events and return all of it."""
    configure(spark)
    tables = LandingGold(spark, work_dir(spark, "landing-gold")).create()
    tables.write(landed_events(spark, root))
    return tables.all_rows()
