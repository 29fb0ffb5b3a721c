"""Silver to Gold: the three metric aggregates and their dated variants.

Each aggregate filters one exact ``event_type`` (pushed down to the scan) and
groups with a partial (map-side) aggregation, so a supplier or SKU sending a
large share of the events costs one partial row per task, not one hot task.
Null group keys are group values of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chainlake.functions.delays import delay_days
from chainlake.functions.timestamps import parse_iso_instant, utc_date
from chainlake.schemas import INVENTORY_LOW, ORDER_CREATED, ORDER_DELAYED

# Columns each metric needs besides event_type and the time; a metric whose
# columns are absent from Silver is skipped rather than failed.
METRIC_COLUMNS = {
    "gold_orders_created": ("supplier", "qty"),
    "gold_orders_delayed": ("supplier", "old_delivery", "new_delivery"),
    "gold_inventory_alerts": ("sku", "threshold"),
}


def available_metrics(silver: DataFrame) -> list[str]:
    """Names of the metrics whose input columns Silver has."""
    return [m for m, cols in METRIC_COLUMNS.items() if set(cols).issubset(silver.columns)]


def _instant(df: DataFrame, column: str, whole_seconds: bool = False) -> Column:
    if isinstance(df.schema[column].dataType, StringType):
        return parse_iso_instant(column, whole_seconds)
    return F.col(column)


def _count_rows() -> Column:
    return F.count(F.lit(1))


def orders_created(silver: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Created orders and units per supplier and UTC event date (and the columns ``within``).

    ``total_qty`` ignores null quantities and is 0 when all are null;
    negative and zero quantities are summed as they are.
    """
    return (
        silver.where(F.col("event_type") == ORDER_CREATED)
        .groupBy(*within, "supplier", "date")
        .agg(
            _count_rows().alias("total_orders"),
            F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("total_qty"),
        )
    )


def delayed_rows(silver: DataFrame, whole_seconds: bool = False) -> DataFrame:
    """Delayed-order records with both delivery instants and ``delay_days``.

    Delivery text is parsed like the event time (fractions allowed, offset
    required; ``whole_seconds`` accepts only values without a fraction);
    ``delay_days`` is whole 24-hour days truncated toward zero and null when
    either instant is missing or invalid. Typed delivery columns are used as
    they are.
    """
    rows = silver.where(F.col("event_type") == ORDER_DELAYED)
    rows = rows.withColumn("old_ts", _instant(rows, "old_delivery", whole_seconds)).withColumn(
        "new_ts", _instant(rows, "new_delivery", whole_seconds)
    )
    return rows.withColumn("delay_days", delay_days("old_ts", "new_ts"))


def order_delay_days(silver: DataFrame) -> DataFrame:
    """Each delayed order's delay in whole days."""
    return delayed_rows(silver).select(
        "event_id", "supplier", "order_id", "date", "old_ts", "new_ts", "delay_days"
    )


def _delay_aggregates(keys: list[str], silver: DataFrame, with_parts: bool) -> DataFrame:
    aggs = [
        _count_rows().alias("delayed_orders"),
        F.avg("delay_days").alias("avg_delay_days"),
    ]
    if with_parts:
        aggs += [
            F.sum("delay_days").alias("delay_sum"),
            F.count("delay_days").alias("delay_count"),
        ]
    return delayed_rows(silver).groupBy(*keys).agg(*aggs)


def orders_delayed(silver: DataFrame, with_parts: bool = False) -> DataFrame:
    """Delayed orders and their mean delay per supplier over all input.

    Every delayed record counts; the mean covers only non-null delays and is
    null when there are none. ``with_parts`` adds the sum and count of delays
    so a stored mean can be rounded exactly.
    """
    return _delay_aggregates(["supplier"], silver, with_parts)


def orders_delayed_daily(silver: DataFrame, with_parts: bool = False) -> DataFrame:
    """As :func:`orders_delayed`, per supplier and UTC event date."""
    return _delay_aggregates(["supplier", "date"], silver, with_parts)


def _alert_aggregates(keys: list[str], silver: DataFrame) -> DataFrame:
    return (
        silver.where(F.col("event_type") == INVENTORY_LOW)
        .groupBy(*keys)
        .agg(
            _count_rows().alias("low_stock_alerts"),
            F.min("threshold").alias("min_threshold"),
        )
    )


def inventory_alerts(silver: DataFrame) -> DataFrame:
    """Low-stock alerts and the lowest reported threshold per SKU."""
    return _alert_aggregates(["sku"], silver)


def inventory_alerts_daily(silver: DataFrame) -> DataFrame:
    """As :func:`inventory_alerts`, per SKU and UTC event date."""
    return _alert_aggregates(["sku", "date"], silver)


def silver_to_gold(silver: DataFrame, dated: bool = False) -> dict[str, DataFrame]:
    """The buildable Gold tables of one Silver input, keyed by table name.

    With ``dated`` the delay and inventory tables are also grouped by event
    date, so they can be merged into the daily facts.
    """
    builders = {
        "gold_orders_created": orders_created,
        "gold_orders_delayed": orders_delayed_daily if dated else orders_delayed,
        "gold_inventory_alerts": inventory_alerts_daily if dated else inventory_alerts,
    }
    return {name: builders[name](silver) for name in available_metrics(silver)}


def dated_gold(psilver: DataFrame) -> dict[str, DataFrame]:
    """The three dated Gold tables a warehouse load needs, from pipeline Silver.

    The delay table carries the sum and count of delays besides the mean, so
    a stored mean can be rounded exactly.
    """
    return {
        "gold_orders_created": orders_created(psilver),
        "gold_orders_delayed": orders_delayed_daily(psilver, with_parts=True),
        "gold_inventory_alerts": inventory_alerts_daily(psilver),
    }


def landing_day_gold(silver: DataFrame, day: str = "landing_day") -> dict[str, DataFrame]:
    """The three Gold tables within each landing day; ``silver`` has distinct records per value of ``day``."""
    return {
        "gold_orders_created": orders_created(silver, (day,)),
        "gold_orders_delayed": _delay_aggregates([day, "supplier"], silver, with_parts=False),
        "gold_inventory_alerts": _alert_aggregates([day, "sku"], silver),
    }


def supplier_daily_overview(silver: DataFrame) -> DataFrame:
    """Created orders, units and delays per named supplier and event date.

    One aggregation over created and delayed records together (no join):
    keys are the (supplier, date) pairs having either kind; counts are 0 and
    the mean delay null where a kind is absent.
    """
    is_created = F.col("event_type") == ORDER_CREATED
    is_delayed = F.col("event_type") == ORDER_DELAYED
    rows = silver.where((is_created | is_delayed) & F.col("supplier").isNotNull())
    old_ts = _instant(rows, "old_delivery")
    new_ts = _instant(rows, "new_delivery")
    rows = rows.withColumn("_old_ts", old_ts).withColumn("_new_ts", new_ts)
    rows = rows.withColumn("_delay", F.when(is_delayed, delay_days("_old_ts", "_new_ts")))
    return rows.groupBy("supplier", "date").agg(
        F.count_if(is_created).alias("total_orders"),
        F.coalesce(F.sum(F.when(is_created, F.col("qty"))), F.lit(0)).cast("bigint").alias("total_qty"),
        F.count_if(is_delayed).alias("delayed_orders"),
        F.avg("_delay").alias("avg_delay_days"),
    )


def alert_streaks(alerts_daily: DataFrame) -> DataFrame:
    """Runs of consecutive event dates on which a SKU raised low-stock alerts.

    Gaps and islands over daily Gold: within a SKU, dates minus their rank
    are constant along a run. A SKU has at most one Gold row per date, so the
    window per SKU is bounded by the calendar, not by event volume. Rows with
    a null SKU or date are left out.
    """
    days = alerts_daily.where(F.col("sku").isNotNull() & F.col("date").isNotNull())
    rank = F.row_number().over(Window.partitionBy("sku").orderBy("date"))
    islands = days.withColumn("_run", F.date_sub(F.col("date"), rank.cast("int")))
    return islands.groupBy("sku", "_run").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("days"),
        F.sum("low_stock_alerts").cast("bigint").alias("alerts"),
        F.min("min_threshold").cast("bigint").alias("min_threshold"),
    ).drop("_run")


def delivery_promises(silver: DataFrame) -> DataFrame:
    """Per created order: its first promised delivery, the one promised now, and the slip in whole days.

    Supplier and first promise come from the earliest created record that has
    them. Delay notices sent before the order was created do not count; the
    latest readable new delivery wins. Notices are first aggregated per order
    and instant, so an order with very many of them stays small in the join.
    """
    ordered = silver.where(F.col("order_id").isNotNull())
    created = ordered.where(F.col("event_type") == ORDER_CREATED)
    delayed = ordered.where(F.col("event_type") == ORDER_DELAYED)

    def earliest(value: Column) -> Column:
        return F.min(F.when(value.isNotNull(), F.struct("timestamp", value.alias("value"))))["value"]

    orders = created.groupBy("order_id").agg(
        F.min("timestamp").alias("created_at"),
        earliest(F.col("supplier")).alias("supplier"),
        earliest(_instant(created, "expected_delivery")).alias("first_promise"),
    )
    notices = delayed.groupBy("order_id", "timestamp").agg(
        _count_rows().alias("notices"), F.max(_instant(delayed, "new_delivery")).alias("moved_to")
    )
    counts = F.col("timestamp") >= F.col("created_at")
    latest = F.max(F.when(counts & F.col("moved_to").isNotNull(), F.struct("timestamp", "moved_to")))["moved_to"]
    followed = orders.join(notices, "order_id", "left").groupBy("order_id", "supplier", "first_promise").agg(
        F.coalesce(latest, F.col("first_promise")).alias("current_promise"),
        F.coalesce(F.sum(F.when(counts, F.col("notices"))), F.lit(0)).alias("postponements"),
    )
    return followed.withColumn("slip_days", delay_days("first_promise", "current_promise")).select(
        "order_id", "supplier", "first_promise", "current_promise", "postponements", "slip_days"
    )


def revision_history(records: DataFrame) -> DataFrame:
    """Every state of each daily Gold figure, from distinct records with the date ``landed_on`` they became known.

    Records are added up by figure and landing date first; running totals over
    the landing dates then give each state, so late events cost one row each
    time they change a figure. ``superseded_on`` is the next state's date.
    """
    kind = F.col("event_type")
    metric = (
        F.when(kind == ORDER_CREATED, "orders_created").when(kind == ORDER_DELAYED, "orders_delayed").when(kind == INVENTORY_LOW, "inventory_alerts")
    )
    records = records.withColumns({"old_ts": _instant(records, "old_delivery"), "new_ts": _instant(records, "new_delivery")})
    delay = F.when(kind == ORDER_DELAYED, delay_days("old_ts", "new_ts"))
    figure = ["metric", "member", "date"]
    landed = (
        records.withColumn("metric", metric)
        .where(F.col("metric").isNotNull())
        .groupBy("metric", F.when(kind == INVENTORY_LOW, F.col("sku")).otherwise(F.col("supplier")).alias("member"), "date", F.col("landed_on").alias("known_on"))
        .agg(
            _count_rows().alias("events"),
            F.sum("qty").alias("qty"),
            F.sum(delay).alias("delay_sum"),
            F.count(delay).alias("delay_count"),
            F.min("threshold").alias("threshold"),
        )
    )
    later = Window.partitionBy(*figure).orderBy("known_on")
    so_far = later.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda column: F.sum(column).over(so_far)
    of = lambda name, value: F.when(F.col("metric") == name, value)
    return landed.select(
        *figure,
        "known_on",
        F.lead("known_on").over(later).alias("superseded_on"),
        total("events").alias("events"),
        of("orders_created", F.coalesce(total("qty"), F.lit(0))).alias("total_qty"),
        of("orders_delayed", F.try_divide(total("delay_sum").cast("double"), total("delay_count"))).alias("avg_delay_days"),
        of("inventory_alerts", F.min("threshold").over(so_far)).alias("min_threshold"),
    )


def replenishment_outlook(silver: DataFrame) -> DataFrame:
    """Per SKU and date with low-stock alerts: orders and units still to come, and the next promised arrival.

    A created order is to come from its own date until the day before the
    arrival promised now. Orders are first added up by SKU, date and arrival.
    What is open on a date is then a running total of orders placed less
    orders arrived, so that the work per SKU depends on its dates and not on
    its orders. An order without a known arrival does not count.
    """
    alerts = inventory_alerts_daily(silver.where(F.col("sku").isNotNull())).select("sku", "date", "low_stock_alerts")
    created = silver.where((F.col("event_type") == ORDER_CREATED) & F.col("sku").isNotNull())
    promised = delivery_promises(silver).select("order_id", "current_promise")
    own = F.when(F.col("order_id").isNull(), _instant(created, "expected_delivery"))
    arrival = utc_date(F.coalesce(own, F.col("current_promise")))
    spans = (
        created.join(promised, "order_id", "left")
        .select("sku", "date", "qty", arrival.alias("arrival"))
        .where(F.col("arrival") > F.col("date"))
        .groupBy("sku", "date", "arrival")
        .agg(_count_rows().alias("orders"), F.coalesce(F.sum("qty"), F.lit(0)).alias("units"))
    )

    steps = spans.select(
        "sku",
        F.inline(
            F.array(
                F.struct("date", "orders", "units"),
                F.struct(F.col("arrival").alias("date"), (-F.col("orders")).alias("orders"), (-F.col("units")).alias("units")),
            )
        ),
    ).withColumn("low_stock_alerts", F.lit(None).cast("bigint"))
    nothing = F.lit(0).cast("bigint")
    days = (
        steps.unionByName(alerts.withColumns({"orders": nothing, "units": nothing}))
        .groupBy("sku", "date")
        .agg(F.sum("orders").alias("orders"), F.sum("units").alias("units"), F.max("low_stock_alerts").alias("low_stock_alerts"))
    )
    so_far = Window.partitionBy("sku").orderBy("date")
    open_then = days.withColumns({"open_orders": F.sum("orders").over(so_far), "open_units": F.sum("units").over(so_far)})

    arrivals = spans.groupBy("sku", "arrival").agg(F.min("date").alias("since"))
    ahead = (F.col("since") <= F.col("date")) & (F.col("arrival") > F.col("date"))
    following = alerts.join(arrivals, "sku").where(ahead).groupBy("sku", "date").agg(F.min("arrival").alias("next_arrival"))
    return open_then.where(F.col("low_stock_alerts").isNotNull()).join(following, ["sku", "date"], "left").select(
        "sku", "date", "low_stock_alerts", "open_orders", "open_units", "next_arrival"
    )


def critical_delays(silver: DataFrame) -> DataFrame:
    """Postponed deliveries whose SKU ran low on stock while the goods were overdue, with those alerts.

    A delivery is overdue from its old promised time until just before its new
    one. The alerts in between are those before the new time less those before
    the old one. Both counts are totals of earlier days plus a count within one
    day, so that not even a SKU with most of the events meets in one task.
    """
    record = silver.columns
    delays = delayed_rows(silver).where(F.col("sku").isNotNull() & (F.col("old_ts") < F.col("new_ts"))).drop("delay_days")
    ends = delays.withColumn("at", F.explode(F.array("old_ts", "new_ts")))
    alerts = silver.where((F.col("event_type") == INVENTORY_LOW) & F.col("sku").isNotNull()).select("sku", F.col("timestamp").alias("at"), F.col("timestamp").alias("alert"))
    marks = ends.unionByName(alerts.where(F.col("at").isNotNull()), allowMissingColumns=True).withColumn("day", utc_date("at"))

    # At one instant, ends come before alerts: an alert at the old time counts, one at the new time does not.
    within = Window.partitionBy("sku", "day").orderBy("at", F.col("alert").asc_nulls_first())
    seen = marks.withColumns(
        {
            "before": F.count("alert").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "following": F.min("alert").over(within.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
        }
    ).where(F.col("alert").isNull())
    days = marks.groupBy("sku", "day").agg(F.count("alert").alias("alerts"), F.min("alert").alias("first"))
    by_day = Window.partitionBy("sku").orderBy("day")
    days = days.select(
        "sku",
        "day",
        (F.sum("alerts").over(by_day) - F.col("alerts")).alias("on_earlier_days"),
        F.min("first").over(by_day.rowsBetween(1, Window.unboundedFollowing)).alias("on_later_days"),
    )
    counted = F.col("before") + F.col("on_earlier_days")
    of_old = F.col("at") == F.col("old_ts")
    found = seen.join(days, ["sku", "day"]).groupBy(*record, "old_ts", "new_ts").agg(
        (F.max(F.when(~of_old, counted)) - F.max(F.when(of_old, counted))).alias("alerts"),
        F.min(F.when(of_old, F.coalesce("following", "on_later_days"))).alias("first_alert"),
    )
    return found.where(F.col("alerts") > 0).select("event_id", "supplier", "sku", "order_id", "old_ts", "new_ts", "alerts", "first_alert")


def delay_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of delay days per supplier.

    ``percentile_approx`` merges per-task sketches, so a supplier with a third
    of all delays still aggregates in parallel; with the default accuracy the
    rank error is about n / 10,000. ``n`` is exact.
    """
    rows = delayed_rows(silver).where(F.col("supplier").isNotNull() & F.col("delay_days").isNotNull())
    q = F.percentile_approx("delay_days", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("supplier")
        .agg(_count_rows().alias("n"), q.alias("_q"))
        .select(
            "supplier",
            "n",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
        )
    )
