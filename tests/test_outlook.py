"""Landing-day Gold, the replenishment outlook, critical delays and drifted Bronze, on events made up for the tests."""

import collections
import datetime as dt

import pytest

from chainlake.operators import gold, silver
from chainlake.plans.landing_gold import LandingGold
from chainlake.sources.bronze import read_by_types
from tests.test_promises_and_audit import DDL


@pytest.fixture(scope="module")
def psilver(spark, events):
    return silver.pipeline_silver(spark.createDataFrame(events, DDL)).cache()


def time(value):
    return dt.datetime.strptime(value, "%Y-%m-%dT%H:%M:%SZ") if value and value != "soon" else None


def test_outlook_equals_brute_force(psilver):
    promises = {r.order_id: r.current_promise for r in gold.delivery_promises(psilver).collect()}
    records = psilver.collect()
    alerts = collections.Counter((r.sku, r.date) for r in records if r.event_type == "inventory_low" and r.sku)
    supply = []
    for r in records:
        arrival = promises[r.order_id] if r.order_id in promises else time(r.expected_delivery) if r.order_id is None else None
        if r.event_type == "order_created" and r.sku and arrival:
            supply.append((r.sku, r.date, arrival.date(), r.qty or 0))
    expected = {}
    for (sku, day), n in alerts.items():
        ahead = [(arrival, qty) for s, placed, arrival, qty in supply if s == sku and placed <= day < arrival]
        expected[sku, day] = (n, len(ahead), sum(q for _, q in ahead), min((a for a, _ in ahead), default=None))
    assert {(r[0], r[1]): tuple(r[2:]) for r in gold.replenishment_outlook(psilver).collect()} == expected
    assert any(v[1] > 3 for v in expected.values())


def test_critical_delays_equal_brute_force(psilver):
    records = psilver.collect()
    alerts = [(r.sku, r.timestamp) for r in records if r.event_type == "inventory_low"]
    expected = []
    for r in records:
        old, new = time(r.old_delivery), time(r.new_delivery)
        if r.event_type == "order_delayed" and r.sku and old and new and old < new:
            if during := [t for sku, t in alerts if sku == r.sku and old <= t < new]:
                expected.append((r.event_id, r.supplier, r.sku, r.order_id, old, new, len(during), min(during)))
    found = [tuple(r) for r in gold.critical_delays(psilver).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr) and len(expected) > 5


def test_gold_of_one_landing_day_is_replaced_and_read_alone(spark, events, tmp_path):
    landed = spark.createDataFrame(events, DDL)
    tables = LandingGold(spark, str(tmp_path)).create()
    days = tables.write(landed)
    assert len(days) == 4
    own = {day: silver.bronze_to_silver(landed.where(f"to_date(received_at) = '{day}'")) for day in days}
    rows = lambda df: sorted(map(repr, df.collect()))
    for day in days:
        found = tables.of_day(day)
        assert rows(found["gold_orders_created"].drop("ingest_date")) == rows(gold.orders_created(own[day]).select("supplier", "date", "total_orders", "total_qty"))
        assert rows(found["gold_orders_delayed"].drop("ingest_date")) == rows(gold.orders_delayed(own[day]))
        assert rows(found["gold_inventory_alerts"].drop("ingest_date")) == rows(gold.inventory_alerts(own[day]))
    plan = tables.of_day(days[0])["gold_orders_created"]._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(ingest_date" in plan

    before = {name: set(tables.read(name).inputFiles()) for name in tables.of_day(days[0])}
    tables.write(landed.where(f"to_date(received_at) = '{days[1]}' AND event_type <> 'inventory_low'"))
    assert tables.of_day(days[1])["gold_inventory_alerts"].count() == 0 < tables.of_day(days[2])["gold_inventory_alerts"].count()
    for name, files in before.items():
        other = lambda found: {f for f in found if str(days[1]) not in f}
        assert other(files) == other(tables.read(name).inputFiles())


def test_files_that_disagree_on_types_make_one_silver(spark, tmp_path):
    times = ["2026-04-01T00:00:00Z", "2026-04-01T03:00:00+03:00", "never", None]
    as_text = spark.createDataFrame([("7", "order_created", t, 5) for t in times] + [("8", "x", times[0], None)], "event_id string, event_type string, timestamp string, qty int")
    typed = spark.createDataFrame([(7, "order_created", dt.datetime(2026, 4, 1), 5, "extra"), (7, "order_created", None, 5, None), (9, None, dt.datetime(2026, 4, 1), 1, None)], "event_id bigint, event_type string, timestamp timestamp, qty bigint, supplier string").withColumn("supplier", gold.F.lit(None).cast("string"))
    as_text.write.parquet(f"{tmp_path}/ingest_date=2026-04-01")
    typed.write.parquet(f"{tmp_path}/ingest_date=2026-04-02")
    as_text.write.parquet(f"{tmp_path}/ingest_date=2026-04-03")
    typed.write.mode("append").parquet(f"{tmp_path}/ingest_date=2026-04-03")  # one folder with both kinds
    parts = read_by_types(spark, str(tmp_path))
    assert len(parts) == 2
    found = sorted(map(repr, silver.drifted_to_silver(parts).select("event_id", "timestamp", "qty", "date").collect()))
    day = dt.datetime(2026, 4, 1)
    Row = silver.drifted_to_silver(parts).select("event_id", "timestamp", "qty", "date").first().__class__
    assert len(found) == 3 and found == sorted(repr(Row(event_id=i, timestamp=t, qty=q, date=t and t.date())) for i, t, q in [("7", day, 5), ("7", None, 5), ("8", day, None)])
    with pytest.raises(ValueError, match="event_type"):
        silver.drifted_to_silver([p.drop("event_type") for p in parts])
