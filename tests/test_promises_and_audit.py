"""Delivery promises, strict loads, the drift audit and the inventory snapshot, on events made up for the tests."""

import datetime as dt

from chainlake.operators import gold, silver
from chainlake.operators.warehouse import INVENTORY_ALERTS_DAILY, SKUS, fact_drift
from chainlake.plans.refresh import strict_load
from chainlake.plans.warehouse import Warehouse, load_time_now, publish_inventory_snapshot_load

DDL = ("event_id string, event_type string, timestamp string, supplier string, sku string, qty bigint, order_id string, "
       "expected_delivery string, old_delivery string, new_delivery string, threshold bigint, received_at timestamp")


def event(kind, time, supplier=None, sku=None, order=None, promise=None, moved=None, threshold=None, landed=1):
    return (f"{kind}-{time}", kind, time, supplier, sku, 1, order, promise, None, moved, threshold, dt.datetime(2026, 4, landed, 12))


def test_the_latest_notice_after_creation_sets_the_promise(spark):
    rows = [
        event("order_created", "2026-04-02T00:00:00Z", None, order="A", promise="2026-04-10T00:00:00Z"),
        event("order_created", "2026-04-03T00:00:00Z", "Norte", order="A", promise="2026-04-30T00:00:00Z"),
        event("order_delayed", "2026-04-01T00:00:00Z", order="A", moved="2026-05-30T00:00:00Z"),  # before the order
        event("order_delayed", "2026-04-04T00:00:00Z", order="A", moved="2026-04-12T12:00:00Z"),
        event("order_delayed", "2026-04-05T00:00:00Z", order="A", moved="soon"),
        event("order_created", "2026-04-02T01:00:00Z", "Sul", order="B"),
        event("order_delayed", "2026-04-04T01:00:00Z", order="never created", moved="2026-04-12T12:00:00Z"),
    ]
    found = gold.delivery_promises(silver.pipeline_silver(spark.createDataFrame(rows, DDL)))
    got = {r.order_id: (r.supplier, r.postponements, r.slip_days, str(r.current_promise)[:10]) for r in found.collect()}
    assert got == {"A": ("Norte", 2, 2, "2026-04-12"), "B": ("Sul", 0, None, "None")}


def test_one_unreadable_time_refuses_its_batch_alone(spark, tmp_path):
    rows = [
        event("order_created", "2026-04-02T00:00:00Z", "Norte"),
        event("order_created", "yesterday", "Norte"),
        event("order_created", "2026-04-02T02:00:00Z", "Norte", landed=2),
        event("order_created", "2026-04-02T03:00:00Z", None),
        event("order_created", "2026-04-02T04:00:00Z", None, landed=3),
        event("order_created", "", None, landed=3),
    ]
    path = str(tmp_path / "silver")
    refused = strict_load(spark, spark.createDataFrame(rows, DDL), path, str(tmp_path / "refused"))
    assert {(r.supplier, r.timestamp, r.events) for r in refused.collect()} == {("Norte", "yesterday", 1), (None, "", 1)}
    assert sorted(r.timestamp.hour for r in spark.read.parquet(path).collect()) == [2, 3]


def test_audit_lists_only_disagreeing_keys(spark):
    ddl, day, other = "table_name string, day date, member string, events bigint, measure decimal(24,4)", dt.date(2026, 4, 1), dt.date(2026, 1, 1)
    stored = spark.createDataFrame([("t", day, "same", 1, None), ("t", day, "moved", 1, None), ("t", day, "gone", 1, None), ("t", other, "old", 1, None)], ddl)
    actual = spark.createDataFrame([("t", day, "same", 1, None), ("t", day, "moved", 2, None), ("t", day, "new", 1, None)], ddl)
    got = {r.member: r.status for r in fact_drift(stored, actual, actual.select("day")).collect()}
    assert got == {"moved": "different", "gone": "unsupported", "new": "missing"}


def test_inventory_snapshot_keeps_ids_and_repeats_cleanly(spark, tmp_path):
    wh, day = Warehouse(spark, str(tmp_path / "wh")).create(), dt.date(2026, 3, 10)
    wh.upsert_dimension(SKUS, spark.createDataFrame([("S1",), ("S9",)], "sku_code string"))
    ids = {r.sku_code: r.id for r in wh.read("sku_registry").collect()}
    prior = [(day, ids["S1"], 7, 7), (day, ids["S9"], 9, 9)]
    wh.merge(INVENTORY_ALERTS_DAILY, spark.createDataFrame(prior, "day date, sku_id bigint, low_stock_alerts bigint, min_threshold bigint"), load_time_now())
    before = {r.sku_id: r for r in wh.read("inventory_alerts_daily").collect()}
    rows = [event("inventory_low", f"2026-04-0{i}T00:00:00Z", sku=s, threshold=t) for i, (s, t) in enumerate([("S1", 20), ("S1", 15), ("S2", None), (None, 3)], 1)]
    psilver = silver.pipeline_silver(spark.createDataFrame(rows, DDL))
    publish_inventory_snapshot_load(wh, psilver, day)
    first = {r.sku_id: r for r in wh.read("inventory_alerts_daily").collect()}
    assert (first[ids["S1"]].low_stock_alerts, first[ids["S1"]].min_threshold, first[ids["S1"]].id) == (2, 15, before[ids["S1"]].id)
    assert first[ids["S9"]] == before[ids["S9"]] and len(first) == 3
    publish_inventory_snapshot_load(wh, psilver, day)
    assert {r.sku_id: r for r in wh.read("inventory_alerts_daily").collect()} == first
