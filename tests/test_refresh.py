"""Batch refresh: layer counts, late events, reruns and the rejects table."""

import datetime as dt

from pyspark.sql import functions as F

from chainlake.operators import silver
from chainlake.plans.refresh import Lake, merge_into_silver, refresh
from chainlake.plans.warehouse import Warehouse

DDL = ("event_id string, event_type string, timestamp string, supplier string, sku string, qty bigint, "
       "order_id string, expected_delivery string, old_delivery string, new_delivery string, threshold bigint, "
       "received_at timestamp")


def _row(i, ts, received, kind="order_created", supplier="Acme"):
    """An invented landed event, made up for the test."""
    return (f"EVT-{i}", kind, ts, supplier, "SKU000001", i, None, None, None, None, 15 if kind == "inventory_low" else None,
            received)


def _landed(spark, rows):
    return spark.createDataFrame(rows, DDL)


def test_layer_counts_add_up(spark, tmp_path):
    r0 = dt.datetime(2026, 3, 5, 12)
    rows = [_row(i, "2026-03-05T10:00:00Z", r0) for i in range(5)]
    rows += [rows[0], rows[1]]
    rows += [_row(90, None, r0), _row(91, "junk", r0), _row(92, "2026-03-05T10:00:00", r0)]
    rows += [_row(93, "2026-03-05T11:00:00Z", r0, kind="inventory_low")]
    lk = Lake(spark, str(tmp_path / "lake")).create()
    counts = refresh(spark, _landed(spark, rows), lk, None)
    assert counts["landed"] == 11
    assert counts["dropped_incomplete"] == 1
    assert counts["rejected"] == 2
    assert counts["silver"] == 6
    assert counts["landed"] == counts["dropped_incomplete"] + counts["rejected"] + 2 + counts["silver"]
    assert counts["gold_orders_created"] == 1 and counts["gold_inventory_alerts"] == 1
    reasons = sorted(r.reason for r in spark.read.parquet(lk.path("rejects")).collect())
    assert reasons == ["bad_timestamp", "bad_timestamp", "missing_required"]


def test_late_event_recomputes_its_whole_day(spark, tmp_path):
    lk = Lake(spark, str(tmp_path / "lake")).create()
    wh = Warehouse(spark, str(tmp_path / "wh")).create()
    first = [_row(i, "2026-03-05T10:00:00Z", dt.datetime(2026, 3, 5, 12)) for i in range(5)]
    refresh(spark, _landed(spark, first), lk, wh)
    late = [_row(9, "2026-03-05T23:00:00Z", dt.datetime(2026, 3, 12, 12))]
    refresh(spark, _landed(spark, late), lk, wh)
    facts = wh.read("orders_created_daily").collect()
    assert [(r.day, r.total_orders) for r in facts] == [(dt.date(2026, 3, 5), 6)]
    created = lk.gold("gold_orders_created").collect()
    assert [(r.date, r.total_orders) for r in created] == [(dt.date(2026, 3, 5), 6)]


def test_rerun_changes_nothing(spark, tmp_path):
    lk = Lake(spark, str(tmp_path / "lake")).create()
    wh = Warehouse(spark, str(tmp_path / "wh")).create()
    rows = [_row(i, f"2026-03-0{1 + i % 3}T10:00:00Z", dt.datetime(2026, 3, 5, 12), supplier=f"S{i % 2}")
            for i in range(9)]
    landed = _landed(spark, rows)
    refresh(spark, landed, lk, wh, F.lit(dt.datetime(2026, 6, 1)).cast("timestamp"))
    snap = sorted(map(tuple, wh.read("orders_created_daily").collect()), key=repr)
    silver_rows = sorted(map(tuple, lk.silver().collect()), key=repr)
    refresh(spark, landed, lk, wh, F.lit(dt.datetime(2026, 6, 2)).cast("timestamp"))
    assert snap == sorted(map(tuple, wh.read("orders_created_daily").collect()), key=repr)
    assert silver_rows == sorted(map(tuple, lk.silver().collect()), key=repr)


def test_merge_touches_only_new_dates_and_equals_a_rebuild(spark, tmp_path):
    lk = Lake(spark, str(tmp_path / "lake")).create()
    a = [_row(i, f"2026-03-0{1 + i % 3}T10:00:00Z", dt.datetime(2026, 3, 5)) for i in range(6)]
    b = [_row(i, f"2026-03-0{3 + i % 2}T10:00:00Z", dt.datetime(2026, 3, 6)) for i in range(4, 10)]
    merge_into_silver(lk, _landed(spark, a))
    untouched = sorted(r[0] for r in lk.silver().where("date = '2026-03-01'").select(F.input_file_name()).collect())
    merge_into_silver(lk, _landed(spark, b))
    after = sorted(r[0] for r in lk.silver().where("date = '2026-03-01'").select(F.input_file_name()).collect())
    assert untouched == after
    rebuild = silver.bronze_to_silver(_landed(spark, a + b))
    assert sorted(map(tuple, lk.silver().collect()), key=repr) == sorted(
        map(tuple, rebuild.select(*lk.silver().columns).collect()), key=repr)


def test_a_failing_batch_is_logged_and_skipped(spark, tmp_path, caplog):
    from chainlake.plans.refresh import refresh_batches

    lk = Lake(spark, str(tmp_path / "lake")).create()
    good = _landed(spark, [_row(1, "2026-03-05T10:00:00Z", dt.datetime(2026, 3, 5, 12))])
    broken = spark.createDataFrame([("x",)], "foo string")
    results = refresh_batches(spark, {"broken": broken, "good": good}, lk, None)
    assert results["broken"] is None and results["good"]["silver"] == 1
    assert "broken" in caplog.text


def test_strict_ingest_fails_on_any_invalid_time(spark):
    import pytest

    from chainlake.operators.silver import fail_on_invalid_times

    ok = _landed(spark, [_row(1, "2026-03-05T10:00:00Z", dt.datetime(2026, 3, 5, 12))])
    fail_on_invalid_times(ok)
    bad = _landed(spark, [_row(2, "2026-03-05 10:00:00", dt.datetime(2026, 3, 5, 12))])
    with pytest.raises(ValueError, match="timestamp"):
        fail_on_invalid_times(bad)


def test_silver_compaction_keeps_rows_and_reduces_files(spark, tmp_path):
    lk = Lake(spark, str(tmp_path / "lake")).create()
    for k in range(3):
        rows = [_row(10 * k + i, "2026-03-05T10:00:00Z", dt.datetime(2026, 3, 5, 12)) for i in range(4)]
        merge_into_silver(lk, _landed(spark, rows))
    before = sorted(map(tuple, lk.silver().collect()), key=repr)

    def files():
        return lk.silver().select(F.input_file_name()).distinct().count()

    many = files()
    lk.compact([dt.date(2026, 3, 5)])
    assert sorted(map(tuple, lk.silver().collect()), key=repr) == before
    assert files() < many


def test_a_repeated_load_replaces_its_own_rejects_only(spark, tmp_path):
    lk = Lake(spark, str(tmp_path / "lake")).create()
    received = dt.datetime(2026, 3, 5, 12)
    for load_id, number in (("monday", 1), ("tuesday", 2), ("monday", 1)):
        refresh(spark, _landed(spark, [_row(number, "not a time", received)]), lk, None, load_id=load_id)
    rejects = spark.read.parquet(lk.path("rejects")).collect()
    assert sorted((r.load_id, r.event_id) for r in rejects) == [("monday", "EVT-1"), ("tuesday", "EVT-2")]


def test_gold_of_one_day(spark, tmp_path):
    lk = Lake(spark, str(tmp_path / "lake")).create()
    rows = [_row(i, f"2026-03-0{1 + i % 2}T10:00:00Z", dt.datetime(2026, 3, 5, 12)) for i in range(5)]
    refresh(spark, _landed(spark, rows), lk, None)
    day = lk.gold_of_day(dt.date(2026, 3, 2))
    assert [(r.supplier, r.total_orders, r.total_qty) for r in day["gold_orders_created"].collect()] == [("Acme", 2, 4)]
    assert day["gold_orders_delayed"].count() == 0
