"""Loading extracts, all-or-nothing batches and repaired days, on totals and events made up for the tests."""

import datetime as dt

import pytest

from chainlake.operators import silver
from chainlake.plans.extracts import load_extract
from chainlake.plans.warehouse import SCHEMAS, Warehouse, named_facts, repair_days
from chainlake.sources import lake
from tests.test_promises_and_audit import DDL, event

DAY, SNAPSHOT = dt.date(2026, 4, 1), dt.date(2026, 6, 30)
CREATED = "supplier string, date string, total_orders bigint, total_qty bigint"
DELAYS = "supplier string, date string, delayed_orders bigint, avg_delay_days double"
ALERTS = "sku string, date string, low_stock_alerts bigint, min_threshold bigint"


def content(wh):
    return {name: sorted(map(repr, wh.read(name).collect())) for name in SCHEMAS}


def facts(wh):
    return {(r.table_name.split("_")[1], str(r.day), r.member): (r.events, float(r.measure)) for r in named_facts(wh).collect()}


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh")).create()


def extract(spark, created=(), delays=(), alerts=()):
    return [spark.createDataFrame(list(rows), ddl) for rows, ddl in ((created, CREATED), (delays, DELAYS), (alerts, ALERTS))]


def test_undated_totals_become_a_snapshot_unless_dated_ones_have_its_key(spark, wh):
    created = [("A", "2026-04-01", 2, None), ("A", None, 9, 9), (None, "2026-04-01", 9, 9)]
    delays = [("A", None, 1, 2.00005), ("B", None, 3, -2.00005), ("B", "2026-06-30", 4, 1.0), ("B", "2026-04-01", 5, None)]
    load_extract(wh, *extract(spark, created, delays, [("S", None, 1, None)]), SNAPSHOT)
    expected = {
        ("created", "2026-04-01", "A"): (2, 0), ("delayed", "2026-06-30", "A"): (1, 2.0001), ("delayed", "2026-06-30", "B"): (4, 1),
        ("delayed", "2026-04-01", "B"): (5, 0), ("alerts", "2026-06-30", "S"): (1, 0),
    }
    assert facts(wh) == expected
    before = content(wh)
    load_extract(wh, *extract(spark, delays=[("B", None, 7, -2.00005)]), dt.date(2026, 7, 1))
    assert facts(wh) == expected | {("delayed", "2026-07-01", "B"): (7, -2.0001)}
    assert set(before["orders_delayed_daily"]) < set(content(wh)["orders_delayed_daily"])


def test_text_that_names_no_date_leaves_all_tables_unchanged(spark, wh):
    load_extract(wh, *extract(spark, [("A", "2026-04-01", 2, 3)]), SNAPSHOT)
    before = content(wh)
    for date in ("2026-02-30", "", "1.4.2026", "2026-4-1", " 2026-04-01"):
        with pytest.raises(ValueError, match="no date"):
            load_extract(wh, *extract(spark, [("New", "2026-04-01", 2, 3)], alerts=[("S", date, 1, 1)]), SNAPSHOT)
    with pytest.raises(ValueError, match="twice"):
        load_extract(wh, *extract(spark, [("New", "2026-04-01", 2, 3)], alerts=[("S", None, 1, 1), ("S", None, 2, 1)]), SNAPSHOT)
    assert content(wh) == before


@pytest.mark.parametrize("step", [0, 3, 4, 6])
def test_a_batch_that_dies_at_any_step_changes_all_facts_or_none(spark, wh, monkeypatch, step):
    first = extract(spark, [("A", "2026-04-01", 1, 1)], [("A", "2026-04-01", 1, 1.0)], [("S", "2026-04-01", 1, 1)])
    second = extract(spark, [("A", "2026-04-01", 2, 2)], [("A", "2026-04-01", 2, 2.0)], [("S", "2026-04-01", 2, 2)])
    load_extract(wh, *first, SNAPSHOT)
    old, writes = facts(wh), []

    def counted(write):
        def call(df, path, *args, **kwargs):
            if "staging" in path or "wh/" in path and "registry" not in path:
                writes.append(path)
                if len(writes) > step:
                    raise RuntimeError("lost")
            return write(df, path, *args, **kwargs)

        return call

    with monkeypatch.context() as patch:
        for name in ("replace_table", "replace_partitions"):
            patch.setattr(lake, name, counted(getattr(lake, name)))
        with pytest.raises(RuntimeError, match="lost"):
            load_extract(wh, *second, SNAPSHOT)
    wh.finish_swap()
    new = {key: (2, 2.0) for key in old}
    assert facts(wh) == (new if step > 3 else old)


def test_repaired_days_hold_what_events_support_and_history_stays(spark, wh):
    stale = extract(spark, [("A", "2026-04-01", 9, 9), ("Gone", "2026-04-01", 9, 9), ("Old", "2026-03-01", 1, 1)], [("A", "2026-04-01", 9, 9.0)], [("S", "2026-04-03", 5, 5)])
    load_extract(wh, *stale, SNAPSHOT)
    ids = {(r.day, r.supplier_id): (r.id, r.created_at) for r in wh.read("orders_created_daily").collect()}
    rows = [event("order_created", "2026-04-01T00:00:00Z", "A"), event("inventory_low", "2026-04-02T00:00:00Z", sku="New", threshold=4), event("other", "2026-04-03T00:00:00Z")]
    psilver = silver.pipeline_silver(spark.createDataFrame(rows, DDL))
    days = repair_days(wh, psilver, dt.date(2026, 3, 1), dt.date(2026, 4, 3))
    assert days == [DAY, dt.date(2026, 4, 2), dt.date(2026, 4, 3)]
    expected = {("created", "2026-04-01", "A"): (1, 1), ("created", "2026-03-01", "Old"): (1, 1), ("alerts", "2026-04-02", "New"): (1, 4)}
    assert facts(wh) == expected
    assert all(ids[r.day, r.supplier_id] == (r.id, r.created_at) for r in wh.read("orders_created_daily").collect())
    before = content(wh)
    repair_days(wh, psilver, dt.date(2026, 3, 1), dt.date(2026, 4, 3))
    assert content(wh) == before
