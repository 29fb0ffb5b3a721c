"""Warehouse loads: dimension upserts, key-based merges, replay and integrity."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from chainlake.operators import gold, silver
from chainlake.operators.warehouse import ORDERS_CREATED_DAILY, integrity_report
from chainlake.plans.warehouse import SCHEMAS, Warehouse, publish, store_gold



def load_time(day: int):
    return F.lit(dt.datetime(2026, 6, day)).cast("timestamp")


DAY = dt.date(2026, 3, 5)


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh")).create()


def _load(spark, rows):
    return spark.createDataFrame(rows, "day date, supplier_id bigint, total_orders bigint, total_qty bigint")


def _facts(wh):
    return {(r.day, r.supplier_id): r for r in wh.read("orders_created_daily").collect()}


def test_second_load_replaces_measures_and_keeps_ids(spark, wh):
    wh.merge(ORDERS_CREATED_DAILY, _load(spark, [(DAY, 1, 5, 50), (DAY, 2, 1, 10)]), load_time(1))
    first = _facts(wh)
    inserted, updated = wh.merge(ORDERS_CREATED_DAILY, _load(spark, [(DAY, 1, 3, 30)]), load_time(2))
    after = _facts(wh)
    assert (inserted, updated) == (0, 1)
    a, b = after[(DAY, 1)], after[(DAY, 2)]
    assert (a.total_orders, a.total_qty) == (3, 30)
    assert a.id == first[(DAY, 1)].id and a.created_at == first[(DAY, 1)].created_at
    assert b == first[(DAY, 2)]


def test_new_keys_get_unique_ids_above_existing(spark, wh):
    wh.merge(ORDERS_CREATED_DAILY, _load(spark, [(DAY, i, 1, 1) for i in range(1, 50)]), load_time(1))
    ids = [r.id for r in _facts(wh).values()]
    assert len(set(ids)) == 49 and min(ids) > 0
    top = max(ids)
    wh.merge(ORDERS_CREATED_DAILY, _load(spark, [(DAY + dt.timedelta(days=1), i, 1, 1) for i in range(1, 20)]), load_time(2))
    new = [r.id for r in _facts(wh).values() if r.day != DAY]
    assert len(set(new)) == 19 and min(new) > top


def test_untouched_days_are_not_rewritten(spark, wh):
    other = dt.date(2026, 3, 9)
    wh.merge(ORDERS_CREATED_DAILY, _load(spark, [(DAY, 1, 5, 50), (other, 1, 2, 20)]), load_time(1))
    files_before = set(spark.read.parquet(wh.path("orders_created_daily")).where(F.col("day") == other)
                       .select(F.input_file_name()).distinct().collect())
    wh.merge(ORDERS_CREATED_DAILY, _load(spark, [(DAY, 1, 7, 70)]), load_time(2))
    files_after = set(spark.read.parquet(wh.path("orders_created_daily")).where(F.col("day") == other)
                      .select(F.input_file_name()).distinct().collect())
    assert files_before == files_after


def test_duplicate_keys_in_one_load_fail(spark, wh):
    with pytest.raises(Exception, match="duplicate key"):
        wh.merge(ORDERS_CREATED_DAILY, _load(spark, [(DAY, 1, 5, 50), (DAY, 1, 1, 10)]), load_time(1))


# Invented supplier events, made up for the test.
EVENTS = [
    ("EVT-1", "order_created", "2026-03-05T10:00:00Z", "Acme", None, 5, None, None, None, None, None),
    ("EVT-2", "order_created", "2026-03-05T11:00:00Z", "acme", None, 7, None, None, None, None, None),
    ("EVT-3", "order_delayed", "2026-03-05T12:00:00Z", "Beta", None, None, None, None,
     "2026-03-10T00:00:00Z", "2026-03-12T12:00:00Z", None),
    ("EVT-4", "order_delayed", "2026-03-05T13:00:00Z", None, None, None, None, None, None, None, None),
    ("EVT-5", "inventory_low", "2026-03-05T14:00:00Z", "Acme", "SKU000001", 3, None, None, None, None, 20),
    ("EVT-6", "inventory_low", "2026-03-05T15:00:00Z", "Acme", "sku000001 ", 3, None, None, None, None, None),
]
EVENT_DDL = ("event_id string, event_type string, timestamp string, supplier string, sku string, qty bigint, "
             "order_id string, expected_delivery string, old_delivery string, new_delivery string, threshold bigint")


def test_publish_loads_dimensions_then_facts_and_replays_cleanly(spark, wh, tmp_path):
    psilver = silver.pipeline_silver(spark.createDataFrame(EVENTS, EVENT_DDL))
    tables = store_gold(spark, gold.dated_gold(psilver), str(tmp_path / "gold"))
    report = {r.table_name: r for r in publish(wh, tables, load_time(1)).collect()}
    assert report["supplier_registry"].inserted == 3
    assert report["sku_registry"].inserted == 2
    assert report["orders_created_daily"].inserted == 2
    assert report["orders_delayed_daily"].inserted == 1
    assert report["inventory_alerts_daily"].inserted == 2
    delayed = wh.read("orders_delayed_daily").collect()[0]
    assert str(delayed.avg_delay_days) == "2.0000"
    alerts = sorted((r.min_threshold for r in wh.read("inventory_alerts_daily").collect()))
    assert alerts == [0, 20]
    snapshot = {n: sorted(map(tuple, wh.read(n).collect()), key=repr) for n in SCHEMAS}
    again = {r.table_name: r for r in publish(wh, tables, load_time(2)).collect()}
    assert all(r.inserted == 0 and r.rows_after == r.rows_before for r in again.values())
    assert snapshot == {n: sorted(map(tuple, wh.read(n).collect()), key=repr) for n in SCHEMAS}
    checks = integrity_report(wh.read("supplier_registry"), wh.read("sku_registry"),
                              {n: wh.read(n) for n in ("orders_created_daily", "orders_delayed_daily",
                                                       "inventory_alerts_daily")})
    assert checks.count() == 18 and checks.where("violations > 0").count() == 0


def test_integrity_counts_shared_values_and_orphans(spark):
    sup = spark.createDataFrame([(1, "A"), (1, "B"), (2, "B"), (3, None)], "id bigint, name string")
    sku = spark.createDataFrame([(1, "S")], "id bigint, sku_code string")
    fact_ddl = "id bigint, day date, {k} bigint, m1 bigint, m2 bigint, created_at timestamp"
    ts = dt.datetime(2026, 1, 1)
    created = spark.createDataFrame([(1, DAY, 1, 1, 1, ts), (1, DAY, 1, 1, 1, ts), (2, DAY, 9, 1, None, ts)],
                                    fact_ddl.format(k="supplier_id"))
    created = created.withColumnRenamed("m1", "total_orders").withColumnRenamed("m2", "total_qty")
    delayed = spark.createDataFrame([], fact_ddl.format(k="supplier_id"))
    alerts = spark.createDataFrame([(1, DAY, 2, 1, 1, ts)], fact_ddl.format(k="sku_id"))
    got = {(r.table_name, r.check_name): r.violations for r in integrity_report(
        sup, sku, {"orders_created_daily": created, "orders_delayed_daily": delayed,
                   "inventory_alerts_daily": alerts}).collect()}
    assert got[("supplier_registry", "duplicate_id")] == 2
    assert got[("supplier_registry", "duplicate_name")] == 2
    assert got[("supplier_registry", "null_value")] == 1
    assert got[("orders_created_daily", "duplicate_id")] == 2
    assert got[("orders_created_daily", "duplicate_key")] == 2
    assert got[("orders_created_daily", "null_value")] == 1
    assert got[("orders_created_daily", "missing_dimension")] == 1
    assert got[("inventory_alerts_daily", "missing_dimension")] == 1
    assert len(got) == 18


def test_delay_snapshot_replaces_only_that_day_and_those_suppliers(spark, wh):
    from chainlake.operators.warehouse import ORDERS_DELAYED_DAILY, SUPPLIERS
    from chainlake.plans.warehouse import publish_delay_snapshot_load

    snap, other = dt.date(2026, 3, 10), dt.date(2026, 3, 11)
    wh.upsert_dimension(SUPPLIERS, spark.createDataFrame([("Beta",), ("Gamma",)], "name string"))
    ids = {r.name: r.id for r in wh.read("supplier_registry").collect()}
    prior = spark.createDataFrame(
        [(snap, ids["Beta"], 1, 9.0), (snap, ids["Gamma"], 2, 4.0), (other, ids["Beta"], 5, 1.0)],
        "day date, supplier_id bigint, delayed_orders bigint, avg_delay_days double",
    ).withColumn("avg_delay_days", F.col("avg_delay_days").cast("decimal(10,4)"))
    wh.merge(ORDERS_DELAYED_DAILY, prior, load_time(1))
    before = {(r.day, r.supplier_id): r for r in wh.read("orders_delayed_daily").collect()}
    # Invented delayed orders for one supplier: delays of 1, 2 and 2 days.
    rows = [(f"EVT-{i}", "order_delayed", f"2026-03-0{1 + i}T10:00:00Z", "Beta", None, None, None, None,
             "2026-03-20T00:00:00Z", f"2026-03-2{d}T00:00:00Z", None) for i, d in enumerate([1, 2, 2])]
    psilver = silver.pipeline_silver(spark.createDataFrame(rows, EVENT_DDL))
    publish_delay_snapshot_load(wh, psilver, snap, load_time(2))
    after = {(r.day, r.supplier_id): r for r in wh.read("orders_delayed_daily").collect()}
    beta = after[(snap, ids["Beta"])]
    assert (beta.delayed_orders, str(beta.avg_delay_days)) == (3, "1.6667")
    assert beta.id == before[(snap, ids["Beta"])].id and beta.created_at == before[(snap, ids["Beta"])].created_at
    assert after[(snap, ids["Gamma"])] == before[(snap, ids["Gamma"])]
    assert after[(other, ids["Beta"])] == before[(other, ids["Beta"])]


def test_a_load_that_died_between_deleting_and_writing_days_loses_no_row(spark, wh, monkeypatch):
    import shutil

    from chainlake.sources import lake

    wh.merge(ORDERS_CREATED_DAILY, _load(spark, [(DAY, 1, 5, 50), (DAY, 2, 1, 10)]), load_time(1))
    before, write = _facts(wh), lake.replace_partitions

    def dies(df, path, *args, **kwargs):
        shutil.rmtree(f"{path}/day={DAY}")
        raise RuntimeError("executor lost")

    monkeypatch.setattr(lake, "replace_partitions", dies)
    with pytest.raises(RuntimeError, match="lost"):
        wh.merge(ORDERS_CREATED_DAILY, _load(spark, [(DAY, 1, 3, 30)]), load_time(2))
    monkeypatch.setattr(lake, "replace_partitions", write)
    assert not _facts(wh)
    assert wh.merge(ORDERS_CREATED_DAILY, _load(spark, [(DAY, 1, 3, 30)]), load_time(3)) == (0, 1)
    after = _facts(wh)
    assert after[(DAY, 2)] == before[(DAY, 2)]
    changed, first = after[(DAY, 1)], before[(DAY, 1)]
    assert (changed.total_orders, changed.id, changed.created_at) == (3, first.id, first.created_at)


def test_loads_take_text_days_and_leave_out_rows_without_a_day(spark):
    from chainlake.plans.warehouse import created_load

    created = spark.createDataFrame([("A", "2026-03-05", 1, 2), ("A", None, 3, 4)],
                                    "supplier string, date string, total_orders bigint, total_qty bigint")
    suppliers = spark.createDataFrame([(7, "A")], "id bigint, name string")
    assert [(r.day, r.supplier_id, r.total_qty) for r in created_load(created, suppliers).collect()] == [(DAY, 7, 2)]


def test_a_merge_reads_only_the_days_of_its_load(spark, wh):
    from chainlake.operators.warehouse import merge_fact

    other = DAY + dt.timedelta(days=1)
    wh.merge(ORDERS_CREATED_DAILY, _load(spark, [(DAY, 1, 5, 50), (other, 1, 5, 50)]), load_time(1))
    merged = merge_fact(wh.read("orders_created_daily"), _load(spark, [(DAY, 1, 5, 50)]), ORDERS_CREATED_DAILY, load_time(1), [DAY])
    plan = merged._jdf.queryExecution().executedPlan().toString()
    filters = re.findall(r"PartitionFilters: \[([^\]]*)\]", plan)
    assert len(filters) == 1 and re.search(rf"day#\d+ (=|IN) \(?{DAY}", filters[0]), filters
