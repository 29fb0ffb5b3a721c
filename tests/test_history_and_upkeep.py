"""Revision history, spellings, recovered rejects and compaction, on rows made up for the tests."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainlake.operators import gold, silver
from chainlake.operators.warehouse import member_spellings
from chainlake.plans import compaction
from chainlake.plans.refresh import Lake, recover_rejects, refresh
from chainlake.plans.warehouse import Warehouse
from tests.test_promises_and_audit import DDL, event


def test_each_state_equals_gold_of_what_had_landed_by_then(spark, events):
    landed = spark.createDataFrame(events, DDL).cache()
    records = silver.first_landings(landed).cache()
    history = [r.asDict() for r in gold.revision_history(records).collect()]
    shapes = {
        "orders_created": (gold.orders_created, "supplier", "total_orders", "total_qty"),
        "orders_delayed": (gold.orders_delayed_daily, "supplier", "delayed_orders", "avg_delay_days"),
        "inventory_alerts": (gold.inventory_alerts_daily, "sku", "low_stock_alerts", "min_threshold"),
    }
    for day in sorted({r["known_on"] for r in history}):
        for metric, (build, member, n, measure) in shapes.items():
            then = {(r[member], r["date"]): (r[n], r[measure]) for r in build(records.where(F.col("landed_on") <= day)).collect()}
            states = [r for r in history if r["metric"] == metric and r["known_on"] <= day and (r["superseded_on"] is None or r["superseded_on"] > day)]
            assert {(r["member"], r["date"]): (r["events"], r[measure]) for r in states} == then and len(states) == len(then)


def test_spellings_that_differ_in_case_or_outer_space(spark):
    registry = spark.createDataFrame([(5, "Óleo"), (2, "ÓLEO "), (3, "Norte"), (4, " ")], "id bigint, name string")
    used = ["óleo"] * 3 + ["x y"] + [" X Y"] * 2 + ["Oleo", "Norte", None, "", "zz", "ZZ"]
    found = member_spellings(registry, "name", spark.createDataFrame([(u,) for u in used], "supplier string"), "supplier", "supplier")
    assert {r.spelling: (r.kept, r.registered_id, r.records) for r in found.collect()} == {
        "Óleo": ("ÓLEO ", 5, 0), "ÓLEO ": ("ÓLEO ", 2, 0), "óleo": ("ÓLEO ", None, 3),
        "x y": (" X Y", None, 1), " X Y": (" X Y", None, 2), "zz": ("ZZ", None, 1), "ZZ": ("ZZ", None, 1),
    }


def test_recovered_rejects_enter_every_layer_once(spark, tmp_path):
    lk, wh = Lake(spark, str(tmp_path / "lake")).create(), Warehouse(spark, str(tmp_path / "wh")).create()
    rows = [event("order_created", "2026-04-01T00:00:00Z", "A"), event("order_created", "2026-04-01T05:00:00", "A"), event("order_created", "2026-04-01T05:00:00", "A", landed=2)]
    known = ("same", "order_created", "2026-04-02T00:00:00{}", "A", None, 1, None, None, None, None, None, dt.datetime(2026, 4, 2))
    rows += [tuple(v.format(z) if isinstance(v, str) else v for v in known) for z in ("", "Z")]
    rows += [event("order_created", t, "A") for t in ("soon", "2026-02-30T00:00:00", None)]
    refresh(spark, spark.createDataFrame(rows, DDL), lk, wh, load_id="one")
    assert lk.silver().count() == 2
    added = recover_rejects(lk, wh).collect()
    assert [(r.timestamp, r.date) for r in added] == [(dt.datetime(2026, 4, 1, 5), dt.date(2026, 4, 1))]
    assert {r.day.day: r.total_orders for r in wh.read("orders_created_daily").collect()} == {1: 2, 2: 1}
    assert collections.Counter(r.timestamp for r in spark.read.parquet(lk.path("rejects")).collect()) == {"soon": 1, "2026-02-30T00:00:00": 1, None: 1}
    assert recover_rejects(lk, wh).count() == 0 and lk.silver().count() == 3


def test_compaction_keeps_every_row_and_can_be_interrupted(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "bronze")
    days = {"2026-04-01": 6, "2026-04-02": 1, "2026-04-03": 3}
    for day, files in days.items():
        for i in range(files):
            spark.range(40).selectExpr("id % 9 AS id", "CASE WHEN id > 3 THEN 'ü' END AS text", f"DATE'{day}' AS ingest_date").coalesce(1).write.mode("append").partitionBy("ingest_date").parquet(path)
    rows = lambda: collections.Counter(map(tuple, spark.read.parquet(path).collect()))
    before = rows()
    with monkeypatch.context() as patch:
        patch.setattr(compaction, "_swap_in", lambda *args: (_ for _ in ()).throw(RuntimeError("lost")))
        with pytest.raises(RuntimeError, match="lost"):
            compaction.compact_days(spark, path, 100)
    found = {str(r.ingest_date): (r.rows, r.files_after) for r in compaction.compact_days(spark, path, 100).collect()}
    assert rows() == before
    assert found["2026-04-02"] == (40, 1) and found["2026-04-01"][0] == 240 and found["2026-04-01"][1] <= 3 and found["2026-04-03"][1] <= 2
    files = sorted(spark.read.parquet(path).inputFiles())
    again = {str(r.ingest_date): (r.files_before, r.files_after) for r in compaction.compact_days(spark, path, 100).collect()}
    assert all(a == b for a, b in again.values()) and sorted(spark.read.parquet(path).inputFiles()) == files
