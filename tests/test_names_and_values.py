"""Views of facts whose dimension repeats a name, and messages that hold more or less than one JSON object.

All rows are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from chainlake.operators import serving
from chainlake.sources.messages import event_fields, is_object, reject_reason, with_json


def test_views_group_by_name_with_exact_means(spark):
    suppliers = spark.createDataFrame([(1, "Nordwind"), (2, "Nordwind"), (3, "Alba")], "id long, name string")
    days = [dt.date(2026, 1, d) for d in (5, 6, 7)]
    rows = [(days[0], 1, 2, Decimal("1.0001")), (days[1], 2, 3, Decimal("2.0000")), (days[2], 2, 1, Decimal("2.0000")), (days[0], 3, 4, Decimal("1.5000"))]
    facts = spark.createDataFrame(rows, "day date, supplier_id long, delayed_orders int, avg_delay_days decimal(10,4)")
    view = {r["supplier"]: r for r in serving.v_delays_top_suppliers(facts, suppliers).collect()}
    assert len(view) == 2 and view["Nordwind"]["delayed_events"] == 6
    assert abs(view["Nordwind"]["avg_delay_days"] - 5.0001 / 3) < 1e-12
    assert abs(serving.delays_summary(facts).first()["avg_delay_days"] - 6.5001 / 4) < 1e-12
    assert serving.supplier_delay_trend(facts, suppliers).count() == 2
    created = facts.select("day", "supplier_id", F.lit(1).alias("total_orders"), F.lit(2).alias("total_qty"))
    assert [tuple(r) for r in serving.orders_by_supplier(created, suppliers).collect()] == [("Nordwind", 3, 6), ("Alba", 1, 2)]
    skus = suppliers.withColumnRenamed("name", "sku_code")
    alerts = created.select(F.lit(days[0]).alias("day"), F.col("supplier_id").alias("sku_id"), F.lit(1).alias("low_stock_alerts"), F.lit(9).alias("min_threshold"))
    assert serving.inventory_by_sku(alerts, skus).count() == 2
    assert serving.v_inventory_risk(alerts, skus).count() == 2


def test_a_value_is_exactly_one_object(spark):
    values = {
        '{"event_id":"a"}{"event_id":"b"}': None,
        '{"event_id":"a"} trailing': None,
        '{"event_id":"a"}]': None,
        '{"event_id":"a"}}': None,
        '{"event_id":"a"},{"event_id":"b"}': None,
        '{"event_id":"a","qty":NaN}': None,
        ' {"event_id":"a","qty":12.0} ': 12,
        '{"event_id":"b","qty":1e2}': 100,
        '{"event_id":"c","qty":1e-20,"source":{"x":1,"x":2}}': "null",
        '{"event_id":"d","qty":12.0000000000000000001}': "null",
    }
    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = with_json(df, "value").select("value", is_object().alias("ok"), reject_reason("value").alias("reason"), *event_fields()).collect()
    for r in rows:
        expected = values[r["value"]]
        assert r["ok"] == (expected is not None), r["value"]
        assert r["reason"] == (None if r["ok"] else "bad_json"), r["value"]
        assert r["qty"] == (None if expected == "null" else expected), r["value"]
