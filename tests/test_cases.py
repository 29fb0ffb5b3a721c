"""Small built inputs: the cleaning and aggregation cases, and edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainlake.functions.delays import delay_days, mean_half_away
from chainlake.functions.timestamps import parse_iso_instant, utc_date
from chainlake.operators import gold, serving, silver

MIN = "event_id string, event_type string, timestamp string"
CREATED = MIN + ", supplier string, qty bigint"
DELAYED = MIN + ", supplier string, old_delivery string, new_delivery string"
ALERTS = MIN + ", sku string, threshold bigint"


def at(day: str, hour: str) -> str:
    return f"2025-09-{day}T{hour}:00+00:00"


def utc(*args) -> dt.datetime:
    return dt.datetime(*args)


def test_silver_parses_time_and_keeps_ids_as_text(spark):
    df = spark.createDataFrame([("EVT-1", "order_created", "2025-09-17T20:18:02.761102+00:00")], MIN)
    row = silver.bronze_to_silver(df).collect()[0]
    assert row.timestamp == utc(2025, 9, 17, 20, 18, 2, 761102)
    assert row.event_id == "EVT-1"
    assert row.date == dt.date(2025, 9, 17)


def test_silver_columns_are_the_input_plus_date(spark):
    df = spark.createDataFrame([("EVT-1", "order_created", at("17", "12:00"))], MIN)
    assert silver.bronze_to_silver(df).columns == ["event_id", "event_type", "timestamp", "date"]


def test_silver_drops_rows_missing_a_required_field(spark):
    df = spark.createDataFrame(
        [("EVT-1", "order_created", None), ("EVT-2", "order_created", at("17", "12:00")), (None, "x", at("17", "12:00"))],
        MIN,
    )
    assert [r.event_id for r in silver.bronze_to_silver(df).collect()] == ["EVT-2"]


def test_silver_removes_identical_rows(spark):
    row = ("EVT-1", "order_created", at("17", "12:00"))
    assert silver.bronze_to_silver(spark.createDataFrame([row, row], MIN)).count() == 1


def test_silver_requires_columns_and_names_the_missing_ones(spark):
    with pytest.raises(ValueError, match="event_id, event_type, timestamp"):
        silver.bronze_to_silver(spark.createDataFrame([("bar",)], "foo string"))


def test_silver_keeps_every_event_type(spark):
    rows = [
        ("EVT-1", "order_created", at("17", "10:00")),
        ("EVT-2", "inventory_low", at("17", "11:00")),
        ("EVT-3", "order_delayed", at("17", "12:00")),
    ]
    assert silver.bronze_to_silver(spark.createDataFrame(rows, MIN)).count() == 3


def test_one_instant_in_three_spellings_is_one_record(spark):
    rows = [("EVT-1", "t", s) for s in ("2025-09-17T12:00:00Z", "2025-09-17T12:00:00+00:00", "2025-09-17T12:00:00+0000")]
    assert silver.bronze_to_silver(spark.createDataFrame(rows, MIN)).count() == 1


def test_same_id_with_other_fields_is_two_records_but_one_first_per_key(spark):
    rows = [
        ("EVT-1", "order_created", at("17", "12:00"), "A", 5, dt.datetime(2025, 9, 17, 12, 1)),
        ("EVT-1", "order_created", at("17", "12:00"), "A", 7, dt.datetime(2025, 9, 17, 12, 0)),
    ]
    df = spark.createDataFrame(rows, CREATED + ", received_at timestamp")
    assert silver.bronze_to_silver(df).count() == 2
    first = silver.dedup_first_per_key(df).collect()
    assert len(first) == 1 and first[0].qty == 7


def test_offsets_move_the_utc_date(spark):
    df = spark.createDataFrame([("2025-09-17T22:30:00-03:00",)], "s string")
    row = df.select(parse_iso_instant("s").alias("t")).select("t", utc_date("t").alias("d")).collect()[0]
    assert row.t == utc(2025, 9, 18, 1, 30)
    assert row.d == dt.date(2025, 9, 18)


def test_session_time_zone_does_not_change_parsing(spark):
    df = spark.createDataFrame([("2025-09-17T22:30:00-03:00",)], "s string")
    q = df.select(F.unix_micros(parse_iso_instant("s")).alias("u"), utc_date(parse_iso_instant("s")).alias("d"))
    before = q.collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = q.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


@pytest.mark.parametrize(
    "text",
    ["junk", "2025-09-17T12:00:00", "2025-02-30T12:00:00+00:00", "2025-09-17 12:00:00+00:00", " 2025-09-17T12:00:00Z",
     "2025-09-17t12:00:00Z", "2025-09-17T24:00:00Z", "", "N/A", "17/09/2025 12:00"],
)
def test_invalid_times_parse_to_null_and_keep_the_row(spark, text):
    df = spark.createDataFrame([("EVT-1", "order_created", text)], MIN)
    rows = silver.bronze_to_silver(df).collect()
    assert len(rows) == 1 and rows[0].timestamp is None and rows[0].date is None
    assert silver.quarantine(df).collect()[0].reason == "bad_timestamp"


def test_fraction_digits_are_cut_to_microseconds(spark):
    df = spark.createDataFrame([("2025-09-17T12:00:00.123456789Z",), ("2025-09-17T12:00:00.1+00:00",)], "s string")
    got = [r.t for r in df.select(parse_iso_instant("s").alias("t")).collect()]
    assert got == [utc(2025, 9, 17, 12, 0, 0, 123456), utc(2025, 9, 17, 12, 0, 0, 100000)]


def _created(spark, rows):
    return silver.bronze_to_silver(spark.createDataFrame(rows, CREATED))


def test_created_orders_count_and_sum(spark):
    rows = [("c1", "order_created", at("03", "00:00"), "Northmill", 4),
            ("c2", "order_created", at("03", "23:59"), "Northmill", 9),
            ("c3", "order_created", at("04", "00:00"), "Northmill", 1),
            ("c4", "order_created", at("03", "08:15"), "Quarry & Sons", 31)]
    got = {(r.supplier, r.date.day): (r.total_orders, r.total_qty) for r in gold.orders_created(_created(spark, rows)).collect()}
    assert got == {("Northmill", 3): (2, 13), ("Northmill", 4): (1, 1), ("Quarry & Sons", 3): (1, 31)}


def test_all_null_quantities_sum_to_zero(spark):
    rows = [("EVT-1", "order_created", at("17", "10:00"), "A", None),
            ("EVT-2", "order_created", at("17", "11:00"), "A", None)]
    r = gold.orders_created(_created(spark, rows)).collect()[0]
    assert (r.total_orders, r.total_qty) == (2, 0)


def test_event_type_is_matched_exactly(spark):
    rows = [("EVT-1", "ORDER_CREATED", at("17", "10:00"), "A", 1), ("EVT-2", " order_created", at("17", "10:00"), "A", 1)]
    assert gold.orders_created(_created(spark, rows)).count() == 0


def test_null_supplier_is_its_own_group(spark):
    rows = [("EVT-1", "order_created", at("17", "10:00"), None, 1), ("EVT-2", "order_created", at("17", "10:00"), "A", 1)]
    assert gold.orders_created(_created(spark, rows)).count() == 2


def test_delays_average_whole_days_over_all_dates(spark):
    rows = [
        ("d1", "order_delayed", at("02", "07:30"), "Harbour Tools", at("05", "09:00"), at("12", "09:00")),
        ("d2", "order_delayed", at("09", "16:45"), "Harbour Tools", at("11", "18:00"), at("12", "20:00")),
        ("d3", "order_delayed", at("09", "17:00"), "Harbour Tools", at("14", "06:00"), at("15", "05:00")),
        ("d4", "order_delayed", at("21", "12:10"), "Harbour Tools", at("22", "00:00"), at("30", "00:00")),
    ]
    r = gold.orders_delayed(silver.bronze_to_silver(spark.createDataFrame(rows, DELAYED))).collect()
    assert len(r) == 1 and (r[0].delayed_orders, r[0].avg_delay_days) == (4, 4.0)


@pytest.mark.parametrize("hours,days", [(2, 0), (47, 1), (72, 3), (-12, 0), (-36, -1)])
def test_delay_is_truncated_toward_zero(spark, hours, days):
    old = dt.datetime(2025, 9, 20, 10, tzinfo=dt.timezone.utc)
    new = old + dt.timedelta(hours=hours)
    df = spark.createDataFrame([(old.isoformat(), new.isoformat())], "o string, n string")
    df = df.select(parse_iso_instant("o").alias("o"), parse_iso_instant("n").alias("n"))
    assert df.select(delay_days("o", "n").alias("d")).collect()[0].d == days


def test_delays_with_microseconds_are_computed(spark):
    rows = [("EVT-1", "order_delayed", at("17", "10:00"), "B", "2025-09-20T10:00:00.5+00:00", "2025-09-22T10:00:00.25+00:00")]
    r = gold.delayed_rows(silver.bronze_to_silver(spark.createDataFrame(rows, DELAYED))).collect()[0]
    assert r.delay_days == 1


def test_missing_delivery_counts_but_is_not_averaged(spark):
    rows = [
        ("EVT-1", "order_delayed", at("17", "10:00"), "B", at("20", "10:00"), None),
        ("EVT-2", "order_delayed", at("17", "11:00"), "B", at("20", "10:00"), "bad"),
    ]
    r = gold.orders_delayed(silver.bronze_to_silver(spark.createDataFrame(rows, DELAYED))).collect()[0]
    assert r.delayed_orders == 2 and r.avg_delay_days is None


def test_inventory_counts_and_minimum(spark):
    rows = [("a1", "inventory_low", at("06", "05:00"), "hinge-40", 18), ("a2", "inventory_low", at("07", "05:00"), "hinge-40", None),
            ("a3", "inventory_low", at("08", "05:00"), "hinge-40", 12), ("a4", "inventory_low", at("06", "05:00"), "latch", 40)]
    got = {r.sku: (r.low_stock_alerts, r.min_threshold) for r in
           gold.inventory_alerts(silver.bronze_to_silver(spark.createDataFrame(rows, ALERTS))).collect()}
    assert got == {"hinge-40": (3, 12), "latch": (1, 40)}


def test_metrics_whose_columns_are_absent_are_skipped(spark):
    s_created = _created(spark, [("EVT-1", "order_created", at("17", "10:00"), "A", 1)])
    assert list(gold.silver_to_gold(s_created)) == ["gold_orders_created"]
    mixed = spark.createDataFrame(
        [("EVT-1", "order_created", at("17", "10:00"), "A", None, 100, None, None, None),
         ("EVT-2", "order_delayed", at("17", "12:00"), "B", None, None, at("20", "10:00"), at("23", "10:00"), None),
         ("EVT-3", "inventory_low", at("17", "15:00"), None, "latch", None, None, None, 25)],
        MIN + ", supplier string, sku string, qty bigint, old_delivery string, new_delivery string, threshold bigint",
    )
    tables = gold.silver_to_gold(silver.bronze_to_silver(mixed))
    assert sorted(tables) == ["gold_inventory_alerts", "gold_orders_created", "gold_orders_delayed"]
    assert all(t.count() == 1 for t in tables.values())


@pytest.mark.parametrize(
    "total,count,expected",
    [(40001, 20000, "2.0001"), (-40001, 20000, "-2.0001"), (5, 3, "1.6667"), (1, 32, "0.0313"), (0, 5, "0.0000")],
)
def test_stored_mean_rounds_halves_away_from_zero(spark, total, count, expected):
    df = spark.createDataFrame([(total, count)], "t bigint, c bigint")
    assert str(df.select(mean_half_away("t", "c").alias("m")).collect()[0].m) == expected


def test_daily_means_are_averaged_unweighted(spark):
    facts = spark.createDataFrame(
        [(1, dt.date(2026, 3, 1), 7, 1, 10.0), (2, dt.date(2026, 3, 2), 7, 9, 2.0)],
        "id bigint, day date, supplier_id bigint, delayed_orders bigint, avg_delay_days double",
    )
    dim = spark.createDataFrame([(7, "A")], "id bigint, name string")
    r = serving.v_delays_top_suppliers(facts, dim).collect()[0]
    assert (r.delayed_events, r.avg_delay_days) == (10, 6.0)


def test_day_filters_are_inclusive_and_empty_name_means_all(spark):
    facts = spark.createDataFrame(
        [(i, dt.date(2026, 3, d), 7, 1, 1) for i, d in enumerate([1, 2, 3])],
        "id bigint, day date, supplier_id bigint, total_orders bigint, total_qty bigint",
    )
    dim = spark.createDataFrame([(7, "A")], "id bigint, name string")
    one = serving.get_orders_created(facts, dim, supplier="", start=dt.date(2026, 3, 2), end=dt.date(2026, 3, 2))
    assert [r.day for r in one.collect()] == [dt.date(2026, 3, 2)]
    assert serving.get_orders_created(facts, dim, supplier="a").count() == 0
    assert serving.get_orders_created(facts, dim, start=dt.date(2026, 3, 3), end=dt.date(2026, 3, 1)).count() == 0
    assert [r.day for r in serving.get_orders_created(facts, dim, supplier="A").collect()] == [
        dt.date(2026, 3, 3), dt.date(2026, 3, 2), dt.date(2026, 3, 1)]


def test_delay_and_alert_lists_by_name_and_day(spark):
    day = [dt.date(2026, 4, d) for d in range(1, 4)]
    delays = spark.createDataFrame(
        [(1, day[0], 7, 3, 1.5), (2, day[1], 7, 1, 0.25), (3, day[1], 8, 2, 4.0), (4, day[2], 9, 5, 2.0)],
        "id bigint, day date, supplier_id bigint, delayed_orders bigint, avg_delay_days double",
    )
    suppliers = spark.createDataFrame([(7, "Northmill"), (8, "Quarry"), (9, "Northmill")], "id bigint, name string")
    by_name = serving.get_orders_delayed(delays, suppliers, supplier="Northmill", start=day[1]).collect()
    assert [tuple(r) for r in by_name] == [(4, day[2], 9, 5, 2.0), (2, day[1], 7, 1, 0.25)]
    by_id = serving.get_orders_delayed(delays, suppliers, supplier_id=7).collect()
    assert [r.id for r in by_id] == [4, 2, 1]  # the name of id 7 has another id too
    assert [r.id for r in serving.get_orders_delayed(delays, suppliers, end=day[0]).collect()] == [1]
    alerts = spark.createDataFrame(
        [(1, day[0], 1, 3, 15), (2, day[2], 1, 1, 20), (3, day[1], 2, 2, 5)],
        "id bigint, day date, sku_id bigint, low_stock_alerts bigint, min_threshold bigint",
    )
    skus = spark.createDataFrame([(1, "latch"), (2, "LATCH")], "id bigint, sku_code string")
    got = serving.get_inventory_alerts(alerts, skus, sku="latch").collect()
    assert [tuple(r) for r in got] == [(2, day[2], 1, 1, 20), (1, day[0], 1, 3, 15)]
    assert serving.get_inventory_alerts(alerts, skus, sku="bolt").count() == 0


def test_numeric_ids_and_types_become_text(spark):
    df = spark.createDataFrame([(41, 2, at("17", "12:00"))], "event_id bigint, event_type int, timestamp string")
    row = silver.bronze_to_silver(df).collect()[0]
    assert (row.event_id, row.event_type) == ("41", "2")


def test_kpis_of_empty_gold(spark):
    empty_created = spark.createDataFrame([], "supplier string, date date, total_orders bigint, total_qty bigint")
    assert tuple(serving.kpi_order_totals(empty_created).collect()[0]) == (0, 0)
    assert serving.kpi_avg_orders_per_supplier(empty_created).collect()[0][0] is None
    empty_delayed = spark.createDataFrame([], "supplier string, delayed_orders bigint, avg_delay_days double")
    assert tuple(serving.kpi_delays(empty_delayed).collect()[0]) == (0, None)


def test_whole_second_option_rejects_fractions(spark):
    rows = [("EVT-1", "order_delayed", "2025-09-17T10:00:00Z", "B", "2025-09-20T10:00:00.5+00:00", "2025-09-22T10:00:00Z"),
            ("EVT-2", "order_delayed", "2025-09-17T10:00:00Z", "B", "2025-09-20T10:00:00+00:00", "2025-09-22T10:00:00Z")]
    s = silver.bronze_to_silver(spark.createDataFrame(rows, DELAYED))
    got = {r.event_id: r.delay_days for r in gold.delayed_rows(s, whole_seconds=True).collect()}
    assert got == {"EVT-1": None, "EVT-2": 2}
