"""Every job with expected SQL returns the same rows as DuckDB over the same tables."""

import pytest

from chainlake.plans import events, warehouse
from tests.frames import data_dir, diff, rows_of_duckdb, rows_of_spark

JOBS = [
    (events, "parse_event_timestamps"),
    (events, "validate_event_timestamps"),
    (events, "quarantine_bad_events"),
    (events, "bronze_to_silver"),
    (events, "dedup_events"),
    (events, "dedup_first_per_key"),
    (events, "late_event_touched_days"),
    (events, "order_delay_days"),
    (events, "gold_orders_created"),
    (events, "gold_orders_delayed"),
    (events, "gold_inventory_alerts"),
    (events, "gold_orders_delayed_daily"),
    (events, "gold_inventory_alerts_daily"),
    (events, "silver_to_gold"),
    (events, "kpi_order_totals"),
    (events, "kpi_avg_orders_per_supplier"),
    (events, "kpi_delays"),
    (events, "kpi_inventory"),
    (events, "orders_series"),
    (events, "delays_by_supplier"),
    (events, "alerts_by_sku"),
    (events, "supplier_daily_overview"),
    (events, "daily_dashboard_kpis"),
    (events, "sku_alert_streaks"),
    (events, "arrival_lateness_by_day"),
    (warehouse, "orders_summary"),
    (warehouse, "orders_daily_evolution"),
    (warehouse, "orders_by_supplier"),
    (warehouse, "delays_summary"),
    (warehouse, "v_orders_created_daily"),
    (warehouse, "v_delays_top_suppliers"),
    (warehouse, "top_delayed_suppliers"),
    (warehouse, "v_inventory_risk"),
    (warehouse, "inventory_by_sku"),
    (warehouse, "supplier_delay_trend"),
    (warehouse, "list_suppliers"),
    (warehouse, "list_skus"),
    (warehouse, "check_integrity"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_expected_sql(spark, module, name, scale):
    root = data_dir(scale)
    df = getattr(module, name)(spark, root)
    cols, expected = rows_of_duckdb(getattr(module, name.upper() + "_SQL"), root)
    assert df.columns == cols
    report = diff(rows_of_spark(df), expected)
    assert not report, report


ORDERED = [
    (events, "orders_series"),
    (events, "delays_by_supplier"),
    (warehouse, "orders_daily_evolution"),
    (warehouse, "orders_by_supplier"),
    (warehouse, "v_orders_created_daily"),
    (warehouse, "top_delayed_suppliers"),
    (warehouse, "inventory_by_sku"),
    (warehouse, "supplier_delay_trend"),
]


@pytest.mark.parametrize("module,name", ORDERED, ids=[n for _, n in ORDERED])
def test_ordered_jobs_keep_the_expected_order(spark, module, name):
    root = data_dir("sf0.01")
    got = rows_of_spark(getattr(module, name)(spark, root))
    _, expected = rows_of_duckdb(getattr(module, name.upper() + "_SQL"), root)
    assert got == expected
