"""Physical plans: filters reach the scan, no Python runs per row, partial aggregation."""

import contextlib
import io

import pytest

from chainlake.plans import events, messages, warehouse
from tests.frames import data_dir

JOBS = [
    (events, "gold_orders_created"),
    (events, "gold_orders_delayed_daily"),
    (events, "dedup_first_per_key"),
    (events, "daily_dashboard_kpis"),
    (events, "approx_delay_quantiles"),
    (messages, "decode_events"),
    (messages, "quarantine_bad_messages"),
    (warehouse, "v_orders_created_daily"),
    (warehouse, "check_integrity"),
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("extended")
    return out.getvalue()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_in_the_plan(spark, module, name):
    plan = _plan(getattr(module, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_event_type_filter_reaches_the_scan(spark):
    df = events.gold_orders_created(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "EqualTo(event_type,order_created)" in plan


def test_tables_are_read_a_fixed_number_of_times(spark):
    plans = {f: f(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
             for f in (events.daily_dashboard_kpis, warehouse.check_integrity)}
    assert plans[events.daily_dashboard_kpis].count("FileScan") == 2  # all days, and their records
    # One read for the row checks of each table; one more of each fact, and one of its dimension, for missing ids.
    assert plans[warehouse.check_integrity].count("FileScan") == 2 + 3 * 3


def test_aggregations_are_partial_before_the_shuffle(spark):
    plan = _plan(events.dedup_first_per_key(spark, data_dir("sf0.001")))
    assert "partial_min" in plan


def test_day_filter_reaches_the_scan(spark):
    import datetime as dt

    df = warehouse.get_orders_delayed(spark, data_dir("sf0.001"), start=dt.date(2026, 3, 1))
    assert "GreaterThanOrEqual(day,2026-03-01)" in _plan(df)
