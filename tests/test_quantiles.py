"""Approximate delay quantiles stay within the allowed rank error of the exact ones."""

from collections import defaultdict

from chainlake.operators import gold, silver
from chainlake.plans import events
from chainlake.sources.tables import landed_events
from tests.frames import data_dir


def _within(values: list[int], v: int, q: float) -> bool:
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_quantiles_are_values_of_the_supplier_within_rank_error(spark):
    root = data_dir("sf0.01")
    rows = gold.order_delay_days(silver.bronze_to_silver(landed_events(spark, root)))
    exact = defaultdict(list)
    for r in rows.where("supplier IS NOT NULL AND delay_days IS NOT NULL").collect():
        exact[r.supplier].append(r.delay_days)
    got = events.approx_delay_quantiles(spark, root).collect()
    assert {r.supplier for r in got} == set(exact)
    for r in got:
        values = sorted(exact[r.supplier])
        assert r.n == len(values)
        assert _within(values, r.p50, 0.5) and _within(values, r.p90, 0.9)


def test_one_hot_supplier_is_handled(spark):
    # Invented delays, made up for the test: one supplier holds most rows.
    rows = [("EVT-%d" % i, "order_delayed", "2026-03-01T00:00:00Z", "HOT" if i % 4 else "cold",
             "2026-03-10T00:00:00Z", "2026-03-%02dT00:00:00Z" % (10 + i % 17)) for i in range(4000)]
    df = spark.createDataFrame(
        rows, "event_id string, event_type string, timestamp string, supplier string, old_delivery string, "
              "new_delivery string")
    got = {r.supplier: r for r in gold.delay_quantiles(silver.bronze_to_silver(df)).collect()}
    hot = sorted((i % 17) for i in range(4000) if i % 4)
    assert got["HOT"].n == len(hot)
    assert _within(hot, got["HOT"].p50, 0.5) and _within(hot, got["HOT"].p90, 0.9)
