"""Building blocks of the DuckDB SQL that states the expected rows of the jobs.

DuckDB runs each statement over the same Parquet tables registered as views
under their names; the statements state the expected results independently
of Spark. Times are naive UTC ``TIMESTAMP`` values.
"""

from __future__ import annotations

# Shape of a valid instant (same rule as the Spark parser).
_ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2}|[+-]\d{4})"


def iso_instant(expr: str) -> str:
    """SQL for the UTC instant of a valid ISO-8601 text, else NULL."""
    off = f"regexp_extract({expr}, '(Z|[+-]\\d{{2}}:?\\d{{2}})$', 1)"
    off_min = (
        f"(CASE WHEN {off} = 'Z' THEN 0 ELSE "
        f"(CASE WHEN substr({off}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({off}, 2, 2) AS INTEGER) * 60 + CAST(right({off}, 2) AS INTEGER)) END)"
    )
    off_ok = (
        f"({off} = 'Z' OR (CAST(right({off}, 2) AS INTEGER) < 60 AND "
        f"CAST(substr({off}, 2, 2) AS INTEGER) * 60 + CAST(right({off}, 2) AS INTEGER) <= 1080))"
    )
    frac_us = f"CAST(rpad(substr(regexp_extract({expr}, '\\.(\\d+)', 1), 1, 6), 6, '0') AS BIGINT)"
    return (
        f"(CASE WHEN regexp_full_match({expr}, '{_ISO}') AND {off_ok} THEN "
        f"try_strptime(substr({expr}, 1, 19), '%Y-%m-%dT%H:%M:%S') "
        f"+ to_microseconds({frac_us}) - to_minutes({off_min}) END)"
    )


def delay_days(old_ts: str, new_ts: str) -> str:
    """Whole 24-hour days from old to new, truncated toward zero."""
    return f"trunc((epoch_us({new_ts}) - epoch_us({old_ts})) / 86400000000.0)::BIGINT"


EVENT_FIELDS_SQL = (
    "event_id, event_type, timestamp, supplier, sku, qty, order_id, "
    "expected_delivery, old_delivery, new_delivery, threshold"
)

PARSED_EVENTS_SQL = (
    "SELECT event_id, event_type, " + iso_instant("timestamp") + " AS timestamp, supplier, sku, qty, "
    "order_id, expected_delivery, old_delivery, new_delivery, threshold, received_at FROM supply_events"
)

# Silver: complete rows, time parsed, distinct records, UTC date.
SILVER_CTE = (
    "silver AS (SELECT DISTINCT " + EVENT_FIELDS_SQL + ", CAST(timestamp AS DATE) AS date FROM ("
    + PARSED_EVENTS_SQL
    + " WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND timestamp IS NOT NULL))"
)

# Pipeline Silver: Silver without rows whose time is invalid.
PIPELINE_SILVER_CTE = SILVER_CTE + ", psilver AS (SELECT * FROM silver WHERE timestamp IS NOT NULL)"



def delayed_cte(src: str) -> str:
    """CTE ``delayed``: delayed-order rows of ``src`` with both instants and delay_days."""
    return (
        "delayed AS (SELECT *, " + delay_days("old_ts", "new_ts") + " AS delay_days FROM ("
        "SELECT *, " + iso_instant("old_delivery") + " AS old_ts, " + iso_instant("new_delivery")
        + " AS new_ts FROM " + src + " WHERE event_type = 'order_delayed'))"
    )
