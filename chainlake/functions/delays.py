"""Delivery delays in whole days and exactly rounded means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def delay_days(old_ts: str, new_ts: str) -> Column:
    """Elapsed time from ``old_ts`` to ``new_ts`` in whole 24-hour days.

    Truncated toward zero (47 h gives 1, -36 h gives -1); null when either
    instant is null. Calendar dates and time zones play no part.
    """
    return F.expr(
        f"(unix_micros(`{new_ts}`) - unix_micros(`{old_ts}`)) div {_MICROS_PER_DAY}"
    )


def mean_half_away(total: str, count: str, scale: int = 4, precision: int = 10) -> Column:
    """``total / count`` rounded to ``scale`` decimals, halves away from zero.

    Computed in exact integer arithmetic from the sum and count, so a mean of
    2.00005 stores as 2.0001 (a double mean would round it down). Null when
    ``count`` is 0 or null.
    """
    unit = 10**scale
    return F.expr(
        f"CASE WHEN `{count}` > 0 THEN CAST("
        f"sign(`{total}`) * ((2 * abs(`{total}`) * {unit} + `{count}`) div (2 * `{count}`))"
        f" / {unit} AS DECIMAL({precision},{scale})) END"
    )
