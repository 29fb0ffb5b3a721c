"""Column functions: time parsing, delays, rounding and key assignment."""

from chainlake.functions.delays import delay_days, mean_half_away
from chainlake.functions.ids import assign_new_ids
from chainlake.functions.timestamps import (
    ISO_INSTANT_REGEX,
    is_iso_instant,
    parse_iso_instant,
    utc_date,
)

__all__ = [
    "ISO_INSTANT_REGEX",
    "assign_new_ids",
    "delay_days",
    "is_iso_instant",
    "mean_half_away",
    "parse_iso_instant",
    "utc_date",
]
