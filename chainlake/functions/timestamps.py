"""Strict ISO-8601 instants, parsed with built-in Spark functions only.

An event time is valid when it is exactly ``yyyy-MM-ddTHH:mm:ss``, optionally
``.`` and 1 to 9 fraction digits, then ``Z``, ``±hh:mm`` or ``±hhmm``, and names
a real date and time. Anything else (no offset, a space instead of ``T``,
surrounding white space, Feb 30, 24:00) is invalid. Valid values become the
UTC instant cut to microseconds; the result does not depend on the session
time zone because every valid value carries its own offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a valid instant. Java regex: \d is ASCII digits only.
ISO_INSTANT_REGEX = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2}|[+-]\d{4})$"
)

# Shape of a valid instant written in whole seconds (no fraction).
WHOLE_SECOND_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2}|[+-]\d{4})$"

# Parse pattern used after the shape check; strict resolution rejects
# impossible dates and times, and digits past microseconds are cut.
_PARSE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_instant(text: Column | str) -> Column:
    """True when the text is a valid instant; false for invalid or null text."""
    return parse_iso_instant(text).isNotNull()


def parse_iso_instant(text: Column | str, whole_seconds: bool = False) -> Column:
    """The UTC instant of a valid value, else null.

    With ``whole_seconds`` only values without a fraction are valid.
    """
    c = _col(text)
    with_colon = F.regexp_replace(c, r"([+-]\d{2})(\d{2})$", "$1:$2")
    return F.when(
        c.rlike(WHOLE_SECOND_REGEX if whole_seconds else ISO_INSTANT_REGEX),
        F.try_to_timestamp(with_colon, F.lit(_PARSE_PATTERN)),
    )


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))
