"""The instant parser agrees with a plain-Python parser on generated text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainlake.functions.timestamps import parse_iso_instant

_SHAPE = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2}|[+-]\d{4})")


def plain_parse(text: str):
    """UTC instant in microseconds since the epoch, or None."""
    m = _SHAPE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    minutes = 0
    if off != "Z":
        hours, mins = int(off[1:3]), int(off[-2:])
        if mins > 59 or hours * 60 + mins > 18 * 60:
            return None
        minutes = (hours * 60 + mins) * (-1 if off[0] == "-" else 1)
    micros = int((frac or "").ljust(6, "0")[:6])
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    delta = base - epoch
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + micros - minutes * 60_000_000


def _two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


offsets = st.one_of(
    st.just("Z"),
    st.tuples(st.sampled_from("+-"), _two(0, 19), _two(0, 61), st.booleans()).map(
        lambda t: f"{t[0]}{t[1]}:{t[2]}" if t[3] else f"{t[0]}{t[1]}{t[2]}"
    ),
    st.sampled_from(["", "z", " ", "+1", "UTC"]),
)
texts = st.tuples(
    st.integers(1900, 2100).map(str),
    _two(0, 13),
    _two(0, 32),
    st.sampled_from(["T", "T", "T", " ", "t"]),
    _two(0, 24),
    _two(0, 60),
    _two(0, 60),
    st.one_of(st.just(""), st.text("0123456789", min_size=0, max_size=11).map(lambda f: "." + f)),
    offsets,
).map(lambda p: f"{p[0]}-{p[1]}-{p[2]}{p[3]}{p[4]}:{p[5]}:{p[6]}{p[7]}{p[8]}")


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=20, max_size=40))
def test_parser_matches_plain_python(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r.u for r in df.select(F.unix_micros(parse_iso_instant("t")).alias("u")).collect()]
    assert got == [plain_parse(t) for t in batch]
