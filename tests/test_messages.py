"""Decoding broker messages and landing JSONL, checked against a plain-Python decoder."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from chainlake.plans import messages
from chainlake.sources.bronze import land_jsonl, read_bronze
from tests.frames import data_dir

_ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2}|[+-]\d{4})")
_STRINGS = ["event_id", "event_type", "timestamp", "supplier", "sku", "order_id",
            "expected_delivery", "old_delivery", "new_delivery"]


def _valid_time(s) -> bool:
    if not isinstance(s, str) or not _ISO.fullmatch(s):
        return False
    try:
        dt.datetime.strptime(s[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return False
    off = re.search(r"(Z|[+-]\d{2}:?\d{2})$", s).group(1)
    if off == "Z":
        return True
    hours, minutes = int(off[1:3]), int(off[-2:])
    return minutes < 60 and hours * 60 + minutes <= 18 * 60


def _decode(value: bytes | None):
    """(reason, object) of one message value, by the plain rules."""
    if value is None:
        return "null_value", None
    if value.strip(b" \t\n\r\x0b\x0c") == b"":
        return "empty", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    if obj.get("timestamp") is not None and not _valid_time(obj["timestamp"]):
        return "bad_timestamp", obj
    return None, obj


def _integral(x):
    """An integral JSON number that fits a 64-bit integer column, else None."""
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, float) and x.is_integer():
        x = int(x)
    if isinstance(x, int) and -(2**63) <= x < 2**63:
        return x
    return None


def _fields(obj):
    if obj is None:
        return (False,) + (None,) * 11
    s = {k: (obj.get(k) if isinstance(obj.get(k), str) else None) for k in _STRINGS}
    return (True, s["event_id"], s["event_type"], s["timestamp"], s["supplier"], s["sku"], _integral(obj.get("qty")),
            s["order_id"], s["expected_delivery"], s["old_delivery"], s["new_delivery"], _integral(obj.get("threshold")))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table(request):
    root = data_dir(request.param)
    t = pq.read_table(f"{root}/event_messages.parquet").to_pydict()
    return root, list(zip(t["kafka_partition"], t["kafka_offset"], t["msg_value"]))


def test_quarantine_gives_the_first_failing_check(spark, table):
    root, rows = table
    expected = {(p, o): _decode(v)[0] for p, o, v in rows}
    expected = {k: r for k, r in expected.items() if r is not None}
    got = {(r.kafka_partition, r.kafka_offset): r.reason for r in messages.quarantine_bad_messages(spark, root).collect()}
    assert got == expected


def test_decoding_matches_plain_json(spark, table):
    root, rows = table
    expected = {}
    for p, o, v in rows:
        reason, obj = _decode(v)
        expected[(p, o)] = _fields(obj if reason in (None, "bad_timestamp") else None)
    got = {(r[0], r[1]): tuple(r[2:]) for r in messages.decode_events(spark, root).collect()}
    assert got == expected


def _write_lines(tmp_path, lines: list[bytes]) -> str:
    path = tmp_path / "landing.jsonl"
    path.write_bytes(b"\n".join(lines) + b"\n")
    return str(path)


# Invented event lines, made up for the test.
LINES = [
    b'{"event_id": "EVT-1", "event_type": "order_created", "timestamp": "2026-03-01T10:00:00Z", "qty": 12.0}',
    b"",
    b"   ",
    b'{"event_id": "EVT-2", "timestamp": "junk"}',
    b'{"event_id": "EVT-3", "qty": "12", "threshold": 7, "supplier": 5}',
    b"[1, 2]",
    b'{"event_id": "EVT-4"',
    b"\xff\xfe{",
    b'{"event_id": "EVT-1", "event_type": "order_created", "timestamp": "2026-03-01T10:00:00Z", "qty": 12.0}',
]


def test_jsonl_landing_accepts_rejects_and_skips_blank_lines(spark, tmp_path):
    path = _write_lines(tmp_path, LINES)
    bronze, rejects = str(tmp_path / "bronze"), str(tmp_path / "rejects")
    land_jsonl(spark, path, bronze, rejects, day=dt.date(2026, 3, 2))
    rows = sorted(read_bronze(spark, bronze).collect(), key=lambda r: r.event_id)
    assert [r.event_id for r in rows] == ["EVT-1", "EVT-1", "EVT-3"]
    assert rows[0].qty == 12 and rows[0].timestamp == dt.datetime(2026, 3, 1, 10)
    assert rows[2].qty is None and rows[2].threshold == 7 and rows[2].supplier is None
    assert {r.ingest_date for r in rows} == {dt.date(2026, 3, 2)}
    reasons = sorted(r.reason for r in spark.read.parquet(rejects).collect())
    assert reasons == ["bad_json", "bad_timestamp", "not_object", "not_utf8"]


def test_jsonl_fail_fast_stops_before_writing(spark, tmp_path):
    path = _write_lines(tmp_path, LINES)
    with pytest.raises(ValueError, match="rejected line"):
        land_jsonl(spark, path, str(tmp_path / "bronze"), str(tmp_path / "rejects"), fail_fast=True)
    assert not (tmp_path / "bronze").exists()


def test_jsonl_missing_file_is_an_error_and_empty_file_writes_nothing(spark, tmp_path):
    with pytest.raises(Exception):
        land_jsonl(spark, str(tmp_path / "absent.jsonl"), str(tmp_path / "b"), str(tmp_path / "r"))
    empty = _write_lines(tmp_path, [b"", b" "])
    land_jsonl(spark, empty, str(tmp_path / "b"), str(tmp_path / "r"))
    assert not (tmp_path / "b").exists()


def test_integral_numbers_only(spark):
    from chainlake.sources.messages import decode_values

    # Made-up payloads for the numeric rules.
    vals = [b'{"qty": 12.0000000001}', b'{"qty": 12.0}', b'{"qty": 9223372036854775807}',
            b'{"qty": 9223372036854775808}', b'{"qty": -3}', b'{"qty": 1e2}', b'{"qty": 1.5e1}', b'{"qty": 1e30}',
            b'{"qty": "12"}', b'{"qty": true}', b'{"qty": [1]}']
    df = spark.createDataFrame([(v,) for v in vals], "v binary")
    got = [r.qty for r in decode_values(df, "v", []).collect()]
    assert got == [_integral(json.loads(v)["qty"]) for v in vals]


def test_callers_can_declare_more_fields(spark, tmp_path):
    from pyspark.sql.types import StringType

    from chainlake.schemas import EVENT_FIELDS

    # A made-up event carrying one extra declared field and one undeclared field.
    line = (b'{"event_id": "EVT-9", "event_type": "order_created", "timestamp": "2026-03-01T10:00:00Z", '
            b'"region": "south", "undeclared": 1}')
    path = _write_lines(tmp_path, [line])
    fields = [*EVENT_FIELDS, ("region", StringType())]
    land_jsonl(spark, path, str(tmp_path / "bronze"), str(tmp_path / "rejects"), day=dt.date(2026, 3, 2),
               fields=fields)
    df = spark.read.parquet(str(tmp_path / "bronze"))
    assert "region" in df.columns and "undeclared" not in df.columns
    assert df.collect()[0].region == "south"
