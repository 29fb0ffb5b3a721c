"""Streaming ingest and continuous refresh: restarts, batch splits and batch equality."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chainlake.operators import gold
from chainlake.schemas import EVENT_COLUMNS, MESSAGE_SCHEMA
from chainlake.streaming.ingest import broker_to_bronze, drain, landing_lines, landing_to_bronze
from chainlake.streaming.refresh import EventStore, batch_events, continuous_refresh

ONCE = {"availableNow": True}
BASE = dt.datetime(2026, 3, 1, 8, 0, 0)


def _event(i: int) -> dict:
    """An invented event, made up for the test; every fifth is delayed, every seventh an alert."""
    kind = "order_delayed" if i % 5 == 0 else "inventory_low" if i % 7 == 0 else "order_created"
    day = 1 + i % 4
    e = {"event_id": f"EVT-{i % 13}", "event_type": kind, "timestamp": f"2026-03-0{day}T0{i % 10}:00:00Z",
         "supplier": f"S{i % 3}", "sku": f"SKU{i % 4}", "qty": i}
    if kind == "order_delayed":
        e |= {"old_delivery": "2026-03-10T00:00:00Z", "new_delivery": f"2026-03-1{i % 3}T12:00:00+00:00"}
    if kind == "inventory_low":
        e["threshold"] = 10 + i % 9
    return e


def _messages(n: int) -> list[tuple]:
    """25 distinct payloads, some sent twice at later offsets, plus one late event and some junk."""
    rows, offset = [], 0
    for i in range(n):
        payload = json.dumps(_event(i)).encode()
        copies = 2 if i % 6 == 0 else 1
        for _ in range(copies):
            rows.append((None, payload, "t", i % 2, offset, BASE + dt.timedelta(minutes=offset)))
            offset += 1
    late = dict(_event(3), timestamp="2026-02-27T23:00:00Z", event_id="EVT-LATE")
    rows.append((None, json.dumps(late).encode(), "t", 0, offset, BASE + dt.timedelta(minutes=offset)))
    rows.append((None, b"[1]", "t", 1, offset + 1, BASE + dt.timedelta(minutes=offset + 1)))
    rows.append((None, None, "t", 1, offset + 2, BASE + dt.timedelta(minutes=offset + 2)))
    return rows


def _feed(spark, rows, folder, files):
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    df.repartitionByRange(files, "timestamp").write.mode("append").parquet(folder)


def _stream(spark, folder):
    return spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", "1").parquet(folder)


@pytest.fixture
def rows():
    return _messages(25)


def test_broker_ingest_survives_a_restart_without_loss_or_repeats(spark, tmp_path, rows):
    topic, out = str(tmp_path / "topic"), str(tmp_path)
    half = len(rows) // 2
    _feed(spark, rows[:half], topic, 3)
    drain(broker_to_bronze(_stream(spark, topic), f"{out}/bronze", f"{out}/rejects", f"{out}/ck", ONCE))
    _feed(spark, rows[half:], topic, 3)
    drain(broker_to_bronze(_stream(spark, topic), f"{out}/bronze", f"{out}/rejects", f"{out}/ck", ONCE))
    drain(broker_to_bronze(_stream(spark, topic), f"{out}/bronze", f"{out}/rejects", f"{out}/ck", ONCE))
    bronze = spark.read.parquet(f"{out}/bronze")
    offsets = [r.kafka_offset for r in bronze.collect()]
    assert len(offsets) == len(set(offsets)) == len(rows) - 2
    reasons = sorted(r.reason for r in spark.read.parquet(f"{out}/rejects").collect())
    assert reasons == ["not_object", "null_value"]


def _batch_truth(spark, rows):
    events = batch_events(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    records = events.groupBy(*EVENT_COLUMNS).agg(F.min("first_msg_ts").alias("first_msg_ts"))
    return records.withColumn("date", F.to_date("timestamp"))


def _sorted(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("files_per_part", [1, 4])
def test_continuous_refresh_equals_batch_however_split(spark, tmp_path, rows, files_per_part):
    topic = str(tmp_path / "topic")
    store = EventStore(spark, str(tmp_path / "store")).create()
    third = len(rows) // 3
    for part in (rows[:third], rows[third:2 * third], rows[2 * third:]):
        _feed(spark, part, topic, files_per_part)
        drain(continuous_refresh(_stream(spark, topic), store, str(tmp_path / "ck"), ONCE))
    truth = _batch_truth(spark, rows)
    cols = EVENT_COLUMNS + ["first_msg_ts"]
    assert _sorted(store.records(), cols) == _sorted(truth, cols)
    for name, table in gold.dated_gold(truth).items():
        stored = spark.read.parquet(store.gold_path(name)).withColumn("date", F.col("date").cast("date"))
        assert _sorted(stored, table.columns) == _sorted(table, table.columns), name
    late = spark.read.parquet(store.gold_path("gold_orders_created")).where("date = '2026-02-27'").count()
    assert late == 1


def test_landing_folder_processes_each_file_once(spark, tmp_path, rows):
    landing, out = tmp_path / "landing", str(tmp_path)
    landing.mkdir()
    values = [r[1] or b"" for r in rows]
    for k in range(0, len(values), 10):
        (landing / f"part-{k:04d}.jsonl").write_bytes(b"\n".join(values[k:k + 10]) + b"\n")
        drain(landing_to_bronze(landing_lines(spark, str(landing), 1), f"{out}/bronze", f"{out}/rejects",
                                f"{out}/ck", ONCE))
    drain(landing_to_bronze(landing_lines(spark, str(landing), 1), f"{out}/bronze", f"{out}/rejects",
                            f"{out}/ck", ONCE))
    assert spark.read.parquet(f"{out}/bronze").count() == len(rows) - 2
    assert [r.reason for r in spark.read.parquet(f"{out}/rejects").collect()] == ["not_object"]


def test_a_batch_takes_many_small_files(spark, tmp_path, rows):
    landing, out = tmp_path / "landing", str(tmp_path)
    landing.mkdir()
    for k in range(40):
        (landing / f"part-{k:04d}.jsonl").write_bytes((rows[0][1] or b"{}") + b"\n")
    streams = landing_to_bronze(landing_lines(spark, str(landing)), f"{out}/bronze", f"{out}/rejects", f"{out}/ck", ONCE)
    drain(streams)
    assert [[p.numInputRows for p in s.recentProgress if p.numInputRows] for s in streams] == [[40], [40]]


def test_compaction_keeps_records_and_folds_copies(spark, tmp_path, rows):
    topic = str(tmp_path / "topic")
    store = EventStore(spark, str(tmp_path / "store")).create()
    # Later copies of earlier messages, made up for the test: same payloads, earlier times.
    early = [(k, v, t, p, o + 1000, ts - dt.timedelta(days=1)) for k, v, t, p, o, ts in rows[:6]]
    _feed(spark, rows, topic, 2)
    drain(continuous_refresh(_stream(spark, topic), store, str(tmp_path / "ck"), ONCE))
    _feed(spark, early, topic, 1)
    drain(continuous_refresh(_stream(spark, topic), store, str(tmp_path / "ck"), ONCE))
    cols = EVENT_COLUMNS + ["first_msg_ts"]
    before = _sorted(store.records(), cols)
    assert before == _sorted(_batch_truth(spark, rows + early), cols)
    days = [r.date for r in store.stored_rows().select("date").distinct().collect()]
    assert store.stored_rows().count() > store.records().count()
    store.compact(days)
    assert _sorted(store.records(), cols) == before
    assert store.stored_rows().count() == store.records().count()


def test_ingest_only_mode_lands_bronze_without_refreshing(spark, tmp_path, rows):
    topic, out = str(tmp_path / "topic"), str(tmp_path)
    store = EventStore(spark, str(tmp_path / "store")).create()
    _feed(spark, rows, topic, 2)
    queries = continuous_refresh(
        _stream(spark, topic), store, f"{out}/ck", ONCE, bronze=(f"{out}/bronze", f"{out}/rejects"), ingest_only=True
    )
    drain(queries)
    assert spark.read.parquet(f"{out}/bronze").count() == len(rows) - 2
    assert store.records().count() == 0
