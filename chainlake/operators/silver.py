"""Bronze to Silver: validate, parse, deduplicate and date landed events.

All steps are lazy DataFrame transformations, shared by batch and streaming
jobs. Deduplication is a hash aggregation over the whole record, so copies of
one record collapse map-side before the shuffle even when one record or one
supplier accounts for a large share of the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chainlake.functions.timestamps import is_iso_instant, parse_iso_instant, utc_date
from chainlake.schemas import EVENT_COLUMNS, REQUIRED_COLUMNS, SILVER_SCHEMA

# Landing metadata that is not part of an event record; it never takes part in
# deduplication and is not carried into Silver.
LANDING_METADATA = [
    "received_at",
    "ingest_date",
    "kafka_partition",
    "kafka_offset",
    "msg_ts",
    "topic",
    "first_msg_ts",
]

MISSING_REQUIRED = "missing_required"
BAD_TIMESTAMP = "bad_timestamp"


def require_columns(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> None:
    """Fail, naming the missing ones, when required columns are absent.

    Only the schema is inspected; no data is read.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def parse_event_time(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Parse a text event time into a UTC instant (invalid text becomes null).

    A column that is already a timestamp is left as it is.
    """
    if isinstance(df.schema[column].dataType, StringType):
        return df.withColumn(column, parse_iso_instant(column))
    return df


def _event_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in LANDING_METADATA]


def bronze_to_silver(bronze: DataFrame) -> DataFrame:
    """Silver: one row per distinct event record with its UTC event ``date``.

    Rows missing ``event_id``, ``event_type`` or ``timestamp`` are dropped
    (empty strings stay); the time is parsed, an invalid value becoming null
    while the row stays; records equal in every event field (the parsed
    instant, so ``Z``, ``+00:00`` and ``+0000`` agree) count once. Landing
    metadata such as ``received_at`` is not carried. Text is not altered;
    numeric ids and types become text.
    """
    require_columns(bronze)
    return _dated_records(complete_events(bronze))


def _dated_records(events: DataFrame) -> DataFrame:
    return events.select(*_event_columns(events)).dropDuplicates().withColumn("date", utc_date("timestamp"))


def complete_events(bronze: DataFrame) -> DataFrame:
    """Rows with an id, a type and a time, the time parsed and the other two as text."""
    complete = bronze.dropna(how="any", subset=REQUIRED_COLUMNS)
    return parse_event_time(complete).withColumns({c: F.col(c).cast("string") for c in ("event_id", "event_type")})


def drifted_to_silver(parts: list[DataFrame]) -> DataFrame:
    """Silver over Bronze parts that disagree on column types, as :func:`bronze_to_silver` defines it over all together.

    Each part is checked and parsed in its own types and then cast to those of
    Silver, so a record that landed in two forms counts once. A column that
    only some parts have is null in the others; a required column that no
    part has is an error.
    """
    have = {c for part in parts for c in part.columns}
    missing = [c for c in REQUIRED_COLUMNS if c not in have]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    fields = [f for f in SILVER_SCHEMA.fields if f.name != "date"]

    def aligned(part: DataFrame) -> DataFrame:
        absent = {c: F.lit(None).cast("string") for c in EVENT_COLUMNS if c not in part.columns}
        return complete_events(part.withColumns(absent)).select(*[F.col(f.name).cast(f.dataType) for f in fields])

    return _dated_records(reduce(DataFrame.unionByName, map(aligned, parts)))


def pipeline_silver(bronze: DataFrame) -> DataFrame:
    """Silver without the rows :func:`quarantine` diverts, so every date is known."""
    return bronze_to_silver(bronze).where(F.col("timestamp").isNotNull())


def quarantine(bronze: DataFrame) -> DataFrame:
    """Landed rows that cannot enter Silver, unchanged, with a ``reason``.

    ``missing_required`` when a required field is null, else ``bad_timestamp``
    when the event time is not a valid instant (empty text included). Unknown
    event types, null suppliers and bad delivery times are not reasons.
    """
    require_columns(bronze)
    missing = F.lit(False)
    for c in REQUIRED_COLUMNS:
        missing = missing | F.col(c).isNull()
    ts_type = bronze.schema["timestamp"].dataType
    bad_time = ~is_iso_instant("timestamp") if isinstance(ts_type, StringType) else F.lit(False)
    reason = F.when(missing, F.lit(MISSING_REQUIRED)).when(bad_time, F.lit(BAD_TIMESTAMP))
    return bronze.withColumn("reason", reason).where(F.col("reason").isNotNull())


def recoverable(rejects: DataFrame) -> DataFrame:
    """Quarantined rows whose event time merely lacks an offset, with the time read as UTC."""
    as_utc = F.concat("timestamp", F.lit("Z"))
    return rejects.where((F.col("reason") == BAD_TIMESTAMP) & is_iso_instant(as_utc)).withColumn("timestamp", as_utc)


def dedup_events(landed: DataFrame) -> DataFrame:
    """Collapse copies of one record, keeping the earliest ``received_at``.

    Records are compared on every event field, the time as a parsed instant
    and nulls equal to nulls. No row is dropped for missing fields.
    """
    parsed = parse_event_time(landed)
    return parsed.groupBy(*EVENT_COLUMNS).agg(F.min("received_at").alias("received_at"))


def first_landings(landed: DataFrame) -> DataFrame:
    """The distinct records of pipeline Silver with ``landed_on``, the UTC date on which each first landed."""
    complete = dedup_events(landed).dropna(how="any", subset=REQUIRED_COLUMNS)
    return complete.withColumns({"date": utc_date("timestamp"), "landed_on": utc_date("received_at")}).drop("received_at")


def dedup_first_per_key(landed: DataFrame) -> DataFrame:
    """Keep the first record of each ``event_id`` (opt-in; ids may be shared).

    First means earliest event time, then earliest ``received_at``, then the
    smallest remaining fields in column order with nulls first. Done as a
    ``min`` over a struct, which aggregates partially before the shuffle, so
    a heavily reused id never lands whole in one task.
    """
    valid = parse_event_time(
        landed.where(
            F.col("event_id").isNotNull()
            & F.col("event_type").isNotNull()
            & is_iso_instant("timestamp")
        )
    )
    others = [c for c in valid.columns if c not in ("event_id", "timestamp", "received_at")]
    order = ["timestamp", "received_at", *others]
    first = valid.groupBy("event_id").agg(F.min(F.struct(*order)).alias("_first"))
    return first.select(
        "event_id",
        *[F.col(f"_first.{c}").alias(c) for c in valid.columns if c != "event_id"],
    ).withColumn("date", utc_date("timestamp"))


def parse_event_timestamps(landed: DataFrame) -> DataFrame:
    """Each landed row's event time as text, UTC instant and UTC date."""
    ts = parse_iso_instant("timestamp")
    return landed.select(
        "event_id",
        F.col("timestamp").alias("timestamp_text"),
        "received_at",
        ts.alias("event_ts"),
        utc_date(ts).alias("event_date"),
    )


def invalid_times(landed: DataFrame, fields: tuple[str, ...] = ("timestamp", "old_delivery", "new_delivery")) -> DataFrame:
    """One row per (landed row, time field) whose value is non-null and invalid.

    All fields are checked in a single pass: each row becomes one entry per
    field and only failing entries are kept.
    """
    entries = F.explode(
        F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value")) for f in fields])
    )
    checked = landed.select("event_id", "received_at", entries.alias("_e")).select(
        "event_id", "received_at", "_e.field", "_e.raw_value"
    )
    return checked.where(F.col("raw_value").isNotNull() & ~is_iso_instant("raw_value"))


def fail_on_invalid_times(landed: DataFrame) -> None:
    """Strict ingest: raise when any event or delivery time is invalid."""
    bad = invalid_times(landed)
    sample = bad.limit(5).collect()
    if sample:
        shown = ", ".join(f"{r.field}={r.raw_value!r} ({r.event_id})" for r in sample)
        raise ValueError(f"invalid event or delivery times, for example: {shown}")


def refused_batches(landed: DataFrame) -> DataFrame:
    """Unreadable event times of each (supplier, landing day) batch, with their row counts.

    A strict load refuses every batch listed here. A null time is not unreadable.
    """
    bad = landed.where(F.col("timestamp").isNotNull() & ~is_iso_instant("timestamp"))
    return bad.groupBy("supplier", utc_date("received_at").alias("ingest_date"), "timestamp").agg(
        F.count(F.lit(1)).alias("events")
    )


def accepted_batches(landed: DataFrame, refused: DataFrame) -> DataFrame:
    """Landed rows whose (supplier, landing day) batch is not refused; a null supplier is one supplier."""
    batches = refused.select(F.col("supplier").alias("_supplier"), F.col("ingest_date").alias("_day")).distinct()
    same = F.col("supplier").eqNullSafe(F.col("_supplier")) & (utc_date("received_at") == F.col("_day"))
    return landed.join(batches, same, "left_anti")


def touched_days(landed: DataFrame) -> DataFrame:
    """Event dates each landing day's arrivals touch, with their row counts.

    Rows need an id, a type and a valid event time. ``ingest_date`` is the
    UTC date of ``received_at``; an incremental refresh recomputes exactly the
    listed event dates of the landing days it loads.
    """
    valid = landed.where(
        F.col("event_id").isNotNull() & F.col("event_type").isNotNull() & is_iso_instant("timestamp")
    )
    return valid.groupBy(
        utc_date("received_at").alias("ingest_date"),
        utc_date(parse_iso_instant("timestamp")).alias("event_date"),
    ).agg(F.count(F.lit(1)).alias("events"))


# Lateness bands of an arrival: received time minus event time.
LATENESS_BANDS = [
    ("ahead", None, 0),
    ("under_1h", 0, 3_600),
    ("1h_to_1d", 3_600, 86_400),
    ("1d_to_10d", 86_400, 864_000),
    ("over_10d", 864_000, None),
]


def arrival_lateness(landed: DataFrame) -> DataFrame:
    """Arrivals per landing day and lateness band, with the largest lateness.

    Rows need an id, a type and a valid event time. Lateness is
    ``received_at`` minus the event time: ``ahead`` when the event claims a
    time after its arrival (clocks disagree), then under an hour, up to a
    day, up to ten days, and later. It shows how far back an incremental
    refresh must recompute.
    """
    valid = landed.where(
        F.col("event_id").isNotNull() & F.col("event_type").isNotNull() & is_iso_instant("timestamp")
    )
    micros = F.unix_micros("received_at") - F.unix_micros(parse_iso_instant("timestamp"))
    band = None
    for name, low, high in LATENESS_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (micros >= F.lit(low * 1_000_000))
        if high is not None:
            cond = cond & (micros < F.lit(high * 1_000_000))
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    return valid.groupBy(utc_date("received_at").alias("ingest_date"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("events"),
        (F.max(micros) / F.lit(3_600_000_000)).alias("max_hours"),
    )


def unseen(batch: DataFrame, stored: DataFrame, cols: list[str], time_col: str | None = None) -> DataFrame:
    """Rows of ``batch`` with no equal row in ``stored`` (nulls equal to nulls).

    With ``time_col``, a stored row only counts if its time is not later, so
    an earlier copy of a known record is still new. First the stored rows
    matching the batch are found with a semi-join, where adaptive execution
    can broadcast the (small) batch and stream the stored rows without a
    shuffle; the batch is then anti-joined with those few matches.
    """

    def same(left: str, right: str):
        cond = F.col(f"{left}.{cols[0]}").eqNullSafe(F.col(f"{right}.{cols[0]}"))
        for c in cols[1:]:
            cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        return cond

    keep = [*cols, time_col] if time_col else list(cols)
    matched = stored.select(*keep).alias("o").join(batch.select(*keep).alias("n"), same("o", "n"), "left_semi")
    cond = same("n", "o")
    if time_col:
        cond = cond & (F.col(f"o.{time_col}") <= F.col(f"n.{time_col}"))
    return batch.alias("n").join(matched.alias("o"), cond, "left_anti").select(*batch.columns)
