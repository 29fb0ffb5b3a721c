"""Column lists and schemas of the event record and the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The wide event record as producers send it. One record carries the fields of
# all three event kinds; fields a kind does not use are null.
EVENT_FIELDS: list[tuple[str, object]] = [
    ("event_id", StringType()),
    ("event_type", StringType()),
    ("timestamp", StringType()),
    ("supplier", StringType()),
    ("sku", StringType()),
    ("qty", LongType()),
    ("order_id", StringType()),
    ("expected_delivery", StringType()),
    ("old_delivery", StringType()),
    ("new_delivery", StringType()),
    ("threshold", LongType()),
]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]
STRING_FIELDS = [name for name, t in EVENT_FIELDS if isinstance(t, StringType)]
INTEGER_FIELDS = [name for name, t in EVENT_FIELDS if isinstance(t, LongType)]

# Columns without which a landed row cannot become an event.
REQUIRED_COLUMNS = ["event_id", "event_type", "timestamp"]

# Event types the metrics are built from; matched exactly (case and padding matter).
ORDER_CREATED = "order_created"
ORDER_DELAYED = "order_delayed"
INVENTORY_LOW = "inventory_low"

WIRE_SCHEMA = StructType([StructField(n, t, True) for n, t in EVENT_FIELDS])

# Landed rows: the wire record plus the time the line landed.
LANDED_SCHEMA = StructType(
    WIRE_SCHEMA.fields + [StructField("received_at", TimestampType(), True)]
)

# Silver: the event record with the event time parsed and the UTC event date.
SILVER_SCHEMA = StructType(
    [
        StructField(n, TimestampType() if n == "timestamp" else t, True)
        for n, t in EVENT_FIELDS
    ]
    + [StructField("date", DateType(), True)]
)

# Bronze written by the ingest jobs: parsed event time plus the UTC ingest date.
BRONZE_SCHEMA = StructType(
    [
        StructField(n, TimestampType() if n == "timestamp" else t, True)
        for n, t in EVENT_FIELDS
    ]
    + [StructField("ingest_date", DateType(), True)]
)

# Broker records as a Kafka source hands them over.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
    ]
)

SUPPLIERS_SCHEMA = StructType(
    [StructField("id", LongType(), False), StructField("name", StringType(), False)]
)
SKUS_SCHEMA = StructType(
    [StructField("id", LongType(), False), StructField("sku_code", StringType(), False)]
)

ORDERS_CREATED_DAILY_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("day", DateType()),
        StructField("supplier_id", LongType()),
        StructField("total_orders", LongType()),
        StructField("total_qty", LongType()),
        StructField("created_at", TimestampType()),
    ]
)
ORDERS_DELAYED_DAILY_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("day", DateType()),
        StructField("supplier_id", LongType()),
        StructField("delayed_orders", LongType()),
        StructField("avg_delay_days", DecimalType(10, 4)),
        StructField("created_at", TimestampType()),
    ]
)
INVENTORY_ALERTS_DAILY_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("day", DateType()),
        StructField("sku_id", LongType()),
        StructField("low_stock_alerts", LongType()),
        StructField("min_threshold", LongType()),
        StructField("created_at", TimestampType()),
    ]
)

# Dated Gold as stored by the pipeline; the delay table keeps the sum and count
# of delays so the warehouse can round the mean exactly.
DATED_GOLD_SCHEMAS = {
    "gold_orders_created": StructType(
        [
            StructField("supplier", StringType()),
            StructField("total_orders", LongType()),
            StructField("total_qty", LongType()),
            StructField("date", DateType()),
        ]
    ),
    "gold_orders_delayed": StructType(
        [
            StructField("supplier", StringType()),
            StructField("delayed_orders", LongType()),
            StructField("avg_delay_days", DoubleType()),
            StructField("delay_sum", LongType()),
            StructField("delay_count", LongType()),
            StructField("date", DateType()),
        ]
    ),
    "gold_inventory_alerts": StructType(
        [
            StructField("sku", StringType()),
            StructField("low_stock_alerts", LongType()),
            StructField("min_threshold", LongType()),
            StructField("date", DateType()),
        ]
    ),
}
