"""Decoding broker message values into the wide event record.

A value becomes an event when it is UTF-8 text holding one JSON object. Fields
are taken by exact name and by JSON type: string fields only from JSON
strings, ``qty`` and ``threshold`` only from integral JSON numbers (``12`` and
``12.0`` give 12; ``"12"``, ``true`` or ``12.5`` give null). Undeclared fields
are ignored; callers may declare more fields than the eleven of the wire
record. Everything runs on built-in functions over Spark's variant type,
so decoding stays inside the JVM: each value is parsed once, into a struct
whose event fields are variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType

from chainlake.functions.timestamps import parse_iso_instant
from chainlake.schemas import EVENT_FIELDS

# Reasons a message or line cannot become a Bronze event, in check order.
NULL_VALUE = "null_value"
EMPTY = "empty"
NOT_UTF8 = "not_utf8"
BAD_JSON = "bad_json"
NOT_OBJECT = "not_object"
BAD_TIMESTAMP = "bad_timestamp"

_JSON = "_json"

# Strict JSON: no single quotes, no NaN.
_PARSE_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A value is parsed between brackets and before this mark: it is one JSON value only if two elements are found.
_END = "#end"


def _items_schema(fields: list[tuple[str, DataType]]) -> str:
    """Every declared field parsed as a variant, so its JSON type stays visible."""
    return "array<struct<" + ", ".join(f"`{name}`: variant" for name in [*(name for name, _ in fields), _END]) + ">>"


def _field(name: str) -> Column:
    return F.col(f"{_JSON}.`{name}`")


def _field_type(name: str) -> Column:
    return F.schema_of_variant(_field(name))


def _string_field(name: str) -> Column:
    return F.when(_field_type(name) == F.lit("STRING"), _field(name).cast("string"))


def _integral_field(name: str) -> Column:
    kind, field = _field_type(name), _field(name)
    real = F.try_variant_get(field, "$", "double")
    digits = F.regexp_extract(F.try_variant_get(field, "$", "string"), r"^(-?\d+)(\.0*)?$", 1)
    return F.when(kind.isin("DOUBLE", "FLOAT") & (real == F.floor(real)), real.try_cast("bigint")).when(
        kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL"), digits.try_cast("bigint")
    )


def _one_value(text: Column) -> Column:
    """Whether a text is exactly one JSON value of any kind."""
    items = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')), "array<string>", _PARSE_OPTIONS)
    return F.coalesce((F.size(items) == 2) & (F.get(items, F.lit(1)) == _END), F.lit(False))


def with_json(df: DataFrame, value_col: str, fields: list[tuple[str, DataType]] = EVENT_FIELDS) -> DataFrame:
    """Add the parsed value: one struct of variant fields, null unless the
    value is UTF-8 text of exactly one JSON object."""
    text = F.col(value_col).cast("string")
    marked = F.when(F.is_valid_utf8(text) & text.rlike(r"^\s*\{"), F.concat(F.lit("["), text, F.lit(f',{{"{_END}":0}}]')))
    items = F.from_json(marked, _items_schema(_with_required(fields)), _PARSE_OPTIONS)
    whole = F.filter(F.array(items), lambda found: (F.size(found) == 2) & F.get(found, F.lit(1))[_END].isNotNull())
    return df.withColumn(_JSON, F.get(F.get(whole, F.lit(0)), F.lit(0)))


def _with_required(fields: list[tuple[str, DataType]]) -> list[tuple[str, DataType]]:
    names = {n for n, _ in fields}
    return fields if "timestamp" in names else [*fields, ("timestamp", StringType())]


def event_fields(fields: list[tuple[str, DataType]] = EVENT_FIELDS) -> list[Column]:
    """The declared fields from the parsed JSON, as their declared types.

    Strings come only from JSON strings and integers only from integral JSON
    numbers; a field of any other declared type is converted from its JSON
    value when possible, else null.
    """
    cols = []
    for name, kind in fields:
        if isinstance(kind, StringType):
            cols.append(_string_field(name).alias(name))
        elif isinstance(kind, LongType):
            cols.append(_integral_field(name).alias(name))
        else:
            cols.append(F.try_variant_get(_field(name), "$", kind.simpleString()).alias(name))
    return cols


def is_object() -> Column:
    """True for exactly one JSON object."""
    return F.col(_JSON).isNotNull()


def reject_reason(value_col: str) -> Column:
    """First failing check of a value, or null when it can become an event.

    Checks in order: null value, empty or white space only, invalid UTF-8,
    not JSON (truncated text included), JSON but not an object, and a
    present, non-null ``timestamp`` that is not a valid instant string. The
    text is parsed a second time only for the few values that are not
    objects, to tell bad JSON from other JSON.
    """
    raw = F.col(value_col)
    text = raw.cast("string")
    ts_kind = _field_type("timestamp")
    ts_bad = ts_kind.isNotNull() & (ts_kind != F.lit("VOID")) & parse_iso_instant(_string_field("timestamp")).isNull()
    return (
        F.when(raw.isNull(), F.lit(NULL_VALUE))
        .when(text.rlike(r"^\s*$"), F.lit(EMPTY))
        .when(~F.is_valid_utf8(text), F.lit(NOT_UTF8))
        .when(~is_object() & ~_one_value(text), F.lit(BAD_JSON))
        .when(~is_object(), F.lit(NOT_OBJECT))
        .when(ts_bad, F.lit(BAD_TIMESTAMP))
    )


def decode_values(
    df: DataFrame, value_col: str, keep: list[str], fields: list[tuple[str, DataType]] = EVENT_FIELDS
) -> DataFrame:
    """Columns ``keep``, a ``decoded`` flag and the declared fields.

    ``decoded`` is true for UTF-8 JSON objects; other values get null fields.
    ``timestamp`` and the delivery fields stay text. ``fields`` defaults to
    the eleven wire fields; callers may declare more.
    """
    parsed = with_json(df, value_col, fields)
    decoded = F.coalesce(is_object(), F.lit(False))
    cols = [F.when(decoded, col).alias(name) for col, (name, _) in zip(event_fields(fields), fields)]
    return parsed.select(*keep, decoded.alias("decoded"), *cols)


def classify_values(
    df: DataFrame, value_col: str, keep: list[str], fields: list[tuple[str, DataType]] = EVENT_FIELDS
) -> DataFrame:
    """Columns ``keep``, the raw value, ``reason`` (null if accepted) and the fields.

    Accepted rows carry the event fields with ``timestamp`` parsed to a UTC
    instant; rejected rows carry the reason of their first failing check.

    The classified row is emitted through a one-element ``inline``: callers
    filter on ``reason``, and a filter cannot be pushed below a generator, so
    the JSON is parsed once per value instead of once in the filter and again
    in the projection.
    """
    parsed = with_json(df, value_col, fields)
    cols = []
    for col, (name, _) in zip(event_fields(fields), fields):
        if name == "timestamp":
            col = parse_iso_instant(_string_field("timestamp"))
        cols.append(col.alias(name))
    row = F.struct(F.col(value_col).alias(value_col), reject_reason(value_col).alias("reason"), *cols)
    return parsed.select(*keep, F.inline(F.array(row)))
