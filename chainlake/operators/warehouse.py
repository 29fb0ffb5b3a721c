"""Warehouse: dimension upserts, key-based fact merges and integrity checks.

The warehouse is a set of Parquet tables: two dimensions (``supplier_registry``
and ``sku_registry``) and three daily facts partitioned by ``day``. Loads are
set-based: one anti-join finds unseen names, one full outer join per fact
merges a load into the days it touches, and dynamic partition overwrite
rewrites only those days. Ids depend only on the keys, so a replayed load
neither duplicates rows nor changes ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions.ids import assign_new_ids

INSERT = "insert"
UPDATE = "update"
KEEP = "keep"


@dataclass(frozen=True)
class FactTable:
    """A daily fact: its name, dimension key, measures and their types."""

    name: str
    dim_key: str
    measures: tuple[tuple[str, str], ...]

    @property
    def keys(self) -> list[str]:
        return ["day", self.dim_key]

    @property
    def columns(self) -> list[str]:
        return ["id", "day", self.dim_key, *[m for m, _ in self.measures], "created_at"]


ORDERS_CREATED_DAILY = FactTable(
    "orders_created_daily", "supplier_id", (("total_orders", "bigint"), ("total_qty", "bigint"))
)
ORDERS_DELAYED_DAILY = FactTable(
    "orders_delayed_daily",
    "supplier_id",
    (("delayed_orders", "bigint"), ("avg_delay_days", "decimal(10,4)")),
)
INVENTORY_ALERTS_DAILY = FactTable(
    "inventory_alerts_daily", "sku_id", (("low_stock_alerts", "bigint"), ("min_threshold", "bigint"))
)
FACT_TABLES = [ORDERS_CREATED_DAILY, ORDERS_DELAYED_DAILY, INVENTORY_ALERTS_DAILY]


@dataclass(frozen=True)
class DimensionTable:
    name: str
    name_col: str


SUPPLIERS = DimensionTable("supplier_registry", "name")
SKUS = DimensionTable("sku_registry", "sku_code")

# Fact ids hold the day above this many dimension ids.
MEMBERS = 1 << 33


def max_id(table: DataFrame) -> int:
    """Largest id of a table, 0 when it is empty (one scalar to the driver)."""
    value = table.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def new_dimension_rows(dim: DataFrame, candidates: DataFrame, name_col: str) -> DataFrame:
    """Rows to append for candidate names the dimension lacks.

    Names match exactly (case, spaces and Unicode matter; an empty string is
    a name). New ids are unique and above every existing id.
    """
    names = candidates.select(name_col).where(F.col(name_col).isNotNull()).distinct()
    unseen = names.join(dim.select(name_col), name_col, "left_anti")
    return assign_new_ids(unseen, [name_col], max_id(dim)).select("id", name_col)


def resolve_ids(gold: DataFrame, dim: DataFrame, gold_col: str, name_col: str, id_col: str) -> DataFrame:
    """Replace names or codes by dimension ids; rows with a null name drop out.

    A name with several ids stands for its smallest, so no fact counts twice.
    """
    ids = dim.groupBy(F.col(name_col).alias(gold_col)).agg(F.min("id").alias(id_col))
    return gold.where(F.col(gold_col).isNotNull()).join(ids, gold_col, "inner").drop(gold_col)


def _fail_on_duplicate_keys(load: DataFrame, fact: FactTable) -> DataFrame:
    """Make the load fail if a (day, dimension id) key occurs twice.

    The check rides on a window over the merge keys, which shares its hash
    partitioning with the merge join, and is folded into a measure so the
    optimizer cannot drop it.
    """
    first, _ = fact.measures[0]
    seen = F.count(F.lit(1)).over(Window.partitionBy(*fact.keys))
    message = F.concat(
        F.lit(f"duplicate key in load of {fact.name}: day="),
        F.col("day").cast("string"),
        F.lit(f", {fact.dim_key}="),
        F.col(fact.dim_key).cast("string"),
    )
    return load.withColumn(first, F.when(seen > 1, F.raise_error(message)).otherwise(F.col(first)))


def new_fact_id(fact: FactTable) -> Column:
    """The id of a new fact row, computed from its key alone.

    Different keys have different ids, and all exceed the small running
    numbers of imported rows, so no load needs to look up the ids in use.
    """
    member = F.col(fact.dim_key)
    too_large = F.raise_error(F.concat(F.lit(f"{fact.dim_key} out of range: "), member.cast("string")))
    days = F.unix_date("day") + 719_163  # 1 for the first day of year 1
    return days * F.lit(MEMBERS) + F.when(member.between(0, MEMBERS - 1), member).otherwise(too_large)


def merge_fact(current: DataFrame, load: DataFrame, fact: FactTable, load_time: Column, days: list) -> DataFrame:
    """The touched ``days`` of a fact after merging ``load`` into it.

    ``load`` has ``day``, the dimension id and the measures. A key in the
    load takes its measures (null stored as 0); an existing key keeps its id
    and ``created_at``; a new key gets a fresh id and ``load_time``; keys of a
    touched day absent from the load stay as they were. An ``_action`` column
    tells inserts, updates and kept rows apart. Days the load does not touch
    are not part of the result and are never rewritten.
    """
    checked = _fail_on_duplicate_keys(load.select(*fact.keys, *[m for m, _ in fact.measures]), fact)
    incoming = checked.withColumn("_in_load", F.lit(True))
    before = current.where(F.col("day").isin(days))  # literal days prune the fact's partitions
    joined = before.alias("o").join(incoming.alias("n"), fact.keys, "full_outer")
    in_load = F.col("n._in_load").isNotNull()
    measures = [
        F.when(in_load, F.coalesce(F.col(f"n.{m}").cast(t), F.lit(0).cast(t)))
        .otherwise(F.col(f"o.{m}").cast(t))
        .alias(m)
        for m, t in fact.measures
    ]
    merged = joined.select(
        F.col("o.id").alias("id"),
        "day",
        fact.dim_key,
        *measures,
        F.coalesce(F.col("o.created_at"), load_time).alias("created_at"),
        F.when(F.col("o.id").isNull(), F.lit(INSERT))
        .when(in_load, F.lit(UPDATE))
        .otherwise(F.lit(KEEP))
        .alias("_action"),
    )
    return merged.withColumn("id", F.coalesce("id", new_fact_id(fact)))


def fact_drift(stored: DataFrame, actual: DataFrame, judged: DataFrame) -> DataFrame:
    """Keys on which stored and actual daily facts disagree.

    Both inputs have table_name, day, member, events and measure. ``missing``:
    only actual; ``different``: an unequal measure; ``unsupported``: only
    stored, on one of the ``judged`` days. Stored rows of other days pass.
    """
    keys = ["table_name", "day", "member"]
    sides = [
        df.select(*keys, F.col("events").alias(f"{side}_events"), F.col("measure").alias(f"{side}_measure"),
                  F.lit(True).alias(f"_{side}"))
        for side, df in (("stored", stored), ("actual", actual))
    ]
    both = sides[0].join(sides[1], keys, "full_outer").join(
        judged.select("day").distinct().withColumn("_judged", F.lit(True)), "day", "left"
    )
    equal = F.col("stored_events").eqNullSafe(F.col("actual_events")) & F.col("stored_measure").eqNullSafe(
        F.col("actual_measure")
    )
    status = (
        F.when(F.col("_stored").isNull(), "missing")
        .when(F.col("_actual").isNull(), F.when(F.col("_judged"), "unsupported"))
        .when(~equal, "different")
    )
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *keys, "status", "stored_events", "actual_events", "stored_measure", "actual_measure"
    )


# --- integrity -------------------------------------------------------------------


def _any_null(df: DataFrame) -> Column:
    any_null = F.lit(False)
    for c in df.columns:
        any_null = any_null | F.col(c).isNull()
    return any_null


def _row_checks(df: DataFrame, keys: list[str], shared_keys: str) -> DataFrame:
    """Three checks from one scan: rows sharing an id, rows sharing ``keys`` (a pair counts 2), and rows with a null anywhere."""
    marked = df.select("id", *keys, _any_null(df).alias("_has_null"))
    groups = marked.groupingSets([["id"], keys], "id", *keys).agg(
        (F.grouping("id") == 0).alias("by_id"), F.count(F.lit(1)).alias("n"), F.count_if("_has_null").alias("nulls")
    )
    shared = F.when(F.col("n") > 1, F.col("n"))
    counts = {"duplicate_id": F.when(F.col("by_id"), shared), shared_keys: F.when(~F.col("by_id"), shared), "null_value": F.when(F.col("by_id"), F.col("nulls"))}
    totals = groups.agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(check) for check, n in counts.items()))
    return totals.unpivot([], list(counts), "check_name", "violations")


def _missing_dimension(fact: DataFrame, dim: DataFrame, fact_key: str) -> DataFrame:
    orphans = fact.join(dim.select(F.col("id").alias(fact_key)), fact_key, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("violations"))


def integrity_report(
    suppliers: DataFrame,
    skus: DataFrame,
    facts: dict[str, DataFrame],
) -> DataFrame:
    """Eighteen checks, one row each: table, check and violating row count.

    Duplicate checks count rows sharing a value; ``null_value`` counts rows
    with a null anywhere; ``missing_dimension`` counts facts whose dimension
    id has no row. Zero means the check passed.
    """
    parts: list[tuple[str, DataFrame]] = []
    for table, df, check, name in (
        ("supplier_registry", suppliers, "duplicate_name", "name"),
        ("sku_registry", skus, "duplicate_code", "sku_code"),
    ):
        parts.append((table, _row_checks(df, [name], check)))
    for fact in FACT_TABLES:
        df = facts[fact.name]
        dim = suppliers if fact.dim_key == "supplier_id" else skus
        parts += [
            (fact.name, _row_checks(df, fact.keys, "duplicate_key")),
            (fact.name, _missing_dimension(df, dim, fact.dim_key).withColumn("check_name", F.lit("missing_dimension"))),
        ]
    rows = [
        part.select(F.lit(table).alias("table_name"), "check_name", F.col("violations").cast("bigint").alias("violations"))
        for table, part in parts
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


_OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def member_spellings(registry: DataFrame, name_col: str, records: DataFrame, column: str, kind: str) -> DataFrame:
    """Names that differ only in case or outer white space, with the spelling to keep.

    ``records`` counts as used spellings those in ``column``. Kept is the one
    registered first, else the most used, else the smallest text. Records are
    counted by exact spelling before anything is compared.
    """
    used = records.groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).alias("records"))
    known = registry.groupBy(F.col(name_col).alias("spelling")).agg(F.min("id").alias("registered_id"))
    both = known.join(used, "spelling", "full_outer").withColumns(
        {"_same": F.upper(F.regexp_replace("spelling", _OUTER_SPACE, "")), "records": F.coalesce("records", F.lit(0))}
    )
    rank = F.struct(F.col("registered_id").isNull(), "registered_id", -F.col("records"), "spelling")
    groups = both.where(F.col("_same") != "").groupBy("_same").agg(F.min_by("spelling", rank).alias("kept"), F.count(F.lit(1)).alias("_n"))
    return both.join(groups.where("_n > 1"), "_same").select(F.lit(kind).alias("kind"), "spelling", "kept", "registered_id", "records")
