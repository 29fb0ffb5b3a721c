"""Surrogate keys for new dimension and fact rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_new_ids(
    rows: DataFrame,
    key_cols: list[str],
    start_after: int,
    id_col: str = "id",
    buckets: int = 1024,
    needs_id: Column | None = None,
) -> DataFrame:
    """Give each row (unique on ``key_cols``) an id greater than ``start_after``.

    Rows are hashed into ``buckets`` groups and numbered inside their group in
    key order; the id interleaves groups, ``start_after + (n - 1) * buckets +
    group + 1``. Ids are unique, never collide with existing ids up to
    ``start_after``, depend only on the keys (so a recomputed task or a rerun
    yields the same ids), and need no global sort or single-task numbering.

    With ``needs_id``, only rows where it is true are numbered; the others
    keep their ``id_col`` (one pass over a mix of old and new rows).
    """
    flag = F.lit(True) if needs_id is None else F.coalesce(needs_id, F.lit(False))
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(buckets))
    numbered = (
        rows.withColumn("_id_new", flag)
        .withColumn("_id_bucket", bucket)
        .withColumn(
            "_id_rank",
            F.row_number().over(Window.partitionBy("_id_bucket", "_id_new").orderBy(*key_cols)),
        )
    )
    new_id: Column = (
        F.lit(start_after).cast("bigint")
        + (F.col("_id_rank") - 1) * F.lit(buckets)
        + F.col("_id_bucket")
        + 1
    ).cast("bigint")
    if needs_id is None:
        out = numbered.withColumn(id_col, new_id)
    else:
        out = numbered.withColumn(id_col, F.when(F.col("_id_new"), new_id).otherwise(F.col(id_col)))
    return out.drop("_id_new", "_id_bucket", "_id_rank")
