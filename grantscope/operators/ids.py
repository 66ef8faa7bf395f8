"""Surrogate ids for appended rows.

New ids are the current maximum plus a dense 1-based rank of the new rows in
a given order. The rows are range-partitioned and sorted by that order, each
task numbers its own rows, and the number of rows in the tasks before it is
added. A large batch never passes through one task, as it would with a global
`row_number()`, and every value stays a 64-bit integer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.session import checkpoint_dir

# monotonically_increasing_id keeps the partition number above this many bits.
ROW_BITS = 33


def dense_rank_in_order(df: DataFrame, order: Sequence[str], out_col: str) -> DataFrame:
    """`df` with `out_col` = 1, 2, 3 ... following `order` (a unique key)."""
    checkpoint_dir(df.sparkSession)
    # Checkpointed, so that the numbers and the counts come from one execution.
    placed = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_place", F.monotonically_increasing_id())
        .checkpoint()
    )
    task = F.shiftright("_place", ROW_BITS)
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task, however many rows were numbered.
    starts = (
        placed.groupBy(task.alias("_task"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_task", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    )
    in_task = F.col("_place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (
        placed.join(F.broadcast(starts), task == F.col("_task"))
        .withColumn(out_col, F.col("_before") + in_task + 1)
        .drop("_place", "_task", "_before")
    )


def max_id(df: DataFrame, column: str) -> Column:
    """The largest existing id as a scalar column (0 for an empty table)."""
    return F.coalesce(df.agg(F.max(column)).scalar(), F.lit(0).cast("long"))


def with_new_ids(table: DataFrame, rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """`rows` with `key` set to new ids above every id of `table`, without gaps, in `order`."""
    ranked = dense_rank_in_order(rows, order, "_rank")
    return ranked.withColumn(key, max_id(table, key) + F.col("_rank")).drop("_rank")
