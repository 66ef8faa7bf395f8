"""Ordered scans inside groups that stay balanced when one group is huge.

`Window.partitionBy(g).orderBy(o)` sends every row of a group to one task, so
a researcher or project holding a third of all rows would be sorted by a
single core. Here the rows are range-partitioned on the whole sort key
(group, order columns), which splits a hot group across many partitions.
Each partition is scanned once in Arrow batches; the run of a group that
starts in an earlier partition is completed with a boundary table holding at
most two rows per partition (the first and last group run of each), whose
size is bounded by the partition count, never by the data.

The scan output is checkpointed to the session's shared checkpoint folder so
that the rows and the boundary table come from one and the same execution.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantscope.session import checkpoint_dir, ship_package

_KIND = "_scan_kind"
_SUM = "_scan_sum"
_HEAD = "_scan_head"
_FIRST = "_scan_first_group"


def _sort_exprs(group_cols, order):
    exprs = [F.col(g).asc_nulls_first() for g in group_cols]
    for col, ascending in order:
        exprs.append(F.col(col).asc_nulls_first() if ascending else F.col(col).desc_nulls_last())
    return exprs


def _same(a, b) -> bool:
    if a is None or (isinstance(a, float) and np.isnan(a)):
        return b is None or (isinstance(b, float) and np.isnan(b))
    return a == b


def _make_scanner(columns, group_cols, order_cols, sum_col, lag_cols):
    seg_cols = [f"_scan_seg_{c}" for c in order_cols]
    prev_cols = [f"_scan_prev_{c}" for c in lag_cols]
    out_cols = columns + [_SUM] + prev_cols + [_HEAD, _FIRST] + seg_cols + [_KIND]

    def scan(batches):
        started = False
        cur_group = None  # group of the current run
        cur_start = None  # order key of the current run's first row
        cur_sum = 0  # running sum of the current run so far
        cur_last = None  # lag values of the last row seen
        part_start = None  # order key of the partition's first row
        first_run = None  # (group, start, sum, last values) once the first run ends
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            change = np.zeros(n, dtype=bool)
            for g in group_cols:
                col = pdf[g]
                prev = col.shift(1)
                change |= ~((col == prev) | (col.isna() & prev.isna())).to_numpy()
            if started:
                row0 = tuple(pdf[g].iloc[0] for g in group_cols)
                change[0] = not all(_same(a, b) for a, b in zip(row0, cur_group))
            else:
                change[0] = True
                part_start = tuple(pdf[c].iloc[0] for c in order_cols)
            seg = np.cumsum(change)
            out = pdf.copy()

            if sum_col is not None:
                vals = pdf[sum_col].fillna(0).astype("int64")
                local = vals.groupby(seg).cumsum().to_numpy()
                if not change[0]:
                    local = local + np.where(seg == 0, cur_sum, 0)
            else:
                local = np.zeros(n, dtype="int64")
            out[_SUM] = local
            for c, pc in zip(lag_cols, prev_cols):
                shifted = pdf[c].astype(object).shift(1)
                shifted[change] = None
                if not change[0]:
                    shifted.iloc[0] = cur_last[c]
                out[pc] = shifted.where(shifted.notna(), None)
            head = np.zeros(n, dtype=bool)
            head[0] = not started
            out[_HEAD] = head

            # rows of the partition's first group run, and the end of that run
            in_first = np.zeros(n, dtype=bool)
            if first_run is None:
                first_id = seg[0]
                if started and change[0]:
                    first_run = (cur_group, part_start, cur_sum, cur_last)
                else:
                    in_first = seg == first_id
                    ends = np.flatnonzero(change & (seg > first_id))
                    if len(ends):
                        k = ends[0] - 1
                        first_run = (
                            tuple(pdf[g].iloc[k] for g in group_cols),
                            part_start,
                            int(local[k]),
                            {c: pdf[c].iloc[k] for c in lag_cols},
                        )
            out[_FIRST] = in_first
            for i, sc in enumerate(seg_cols):
                key = np.empty(n, dtype=object)
                key[:] = None
                key[in_first] = part_start[i]
                out[sc] = key
            out[_KIND] = "r"

            starts = np.flatnonzero(change)
            if len(starts):
                k = starts[-1]
                cur_start = tuple(pdf[c].iloc[k] for c in order_cols)
            cur_group = tuple(pdf[g].iloc[-1] for g in group_cols)
            cur_sum = int(local[-1])
            cur_last = {c: pdf[c].iloc[-1] for c in lag_cols}
            started = True
            yield out[out_cols]

        if not started:
            return
        runs = [(cur_group, part_start, cur_sum, cur_last)]
        if first_run is not None:
            runs = [first_run, (cur_group, cur_start, cur_sum, cur_last)]
        rows = []
        for group, key, total, last in runs:
            row = dict.fromkeys(out_cols)
            row.update(zip(group_cols, group))
            row[_SUM] = total
            for c, pc in zip(lag_cols, prev_cols):
                row[pc] = last[c]
            row[_HEAD] = False
            row[_FIRST] = False
            row.update(zip(seg_cols, key))
            row[_KIND] = "s"
            rows.append(row)
        yield pd.DataFrame(rows, columns=out_cols)

    return scan, seg_cols, prev_cols


def grouped_scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[tuple[str, bool]],
    *,
    sum_col: str | None = None,
    sum_out: str | None = None,
    lag_cols: Sequence[str] = (),
    lag_prefix: str = "prev_",
) -> DataFrame:
    """Running sum and previous-row values within ordered groups.

    `order` is a list of (column, ascending) that must order the rows of a
    group totally (end it with a unique id). Adds `sum_out`, the inclusive
    running sum of the integral column `sum_col`, and `lag_prefix + c` for
    each `c` in `lag_cols`, the value on the previous row of the same group
    (null on a group's first row). Rows are returned in no particular order.
    """
    group_cols = list(group_cols)
    order = list(order)
    order_cols = [c for c, _ in order]
    lag_cols = list(lag_cols)
    columns = df.columns
    spark = df.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)

    scan, seg_cols, prev_cols = _make_scanner(columns, group_cols, order_cols, sum_col, lag_cols)
    fields = {f.name: f.dataType for f in df.schema.fields}
    out_schema = T.StructType(
        [T.StructField(c, fields[c], True) for c in columns]
        + [T.StructField(_SUM, T.LongType(), True)]
        + [T.StructField(pc, fields[c], True) for c, pc in zip(lag_cols, prev_cols)]
        + [T.StructField(_HEAD, T.BooleanType(), True), T.StructField(_FIRST, T.BooleanType(), True)]
        + [T.StructField(sc, fields[c], True) for c, sc in zip(order_cols, seg_cols)]
        + [T.StructField(_KIND, T.StringType(), True)]
    )
    exprs = _sort_exprs(group_cols, order)
    ranged = df.repartitionByRange(*exprs).sortWithinPartitions(*exprs)
    scanned = ranged.mapInPandas(scan, out_schema).checkpoint(eager=True)

    segs = scanned.filter(F.col(_KIND) == "s")
    seg_order = [
        F.col(sc).asc_nulls_first() if asc else F.col(sc).desc_nulls_last()
        for sc, (_, asc) in zip(seg_cols, order)
    ]
    w = Window.partitionBy(*group_cols).orderBy(*seg_order)
    carry = segs.select(
        *[F.col(g).alias(f"_scan_cg_{g}") for g in group_cols],
        *[F.col(sc).alias(f"_scan_ck_{sc}") for sc in seg_cols],
        F.coalesce(F.sum(_SUM).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_scan_carry_sum"
        ),
        *[F.lag(pc).over(w).alias(f"_scan_carry_{pc}") for pc in prev_cols],
    )
    rows = scanned.filter(F.col(_KIND) == "r")
    cond = [rows[g].eqNullSafe(carry[f"_scan_cg_{g}"]) for g in group_cols] + [
        rows[sc].eqNullSafe(carry[f"_scan_ck_{sc}"]) for sc in seg_cols
    ]
    # At most two boundary rows per partition: bounded by the partition count.
    joined = rows.join(F.broadcast(carry), cond, "left")
    result = [F.col(c) for c in columns]
    if sum_col is not None:
        result.append(
            (F.col(_SUM) + F.coalesce(F.col("_scan_carry_sum"), F.lit(0))).alias(sum_out or f"{sum_col}_running")
        )
    for c, pc in zip(lag_cols, prev_cols):
        result.append(
            F.when(F.col(_HEAD), F.col(f"_scan_carry_{pc}")).otherwise(F.col(pc)).alias(lag_prefix + c)
        )
    return joined.select(*result)


def dense_rank_table(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    out_col: str,
    descending: bool = True,
    count_out: str | None = None,
) -> DataFrame:
    """Distinct (group, value) pairs with the dense rank of the value in its
    group (1 = highest when descending), and with `count_out` (when given)
    the number of rows of `df` holding each pair.

    The pairs come from a partial aggregation, which reduces a hot group
    map-side instead of moving all its rows to one task; the rank is the
    running count of distinct values in rank order.
    """
    group_cols = list(group_cols)
    counts = [F.count(F.lit(1)).alias(count_out)] if count_out else []
    distinct = df.groupBy(*group_cols, value_col).agg(F.lit(1).alias("_one"), *counts)
    return grouped_scan(
        distinct, group_cols, [(value_col, not descending)], sum_col="_one", sum_out=out_col
    ).drop("_one")


def dense_rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    out_col: str,
    descending: bool = True,
) -> DataFrame:
    """`df` with the dense rank of `value_col` inside each group (1 = highest
    when descending), attached with an equi-join on (group, value)."""
    ranks = dense_rank_table(df, group_cols, value_col, out_col, descending)
    return df.join(ranks, [*group_cols, value_col], "inner")
