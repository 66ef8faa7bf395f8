"""What differs between two states of the entity tables, row by row."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantscope.plans.integrity import row_key
from grantscope.plans.snapshot import verify_snapshot
from grantscope.schema import ENTITY_TABLES, SCHEMAS

#: Texts longer than this are compared by their SHA-256 digest.
SHORT_TEXT = 64


def _short(field: T.StructField) -> Column:
    """The column, with long texts replaced by a digest, so that they are not shuffled."""
    if field.dataType != T.StringType():
        return F.col(field.name)
    digest = F.concat(F.lit("sha256 "), F.base64(F.unhex(F.sha2(F.col(field.name).cast("binary"), 256))))
    return F.when(F.length(field.name) > SHORT_TEXT, digest).otherwise(F.col(field.name)).alias(field.name)


def unpaired_rows(first: DataFrame, second: DataFrame, table: str) -> DataFrame:
    """Distinct rows that one state of a table holds more often than the other.

    Rows equal in every column, nulls included, pair off one to one;
    `rows_first` and `rows_second` count those left over on either side, so one
    of them is 0. Long texts come as digests.
    """
    fields = SCHEMAS[table].fields
    sides = [
        state.select(row_key(table).alias("row_key"), *[_short(f) for f in fields], F.lit(side).alias("_side"))
        for state, side in ((first, 1), (second, -1))
    ]
    surplus = (
        sides[0].unionByName(sides[1])
        .groupBy("row_key", *[f.name for f in fields])
        .agg(F.sum("_side").alias("_surplus"))
        .where("_surplus != 0")
    )
    return surplus.select(
        "row_key",
        *[f.name for f in fields],
        F.greatest("_surplus", F.lit(0)).alias("rows_first"),
        F.greatest(-F.col("_surplus"), F.lit(0)).alias("rows_second"),
    )


def table_differences(first: DataFrame, second: DataFrame, table: str) -> DataFrame:
    """One row per primary key whose rows differ between two states of a table.

    Whether a column's left-over values are the same on both sides is told by
    the difference of their summed 64-bit hashes. A sum is built up before the
    shuffle, so a key repeated over a great many rows is no burden to one task.
    """
    names = SCHEMAS[table].fieldNames()
    weight = (F.col("rows_first") - F.col("rows_second")).cast("decimal(18,0)")
    keys = unpaired_rows(first, second, table).groupBy("row_key").agg(
        F.sum("rows_first").alias("rows_first"),
        F.sum("rows_second").alias("rows_second"),
        *[F.sum(F.xxhash64(name).cast("decimal(19,0)") * weight).alias(name) for name in names],
    )
    same_number = F.col("rows_first") == F.col("rows_second")
    differing = F.concat_ws(",", *[F.when(~same_number | (F.col(name) != 0), F.lit(name)) for name in names])
    change = (
        F.when(F.col("rows_second") == 0, "removed").when(F.col("rows_first") == 0, "added").otherwise("changed")
    )
    return keys.select(
        F.lit(table).alias("table_name"),
        "row_key",
        change.alias("change"),
        F.when(change == "changed", differing).alias("changed_columns"),
        "rows_first",
        "rows_second",
    )


def compare_snapshots(spark: SparkSession, first: str, second: str) -> DataFrame:
    """Every primary key whose rows differ between two written snapshots.

    `first` and `second` are snapshot folders (`.../snapshot=<date>`). Both are
    verified against their manifests first; if a table is missing or fails its
    count or checksum, a ValueError names it and nothing is compared.

    Returns table_name, row_key, change ('removed', 'added' or 'changed'),
    changed_columns (for 'changed' only: the columns whose values differ, in
    table order), and rows_first and rows_second, the rows of the key without
    an equal partner in the other snapshot.
    """
    for path in (first, second):
        sound = {r["table_name"] for r in verify_snapshot(spark, path).collect() if r["verified"]}
        faulty = [name for name in ENTITY_TABLES if name not in sound]
        if faulty:
            raise ValueError(f"snapshot {path} fails its manifest: {', '.join(faulty)}")
    return reduce(
        DataFrame.unionByName,
        [
            table_differences(*[spark.read.parquet(os.path.join(path, name)) for path in (first, second)], name)
            for name in ENTITY_TABLES
        ],
    )
