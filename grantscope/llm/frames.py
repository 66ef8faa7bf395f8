"""Reading corpus tables, keeping intermediate tables where executors share them, and columns of vectors."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.session import checkpoint_dir
from grantscope.sources.store import keep

#: Bits in one of Spark's bitmaps, bits given to each listed key, and bitmaps (4 KB each) sent to every executor at most.
BITMAP, BITS_PER_KEY, MOST_BITMAPS = 32768, 16, 8192


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the dataset by name."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def keep_dealt(spark: SparkSession, frame: DataFrame, name: str, key: str) -> DataFrame:
    """Like `keep`, with the rows dealt to files by `key`, so that joins on it need not shuffle them again."""
    table = f"{name}_{uuid.uuid4().hex}"
    path = f"{checkpoint_dir(spark)}/tables/{table}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    frame.write.bucketBy(buckets, key).option("path", path).saveAsTable(table)
    kept = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only the name goes; the files stay, as those of `keep` do
    return kept


def part_by_keys(rows: DataFrame, key: str, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`rows` in two parts: those whose `key` may be in `listed`, and all others, whose key surely is not.

    A join with a long list moves every row to its key. This compares hashes
    with bitmaps instead, about two bytes for each listed key, so that only the
    first part, which holds few rows besides the listed ones, is left to join.
    Past `MOST_BITMAPS` more rows fall into the first part. `listed` is read
    twice and has the column `key`; keys are never null.
    """
    maps = min(listed.count() * BITS_PER_KEY // BITMAP + 1, MOST_BITMAPS)
    place = F.pmod(F.xxhash64(key), F.lit(maps * BITMAP))
    map_, bit = F.floor(place / BITMAP), place % BITMAP
    bitmaps = listed.select(map_.alias("map_"), bit.alias("bit_")).groupBy("map_").agg(
        F.bitmap_construct_agg("bit_").alias("bits_"))
    marked = rows.withColumn("map_", map_).join(F.broadcast(bitmaps), "map_", "left")
    byte = F.conv(F.hex(F.substring("bits_", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    may = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return marked.where(may).select(*rows.columns), marked.where(~may).select(*rows.columns)


def binary_rows(values: np.ndarray) -> pa.Array:
    """A binary column that holds the bytes of each row of a matrix."""
    size = values.shape[1] * values.itemsize
    offsets = np.arange(len(values) + 1, dtype=np.int32) * size
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(values), buffers)


def matrix(column: pa.Array, kind: str) -> np.ndarray:
    """The matrix whose rows a binary column without nulls holds."""
    if len(column) == 0:
        return np.empty((0, 0), kind)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data.view(kind).reshape(len(column), -1)


def finite(vector: Column) -> Column:
    """True for vectors without null, infinite or undefined components; false for null and empty ones."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(whole & (F.size(vector) > 0), F.lit(False))


def common_size(vectors: DataFrame, vector: str) -> int | None:
    """The length that most vectors have, the larger one of ties; None for an empty table."""
    size = F.size(vector).alias("size")
    first = vectors.groupBy(size).count().orderBy(F.desc("count"), F.desc("size")).first()
    return None if first is None else first["size"]
