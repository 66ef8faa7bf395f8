"""Typed readers for the model's tables and the bundle that carries them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from grantscope.schema import ENTITY_TABLES, MONEY_COLUMNS, SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of one table under a dataset root (`<root>/<name>.parquet`)."""
    return os.path.join(root, f"{name}.parquet")


def scan_typed_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema; column order is the declared one.

    The schema is given to the reader, so no file footer is sampled for types
    and a column of the wrong type fails the scan instead of being coerced.
    """
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.fieldNames())


class Tables:
    """The eight entity tables (and, on demand, the arriving tables) of one dataset.

    Tables are opened lazily, so a query that needs three tables lists only
    three folders. `replace` returns a new bundle sharing the untouched tables,
    which is how workflows express "the same tables, with these changed".
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames=None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name!r} is not in this bundle")
            self._frames[name] = scan_typed_table(self.spark, self.root, name)
        return self._frames[name]

    def with_stored_money(self) -> "Tables":
        """The same tables, with money in the types its files hold.

        A declared decimal cannot take a wider one from a file; a check that
        looks for such amounts has to read them as they are.
        """
        frames = {}
        for name, columns in MONEY_COLUMNS.items():
            if name in self._frames or self.root is None:
                continue
            path = table_path(self.root, name)
            stored = self.spark.read.parquet(path).schema
            schema = T.StructType([stored[f.name] if f.name in columns else f for f in SCHEMAS[name].fields])
            frames[name] = self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
        return self.replace(**frames)

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = {**self._frames, **frames}
        return Tables(self.spark, self.root, merged)

    def entity_frames(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in ENTITY_TABLES}


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Open the dataset rooted at `root` (one `<table>.parquet` folder per table)."""
    return Tables(spark, root)
