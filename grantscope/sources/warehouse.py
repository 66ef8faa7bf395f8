"""Current tables of a dataset as changed by workflows, kept as versions.

A warehouse is a `DatasetStore` whose datasets are entity tables and stored
results. The current version of a table is its latest committed copy, or the
source table when no workflow has changed it yet. A workflow writes every
table it changes, and the stored results those changes make stale, into one
new version and commits them together; a run that fails before the commit
leaves the previous tables in use.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.schema import SCHEMAS
from grantscope.session import output_root
from grantscope.sources.store import DatasetStore, new_version
from grantscope.sources.tables import Tables


class Warehouse:
    def __init__(self, tables: Tables, root: str):
        self.source = tables
        self.spark = tables.spark
        self.root = root
        self.store = DatasetStore(self.spark, root)

    @classmethod
    def open(cls, tables: Tables, root: str | None, job: str) -> "Warehouse":
        """The warehouse at `root`, or a fresh one for this run of `job`."""
        if root is None:
            root = os.path.join(output_root(tables.spark, job), new_version())
        return cls(tables, root)

    @classmethod
    def shared(cls, tables: Tables, root: str | None) -> "Warehouse":
        """The warehouse at `root`, or the one that keeps this dataset's stored results.

        Every job that stores or shows results uses the same one. Workflows open
        their own, so that one job's changes do not alter another's answer.
        """
        if root is None and tables.root is None:
            return cls.open(tables, None, "stored_results")
        if root is None:
            place = hashlib.sha256(str(tables.root).encode()).hexdigest()[:16]
            root = os.path.join(output_root(tables.spark, "stored_results"), place)
        return cls(tables, root)

    def _latest(self) -> dict:
        manifest = self.store.manifest()
        if manifest is None:
            return {}
        rows = (
            manifest.groupBy("dataset")
            .agg(F.max(F.struct("version", "path", "note")).alias("_w"))
            .select("dataset", "_w.version", "_w.path", "_w.note")
            .collect()
        )
        return {r["dataset"]: r for r in rows}

    def tables(self) -> Tables:
        """The current entity and arriving tables (changed ones from the store)."""
        frames = {
            name: self.spark.read.parquet(row["path"]).select(*SCHEMAS[name].fieldNames())
            for name, row in self._latest().items()
            if name in SCHEMAS
        }
        return self.source.replace(**frames)

    def stored(self, name: str) -> DataFrame | None:
        row = self._latest().get(name)
        return None if row is None else self.spark.read.parquet(row["path"])

    def publish(self, frames: dict[str, DataFrame], note: str = "", then=None) -> dict[str, DataFrame]:
        """Write all frames into one new version, then commit them together.

        `then` takes the datasets as read back and gives further frames of the
        same version. Returns everything written, as read back.
        """
        version = new_version()
        written: dict[str, DataFrame] = {}
        counts = {}

        def write(more: dict[str, DataFrame]) -> None:
            for name, df in more.items():
                back = self.spark.read.parquet(self.store.write(df, version, name))
                if name in SCHEMAS:
                    back = back.select(*SCHEMAS[name].fieldNames())
                written[name] = back
                counts[name] = back.count()

        write(frames)
        if then is not None:
            write(then(written))
        self.store.commit(version, counts, note=note)
        return written
