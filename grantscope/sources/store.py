"""A versioned folder of datasets with an append-only manifest.

Each write goes to a new version folder (`<root>/v=<version>/<dataset>`),
never over an existing one. A version becomes visible only when its manifest
rows are appended to `<root>/_manifest`, in one Spark write, after every
dataset of the version is written. A run that stops half way leaves an
unlisted folder and the previous version stays current; readers always see
whole versions.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantscope.session import checkpoint_dir

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType(), False),
        T.StructField("dataset", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("rows", T.LongType(), True),
        T.StructField("checksum", T.StringType(), True),
        T.StructField("note", T.StringType(), True),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)


def keep(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    Unlike `checkpoint()` this computes the rows once and stores them as
    compressed columns. A lost executor costs no recomputation of what came
    before. The files stay until the checkpoint folder is cleaned.
    """
    path = f"{checkpoint_dir(spark)}/tables/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def new_version() -> str:
    """A sortable, unique version id (UTC time, then a random suffix)."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class DatasetStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return os.path.join(self.root, "_manifest")

    def path(self, version: str, dataset: str) -> str:
        return os.path.join(self.root, f"v={version}", dataset)

    def write(
        self,
        df: DataFrame,
        version: str,
        dataset: str,
        *,
        partition_by: list[str] | None = None,
        compression: str | None = None,
    ) -> str:
        """Write one dataset of a version; fails rather than overwrite."""
        path = self.path(version, dataset)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if compression:
            writer = writer.option("compression", compression)
        writer.parquet(path)
        return path

    def commit(
        self,
        version: str,
        datasets: dict[str, int | None],
        *,
        checksums: dict[str, str] | None = None,
        note: str = "",
    ) -> None:
        """Publish a version: one manifest row per dataset, appended at once."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        checksums = checksums or {}
        rows = [
            (version, name, self.path(version, name), count, checksums.get(name), note, now)
            for name, count in datasets.items()
        ]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.manifest_path
        )

    def manifest(self) -> DataFrame | None:
        """The manifest, or None before the first commit; any other fault is raised."""
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except AnalysisException as fault:
            if fault.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def current(self, dataset: str, note: str | None = None):
        """The latest committed manifest row of a dataset, or None."""
        manifest = self.manifest()
        if manifest is None:
            return None
        rows = manifest.filter(F.col("dataset") == dataset)
        if note is not None:
            rows = rows.filter(F.col("note") == note)
        latest = rows.orderBy(F.col("version").desc()).limit(1).collect()
        return latest[0] if latest else None

    def read(self, dataset: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The current version of a dataset, or None when it was never committed."""
        row = self.current(dataset)
        if row is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(row["path"])

    def versions(self) -> list[str]:
        manifest = self.manifest()
        if manifest is None:
            return []
        return [r["version"] for r in manifest.select("version").distinct().orderBy("version").collect()]
