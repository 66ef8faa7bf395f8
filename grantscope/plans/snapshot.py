"""Dated, verifiable snapshots of every table, and all-or-nothing restores.

A table's checksum is the sum, as an exact decimal, of a 64-bit hash of each
row's JSON form (field names included, so nulls in different columns do not
collide) together with the row count. A sum does not depend on row order or
file layout, so equal multisets give equal checksums, and it is computed by a
partial aggregation, never by collecting rows. The manifest is written after
every table, so a snapshot without a manifest is incomplete and is never read.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.plans.common import as_tables
from grantscope.plans.integrity import integrity_violations
from grantscope.schema import ENTITY_TABLES, SCHEMAS, STORED_RESULTS
from grantscope.session import output_root
from grantscope.sources.store import new_version
from grantscope.sources.warehouse import Warehouse

MANIFEST_SCHEMA = "snapshot_date date, table_name string, rows bigint, checksum string"


def table_checksum(df: DataFrame) -> DataFrame:
    """One row (rows, checksum) for the multiset of rows of `df`."""
    row_hash = F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    second = F.hash(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.concat_ws(
            ":",
            F.coalesce(F.sum(row_hash.cast("decimal(38,0)")), F.lit(0)).cast("string"),
            F.coalesce(F.sum(second.cast("decimal(38,0)")), F.lit(0)).cast("string"),
        ).alias("checksum"),
    )


def _as_date(as_of) -> dt.date:
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


def snapshot_export(
    source, root=None, as_of=None, out: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Copy every entity table and every stored result present, zstd
    compressed, under `<out>/snapshot=<as_of>/`, then write the manifest of
    row counts and checksums, which marks the snapshot complete. Returns the
    manifest."""
    t = as_tables(source, root)
    spark = t.spark
    day = _as_date(as_of)
    wh = Warehouse.shared(t, warehouse)
    current = wh.tables()
    frames = {name: current[name] for name in ENTITY_TABLES}
    for name in STORED_RESULTS:
        stored = wh.stored(name)
        if stored is not None:
            frames[name] = stored
    base = os.path.join(out or os.path.join(output_root(spark, "snapshot_export"), new_version()), f"snapshot={day}")
    manifest = []
    for name, df in frames.items():
        path = os.path.join(base, name)
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        back = spark.read.parquet(path)
        summary = table_checksum(back).collect()[0]
        manifest.append((day, name, summary["rows"], summary["checksum"]))
    spark.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
        os.path.join(base, "_manifest")
    )
    return spark.read.schema(MANIFEST_SCHEMA).parquet(os.path.join(base, "_manifest"))


def verify_snapshot(spark, snapshot_path: str) -> DataFrame:
    """(table_name, rows, verified) for every table listed in the manifest;
    a missing table reads as 0 rows and is not verified. Other faults of the
    storage are raised: they say nothing about the snapshot."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(os.path.join(snapshot_path, "_manifest")).collect()
    rows = []
    for entry in manifest:
        path = os.path.join(snapshot_path, entry["table_name"])
        try:
            back = spark.read.parquet(path)
            if entry["table_name"] in SCHEMAS:
                back = back.select(*SCHEMAS[entry["table_name"]].fieldNames())
            summary = table_checksum(back).collect()[0]
            count, checksum = summary["rows"], summary["checksum"]
        except AnalysisException as fault:
            if fault.getCondition() != "PATH_NOT_FOUND":
                raise
            count, checksum = 0, None
        rows.append(
            (entry["table_name"], count, count == entry["rows"] and checksum == entry["checksum"])
        )
    return spark.createDataFrame(rows, "table_name string, rows bigint, verified boolean")


def snapshot_restore(spark, snapshot_path: str, tables=None, warehouse: str | None = None) -> DataFrame:
    """Verify every table of a snapshot before restoring any; restore all of
    them (as one warehouse version, with the integrity listing of the restored
    tables) only when all verify, otherwise nothing. Returns (table_name,
    rows, verified, restored)."""
    checks = verify_snapshot(spark, snapshot_path)
    results = checks.collect()
    restored = bool(results) and all(r["verified"] for r in results)
    if restored:
        frames = {}
        for r in results:
            df = spark.read.parquet(os.path.join(snapshot_path, r["table_name"]))
            if r["table_name"] in SCHEMAS:
                df = df.select(*SCHEMAS[r["table_name"]].fieldNames())
            frames[r["table_name"]] = df
        source = tables if tables is not None else as_tables(spark, snapshot_path)
        wh = Warehouse.open(source, warehouse, "snapshot_restore")
        restored_tables = source.replace(**{k: v for k, v in frames.items() if k in SCHEMAS})
        frames["integrity_violations"] = integrity_violations(restored_tables)
        wh.publish(frames, note="snapshot_restore:0")
    return checks.withColumn("restored", F.lit(restored))
