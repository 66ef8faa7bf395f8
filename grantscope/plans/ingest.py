"""Typed ingest of the entity tables with quarantine of rule-breaking rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.plans.common import as_tables
from grantscope.plans.integrity import missing_keys, not_null_checks, type_bound_checks
from grantscope.schema import ENTITY_TABLES, FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, UNIQUE_COLUMNS
from grantscope.session import output_root
from grantscope.sources.store import DatasetStore, keep, new_version

TALLY_SCHEMA = (
    "table_name string, rows_read bigint, rows_duplicate bigint, rows_quarantined bigint, rows_kept bigint"
)


def _flag(df: DataFrame, keys: DataFrame, columns: tuple[str, ...], flag: str) -> DataFrame:
    """Mark the rows whose value(s) in `columns` are among `keys`.

    A null matches nothing. Rows with one are dealt out by all their values, so
    that they do not gather in one task.
    """
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    place = F.when(present, F.xxhash64(*columns)).otherwise(F.xxhash64(*df.columns))
    marked = keys.select(*columns, F.xxhash64(*columns).alias("_place"), F.lit(True).alias(flag))
    return df.withColumn("_place", place).join(marked, [*columns, "_place"], "left").drop("_place")


def _repeated_keys(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Non-null value(s) in `columns` that occur on several rows."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return df.filter(present).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)


def classify(t, table: str) -> DataFrame:
    """Distinct rows of `table` with `rules`, the array of every rule broken."""
    columns = SCHEMAS[table].fieldNames()
    rows = distinct = t[table].distinct()
    rules: list[Column] = []
    for failed, rule, column, _ in not_null_checks(table) + type_bound_checks(table):
        rules.append(F.when(F.coalesce(failed, F.lit(False)), F.lit(f"{rule}:{column}")))

    rows = _flag(rows, _repeated_keys(distinct, PRIMARY_KEYS[table]), PRIMARY_KEYS[table], "_pk")
    rules.append(F.when(F.col("_pk"), F.lit("primary_key:" + ",".join(PRIMARY_KEYS[table]))))
    for i, (owner, column) in enumerate(UNIQUE_COLUMNS):
        if owner == table:
            rows = _flag(rows, _repeated_keys(distinct, (column,)), (column,), f"_u{i}")
            rules.append(F.when(F.col(f"_u{i}"), F.lit(f"unique:{column}")))
    for i, (child, column, parent, parent_column) in enumerate(FOREIGN_KEYS):
        if child == table:
            rows = _flag(rows, missing_keys(t[table], column, t[parent], parent_column), (column,), f"_fk{i}")
            rules.append(F.when(F.col(f"_fk{i}"), F.lit(f"foreign_key:{column}")))
    if table == "contract":
        owners = (
            t.scholarship.select("scholarship_id", F.col("project_id").alias("_owner"))
            .filter(F.col("scholarship_id").isNotNull())
        )
        mismatched = (
            distinct.select("contract_id", "scholarship_id", "project_id")
            .filter(F.col("scholarship_id").isNotNull())
            .join(owners, "scholarship_id", "inner")
            .filter(~F.col("project_id").eqNullSafe(F.col("_owner")))
            .select("contract_id", "scholarship_id", "project_id")
            .distinct()
            .withColumn("_sp", F.lit(True))
        )
        rows = rows.join(mismatched, ["contract_id", "scholarship_id", "project_id"], "left")
        rules.append(F.when(F.col("_sp"), F.lit("scholarship_project:scholarship_id")))
    return rows.select(*columns, F.array_compact(F.array(*rules)).alias("rules"))


def ingest_typed_tables(source, root=None, out: str | None = None) -> DataFrame:
    """Read the eight entity tables with their declared schemas, drop exact
    repeated rows, quarantine distinct rows that break any rule (with every
    rule they break), and write clean tables, quarantine and tally to a new
    version under `out`. The version is committed only after all tables are
    written, so a failed run leaves the previous clean tables current.
    Returns the per-table tally as written.
    """
    t = as_tables(source, root)
    spark = t.spark
    store = DatasetStore(spark, out or output_root(spark, "ingest"))
    version = new_version()
    counts = {}
    tallies = []
    for table in ENTITY_TABLES:
        # Classified once: the clean and quarantine writes both read the
        # kept rows instead of repeating the key and reference shuffles.
        classified = keep(spark, classify(t, table), f"classified_{table}")
        clean_path = store.write(
            classified.filter(F.size("rules") == 0).drop("rules"), version, f"clean/{table}"
        )
        quarantine_path = store.write(
            classified.filter(F.size("rules") > 0), version, f"quarantine/{table}"
        )
        kept = spark.read.parquet(clean_path).count()
        quarantined = spark.read.parquet(quarantine_path).count()
        read = t[table].count()
        tallies.append((table, read, read - kept - quarantined, quarantined, kept))
        counts[f"clean/{table}"] = kept
        counts[f"quarantine/{table}"] = quarantined
    tally = spark.createDataFrame(tallies, TALLY_SCHEMA)
    tally_path = store.write(tally.coalesce(1), version, "tally")
    counts["tally"] = len(tallies)
    store.commit(version, counts)
    return spark.read.schema(TALLY_SCHEMA).parquet(tally_path)
