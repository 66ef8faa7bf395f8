"""Physical layouts that make frequent joins and filters cheap.

Spark reads Parquet without secondary indexes; the same effect comes from how
rows are laid out: bucketing co-locates join keys so later joins skip the
shuffle, range clustering keeps min/max statistics selective so a date filter
skips files, and partitioning on a predicate or a normalized value lets a
filter on it read one folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.text import lower_is
from grantscope.functions.vocabulary import LINK_STIPEND, PUBLIC_FUNDER
from grantscope.plans.common import as_tables
from grantscope.schema import SCHEMAS
from grantscope.session import output_root
from grantscope.sources.store import new_version

LAYOUT_SCHEMA = "dataset string, rows bigint"

BUCKETED = (
    ("contract_by_researcher", "contract", "researcher_id"),
    ("contract_by_project", "contract", "project_id"),
    ("scholarship_by_project", "scholarship", "project_id"),
    ("publication_by_project", "publication", "project_id"),
    ("funding_by_project", "funding", "project_id"),
)

# (dataset, table, (key, second column), tiebreak): the tiebreak completes the
# sort key with the row's own key so that even one repeated (key, second)
# value can be split across files.
COMPOSITE_SORTED = (
    ("contract_by_researcher_project", "contract", ("researcher_id", "project_id"), "contract_id"),
    ("scholarship_by_project_amount", "scholarship", ("project_id", "amount"), "scholarship_id"),
    ("publication_by_project_date", "publication", ("project_id", "published_on"), "publication_id"),
    ("funding_by_project_amount", "funding", ("project_id", "amount"), "funder_id"),
)

# Frequent filters: stipend contracts, large funding, public funders.
LARGE_FUNDING = 100_000


def _base(spark, out, job):
    return out or os.path.join(output_root(spark, job), new_version())


def layout_bucketed(source, root=None, n: int = 16, out: str | None = None, database: str = "default") -> DataFrame:
    """Write each dataset bucketed and sorted by its join key, as a catalog
    table stored under `out`; joins of two tables bucketed alike on the key
    need no shuffle. Returns (dataset, rows) as read back."""
    t = as_tables(source, root)
    spark = t.spark
    base = _base(spark, out, "layout_bucketed")
    suffix = os.path.basename(base.rstrip("/")).replace("-", "_").replace("T", "_").lower()
    rows = []
    for dataset, table, key in BUCKETED:
        name = f"{database}.{dataset}_{suffix}"
        (
            # Dealt by the hash the buckets use, so each bucket is one file.
            t[table]
            .repartition(n, key)
            .write.mode("errorifexists")
            .bucketBy(n, key)
            .sortBy(key)
            .option("path", os.path.join(base, dataset))
            .saveAsTable(name)
        )
        rows.append((dataset, spark.table(name).count()))
    return spark.createDataFrame(rows, LAYOUT_SCHEMA)


def layout_composite_sorted(source, root=None, out: str | None = None) -> DataFrame:
    """Write four tables range-clustered and sorted by a key and a second
    column: all rows of one key lie in one file, sorted by the second column,
    and the files' key ranges do not overlap, so a filter on the key reads one
    file. A hub researcher or project therefore fills a file of its own."""
    t = as_tables(source, root)
    spark = t.spark
    base = _base(spark, out, "layout_composite_sorted")
    rows = []
    for dataset, table, (first, second), tiebreak in COMPOSITE_SORTED:
        path = os.path.join(base, dataset)
        order = [F.col(first).asc_nulls_first(), F.col(second).asc_nulls_first(), F.col(tiebreak).asc_nulls_first()]
        (
            t[table]
            .repartitionByRange(order[0])
            .sortWithinPartitions(*order)
            .write.mode("errorifexists")
            .parquet(path)
        )
        rows.append((dataset, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, LAYOUT_SCHEMA)


def write_by_expiry(contracts: DataFrame, base: str) -> DataFrame:
    """Write contracts clustered by expiry under `base`, and list what each file holds.

    The list (`contract_by_expiry_files`) has one row per file with its first
    and last signing and expiry dates, for `contracts_by_expiry` to choose
    files by. Returns the contracts as written."""
    spark = contracts.sparkSession
    path = os.path.join(base, "contract_by_expiry")
    (
        contracts.repartitionByRange("expires_on", "contract_id")
        .sortWithinPartitions("expires_on", "contract_id")
        .write.mode("errorifexists")
        .parquet(path)
    )
    written = spark.read.schema(contracts.schema).parquet(path)
    (
        written.groupBy(F.col("_metadata.file_name").alias("file"))
        .agg(
            F.min("signed_on").alias("first_signed"),
            F.max("signed_on").alias("last_signed"),
            F.min("expires_on").alias("first_expiry"),
            F.max("expires_on").alias("last_expiry"),
        )
        .coalesce(1)
        .write.mode("errorifexists")
        .parquet(os.path.join(base, "contract_by_expiry_files"))
    )
    return written


def contracts_by_expiry(spark, base: str, files: Column) -> DataFrame:
    """Contracts from the layout at `base`, reading only the files for which `files` holds."""
    listed = spark.read.parquet(os.path.join(base, "contract_by_expiry_files"))
    chosen = [r["file"] for r in listed.filter(files).select("file").collect()]
    paths = [os.path.join(base, "contract_by_expiry", name) for name in chosen]
    if not paths:
        return spark.createDataFrame([], SCHEMAS["contract"])
    return spark.read.schema(SCHEMAS["contract"]).parquet(*paths)


def layout_date_clustered(source, root=None, out: str | None = None) -> DataFrame:
    """Write contracts range-partitioned and sorted by expiry: file ranges of
    expires_on meet at most at their ends, so a date-range filter skips files
    by their Parquet statistics. The contract id completes the range key, so
    a date shared by a great many contracts is split over several files."""
    t = as_tables(source, root)
    written = write_by_expiry(t.contract, _base(t.spark, out, "layout_date_clustered"))
    return t.spark.createDataFrame([("contract_by_expiry", written.count())], LAYOUT_SCHEMA)


HOT_SUBSETS = (
    ("contract", lambda: F.col("link_type") == F.lit(LINK_STIPEND)),
    ("funding", lambda: F.col("amount") > F.lit(LARGE_FUNDING)),
    ("funder", lambda: lower_is("funder_type", PUBLIC_FUNDER)),
)


def layout_hot_subset(source, root=None, out: str | None = None) -> DataFrame:
    """Write three tables partitioned by the value of a frequent filter, so a
    query on the subset reads only its folder. Returns (dataset, in_subset,
    rows) for the values that occur.

    Spark does not infer booleans from folder names, so a reader of these
    tables sees `in_subset` as the text 'true' or 'false' and filters with
    `in_subset = 'true'` (or passes a schema that declares it boolean)."""
    t = as_tables(source, root)
    spark = t.spark
    base = _base(spark, out, "layout_hot_subset")
    frames = []
    for dataset, predicate in HOT_SUBSETS:
        path = os.path.join(base, dataset)
        t[dataset].withColumn("in_subset", predicate()).write.mode("errorifexists").partitionBy(
            "in_subset"
        ).parquet(path)
        frames.append(
            spark.read.parquet(path)
            .groupBy("in_subset")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(dataset).alias("dataset"), F.col("in_subset").cast("boolean"), "rows")
        )
    out_df = frames[0]
    for f in frames[1:]:
        out_df = out_df.unionByName(f)
    return out_df


NORMALIZED = (("funder", "funder_type"), ("scholarship", "category"))


def layout_normalized_partition(source, root=None, out: str | None = None) -> DataFrame:
    """Write funders by lower-cased type and scholarships by lower-cased
    category (accents and blanks kept), partitioned on that derived value;
    the original columns stay in the files. Returns (dataset,
    partition_value, rows)."""
    t = as_tables(source, root)
    spark = t.spark
    base = _base(spark, out, "layout_normalized_partition")
    frames = []
    for dataset, column in NORMALIZED:
        path = os.path.join(base, dataset)
        derived = f"{column}_normalized"
        t[dataset].withColumn(derived, F.lower(column)).write.mode("errorifexists").partitionBy(
            derived
        ).parquet(path)
        back = spark.read.parquet(path)
        frames.append(
            back.groupBy(F.lower(column).alias("partition_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(dataset).alias("dataset"), "partition_value", "rows")
        )
    return frames[0].unionByName(frames[1])


LAYOUT_BUCKETED_SQL = """
SELECT 'contract_by_researcher' AS dataset, COUNT(*) AS rows FROM contract
UNION ALL SELECT 'contract_by_project', COUNT(*) FROM contract
UNION ALL SELECT 'scholarship_by_project', COUNT(*) FROM scholarship
UNION ALL SELECT 'publication_by_project', COUNT(*) FROM publication
UNION ALL SELECT 'funding_by_project', COUNT(*) FROM funding
"""

LAYOUT_COMPOSITE_SORTED_SQL = """
SELECT 'contract_by_researcher_project' AS dataset, COUNT(*) AS rows FROM contract
UNION ALL SELECT 'scholarship_by_project_amount', COUNT(*) FROM scholarship
UNION ALL SELECT 'publication_by_project_date', COUNT(*) FROM publication
UNION ALL SELECT 'funding_by_project_amount', COUNT(*) FROM funding
"""

LAYOUT_DATE_CLUSTERED_SQL = """
SELECT 'contract_by_expiry' AS dataset, COUNT(*) AS rows FROM contract
"""

LAYOUT_HOT_SUBSET_SQL = """
SELECT 'contract' AS dataset, link_type = 'Bolsista' AS in_subset, COUNT(*) AS rows FROM contract GROUP BY 2
UNION ALL SELECT 'funding', amount > 100000, COUNT(*) FROM funding GROUP BY 2
UNION ALL SELECT 'funder', lower(funder_type) = 'público', COUNT(*) FROM funder GROUP BY 2
"""

LAYOUT_NORMALIZED_PARTITION_SQL = """
SELECT 'funder' AS dataset, lower(funder_type) AS partition_value, COUNT(*) AS rows FROM funder GROUP BY 2
UNION ALL SELECT 'scholarship', lower(category), COUNT(*) FROM scholarship GROUP BY 2
"""
