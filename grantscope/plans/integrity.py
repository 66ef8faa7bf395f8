"""Whole-table integrity checks of the entity tables.

A row-at-a-time database rejects a bad row as it is written; here the same
rules are checked over whole tables (or arriving batches) as set operations,
and every violation becomes a row `(table_name, rule, column_name, row_key,
detail)`. `row_key` is the offending row's primary key as decimal text, parts
of a composite key joined by ','.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.plans.common import as_tables
from grantscope.schema import (
    ENTITY_TABLES,
    FOREIGN_KEYS,
    MONEY_COLUMNS,
    PRIMARY_KEYS,
    TEXT_LIMITS,
    UNIQUE_COLUMNS,
    required_columns,
)
from grantscope.session import checkpoint_dir, output_root
from grantscope.sources.store import DatasetStore, new_version

VIOLATION_COLUMNS = ("table_name", "rule", "column_name", "row_key", "detail")

# Largest absolute value of DECIMAL(10,2): 8 integer digits.
MONEY_LIMIT = 10**8


def row_key(table: str) -> Column:
    """The primary key as text; null when a key part is null."""
    parts = [F.col(c).cast("string") for c in PRIMARY_KEYS[table]]
    if len(parts) == 1:
        return parts[0]
    return F.concat(*[p for part in parts for p in (part, F.lit(","))][:-1])


def _violations(df: DataFrame, table: str, checks: list[tuple[Column, str, str, Column]]) -> DataFrame:
    """One output row per (input row, failed check); a check is
    (failed predicate, rule, column name, detail)."""
    if not checks:
        return _empty(df.sparkSession)
    failures = F.array_compact(
        F.array(
            *[
                F.when(
                    F.coalesce(failed, F.lit(False)),
                    F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), detail.alias("detail")),
                )
                for failed, rule, column, detail in checks
            ]
        )
    )
    return (
        df.select(row_key(table).alias("row_key"), failures.alias("_f"))
        .filter(F.size("_f") > 0)
        .select("row_key", F.explode("_f").alias("_v"))
        .select(
            F.lit(table).alias("table_name"),
            F.col("_v.rule").alias("rule"),
            F.col("_v.column_name").alias("column_name"),
            "row_key",
            F.col("_v.detail").alias("detail"),
        )
    )


def _empty(spark) -> DataFrame:
    return spark.createDataFrame([], "table_name string, rule string, column_name string, row_key string, detail string")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def not_null_checks(table: str):
    return [(F.col(c).isNull(), "not_null", c, F.lit("value is null")) for c in required_columns(table)]


def type_bound_checks(table: str):
    checks = []
    for column, limit in TEXT_LIMITS.get(table, {}).items():
        checks.append(
            (
                F.length(column) > limit,
                "length",
                column,
                F.format_string(f"length %d exceeds {limit}", F.length(column)),
            )
        )
    for column in MONEY_COLUMNS.get(table, ()):
        value = F.col(column)
        too_wide = F.abs(value) >= F.lit(MONEY_LIMIT)
        too_fine = value != F.round(value, 2)
        checks.append(
            (
                too_wide | too_fine,
                "precision",
                column,
                F.concat(F.lit("value "), value.cast("string"), F.lit(" does not fit decimal(10,2)")),
            )
        )
    return checks


def _chosen(tables) -> set[str]:
    return set(ENTITY_TABLES) if tables is None else set(tables)


def check_not_null(source, root=None, tables=None) -> DataFrame:
    """Nulls in the required columns of the eight entity tables (or of the
    named `tables` only)."""
    t = as_tables(source, root)
    chosen = _chosen(tables)
    return _union(
        [_empty(t.spark)]
        + [_violations(t[name], name, not_null_checks(name)) for name in ENTITY_TABLES if name in chosen]
    )


def check_type_bounds(source, root=None, tables=None) -> DataFrame:
    """Text longer than its declared limit, and money outside decimal(10,2),
    whatever decimal type the files hold it in."""
    t = as_tables(source, root).with_stored_money()
    chosen = _chosen(tables)
    names = [n for n in ENTITY_TABLES if n in chosen and (n in TEXT_LIMITS or n in MONEY_COLUMNS)]
    return _union([_empty(t.spark)] + [_violations(t[name], name, type_bound_checks(name)) for name in names])


def dealt(df: DataFrame, key: str) -> DataFrame:
    """Rows by key in as many partitions as the session shuffles into.

    Keys compress so well that partitions merged by their size would hold many
    millions of them; a stated number of partitions is left as it is.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def _repeated(df: DataFrame, table: str, columns: tuple[str, ...], rule: str, key: Column) -> DataFrame:
    present = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))
    return (
        dealt(present.select(key.alias("row_key")), "row_key")
        .groupBy("row_key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.lit(",".join(columns)).alias("column_name"),
            "row_key",
            F.format_string("%d rows share this value", F.col("_n")).alias("detail"),
        )
    )


def check_primary_key(source, root=None, tables=None) -> DataFrame:
    """Primary-key values held by more than one row; null key parts are left
    to the null check."""
    t = as_tables(source, root)
    chosen = _chosen(tables)
    return _union(
        [_empty(t.spark)]
        + [_repeated(t[n], n, PRIMARY_KEYS[n], "primary_key", row_key(n)) for n in ENTITY_TABLES if n in chosen]
    )


def check_unique(source, root=None, tables=None) -> DataFrame:
    """Repeated non-null values in the six unique columns, compared exactly."""
    t = as_tables(source, root)
    chosen = _chosen(tables)
    return _union(
        [_empty(t.spark)]
        + [
            _repeated(t[table], table, (column,), "unique", F.col(column).cast("string"))
            for table, column in UNIQUE_COLUMNS
            if table in chosen
        ]
    )


def missing_keys(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """The distinct non-null references that match no parent key.

    Only distinct values meet the parent's keys, so a parent with a great many
    children is no burden to one task.
    """
    keys = dealt(parent.select(F.col(parent_column).alias(column)), column)
    return child.select(column).filter(F.col(column).isNotNull()).distinct().join(keys, column, "left_anti")


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent key."""
    return child.join(missing_keys(child, column, parent, parent_column), column, "left_semi")


def check_foreign_key(source, root=None, tables=None) -> DataFrame:
    """Child rows under the eight references whose value has no parent row
    (with `tables`, only the references whose child or parent is named)."""
    t = as_tables(source, root)
    chosen = _chosen(tables)
    frames = [_empty(t.spark)]
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child not in chosen and parent not in chosen:
            continue
        bad = orphans(t[child], column, t[parent], parent_column)
        frames.append(
            bad.select(
                F.lit(child).alias("table_name"),
                F.lit("foreign_key").alias("rule"),
                F.lit(column).alias("column_name"),
                row_key(child).alias("row_key"),
                F.format_string(f"{column}=%s not found in {parent}", F.col(column).cast("string")).alias(
                    "detail"
                ),
            )
        )
    return _union(frames)


def scholarship_mismatches(contracts: DataFrame, scholarships: DataFrame) -> DataFrame:
    """Paid contracts whose known scholarship belongs to another project."""
    return (
        contracts.filter(F.col("scholarship_id").isNotNull())
        .select("contract_id", "scholarship_id", F.col("project_id").alias("contract_project_id"))
        .join(
            dealt(scholarships.select("scholarship_id", F.col("project_id").alias("scholarship_project_id")), "scholarship_id"),
            "scholarship_id",
            "inner",
        )
        .filter(~F.col("contract_project_id").eqNullSafe(F.col("scholarship_project_id")))
        .select("contract_id", "scholarship_id", "contract_project_id", "scholarship_project_id")
    )


def check_scholarship_project(source, root=None) -> DataFrame:
    """Paid contracts placed on a project other than their scholarship's."""
    t = as_tables(source, root)
    return scholarship_mismatches(t.contract, t.scholarship)


RULES = ("not_null", "length", "precision", "primary_key", "unique", "foreign_key", "scholarship_project")


def integrity_violations(source, root=None, tables=None, rules=None) -> DataFrame:
    """Every violation of the null, length, key, uniqueness, reference and
    scholarship-project rules, in one listing; with `tables`, only the rules
    that read one of the named tables, and with `rules`, only those rules
    (names as in `RULES`)."""
    t = as_tables(source, root).with_stored_money()
    chosen = _chosen(tables)
    wanted = set(RULES) if rules is None else set(rules)
    rule = check_scholarship_project(t).select(
        F.lit("contract").alias("table_name"),
        F.lit("scholarship_project").alias("rule"),
        F.lit("scholarship_id").alias("column_name"),
        F.col("contract_id").cast("string").alias("row_key"),
        F.format_string(
            "contract on project %s, scholarship %s belongs to project %s",
            F.col("contract_project_id").cast("string"),
            F.col("scholarship_id").cast("string"),
            F.col("scholarship_project_id").cast("string"),
        ).alias("detail"),
    )
    checks = (
        ({"not_null"}, check_not_null),
        ({"length", "precision"}, check_type_bounds),
        ({"primary_key"}, check_primary_key),
        ({"unique"}, check_unique),
        ({"foreign_key"}, check_foreign_key),
    )
    frames = [_empty(t.spark)] + [check(t, tables=chosen) for names, check in checks if names & wanted]
    if chosen & {"contract", "scholarship"} and "scholarship_project" in wanted:
        frames.append(rule)
    return _union(frames)


def new_violations(before, after, changed) -> DataFrame:
    """Violations that `after` has more often than `before`: table_name, rule, column_name, row_key.

    Only rules that read one of the `changed` tables are looked at. Faults that
    were there already do not count, even when their number or text changed.
    """
    changed = set(changed) & set(ENTITY_TABLES)
    listed = lambda t: integrity_violations(t, tables=changed).select("table_name", "rule", "column_name", "row_key")
    return listed(after).exceptAll(listed(before))


def integrity_report(source, root=None, out: str | None = None) -> DataFrame:
    """Write the violation listing as a table (a new version under `out`) and
    return it as read back."""
    t = as_tables(source, root)
    store = DatasetStore(t.spark, out or output_root(t.spark, "integrity_report"))
    version = new_version()
    path = store.write(integrity_violations(t), version, "violations")
    written = t.spark.read.parquet(path)
    store.commit(version, {"violations": written.count()})
    return written


# Reference SQL (DuckDB, views named after the tables) for the checks, written
# rule by rule; tests compare the listings above with it.

CHECK_NOT_NULL_SQL = """
SELECT 'project' AS table_name, 'not_null' AS rule, 'project_id' AS column_name, CAST(project_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM project WHERE project_id IS NULL
UNION ALL
SELECT 'project' AS table_name, 'not_null' AS rule, 'title' AS column_name, CAST(project_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM project WHERE title IS NULL
UNION ALL
SELECT 'project' AS table_name, 'not_null' AS rule, 'start_date' AS column_name, CAST(project_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM project WHERE start_date IS NULL
UNION ALL
SELECT 'project' AS table_name, 'not_null' AS rule, 'end_date' AS column_name, CAST(project_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM project WHERE end_date IS NULL
UNION ALL
SELECT 'funder' AS table_name, 'not_null' AS rule, 'funder_id' AS column_name, CAST(funder_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM funder WHERE funder_id IS NULL
UNION ALL
SELECT 'funder' AS table_name, 'not_null' AS rule, 'tax_id' AS column_name, CAST(funder_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM funder WHERE tax_id IS NULL
UNION ALL
SELECT 'funder' AS table_name, 'not_null' AS rule, 'name' AS column_name, CAST(funder_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM funder WHERE name IS NULL
UNION ALL
SELECT 'funder' AS table_name, 'not_null' AS rule, 'funder_type' AS column_name, CAST(funder_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM funder WHERE funder_type IS NULL
UNION ALL
SELECT 'researcher' AS table_name, 'not_null' AS rule, 'researcher_id' AS column_name, CAST(researcher_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM researcher WHERE researcher_id IS NULL
UNION ALL
SELECT 'researcher' AS table_name, 'not_null' AS rule, 'tax_id' AS column_name, CAST(researcher_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM researcher WHERE tax_id IS NULL
UNION ALL
SELECT 'researcher' AS table_name, 'not_null' AS rule, 'degree' AS column_name, CAST(researcher_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM researcher WHERE degree IS NULL
UNION ALL
SELECT 'researcher' AS table_name, 'not_null' AS rule, 'email' AS column_name, CAST(researcher_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM researcher WHERE email IS NULL
UNION ALL
SELECT 'researcher' AS table_name, 'not_null' AS rule, 'first_name' AS column_name, CAST(researcher_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM researcher WHERE first_name IS NULL
UNION ALL
SELECT 'researcher' AS table_name, 'not_null' AS rule, 'last_name' AS column_name, CAST(researcher_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM researcher WHERE last_name IS NULL
UNION ALL
SELECT 'scholarship' AS table_name, 'not_null' AS rule, 'scholarship_id' AS column_name, CAST(scholarship_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM scholarship WHERE scholarship_id IS NULL
UNION ALL
SELECT 'scholarship' AS table_name, 'not_null' AS rule, 'project_id' AS column_name, CAST(scholarship_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM scholarship WHERE project_id IS NULL
UNION ALL
SELECT 'scholarship' AS table_name, 'not_null' AS rule, 'amount' AS column_name, CAST(scholarship_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM scholarship WHERE amount IS NULL
UNION ALL
SELECT 'scholarship' AS table_name, 'not_null' AS rule, 'category' AS column_name, CAST(scholarship_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM scholarship WHERE category IS NULL
UNION ALL
SELECT 'contract' AS table_name, 'not_null' AS rule, 'contract_id' AS column_name, CAST(contract_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM contract WHERE contract_id IS NULL
UNION ALL
SELECT 'contract' AS table_name, 'not_null' AS rule, 'researcher_id' AS column_name, CAST(contract_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM contract WHERE researcher_id IS NULL
UNION ALL
SELECT 'contract' AS table_name, 'not_null' AS rule, 'project_id' AS column_name, CAST(contract_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM contract WHERE project_id IS NULL
UNION ALL
SELECT 'contract' AS table_name, 'not_null' AS rule, 'signed_on' AS column_name, CAST(contract_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM contract WHERE signed_on IS NULL
UNION ALL
SELECT 'contract' AS table_name, 'not_null' AS rule, 'expires_on' AS column_name, CAST(contract_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM contract WHERE expires_on IS NULL
UNION ALL
SELECT 'contract' AS table_name, 'not_null' AS rule, 'link_type' AS column_name, CAST(contract_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM contract WHERE link_type IS NULL
UNION ALL
SELECT 'publication' AS table_name, 'not_null' AS rule, 'publication_id' AS column_name, CAST(publication_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM publication WHERE publication_id IS NULL
UNION ALL
SELECT 'publication' AS table_name, 'not_null' AS rule, 'project_id' AS column_name, CAST(publication_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM publication WHERE project_id IS NULL
UNION ALL
SELECT 'publication' AS table_name, 'not_null' AS rule, 'doi' AS column_name, CAST(publication_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM publication WHERE doi IS NULL
UNION ALL
SELECT 'publication' AS table_name, 'not_null' AS rule, 'title' AS column_name, CAST(publication_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM publication WHERE title IS NULL
UNION ALL
SELECT 'publication' AS table_name, 'not_null' AS rule, 'published_on' AS column_name, CAST(publication_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM publication WHERE published_on IS NULL
UNION ALL
SELECT 'report' AS table_name, 'not_null' AS rule, 'project_id' AS column_name, CAST(project_id AS VARCHAR) || ',' || CAST(seq AS VARCHAR) AS row_key, 'value is null' AS detail FROM report WHERE project_id IS NULL
UNION ALL
SELECT 'report' AS table_name, 'not_null' AS rule, 'seq' AS column_name, CAST(project_id AS VARCHAR) || ',' || CAST(seq AS VARCHAR) AS row_key, 'value is null' AS detail FROM report WHERE seq IS NULL
UNION ALL
SELECT 'report' AS table_name, 'not_null' AS rule, 'submitted_on' AS column_name, CAST(project_id AS VARCHAR) || ',' || CAST(seq AS VARCHAR) AS row_key, 'value is null' AS detail FROM report WHERE submitted_on IS NULL
UNION ALL
SELECT 'report' AS table_name, 'not_null' AS rule, 'body' AS column_name, CAST(project_id AS VARCHAR) || ',' || CAST(seq AS VARCHAR) AS row_key, 'value is null' AS detail FROM report WHERE body IS NULL
UNION ALL
SELECT 'funding' AS table_name, 'not_null' AS rule, 'funder_id' AS column_name, CAST(funder_id AS VARCHAR) || ',' || CAST(project_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM funding WHERE funder_id IS NULL
UNION ALL
SELECT 'funding' AS table_name, 'not_null' AS rule, 'project_id' AS column_name, CAST(funder_id AS VARCHAR) || ',' || CAST(project_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM funding WHERE project_id IS NULL
UNION ALL
SELECT 'funding' AS table_name, 'not_null' AS rule, 'amount' AS column_name, CAST(funder_id AS VARCHAR) || ',' || CAST(project_id AS VARCHAR) AS row_key, 'value is null' AS detail FROM funding WHERE amount IS NULL
"""

CHECK_TYPE_BOUNDS_SQL = """
SELECT 'project' AS table_name, 'length' AS rule, 'title' AS column_name, CAST(project_id AS VARCHAR) AS row_key, 'length ' || length(title) || ' exceeds 255' AS detail FROM project WHERE length(title) > 255
UNION ALL
SELECT 'funder' AS table_name, 'length' AS rule, 'tax_id' AS column_name, CAST(funder_id AS VARCHAR) AS row_key, 'length ' || length(tax_id) || ' exceeds 14' AS detail FROM funder WHERE length(tax_id) > 14
UNION ALL
SELECT 'funder' AS table_name, 'length' AS rule, 'name' AS column_name, CAST(funder_id AS VARCHAR) AS row_key, 'length ' || length(name) || ' exceeds 150' AS detail FROM funder WHERE length(name) > 150
UNION ALL
SELECT 'funder' AS table_name, 'length' AS rule, 'funder_type' AS column_name, CAST(funder_id AS VARCHAR) AS row_key, 'length ' || length(funder_type) || ' exceeds 50' AS detail FROM funder WHERE length(funder_type) > 50
UNION ALL
SELECT 'funder' AS table_name, 'length' AS rule, 'contact' AS column_name, CAST(funder_id AS VARCHAR) AS row_key, 'length ' || length(contact) || ' exceeds 100' AS detail FROM funder WHERE length(contact) > 100
UNION ALL
SELECT 'researcher' AS table_name, 'length' AS rule, 'tax_id' AS column_name, CAST(researcher_id AS VARCHAR) AS row_key, 'length ' || length(tax_id) || ' exceeds 11' AS detail FROM researcher WHERE length(tax_id) > 11
UNION ALL
SELECT 'researcher' AS table_name, 'length' AS rule, 'degree' AS column_name, CAST(researcher_id AS VARCHAR) AS row_key, 'length ' || length(degree) || ' exceeds 50' AS detail FROM researcher WHERE length(degree) > 50
UNION ALL
SELECT 'researcher' AS table_name, 'length' AS rule, 'email' AS column_name, CAST(researcher_id AS VARCHAR) AS row_key, 'length ' || length(email) || ' exceeds 150' AS detail FROM researcher WHERE length(email) > 150
UNION ALL
SELECT 'researcher' AS table_name, 'length' AS rule, 'phone' AS column_name, CAST(researcher_id AS VARCHAR) AS row_key, 'length ' || length(phone) || ' exceeds 20' AS detail FROM researcher WHERE length(phone) > 20
UNION ALL
SELECT 'researcher' AS table_name, 'length' AS rule, 'first_name' AS column_name, CAST(researcher_id AS VARCHAR) AS row_key, 'length ' || length(first_name) || ' exceeds 50' AS detail FROM researcher WHERE length(first_name) > 50
UNION ALL
SELECT 'researcher' AS table_name, 'length' AS rule, 'last_name' AS column_name, CAST(researcher_id AS VARCHAR) AS row_key, 'length ' || length(last_name) || ' exceeds 50' AS detail FROM researcher WHERE length(last_name) > 50
UNION ALL
SELECT 'scholarship' AS table_name, 'length' AS rule, 'category' AS column_name, CAST(scholarship_id AS VARCHAR) AS row_key, 'length ' || length(category) || ' exceeds 50' AS detail FROM scholarship WHERE length(category) > 50
UNION ALL
SELECT 'scholarship' AS table_name, 'length' AS rule, 'process_no' AS column_name, CAST(scholarship_id AS VARCHAR) AS row_key, 'length ' || length(process_no) || ' exceeds 100' AS detail FROM scholarship WHERE length(process_no) > 100
UNION ALL
SELECT 'scholarship' AS table_name, 'precision' AS rule, 'amount' AS column_name, CAST(scholarship_id AS VARCHAR) AS row_key, 'value ' || CAST(amount AS VARCHAR) || ' does not fit decimal(10,2)' AS detail FROM scholarship WHERE abs(amount) >= 100000000 OR amount <> round(amount, 2)
UNION ALL
SELECT 'contract' AS table_name, 'length' AS rule, 'link_type' AS column_name, CAST(contract_id AS VARCHAR) AS row_key, 'length ' || length(link_type) || ' exceeds 50' AS detail FROM contract WHERE length(link_type) > 50
UNION ALL
SELECT 'publication' AS table_name, 'length' AS rule, 'doi' AS column_name, CAST(publication_id AS VARCHAR) AS row_key, 'length ' || length(doi) || ' exceeds 255' AS detail FROM publication WHERE length(doi) > 255
UNION ALL
SELECT 'publication' AS table_name, 'length' AS rule, 'title' AS column_name, CAST(publication_id AS VARCHAR) AS row_key, 'length ' || length(title) || ' exceeds 255' AS detail FROM publication WHERE length(title) > 255
UNION ALL
SELECT 'funding' AS table_name, 'precision' AS rule, 'amount' AS column_name, CAST(funder_id AS VARCHAR) || ',' || CAST(project_id AS VARCHAR) AS row_key, 'value ' || CAST(amount AS VARCHAR) || ' does not fit decimal(10,2)' AS detail FROM funding WHERE abs(amount) >= 100000000 OR amount <> round(amount, 2)
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT 'project' AS table_name, 'primary_key' AS rule, 'project_id' AS column_name, CAST(project_id AS VARCHAR) AS row_key, COUNT(*) || ' rows share this value' AS detail FROM project WHERE project_id IS NOT NULL GROUP BY project_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'funder' AS table_name, 'primary_key' AS rule, 'funder_id' AS column_name, CAST(funder_id AS VARCHAR) AS row_key, COUNT(*) || ' rows share this value' AS detail FROM funder WHERE funder_id IS NOT NULL GROUP BY funder_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'researcher' AS table_name, 'primary_key' AS rule, 'researcher_id' AS column_name, CAST(researcher_id AS VARCHAR) AS row_key, COUNT(*) || ' rows share this value' AS detail FROM researcher WHERE researcher_id IS NOT NULL GROUP BY researcher_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'scholarship' AS table_name, 'primary_key' AS rule, 'scholarship_id' AS column_name, CAST(scholarship_id AS VARCHAR) AS row_key, COUNT(*) || ' rows share this value' AS detail FROM scholarship WHERE scholarship_id IS NOT NULL GROUP BY scholarship_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'contract' AS table_name, 'primary_key' AS rule, 'contract_id' AS column_name, CAST(contract_id AS VARCHAR) AS row_key, COUNT(*) || ' rows share this value' AS detail FROM contract WHERE contract_id IS NOT NULL GROUP BY contract_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'publication' AS table_name, 'primary_key' AS rule, 'publication_id' AS column_name, CAST(publication_id AS VARCHAR) AS row_key, COUNT(*) || ' rows share this value' AS detail FROM publication WHERE publication_id IS NOT NULL GROUP BY publication_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'report' AS table_name, 'primary_key' AS rule, 'project_id,seq' AS column_name, CAST(project_id AS VARCHAR) || ',' || CAST(seq AS VARCHAR) AS row_key, COUNT(*) || ' rows share this value' AS detail FROM report WHERE project_id IS NOT NULL AND seq IS NOT NULL GROUP BY project_id, seq HAVING COUNT(*) > 1
UNION ALL
SELECT 'funding' AS table_name, 'primary_key' AS rule, 'funder_id,project_id' AS column_name, CAST(funder_id AS VARCHAR) || ',' || CAST(project_id AS VARCHAR) AS row_key, COUNT(*) || ' rows share this value' AS detail FROM funding WHERE funder_id IS NOT NULL AND project_id IS NOT NULL GROUP BY funder_id, project_id HAVING COUNT(*) > 1
"""

CHECK_UNIQUE_SQL = """
SELECT 'funder' AS table_name, 'unique' AS rule, 'tax_id' AS column_name, CAST(tax_id AS VARCHAR) AS row_key, COUNT(*) || ' rows share this value' AS detail FROM funder WHERE tax_id IS NOT NULL GROUP BY tax_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'researcher' AS table_name, 'unique' AS rule, 'tax_id' AS column_name, CAST(tax_id AS VARCHAR) AS row_key, COUNT(*) || ' rows share this value' AS detail FROM researcher WHERE tax_id IS NOT NULL GROUP BY tax_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'researcher' AS table_name, 'unique' AS rule, 'email' AS column_name, CAST(email AS VARCHAR) AS row_key, COUNT(*) || ' rows share this value' AS detail FROM researcher WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
UNION ALL
SELECT 'scholarship' AS table_name, 'unique' AS rule, 'process_no' AS column_name, CAST(process_no AS VARCHAR) AS row_key, COUNT(*) || ' rows share this value' AS detail FROM scholarship WHERE process_no IS NOT NULL GROUP BY process_no HAVING COUNT(*) > 1
UNION ALL
SELECT 'contract' AS table_name, 'unique' AS rule, 'scholarship_id' AS column_name, CAST(scholarship_id AS VARCHAR) AS row_key, COUNT(*) || ' rows share this value' AS detail FROM contract WHERE scholarship_id IS NOT NULL GROUP BY scholarship_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'publication' AS table_name, 'unique' AS rule, 'doi' AS column_name, CAST(doi AS VARCHAR) AS row_key, COUNT(*) || ' rows share this value' AS detail FROM publication WHERE doi IS NOT NULL GROUP BY doi HAVING COUNT(*) > 1
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT 'scholarship' AS table_name, 'foreign_key' AS rule, 'project_id' AS column_name, CAST(scholarship_id AS VARCHAR) AS row_key, 'project_id=' || CAST(x.project_id AS VARCHAR) || ' not found in project' AS detail FROM scholarship x WHERE x.project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM project y WHERE y.project_id = x.project_id)
UNION ALL
SELECT 'contract' AS table_name, 'foreign_key' AS rule, 'project_id' AS column_name, CAST(contract_id AS VARCHAR) AS row_key, 'project_id=' || CAST(x.project_id AS VARCHAR) || ' not found in project' AS detail FROM contract x WHERE x.project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM project y WHERE y.project_id = x.project_id)
UNION ALL
SELECT 'contract' AS table_name, 'foreign_key' AS rule, 'researcher_id' AS column_name, CAST(contract_id AS VARCHAR) AS row_key, 'researcher_id=' || CAST(x.researcher_id AS VARCHAR) || ' not found in researcher' AS detail FROM contract x WHERE x.researcher_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM researcher y WHERE y.researcher_id = x.researcher_id)
UNION ALL
SELECT 'contract' AS table_name, 'foreign_key' AS rule, 'scholarship_id' AS column_name, CAST(contract_id AS VARCHAR) AS row_key, 'scholarship_id=' || CAST(x.scholarship_id AS VARCHAR) || ' not found in scholarship' AS detail FROM contract x WHERE x.scholarship_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM scholarship y WHERE y.scholarship_id = x.scholarship_id)
UNION ALL
SELECT 'publication' AS table_name, 'foreign_key' AS rule, 'project_id' AS column_name, CAST(publication_id AS VARCHAR) AS row_key, 'project_id=' || CAST(x.project_id AS VARCHAR) || ' not found in project' AS detail FROM publication x WHERE x.project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM project y WHERE y.project_id = x.project_id)
UNION ALL
SELECT 'report' AS table_name, 'foreign_key' AS rule, 'project_id' AS column_name, CAST(project_id AS VARCHAR) || ',' || CAST(seq AS VARCHAR) AS row_key, 'project_id=' || CAST(x.project_id AS VARCHAR) || ' not found in project' AS detail FROM report x WHERE x.project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM project y WHERE y.project_id = x.project_id)
UNION ALL
SELECT 'funding' AS table_name, 'foreign_key' AS rule, 'project_id' AS column_name, CAST(funder_id AS VARCHAR) || ',' || CAST(project_id AS VARCHAR) AS row_key, 'project_id=' || CAST(x.project_id AS VARCHAR) || ' not found in project' AS detail FROM funding x WHERE x.project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM project y WHERE y.project_id = x.project_id)
UNION ALL
SELECT 'funding' AS table_name, 'foreign_key' AS rule, 'funder_id' AS column_name, CAST(funder_id AS VARCHAR) || ',' || CAST(project_id AS VARCHAR) AS row_key, 'funder_id=' || CAST(x.funder_id AS VARCHAR) || ' not found in funder' AS detail FROM funding x WHERE x.funder_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM funder y WHERE y.funder_id = x.funder_id)
"""

CHECK_SCHOLARSHIP_PROJECT_SQL = """
SELECT c.contract_id, c.scholarship_id, c.project_id AS contract_project_id, s.project_id AS scholarship_project_id
FROM contract c JOIN scholarship s ON s.scholarship_id = c.scholarship_id
WHERE c.project_id IS DISTINCT FROM s.project_id
"""

INTEGRITY_VIOLATIONS_SQL = (
    CHECK_NOT_NULL_SQL
    + "UNION ALL"
    + CHECK_TYPE_BOUNDS_SQL
    + "UNION ALL"
    + CHECK_PRIMARY_KEY_SQL
    + "UNION ALL"
    + CHECK_UNIQUE_SQL
    + "UNION ALL"
    + CHECK_FOREIGN_KEY_SQL
    + "UNION ALL\n"
    + """SELECT 'contract' AS table_name, 'scholarship_project' AS rule, 'scholarship_id' AS column_name,
       CAST(c.contract_id AS VARCHAR) AS row_key,
       'contract on project ' || CAST(c.project_id AS VARCHAR) || ', scholarship ' || CAST(c.scholarship_id AS VARCHAR)
       || ' belongs to project ' || CAST(s.project_id AS VARCHAR) AS detail
FROM contract c JOIN scholarship s ON s.scholarship_id = c.scholarship_id
WHERE c.project_id IS DISTINCT FROM s.project_id
"""
)
