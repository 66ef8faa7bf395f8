"""Role-scoped extracts and screening of access requests.

The roles select and label data; they are not a security boundary.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.plans.common import as_tables
from grantscope.plans.storage import stored_result
from grantscope.schema import ENTITY_TABLES, STORED_RESULTS
from grantscope.session import output_root
from grantscope.sources.store import new_version
from grantscope.sources.warehouse import Warehouse

KNOWN_DATASETS = ENTITY_TABLES + STORED_RESULTS
ALL_ACTIONS = ("select", "insert", "update", "delete", "truncate")

# Grants of the three roles: (role, dataset, actions).
GRANTS = (
    *[("administrator", dataset, ALL_ACTIONS) for dataset in KNOWN_DATASETS],
    ("hr_manager", "project", ("select",)),
    ("hr_manager", "scholarship", ("select",)),
    ("hr_manager", "researcher", ("select", "insert", "update")),
    ("hr_manager", "contract", ("select", "insert", "update")),
    ("financial_auditor", "funder", ("select",)),
    ("financial_auditor", "scholarship", ("select",)),
    ("financial_auditor", "funding", ("select",)),
    ("financial_auditor", "annual_funding", ("select",)),
    ("financial_auditor", "stipend_equity", ("select",)),
)


def readable(role: str) -> tuple[str, ...]:
    """Datasets a role may read, in the model's order."""
    granted = {d for r, d, actions in GRANTS if r == role and "select" in actions}
    return tuple(d for d in KNOWN_DATASETS if d in granted)


def grant_table(spark) -> DataFrame:
    rows = [(r, d, a) for r, d, actions in GRANTS for a in actions]
    return spark.createDataFrame(rows, "role string, table_name string, action string")


def role_screen_requests(source, root=None, requests: DataFrame | None = None) -> DataFrame:
    """Mark each access request allowed or denied. Role, dataset and action are
    trimmed and lower-cased; anything not granted is denied. The grant table
    has at most 3 x 10 x 5 rows, so it is broadcast."""
    t = as_tables(source, root)
    requests = requests if requests is not None else t.access_request
    norm = requests.select(
        "request_id",
        F.lower(F.trim("role")).alias("role"),
        F.lower(F.trim("table_name")).alias("table_name"),
        F.lower(F.trim("action")).alias("action"),
    )
    grants = grant_table(t.spark).withColumn("_granted", F.lit(True))
    return norm.join(F.broadcast(grants), ["role", "table_name", "action"], "left").select(
        "request_id", F.coalesce(F.col("_granted"), F.lit(False)).alias("allowed")
    )


def role_extract(
    source, root=None, role: str = "administrator", out: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Export, into one folder for the role, only the datasets it may read;
    stored results are exported as stored. Returns (role, dataset, rows)."""
    t = as_tables(source, root)
    wh = Warehouse.shared(t, warehouse)
    current = wh.tables()
    base = out or os.path.join(output_root(t.spark, "role_extract"), new_version())
    rows = []
    for dataset in readable(role):
        df = stored_result(wh, dataset) if dataset in STORED_RESULTS else current[dataset]
        path = os.path.join(base, role, dataset)
        df.write.mode("errorifexists").parquet(path)
        rows.append((role, dataset, t.spark.read.parquet(path).count()))
    return t.spark.createDataFrame(rows, "role string, dataset string, rows bigint")


# Reference SQL (DuckDB) for the screening, with the grants written out.
ROLE_SCREEN_REQUESTS_SQL = """
WITH grants(role, table_name, action) AS (
    SELECT 'administrator', d, a
    FROM (VALUES ('project'), ('funder'), ('researcher'), ('scholarship'), ('contract'),
                 ('publication'), ('report'), ('funding'), ('annual_funding'), ('stipend_equity')) ds(d),
         (VALUES ('select'), ('insert'), ('update'), ('delete'), ('truncate')) acts(a)
    UNION ALL VALUES
        ('hr_manager', 'project', 'select'), ('hr_manager', 'scholarship', 'select'),
        ('hr_manager', 'researcher', 'select'), ('hr_manager', 'researcher', 'insert'),
        ('hr_manager', 'researcher', 'update'), ('hr_manager', 'contract', 'select'),
        ('hr_manager', 'contract', 'insert'), ('hr_manager', 'contract', 'update'),
        ('financial_auditor', 'funder', 'select'), ('financial_auditor', 'scholarship', 'select'),
        ('financial_auditor', 'funding', 'select'), ('financial_auditor', 'annual_funding', 'select'),
        ('financial_auditor', 'stipend_equity', 'select')
)
SELECT r.request_id,
       EXISTS (SELECT 1 FROM grants g
               WHERE g.role = lower(trim(r.role)) AND g.table_name = lower(trim(r.table_name))
                 AND g.action = lower(trim(r.action))) AS allowed
FROM access_request r
"""

ROLE_EXTRACT_SQL = """
SELECT 'administrator' AS role, 'project' AS dataset, COUNT(*) AS rows FROM project
UNION ALL SELECT 'administrator', 'funder', COUNT(*) FROM funder
UNION ALL SELECT 'administrator', 'researcher', COUNT(*) FROM researcher
UNION ALL SELECT 'administrator', 'scholarship', COUNT(*) FROM scholarship
UNION ALL SELECT 'administrator', 'contract', COUNT(*) FROM contract
UNION ALL SELECT 'administrator', 'publication', COUNT(*) FROM publication
UNION ALL SELECT 'administrator', 'report', COUNT(*) FROM report
UNION ALL SELECT 'administrator', 'funding', COUNT(*) FROM funding
UNION ALL SELECT 'administrator', 'annual_funding', COUNT(*) FROM (
    SELECT DISTINCT EXTRACT(YEAR FROM p.start_date)
    FROM funding fu JOIN project p ON p.project_id = fu.project_id JOIN funder f ON f.funder_id = fu.funder_id)
UNION ALL SELECT 'administrator', 'stipend_equity', COUNT(*) FROM contract c
    JOIN project p ON p.project_id = c.project_id JOIN researcher r ON r.researcher_id = c.researcher_id
"""
