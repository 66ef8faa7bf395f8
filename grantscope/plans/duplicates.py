"""Researchers registered more than once: one row per person, with all their contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.operators.groups import linked_groups
from grantscope.plans.common import as_tables
from grantscope.plans.storage import publish_changes
from grantscope.schema import SCHEMAS
from grantscope.sources.warehouse import Warehouse


def repeated_researchers(researcher: DataFrame) -> DataFrame:
    """(researcher_id, person_id) of every row that stands for an earlier one.

    Rows belong to one person when they share a tax id, exactly, or an e-mail,
    once lower-cased, or are joined by a chain of such links. Nulls link
    nothing. `person_id` is the person's lowest researcher_id; its own row is
    not listed. Each shared value links its rows to the lowest of them, so a
    value on a great many rows gives one link per row, not one per pair.
    """
    marks = researcher.select(
        "researcher_id",
        F.explode(
            F.array(F.concat(F.lit("tax "), "tax_id"), F.concat(F.lit("mail "), F.lower("email")))
        ).alias("mark"),
    ).where("mark IS NOT NULL")
    shared = (
        marks.groupBy("mark")
        .agg(F.min("researcher_id").alias("lowest"), F.max("researcher_id").alias("highest"))
        .where("lowest < highest")
    )
    links = marks.join(shared, "mark").select("researcher_id", "lowest")
    return (
        linked_groups(links)
        .where("id != group_id")
        .select(F.col("id").alias("researcher_id"), F.col("group_id").alias("person_id"))
    )


def plan_merge(t) -> tuple[DataFrame, dict]:
    """The outcome per researcher row, and the changed researcher and contract tables."""
    repeated = repeated_researchers(t.researcher)
    moved = (
        t.contract.join(repeated, "researcher_id").groupBy("researcher_id")
        .agg(F.count(F.lit(1)).alias("contracts_moved"))
    )
    outcome = (
        t.researcher.select("researcher_id")
        .join(repeated, "researcher_id", "left")
        .join(moved, "researcher_id", "left")
        .select(
            "researcher_id",
            F.coalesce("person_id", "researcher_id").alias("person_id"),
            F.coalesce("contracts_moved", F.lit(0)).alias("contracts_moved"),
        )
    )
    contract = (
        t.contract.join(repeated, "researcher_id", "left")
        .withColumn("researcher_id", F.coalesce("person_id", "researcher_id"))
        .select(*SCHEMAS["contract"].fieldNames())
    )
    return outcome, {"researcher": t.researcher.join(repeated, "researcher_id", "left_anti"), "contract": contract}


def merge_duplicate_researchers(source, root=None, warehouse: str | None = None) -> DataFrame:
    """Keep one researcher row per person and move the other rows' contracts to it.

    The row with the person's lowest id is kept unchanged. The new researcher
    and contract tables, and the stored results they make stale, are published
    as one version. Returns one row per researcher row: researcher_id,
    person_id, contracts_moved. A second run on the same warehouse moves nothing.
    """
    t = as_tables(source, root)
    wh = Warehouse.open(t, warehouse, "merge_duplicate_researchers")
    outcome, tables = plan_merge(wh.tables())
    return publish_changes(wh, tables, {"researcher_merge": outcome}, "merge_duplicate_researchers")["researcher_merge"]


# Reference SQL (DuckDB, views named after the tables); tests compare the job with it.
MERGE_DUPLICATE_RESEARCHERS_SQL = """
WITH RECURSIVE links AS (
    SELECT a.researcher_id AS a, b.researcher_id AS b FROM researcher a JOIN researcher b USING (tax_id)
    UNION
    SELECT a.researcher_id, b.researcher_id FROM researcher a JOIN researcher b ON lower(a.email) = lower(b.email)
), reach(a, b) AS (
    SELECT a, b FROM links
    UNION
    SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
), person AS (SELECT a AS researcher_id, MIN(b) AS person_id FROM reach GROUP BY a)
SELECT p.researcher_id, p.person_id,
       CASE WHEN p.person_id = p.researcher_id THEN 0
            ELSE (SELECT COUNT(*) FROM contract c WHERE c.researcher_id = p.researcher_id) END AS contracts_moved
FROM person p
"""
