"""Project-level queries: funding mix, staff, output, reporting and stipend cost."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.functions.numeric import cents, money_sum, round_ratio
from grantscope.operators.summaries import (
    funding_by_project,
    funding_mix_by_project,
    project_keys,
    publications_by_project,
    staff_by_project,
)
from grantscope.plans.common import as_tables


def _titles(t):
    return t.project.select("project_id", "title")


def reporting_activity(source, root=None) -> DataFrame:
    """Projects with at least one report: distinct report numbers and distinct
    researchers on the project (0 when none). Reports descending."""
    t = as_tables(source, root)
    reports = t.report.groupBy("project_id").agg(F.count_distinct("seq").alias("reports"))
    return (
        _titles(t)
        .join(reports, "project_id", "inner")
        .join(staff_by_project(t), "project_id", "left")
        .select(
            "project_id",
            "title",
            "reports",
            F.coalesce(F.col("researchers"), F.lit(0)).alias("researchers"),
        )
        .orderBy(F.col("reports").desc(), "project_id")
    )


def funding_mix(source, root=None) -> DataFrame:
    """Per funded project: public, private and total funding and distinct
    funders, over funding rows whose project and funder rows exist. Total
    descending."""
    t = as_tables(source, root)
    return (
        _titles(t)
        .join(funding_mix_by_project(t), "project_id", "inner")
        .select("project_id", "title", "public_total", "private_total", "total", "funders")
        .orderBy(F.col("total").desc(), "project_id")
    )


def investment_pivot(source, root=None) -> DataFrame:
    """Per funded project: public, private and total investment side by side.
    Total descending."""
    t = as_tables(source, root)
    return (
        _titles(t)
        .join(funding_mix_by_project(t), "project_id", "inner")
        .select("project_id", "title", "public_total", "private_total", "total")
        .orderBy(F.col("total").desc(), "project_id")
    )


def _funded_without(t, flag: str) -> DataFrame:
    return (
        _titles(t)
        .join(funding_mix_by_project(t).filter(F.col(flag) == 0), "project_id", "inner")
        .select("project_id", "title", "funders", "total")
        .orderBy(F.col("total").desc(), "project_id")
    )


def no_public_funder(source, root=None) -> DataFrame:
    """Funded projects none of whose matched funders is public. Total descending."""
    return _funded_without(as_tables(source, root), "public_rows")


def no_private_funder(source, root=None) -> DataFrame:
    """Funded projects none of whose matched funders is private. Total descending."""
    return _funded_without(as_tables(source, root), "private_rows")


def annual_funding(source, root=None) -> DataFrame:
    """Funding by the calendar year of the project's start: matched funding
    rows (not projects) and public and private totals. Year descending.

    Funding is first reduced to one row per project, so the join with the
    project table moves one row per funded project.
    """
    t = as_tables(source, root)
    per_project = funding_mix_by_project(t)
    return (
        t.project.select("project_id", F.year("start_date").alias("start_year"))
        .join(per_project, "project_id", "inner")
        .groupBy("start_year")
        .agg(
            F.sum("funding_rows").alias("funding_rows"),
            money_sum("public_total").alias("public_total"),
            money_sum("private_total").alias("private_total"),
        )
        .select(F.col("start_year").cast("int").alias("start_year"), "funding_rows", "public_total", "private_total")
        .orderBy(F.col("start_year").desc())
    )


def active_coauthors(source, root=None) -> DataFrame:
    """Per publication of an existing project: the project's contracts in force
    on the publication date (signed_on <= date <= expires_on); publications
    with none drop out. Date descending.

    Instead of pairing every publication with every contract of its project
    (quadratic in a hub project), each contract becomes a +1 event on its
    signing day and a -1 event the day after it expires. Events and
    publication days are summed per (project, day), combined map-side, and a
    running sum in day order gives the contracts in force on each day. After
    that aggregation a project holds at most one row per calendar day however
    many contracts and publications it has, so the per-project window stays
    small and runs inside whole-stage code generation. Contracts that expire
    before they are signed are never in force and add no events.
    """
    t = as_tables(source, root)
    valid = t.contract.filter(F.col("signed_on") <= F.col("expires_on"))
    pubs = t.publication.join(project_keys(t), "project_id", "left_semi")
    days = (
        valid.select("project_id", F.col("signed_on").alias("day"), F.lit(1).alias("delta"))
        .unionByName(
            valid.select("project_id", F.date_add("expires_on", 1).alias("day"), F.lit(-1).alias("delta"))
        )
        .unionByName(pubs.select("project_id", F.col("published_on").alias("day"), F.lit(0).alias("delta")))
        .groupBy("project_id", "day")
        .agg(F.sum("delta").cast("long").alias("delta"))
    )
    in_force = days.select(
        "project_id",
        F.col("day").alias("published_on"),
        F.sum("delta")
        .over(
            Window.partitionBy("project_id")
            .orderBy("day")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        .alias("coauthors"),
    ).filter(F.col("coauthors") >= 1)
    return (
        pubs.select(
            "publication_id",
            "project_id",
            "doi",
            F.col("title").alias("publication_title"),
            "published_on",
        )
        .join(in_force, ["project_id", "published_on"], "inner")
        .join(_titles(t), "project_id", "inner")
        .select("publication_id", "doi", "publication_title", "published_on", "title", "coauthors")
        .orderBy(F.col("published_on").desc(), "publication_id")
    )


def project_overview(source, root=None) -> DataFrame:
    """For every project: distinct funders, scholarships, researchers,
    publications and reports, zeros included. Publications, then reports,
    descending. Each child is aggregated on its own before the joins."""
    t = as_tables(source, root)
    funders = t.funding.groupBy("project_id").agg(F.count_distinct("funder_id").alias("funders"))
    sch = t.scholarship.groupBy("project_id").agg(
        F.count_distinct("scholarship_id").alias("scholarships")
    )
    pubs = t.publication.groupBy("project_id").agg(
        F.count_distinct("publication_id").alias("publications")
    )
    reps = t.report.groupBy("project_id").agg(F.count_distinct("seq").alias("reports"))
    out = t.project
    for part in (funders, sch, staff_by_project(t), pubs, reps):
        out = out.join(part, "project_id", "left")
    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).alias(c)

    return out.select(
        "project_id",
        "title",
        "start_date",
        "end_date",
        zero("funders"),
        zero("scholarships"),
        zero("researchers"),
        zero("publications"),
        zero("reports"),
    ).orderBy(F.col("publications").desc(), F.col("reports").desc(), "project_id")


def mean_contract_days(source, root=None) -> DataFrame:
    """Per project with contracts (project and researcher rows existing): the
    contracts and their exact mean length in days, to one decimal. Mean
    descending."""
    t = as_tables(source, root)
    matched = t.contract.join(project_keys(t), "project_id", "left_semi").join(
        t.researcher.select("researcher_id"), "researcher_id", "left_semi"
    )
    per_project = matched.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum(F.datediff("expires_on", "signed_on").cast("long")).alias("_days"),
    )
    return (
        _titles(t)
        .join(per_project, "project_id", "inner")
        .select(
            "project_id",
            "title",
            "contracts",
            round_ratio(F.col("_days"), F.col("contracts"), 1, precision=12).alias("mean_days"),
        )
        .orderBy(F.col("mean_days").desc(), "project_id")
    )


def output_and_staff(source, root=None) -> DataFrame:
    """Projects with publications: distinct publications and distinct
    researchers on the project (0 when none). Publications descending."""
    t = as_tables(source, root)
    pubs = t.publication.groupBy("project_id").agg(
        F.count_distinct("publication_id").alias("publications")
    )
    return (
        _titles(t)
        .join(pubs, "project_id", "inner")
        .join(staff_by_project(t), "project_id", "left")
        .select(
            "project_id",
            "title",
            "publications",
            F.coalesce(F.col("researchers"), F.lit(0)).alias("researchers"),
        )
        .orderBy(F.col("publications").desc(), "project_id")
    )


def volunteer_share(source, root=None) -> DataFrame:
    """Per project: distinct staff and distinct staff holding an unpaid
    contract on it, as a percentage. Percentage descending.

    Contracts are first reduced to one row per (project, researcher), so a
    hub project is combined map-side before the shuffle on project_id.
    """
    t = as_tables(source, root)
    people = t.contract.groupBy("project_id", "researcher_id").agg(
        F.max(F.col("scholarship_id").isNull()).alias("_volunteer")
    )
    per_project = people.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("researchers"), F.count_if("_volunteer").alias("volunteers")
    )
    return (
        _titles(t)
        .join(per_project.filter(F.col("volunteers") >= 1), "project_id", "inner")
        .select(
            "project_id",
            "title",
            "researchers",
            "volunteers",
            round_ratio(F.col("volunteers") * 100, F.col("researchers"), 2, precision=10).alias("pct"),
        )
        .orderBy(F.col("pct").desc(), "project_id")
    )


def underreported(source, root=None, pubs_over: int = 5, reports_under: int = 2) -> DataFrame:
    """Projects with more than `pubs_over` publications and fewer than
    `reports_under` report rows, with publications per report (null with no
    report). Ratio descending, nulls first."""
    t = as_tables(source, root)
    reps = t.report.groupBy("project_id").agg(F.count(F.lit(1)).alias("reports"))
    out = (
        _titles(t)
        .join(publications_by_project(t).withColumnRenamed("n", "publications"), "project_id", "inner")
        .join(reps, "project_id", "left")
        .select(
            "project_id",
            "title",
            "publications",
            F.coalesce(F.col("reports"), F.lit(0)).alias("reports"),
        )
        .filter((F.col("publications") > pubs_over) & (F.col("reports") < reports_under))
    )
    return out.withColumn(
        "ratio", round_ratio(F.col("publications"), F.col("reports"), 2, precision=20)
    ).orderBy(F.col("ratio").desc_nulls_first(), "project_id")


def output_per_funding(source, root=None) -> DataFrame:
    """Every project: total funding (0.00 when none), publications (0 when
    none) and publications per currency unit to six places (null when
    unfunded or funded 0). Ratio descending, nulls last."""
    t = as_tables(source, root)
    out = (
        _titles(t)
        .join(funding_by_project(t), "project_id", "left")
        .join(publications_by_project(t), "project_id", "left")
    )
    total = F.coalesce(F.col("funding_total"), F.lit(0).cast("decimal(20,2)"))
    pubs = F.coalesce(F.col("n"), F.lit(0))
    return out.select(
        "project_id",
        "title",
        total.alias("total"),
        pubs.alias("publications"),
        round_ratio(pubs * 100, cents("funding_total"), 6, precision=20).alias("ratio"),
    ).orderBy(F.col("ratio").desc_nulls_last(), "project_id")


def stipend_heavy(source, root=None, share: float | str | Decimal = "0.6") -> DataFrame:
    """Projects whose held stipends cost strictly more than `share` of their
    funding. `contracts` counts all the project's contracts, paid or not;
    `stipend_cost` sums the amounts of scholarships its contracts hold (a
    scholarship held twice counts twice). Projects without funding or without
    a held scholarship drop out. Cost descending."""
    t = as_tables(source, root)
    share = Decimal(str(share))
    contracts = t.contract.groupBy("project_id").agg(F.count(F.lit(1)).alias("contracts"))
    held = (
        t.contract.filter(F.col("scholarship_id").isNotNull())
        .select("project_id", "scholarship_id")
        .join(t.scholarship.select("scholarship_id", "amount"), "scholarship_id", "inner")
        .groupBy("project_id")
        .agg(money_sum("amount").alias("stipend_cost"))
    )
    return (
        _titles(t)
        .join(contracts, "project_id", "inner")
        .join(held, "project_id", "inner")
        .join(funding_by_project(t), "project_id", "inner")
        .filter(F.col("stipend_cost") > F.col("funding_total") * F.lit(share))
        .select("project_id", "title", "contracts", "stipend_cost")
        .orderBy(F.col("stipend_cost").desc(), "project_id")
    )


# Reference SQL (DuckDB, views named after the tables) stating each result in
# the plain join-then-group form; tests compare the plans above with it.

REPORTING_ACTIVITY_SQL = """
SELECT p.project_id, p.title,
       COUNT(DISTINCT r.seq) AS reports,
       COUNT(DISTINCT c.researcher_id) AS researchers
FROM project p
JOIN report r ON r.project_id = p.project_id
LEFT JOIN contract c ON c.project_id = p.project_id
GROUP BY p.project_id, p.title
"""

NO_PUBLIC_FUNDER_SQL = """
SELECT p.project_id, p.title, COUNT(DISTINCT fu.funder_id) AS funders,
       CAST(SUM(fu.amount) AS DECIMAL(20,2)) AS total
FROM project p
JOIN funding fu ON fu.project_id = p.project_id
JOIN funder f ON f.funder_id = fu.funder_id
GROUP BY p.project_id, p.title
HAVING COUNT(*) FILTER (WHERE lower(f.funder_type) = 'público') = 0
"""

NO_PRIVATE_FUNDER_SQL = """
SELECT p.project_id, p.title, COUNT(DISTINCT fu.funder_id) AS funders,
       CAST(SUM(fu.amount) AS DECIMAL(20,2)) AS total
FROM project p
JOIN funding fu ON fu.project_id = p.project_id
JOIN funder f ON f.funder_id = fu.funder_id
GROUP BY p.project_id, p.title
HAVING COUNT(*) FILTER (WHERE lower(f.funder_type) = 'privado') = 0
"""

ANNUAL_FUNDING_SQL = """
SELECT CAST(EXTRACT(YEAR FROM p.start_date) AS INTEGER) AS start_year,
       COUNT(*) AS funding_rows,
       CAST(SUM(CASE WHEN lower(f.funder_type) = 'público' THEN fu.amount ELSE 0 END) AS DECIMAL(20,2)) AS public_total,
       CAST(SUM(CASE WHEN lower(f.funder_type) = 'privado' THEN fu.amount ELSE 0 END) AS DECIMAL(20,2)) AS private_total
FROM funding fu
JOIN project p ON p.project_id = fu.project_id
JOIN funder f ON f.funder_id = fu.funder_id
GROUP BY 1
"""

PROJECT_OVERVIEW_SQL = """
SELECT p.project_id, p.title, p.start_date, p.end_date,
       (SELECT COUNT(DISTINCT funder_id) FROM funding x WHERE x.project_id = p.project_id) AS funders,
       (SELECT COUNT(DISTINCT scholarship_id) FROM scholarship x WHERE x.project_id = p.project_id) AS scholarships,
       (SELECT COUNT(DISTINCT researcher_id) FROM contract x WHERE x.project_id = p.project_id) AS researchers,
       (SELECT COUNT(DISTINCT publication_id) FROM publication x WHERE x.project_id = p.project_id) AS publications,
       (SELECT COUNT(DISTINCT seq) FROM report x WHERE x.project_id = p.project_id) AS reports
FROM project p
"""

MEAN_CONTRACT_DAYS_SQL = """
WITH per AS (
    SELECT c.project_id, COUNT(*) AS contracts,
           SUM(date_diff('day', c.signed_on, c.expires_on)) AS days
    FROM contract c
    JOIN project p ON p.project_id = c.project_id
    JOIN researcher r ON r.researcher_id = c.researcher_id
    GROUP BY c.project_id
)
SELECT p.project_id, p.title, per.contracts,
       CAST(CAST(sign(per.days) * ((2 * abs(CAST(per.days AS HUGEINT)) * 10 + per.contracts)
                 // (2 * per.contracts)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(12,1)) AS mean_days
FROM project p JOIN per ON per.project_id = p.project_id
"""

UNDERREPORTED_SQL = """
WITH counts AS (
    SELECT p.project_id, p.title,
           (SELECT COUNT(*) FROM publication x WHERE x.project_id = p.project_id) AS publications,
           (SELECT COUNT(*) FROM report x WHERE x.project_id = p.project_id) AS reports
    FROM project p
)
SELECT project_id, title, publications, reports,
       CASE WHEN reports = 0 THEN NULL ELSE CAST(
           CAST((2 * CAST(publications AS HUGEINT) * 100 + reports) // (2 * reports) AS DECIMAL(18,0)) * 0.01
           AS DECIMAL(20,2)) END AS ratio
FROM counts
WHERE publications > 5 AND reports < 2
"""

OUTPUT_PER_FUNDING_SQL = """
WITH counts AS (
    SELECT p.project_id, p.title,
           (SELECT SUM(amount) FROM funding x WHERE x.project_id = p.project_id) AS funded,
           (SELECT COUNT(*) FROM publication x WHERE x.project_id = p.project_id) AS publications
    FROM project p
)
SELECT project_id, title,
       CAST(COALESCE(funded, 0) AS DECIMAL(20,2)) AS total,
       publications,
       CASE WHEN funded IS NULL OR funded = 0 THEN NULL ELSE CAST(
           CAST((2 * CAST(publications AS HUGEINT) * 100000000 + CAST(funded * 100 AS HUGEINT))
                // (2 * CAST(funded * 100 AS HUGEINT)) AS DECIMAL(18,0)) * 0.000001
           AS DECIMAL(20,6)) END AS ratio
FROM counts
"""

STIPEND_HEAVY_SQL = """
WITH cost AS (
    SELECT c.project_id, SUM(s.amount) AS stipend_cost
    FROM contract c JOIN scholarship s ON s.scholarship_id = c.scholarship_id
    GROUP BY c.project_id
), staff AS (
    SELECT project_id, COUNT(*) AS contracts FROM contract GROUP BY project_id
), money AS (
    SELECT project_id, SUM(amount) AS funded FROM funding GROUP BY project_id
)
SELECT p.project_id, p.title, staff.contracts, CAST(cost.stipend_cost AS DECIMAL(20,2)) AS stipend_cost
FROM project p
JOIN staff ON staff.project_id = p.project_id
JOIN cost ON cost.project_id = p.project_id
JOIN money ON money.project_id = p.project_id
WHERE cost.stipend_cost > money.funded * 0.6
"""
