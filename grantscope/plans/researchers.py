"""Researcher-level queries: careers, active contracts, rankings and profiles."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.functions.numeric import money_sum
from grantscope.functions.text import full_name, lower_is
from grantscope.functions.vocabulary import PRIVATE_FUNDER
from grantscope.operators.summaries import (
    contracts_by_researcher,
    project_keys,
    researcher_names,
)
from grantscope.plans.common import as_tables, date_param
from grantscope.plans.layout import contracts_by_expiry, write_by_expiry
from grantscope.session import output_root
from grantscope.sources.store import new_version


def _titles(t):
    return t.project.select("project_id", "title")


def career_span(source, root=None) -> DataFrame:
    """Per full name (namesakes merge): the first contract by signing date
    (ties to the lowest id) and the last (ties to the highest id), with their
    project titles, the career start and the last contract's expiry.

    Both ends are struct minima/maxima, so the aggregation is combined
    map-side; project titles are attached to the two chosen contracts only.
    """
    t = as_tables(source, root)
    matched = (
        t.contract.select("contract_id", "researcher_id", "project_id", "signed_on", "expires_on")
        .join(project_keys(t), "project_id", "left_semi")
        .join(researcher_names(t), "researcher_id", "inner")
    )
    ends = matched.groupBy("full_name").agg(
        F.min(F.struct("signed_on", "contract_id", "project_id")).alias("first"),
        F.max(F.struct("signed_on", "contract_id", "project_id", "expires_on")).alias("last"),
    )
    first_titles = _titles(t).select(
        F.col("project_id").alias("_fp"), F.col("title").alias("first_project")
    )
    last_titles = _titles(t).select(
        F.col("project_id").alias("_lp"), F.col("title").alias("last_project")
    )
    return (
        ends.withColumn("_fp", F.col("first.project_id"))
        .withColumn("_lp", F.col("last.project_id"))
        .join(first_titles, "_fp", "inner")
        .join(last_titles, "_lp", "inner")
        .select(
            "full_name",
            "first_project",
            F.col("first.signed_on").alias("career_start"),
            "last_project",
            F.col("last.expires_on").alias("last_contract_end"),
        )
    )


def active_contracts(source, root=None, as_of=None) -> DataFrame:
    """Per researcher: contracts with expires_on >= as_of (today when None),
    how many are paid, and the exact total of the scholarships they hold
    (0.00 when none)."""
    t = as_tables(source, root)
    active = t.contract.filter(F.col("expires_on") >= date_param(as_of)).select(
        "researcher_id", "scholarship_id"
    )
    paid = active.filter(F.col("scholarship_id").isNotNull()).join(
        t.scholarship.select("scholarship_id", "amount"), "scholarship_id", "left"
    )
    unpaid = active.filter(F.col("scholarship_id").isNull()).withColumn(
        "amount", F.lit(None).cast("decimal(10,2)")
    )
    per_r = (
        paid.unionByName(unpaid)
        .groupBy("researcher_id")
        .agg(
            F.count(F.lit(1)).alias("contracts"),
            F.count("scholarship_id").alias("paid_contracts"),
            F.coalesce(money_sum("amount"), F.lit(0).cast("decimal(20,2)")).alias("stipend_total"),
        )
    )
    return researcher_names(t).join(per_r, "researcher_id", "inner").select(
        "researcher_id", "full_name", "contracts", "paid_contracts", "stipend_total"
    )


def contract_ranking(source, root=None) -> DataFrame:
    """Researchers ranked by number of contracts, highest first, ties sharing
    a rank and the next rank skipping. Sorted by rank.

    The rank is taken on the histogram of counts (one row per distinct count,
    at most sqrt(2 * contracts) rows), never by sorting every researcher in
    one partition, and joined back on the count.
    """
    t = as_tables(source, root)
    counts = (
        t.contract.join(t.researcher.select("researcher_id"), "researcher_id", "left_semi")
        .groupBy("researcher_id")
        .agg(F.count(F.lit(1)).alias("contracts"))
    )
    hist = counts.groupBy("contracts").agg(F.count(F.lit(1)).alias("_people"))
    above = Window.orderBy(F.col("contracts").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        "contracts",
        (F.coalesce(F.sum("_people").over(above), F.lit(0)) + 1).cast("long").alias("ranking"),
    )
    return (
        counts.join(ranks, "contracts", "inner")
        .join(researcher_names(t), "researcher_id", "inner")
        .select("researcher_id", "full_name", "contracts", "ranking")
        .orderBy("ranking", "researcher_id")
    )


def cumulative_days(source, root=None) -> DataFrame:
    """Each contract matched to its researcher and project: its length in days
    and the researcher's running total in signing order (ties by contract id).
    Sorted by full name, signing date."""
    t = as_tables(source, root)
    so_far = (
        Window.partitionBy("researcher_id").orderBy("signed_on", "contract_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Names and titles join after the window, which then sorts narrow rows.
    matched = (
        t.contract.select("contract_id", "researcher_id", "project_id", "link_type", "signed_on", "expires_on")
        .join(t.project.select("project_id"), "project_id", "left_semi")
        .withColumn("days", F.datediff("expires_on", "signed_on"))
        .withColumn("cumulative_days", F.coalesce(F.sum("days").over(so_far), F.lit(0)))
        .join(_titles(t), "project_id", "inner")
        .join(researcher_names(t), "researcher_id", "inner")
    )
    return matched.select(
        "contract_id",
        "full_name",
        "title",
        "link_type",
        "signed_on",
        "expires_on",
        "days",
        "cumulative_days",
    ).orderBy("full_name", "signed_on", "contract_id")


def degree_summary(source, root=None) -> DataFrame:
    """Per degree as stored: distinct researchers with contracts on existing
    projects, and those contracts. Researchers descending."""
    t = as_tables(source, root)
    per_r = (
        t.contract.join(project_keys(t), "project_id", "left_semi")
        .groupBy("researcher_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        t.researcher.select("researcher_id", "degree")
        .join(per_r, "researcher_id", "inner")
        .groupBy("degree")
        .agg(F.count(F.lit(1)).alias("researchers"), F.sum("_n").alias("contracts"))
        .orderBy(F.col("researchers").desc(), "degree")
    )


def _versus_mean(t, above: bool) -> DataFrame:
    stats = t.contract.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("researcher_id").alias("people")
    )
    rows = stats.select("rows").scalar()
    people = stats.select("people").scalar()
    per_r = contracts_by_researcher(t).filter(F.col("contracts") > 0)
    # contracts > rows / people, compared exactly on integers.
    if above:
        keep = F.col("contracts") * people > rows
    else:
        keep = F.col("contracts") * people < rows
    return researcher_names(t).join(per_r.filter(keep), "researcher_id", "inner").select(
        "researcher_id", "full_name", "contracts"
    )


def above_mean_contracts(source, root=None) -> DataFrame:
    """Researchers whose contracts on existing projects number strictly more
    than the mean per contract holder (contract rows / distinct holders)."""
    return _versus_mean(as_tables(source, root), above=True)


def below_mean_contracts(source, root=None) -> DataFrame:
    """Researchers with contracts on existing projects numbering strictly
    fewer than the mean per contract holder."""
    return _versus_mean(as_tables(source, root), above=False)


def multi_project(source, root=None, more_than: int = 1) -> DataFrame:
    """Researchers with contracts on more than `more_than` distinct project ids."""
    t = as_tables(source, root)
    per_r = (
        t.contract.groupBy("researcher_id")
        .agg(F.count_distinct("project_id").alias("projects"))
        .filter(F.col("projects") > more_than)
    )
    return researcher_names(t).join(per_r, "researcher_id", "inner").select(
        "researcher_id", "full_name", "projects"
    )


def never_paid(source, root=None) -> DataFrame:
    """Researchers none of whose contracts holds a scholarship, with their
    contracts on existing projects and the distinct projects. Contracts
    descending."""
    t = as_tables(source, root)
    flagged = t.contract.join(
        project_keys(t).withColumn("_known", F.lit(True)), "project_id", "left"
    )
    per_r = (
        flagged.groupBy("researcher_id")
        .agg(
            F.count("scholarship_id").alias("_paid"),
            F.count("_known").alias("contracts"),
            F.count_distinct(F.when(F.col("_known"), F.col("project_id"))).alias("projects"),
        )
        .filter((F.col("_paid") == 0) & (F.col("contracts") >= 1))
    )
    return (
        t.researcher.select("researcher_id", full_name().alias("full_name"), "degree")
        .join(per_r, "researcher_id", "inner")
        .select("researcher_id", "full_name", "degree", "contracts", "projects")
        .orderBy(F.col("contracts").desc(), "researcher_id")
    )


def volunteer_profile(source, root=None) -> DataFrame:
    """Researchers who only ever volunteered: degree, distinct project ids of
    their contracts, and their stipend, which is the largest amount among the
    scholarships their contracts hold. They hold none, so it is 0.00."""
    t = as_tables(source, root)
    per_r = (
        t.contract.groupBy("researcher_id")
        .agg(
            F.count("scholarship_id").alias("_paid"),
            F.count_distinct("project_id").alias("projects"),
        )
        .filter(F.col("_paid") == 0)
    )
    return (
        t.researcher.select("researcher_id", full_name().alias("full_name"), "degree")
        .join(per_r, "researcher_id", "inner")
        .select(
            "researcher_id",
            "full_name",
            "degree",
            "projects",
            F.lit(0).cast("decimal(10,2)").alias("stipend"),
        )
    )


def _staff_on(t, qualifying: DataFrame) -> DataFrame:
    """Researchers by the number of `qualifying` projects they have contracts on.

    Only the qualifying projects are held in memory while contracts stream by,
    and contracts are then dealt by researcher, so a project with a great many
    contracts is no burden to one task.
    """
    partitions = int(t.spark.conf.get("spark.sql.shuffle.partitions"))
    per_r = (
        t.contract.select("researcher_id", "project_id")
        .join(qualifying.hint("shuffle_hash"), "project_id", "left_semi")
        .repartition(partitions, "researcher_id")
        .groupBy("researcher_id")
        .agg(F.count_distinct("project_id").alias("projects"))
    )
    return (
        researcher_names(t)
        .join(per_r, "researcher_id", "inner")
        .select("researcher_id", "full_name", "projects")
        .orderBy(F.col("projects").desc(), "researcher_id")
    )


def in_cofunded_projects(source, root=None, more_than: int = 1) -> DataFrame:
    """Per researcher: distinct projects worked on whose funding names more
    than `more_than` distinct funder ids. Projects descending."""
    t = as_tables(source, root)
    cofunded = (
        t.funding.groupBy("project_id")
        .agg(F.count_distinct("funder_id").alias("_funders"))
        .filter(F.col("_funders") > more_than)
        .select("project_id")
    )
    return _staff_on(t, cofunded)


def in_cofunded_nonprivate(source, root=None, more_than: int = 1) -> DataFrame:
    """Per researcher: distinct projects worked on whose matched funders are
    more than `more_than` and include no private one. Projects descending."""
    t = as_tables(source, root)
    funders = t.funder.select("funder_id", lower_is("funder_type", PRIVATE_FUNDER).alias("_private"))
    qualifying = (
        t.funding.join(funders, "funder_id", "inner")
        .groupBy("project_id")
        .agg(
            F.count_distinct("funder_id").alias("_funders"),
            F.count_if("_private").alias("_private_rows"),
        )
        .filter((F.col("_funders") > more_than) & (F.col("_private_rows") == 0))
        .select("project_id")
    )
    return _staff_on(t, qualifying)


def above_degree_mean(source, root=None) -> DataFrame:
    """Researchers whose contracts on existing projects number strictly more
    than the mean contract count of the contract holders of their degree (as
    stored), all contracts counted for the mean.

    The per-degree totals are an aggregate; adaptive execution broadcasts that
    small table after measuring it, so no degree value gathers its researchers
    in one partition.
    """
    t = as_tables(source, root)
    per_r = t.researcher.select("researcher_id", "first_name", "degree").join(
        contracts_by_researcher(t), "researcher_id", "inner"
    )
    per_degree = per_r.groupBy(F.col("degree").alias("_degree")).agg(
        F.sum("all_contracts").alias("_total"), F.count(F.lit(1)).alias("_holders")
    )
    return (
        per_r.join(per_degree, F.col("degree").eqNullSafe(F.col("_degree")), "inner")
        .filter(
            (F.col("contracts") > 0)
            & (F.col("contracts") * F.col("_holders") > F.col("_total"))
        )
        .select("researcher_id", "first_name", "degree", "contracts")
    )


def quick_renewals(source, root=None, min_gap: int = 0, max_gap: int = 30) -> DataFrame:
    """Contracts signed between `min_gap` and `max_gap` days (inclusive) after
    the expiry of the same researcher's previously signed contract (order by
    signing date, ties by contract id), among contracts matched to their
    researcher and project. Gap ascending."""
    t = as_tables(source, root)
    return _renewals(t, t.contract, min_gap, max_gap).orderBy("gap_days", "contract_id")


def _renewals(t, contracts: DataFrame, min_gap: int, max_gap: int) -> DataFrame:
    matched = (
        contracts.select("contract_id", "researcher_id", "project_id", "signed_on", "expires_on")
        .join(_titles(t), "project_id", "inner")
        .join(t.researcher.select("researcher_id", "first_name"), "researcher_id", "inner")
    )
    in_order = Window.partitionBy("researcher_id").orderBy("signed_on", "contract_id")
    scanned = matched.withColumn("prev_expires_on", F.lag("expires_on").over(in_order))
    gap = F.datediff("signed_on", "prev_expires_on")
    return (
        scanned.filter(F.col("prev_expires_on").isNotNull())
        .withColumn("gap_days", gap)
        .filter(F.col("gap_days").between(min_gap, max_gap))
        .select(
            "contract_id",
            "researcher_id",
            "first_name",
            "title",
            F.col("prev_expires_on").alias("previous_end"),
            F.col("signed_on").alias("current_start"),
            "gap_days",
        )
    )


def quick_renewals_windowed(
    source,
    root=None,
    signed_from: dt.date | str = "2023-01-01",
    signed_to: dt.date | str = "2023-12-31",
    min_gap: int = 0,
    max_gap: int = 30,
    layout: str | None = None,
) -> DataFrame:
    """The quick renewals signed from `signed_from` to `signed_to`, inclusive.

    Contracts are read from `layout`, a folder written by
    `layout_date_clustered`; without one, the current contracts are clustered
    first. Only files that can matter are read:

    - A previous contract inside the gap expired within known days. The files
      clustered around those days give the earliest signing date of any.
    - Between it and a renewal in the window, every contract of the researcher
      counts, whatever its expiry. All were signed from that date on and by
      `signed_to`, so files with no signing date in that range are skipped.

    A contract whose true predecessor was signed earlier finds none here, and
    is no quick renewal either.
    """
    t = as_tables(source, root)
    if layout is None:
        layout = os.path.join(output_root(t.spark, "quick_renewals_windowed"), new_version())
        write_by_expiry(t.contract, layout)
    first, last = (dt.date.fromisoformat(d) if isinstance(d, str) else d for d in (signed_from, signed_to))
    ended = (F.lit(first - dt.timedelta(days=max_gap)), F.lit(last - dt.timedelta(days=min_gap)))
    previous = contracts_by_expiry(
        t.spark, layout, (F.col("last_expiry") >= ended[0]) & (F.col("first_expiry") <= ended[1])
    ).filter(F.col("expires_on").between(*ended) & (F.col("signed_on") <= F.lit(last)))
    since = previous.agg(F.least(F.min("signed_on"), F.lit(first))).first()[0]
    contracts = contracts_by_expiry(
        t.spark, layout, (F.col("last_signed") >= F.lit(since)) & (F.col("first_signed") <= F.lit(last))
    ).filter(F.col("signed_on").between(F.lit(since), F.lit(last)))
    return (
        _renewals(t, contracts, min_gap, max_gap)
        .filter(F.col("current_start") >= F.lit(first))
        .orderBy("gap_days", "contract_id")
    )


# Reference SQL (DuckDB, views named after the tables) stating each result in
# the plain join-then-group form; tests compare the plans above with it.

CAREER_SPAN_SQL = """
WITH m AS (
    SELECT r.first_name || ' ' || r.last_name AS full_name, c.contract_id,
           c.signed_on, c.expires_on, p.title
    FROM contract c
    JOIN researcher r ON r.researcher_id = c.researcher_id
    JOIN project p ON p.project_id = c.project_id
), f AS (
    SELECT *,
           ROW_NUMBER() OVER (PARTITION BY full_name ORDER BY signed_on, contract_id) AS a,
           ROW_NUMBER() OVER (PARTITION BY full_name ORDER BY signed_on DESC, contract_id DESC) AS b
    FROM m
)
SELECT x.full_name, x.title AS first_project, x.signed_on AS career_start,
       y.title AS last_project, y.expires_on AS last_contract_end
FROM f x JOIN f y ON x.full_name = y.full_name AND x.a = 1 AND y.b = 1
"""

ABOVE_MEAN_CONTRACTS_SQL = """
WITH stats AS (SELECT COUNT(*) AS n, COUNT(DISTINCT researcher_id) AS d FROM contract),
per AS (
    SELECT c.researcher_id, COUNT(*) AS contracts
    FROM contract c JOIN project p ON p.project_id = c.project_id GROUP BY c.researcher_id
)
SELECT r.researcher_id, r.first_name || ' ' || r.last_name AS full_name, per.contracts
FROM researcher r JOIN per ON per.researcher_id = r.researcher_id CROSS JOIN stats
WHERE per.contracts * stats.d > stats.n
"""

BELOW_MEAN_CONTRACTS_SQL = """
WITH stats AS (SELECT COUNT(*) AS n, COUNT(DISTINCT researcher_id) AS d FROM contract),
per AS (
    SELECT c.researcher_id, COUNT(*) AS contracts
    FROM contract c JOIN project p ON p.project_id = c.project_id GROUP BY c.researcher_id
)
SELECT r.researcher_id, r.first_name || ' ' || r.last_name AS full_name, per.contracts
FROM researcher r JOIN per ON per.researcher_id = r.researcher_id CROSS JOIN stats
WHERE per.contracts * stats.d < stats.n
"""

MULTI_PROJECT_SQL = """
SELECT r.researcher_id, r.first_name || ' ' || r.last_name AS full_name,
       COUNT(DISTINCT c.project_id) AS projects
FROM researcher r JOIN contract c ON c.researcher_id = r.researcher_id
GROUP BY r.researcher_id, r.first_name, r.last_name
HAVING COUNT(DISTINCT c.project_id) > 1
"""

ABOVE_DEGREE_MEAN_SQL = """
WITH allc AS (SELECT researcher_id, COUNT(*) AS n FROM contract GROUP BY researcher_id),
matched AS (
    SELECT c.researcher_id, COUNT(*) AS contracts
    FROM contract c JOIN project p ON p.project_id = c.project_id GROUP BY c.researcher_id
),
deg AS (
    SELECT r.degree, SUM(a.n) AS total, COUNT(*) AS holders
    FROM researcher r JOIN allc a ON a.researcher_id = r.researcher_id GROUP BY r.degree
)
SELECT r.researcher_id, r.first_name, r.degree, m.contracts
FROM researcher r
JOIN matched m ON m.researcher_id = r.researcher_id
JOIN deg ON deg.degree = r.degree
WHERE m.contracts * deg.holders > deg.total
"""
