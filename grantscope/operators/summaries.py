"""Per-key summaries shared by many queries.

Queries that relate a project to several of its children aggregate each child
by project first and join the small summaries, so the cost is the sum of the
child sizes rather than their product, and a hub project is reduced by a
map-side partial aggregation before any shuffle. Joins carry no broadcast
hint: adaptive execution broadcasts a side only after measuring it small, and
otherwise plans a sort-merge join whose skewed partitions it splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.numeric import money_sum
from grantscope.functions.text import full_name, lower_is
from grantscope.functions.vocabulary import PRIVATE_FUNDER, PUBLIC_FUNDER
from grantscope.sources.tables import Tables



def zero_money():
    """0.00 typed like the money columns."""
    return F.lit(0).cast("decimal(10,2)")


def project_keys(t: Tables) -> DataFrame:
    return t.project.select("project_id")


def researcher_names(t: Tables) -> DataFrame:
    return t.researcher.select("researcher_id", full_name().alias("full_name"))


def matched_funding(t: Tables) -> DataFrame:
    """Funding rows whose funder row exists, with the funder's type flags."""
    funders = t.funder.select(
        "funder_id",
        lower_is("funder_type", PUBLIC_FUNDER).alias("is_public"),
        lower_is("funder_type", PRIVATE_FUNDER).alias("is_private"),
    )
    return t.funding.join(funders, "funder_id", "inner")


def funding_mix_by_project(t: Tables) -> DataFrame:
    """Per project id, over funding rows matched to a funder (repeats count each time).

    Columns: project_id, funding_rows, public_total, private_total, total,
    funders (distinct), public_rows, private_rows.
    """
    return matched_funding(t).groupBy("project_id").agg(
        F.count(F.lit(1)).alias("funding_rows"),
        money_sum(F.when(F.col("is_public"), F.col("amount")).otherwise(zero_money())).alias("public_total"),
        money_sum(F.when(F.col("is_private"), F.col("amount")).otherwise(zero_money())).alias(
            "private_total"
        ),
        money_sum("amount").alias("total"),
        F.count_distinct("funder_id").alias("funders"),
        F.count_if(F.col("is_public")).alias("public_rows"),
        F.count_if(F.col("is_private")).alias("private_rows"),
    )


def publications_by_project(t: Tables) -> DataFrame:
    """Publication rows per project id: (project_id, n)."""
    return t.publication.groupBy("project_id").agg(F.count(F.lit(1)).alias("n"))


def staff_by_project(t: Tables) -> DataFrame:
    """Distinct researcher ids among each project id's contracts: (project_id, researchers)."""
    return t.contract.groupBy("project_id").agg(F.count_distinct("researcher_id").alias("researchers"))


def scholarships_by_project(t: Tables) -> DataFrame:
    """Scholarship rows and their total amount per project id."""
    return t.scholarship.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("scholarships"), money_sum("amount").alias("scholarship_total")
    )


def funding_by_project(t: Tables) -> DataFrame:
    """All funding rows per project id (known funders or not): rows and total."""
    return t.funding.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("funding_rows"), money_sum("amount").alias("funding_total")
    )


def contracts_by_researcher(t: Tables) -> DataFrame:
    """Per researcher id: all contracts, and those whose project row exists.

    The project flag comes from a join with the project keys; a hub project's
    partition is split by adaptive skew handling, and the count is combined
    map-side before the shuffle on researcher_id.
    """
    flagged = t.contract.join(
        project_keys(t).withColumn("_known", F.lit(True)), "project_id", "left"
    )
    return flagged.groupBy("researcher_id").agg(
        F.count(F.lit(1)).alias("all_contracts"),
        F.count_if(F.col("_known").isNotNull()).alias("contracts"),
    )
