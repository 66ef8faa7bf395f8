"""Approximate distinct counts for very large tables.

Exact distinct counts shuffle every distinct value; these queries keep one
HyperLogLog sketch per group instead, merge sketches map-side, and for funder
reach union per-project sketches along the funding rows, so no funder x
scholarship or funder x publication pairs are ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.operators.summaries import project_keys
from grantscope.plans.common import as_tables

# Sketch size: 2^14 registers, about 0.8% relative standard error.
LG_CONFIG_K = 14


def approx_degree_summary(source, root=None, rsd: float = 0.01) -> DataFrame:
    """Per degree as stored: estimated distinct researchers holding contracts
    on existing projects, and the exact count of those contracts."""
    t = as_tables(source, root)
    matched = t.contract.select("researcher_id", "project_id").join(
        project_keys(t), "project_id", "left_semi"
    )
    return (
        matched.join(t.researcher.select("researcher_id", "degree"), "researcher_id", "inner")
        .groupBy("degree")
        .agg(
            F.approx_count_distinct("researcher_id", rsd).cast("double").alias("researchers_estimate"),
            F.count(F.lit(1)).alias("contracts"),
        )
    )


def approx_funder_reach(source, root=None) -> DataFrame:
    """Per funder with funding: estimated distinct funded projects, and
    scholarships and publications of those projects."""
    t = as_tables(source, root)
    sch = t.scholarship.groupBy("project_id").agg(
        F.hll_sketch_agg("scholarship_id", LG_CONFIG_K).alias("_sch")
    )
    pub = t.publication.groupBy("project_id").agg(
        F.hll_sketch_agg("publication_id", LG_CONFIG_K).alias("_pub")
    )
    per_funder = (
        t.funding.select("funder_id", "project_id")
        .join(sch, "project_id", "left")
        .join(pub, "project_id", "left")
        .groupBy("funder_id")
        .agg(
            F.hll_sketch_agg("project_id", LG_CONFIG_K).alias("_proj"),
            F.hll_union_agg("_sch", True).alias("_sch"),
            F.hll_union_agg("_pub", True).alias("_pub"),
        )
    )

    def estimate(c):
        return F.coalesce(F.hll_sketch_estimate(c).cast("double"), F.lit(0.0))

    return t.funder.select("funder_id", "name", "funder_type").join(per_funder, "funder_id", "inner").select(
        "funder_id",
        "name",
        "funder_type",
        estimate("_proj").alias("projects_estimate"),
        estimate("_sch").alias("scholarships_estimate"),
        estimate("_pub").alias("publications_estimate"),
    )
