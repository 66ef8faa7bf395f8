"""Keys that a great many rows share, or lack, are no burden to one task."""

import pytest
from pyspark.sql import functions as F

from grantscope.plans import ingest, integrity, researchers
from grantscope.sources.tables import Tables


@pytest.fixture
def plain_joins(spark):
    """Joins as on tables too large to broadcast, partitions left as they are."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_rows_without_a_reference_are_spread(spark, plain_joins):
    rows = spark.range(1000).select(F.col("id").alias("contract_id"), F.expr("if(id < 10, id, null)").alias("scholarship_id"))
    keys = spark.createDataFrame([(3,), (4,)], "scholarship_id bigint")
    flagged = ingest._flag(rows, keys, ("scholarship_id",), "_found")
    assert sorted(r.contract_id for r in flagged.where("_found").collect()) == [3, 4]
    held = [r["count"] for r in flagged.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 1000 and max(held) < 700


def test_a_missing_parent_is_looked_up_once(spark):
    child = spark.range(1000).select("id", F.expr("if(id < 990, 1, if(id < 995, 2, null))").cast("long").alias("project_id"))
    parent = spark.createDataFrame([(1,), (None,)], "project_id bigint")
    assert [r[0] for r in integrity.missing_keys(child, "project_id", parent, "project_id").collect()] == [2]
    assert sorted(r.id for r in integrity.orphans(child, "project_id", parent, "project_id").collect()) == [*range(990, 995)]


def test_contracts_are_not_sorted_by_project(spark, plain_joins):
    contract = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, 3)], "researcher_id bigint, project_id bigint")
    qualifying = spark.createDataFrame([(1,), (2,)], "project_id bigint")
    people = spark.createDataFrame([(1, "Ana", "Reis"), (2, "Rui", "Melo")], "researcher_id bigint, first_name string, last_name string")
    staff = researchers._staff_on(Tables(spark, frames={"contract": contract, "researcher": people}), qualifying)
    assert [(r.researcher_id, r.projects) for r in staff.collect()] == [(1, 2)]
    plan = staff._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi, BuildRight" in plan
