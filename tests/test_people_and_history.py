"""Merging repeated researchers, contract states over time, new ids and one-transaction batches.

All people, requests and changes here are made up for the tests.
"""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from grantscope.operators.groups import linked_groups
from grantscope.plans import changes, duplicates, workflows
from grantscope.schema import SCHEMAS
from grantscope.sources.tables import load_tables
from grantscope.sources.warehouse import Warehouse
from tests.fixture_tables import AS_OF, D, edge_rows, edge_tables
from tests.helpers import as_multiset, duckdb_over


def person(number, tax_id, email):
    return (number, tax_id, "Mestre", email, None, "Ana", "Silva")


def test_groups_follow_chains_of_any_length(spark):
    chain = [(k, k + 1) for k in range(100, 140)]
    random.Random(3).shuffle(chain)
    star = [(7, k) for k in range(8, 60)]
    odd = [(5, 5), (None, 3), (201, 200), (200, 201), (201, 200)]
    links = spark.createDataFrame(chain + star + odd, "a long, b long")
    found = {r.id: r.group_id for r in linked_groups(links).collect()}
    assert found == (
        {k: 100 for k in range(100, 141)} | {k: 7 for k in range(7, 60)} | {200: 200, 201: 200}
    )
    assert linked_groups(links.where("false")).count() == 0


def test_repeated_researchers_become_one(spark, scratch):
    people = [
        person(1, "001", "a@x.org"),
        person(2, "002", "A@X.ORG"),  # the e-mail of 1
        person(3, "002", "c@x.org"),  # the tax id of 2: a chain to 1
        person(4, "004", "é@x.org"),
        person(5, "005", "e@x.org"),  # accents matter
        person(6, "005 ", "f@x.org"),  # blanks matter
    ]
    contracts = edge_rows()["contract"] + [
        (7, 9, 1, None, D("2023-01-01"), D("2023-02-01"), "Voluntário"),  # nobody's
    ]
    t = edge_tables(spark, researcher=people, contract=contracts)
    out = duplicates.merge_duplicate_researchers(t, warehouse=scratch)
    # In the fixture researcher 1 has three contracts, 2 one and 3 two.
    assert sorted(map(tuple, out.collect())) == [(1, 1, 0), (2, 1, 1), (3, 1, 2), (4, 4, 0), (5, 5, 0), (6, 6, 0)]
    now = Warehouse(t, scratch).tables()
    assert sorted(r.researcher_id for r in now.researcher.collect()) == [1, 4, 5, 6]
    holders = {r.contract_id: r.researcher_id for r in now.contract.collect()}
    assert holders == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 9}
    # Both tables belong to one version, and a second run moves nothing.
    assert len(Warehouse(t, scratch).store.versions()) == 1
    again = duplicates.merge_duplicate_researchers(t, warehouse=scratch).collect()
    assert sorted((r.researcher_id, r.person_id, r.contracts_moved) for r in again) == [
        (k, k, 0) for k in (1, 4, 5, 6)
    ]


JOBS = [
    (duplicates.merge_duplicate_researchers, duplicates.MERGE_DUPLICATE_RESEARCHERS_SQL),
    (changes.contract_history, changes.CONTRACT_HISTORY_SQL),
    (workflows.append_with_ids, workflows.APPEND_WITH_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    root = os.path.join(data_dir, "sf0.01")
    expected = as_multiset(duckdb_over(root).execute(sql).fetchall())
    assert as_multiset(job(spark, root).collect()) == expected


def change(number, contract, day, ends, op="update"):
    at = dt.datetime(2024, 1, day)
    return (number, op, contract, 1, 1, None, D("2024-01-01"), D(ends), "Voluntário", at, at)


def test_history_orders_states_and_ends_as_the_merged_table(spark, scratch):
    feed = [
        change(12, 3, 9, "2026-01-01"),
        change(11, 3, 5, "2025-06-01"),  # arrives late: it held before change 12
        change(13, 3, 9, "2026-02-01"),  # same moment as 12: the higher change is later
        change(11, 3, 5, "2025-06-01"),  # delivered twice
        change(14, 90, 2, "2025-01-01", op="insert"),
        change(15, 3, 20, "2027-01-01", op="drop"),  # refused
    ]
    t = edge_tables(spark, contract_change=feed)
    rows = changes.contract_history(t, out=scratch + "/history").collect()
    states = sorted((r.contract_id, r.version, r.change_id, r.valid_from, r.valid_to) for r in rows if r.contract_id in (3, 90))
    fifth, ninth = dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 9)
    assert states == [
        (3, 1, None, None, fifth), (3, 2, 11, fifth, ninth), (3, 3, 12, ninth, ninth), (3, 4, 13, ninth, None),
        (90, 1, 14, dt.datetime(2024, 1, 2), None),
    ]
    last = [tuple(r[c] for c in SCHEMAS["contract"].fieldNames()) for r in rows if r.valid_to is None]
    merged = changes.merge_contract_changes(t, out=scratch + "/merged").collect()
    assert as_multiset(last) == as_multiset(merged)


def test_last_states_are_the_merged_table(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"))
    last = changes.contract_history(t).where("valid_to IS NULL").select(*SCHEMAS["contract"].fieldNames())
    assert as_multiset(last.collect()) == as_multiset(changes.merge_contract_changes(t).collect())


def test_new_ids_stay_exact_above_double_precision(spark, scratch):
    high = 2**53 + 1
    held = [(high, 1, None, "IC", None)]
    requests = [
        (high + 9, None, None, None, None, None, None, dt.datetime(2024, 1, 1)),
        (high + 8, 1, high + 4, None, "IC", "P", None, dt.datetime(2024, 1, 1)),
        (high + 8, 1, high + 4, None, "IC", "P", None, dt.datetime(2024, 1, 1)),  # delivered twice
    ]
    t = edge_tables(spark, scholarship=held, promotion_request=requests)
    out = workflows.append_with_ids(t, warehouse=scratch).collect()
    assert sorted((r.request_id, r.scholarship_id, r.project_id) for r in out) == [
        (high + 8, high + 1, high + 4), (high + 9, high + 2, None)
    ]
    now = Warehouse(t, scratch).tables().scholarship
    assert sorted(r.scholarship_id for r in now.collect()) == [high, high + 1, high + 2]
    empty = edge_tables(spark, scholarship=[], promotion_request=requests)
    first = workflows.append_with_ids(empty, warehouse=scratch + "/empty").agg(F.min("scholarship_id")).first()[0]
    assert first == 1


def test_other_workflows_run_as_one_transaction(spark, scratch):
    t = edge_tables(spark)
    run = lambda name, requests=None, **kw: workflows.apply_all_or_nothing(
        kw.get("t", t), workflow=name, requests=requests, as_of=AS_OF, warehouse=f"{scratch}/{name}").collect()
    now = lambda name: Warehouse(t, f"{scratch}/{name}").tables()

    promoted = spark.createDataFrame(
        [(1, 1, 1, None, "IC", "P9", "Doutor", dt.datetime(2024, 6, 1)),  # refused: no amount
         (2, 3, 3, 700, "IC", "P8", "Doutor", dt.datetime(2024, 6, 1))],
        "request_id long, researcher_id long, project_id long, amount int, category string, process_no string, "
        "new_degree string, requested_at timestamp",
    ).withColumn("amount", F.col("amount").cast("decimal(10,2)"))
    assert run("promote_volunteers", promoted) == []
    assert now("promote_volunteers").contract.count() == 7

    assert run("delete_set_null", [1]) == []
    assert now("delete_set_null").contract.where("contract_id = 1").first().scholarship_id is None
    assert run("delete_cascade", [1]) == []
    assert sorted(r.project_id for r in now("delete_cascade").project.collect()) == [2, 3, 4]
    assert run("delete_restrict", [1, 4]) == []
    assert sorted(r.researcher_id for r in now("delete_restrict").researcher.collect()) == [1, 2, 3]
    with pytest.raises(ValueError):
        run("delete_cascade")
    with pytest.raises(ValueError):
        run("drop_everything")


def test_refused_batch_of_another_workflow_writes_nothing(spark, scratch):
    # A degree longer than its column makes the promotion break a rule.
    t = edge_tables(spark, promotion_request=[
        (1, 3, 3, None, "IC", None, None, dt.datetime(2024, 6, 1)),
    ])
    long_degree = t.promotion_request.select(
        "request_id", "researcher_id", "project_id", F.lit(700).cast("decimal(10,2)").alias("amount"), "category",
        "process_no", F.repeat(F.lit("x"), 51).alias("new_degree"), "requested_at",
    )
    added = workflows.apply_all_or_nothing(
        t, workflow="promote_volunteers", requests=long_degree, as_of=AS_OF, warehouse=scratch).collect()
    assert [tuple(r) for r in added] == [("researcher", "length", "degree", "3")]
    assert Warehouse(t, scratch).store.versions() == []
