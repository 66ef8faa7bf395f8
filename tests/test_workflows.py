"""Workflows and integrity checks on the edge dataset, with injected faults."""

import datetime as dt
from decimal import Decimal

from grantscope.plans import integrity, workflows
from grantscope.schema import SCHEMAS
from grantscope.sources.warehouse import Warehouse
from tests.fixture_tables import AS_OF, edge_rows, edge_tables

D = dt.date.fromisoformat
NOW = dt.datetime(2024, 6, 1, 12, 0)


def promotion_requests(spark, *rows):
    full = [(rid, r, p, Decimal(a) if a else None, c, proc, deg, NOW) for rid, r, p, a, c, proc, deg in rows]
    return spark.createDataFrame(full, SCHEMAS["promotion_request"])


def closure_requests(spark, *rows):
    return spark.createDataFrame([(rid, p, reason, NOW) for rid, p, reason in rows], SCHEMAS["closure_request"])


def current(spark, t, warehouse):
    return Warehouse(t, warehouse).tables()


def test_promotion_closes_volunteer_contract(spark, scratch):
    t = edge_tables(spark)
    reqs = promotion_requests(spark, (1, 1, 1, "3100.00", "Doutorado", "P9", "Doutor"))
    out = workflows.promote_volunteers(t, as_of=AS_OF, requests=reqs, warehouse=scratch).collect()
    assert [(r.accepted, r.closed_contract_id, r.new_scholarship_id, r.new_contract_id) for r in out] == [
        (True, 3, 5, 7)
    ]
    now = current(spark, t, scratch)
    closed = now.contract.filter("contract_id = 3").collect()[0]
    assert (closed.expires_on, closed.link_type) == (AS_OF, "Encerrado - Promovido")
    added = now.contract.filter("contract_id = 7").collect()[0]
    assert (added.scholarship_id, added.signed_on, added.expires_on, added.link_type) == (
        5, AS_OF, D("2025-06-01"), "Bolsista"
    )
    assert now.researcher.filter("researcher_id = 1").collect()[0].degree == "Doutor"
    assert now.scholarship.count() == 5


def test_promotion_rejections_change_nothing(spark, scratch):
    t = edge_tables(spark)
    reqs = promotion_requests(
        spark,
        (1, 2, 1, "3100.00", "Doutorado", "P8", "Doutor"),  # researcher 2 has no volunteer contract
        (2, 1, 1, "3100.00", "Doutorado", "P1", "Doutor"),  # P1 is already a scholarship's
        (3, 9, 1, "3100.00", "Doutorado", None, "Doutor"),  # unknown researcher
        (4, 1, 1, None, "Doutorado", None, "Doutor"),  # missing amount
    )
    out = {r.request_id: r.reason for r in workflows.promote_volunteers(t, as_of=AS_OF, requests=reqs, warehouse=scratch).collect()}
    assert out == {1: "no_volunteer_contract", 2: "process_no_taken", 3: "unknown_researcher", 4: "missing_field"}
    now = current(spark, t, scratch)
    assert sorted(map(tuple, now.contract.collect())) == sorted(map(tuple, t.contract.collect()))


def test_promotion_batch_equals_one_by_one(spark, scratch):
    t = edge_tables(spark)
    reqs = promotion_requests(
        spark,
        (5, 1, 1, "700.00", "IC", "PX", "Mestre"),
        (6, 3, 3, "700.00", "IC", "PX", "Doutor"),  # same process number: the earlier request wins
        (7, 3, 3, "700.00", "IC", "PY", "Doutor"),
    )
    first = workflows.promote_volunteers(t, as_of=AS_OF, requests=reqs, warehouse=scratch).collect()
    out = {r.request_id: (r.accepted, r.reason, r.new_contract_id) for r in first}
    assert out == {5: (True, None, 7), 6: (False, "process_no_taken", None), 7: (True, None, 8)}
    # A rerun on the same warehouse applies nothing twice.
    again = workflows.promote_volunteers(t, as_of=AS_OF, requests=reqs, warehouse=scratch)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first))
    assert current(spark, t, scratch).contract.count() == 8


def test_closure_of_project_one(spark, scratch):
    t = edge_tables(spark)
    out = workflows.close_projects(t, as_of=AS_OF, requests=closure_requests(spark, (1, 1, "Fim")), warehouse=scratch)
    row = out.collect()[0]
    assert (row.accepted, row.contracts_affected, row.report_seq) == (True, 1, 3)
    now = current(spark, t, scratch)
    cancelled = {r.contract_id for r in now.contract.filter("link_type = 'Cancelado'").collect()}
    assert cancelled == {4}
    assert sorted(r.seq for r in now.report.filter("project_id = 1").collect()) == [1, 3]
    new_report = now.report.filter("project_id = 1 AND seq = 3").collect()[0]
    assert new_report.body == "Encerramento emergencial. Motivo: Fim. Contratos afetados: 1"
    project = now.project.filter("project_id = 1").collect()[0]
    assert (project.title, project.end_date) == ("Alpha (ENCERRADO)", AS_OF)


def test_closure_keeps_ten_character_reports_and_repeats(spark, scratch):
    t = edge_tables(spark)
    reqs = closure_requests(spark, (1, 3, "A"), (2, 3, "B"), (3, 99, "C"), (4, 3, None))
    out = {r.request_id: (r.accepted, r.reason, r.contracts_affected, r.report_seq) for r in workflows.close_projects(
        t, as_of=AS_OF, requests=reqs, warehouse=scratch).collect()}
    assert out == {
        1: (True, None, 1, 2),
        2: (True, None, 0, 3),
        3: (False, "unknown_project", None, None),
        4: (False, "missing_reason", None, None),
    }
    now = current(spark, t, scratch)
    assert sorted(r.seq for r in now.report.filter("project_id = 3").collect()) == [1, 2, 3]
    assert now.project.filter("project_id = 3").collect()[0].title == "Gamma (ENCERRADO) (ENCERRADO)"
    assert {r.contract_id for r in now.contract.filter("link_type = 'Cancelado'").collect()} == {6}


def test_budgets_and_report_numbers(spark, scratch):
    t = edge_tables(spark)
    rows = {r.project_id: r for r in workflows.consolidate_budgets(t, warehouse=scratch).collect()}
    assert rows[1].amount == Decimal("6200.00") and rows[2].amount == Decimal("2100.00")
    assert rows[1].process_no == "TOTAL-00000001"
    assert sorted(r.scholarship_id for r in rows.values()) == [5, 6]
    seqs = {r.project_id: r.next_seq for r in workflows.next_report_sequence(t).collect()}
    assert seqs == {1: 3, 2: 1, 3: 2, 4: 1}


def test_deletes(spark, scratch):
    t = edge_tables(spark)
    out = {r.id: r.outcome for r in workflows.delete_restrict(t, target="researcher", ids=[1, 4, 77], warehouse=scratch).collect()}
    assert out == {1: "blocked", 4: "removed", 77: "absent"}
    detached = workflows.delete_set_null(t, scholarship_ids=[1, 2], warehouse=scratch + "/b").collect()
    assert sorted((r.contract_id, r.old_scholarship_id) for r in detached) == [(1, 1), (4, 2)]
    tally = {r.table_name: (r.rows_before, r.rows_removed, r.rows_detached) for r in workflows.delete_cascade(
        t, project_ids=[2, 99], warehouse=scratch + "/c").collect()}
    assert tally["project"] == (4, 1, 0)
    assert tally["contract"] == (6, 1, 0)
    assert tally["funding"] == (5, 2, 0)
    assert tally["scholarship"] == (4, 1, 0)


def test_cascade_detaches_contracts_of_removed_scholarships(spark, scratch):
    rows = edge_rows()
    # Contract 5 (project 3) holds scholarship 4 of project 2: removing project 2 detaches it.
    rows["contract"] = [c if c[0] != 5 else (5, 3, 3, 4, c[4], c[5], c[6]) for c in rows["contract"]]
    t = edge_tables(spark, contract=rows["contract"])
    tally = {r.table_name: r.rows_detached for r in workflows.delete_cascade(t, project_ids=[2], warehouse=scratch).collect()}
    assert tally["contract"] == 1


def violations(t):
    return sorted((r.table_name, r.rule, r.column_name) for r in integrity.integrity_violations(t).collect())


def test_clean_fixture_has_no_violations(spark):
    assert violations(edge_tables(spark)) == []


def test_injected_faults_are_found_alone(spark):
    base = edge_rows()

    def with_contract(cid, sch):
        return [c if c[0] != cid else (c[0], c[1], c[2], sch, c[4], c[5], c[6]) for c in base["contract"]]

    projects = [(1, None, *base["project"][0][2:])] + base["project"][1:]
    assert violations(edge_tables(spark, project=projects)) == [("project", "not_null", "title")]
    people = [(1, *base["researcher"][0][1:5], "A" * 51, "Silva")] + base["researcher"][1:]
    assert violations(edge_tables(spark, researcher=people)) == [("researcher", "length", "first_name")]
    reports = base["report"] + [(1, 1, D("2024-01-01"), "again")]
    assert violations(edge_tables(spark, report=reports)) == [("report", "primary_key", "project_id,seq")]
    assert violations(edge_tables(spark, contract=with_contract(3, 1))) == [("contract", "unique", "scholarship_id")]
    assert violations(edge_tables(spark, contract=with_contract(3, 99))) == [("contract", "foreign_key", "scholarship_id")]
    assert violations(edge_tables(spark, contract=with_contract(5, 3))) == [
        ("contract", "scholarship_project", "scholarship_id")
    ]


def test_new_violations_ignore_faults_already_there(spark):
    base = edge_rows()
    # The source already repeats report (1, 1); the change adds a contract on a missing researcher.
    before = edge_tables(spark, report=base["report"] + [(1, 1, D("2024-01-01"), "again")])
    orphan = (9, 77, 1, None, D("2024-01-01"), D("2024-12-31"), "Voluntário")
    after = before.replace(contract=edge_tables(spark, contract=base["contract"] + [orphan]).contract)
    fresh = integrity.new_violations(before, after, ["contract"]).collect()
    assert [tuple(r) for r in fresh] == [("contract", "foreign_key", "researcher_id", "9")]
    assert integrity.new_violations(before, before, ["contract", "report"]).count() == 0


def test_batch_is_published_whole_or_not_at_all(spark, scratch):
    t = edge_tables(spark)
    # A null reason gives a report without body, which the rules do not allow.
    bad = closure_requests(spark, (1, 1, "Fim"), (2, 3, None))
    added = workflows.apply_all_or_nothing(t, as_of=AS_OF, requests=bad, warehouse=scratch).collect()
    assert [tuple(r) for r in added] == [("report", "not_null", "body", "3,2")]
    assert Warehouse(t, scratch).store.versions() == []
    good = closure_requests(spark, (1, 1, "Fim"), (1, 1, "Fim"))
    assert workflows.apply_all_or_nothing(t, as_of=AS_OF, requests=good, warehouse=scratch).count() == 0
    assert current(spark, t, scratch).project.filter("project_id = 1").first().title == "Alpha (ENCERRADO)"


def test_second_budget_run_adds_a_second_set(spark, scratch):
    t = edge_tables(spark)
    workflows.consolidate_budgets(t, warehouse=scratch)
    workflows.consolidate_budgets(t, warehouse=scratch)
    added = current(spark, t, scratch).scholarship.filter("process_no LIKE 'TOTAL-%'").collect()
    assert sorted((r.scholarship_id, r.project_id) for r in added) == [(5, 1), (6, 2), (7, 1), (8, 2)]


def test_request_with_a_lower_id_is_applied_later(spark, scratch):
    t = edge_tables(spark)
    workflows.close_projects(t, as_of=AS_OF, requests=closure_requests(spark, (5, 3, "A")), warehouse=scratch)
    both = closure_requests(spark, (5, 3, "A"), (3, 1, "B"))
    out = workflows.close_projects(t, as_of=AS_OF, requests=both, warehouse=scratch).collect()
    assert sorted((r.request_id, r.accepted) for r in out) == [(3, True), (5, True)]
    titles = {r.project_id: r.title for r in current(spark, t, scratch).project.collect()}
    assert (titles[1], titles[3]) == ("Alpha (ENCERRADO)", "Gamma (ENCERRADO)")


def test_unreadable_manifest_stops_the_job(spark, scratch):
    import os

    import pytest

    os.makedirs(scratch + "/_manifest")
    with open(scratch + "/_manifest/part-0.parquet", "wb") as broken:
        broken.write(b"not parquet, made up for the test")
    with pytest.raises(Exception):
        workflows.consolidate_budgets(edge_tables(spark), warehouse=scratch)


def test_ingest_drops_copies_and_quarantines_rule_breakers(spark, scratch):
    from grantscope.plans import ingest
    from grantscope.sources.store import DatasetStore

    base = edge_rows()
    contracts = base["contract"] + [
        base["contract"][0],  # an exact copy
        (7, 1, 1, None, D("2024-01-01"), None, "Voluntário"),  # no expiry date
        (8, 77, 1, None, D("2024-01-01"), D("2024-12-31"), "Voluntário"),  # unknown researcher
    ]
    t = edge_tables(spark, contract=contracts)
    tally = {r.table_name: r for r in ingest.ingest_typed_tables(t, out=scratch).collect()}
    c = tally["contract"]
    assert (c.rows_read, c.rows_duplicate, c.rows_quarantined, c.rows_kept) == (9, 1, 2, 6)
    assert all(r.rows_quarantined == 0 for name, r in tally.items() if name != "contract")
    store = DatasetStore(spark, scratch)
    version = store.versions()[-1]
    quarantined = spark.read.parquet(store.path(version, "quarantine/contract")).collect()
    assert sorted((r.contract_id, list(r.rules)) for r in quarantined) == [
        (7, ["not_null:expires_on"]),
        (8, ["foreign_key:researcher_id"]),
    ]
    clean = spark.read.parquet(store.path(version, "clean/contract"))
    assert sorted(r.contract_id for r in clean.collect()) == [1, 2, 3, 4, 5, 6]


def test_large_budget_totals_are_in_the_scholarship_table(spark, scratch):
    rows = edge_rows()
    # Made-up stipends: two of 60 million on project 2 sum past decimal(10,2).
    rows["scholarship"] = rows["scholarship"] + [
        (7, 2, Decimal("60000000.00"), "Doutorado", "P7"),
        (8, 2, Decimal("60000000.00"), "Doutorado", "P8"),
    ]
    rows["contract"] = rows["contract"] + [
        (7, 3, 2, 7, D("2024-01-01"), D("2024-12-31"), "Bolsista"),
        (8, 4, 2, 8, D("2024-01-01"), D("2024-12-31"), "Bolsista"),
    ]
    t = edge_tables(spark, scholarship=rows["scholarship"], contract=rows["contract"])
    totals = {r.project_id: r.amount for r in workflows.consolidate_budgets(t, warehouse=scratch).collect()}
    assert totals[2] == Decimal("120002100.00") and totals[1] == Decimal("6200.00")
    wh = Warehouse(t, scratch)
    added = wh.tables().scholarship.filter("process_no LIKE 'TOTAL-%'").collect()
    assert {r.project_id: r.amount for r in added} == totals
