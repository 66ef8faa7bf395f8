"""Answers worked out by hand on the edge dataset: sums, counts, ranks and contract changes."""

import datetime as dt
from decimal import Decimal as M

from grantscope.plans import changes, projects, researchers
from tests.fixture_tables import edge_rows, edge_tables

D = dt.date.fromisoformat


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_funding_mix_and_pivot_keep_other_types_in_the_total(spark):
    t = edge_tables(spark)
    expected = [
        (1, M("10000.00"), M("300.00"), M("10300.00")),
        (2, M("3500.00"), M("0.00"), M("3500.00")),
        (3, M("0.00"), M("0.00"), M("500.00")),
    ]
    columns = ("project_id", "public_total", "private_total", "total")
    mix = projects.funding_mix(t)
    assert rows(mix, *columns) == expected
    assert rows(mix, "project_id", "funders") == [(1, 2), (2, 2), (3, 1)]
    assert rows(projects.investment_pivot(t), *columns) == expected


def test_degree_summary_counts_researchers_once(spark):
    out = researchers.degree_summary(edge_tables(spark))
    assert rows(out, "degree", "researchers", "contracts") == [("Doutor", 1, 1), ("Mestre", 2, 5)]


def test_output_and_staff(spark):
    out = projects.output_and_staff(edge_tables(spark))
    assert rows(out, "project_id", "publications", "researchers") == [(1, 3, 2), (2, 1, 1)]


def test_only_volunteers(spark):
    t = edge_tables(spark)
    assert rows(researchers.never_paid(t), "researcher_id", "contracts", "projects") == [(3, 2, 1)]
    assert rows(researchers.volunteer_profile(t), "researcher_id", "degree", "projects", "stipend") == [
        (3, "Mestre", 1, M("0.00"))
    ]


def test_cumulative_days_run_in_signing_order(spark):
    out = researchers.cumulative_days(edge_tables(spark))
    assert rows(out, "contract_id", "days", "cumulative_days") == [
        (1, 355, 355),
        (2, 181, 536),
        (3, 307, 843),
        (4, 731, 731),
        (5, 30, 30),
        (6, 610, 640),
    ]


def change(change_id, op="insert", contract=20, researcher=4, project=1, scholarship=None, link="Bolsista", hour=1):
    """A made-up contract change."""
    at = dt.datetime(2024, 5, 1, hour)
    return (change_id, op, contract, researcher, project, scholarship, D("2024-05-01"), D("2024-12-31"), link, at, at)


CHANGES = [
    change(1, " Insert ", contract=10, scholarship=3),
    change(1, " Insert ", contract=10, scholarship=3),  # delivered twice
    change(2, "delete"),
    change(3, researcher=None),
    change(4, link="x" * 51),
    change(5, researcher=99),
    change(6, project=99),
    change(7, scholarship=99),
    change(8, scholarship=4),
    change(9, scholarship=1),
    change(10, "update", contract=1, researcher=1, scholarship=1, hour=9),
    change(11, "update", contract=1, researcher=1, link="Voluntário", hour=8),
]


def test_gate_gives_the_first_broken_rule(spark, scratch):
    out = changes.gate_contracts(edge_tables(spark, contract_change=CHANGES), out=scratch)
    assert sorted((r["change_id"], r["accepted"], r["reason"]) for r in out.collect()) == [
        (1, True, None),
        (2, False, "bad_op"),
        (3, False, "missing_required"),
        (4, False, "too_long"),
        (5, False, "unknown_researcher"),
        (6, False, "unknown_project"),
        (7, False, "unknown_scholarship"),
        (8, False, "scholarship_project"),
        (9, False, "scholarship_in_use"),
        (10, True, None),
        (11, True, None),
    ]


def test_merge_takes_the_latest_change_and_keeps_other_rows(spark, scratch):
    out = changes.merge_contract_changes(edge_tables(spark, contract_change=CHANGES), out=scratch)
    kept = edge_rows()["contract"][1:]
    assert sorted(map(tuple, out.collect())) == [
        (1, 1, 1, 1, D("2024-05-01"), D("2024-12-31"), "Bolsista"),
        *kept,
        (10, 4, 1, 3, D("2024-05-01"), D("2024-12-31"), "Bolsista"),
    ]


def test_people_in_cofunded_projects(spark):
    # Alpha has a public and a private funder, Beta two public ones, Gamma one.
    t = edge_tables(spark)
    rows = researchers.in_cofunded_projects(t).collect()
    assert sorted(map(tuple, rows)) == [(1, "Ana Silva", 2), (2, "Ana Silva", 1)]
    rows = researchers.in_cofunded_nonprivate(t).collect()
    assert sorted(map(tuple, rows)) == [(1, "Ana Silva", 1)]


def test_volunteer_share_counts_people_once(spark):
    # On Alpha one of two people has an unpaid contract; on Gamma the only one has two.
    rows = projects.volunteer_share(edge_tables(spark)).collect()
    assert [(r.project_id, r.researchers, r.volunteers, float(r.pct)) for r in rows] == [(3, 1, 1, 100.0), (1, 2, 1, 50.0)]
