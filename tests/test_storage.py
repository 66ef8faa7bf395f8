"""Stored results: equal to the live query, refreshed with the tables they read."""

import datetime as dt

import pytest

from grantscope.plans import projects, storage
from grantscope.sources.warehouse import Warehouse
from tests.fixture_tables import edge_tables
from tests.helpers import as_multiset


def test_stored_copy_equals_the_live_query(spark, scratch):
    t = edge_tables(spark)
    stored = storage.materialize_annual_funding(t, warehouse=scratch)
    assert as_multiset(stored.collect()) == as_multiset(projects.annual_funding(t).collect())
    wh = Warehouse(t, scratch)
    assert as_multiset(wh.stored("annual_funding").collect()) == as_multiset(stored.collect())


def test_unknown_result_names_write_nothing(spark, scratch):
    t = edge_tables(spark)
    storage.refresh_stored_results(t, names=["annual_funding"], warehouse=scratch)
    versions = Warehouse(t, scratch).store.versions()
    with pytest.raises(ValueError):
        storage.refresh_stored_results(t, names=["annual_funding", "no_such_result"], warehouse=scratch)
    assert Warehouse(t, scratch).store.versions() == versions


def test_dashboard_values_hold_every_measure_of_every_row(spark, data_dir, scratch):
    import os

    from grantscope.plans import dashboards
    from grantscope.sources.tables import load_tables

    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    values = dashboards.dashboard_values(t, warehouse=scratch).collect()
    wh = Warehouse(t, scratch)
    sets = dashboards.strategic_result_sets(wh) | dashboards.operational_result_sets(wh)
    measures = {
        "all_projects_published": ["projects"],
        "annual_funding": ["funding_rows", "public_total", "private_total"],
        "stipend_heavy": ["contracts", "stipend_cost"],
        "quick_renewals": ["gap_days"],
        "mean_contract_days": ["contracts", "mean_days"],
        "funder_stipends": ["scholarships", "total"],
        "degree_summary": ["researchers", "contracts"],
        "output_and_staff": ["publications", "researchers"],
        "above_degree_mean": ["contracts"],
        "stipend_equity": ["amount", "project_contracts", "position"],
    }
    expected = []
    for name, names in measures.items():
        for row in sets[name].collect():
            key = str(row[dashboards.ROW_KEYS[name]])
            expected += [(name, key, m, None if row[m] is None else float(row[m])) for m in names]
    got = [(r.result_name, r.row_key, r.measure, None if r.value is None else float(r.value)) for r in values]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_dashboard_values_show_stored_copies_and_labels(spark, scratch):
    from grantscope.plans import dashboards

    t = edge_tables(spark)
    storage.materialize_annual_funding(t, warehouse=scratch)
    # The table has changed since: the stored copy is shown all the same.
    emptied = edge_tables(spark, funding=[])
    rows = dashboards.dashboard_values(emptied, warehouse=scratch).collect()
    yearly = {(r.row_key, r.label, r.measure): float(r.value) for r in rows if r.result_name == "annual_funding"}
    assert yearly[("2023", "2023", "funding_rows")] == 1
    labels = {(r.row_key, r.label) for r in rows if r.result_name == "stipend_equity"}
    assert ("4", "Alpha") in labels
    assert {r.dashboard for r in rows} == {"strategic", "operational"}
