"""The nightly run against its steps run one by one. Requests and changes are made up."""

import datetime as dt
import glob
import os

from grantscope.plans import changes, nightly, workflows
from grantscope.schema import ENTITY_TABLES
from grantscope.sources.tables import load_tables
from grantscope.sources.warehouse import Warehouse
from tests.fixture_tables import D, edge_tables
from tests.helpers import as_multiset


def test_run_equals_its_steps(spark, data_dir, scratch):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    counts = {r.table_name: r for r in nightly.nightly_run(t, warehouse=scratch + "/all").collect()}
    step = t.replace(contract=changes.merge_contract_changes(t, out=scratch + "/merged"))
    workflows.promote_volunteers(step, as_of="2025-07-01", warehouse=scratch + "/steps")
    workflows.close_projects(step, as_of="2025-07-01", warehouse=scratch + "/steps")
    expected, found = Warehouse(step, scratch + "/steps").tables(), Warehouse(t, scratch + "/all").tables()
    for name in ENTITY_TABLES:
        rows, old = as_multiset(expected[name].collect()), as_multiset(t[name].collect())
        assert as_multiset(found[name].collect()) == rows, name
        r = counts[name]
        assert (r.rows_before, r.rows_removed, r.rows_added, r.rows_after) == (
            old.total(), (old - rows).total(), (rows - old).total(), rows.total()), name
    assert counts["contract"].rows_added and counts["project"].rows_removed


def test_reruns_apply_only_what_is_new(spark, scratch):
    at = lambda day: dt.datetime(2024, 1, day)
    change = lambda number, day, ends: (
        number, "update", 3, 1, 1, None, D("2023-07-30"), D(ends), "Voluntário", at(day), at(day))
    requests = {
        "promotion_request": [(1, 3, 3, None, "IC", None, "Doutor", at(1))],  # refused: no amount
        "closure_request": [(1, 2, "No funds", at(1)), (2, 99, "No funds", at(1))],
    }
    first = edge_tables(spark, contract_change=[change(5, 9, "2026-01-01")] * 2, **requests)
    rows = {r.table_name: tuple(r)[1:] for r in nightly.nightly_run(first, warehouse=scratch).collect()}
    assert rows["contract"] == (6, 1, 1, 6) and rows["project"] == (4, 1, 1, 4) and rows["funder"] == (4, 0, 0, 4)
    wh = Warehouse(first, scratch)
    assert len(wh.store.versions()) == 1 and wh.stored("annual_funding") and wh.stored("stipend_equity")
    assert [tuple(r) for r in wh.stored("closure_outcome").where("NOT accepted").select("request_id", "reason").collect()] == [
        (2, "unknown_project")]
    assert wh.stored("promotion_outcome").first().reason == "missing_field"
    assert len(glob.glob(f"{scratch}/snapshots/*/snapshot=2025-07-01/_manifest")) == 1

    # The same requests again, and a change that is older than the one applied.
    second = edge_tables(spark, contract_change=[change(5, 9, "2026-01-01"), change(4, 2, "2025-01-01")], **requests)
    again = nightly.nightly_run(second, warehouse=scratch).collect()
    assert all(r.rows_removed == r.rows_added == 0 for r in again)
    late = Warehouse(second, scratch).stored("change_outcome").where("change_id = 4").first()
    assert (late.accepted, late.reason) == (False, "superseded")
