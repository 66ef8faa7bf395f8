"""Role-scoped extracts and request screening on the small made-up dataset."""

import datetime as dt
import os

from grantscope.plans import access, projects
from grantscope.schema import SCHEMAS
from tests.fixture_tables import edge_tables

NOW = dt.datetime(2024, 6, 1, 12, 0)


def test_extracts_hold_only_readable_datasets(spark, scratch):
    t = edge_tables(spark)
    auditor = {r["dataset"]: r["rows"] for r in access.role_extract(
        t, role="financial_auditor", out=scratch + "/x", warehouse=scratch + "/wh").collect()}
    assert auditor == {
        "funder": 4,
        "scholarship": 4,
        "funding": 5,
        "annual_funding": projects.annual_funding(t).count(),
        "stipend_equity": 6,
    }
    assert sorted(os.listdir(os.path.join(scratch, "x", "financial_auditor"))) == sorted(auditor)
    hr = access.role_extract(t, role="hr_manager", out=scratch + "/y", warehouse=scratch + "/wh").collect()
    assert sorted(r["dataset"] for r in hr) == ["contract", "project", "researcher", "scholarship"]


def test_screening_normalizes_and_denies_what_is_not_granted(spark):
    # Made-up requests: padded and upper-case names, an unknown role and action.
    rows = [
        (1, " HR_Manager ", "Contract", "UPDATE", NOW),
        (2, "hr_manager", "contract", "delete", NOW),
        (3, "financial_auditor", "stipend_equity", "select", NOW),
        (4, "financial_auditor", "researcher", "select", NOW),
        (5, "administrator", "report", "truncate", NOW),
        (6, "intern", "project", "select", NOW),
        (7, "administrator", "project", "drop", NOW),
    ]
    requests = spark.createDataFrame(rows, SCHEMAS["access_request"])
    got = {r["request_id"]: r["allowed"] for r in access.role_screen_requests(edge_tables(spark), requests=requests).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: True, 6: False, 7: False}
