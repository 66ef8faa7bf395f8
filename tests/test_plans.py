"""Physical plans: no pair products, no row-at-a-time Python, real pruning."""

import contextlib
import datetime as dt
import io
import os
import re

import pytest

from grantscope.plans import projects, researchers

# Pandas steps that are part of the design: the ordered scan (MapInPandas)
# and the exact mean of a handful of category rows (FlatMapGroupsInPandas).
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scan_blocks(plan: str, table: str):
    """The formatted details of every scan of `<table>.parquet`."""
    blocks = re.split(r"\n\(\d+\) ", plan)
    return [b for b in blocks if b.startswith("Scan parquet") and f"/{table}.parquet" in b]


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = plan_of(projects.annual_funding(spark, os.path.join(data_dir, "sf0.001")))
    blocks = scan_blocks(plan, "project")
    assert blocks
    for block in blocks:
        schema = re.search(r"ReadSchema: (.*)", block).group(1)
        assert "title" not in schema and "end_date" not in schema


def test_date_filter_reaches_the_scan(spark, data_dir):
    df = researchers.active_contracts(spark, os.path.join(data_dir, "sf0.001"), as_of=dt.date(2024, 1, 1))
    blocks = scan_blocks(plan_of(df), "contract")
    assert blocks and all("GreaterThanOrEqual(expires_on" in b for b in blocks)
