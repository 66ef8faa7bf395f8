"""Stored results: annual funding and stipend equity, kept for dashboards and auditors.

A stored result is computed in full from the current tables and written as a
new version of a warehouse dataset; it is stale until refreshed, and a failed
refresh leaves the previous copy readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.plans import projects, scholarships
from grantscope.plans.common import as_tables
from grantscope.sources.warehouse import Warehouse

STORED_RESULTS = {
    "annual_funding": projects.annual_funding,
    "stipend_equity": scholarships.stipend_equity,
}

# Tables each stored result is computed from.
RESULT_INPUTS = {
    "annual_funding": frozenset({"project", "funding", "funder"}),
    "stipend_equity": frozenset({"contract", "project", "researcher", "scholarship"}),
}


def stale_results(changed_tables) -> list[str]:
    """Stored results whose inputs include any of the changed tables."""
    changed = set(changed_tables)
    return [name for name, inputs in RESULT_INPUTS.items() if inputs & changed]


def compute_results(tables, names) -> dict[str, DataFrame]:
    unknown = sorted(set(names) - set(STORED_RESULTS))
    if unknown:
        raise ValueError(f"unknown stored results: {', '.join(unknown)}")
    return {name: STORED_RESULTS[name](tables) for name in names}


def publish_changes(wh: Warehouse, tables: dict, extra: dict, note: str) -> dict[str, DataFrame]:
    """Write changed tables, what they make stale and `extra` as one version.

    Stored results are computed from the tables as written, so that no changed
    table is worked out twice.
    """
    current = wh.tables()
    return wh.publish(
        tables | extra, note=note,
        then=lambda written: compute_results(
            current.replace(**{name: written[name] for name in tables}), stale_results(tables)),
    )


def materialize(source, root=None, name: str = "annual_funding", warehouse: str | None = None) -> DataFrame:
    """Compute one stored result from the current tables and store it."""
    wh = Warehouse.shared(as_tables(source, root), warehouse)
    written = wh.publish(compute_results(wh.tables(), [name]), note=f"refresh:{name}")
    return written[name]


def materialize_annual_funding(source, root=None, warehouse: str | None = None) -> DataFrame:
    """Store the annual funding result and return it as stored."""
    return materialize(source, root, "annual_funding", warehouse)


def materialize_stipend_equity(source, root=None, warehouse: str | None = None) -> DataFrame:
    """Store the stipend equity result and return it as stored."""
    return materialize(source, root, "stipend_equity", warehouse)


def stored_result(wh: Warehouse, name: str) -> DataFrame:
    """The stored copy of a result, materialized first if it was never stored."""
    stored = wh.stored(name)
    if stored is None:
        stored = wh.publish(compute_results(wh.tables(), [name]), note=f"refresh:{name}")[name]
    return stored


def refresh_stored_results(
    source, root=None, names=("annual_funding", "stipend_equity"), warehouse: str | None = None
) -> DataFrame:
    """Recompute the named stored results in full and replace them together.
    Unknown names raise before anything is written; results not named are
    untouched. Returns (result_name, rows) per refreshed result."""
    names = list(dict.fromkeys(names))
    t = as_tables(source, root)
    wh = Warehouse.shared(t, warehouse)
    results = compute_results(wh.tables(), names)
    written = wh.publish(results, note="refresh:" + ",".join(names))
    counts = [(name, written[name].count()) for name in names]
    return t.spark.createDataFrame(counts, "result_name string, rows bigint").select(
        "result_name", F.col("rows")
    )
