"""The day's work on the tables in one go."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.plans.changes import judge_changes, merge_changes
from grantscope.plans.common import as_tables
from grantscope.plans.comparison import unpaired_rows
from grantscope.plans.snapshot import snapshot_export
from grantscope.plans.storage import publish_changes
from grantscope.plans.workflows import plan_closures, plan_promotions
from grantscope.schema import ENTITY_TABLES
from grantscope.session import checkpoint_dir
from grantscope.sources.store import keep, new_version
from grantscope.sources.warehouse import Warehouse


def plan_changes(t, changes: DataFrame, applied: DataFrame | None) -> tuple[DataFrame, dict]:
    """Judge contract changes and build the changed contract table.

    `applied` holds the outcomes of earlier runs. A change that is older than
    one already applied to its contract is refused as 'superseded'.
    """
    judged = judge_changes(t, changes)
    if applied is not None:
        latest = applied.where("accepted").groupBy("contract_id").agg(
            F.max(F.struct("changed_at", "change_id")).alias("_latest")
        )
        late = F.struct("changed_at", "change_id") < F.col("_latest")
        judged = judged.join(latest, "contract_id", "left").select(
            *changes.columns,
            F.coalesce("reason", F.when(late, F.lit("superseded"))).alias("reason"),
        )
    judged = judged.checkpoint()
    outcome = judged.select(
        "change_id", "contract_id", "changed_at", F.col("reason").isNull().alias("accepted"), "reason"
    )
    return outcome, {"contract": merge_changes(t.contract, judged.where("reason IS NULL").drop("reason"))}


def compared_counts(before, after, changed) -> DataFrame:
    """Rows of each entity table before and after, and how many have no equal partner."""
    none = F.lit(0)
    parts = []

    def add(name, rows, total, removed, added):
        counts = rows.agg(total.alias("before"), removed.alias("removed"), added.alias("added"))
        parts.append(counts.withColumn("table_name", F.lit(name)))

    for name in ENTITY_TABLES:
        add(name, before[name], F.count(F.lit(1)), none, none)
        if name in changed:
            unpaired = unpaired_rows(before[name], after[name], name)
            add(name, unpaired, none, F.sum("rows_first"), F.sum("rows_second"))
    sums = reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        F.sum("before").alias("rows_before"),
        F.coalesce(F.sum("removed"), F.lit(0)).alias("rows_removed"),
        F.coalesce(F.sum("added"), F.lit(0)).alias("rows_added"),
    )
    return sums.withColumn("rows_after", F.expr("rows_before - rows_removed + rows_added"))


def nightly_run(source, root=None, as_of="2025-07-01", warehouse: str | None = None) -> DataFrame:
    """Take in contract changes, promote volunteers, close projects, refresh and back up.

    Each step works on the tables the step before left. The changed tables, both
    stored results and the outcome of every change and request, with the reason
    of each refusal, are published as one version: `change_outcome`,
    `promotion_outcome` and `closure_outcome`. A snapshot of the new tables
    follows under `<warehouse>/snapshots/`. A run that stops before publishing
    changes nothing, and a later run on the same warehouse skips every change
    and request that has an outcome, so none is applied twice.

    Returns one row per entity table: rows_before, rows_removed, rows_added and
    rows_after. Equal rows pair off, so a changed row is one removed and one added.
    """
    t = as_tables(source, root)
    wh = Warehouse.open(t, warehouse, "nightly_run")
    checkpoint_dir(t.spark)
    before = now = wh.tables()
    steps = (
        ("change_outcome", "contract_change", "change_id", lambda now, new, old: plan_changes(now, new, old)),
        ("promotion_outcome", "promotion_request", "request_id", lambda now, new, old: plan_promotions(now, new, as_of)),
        ("closure_outcome", "closure_request", "request_id", lambda now, new, old: plan_closures(now, new, as_of)),
    )
    changed: dict[str, DataFrame] = {}
    outcomes: dict[str, DataFrame] = {}
    for outcome_name, arriving, key, plan in steps:
        applied = wh.stored(outcome_name)
        pending = t[arriving].distinct()
        if applied is not None:
            pending = pending.join(applied.select(key), key, "left_anti").select(*t[arriving].columns)
        outcome, tables = plan(now, pending, applied)
        outcomes[outcome_name] = outcome if applied is None else applied.unionByName(outcome)
        tables = {name: keep(t.spark, table, name) for name, table in tables.items()}
        changed |= tables
        now = now.replace(**tables)
    written = publish_changes(wh, changed, outcomes, "nightly_run")
    snapshot_export(t, as_of=as_of, out=os.path.join(wh.root, "snapshots", new_version()), warehouse=wh.root)
    return compared_counts(before, before.replace(**{name: written[name] for name in changed}), changed)
