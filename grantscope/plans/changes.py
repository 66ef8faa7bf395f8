"""Arriving contract changes: validate a batch, then upsert it into the contract table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.plans.common import as_tables
from grantscope.schema import SCHEMAS, TEXT_LIMITS
from grantscope.session import checkpoint_dir, output_root
from grantscope.sources.store import DatasetStore, new_version

CONTRACT_COLUMNS = SCHEMAS["contract"].fieldNames()

# Rejection reasons, in the order they are tested; the first failing one is reported.
REASONS = (
    "bad_op",
    "missing_required",
    "too_long",
    "unknown_researcher",
    "unknown_project",
    "unknown_scholarship",
    "scholarship_project",
    "scholarship_in_use",
)


def judge_changes(t, changes: DataFrame | None = None) -> DataFrame:
    """Distinct changes with `reason`, the first contract rule they break (null
    when accepted). Conflicts between changes of one batch are not judged."""
    changes = (changes if changes is not None else t.contract_change).distinct()
    researchers = t.researcher.select("researcher_id").distinct().withColumn("_r", F.lit(True))
    projects = t.project.select("project_id").distinct().withColumn("_p", F.lit(True))
    owners = t.scholarship.groupBy("scholarship_id").agg(
        F.min("project_id").alias("_owner_lo"), F.max("project_id").alias("_owner_hi")
    )
    holders = (
        t.contract.filter(F.col("scholarship_id").isNotNull())
        .groupBy("scholarship_id")
        .agg(F.min("contract_id").alias("_holder_lo"), F.max("contract_id").alias("_holder_hi"))
    )
    known = changes.join(researchers, "researcher_id", "left").join(projects, "project_id", "left")
    # Only paid changes look up their scholarship: joining the unpaid ones on
    # a null key would send all of them to a single partition.
    paid = (
        known.filter(F.col("scholarship_id").isNotNull())
        .join(owners, "scholarship_id", "left")
        .join(holders, "scholarship_id", "left")
    )
    unpaid = known.filter(F.col("scholarship_id").isNull()).select(
        "*",
        *[F.lit(None).cast("long").alias(c) for c in ("_owner_lo", "_owner_hi", "_holder_lo", "_holder_hi")],
    )
    judged = paid.unionByName(unpaid)
    op = F.lower(F.trim(F.col("op")))
    missing = (
        F.col("researcher_id").isNull()
        | F.col("project_id").isNull()
        | F.col("signed_on").isNull()
        | F.col("expires_on").isNull()
        | F.col("link_type").isNull()
    )
    has_scholarship = F.col("scholarship_id").isNotNull()
    other_owner = (F.col("_owner_lo") != F.col("project_id")) | (F.col("_owner_hi") != F.col("project_id"))
    other_holder = (F.col("_holder_lo") != F.col("contract_id")) | (
        F.col("_holder_hi") != F.col("contract_id")
    )
    reason = (
        F.when(~op.isin("insert", "update") | op.isNull(), F.lit("bad_op"))
        .when(missing, F.lit("missing_required"))
        .when(F.length("link_type") > TEXT_LIMITS["contract"]["link_type"], F.lit("too_long"))
        .when(F.col("_r").isNull(), F.lit("unknown_researcher"))
        .when(F.col("_p").isNull(), F.lit("unknown_project"))
        .when(has_scholarship & F.col("_owner_lo").isNull(), F.lit("unknown_scholarship"))
        .when(has_scholarship & other_owner, F.lit("scholarship_project"))
        .when(has_scholarship & F.coalesce(other_holder, F.lit(False)), F.lit("scholarship_in_use"))
    )
    return judged.select(*changes.columns, reason.alias("reason"))


def gate_contracts(source, root=None, out: str | None = None) -> DataFrame:
    """Split the arriving contract changes into accepted and rejected ones
    (with a reason), write both to a new version under `out`, and return one
    row per distinct change: change_id, contract_id, accepted, reason."""
    t = as_tables(source, root)
    store = DatasetStore(t.spark, out or output_root(t.spark, "gate_contracts"))
    version = new_version()
    checkpoint_dir(t.spark)
    # Judged once: both writes read the checkpoint instead of repeating the lookups.
    judged = judge_changes(t).checkpoint(eager=True)
    accepted_path = store.write(judged.filter(F.col("reason").isNull()).drop("reason"), version, "accepted")
    rejected_path = store.write(judged.filter(F.col("reason").isNotNull()), version, "rejected")
    accepted = t.spark.read.parquet(accepted_path)
    rejected = t.spark.read.parquet(rejected_path)
    store.commit(version, {"accepted": accepted.count(), "rejected": rejected.count()})
    return accepted.select(
        "change_id", "contract_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason")
    ).unionByName(rejected.select("change_id", "contract_id", F.lit(False).alias("accepted"), "reason"))


def merge_changes(contracts: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert: per contract_id the accepted change with the latest changed_at
    (ties: highest change_id) wholly replaces the row; other rows stay.

    The winner per contract is a struct maximum, combined map-side, so a
    contract with many changes never gathers them in one window.
    """
    latest = accepted.groupBy("contract_id").agg(
        F.max(F.struct("changed_at", "change_id", *[c for c in CONTRACT_COLUMNS if c != "contract_id"])).alias(
            "_w"
        )
    )
    replaced = latest.select("contract_id", *[F.col(f"_w.{c}").alias(c) for c in CONTRACT_COLUMNS if c != "contract_id"])
    kept = contracts.join(latest.select("contract_id"), "contract_id", "left_anti")
    return kept.select(*CONTRACT_COLUMNS).unionByName(replaced.select(*CONTRACT_COLUMNS))


def merge_contract_changes(source, root=None, out: str | None = None) -> DataFrame:
    """Apply the accepted contract changes to the contract table and write the
    new table as a new version under `out` (earlier versions stay). The merge
    is a pure function of the inputs, so a rerun writes the same table and no
    change is applied twice. Returns the new table as written."""
    t = as_tables(source, root)
    store = DatasetStore(t.spark, out or output_root(t.spark, "merge_contract_changes"))
    version = new_version()
    accepted = judge_changes(t).filter(F.col("reason").isNull())
    path = store.write(merge_changes(t.contract, accepted), version, "contract")
    merged = t.spark.read.schema(SCHEMAS["contract"]).parquet(path)
    store.commit(version, {"contract": merged.count()})
    return merged


HISTORY_COLUMNS = ("contract_id", "version", "change_id", *CONTRACT_COLUMNS[1:], "valid_from", "valid_to")


def states_of_contracts(contracts: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every state each contract has had, numbered from 1, with the time it held.

    The exported row comes first, then the accepted changes by `changed_at`,
    ties by `change_id`. Contracts that no change touches have one state and
    are neither shuffled nor sorted.
    """
    touched = accepted.select("contract_id").distinct()
    exported = contracts.select(
        *CONTRACT_COLUMNS,
        F.lit(None).cast("long").alias("change_id"),
        F.lit(None).cast("timestamp").alias("valid_from"),
    )
    changed = accepted.select(*CONTRACT_COLUMNS, "change_id", F.col("changed_at").alias("valid_from"))
    in_order = Window.partitionBy("contract_id").orderBy(
        F.col("valid_from").asc_nulls_first(), F.col("change_id").asc_nulls_first()
    )
    several = (
        exported.join(touched, "contract_id", "left_semi")
        .unionByName(changed)
        .withColumn("version", F.row_number().over(in_order))
        .withColumn("valid_to", F.lead("valid_from").over(in_order))
    )
    single = (
        exported.join(touched, "contract_id", "left_anti")
        .withColumn("version", F.lit(1))
        .withColumn("valid_to", F.lit(None).cast("timestamp"))
    )
    return single.select(*HISTORY_COLUMNS).unionByName(several.select(*HISTORY_COLUMNS))


def contract_history(source, root=None, out: str | None = None) -> DataFrame:
    """Write every state of every contract as a table and return it as written.

    A change counts from `changed_at`, however late it arrives, and once,
    however often it is delivered. The last state of each contract is its row
    in the table that `merge_contract_changes` gives. `valid_from` is null for
    the exported row, `valid_to` for the state that still holds."""
    t = as_tables(source, root)
    store = DatasetStore(t.spark, out or output_root(t.spark, "contract_history"))
    version = new_version()
    checkpoint_dir(t.spark)
    accepted = judge_changes(t).filter(F.col("reason").isNull()).checkpoint()
    path = store.write(states_of_contracts(t.contract, accepted), version, "contract_history")
    history = t.spark.read.parquet(path)
    store.commit(version, {"contract_history": history.count()})
    return history


# Reference SQL (DuckDB, views named after the tables); tests compare the
# jobs above with it.

_JUDGED_CHANGES_SQL = """
WITH ch AS (SELECT DISTINCT * FROM contract_change),
judged AS (
    SELECT ch.*,
        CASE
            WHEN ch.op IS NULL OR lower(trim(ch.op)) NOT IN ('insert', 'update') THEN 'bad_op'
            WHEN ch.researcher_id IS NULL OR ch.project_id IS NULL OR ch.signed_on IS NULL
                 OR ch.expires_on IS NULL OR ch.link_type IS NULL THEN 'missing_required'
            WHEN length(ch.link_type) > 50 THEN 'too_long'
            WHEN NOT EXISTS (SELECT 1 FROM researcher r WHERE r.researcher_id = ch.researcher_id)
                THEN 'unknown_researcher'
            WHEN NOT EXISTS (SELECT 1 FROM project p WHERE p.project_id = ch.project_id)
                THEN 'unknown_project'
            WHEN ch.scholarship_id IS NOT NULL
                 AND NOT EXISTS (SELECT 1 FROM scholarship s WHERE s.scholarship_id = ch.scholarship_id)
                THEN 'unknown_scholarship'
            WHEN ch.scholarship_id IS NOT NULL
                 AND EXISTS (SELECT 1 FROM scholarship s
                             WHERE s.scholarship_id = ch.scholarship_id AND s.project_id <> ch.project_id)
                THEN 'scholarship_project'
            WHEN ch.scholarship_id IS NOT NULL
                 AND EXISTS (SELECT 1 FROM contract c
                             WHERE c.scholarship_id = ch.scholarship_id AND c.contract_id <> ch.contract_id)
                THEN 'scholarship_in_use'
        END AS reason
    FROM ch
)
"""

GATE_CONTRACTS_SQL = _JUDGED_CHANGES_SQL + """
SELECT change_id, contract_id, reason IS NULL AS accepted, reason FROM judged
"""

MERGE_CONTRACT_CHANGES_SQL = _JUDGED_CHANGES_SQL + """
, accepted AS (SELECT * FROM judged WHERE reason IS NULL),
winners AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY contract_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM accepted
)
SELECT contract_id, researcher_id, project_id, scholarship_id, signed_on, expires_on, link_type
FROM contract WHERE contract_id NOT IN (SELECT contract_id FROM accepted)
UNION ALL
SELECT contract_id, researcher_id, project_id, scholarship_id, signed_on, expires_on, link_type
FROM winners WHERE rn = 1
"""

CONTRACT_HISTORY_SQL = _JUDGED_CHANGES_SQL + """
, states AS (
    SELECT contract_id, NULL AS change_id, researcher_id, project_id, scholarship_id, signed_on, expires_on,
           link_type, NULL AS valid_from
    FROM contract
    UNION ALL
    SELECT contract_id, change_id, researcher_id, project_id, scholarship_id, signed_on, expires_on,
           link_type, CAST(changed_at AS TIMESTAMP)
    FROM judged WHERE reason IS NULL
)
SELECT contract_id, ROW_NUMBER() OVER w AS version, change_id, researcher_id, project_id, scholarship_id,
       signed_on, expires_on, link_type, valid_from, LEAD(valid_from) OVER w AS valid_to
FROM states
WINDOW w AS (PARTITION BY contract_id ORDER BY valid_from NULLS FIRST, change_id NULLS FIRST)
"""
