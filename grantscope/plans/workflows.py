"""Batch workflows that change the tables: promotions, closures, budgets and deletes.

Each workflow is a set-based transformation of the current tables by a batch
of requests. Requests apply in request_id order and later requests see the
effect of earlier ones; that order is expressed with aggregates and ordered
scans over the requests, never with a loop on the driver. Changed tables and
the stored results they make stale are published as one warehouse version
together with the outcome of every request so far, so a rerun applies no
request twice and a failed run leaves the previous tables in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.vocabulary import (
    BUDGET_CATEGORY,
    BUDGET_PROCESS_PREFIX,
    CLOSED_SUFFIX,
    CLOSURE_REPORT_COUNT,
    CLOSURE_REPORT_PREFIX,
    LINK_CANCELLED,
    LINK_PROMOTED,
    LINK_STIPEND,
)
from grantscope.operators.ids import dense_rank_in_order, max_id, with_new_ids
from grantscope.operators.sequence import grouped_scan
from grantscope.plans.common import as_tables, date_param
from grantscope.plans.duplicates import plan_merge
from grantscope.plans.integrity import new_violations
from grantscope.plans.storage import publish_changes
from grantscope.schema import SCHEMAS, TEXT_LIMITS
from grantscope.session import checkpoint_dir
from grantscope.sources.store import keep
from grantscope.sources.warehouse import Warehouse

PROMOTION_OUTCOME = (
    "request_id bigint, accepted boolean, reason string, closed_contract_id bigint, "
    "new_scholarship_id bigint, new_contract_id bigint"
)


def _apply_requests(wh: Warehouse, outcome_name: str, requests: DataFrame, plan, as_of) -> DataFrame:
    """Apply the requests this warehouse has no outcome for, and return the outcome of all.

    The stored outcomes tell which requests were applied, in whatever order
    their ids arrive.
    """
    requests = requests.distinct()
    before = wh.stored(outcome_name)
    pending = requests
    if before is not None:
        pending = requests.join(before.select("request_id"), "request_id", "left_anti")
    if before is None or not pending.isEmpty():
        outcome, tables = plan(wh.tables(), pending, as_of)
        outcomes = outcome if before is None else before.unionByName(outcome)
        before = publish_changes(wh, tables, {outcome_name: outcomes}, outcome_name)[outcome_name]
    return before.join(requests.select("request_id").distinct(), "request_id", "left_semi")


def _join_non_null(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Left join on a nullable key without sending every null-key row to one
    partition: rows with a null key skip the join."""
    with_key = df.filter(F.col(key).isNotNull()).join(other, key, "left")
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in other.schema.fields if f.name != key]
    without = df.filter(F.col(key).isNull()).select("*", *extra)
    return with_key.unionByName(without)


def plan_promotions(t, requests: DataFrame, as_of) -> tuple[DataFrame, dict]:
    """Judge promotion requests and build the changed tables.

    A request is rejected for the first failing rule: missing_field,
    unknown_researcher, no_volunteer_contract (no contract of that person on
    that project with a null scholarship and expires_on >= as_of),
    process_no_taken (equal to an existing scholarship's or to an earlier
    accepted request's). Closing a volunteer contract keeps it eligible (it now
    expires on as_of) and new contracts are paid, so eligibility does not
    depend on earlier requests; only process numbers do, and the first
    otherwise valid claim of a number wins.
    """
    day = date_param(as_of)
    candidates = (
        t.contract.filter(F.col("scholarship_id").isNull() & (F.col("expires_on") >= day))
        .groupBy("researcher_id", "project_id")
        .agg(F.min("contract_id").alias("_candidate"))
    )
    people = t.researcher.select("researcher_id").distinct().withColumn("_known", F.lit(True))
    taken = (
        t.scholarship.select("process_no")
        .filter(F.col("process_no").isNotNull())
        .distinct()
        .withColumn("_taken", F.lit(True))
    )
    judged = requests.join(people, "researcher_id", "left").join(
        candidates, ["researcher_id", "project_id"], "left"
    )
    judged = _join_non_null(judged, taken, "process_no")
    missing = F.col("amount").isNull() | F.col("category").isNull() | F.col("new_degree").isNull()
    eligible = ~missing & F.col("_known").isNotNull() & F.col("_candidate").isNotNull()
    claims = (
        judged.filter(eligible & F.col("process_no").isNotNull() & F.col("_taken").isNull())
        .groupBy("process_no")
        .agg(F.min("request_id").alias("_first_claim"))
    )
    judged = _join_non_null(judged, claims, "process_no")
    reason = (
        F.when(missing, F.lit("missing_field"))
        .when(F.col("_known").isNull(), F.lit("unknown_researcher"))
        .when(F.col("_candidate").isNull(), F.lit("no_volunteer_contract"))
        .when(
            F.col("process_no").isNotNull()
            & (F.col("_taken").isNotNull() | (F.col("request_id") != F.col("_first_claim"))),
            F.lit("process_no_taken"),
        )
    )
    judged = judged.withColumn("reason", reason)
    accepted = dense_rank_in_order(
        judged.filter(F.col("reason").isNull()).select(
            "request_id", "researcher_id", "project_id", "amount", "category", "process_no",
            "new_degree", "_candidate",
        ),
        ["request_id"],
        "_rank",
    )
    accepted = accepted.withColumn(
        "new_scholarship_id", max_id(t.scholarship, "scholarship_id") + F.col("_rank")
    ).withColumn("new_contract_id", max_id(t.contract, "contract_id") + F.col("_rank"))
    # Kept, its size is known: a small batch is broadcast and the tables are not shuffled.
    accepted = keep(t.spark, accepted, "accepted_promotions")

    closed = accepted.select(F.col("_candidate").alias("contract_id")).distinct().withColumn("_closed", F.lit(True))
    contract = (
        t.contract.join(closed, "contract_id", "left")
        .select(
            *[
                F.when(F.col("_closed"), day).otherwise(F.col(c)).alias(c)
                if c == "expires_on"
                else F.when(F.col("_closed"), F.lit(LINK_PROMOTED)).otherwise(F.col(c)).alias(c)
                if c == "link_type"
                else F.col(c)
                for c in SCHEMAS["contract"].fieldNames()
            ]
        )
        .unionByName(
            accepted.select(
                F.col("new_contract_id").alias("contract_id"),
                "researcher_id",
                "project_id",
                F.col("new_scholarship_id").alias("scholarship_id"),
                day.alias("signed_on"),
                F.add_months(day, 12).alias("expires_on"),
                F.lit(LINK_STIPEND).alias("link_type"),
            )
        )
    )
    degrees = accepted.groupBy("researcher_id").agg(
        F.max(F.struct("request_id", "new_degree")).alias("_last")
    )
    researcher = t.researcher.join(degrees, "researcher_id", "left").select(
        *[
            F.coalesce(F.col("_last.new_degree"), F.col("degree")).alias("degree") if c == "degree" else F.col(c)
            for c in SCHEMAS["researcher"].fieldNames()
        ]
    )
    scholarship = t.scholarship.unionByName(
        accepted.select(
            F.col("new_scholarship_id").alias("scholarship_id"),
            "project_id",
            "amount",
            "category",
            "process_no",
        )
    )
    outcome = judged.join(
        accepted.select("request_id", "_candidate", "new_scholarship_id", "new_contract_id").withColumnRenamed(
            "_candidate", "closed_contract_id"
        ),
        "request_id",
        "left",
    ).select(
        "request_id",
        F.col("reason").isNull().alias("accepted"),
        "reason",
        "closed_contract_id",
        "new_scholarship_id",
        "new_contract_id",
    )
    return outcome, {"contract": contract, "researcher": researcher, "scholarship": scholarship}


def promote_volunteers(
    source, root=None, as_of=None, requests: DataFrame | None = None, warehouse: str | None = None
) -> DataFrame:
    """Turn volunteers into stipend holders: close the volunteer contract,
    set the new degree, add a scholarship and a paid one-year contract.
    Publishes new contract, researcher and scholarship tables (and the stored
    results they make stale) as one version; returns one row per request."""
    t = as_tables(source, root)
    wh = Warehouse.open(t, warehouse, "promote_volunteers")
    requests = requests if requests is not None else t.promotion_request
    return _apply_requests(wh, "promotion_outcome", requests, plan_promotions, as_of)


CLOSURE_OUTCOME = (
    "request_id bigint, project_id bigint, accepted boolean, reason string, "
    "contracts_affected bigint, report_seq int"
)


def plan_closures(t, requests: DataFrame, as_of, refuse: bool = True) -> tuple[DataFrame, dict]:
    """Judge closure requests and build the changed tables.

    Rejections: missing_reason, unknown_project, title_too_long (the title
    with one more closing suffix over 255 characters). A project's i-th
    accepted closure in the batch files report number max(seq) + i (taken
    before stub reports are deleted) and cancels the running contracts only
    the first time; every accepted closure appends the suffix again. With
    `refuse` off every request is accepted as it stands.
    """
    day = date_param(as_of)
    limit = TEXT_LIMITS["project"]["title"]
    suffix_len = len(CLOSED_SUFFIX)
    titles = t.project.select("project_id", F.length("title").alias("_title_len"))
    judged = requests.join(titles, "project_id", "left")
    valid = judged
    if refuse:
        valid = judged.filter(F.col("reason").isNotNull() & F.col("_title_len").isNotNull())
    # Position of each valid request among its project's valid requests.
    ordered = grouped_scan(
        valid.select("request_id", "project_id", "_title_len", F.lit(1).alias("_one")),
        ["project_id"],
        [("request_id", True)],
        sum_col="_one",
        sum_out="_position",
    ).select("request_id", "_position")
    judged = judged.join(ordered, "request_id", "left")
    reason = (
        F.when(F.col("reason").isNull(), F.lit("missing_reason"))
        .when(F.col("_title_len").isNull(), F.lit("unknown_project"))
        .when(F.col("_title_len") + F.col("_position") * suffix_len > limit, F.lit("title_too_long"))
    )
    judged = judged.withColumn("_rejection", reason if refuse else F.lit(None).cast("string"))
    accepted = judged.filter(F.col("_rejection").isNull())

    running = (
        t.contract.filter(F.col("expires_on") > day)
        .groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("_running"))
    )
    top_seq = t.report.groupBy("project_id").agg(F.max("seq").alias("_top_seq"))
    accepted = (
        accepted.join(running, "project_id", "left")
        .join(top_seq, "project_id", "left")
        .withColumn(
            "contracts_affected",
            F.when(F.col("_position") == 1, F.coalesce(F.col("_running"), F.lit(0))).otherwise(F.lit(0)).cast(
                "long"
            ),
        )
        .withColumn("report_seq", (F.coalesce(F.col("_top_seq"), F.lit(0)) + F.col("_position")).cast("int"))
    )
    # Kept, its size is known: a small batch is broadcast and the tables are not shuffled.
    accepted = keep(t.spark, accepted, "accepted_closures")
    closures = accepted.groupBy("project_id").agg(F.count(F.lit(1)).alias("_closures"))

    project = t.project.join(closures, "project_id", "left").select(
        "project_id",
        F.when(
            F.col("_closures").isNotNull(),
            F.concat(F.col("title"), F.expr(f"repeat('{CLOSED_SUFFIX}', _closures)")),
        )
        .otherwise(F.col("title"))
        .alias("title"),
        "start_date",
        F.when(F.col("_closures").isNotNull(), day).otherwise(F.col("end_date")).alias("end_date"),
    )
    closing = closures.select("project_id", F.lit(True).alias("_closing"))
    cancel = F.col("_closing").isNotNull() & (F.col("expires_on") > day)
    contract = t.contract.join(closing, "project_id", "left").select(
        *[
            F.when(cancel, day).otherwise(F.col(c)).alias(c)
            if c == "expires_on"
            else F.when(cancel, F.lit(LINK_CANCELLED)).otherwise(F.col(c)).alias(c)
            if c == "link_type"
            else F.col(c)
            for c in SCHEMAS["contract"].fieldNames()
        ]
    )
    kept_reports = t.report.join(closing, "project_id", "left").filter(
        F.col("_closing").isNull() | F.col("body").isNull() | (F.length("body") >= 10)
    )
    filed = accepted.select(
        "project_id",
        F.col("report_seq").alias("seq"),
        day.alias("submitted_on"),
        F.concat(
            F.lit(CLOSURE_REPORT_PREFIX),
            F.col("reason"),
            F.lit(CLOSURE_REPORT_COUNT),
            F.col("contracts_affected").cast("string"),
        ).alias("body"),
    )
    report = kept_reports.select(*SCHEMAS["report"].fieldNames()).unionByName(filed)
    outcome = judged.join(
        accepted.select("request_id", "contracts_affected", "report_seq"), "request_id", "left"
    ).select(
        "request_id",
        "project_id",
        F.col("_rejection").isNull().alias("accepted"),
        F.col("_rejection").alias("reason"),
        "contracts_affected",
        "report_seq",
    )
    return outcome, {"project": project, "contract": contract, "report": report}


def close_projects(
    source, root=None, as_of=None, requests: DataFrame | None = None, warehouse: str | None = None
) -> DataFrame:
    """Emergency closure: cancel running contracts, drop stub reports, mark the
    project closed and file a closure report. Publishes new project, contract
    and report tables and the refreshed stipend equity result as one version;
    returns one row per request."""
    t = as_tables(source, root)
    wh = Warehouse.open(t, warehouse, "close_projects")
    requests = requests if requests is not None else t.closure_request
    return _apply_requests(wh, "closure_outcome", requests, plan_closures, as_of)


def budget_rows(t) -> DataFrame:
    """One project-total scholarship row per project with held scholarships.
    Ids are new and above every existing scholarship id, in project order."""
    totals = (
        t.contract.filter(F.col("scholarship_id").isNotNull())
        .select("project_id", "scholarship_id")
        .join(t.scholarship.select("scholarship_id", "amount"), "scholarship_id", "inner")
        .groupBy("project_id")
        .agg(F.sum("amount").cast("decimal(20,2)").alias("amount"))
    )
    digits = F.col("project_id").cast("string")
    process = F.concat(
        F.lit(BUDGET_PROCESS_PREFIX),
        F.when(F.length(digits) >= 8, digits).otherwise(F.lpad(digits, 8, "0")),
    )
    ranked = dense_rank_in_order(totals, ["project_id"], "_rank")
    return ranked.select(
        (max_id(t.scholarship, "scholarship_id") + F.col("_rank")).alias("scholarship_id"),
        "project_id",
        "amount",
        F.lit(BUDGET_CATEGORY).alias("category"),
        process.alias("process_no"),
    )


def consolidate_budgets(source, root=None, warehouse: str | None = None) -> DataFrame:
    """Append one project-total scholarship per project with paid contracts.

    The stored scholarship table has a wider amount than the source, so that
    every total fits. Returns every total row. Running it again on the result
    adds a second set of totals.
    """
    t = as_tables(source, root)
    wh = Warehouse.open(t, warehouse, "consolidate_budgets")
    current = wh.tables()
    checkpoint_dir(t.spark)
    rows = budget_rows(current).checkpoint()
    tables = {"scholarship": current.scholarship.unionByName(rows)}
    return publish_changes(wh, tables, {"budget_rows": rows}, "consolidate_budgets")["budget_rows"]


def next_report_sequence(source, root=None) -> DataFrame:
    """For every project: the highest report number plus one, or 1."""
    t = as_tables(source, root)
    top = t.report.groupBy("project_id").agg(F.max("seq").alias("_top"))
    return t.project.select("project_id").join(top, "project_id", "left").select(
        "project_id", (F.coalesce(F.col("_top"), F.lit(0)) + 1).cast("int").alias("next_seq")
    )


def _id_frame(t, ids, column: str) -> DataFrame:
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("long").alias(column)).distinct()
    return t.spark.createDataFrame([(int(i),) for i in set(ids)], f"{column} bigint")


CASCADE_CHILDREN = ("scholarship", "contract", "publication", "report", "funding")


def _detached(contracts: DataFrame, removed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contracts without their removed scholarships, and which ones lost theirs."""
    flagged = _join_non_null(contracts, removed.withColumn("_gone", F.lit(True)), "scholarship_id")
    kept = flagged.withColumn("scholarship_id", F.when(F.col("_gone").isNull(), F.col("scholarship_id")))
    lost = flagged.filter("_gone").select("contract_id", F.col("scholarship_id").alias("old_scholarship_id"))
    return kept.select(*SCHEMAS["contract"].fieldNames()), lost


def plan_cascade(current, project_ids) -> tuple[dict, DataFrame]:
    """All eight tables without the given projects, and the contracts detached by it."""
    doomed = _id_frame(current, project_ids, "project_id").join(
        current.project.select("project_id"), "project_id", "left_semi"
    )
    tables = {"project": current.project.join(doomed, "project_id", "left_anti")}
    for child in CASCADE_CHILDREN:
        tables[child] = current[child].join(doomed, "project_id", "left_anti")
    removed = current.scholarship.join(doomed, "project_id", "left_semi").select("scholarship_id").distinct()
    tables["contract"], detached = _detached(tables["contract"], removed)
    return tables | {"funder": current.funder, "researcher": current.researcher}, detached


def delete_cascade(
    source, root=None, project_ids=(), warehouse: str | None = None
) -> DataFrame:
    """Remove projects with their scholarships, contracts, publications,
    reports and funding; detach remaining contracts from removed
    scholarships. Ids matching no project are ignored. Publishes all eight
    tables as one version; returns per table rows_before, rows_removed and
    rows_detached."""
    t = as_tables(source, root)
    wh = Warehouse.open(t, warehouse, "delete_cascade")
    current = wh.tables()
    tables, detached = plan_cascade(current, project_ids)
    written = publish_changes(wh, tables, {"detached": detached}, "delete_cascade")
    detached_rows = written["detached"].count()
    rows = []
    for name in ("project", "funder", "researcher") + CASCADE_CHILDREN:
        before = current[name].count()
        after = written[name].count()
        rows.append((name, before, before - after, detached_rows if name == "contract" else 0))
    return t.spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_removed bigint, rows_detached bigint"
    )


RESTRICTED = {
    "researcher": ("researcher_id", "contract"),
    "funder": ("funder_id", "funding"),
}


def plan_restrict(current, target: str, ids) -> tuple[DataFrame, dict]:
    """The outcome per requested id, and the target table without the removed ones."""
    key, referrer = RESTRICTED[target]
    requested = _id_frame(current, ids, key)
    referenced = current[referrer].select(key).distinct().withColumn("_ref", F.lit(True))
    present = current[target].select(key).distinct().withColumn("_has", F.lit(True))
    outcome = (
        requested.join(referenced, key, "left")
        .join(present, key, "left")
        .select(
            F.lit(target).alias("target"),
            F.col(key).alias("id"),
            F.when(F.col("_ref"), F.lit("blocked"))
            .when(F.col("_has"), F.lit("removed"))
            .otherwise(F.lit("absent"))
            .alias("outcome"),
        )
    )
    removed = outcome.filter(F.col("outcome") == "removed").select(F.col("id").alias(key))
    return outcome, {target: current[target].join(removed, key, "left_anti")}


def delete_restrict(
    source, root=None, target: str = "researcher", ids=(), warehouse: str | None = None
) -> DataFrame:
    """Remove researchers (or funders) that nothing refers to. Each distinct
    requested id is 'blocked' when a contract (funding row) refers to it,
    else 'removed' when the table has it, else 'absent'. Publishes the new
    target table; returns (target, id, outcome)."""
    if target not in RESTRICTED:
        raise ValueError(f"target must be one of {sorted(RESTRICTED)}")
    t = as_tables(source, root)
    wh = Warehouse.open(t, warehouse, "delete_restrict")
    outcome, tables = plan_restrict(wh.tables(), target, ids)
    return publish_changes(wh, tables, {"delete_outcome": outcome}, "delete_restrict")["delete_outcome"]


def plan_set_null(current, scholarship_ids) -> tuple[dict, DataFrame]:
    """Scholarships without the given ones, contracts without them, and the contracts detached."""
    doomed = _id_frame(current, scholarship_ids, "scholarship_id")
    contract, detached = _detached(current.contract, doomed)
    return {
        "scholarship": current.scholarship.join(doomed, "scholarship_id", "left_anti"),
        "contract": contract,
    }, detached


def delete_set_null(source, root=None, scholarship_ids=(), warehouse: str | None = None) -> DataFrame:
    """Remove scholarships and detach the contracts that held them (their
    scholarship_id becomes null, link_type unchanged). Publishes new
    scholarship and contract tables; returns (contract_id, old_scholarship_id)
    per detached contract."""
    t = as_tables(source, root)
    wh = Warehouse.open(t, warehouse, "delete_set_null")
    tables, detached = plan_set_null(wh.tables(), scholarship_ids)
    return publish_changes(wh, tables, {"detached": detached}, "delete_set_null")["detached"]


def append_with_ids(
    source,
    root=None,
    table: str = "scholarship",
    key: str = "scholarship_id",
    rows: DataFrame | None = None,
    order: str = "request_id",
    warehouse: str | None = None,
) -> DataFrame:
    """Append rows to a table under fresh ids, in the order of one column.

    The first row gets the table's highest id plus one, each further row the
    next; an empty table starts at 1. By default every distinct promotion
    request gives a scholarship, as it stands and unjudged. Publishes the
    longer table and what it makes stale; returns `order`, the new id and the
    added values per row.
    """
    t = as_tables(source, root)
    wh = Warehouse.open(t, warehouse, "append_with_ids")
    current = wh.tables()
    columns = SCHEMAS[table].fieldNames()
    rows = rows if rows is not None else t.promotion_request
    values = [c for c in columns if c != key]
    added = with_new_ids(current[table], rows.distinct().select(order, *values), key, [order])
    added = added.select(order, *columns)
    tables = {table: current[table].unionByName(added.select(*columns))}
    return publish_changes(wh, tables, {"added_rows": added}, "append_with_ids")["added_rows"]


def _plan_budgets(current) -> dict:
    return {"scholarship": current.scholarship.unionByName(budget_rows(current))}


# Workflows that can run as one transaction: a plan giving the changed tables
# from (current tables, requests, as_of), and the table its requests come from
# by default ('' when it takes none, None when they must be given).
TRANSACTIONS = {
    "close_projects": (
        lambda t, requests, as_of: plan_closures(t, requests.distinct(), as_of, refuse=False)[1], "closure_batch"),
    "promote_volunteers": (
        lambda t, requests, as_of: plan_promotions(t, requests.distinct(), as_of)[1], "promotion_request"),
    "consolidate_budgets": (lambda t, requests, as_of: _plan_budgets(t), ""),
    "merge_duplicate_researchers": (lambda t, requests, as_of: plan_merge(t)[1], ""),
    "delete_cascade": (lambda t, ids, as_of: plan_cascade(t, ids)[0], None),
    "delete_restrict": (lambda t, ids, as_of: plan_restrict(t, "researcher", ids)[1], None),
    "delete_set_null": (lambda t, ids, as_of: plan_set_null(t, ids)[0], None),
}


def apply_all_or_nothing(
    source,
    root=None,
    workflow: str = "close_projects",
    requests=None,
    as_of="2025-07-01",
    warehouse: str | None = None,
) -> DataFrame:
    """Run one workflow batch as a single transaction.

    `workflow` is a name from `TRANSACTIONS`; `requests` is its batch: a
    DataFrame of requests, or for deletes a DataFrame or list of ids. Closures
    default to `closure_batch` and promotions to `promotion_request`. Closures
    are not refused singly; other workflows judge their requests as usual.

    The changed tables are audited first and published together only when they
    add no integrity violation. Otherwise nothing is published and every added
    violation is returned, as often as it was added: table_name, rule,
    column_name, row_key.
    """
    if workflow not in TRANSACTIONS:
        raise ValueError(f"workflow must be one of {sorted(TRANSACTIONS)}")
    plan, default = TRANSACTIONS[workflow]
    t = as_tables(source, root)
    wh = Warehouse.open(t, warehouse, "apply_all_or_nothing")
    current = wh.tables()
    if requests is None:
        if default is None:
            raise ValueError(f"{workflow} needs the ids to delete as requests")
        requests = t[default] if default else None
    checkpoint_dir(t.spark)
    tables = {name: keep(t.spark, table, name) for name, table in plan(current, requests, as_of).items()}
    added = new_violations(current, current.replace(**tables), tables).checkpoint()
    if added.isEmpty():
        publish_changes(wh, tables, {}, f"apply_all_or_nothing:{workflow}")
    return added


# Reference SQL (DuckDB, views named after the tables) for the outcomes of a
# first run with as_of = today; tests compare the workflows above with it.

PROMOTE_VOLUNTEERS_SQL = """
WITH req AS (SELECT DISTINCT * FROM promotion_request),
cand AS (
    SELECT researcher_id, project_id, MIN(contract_id) AS cand
    FROM contract WHERE scholarship_id IS NULL AND expires_on >= current_date
    GROUP BY researcher_id, project_id
),
j AS (
    SELECT r.*, cand.cand,
           EXISTS (SELECT 1 FROM researcher x WHERE x.researcher_id = r.researcher_id) AS known,
           EXISTS (SELECT 1 FROM scholarship s WHERE s.process_no = r.process_no) AS taken
    FROM req r LEFT JOIN cand ON cand.researcher_id = r.researcher_id AND cand.project_id = r.project_id
),
e AS (
    SELECT *, (amount IS NOT NULL AND category IS NOT NULL AND new_degree IS NOT NULL
               AND known AND cand IS NOT NULL) AS eligible
    FROM j
),
f AS (
    SELECT *, MIN(CASE WHEN eligible AND process_no IS NOT NULL AND NOT taken THEN request_id END)
              OVER (PARTITION BY process_no) AS first_claim
    FROM e
),
g AS (
    SELECT *, CASE
        WHEN amount IS NULL OR category IS NULL OR new_degree IS NULL THEN 'missing_field'
        WHEN NOT known THEN 'unknown_researcher'
        WHEN cand IS NULL THEN 'no_volunteer_contract'
        WHEN process_no IS NOT NULL AND (taken OR request_id <> first_claim) THEN 'process_no_taken'
    END AS reason
    FROM f
),
acc AS (SELECT request_id, cand, ROW_NUMBER() OVER (ORDER BY request_id) AS rk FROM g WHERE reason IS NULL)
SELECT g.request_id, g.reason IS NULL AS accepted, g.reason, acc.cand AS closed_contract_id,
       (SELECT MAX(scholarship_id) FROM scholarship) + acc.rk AS new_scholarship_id,
       (SELECT MAX(contract_id) FROM contract) + acc.rk AS new_contract_id
FROM g LEFT JOIN acc ON acc.request_id = g.request_id
"""

CLOSE_PROJECTS_SQL = """
WITH req AS (SELECT DISTINCT * FROM closure_request),
j AS (SELECT r.*, length(p.title) AS tl FROM req r LEFT JOIN project p ON p.project_id = r.project_id),
v AS (
    SELECT request_id, ROW_NUMBER() OVER (PARTITION BY project_id ORDER BY request_id) AS pos
    FROM j WHERE reason IS NOT NULL AND tl IS NOT NULL
),
g AS (
    SELECT j.*, v.pos, CASE
        WHEN j.reason IS NULL THEN 'missing_reason'
        WHEN j.tl IS NULL THEN 'unknown_project'
        WHEN j.tl + 12 * v.pos > 255 THEN 'title_too_long'
    END AS rej
    FROM j LEFT JOIN v ON v.request_id = j.request_id
),
run AS (SELECT project_id, COUNT(*) AS n FROM contract WHERE expires_on > current_date GROUP BY project_id),
top AS (SELECT project_id, MAX(seq) AS m FROM report GROUP BY project_id)
SELECT g.request_id, g.project_id, g.rej IS NULL AS accepted, g.rej AS reason,
       CASE WHEN g.rej IS NULL THEN CASE WHEN g.pos = 1 THEN COALESCE(run.n, 0) ELSE 0 END END
           AS contracts_affected,
       CASE WHEN g.rej IS NULL THEN CAST(COALESCE(top.m, 0) + g.pos AS INTEGER) END AS report_seq
FROM g LEFT JOIN run ON run.project_id = g.project_id LEFT JOIN top ON top.project_id = g.project_id
"""

CONSOLIDATE_BUDGETS_SQL = """
WITH totals AS (
    SELECT c.project_id, SUM(s.amount) AS amount
    FROM contract c JOIN scholarship s ON s.scholarship_id = c.scholarship_id
    GROUP BY c.project_id
)
SELECT (SELECT MAX(scholarship_id) FROM scholarship) + ROW_NUMBER() OVER (ORDER BY project_id) AS scholarship_id,
       project_id, CAST(amount AS DECIMAL(20,2)) AS amount,
       'Orçamento Consolidado' AS category,
       'TOTAL-' || CASE WHEN length(CAST(project_id AS VARCHAR)) >= 8 THEN CAST(project_id AS VARCHAR)
                        ELSE lpad(CAST(project_id AS VARCHAR), 8, '0') END AS process_no
FROM totals
"""

NEXT_REPORT_SEQUENCE_SQL = """
SELECT p.project_id, CAST(COALESCE(MAX(r.seq), 0) + 1 AS INTEGER) AS next_seq
FROM project p LEFT JOIN report r ON r.project_id = p.project_id
GROUP BY p.project_id
"""

APPEND_WITH_IDS_SQL = """
SELECT request_id,
       (SELECT COALESCE(MAX(scholarship_id), 0) FROM scholarship) + ROW_NUMBER() OVER (ORDER BY request_id)
           AS scholarship_id,
       project_id, amount, category, process_no
FROM (SELECT DISTINCT * FROM promotion_request)
"""
