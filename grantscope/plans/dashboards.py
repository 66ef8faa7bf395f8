"""The strategic and operational dashboards.

Live result sets are computed from the current tables; annual funding and
stipend equity are read as stored (materialized first if a warehouse has no
copy yet), so a dashboard shows exactly what auditors see.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantscope.plans import funders, projects, researchers, scholarships
from grantscope.plans.common import as_tables
from grantscope.plans.storage import stored_result
from grantscope.sources.warehouse import Warehouse

RESULT_SET_SCHEMA = "result_name string, rows bigint"


def strategic_result_sets(wh: Warehouse) -> dict[str, DataFrame]:
    t = wh.tables()
    return {
        "all_projects_published": funders.all_projects_published(t),
        "annual_funding": stored_result(wh, "annual_funding"),
        "stipend_heavy": projects.stipend_heavy(t, share="0.6"),
        "quick_renewals": researchers.quick_renewals(t, min_gap=0, max_gap=30),
    }


def operational_result_sets(wh: Warehouse) -> dict[str, DataFrame]:
    t = wh.tables()
    return {
        "mean_contract_days": projects.mean_contract_days(t),
        "funder_stipends": funders.funder_stipends(t),
        "degree_summary": researchers.degree_summary(t),
        "output_and_staff": projects.output_and_staff(t),
        "above_degree_mean": researchers.above_degree_mean(t),
        "stipend_equity": stored_result(wh, "stipend_equity"),
    }


def _deliver(wh: Warehouse, dashboard: str, sets: dict[str, DataFrame]) -> DataFrame:
    """Write every result set as `<dashboard>_<name>` of one version, and count what was written."""
    written = wh.publish({f"{dashboard}_{name}": df for name, df in sets.items()}, note=dashboard)
    return wh.spark.createDataFrame(
        [(name, written[f"{dashboard}_{name}"].count()) for name in sets], RESULT_SET_SCHEMA)


def dashboard_strategic(source, root=None, warehouse: str | None = None) -> DataFrame:
    """Deliver the four strategic result sets; returns one row per set with
    its row count."""
    t = as_tables(source, root)
    wh = Warehouse.shared(t, warehouse)
    return _deliver(wh, "strategic", strategic_result_sets(wh))


def dashboard_operational(source, root=None, warehouse: str | None = None) -> DataFrame:
    """Deliver the six operational result sets; returns one row per set with
    its row count."""
    t = as_tables(source, root)
    wh = Warehouse.shared(t, warehouse)
    return _deliver(wh, "operational", operational_result_sets(wh))


# The column that tells the rows of each result set apart.
ROW_KEYS = {
    "all_projects_published": "funder_id",
    "annual_funding": "start_year",
    "stipend_heavy": "project_id",
    "quick_renewals": "contract_id",
    "mean_contract_days": "project_id",
    "funder_stipends": "funder_id",
    "degree_summary": "degree",
    "output_and_staff": "project_id",
    "above_degree_mean": "researcher_id",
    "stipend_equity": "contract_id",
}


def labelled_values(dashboard: str, name: str, results: DataFrame) -> DataFrame:
    """One row per row and measure of a result set.

    Measures are its numeric columns besides ids and the row key. The label is
    its first text column as stored, or the row key where it has none.
    """
    key = ROW_KEYS[name]
    fields = results.schema.fields
    texts = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    measures = [
        f.name for f in fields
        if isinstance(f.dataType, T.NumericType) and f.name != key and not f.name.endswith("_id")
    ]
    values = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(20,2)").alias("value")) for m in measures]
    return results.select(
        F.lit(dashboard).alias("dashboard"),
        F.lit(name).alias("result_name"),
        F.col(key).cast("string").alias("row_key"),
        F.col(texts[0] if texts else key).cast("string").alias("label"),
        F.inline(F.array(*values)),
    )


def dashboard_values(source, root=None, warehouse: str | None = None) -> DataFrame:
    """Both dashboards in one table, ready to chart: dashboard, result_name,
    row_key, label, measure, value.

    Annual funding and stipend equity are read as stored, the other eight sets
    computed from the current tables."""
    wh = Warehouse.shared(as_tables(source, root), warehouse)
    boards = {"strategic": strategic_result_sets(wh), "operational": operational_result_sets(wh)}
    frames = [labelled_values(board, name, df) for board, sets in boards.items() for name, df in sets.items()]
    return reduce(DataFrame.unionByName, frames)
