"""Streaming check of arriving contract changes against the scholarship rule.

A paid contract must sit on the project that owns its scholarship. Changes are
read as a file stream; each micro-batch is joined with the static scholarship
table (stateless), and only the flagged rows are deduplicated on change_id.
No row is dropped for lateness: the state keeps the change_id of every flagged
change, which is about one in a hundred, and nothing of the others.
The parquet file sink and the checkpoint give exactly-once output: a stopped
query restarted on the same folders resumes without losing or repeating rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.plans.common import as_tables
from grantscope.schema import SCHEMAS
from grantscope.session import output_root
from grantscope.sources.store import new_version
from grantscope.sources.tables import table_path

FLAGGED_SCHEMA = (
    "change_id bigint, contract_id bigint, project_id bigint, scholarship_id bigint, "
    "scholarship_project_id bigint"
)


def flag_changes(changes: DataFrame, scholarships: DataFrame) -> DataFrame:
    """Changes whose known scholarship belongs to another project (batch or stream).
    Null projects and unknown scholarships are not flagged; op is not considered.
    Copies of a change are flagged once, however late they arrive."""
    owners = scholarships.select(
        "scholarship_id", F.col("project_id").alias("scholarship_project_id")
    ).filter(F.col("scholarship_id").isNotNull())
    flagged = (
        changes.filter(F.col("scholarship_id").isNotNull() & F.col("project_id").isNotNull())
        .select("change_id", "contract_id", "project_id", "scholarship_id")
        .join(owners, "scholarship_id", "inner")
        .filter(F.col("project_id") != F.col("scholarship_project_id"))
    )
    return flagged.dropDuplicates(["change_id"]).select("change_id", "contract_id", "project_id", "scholarship_id", "scholarship_project_id")


def start_contract_rule_stream(
    spark: SparkSession,
    changes_path: str,
    scholarships: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    files_per_trigger: int | None = None,
):
    """Start the streaming check; returns the running StreamingQuery."""
    reader = spark.readStream.schema(SCHEMAS["contract_change"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if os.path.isfile(changes_path):
        # A feed delivered as one file: watch its folder for that file name.
        folder, name = os.path.split(changes_path)
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(changes_path)
    writer = (
        flag_changes(stream, scholarships)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_contract_rule(source, root=None, out: str | None = None) -> DataFrame:
    """Run the streaming check over every change that has arrived under
    `root` and return the flagged changes as written by the sink. Passing
    the same `out` again resumes from its checkpoint."""
    t = as_tables(source, root)
    spark = t.spark
    base = out or os.path.join(output_root(spark, "stream_contract_rule"), new_version())
    sink = os.path.join(base, "flagged")
    query = start_contract_rule_stream(
        spark,
        table_path(t.root, "contract_change"),
        t.scholarship,
        sink,
        os.path.join(base, "_checkpoint"),
    )
    query.awaitTermination()
    return spark.read.schema(FLAGGED_SCHEMA).parquet(sink)


# Reference SQL (DuckDB, views named after the tables): the batch answer the
# stream must reach once every change has arrived.
STREAM_CONTRACT_RULE_SQL = """
SELECT DISTINCT ch.change_id, ch.contract_id, ch.project_id, ch.scholarship_id,
       s.project_id AS scholarship_project_id
FROM contract_change ch
JOIN scholarship s ON s.scholarship_id = ch.scholarship_id
WHERE ch.project_id IS NOT NULL AND ch.project_id <> s.project_id
"""
