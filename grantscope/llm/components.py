"""Connected components of a link table, by contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm.frames import keep


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id, as (id, component_id).

    `links` has the long columns `a` and `b`. Every round maps each id to the
    first of itself and its neighbours in a random order and contracts the
    links accordingly, which removes about half of the ids. A round's tables
    are written to the shared folder; only their sizes reach the session.
    Links with a null or to the id itself connect nothing.
    """
    # XXH64 maps longs one to one, so the hashes can stand for the ids.
    edges = links.where("a <> b").select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
    edges = keep(spark, edges.distinct(), "links")
    nodes = links.where("a <> b").select(F.explode(F.array("a", "b")).alias("id")).distinct()
    labels = nodes.select("id", F.xxhash64("id").alias("label"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("first"))
        first = keep(spark, first, "first")
        labels = labels.join(first, F.col("label") == F.col("node"), "left").select(
            "id", F.coalesce("first", "label").alias("label")
        )
        edges = (
            edges.join(first.toDF("a", "a_"), "a")
            .join(first.toDF("b", "b_"), "b")
            .where("a_ <> b_")
            .select(F.least("a_", "b_").alias("a"), F.greatest("a_", "b_").alias("b"))
            .distinct()
        )
        edges = keep(spark, edges, "links")
    labels = keep(spark, labels, "labels")
    least = labels.groupBy("label").agg(F.min("id").alias("component_id"))
    return labels.join(least, "label").select("id", "component_id")
