"""Groups of ids joined by chains of links of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.session import checkpoint_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """Every linked id with the smallest id it is joined to: (id, group_id).

    `links` has two long columns. Each round hangs the larger neighbours of an
    id on its smallest neighbour, then every id with all it hangs on under the
    smallest of those. Chains shorten by a factor each round until every id
    hangs directly on the smallest of its group. The links stay in Spark; two
    numbers per round reach the session. Rounds are checkpointed, so a lost
    executor costs at most one of them.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    links = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("low"), F.least(a, b).alias("high"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while (state := _digest(links)) != seen:
        seen = state
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        # `both` reads: `low` has the neighbour `high`.
        least = both.groupBy("low").agg(F.least("low", F.min("high")).alias("least"))
        hung = both.where("high > low").join(least, "low").select(F.col("high").alias("low"), F.col("least").alias("high"))
        hung = hung.distinct()
        least = hung.groupBy("low").agg(F.min("high").alias("least"))
        links = (
            hung.join(least, "low")
            .select(F.explode(F.array(F.struct("low", "least"), F.struct(F.col("high").alias("low"), "least"))).alias("l"))
            .select("l.low", F.col("l.least").alias("high"))
            .where("low != high")
            .distinct()
            .checkpoint()
        )
    tops = links.select(F.col("high").alias("id"), F.col("high").alias("group_id")).distinct()
    return links.select(F.col("low").alias("id"), F.col("high").alias("group_id")).unionByName(tops)


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("low", "high"))).first())
