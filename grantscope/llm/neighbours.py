"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table projects a vector on a few random directions and rounds the results
down to steps of one width; equal steps share a bucket. A query also visits the
buckets next to its own, in the order in which they are most likely to hold a
neighbour. Candidates of all tables are merged and ranked by exact distance.
Queries that met too few candidates search wider buckets, and at last all vectors.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantscope.llm.frames import keep, read_table
from grantscope.session import ship_package

TABLES = 12
DIRECTIONS = 6
PROBES = 40
SEED = 17
#: Vectors looked at to choose the bucket width, and the share of their nearest
#: neighbours that visited buckets must hold there.
WIDTH_SAMPLE = 2_000
WIDTH_RECALL = 0.95
#: Vectors of one bucket compared in one task; larger buckets are shared out.
BUCKET_SLICE = 50_000
#: How much wider buckets are when queries that met too few candidates search again.
WIDER = 4


def usable(vector: Column) -> Column:
    """True for vectors with a direction: not null, not all zero, every component finite."""
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def probe_order(directions: int, probes: int) -> list[tuple[int, ...]]:
    """Sets of moves to neighbouring steps, by expected success.

    Move r stands for the r-th smallest distance from a projection to a step's
    edge, of the two edges in every direction. Sets with the smallest expected
    sum of squared distances come first; a set never holds both edges of one
    direction. The empty set, the query's own bucket, is the first.
    """
    m = directions
    cost = [
        r * (r + 1) / (4 * (m + 1) * (m + 2))
        if r <= m
        else 1 - (2 * m + 1 - r) / (m + 1) + (2 * m + 1 - r) * (2 * m + 2 - r) / (4 * (m + 1) * (m + 2))
        for r in range(1, 2 * m + 1)
    ]
    found, heap = [()], [(cost[0], (0,))]
    while heap and len(found) < probes:
        total, moves = heapq.heappop(heap)
        if len({min(r, 2 * m - 1 - r) for r in moves}) == len(moves):
            found.append(moves)
        last = moves[-1]
        if last + 1 < 2 * m:
            heapq.heappush(heap, (total + cost[last + 1], moves + (last + 1,)))
            heapq.heappush(
                heap, (total - cost[last] + cost[last + 1], moves[:-1] + (last + 1,))
            )
    return found


def _mixed(table: int, steps: np.ndarray) -> np.ndarray:
    """One 64-bit key for a table number and the steps in its directions."""
    key = np.full(steps.shape[:-1], table + 1, np.uint64)
    for j in range(steps.shape[-1]):
        key = (key ^ steps[..., j].astype(np.int64).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key.view(np.int64)


class Hashing:
    """The random directions of all tables, and the buckets of a block of vectors."""

    def __init__(self, size: int, width: float, tables: int, directions: int, probes: int,
                 seed: int) -> None:
        draw = np.random.default_rng(seed)
        self.width = width
        self.lines = draw.standard_normal((tables, directions, size)) / width
        self.shifts = draw.random((tables, directions))
        self.moves = probe_order(directions, probes)

    def own(self, vectors: np.ndarray) -> np.ndarray:
        """Bucket of each vector in each table."""
        return np.stack(
            [_mixed(t, np.floor(vectors @ lines.T + shift))
             for t, (lines, shift) in enumerate(zip(self.lines, self.shifts))], axis=1)

    def near(self, vectors: np.ndarray) -> np.ndarray:
        """Buckets to visit for each vector, over all tables."""
        found = []
        rows = np.arange(len(vectors))[:, None]
        for t, (lines, shift) in enumerate(zip(self.lines, self.shifts)):
            exact = vectors @ lines.T + shift
            steps = np.floor(exact)
            below = exact - steps
            order = np.argsort(np.concatenate([below, 1 - below], axis=1), axis=1)
            m = below.shape[1]
            for moves in self.moves:
                moved = steps.copy()
                if moves:
                    edge = order[:, list(moves)]
                    moved[rows, edge % m] += np.where(edge < m, -1, 1)
                found.append(_mixed(t, moved))
        return np.stack(found, axis=1)


def distances(block: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of `block` to `point`."""
    gap = block - point
    return np.sqrt(np.einsum("ij,ij->i", gap, gap))


def fit_hashing(sample: np.ndarray, count: int, tables: int, directions: int, probes: int) -> Hashing:
    """The narrowest buckets that still find `WIDTH_RECALL` of the neighbours in a sample.

    Widths grow by a fifth from half the typical distance between nearest
    neighbours. In the whole table neighbours lie closer together than in the
    sample, so it finds no smaller share of them.
    """
    asked = sample[:200]
    away = np.stack([distances(sample, q) for q in asked])
    away[away < 1e-12] = np.inf
    wanted = np.argsort(away, axis=1, kind="stable")[:, : min(count, max(len(sample) - 1, 1))]
    nearest_gap = away.min(axis=1)
    finite = nearest_gap[np.isfinite(nearest_gap)]
    width = 0.5 * float(np.median(finite)) if len(finite) else 1.0
    for _ in range(30):
        hashing = Hashing(sample.shape[1], width, tables, directions, probes, SEED)
        own, near = hashing.own(sample), hashing.near(asked).reshape(len(asked), tables, -1)
        met = [
            np.mean([np.isin(own[w, t], near[i, t]) for t in range(tables)], axis=0) > 0
            for i, w in enumerate(wanted)
        ]
        if np.mean(met) >= WIDTH_RECALL:
            break
        width *= 1.2
    return hashing


def nearest(
    spark: SparkSession,
    vectors: DataFrame,
    queries: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    count: int = 10,
    tables: int = TABLES,
    directions: int = DIRECTIONS,
    probes: int = PROBES,
) -> DataFrame:
    """The `count` nearest vectors found for each row where `queries` holds.

    Every such row gets `count` results, or all other vectors if there are fewer.
    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in
    double precision; ties go to the smaller key. A row is no candidate for
    itself. Unusable vectors, and null keys, take no part. All vectors must have
    one length. Equal vectors are hashed and compared once; of each such group
    the smallest keys, one more than `count`, are kept, which is all a result
    can show. An empty table gives an empty result.
    """
    ship_package(spark)
    rows = vectors.select(
        F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"),
        F.coalesce(queries, F.lit(False)).alias("asks"),
    ).where(usable(F.col("v")) & F.col("id").isNotNull())
    # Two rounds of ranking, the first spread over slices, so that one very
    # common vector does not end up in a single task.
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for part in ([F.pmod(F.xxhash64("id"), F.lit(slices))], []):
        order = Window.partitionBy("v", *part).orderBy("id")
        rows = rows.withColumn("nth", F.row_number().over(order)).where(
            (F.col("nth") <= count + 1) | F.col("asks")
        )
    rows = keep(spark, rows.withColumn("group", F.min("id").over(Window.partitionBy("v"))), "vectors")
    distinct = rows.where("nth = 1").select("group", "v")

    sample = distinct.orderBy(F.xxhash64("group")).limit(WIDTH_SAMPLE).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    hashing = fit_hashing(np.stack(sample["v"]), count, tables, directions, probes)

    def buckets(hashing: Hashing, method: str) -> Column:
        @F.pandas_udf("array<long>")
        def hashed(column: pd.Series) -> pd.Series:
            found = getattr(hashing, method)(np.stack(column)) if len(column) else []
            return pd.Series(list(found), dtype=object)

        return F.explode(F.array_distinct(hashed("v"))).alias("bucket")

    total = distinct.count()

    def compare(members: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        """Closest members of each visited bucket, ties at the end included."""
        out = []
        if len(members) and len(asked):
            members = members.sort_values("bucket")
            held, ids = members["bucket"].to_numpy(), members["group"].to_numpy()
            block = np.stack(members["v"])
            first = np.searchsorted(held, asked["visited"].to_numpy(), side="left")
            last = np.searchsorted(held, asked["visited"].to_numpy(), side="right")
            for query, point, a, b in zip(asked["asked"], asked["point"], first, last):
                if a < b:
                    far = distances(block[a:b], point)
                    near = np.arange(b - a)
                    if b - a > count + 1:
                        near = np.flatnonzero(far <= np.partition(far, count)[count])
                    out.append((np.full(len(near), query), ids[a:b][near], far[near]))
        if not out:
            return pd.DataFrame({"asked": [], "group": [], "score": []})
        return pd.DataFrame(dict(zip(("asked", "group", "score"), map(np.concatenate, zip(*out)))))

    def meet(index: DataFrame, visits: DataFrame, parts: int) -> DataFrame:
        """The closest groups in visited buckets: asked, group, score."""
        task = F.pmod(F.xxhash64("bucket", "slice"), F.lit(parts))
        index = index.select(task.alias("task"), "bucket", "group", "v")
        visits = visits.select(task.alias("task_"), F.col("bucket").alias("visited"), "asked", "point")
        met = index.groupBy("task").cogroup(visits.groupBy("task_")).applyInPandas(
            compare, "asked long, group long, score double"
        )
        # Every group holds a result, except the query's own, which may hold only itself.
        closest = Window.partitionBy("asked").orderBy("score")
        met = met.groupBy("asked", "group").agg(F.min("score").alias("score"))
        met = met.withColumn("nth", F.rank().over(closest)).where(F.col("nth") <= count + 1).drop("nth")
        return keep(spark, met, "met")

    def search(asking: DataFrame, hashing: Hashing) -> DataFrame:
        """What the queries meet in the buckets they visit."""
        index = distinct.select("group", "v", buckets(hashing, "own"))
        visits = asking.select(
            F.col("group").alias("asked"), F.col("v").alias("point"), buckets(hashing, "near")
        )
        large = index.groupBy("bucket").count().where(F.col("count") > BUCKET_SLICE).select(
            "bucket", F.ceil(F.col("count") / BUCKET_SLICE).alias("slices")
        )
        shares = F.coalesce("slices", F.lit(1))
        index = index.join(large, "bucket", "left").withColumn("slice", F.pmod(F.xxhash64("group"), shares))
        visits = visits.join(large, "bucket", "left").withColumn(
            "slice", F.explode(F.sequence(F.lit(0).cast("long"), (shares - 1).cast("long")))
        )
        return meet(index, visits, max(slices, total * tables // BUCKET_SLICE))

    def search_all(asking: DataFrame) -> DataFrame:
        """The closest of all vectors, compared in blocks."""
        blocks = max(slices, -(-total // BUCKET_SLICE))
        zero = F.lit(0).cast("long")
        every = F.explode(F.sequence(zero, F.lit(blocks - 1).cast("long"))).alias("bucket")
        index = distinct.withColumn("bucket", F.pmod(F.xxhash64("group"), F.lit(blocks).cast("long")))
        visits = asking.select(F.col("group").alias("asked"), F.col("v").alias("point"), every)
        return meet(index.withColumn("slice", zero), visits.withColumn("slice", zero), blocks)

    shown = rows.where(F.col("nth") <= count + 1).select("group", F.col("id").alias("vec_id"))
    held = keep(spark, shown.groupBy("group").count(), "held")

    def short(asking: DataFrame, found: DataFrame) -> DataFrame:
        """The queries that met fewer than `count` vectors besides themselves."""
        others = F.col("count") - (F.col("group") == F.col("asked")).cast("int")
        enough = found.join(held, "group").groupBy("asked").agg(F.sum(others).alias("n")).where(F.col("n") >= count)
        return keep(spark, asking.join(enough, asking["group"] == enough["asked"], "left_anti"), "short")

    asking = rows.where("asks").select("group", "v").distinct()
    found = search(asking, hashing)
    left = short(asking, found)
    if total > BUCKET_SLICE and not left.isEmpty():
        wider = Hashing(len(sample["v"][0]), WIDER * hashing.width, tables, directions, probes, SEED)
        more = search(left, wider)
        found, left = found.union(more), short(left, more)
    if not left.isEmpty():
        found = found.union(search_all(left))
    found = found.groupBy("asked", "group").agg(F.min("score").alias("score"))
    asking = rows.where("asks").select(F.col("group").alias("asked"), F.col("id").alias("query_id"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.join(shown, "group").join(asking, "asked").where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector id."""
    rows = read_table(spark, root, "embeddings")
    return nearest(spark, rows, F.col("vec_id") % 100 == 0)
