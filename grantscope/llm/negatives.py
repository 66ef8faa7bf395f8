"""Mines hard negatives: rows of another label that are nearly as close as a positive.

Every vector is turned by a random rotation and kept as one bit per dimension,
with the length of its projection on that bit vector. Bit counts then estimate
the inner product of an anchor and a row, and the Cauchy-Schwarz inequality
bounds what the bits leave out. Rows whose interval cannot reach a result are
passed over; all others are scored in whole numbers. Nothing is lost, however
loose the intervals are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantscope.llm.frames import binary_rows, common_size, finite, keep, matrix
from grantscope.session import ship_package

#: Components are scaled and cut to whole numbers.
SCALE = 256
POSITIVES = NEGATIVES = 5
#: Lowest score of a negative, in percent of the positive's.
LOWEST = 80
#: Bits per dimension of a rotated anchor.
ANCHOR_BITS = 6
#: Rows and anchors that one task compares, and the rows it takes at a time.
TASK_ROWS, TASK_ANCHORS, BLOCK = 50_000, 2_000, 512
SEED = 23
LEAST, MOST = -(1 << 62), 1 << 62


def rotation(size: int) -> np.ndarray:
    """Columns of a random rotation, padded to whole 64-bit words."""
    full = -(-size // 64) * 64
    turn = np.linalg.qr(np.random.default_rng(SEED).standard_normal((full, full)))[0]
    return turn[:size]


def pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


class Anchors:
    """Rotated anchors cut to a few bits per dimension, one bit plane after the other."""

    def __init__(self, vectors: np.ndarray) -> None:
        turned = vectors @ rotation(vectors.shape[1])
        self.size = turned.shape[1]
        self.low = turned.min(axis=1)
        self.step = np.maximum(turned.max(axis=1) - self.low, 1e-9) / ((1 << ANCHOR_BITS) - 1)
        cut = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.uint8)
        self.planes = [pack_bits(cut >> b & 1) for b in range(ANCHOR_BITS)]
        near = self.low[:, None] + self.step[:, None] * cut
        self.total = near.sum(axis=1)
        self.off = np.linalg.norm(turned - near, axis=1)
        self.length = np.linalg.norm(turned, axis=1)

    def bounds(self, codes: np.ndarray, aligned: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest inner product of each row (down) with each anchor (across).

        A row is `aligned` times its unit bit vector plus a remainder of length
        `rest` at a right angle to it.
        """
        count = np.zeros((len(codes), len(self.low)), np.int64)
        for b, plane in enumerate(self.planes):
            for word in range(codes.shape[1]):
                count += np.bitwise_count(codes[:, word, None] & plane[None, :, word]).astype(np.int64) << b
        ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)[:, None]
        along = (2 * (self.low * ones + self.step * count) - self.total) / np.sqrt(self.size)
        least = np.maximum(np.abs(along) - self.off, 0)
        across = np.sqrt(np.maximum(self.length**2 - least**2, 0))
        slack = aligned[:, None] * self.off + rest[:, None] * across
        slack += 1e-9 * (aligned + rest)[:, None] * self.length + 1e-6  # rounding
        middle = aligned[:, None] * along
        return middle - slack, middle + slack


def exact_scores(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors."""
    if float(np.abs(rows).max()) * float(np.abs(anchors).max()) * rows.shape[1] < 2**53:
        return (rows.astype(np.float64) @ anchors.T.astype(np.float64)).astype(np.int64)
    return rows @ anchors.T


def first_in_windows(
    rows: dict[str, np.ndarray], anchors: dict[str, np.ndarray], tops: np.ndarray, lows: np.ndarray, same: bool, count: int
) -> tuple[np.ndarray, ...]:
    """The best `count` rows per anchor and score window: anchor, window, id and score.

    `tops` and `lows` hold the inclusive ends of each anchor's windows. Only rows of
    the anchor's own label count if `same`, else only those of other labels.
    """
    coded = Anchors(anchors["x"].astype(np.float64))
    windows = tops.shape[1]
    slot, ids, scores = (np.empty(0, np.int64) for _ in range(3))
    reach = lows.copy()  # what a row must score to be among the best of a window so far
    for at in range(0, len(rows["id"]), BLOCK):
        part = {name: values[at : at + BLOCK] for name, values in rows.items()}
        low, high = coded.bounds(part["code"], part["aligned"], part["rest"])
        open_ = ((part["label"][:, None] == anchors["label"]) == same) & (part["row"][:, None] != anchors["row"])
        open_ &= part["id"][:, None] != anchors["id"]
        wanted = np.zeros_like(open_)
        for w in range(windows):
            wanted |= (high >= reach[:, w]) & (low <= tops[:, w]) & (lows[:, w] <= tops[:, w])
        open_ &= wanted
        held = np.flatnonzero(open_.any(axis=1))
        if len(held) == 0:
            continue
        found = exact_scores(part["x"][held], anchors["x"])
        for w in range(windows):
            row, anchor = np.nonzero(open_[held] & (found >= reach[:, w]) & (found <= tops[:, w]))
            slot = np.r_[slot, anchor * windows + w]
            ids = np.r_[ids, part["id"][held][row]]
            scores = np.r_[scores, found[row, anchor]]
        order = np.lexsort((ids, -scores, slot))
        start = np.searchsorted(slot[order], slot[order])
        nth = np.arange(len(order)) - start
        order, nth = order[nth < count], nth[nth < count]
        slot, ids, scores = slot[order], ids[order], scores[order]
        full = nth == count - 1
        reach.ravel()[slot[full]] = scores[full]
    return slot // windows, slot % windows, ids, scores


def mine_negatives(
    spark: SparkSession,
    vectors: DataFrame,
    anchors: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
) -> DataFrame:
    """Hard negatives of every row where `anchors` holds, for each of its positives.

    A component x counts as floor(256 * x); the score of two rows is their inner
    product, and ties go to the smaller key. An anchor's positives are the
    `positives` best other rows of its label. The negatives of a positive are the
    `negatives` best rows of other labels that score no more than it and at least
    `lowest` percent of it. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.

    Rows without key, label or vector take no part, nor do vectors that hold null,
    infinite or undefined components or ones from 2^17 on, or have another length
    than most. Rows that share a key are rows of their own, but never positives or
    negatives of each other. An empty table gives an empty result.
    """
    ship_package(spark)
    usable = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<double>").alias("v"), F.coalesce(anchors, F.lit(False)).alias("asks"))
    usable = usable.where(finite(F.col("v")) & F.forall("v", lambda x: F.abs(x) < F.lit(2.0**17)))
    usable = usable.where("id is not null and label is not null")
    size = common_size(usable, "v")
    if size is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(size)
        for batch in batches:
            x = np.floor(batch.column("v").flatten().to_numpy().reshape(len(batch), size) * SCALE)
            turned = x @ turn
            aligned = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
            rest = np.sqrt(np.maximum((x * x).sum(axis=1) - aligned**2, 0))
            columns = {name: batch.column(name) for name in ("id", "label", "asks", "row")}
            columns |= {"x": binary_rows(x.astype("<i4")), "code": binary_rows(pack_bits(turned > 0)),
                        "aligned": pa.array(aligned), "rest": pa.array(rest)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    coded = usable.where(F.size("v") == size).withColumn("row", F.monotonically_increasing_id())
    rows = keep(spark, coded.mapInArrow(
        encode, "id long, label long, asks boolean, row long, x binary, code binary, aligned double, rest double"), "codes")
    asking = rows.where("asks").select("row", "id", "label", "x")
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row_groups = max(slices, -(-rows.count() // TASK_ROWS))
    anchor_groups = max(1, -(-asking.count() // TASK_ANCHORS))

    def columns(table: pa.Table, names: tuple[str, ...]) -> dict[str, np.ndarray]:
        table = table.combine_chunks()
        kinds = {"x": "<i4", "code": "<u8"}
        array = lambda name: table.column(name).chunk(0)
        return {n: matrix(array(n), kinds[n]) if n in kinds else array(n).to_numpy() for n in names}

    def best(asking: DataFrame, same: bool, count: int) -> DataFrame:
        """The best rows for each anchor and each of its `tops`: row, top, id, score, nth."""

        def compare(members: pa.Table, asked: pa.Table) -> pa.Table:
            names = ["row", "top", "id", "score"]
            if len(members) == 0 or len(asked) == 0:
                return pa.table({name: pa.array([], pa.int64()) for name in names})
            held = columns(members, ("row", "id", "label", "x", "code", "aligned", "rest"))
            asked = asked.rename_columns([name.removesuffix("_") for name in asked.column_names])
            anchor = columns(asked, ("row", "id", "label", "x"))
            held["x"], anchor["x"] = held["x"].astype(np.int64), anchor["x"].astype(np.int64)
            tops = asked.combine_chunks().column("tops").chunk(0).flatten().to_numpy().reshape(len(asked), -1)
            lows = np.full_like(tops, LEAST) if same else -(-lowest * tops // 100)
            at, window, ids, scores = first_in_windows(held, anchor, tops, lows, same, count)
            return pa.table([anchor["row"][at], tops[at, window], ids, scores], names)

        # Every row meets every anchor in one task: rows go to all groups of anchors, anchors to all groups of rows.
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        own = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
        members = rows.select("*", own(row_groups).alias("r"), every(anchor_groups).alias("a"))
        asked = asking.select("*", own(anchor_groups).alias("a"), every(row_groups).alias("r"))
        asked = asked.select([F.col(c).alias(f"{c}_") for c in asked.columns])  # the two sides share rows
        found = members.groupBy("r", "a").cogroup(asked.groupBy("r_", "a_")).applyInArrow(
            compare, "row long, top long, id long, score long")
        order = Window.partitionBy("row", "top").orderBy(F.desc("score"), "id")
        return found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= count)

    near = best(asking.withColumn("tops", F.array(F.lit(MOST))), True, positives)
    near = keep(spark, near.select("row", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # One window per different score; a missing one is below any score and stays empty.
    tops = near.where("positive_score >= 0").groupBy("row").agg(F.collect_set("positive_score").alias("held"))
    tops = tops.select("row", F.array(*[F.coalesce(F.get("held", F.lit(k)), F.lit(-100).cast("long")) for k in range(positives)]).alias("tops"))
    hard = best(asking.join(tops, "row"), False, negatives).select(
        "row", F.col("top").alias("positive_score"), F.col("nth").alias("rank"),
        F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(hard, ["row", "positive_score"]).join(
        asking.select("row", F.col("id").alias("anchor_id")), "row"
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
