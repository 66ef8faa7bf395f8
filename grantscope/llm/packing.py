"""Packs tokenised documents into fixed-length training sequences.

Only the histogram of piece lengths is planned centrally: it has at most one
entry per length, however large the corpus. Patterns of a few lengths that fill
a sequence are enumerated, their repeat counts fitted to the histogram by
non-negative least squares and rounded, and what is left is packed best-fit
decreasing. Each piece then finds its place from its length and its rank among
the pieces of that length, so no text moves between executors.
"""

from __future__ import annotations

import bisect
import os
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantscope.llm.frames import keep, read_table
from grantscope.llm.tokens import WordTexts, token_pieces
from grantscope.session import ship_package

SEQUENCE_TOKENS = 4096
END_ID = 1
PATTERN_PIECES = 4
FIT_SWEEPS = 12


def tokenise(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    limit: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """One row per piece of at most `limit` tokens: doc_id, piece, start, length, ids.

    `ids` holds the piece's token ids as little-endian unsigned 32-bit numbers.
    The text's ids are followed by `end_id`; a null text counts as empty. Only
    documents above `limit` are cut. The tokenizer must drop white space and case.
    """
    cut = token_pieces(spark, F.col(text), tokenizer_path, WordTexts, limit, end_id)
    pieces = docs.select(F.col("doc_id"), F.posexplode(cut).alias("piece", "ids"))
    return pieces.select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * limit).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        "ids",
    )


def fill_patterns(lengths: list[int], limit: int) -> list[tuple[int, ...]]:
    """For every length, a few ways to fill a sequence with it and up to three more.

    Each pattern takes the longest piece that fits at every step; its second
    piece is varied, so that one length does not always call for the same other.
    """
    found = set()
    for first in lengths:
        room = limit - first
        for cap in (room, room * 2 // 3, room // 2, room // 3):
            pattern, left, top = [first], room, cap
            while len(pattern) < PATTERN_PIECES:
                at = bisect.bisect_right(lengths, min(left, top)) - 1
                if at < 0:
                    break
                pattern.append(lengths[at])
                left -= lengths[at]
                top = left
            if left == 0:
                found.add(tuple(sorted(pattern, reverse=True)))
    return sorted(found, reverse=True)


def fit_repeats(patterns: list[tuple[int, ...]], wanted: dict[int, int]) -> list[float]:
    """Non-negative repeat counts whose lengths come closest to `wanted` in least squares.

    Coordinate descent: each count in turn moves to its best value given the rest.
    """
    rest = {k: float(v) for k, v in wanted.items()}
    parts = [tuple(Counter(p).items()) for p in patterns]
    counts = [0.0] * len(patterns)
    for _ in range(FIT_SWEEPS):
        for j, part in enumerate(parts):
            step = sum(n * rest[k] for k, n in part) / sum(n * n for _, n in part)
            step = max(step, -counts[j])
            if step:
                counts[j] += step
                for k, n in part:
                    rest[k] -= n * step
    return counts


def plan_sequences(histogram: dict[int, int], limit: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences for a histogram of lengths, as (lengths in order, how many such)."""
    left = dict(histogram)
    patterns = fill_patterns(sorted(k for k in left if k < limit), limit)
    plan = []
    fitted = fit_repeats(patterns, left) if patterns else []
    for pattern, count in zip(patterns, fitted):
        part = Counter(pattern)
        n = min(round(count), *(left[k] // m for k, m in part.items()))
        if n > 0:
            plan.append((pattern, n))
            for k, m in part.items():
                left[k] -= n * m
    return plan + best_fit(left, limit)


def best_fit(histogram: dict[int, int], limit: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over equal sequences at once: longest pieces first, each
    into the sequence with the least room that still holds it."""
    rooms: list[int] = []  # sorted room left in open sequences
    groups: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    done = []

    def put(pattern, room, n):
        if n <= 0:
            return
        if room == 0:
            done.append((pattern, n))
            return
        if room not in groups:
            bisect.insort(rooms, room)
            groups[room] = []
        groups[room].append((pattern, n))

    for length in sorted(histogram, reverse=True):
        count = histogram[length]
        while count:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                room, pattern, n = limit, (), count
            else:
                room = rooms[at]
                pattern, n = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[at]
            each = room // length
            full = min(n, count // each)
            put(pattern + (length,) * each, room - each * length, full)
            count -= full * each
            over = 0
            if full < n and count:
                put(pattern + (length,) * count, room - count * length, 1)
                count, over = 0, 1
            if pattern:
                put(pattern, room, n - full - over)
    return done + [item for items in groups.values() for item in items]


def rank_within_length(spark: SparkSession, pieces: DataFrame) -> DataFrame:
    """Add `rank_`, which numbers the pieces of each length from 0.

    Pieces are ranked in slices, so that a common length is shared out. Equal
    rows are interchangeable; any others keep their ranks when a task is repeated.
    """
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = pieces.withColumn("hash_", F.xxhash64(*[F.col(f"`{c}`") for c in pieces.columns]))
    sliced = sliced.withColumn("slice_", F.pmod("hash_", F.lit(slices)))
    before = sliced.groupBy("length", "slice_").count().select(
        F.col("length").alias("length_"),
        F.col("slice_").alias("of_"),
        (F.sum("count").over(Window.partitionBy("length").orderBy("slice_")) - F.col("count"))
        .alias("before_"),
    )
    within = Window.partitionBy("length", "slice_").orderBy("hash_", "doc_id", "piece")
    ranked = sliced.withColumn("rank_", F.row_number().over(within).cast("long") - 1).join(
        before, (F.col("length") == F.col("length_")) & (F.col("slice_") == F.col("of_"))
    )
    return ranked.withColumn("rank_", F.col("rank_") + F.col("before_")).select(*pieces.columns, "rank_")


def pack(spark: SparkSession, pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces that have doc_id, piece and length.

    Every piece gets a place; places in one sequence follow each other from 0
    without gaps. All other columns are kept. `pieces` is read three times, so
    pass a stored table. Rows with the same doc_id and piece are packed as
    separate pieces. An empty table gives an empty one.
    """
    ship_package(spark)
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    keys, bases, offsets = [], [], []
    used: Counter = Counter()
    sequence = 0
    for pattern, n in plan_sequences(histogram, limit):
        offset = 0
        for length in pattern:
            keys.append((length << 40) + used[length])
            bases.append(sequence - used[length])
            offsets.append(offset)
            used[length] += n
            offset += length
        sequence += n
    order = np.argsort(np.array(keys, np.int64))
    table = [np.array(x, np.int64)[order] for x in (keys, bases, offsets)]
    shared = spark.sparkContext.broadcast(table)  # a row per length and pattern, not per piece

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, bases, offsets = shared.value
        at = np.searchsorted(keys, (length.to_numpy() << 40) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": bases[at] + rank.to_numpy(), "offset": offsets[at]})

    ranked = rank_within_length(spark, pieces)
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    return ranked.select(
        *kept, place("length", "rank_").alias("place_")
    ).select(*kept, "place_.*")


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_texts(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Place of every piece of `docs` (doc_id, text) in sequences of 4096 tokens.

    Returns doc_id, piece, start, length, ids_crc32 (checksum of the piece's
    token ids), sequence_id and offset. The texts themselves do not move.
    """
    pieces = tokenise(spark, docs.select("doc_id", "text"), tokenizer_path or default_tokenizer())
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(spark, keep(spark, narrow, "pieces"))


def pack_documents(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place of every document's pieces in sequences of 4096 tokens."""
    return pack_texts(spark, read_table(spark, root, "documents"), tokenizer_path)
