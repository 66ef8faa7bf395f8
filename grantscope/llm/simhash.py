"""Near-duplicate documents by SimHash and multi-index hashing.

Each text gets a 64-bit fingerprint: a bit is set when more than half of the
text's shingle hashes have it. Fingerprints are cut into segments. Two that
differ in few bits must agree closely in some segment, so each one looks up its
own segment values and the small Hamming ball around them, and every match is
verified on the whole fingerprint. Linked documents form components.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm.components import connected
from grantscope.llm.frames import keep, part_by_keys, read_table
from grantscope.session import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS = 2
HASH_SEED = 42
#: Shingles counted at once; bounds the memory that a very long text takes.
BLOCK = 1 << 16
#: Fingerprints in one bucket up to which all pairs are compared side by side.
SMALL_BUCKET = 32


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as an unsigned 64-bit number; 0 without any word."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    shifted = [itertools.islice(tokens, k, None) for k in range(min(words, len(tokens)))]
    total = max(len(tokens) - words + 1, 1)
    shingles = map(b" ".join, zip(*shifted))
    counts = np.zeros(64, np.int64)
    while block := b"".join(
        [xxhash.xxh64_digest(s, HASH_SEED) for s in itertools.islice(shingles, BLOCK)]
    ):
        bits = np.unpackbits(np.frombuffer(block, np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def fingerprints(spark: SparkSession, text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as a long with the same 64 bits."""
    ship_package(spark)

    @F.pandas_udf("long")
    def hashed(column: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, words) for t in column), np.uint64, len(column))
        return pd.Series(found.view(np.int64))

    return hashed(text)


def segment_balls(max_bits: int, segments: int) -> list[tuple[int, int, np.ndarray]]:
    """(shift, bits, changes) of every segment that has to be looked up.

    Fingerprints at most `max_bits` apart differ by at most the looked-up radius
    in one of these segments: the radius is `max_bits // segments`, and one less
    once more segments have been passed than the division left over.
    """
    radius, spare = divmod(max_bits, segments)
    bits, found = 64 // segments, []
    for k in range(segments):
        reach = radius if k <= spare else radius - 1
        if reach >= 0:
            size = bits if k < segments - 1 else 64 - bits * k
            changes = [
                sum(1 << b for b in flips)
                for n in range(reach + 1)
                for flips in itertools.combinations(range(size), n)
            ]
            found.append((bits * k, size, np.array(changes, np.uint64)))
    return found


def close_pairs(bucket: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Index pairs that connect all fingerprints within reach of each other in a bucket.

    `bucket` is sorted. Small buckets compare all pairs. In a large one each
    fingerprint is compared with those not yet reached, which yields one link
    per fingerprint instead of every pair of a group of copies.
    """
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[starts, len(bucket)])
    at = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= SMALL_BUCKET), sizes))
    for step in range(1, SMALL_BUCKET):
        at = at[at + step < len(bucket)]
        at = at[bucket[at] == bucket[at + step]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        yield np.stack([near, near + step], axis=1)
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        rest = np.arange(start, start + size)
        while len(rest):
            todo, rest = [rest[0]], rest[1:]
            while todo and len(rest):
                one = todo.pop()
                near = np.bitwise_count(prints[rest] ^ prints[one]) <= max_bits
                reached, rest = rest[near], rest[~near]
                todo.extend(reached)
                yield np.stack([np.full(len(reached), one), reached], axis=1)


def link_fingerprints(
    spark: SparkSession, prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS
) -> DataFrame:
    """Links (a, b) that connect ids whose fingerprints differ in at most `max_bits` bits.

    `prints` has one row per distinct fingerprint: id, print. Each link holds,
    and ids within reach of each other are always connected, directly or
    through others of their bucket.
    """
    ship_package(spark)
    balls = segment_balls(max_bits, segments)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["print"].to_numpy(np.int64).view(np.uint64)
            for k, (shift, size, changes) in enumerate(balls):
                own = (values >> np.uint64(shift)) & np.uint64((1 << size) - 1)
                for change in changes:
                    # Of two neighbouring values, only the larger visits the other.
                    row = np.flatnonzero((own ^ change) <= own)
                    key = (own[row] ^ change) * np.uint64(len(balls)) + np.uint64(k)
                    mixed = key * np.uint64(0x9E3779B97F4A7C15)
                    yield pd.DataFrame({
                        "task": (mixed >> np.uint64(33)).astype(np.int64) % tasks,
                        "bucket": key.view(np.int64),
                        "id": frame["id"].to_numpy()[row],
                        "print": values[row].view(np.int64),
                    })

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("bucket", kind="stable")
        ids, values = frame["id"].to_numpy(), frame["print"].to_numpy(np.int64).view(np.uint64)
        found = np.concatenate(list(close_pairs(frame["bucket"].to_numpy(), values, max_bits)))
        links = np.unique(np.sort(ids[found], axis=1), axis=0)
        return pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})

    visits = prints.select("id", "print").mapInPandas(
        look_up, "task long, bucket long, id long, print long"
    )
    return visits.groupBy("task").applyInPandas(compare, "a long, b long")


def near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Fingerprint and component of every document: doc_id, print, component_id.

    `component_id` is the smallest id reachable over links, the document's own
    included. Null, empty and blank texts share the fingerprint 0. Rows with
    one id are one row each; rows without id are left out. An empty table gives
    an empty one.
    """
    prints = docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("doc_id"), fingerprints(spark, F.col(text), words).alias("print")
    )
    prints = keep(spark, prints, "fingerprints")
    # One row per fingerprint: exact copies never meet as pairs. Rows that share an id
    # but not a text belong together, which their own links add.
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("id"))
    distinct = keep(spark, distinct, "distinct")
    same_id = prints.join(distinct, "print").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    shared = prints.groupBy("doc_id").agg(F.count_distinct("print").alias("n")).where("n > 1")
    same_id = same_id.join(shared, F.col("a") == F.col("doc_id"), "left_semi")
    links = keep(spark, link_fingerprints(spark, distinct, max_bits).union(same_id), "links")
    groups = connected(spark, links)
    found = distinct.join(groups, "id", "left").select(
        "print", F.coalesce("component_id", "id").alias("component_id")
    )
    return prints.join(found, "print").select("doc_id", "print", "component_id")


def keep_first(
    spark: SparkSession,
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """The documents without near duplicates: of each component, the row with the smallest id stays.

    Columns stay as they are. Only texts count: rows without id take part, and
    rows that share an id but no text are documents of their own. Rows with an
    id come before those without.
    """
    # Id and text name a row; rows equal in both are copies.
    digest = F.coalesce(F.md5(F.col(text).cast("binary")), F.lit(""))
    name = F.struct(F.col(key).isNull().alias("nameless"), F.col(key).alias("id"), digest.alias("digest"))
    names = docs.select(name.alias("row"), fingerprints(spark, F.col(text), words).alias("print"))
    names = keep(spark, names.groupBy("row", "print").agg(F.count(F.lit(1)).alias("copies")), "names")
    distinct = keep(spark, names.groupBy("print").agg(F.min("row").alias("row")), "distinct")
    distinct = distinct.withColumn("id", F.col("print"))
    groups = connected(spark, keep(spark, link_fingerprints(spark, distinct, max_bits), "links"))
    first = distinct.join(groups, "id", "left").groupBy(F.coalesce("component_id", "id")).agg(F.min("row").alias("row"))
    known = names.join(first.select("row", F.lit(True).alias("first")), "row", "left")
    # Rows to drop and rows that stand there several times are told by narrow
    # keys, so that the texts of all others stay where they are.
    of_row = lambda row: F.unhex(F.md5(F.concat_ws(" ", row["id"], row["digest"]).cast("binary")))
    known = known.where(F.col("first").isNull() | (F.col("copies") > 1))
    known = keep(spark, known.select(of_row(F.col("row")).alias("name"), F.col("first").isNotNull().alias("first")), "known")
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), of_row(name).alias("name"))
    listed, others = part_by_keys(rows, "name", known)
    # Rows that only seem to be listed occur once, so that dropping copies keeps them.
    listed = listed.join(known, "name", "left").where(F.coalesce("first", F.lit(True))).dropDuplicates(["name"])
    return others.select("row.*").union(listed.select("row.*"))


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document, with its fingerprint in hex."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return near_duplicates(spark, docs).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
