"""Removes long strings that an earlier document already has, found with suffix arrays.

A corpus is too large for one suffix array, so it is cut by content. Of every
window of `length` bytes the short string with the smallest hash is its anchor;
equal windows have equal anchors. Anchors that occur once need no sorting. Of the
others, the windows they are the anchor of are gathered by anchor. Suffix arrays
over parts of a gathering, built by induced sorting with queues on disk, bring equal
windows next to each other. The number of gatherings follows the size of the corpus,
so that none outgrows a task. Anchors are found anew where they are needed, which
costs less than moving their places. Hashes only decide where text is compared, never
what is equal.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm.frames import keep, keep_dealt, read_table
from grantscope.llm.suffix_sort import suffix_array
from grantscope.session import ship_package

LENGTH = 50
ANCHOR = 20
#: Text bytes handled together, unless one text is longer.
BLOCK = 2_000_000
#: Text bytes whose repeated strings make up one gathering, on average.
GATHERING = 32_000_000
#: Bytes of surroundings in one suffix array, unless one anchor has more.
PART = 4_000_000
WEIGHTS = np.random.default_rng(7).integers(1, 1 << 63, 32, np.uint64) | np.uint64(1)


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Numbers whose every bit depends on many bits of the given ones."""
    numbers = numbers * np.uint64(0x9E3779B97F4A7C15)
    return numbers ^ numbers >> np.uint64(32)


def row_hashes(rows: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of bytes."""
    words = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    words[:, : rows.shape[1]] = rows
    words = mixed(words.view(np.uint64))
    return mixed(words @ WEIGHTS[: words.shape[1]])


def anchors(data: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Positions of the anchors of all windows inside texts of `sizes` bytes.

    With them come a 64-bit hash of each, and the starts of the first and the last window it is the anchor of.
    """
    n, offsets = len(data), length - ANCHOR + 1
    if n < length:
        return np.empty(0, np.int64), (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    words = mixed(np.ndarray(n - 7, np.uint64, np.ascontiguousarray(data), strides=(1,)))  # 8 bytes from each position
    count = n - ANCHOR + 1
    value = words[:count] * WEIGHTS[0]
    value += words[8 : count + 8] * WEIGHTS[1]
    value += words[ANCHOR - 8 :] * WEIGHTS[2]
    least = value >> np.uint64(32) << np.uint64(32) | np.arange(count, dtype=np.uint64)
    width = 1
    while width < offsets:
        step = min(width, offsets - width)
        least, width = np.minimum(least[: len(least) - step], least[step:]), width + step
    last = np.r_[np.flatnonzero(least[1:] != least[:-1]), len(least) - 1]
    first = np.r_[0, last[:-1] + 1]
    places = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.cumsum(sizes)
    text = np.searchsorted(ends, places, side="right")
    first, last = np.maximum(first, (ends - sizes)[text]), np.minimum(last, ends[text] - length)
    whole = first <= last
    return places[whole], (mixed(value[places[whole]]), first[whole], last[whole])


def surroundings(data: np.ndarray, sizes: np.ndarray, places: np.ndarray, length: int):
    """All bytes a window around each anchor can hold, zero outside of the text.

    Returns the byte rows, the text of each anchor, and the first and last
    offset at which a whole window starts.
    """
    before = length - ANCHOR
    ends = np.cumsum(sizes)
    text = np.searchsorted(ends, places, side="right")
    low = np.maximum(ends[text] - sizes[text] - places + before, 0)
    high = np.minimum(ends[text] - places + before, before + length)
    at = np.arange(before + length)
    rows = data[np.clip(places[:, None] - before + at, 0, len(data) - 1)]
    rows[(at < low[:, None]) | (at >= high[:, None])] = 0
    return rows, text, low, np.minimum(high - length, before)


def windows_only(low: np.ndarray, high: np.ndarray, length: int) -> np.ndarray:
    """True for the bytes of surroundings that lie in a window which starts from `low` to `high`."""
    at = np.arange(2 * length - ANCHOR)
    return (at >= low[:, None]) & (at < high.astype(np.int64)[:, None] + length)


def alike(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct row of bytes, and for each row the number of its like."""
    hashes = row_hashes(rows)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    near = np.flatnonzero(same)
    same[near] = (rows[order[near]] == rows[order[near + 1]]).all(axis=1)
    number = np.empty(len(rows), np.int64)
    number[order] = np.cumsum(np.r_[True, ~same]) - 1
    return order[np.r_[True, ~same]], number


def earliest_owner(rows: np.ndarray, low: np.ndarray, high: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """Bits of the window offsets of each row whose bytes a smaller document id has too.

    All equal windows are found that have the middle of the row as their anchor. Rows
    that are alike are sorted once, and those of an anchor with no other rows not at all.
    """
    width, offsets = rows.shape[1], rows.shape[1] - length + 1
    distinct, row_of = alike(np.column_stack([rows, low, high]).astype(np.uint8, copy=False))
    first = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(first, row_of, docs)
    table, low, high = rows[distinct], low[distinct].astype(np.int64), high[distinct].astype(np.int64)
    offset = np.arange(width)
    held = np.where((offset[:offsets] >= low[:, None]) & (offset[:offsets] <= high[:, None]),
                    first[:, None], np.iinfo(np.int64).max)

    _, anchor, times = np.unique(anchor_hashes(table, length), return_inverse=True, return_counts=True)
    several = np.flatnonzero(times[anchor] > 1)
    used = windows_only(low[several], high[several], length)
    data = table[several][used]
    row, offset = np.nonzero(used)
    order = suffix_array(data, length)
    order = order[(offset <= high[several][row])[order]]
    same = np.ones(max(len(order) - 1, 0), bool)
    for step in range(length):
        near = np.flatnonzero(same)
        same[near] = data[order[1:][near] + step] == data[order[:-1][near] + step]
    if len(order):
        starts = np.r_[0, np.flatnonzero(~same) + 1]
        row, offset = several[row[order]], offset[order]
        owner = np.minimum.reduceat(first[row], starts)
        held[row, offset] = np.repeat(owner, np.diff(np.r_[starts, len(order)]))

    bits = np.zeros(len(rows), np.int64)
    for k in range(offsets):
        bits |= (held[row_of, k] < docs).astype(np.int64) << k
    return bits


def anchor_hashes(rows: np.ndarray, length: int) -> np.ndarray:
    """A hash of the anchor in the middle of each row of surroundings."""
    return row_hashes(rows[:, length - ANCHOR : length])


def owners_by_part(rows: np.ndarray, low: np.ndarray, high: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """`earliest_owner` of one gathering, with a suffix array for each part of its anchors."""
    parts = rows.nbytes // PART + 1
    part = anchor_hashes(rows, length) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    bits = np.zeros(len(rows), np.int64)
    for own in np.split(order, np.searchsorted(part[order], np.arange(1, parts, dtype=np.uint64))):
        if len(own):
            bits[own] = earliest_owner(rows[own], low[own], high[own], docs[own], length)
    return bits


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document of `docs` (doc_id, text) without the strings that an earlier one has.

    A byte goes when it lies in a string of `length` bytes that also starts in a
    document with a smaller doc_id. Strings are judged on the input and never
    cross documents. Returns doc_id, n_bytes, n_removed, n_spans (stretches
    removed) and kept, the remaining bytes. Null texts count as empty. Rows that
    share an id do not count as repeats of each other; rows without id are left out.
    """
    ship_package(spark)
    join = lambda arrays, kind: np.concatenate([np.frombuffer(a, kind) for a in arrays])

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [t.encode("utf-8", "replace") for t in frame["text"]]
            first = size = 0
            for i in range(1, len(texts) + 1):
                size += len(texts[i - 1])
                if i == len(texts) or size + len(texts[i]) > BLOCK:
                    yield pd.DataFrame({
                        "block": [uuid.uuid4().int >> 65], "ids": [frame["doc_id"].to_numpy(np.int64)[first:i].tobytes()],
                        "sizes": [np.array([len(t) for t in texts[first:i]], np.int64).tobytes()],
                        "n_bytes": sum(map(len, texts[first:i])), "data": [b"".join(texts[first:i])]})
                    first, size = i, 0

    def unpack(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.frombuffer(row.data, np.uint8), np.frombuffer(row.sizes, np.int64), np.frombuffer(row.ids, np.int64)

    def dealt(hashes: np.ndarray) -> dict[int, np.ndarray]:
        """The anchors of each gathering, by number."""
        gathering = ((hashes & np.uint64(0xFFFFFFFF)) % np.uint64(gatherings)).astype(np.int64)
        order = np.argsort(gathering, kind="stable")
        found, starts = np.unique(gathering[order], return_index=True)
        return dict(zip(found.tolist(), np.split(order, starts[1:])))

    def by_gathering(block: int, members: dict[int, np.ndarray], **columns: np.ndarray) -> pd.DataFrame:
        parts = {k: [v[own].tobytes() for own in members.values()] for k, v in columns.items()}
        return pd.DataFrame({"gathering": list(members), "block": block, **parts})

    def list_anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                data, sizes, _ = unpack(row)
                places, (hashes, _, _) = anchors(data, sizes, length)
                if len(places):
                    yield by_gathering(row.block, dealt(hashes), hashes=(hashes >> np.uint64(32)).astype(np.uint32))

    def find_repeated(frame: pd.DataFrame) -> pd.DataFrame:
        hashes = join(frame["hashes"], np.uint32)
        order = np.argsort(hashes)
        same = hashes[order][1:] == hashes[order][:-1]
        again = np.zeros(len(hashes), bool)
        again[order] = np.r_[False, same] | np.r_[same, False]
        parts = np.split(again, np.cumsum([len(h) // 4 for h in frame["hashes"]])[:-1])
        found = pd.DataFrame({"gathering": frame["gathering"], "block": frame["block"],
                              "again": [np.packbits(p).tobytes() for p in parts]})
        return found[[bool(p.any()) for p in parts]]

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                data, sizes, ids = unpack(row)
                places, (hashes, first, last) = anchors(data, sizes, length)
                members, again = dealt(hashes), np.zeros(len(places), bool)
                for part in row.found:
                    own = members[part["gathering"]]
                    again[own] = np.unpackbits(np.frombuffer(part["again"], np.uint8), count=len(own))
                places, members = places[again], dealt(hashes[again])
                rows, text, _, _ = surroundings(data, sizes, places, length)
                low, high = ((w[again] - places + length - ANCHOR).astype(np.uint8) for w in (first, last))
                used = windows_only(low, high, length)
                yield by_gathering(
                    row.block, members, places=places.astype(np.uint32), docs=ids[text], low=low, high=high,
                ).assign(rows=[rows[own][used[own]].tobytes() for own in members.values()])

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        low, high = join(frame["low"], np.uint8), join(frame["high"], np.uint8)
        rows = np.zeros((len(low), 2 * length - ANCHOR), np.uint8)
        rows[windows_only(low, high, length)] = join(frame["rows"], np.uint8)
        bits = owners_by_part(rows, low, high, join(frame["docs"], np.int64), length)
        cuts = np.cumsum([len(p) // 4 for p in frame["places"]])[:-1]
        hits = [(block, np.frombuffer(p, np.uint32)[b != 0].tobytes(), b[b != 0].tobytes())
                for block, p, b in zip(frame["block"], frame["places"], np.split(bits, cuts)) if b.any()]
        return pd.DataFrame(hits, columns=["block", "places", "bits"])

    def strip(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                data, sizes, ids = unpack(row)
                begun = np.zeros(len(data) + length, np.int32)  # repeated strings begun `length` bytes earlier or before
                if row.found is not None:
                    places = join([f["places"] for f in row.found], np.uint32).astype(np.int64)
                    bits = join([f["bits"] for f in row.found], np.int64)
                    for k in range(length - ANCHOR + 1):
                        begun[places[bits >> k & 1 == 1] + k + ANCHOR] = 1
                    np.cumsum(begun, out=begun)
                gone = begun[length:] > begun[: len(data)]
                ends = np.cumsum(sizes)
                out = [(i, b - a, int(g.sum()), int(np.count_nonzero(np.diff(np.r_[False, g].astype(np.int8)) == 1)), data[a:b][~g].tobytes())
                       for i, a, b in zip(ids, ends - sizes, ends) for g in [gone[a:b]]]
                yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = keep_dealt(spark, texts.mapInPandas(
        cut, "block long, ids binary, sizes binary, n_bytes long, data binary"), "blocks", "block")
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    gatherings = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // GATHERING + 1)
    repeated = blocks.mapInPandas(list_anchors, "gathering long, block long, hashes binary").groupBy(
        "gathering").applyInPandas(find_repeated, "gathering long, block long, again binary")
    repeated = repeated.groupBy("block").agg(F.collect_list(F.struct("gathering", "again")).alias("found"))
    found = blocks.join(repeated.hint("shuffle_hash"), "block").mapInPandas(
        gather, "gathering long, block long, places binary, docs binary, low binary, high binary, rows binary"
    ).groupBy("gathering").applyInPandas(compare, "block long, places binary, bits binary")
    found = keep(spark, found, "repeats").groupBy("block").agg(F.collect_list(F.struct("places", "bits")).alias("found"))
    return blocks.join(found.hint("shuffle_hash"), "block", "left").mapInPandas(
        strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def strip_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones, as a digest."""
    return remove_repeats(spark, read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
