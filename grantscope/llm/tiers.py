"""Packs tokenised documents into windows of several sizes, without padding.

A document goes to the smallest window that holds it. What is left open there is
filled with whole documents of shorter windows, and only where none fit with
parts cut from a few others. The windows of each size are then dealt evenly to
training steps, so that all steps cost alike.

The plan is made for the histogram of lengths, which has at most one entry per
length however large the corpus. A document finds its place from its length and
its rank among the documents of that length, so texts do not move.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm.frames import keep, read_table
from grantscope.llm.packing import rank_within_length
from grantscope.llm.tokens import ByteTexts, token_pieces
from grantscope.session import ship_package

#: Window sizes in tokens, largest first.
WINDOWS = (1024, 512, 256, 128)
END_ID = 0
#: Tokens of one training step.
STEP_TOKENS = 1 << 19


class Group(NamedTuple):
    """`n` sequences of one window size with equally long documents.

    `parts` gives for each place in the sequence the length of its document and
    the rank that the first sequence's one has among documents of that length.
    """

    window: int
    n: int
    gap: int
    parts: tuple[tuple[int, int], ...]

    def later(self, k: int) -> "Group":
        """All but the first `k` sequences."""
        return self._replace(n=self.n - k, parts=tuple((length, first + k) for length, first in self.parts))


def best_length(lengths: np.ndarray, gap: int) -> int:
    """The length to put into a gap: one that fills it alone or with another, else the largest that fits, else 0."""
    fitting = lengths[: np.searchsorted(lengths, gap, side="right")]
    if len(fitting) == 0 or fitting[-1] == gap:
        return gap if len(fitting) else 0
    pairs = fitting[np.isin(gap - fitting, fitting)]
    return int(pairs[-1] if len(pairs) else fitting[-1])


def fill_windows(histogram: dict[int, int], windows: tuple[int, ...]) -> list[Group]:
    """Whole documents in the smallest windows that hold them, and shorter ones in their gaps."""
    used = dict.fromkeys(histogram, 0)
    lengths = np.array(sorted(histogram), np.int64)
    done = []

    def take(length: int, n: int) -> tuple[int, int]:
        nonlocal lengths
        first, k = used[length], min(n, histogram[length] - used[length])
        used[length] += k
        if used[length] == histogram[length]:
            lengths = lengths[lengths != length]
        return first, k

    while len(lengths):
        length = int(lengths[-1])
        first, n = take(length, histogram[length])
        window = min(w for w in windows if w >= length)
        unfilled = [Group(window, n, window - length, ((length, first),))]
        while unfilled:
            group = unfilled.pop()
            length = best_length(lengths, group.gap)
            if length == 0:
                done.append(group)
                continue
            first, k = take(length, group.n)
            if k < group.n:
                unfilled.append(group.later(k))
            unfilled.append(Group(group.window, k, group.gap - length, (*group.parts, (length, first))))
    return done


class Plan:
    """The place of every document, by its length and its rank among documents of that length.

    Gaps that no whole document fits are filled from a stream of tokens: some
    sequences are taken apart, their documents laid end to end and cut where a
    gap is full. Both the stream and the gaps are known by groups of equal ones.
    """

    def __init__(self, histogram: dict[int, int], windows: tuple[int, ...], step_tokens: int) -> None:
        groups = sorted(fill_windows(histogram, windows), key=lambda g: g.gap)
        wanted, held, apart = sum(g.n * g.gap for g in groups), 0, []
        while wanted > held:  # the emptiest sequences are taken apart
            group = groups.pop()
            k = min(group.n, -(-(wanted - held) // group.window))
            wanted, held = wanted - k * group.gap, held + k * (group.window - group.gap)
            apart.append(group._replace(n=k))
            if k < group.n:
                groups.append(group.later(k))
        rest = held - wanted
        whole, last = divmod(rest, windows[0])
        groups += [Group(windows[0], n, gap, ()) for n, gap in ((whole, windows[0]), (min(last, 1), last)) if n]

        groups.sort(key=lambda g: -g.window)  # stable: a last sequence that is not full stays last of its size
        sequence, streamed, gaps, places = 0, 0, [], []
        self.windows, self.firsts = np.array(windows), np.zeros(len(windows), np.int64)
        for i, window in enumerate(windows):
            self.firsts[i] = sequence
            for group in (g for g in groups if g.window == window):
                offset = 0
                for length, first in group.parts:
                    places.append((length, first, 0, sequence - first, offset))
                    offset += length
                if group.gap:
                    gaps.append((streamed, group.gap, sequence, offset, group.n))
                    streamed += group.n * group.gap
                sequence += group.n
        streamed = 0
        for group in apart:
            for length, first in group.parts:
                places.append((length, first, 1, streamed - first * length, 0))
                streamed += group.n * length
        places = np.array(sorted(places), np.int64).reshape(-1, 5)
        self.keys, self.places = (places[:, 0] << 48) + places[:, 1], places[:, 2:]
        gaps = np.array(gaps, np.int64).reshape(-1, 5)
        self.gaps = gaps[:, :4]
        self.nth_gap = np.cumsum(gaps[:, 4]) - gaps[:, 4]
        self.steps = max(1, -(-sum(g.n * g.window for g in groups) // step_tokens))

    def gap_at(self, token: np.ndarray) -> np.ndarray:
        """The number of the gap that takes a token of the stream."""
        group = np.searchsorted(self.gaps[:, 0], token, side="right") - 1
        return self.nth_gap[group] + (token - self.gaps[group, 0]) // self.gaps[group, 1]

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The document of each piece, and the columns of the pieces."""
        place = self.places[np.searchsorted(self.keys, (lengths << 48) + ranks, side="right") - 1]
        cut = place[:, 0] == 1
        begin = np.where(cut, place[:, 1] + ranks * lengths, 0)
        first, counts = np.zeros(len(lengths), np.int64), np.ones(len(lengths), np.int64)
        first[cut] = self.gap_at(begin[cut])
        counts[cut] = self.gap_at((begin + lengths - 1)[cut]) - first[cut] + 1
        document = np.repeat(np.arange(len(lengths)), counts)
        start, size = np.zeros(len(document), np.int64), lengths[document]
        sequence, offset = (place[:, 1] + ranks)[document], place[document, 2]
        part = np.flatnonzero(cut[document])
        of, nth = document[part], np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
        gap = first[of] + nth[part]
        group = np.searchsorted(self.nth_gap, gap, side="right") - 1
        opens = self.gaps[group, 0] + (gap - self.nth_gap[group]) * self.gaps[group, 1]
        low = np.maximum(opens, begin[of])
        start[part] = low - begin[of]
        size[part] = np.minimum(opens + self.gaps[group, 1], begin[of] + lengths[of]) - low
        sequence[part] = self.gaps[group, 2] + gap - self.nth_gap[group]
        offset[part] = self.gaps[group, 3] + low - opens
        tier = np.searchsorted(self.firsts, sequence, side="right") - 1
        return document, {"from_": start, "size_": size, "sequence_id": sequence, "offset": offset,
                          "window": self.windows[tier], "step": (sequence - self.firsts[tier]) % self.steps}


def pack_tiers(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    windows: tuple[int, ...] = WINDOWS,
    end_id: int = END_ID,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Place of every token of `docs` (doc_id and `text`) in windows of several sizes.

    One row per piece of a document: doc_id, start (the document's tokens before
    it), length, ids_crc32 (checksum of its ids as little-endian unsigned 32-bit
    numbers), doc_tokens, sequence_id, offset, window (the size of its sequence)
    and step (the training step that takes the sequence). Every text ends with
    `end_id`. Documents longer than the largest window fill windows of that size
    first. Each sequence is full, except one in the whole corpus at most.

    A null text counts as empty. Rows without id, and repeated rows, are packed
    like all others. An empty table gives an empty result.
    """
    ship_package(spark)
    windows = tuple(sorted(windows, reverse=True))
    limit = windows[0]
    cut = token_pieces(spark, F.col(text), tokenizer_path, ByteTexts, limit, end_id)
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), cut.alias("ids"))
    last = F.octet_length(F.element_at("ids", -1)) / 4
    tokens = ((F.size("ids") - 1) * limit + last).cast("long").alias("doc_tokens")
    pieces = rows.select("doc_id", "row", tokens, F.posexplode("ids").alias("piece", "ids"))
    length = (F.octet_length("ids") / 4).cast("long")
    # Only pieces shorter than the largest window can be cut, so only their ids are needed again.
    pieces = keep(spark, pieces.select(
        "doc_id", "row", "doc_tokens", "piece", length.alias("length"), F.crc32("ids").alias("ids_crc32"),
        F.when(length < limit, F.col("ids")).alias("ids")), "pieces")
    narrow = pieces.drop("ids")
    histogram = {r.length: r["count"] for r in narrow.groupBy("length").count().collect()}
    shared = spark.sparkContext.broadcast(Plan(histogram, windows, step_tokens))  # grows with the number of lengths, not of pieces

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(c).to_numpy() for c in ("length", "rank_"))
            piece, found = shared.value.find(lengths, ranks)
            columns = batch.take(pa.array(piece)).columns
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(v) for v in found.values()], batch.schema.names + list(found))

    added = "from_ long, size_ long, sequence_id long, offset long, window long, step long"
    ranked = rank_within_length(spark, narrow)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema)
    placed = keep(spark, ranked.mapInArrow(place, f"{kinds}, {added}"), "places")
    part = F.expr("substring(ids, cast(from_ * 4 + 1 as int), cast(size_ * 4 as int))")
    of_cut = placed.where("size_ < length").drop("ids_crc32").join(
        pieces.where("ids is not null").select("row", "piece", "ids"), ["row", "piece"]
    ).withColumn("ids_crc32", F.crc32(part))
    return placed.where("size_ = length").unionByName(of_cut.drop("ids")).select(
        "doc_id", (F.col("piece") * limit + F.col("from_")).alias("start"), F.col("size_").alias("length"),
        "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step")


def pack_documents(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place of every document's tokens in windows of up to 1024 tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_tiers(spark, read_table(spark, root, "documents"), path)
