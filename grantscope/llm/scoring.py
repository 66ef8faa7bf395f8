"""Scores texts with a byte model by context-tree weighting, beside a word-frequency baseline.

Every byte is eight binary decisions. Each decision has a Krichevsky-Trofimov
estimate at every context length, and the tree of contexts mixes them by how
well each one explained the training text. The previous byte roots a tree of its
own, so that trees are fitted independently of each other.

A prediction depends only on a byte and the few before it. Spark therefore
counts these short strings over the whole corpus, the trees turn each into one
log-probability, and a text's score is a sum of looked-up values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm.frames import keep, read_table
from grantscope.session import ship_package

DEPTH = 4
#: Looked-up strings and words up to which each executor gets a copy; beyond, texts are joined with them.
BROADCAST_VALUES = 40_000_000
#: Bytes of text worked on at once, unless one text is longer.
BLOCK = 2_000_000

STRING, WORD = 0, 1
SMOOTHING = 0.1
MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD6E8FEB86659FD93
INVERSE = pow(BASE, -1, 1 << 64)
SYMBOLS = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
END_WORD = np.uint64(1)


def blocks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about `BLOCK` bytes together."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BLOCK:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def strings_and_words(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all byte strings and words in texts, and the text each belongs to.

    A string's key holds the nearest context byte first and the predicted byte
    last. Texts start after zero bytes and end with one, which is predicted too.
    A word's key is a 64-bit hash; every text has one end word.
    """
    gap = bytes(depth)
    data = LOWER[np.frombuffer(gap + gap.join(t + b"\0" for t in texts), np.uint8)]
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    starts = depth + np.cumsum(sizes + depth) - sizes - depth
    owner = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(owner)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    keys = np.zeros(len(at), np.uint64)
    for back in range(1, depth + 1):
        keys = keys << np.uint64(8) | data[at - back]
    keys = keys << np.uint64(8) | data[at]

    # Word hashes are differences of one running sum, moved to a common origin.
    letters = ~SPACE[data]
    letters[at[np.cumsum(sizes) - 1]] = False
    for k in range(depth):
        letters[starts - 1 - k] = False
    edges = np.diff(np.r_[False, letters, False].astype(np.int8))
    begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(data), BASE, np.uint64)])
    back = np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(data), INVERSE, np.uint64)])
    total = np.r_[np.uint64(0), np.cumsum(SYMBOLS[data] * powers[:-1], dtype=np.uint64)]
    words = (total[end] - total[begin]) * back[begin]
    words = (words ^ words >> np.uint64(31)) * MIX
    of_word = np.searchsorted(starts, begin, side="right") - 1
    words = np.r_[words, np.full(len(texts), END_WORD)]
    return keys, owner, words, np.r_[of_word, np.arange(len(texts))]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.zeros_like(x)
    for k in range(8):
        shift += np.log(x + k)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) - shift


def log_probabilities(keys: np.ndarray, counts: np.ndarray, depth: int) -> np.ndarray:
    """log10 probability of each string's last byte after the ones before it.

    `keys` are distinct and `counts` say how often each occurs in the training
    texts, which may be never.
    """
    byte = (keys & np.uint64(255)).astype(np.int64)
    counts = counts.astype(float)
    result = np.zeros(len(keys))
    half = np.log(0.5)
    for level in range(8):
        prefix = (1 << level | byte >> (8 - level)).astype(np.uint64)
        bit = byte >> (7 - level) & 1
        likely = below = of_child = None
        for reach in range(depth, 0, -1):  # from the longest context to the shortest
            context = keys >> np.uint64(8 * (depth - reach + 1))
            _, first, node = np.unique(context << np.uint64(8) | prefix, return_index=True, return_inverse=True)
            ones = np.bincount(node, counts * bit, len(first))
            zeros = np.bincount(node, counts * (1 - bit), len(first))
            evidence = _log_gamma(ones + 0.5) + _log_gamma(zeros + 0.5) - _log_gamma(ones + zeros + 1) - np.log(np.pi)
            estimate = ((ones + 0.5) / (ones + zeros + 1))[node]
            if likely is None:
                likely, weighted = estimate, evidence
            else:
                parts = np.bincount(node[of_child], below, len(first))
                weighted = np.logaddexp(half + evidence, half + parts)
                share = np.exp(half + evidence - weighted)[node]
                likely = share * estimate + (1 - share) * likely
            below, of_child = weighted, first
        result += np.log10(np.where(bit == 1, likely, 1 - likely))
    return result


def learn(spark: SparkSession, docs: DataFrame, held_out: Column, depth: int = DEPTH) -> tuple[DataFrame, int]:
    """Values of all strings and words of `docs`, learned from the rows not held out.

    Returns (kind, key, value, known) and the number of training tokens. `value`
    is a log10 probability and `known` says whether training texts have the key.
    """
    ship_package(spark)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for held, part in frame.groupby("held"):
                texts = [t.encode("utf-8", "replace") for t in part["text"]]
                for a, b in blocks(texts):
                    strings, _, words, _ = strings_and_words(texts[a:b], depth)
                    for kind, keys in ((STRING, strings), (WORD, words)):
                        found, n = np.unique(keys, return_counts=True)
                        yield pd.DataFrame({"kind": kind, "key": found.view(np.int64), "n": 0 if held else n})

    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), held_out.alias("held"))
    counts = rows.mapInPandas(count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))
    counts = keep(spark, counts, "counts")
    seen = counts.where(f"kind = {WORD} and n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    total = seen.tokens + SMOOTHING * (seen.words + 1)
    words = counts.where(f"kind = {WORD}").select(
        "kind", "key", F.log10((F.col("n") + SMOOTHING) / total).alias("value"), (F.col("n") > 0).alias("known"))

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        values = log_probabilities(frame["key"].to_numpy(np.int64).view(np.uint64), frame["n"].to_numpy(), depth)
        return pd.DataFrame({"kind": STRING, "key": frame["key"], "value": values, "known": frame["n"] > 0})

    root = F.shiftrightunsigned("key", 8 * depth)  # the previous byte: at most 256 trees
    strings = counts.where(f"kind = {STRING}").groupBy(root.alias("root")).applyInPandas(
        fit, "kind int, key long, value double, known boolean")
    return keep(spark, strings.union(words), "values"), seen.tokens


def score(spark: SparkSession, docs: DataFrame, held_out: Column, depth: int = DEPTH,
          broadcast_values: int = BROADCAST_VALUES) -> DataFrame:
    """Scores of every row of `docs` (doc_id, text), learned from the rows not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (words
    by their smoothed frequency), score (the byte model) and code_length (bits
    per byte). Scores are log10 probabilities of the whole text and its end.
    Null texts count as empty. A-Z count as a-z.
    """
    values, train_tokens = learn(spark, docs, held_out, depth)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), held_out.alias("held_out"))
    sums = "n_tokens long, n_known long, base_score double, score double"
    if values.count() <= broadcast_values:
        parts = []
        for kind in (STRING, WORD):
            own = values.where(F.col("kind") == kind).select("key", "value", "known").toArrow()
            keys = own["key"].to_numpy().view(np.uint64)
            order = np.argsort(keys)
            parts.append((keys[order], own["value"].to_numpy()[order], own["known"].to_numpy()[order]))
        del own, keys, order
        shared = spark.sparkContext.broadcast(parts)

        @F.pandas_udf(sums)
        def look_up(column: pd.Series) -> pd.DataFrame:
            texts, out = [t.encode("utf-8", "replace") for t in column], []
            (strings, chances, _), (words, shares, known) = shared.value
            for a, b in blocks(texts):
                keys, owner, found, of_word = strings_and_words(texts[a:b], depth)
                at = np.searchsorted(words, found)
                out.append(np.stack([
                    np.bincount(of_word, minlength=b - a), np.bincount(of_word, known[at], b - a),
                    np.bincount(of_word, shares[at], b - a),
                    np.bincount(owner, chances[np.searchsorted(strings, keys)], b - a)]))
            n_tokens, n_known, base, own = np.concatenate(out, axis=1) if out else np.zeros((4, 0))
            return pd.DataFrame({"n_tokens": n_tokens.astype(np.int64), "n_known": n_known.astype(np.int64),
                                 "base_score": base, "score": own})

        found = rows.select("doc_id", "held_out", F.octet_length("text").alias("size"), look_up("text").alias("s"))
        found = found.select("doc_id", "held_out", "size", "s.*")
    else:
        def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for row, text in zip(frame["row"], frame["text"]):
                    strings, _, words, _ = strings_and_words([text.encode("utf-8", "replace")], depth)
                    for kind, keys in ((STRING, strings), (WORD, words)):
                        own, n = np.unique(keys, return_counts=True)
                        yield pd.DataFrame({"row": row, "kind": kind, "key": own.view(np.int64), "n": n})

        rows = keep(spark, rows.withColumn("row", F.monotonically_increasing_id()), "rows")
        uses = rows.select("row", "text").mapInPandas(spread, "row long, kind int, key long, n long")
        word = F.col("kind") == WORD
        total = lambda when, what: F.coalesce(F.sum(F.when(when, what)), F.lit(0))
        found = uses.join(values, ["kind", "key"]).groupBy("row").agg(
            total(word, F.col("n")).alias("n_tokens"), total(word & F.col("known"), F.col("n")).alias("n_known"),
            total(word, F.col("n") * F.col("value")).alias("base_score"),
            total(~word, F.col("n") * F.col("value")).alias("score"))
        found = rows.select("row", "doc_id", "held_out", F.octet_length("text").alias("size")).join(found, "row")
    return found.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score", "score", (-F.col("score") / F.log10(F.lit(2.0)) / (F.col("size") + 1)).alias("code_length"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every document; a tenth of them is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return score(spark, read_table(spark, root, "documents").select("doc_id", "text"), held_out)
