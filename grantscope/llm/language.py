"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton holds every substring of a labelled
reference text. A document is parsed greedily into the longest pieces that
occur in the reference. Text in the reference's language splits into few long
pieces, other text into many short ones; the language that needs the fewest
pieces per byte wins. Each automaton is a transition table, and documents run
through it side by side in batches.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantscope.llm.automata import run_lanes
from grantscope.llm.frames import read_table
from grantscope.session import ship_package

UNDETERMINED = "und"
#: Bytes of labelled text kept per language, and characters taken of one text at most.
REFERENCE_BYTES = 40_000
REFERENCE_PIECE = 2_000
#: Documents run in stretches of this many bytes; each stretch starts a new piece.
STRETCH = 1_024
PHRASE = 1 << 24

# ASCII letters in lower case, bytes of other letters as they are, the rest as a blank.
FOLD = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)


def has_letter(text: str) -> bool:
    """Whether any character is a letter; numerals such as ½ and ² are none."""
    return any(map(str.isalpha, text))


def _folded(text: str) -> np.ndarray:
    return FOLD[np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)]


def reference_texts(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    reference_bytes: int = REFERENCE_BYTES,
) -> dict[str, bytes]:
    """A bounded sample of labelled text per language, the same on every run.

    Documents are taken in the order of a hash of their key and text until
    `reference_bytes` are reached; rows equal in both count once. Of a long text
    a piece is taken whose place the hash decides, so that common openings do not
    stand for a language. Rows without text or label are left out. What reaches
    the session is bounded by the number of languages, not by the corpus.
    """
    draw = F.xxhash64(F.col(key).cast("string"), F.col(text))
    places = F.greatest(F.char_length(text) - REFERENCE_PIECE, F.lit(0)) + 1
    start = F.pmod(F.xxhash64(draw), places).cast("int") + 1
    rows = labelled.select(
        F.col(lang).alias("lang"),
        F.col(text).substr(start, F.lit(REFERENCE_PIECE)).alias("text"),
        draw.alias("draw"),
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = rows.groupBy("lang", "draw").agg(F.max(F.length("text")).alias("chars"))
    totals = sizes.groupBy("lang").agg(F.sum("chars").alias("chars")).collect()
    if not totals:
        return {}
    # Four times the wanted amount is expected to fall under the threshold.
    share = F.create_map(
        *[F.lit(x) for t in totals for x in (t.lang, min(1.0, 4 * reference_bytes / t.chars))]
    )
    threshold = (share[F.col("lang")] * F.lit(float(2**63))).cast("double")
    near = rows.where(F.abs(F.col("draw").cast("double")) <= threshold).dropDuplicates(["lang", "draw"])
    before = Window.partitionBy("lang").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.sum(F.length("text")).over(before), F.lit(0))
    near = near.withColumn("taken", taken).where(F.col("taken") < reference_bytes).collect()
    found: dict[str, list[bytes]] = {}
    size: dict[str, int] = {}
    for row in sorted(near, key=lambda r: (r.lang, r.draw, r.text)):
        if size.get(row.lang, 0) < reference_bytes:
            piece = _folded(row.text).tobytes()
            found.setdefault(row.lang, []).append(piece)
            size[row.lang] = size.get(row.lang, 0) + len(piece)
    return {k: b" ".join(v)[:reference_bytes] for k, v in sorted(found.items())}


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring of `text`."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at != -1 and byte not in moves[at]:
            moves[at][byte] = new
            at = link[at]
        if at != -1:
            target = moves[at][byte]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at != -1 and moves[at].get(byte) == target:
                    moves[at][byte] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return moves


def parsing_table(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """The automaton as a table whose missing moves start a new piece.

    Returns (table, column of each byte, columns). A value at or above
    `PHRASE` marks that the byte could not extend the piece before it.
    """
    moves = suffix_automaton(text)
    known = sorted(set(text))
    columns = np.full(256, len(known), np.uint8)
    columns[known] = np.arange(len(known))
    width = len(known) + 1  # the last column holds bytes the text never has
    table = np.zeros((len(moves), width), np.int32)
    table[:] = PHRASE
    for byte, state in moves[0].items():
        table[:, columns[byte]] = state | PHRASE
    for state, row in enumerate(moves):
        for byte, target in row.items():
            table[state, columns[byte]] = target | (0 if state else PHRASE)
    return table.ravel(), columns, width


def count_phrases(texts: list[np.ndarray], table: np.ndarray, columns: np.ndarray, width: int):
    """Pieces each text splits into when parsed against one reference."""
    sizes = np.array([len(t) for t in texts], np.int64)
    if not sizes.sum():
        return np.zeros(len(texts), np.int64)
    symbols = columns[np.concatenate(texts)]
    stretches = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(texts)), stretches)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    starts = np.repeat(np.cumsum(sizes) - sizes, stretches) + nth * STRETCH
    lengths = np.minimum(sizes[owner] - nth * STRETCH, STRETCH)
    pieces = np.zeros(len(owner), np.int64)

    def visit(lanes, at, value):
        pieces[lanes] += value >> 24

    run_lanes(table, width, symbols, starts, lengths, visit)
    return np.bincount(owner, pieces, len(texts)).astype(np.int64)


def identify(spark: SparkSession, docs: DataFrame, references: dict[str, bytes],
             text: str = "text") -> DataFrame:
    """Add `lang_pred` and `score` to every row of `docs`.

    `lang_pred` is the reference language that needs the fewest pieces (ties:
    the first in alphabetical order), or `und` for a null text, a text without
    any letter, or when there is no reference. `score` is one minus the winner's
    pieces over the runner-up's: 0 when both fit alike, near 1 when only the
    winner fits. Columns of `docs` with these two names are replaced.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(references)
    built: dict[str, tuple] = {}

    @F.pandas_udf("lang_pred string, score double")
    def label(texts: pd.Series) -> pd.DataFrame:
        if not built:
            built.update({k: parsing_table(v) for k, v in shared.value.items()})
        names = list(built)
        good = [i for i, t in enumerate(texts) if t is not None and names and has_letter(t)]
        lang, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        # Blocks bound the memory that very long texts take.
        block, size = [], 0
        for n, i in enumerate(good, 1):
            block.append(i)
            size += len(texts.iloc[i])
            if size >= 8_000_000 or n == len(good):
                folded = [_folded(texts.iloc[j]) for j in block]
                counts = np.stack([count_phrases(folded, *built[k]) for k in names])
                ranked = np.sort(counts, axis=0)
                lang[block] = np.array(names, object)[counts.argmin(axis=0)]
                score[block] = 1 - ranked[0] / np.maximum(ranked[min(1, len(names) - 1)], 1)
                block, size = [], 0
        return pd.DataFrame({"lang_pred": lang, "score": score})

    found = label(F.col(text))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, found.alias("found_")).select(*kept, "found_.*")


def held_out(key: Column) -> Column:
    """True for the quarter of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def keep_identified(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, with their columns as they are.

    Null texts and texts without any letter go. The labels of `docs` are learned from.
    """
    references = reference_texts(docs.where(~held_out(F.col("doc_id"))))
    wanted = [f"`{c}`" for c in docs.columns]
    found = identify(spark, docs.select(F.struct(*wanted).alias("row"), "text"), references)
    return found.where(F.col("lang_pred") != UNDETERMINED).select("row.*")


def identify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labels.

    Returns doc_id, held_out (its label was not used), lang_pred, score.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    references = reference_texts(docs.where(~held_out(F.col("doc_id"))))
    found = identify(spark, docs.select("doc_id", "text"), references)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
