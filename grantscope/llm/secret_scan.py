"""Finds credentials in texts with one automaton for all rules.

The regular expressions of all rules are compiled into one minimal transition
table. It reads each byte of a text once, from the last to the first, and marks
every place where a match of some rule starts. From the leftmost mark of a rule
its own small table then follows the match to its end, so that only the bytes
of matches are read a second time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm.automata import Automaton, compile_match, compile_starts, run_lanes
from grantscope.llm.frames import read_table
from grantscope.session import ship_package

#: Bytes of text put through the automaton together.
BLOCK_BYTES = 8_000_000
ACCEPT = 1 << 24
SPANS = "array<struct<kind:string,start:long,end:long>>"


@dataclass(frozen=True)
class Rule:
    """A match is `lead` and then `pattern`, as long as possible.

    Where the part after `lead` has fewer than `least` bytes the match is
    dropped, and the search goes on behind it.
    """

    kind: str
    pattern: str
    lead: str = ""
    least: int = 1


BASE_RULES = (
    Rule("assign", r"[A-Za-z0-9+/_.=-]+",
         r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", least=12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Formats that issuers publish for their own keys.
ISSUED_RULES = (
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,99}:[^\s/:@]{3,99}@"),
)
ALL_RULES = BASE_RULES + ISSUED_RULES


class Walk:
    """Follows one rule from a given start."""

    def __init__(self, rule: Rule) -> None:
        found = compile_match(rule.lead + rule.pattern, rule.lead)
        rows = found.table.reshape(-1, found.width)
        self.rows = rows[:, found.classes].tolist()
        self.accepts = found.accepts.tolist()
        self.dead = [not self.accepts[k] and (row == k).all() for k, row in enumerate(rows)]
        self.least = rule.least

    def __call__(self, data: bytes, start: int, stop: int) -> tuple[int, int]:
        """Ends of the longest match and of its lead, both `start` where nothing matches."""
        state, end, lead = 0, start, start
        for at in range(start, stop):
            state = self.rows[state][data[at]]
            accept = self.accepts[state]
            if accept & 1:
                end = at + 1
            if accept & 2:
                lead = at + 1
            if self.dead[state]:
                break
        return end, lead


@lru_cache(maxsize=8)
def tables(rules: tuple[Rule, ...]) -> tuple[Automaton, list[Walk]]:
    """The common table of all rules, and the table that follows each of them."""
    return compile_starts([r.lead + r.pattern for r in rules]), [Walk(r) for r in rules]


def mark_starts(data: np.ndarray, first: np.ndarray, sizes: np.ndarray, found: Automaton) -> tuple:
    """Places where matches may start, ascending, and the bits of their rules.

    `data` holds texts of the given sizes, each followed by a line break.
    """
    turned = data[::-1]
    if found.reset == 10:  # a line break leads back to the start: lines run side by side
        starts = np.flatnonzero(turned == 10) + 1
        lengths = np.append(starts[1:] - 1, len(data)) - starts
    else:
        starts, lengths = len(data) - first - sizes, sizes
    marked = found.table | np.where(found.accepts[found.table] != 0, ACCEPT, 0).astype(np.int32)
    places, bits = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]

    def visit(lanes, at, value):
        hit = np.flatnonzero(value >= ACCEPT)
        if len(hit):
            places.append(len(data) - 1 - at[hit])
            bits.append(found.accepts[value[hit] & (ACCEPT - 1)])

    run_lanes(marked, found.width, found.classes[turned], starts, lengths, visit)
    place = np.concatenate(places)
    order = np.argsort(place)
    return place[order], np.concatenate(bits)[order]


def scan_texts(texts: Sequence[bytes], rules: Sequence[Rule], found: Automaton, walks: Sequence[Walk]) -> list:
    """The spans of every text, by start and then in the order of the rules."""
    joined = b"\n".join([*texts, b""])
    data = np.frombuffer(joined, np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(sizes + 1) - sizes - 1
    places, bits = mark_starts(data, first, sizes, found)
    spans: list[tuple] = []
    for k, walk in enumerate(walks):
        free = 0
        mine = places[bits >> k & 1 == 1]
        stops = (first + sizes)[np.searchsorted(first, mine, side="right") - 1]
        for start, stop in zip(mine.tolist(), stops.tolist()):
            if start < free:
                continue
            end, lead = walk(joined, start, stop)
            if end > start:
                free = end
                if end - lead >= walk.least:
                    spans.append((start, k, end))
    out: list[list] = [[] for _ in texts]
    if spans:
        spans.sort()
        edges = np.array([(a, b) for a, _, b in spans], np.int64)
        owner = np.searchsorted(first, edges[:, 0], side="right") - 1
        # Characters before each byte: all bytes but continuation bytes count.
        before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        edges = before[edges] - before[first[owner]][:, None]
        for text, (_, k, _), (a, b) in zip(owner.tolist(), spans, edges.tolist()):
            out[text].append({"kind": rules[k].kind, "start": a, "end": b})
    return out


def find_secrets(spark: SparkSession, texts: Column, rules: Sequence[Rule] = ALL_RULES) -> Column:
    """Spans of credentials in a text column, as an array of (kind, start, end).

    Positions count code points and `end` is exclusive. Per rule, matches are
    leftmost and do not overlap; different rules may overlap. Null and empty
    texts give an empty array.
    """
    ship_package(spark)
    rules = tuple(rules)

    @F.pandas_udf(SPANS)
    def scan(column: pd.Series) -> pd.Series:
        found, walks = tables(rules)
        out: list = []
        block: list[bytes] = []
        size = 0
        for n, text in enumerate(column, 1):
            block.append((text or "").encode("utf-8", "replace"))
            size += len(block[-1])
            if size >= BLOCK_BYTES or n == len(column):
                out += scan_texts(block, rules, found, walks)
                block, size = [], 0
        return pd.Series(out)

    return scan(texts)


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, with counts and a digest of the basic kinds."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", find_secrets(spark, F.col("text")).alias("found"))
    kinds = [r.kind for r in BASE_RULES]
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )
