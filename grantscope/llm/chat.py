"""Chat transcripts as prefix trees, so that shared opening turns are stored and read once.

Conversations that start with the same turns share the path of a tree. Each
turn's text is emitted by the smallest conversation id that has it, and every
tree is laid out depth-first. A conversation's new text comes with its first
position id and the intervals of earlier text that it may attend to, which are
exactly its own earlier turns. Lengths and positions count characters.

A turn reads `<|role|>`, a line break, the text, `</s>` and a line break.
Control strings inside texts are escaped with a backslash, reversibly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm.frames import keep
from grantscope.operators.sequence import grouped_scan

# First character of a control string, then escapes, then its rest: <|  |>  <s>  </s>  [INST]  [/INST]
CONTROL = r"(?=\||>|/?s>|/?INST\])"
TURN_END = "</s>\n"


def escape(text: Column) -> Column:
    """Text in which no control string is left."""
    return F.regexp_replace(text, r"([<\[|])(\\*)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, r"([<\[|])\\(\\*)" + CONTROL, "$1$2")


def _length(text: Column) -> Column:
    return F.char_length(text).cast("long")


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b)


def _turns(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its formatted turns, their positions and prefix ids."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(
            F.col("turn").alias("turn"), text("role").alias("role"), text("text").alias("text")
        ).alias("said"),
    )
    turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    head = lambda s: F.concat(F.lit("<|"), escape(s["role"]), F.lit("|>\n"))
    turns = turns.select(
        "conv_id",
        F.transform("said", lambda s: F.struct(
            head(s).alias("head"), escape(s["text"]).alias("body"),
            (s["role"] == "assistant").alias("learn"),
        )).alias("said"),
    ).select(
        "conv_id",
        F.transform("said", lambda s: F.concat(s["head"], s["body"], F.lit(TURN_END))).alias("turns"),
        F.transform("said", lambda s: F.struct(
            _length(s["head"]).alias("head"), _length(s["body"]).alias("body"), s["learn"].alias("learn"),
        )).alias("sizes"),
    )
    # Where each turn starts, and an id for the conversation up to and including it.
    starts = F.aggregate("turns", F.array(F.lit(0).cast("long")), lambda a, t: F.concat(
        a, F.array(F.element_at(a, -1) + _length(t))))
    prefixes = F.aggregate("turns", F.array(F.lit("")), lambda a, t: F.concat(
        a, F.array(F.md5(F.concat(F.element_at(a, -1), t).cast("binary")))))
    return turns.withColumns({"starts": starts, "prefixes": F.slice(prefixes, 2, F.size("turns"))})


def merge_conversations(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Prefix trees of chat turns (conv_id, turn, role, text), one row per conversation.

    - tree_id: the smallest conv_id that starts with the same turn.
    - start: where the conversation's new text lies in its tree, laid out depth-first.
    - position: position id of the first new character; they count up from there.
    - text: the new text, empty when all turns are shared with a smaller conv_id.
    - attends: earlier text it continues, in order: conv_id of the row that holds
      it, its start in the tree, its length. New text also attends to itself.
    - learn: position ids (start, end exclusive) of the assistant texts in the new text.

    Turns are ordered by `turn`, then role and text. Null roles and texts count
    as empty; rows without conv_id are left out; other columns are ignored.
    """
    turns = keep(spark, _turns(conversations), "turns")
    steps = turns.select("conv_id", F.posexplode("prefixes").alias("step", "prefix"))
    owners = steps.groupBy("prefix").agg(F.min("conv_id").alias("owner"))
    owned = steps.join(owners, "prefix").groupBy("conv_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("step", "owner"))), lambda s: s["owner"]).alias("owners")
    )
    # A run is a stretch of turns held by one row: where it begins, and by whom.
    begins = F.filter(
        F.transform("owners", lambda o, i: F.struct(i.alias("at"), o.alias("owner"))),
        lambda r: (r["at"] == 0) | (F.get("owners", r["at"] - 1) != r["owner"]),
    )
    rows = turns.join(owned, "conv_id").withColumn("runs", begins)
    own = F.element_at("runs", -1)["owner"] == F.col("conv_id")
    first = F.when(own, F.element_at("runs", -1)["at"]).otherwise(F.size("turns"))
    rows = rows.withColumn("first", first.cast("int")).withColumns({
        "tree_id": F.get("owners", F.lit(0)),
        "position": F.get("starts", F.col("first")),
        "text": F.array_join(F.slice("turns", F.col("first") + 1, F.size("turns")), ""),
        # Sorts rows depth-first: a row before what continues it, late branches before early ones.
        "path": F.array_join(F.transform("runs", lambda r: F.concat(
            F.lpad(F.hex(F.lit(0xFFFFFFFF) - r["at"]), 8, "0"),
            F.lpad(F.hex(r["owner"].bitwiseXOR(F.lit(-(2**63)))), 16, "0"))), ""),
        "learn": F.filter(F.transform("sizes", lambda s, i: F.when(
            s["learn"] & (i >= F.col("first")), F.struct(
                (F.get("starts", i) + s["head"]).alias("start"),
                (F.get("starts", i) + s["head"] + s["body"]).alias("end"),
            ))), lambda s: s.isNotNull()),
        "held": F.filter(F.transform("runs", lambda r, i: F.struct(
            r["owner"].alias("owner"),
            F.get("starts", r["at"]).alias("from"),
            F.get("starts", F.coalesce(F.get("runs", i + 1)["at"], F.size("turns"))).alias("to"),
        )), lambda r: r["owner"] != F.col("conv_id")),
    })
    rows = keep(spark, rows.select(
        "conv_id", "tree_id", "path", "position", "text", "learn", "held", _length(F.col("text")).alias("length")
    ), "branches")
    # The layout is a running sum that splits a tree with very many conversations over tasks.
    placed = grouped_scan(
        rows.where("length > 0").select("tree_id", "path", "conv_id", "length", "position"),
        ["tree_id"], [("path", True)], sum_col="length", sum_out="end",
    ).select(F.col("conv_id").alias("owner"), (F.col("end") - F.col("length")).alias("begin"),
             F.col("position").alias("base"))
    attends = (
        rows.select("conv_id", F.explode("held").alias("h")).select("conv_id", "h.*")
        .join(placed, "owner")
        .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
            "from", F.col("owner").alias("conv_id"), (F.col("begin") + F.col("from") - F.col("base")).alias("start"),
            (F.col("to") - F.col("from")).alias("length"),
        ))).alias("found"))
        .select("conv_id", F.transform("found", lambda f: f.dropFields("from")).alias("attends"))
    )
    none = F.array().cast("array<struct<conv_id:long,start:long,length:long>>")
    return (
        rows.drop("path", "held", "length").join(attends, "conv_id", "left")
        .join(placed.select(F.col("owner").alias("conv_id"), F.col("begin").alias("start")), "conv_id", "left")
        .select("conv_id", "tree_id", "start", "position", "text",
                F.coalesce("attends", none).alias("attends"), "learn")
    )


def read_conversations(merged: DataFrame) -> DataFrame:
    """Every conversation read back from `merge_conversations`: conv_id, formatted, turns, learned.

    `formatted` is its whole formatted text, `turns` its (role, text) in order and
    `learned` the unescaped texts under the loss mask.
    """
    parts = merged.select("conv_id", F.posexplode("attends").alias("nth", "a")).join(
        merged.select(F.col("conv_id").alias("owner"), F.col("start").alias("begin"), "position", "text", "learn"),
        F.col("a.conv_id") == F.col("owner"),
    )
    skip = F.col("a.start") - F.col("begin")
    end = F.col("position") + skip + F.col("a.length")
    parts = parts.select(
        "conv_id", "nth",
        F.col("text").substr((skip + 1).cast("int"), F.col("a.length").cast("int")).alias("part"),
        F.filter("learn", lambda s: (s["start"] >= F.col("position") + skip) & (s["end"] < end)).alias("learn"),
    )
    own = merged.select("conv_id", F.size("attends").alias("nth"), F.col("text").alias("part"), "learn")
    whole = parts.union(own).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("nth", "part", "learn"))).alias("parts")
    ).select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: p["part"]), "").alias("formatted"),
        F.flatten(F.transform("parts", lambda p: p["learn"])).alias("learn"),
    )
    turns = F.split("formatted", TURN_END, -1)
    return whole.select(
        "conv_id", "formatted",
        F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
            unescape(t.substr(F.lit(3), F.instr(t, "|>\n") - 3)).alias("role"),
            unescape(t.substr(F.instr(t, "|>\n") + 3, F.length(t))).alias("text"),
        )).alias("turns"),
        F.transform("learn", lambda s: unescape(F.col("formatted").substr(
            (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))).alias("learned"),
    )


def digest_conversations(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Digests of all conversations as read back from their prefix trees."""
    said = read_conversations(keep(spark, merge_conversations(spark, conversations), "trees"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return said.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        _length(learned).alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        _length(F.col("formatted")).alias("formatted_chars"),
    )
