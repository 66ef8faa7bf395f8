"""Finds benchmark questions in documents, also when their numbers, names or units were changed.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of template words are hashed and joined with the windows of the
benchmark. Windows that line up are then checked for slot consistency: one
value of the question must always become the same value of the document.
Windows of plain words find passages that stand word for word.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantscope.llm.frames import keep, read_table

WINDOW_WORDS = 8
#: Words in line that a match must span, or the whole question if it is shorter.
MATCH_WORDS = 13
#: Words an item must have before a document that holds it is dropped.
ITEM_WORDS = 5
#: Words of a window that must not be placeholders.
LITERAL_WORDS = 5
#: Benchmark windows up to which they are sent to every executor; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000

UNITS = (
    "mm cm km kg mg ml mph kmh percent dollar dollars euro euros pound pounds cent cents meter meters "
    "metre metres mile miles foot feet inch inches gram grams liter liters litre litres second seconds "
    "minute minutes hour hours day days week weeks month months year years"
)
NAME, UNIT, POINT = "\u0001", "\u0002", "\u0003"
#: What stands before the first and after the last word of a text.
EDGES = r"^[^\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+$"


def with_words(rows: DataFrame) -> DataFrame:
    """Add `plain`, the lower-case words of `text`, and `template`, the same words with placeholders.

    Numbers keep their decimal marks. A capitalised word inside a sentence is a
    name; a unit is one of `UNITS` after a number. Case and punctuation do not
    count otherwise. Names and units are marked by a first character in `plain`.
    """
    reserved = F.col("text").contains(NAME) | F.col("text").contains(UNIT) | F.col("text").contains(POINT)
    text = F.when(reserved, F.translate("text", NAME + UNIT + POINT, "   ")).otherwise(F.col("text"))
    text = F.regexp_replace(text, r"(?<=[\p{Ll}\p{N},;]\s)\p{Lu}(?=\p{Ll})", NAME + "$0")
    # Each step is a column of its own, so that later ones do not work it out again.
    rows = rows.withColumn("text", F.lower(text)).withColumn("digits", F.col("text").rlike("[0-9]"))
    units = F.regexp_replace("text", r"(?<=[0-9])[.,:](?=[0-9])", POINT)
    units = F.regexp_replace(units, rf"(?<=[0-9]\s?)\b({UNITS.replace(' ', '|')})\b", UNIT + "$1")
    rows = rows.withColumn("text", F.when(F.col("digits"), units).otherwise(F.col("text")))
    rows = rows.withColumn("plain", F.split("text", "[^\\p{L}\\p{M}\\p{N}\u0001-\u0003]+"))
    word = lambda w: F.when(w.startswith(NAME), NAME).when(w.startswith(UNIT), UNIT)
    number = lambda w: F.when(w.rlike("^[0-9]"), "0")
    marked = F.transform("plain", lambda w: F.coalesce(word(w), number(w), w))
    named = F.transform("plain", lambda w: F.coalesce(word(w), w))
    rows = rows.withColumn("slots", F.col("digits") | F.col("text").contains(NAME))
    return rows.withColumn("template", F.when(F.col("digits"), marked).when(
        F.col("slots"), named).otherwise(F.col("plain")))


def windows(rows: DataFrame, key: str, words: int, sizes: list[int]) -> DataFrame:
    """Windows from every word on: key, at, size, same, hash, said, total.

    One holds `words` template words. One for each of `sizes` holds as many plain
    words, without marks, and is `same`. `said` has the plain words of a template
    window, or is null when its text has no placeholder. `total` counts the
    text's words; windows that reach past them match no whole one.
    """
    rows = with_words(rows.where("text is not null").select(key, "text"))
    hashed = lambda w: F.xxhash64(w)
    unmarked = lambda w: F.xxhash64(F.ltrim(w, F.lit(NAME + UNIT)))
    rows = rows.select(
        key, "slots", "plain", F.size("plain").alias("total"), F.transform("template", hashed).alias("changed"),
        F.when(F.col("slots"), F.transform("plain", unmarked)).otherwise(F.transform("plain", hashed)).alias("exact"))
    kinds = len(sizes) + 1
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("total") * kinds - 1)).alias("nth"))
    rows = rows.withColumn("at", F.floor(F.col("nth") / kinds).cast("int")).withColumn("kind", F.col("nth") % kinds)
    # Word by word: slice() copies the whole array for every window.
    window = lambda side, n: [F.get(side, F.col("at") + k) for k in range(n)]
    size, found = F.lit(words), F.xxhash64(F.lit(0), *window("changed", words))
    for k, n in enumerate(sizes, 1):
        size = F.when(F.col("kind") == k, n).otherwise(size)
        found = F.when(F.col("kind") == k, F.xxhash64(F.lit(n), *window("exact", n))).otherwise(found)
    said = F.when(F.col("slots") & (F.col("kind") == 0), F.array(*window("plain", words)))
    return rows.select(key, "at", size.alias("size"), (F.col("kind") > 0).alias("same"), found.alias("hash"),
                       said.alias("said"), "total")


def find_questions(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    match_words: int = MATCH_WORDS,
    item_words: int = 1,
) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, words, exact.

    `docs` has doc_id and text, `benchmark` item_id and text. An item is found
    where `match_words` of its words, or all if it has fewer, stand word for
    word, whatever is changed around them. It is also found where as many words
    line up with numbers, names or units changed, if each value of the item
    always became the same one. `words` is the longest stretch found in line,
    and `exact` is false when numbers, names or units differ.

    Items too short for a window, or made up of little but numbers, names and
    units, are found word for word only. An item of one word is found wherever
    that word stands; items of fewer than `item_words` words are not looked
    for. Null texts match nothing.
    """
    items = benchmark.select("item_id", F.regexp_replace("text", EDGES, "").alias("text")).where("text <> ''").distinct()
    lengths = with_words(items).where(F.size("plain") >= item_words)
    lengths = lengths.select(F.least(F.size("plain"), F.lit(match_words)).alias("n")).distinct()
    sizes = sorted(r.n for r in lengths.collect())
    slot = lambda w: w.rlike("^[0-9\u0001\u0002]")
    asked = windows(items, "item_id", window_words, sizes).where(F.col("at") + F.col("size") <= F.col("total"))
    # Inside a sentence, the capital of an item's first word makes it a name.
    inside = items.select("item_id", F.concat(F.lit("a "), "text").alias("text"))
    inside = windows(inside, "item_id", window_words, []).where((F.col("at") == 1) & (F.col("total") > window_words))
    inside = inside.withColumn("at", F.lit(0)).withColumn("total", F.col("total") - 1)
    asked = asked.union(inside).where(F.col("total") >= item_words)
    literal = F.size(F.filter("said", lambda w: ~slot(w)))
    wanted = F.when(F.col("same"), F.col("size") == F.least(F.lit(match_words), "total")).otherwise(
        F.col("said").isNull() | (literal >= LITERAL_WORDS))
    asked = asked.where(wanted).select(
        "item_id", F.col("at").alias("from"), "size", "same", "hash", F.col("said").alias("asked"))
    # Windows without enough literal words do not count towards the length that can be reached.
    changed = lambda value: F.when(~F.col("same"), value)
    item = Window.partitionBy("item_id")
    reach = F.max(changed(F.col("from") + F.col("size"))).over(item) - F.min(changed(F.col("from"))).over(item)
    asked = keep(spark, asked.withColumn("reach", reach), "questions")
    if asked.count() <= BROADCAST_WINDOWS:
        asked = F.broadcast(asked)
    looked_up = windows(docs.select("doc_id", "text"), "doc_id", window_words, sizes).select("doc_id", "at", "hash", "said")
    met = looked_up.join(asked, "hash")
    none = F.array().cast("array<struct<asked:string,said:string>>")
    slots = F.coalesce(F.filter(F.arrays_zip("asked", "said"), lambda p: slot(p["asked"])), none)
    span = lambda of: F.max(of(F.col("from") + F.col("size"))) - F.min(of(F.col("from")))
    lines = met.groupBy("doc_id", "item_id", (F.col("at") - F.col("from")).alias("line")).agg(
        span(lambda value: value).alias("all_words"),
        span(lambda value: F.when(F.col("same"), value)).alias("same_words"),
        F.first("reach").alias("reach"),
        F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"),
    )
    values = F.size(F.array_distinct(F.transform("slots", lambda p: p["asked"])))
    aligned = (values == F.size("slots")) & (F.col("all_words") >= F.least(F.lit(match_words), "reach"))
    words = F.when(aligned, F.col("all_words")).otherwise(F.col("same_words"))
    return lines.withColumn("words", words).where("words is not null").groupBy("doc_id", "item_id").agg(
        F.max("words").alias("words"),
        F.max(F.forall("slots", lambda p: p["asked"] == p["said"])).alias("exact"),
    )


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, item_words: int = ITEM_WORDS
) -> DataFrame:
    """The documents in which no benchmark item was found, with their columns as they are.

    Items of fewer than `item_words` words drop nothing: they are everyday
    words and phrases that clean documents share. Ids may be missing or
    repeated: documents are told apart by their texts.
    """
    digest = F.md5(F.col("text").cast("binary"))
    texts = docs.select(digest.alias("doc_id"), "text")
    found = find_questions(spark, texts, benchmark, item_words=item_words).select("doc_id").distinct()
    found = keep(spark, found, "contaminated")
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), digest.alias("doc_id"))
    return rows.join(found, "doc_id", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in the documents."""
    return find_questions(spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
