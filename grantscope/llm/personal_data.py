"""Personal data in texts, judged by weak labelers whose reliability is learned from the corpus.

Patterns propose spans. Three labelers vote on each one: its shape, a gazetteer
and the words before it. Expectation-maximisation estimates from the votes
alone how far each labeler can be trusted, and labels every combination of
votes. A naive Bayes classifier of spans is then trained on these labels. Spans
of the four well-defined kinds that pass their checks are always reported; the
classifier decides on the others. Everything runs as DataFrame functions. Only
counts per combination of votes or features reach the session, and there are
as many at any size of the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantscope.llm.frames import keep, part_by_keys, read_table

# Java patterns. Possessive repeats and the look-behinds only save work on long texts.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Señor Señora"
FIRST_NAMES = (
    "Anna Antonio Carlos Carmen Charles Claire David Elena Elizabeth Emma Eva Franz Hans Heinrich "
    "Isabelle James Jean Jennifer John José Juan Julia Karl Klaus Laura Linda Louis Lucía Luis Marie "
    "María Martin Mary Michael Michel Miguel Patricia Paul Pedro Peter Pierre Robert Sarah Sofia "
    "Sophie Stefan Susan Thomas William Wolfgang"
)
CAPITALISED = r"\p{Lu}\p{Ll}+"
OTHER_PATTERNS = {
    "number": r"(?<![\p{L}0-9.+(-])\(?[0-9][0-9 ().-]{5,17}[0-9](?![\p{L}0-9])",
    "person": rf"\b(?:(?:{TITLES.replace(' ', '|')})\.? {CAPITALISED}|(?:{FIRST_NAMES.replace(' ', '|')}))"
              rf" {CAPITALISED}\b|\b(?:{TITLES.replace(' ', '|')})\.? {CAPITALISED}\b",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
CUES = (
    r"(?i)(?:phone|tel|telefon|teléfono|téléphone|call|fax|mobile|mail|contact|kontakt|card|account|"
    r"konto|compte|cuenta|name|nom|nombre|born|signed|dear|address)\P{L}*$"
)
OTHER_CUES = r"(?i)(?:order|invoice|version|page|total|isbn|issn|figure|section|table|line|build|part)\P{L}*$"
DOMAINS = r"(?i)\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|at|ch|mx|ar|br|pt|it)$"
CONTEXT = 24
LABELERS = ("shape", "gazetteer", "context")
ROUNDS = 50


def _proposed(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern, each with the length and the end of the text before it."""
    # Split gives one piece more than there are matches; it pairs with a null match.
    pairs = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
        lambda m, before: F.struct(m.alias("said"), F.char_length(before).cast("long").alias("gap"),
                                   F.right(before, F.lit(CONTEXT)).alias("before")))
    found = F.transform(F.filter(pairs, lambda p: p["said"].isNotNull()), lambda p, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("nth"), p["said"], p["gap"], p["before"]))
    return found


def propose(docs: DataFrame) -> DataFrame:
    """doc_id, row_key and every proposed span of each row; the key names id and text."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.md5(
        F.concat_ws(":", "doc_id", text).cast("binary")).alias("row_key"), text.rlike("[0-9]").alias("digits"))
    none = F.array().cast("array<struct<kind:string,nth:int,said:string,gap:long,before:string>>")
    may = {"email": F.col("text").contains("@"), "phone": F.col("text").contains("+"), "person": F.lit(True)}
    found = [
        F.when(may.get(kind, F.col("digits")), _proposed(F.col("text"), kind, pattern)).otherwise(none)
        for kind, pattern in (BASE_PATTERNS | OTHER_PATTERNS).items()
    ]
    return rows.select("doc_id", "row_key", F.concat(*found).alias("proposed"))


def _located(proposed: DataFrame) -> DataFrame:
    """One row per span with its start, its votes and its features."""
    rows = proposed.where(F.size("proposed") > 0).dropDuplicates(["row_key"])
    rows = rows.select("row_key", F.explode("proposed").alias("p")).select("row_key", "p.*")
    so_far = Window.partitionBy("row_key", "kind").orderBy("nth")
    size = F.char_length("said").cast("long")
    end = F.sum(F.col("gap") + size).over(so_far)
    rows = rows.withColumn("end", end).withColumn("start", F.col("end") - size)
    kind, said = F.col("kind"), F.col("said")
    digits = F.char_length(F.regexp_replace("said", "[^0-9]", ""))
    plain = F.regexp_replace("said", "[ -]", "")
    base = (
        F.when(kind == "email", True)
        .when(kind == "ip", said.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        .when(kind == "card", digits.between(16, 19) & F.call_function("luhn_check", plain))
        .when(kind == "phone", digits.between(8, 15))
        .otherwise(False)
    )
    grouped = said.rlike(r"^\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,4}){2,4}$")
    shape = F.when(kind == "number", grouped).when(kind == "person", said.rlike(" .* ")).otherwise(F.col("base"))
    gazetteer = F.when(kind == "email", said.rlike(DOMAINS)).when(
        kind == "person", said.rlike(rf"\b(?:{FIRST_NAMES.replace(' ', '|')})\b"))
    context = F.when(F.col("before").rlike(CUES), True).when(F.col("before").rlike(OTHER_CUES), False)
    rows = rows.withColumn("base", base).withColumns(
        {"shape": shape, "gazetteer": gazetteer, "context": context})
    marks = F.when(said.rlike(r"[().-]"), "marked").when(said.contains(" "), "spaced").otherwise("plain")
    votes = [F.concat(F.lit(f"{v}="), F.coalesce(F.col(v).cast("string"), F.lit("none"))) for v in LABELERS]
    features = F.array(
        F.concat(F.lit("kind="), kind), F.concat(F.lit("marks="), marks),
        F.concat(F.lit("digits="), F.least(digits, F.lit(20)).cast("string")), *votes)
    return rows.select("row_key", "kind", "start", "end", "base", *LABELERS, features.alias("features"))


def estimate_reliability(votes: dict[tuple, int]) -> dict[tuple, float]:
    """Probability of being personal for each combination (kind, vote, vote, ...).

    `votes` counts the spans per combination; a vote is True, False or None for
    an abstention. Each labeler has a hit rate and a false alarm rate, each kind
    its own share of personal spans; all are estimated together.
    """
    labelers = range(len(next(iter(votes), ("",))) - 1)
    hit, alarm = [0.8 for _ in labelers], [0.2 for _ in labelers]
    share = {combination[0]: 0.5 for combination in votes}
    belief: dict[tuple, float] = {}
    for _ in range(ROUNDS):
        for combination in votes:
            yes, no = share[combination[0]], 1 - share[combination[0]]
            for j, vote in enumerate(combination[1:]):
                if vote is not None:
                    yes *= hit[j] if vote else 1 - hit[j]
                    no *= alarm[j] if vote else 1 - alarm[j]
            belief[combination] = yes / (yes + no)
        for j in labelers:
            cast = [(c, n) for c, n in votes.items() if c[j + 1] is not None]
            for rates, weight in ((hit, belief.get), (alarm, lambda c: 1 - belief[c])):
                # Smoothed towards the first guess, so that no rate reaches 0 or 1.
                first = 0.8 if rates is hit else 0.2
                total = sum(n * weight(c) for c, n in cast)
                rates[j] = (sum(n * weight(c) for c, n in cast if c[j + 1]) + 5 * first) / (total + 5)
        for kind in share:
            own = [(c, n) for c, n in votes.items() if c[0] == kind]
            share[kind] = (sum(n * belief[c] for c, n in own) + 1) / (sum(n for _, n in own) + 2)
    return belief


def train_classifier(rows: list[tuple[tuple[str, ...], float, int]]) -> tuple[float, dict[str, float]]:
    """Naive Bayes log-odds from (features, sum of probabilities, spans): a base value and one per feature."""
    personal, other = sum(p for _, p, _ in rows) + 1, sum(n - p for _, p, n in rows) + 1
    sums: dict[str, list[float]] = {}
    for features, p, n in rows:
        for feature in features:
            held = sums.setdefault(feature, [0.0, 0.0])
            held[0] += p
            held[1] += n - p
    weights = {f: math.log((a + 1) / (personal + 1)) - math.log((b + 1) / (other + 1)) for f, (a, b) in sums.items()}
    return math.log(personal / other), weights


def _table(values: dict) -> Column:
    return F.create_map(*[F.lit(x) for item in values.items() for x in item])


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row of `docs` (doc_id, text): doc_id, row_key, spans.

    `spans` holds (kind, start, end, base), in the order of the kinds and then
    by start. Positions count code points and `end` is exclusive. `base` spans
    are e-mail addresses, IP addresses, card numbers with a valid check digit
    and phone numbers with a country code. Other spans are those the classifier
    finds more likely personal than not, unless they overlap a base span. Null
    texts count as empty; equal rows get equal spans.
    """
    proposed = keep(spark, propose(docs), "proposed")
    located = keep(spark, _located(proposed), "located")
    combination = F.concat_ws(",", "kind", *[F.coalesce(F.col(v).cast("string"), F.lit("none")) for v in LABELERS])
    read = {"true": True, "false": False}
    counted = located.groupBy(combination.alias("votes")).count().collect()
    votes = {r["votes"]: tuple(read.get(v, None if v == "none" else v) for v in r["votes"].split(",")) for r in counted}
    belief = estimate_reliability({votes[r["votes"]]: r["count"] for r in counted})
    kinds = list(BASE_PATTERNS | OTHER_PATTERNS)
    found = located.where("base").select("row_key", "kind", "start", "end", "base")
    if votes:
        labels = _table({text: belief[key] for text, key in votes.items()})
        examples = located.groupBy("features").agg(F.sum(labels[combination]).alias("p"), F.count("*").alias("n"))
        bias, weights = train_classifier([(tuple(r.features), r.p, r.n) for r in examples.collect()])
        odds = F.aggregate("features", F.lit(bias), lambda a, f: a + _table(weights)[f])
        before = Window.partitionBy("row_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
        after = Window.partitionBy("row_key").orderBy("start", "end").rowsBetween(0, Window.unboundedFollowing)
        overlaps = F.coalesce(F.max(F.when(F.col("base"), F.col("end"))).over(before) > F.col("start"), F.lit(False)) | (
            F.coalesce(F.min(F.when(F.col("base"), F.col("start"))).over(after) < F.col("end"), F.lit(False)))
        judged = located.where(F.col("base") | (F.col("kind").isin(*OTHER_PATTERNS) & (odds > 0)))
        found = judged.withColumn("overlaps", overlaps).where("base or not overlaps")
    span = F.struct(F.array_position(F.array(*map(F.lit, kinds)), F.col("kind")).alias("order"), "start", "end", "kind", "base")
    spans = found.groupBy("row_key").agg(F.array_sort(F.collect_list(span)).alias("found")).select(
        "row_key", F.transform("found", lambda s: F.struct(s["kind"], s["start"], s["end"], s["base"])).alias("spans"))
    none = F.array().cast("array<struct<kind:string,start:long,end:long,base:boolean>>")
    return proposed.select("doc_id", "row_key").join(spans, "row_key", "left").select(
        "doc_id", "row_key", F.coalesce(
            F.col("spans").cast("array<struct<kind:string,start:long,end:long,base:boolean>>"), none).alias("spans"))


def redact(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """`docs` with every span of personal data in `text` replaced by its kind, as in `<email>`.

    All rows and columns stay. Spans that overlap are replaced together, under
    the kind of the first.
    """
    found = find_personal_data(spark, docs).where(F.size("spans") > 0).dropDuplicates(["row_key"])
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    found = keep(spark, found.select(F.col("row_key").alias("found_key"), by_start.alias("found_spans")), "spans")
    key = F.md5(F.concat_ws(":", "doc_id", F.coalesce("text", F.lit(""))).cast("binary"))
    state = "struct<text:string,at:long>"
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at")).cast(state)
    piece = lambda a, b: F.col("text").substr((a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int"))
    clean = F.aggregate("found_spans", start, lambda a, s: F.when(s["start"] < a["at"], F.struct(
        a["text"].alias("text"), F.greatest(a["at"], s["end"]).alias("at"))).otherwise(F.struct(
            F.concat(a["text"], piece(a["at"], s["start"]), F.lit("<"), s["kind"], F.lit(">")).alias("text"),
            s["end"].alias("at"))),
        lambda a: F.concat(a["text"], piece(a["at"], F.char_length("text").cast("long"))))
    text = F.when(F.col("found_spans").isNull(), F.col("text")).otherwise(clean)
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), key.alias("found_key"), "text")
    # Texts without personal data stay where they are.
    listed, others = part_by_keys(rows, "found_key", found)
    return others.select("row.*").union(listed.join(found, "found_key", "left").select(
        *[text.alias("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]))


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, with counts and a digest of the four basic kinds."""
    found = find_personal_data(spark, read_table(spark, root, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_PATTERNS],
        F.sha2(joined(F.filter("spans", lambda s: s["base"])).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
