"""Synthetic load of the eight entity tables at any scale.

Counts at scale 1: 1,000 projects, 50 funders, 5,000 researchers, 3,000
scholarships, 6,000 contracts (half paid), 1,500 funding rows, 2,000
publications and 2,000 reports. Every value is a function of (seed, table,
row number) through a hash, so the output does not depend on partitioning
and a rerun with the same seed is identical. Pairs that must be distinct
(funder-project funding, project-report numbers) are drawn by mapping row
numbers to shuffled pairs one to one, so no cross product is ever built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.schema import ENTITY_TABLES, SCHEMAS
from grantscope.session import output_root
from grantscope.sources.store import DatasetStore, new_version

# Rows per table at scale 1.
BASE_ROWS = {
    "project": 1000,
    "funder": 50,
    "researcher": 5000,
    "scholarship": 3000,
    "contract": 6000,
    "funding": 1500,
    "publication": 2000,
    "report": 2000,
}

# Degree, and scholarship category with its monthly amount, both chosen by row number modulo 3.
DEGREES = ("Graduando", "Mestre", "Doutor")
CATEGORIES = (("IC", "700.00"), ("Mestrado", "2100.00"), ("Doutorado", "3100.00"))


def _uniform(seed: int, salt: str, i: Column) -> Column:
    """A value in [0, 1) from (seed, salt, row number), independent of partitioning."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), i), F.lit(1 << 30)) / F.lit(float(1 << 30))


def _pick(seed: int, salt: str, i: Column, n: int) -> Column:
    """A whole number in [0, n)."""
    return F.floor(_uniform(seed, salt, i) * n).cast("long")


def shuffled_pairs(i: Column, left: int, right: int, seed: int, salt: str) -> tuple[Column, Column]:
    """Row number i in [0, left * right) as a pair (l, r) with l < left and r < right.

    Distinct numbers give distinct pairs: the number is split into its two
    parts, and each part in turn is shifted by a hash of the other, which can
    always be undone. No value exceeds twice `left` or `right`, so nothing
    overflows however many pairs there are.
    """
    l, r = F.pmod(i, F.lit(left)), F.call_function("div", i, F.lit(left))
    for turn in range(4):
        r = F.pmod(r + F.pmod(F.xxhash64(F.lit(seed), F.lit(f"{salt}r{turn}"), l), F.lit(right)), F.lit(right))
        l = F.pmod(l + F.pmod(F.xxhash64(F.lit(seed), F.lit(f"{salt}l{turn}"), r), F.lit(left)), F.lit(left))
    return l, r


def _width(base: int, count: int) -> int:
    """Padded width: the model's width, widened when ids need more digits."""
    return max(base, len(str(count)))


def generate_tables(spark: SparkSession, scale: float = 1.0, seed: int = 42, as_of=None) -> dict[str, DataFrame]:
    """The eight entity tables as lazy DataFrames."""
    day = F.lit(as_of or dt.datetime.now(dt.timezone.utc).date())
    n = {k: max(1, int(round(v * scale))) for k, v in BASE_ROWS.items()}
    i = F.col("id")

    def rows(count):
        return spark.range(1, count + 1)

    project = rows(n["project"]).select(
        i.alias("project_id"),
        F.concat(F.lit("Projeto de Pesquisa "), i.cast("string")).alias("title"),
        F.date_sub(day, (F.lit(365) + _pick(seed, "p_start", i, 1000)).cast("int")).alias("start_date"),
        F.date_add(day, _pick(seed, "p_end", i, 365).cast("int")).alias("end_date"),
    )
    funder = rows(n["funder"]).select(
        i.alias("funder_id"),
        F.lpad(i.cast("string"), _width(14, n["funder"]), "0").alias("tax_id"),
        F.concat(F.lit("Financiador "), i.cast("string")).alias("name"),
        F.when(_uniform(seed, "f_type", i) < 0.5, F.lit("Público")).otherwise(F.lit("Privado")).alias("funder_type"),
        F.concat(F.lit("(61) 9"), F.lpad(_pick(seed, "f_phone", i, 10**8).cast("string"), 8, "0")).alias("contact"),
    )
    researcher = rows(n["researcher"]).select(
        i.alias("researcher_id"),
        F.lpad(i.cast("string"), _width(11, n["researcher"]), "0").alias("tax_id"),
        F.element_at(F.array(*[F.lit(d) for d in DEGREES]), (F.pmod(i, F.lit(3)) + 1).cast("int")).alias("degree"),
        F.concat(F.lit("pesquisador"), i.cast("string"), F.lit("@exemplo.org")).alias("email"),
        F.concat(F.lit("(11) 9"), F.lpad(_pick(seed, "r_phone", i, 10**8).cast("string"), 8, "0")).alias("phone"),
        F.concat(F.lit("Nome"), i.cast("string")).alias("first_name"),
        F.concat(F.lit("Sobrenome"), i.cast("string")).alias("last_name"),
    )
    k = (F.pmod(i, F.lit(3)) + 1).cast("int")
    # The project of scholarship number i, also when a contract holding it asks.
    owner = _pick(seed, "s_project", i, n["project"]) + 1
    scholarship = rows(n["scholarship"]).select(
        i.alias("scholarship_id"),
        owner.alias("project_id"),
        F.element_at(F.array(*[F.lit(a).cast("decimal(10,2)") for _, a in CATEGORIES]), k).alias("amount"),
        F.element_at(F.array(*[F.lit(c) for c, _ in CATEGORIES]), k).alias("category"),
        F.concat(F.lit("PROC-"), F.lpad(i.cast("string"), _width(8, n["scholarship"]), "0")).alias("process_no"),
    )
    paid_rows = min(n["contract"] // 2, n["scholarship"])
    contract = rows(n["contract"]).select(
        i.alias("contract_id"),
        (_pick(seed, "c_researcher", i, n["researcher"]) + 1).alias("researcher_id"),
        F.when(i <= paid_rows, i).alias("scholarship_id"),
        F.when(i <= paid_rows, owner).otherwise(_pick(seed, "c_project", i, n["project"]) + 1).alias("project_id"),
        F.date_sub(day, (F.lit(180) + _pick(seed, "c_signed", i, 500)).cast("int")).alias("signed_on"),
        F.date_add(day, _pick(seed, "c_expires", i, 500).cast("int")).alias("expires_on"),
        F.when(i <= paid_rows, F.lit("Bolsista")).otherwise(F.lit("Voluntário")).alias("link_type"),
    )
    pairs = n["funder"] * n["project"]
    funding_rows = min(n["funding"], pairs)
    paying, paid = shuffled_pairs(i - 1, n["funder"], n["project"], seed, "funding")
    funding = rows(funding_rows).select(
        (paying + 1).alias("funder_id"),
        (paid + 1).alias("project_id"),
        (F.lit(10000) + _pick(seed, "fu_amount", i, 49_000_001) / 100).cast("decimal(10,2)").alias("amount"),
    )
    publication = rows(n["publication"]).select(
        i.alias("publication_id"),
        (_pick(seed, "pb_project", i, n["project"]) + 1).alias("project_id"),
        F.concat(F.lit("10.5555/pesquisa."), i.cast("string")).alias("doi"),
        F.concat(F.lit("Publicação "), i.cast("string")).alias("title"),
        F.date_sub(day, _pick(seed, "pb_date", i, 700).cast("int")).alias("published_on"),
    )
    slots = n["project"] * 3
    report_rows = min(n["report"], slots)
    number, reporting = shuffled_pairs(i - 1, 3, n["project"], seed, "report")
    report = rows(report_rows).select(
        (reporting + 1).alias("project_id"),
        (number + 1).alias("seq"),
        F.date_sub(day, _pick(seed, "r_date", i, 300).cast("int")).alias("submitted_on"),
        F.concat(F.lit("Relatório de atividades número "), i.cast("string")).alias("body"),
    )
    frames = {
        "project": project,
        "funder": funder,
        "researcher": researcher,
        "scholarship": scholarship,
        "contract": contract,
        "publication": publication,
        "report": report,
        "funding": funding,
    }
    return {name: frames[name].select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields]) for name in ENTITY_TABLES}


def generate_research_load(
    spark: SparkSession, scale: float = 1.0, seed: int = 42, as_of=None, out: str | None = None
) -> DataFrame:
    """Generate and write the eight tables as one version under `out`;
    returns (table_name, rows) as written."""
    store = DatasetStore(spark, out or output_root(spark, "generate_research_load"))
    version = new_version()
    counts = {}
    for name, df in generate_tables(spark, scale, seed, as_of).items():
        path = store.write(df, version, name)
        counts[name] = spark.read.parquet(path).count()
    store.commit(version, counts, note=f"generated:scale={scale}:seed={seed}")
    return spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")


def generate_like(spark: SparkSession, root: str, seed: int = 42, out: str | None = None) -> DataFrame:
    """Generate a load sized and dated like an existing dataset: the scale is
    its project count over 1,000 and the reference date its latest signing."""
    from grantscope.sources.tables import load_tables

    t = load_tables(spark, root)
    projects = t.project.count()
    latest = t.contract.agg(F.max("signed_on")).first()[0]
    scale = max(projects, 1) / BASE_ROWS["project"]
    return generate_research_load(spark, scale=scale, seed=seed, as_of=latest, out=out)
