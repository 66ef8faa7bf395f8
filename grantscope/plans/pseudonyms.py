"""Copies of the tables for outside analysts, without personal identifiers."""

from __future__ import annotations

import hashlib
import hmac
import os
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.plans.common import as_tables
from grantscope.schema import ENTITY_TABLES
from grantscope.session import output_root
from grantscope.sources.store import new_version
from grantscope.sources.tables import load_tables, table_path

#: Columns whose values are replaced, alike in every table that has them.
IDENTIFIERS = {
    "researcher": ("researcher_id", "tax_id", "email", "phone", "first_name", "last_name"),
    "contract": ("researcher_id",),
    "scholarship": ("process_no",),
}
ROUNDS = 6


def _keyed_digest(key: str, text: Column) -> Column:
    """SHA-256 of the text under a key, as 64 hex digits."""
    return F.sha2(F.concat(F.lit(key), F.sha2(F.concat(F.lit(key), text).cast("binary"), 256)).cast("binary"), 256)


def text_stand_in(key: str, text: Column) -> Column:
    """32 hex digits that stand for a text; null stays null."""
    return F.substring(_keyed_digest(key, text), 1, 32)


def id_stand_in(key: str, number: Column) -> Column:
    """Another 64-bit number for each 64-bit number, never the same for two.

    A Feistel network: each round mixes a keyed digest of one half into the
    other half, which can be undone with the key, so no two numbers can meet.
    Null stays null.
    """
    half = (1 << 32) - 1
    mix = lambda right, step: F.conv(
        F.substring(_keyed_digest(key, F.concat_ws(" ", step, right)), 1, 8), 16, 10
    ).cast("long")
    mixed = F.aggregate(
        F.array(*[F.lit(step) for step in range(ROUNDS)]),
        F.struct(F.shiftrightunsigned(number, 32).alias("left"), number.bitwiseAND(F.lit(half)).alias("right")),
        lambda at, step: F.struct(
            at["right"].alias("left"), at["left"].bitwiseXOR(mix(at["right"], step)).alias("right")
        ),
        lambda at: F.shiftleft(at["left"], 32).bitwiseOR(at["right"]),
    )
    return F.when(number.isNotNull(), mixed)


def pseudonymised_copy(source, root=None, secret: str | None = None, out: str | None = None) -> DataFrame:
    """Write a copy of all eight tables in which nobody can be recognised.

    Ids, tax ids, e-mails, phones and names of researchers and the process
    numbers of scholarships are replaced by stand-ins made from `secret`: equal
    values of a column get equal stand-ins, in every table, so joins still
    work. The same secret gives the same stand-ins again; without one, a random
    secret is drawn and forgotten. Funders' contacts become null and report
    bodies empty, as they may name people. Everything else is kept. Stand-ins
    of texts have 32 characters, whatever limit the column declares.

    The secret is not written, but keys made from it stand in Spark's plans:
    keep event logs of the run as safe as the secret. Researchers are stored
    in the order of their stand-ins, so that their place tells nothing.

    The copy goes to `<out>/<table>.parquet`. Returns its researcher table with
    `contracts`, the number of contracts of each researcher in the copy.
    """
    t = as_tables(source, root)
    out = out or os.path.join(output_root(t.spark, "pseudonymised_copy"), new_version())
    secret = secrets.token_hex(32) if secret is None else secret
    for name in ENTITY_TABLES:
        copy = t[name]
        for column in IDENTIFIERS.get(name, ()):
            key = hmac.new(secret.encode(), column.encode(), hashlib.sha256).hexdigest()
            replace = id_stand_in if column == "researcher_id" else text_stand_in
            copy = copy.withColumn(column, replace(key, F.col(column)))
        if name == "funder":
            copy = copy.withColumn("contact", F.lit(None).cast("string"))
        elif name == "report":
            copy = copy.withColumn("body", F.lit(""))
        elif name == "researcher":
            copy = copy.repartition("researcher_id").sortWithinPartitions("researcher_id")
        copy.write.mode("errorifexists").parquet(table_path(out, name))
    written = load_tables(t.spark, out)
    contracts = written.contract.groupBy("researcher_id").agg(F.count(F.lit(1)).alias("contracts"))
    return written.researcher.join(contracts, "researcher_id", "left").fillna(0, ["contracts"])
