"""Snapshot comparison, pseudonymised copies and overlapping stipends.

All people, contracts and changes here are made up for the tests.
"""

import os
from collections import Counter
from decimal import Decimal as M

import pytest
from pyspark.sql import functions as F

from grantscope.plans import comparison, pseudonyms, snapshot
from grantscope.schema import ENTITY_TABLES
from grantscope.sources.tables import load_tables, table_path
from tests.fixture_tables import D, edge_rows, edge_tables


def exported(t, out):
    snapshot.snapshot_export(t, as_of="2025-07-01", out=out, warehouse=out + "/none")
    return os.path.join(out, "snapshot=2025-07-01")


def test_snapshots_differ_by_key_and_column(spark, scratch):
    rows = edge_rows()
    long = "x" * 200
    first = edge_tables(spark, report=[*rows["report"], (4, 1, D("2024-01-01"), long), (4, 1, D("2024-01-01"), long)])
    second = edge_tables(
        spark,
        project=[(1, "alpha", D("2022-01-10"), D("2025-01-11")), *reversed(rows["project"][1:])],
        scholarship=rows["scholarship"][1:],
        funder=[*rows["funder"], (9, "00000000000009", "F9", "Misto", None)],
        researcher=[r[:4] + ("",) + r[5:] if r[0] == 2 else r for r in rows["researcher"]],  # null to empty
        report=[*rows["report"], (4, 1, D("2024-01-01"), long), (4, 1, D("2024-01-01"), long + " ")],
        # An equal row stored once more.
        funding=[*rows["funding"], (1, 1, M("10000.00"))],
    )
    paths = exported(first, scratch + "/a"), exported(second, scratch + "/b")
    expected = {
        ("project", "1", "changed", "title,end_date", 1, 1),
        ("scholarship", "1", "removed", None, 1, 0),
        ("funder", "9", "added", None, 0, 1),
        ("researcher", "2", "changed", "phone", 1, 1),
        ("report", "4,1", "changed", "body", 1, 1),
        ("funding", "1,1", "added", None, 0, 1),
    }
    assert Counter(map(tuple, comparison.compare_snapshots(spark, *paths).collect())) == Counter(expected)
    turned = {"removed": "added", "added": "removed", "changed": "changed"}
    assert set(map(tuple, comparison.compare_snapshots(spark, *paths[::-1]).collect())) == {
        (t, k, turned[c], names, b, a) for t, k, c, names, a, b in expected
    }
    assert comparison.compare_snapshots(spark, paths[0], paths[0]).count() == 0


def test_left_over_values_are_compared_as_multisets(spark):
    day = D("2024-01-01")
    first = edge_tables(spark, report=[(1, 1, day, "a"), (1, 1, D("2024-01-02"), "b"), (2, 1, day, "a"), (2, 1, day, "b")])
    second = edge_tables(spark, report=[(1, 1, day, "b"), (1, 1, D("2024-01-02"), "a"), (2, 1, day, "c")])
    found = comparison.table_differences(first.report, second.report, "report").collect()
    # The texts of report 1 changed places: every column still holds the same values.
    assert {r.row_key: (r.changed_columns, r.rows_first, r.rows_second) for r in found} == {
        "1,1": ("", 2, 2), "2,1": ("project_id,seq,submitted_on,body", 2, 1)}


def test_faulty_snapshot_is_not_compared(spark, scratch):
    good = exported(edge_tables(spark), scratch + "/good")
    bad = os.path.join(scratch, "bad")
    for name in ("_manifest", *ENTITY_TABLES[1:]):
        table = spark.read.parquet(os.path.join(good, name))
        (table.where("amount > 500") if name == "funding" else table).write.parquet(os.path.join(bad, name))
    with pytest.raises(ValueError, match="project, funding"):
        comparison.compare_snapshots(spark, good, bad)


def test_copy_keeps_joins_and_hides_people(spark, data_dir, scratch):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    rows = pseudonyms.pseudonymised_copy(t, secret="made up", out=scratch + "/one").collect()
    held = t.contract.groupBy("researcher_id").count().withColumnRenamed("researcher_id", "id")
    truth = t.researcher.join(held, F.col("researcher_id") == F.col("id"), "left").fillna(0, ["count"]).collect()
    assert Counter((r.degree, r.contracts) for r in rows) == Counter((r.degree, r["count"]) for r in truth)
    copy = load_tables(spark, scratch + "/one")
    for table, columns in pseudonyms.IDENTIFIERS.items():
        for column in columns:
            before = [r[0] for r in t[table].select(column).collect()]
            after = [r[0] for r in copy[table].select(column).collect()]
            assert not (set(before) & set(after)) - {None}
            assert sorted(Counter(before).values()) == sorted(Counter(after).values())
            assert before.count(None) == after.count(None)
    assert {name: copy[name].count() for name in ENTITY_TABLES} == {name: t[name].count() for name in ENTITY_TABLES}
    assert copy.funder.where("contact IS NOT NULL").count() == copy.report.where("body != ''").count() == 0
    for name in ("project", "publication", "funding"):
        assert copy[name].exceptAll(t[name]).count() == 0
    again = pseudonyms.pseudonymised_copy(t, secret="made up", out=scratch + "/two").collect()
    other = pseudonyms.pseudonymised_copy(t, out=scratch + "/three").collect()
    assert Counter(again) == Counter(rows)
    assert not {r.researcher_id for r in other} & {r.researcher_id for r in rows}
    assert os.path.isdir(table_path(scratch + "/one", "researcher"))


def test_number_stand_ins_never_meet(spark):
    numbers = [0, 1, -1, 2**32, 2**63 - 1, -(2**63), *range(2, 3000)]
    ids = spark.createDataFrame([(n,) for n in numbers] + [(None,)], "n long")
    found = [r[0] for r in ids.select(pseudonyms.id_stand_in("k", F.col("n"))).collect()]
    assert len(set(found)) == len(numbers) + 1 and found.count(None) == 1
    assert sum(n < 0 for n in found if n is not None) > 1000  # the whole range is used
