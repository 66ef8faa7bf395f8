"""Layout laws, snapshot verification, streaming and generation."""

import datetime as dt
import glob
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from grantscope.plans import generate, integrity, layout, researchers, snapshot
from grantscope.schema import ENTITY_TABLES, SCHEMAS
from grantscope.sources.tables import load_tables
from grantscope.streaming import contract_rule
from tests.fixture_tables import edge_tables


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.001"))


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def parquet_files(path):
    return sorted(glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True))


def test_bucketed_rows_share_a_bucket(spark, small, scratch):
    out = {r.dataset: r.rows for r in layout.layout_bucketed(small, n=4, out=scratch).collect()}
    assert out["contract_by_researcher"] == small.contract.count()
    buckets = defaultdict(set)
    for f in parquet_files(os.path.join(scratch, "contract_by_researcher")):
        bucket = int(re.search(r"_(\d{5})(?:\.c\d+)?\.", os.path.basename(f)).group(1))
        for key in pq.read_table(f, columns=["researcher_id"]).column(0).to_pylist():
            buckets[key].add(bucket)
    assert buckets and all(len(b) == 1 for b in buckets.values())
    back = spark.read.parquet(os.path.join(scratch, "contract_by_researcher"))
    assert same_rows(back.select(*small.contract.columns), small.contract)


def test_composite_sorted_files_hold_disjoint_sorted_ranges(spark, small, scratch):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    # Many small files, so the hub project really spans several of them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        layout.layout_composite_sorted(small, out=scratch)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    ranges, files_of, total = [], defaultdict(set), 0
    for f in parquet_files(os.path.join(scratch, "funding_by_project_amount")):
        rows = pq.read_table(f, columns=["project_id", "amount", "funder_id"]).to_pylist()
        keys = [(r["project_id"], r["amount"], r["funder_id"]) for r in rows]
        assert keys == sorted(keys)
        total += len(keys)
        if keys:
            ranges.append((keys[0], keys[-1]))
        for r in rows:
            files_of[r["project_id"]].add(f)
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    assert total == small.funding.count()
    assert all(len(v) == 1 for v in files_of.values())


def test_date_clustered_file_ranges_do_not_overlap(spark, small, scratch):
    layout.layout_date_clustered(small, out=scratch)
    ranges = []
    for f in parquet_files(os.path.join(scratch, "contract_by_expiry")):
        days = pq.read_table(f, columns=["expires_on"]).column(0).to_pylist()
        assert days == sorted(days)
        if days:
            ranges.append((days[0], days[-1]))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_hot_subsets_and_normalized_partitions_keep_every_row(spark, small, scratch):
    layout.layout_hot_subset(small, out=scratch + "/hot")
    back = spark.read.parquet(scratch + "/hot/funding").drop("in_subset")
    assert same_rows(back.select(*small.funding.columns), small.funding)
    layout.layout_normalized_partition(small, out=scratch + "/norm")
    back = spark.read.parquet(scratch + "/norm/funder").select(*small.funder.columns)
    assert same_rows(back, small.funder)


def test_filters_on_split_layouts_prune_folders(spark, small, scratch):
    import contextlib
    import io

    layout.layout_hot_subset(small, out=scratch + "/hot")
    layout.layout_normalized_partition(small, out=scratch + "/norm")
    cases = [
        (spark.read.parquet(scratch + "/hot/contract").filter("in_subset = 'true'"), "in_subset"),
        (
            spark.read.parquet(scratch + "/norm/scholarship").filter("category_normalized = 'doutorado'"),
            "category_normalized",
        ),
    ]
    for df, column in cases:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain("formatted")
        filters = re.search(r"PartitionFilters: \[(.*)\]", out.getvalue())
        assert filters and column in filters.group(1)
    stipends = cases[0][0]
    assert stipends.count() == small.contract.filter("link_type = 'Bolsista'").count()


def test_snapshot_round_trip_and_tamper(spark, small, scratch):
    manifest = snapshot.snapshot_export(small, as_of="2025-07-01", out=scratch).collect()
    assert {r.table_name for r in manifest} == set(ENTITY_TABLES)
    path = os.path.join(scratch, "snapshot=2025-07-01")
    restored = snapshot.snapshot_restore(spark, path, tables=small, warehouse=scratch + "/wh").collect()
    assert all(r.verified and r.restored for r in restored)
    # Replace one table's copy with one row fewer: that table fails and nothing is restored.
    tampered = os.path.join(scratch, "tampered", "snapshot=2025-07-01")
    for name in ENTITY_TABLES:
        df = spark.read.parquet(os.path.join(path, name))
        if name == "report":
            df = df.limit(df.count() - 1)
        df.write.parquet(os.path.join(tampered, name))
    spark.read.parquet(os.path.join(path, "_manifest")).write.parquet(os.path.join(tampered, "_manifest"))
    checks = {r.table_name: (r.verified, r.restored) for r in snapshot.snapshot_restore(spark, tampered).collect()}
    assert checks["report"] == (False, False)
    assert checks["project"] == (True, False)


def test_checksum_ignores_order_and_sees_changes(spark, small):
    a = snapshot.table_checksum(small.funding).collect()[0]
    b = snapshot.table_checksum(small.funding.orderBy(F.col("amount").desc()).repartition(3)).collect()[0]
    changed = small.funding.withColumn("amount", F.when(F.col("funder_id") == F.lit(small.funding.first().funder_id), F.col("amount") + 1).otherwise(F.col("amount")))
    c = snapshot.table_checksum(changed).collect()[0]
    assert a == b and a.checksum != c.checksum


def test_stream_equals_batch_and_resumes(spark, small, scratch):
    expected = sorted(map(tuple, contract_rule.flag_changes(small.contract_change, small.scholarship).collect()))
    first = contract_rule.stream_contract_rule(small, out=scratch)
    assert sorted(map(tuple, first.collect())) == expected
    # Restarting on the same folders finds nothing new and repeats nothing.
    again = contract_rule.stream_contract_rule(small, out=scratch)
    assert sorted(map(tuple, again.collect())) == expected


def test_generated_load_is_clean_and_deterministic(spark):
    tables = generate.generate_tables(spark, scale=0.2, seed=7, as_of="2024-06-01")
    counts = {k: v.count() for k, v in tables.items()}
    assert counts == {
        "project": 200, "funder": 10, "researcher": 1000, "scholarship": 600,
        "contract": 1200, "publication": 400, "report": 400, "funding": 300,
    }
    from grantscope.sources.tables import Tables

    t = Tables(spark, None, tables)
    assert integrity.integrity_violations(t).count() == 0
    again = generate.generate_tables(spark, scale=0.2, seed=7, as_of="2024-06-01")
    assert same_rows(again["contract"], tables["contract"].repartition(5))
    # Other shuffle partitioning, same tables: values depend on (seed, table, row) only.
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        other = {k: v.collect() for k, v in generate.generate_tables(spark, scale=0.2, seed=7, as_of="2024-06-01").items()}
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    for name, df in tables.items():
        assert sorted(map(tuple, other[name]), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    assert tables["contract"].filter(F.col("scholarship_id").isNotNull()).count() == 600
    for name, df in tables.items():
        assert df.schema.fieldNames() == SCHEMAS[name].fieldNames()


def test_stream_flags_a_copy_in_a_later_batch_once(spark, scratch):
    t = edge_tables(spark)
    at = dt.datetime(2024, 6, 1, 9, 0)
    # Made-up changes: scholarship 4 belongs to project 2, so placing it on project 1 is flagged.
    bad = (1, "insert", 10, 1, 1, 4, dt.date(2024, 6, 1), dt.date(2025, 6, 1), "Bolsista", at, at)
    good = (2, "insert", 11, 2, 2, 4, dt.date(2024, 6, 1), dt.date(2025, 6, 1), "Bolsista", at, at)
    later = (3, "update", 12, 3, 1, 4, dt.date(2024, 6, 2), dt.date(2025, 6, 2), "Bolsista", at, at)
    feed = os.path.join(scratch, "feed")
    schema = SCHEMAS["contract_change"]
    spark.createDataFrame([bad, good], schema).coalesce(1).write.mode("append").parquet(feed)
    spark.createDataFrame([bad, later], schema).coalesce(1).write.mode("append").parquet(feed)
    query = contract_rule.start_contract_rule_stream(
        spark, feed, t.scholarship, os.path.join(scratch, "out"), os.path.join(scratch, "cp"), files_per_trigger=1
    )
    query.awaitTermination()
    got = spark.read.parquet(os.path.join(scratch, "out")).collect()
    assert sorted((r.change_id, r.project_id, r.scholarship_project_id) for r in got) == [(1, 1, 2), (3, 1, 2)]


def test_windowed_renewals_skip_files_and_keep_every_row(spark, scratch):
    day = dt.date(2015, 1, 1)
    # Made-up contracts: one of 60 days every 80 days for each of three people, over eight years.
    rows = [
        (person * 1000 + k, person, 1 + k % 3, None, day + dt.timedelta(80 * k + person),
         day + dt.timedelta(80 * k + person + 60), "Voluntário")
        for person in (1, 2, 3) for k in range(36)
    ]
    # Long expired when signed; it stands between two contracts and ends a renewal.
    rows.append((9000, 2, 1, None, dt.date(2018, 6, 1), dt.date(2015, 6, 1), "Voluntário"))
    t = edge_tables(spark, contract=rows)
    saved = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        layout.layout_date_clustered(t, out=scratch)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", saved)
    window = dict(signed_from="2018-01-01", signed_to="2018-12-31")
    got = researchers.quick_renewals_windowed(t, **window, layout=scratch)
    expected = researchers.quick_renewals(t).where("current_start BETWEEN '2018-01-01' AND '2018-12-31'")
    assert got.count() > 8 and sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    every = parquet_files(os.path.join(scratch, "contract_by_expiry"))
    read = [f for f in got.inputFiles() if "contract_by_expiry" in f]
    assert 0 < len(read) < len(every)
    assert researchers.quick_renewals_windowed(t, signed_from="1990-01-01", signed_to="1990-12-31", layout=scratch).count() == 0


def test_windowed_renewals_equal_the_filtered_query(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for first, last in (("2023-01-01", "2023-12-31"), ("2020-03-10", "2020-03-10")):
        got = researchers.quick_renewals_windowed(spark, root, signed_from=first, signed_to=last)
        expected = researchers.quick_renewals(spark, root).where(F.col("current_start").between(first, last))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_tables_bucketed_alike_join_without_a_shuffle(spark, small, scratch):
    layout.layout_bucketed(small, n=4, out=scratch + "/bucketed")
    assert len(parquet_files(scratch + "/bucketed/contract_by_project")) == 4
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("contract_by_project_bucketed").join(spark.table("funding_by_project_bucketed"), "project_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_pair_numbers_stay_distinct_at_a_million_times_the_load(spark):
    left, right = 50_000_000, 1_000_000_000
    # The first and the last rows of a table of 1.5 billion.
    numbers = spark.range(200_000).union(spark.range(1_499_800_000, 1_500_000_000))
    pair = generate.shuffled_pairs(F.col("id"), left, right, 42, "funding")
    pairs = numbers.select(pair[0].alias("l"), pair[1].alias("r"))
    ends = pairs.agg(F.min("l"), F.max("l"), F.min("r"), F.max("r"), F.count_distinct("l", "r")).first()
    assert ends[0] >= 0 and ends[1] < left and ends[2] >= 0 and ends[3] < right and ends[4] == 400_000
    every = spark.range(7 * 11).select(*generate.shuffled_pairs(F.col("id"), 7, 11, 1, "all"))
    assert every.distinct().count() == 77


def test_wider_amounts_in_a_file_are_reported(spark, scratch):
    from decimal import Decimal

    edge = edge_tables(spark)
    for name in ENTITY_TABLES:
        frame = edge[name]
        if name == "funding":
            wide = F.when(F.col("project_id") == 3, F.lit(Decimal("123456789.00"))).otherwise(F.col("amount"))
            frame = frame.withColumn("amount", wide.cast("decimal(14,4)"))
        frame.write.parquet(f"{scratch}/{name}.parquet")
    found = integrity.check_type_bounds(spark, scratch).collect()
    assert [tuple(r)[:4] for r in found] == [("funding", "precision", "amount", "4,3")]
