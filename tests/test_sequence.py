"""The ordered scan against a brute-force pandas answer.

Inputs are random, always hold one hot group spread over many range
partitions, repeat order values (ties broken by a unique id), and include a
null group key and null summed values.
"""

from contextlib import contextmanager

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grantscope.operators.ids import dense_rank_in_order
from grantscope.operators.sequence import dense_rank_table, grouped_scan

SCHEMA = "g long, o int, id long, v long, tag string"


@contextmanager
def many_partitions(spark, n):
    """Keep n range partitions: adaptive execution would merge tiny ones into
    one, and the carry between partitions would go untested."""
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    saved = {k: spark.conf.get(k) for k in keys}
    spark.conf.set(keys[0], str(n))
    spark.conf.set(keys[1], "false")
    try:
        yield
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 4)),
        st.integers(0, 5),
        st.one_of(st.none(), st.integers(-3, 9)),
    ),
    min_size=0,
    max_size=40,
)


def build_rows(extra, hot):
    rows = [(0, i % 7, i, i % 5 - 1, f"h{i}") for i in range(hot)]
    start = len(rows)
    rows += [(g, o, start + k, v, f"x{k}") for k, (g, o, v) in enumerate(extra)]
    return rows


def brute_force(rows):
    pdf = pd.DataFrame(rows, columns=["g", "o", "id", "v", "tag"]).astype({"g": "object"})
    out = {}
    key = pdf["g"].map(lambda x: ("null",) if x is None or pd.isna(x) else ("v", int(x)))
    for _, part in pdf.groupby(key, sort=False):
        part = part.sort_values(["o", "id"])
        total, prev = 0, None
        for r in part.itertuples():
            total += 0 if pd.isna(r.v) else int(r.v)
            out[int(r.id)] = (total, prev)
            prev = r.tag
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(extra=rows_strategy, hot=st.integers(0, 60))
def test_running_sum_and_previous_row(spark, extra, hot):
    rows = build_rows(extra, hot)
    df = spark.createDataFrame(rows, SCHEMA)
    with many_partitions(spark, 13):
        got = grouped_scan(df, ["g"], [("o", True), ("id", True)], sum_col="v", sum_out="run", lag_cols=["tag"])
        result = {r["id"]: (r["run"], r["prev_tag"]) for r in got.collect()}
    assert result == brute_force(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(st.integers(1, 3), st.integers(0, 6)), max_size=50), hot=st.integers(0, 40))
def test_dense_rank_and_pair_counts(spark, values, hot):
    rows = [(0, i % 4) for i in range(hot)] + values
    df = spark.createDataFrame(rows, "g long, x int")
    with many_partitions(spark, 11):
        got = dense_rank_table(df, ["g"], "x", "rank", count_out="n").collect()
    pdf = pd.DataFrame(rows, columns=["g", "x"])
    expected = {}
    for g, part in pdf.groupby("g"):
        ranks = part["x"].rank(method="dense", ascending=False).astype(int)
        for x, rank in zip(part["x"], ranks):
            expected[(g, x)] = (rank, int((part["x"] == x).sum()))
    assert {(r["g"], r["x"]): (r["rank"], r["n"]) for r in got} == expected


def test_hot_group_really_spans_partitions(spark):
    df = spark.createDataFrame(build_rows([], 60), SCHEMA)
    with many_partitions(spark, 13):
        ranged = df.repartitionByRange("g", "o", "id")
        assert ranged.select(F.spark_partition_id()).distinct().count() > 5


def test_new_ids_are_dense_in_order(spark):
    df = spark.createDataFrame([(k * 7 % 101,) for k in range(101)], "key long")
    with many_partitions(spark, 9):
        got = dense_rank_in_order(df, ["key"], "n").collect()
    assert sorted((r["key"], r["n"]) for r in got) == [(k, k + 1) for k in range(101)]
