"""Operators on vectors against plain numpy."""

from collections import defaultdict

import numpy as np

from pyspark.sql import functions as F

from grantscope.llm import negatives, whitening

NAN, INF = float("nan"), float("inf")


def vector_rows(size=24, count=400):
    """Made-up vectors with repeats, ties, and every kind of row that takes no part."""
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((count, size)) * np.linspace(1, 0.3, size)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist(), i % 4) for i, v in enumerate(vectors)]
    odd = [None, [], [None] * size, [NAN] * size, [INF] + [0.0] * (size - 1), [1.0, 2.0]]
    return rows + [(1000 + i, v, 1) for i, v in enumerate(odd)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)


def test_whitening_matches_a_full_decomposition(spark):
    for size in (5, 24, 90):
        rows = vector_rows(size)
        x = np.array([np.floor(1024 * np.array(v)) + 100000 for i, v, _ in rows if i < 1000])
        n, centred = len(x), x - x.mean(axis=0)
        values, axes = np.linalg.eigh(centred.T @ centred / n)
        values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
        expected = centred @ axes / np.sqrt(values)
        exact = [sum(int(d) ** 2 for d in n * r.astype(np.int64) - x.astype(np.int64).sum(axis=0)) for r in x]
        found = defaultdict(dict)
        for r in whitening.whiten(spark, frame(spark, rows)).collect():
            found[r.component][r.vec_id] = r.whitened
            assert r.n == n and int(r.deviation) == exact[r.vec_id] and r.identity_error < 1e-10
            assert abs(r.explained - values[r.component - 1] / centred.var(axis=0).sum()) < 1e-12
        assert sorted(found) == list(range(1, min(size, 8) + 1))
        for component, by_id in found.items():
            got, want = np.array([by_id[i] for i in range(n)]), expected[:, component - 1]
            assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-8


def test_whitening_without_variance(spark):
    equal = [(i, [1.0, 2.0, 3.0], 0) for i in range(3)]
    assert whitening.whiten(spark, frame(spark, equal)).collect() == []
    assert whitening.whiten(spark, frame(spark, equal).limit(0)).collect() == []
    line = [(None, [float(i), 0.0, 3.0e9], 0) for i in range(4)]  # one direction, and sums beyond 2^53
    found = whitening.whiten(spark, frame(spark, line)).collect()
    assert [r.component for r in found] == [1] * 4 and abs(sum(r.whitened**2 for r in found) - 4) < 1e-9


def slow_negatives(rows, is_anchor):
    """Every score of every pair, sorted."""
    rows = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label in rows]
    found = []
    for a, x, label in rows:
        if is_anchor(a):
            scored = sorted((-int(x @ y), i, other == label) for i, y, other in rows if i != a)
            for p, positive, _ in [s for s in scored if s[2]][:5]:
                hard = [s for s in scored if not s[2] and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
                found += [(a, positive, k, s[1], -p, -s[0]) for k, s in enumerate(hard, 1)]
    return sorted(found)


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "TASK_ANCHORS", 15)  # several groups of anchors
    for size in (3, 24, 70):
        rows = vector_rows(size)
        frame_ = frame(spark, rows + [(None, rows[0][1], 1), (2000, rows[0][1], None)])
        found = negatives.mine_negatives(spark, frame_, F.col("vec_id") % 10 == 0).collect()
        assert sorted(map(tuple, found)) == slow_negatives(rows[:400], lambda i: i % 10 == 0)
    assert negatives.mine_negatives(spark, frame_.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_intervals_hold_every_inner_product_and_exclude_some():
    draw = np.random.default_rng(6)
    rows, anchors = draw.integers(-99, 99, (300, 64)), draw.integers(-99, 99, (20, 64))
    rows[:20] = anchors
    turned = rows @ negatives.rotation(64)
    aligned = np.abs(turned).sum(axis=1) / 8
    rest = np.sqrt((rows**2).sum(axis=1) - aligned**2)
    low, high = negatives.Anchors(anchors.astype(float)).bounds(negatives.pack_bits(turned > 0), aligned, rest)
    scores = rows @ anchors.T
    assert (low <= scores).all() and (scores <= high).all()
    assert (high[20:] < scores[:20].diagonal()).mean() > 0.9
