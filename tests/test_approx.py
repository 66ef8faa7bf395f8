"""Sketch-based counts against the exact queries on the same tables."""

import os

from grantscope.plans import approx, researchers


def close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_degree_estimates_track_exact_counts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = {r["degree"]: r for r in researchers.degree_summary(spark, root).collect()}
    estimated = {r["degree"]: r for r in approx.approx_degree_summary(spark, root).collect()}
    assert set(estimated) == set(exact)
    for degree, row in estimated.items():
        assert row["contracts"] == exact[degree]["contracts"]
        assert close(row["researchers_estimate"], exact[degree]["researchers"])
