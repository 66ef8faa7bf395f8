"""Hand-worked answers on the edge dataset: ties, boundaries, namesakes, fan-out."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from grantscope.plans import projects, researchers
from grantscope.schema import SCHEMAS
from grantscope.sources.tables import Tables
from tests.fixture_tables import AS_OF, edge_rows, edge_tables

D = dt.date.fromisoformat


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_career_span_merges_namesakes(spark):
    out = researchers.career_span(edge_tables(spark))
    got = {r["full_name"]: (r["career_start"], r["last_contract_end"]) for r in out.collect()}
    assert got == {
        "Ana Silva": (D("2022-01-10"), D("2024-06-01")),
        "Rui Lima": (D("2023-03-01"), D("2024-12-31")),
    }


def test_active_contracts_counts_expiry_on_as_of(spark):
    out = researchers.active_contracts(edge_tables(spark), as_of=AS_OF)
    assert rows(out, "researcher_id", "contracts", "paid_contracts", "stipend_total") == [
        (1, 1, 0, Decimal("0.00")),
        (2, 1, 1, Decimal("3100.00")),
        (3, 1, 0, Decimal("0.00")),
    ]


def test_active_coauthors_inclusive_ends(spark):
    out = projects.active_coauthors(edge_tables(spark))
    assert rows(out, "publication_id", "coauthors") == [(1, 1), (2, 2), (4, 1)]


def test_mean_comparisons_are_strict(spark):
    t = edge_tables(spark)
    assert rows(researchers.above_mean_contracts(t), "researcher_id") == [(1,)]
    assert rows(researchers.below_mean_contracts(t), "researcher_id") == [(2,)]


def test_third_funder_type(spark):
    t = edge_tables(spark)
    assert rows(projects.no_public_funder(t), "title") == [("Gamma",)]
    assert rows(projects.no_private_funder(t), "title") == [("Beta",), ("Gamma",)]


def test_annual_funding_counts_rows_and_upper_case_accent(spark):
    out = projects.annual_funding(edge_tables(spark))
    assert rows(out, "start_year", "funding_rows", "public_total", "private_total") == [
        (2022, 4, Decimal("13500.00"), Decimal("300.00")),
        (2023, 1, Decimal("0.00"), Decimal("0.00")),
    ]


def test_stipend_heavy_exact_share_is_out(spark):
    out = projects.stipend_heavy(edge_tables(spark))
    assert rows(out, "title", "contracts", "stipend_cost") == [("Alpha", 3, Decimal("6200.00"))]


def test_quick_renewals_inclusive_gap(spark):
    out = researchers.quick_renewals(edge_tables(spark))
    assert rows(out, "researcher_id", "gap_days") == [(1, 0), (1, 30)]


def test_sorted_outputs(spark):
    out = researchers.contract_ranking(edge_tables(spark)).collect()
    assert [r["ranking"] for r in out] == sorted(r["ranking"] for r in out)
    assert [(r["researcher_id"], r["ranking"]) for r in out] == [(1, 1), (3, 2), (2, 3)]


def test_contracts_in_force_match_a_pairwise_count(spark):
    """Random contracts and publications (one hub project, intervals that end
    before they start, same-day contracts, publications on either end)
    against counting every publication-contract pair directly."""
    base = D("2024-01-01")
    day = st.integers(0, 12).map(lambda k: base + dt.timedelta(days=k))
    project = st.sampled_from([1, 1, 1, 2, 3, 9])

    @settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow])
    @given(
        contracts=st.lists(st.tuples(project, day, day), max_size=30),
        pubs=st.lists(st.tuples(project, day), min_size=1, max_size=15),
    )
    def check(contracts, pubs):
        rows = edge_rows()
        rows["contract"] = [(i + 1, 1, p, None, s, e, "Voluntário") for i, (p, s, e) in enumerate(contracts)]
        rows["publication"] = [(i + 1, p, f"10.9/{i}", f"P{i}", d) for i, (p, d) in enumerate(pubs)]
        frames = {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}
        got = {r["publication_id"]: r["coauthors"] for r in projects.active_coauthors(Tables(spark, None, frames)).collect()}
        known = {r[0] for r in rows["project"]}
        expected = {}
        for pid, (p, d) in enumerate(pubs, start=1):
            n = sum(1 for cp, s, e in contracts if cp == p and s <= d <= e)
            if p in known and n:
                expected[pid] = n
        assert got == expected

    check()
