"""Test channel attribution and campaign PageRank against brute-force reference implementations."""

import pytest

from funnelmill.analytics import attribution, queries
from funnelmill.analytics.leads import read_leads
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_data_dir,
    lead,
    collect_sorted_rows,
)


def test_linear_attribution_matches_sql_for_chunked_contacts(
    spark, many_chunks, odd_dir
):
    attribution_df = attribution.linear_attribution(
        read_leads(spark, odd_dir), large_group_rows=4
    )
    assert_matches_sql(attribution_df, "linear_attribution", odd_dir)


def test_markov_attribution_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force.removal_effects(brute_force.table("dated_leads", sample_dir))
    assert_same_rows(queries.markov_channel_attribution(spark, sample_dir), expected)


def test_markov_attribution_matches_brute_force_for_chunked_contacts(
    spark, many_chunks, odd_dir
):
    expected = brute_force.removal_effects(brute_force.table("dated_leads", odd_dir))
    assert_same_rows(
        attribution.markov_attribution(read_leads(spark, odd_dir), large_group_rows=4),
        expected,
    )


@pytest.mark.parametrize(
    ("flag", "expected"),
    [
        ("1", [("Display", 1, 0.0, 0.0), ("Email", 1, 1.0, 1.0)]),
        ("0", [("Display", 1, None, None), ("Email", 1, None, None)]),
    ],
)
def test_removal_effect_is_zero_for_non_converting_channel_and_null_without_conversions(
    spark, tmp_path, flag, expected
):
    rows = [
        lead(1, "a", converted_to_mql=flag),
        lead(2, "b", channel_last_touch="Display"),
    ]
    assert (
        collect_sorted_rows(
            queries.markov_channel_attribution(
                spark, create_data_dir(tmp_path, funnel_raw=rows)
            )
        )
        == expected
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_feeder_rank_solves_pagerank_equations(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    weights = (
        brute_force.table("leads", data_dir)
        .groupby(["campaign_last_touch", "campaign_first_touch"])
        .size()
    )
    edges = {edge: weight for edge, weight in weights.items() if edge[0] != edge[1]}
    ranks = collect_sorted_rows(queries.campaign_feeder_rank(spark, data_dir))
    assert {name: score for name, _, score in ranks} == pytest.approx(
        brute_force.solve_pagerank(edges), rel=1e-8
    )
    for name, fed_leads, _ in ranks:
        assert fed_leads == sum(
            weight for (_, first_touch), weight in edges.items() if first_touch == name
        )


@pytest.mark.parametrize(
    "query", [queries.campaign_feeder_rank, queries.markov_channel_attribution]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
