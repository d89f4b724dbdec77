"""PageRank avoids reshuffling edges when scores can be broadcast, and is exact with either join strategy."""

import pytest
from pyspark.sql.functions import col

from funnelmill.analytics.queries import campaign_feeder_rank
from funnelmill.operators import pagerank
from tests.brute_force import solve_pagerank
from tests.shuffles import shuffles_at_scale
from tests.support import create_data_dir, make_df, lead, collect_sorted_rows

EDGE_WEIGHTS = {
    (source, target): 5 + source * target % 3
    for source in range(20)
    for target in range(20)
}


def scores(spark):
    edges_df = make_df(
        spark,
        "source int, target int, weight bigint",
        [(*edge, weight) for edge, weight in EDGE_WEIGHTS.items()],
    )
    return dict(
        collect_sorted_rows(
            pagerank.pagerank(edges_df, links_per_shard=8), "node", "score"
        )
    )


def test_edges_are_shuffled_only_for_id_assignment_and_grouping(spark):
    with shuffles_at_scale(spark) as shuffle_counts:
        assert scores(spark) == pytest.approx(solve_pagerank(EDGE_WEIGHTS), rel=1e-8)
    assert 0 < shuffle_counts["weight"] <= 3 * len(EDGE_WEIGHTS)
    assert shuffle_counts["shard"] == 0


def test_scores_above_broadcast_limit_are_joined_by_shard(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "MAX_BROADCAST_NODES", 0)
    assert scores(spark) == pytest.approx(solve_pagerank(EDGE_WEIGHTS), rel=1e-8)


def test_node_ids_are_regenerated_on_collision(spark, monkeypatch):
    original_number = pagerank._number
    monkeypatch.setattr(
        pagerank,
        "_number",
        lambda name, seed: original_number(name, seed) if seed else col(name) % 3,
    )
    assert scores(spark) == pytest.approx(solve_pagerank(EDGE_WEIGHTS), rel=1e-8)


def test_campaign_names_are_not_shuffled_per_lead_or_edge(spark, tmp_path):
    rows = [
        lead(
            seq,
            str(seq),
            campaign_last_touch=f"c{source}",
            campaign_first_touch=f"c{target}",
        )
        for seq, (source, target) in enumerate([*EDGE_WEIGHTS, *EDGE_WEIGHTS])
    ]
    with shuffles_at_scale(spark) as shuffle_counts:
        ranks_df = campaign_feeder_rank(
            spark, create_data_dir(tmp_path, funnel_raw=rows)
        )
    assert shuffle_counts["campaign_first_touch"] == 0
    assert dict(collect_sorted_rows(ranks_df, "campaign", "fed_leads")) == {
        f"c{i}": 38 for i in range(20)
    }
