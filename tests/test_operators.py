"""Compare distributed operators with brute-force results. Low thresholds force the large-group paths on small inputs."""

from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id, struct

from funnelmill.operators import ordered
from funnelmill.operators.chains import compute_expected_visits
from funnelmill.operators.components import find_component_roots
from funnelmill.operators.joins import join_salted
from funnelmill.operators.overlap import find_overlapping_sets
from funnelmill.operators.pagerank import pagerank
from funnelmill.operators.positions import get_rows_at_positions
from tests.brute_force import solve_pagerank
from tests.support import assert_same_rows, make_df, collect_sorted_rows, spark_settings

EVENTS_SCHEMA = "key string, time bigint, seq bigint, value double"


@pytest.fixture
def events():
    """Return skewed events: most rows share one key, and about a third share one timestamp."""
    rng = Random(3)
    keys = ["hot"] * 6 + ["a", "b"]
    times = [7] * 30 + list(range(-30, 30))
    values = [None, 0.25, 3.0]
    return [
        (rng.choice(keys), rng.choice(times), seq, rng.choice(values))
        for seq in range(300)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_regular_join(
    spark, many_chunks, events, how
):
    df = make_df(spark, EVENTS_SCHEMA, [*events, (None, 0, -1, None)])
    lookup_df = make_df(
        spark,
        "key string, label string",
        [("hot", "x"), ("hot", "y"), ("a", "z"), (None, "never")],
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = join_salted(
            df, lookup_df, df.groupBy("key").count(), how, large_group_rows=50
        )
        assert_same_rows(joined_df, df.join(lookup_df, "key", how))
        assert (
            joined_df.select("key", spark_partition_id())
            .distinct()
            .filter("key = 'hot'")
            .count()
            > 1
        )


def test_range_sums_match_brute_force(spark, many_chunks, events):
    df = make_df(spark, EVENTS_SCHEMA, events)
    bounds = (-3, 2)
    expected = [
        (
            *event,
            sum(
                value or 0.0
                for key, time, _, value in events
                if key == event[0] and -3 <= time - event[1] <= 2
            ),
        )
        for event in events
    ]
    assert_same_rows(
        ordered.range_sum(df, "sum", col("value"), bounds, key="key", time="time"),
        expected,
    )
    chunked_df = ordered.chunked_range_sum(
        df, "sum", col("value"), bounds, key="key", time="time", unique="seq"
    )
    assert_same_rows(chunked_df, expected)


def test_row_number_and_lag_are_correct_across_chunks(spark, many_chunks, events):
    df = make_df(spark, EVENTS_SCHEMA, events)
    order_cols = ["time", "seq"]
    groups = defaultdict(list)
    for key, _, seq, _ in sorted(events):
        groups[key].append(seq)
    numbered_df = ordered.with_row_number(
        df, "key", order_cols, "number", large_group_rows=100
    )
    expected_numbers = {
        seq: number for seqs in groups.values() for number, seq in enumerate(seqs, 1)
    }
    assert dict(collect_sorted_rows(numbered_df, "seq", "number")) == expected_numbers
    lagged_df = ordered.with_preceding_max(
        df, "key", order_cols, {"previous": struct(*order_cols)}, large_group_rows=100
    )
    expected_lags = {
        seq: prev_seq
        for seqs in groups.values()
        for seq, prev_seq in zip(seqs, [None, *seqs])
    }
    assert (
        dict(collect_sorted_rows(lagged_df.selectExpr("seq", "previous.seq AS before")))
        == expected_lags
    )


@pytest.mark.parametrize("large_group_rows", [1, 1000])
def test_positions_are_exact_with_ties_and_null_keys(spark, large_group_rows):
    rng = Random(5)
    values = (0, 0, 0, 1, -1, 70_000, 2**40, -(2**50))
    rows = [
        (rng.choice(("a", "a", None)), rng.choice(values), seq * 999)
        for seq in range(-60, 60)
    ]
    groups = {
        key: sorted(row[1:] for row in rows if row[0] == key) for key in ("a", None)
    }
    positions = [
        (key, position, len(group))
        for key, group in groups.items()
        for position in (1, 20, 21, len(group))
    ]
    actual_df = get_rows_at_positions(
        make_df(spark, "key string, value bigint, seq bigint", rows),
        ["key"],
        ["value", "seq"],
        make_df(spark, "key string, position bigint, group_size bigint", positions),
        large_group_rows,
    )
    assert_same_rows(
        actual_df,
        [
            (key, position, size, *groups[key][position - 1])
            for key, position, size in positions
        ],
    )


def test_connected_components_handle_long_paths_and_large_star_graphs(spark):
    path_nodes = Random(2).sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((400, leaf) for leaf in range(200, 400)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    roots_df = find_component_roots(make_df(spark, "a int, b int", edges), "a", "b")
    assert collect_sorted_rows(roots_df) == [
        *((n, 0) for n in range(1, 100)),
        *((n, 200) for n in range(201, 401)),
        (601, 600),
    ]


def test_pagerank_matches_reference_with_sharded_hub_and_dangling_nodes(spark):
    rng = Random(4)
    edge_weights = {
        (rng.randrange(8), rng.randrange(10)): rng.randint(1, 9) for _ in range(50)
    }
    edge_weights |= {(0, leaf): 1 for leaf in range(10, 14)}
    edges_df = make_df(
        spark,
        "source int, target int, weight bigint",
        [(*edge, weight) for edge, weight in edge_weights.items()],
    )
    scores = dict(
        collect_sorted_rows(pagerank(edges_df, links_per_shard=3), "node", "score")
    )
    assert scores == pytest.approx(solve_pagerank(edge_weights), rel=1e-8)


@pytest.mark.parametrize("sets_per_block", [3, 500])
def test_overlaps_are_exact_with_member_shared_by_all_sets(spark, sets_per_block):
    rng = Random(6)
    sets = {
        set_id: {-1, *rng.sample(range(40), rng.randrange(6))} for set_id in range(30)
    }
    sets |= {set_id: set(rng.sample(range(12), 3)) for set_id in range(30, 45)}
    memberships = [
        (set_id, member) for set_id, members in sets.items() for member in members
    ] * 2
    actual_df = find_overlapping_sets(
        make_df(spark, "list int, person int", memberships),
        "list",
        "person",
        sets_per_block,
    )
    overlaps = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
    ]
    assert collect_sorted_rows(actual_df) == [
        pair for pair in overlaps if pair[-1] >= 2
    ]


@pytest.mark.parametrize("max_local_steps", [0, 100], ids=["by joins", "as a matrix"])
def test_expected_visits_match_closed_form_solution(spark, max_local_steps):
    transitions = np.array([[0.5, 0.2, 0.1], [0.3, 0.0, 0.3], [0.0, 0.0, 0.4]])
    visits = np.linalg.inv(np.eye(3) - transitions) - np.eye(3)
    rows = [(str(a), str(b), transitions[a, b]) for a, b in zip(*transitions.nonzero())]
    actual_df = compute_expected_visits(
        make_df(spark, "source string, target string, probability double", rows),
        max_local_steps,
    )
    assert_same_rows(
        actual_df,
        [(str(a), str(b), visits[a, b]) for a, b in zip(*(visits > 1e-12).nonzero())],
    )
