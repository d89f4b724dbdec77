"""Test that only rows with duplicate ids are compared column by column."""

from funnelmill.quality.raw_funnel import find_id_conflicts
from funnelmill.sources.datasets import FUNNEL
from tests.shuffles import count_shuffled_values, shuffles_at_scale
from tests.support import make_df, lead, collect_sorted_rows


def test_rows_with_unique_ids_are_not_shuffled(spark):
    rows = [lead(seq, f"id{seq}") for seq in range(300)] + [
        lead(300, "id7", converted_to_mql="1")
    ]
    conflicts_df = find_id_conflicts(make_df(spark, FUNNEL, rows))
    with shuffles_at_scale(spark):
        assert count_shuffled_values(conflicts_df)["email"] == 2
    assert collect_sorted_rows(conflicts_df) == [
        ("id7", 2, 7, 2, "converted_to_mql", True, False)
    ]
