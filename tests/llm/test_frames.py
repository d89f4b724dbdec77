"""Tests that ``join_findings`` matches a regular join, whether it broadcasts the findings or a bitmap of their keys."""

import re

import pytest
from pyspark.sql.functions import col

from funnelmill.llm import frames
from funnelmill.llm.frames import join_findings
from tests.llm.support import get_physical_plan
from tests.support import assert_same_rows, make_df


@pytest.fixture
def rows(spark):
    """A corpus with null and duplicate ids, a narrower id type than the findings, and conflicting column names."""
    ids = [None, 3, 3, *range(-200, 200)]
    return make_df(
        spark,
        "id int, word string, finding int",
        [(row_id, f"text {row_id}", 0) for row_id in ids],
    )


@pytest.fixture
def findings(spark):
    """Findings for a subset of the corpus, plus a null id and an unmatched id."""
    ids = [None, 3, 2**40, *range(-99, 99, 3)]
    return make_df(
        spark,
        "about bigint, note string",
        [(row_id, f"note {row_id}") for row_id in ids],
    )


def reference_join(corpus_df, findings_df, how):
    return corpus_df.join(findings_df, col("id") == col("about"), how).drop("about")


@pytest.mark.parametrize("how", ["inner", "semi", "left", "anti"])
def test_join_findings_matches_reference_join(rows, findings, how, either_join):
    actual = join_findings(rows, col("id"), findings, how)
    expected = reference_join(rows, findings, how)
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("how", ["left", "anti"])
def test_bitmap_false_positives_do_not_drop_rows(
    rows, findings, how, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(frames, "BITMAP_WORDS", 1)
    assert_same_rows(
        join_findings(rows, col("id"), findings, how),
        reference_join(rows, findings, how),
    )


def test_only_rows_matching_bitmap_are_shuffled(rows, findings, no_broadcasts):
    plan = get_physical_plan(join_findings(rows, col("id"), findings, "anti"))
    [shuffle_input] = re.findall(r"Exchange hashpartitioning\(cast\(id#.*\n(.*)", plan)
    assert re.search("BroadcastHashJoin.*LeftSemi", shuffle_input)
