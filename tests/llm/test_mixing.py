"""Tests that sampling rates meet token targets and integer copy counts land within half a document of them."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from funnelmill.llm.mixing import (
    assign_sampling_rates,
    explode_copies,
    allocate_token_budget,
)
from funnelmill.llm.queries import source_mix, compute_source_targets
from tests.llm.support import read_sample_rows
from tests.support import make_df, collect_sorted_rows

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, lang string, tokens bigint"


def test_excess_budget_of_small_sources_is_fully_redistributed():
    allocation = allocate_token_budget(
        100,
        {"a": 5, "b": 3, "c": 1, "d": 1, "e": 0},
        {"a": 5, "b": 20, "c": 99, "d": 99, "e": 9},
        2,
    )
    assert allocation == {"a": 10, "b": 40, "c": 25, "d": 25}


def test_sources_are_weighted_in_code_point_order_with_nulls_last():
    assert compute_source_targets(
        {None: 1000, "a": 1000, "Z": 0, "é": 1000}
    ) == pytest.approx({"Z": 0, "a": 2500 * 2 / 3, "é": 2500 / 3, None: 2000})


def test_rates_for_two_marginals_match_iterative_proportional_fitting(spark):
    rng = Random(6)
    sources = ["hot", "b", None]
    langs = ["en", "de"]
    rows = [
        (
            id,
            rng.choices(sources, [6, 2, 1])[0],
            rng.choices(langs, [3, 1])[0],
            rng.randint(0, 300),
        )
        for id in range(3000)
    ]
    tokens = np.array(
        [
            [sum(row[3] for row in rows if row[1:3] == (s, lang)) for lang in langs]
            for s in sources
        ]
    )
    source_targets = tokens.sum() * np.array([0.4, 0.35, 0.25])
    lang_targets = tokens.sum() * np.array([0.55, 0.45])
    uncapped_rates = np.ones_like(tokens, float)
    for _ in range(2000):
        uncapped_rates *= (
            source_targets / (np.minimum(uncapped_rates, 3) * tokens).sum(axis=1)
        )[:, None]
        uncapped_rates *= lang_targets / (np.minimum(uncapped_rates, 3) * tokens).sum(
            axis=0
        )
    assert uncapped_rates.max() > 3

    targets = {
        "source": dict(zip(sources, source_targets)),
        "lang": dict(zip(langs, lang_targets)),
    }
    mix = assign_sampling_rates(
        make_df(spark, SIZED_DOCS_SCHEMA, rows), targets, col("tokens"), max_copies=3
    ).collect()
    sampled_tokens = np.zeros_like(tokens)
    for row in mix:
        stratum = sources.index(row.source), langs.index(row.lang)
        assert row.rate == pytest.approx(min(uncapped_rates[stratum], 3))
        assert abs(row.copies - row.rate) < 1
        sampled_tokens[stratum] += row.copies * row.tokens
    assert np.abs(sampled_tokens - np.minimum(uncapped_rates, 3) * tokens).max() <= 150


def test_edge_case_rows_are_sampled_by_stratum(spark):
    rows = [
        (1, "a", "x", 10),
        (1, "a", "x", 10),
        (None, "a", "y", None),
        (2, "unwanted", "z", 5),
    ]
    docs_df = make_df(
        spark, "doc_id bigint, source string, plan string, tokens bigint", rows
    )
    assert (
        collect_sorted_rows(
            explode_copies(
                assign_sampling_rates(docs_df, {"source": {"a": 40}}, col("tokens"))
            )
        )
        == [rows[2]] * 2 + rows[:2] * 2
    )
    assert assign_sampling_rates(
        docs_df.limit(0), {"source": {}}, col("tokens")
    ).isEmpty()


@pytest.mark.parametrize(
    "targets", [{"source": {"a": 21}}, {"source": {"a": 5}, "lang": {"en": 6}}, {}]
)
def test_rejects_infeasible_targets(spark, targets):
    with pytest.raises(ValueError):
        assign_sampling_rates(
            make_df(spark, SIZED_DOCS_SCHEMA, [(1, "a", "en", 10)]),
            targets,
            col("tokens"),
        )


def test_sample_mix_meets_targets_and_is_deterministic(spark, sample_dir, many_chunks):
    mix = source_mix(spark, sample_dir).collect()
    word_counts = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_sample_rows(sample_dir, "documents")
    }
    assert {row.doc_id: row.size for row in mix} == word_counts
    assert all(0 <= row.taken <= 2 * row.size for row in mix)
    sampled_words = Counter()
    for row in mix:
        sampled_words[row.source, row.target] += row.taken
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(word_counts.values())
    )
    for (source, target), num_words in sampled_words.items():
        assert (
            abs(num_words - target)
            <= max(row.size for row in mix if row.source == source) / 2
        )
    assert sorted(source_mix(spark, sample_dir).collect()) == sorted(mix)
