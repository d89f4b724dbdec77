"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from funnelmill.llm import bottom_k
from funnelmill.llm.bottom_k import (
    Likeness,
    label_similarity_components,
    union_sketches,
)
from funnelmill.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from funnelmill.llm.queries import duplicate_documents
from funnelmill.llm.statements import DUPLICATE_DOCUMENTS_SQL
from funnelmill.llm.words import shingle_sets
from tests.llm.support import (
    DOCS_SCHEMA,
    replace_random_words,
    find_component_min_ids,
    generate_words,
    run_sql,
    shingle_set,
)
from tests.support import assert_same_rows, make_df


def make_edge_case_corpus() -> list[str | None]:
    rng = Random(1)
    template, passage, borderline_template, long_doc = (
        generate_words(rng, count) for count in (150, 100, 120, 20_000)
    )
    edit_chain = [generate_words(rng, 90)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    numbered_words = [f"w{number}" for number in range(24)]
    word_lists = [
        *[template] * 30,
        *(replace_random_words(rng, template, rng.randint(1, 4)) for _ in range(100)),
        *(replace_random_words(rng, borderline_template, 2) for _ in range(80)),
        *(passage + generate_words(rng, rng.randint(1, 120)) for _ in range(100)),
        *(generate_words(rng, rng.randint(1, 50)) for _ in range(30)),
        *edit_chain,
        *(
            long_doc,
            replace_random_words(rng, long_doc, 300),
            long_doc[:15_000] + generate_words(rng, 5_000),
        ),
        *(numbered_words, numbered_words[:20], numbered_words[5:]),
    ]
    texts = [" ".join(words) for words in word_lists] + [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "É",
        "é",
    ]
    return rng.sample(texts, len(texts))


def test_finds_all_matches_in_oversized_buckets(spark):
    texts = dict(enumerate(make_edge_case_corpus(), -5))
    shingles = {id: shingle_set(text) for id, text in texts.items()}
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = (
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap)
    )
    component_ids = find_component_min_ids(shingles, edges)
    groups_df = find_near_duplicate_groups(
        make_df(spark, DOCS_SCHEMA, texts.items()), block_documents=16
    )
    assert_same_rows(
        groups_df,
        [
            (id, len(shingles[id]), component_ids[id], component_ids[id] == id)
            for id in shingles
        ],
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        duplicate_documents(spark, sample_dir),
        run_sql(DUPLICATE_DOCUMENTS_SQL, sample_dir),
    )


def test_keeps_one_complete_row_per_group(spark, either_join):
    expected = [
        ("x", 1, "a b", 0),
        (None, 3, None, 1),
        ("y", 4, None, 2),
        ("z", None, "a b", 3),
        ("k", 5, "c", 4),
    ]
    duplicates = [("x", 1, "a b", 0), ("w", 2, "A  b", 5), ("a", 5, "d", 6)]
    docs_df = make_df(
        spark,
        "id string, doc_id bigint, text string, `row.kept` int",
        expected + duplicates,
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df, expected)


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(make_df(spark, DOCS_SCHEMA, [])).isEmpty()


def test_union_sketch_keeps_bottom_k_values_of_both_sets():
    overlaps, sizes = union_sketches(
        np.array([1, 3, 5, 7]), np.array([[1, 2, 3, 7], [8, 9, 10, 11], [1, 3, 5, 7]])
    )
    assert (overlaps.tolist(), sizes.tolist()) == ([2, 0, 4], [4, 4, 4])


def test_each_near_duplicate_is_verified_once(monkeypatch):
    rng = Random(2)
    verified = []
    original = bottom_k.intersection_sizes
    monkeypatch.setattr(
        bottom_k,
        "intersection_sizes",
        lambda query, candidates: verified.extend(candidates)
        or original(query, candidates),
    )
    words = generate_words(rng, 300)
    shingles = shingle_sets(
        [" ".join(replace_random_words(rng, words, 1)).encode() for _ in range(200)], 5
    )
    assert (
        len(
            set(
                label_similarity_components(
                    shingles, np.zeros(200, bool), Likeness.of(0.8, 5, 64)
                )
            )
        )
        == 1
    )
    assert len(verified) == 199


@pytest.mark.parametrize("threshold, sketch_size", [(0, 64), (1.1, 64), (0.2, 16)])
def test_rejects_settings_that_would_miss_matches(threshold, sketch_size):
    with pytest.raises(ValueError):
        Likeness.of(threshold, 5, sketch_size)
