"""Tests that detection of injected benchmark items matches a brute-force search and keeps clean documents."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from funnelmill.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from funnelmill.llm.queries import benchmark_leaks
from funnelmill.llm.simhash import HammingIndex, compute_fingerprints
from tests.llm.support import (
    DOCS_SCHEMA,
    replace_random_words,
    generate_words,
    get_physical_plan,
    read_sample_rows,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def weighted_shingles(words: list[str]) -> Counter:
    weights = Counter()
    for start in range(len(words) - 4):
        weights[tuple(words[start : start + 5])] += len(
            "".join(words[start : start + 5]).encode()
        )
    return weights


def best_window(doc: list[str], item: list[str]) -> tuple[float, int]:
    item_shingles = weighted_shingles(item)
    if not item_shingles & weighted_shingles(doc):
        return 0, 0
    windows = (
        weighted_shingles(doc[start : start + len(item)])
        for start in range(max(len(doc) - len(item), 0) + 1)
    )
    similarities = [
        (window & item_shingles).total() / (window | item_shingles).total()
        for window in windows
    ]
    return max(similarities), similarities.index(max(similarities))


@pytest.mark.parametrize("radius", [0, 3, 7, 19, 64])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=300, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: radius + i % 2])
        for i in range(300)
    ]
    probes = fingerprints ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        np.transpose(HammingIndex(fingerprints, radius).within_radius(probes)), expected
    )


def test_default_radius_has_high_recall_at_similarity_threshold():
    rng = np.random.default_rng(8)
    hashes = rng.integers(2**64, size=200_000, dtype=np.uint64)
    weights = rng.integers(15, 40, 200_000)
    starts = np.arange(0, 200_000, 40)
    original, shifted = (
        compute_fingerprints(hashes, weights, starts + shift, starts + shift + 36)
        for shift in (0, 4)
    )
    assert (np.bitwise_count(original ^ shifted) <= LeakRule().radius).mean() > 0.997


def test_leaks_match_brute_force_search(spark):
    rng = Random(9)
    items = [
        generate_words(rng, length) for length in (5, 6, 14, 14, 30, 55, 55, 90)
    ] + [["la", "di"] * 10]
    docs = [generate_words(rng, 80) for _ in range(10)] + [
        items[7][:80],
        items[7][:40],
        items[2] + items[4],
    ]
    for item in items * 6:
        prefix, suffix = (generate_words(rng, rng.choice([0, 1, 40])) for _ in range(2))
        docs.append(
            prefix + replace_random_words(rng, item, rng.randint(0, 2)) + suffix
        )
    pairs = (
        (d, i, *best_window(doc, item))
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
    )

    corpus = make_df(spark, DOCS_SCHEMA, enumerate(map(" ".join, docs)))
    leaks = find_leaks(
        corpus,
        make_df(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items))),
        block_bytes=4096,
    )
    actual = leaks.select("document.id", "item_id", "similarity", "first_word")
    assert_same_rows(actual, [pair for pair in pairs if pair[2] >= 0.8])


def test_edge_case_rows_are_classified_by_text_not_id(spark, either_join):
    item = "What is the made-up answer to this?"
    long_text = " ".join(generate_words(Random(10), 200_000))
    benchmark = make_df(
        spark,
        ITEMS_SCHEMA,
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "too short")],
    )
    clean = [
        (1, None, "a", 0),
        (2, "", "b", 0),
        (3, "too short", None, 0),
        (None, long_text, "c", 0),
        (5, "own", "d", 0),
    ]
    contaminated = [
        (None, item, "e", 0),
        *[(5, f'"{item.upper()}"', "f", 0)] * 2,
        (6, f"{long_text}\n{item}", "g", 0),
    ]
    docs = make_df(
        spark, DOCS_SCHEMA + ", document string, found int", clean + contaminated
    )
    assert_same_rows(drop_contaminated(docs, benchmark), clean)
    expected = [(*row, False, 0) for row in clean] + [
        (*row, True, 2) for row in contaminated
    ]
    assert_same_rows(flag_contaminated(docs, benchmark).drop("leak"), expected)
    assert_same_rows(drop_contaminated(docs, benchmark.limit(0)), clean + contaminated)
    assert flag_contaminated(docs.limit(0), benchmark).isEmpty()


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [row["text"] for row in read_sample_rows(sample_dir, "benchmark")]
    docs = read_sample_rows(sample_dir, "documents")
    expected = sorted(
        (doc["doc_id"], any(item in doc["text"] for item in items)) for doc in docs
    )
    assert (
        collect_sorted_rows(
            benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(flagged for _, flagged in expected)


def test_text_join_key_is_hashed_before_shuffle(spark, sample_dir, no_broadcasts):
    exchanges = re.findall(
        "Exchange .*", get_physical_plan(benchmark_leaks(spark, sample_dir))
    )
    assert len(exchanges) > 1
    assert not any("text#" in exchange for exchange in exchanges)
