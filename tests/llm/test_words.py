"""Tests that word and shingle hashes map one-to-one to the words and shingles of a text."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from funnelmill.llm.words import (
    TEXT_BATCH_BYTES,
    hash_shingles,
    hash_words,
    shingle_sets,
    iter_text_batches,
    word_count,
)
from tests.llm.support import shingle_set
from tests.support import make_df, collect_sorted_rows

TEXTS = st.lists(
    st.text("aAbÉé\x00\xa0  \t\n\x0b\x0c\r", max_size=60) | st.text("ab", max_size=30),
    max_size=6,
)


@given(TEXTS)
def test_word_hashes_map_one_to_one_to_words(texts):
    hashed = hash_words([text.encode() for text in texts])
    words = [word for text in texts for word in text.encode().lower().split()]
    assert hashed.byte_counts.tolist() == [len(word) for word in words]
    assert (
        len(set(zip(words, hashed.hashes)))
        == len(set(words))
        == len(set(hashed.hashes))
    )


@given(TEXTS, st.integers(1, 5))
def test_shingle_intersection_sizes_match_reference(texts, shingle_size):
    actual = [
        set(values)
        for values in shingle_sets([text.encode() for text in texts], shingle_size)
    ]
    expected = [shingle_set(text, shingle_size) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_shingles_never_span_two_texts():
    shingles = hash_shingles([b"a bb ccc", b"", b"d", b"A bb"], 2)
    assert shingles.bounds.tolist() == [0, 2, 2, 2, 3]
    assert shingles.byte_counts.tolist() == [3, 5, 3]
    assert shingles.hashes[0] == shingles.hashes[2]


def test_texts_are_never_split_across_batches():
    texts = [b"a", b"b" * 3 * TEXT_BATCH_BYTES, b"", b"c"]
    assert list(iter_text_batches(pa.array(texts))) == [(0, texts[:2]), (2, texts[2:])]


def test_word_count_splits_only_on_ascii_whitespace(spark):
    texts_df = make_df(
        spark, "id int, text string", enumerate([None, "", " \t", "a\xa0b c\x0bd\n"])
    )
    assert collect_sorted_rows(texts_df.select("id", word_count("text"))) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 3),
    ]
