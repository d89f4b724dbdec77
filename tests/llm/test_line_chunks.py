"""Tests that byte-identical duplicate chunks are removed and all other content is preserved."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from funnelmill.llm import line_chunks
from funnelmill.llm.line_chunks import remove_repeated_chunks
from funnelmill.llm.queries import texts_without_repeats
from tests.llm.support import (
    DOCS_SCHEMA,
    generate_words,
    uses_python_workers,
    read_sample_rows,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def generate_lines(rng: Random, count: int) -> list[str]:
    return [" ".join(generate_words(rng, 6)) for _ in range(count)]


def reference_chunks(lines: list[str], min_lines: int) -> list[tuple[int, int]]:
    nonblank_indices = [
        index for index, line in enumerate(lines) if line.strip(" \t\r")
    ]
    hashes = [xxh64_intdigest(lines[index].encode(), 42) for index in nonblank_indices]
    unsigned_hashes = [
        curr ^ (prev << 1 | prev >> 63) % 2**64 for prev, curr in pairwise([0, *hashes])
    ]
    rolling_hashes = [value - (value >> 63 << 64) for value in unsigned_hashes]
    boundaries = []
    for position in range(min_lines, len(nonblank_indices) - min_lines + 1):
        window = rolling_hashes[position - min_lines : position + min_lines - 1]
        if window.index(min(window)) == min_lines - 1:
            boundaries.append(nonblank_indices[position])
    return (
        list(pairwise([0, *boundaries, len(lines)]))
        if len(nonblank_indices) >= min_lines
        else []
    )


def reference_deduplicate(
    texts: dict[int, str], keep_first: bool = True, min_lines: int = 2
) -> list[tuple]:
    lines_by_doc = {id: text.split("\n") for id, text in sorted(texts.items())}
    occurrences = defaultdict(list)
    for id, lines in lines_by_doc.items():
        for start, end in reference_chunks(lines, min_lines):
            occurrences[tuple(lines[start:end])].append(
                [(id, line_no) for line_no in range(start, end)]
            )
    removed = {
        line
        for copies in occurrences.values()
        if len(copies) > 1
        for copy in copies[keep_first:]
        for line in copy
    }
    return [
        (id, "\n".join(line for n, line in enumerate(lines) if (id, n) not in removed))
        for id, lines in lines_by_doc.items()
    ]


def corpus() -> dict[int, str]:
    rng = Random(3)
    passage = generate_lines(rng, 40)
    shifted_docs = [
        generate_lines(rng, offset) + passage + generate_lines(rng, 3)
        for offset in range(30)
    ]
    edge_cases = [
        passage * 3,
        passage,
        [""],
        ["", "", " ", ""] * 5,
        generate_lines(rng, 10_000) * 2,
        ["a\r", "b\r", ""] * 9,
    ]
    return {id: "\n".join(lines) for id, lines in enumerate(shifted_docs + edge_cases)}


@pytest.mark.parametrize(
    "keep_first, min_lines", [(True, 2), (False, 2), (True, 1), (True, 4)]
)
def test_chunk_deduplication_matches_reference(spark, keep_first, min_lines):
    deduped_df = remove_repeated_chunks(
        make_df(spark, DOCS_SCHEMA, corpus().items()),
        keep_first=keep_first,
        min_lines=min_lines,
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == reference_deduplicate(
        corpus(), keep_first, min_lines
    )


def test_duplicate_document_is_emptied_including_blank_lines(spark):
    rng = Random(4)
    texts = [
        sep.join(generate_lines(rng, count))
        for count in range(2, 30)
        for sep in ("\n", "\n\n", "\r\n \r\n")
    ]
    deduped_df = remove_repeated_chunks(
        make_df(spark, DOCS_SCHEMA, enumerate(texts * 2))
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == list(
        enumerate(texts + [""] * len(texts))
    )


def test_detects_shifted_passage_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_chunk_hash", lambda lines: lit(0))
    deduped_rows = sorted(
        remove_repeated_chunks(make_df(spark, DOCS_SCHEMA, corpus().items())).collect()
    )
    assert [(row.doc_id, row.text) for row in deduped_rows] == reference_deduplicate(
        corpus()
    )
    assert not deduped_rows[0].removed_chunks
    assert all(
        sum(chunk.n_lines for chunk in row.removed_chunks) >= 25
        for row in deduped_rows[1:30]
    )
    adjacent_chunks = (
        pair for row in deduped_rows[1:30] for pair in pairwise(row.removed_chunks)
    )
    assert all(
        prev.first_line + prev.n_lines == curr.first_line
        for prev, curr in adjacent_chunks
    )


def test_preserves_nulls_duplicate_ids_and_extra_columns(spark, either_join):
    text = corpus()[0]
    deduped_text = reference_deduplicate({0: text, 1: text})[1][1]
    rows = [
        (None, text, 1, "a"),
        (None, text, 2, "b"),
        (7, text, 3, None),
        (7, "own", 4, "c"),
        (8, None, 5, "d"),
    ]
    docs_df = make_df(spark, DOCS_SCHEMA + ", key int, Suspects string", rows)
    expected = [*rows[:2], (7, deduped_text, 3, None), *rows[3:]]
    assert_same_rows(remove_repeated_chunks(docs_df).drop("removed_chunks"), expected)
    assert remove_repeated_chunks(docs_df.limit(0)).isEmpty()


def test_deduplicates_sample_without_python_workers(spark, sample_dir):
    deduped_df = texts_without_repeats(spark, sample_dir)
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == reference_deduplicate(
        texts
    )
    assert not uses_python_workers(deduped_df)
