"""Deduplicate chunks of lines across a corpus, using only built-in Spark functions.

Content-defined chunking splits a text after each line where a rolling hash of the last few lines has a local minimum.
Boundaries do not depend on position, so a passage is chunked the same way wherever it appears, except at its edges.
Minima are never close together, so no chunk is too short to remove and duplicate passages leave no fragments behind.
Only hashes and positions are shuffled to find candidate duplicates, which are then verified byte for byte.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    array_prepend,
    btrim,
    col,
    collect_list,
    flatten,
    get,
    ifnull,
    inline,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from funnelmill.llm.frames import (
    document_key,
    find_rows_with_duplicate_keys,
    join_findings,
    unused_column_name,
)
from funnelmill.sources.scratch import materialize


def remove_repeated_chunks(
    docs: DataFrame,
    *,
    window_lines: int = 2,
    min_lines: int = 2,
    keep_first: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate chunks from each row's text and list them in ``removed_chunks``. No rows are dropped.

    That column holds each chunk's zero-based ``first_line`` and ``n_lines``, and is replaced if it already exists.
    Chunks have at least ``min_lines`` non-blank lines, and ``2 * min_lines - 1`` on average; texts below the minimum
    are always kept. With ``keep_first``, the first occurrence by id and line is also kept. Texts are split on line
    feeds and processed in full.

    Null and empty texts are unchanged, and a text with all its lines removed becomes empty. Null ids sort
    first. Rows with the same id and text count as a single occurrence, so they get the same result.
    """
    if min(window_lines, min_lines) < 1:
        raise ValueError("Windows and chunks need at least one line.")
    key = document_key(id_column, text_column)
    lines = split(text_column, "\n")
    texts = docs.select(key.alias("key"), col(text_column).alias("text"))
    chunks = _let(
        split("text", "\n"), lambda lines: _hash_chunks(lines, window_lines, min_lines)
    )
    hash_matches = find_rows_with_duplicate_keys(
        materialize(texts.select("key", inline(chunks))), ["hash"]
    )
    candidates = materialize(
        _collect_spans_by_document(
            hash_matches.select("key", "span").distinct(), "suspects"
        )
    )
    removals = materialize(_verify_repeated_chunks(texts, candidates, keep_first))

    spans_col = unused_column_name(docs, "removal")
    joined = join_findings(
        docs, key, removals.withColumnRenamed("spans", spans_col), "left"
    )
    removed = ifnull(spans_col, array())
    deduplicated_text = _let(lines, lambda lines: _remove_spans(lines, removed))
    output_columns = {
        text_column: when(size(removed) > 0, deduplicated_text).otherwise(
            col(text_column)
        ),
        "removed_chunks": transform(
            removed,
            lambda span: struct(
                _span_start(span).alias("first_line"),
                _span_length(span).alias("n_lines"),
            ),
        ),
    }
    return joined.withColumns(output_columns).drop(spans_col)


def _verify_repeated_chunks(
    texts: DataFrame, candidates: DataFrame, keep_first: bool
) -> DataFrame:
    """Compare candidate chunks byte for byte and return the duplicate ``spans`` to remove from each document."""

    def with_content(lines: Column) -> Column:
        return transform(
            "suspects",
            lambda span: struct(
                span.alias("span"), _span_bytes(lines, span).alias("bytes")
            ),
        )

    docs = join_findings(texts, col("key"), candidates, "inner")
    chunks = docs.select("key", inline(_let(split("text", "\n"), with_content)))
    location = struct("key", "span")
    occurrences = chunks.groupBy("bytes").agg(
        F.min(location).alias("first"), F.max(location).alias("last")
    )
    retained = occurrences.filter(
        lit(keep_first) | (col("first") == col("last"))
    ).select("first.*")
    joined = candidates.join(
        _collect_spans_by_document(retained, "staying"), "key", "left"
    )
    return joined.select(
        "key", array_except("suspects", ifnull("staying", array())).alias("spans")
    )


def chunk_ends(lines: Column, window_lines: int, min_lines: int) -> Column:
    """Return the exclusive end line index of each chunk, or null if the text is too short to form a chunk.

    Blank lines are ignored when choosing boundaries and belong to the preceding chunk.
    """

    def find_ends(nonblank: Column) -> Column:
        def is_chunk_start(hashes: Column, index: Column) -> Column:
            is_start = index.between(min_lines, size(nonblank) - min_lines)
            previous = get(hashes, index - 1)
            for step in range(1, min_lines):
                is_start &= (previous < get(hashes, index - 1 - step)) & (
                    previous <= get(hashes, index - 1 + step)
                )
            return is_start

        line_hashes = transform(nonblank, lambda index: xxhash64(get(lines, index)))
        window_hashes = _let(
            line_hashes, lambda hashes: _rolling_hashes(hashes, window_lines)
        )
        boundaries = _let(
            window_hashes,
            lambda hashes: F.filter(nonblank, lambda _, i: is_chunk_start(hashes, i)),
        )
        return when(size(nonblank) >= min_lines, array_append(boundaries, size(lines)))

    line_indices = transform(
        lines, lambda line, index: when(btrim(line, lit(" \t\r")) != "", index)
    )
    return _let(array_compact(line_indices), find_ends)


def _rolling_hashes(hashes: Column, window_lines: int) -> Column:
    """Compute each window's cyclic polynomial hash (buzhash): the XOR of its line hashes, each rotated by its lag."""

    def hash_window(acc: Column, index: Column) -> Column:
        for lag in range(1, window_lines):
            lagged_hash = zeroifnull(get(hashes, index - lag))
            acc = acc.bitwiseXOR(
                shiftleft(lagged_hash, lag).bitwiseOR(
                    shiftrightunsigned(lagged_hash, 64 - lag)
                )
            )
        return acc

    return transform(hashes, hash_window)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda it would be reevaluated for every element."""
    return transform(array(value), body)[0]


def _pack_span(start: Column, end: Column) -> Column:
    """Pack a line range into a bigint, because Spark's array set functions run in linear time only on atomic types."""
    return shiftleft(start.cast("bigint"), 32) + (end - start)


def _span_start(span: Column) -> Column:
    return shiftright(span, 32).cast("int")


def _span_length(span: Column) -> Column:
    return span.bitwiseAND(2**32 - 1).cast("int")


def _span_lines(lines: Column, span: Column) -> Column:
    return F.slice(lines, _span_start(span) + 1, _span_length(span))


def _span_bytes(lines: Column, span: Column) -> Column:
    return array_join(_span_lines(lines, span), "\n").cast("binary")


def _chunk_hash(lines: Column) -> Column:
    return xxhash64(lines)


def _hash_chunks(lines: Column, window_lines: int, min_lines: int) -> Column:
    """Split ``lines`` into chunks and return the ``span`` and ``hash`` of each."""

    def to_spans(ends: Column) -> Column:
        return transform(
            ends, lambda end, index: _pack_span(zeroifnull(get(ends, index - 1)), end)
        )

    def with_hash(span: Column) -> Column:
        return struct(
            span.alias("span"), _chunk_hash(_span_lines(lines, span)).alias("hash")
        )

    return transform(
        _let(chunk_ends(lines, window_lines, min_lines), to_spans), with_hash
    )


def _collect_spans_by_document(chunks: DataFrame, name: str) -> DataFrame:
    return chunks.groupBy("key").agg(sort_array(collect_list("span")).alias(name))


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Rebuild the text from the lines outside ``spans``, which must be sorted."""
    starts = array_prepend(
        transform(spans, lambda span: _span_start(span) + _span_length(span)), 0
    )
    ends = array_append(transform(spans, _span_start), size(lines))
    retained_slices = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return array_join(flatten(retained_slices), "\n")
