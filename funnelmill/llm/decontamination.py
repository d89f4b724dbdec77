"""Detect benchmark items in documents using SimHash over item-sized sliding windows.

A window with an item's word count slides over each document one word at a time. Its fingerprint is looked up in a
Hamming index of the items of that length, and candidates are verified by the exact weighted Jaccard similarity of
their shingles. Shingles are weighted by byte length times frequency, so runs of short, common words count for less.

A window can match only if most of its weight is in shingles that occur in the benchmark. A fixed-size bitmap checks
this cheaply, so the corpus is scanned once and only candidate windows are fingerprinted, without changing the result.
Candidate documents are compared with the benchmark in blocks, so neither is collected or held in full by one task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    explode,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    zeroifnull,
)

from funnelmill.llm.frames import (
    document_key,
    join_findings,
    limit_arrow_batches,
    lookup_side,
    unused_column_name,
)
from funnelmill.llm.simhash import HammingIndex, compute_fingerprints
from funnelmill.llm.words import (
    WHITESPACE,
    HashedTokens,
    hash_shingles,
    prefix_sums,
    iter_text_batches,
    text_bytes,
)
from funnelmill.sources.scratch import materialize

# The bitmap has 2**26 bits (8 MiB). Saturating it slows the search but does not affect correctness.
_BITMAP_BITS = 26

# Minimum size counted per row when sizing blocks, which also bounds the number of rows per block.
_MIN_ROW_BYTES = 1024

_MATCH_SCHEMA = pa.schema(
    {
        "similarity": pa.float64(),
        "distance": pa.int64(),
        "first_word": pa.int64(),
        "words": pa.int64(),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for matching a window to an item: maximum Hamming distance ``radius`` and minimum ``similarity``.

    Text is tokenized on ASCII whitespace and punctuation, and ASCII letters are lowercased. A copy with
    identical words is always detected. At the default radius, recall is about 99.9% for copies with a
    similarity of just 0.8; a radius of 64 gives full recall.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    radius: int = 19

    def __post_init__(self):
        if not 0 < self.similarity <= 1 or self.shingle_words < 1 or self.radius < 0:
            raise ValueError(
                "The similarity must lie in (0, 1], shingles need a word, and the radius is at least 0."
            )

    def shingles(self, texts: list[bytes]) -> HashedTokens:
        """Return the hashed shingles of ``texts``, in order."""
        return hash_shingles(
            texts, self.shingle_words, WHITESPACE + punctuation.encode()
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    block_bytes: int = 4 * 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the best window for each matching pair of ``document`` (id and text hash) and ``item_id``.

    ``benchmark`` must have ``item_id`` and ``text``. Each result has the window's ``similarity``, Hamming
    ``distance``, zero-based ``first_word`` and length in ``words``; ties go to the earliest window. Documents are
    searched in full, and one that is shorter than an item is treated as a single window.

    Documents and items that are null or shorter than one shingle never match. Null ids are treated like any other
    id, duplicate rows count once, and other columns are ignored. ``block_bytes`` affects only performance.
    """
    limit_arrow_batches(docs.sparkSession)
    items = benchmark.select("item_id", text_bytes("text").alias("text"))
    texts = docs.select(
        document_key(id_column, text_column).alias("document"),
        text_bytes(text_column).alias("text"),
    )
    candidates = materialize(_find_candidate_texts(texts, items, rule))

    def match_blocks(docs: pa.Table, items: pa.Table) -> pa.Table:
        index = _ItemIndex(rule, items["text"].to_pylist())
        best_matches = {}
        for offset, text_batch in iter_text_batches(docs["text"]):
            for doc_idx, item_idx, match in index.matches(rule.shingles(text_batch)):
                pair = offset + doc_idx, item_idx
                best_matches[pair] = max(
                    best_matches.get(pair, match),
                    match,
                    key=lambda match: match["similarity"],
                )
        doc_indices, item_indices = (
            np.array(list(best_matches), np.int64).reshape(-1, 2).T
        )
        matches = pa.Table.from_pylist(list(best_matches.values()), _MATCH_SCHEMA)
        with_document = matches.append_column(
            "document", docs["document"].take(doc_indices)
        )
        return with_document.append_column(
            "item_id", items["item_id"].take(item_indices)
        )

    doc_block, doc_blocks = _blocks(candidates, block_bytes)
    item_block, item_blocks = _blocks(items, block_bytes)
    left = candidates.select(
        "*", doc_block.alias("doc_block"), item_blocks.alias("item_block")
    )
    right = items.select(
        "*", doc_blocks.alias("doc_block"), item_block.alias("item_block")
    )
    schema = (
        "similarity double, distance bigint, first_word bigint, words bigint,"
        f"document {dict(candidates.dtypes)['document']}, item_id {dict(items.dtypes)['item_id']}"
    )
    cogrouped = left.groupBy("doc_block", "item_block").cogroup(
        right.groupBy("doc_block", "item_block")
    )
    best = min_by(
        struct(*_MATCH_SCHEMA.names),
        struct(-col("similarity"), "first_word", "words", "distance"),
    )
    leaks = (
        cogrouped.applyInArrow(match_blocks, schema)
        .groupBy("document", "item_id")
        .agg(best.alias("best"))
    )
    return materialize(leaks.select("document", "item_id", "best.*"))


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag, a ``leaked_items`` count and the closest ``leak`` from :func:`find_leaks`.

    Existing columns with these names are replaced. The join never shuffles the text unless the caller selects it.
    """
    leaks = find_leaks(
        docs, benchmark, rule, id_column=id_column, text_column=text_column
    )
    closest = min_by(
        struct("item_id", *_MATCH_SCHEMA.names), struct(-col("similarity"), "item_id")
    )
    summary = leaks.groupBy("document").agg(
        count("*").alias("items"), closest.alias("closest")
    )
    match_col = unused_column_name(docs, "found")
    key_col = unused_column_name(docs, "key")
    match = col(match_col)
    lookup = lookup_side(summary.select(struct("*").alias(match_col)))
    flags = {
        "contaminated": match.isNotNull(),
        "leaked_items": zeroifnull(match["items"]),
        "leak": match["closest"],
    }
    keyed = docs.withColumn(key_col, document_key(id_column, text_column))
    return (
        keyed.join(lookup, col(key_col) == match["document"], "left")
        .withColumns(flags)
        .drop(match_col, key_col)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` detects a leak, leaving the rest unchanged."""
    leaks = find_leaks(
        docs, benchmark, rule, id_column=id_column, text_column=text_column
    )
    return join_findings(
        docs, document_key(id_column, text_column), leaks.select("document"), "anti"
    )


def _blocks(df: DataFrame, block_bytes: int) -> tuple[Column, Column]:
    """Return an expression for each row's block id and one that explodes into all block ids."""
    total_bytes = df.agg(
        F.sum(greatest(F.length("text"), lit(_MIN_ROW_BYTES)))
    ).first()[0]
    n_blocks = ceil((total_bytes or 1) / block_bytes)
    return pmod(F.hash(*df.columns), n_blocks), explode(
        sequence(lit(0), lit(n_blocks - 1))
    )


def _bitmap_positions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap word index and bit mask for each hash."""
    return (hashes >> 64 - _BITMAP_BITS + 6).view(np.int64), 1 << (hashes & 63).view(
        np.int64
    )


def _bitmap(word_indices: np.ndarray, bit_masks: np.ndarray) -> np.ndarray:
    bitmap = np.zeros(2**_BITMAP_BITS // 64, np.int64)
    np.bitwise_or.at(bitmap, word_indices, bit_masks)
    return bitmap


def _known_weights(shingles: HashedTokens, bitmap: np.ndarray) -> np.ndarray:
    """Return each shingle's weight if it is in the bitmap (possibly as a false positive), and 0 otherwise."""
    word_indices, bit_masks = _bitmap_positions(shingles.hashes)
    return np.where(bitmap[word_indices] & bit_masks, shingles.byte_counts, 0)


def _total_weights(shingles: HashedTokens) -> np.ndarray:
    return np.diff(prefix_sums(shingles.byte_counts)[shingles.bounds])


def _summarize_benchmark(items: DataFrame, rule: LeakRule) -> tuple[np.ndarray, float]:
    """Return the bitmap of all item shingles and the minimum item weight. Collects at most one row per bitmap word."""

    def to_bitmap_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shingles in (
            rule.shingles(texts)
            for batch in batches
            for _, texts in iter_text_batches(batch["text"])
        ):
            weights = np.repeat(
                _total_weights(shingles), np.diff(shingles.bounds)
            ).astype(float)
            yield pa.record_batch(
                [*_bitmap_positions(shingles.hashes), weights],
                ["word", "bit", "weight"],
            )

    entries = items.select("text").mapInArrow(
        to_bitmap_entries, "word bigint, bit bigint, weight double"
    )
    summary = entries.groupBy("word").agg(bit_or("bit"), F.min("weight")).toArrow()
    word_indices, bit_masks, weights = (column.to_numpy() for column in summary.columns)
    return _bitmap(word_indices, bit_masks), weights.min(initial=np.inf)


def _find_candidate_texts(
    texts: DataFrame, items: DataFrame, rule: LeakRule
) -> DataFrame:
    """Prefilter to texts with a region dense enough in benchmark shingles to contain a matching window.

    In a matching window, benchmark shingles make up at least ``similarity`` of both its weight and the item's.
    Penalizing every shingle by ``similarity / 2`` of its weight therefore still leaves the cumulative score
    increasing over that window by at least ``similarity / 2`` of the item's weight.
    """
    bitmap, min_item_weight = _summarize_benchmark(items, rule)
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)
    penalty = rule.similarity / 2

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_candidate = np.zeros(len(batch), bool)
            for offset, text_batch in iter_text_batches(batch["text"]):
                shingles = rule.shingles(text_batch)
                known_weights = _known_weights(shingles, broadcast_bitmap.value)
                cumulative_score = prefix_sums(
                    known_weights - penalty * shingles.byte_counts
                )
                score_gain = (
                    cumulative_score - np.minimum.accumulate(cumulative_score)
                )[1:]
                hits = np.flatnonzero(
                    (known_weights > 0) & (score_gain > penalty * min_item_weight - 1)
                )
                is_candidate[
                    offset + np.searchsorted(shingles.bounds, hits, "right") - 1
                ] = True
            yield batch.filter(is_candidate)

    return texts.mapInArrow(filter_candidates, texts.schema)


def weighted_jaccard(
    left: HashedTokens, left_span: slice, right: HashedTokens, right_span: slice
) -> float:
    """Compute the weighted Jaccard similarity of two spans: sum(min weight) / sum(max weight) over all shingles."""
    hashes = np.concatenate([left.hashes[left_span], right.hashes[right_span]])
    signed = np.concatenate(
        [left.byte_counts[left_span], -right.byte_counts[right_span]]
    )
    diff = np.abs(np.bincount(np.unique(hashes, return_inverse=True)[1], signed)).sum()
    total = np.abs(signed).sum()
    return (total - diff) / (total + diff)


class _ItemIndex:
    """Search index over one block of benchmark items, with a Hamming index per item length."""

    def __init__(self, rule: LeakRule, texts: list[bytes]):
        self._rule = rule
        self._items = rule.shingles(texts)
        hashes, weights, bounds = self._items
        self._bitmap = _bitmap(*_bitmap_positions(hashes))
        self._prints = compute_fingerprints(hashes, weights, bounds[:-1], bounds[1:])
        lengths = np.diff(bounds)
        totals = _total_weights(self._items)
        self._by_length = {}
        for length in np.unique(lengths[lengths > 0]):
            indices = np.flatnonzero(lengths == length)
            self._by_length[length] = (
                indices,
                totals[indices].min(),
                HammingIndex(self._prints[indices], rule.radius),
            )

    def matches(self, texts: HashedTokens) -> Iterator[tuple[int, int, dict]]:
        """Yield (text index, item index, match details) for each matching window, in start order for each item."""
        text_ids = np.repeat(np.arange(len(texts.bounds) - 1), np.diff(texts.bounds))
        for (items, _, index), (starts, ends, simhashes) in zip(
            self._by_length.values(), self._windows(texts, text_ids)
        ):
            for window_idx, neighbor_idx in zip(*index.within_radius(simhashes)):
                item_idx = items[neighbor_idx]
                start = starts[window_idx]
                end = ends[window_idx]
                item_span = slice(*self._items.bounds[item_idx : item_idx + 2])
                similarity = weighted_jaccard(
                    texts, slice(start, end), self._items, item_span
                )
                if similarity >= self._rule.similarity:
                    match = {
                        "similarity": similarity,
                        "distance": int(
                            simhashes[window_idx] ^ self._prints[item_idx]
                        ).bit_count(),
                        "first_word": start - texts.bounds[text_ids[start]],
                        "words": end - start + self._rule.shingle_words - 1,
                    }
                    yield text_ids[start], item_idx, match

    def _windows(
        self, texts: HashedTokens, text_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each item length, yield the starts, ends and fingerprints of windows that pass the bitmap prefilter."""
        positions = np.arange(len(text_ids))
        text_ends = texts.bounds[text_ids + 1]
        is_first = positions == texts.bounds[text_ids]
        cum_total = prefix_sums(texts.byte_counts)
        cum_known = prefix_sums(_known_weights(texts, self._bitmap))
        for length, (_, min_weight, _) in self._by_length.items():
            ends = np.minimum(positions + length, text_ends)
            upper_bound = (cum_known[ends] - cum_known[:-1]) / np.maximum(
                cum_total[ends] - cum_total[:-1], min_weight
            )
            starts = np.flatnonzero(
                (upper_bound >= self._rule.similarity)
                & (is_first | (ends - positions == length))
            )
            ends = ends[starts]
            depth = np.cumsum(
                np.bincount(starts, minlength=len(cum_total))
                - np.bincount(ends, minlength=len(cum_total))
            )
            covered = np.flatnonzero(depth)
            spans = np.searchsorted(covered, starts), np.searchsorted(covered, ends)
            yield starts, ends, compute_fingerprints(
                texts.hashes[covered], texts.byte_counts[covered], *spans
            )
