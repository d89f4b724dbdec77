"""Words and word shingles of texts, hashed to 64 bits with NumPy inside tasks."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import ifnull, lit, regexp_count, zeroifnull

WHITESPACE = b" \t\n\v\f\r"

# Text that is hashed at once: enough to hide the cost of a NumPy call, and little enough to stay in cache.
TEXT_BATCH_BYTES = 2**18

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX64_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class HashedTokens(NamedTuple):
    """The words or shingles of several texts. Those of text ``i`` lie from ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    byte_counts: np.ndarray
    bounds: np.ndarray


def word_count(text: Column | str) -> Column:
    """The number of runs between ASCII white space; 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("bigint")


def text_bytes(text: Column | str) -> Column:
    """A text as tasks take it: its bytes, which need not be valid UTF-8, and none for null."""
    return ifnull(text, lit("")).cast("binary")


def iter_text_batches(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of whole texts of about ``SLAB_BYTES``, each with the position of its first text."""
    first, slab, size = 0, [], 0
    for text in texts:
        slab.append(text.as_py())
        size += len(slab[-1]) + 1
        if size >= TEXT_BATCH_BYTES:
            yield first, slab
            first, slab, size = first + len(slab), [], 0
    if slab:
        yield first, slab


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit values in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX64_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX64_MULTIPLIERS[1]
    return values ^ (values >> 31)


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """``0, 1, ..., n - 1`` for each ``n`` of ``lengths``, one after the other."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """The sums of the first 0, 1, ..., n values."""
    return np.concatenate([[0], np.cumsum(values)])


def hash_words(texts: Sequence[bytes], separators: bytes = WHITESPACE) -> HashedTokens:
    """Hash the runs between ``separators``, with A to Z lower-cased. Words are read eight bytes at a time."""
    folding = (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )
    joined = b" ".join([b"", *texts, b" " * 8]).translate(folding)
    inside = np.frombuffer(joined, np.uint8) != ord(" ")
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]

    pieces = (ends - starts + 7) // 8
    piece_starts = np.repeat(starts, pieces) + 8 * concat_ranges(pieces)
    remaining = (np.repeat(ends, pieces) - piece_starts).astype(np.uint64)
    eight_bytes = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)
    own_bytes = eight_bytes[piece_starts] << (8 * (8 - np.minimum(remaining, 8)))
    hashes = np.add.reduceat(
        mix64(own_bytes + remaining * GOLDEN_RATIO_64), np.cumsum(pieces) - pieces
    )

    text_starts = prefix_sums(np.array([len(text) + 1 for text in texts], np.int64))
    return HashedTokens(hashes, ends - starts, np.searchsorted(starts, text_starts))


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every ``length`` consecutive values."""
    count = max(len(hashes) - length + 1, 0)
    combined = np.full(count, length, np.uint64)
    for place in range(length):
        combined = combined * GOLDEN_RATIO_64 + hashes[place : place + count]
    return mix64(combined)


def hash_shingles(
    texts: Sequence[bytes], length: int, separators: bytes = WHITESPACE
) -> HashedTokens:
    """Every run of ``length`` words of each text, in order. A shorter text has none."""
    words = hash_words(texts, separators)
    counts = np.maximum(np.diff(words.bounds) - length + 1, 0)
    starts = np.repeat(words.bounds[:-1], counts) + concat_ranges(counts)
    bytes_before = prefix_sums(words.byte_counts)
    byte_counts = bytes_before[starts + length] - bytes_before[starts]
    return HashedTokens(
        hash_ngrams(words.hashes, length)[starts], byte_counts, prefix_sums(counts)
    )


def shingle_sets(texts: Sequence[bytes], length: int) -> list[np.ndarray]:
    """The distinct shingles of each text, as sorted signed hashes. Fewer than ``length`` words are one shingle."""
    words = hash_words(texts)
    runs = hash_ngrams(words.hashes, length)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= length:
            shingles = runs[start : end - length + 1]
        else:
            shingles = hash_ngrams(words.hashes[start:end], max(end - start, 1))
        ordered = np.sort(shingles.view(np.int64))
        sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return sets
