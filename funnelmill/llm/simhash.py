"""SimHash fingerprints for shingle windows, and an index that finds all fingerprints within a Hamming radius."""

from itertools import pairwise

import numpy as np

from funnelmill.llm.words import concat_ranges, prefix_sums

FINGERPRINT_BITS = 64

# Bit offsets that split a fingerprint into index blocks.
_BLOCK_EDGES = (0, 11, 22, 33, 44, 54, FINGERPRINT_BITS)


def compute_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute each window's SimHash, setting each bit by a strict weighted majority vote of its shingle hashes.

    Votes are computed from prefix sums, so the cost per window is independent of its length.
    """
    cumulative_weights = prefix_sums(weights)
    thresholds = (cumulative_weights[ends] - cumulative_weights[starts]) // 2
    fingerprints = np.zeros(len(starts), np.uint64)
    for bit in range(FINGERPRINT_BITS):
        votes = prefix_sums((hashes >> bit & 1).view(np.int64) * weights)
        fingerprints |= (votes[ends] - votes[starts] > thresholds).astype(
            np.uint64
        ) << bit
    return fingerprints


class HammingIndex:
    """Multi-index hashing, following Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012).

    Each block has a Hamming distance tolerance, and exceeding all of them requires ``radius + 1`` differing bits.
    Two fingerprints within the radius are thus within tolerance in at least one block, so there are no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._prints = fingerprints
        self._radius = radius
        self._blocks = []
        for block_index, (start_bit, end_bit) in enumerate(pairwise(_BLOCK_EDGES)):
            tolerance = (radius - block_index) // (len(_BLOCK_EDGES) - 1)
            block_values = np.arange(1 << end_bit - start_bit, dtype=np.uint16)
            flip_masks = block_values[np.bitwise_count(block_values) <= tolerance]
            keys = (
                (fingerprints >> start_bit & block_values[-1]).astype(np.uint16)[
                    :, None
                ]
                ^ flip_masks
            ).ravel()
            postings = np.repeat(
                np.arange(len(fingerprints), dtype=np.int32), len(flip_masks)
            )
            offsets = prefix_sums(np.bincount(keys, minlength=len(block_values)))
            self._blocks.append(
                (
                    start_bit,
                    block_values[-1],
                    offsets,
                    postings[np.argsort(keys, kind="stable")],
                )
            )

    def within_radius(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and stored fingerprint indices of all pairs within the Hamming radius."""
        encoded_pairs = [np.empty(0, np.int64)]
        batch_size = max(2**22 // len(self._prints), 1)
        for batch_start in range(0, len(queries), batch_size):
            for start_bit, mask, offsets, postings in self._blocks:
                keys = (
                    queries[batch_start : batch_start + batch_size] >> start_bit & mask
                ).astype(np.int64)
                counts = offsets[keys + 1] - offsets[keys]
                query_indices = np.repeat(batch_start + np.arange(len(keys)), counts)
                candidate_indices = postings[
                    np.repeat(offsets[keys], counts) + concat_ranges(counts)
                ]
                is_match = (
                    np.bitwise_count(
                        queries[query_indices] ^ self._prints[candidate_indices]
                    )
                    <= self._radius
                )
                encoded_pairs.append(
                    query_indices[is_match] * len(self._prints)
                    + candidate_indices[is_match]
                )
        return np.divmod(np.unique(np.concatenate(encoded_pairs)), len(self._prints))
