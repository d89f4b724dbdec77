"""Task-local comparison of a block of shingle sets using bottom-k sketches.

Each set is a sorted array of hashes, so its sketch is its first k values.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np

# Maximum probability that the sketch filters miss a pair whose similarity is exactly at the threshold.
FALSE_NEGATIVE_PROBABILITY = 1e-9

_PADDING = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Likeness:
    """Near-duplicate detection parameters, including the minimum sketch similarity estimate for a candidate pair."""

    jaccard: Fraction
    shingle_words: int
    sketch_size: int
    least_estimate: Fraction

    @classmethod
    def of(cls, threshold: float, shingle_words: int, sketch_size: int) -> "Likeness":
        """Build the parameters, deriving the minimum estimate from the binomial tail of the sketch overlap."""
        if not 0 < threshold <= 1 or shingle_words < 1 or sketch_size < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and shingles and sketches need a positive size."
            )
        jaccard = Fraction(threshold).limit_denominator(10**6)
        probs = (
            comb(sketch_size, n) * jaccard**n * (1 - jaccard) ** (sketch_size - n)
            for n in range(sketch_size)
        )
        min_overlap = sum(
            tail <= FALSE_NEGATIVE_PROBABILITY for tail in accumulate(probs)
        )
        if not min_overlap:
            raise ValueError(
                f"Sketches of {sketch_size} values are too small for a threshold of {threshold}."
            )
        return cls(
            jaccard, shingle_words, sketch_size, Fraction(min_overlap, sketch_size)
        )


def ratio_at_least(numerator, denominator, threshold: Fraction):
    """Check ``numerator / denominator >= threshold`` for integer arrays or columns, without rounding error."""
    return numerator * threshold.denominator >= denominator * threshold.numerator


def count_sketch_overlaps(sketches: np.ndarray) -> np.ndarray:
    """Count the hashes shared by each pair of sketches, using an inverted index."""
    rows, cols = np.nonzero(sketches != _PADDING)
    _, hash_ids, counts = np.unique(
        sketches[rows, cols], return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    entry_mask = is_shared[hash_ids]
    incidence = np.zeros((len(sketches), is_shared.sum()), np.float32)
    incidence[rows[entry_mask], (np.cumsum(is_shared) - 1)[hash_ids[entry_mask]]] = 1
    return (incidence @ incidence.T).astype(np.int64)


def union_sketches(
    sketch: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared and total hash counts in the bottom-k union of ``sketch`` with each of ``others``.

    Their ratio estimates the Jaccard similarity of the two sets.
    """
    merged = np.sort(np.hstack([np.broadcast_to(sketch, others.shape), others]))
    is_duplicate = np.zeros(merged.shape, bool)
    is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
    in_bottom_k = (np.cumsum(~is_duplicate, axis=1) <= len(sketch)) & (
        merged != _PADDING
    )
    return (in_bottom_k & is_duplicate).sum(axis=1), (in_bottom_k & ~is_duplicate).sum(
        axis=1
    )


def intersection_sizes(values: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Return the exact intersection size of the non-empty set ``values`` with each of ``others``."""
    other_values = np.concatenate(others)
    is_match = (
        values.take(np.searchsorted(values, other_values), mode="clip") == other_values
    )
    return np.add.reduceat(
        is_match, np.cumsum([0, *map(len, others[:-1])]), dtype=np.int64
    )


def label_similarity_components(
    sets: list[np.ndarray], connected: np.ndarray, config: Likeness
) -> np.ndarray:
    """Label non-empty sets by connected component. Sets flagged in ``connected`` start in the same component.

    Candidate pairs come from sketch overlaps, are filtered by their union sketch and are verified on the full sets.
    Pairs already in the same component are skipped, so a block of n near duplicates takes n - 1 comparisons.
    """
    sizes = np.array([len(values) for values in sets])
    sketch_sizes = np.minimum(sizes, config.sketch_size)
    sketches = np.full((len(sets), config.sketch_size), _PADDING)
    for sketch, values, count in zip(sketches, sets, sketch_sizes):
        sketch[:count] = values[:count]
    candidates = np.triu(
        ratio_at_least(
            count_sketch_overlaps(sketches),
            np.maximum.outer(sketch_sizes, sketch_sizes),
            config.least_estimate,
        ),
        1,
    )
    candidates &= ratio_at_least(
        np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes), config.jaccard
    )

    labels = np.where(connected, connected.argmax(), np.arange(len(sets)))
    for i in np.flatnonzero(candidates.any(axis=1)):
        others = np.flatnonzero(candidates[i] & (labels != labels[i]))
        if len(others):
            others = others[
                ratio_at_least(
                    *union_sketches(sketches[i], sketches[others]),
                    config.least_estimate,
                )
            ]
        if len(others):
            overlaps = intersection_sizes(sets[i], [sets[j] for j in others])
            matches = others[
                ratio_at_least(
                    overlaps, sizes[i] + sizes[others] - overlaps, config.jaccard
                )
            ]
            labels[np.isin(labels, labels[matches])] = labels[i]
    return labels
