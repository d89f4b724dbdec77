"""Logistic regression on hashed features, using preconditioned L-BFGS to converge in few passes over the data.

It minimizes the same loss as Spark ML's ``LogisticRegression`` without standardization. That estimator needs hundreds
of passes here, and more as the data grows, because common features are nearly collinear: first and last touches usually
share an account, and the words of a long text co-occur whenever it is sent. The optimizer is therefore preconditioned
with the co-occurrence counts of common features and a sample of the long examples. Preconditioning only speeds up
convergence; every pass still computes the loss and gradient over all examples.
"""

import logging
import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import add
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

log = logging.getLogger(__name__)

# The preconditioner uses exact co-occurrence counts for this many features, and only a bound for the rest.
COMMON_SLOTS = 512

# An example with more features than this is considered long. The preconditioner uses a sample of them in full.
LONG_EXAMPLE_SLOTS = 64
LONG_EXAMPLE_SAMPLE_SIZE = 256

# Number of steps in the L-BFGS history, which is also the window for the convergence check.
LBFGS_HISTORY_SIZE = 10

_MIN_STEP_SIZE = 1e-6
_RELATIVE_EPSILON = 1e-13


class _ExampleBlock(NamedTuple):
    """A batch of examples in a CSR-like layout: concatenated feature indices and each example's start offset.

    The first index of every example is the intercept.
    """

    slots: np.ndarray
    starts: np.ndarray
    labels: np.ndarray | None = None

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.slots))


def _build_block(indices: pa.Array, intercept: int) -> _ExampleBlock:
    lengths = indices.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    return _ExampleBlock(
        np.insert(indices.flatten().to_numpy(), starts, intercept),
        starts + np.arange(len(starts)),
    )


@dataclass(frozen=True)
class Model:
    """A fitted logistic regression model.

    Attributes:
        classes: The distinct training labels, in ascending order.
        contrasts: The contribution of each row of ``weights`` to the margin of each class.
        weights: One column per feature, plus a final column for the intercept.
    """

    classes: np.ndarray
    contrasts: np.ndarray
    weights: np.ndarray

    def log_chances(self, block: _ExampleBlock) -> np.ndarray:
        """Return log probabilities, with one row per class and one column per example."""
        sums = np.add.reduceat(
            self.weights.take(block.slots, axis=1), block.starts, axis=1
        )
        margins = np.einsum("kc,kn->cn", self.contrasts, sums)
        margins -= margins.max(axis=0)
        return margins - np.log(np.exp(margins).sum(axis=0))

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``slots`` with ``chances`` (probabilities indexed by label) and ``prediction`` (their argmax)."""
        broadcast_model = df.sparkSession.sparkContext.broadcast(self)

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = broadcast_model.value
            num_labels = max(model.classes[-1] + 1, 2)
            intercept = model.weights.shape[1] - 1
            for batch in batches:
                probs = np.zeros((len(batch), num_labels))
                probs[:, model.classes] = np.exp(
                    model.log_chances(_build_block(batch["slots"], intercept))
                ).T
                prob_lists = pa.ListArray.from_arrays(
                    np.arange(0, probs.size + 1, num_labels, np.int32), probs.ravel()
                )
                scored = batch.drop_columns("slots").append_column(
                    "chances", prob_lists
                )
                yield scored.append_column(
                    "prediction", pa.array(probs.argmax(axis=1), pa.int32())
                )

        fields = [
            StructField("chances", ArrayType(DoubleType())),
            StructField("prediction", IntegerType()),
        ]
        return df.mapInArrow(
            score_batches, StructType([*df.drop("slots").schema, *fields])
        )


def fit(
    examples: DataFrame,
    num_features: int,
    l2_penalty: float,
    tolerance: float,
    max_iterations: int,
) -> Model:
    """Fit a model that predicts the integer ``label`` from ``slots``, an array of distinct feature indices.

    ``examples`` must be non-empty, with indices below ``num_features``. ``l2_penalty`` applies to the summed loss
    and does not regularize the intercept.

    Raises:
        RuntimeError: The relative improvement in the loss still exceeds ``tolerance`` after ``max_iterations``.
    """
    classes, class_counts = np.array(
        sorted(examples.groupBy("label").count().collect()), dtype=np.int64
    ).T
    priors = class_counts / class_counts.sum()
    penalties = np.append(np.full(num_features, l2_penalty), 0.0)
    contrasts, variances = _compute_contrasts(classes, priors)
    initial_weights = np.zeros((len(contrasts), num_features + 1))
    if len(classes) == 1:
        return Model(classes, contrasts, initial_weights)
    blocks = _blocks(examples, num_features).persist(StorageLevel.MEMORY_AND_DISK)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sums = _tree_sum(blocks, _loss_and_gradient, Model(classes, contrasts, weights))
        l2_grad = penalties * weights
        return (
            sums[0] + _dot(l2_grad, weights) / 2,
            sums[1:].reshape(weights.shape) + l2_grad,
        )

    try:
        precondition = _build_preconditioner(blocks, variances, penalties)
        weights, losses = _minimize(
            objective, initial_weights, precondition, tolerance, max_iterations
        )
    finally:
        blocks.unpersist()
    log.info(
        "Fitted in %d iterations, to a mean loss of %.9f.",
        len(losses) - 1,
        losses[-1] / class_counts.sum(),
    )
    return Model(classes, contrasts, weights)


def _compute_contrasts(
    classes: np.ndarray, priors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return uncorrelated contrasts between the class margins, and the label variance along each."""
    if list(classes) == [0, 1]:
        return np.array([[0.0, 1.0]]), priors.prod(keepdims=True)
    variances, eigenvectors = np.linalg.eigh(np.diag(priors) - np.outer(priors, priors))
    return eigenvectors.T[1:], variances[1:]


def _blocks(examples: DataFrame, intercept: int) -> RDD:
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _build_block(batch["slots"], intercept)._replace(
                labels=batch["label"].to_numpy()
            )
            yield pa.record_batch(
                [[array.astype(np.int32).tobytes()] for array in block],
                names=_ExampleBlock._fields,
            )

    packed = examples.select("slots", "label").mapInArrow(
        pack, "slots binary, starts binary, labels binary"
    )
    # Each task returns a full gradient, so use one partition per core. Every pass waits for the largest partition.
    repartitioned = packed.repartition(
        examples.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned.rdd.map(
        lambda row: _ExampleBlock(*(np.frombuffer(buffer, np.int32) for buffer in row))
    )


def _tree_sum(
    blocks: RDD, partition_func: Callable[..., np.ndarray], argument: object
) -> np.ndarray:
    """Sum ``partition_func(argument, partition)`` over all partitions, with a reduce fan-in of at most about 32."""
    broadcast_arg = blocks.context.broadcast(argument)
    try:
        partial_sums = blocks.mapPartitions(
            lambda partition: [partition_func(broadcast_arg.value, partition)]
        )
        return partial_sums.treeReduce(
            add, depth=1 + int(math.log(blocks.getNumPartitions(), 32))
        )
    finally:
        broadcast_arg.destroy()


def _loss_and_gradient(model: Model, blocks: Iterable[_ExampleBlock]) -> np.ndarray:
    sums = np.zeros(1 + model.weights.size)
    for block in blocks:
        log_probs = model.log_chances(block)
        lengths = block.lengths
        one_hot_labels = model.classes[:, None] == block.labels
        sums[0] -= log_probs[one_hot_labels].sum()
        residuals = np.einsum(
            "kc,cn->kn", model.contrasts, np.exp(log_probs) - one_hot_labels
        )
        for gradient, residual in zip(sums[1:].reshape(model.weights.shape), residuals):
            # ``np.add.at`` is many times slower on values derived from unpickled arrays, such as the model's.
            gradient += np.bincount(
                block.slots, residual.repeat(lengths), len(gradient)
            )
    return sums


def _count_features(size: int, blocks: Iterable[_ExampleBlock]) -> np.ndarray:
    return sum(
        (np.bincount(block.slots, minlength=size) for block in blocks),
        np.zeros(size, np.int64),
    )


def _count_feature_pairs(
    places: np.ndarray, blocks: Iterable[_ExampleBlock]
) -> np.ndarray:
    """Count how often each feature precedes each other feature within an example.

    ``places`` maps each feature to its index in the result matrix, or to -1 to exclude it.
    """
    size = places.max() + 1
    pair_counts = np.zeros(size * size, np.int64)
    for block in blocks:
        indices = places[block.slots]
        example_ids = np.arange(len(block.starts)).repeat(block.lengths)[indices >= 0]
        indices = indices[indices >= 0]
        num_following = (
            np.bincount(example_ids).cumsum()[example_ids]
            - np.arange(len(example_ids))
            - 1
        )
        pair_starts = np.arange(len(example_ids))
        for offset in range(1, num_following.max() + 1):
            pair_starts = pair_starts[num_following[pair_starts] >= offset]
            np.add.at(
                pair_counts,
                indices[pair_starts] * size + indices[pair_starts + offset],
                1,
            )
    return pair_counts.reshape(size, size)


def _count_rare_cooccurrences(
    rare: np.ndarray, blocks: Iterable[_ExampleBlock]
) -> np.ndarray:
    """Count each feature's co-occurrences with ``rare`` features across all examples.

    Scaling by these counts splits a single optimizer step among the words of a long text.
    """
    cooccurrences = np.zeros(len(rare), np.int64)
    for block in blocks:
        rare_per_example = np.add.reduceat(
            rare[block.slots], block.starts, dtype=np.int64
        )
        np.add.at(cooccurrences, block.slots, rare_per_example.repeat(block.lengths))
    return cooccurrences


def _invert_in_place(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix in place. ``np.linalg.inv`` starts threads that stall on a busy machine."""
    for index, row in enumerate(matrix):
        column = matrix[:, index].copy()
        matrix[:, index], row[index] = 0, 1
        row /= column[index]
        column[index] = 0
        matrix -= np.outer(column, row)
    return matrix


def _extract_long_examples(block: _ExampleBlock) -> list[np.ndarray]:
    mask = block.lengths > LONG_EXAMPLE_SLOTS
    return [
        block.slots[start : start + size].copy()
        for start, size in zip(block.starts[mask], block.lengths[mask])
    ]


def _drop_sampled_features(sampled: np.ndarray, block: _ExampleBlock) -> _ExampleBlock:
    """Drop the ``sampled`` features from the block's long examples, always keeping the intercept."""
    keep_mask = ~(
        sampled[block.slots]
        & (block.lengths > LONG_EXAMPLE_SLOTS).repeat(block.lengths)
    )
    keep_mask[block.starts] = True
    return _ExampleBlock(block.slots[keep_mask], keep_mask.cumsum()[block.starts] - 1)


def _build_preconditioner(
    blocks: RDD, variances: np.ndarray, penalties: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that multiplies a gradient by an approximate inverse Hessian of the loss.

    A repeated long text adds curvature in only one direction. A per-feature bound would also damp its features
    wherever else they occur, so the sampled examples are included in full using the Woodbury identity.
    """
    long_examples = blocks.flatMap(_extract_long_examples)
    sample = long_examples.takeOrdered(LONG_EXAMPLE_SAMPLE_SIZE, crc32)
    if not sample:
        return _build_count_preconditioner(blocks, variances, penalties)
    size = len(penalties)
    indices = np.concatenate(sample)
    lengths = np.array([len(example) for example in sample])
    pruned_blocks = blocks.map(
        partial(_drop_sampled_features, np.bincount(indices, minlength=size) > 0)
    )
    count_preconditioner = _build_count_preconditioner(
        pruned_blocks, variances, penalties
    )

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            weights.take(indices, axis=1), lengths.cumsum() - lengths, axis=1
        )

    indicators = (
        np.tile(np.bincount(example, minlength=size), (len(variances), 1))
        for example in sample
    )
    grams = np.stack(
        [compute_margins(count_preconditioner(x.astype(float))) for x in indicators],
        axis=1,
    )
    ridge = np.eye(len(sample)) * len(sample) / long_examples.count()
    inverses = np.array(
        [
            _invert_in_place(gram + ridge / variance)
            for gram, variance in zip(grams, variances)
        ]
    )

    def precondition(gradient: np.ndarray) -> np.ndarray:
        correction = np.einsum(
            "kij,kj->ki", inverses, compute_margins(count_preconditioner(gradient))
        )
        return count_preconditioner(
            gradient
            - [np.bincount(indices, row.repeat(lengths), size) for row in correction]
        )

    return precondition


def _build_count_preconditioner(
    blocks: RDD, variances: np.ndarray, penalties: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a preconditioner from the co-occurrence counts of common features and a diagonal bound for the rest.

    See :func:`_build_preconditioner`.
    """
    counts = _tree_sum(blocks, _count_features, len(penalties))
    common = np.argsort(-counts, kind="stable")[
        : min(COMMON_SLOTS, np.count_nonzero(counts))
    ]
    index_map = np.full(len(counts), -1)
    index_map[common] = np.arange(len(common))
    pair_counts = _tree_sum(blocks, _count_feature_pairs, index_map)
    gram = pair_counts + pair_counts.T + np.diag(counts[common])
    inverses = np.array(
        [
            _invert_in_place(variance * gram + np.diag(penalties[common]))
            for variance in variances
        ]
    )
    curvatures = (
        np.outer(variances, _tree_sum(blocks, _count_rare_cooccurrences, index_map < 0))
        + penalties
    )
    curvatures[:, common] = 1

    def precondition(gradient: np.ndarray) -> np.ndarray:
        scaled = gradient / curvatures
        scaled[:, common] = np.einsum("kij,kj->ki", inverses, gradient[:, common])
        return scaled

    return precondition


_dot = partial(np.einsum, "ij,ij->")


def _lbfgs_direction(
    gradient: np.ndarray, history: deque, precondition: Callable
) -> np.ndarray:
    """Compute the L-BFGS search direction by two-loop recursion over recent steps and gradient differences."""
    direction, alphas = -gradient, []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_diff
    direction = precondition(direction)
    if history:
        _, grad_diff, curvature = history[-1]
        direction *= curvature / _dot(grad_diff, precondition(grad_diff))
    for (step, grad_diff, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - _dot(grad_diff, direction) / curvature) * step
    return direction


def _minimize(
    objective: Callable,
    weights: np.ndarray,
    precondition: Callable,
    tolerance: float,
    max_iterations: int,
) -> tuple[np.ndarray, list[float]]:
    """Minimize ``objective`` with L-BFGS and return the weights and the loss history, including the initial loss."""
    loss, gradient = objective(weights)
    losses = [loss]
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        direction = _lbfgs_direction(gradient, history, precondition)
        step_size = 1.0
        expected_decrease = -_dot(gradient, direction)
        converged = (
            len(losses) > LBFGS_HISTORY_SIZE
            and losses[-LBFGS_HISTORY_SIZE - 1] - loss < tolerance * loss
        )
        if converged or expected_decrease <= _RELATIVE_EPSILON * loss:
            return weights, losses
        while step_size >= _MIN_STEP_SIZE:
            loss, next_gradient = objective(weights + step_size * direction)
            if loss <= losses[-1] - 1e-4 * step_size * expected_decrease:
                break
            step_size /= 3
        else:
            break
        step = step_size * direction
        grad_diff = next_gradient - gradient
        history.append((step, grad_diff, _dot(step, grad_diff)))
        weights, gradient = weights + step, next_gradient
        losses.append(loss)
    raise RuntimeError(f"The model did not converge in {len(losses) - 1} iterations.")
