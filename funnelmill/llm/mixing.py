"""Resample a corpus to target token counts using entropy balancing.

Among all sampling rates that meet the targets, entropy balancing selects those that minimise the token-weighted
KL divergence from the original corpus. Rates have the form ``min(max_copies, exp(sum of a document's multipliers))``,
with one Lagrange multiplier per target. Newton's method finds the multipliers by minimising the convex dual. Spark
aggregates its value, gradient and Hessian, so the data collected to the driver scales only with the targets.

Documents that match the same targets form a *stratum* and share a rate. Document text is never shuffled.
"""

import json
from collections.abc import Callable, Hashable, Mapping, Sequence
from math import isclose, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    exp,
    explode,
    floor,
    from_json,
    get,
    greatest,
    ifnull,
    least,
    lit,
    shiftright,
    size,
    struct,
    try_subtract,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegerType, StructType

from funnelmill.llm.frames import lookup_side, unused_column_name
from funnelmill.sources.scratch import materialize

# Target token counts, keyed by balancing column and then by column value.
Targets = Mapping[str, Mapping[Hashable, float]]

# Limit on aggregate rows collected to the driver: one per target and per pair of targets that share documents.
MAX_COLLECTED_TOTALS = 500_000

TOLERANCE = 1e-9
_MAX_EVALUATIONS = 100

# Each stratum is split into 2**_SLICE_BITS hash ranges (slices), so rounding only needs to sort one of them.
_SLICE_BITS = 14


class _DualEvaluation(NamedTuple):
    """The dual objective and its derivatives at one point. The Hessian is in COO format (rows, columns, values)."""

    value: float
    gradient: np.ndarray
    hessian: tuple[np.ndarray, np.ndarray, np.ndarray]


def token_totals(docs: DataFrame, column: str, tokens: Column) -> dict[Hashable, int]:
    """Return the total token count for each value of ``column``, including null."""
    totals_df = docs.groupBy(column).agg(zeroifnull(F.sum(tokens)))
    return {value: total for value, total in _collect_totals(totals_df)}


def allocate_token_budget(
    budget: float,
    weights: Mapping[Hashable, float],
    sizes: Mapping[Hashable, int],
    max_copies: int,
) -> dict[Hashable, float]:
    """Split a token budget by weight, capping each group at ``max_copies`` times its size and redistributing excess."""
    limits = {
        value: max_copies * sizes.get(value, 0)
        for value, weight in weights.items()
        if weight > 0
    }
    allocations = {}
    remaining_weight = sum(weights[value] for value in limits)
    for value in sorted(limits, key=lambda value: limits[value] / weights[value]):
        allocations[value] = float(
            min(limits[value], budget * weights[value] / remaining_weight)
        )
        budget = budget - allocations[value]
        remaining_weight = remaining_weight - weights[value]
    return allocations


def assign_sampling_rates(
    docs: DataFrame,
    targets: Targets,
    tokens: Column,
    *,
    max_copies: int = 2,
    identity: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add each row's sampling ``rate`` and its integer number of ``copies`` in the resampled corpus.

    ``targets`` may cover several columns, such as source and language, if their totals match. Null is treated
    as a regular value, and values without a positive target get zero copies. Infeasible targets raise
    ``ValueError``. Within a stratum, a hash of ``identity`` and ``seed`` selects the rows to round up, so the
    result is deterministic and the stratum's token count is within half a document of its target.

    Null ``tokens`` count as 0. Rows with the same identity are all counted and are rounded as one document.
    Existing ``rate`` and ``copies`` columns are replaced.
    """
    totals = [sum(column_targets.values()) for column_targets in targets.values()]
    if not totals or not isclose(min(totals), max(totals), rel_tol=TOLERANCE):
        raise ValueError(
            "Give targets for at least one column, and the same total for every column."
        )
    stratum = struct(
        *(col(column).alias(f"margin_{index}") for index, column in enumerate(targets))
    )
    row_hash = xxhash64(*identity, lit(seed))
    sizes_df = materialize(
        docs.select(
            stratum.alias("stratum"),
            row_hash.alias("draw"),
            zeroifnull(tokens).alias("tokens"),
        )
    )
    strata_df, target_tokens = _build_constrained_strata(sizes_df, targets)
    # By weak duality, the dual stays above this bound whenever the targets are feasible under the rate cap.
    lower_bound = totals[0] * (1 - log(max_copies) - 1e-6)
    multipliers = _minimize(
        lambda x: _evaluate_dual(strata_df, x, target_tokens, max_copies),
        target_tokens,
        lower_bound,
    )
    rate = least(exp(_uncapped_log_rate(multipliers)), lit(float(max_copies)))
    plan_df = _with_cutoffs(
        strata_df.select("stratum", "tokens", rate.alias("rate")), sizes_df
    )

    plan_column = unused_column_name(docs, "plan")
    plan = col(plan_column)
    joined_df = docs.join(
        lookup_side(plan_df.select(struct("*").alias(plan_column))),
        stratum == plan["stratum"],
        "left",
    )
    copies = floor(plan["rate"]) + when(row_hash <= plan["cutoff"], 1).otherwise(0)
    output_columns = {
        "rate": zeroifnull(plan["rate"]),
        "copies": zeroifnull(copies).cast("int"),
    }
    return joined_df.withColumns(output_columns).drop(plan_column)


def explode_copies(balanced_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, then drop the ``copies`` and ``rate`` columns."""
    return balanced_df.withColumn(
        "copies", explode(array_repeat(lit(0), "copies"))
    ).drop("rate", "copies")


def _collect_totals(totals_df: DataFrame) -> list[Row]:
    rows = (
        totals_df.orderBy(totals_df.columns[0])
        .limit(MAX_COLLECTED_TOTALS + 1)
        .collect()
    )
    if len(rows) > MAX_COLLECTED_TOTALS:
        raise ValueError(
            f"A mix can be balanced on at most {MAX_COLLECTED_TOTALS:,} totals; set targets for coarser groups."
        )
    return rows


def _build_constrained_strata(
    sizes_df: DataFrame, targets: Targets
) -> tuple[DataFrame, np.ndarray]:
    """Return the strata with their ``tokens`` and ``constraints`` indices, and the token target of each constraint."""
    strata_df = sizes_df.groupBy("stratum").agg(F.sum("tokens").alias("tokens"))
    target_tokens = []
    stratum_schema = sizes_df.schema["stratum"].dataType
    for field, column_targets in zip(stratum_schema, targets.values()):
        positive_targets = {
            value: target for value, target in column_targets.items() if target > 0
        }
        schema = (
            StructType().add(field.name, IntegerType()).add("value", field.dataType)
        )
        lookup = pa.table(
            {
                field.name: len(target_tokens) + np.arange(len(positive_targets)),
                "value": list(positive_targets),
            }
        )
        lookup_df = sizes_df.sparkSession.createDataFrame(lookup, schema)
        strata_df = strata_df.join(
            lookup_df, col("stratum")[field.name].eqNullSafe(col("value"))
        ).drop("value")
        target_tokens += positive_targets.values()
    return materialize(
        strata_df.withColumn("constraints", array(*stratum_schema.names))
    ), np.array(target_tokens, float)


def _uncapped_log_rate(multipliers: np.ndarray) -> Column:
    """Return the log of a stratum's sampling rate before the cap is applied."""
    multiplier_array = from_json(lit(json.dumps(multipliers.tolist())), "array<double>")
    return aggregate(
        "constraints", lit(0.0), lambda acc, index: acc + get(multiplier_array, index)
    )


def _evaluate_dual(
    strata_df: DataFrame,
    multipliers: np.ndarray,
    target_tokens: np.ndarray,
    max_copies: int,
) -> _DualEvaluation:
    """Aggregate the dual's value, gradient and Hessian over the strata. The dual is linear beyond the rate cap."""
    log_rate = col("tilt")
    log_cap = lit(log(max_copies))
    expected_tokens = col("tokens") * exp(least(log_rate, log_cap))
    dual_term = (
        expected_tokens
        * (1 + greatest(log_rate - log_cap, lit(0.0)))
        / size("constraints")
    )
    log_rates_df = strata_df.withColumn("tilt", _uncapped_log_rate(multipliers))
    entries_df = log_rates_df.withColumn("row", explode("constraints")).withColumn(
        "column", explode("constraints")
    )
    totals_df = entries_df.groupBy("row", "column").agg(
        F.sum(dual_term),
        F.sum(expected_tokens),
        F.sum(when(log_rate <= log_cap, expected_tokens).otherwise(0.0)),
    )
    rows, columns, dual_terms, token_sums, hessian_values = (
        np.array(_collect_totals(totals_df), float).reshape(-1, 5).T
    )
    rows, columns, is_diagonal = rows.astype(int), columns.astype(int), rows == columns
    gradient = (
        np.bincount(rows[is_diagonal], token_sums[is_diagonal], len(target_tokens))
        - target_tokens
    )
    return _DualEvaluation(
        dual_terms[is_diagonal].sum() - multipliers @ target_tokens,
        gradient,
        (rows, columns, hessian_values),
    )


def _minimize(
    evaluate: Callable[[np.ndarray], _DualEvaluation],
    target_tokens: np.ndarray,
    lower_bound: float,
) -> np.ndarray:
    """Minimise the dual using Newton's method with a backtracking line search."""

    def relative_error(dual: _DualEvaluation) -> float:
        return np.abs(dual.gradient / target_tokens).max(initial=0)

    multipliers = np.zeros(len(target_tokens))
    step_size = 1.0
    current = evaluate(multipliers)
    for _ in range(_MAX_EVALUATIONS):
        if relative_error(current) <= TOLERANCE:
            return multipliers
        if current.value < lower_bound:
            break
        # Multi-column targets are linearly dependent, so the Hessian needs a ridge term. It shrinks with the error.
        step = step_size * _newton_step(
            current, 0.1 * min(relative_error(current), 1) * target_tokens
        )
        trial = evaluate(multipliers + step)
        is_flat = isclose(trial.value, current.value, rel_tol=1e-12)
        if trial.value <= current.value + 1e-4 * (current.gradient @ step) or (
            is_flat and relative_error(trial) < relative_error(current)
        ):
            multipliers = multipliers + step
            current = trial
            step_size = 1.0
        else:
            step_size /= 2
    raise ValueError(
        f"The targets cannot be met: one is still missed by {relative_error(current):.2%}."
    )


def _newton_step(dual: _DualEvaluation, ridge: np.ndarray) -> np.ndarray:
    """Solve ``(Hessian + ridge) step = -gradient`` by conjugate gradients with a Jacobi (diagonal) preconditioner."""
    rows, columns, values = dual.hessian
    diagonal = np.bincount(rows, values * (rows == columns), len(ridge)) + ridge
    step = np.zeros(len(ridge))
    residual = -dual.gradient
    direction = residual / diagonal
    norm_sq = initial_norm_sq = residual @ direction
    for _ in range(2 * len(ridge)):
        hessian_product = (
            np.bincount(rows, values * direction[columns], len(ridge))
            + ridge * direction
        )
        step_size = norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        norm_sq, prev_norm_sq = residual @ (residual / diagonal), norm_sq
        if norm_sq <= 1e-16 * initial_norm_sq:
            break
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return step


def _with_cutoffs(strata_df: DataFrame, sizes_df: DataFrame) -> DataFrame:
    """Return each stratum's ``rate`` and ``cutoff``, the largest row hash (``draw``) that is rounded up.

    Rows are rounded up in hash order until the token budget for the fractional part of the rate is exhausted.
    Per-slice totals identify the hash range containing the cutoff, which avoids fully sorting a skewed stratum.
    """
    tokens, budget = col("tokens"), col("spare")

    def sum_preceding_tokens(order_column: str) -> Column:
        return (
            F.sum(tokens).over(Window.partitionBy("stratum").orderBy(order_column))
            - tokens
        )

    sliced_df = sizes_df.withColumn("slice", shiftright("draw", 64 - _SLICE_BITS))
    budgets_df = strata_df.select(
        "stratum", (tokens * (col("rate") % 1)).alias("spare")
    )
    totals_df = (
        sliced_df.groupBy("stratum", "slice")
        .agg(F.sum(tokens).alias("tokens"))
        .join(budgets_df, "stratum")
    )
    boundary_df = totals_df.withColumn(
        "spare", budget - sum_preceding_tokens("slice")
    ).filter((budget > 0) & (budget <= tokens))
    boundary_lookup_df = lookup_side(materialize(boundary_df.drop("tokens")))

    hash_groups = sliced_df.join(boundary_lookup_df, ["stratum", "slice"]).groupBy(
        "stratum", "spare", "draw"
    )
    flagged_df = hash_groups.agg(F.sum(tokens).alias("tokens")).withColumn(
        "fits", sum_preceding_tokens("draw") + tokens / 2 < budget
    )
    cutoff = ifnull(
        F.max(when(col("fits"), col("draw"))), try_subtract(F.min("draw"), lit(1))
    )
    cutoffs_df = flagged_df.groupBy("stratum").agg(cutoff.alias("cutoff"))
    return materialize(
        strata_df.select("stratum", "rate").join(cutoffs_df, "stratum", "left")
    )
