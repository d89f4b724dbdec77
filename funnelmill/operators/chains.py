"""Expected visits in an absorbing Markov chain.

The series Q + Q^2 + Q^3 + ... of the transition matrix is computed by repeated squaring. This avoids subtraction,
so rounding errors cannot produce spurious rows for unreachable states.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from funnelmill.sources.scratch import LoopState

# Chains with at most this many transitions are computed on the driver; larger ones use distributed joins.
MAX_LOCAL_TRANSITIONS = 500

_EPSILON = 1e-18


def compute_expected_visits(
    transitions: DataFrame, max_local_transitions: int = MAX_LOCAL_TRANSITIONS
) -> DataFrame:
    """Compute the expected number of subsequent ``visits`` to ``target`` from ``source`` before absorption.

    ``transitions`` has string columns ``source`` and ``target`` and a ``probability``. A state's absorption
    probability is 1 minus the sum of its outgoing probabilities. Absorption must be reachable from every state.
    """
    local_transitions = transitions.select("source", "target", "probability").take(
        max_local_transitions + 1
    )
    if len(local_transitions) > max_local_transitions:
        return _sum_by_joins(transitions)

    states = sorted(
        {state for source, target, _ in local_transitions for state in (source, target)}
    )
    power = np.zeros((len(states), len(states)))
    for source, target, probability in local_transitions:
        power[states.index(source), states.index(target)] = probability
    total = power
    while power.max(initial=0) > _EPSILON:
        total, power = total + power @ total, power @ power
    visits = [
        (states[row], states[column], float(total[row, column]))
        for row, column in zip(*total.nonzero())
    ]
    return transitions.sparkSession.createDataFrame(
        visits, "source string, target string, visits double"
    )


def _sum_by_joins(transitions: DataFrame) -> DataFrame:
    matrix = LoopState(
        transitions.selectExpr(
            "source", "target", "probability AS power", "probability AS visits"
        )
    )
    while not matrix.rows.filter(col("power") > _EPSILON).isEmpty():
        left_df = matrix.rows.filter("power > 0").selectExpr(
            "source", "target AS via", "power AS reach"
        )
        joined_df = left_df.join(matrix.rows.withColumnRenamed("source", "via"), "via")
        products = joined_df.selectExpr(
            "source", "target", "reach * power AS power", "reach * visits AS visits"
        )
        grouped = products.union(matrix.rows.withColumn("power", lit(0.0))).groupBy(
            "source", "target"
        )
        matrix.advance(
            grouped.agg(F.sum("power").alias("power"), F.sum("visits").alias("visits"))
        )
    return matrix.rows.drop("power")
