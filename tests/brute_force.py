"""Single-machine reference implementations for results that cannot be expressed in SQL."""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pandas as pd

from funnelmill.plain_sql import build_sql_query
from tests.support import run_sql


def table(statement: str, data_dir: str) -> pd.DataFrame:
    """Run a SQL statement and return the result as a pandas DataFrame."""
    return run_sql(build_sql_query(statement), data_dir).to_pandas()


def solve_pagerank(edges: dict[tuple, int], damping: float = 0.85) -> dict:
    """Compute PageRank by solving its linear system directly."""
    index = {
        node: i
        for i, node in enumerate(sorted({node for edge in edges for node in edge}))
    }
    weights = np.zeros((len(index), len(index)))
    for (source, target), weight in edges.items():
        weights[index[source], index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(index)) - damping * transition_matrix,
        np.full(len(index), (1 - damping) / len(index)),
    )
    return dict(zip(index, scores))


def removal_effects(leads: pd.DataFrame) -> list[tuple]:
    """Compute Markov attribution by solving the chain with each channel removed in turn."""
    start = object()
    success = object()
    failure = object()
    journeys = []
    for _, touches in (
        leads.dropna(subset="channel")
        .sort_values(["last_touch_date", "seq"])
        .groupby("contact")
    ):
        converted = touches.is_mql.any()
        length = touches.is_mql.argmax() + 1 if converted else len(touches)
        journeys.append(
            [start, *touches.channel[:length], success if converted else failure]
        )

    index = defaultdict(lambda: len(index), {start: 0, success: 1, failure: 2})
    transitions = [
        (index[source], index[target])
        for journey in journeys
        for source, target in pairwise(journey)
    ]
    counts = np.zeros((len(index), len(index)))
    np.add.at(counts, tuple(zip(*transitions)), 1)

    def conversion_probability(removed_state=failure) -> float:
        transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        transition_matrix[:, index[removed_state]] = 0
        return np.linalg.inv(np.eye(len(index)) - transition_matrix)[0, 1]

    effects = {
        channel: 1 - conversion_probability(channel) / conversion_probability()
        for channel in list(index)[3:]
    }
    scale_factor = counts[:, 1].sum() / sum(effects.values())
    return [
        (name, sum(name in j for j in journeys), effect, effect * scale_factor)
        for name, effect in effects.items()
    ]
