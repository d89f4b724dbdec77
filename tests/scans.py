"""Listing the scans of files that jobs run."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrame

from funnelmill import Warehouse
from funnelmill.sources import scratch


class Scan(NamedTuple):
    """One pass over some files."""

    paths: str
    columns: list[str]


def _find_scans(node) -> list[Scan]:
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _find_scans(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _find_scans(node.plan())
    if kind == "FileSourceScanExec":
        return [
            Scan(
                node.relation().location().rootPaths().mkString(","),
                list(node.requiredSchema().fieldNames()),
            )
        ]
    children = node.children()
    return [
        scan
        for index in range(children.size())
        for scan in _find_scans(children.apply(index))
    ]


def collect_scans(rows: DataFrame) -> list[Scan]:
    """Compute ``rows`` and list their scans. One whose result is reused counts once."""
    execution = rows.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return _find_scans(execution.executedPlan())


@contextmanager
def scans_by_table() -> Iterator[dict[str, list[Scan]]]:
    """The :func:`scans_of` all that a block stores, by the table written; intermediate results are ``scratch``."""
    found = {}
    store = scratch._store
    write = Warehouse._write

    def listed(name: str, rows: DataFrame) -> DataFrame:
        found.setdefault(name, []).extend(collect_scans(rows))
        return rows

    with (
        patch.object(
            scratch,
            "_store",
            lambda rows, folder: store(listed("scratch", rows), folder),
        ),
        patch.object(
            Warehouse,
            "_write",
            lambda self, to, rows, slot: write(self, to, listed(to.name, rows), slot),
        ),
    ):
        yield found
