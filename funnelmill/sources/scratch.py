"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results that are reused or that feed an iterative computation are written as Parquet. This truncates their
lineage, protects against executor loss, and gives the planner accurate size statistics, so that Spark
only broadcasts results that are actually small.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from funnelmill.sources.files import WorkFolder

_scoped_folders: ContextVar[list[WorkFolder]] = ContextVar("scoped_folders")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="funnelmill-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> WorkFolder:
    """A new folder under ``spark.checkpoint.dir``. It stays unless a :func:`scratch_scope` is open."""
    folder = WorkFolder(spark, _get_checkpoint_dir(spark), label)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in a ``with`` block or decorated function when it exits.

    Lazy DataFrames that read from these directories must not outlive the scope.
    """
    folders: list[WorkFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


def _store(rows: DataFrame, folder: WorkFolder) -> DataFrame:
    rows.write.parquet(folder.location)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.location)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch directory and return a DataFrame backed by those files."""
    return _store(rows, scratch_folder(rows.sparkSession, "rows"))


class LoopState:
    """The materialized ``rows`` of an iterative computation. Only the latest iteration is retained."""

    def __init__(self, rows: DataFrame):
        self._folder = scratch_folder(rows.sparkSession, "loop")
        self.rows = _store(rows, self._folder)

    def advance(self, rows: DataFrame) -> None:
        """Materialize the next iteration, which may derive from the current one, then delete the old files."""
        previous_folder, self._folder = self._folder, scratch_folder(
            rows.sparkSession, "loop"
        )
        self.rows = _store(rows, self._folder)
        previous_folder.discard()
