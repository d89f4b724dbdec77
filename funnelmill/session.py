"""Helpers for creating a Spark session and running independent writes on it concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Performance tuning only. Results do not depend on these settings or on the session time zone.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each job has a dedicated session, and a per-session class loader slows down every codegen compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # One load or micro-batch overflows the default 100-class cache, so the next would recompile everything.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for the funnel jobs. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("funnelmill").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that a small one does not leave the cluster idle.

    All actions finish before the first error, if any, is raised.
    """
    with_spark_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, with_spark_context(action))
            for action in actions
        ]
    return [future.result() for future in futures]
