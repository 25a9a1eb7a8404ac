"""Spark session setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

# These settings do not affect results. They reduce planning time for a job's many small queries.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def session_builder(app_name: str = "gridwear") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the caller sets master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def run_in_parallel(spark: SparkSession, tasks: Iterable[Callable]) -> list:
    """Run independent tasks concurrently and return their results in input order.

    Tasks inherit the caller's job group and scratch scope. The first error is raised after all
    tasks have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]
