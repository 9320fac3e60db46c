"""SparkSession creation and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from graphlib import TopologicalSorter
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A refresh generates several hundred classes, so the default cache size of 100 would cause recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression is slower than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession that defaults to UTC. Configure resources via `settings` or spark-submit."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession,
    jobs: Mapping[Key, Callable[[], Result]],
    after: Mapping[Key, Collection[Key]] | None = None,
) -> dict[Key, Result]:
    """Run jobs concurrently so that small jobs can use the task slots that large jobs leave idle.

    Each job waits for its dependencies in `after` and is skipped if any of them fails. All other jobs
    run to completion before the first failure is raised.
    """
    dependencies = {key: (after or {}).get(key, ()) for key in jobs}
    futures: dict[Key, Future[Result]] = {}

    def run_job(key: Key) -> Result:
        for dependency in dependencies[key]:
            futures[dependency].result()
        return jobs[key]()

    with ThreadPoolExecutor(len(jobs) or 1) as pool:
        for key in TopologicalSorter(dependencies).static_order():
            futures[key] = pool.submit(inheritable_thread_target(spark)(run_job), key)
    return {key: futures[key].result() for key in jobs}
