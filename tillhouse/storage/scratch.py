"""Intermediate results, written to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.storage.files import HadoopFiles

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.split("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_CONF_KEY} to a folder that every executor can reach"
    )


@cache
def _application_folder(spark: SparkSession, parent: str) -> str:
    return HadoopFiles(spark).folder_until_exit(parent)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope this thread's scratch data to the block and delete it on exit, for long-running applications."""
    with HadoopFiles(spark).temporary_folder(get_shared_folder(spark)) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, cleaned up when the scratch scope or the application ends."""
    return f"{_scoped_folder.get() or _application_folder(spark, get_shared_folder(spark))}/{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back to truncate lineage and give the optimizer size statistics."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then immediately delete its intermediate scratch data."""
    path = new_scratch_path(spark)
    with short_lived_scratch(spark):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and also return the aggregate metrics observed during the write."""
    observation = Observation()
    result_df = materialize(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return result_df, observation.get
