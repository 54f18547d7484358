"""Spark session setup and helpers for running jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_JOBS = 8

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    _ALLOW_DUPLICATE_KEYS_CONF: "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96 encoding, this has min/max statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Every run of a load compiles the same few hundred classes, so keep them cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "headrace", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The library also works on any existing session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Called at the start of every load and job.

    Spark only exposes this as a session setting. Without it, records with duplicate keys are treated as malformed.
    """
    spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")


@contextmanager
def side_by_side(
    spark: SparkSession, at_once: int = MAX_CONCURRENT_JOBS
) -> Iterator[Callable[..., Future]]:
    """Yield a `submit(func, *args)` function that runs Spark jobs concurrently in a thread pool.

    Threads inherit the caller's job group and scratch scope. The context waits for all threads on exit, so no
    leftover write can overlap with a retry.
    """
    with ThreadPoolExecutor(at_once) as pool:

        def submit(func: Callable, *args: Any) -> Future:
            return pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), *args
            )

        yield submit


def parallel_map[Item, Result](
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply `func` to the items concurrently and return the results in input order."""
    items = list(items)
    if len(items) <= 1 or at_once == 1:
        return [func(item) for item in items]
    with side_by_side(spark, at_once) as submit:
        futures = [submit(func, item) for item in items]
    return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work whose cost Spark cannot estimate from data size, such as opening files."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few metadata rows. Reading it does not need a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    ).coalesce(1)
