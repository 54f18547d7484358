"""Intermediate results, materialized in the cluster's shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import VariantType

from headrace.errors import DefinitionError
from headrace.functions.columns import quoted
from headrace.storage.folders import TemporaryFolder, unique_name

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise DefinitionError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="headrace-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory URL on shared storage, inside the current scratch scope if there is one."""
    return f"{_scope.get() or shared_root(spark)}/{unique_name(prefix)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store all scratch data written inside the block in one temporary directory, and delete it on exit."""
    temp_dir = TemporaryFolder(spark, shared_root(spark))
    token = _scope.set(temp_dir.url)
    try:
        yield
    finally:
        _scope.reset(token)
        temp_dir.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, write the result as Parquet and return a DataFrame that reads it back.

    Spark shreds variant columns on write, which converts integers to decimals when they are mixed with fractional
    values. Variants inside arrays are not shredded, so each variant column is wrapped in an array for the round trip.
    """
    variant_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, VariantType)
    ]
    for name in variant_cols:
        rows = rows.withColumn(name, expr(f"array({quoted(name)})"))
    path = new_scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    for name in variant_cols:
        materialized_df = materialized_df.withColumn(name, expr(f"{quoted(name)}[0]"))
    return materialized_df


def compute_metrics(rows: DataFrame, /, **metrics: str) -> dict[str, Any]:
    """Compute the named SQL aggregates over all of `rows`."""
    return (
        rows.selectExpr(*(f"{sql} AS {name}" for name, sql in metrics.items()))
        .collect()[0]
        .asDict()
    )


def observe_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates to `rows` as observed metrics, which the first action computes without an extra pass."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in metrics.items())
        ),
        observation,
    )


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the named SQL aggregates in a single pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get
