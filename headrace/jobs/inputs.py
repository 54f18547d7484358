"""Input table readers and settings shared across jobs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from headrace.functions.columns import sql_text
from headrace.operators.cursor import Cursor
from headrace.operators.normalize import JsonRecords
from headrace.operators.shapes import NO_KEYS, WORD_KEYS
from headrace.plans.resource import Resource
from headrace.session import allow_duplicate_json_keys
from headrace.storage.scratch import compute_metrics

SERIES_START = datetime(2024, 1, 1, tzinfo=UTC)
RUN_INTERVAL = timedelta(weeks=1)
NOW = datetime(2024, 1, 29, tzinfo=UTC)

RUN_TIME_SQL = f"timestamp_seconds({SERIES_START.timestamp():.0f} + batch_no * {RUN_INTERVAL.total_seconds():.0f}L)"

# Number of IDs per partition of a merged table: about 100 GB when IDs are dense.
KEY_RANGE = 1_000_000_000

ORDERS = Resource(
    "db_orders",
    primary_key=("order_id",),
    order_by=("updated_at", "row_version"),
    key_range=KEY_RANGE,
)
INCREMENTAL_ORDERS = replace(
    ORDERS, cursor=Cursor("updated_at", SERIES_START), order_by=("row_version",)
)
STOCK = Resource(
    "db_stock",
    primary_key=("product_id", "depot_id"),
    order_by=("counted_on",),
    key_range=KEY_RANGE,
)
INCREMENTAL_STOCK = replace(STOCK, cursor=Cursor("counted_on"))
CUSTOMER_VALUE_COLUMNS = ("full_name", "email", "country", "tier", "credit_limit")

PAYLOADS = JsonRecords(column="payload", link=("record_id",))

# Some records contain objects with dynamic keys, such as IDs. These two settings keep such keys from becoming columns.
WORD_KEY_PAYLOADS = replace(PAYLOADS, inferred_keys=WORD_KEYS)
DECLARED_KEY_PAYLOADS = replace(PAYLOADS, inferred_keys=NO_KEYS)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet input table, first configuring the session to allow duplicate JSON keys."""
    allow_duplicate_json_keys(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def read_api_records(spark: SparkSession, sf_dir: str, resource: str) -> DataFrame:
    return (
        read_table(spark, sf_dir, "api_records")
        .filter(f"resource = {sql_text(resource)}")
        .drop("resource")
    )


def read_reports_and_specs(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "run_reports"), read_table(
        spark, sf_dir, "load_specs"
    )


def get_batch_numbers(*dfs: DataFrame) -> list[int]:
    """Return the distinct batch numbers across the DataFrames in ascending order."""
    batch_numbers_df = reduce(
        DataFrame.union, (df.selectExpr("batch_no") for df in dfs)
    )
    return sorted(
        compute_metrics(batch_numbers_df, runs="collect_set(batch_no)")["runs"]
    )


def get_run_numbers(*dfs: DataFrame) -> list[int]:
    """Like `get_batch_numbers`, but return `[1]` for empty input so that the load still creates its tables."""
    return get_batch_numbers(*dfs) or [1]


def select_batch(df: DataFrame, batch_no: int) -> DataFrame:
    return df.filter(f"batch_no = {batch_no}").drop("batch_no")


def iter_batches(df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Iterate over the batch number and DataFrame of each run."""
    return ((batch_no, select_batch(df, batch_no)) for batch_no in get_run_numbers(df))


def get_run_time(batch_no: int) -> datetime:
    return SERIES_START + batch_no * RUN_INTERVAL
