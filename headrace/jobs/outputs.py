"""Helpers for writing job outputs and reading them back."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from headrace.functions.columns import quoted, sql_text
from headrace.jobs.inputs import iter_batches, get_run_time
from headrace.plans.load import Load
from headrace.plans.resource import Resource
from headrace.storage.dataset import Dataset, Warehouse
from headrace.storage.tables import LOAD_SEQ


def create_load(spark: SparkSession, dataset_name: str, **settings) -> Load:
    return Load.into(Warehouse.temporary(spark), dataset_name, **settings)


def load_batches(resource: Resource, source_df: DataFrame) -> Load:
    """Load each batch sequentially into a new dataset."""
    load = create_load(source_df.sparkSession, "raw")
    for batch_no, batch_df in iter_batches(source_df):
        load.write({resource: batch_df}, batch_no, get_run_time(batch_no))
    return load


def write_result_table(df: DataFrame, table_name: str) -> DataFrame:
    """Write a job's result to a table in a new dataset and return that table."""
    return (
        Warehouse.temporary(df.sparkSession)
        .dataset("derived")
        .table(table_name)
        .overwrite(df)
    )


def with_load_seq(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns of a loaded table, plus the `load_seq` of the run that wrote each row."""
    return df.selectExpr(*columns, f"{LOAD_SEQ} AS load_seq")


def labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a column named `label_col` that holds each one's key in `dfs`."""
    return reduce(
        DataFrame.union,
        (dfs[name].selectExpr(f"{sql_text(name)} AS {label_col}", "*") for name in dfs),
    )


def collect_record_ids(dataset: Dataset) -> DataFrame:
    """Return the `table_name`, `record_id` (the table's first column) and `load_seq` of every row in a dataset."""
    tables = {name: dataset.read(name) for name in dataset.table_names()}
    ids_by_table = {
        name: with_load_seq(df, f"{quoted(df.columns[0])} AS record_id")
        for name, df in tables.items()
    }
    return labelled("table_name", ids_by_table)
