"""Data quality checks: primary keys, referential integrity, duplicates and source reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    isnull,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from headrace.functions.columns import any_null_sql, quoted, row_hash_sql, sql_text
from headrace.operators.joins import join_skewed


def audit_primary_key(
    df: DataFrame, key_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count null, duplicate and conflicting values of the candidate primary key `key_cols`, per `group_cols`.

    A key is `repeated` if it has multiple rows, and `conflicting` if those rows differ. Only a count and two hashes
    per key are shuffled.
    """
    row_hash = expr(row_hash_sql(df.columns))
    key_stats = df.groupBy(*group_cols, *key_cols).agg(
        count("*").alias("_rows"), (F.min(row_hash) != F.max(row_hash)).alias("_differ")
    )
    is_null = expr(any_null_sql(key_cols))
    return key_stats.groupBy(*group_cols).agg(
        F.sum("_rows").alias("row_count"),
        F.sum(when(is_null, col("_rows")).otherwise(0)).alias("null_key_rows"),
        count_if(~is_null).alias("distinct_keys"),
        count_if(~is_null & (col("_rows") > 1)).alias("repeated_keys"),
        count_if(~is_null & col("_differ")).alias("conflicting_keys"),
    )


def count_orphans(
    child_df: DataFrame,
    parent_df: DataFrame,
    key_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count child rows whose foreign key is missing from the parent snapshot with the same `batch_no`.

    The `cause` is `deleted` if an earlier snapshot has the key, else `early` if a later one does, else `unknown`.
    Child rows are pre-aggregated, so each key contributes at most one row per snapshot and group to the join.
    """
    child_counts = (
        child_df.dropna(subset=list(key_cols))
        .groupBy(*group_cols, "batch_no", *key_cols)
        .agg(count("*").alias("row_count"))
    )
    parent_batches = parent_df.groupBy(*key_cols).agg(
        collect_set("batch_no").alias("_held_in")
    )
    first_batch = array_min("_held_in")
    cause = (
        when(first_batch < col("batch_no"), "deleted")
        .when(first_batch.isNotNull(), "early")
        .otherwise("unknown")
    )
    return (
        child_counts.join(parent_batches, list(key_cols), "left")
        .filter("_held_in IS NULL OR NOT array_contains(_held_in, batch_no)")
        .select(*child_counts.columns, cause.alias("cause"))
    )


def reconcile(
    source: DataFrame, target: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Return source keys that are `missing` from the target or `stale` (not at the latest source version)."""
    latest_versions = source.groupBy(*key_cols).agg(
        F.max(version_col).alias("source_version")
    )
    finding = when(isnull("target_version"), "missing").otherwise("stale")
    return (
        latest_versions.join(
            target.select(*key_cols, col(version_col).alias("target_version")),
            list(key_cols),
            "left",
        )
        .filter("source_version IS DISTINCT FROM target_version")
        .select(*key_cols, finding.alias("finding"), "source_version", "target_version")
    )


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Replace each file's `content` with its `size_bytes` and SHA-256 `digest` to avoid shuffling file contents."""
    fingerprint_cols = {
        "size_bytes": octet_length("content").cast("bigint"),
        "digest": unhex(sha2("content", 256)),
    }
    return files.withColumns(fingerprint_cols).drop("content")


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find non-empty duplicates in `fingerprint_files` output, with the earliest copy's path and the group size."""
    files = files.filter("size_bytes > 0")
    groups = files.groupBy("digest").agg(
        F.min(struct("modified_at", "path"))["path"].alias("original_path"),
        count("*").alias("group_size"),
    )
    return (
        join_skewed(files, groups.filter("group_size > 1"), ["digest"])
        .filter("path != original_path")
        .select("path", "original_path", "size_bytes", "group_size")
    )


def summarize_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, type and `null_count` along with the table's `row_count`, in a single pass."""
    summaries = [
        f"struct({sql_text(name.lower())} AS column_name, {sql_text(data_type)} AS data_type, "
        f"count(*) AS row_count, count_if({quoted(name)} IS NULL) AS null_count)"
        for name, data_type in df.dtypes
    ]
    return df.selectExpr(f"array({', '.join(summaries)}) AS summaries").select(
        inline("summaries")
    )
