"""Data quality audits for source and loaded data, and change history derived from snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, when

from headrace.functions.globs import DEFAULT_GLOB, matches_glob
from headrace.jobs.inputs import CUSTOMER_VALUE_COLUMNS, RUN_TIME_SQL, read_table
from headrace.jobs.outputs import labelled
from headrace.operators import audits, lateness
from headrace.operators.history import VALID_FROM_COL, join_as_of
from headrace.operators.merge import latest_per_key
from headrace.operators.snapshots import diff_snapshots, build_scd2_from_snapshots

_GLOBS = (
    DEFAULT_GLOB,
    "*.csv",
    "**/*.jsonl",
    "shipments/*/*/*.csv",
    "archive/**/drop-*",
)
_LOOKBACK_HOURS = (1, 6, 24, 48, 168)
_TABLES_REFERENCING_CUSTOMERS = ("db_orders", "db_events")
_CANDIDATE_KEYS = {
    "db_orders": [("order_id",), ("order_id", "updated_at")],
    "db_customers": [("email",)],
    "db_stock": [("product_id",), ("product_id", "depot_id")],
    "db_events": [("event_id", "field_name")],
}


def late_row_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find late-arriving order writes missed by the cursor watermark, and flag those superseded by a later write."""
    orders_df = read_table(spark, sf_dir, "db_orders")
    watermarks_df = lateness.watermarks_by_run(orders_df, "updated_at")
    late_df = lateness.find_late_writes(
        orders_df, watermarks_df, "updated_at", ["order_id", "row_version"]
    )
    return lateness.flag_superseded(
        late_df,
        lateness.filter_on_time(orders_df, watermarks_df, "updated_at"),
        "updated_at",
        ["order_id"],
    )


def lookback_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the late order writes recovered per run, and the cost, for lookback windows from an hour to a week."""
    orders_df = read_table(spark, sf_dir, "db_orders")
    return lateness.evaluate_lookback_windows(
        orders_df, "updated_at", ["order_id", "row_version"], _LOOKBACK_HOURS
    )


def source_target_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find source orders that are missing or stale in an incrementally merged target table."""
    orders_df = read_table(spark, sf_dir, "db_orders").select(
        "order_id", "row_version", "batch_no", "updated_at"
    )
    target_df = lateness.replay_incremental_merges(
        orders_df, "updated_at", ["order_id"], ["row_version"]
    )
    return audits.reconcile(orders_df, target_df, ["order_id"], "row_version")


def snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect inserts, updates and deletes between consecutive customer snapshots. Cursor-based loads miss deletes."""
    changes_df = diff_snapshots(
        read_table(spark, sf_dir, "db_customers"),
        ["customer_id"],
        CUSTOMER_VALUE_COLUMNS,
    )
    return changes_df.select("batch_no", "customer_id", "change", "changed_columns")


def history_as_of_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each order to its customer's tier and country as of the order's creation time."""
    order_cols = ("order_id", "customer_id", "created_at")
    tracked_cols = ("tier", "country")
    order_versions_df = read_table(spark, sf_dir, "db_orders").select(
        *order_cols, "row_version", "batch_no"
    )
    orders_df = latest_per_key(
        order_versions_df, ["order_id"], ["row_version", "batch_no"]
    ).select(*order_cols)
    customer_history_df = build_scd2_from_snapshots(
        read_table(spark, sf_dir, "db_customers"),
        ["customer_id"],
        tracked_cols,
        RUN_TIME_SQL,
    )
    joined_df = join_as_of(
        orders_df, customer_history_df, ["customer_id"], "created_at"
    )
    return joined_df.selectExpr(
        *order_cols, f"{VALID_FROM_COL} AS valid_from", *tracked_cols
    )


def orphan_reference_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count orders and events that reference a customer missing from the same run's snapshot, with the likely cause."""
    child_dfs = {
        name: read_table(spark, sf_dir, name).select("batch_no", "customer_id")
        for name in _TABLES_REFERENCING_CUSTOMERS
    }
    customers_df = read_table(spark, sf_dir, "db_customers")
    return audits.count_orphans(
        labelled("table_name", child_dfs), customers_df, ["customer_id"], ["table_name"]
    )


def merge_key_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check candidate primary keys for nulls, duplicates and conflicts per run, before they are used as merge keys."""

    def audit_candidate_keys(name: str) -> DataFrame:
        df = read_table(spark, sf_dir, name)
        audits_by_key = {
            ",".join(key): audits.audit_primary_key(df, key, ["batch_no"])
            for key in _CANDIDATE_KEYS[name]
        }
        return labelled("key_columns", audits_by_key)

    return labelled(
        "table_name", {name: audit_candidate_keys(name) for name in _CANDIDATE_KEYS}
    )


def duplicate_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find byte-identical files currently in the bucket, whose records would be loaded twice."""
    fingerprints_df = audits.fingerprint_files(
        read_table(spark, sf_dir, "bucket_files")
    )
    return audits.find_duplicate_files(
        latest_per_key(fingerprints_df, ["path"], ["batch_no"])
    )


def file_glob_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the bucket paths matched by each of several glob patterns."""
    matched_globs = array(
        *(when(matches_glob(col("path"), glob), glob) for glob in _GLOBS)
    )
    paths_df = read_table(spark, sf_dir, "bucket_files").select("path").distinct()
    return paths_df.select(explode(matched_globs).alias("pattern"), "path").filter(
        "pattern IS NOT NULL"
    )
