"""Key-based merges. Each takes the stored rows and a batch, and returns the rows that replace the stored ones.

Rows are deduplicated by aggregation, so a hot key is partially aggregated before the shuffle. `order_by` is always a
list of SQL expressions used to rank rows, with null lowest and NaN highest. Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from headrace.functions.columns import quote_identifiers, quoted, struct_sql


def _rank_sql(order_by: Sequence[str]) -> str:
    return (
        "struct("
        + ", ".join(f"{expr} AS rank_{index}" for index, expr in enumerate(order_by))
        + ")"
    )


def top_row_sql(columns: Sequence[str], order_by: Sequence[str]) -> str:
    """Return a SQL aggregate that selects `columns` from the group's highest-ranked row, as a struct."""
    return f"max_by({struct_sql(columns)}, {_rank_sql(order_by)})"


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the highest-ranked row."""
    value_cols = [name for name in df.columns if name not in key]
    if not value_cols:
        return df.distinct()
    latest_df = df.groupBy(*quote_identifiers(key)).agg(
        F.expr(f"{top_row_sql(value_cols, order_by)} AS _best")
    )
    return latest_df.selectExpr(
        *(
            quoted(name) if name in key else f"_best.{quoted(name)}"
            for name in df.columns
        )
    )


def merge_latest(
    target_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Merge a batch, replacing a target row only with a strictly higher-ranked one so arrival order does not matter."""
    combined_df = target_df.selectExpr("*", "true AS _is_stored").unionByName(
        batch_df.selectExpr("*", "false AS _is_stored")
    )
    return latest_per_key(combined_df, key, [*order_by, "_is_stored"]).drop(
        "_is_stored"
    )


def upsert(
    target_df: DataFrame,
    patches_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    update_conditions: Mapping[str, str],
) -> DataFrame:
    """Apply partial updates in order. Supplied values, including nulls, overwrite; other columns are left unchanged.

    `update_conditions` maps each target column to a SQL predicate that is true when a patch supplies it. If
    `patches_df` has no such column, the supplied value is null.
    """
    target_types = dict(target_df.dtypes)
    patch_cols = {name.lower() for name in patches_df.columns}

    def cast_to_target_sql(name: str) -> str:
        return f"CAST({quoted(name) if name.lower() in patch_cols else 'NULL'} AS {target_types[name]})"

    def latest_value_sql(name: str) -> str:
        rank_sql = f"CASE WHEN {update_conditions[name]} THEN {_rank_sql(order_by)} END"
        return f"max_by(struct({cast_to_target_sql(name)} AS value), {rank_sql}) AS {quoted(name)}"

    def apply_patch_sql(name: str) -> str:
        return f"IF(_patch.{name} IS NULL, {name}, _patch.{name}.value) AS {name}"

    update_cols = dict.fromkeys(name for name in update_conditions if name not in key)
    patch_agg = F.expr(
        f"struct({', '.join(map(latest_value_sql, update_cols))}) AS _patch"
    )
    updates_df = patches_df.groupBy(
        *(F.expr(f"{cast_to_target_sql(name)} AS {quoted(name)}") for name in key)
    ).agg(patch_agg)
    select_exprs = [
        apply_patch_sql(quoted(name)) if name in update_cols else quoted(name)
        for name in target_df.columns
    ]
    return target_df.join(updates_df, list(key), "full_outer").selectExpr(*select_exprs)


def compact_log(
    log_df: DataFrame, key: Sequence[str], version_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Compact an append-only table to the highest-ranked row per key, with its distinct version and row counts."""
    value_cols = [name for name in log_df.columns if name not in key]
    return (
        log_df.groupBy(*quote_identifiers(key))
        .agg(
            F.expr(top_row_sql(value_cols, order_by)).alias("_best"),
            count_distinct(quoted(version_col)).alias("version_count"),
            count("*").alias("row_count"),
        )
        .select(*quote_identifiers(key), "_best.*", "version_count", "row_count")
    )
