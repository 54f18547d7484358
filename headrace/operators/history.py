"""SCD Type 2 history tables. Each row is a version valid from `_valid_from` (inclusive) to `_valid_to` (exclusive)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when, xxhash64

from headrace.functions.columns import quote_identifiers, struct_sql
from headrace.functions.times import Moment, timestamp_literal_sql
from headrace.operators.ordered import Timeline

VALID_FROM_COL = "_valid_from"
VALID_TO_COL = "_valid_to"


def to_open_versions(batch_df: DataFrame, effective_at: Moment) -> DataFrame:
    """Return the batch rows as open versions valid from `effective_at`."""
    validity_exprs = (
        f"{timestamp_literal_sql(effective_at)} AS {VALID_FROM_COL}",
        f"CAST(NULL AS TIMESTAMP_LTZ) AS {VALID_TO_COL}",
    )
    return batch_df.drop(VALID_FROM_COL, VALID_TO_COL).selectExpr("*", *validity_exprs)


def merge_scd2(
    target_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str],
    effective_at: Moment,
    close_missing: bool,
) -> DataFrame:
    """Close the current versions whose `tracked_cols` changed and insert new versions, as of `effective_at`.

    The batch must have one row per key. With `close_missing`, it is treated as a full snapshot and keys absent from
    it are closed. Zero-duration versions are dropped, so a load can be rerun with corrected rows.
    """
    values_sql = struct_sql(
        name for name in target_df.columns if name not in (*key, VALID_TO_COL)
    )
    current_df = target_df.filter(f"{VALID_TO_COL} IS NULL").selectExpr(
        *quote_identifiers(key), f"{values_sql} AS _old"
    )
    incoming_df = to_open_versions(batch_df, effective_at).selectExpr(
        *quote_identifiers(key), f"{values_sql} AS _new"
    )
    is_unchanged = " AND ".join(
        [
            "_old IS NOT NULL",
            *(
                f"_old.{name} <=> _new.{name}"
                for name in quote_identifiers(tracked_cols)
            ),
        ]
    )
    versions_sql = f"""
        IF(IF(_new IS NULL, {not close_missing}, {is_unchanged}),
           array(struct(_old AS _version, NULL AS {VALID_TO_COL})),
           array(struct(_old AS _version, {timestamp_literal_sql(effective_at)} AS {VALID_TO_COL}),
                 struct(_new AS _version, NULL AS {VALID_TO_COL})))"""
    merged_df = (
        current_df.join(incoming_df, list(key), "full_outer")
        .selectExpr(*quote_identifiers(key), f"inline({versions_sql})")
        .filter(
            f"_version IS NOT NULL AND (_version.{VALID_FROM_COL} = {VALID_TO_COL}) IS NOT TRUE"
        )
        .selectExpr(*quote_identifiers(key), "_version.*", VALID_TO_COL)
    )
    return target_df.filter(f"{VALID_TO_COL} IS NOT NULL").unionByName(merged_df)


def build_scd2_from_changes(
    changes_df: DataFrame,
    key: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build SCD2 history from a change log with one row per key and timestamp.

    A row starts a new version if its tracked values differ from those of the previous row.
    """
    tracked_values = struct(*tracked_cols)
    is_new_version = ~tracked_values.eqNullSafe(col("_before"))
    return (
        Timeline.of(changes_df.select(*key, time_col, *tracked_cols), key, [time_col])
        .with_previous("_before", tracked_values)
        .with_next(VALID_TO_COL, when(is_new_version, col(time_col)))
        .rows.filter(is_new_version)
        .selectExpr(
            *key, f"{time_col} AS {VALID_FROM_COL}", VALID_TO_COL, *tracked_cols
        )
    )


def join_as_of(
    facts_df: DataFrame, history_df: DataFrame, key: Sequence[str], time_col: str
) -> DataFrame:
    """Join each fact to the version of its key that was valid at `time_col`, with nulls if there was none.

    An equi-join on the key would pair every fact of a hot key with every version. Instead, close events, open events
    and facts are unioned and sorted by time, with ties broken in that order. Each fact takes the last event before it.
    """
    version_sql = struct_sql(name for name in history_df.columns if name not in key)
    close_event = f"struct({VALID_TO_COL} AS {time_col}, 0 AS _turn, NULL AS _version)"
    open_event = (
        f"struct({VALID_FROM_COL} AS {time_col}, 1 AS _turn, {version_sql} AS _version)"
    )
    events_df = history_df.selectExpr(
        *key, f"inline(array({close_event}, {open_event}))"
    ).dropna(subset=[*key, time_col])
    combined_df = facts_df.selectExpr("*", "2 AS _turn").unionByName(
        events_df, allowMissingColumns=True
    )
    # Order is irrelevant among facts with the same key and time; salt with a hash so large groups can span partitions.
    combined_df = combined_df.withColumn(
        "_spread", xxhash64(*quote_identifiers(facts_df.columns))
    )
    return (
        Timeline.of(combined_df, key, [time_col, "_turn", "_spread"])
        .with_previous("_event", expr("CASE WHEN _turn < 2 THEN struct(_version) END"))
        .rows.filter("_turn = 2")
        .select(*quote_identifiers(facts_df.columns), "_event._version.*")
    )
