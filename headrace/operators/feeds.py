"""Per-feed watermarks (e.g. per account), so a fast feed cannot advance the watermark past a slower feed's rows.

State is a table with one row per identity hash at its feed's watermark, so it scales to any number of feeds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from headrace.functions.columns import quoted, row_digest_sql
from headrace.operators.cursor import IDENTITY_COL, serialize_watermark_sql
from headrace.operators.joins import KeyFilter, join_skewed

FEED_COL = "_feed"
FEED_WATERMARK_COL = "_feed_mark"

_SAVED_WATERMARK_COL = "_saved_mark"


def get_feed_watermarks(state_df: DataFrame) -> DataFrame:
    return state_df.select(FEED_COL, FEED_WATERMARK_COL).distinct()


def filter_new_rows(
    df: DataFrame,
    cursor_col: str,
    identity_cols: Sequence[str],
    boundary_keys: KeyFilter,
) -> DataFrame:
    """Drop rows below their feed's watermark or already loaded at it. Rows with a null cursor are kept."""
    watermarks = get_feed_watermarks(boundary_keys.rows).select(
        FEED_COL,
        col(FEED_WATERMARK_COL)
        .cast(df.schema[cursor_col].dataType)
        .alias(_SAVED_WATERMARK_COL),
    )
    candidates = join_skewed(df, watermarks, [FEED_COL], "left").filter(
        f"({quoted(cursor_col)} < {_SAVED_WATERMARK_COL}) IS NOT TRUE"
    )
    return boundary_keys.remove_from(
        candidates.withColumn(IDENTITY_COL, _identity(cursor_col, identity_cols))
    ).drop(IDENTITY_COL, _SAVED_WATERMARK_COL)


def advance_feed_state(
    loaded_df: DataFrame,
    cursor_col: str,
    identity_cols: Sequence[str],
    previous_state: DataFrame | None,
) -> DataFrame:
    """Merge `loaded_df` into `previous_state` and return the new state. Feeds without new rows keep their watermark."""
    data_type = loaded_df.schema[cursor_col].dataType
    candidates = loaded_df.select(
        FEED_COL,
        col(quoted(cursor_col)).alias(FEED_WATERMARK_COL),
        _identity(cursor_col, identity_cols).alias(IDENTITY_COL),
    )
    if previous_state is not None:
        candidates = candidates.unionByName(
            previous_state.withColumn(
                FEED_WATERMARK_COL, col(FEED_WATERMARK_COL).cast(data_type)
            )
        )
    boundary_df = join_skewed(
        candidates,
        candidates.groupBy(FEED_COL).agg(
            F.max(FEED_WATERMARK_COL).alias(FEED_WATERMARK_COL)
        ),
        [FEED_COL, FEED_WATERMARK_COL],
    )
    return boundary_df.selectExpr(
        FEED_COL,
        f"{serialize_watermark_sql(FEED_WATERMARK_COL, data_type)} AS {FEED_WATERMARK_COL}",
        IDENTITY_COL,
    )


def _identity(cursor_col: str, identity_cols: Sequence[str]) -> Column:
    return expr(row_digest_sql({FEED_COL, cursor_col, *identity_cols}))
