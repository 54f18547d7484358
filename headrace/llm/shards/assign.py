"""Assign each row a shard and a slot within it, and write the sharded output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, struct

from headrace.functions.columns import quote_identifiers, quoted
from headrace.llm.numbering import with_row_number_per_key
from headrace.llm.shards.packing import best_fit_decreasing, pack_into_shards
from headrace.operators.joins import join_skewed
from headrace.session import create_literal_df
from headrace.storage.scratch import materialize


def assign_shards(
    rows: DataFrame,
    size: Column,
    group: Column,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    identity: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add or replace the `shard` and `slot` columns, keeping all rows of a `group` in the same shard.

    Pass either `capacity` to pack into few shards of at most that size, or `shards` to get that many shards of roughly
    equal size. An oversized group gets its own shard, and some shards stay empty if there are very few groups. Slots
    are consecutive from 0, in a pseudorandom order determined only by `identity` and `group`.

    Null is a valid group key, null sizes count as 0, and each group has a minimum size of 1. Duplicate rows get
    separate slots, and empty input produces an empty result. `rows` is scanned twice. Only the histogram of group sizes
    is collected to the driver, regardless of the number of groups.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    items_df = rows.select(
        struct(
            *quote_identifiers(
                name for name in rows.columns if name.lower() not in ("shard", "slot")
            )
        ).alias("row"),
        struct(group.alias("value")).alias("group"),
        size.cast("long").alias("size"),
    )
    groups_df = materialize(
        items_df.groupBy("group").agg(greatest(F.sum("size"), lit(1)).alias("size"))
    )
    assigned_df = materialize(
        join_skewed(
            items_df.drop("size"),
            _assign_groups_to_shards(groups_df, capacity, shards),
            ["group"],
        )
    )
    order_cols = [*(f"row.{quoted(name)}" for name in identity), "group"]
    return with_row_number_per_key(assigned_df, "shard", order_cols, "slot").select(
        "row.*", "shard", "slot"
    )


def write_shards(assigned_df: DataFrame, url: str) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned by shard, with consecutive slots per file."""
    assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(url, partitionBy="shard")


def _assign_groups_to_shards(
    groups_df: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    size_counts = (
        groups_df.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    histogram = list(
        zip(size_counts["size"].to_pylist(), size_counts["count"].to_pylist())
    )
    placements = (
        best_fit_decreasing(histogram, capacity)
        if capacity
        else pack_into_shards(histogram, shards)
    )
    placements_df = create_literal_df(
        groups_df.sparkSession,
        [placement._asdict() for placement in placements],
        "size long, first long, stop long, shard int",
    )
    numbered_df = with_row_number_per_key(groups_df, "size", ["group"], "number")
    return (
        join_skewed(numbered_df, placements_df, ["size"])
        .filter("number >= first AND number < stop")
        .select("group", "shard")
    )
