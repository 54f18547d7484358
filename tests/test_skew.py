"""Tests for operators that spread skewed keys across tasks and avoid broadcasting large DataFrames."""

from random import Random

import pytest
from pyspark.sql.functions import col

from headrace.operators import joins
from headrace.operators.chains import follow_chains
from headrace.operators.joins import KeyFilter, broadcast_if_small, join_skewed
from headrace.operators.ordered import Timeline
from tests.comparison import assert_rows_equal, get_executed_plan


@pytest.fixture
def hot_rows(spark, configure):
    """Return a DataFrame where a third of the rows have key 0, with AQE skew thresholds lowered to match."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    return spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "sha(string(id)) AS text"
    )


def test_splits_skewed_partition_when_joining_to_own_aggregate(hot_rows):
    counts_df = hot_rows.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(hot_rows.join(counts_df, "key"))
    assert "skew=true" in get_executed_plan(join_skewed(hot_rows, counts_df, ["key"]))


def test_large_key_filter_uses_skew_join(spark, hot_rows):
    key_filter = KeyFilter(
        spark.range(100).toDF("key"), ["key"], size=joins.MAX_BROADCAST_BYTES + 1
    )
    plan = get_executed_plan(key_filter.remove_from(hot_rows))
    assert "skew=true" in plan and "Broadcast" not in plan


def test_small_key_filter_uses_broadcast_join_without_shuffle(spark, hot_rows):
    plan = get_executed_plan(
        KeyFilter.measured(spark.range(100).toDF("key"), ["key"]).remove_from(hot_rows)
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_broadcast_depends_on_byte_size_not_just_row_count(
    spark, hot_rows, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    for width, is_broadcast in ((1, True), (1_000, False)):
        lookup_df = spark.range(1, 6).selectExpr(
            "id AS key", f"repeat('x', {width}) AS padding"
        )
        assert (
            "Broadcast"
            in get_executed_plan(hot_rows.join(broadcast_if_small(lookup_df), "key"))
        ) is is_broadcast


def test_timeline_finds_previous_next_and_recent_values_across_blocks(frame, any_size):
    rng = Random(3)
    keys = [rng.choice(["hot", "hot", "a", None, str(at)]) for at in range(200)]
    rows = [
        (key, at, at if rng.random() < 0.05 else None) for at, key in enumerate(keys)
    ]
    timeline = Timeline.of(frame("key string, at int, rare int", rows), ["key"], ["at"])
    assert timeline.is_split is (any_size == "huge")

    expected = []
    for key, at, rare in rows:
        preceding_rows = [row for row in rows if row[0] == key and row[1] < at]
        previous_values = [row[2] for row in preceding_rows if row[2] is not None]
        next_values = [
            row[2]
            for row in rows
            if row[0] == key and row[1] > at and row[2] is not None
        ]
        recent_values = [row[1] for row in preceding_rows[-30:]]
        expected.append(
            (
                key,
                at,
                rare,
                max(previous_values, default=None),
                min(next_values, default=None),
                recent_values,
            )
        )
    timeline = timeline.with_previous("previous", col("rare")).with_next(
        "next", col("rare")
    )
    assert_rows_equal(timeline.with_recent("recent", col("at"), 30).rows, expected)


def test_follow_chains_handles_converging_paths_and_cycles(frame):
    rng = Random(5)
    long_chain = {node: node + 1 for node in range(600)} | {600: None}
    stride_aligned_cycle = {node: node + 1 for node in range(700, 763)} | {763: 700}
    random_graph = {
        node: rng.choice([None, *range(1_000, 1_040)]) for node in range(1_000, 1_040)
    }
    successors = long_chain | stride_aligned_cycle | random_graph
    start_nodes = {0, 593, 600, 700, *range(1_000, 1_010)}

    expected = []
    for start in start_nodes:
        path = [start]
        while successors[path[-1]] not in (None, *path):
            path.append(successors[path[-1]])
        expected += [(start, node, position) for position, node in enumerate(path)]
    nodes = [
        (node, next_node, node in start_nodes) for node, next_node in successors.items()
    ]
    assert_rows_equal(
        follow_chains(frame("node bigint, next bigint, is_start boolean", nodes)),
        expected,
    )
