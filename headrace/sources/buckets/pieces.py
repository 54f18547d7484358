"""Split listed files into byte ranges so that multiple tasks can read one large file in parallel."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if
from pyspark.sql.pandas.types import from_arrow_schema

from headrace.sources.buckets.decoders import (
    GZIP_SUFFIX,
    QUOTE_STATE_SCHEMA,
    trace_quoting,
)
from headrace.sources.buckets.listing import PATH, Bucket
from headrace.storage.scratch import materialize, compute_metrics

TASK_BYTES = 16 * 1024 * 1024

_END_OF_FILE = 2**63 - 1

# Opening a file takes about as long as reading this many bytes of it.
_FILE_OPEN_COST_BYTES = 128 * 1024
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class FileSplits:
    """Byte ranges to read.

    `rows` holds each split's `start` and `end`. `tasks` is the task count needed for about `TASK_BYTES` per task.
    """

    rows: DataFrame
    tasks: int
    are_whole_files: bool

    @classmethod
    def of(cls, files: DataFrame, split_bytes: int) -> FileSplits:
        """Compute the splits of `files`. Gzip is not splittable, so a gzipped file is one split regardless of size."""
        last_split_index = f"IF(endswith({PATH}, '{GZIP_SUFFIX}'), 0, greatest(size_bytes - 1, 0) DIV {split_bytes})"
        metrics = compute_metrics(
            files,
            work=f"coalesce(sum(size_bytes + {_FILE_OPEN_COST_BYTES}), 1)",
            cuts=f"sum({last_split_index})",
        )
        rows = (
            files.selectExpr(PATH, f"{last_split_index} * {split_bytes} AS last_start")
            .selectExpr(
                "*", f"explode(sequence(0L, last_start, {split_bytes})) AS start"
            )
            .selectExpr(
                PATH,
                "start",
                f"IF(start < last_start, start + {split_bytes}, {_END_OF_FILE}) AS end",
            )
        )
        return cls(
            rows,
            min(ceil(metrics["work"] / TASK_BYTES), _MAX_TASKS),
            are_whole_files=not metrics["cuts"],
        )

    def spread(self) -> DataFrame:
        return self.rows.repartition(self.tasks)

    def with_quoting(self, bucket: Bucket) -> FileSplits:
        """Add `starts_quoted`, which flags the CSV splits that start inside a quoted field.

        This cannot be determined from a split alone. Every split except a file's last is scanned from both possible
        quote states, and the transitions are composed in file order (the two-pass method of Ge et al., "Speculative
        distributed CSV data parsing", 2019). A split either resets the state to a fixed value, preserves it, or
        toggles it.
        """
        if self.are_whole_files:
            return self
        non_final_splits = self.spread().where(f"end < {_END_OF_FILE}")
        transitions = non_final_splits.mapInArrow(
            partial(trace_quoting, bucket), from_arrow_schema(QUOTE_STATE_SCHEMA)
        )
        reset_count = count_if(col("if_unquoted") == col("if_quoted")).over(
            Window.partitionBy(PATH).orderBy("end")
        )
        toggle_count = count_if("if_unquoted").over(
            Window.partitionBy(PATH, "settlings").orderBy("end")
        )
        end_states = transitions.withColumn("settlings", reset_count).withColumn(
            "starts_quoted", toggle_count % 2 == 1
        )
        start_states = end_states.selectExpr(PATH, "end AS start", "starts_quoted")
        return replace(
            self,
            rows=materialize(
                self.rows.join(start_states, [PATH, "start"], "left").fillna(False)
            ),
        )
