"""Run a load from a streaming query.

Each micro-batch is one run of the load. When Spark replays a micro-batch after a restart, the run gets the same
sequence number, so any idempotent sink provides exactly-once semantics.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from headrace.plans.load import Load
from headrace.session import allow_duplicate_json_keys
from headrace.storage.scratch import scratch_scope

type Sink = Callable[[Load, DataFrame, int], None]

# Each micro-batch adds a partition to the tables it appends to. After this many, they are compacted into one.
COMPACTION_INTERVAL = 32
