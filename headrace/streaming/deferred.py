"""Buffered writes that keep the cost of a small micro-batch independent of the target table's size.

A few keys spread across a large table touch nearly all of its files. Micro-batches are therefore appended to a pending
table, which is merged into the target once it reaches a fraction of the target's size. This bounds write amplification
to a constant per row, and `read` returns an up-to-date view between merges (merge-on-read).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from headrace.plans.load import Load
from headrace.plans.resource import Resource
from headrace.storage.dataset import Dataset
from headrace.storage.state import StateStore
from headrace.storage.tables import LOAD_SEQ, Table
from headrace.streaming.sinks import AppendOnce, ChangeHistory, KeepNewest


@dataclass
class BufferedSink:
    """Buffer rows and flush them to `sink` once their count reaches `share` of the target table's row count.

    The supported sinks are idempotent, so a failure between flushing and clearing the buffer is harmless.
    """

    sink: AppendOnce | KeepNewest | ChangeHistory
    share: float = 0.05
    _table_rows: dict[str, int] = field(default_factory=dict, init=False, repr=False)

    def __call__(self, load: Load, batch_df: DataFrame, load_seq: int) -> None:
        pending_table = self._pending(load.dataset)
        load.run(
            {Resource(pending_table.name, "append"): batch_df}, load_seq
        ).raise_if_failed()
        if pending_table.read().count() >= self.share * self._size_of(
            load.dataset.table(self.sink.table)
        ):
            self.settle(load)

    def settle(self, load: Load) -> None:
        """Flush pending rows to the target. Flushes use their own sequence because micro-batches may be replayed."""
        pending_table = self._pending(load.dataset)
        flush_load = replace(
            load,
            state=StateStore(load.dataset.spark, f"{load.state.folder.url}/settled"),
        )
        self.sink(
            flush_load,
            pending_table.read().drop(LOAD_SEQ),
            flush_load.state.open().next_load_seq,
        )
        pending_table.drop_parts(pending_table.parts())
        self._table_rows.clear()

    def read(self, dataset: Dataset) -> DataFrame:
        """Return the target table with pending rows applied. Only keys that have pending rows are recomputed."""
        pending_table = self._pending(dataset)
        if not pending_table.parts():
            return dataset.read(self.sink.table).drop(LOAD_SEQ)
        return self.sink.preview(dataset, pending_table.read().drop(LOAD_SEQ)).drop(
            LOAD_SEQ
        )

    def _pending(self, dataset: Dataset) -> Table:
        return dataset.table(f"{self.sink.table}_pending")

    def _size_of(self, table: Table) -> int:
        """Return the table's row count, cached until the next flush or restart."""
        if table.identifier not in self._table_rows:
            self._table_rows[table.identifier] = (
                table.read().count() if table.exists() else 0
            )
        return self._table_rows[table.identifier]
