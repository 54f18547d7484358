"""Load execution: resume from the saved state, write the data, and only then save the new state."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from headrace.errors import DefinitionError
from headrace.operators.evolution import column_types
from headrace.plans.batch import Batch, Bound, Stage, lower_bound, take_batch
from headrace.plans.merges import plan_merge
from headrace.plans.reports import Report, Retry, format_error
from headrace.plans.resource import Resource
from headrace.plans.unpack import normalize_batch
from headrace.plans.writes import (
    RunContext,
    plan_append,
    plan_metadata_writes,
    plan_replace,
)
from headrace.session import allow_duplicate_json_keys, parallel_map, side_by_side
from headrace.sources.extract import Extract
from headrace.storage.dataset import LEDGER, Dataset, Warehouse, to_catalog_name
from headrace.storage.scratch import scratch_scope
from headrace.storage.state import CursorCheckpoint, StateStore
from headrace.storage.tables import Publish, Table

log = logging.getLogger(__name__)

# The rows to load, or a function that receives the cursor's lower bound and may use it to read less data.
# A plain DataFrame is evaluated several times, so it must return the same rows each time, as a file scan does.
type Source = DataFrame | Extract | Callable[[Bound], DataFrame | Extract]
type Sources = Mapping[Resource, Source]

_PLANNERS_BY_DISPOSITION = {
    "append": plan_append,
    "replace": plan_replace,
    "merge": plan_merge,
}


class _StagedResource(NamedTuple):
    """A resource's staged writes, keyed by table name, and its new checkpoint. Neither is committed yet."""

    resource_name: str
    tables: Mapping[str, Publish]
    position: CursorCheckpoint | None


@dataclass(frozen=True)
class Load:
    """A recurring load into one dataset. It keeps no in-memory state: every run resumes from `state` alone.

    A run stages all of its files before publishing any table, so a failure during staging changes nothing. A run that
    fails later is retried with the same sequence number and overwrites its own rows.

    After each successful `run`, the state is copied to `snapshot`, if set. Reports are written to `ledger`, which
    defaults to the dataset's ledger, with all `secrets` redacted.
    """

    name: str
    dataset: Dataset
    state: StateStore
    disposition: str = "append"
    retry: Retry = field(default_factory=Retry)
    snapshot: StateStore | None = None
    ledger: Table | None = None
    secrets: Sequence[str] = field(default=(), repr=False)

    @classmethod
    def into(
        cls,
        warehouse: Warehouse,
        dataset_name: str,
        name: str | None = None,
        **settings,
    ) -> Load:
        name = name or dataset_name
        return cls(
            name,
            warehouse.dataset(dataset_name),
            warehouse.state(dataset_name, name),
            **settings,
        )

    def run(
        self,
        sources: Sources | Callable[[], Sources],
        load_seq: int | None = None,
        report: Report | None = None,
    ) -> Report:
        """Call `write` with retries, then record the outcome in the ledger and return it. Load failures are not raised."""
        report = replace(
            report or Report(self.name, self.dataset.name), load_seq=load_seq
        )

        def attempt_write() -> dict[str, int]:
            return self.write(
                sources() if callable(sources) else sources, load_seq, report.started_at
            )

        try:
            report = report.succeeded(self.retry.call(attempt_write, self.secrets))
        except Exception as error:
            report = report.failed(error, self.secrets)
            log.error("load %r failed: %s", self.name, report.error_message)
        else:
            log.info("load %r loaded %d rows", self.name, report.rows_loaded)
            self._take_snapshot()
        if state := self.state.read():
            report = replace(
                report,
                marks={
                    name: checkpoint.mark
                    for name, checkpoint in state.positions.items()
                },
            )
            if load_seq is None and report.table_rows:
                report = replace(report, load_seq=state.load_seq)
        report.record(self.ledger or self.dataset.table(LEDGER))
        return report

    def write(
        self, sources: Sources, load_seq: int | None = None, at: datetime | None = None
    ) -> dict[str, int]:
        """Attempt run `load_seq` (by default the next run) once, and return the number of rows written per table.

        `at` is the effective timestamp at which SCD2 tables open and close versions.
        """
        active_sources = self._settle(sources)
        if not active_sources:
            return {}
        allow_duplicate_json_keys(self.dataset.spark)
        state = self.state.open()
        load_seq = state.next_load_seq if load_seq is None else load_seq
        run = RunContext(load_seq, state.part(load_seq), at or datetime.now(UTC))
        checkpoints = state.positions_before(load_seq)

        def stage_resource(resource: Resource) -> _StagedResource:
            return self._stage(
                resource,
                active_sources[resource],
                self._usable(checkpoints.get(resource.name), resource),
                run,
            )

        with scratch_scope(self.dataset.spark):
            staged_resources = parallel_map(
                self.dataset.spark, stage_resource, active_sources
            )
            row_counts = _publish_staged(staged_resources)
        new_checkpoints = {
            staged.resource_name: staged.position
            for staged in staged_resources
            if staged.position
        }
        self.state.save(state.after_run(load_seq, new_checkpoints))
        return row_counts

    def _settle(self, sources: Sources) -> Sources:
        """Resolve each resource's disposition, which revalidates it, and drop skipped resources without reading them."""
        if len({to_catalog_name(resource.name) for resource in sources}) < len(sources):
            raise DefinitionError(f"load {self.name!r} names a resource twice")
        resolved = {}
        for declared, source in sources.items():
            resource = replace(
                declared, disposition=declared.disposition or self.disposition
            )
            if resource.cursor and resource.disposition == "replace":
                log.warning(
                    "load %r: replacing %r by cursor discards earlier rows each run",
                    self.name,
                    resource.name,
                )
            if resource.disposition != "skip":
                resolved[resource] = source
        return resolved

    def _usable(
        self, checkpoint: CursorCheckpoint | None, resource: Resource
    ) -> CursorCheckpoint | None:
        if checkpoint is None or resource.cursor is None:
            return None
        if (
            checkpoint.cursor != resource.cursor.label
            or not self.dataset.table(resource.name).exists()
        ):
            log.warning(
                "load %r: %r has another cursor or lost its table, and starts over",
                self.name,
                resource.name,
            )
            return None
        return checkpoint

    def _stage(
        self,
        resource: Resource,
        source: Source,
        checkpoint: CursorCheckpoint | None,
        run: RunContext,
    ) -> _StagedResource:
        if callable(source):
            source = source(lower_bound(resource, checkpoint, self.state))
        extract = source if isinstance(source, Extract) else Extract(source)
        batch = take_batch(
            resource,
            extract,
            checkpoint,
            self.state,
            self._early_stage(resource, extract.rows, run),
        )
        with side_by_side(self.dataset.spark) as submit:
            checkpoint_future = batch.advance and submit(
                self.state.write_position, batch.advance
            )
            normalized = normalize_batch(self.dataset, batch)
            writes = _PLANNERS_BY_DISPOSITION[resource.disposition](normalized, run)
            # Publish the root table last, because a retried run uses it to locate the old child rows.
            futures = (
                {}
                if batch.staged
                else {
                    write.table.name: submit(write.stage, run)
                    for write in reversed(writes)
                }
            )
            metadata_writes = plan_metadata_writes(
                self.dataset, normalized, writes, run
            )
            futures |= {
                write.table.name: submit(write.stage, run) for write in metadata_writes
            }
        publishers = {normalized.table.name: batch.staged} if batch.staged else {}
        publishers |= {name: future.result() for name, future in futures.items()}
        return _StagedResource(
            resource.name, publishers, checkpoint_future and checkpoint_future.result()
        )

    def _early_stage(
        self, resource: Resource, source_df: DataFrame, run: RunContext
    ) -> Stage | None:
        """Return a function that stages an incremental batch before its metrics are known, or None if they are needed.

        A merge is planned from its keys, a strict cursor may fail the run, and an empty batch must not alter the schema.
        """
        if (
            not resource.cursor
            or resource.cursor.strict
            or resource.content
            or resource.disposition == "merge"
        ):
            return None
        table = self.dataset.table(resource.name)
        stored_types = column_types(table.schema())
        preserves_schema = (
            not stored_types
            or column_types(source_df.schema).items() <= stored_types.items()
        )

        def stage_rows(df: DataFrame) -> Publish:
            [write] = _PLANNERS_BY_DISPOSITION[resource.disposition](
                normalize_batch(self.dataset, Batch(resource, df, rejects=())), run
            )
            return write.stage(run)

        return stage_rows if table.writes_when_staged and preserves_schema else None

    def _take_snapshot(self) -> None:
        """Snapshot the state. The run's data and state are already committed, so a failure here is only logged."""
        if self.snapshot is not None:
            try:
                self.state.copy_to(self.snapshot)
            except Exception as error:
                log.warning(
                    "load %r: the state snapshot failed: %s",
                    self.name,
                    format_error(error, self.secrets),
                )


def _publish_staged(staged_resources: Sequence[_StagedResource]) -> dict[str, int]:
    """Publish every staged table and return the row counts. Several resources can write to the same metadata table."""
    row_counts = {
        to_catalog_name(staged.resource_name): 0 for staged in staged_resources
    }
    for staged in staged_resources:
        for table_name, publish in staged.tables.items():
            row_counts[table_name] = row_counts.get(table_name, 0) + publish()
    return row_counts
