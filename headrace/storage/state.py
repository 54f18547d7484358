"""Load state and cursor checkpoints, persisted between runs."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from headrace.errors import DefinitionError
from headrace.operators.cursor import IDENTITY_COL
from headrace.operators.joins import KeyFilter, broadcast_size_sql
from headrace.storage.folders import Folder, unique_name
from headrace.storage.scratch import observe_metrics


@dataclass(frozen=True)
class CheckpointUpdate:
    """A cursor's next watermark (`mark`), with the `identities` of all rows loaded at exactly that value."""

    cursor: str
    mark: str
    mark_type: str
    identities: DataFrame


@dataclass(frozen=True)
class CursorCheckpoint:
    """A persisted `CheckpointUpdate` that records how far one resource has been read.

    Many rows can share the watermark value, so their identities are stored as Parquet in the state store
    subdirectory named by `ties`.
    """

    cursor: str
    mark: str
    mark_type: str
    ties: str
    ties_size: int
    tie_columns: str = f"{IDENTITY_COL} binary"


@dataclass(frozen=True)
class LoadState:
    """The state of a load after run `load_seq`, which advanced its cursors from `earlier_positions` to `positions`.

    `lineage` distinguishes this load's partitions from those of other loads, and from its own earlier partitions if
    the state is ever lost. `arrival_id` is a stream's latest micro-batch ID, and `arrival_seq` is the run number
    assigned to that batch.
    """

    lineage: str = field(default_factory=lambda: unique_name("load"))
    version: int = 0
    load_seq: int | None = None
    positions: Mapping[str, CursorCheckpoint] = field(default_factory=dict)
    earlier_positions: Mapping[str, CursorCheckpoint] = field(default_factory=dict)
    finished_ranges: tuple[str, ...] = ()
    arrival_id: int | None = None
    arrival_seq: int | None = None

    @property
    def next_load_seq(self) -> int:
        return (self.load_seq or 0) + 1

    def part(self, load_seq: int) -> str:
        """Return the name of the partition that the given run appends to."""
        return f"{self.lineage}_{load_seq}"

    def positions_before(self, load_seq: int) -> Mapping[str, CursorCheckpoint]:
        """Return the checkpoints a run starts from. A rerun overwrites its own output, so it must reread its input."""
        if self.load_seq is None or load_seq > self.load_seq:
            return self.positions
        if load_seq < self.load_seq:
            raise DefinitionError(
                f"run {load_seq} cannot be repeated, because run {self.load_seq} has built on it"
            )
        return self.earlier_positions

    def after_run(
        self, load_seq: int, new_checkpoints: Mapping[str, CursorCheckpoint]
    ) -> LoadState:
        previous_checkpoints = self.positions_before(load_seq)
        return replace(
            self,
            load_seq=load_seq,
            positions={**self.positions, **new_checkpoints},
            earlier_positions=previous_checkpoints,
        )


class StateStore:
    """Stores load state as versioned JSON files in a directory. The highest version is the current state."""

    def __init__(self, spark: SparkSession, url: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, url)

    def read(self) -> LoadState | None:
        version = self._latest_version()
        if not version:
            return None
        payload = json.loads(self.folder.read_text(_state_file_name(version)))
        for key in ("positions", "earlier_positions"):
            payload[key] = {
                name: CursorCheckpoint(**checkpoint)
                for name, checkpoint in payload[key].items()
            }
        return LoadState(
            **payload | {"finished_ranges": tuple(payload["finished_ranges"])}
        )

    def open(self) -> LoadState:
        """Get or create the state. A new state is saved immediately so a retry of the first run reuses its lineage."""
        return self.read() or self.save(LoadState())

    def save(self, state: LoadState) -> LoadState:
        """Save `state` as the next version. Fails if another run has saved that version since `state` was read."""
        new_state = replace(state, version=state.version + 1)
        self.folder.create_text(
            _state_file_name(new_state.version), json.dumps(asdict(new_state), indent=1)
        )
        return new_state

    def number_arrival(self, batch_id: int) -> int:
        """Reserve the next run number for a streaming micro-batch. A replayed batch gets the same number again."""
        state = self.read() or LoadState()
        if state.arrival_id != batch_id:
            next_state = state.after_run(state.next_load_seq, {})
            state = self.save(
                replace(
                    next_state, arrival_id=batch_id, arrival_seq=next_state.load_seq
                )
            )
        return state.arrival_seq

    def read_ties(self, checkpoint: CursorCheckpoint) -> KeyFilter:
        identities_df = self.spark.read.schema(checkpoint.tie_columns).parquet(
            f"{self.folder.url}/{checkpoint.ties}"
        )
        return KeyFilter(identities_df, [IDENTITY_COL], checkpoint.ties_size)

    def write_position(self, update: CheckpointUpdate) -> CursorCheckpoint:
        """Write the identities of the rows at the watermark and return the checkpoint that references them.

        The checkpoint only takes effect once a state containing it is saved.
        """
        ties_path = f"ties/{unique_name('at_mark')}"
        identities_df, observation = observe_metrics(
            update.identities,
            size=broadcast_size_sql(update.identities.schema, [IDENTITY_COL]),
        )
        identities_df.write.parquet(f"{self.folder.url}/{ties_path}")
        broadcast_size = observation.get["size"]
        schema_ddl = identities_df.schema.toNullable().toDDL()
        return CursorCheckpoint(
            update.cursor,
            update.mark,
            update.mark_type,
            ties_path,
            broadcast_size,
            schema_ddl,
        )

    def copy_to(self, target: StateStore) -> None:
        """Save this store's current state as the current state of `target`, copying any missing identity files."""
        state = self.read()
        if state is None:
            return
        for checkpoint in {
            *state.positions.values(),
            *state.earlier_positions.values(),
        }:
            if not target.folder.holds(f"{checkpoint.ties}/_SUCCESS"):
                # The identities are treated as a set, so duplicates from appending to a partial copy are harmless.
                self.read_ties(checkpoint).rows.write.mode("append").parquet(
                    f"{target.folder.url}/{checkpoint.ties}"
                )
        target.save(replace(state, version=target._latest_version()))

    def _latest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids listing the full history."""
        low, high = 0, 1
        while self.folder.holds(_state_file_name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self.folder.holds(_state_file_name(mid)) else (low, mid)
            )
        return low


def _state_file_name(version: int) -> str:
    return f"state-{version:010d}.json"
