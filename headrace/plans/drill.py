"""Fault injection: crash a run at its two critical points to verify that the load recovers."""

from __future__ import annotations

from dataclasses import replace

from headrace.plans.load import Load, Sources
from headrace.plans.reports import Report
from headrace.storage.state import LoadState, StateStore


class SimulatedCrash(Exception):
    """Aborts an attempt to simulate a worker failure."""


class _CrashingStateStore(StateStore):
    has_stopped = False

    def save(self, state: LoadState) -> LoadState:
        if state.version and not self.has_stopped:
            self.has_stopped = True
            raise SimulatedCrash("stopped between writing data and saving state")
        return super().save(state)


def run_with_fault_injection(
    load: Load, sources: Sources, load_seq: int | None = None
) -> Report:
    """Run a load, crashing the first attempt before it writes and the second just before it saves state."""
    pending_crashes = [SimulatedCrash("stopped before writing")]

    def crash_once_then_get_sources() -> Sources:
        if pending_crashes:
            raise pending_crashes.pop()
        return sources

    crashing_store = _CrashingStateStore(load.state.spark, load.state.folder.url)
    return replace(load, state=crashing_store).run(
        crash_once_then_get_sources, load_seq
    )
