"""Run reports, the ledger table that stores them, and the retry policy for runs."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from itertools import count

from pyspark.sql.types import StructType

from headrace.errors import LoadError
from headrace.session import create_literal_df
from headrace.storage.tables import INTERNAL_PREFIX, Table

log = logging.getLogger(__name__)

_STACK_TRACE_PREFIXES = ("\t", "  ", "Traceback (", "An error occurred while calling")
_LEDGER_COLUMNS = """
    spec_id string, run_id string, dataset_name string, status string, started_at timestamp, completed_at timestamp,
    rows_loaded bigint, error_message string, load_seq bigint, table_rows map<string, bigint>,
    marks map<string, string>, error_type string
"""


@dataclass(frozen=True)
class Report:
    """The outcome of one run. `table_rows` counts the rows written per table, and `marks` holds the final watermarks."""

    spec_id: str
    dataset_name: str
    run_id: str = ""
    status: str = "running"
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    completed_at: datetime | None = None
    error_message: str = ""
    load_seq: int | None = None
    table_rows: Mapping[str, int] = field(default_factory=dict)
    marks: Mapping[str, str] = field(default_factory=dict)
    error_type: str = ""

    @property
    def rows_loaded(self) -> int:
        """The number of rows written to data tables, including child tables."""
        return sum(
            row_count
            for table_name, row_count in self.table_rows.items()
            if not table_name.startswith(INTERNAL_PREFIX)
        )

    def succeeded(self, table_rows: Mapping[str, int]) -> Report:
        return replace(
            self,
            status="success",
            completed_at=datetime.now(UTC),
            table_rows=table_rows,
        )

    def failed(self, error: Exception, secrets: Iterable[str] = ()) -> Report:
        error_fields = {
            "error_message": format_error(error, secrets),
            "error_type": type(error).__name__,
        }
        return replace(
            self, status="failed", completed_at=datetime.now(UTC), **error_fields
        )

    def raise_if_failed(self) -> None:
        if self.status == "failed":
            raise LoadError(self.error_message)

    def record(self, ledger: Table) -> None:
        row = asdict(self) | {"rows_loaded": self.rows_loaded}
        ledger.append(create_literal_df(ledger.spark, [row], _LEDGER_COLUMNS))


def create_ledger(ledger: Table) -> None:
    ledger.create(StructType.fromDDL(_LEDGER_COLUMNS))


def format_error(error: BaseException, secrets: Iterable[str] = ()) -> str:
    """Return a non-empty error message for reports and logs, with stack frames removed and secrets redacted."""
    lines = (
        line
        for line in str(error).splitlines()
        if not line.startswith(_STACK_TRACE_PREFIXES)
    )
    message = "\n".join(lines).strip(": \n") or type(error).__name__
    for secret in sorted(filter(None, secrets), key=len, reverse=True):
        message = message.replace(secret, "***")
    return message


@dataclass(frozen=True)
class Retry:
    """A retry policy of up to `max_attempts` attempts, with exponential backoff starting at `base_delay` seconds."""

    max_attempts: int = 3
    base_delay: float = 30.0
    sleep: Callable[[float], None] = time.sleep

    def call[Result](
        self, operation: Callable[[], Result], secrets: Iterable[str] = ()
    ) -> Result:
        """Call `operation` with retries and return its result. A `LoadError` is not transient, so it is not retried."""
        for attempt in count(1):
            try:
                return operation()
            except Exception as error:
                if isinstance(error, LoadError) or attempt >= self.max_attempts:
                    raise
                delay = self.base_delay * 2 ** (attempt - 1)
                log.warning(
                    "attempt %d failed; trying again in %g s: %s",
                    attempt,
                    delay,
                    format_error(error, secrets),
                )
                self.sleep(delay)
