"""Load configuration for a single table."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NoReturn

from headrace.errors import DefinitionError
from headrace.operators.cursor import Cursor
from headrace.operators.normalize import JsonRecords
from headrace.sources.buckets.records import FileRecords
from headrace.storage.tables import INTERNAL_PREFIX

DISPOSITIONS = ("skip", "append", "replace", "merge")
REPLACING_STRATEGIES = ("delete-insert", "replace-group")
STRATEGIES = (*REPLACING_STRATEGIES, "upsert", "scd2", "keep-newest")

# Use as the primary key to match rows on their full content. It names the column that holds the row hash.
ROW_DIGEST_KEY = ("_row_digest",)


@dataclass(frozen=True, eq=False)
class Resource:
    """Settings for loading one table, endpoint or set of files.

    Attributes:
        disposition: Overrides the load's default write disposition.
        primary_key: The merge key, also used to distinguish rows tied at the cursor's watermark.
        strategy: The merge strategy.
            `delete-insert`: the batch's top-ranked row for a key replaces the stored row.
            `upsert`: a key's rows are partial updates, applied in order.
            `scd2`: a change closes the stored version and opens a new one.
            `keep-newest`: the batch's top-ranked row replaces the stored row only if it ranks higher.
            `replace-group`: the batch's rows for a key replace all stored rows for that key.
        order_by: The columns used to rank rows, after the cursor.
        partial: Unless set, an `scd2` batch without a cursor is treated as a full snapshot and missing keys are closed.
        delete_flag: For `delete-insert`, a boolean column that marks tombstone rows, which only delete their key.
        key_range: Partitions a merged table into ranges of this size on its first key column, which must be an integer,
            so that a merge rewrites only the affected ranges.
        keys_per_part: An alternative to `key_range` that writes each run to new partitions of about this many keys, so
            that a merge rewrites only those with matching rows. For any key type, with `delete-insert` or `replace-group`.
        content: Normalizes JSON records, or listed files, into additional tables.
        mixed_as_text: Stores values that conflict with their column's type as strings instead of failing the run. JSON
            values go to a sibling column `<name>___text`; otherwise the column itself is cast to string.
    """

    name: str
    disposition: str | None = None
    primary_key: tuple[str, ...] = ()
    cursor: Cursor | None = None
    strategy: str = "delete-insert"
    order_by: tuple[str, ...] = ()
    partial: bool = False
    delete_flag: str | None = None
    key_range: int | None = None
    keys_per_part: int | None = None
    content: JsonRecords | FileRecords | None = None
    mixed_as_text: bool = False

    def __post_init__(self) -> None:
        if (
            not isinstance(self.name, str)
            or not self.name
            or self.name.lower().startswith(INTERNAL_PREFIX)
        ):
            self.reject(
                f"a name must be text that does not start with {INTERNAL_PREFIX!r}"
            )
        if self.disposition not in (None, *DISPOSITIONS):
            self.reject(
                f"unknown write_disposition {self.disposition!r}; choose from {DISPOSITIONS}"
            )
        if self.strategy not in STRATEGIES:
            self.reject(
                f"unknown merge_strategy {self.strategy!r}; choose from {STRATEGIES}"
            )
        if self.disposition == "merge" and not self.primary_key:
            self.reject("a merge needs a primary key")
        if self.disposition == "append" and self.cursor and self.cursor.lookback:
            self.reject(
                "a lookback reads rows again, which an append would store twice"
            )
        if self.delete_flag and self.strategy != "delete-insert":
            self.reject("delete_flag works only with 'delete-insert'")
        for size in (self.key_range, self.keys_per_part):
            if size is not None and not (isinstance(size, int) and size > 0):
                self.reject("key_range and keys_per_part must be positive integers")
        if self.keys_per_part and (
            self.key_range or self.strategy not in REPLACING_STRATEGIES
        ):
            self.reject(
                f"keys_per_part excludes key_range, and works only with {REPLACING_STRATEGIES}"
            )

    @property
    def ranked_by(self) -> tuple[str, ...]:
        return (self.cursor.path, *self.order_by) if self.cursor else self.order_by

    @property
    def closes_missing_keys(self) -> bool:
        return self.strategy == "scd2" and not (self.cursor or self.partial)

    def reject(self, reason: str) -> NoReturn:
        raise DefinitionError(f"resource {self.name!r}: {reason}")
