"""Naming conventions for the columns and tables derived from JSON fields.

A name depends only on its own field, never on which other fields exist or the order in which they arrived.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from hashlib import sha256

from headrace.operators.inference import SEPARATOR
from headrace.operators.shapes import KeyPath

ROOT_PREFIX = "_root_"
POSITION_PREFIX = "_pos_"
TYPE_MISMATCH_SUFFIX = f"{SEPARATOR}_text"

_ITEM_VALUE_COL = "value"
_SNAKE_CASE_KEY = re.compile(r"_?[a-z0-9]++(?:_[a-z0-9]++)*+")
_HASH_SUFFIX = re.compile(r"_[0-9a-f]{6}\Z")


def root_column(name: str) -> str:
    """Return the name that a root record's column has in child tables."""
    return f"{ROOT_PREFIX}{name}"


def position_column(level: int) -> str:
    return f"{POSITION_PREFIX}{level}"


def is_link_column(name: str) -> bool:
    return name.startswith((ROOT_PREFIX, POSITION_PREFIX))


def add_hash_suffix(name: str, source: object) -> str:
    """Append a short hash of `source` to `name` to avoid name collisions."""
    return f"{name}_{sha256(ascii(source).encode()).hexdigest()[:6]}"


def _sanitize_key(key: str) -> str:
    if _SNAKE_CASE_KEY.fullmatch(key) and not _HASH_SUFFIX.search(key):
        return key
    return add_hash_suffix(
        re.sub(r"[^A-Za-z0-9]+|(?<=[a-z])(?=[A-Z])", "_", key).lower(), key
    )


def column_name(
    key_path: KeyPath, in_array: bool = False, reserved_names: Collection[str] = ()
) -> str:
    """Return the flattened column name of a field, or of the array element itself if `key_path` is empty.

    Keys with uppercase or special characters are sanitized and given a hash suffix. Names that collide with a
    reserved or generated name also get a hash suffix.
    """
    name = SEPARATOR.join(map(_sanitize_key, key_path))
    if (
        name in reserved_names
        or is_link_column(name)
        or name.endswith(TYPE_MISMATCH_SUFFIX)
        or in_array
        and name == _ITEM_VALUE_COL
    ):
        return add_hash_suffix(name, key_path)
    return name or _ITEM_VALUE_COL


def table_name(root_table: str, array_paths: Sequence[KeyPath]) -> str:
    """Return the table name for the elements of the last of `array_paths`, each nested in the previous one."""
    return SEPARATOR.join(
        [
            root_table,
            *(
                column_name(key_path, in_array=level > 0)
                for level, key_path in enumerate(array_paths)
            ),
        ]
    )
