"""Glob matching for relative paths.

`*` matches within one path segment and `**/` matches zero or more directories. All other characters are literal, and
names starting with a dot or an underscore are not treated as hidden.
"""

from __future__ import annotations

import re
from os.path import commonprefix

from pyspark.sql import Column

DEFAULT_GLOB = "**/*"

_TOKEN_PATTERN = re.compile(r"(?<![^/])\*\*/|.", re.DOTALL)
_WILDCARDS = {"**/": "(?:.*/)?", "*": "[^/]*"}


def matches_glob(path: Column, *globs: str) -> Column:
    """Check whether any of the glob patterns matches the entire path."""
    regexes = (
        "".join(
            _WILDCARDS.get(token) or re.escape(token)
            for token in _TOKEN_PATTERN.findall(glob)
        )
        for glob in globs
    )
    return path.rlike(rf"(?s)\A(?:{'|'.join(regexes)})\z")


def get_base_directory(*globs: str) -> str:
    """Return the deepest directory containing all possible matches, for use as the file listing root."""
    return commonprefix(globs).partition("*")[0].rpartition("/")[0]
