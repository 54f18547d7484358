"""Support for JSON nested beyond the depth limit of Spark's parser.

Such documents are *folded*: each object or array nested `FOLD_DEPTH` levels deep is replaced by a string containing
its JSON. This is lossless, and shallower fields can be read as usual. Operators that support arbitrary depth prefix
those strings with a marker and traverse them iteratively in Python.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from headrace.functions.columns import let_sql, prefix_scan_sql, sql_text

# Spark's parser rejects JSON nested 1,000 levels deep.
MAX_SAFE_DEPTH = 900
FOLD_DEPTH = 30

# Randomized so that an input string cannot be mistaken for a folded subtree.
FOLD_MARKER = uuid4().hex

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_BRACKET_OR_CONTENT_PATTERN = rf'(?s)(?:{_STRING_PATTERN}|[^"\[\]{{}}]++)++|.'
_TOKEN_PATTERN = re.compile(
    rf"({_STRING_PATTERN})\s*+:|{_STRING_PATTERN}|[^\s,\[\]{{}}]++|[\[\]{{}}]"
)
_ROWS_PER_BATCH = 256


class JsonNode(NamedTuple):
    """A JSON value's offsets in the source text. `members` holds the child nodes, or None for a scalar."""

    start: int
    end: int
    members: dict[str, JsonNode] | list[JsonNode] | None


def fold_json_sql(text: str, marker: str) -> str:
    """Fold the JSON in `text`, prefixing each folded subtree with `marker`.

    Returns null unless the input may exceed the depth limit and all folded subtrees are valid. Subtrees are validated
    in depth slices that fit the parser's limit, each with its deeper levels removed.
    """
    is_open = "token IN ('[', '{')"
    is_close = "token IN (']', '}')"
    depth_slice = f"""array_join(zip_with(tokens, levels, (token, level) -> CASE
        WHEN {is_open} AND level = above + 1 THEN ',' || token
        WHEN {is_open} AND level = above + {MAX_SAFE_DEPTH} + 1 THEN '[]'
        WHEN level BETWEEN above + 1 AND above + {MAX_SAFE_DEPTH} THEN token END), '')"""
    slice_offsets = f"sequence({FOLD_DEPTH}, greatest(array_max(levels), {FOLD_DEPTH}), {MAX_SAFE_DEPTH})"
    is_valid = f"""NOT array_contains(tokens, '"') AND array_min(depths) = 0 AND element_at(depths, -1) = 0
        AND forall({slice_offsets}, above -> try_parse_json('[0' || {depth_slice} || ']') IS NOT NULL)"""
    folded = f"""array_join(zip_with(tokens, levels, (token, level) -> CASE
        WHEN level <= {FOLD_DEPTH} THEN token
        WHEN {is_open} AND level = {FOLD_DEPTH} + 1 THEN '"{marker}' || token
        WHEN {is_close} AND level = {FOLD_DEPTH} + 1 THEN token || '"'
        ELSE regexp_extract(to_json(array(token)), '(?s)^..(.*)..') END), '')"""
    folded_if_valid = let_sql(
        f"CASE WHEN {is_valid} THEN {folded} END",
        tokens=f"regexp_extract_all({text}, {sql_text(_BRACKET_OR_CONTENT_PATTERN)}, 0)",
        depths=prefix_scan_sql(
            f"transform(tokens, token -> int({is_open}) - int({is_close}))"
        ),
        levels=f"zip_with(tokens, depths, (token, depth) -> depth + int({is_close}))",
    )
    return f"CASE WHEN regexp_count({text}, {sql_text(r'[\[{]')}) > {MAX_SAFE_DEPTH} THEN {folded_if_valid} END"


def is_fold_sql(value: str) -> str:
    """Check whether a variant is a folded subtree prefixed with `FOLD_MARKER`."""
    return f"coalesce(startswith(CAST(try_cast({value} AS BINARY) AS STRING), '{FOLD_MARKER}'), false)"


def expand_folded_json(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    folded_sql: str,
    expand_fn: Callable[[str], Iterable],
    expanded_ddl: str,
) -> DataFrame:
    """Flat-map `expand_fn` over the JSON in `folded_sql`, returning `passthrough_cols` plus the `expanded_ddl` columns."""
    input_df = df.selectExpr(
        *passthrough_cols,
        f"substr(CAST({folded_sql} AS STRING), {len(FOLD_MARKER) + 1}) AS _json",
    )
    expanded_schema = StructType.fromDDL(expanded_ddl)
    output_schema = StructType([*input_df.schema[:-1], *expanded_schema])
    arrow_types = [to_arrow_type(field.dataType) for field in expanded_schema]

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *passthrough_values, json_text in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            for expanded_rows in batched(expand_fn(json_text.as_py()), _ROWS_PER_BATCH):
                passthrough_arrays = (
                    pa.repeat(value, len(expanded_rows)) for value in passthrough_values
                )
                yield pa.record_batch(
                    [
                        *passthrough_arrays,
                        *map(pa.array, zip(*expanded_rows), arrow_types),
                    ],
                    output_schema.names,
                )

    return input_df.mapInArrow(expand_batches, output_schema)


def parse_json_structure(text: str) -> JsonNode:
    """Parse valid JSON into a `JsonNode` tree. For duplicate keys, the last value is kept."""
    stack, key = [], None
    for token in _TOKEN_PATTERN.finditer(text):
        if token[1]:
            key = json.loads(token[1]).encode(errors="replace").decode()
            continue
        if token[0] in ("[", "{"):
            stack.append((key, token.start(), [] if token[0] == "[" else {}))
            continue
        key, start, members = (
            stack.pop() if token[0] in ("]", "}") else (key, token.start(), None)
        )
        node = JsonNode(start, token.end(), members)
        if not stack:
            return node
        if isinstance(siblings := stack[-1][-1], list):
            siblings.append(node)
        else:
            siblings[key] = node
    raise ValueError("the text is not one JSON value")
