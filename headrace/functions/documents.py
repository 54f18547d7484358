"""Strictly typed JSON extraction using Spark's variant type.

Spark's built-in extractors coerce types: the string "12" becomes a number and 1.5 an integer. A loader must avoid
this, so these helpers check the JSON type and return null on a mismatch. A `doc` argument is a SQL expression of
variant type, and a `path` is either a dot-separated string or, for keys containing dots, a tuple of keys.
"""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, regexp_extract, when

from headrace.functions.columns import with_column_evaluated_once, quoted, sql_text
from headrace.functions.folding import fold_json_sql
from headrace.functions.times import parse_timestamp_sql

type Path = str | tuple[str, ...]

# Randomized to avoid collisions with input data.
_END_SENTINEL = uuid4().hex
_SIMPLE_KEY_PATTERN = re.compile(r"[A-Za-z0-9_]+")
_STRING_OR_NUMBER_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)'

# Cast SQL per type. `variant` is the value, `text` is set only for JSON strings, and `printed` is any value as a string.
_CAST_TEMPLATES = {
    "bigint": "CASE WHEN schema_of_variant({variant}) = 'BIGINT' THEN CAST({printed} AS BIGINT) END",
    "double": "CASE WHEN {text} IS NULL THEN try_cast({printed} AS DOUBLE) END",
    "boolean": "CASE WHEN {text} IS NULL THEN map('true', true, 'false', false)[{printed}] END",
    "text": "{text}",
    "timestamp": "{instant}",
    # Variants render 2.0 as 2, so restore the fractional part.
    "string": """coalesce({text}, CASE left(schema_of_variant({variant}), 3) WHEN 'OBJ' THEN NULL WHEN 'ARR' THEN NULL
                 WHEN 'DEC' THEN regexp_replace({printed}, '^(-?[0-9]{{1,18}})$', '$1.0') ELSE {printed} END)""",
    "json": "{printed}",
}
VALUE_TYPES = tuple(_CAST_TEMPLATES)


def with_parsed_json(
    df: DataFrame, text_sql: str, output_col: str, fold_marker: str = ""
) -> DataFrame:
    """Parse JSON into the variant column `output_col`, which is null unless the input is exactly one JSON value.

    Spark's parser ignores trailing content, so the input is wrapped in an array with a sentinel, which must parse as
    the second and last element. Input that exceeds the parser's depth limit is folded first. For duplicate keys, see
    `headrace.session.allow_duplicate_json_keys`.
    """
    candidates = (text_sql, fold_json_sql(text_sql, fold_marker))
    parse_attempts = (
        f"""try_parse_json('[' || {text} || ',"{_END_SENTINEL}"]')"""
        for text in candidates
    )
    wrapped = f"try_cast(coalesce({', '.join(parse_attempts)}) AS ARRAY<VARIANT>)"
    unwrapped = f"CASE WHEN array_size({output_col}) = 2 AND CAST({output_col}[1] AS STRING) = '{_END_SENTINEL}' THEN {output_col}[0] END"
    return with_column_evaluated_once(df, output_col, wrapped).withColumn(
        output_col, expr(unwrapped)
    )


def split_json_path(path: Path) -> tuple[str, ...]:
    """Split a path into its keys. A JSONPath-style leading `$` is allowed."""
    if isinstance(path, tuple):
        return path
    return () if path in ("", "$") else tuple(path.removeprefix("$.").split("."))


def field_sql(doc: str, path: Path = (), sql_type: str = "variant") -> str:
    """Extract the value at `path` and try to cast it. For variants, a missing value is SQL NULL but JSON null is not."""
    keys = split_json_path(path)
    if all(_SIMPLE_KEY_PATTERN.fullmatch(key) for key in keys):
        return f"try_variant_get({doc}, '{'.'.join(('$', *keys))}', '{sql_type}')"
    for key in keys:
        doc = (
            f"try_element_at(try_cast({doc} AS MAP<STRING, VARIANT>), {sql_text(key)})"
        )
    return f"try_cast({doc} AS {sql_type})"


def has_path_sql(doc: str, path: Path) -> str:
    """Check whether `path` exists, even if its value is JSON null."""
    return f"({field_sql(doc, path)} IS NOT NULL)"


def is_object_sql(doc: str, path: Path = ()) -> str:
    return f"({field_sql(doc, path, 'struct<_: boolean>')} IS NOT NULL)"


def array_items_sql(doc: str, path: Path = ()) -> str:
    """Extract the elements of the array at `path`, or null if the value is not an array."""
    return field_sql(doc, path, "array<variant>")


def json_type_sql(doc: str) -> str:
    """Return the value's type name (bigint, double, boolean, string, struct or array), or null for a null value."""
    type_map = "map('BIG', 'bigint', 'DEC', 'double', 'DOU', 'double', 'BOO', 'boolean', 'OBJ', 'struct', 'ARR', 'array')"
    return f"IF(try_cast({doc} AS BINARY) IS NULL, {type_map}[left(schema_of_variant({doc}), 3)], 'string')"


def typed_field_sql(doc: str, path: Path, value_type: str) -> str:
    """Extract the value at `path`, or null if it is missing or does not match `value_type`.

    `bigint` accepts integers, `double` any number, `boolean` booleans, `text` only strings and `timestamp` ISO-8601
    strings with a time zone. `string` also accepts numbers and booleans as JSON text; `json` adds objects and arrays.
    """
    # Only strings can be cast to binary, which is a much cheaper type check than `schema_of_variant`.
    text = f"CAST({field_sql(doc, path, 'binary')} AS STRING)"
    template_args = {
        "variant": field_sql(doc, path),
        "printed": field_sql(doc, path, "string"),
        "instant": parse_timestamp_sql(text),
    }
    return _CAST_TEMPLATES[value_type].format(text=text, **template_args)


def raw_text_sql(doc: str, path: Path, raw_json: str) -> str:
    """Extract a value as `string`, preserving the number formatting in `raw_json`, such as 2.50 or 1e2.

    Variants normalize numbers, so for affected values the raw JSON is re-parsed with all numbers quoted.
    """
    value = field_sql(doc, path)
    needs_reparse = (
        f"{json_type_sql(value)} = 'double' OR {field_sql(doc, path, 'string')} = '0'"
    )
    reparsed_doc = f"""try_parse_json(regexp_replace({raw_json}, {sql_text(_STRING_OR_NUMBER_PATTERN)}, '"$1$2"'))"""
    raw_number = (
        f"CASE WHEN {needs_reparse} THEN {field_sql(reparsed_doc, path, 'string')} END"
    )
    return f"coalesce({raw_number}, {typed_field_sql(doc, path, 'string')})"


def typed_fields_sql(doc: str, /, **value_types: str) -> list[str]:
    """Extract top-level fields as typed columns with the same names."""
    return [
        f"{typed_field_sql(doc, (name,), value_type)} AS {quoted(name)}"
        for name, value_type in value_types.items()
    ]


def fault_sql(text: str, doc: str) -> str:
    """Return why a record is invalid (`empty`, `malformed` or `not_object`), or null if it is a JSON object."""
    return f"""
        CASE WHEN {is_object_sql(doc)} THEN NULL
             WHEN {doc} IS NOT NULL THEN 'not_object'
             WHEN {text} RLIKE {sql_text(r"[^ \t\r\n]")} THEN 'malformed'
             ELSE 'empty' END"""


def truncate_to_long(number_text: Column) -> Column:
    """Parse a JSON number and truncate it toward zero. Returns null for non-numeric input or on 64-bit overflow."""
    whitespace = r"[ \t\r\n]*"
    integer = r"(-?(?:0|[1-9]\d*))"
    fraction = r"(?:\.\d+)?"
    integer_part = regexp_extract(
        number_text, rf"\A{whitespace}{integer}{fraction}{whitespace}\z", 1
    )
    has_exponent = number_text.rlike(
        rf"\A{whitespace}{integer}{fraction}[eE][+-]?\d+{whitespace}\z"
    )
    truncated_double = number_text.try_cast("double").try_cast("bigint")
    return when(integer_part != "", integer_part.try_cast("bigint")).when(
        has_exponent, truncated_double
    )
