"""Helpers for URL query parameters, relative URL resolution and `Link` headers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

from headrace.functions.columns import let_sql, sql_text

# Captures the URL of the link whose `rel` includes "next" (RFC 8288). Valid as both a Java and a Python regex.
NEXT_LINK_PATTERN = r'<([^>]*)>[^<]*?;\s*rel\s*=\s*(?:"(?:[^"]*\s)?next(?:\s[^"]*)?"|next(?=\s*(?:[;,]|$)))'

# Captures the scheme, authority, path, query and fragment, each with its delimiter (RFC 3986, appendix B).
_URL_PARTS_PATTERN = r"(?s)\A([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"


def extract_next_link(header: Column) -> Column:
    return nullif(regexp_extract(header, NEXT_LINK_PATTERN, 1), lit(""))


def get_query_param(url: Column, name: str) -> Column:
    """Return a query parameter's value without URL-decoding it, or null if the parameter is missing."""
    return get(regexp_extract_all(url, lit(rf"[?&]{re.escape(name)}=([^&#]*)")), 0)


def has_query_param(url: Column, pair: str) -> Column:
    """Check whether the query string contains this exact URL-encoded `name=value` pair."""
    return url.rlike(rf"[?&]{re.escape(pair)}(?:[&#]|\z)")


def replace_query_param(url: Column, name: str, value: int) -> Column:
    """Replace the value of an existing query parameter."""
    return regexp_replace(url, rf"(?<=[?&]{re.escape(name)}=)[^&#]*", str(value))


def remove_query_param(url: Column, name: str) -> Column:
    pair_pattern = f"{re.escape(name)}=[^&#]*+"
    return regexp_replace(url, rf"(?<=[?&]){pair_pattern}&|[?&]{pair_pattern}(?!&)", "")


def append_query_params(url: Column, *pairs: Column) -> Column:
    """Append URL-encoded `name=value` pairs to the query string, skipping null pairs."""
    query = nullif(concat_ws("&", *pairs), lit(""))
    return concat_ws(
        "", url, concat(when(url.contains("?"), "&").otherwise("?"), query)
    )


def resolve_url_sql(base: str, reference: str) -> str:
    """Resolve `reference` against the `base` URL (RFC 3986, section 5.2)."""

    def parse_url_sql(url: str) -> str:
        components = enumerate(("scheme", "authority", "path", "query", "fragment"), 1)
        fields = (
            f"regexp_extract({url}, {sql_text(_URL_PARTS_PATTERN)}, {group}) AS {name}"
            for group, name in components
        )
        return f"struct({', '.join(fields)})"

    is_relative = "own.scheme || own.authority = ''"
    merged_path = f"""CASE WHEN NOT {is_relative} OR startswith(own.path, '/') THEN own.path WHEN own.path = '' THEN home.path
                      ELSE coalesce(nullif(regexp_extract(home.path, '.*/', 0), ''), '/') || own.path END"""
    normalized_path = """array_join(aggregate(
        split(regexp_replace(merged, '/([.][.]?)$', '/$1/'), '/'), CAST(array() AS ARRAY<STRING>), (kept, segment) ->
        CASE segment WHEN '.' THEN kept WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 1))
             ELSE array_append(kept, segment) END), '/')"""
    target_url = f"""IF(own.scheme = '', home.scheme, own.scheme) || IF({is_relative}, home.authority, own.authority)
        || {normalized_path} || IF({is_relative} AND own.path || own.query = '', home.query, own.query) || own.fragment"""
    resolved_url = let_sql(
        target_url,
        home=parse_url_sql(base),
        own=parse_url_sql(reference),
        merged=merged_path,
    )
    return f"CASE WHEN {reference} IS NOT NULL THEN {resolved_url} END"
