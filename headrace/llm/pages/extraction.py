"""Infer each host's template by aggregating over all of its pages, then extract the text in its content slots.

No step collects a host's pages into a single task. Occurrence vectors are compared by an aggregate hash. A template
contains only frequent tokens, so it is at most a few times the size of the host's average page.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_xor,
    col,
    collect_list,
    count,
    expr,
    inline,
    lower,
    regexp_extract,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from headrace.functions.columns import quoted
from headrace.llm.batches import to_bytes_list, map_slices, to_utf8_bytes
from headrace.llm.pages.guessing import classify_text_blocks
from headrace.llm.pages.markup import parse_page
from headrace.llm.pages.templates import Template
from headrace.llm.sizing import partition_for_row_count
from headrace.operators.joins import broadcast_if_small
from headrace.storage.scratch import materialize_with_metrics

# Minimum number and fraction of a host's distinct articles that an equivalence class must occur in to be frequent.
MIN_PAGES = 4
MIN_PAGE_FRACTION = 0.2

_HOST_PATTERN = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"
_PAGE_FEATURES_SCHEMA = "article long, tokens array<long>, counts array<int>, liked array<int>, disliked array<int>"


def deduce_templates(
    pages: DataFrame, html_column: str = "html", url_column: str = "url"
) -> DataFrame:
    """Infer a JSON `template` for each `host` with enough pages. The result can be saved and reused for new pages.

    Pages are deduplicated by article so that repeated content is not mistaken for part of the template.
    """
    with_hosts = pages.select(
        _extract_host(url_column).alias("host"),
        to_utf8_bytes(html_column).alias("html"),
    ).filter("host != ''")
    features = map_slices(
        with_hosts, col("html"), _extract_page_features, _PAGE_FEATURES_SCHEMA, ["host"]
    )
    first = F.min(struct("tokens", "counts", "liked", "disliked")).alias("first")
    features = (
        features.groupBy("host", "article")
        .agg(first)
        .select("host", "article", "first.*")
    )
    features, metrics = materialize_with_metrics(features, pages="count(*)")

    def prepare_for_join(per_host_df: DataFrame) -> DataFrame:
        return broadcast_if_small(
            partition_for_row_count(per_host_df, metrics["pages"])
        )

    classes = prepare_for_join(_find_frequent_equivalence_classes(features))
    token_orders = _map_pages_with_templates(
        features,
        prepare_for_join(_build_templates(classes)),
        ["tokens"],
        Template.orders,
    )
    is_valid = expr("count(value) = count(*) AND min(value) = max(value)").alias(
        "is_valid"
    )
    valid_classes = (
        token_orders.groupBy("host", col("key").alias("class"))
        .agg(is_valid)
        .filter("is_valid")
    )
    classes = prepare_for_join(valid_classes.join(classes, ["host", "class"]))

    vote_columns = ["tokens", "liked", "disliked"]
    votes = _map_pages_with_templates(
        features,
        prepare_for_join(_build_templates(classes)),
        vote_columns,
        Template.votes,
    )
    majority_vote = "CASE WHEN 2 * count_if(value > 0) > count(*) THEN 1 WHEN 2 * count_if(value < 0) > count(*) THEN 0 END"
    slots = votes.groupBy("host", "key").agg(
        expr(majority_vote).alias("is_content"), count("*").alias("pages")
    )
    classified_slots = slots.filter(f"is_content IS NOT NULL AND pages >= {MIN_PAGES}")
    return partition_for_row_count(
        _build_templates(classes, classified_slots), metrics["pages"]
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame,
    html_column: str = "html",
    url_column: str = "url",
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return the `keep` columns and each page's article as `text`, with blocks in page order separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed to a single space. A page falls back to
    single-page heuristics if its host has no template, or if its URL is null or has no host. Null or empty HTML
    produces empty text. There is one output row per input row, other columns are ignored, and empty input produces an
    empty result.
    """
    df = pages.select(
        struct(*map(quoted, keep)).alias("kept"),
        _extract_host(url_column).alias("host"),
        to_utf8_bytes(html_column).alias("html"),
    )
    df = df.join(broadcast_if_small(templates), "host", "left")
    texts = map_slices(
        df,
        col("html"),
        _extract_article_batch,
        "text string",
        ["kept"],
        also=["template"],
    )
    return texts.select(
        *(col("kept")[name].alias(name) for name in keep if name.lower() != "text"),
        "text",
    )


def _extract_host(url_column: str) -> Column:
    return lower(regexp_extract(quoted(url_column), _HOST_PATTERN, 1))


def _find_frequent_equivalence_classes(features: DataFrame) -> DataFrame:
    """Group tokens by occurrence vector. Text-only classes are dropped, as they are passages shared by articles."""
    occurrences = features.select(
        "host", "article", inline(arrays_zip(array_distinct("tokens"), "counts"))
    )
    vectors = (
        occurrences.toDF("host", "article", "token", "count")
        .groupBy("host", "token")
        .agg(
            bit_xor(xxhash64("article", "count")).alias("class"),
            count("*").alias("pages"),
        )
    )
    classes = vectors.filter(f"pages >= {MIN_PAGES}").groupBy("host", "class", "pages")
    classes = classes.agg(
        collect_list("token").alias("tokens"), (F.max("token") < 0).alias("is_text")
    )
    host_counts = features.groupBy("host").count()
    return (
        classes.join(host_counts, "host")
        .filter(f"NOT is_text AND pages >= {MIN_PAGE_FRACTION} * count")
        .drop("is_text", "count")
    )


def _build_templates(classes: DataFrame, slots: DataFrame | None = None) -> DataFrame:
    members = expr(
        "flatten(collect_list(transform(tokens, token -> array(token, class, pages))))"
    )
    per_host_df = classes.groupBy("host").agg(members.alias("members"))
    if slots is not None:
        host_slots = slots.groupBy("host").agg(
            collect_list(array("key", "is_content")).alias("slots")
        )
        per_host_df = per_host_df.join(host_slots, "host", "left")
    return per_host_df.select(
        "host", to_json(struct(*per_host_df.columns[1:])).alias("template")
    )


def _map_pages_with_templates(
    features: DataFrame,
    templates: DataFrame,
    columns: Sequence[str],
    func: Callable[..., Iterable[tuple]],
) -> DataFrame:
    """Apply `func` to each page's template and `columns`, emitting a (`host`, `key`, `value`) row per result pair."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse_template = lru_cache(256)(Template)
        for batch in batches:
            hosts, keys, values = [], [], []
            for host, template, *lists in zip(*batch.columns):
                for key, value in func(
                    parse_template(template.as_py()),
                    *(x.values.to_numpy().tolist() for x in lists),
                ):
                    keys.append(key)
                    values.append(value)
                hosts += [host.as_py()] * (len(keys) - len(hosts))
            arrays = [
                pa.array(hosts, pa.string()),
                pa.array(keys, pa.int64()),
                pa.array(values, pa.int64()),
            ]
            yield pa.record_batch(arrays, ["host", "key", "value"])

    joined = features.join(templates, "host").select("host", "template", *columns)
    return joined.mapInArrow(map_batches, "host string, key long, value long")


def _extract_page_features(sources: pa.Array) -> list[tuple]:
    """Extract each page's article hash, tokens, token counts, and predicted content and boilerplate positions."""
    rows = []
    for source in to_bytes_list(sources):
        page = parse_page(source.decode("utf-8-sig"))
        labelled_texts = list(zip(page.texts, classify_text_blocks(page)))
        content_positions, boilerplate_positions = (
            [text.place for text, label in labelled_texts if label is target]
            for target in (True, False)
        )
        article_hash = (
            xxh64_intdigest(
                "\n".join(
                    text.content for text, label in labelled_texts if label
                ).encode()
            )
            >> 1
        )
        rows.append(
            (
                article_hash,
                page.tokens,
                list(Counter(page.tokens).values()),
                content_positions,
                boilerplate_positions,
            )
        )
    return list(zip(*rows))


def _extract_article_batch(sources: pa.Array, templates: pa.Array) -> list[list[str]]:
    parse_template = lru_cache(None)(Template)
    pairs = zip(to_bytes_list(sources), templates)
    return [
        [
            _extract_article_text(
                source.decode("utf-8-sig"), parse_template(template.as_py())
            )
            for source, template in pairs
        ]
    ]


def _extract_article_text(html: str, template: Template) -> str:
    page = parse_page(html)
    slots = template.slots(page.tokens)
    labelled_texts = [
        (text, label)
        for text, label in zip(page.texts, classify_text_blocks(page))
        if label is not None
    ]
    # Ignore a template that contains most of the article: the host's pages then share a text rather than a layout.
    slot_text_margin = sum(
        len(text.content) * (-1 if slots[text.place] is None else 1)
        for text, label in labelled_texts
        if label
    )
    article_texts = (
        text
        for text, label in labelled_texts
        if (label if slot_text_margin < 0 else template.keeps(slots[text.place], label))
    )
    return "\n\n".join(text.content for text in article_texts)
