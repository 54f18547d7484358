"""Queries that run each operator on a full table with production settings. `sf_dir` is a folder of Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from headrace.jobs.inputs import read_table
from headrace.llm.mixing import Mixture, cyclic_weights
from headrace.llm.neighbours import NeighbourSearch
from headrace.llm.pages import deduce_templates, extract_main_text
from headrace.llm.pieces import encode_pieces
from headrace.llm.pii import SpanClassifier
from headrace.llm.quality import fit_quality_filter
from headrace.llm.repeats import remove_repeats
from headrace.llm.shards import assign_shards
from headrace.llm.simhash import SimHash
from headrace.llm.tokens import count_tokens
from headrace.storage.scratch import materialize

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 1024
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
MIN_REPEAT_BYTES = 50
NUM_SHARDS = 16
SMALL_FILE_BYTES = 128 << 20

SIMHASH_CONFIG = SimHash(shingle_words=4, radius=4)
TRAINING_MIX = Mixture(cyclic_weights(1, 2, 3), share=1.0, max_passes=3)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest of the base spans, plus a list of all spans."""
    documents = read_repartitioned(spark, sf_dir, "documents")
    with_spans = SpanClassifier.fit(documents).find(documents)
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return with_spans.select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's byte-level BPE tokens, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_repartitioned(spark, sf_dir, "documents"),
        tokenizer_path(BYTE_TOKENIZER_FILE),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a maximum inner product search, using every twentieth vector as a query."""
    vectors = read_table(spark, sf_dir, "embeddings")
    search = NeighbourSearch()
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return search.search(
        materialize(search.build_index(vectors)), queries, NUM_NEIGHBOURS
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning digests of the token ids and the decoded text."""
    documents = read_repartitioned(spark, sf_dir, "documents")
    return encode_pieces(
        documents, tokenizer_path(SENTENCEPIECE_MODEL_FILE), with_decoded=True
    ).select(*piece_digest_columns())


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the rules and the isolation forest."""
    documents = read_repartitioned(spark, sf_dir, "documents")
    scored = fit_quality_filter(documents, read_table(spark, sf_dir, "labels")).judge(
        documents
    )
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(
        "doc_id", *stat_columns, "base_failed", "kept", "anomaly_score"
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main content using the template shared by pages from the same host."""
    pages = read_repartitioned(spark, sf_dir, "pages")
    return extract_main_text(pages, deduce_templates(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that also occur in an earlier document, returning counts and a digest of the remaining text."""
    return remove_repeats(
        read_table(spark, sf_dir, "documents"), MIN_REPEAT_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near-duplicates."""
    groups = SIMHASH_CONFIG.groups(read_repartitioned(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mixture whose source weights cycle through 1, 2, 3."""
    allocations = TRAINING_MIX.decide(read_table(spark, sf_dir, "documents"))
    return allocations.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, keeping identical texts in the same shard."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_metadata = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    assigned = assign_shards(
        materialize(doc_metadata), col("size"), col("text_hash"), shards=NUM_SHARDS
    )
    shard_columns = (
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )
    return assigned.selectExpr("doc_id", "size", "text_crc32", *shard_columns)


def read_repartitioned(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read a table for expensive per-row work. Repartition a single small file, as one row group would be one task."""
    table = read_table(spark, sf_dir, table_name)
    if (
        len(table.inputFiles()) > 1
        or table.filter(f"_metadata.file_size <= {SMALL_FILE_BYTES}").isEmpty()
    ):
        return table
    return table.repartition(spark.sparkContext.defaultParallelism)


def piece_digest_columns() -> list[Column]:
    """Return `doc_id`, token count and digest columns for `encode_pieces` output that includes the decoded text."""
    return [
        col("doc_id"),
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def tokenizer_path(filename: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], filename)
