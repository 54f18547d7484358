"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory and `docs` is the full output of
the previous stage. All stages but the last preserve every column of `docs`. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from headrace.jobs.inputs import read_table
from headrace.llm.pieces import encode_pieces
from headrace.llm.pii import SpanClassifier
from headrace.llm.quality import fit_quality_filter
from headrace.llm.queries import (
    SIMHASH_CONFIG,
    SENTENCEPIECE_MODEL_FILE,
    TRAINING_MIX,
    piece_digest_columns,
    read_repartitioned,
    tokenizer_path,
)
from headrace.storage.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or the isolation forest, including those with null or empty text."""
    return fit_quality_filter(docs, read_table(spark, sf_dir, "labels")).apply(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the lowest ID in each near-duplicate cluster."""
    return SIMHASH_CONFIG.deduplicate(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and recompute `n_chars`."""
    return (
        SpanClassifier.fit(docs)
        .redact(docs)
        .withColumn("n_chars", length("text").cast("long"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their original ID."""
    return TRAINING_MIX.apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, returning token IDs, byte offsets, and digests of the IDs and decoded text."""
    encoded_df = encode_pieces(
        docs, tokenizer_path(SENTENCEPIECE_MODEL_FILE), with_decoded=True
    )
    return encoded_df.select(*piece_digest_columns(), "ids", "starts", "ends")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to shared storage."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
