import re

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from headrace.llm import queries
from headrace.storage.scratch import materialize
from tests.comparison import assert_rows_equal, collect_tuples
from tests.llm.conftest import EDGE_CASE_TEXTS


def run_pipeline_stages(spark, documents_df, input_dir: str) -> list:
    results = [documents_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], input_dir)))
    assert all(result.dtypes == documents_df.dtypes for result in results[:-1])
    return results[1:]


def collect_doc_ids(df) -> list[tuple]:
    return collect_tuples(df.select("doc_id"))


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    filtered_df, deduped_df, redacted_df, mixed_df, encoded_df = run_pipeline_stages(
        spark, documents_df, sample_dir
    )
    assert_rows_equal(
        filtered_df.select("doc_id"),
        collect_doc_ids(queries.quality_verdicts(spark, sample_dir).filter("kept")),
    )
    assert_rows_equal(
        queries.SIMHASH_CONFIG.groups(filtered_df).select("component_id").distinct(),
        collect_doc_ids(deduped_df),
    )
    assert (
        documents_df.count()
        > filtered_df.count()
        > deduped_df.count()
        == redacted_df.count()
    )

    original_texts = dict(collect_tuples(deduped_df.select("doc_id", "text")))
    for doc_id, text, length in collect_tuples(
        redacted_df.select("doc_id", "text", "n_chars")
    ):
        assert length == len(text) and "@mail" not in text
        assert text == original_texts[doc_id] or re.search(r"\[[A-Z]+\]", text)

    copy_counts = collect_tuples(
        queries.TRAINING_MIX.decide(redacted_df).select("doc_id", "copies")
    )
    assert_rows_equal(
        mixed_df.select("doc_id"),
        [(doc_id,) for doc_id, copies in copy_counts for _ in range(copies)],
    )
    assert_rows_equal(encoded_df.select("doc_id"), collect_doc_ids(mixed_df))
    assert_rows_equal(
        corpus_pipeline.run(spark, sample_dir).select("ids_sha256"),
        collect_tuples(encoded_df.select("ids_sha256")),
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_handles_edge_case_rows_and_empty_input(
    spark, documents_of, sample_dir, sample_texts, is_empty
):
    texts = (
        [] if is_empty else [*EDGE_CASE_TEXTS, *list(sample_texts.values())[:20] * 2]
    )
    sources = [None if i % 3 else "web" for i in range(len(texts))]
    documents_df = documents_of(
        texts, [-(i % 20) or None for i in range(len(texts))], sources
    )
    *_, encoded_df = run_pipeline_stages(
        spark, documents_df.withColumn("n_chars", lit(None).cast("long")), sample_dir
    )
    assert encoded_df.isEmpty() == is_empty
