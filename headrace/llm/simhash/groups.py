"""Group near-duplicate documents by fingerprint and keep one document per group."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, xxhash64

from headrace.functions.columns import quoted
from headrace.llm.batches import map_slices, to_utf8_bytes
from headrace.llm.components import connected_components
from headrace.llm.simhash.fingerprints import compute_fingerprints
from headrace.llm.simhash.links import find_near_duplicate_edges
from headrace.llm.sizing import partition_for_row_count
from headrace.operators.joins import KeyFilter, broadcast_if_small, broadcast_size_sql
from headrace.storage.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class SimHash:
    """Group documents into connected components, linking those whose fingerprints differ in at most `radius` bits.

    A text with fewer than `shingle_words` words is treated as a single shingle. Null texts and texts without words have
    fingerprint 0 and are matched like any other. Texts are never truncated. Fingerprints are deduplicated before
    comparison, so exact copies add no comparison cost. Empty input produces an empty result.
    """

    shingle_words: int = 4
    radius: int = 4
    id_column: str = "doc_id"
    text_column: str = "text"

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `fingerprint` and `component_id` for every input row, including duplicates.

        `component_id` is the smallest non-null ID in the row's group.
        """
        return self._with_groups(documents).select(
            "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep exactly one row per group, with all its columns: the row with the smallest ID, nulls last.

        Texts are joined only against the keys of the rows to drop. If those keys are small enough to broadcast, texts
        are filtered without a shuffle; otherwise they are shuffled once. If the row to keep occurs several times with
        the same ID and text, all copies are dropped first and a second pass restores one.
        """
        key_counts_df = (
            self._with_groups(documents)
            .groupBy("identity", expr("identity <=> first AS stays"))
            .count()
        )
        duplicate_keys_df, metrics = materialize_with_metrics(
            key_counts_df.filter("NOT stays OR count > 1"),
            size=broadcast_size_sql(key_counts_df.schema, ["identity"]),
            repeated="count_if(stays)",
        )
        keyed_df = documents.select(struct("*").alias("row"), self._identity())
        deduplicated_df = KeyFilter(
            duplicate_keys_df, ["identity"], metrics["size"]
        ).remove_from(keyed_df)
        if metrics["repeated"]:
            exact_duplicates_df = KeyFilter.measured(
                duplicate_keys_df.filter("stays"), ["identity"]
            ).keep_in(keyed_df)
            deduplicated_df = deduplicated_df.union(
                exact_duplicates_df.dropDuplicates(["identity"])
            )
        return deduplicated_df.select("row.*")

    def _identity(self) -> Column:
        """Build a row key that sorts by ID, nulls last, and breaks ties with a hash of the text."""
        doc_id = col(quoted(self.id_column))
        text_hash = xxhash64(quoted(self.text_column))
        fields = (
            doc_id.isNull().alias("is_null"),
            doc_id.alias("doc_id"),
            text_hash.alias("text"),
        )
        return struct(*fields).alias("identity")

    def _with_groups(self, documents: DataFrame) -> DataFrame:
        """Return each row's `identity` key along with `first`, the smallest key in its group."""
        texts_df = documents.select(
            self._identity(), to_utf8_bytes(self.text_column).alias("text")
        )
        shingle_words = self.shingle_words
        fingerprints_df = materialize(
            map_slices(
                texts_df,
                col("text"),
                lambda texts: [compute_fingerprints(texts, shingle_words)],
                "fingerprint long",
                ["identity"],
            )
        )
        distinct_df, metrics = materialize_with_metrics(
            fingerprints_df.groupBy("fingerprint").agg(
                F.min("identity").alias("first")
            ),
            prints="count(*)",
        )
        labels_df = connected_components(
            find_near_duplicate_edges(distinct_df, metrics["prints"], self.radius)
        ).toDF("fingerprint", "label")
        labelled_df = distinct_df.join(
            broadcast_if_small(labels_df), "fingerprint", "left"
        )
        groups_df = (
            labelled_df.filter("label IS NOT NULL")
            .groupBy("label")
            .agg(F.min("first").alias("group_first"))
        )
        # Most fingerprints have no edges. Use each one as its own label to avoid skew on a null join key.
        labelled_df = labelled_df.withColumn("label", coalesce("label", "fingerprint"))
        representatives_df = labelled_df.join(
            broadcast_if_small(partition_for_row_count(groups_df, metrics["prints"])),
            "label",
            "left",
        ).select("fingerprint", coalesce("group_first", "first").alias("first"))
        return fingerprints_df.join(representatives_df, "fingerprint").withColumn(
            "doc_id", col("identity.doc_id")
        )
