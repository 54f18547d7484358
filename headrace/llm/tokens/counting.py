"""Compile a tokenizer file into two transducers and run them over a DataFrame of texts.

Texts are split into chunks at fixed offsets, and each chunk is processed without knowing its entry state. The
transducers reset at word boundaries, so a chunk's state map has a compact form: the `head` consumed before all entry
states converge, the number of tokens emitted after that, and the `tail` that determines the exit state. A prefix scan
over a text's chunks matches adjacent tails and heads, and tokenizing their concatenation composes the maps.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, struct

from headrace.functions.columns import quote_identifiers, let_sql
from headrace.llm import batches
from headrace.llm.tokens.merges import MergeTransducer
from headrace.llm.tokens.splitter import PreTokenizer
from headrace.storage.scratch import materialize

CHUNK_BYTES = 1 << 16

# Bytes that map to their own code point in a tokenizer file. The rest map, in order, to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str | Path,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns, `n_bytes` and `n_tokens` for each row, with counts matching the `tokenizers` library.

    Special tokens are not added, but each one found in a text counts as one token. Null and empty texts have zero
    tokens, and texts are never truncated. Rows are counted independently, so IDs may be null or duplicated. Other
    columns are ignored. The tokenizer file is read on the driver.
    """
    get_counter = batches.cache_per_worker(
        documents.sparkSession, TokenCounter, *load_tokenizer(tokenizer_file)
    )
    passthrough = struct(
        *quote_identifiers(
            name for name in keep if name.lower() not in ("n_bytes", "n_tokens")
        )
    )
    chunks_df = _split_into_chunks(
        documents.select(
            passthrough.alias("kept"), batches.to_utf8_bytes(text).alias("text")
        )
    )
    state_maps_df = batches.map_slices(
        chunks_df,
        col("chunk"),
        lambda *columns: get_counter().state_maps(*columns),
        "head binary, n_tokens long, tail binary",
        keep=chunks_df.drop("chunk").columns,
        also=["is_whole"],
    )
    state_maps_df = materialize(state_maps_df)
    composed_df = _compose(state_maps_df.filter("NOT is_whole"), get_counter)
    return (
        state_maps_df.filter("is_whole")
        .select(composed_df.columns)
        .union(composed_df)
        .select("kept.*", "n_bytes", "n_tokens")
    )


def _split_into_chunks(texts_df: DataFrame) -> DataFrame:
    """Explode texts into one row per `chunk`, with its source `row` ID, index `pos` and single-chunk flag `is_whole`."""
    starts_sql = f"sequence(1, greatest(length(whole), 1), {CHUNK_BYTES})"
    chunks_sql = let_sql(
        f"transform({starts_sql}, start -> substr(whole, start, {CHUNK_BYTES}))",
        whole="text",
    )
    return texts_df.selectExpr(
        "*", "monotonically_increasing_id() AS row", "bigint(length(text)) AS n_bytes"
    ).selectExpr(
        "* EXCEPT (text)",
        f"n_bytes <= {CHUNK_BYTES} AS is_whole",
        f"posexplode({chunks_sql}) AS (pos, chunk)",
    )


def _compose(
    state_maps_df: DataFrame, get_counter: Callable[[], TokenCounter]
) -> DataFrame:
    """Sum token counts per text, including the tokens in segments that span chunk boundaries.

    Each boundary segment (`seam`) concatenates a tail, any following head-only chunks, and the next chunk's head.
    """
    running_tail_count = F.count("tail").over(Window.partitionBy("row").orderBy("pos"))
    fragments_sql = "array((tails - int(tail IS NOT NULL) AS seam, head AS side), (tails AS seam, tail AS side))"
    boundaries_df = (
        state_maps_df.withColumn("tails", running_tail_count)
        .selectExpr("row", "pos", f"inline({fragments_sql})")
        .groupBy("row", "seam")
        .agg(expr("coalesce(listagg(side) WITHIN GROUP (ORDER BY pos), X'') AS text"))
    )
    boundary_counts_df = batches.map_slices(
        boundaries_df,
        col("text"),
        lambda texts: [get_counter().count(texts)],
        "n_tokens long",
        ["row"],
    )
    grouped_by_row = state_maps_df.unionByName(
        boundary_counts_df, allowMissingColumns=True
    ).groupBy("row")
    passthrough_aggs = (
        first(name, ignorenulls=True).alias(name) for name in ("kept", "n_bytes")
    )
    return grouped_by_row.agg(
        *passthrough_aggs, F.sum("n_tokens").alias("n_tokens")
    ).drop("row")


def load_tokenizer(file: str | Path) -> tuple[list[tuple[bytes, bytes]], list[bytes]]:
    """Load the merges and special tokens of a plain byte-level BPE tokenizer. Raise ValueError for any other kind."""
    spec = json.loads(Path(file).read_bytes())
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or any(
            [
                spec["normalizer"],
                pre_tokenizer["add_prefix_space"],
                *map(model.get, unsupported_options),
            ]
        )
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(part.translate(byte_decoder).encode("latin-1") for part in pair)
        for pair in pairs
    ]
    if len({left + right for left, right in merges}) < len(merges):
        raise ValueError(f"{file} has several merges for one token")
    return merges, [token["content"].encode() for token in added_tokens]


class TokenCounter:
    """Count tokens by pre-tokenizing texts and running the merge transducer once per distinct word in a batch."""

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], special_tokens: Sequence[bytes]
    ) -> None:
        self._splitter = PreTokenizer()
        self._merges = MergeTransducer(merges)
        self._special = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or b"(?!)"
        )
        self._longest_special = max(map(len, special_tokens), default=0)

    def state_maps(
        self, chunks: pa.Array, is_whole: pa.Array
    ) -> tuple[Sequence, np.ndarray, Sequence]:
        """Return each chunk's head, token count and tail.

        A single-chunk text has no head or tail, and a chunk that lies entirely within one word has no tail.
        """
        pairs = zip(batches.to_bytes_list(chunks), is_whole.to_pylist())
        heads, bodies, tails = zip(
            *(
                (None, chunk, None) if whole else self._trim(chunk)
                for chunk, whole in pairs
            )
        )
        return heads, self.count(pa.array(bodies, pa.binary())), tails

    def count(self, texts: pa.Array) -> np.ndarray:
        segments = [self._special.split(text) for text in batches.to_bytes_list(texts)]
        segment_counts = np.fromiter(map(len, segments), np.int64)
        token_counts = self._count_ordinary(
            pa.array(
                [segment for text_segments in segments for segment in text_segments],
                pa.binary(),
            )
        )
        return (
            batches.segment_sums(
                token_counts, batches.lengths_to_offsets(segment_counts)
            )
            + segment_counts
            - 1
        )

    def _trim(self, chunk: bytes) -> tuple[bytes, bytes, bytes | None]:
        """Split a chunk into head, body and tail at the first and last positions where all states converge.

        Positions that could fall inside a special token, including one truncated by the chunk boundary, are skipped.
        """
        data = np.frombuffer(chunk, np.uint8)
        margin = self._longest_special
        char_starts = batches.find_utf8_char_starts(data)
        if len(char_starts) < 2:
            return chunk, b"", None
        can_split = np.zeros(len(chunk), bool)
        can_split[margin : max(len(chunk) - margin, 0)] = True
        for match in self._special.finditer(chunk):
            can_split[match.start() : match.end() + margin] = False
        sync_points = char_starts[0] + self._splitter.meeting_places(
            data[char_starts[0] : char_starts[-1]]
        )
        if not len(sync_points := sync_points[can_split[sync_points]]):
            return chunk, b"", None
        return (
            chunk[: sync_points[0]],
            chunk[sync_points[0] : sync_points[-1]],
            chunk[sync_points[-1] :],
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        data, offsets = batches.flatten(texts)
        word_offsets = self._splitter.cuts(data, offsets)
        distinct_words, word_ids = batches.distinct(
            batches.unflatten(data, word_offsets)
        )
        token_counts = np.fromiter(
            map(self._merges.count, batches.to_bytes_list(distinct_words)), np.int64
        )
        return batches.segment_sums(
            token_counts[word_ids], np.searchsorted(word_offsets, offsets)
        )
