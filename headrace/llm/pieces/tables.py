"""SentencePiece encoding and decoding for DataFrames.

Rows are processed independently, so document ids may be null or duplicated. Only the `keep` columns are passed through,
and an empty DataFrame produces an empty result. The model file is read on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headrace.functions.columns import quoted
from headrace.llm.batches import map_slices, cache_per_worker, to_utf8_bytes
from headrace.llm.pieces.codec import SentencePieceCodec, load_sentencepiece_model


def encode_pieces(
    documents: DataFrame,
    model_file: str | Path,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenise each row's text and return the `keep` columns plus `ids`, `starts` and `ends`.

    `ids` matches the output of the `sentencepiece` library. `starts` and `ends` are UTF-8 byte offsets into the original
    text, with exclusive ends. If one character or normalisation rule produces several pieces, the last piece covers the
    source span and the others have empty spans. No BOS or EOS id is added, null or empty text produces no pieces, and
    text is never truncated. `with_decoded` adds the `decoded` column of `decode_pieces` in the same pass.
    """
    get_codec = cache_per_worker(
        documents.sparkSession, SentencePieceCodec, load_sentencepiece_model(model_file)
    )

    def encode_batch(texts: pa.Array) -> Sequence:
        ids, starts, ends = get_codec().encode(texts)
        return (
            (ids, starts, ends, get_codec().decode(ids))
            if with_decoded
            else (ids, starts, ends)
        )

    schema = "ids array<int>, starts array<int>, ends array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_slices(documents, to_utf8_bytes(text), encode_batch, schema, keep)


def decode_pieces(
    encoded: DataFrame,
    model_file: str | Path,
    ids: str = "ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's piece ids and return the `keep` columns plus the `decoded` text.

    A null array is treated as empty. An array containing a null or an out-of-vocabulary id decodes to null.
    """
    get_codec = cache_per_worker(
        encoded.sparkSession, SentencePieceCodec, load_sentencepiece_model(model_file)
    )
    id_lists = expr(f"CAST(coalesce({quoted(ids)}, array()) AS ARRAY<BIGINT>)")
    return map_slices(
        encoded,
        id_lists,
        lambda batch: [get_codec().decode(batch)],
        "decoded string",
        keep,
    )
