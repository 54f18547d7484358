import random
from hashlib import sha256

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from headrace.llm import queries
from headrace.llm.pieces import decode_pieces, encode_pieces
from headrace.llm.pieces.codec import SentencePieceCodec, load_sentencepiece_model
from tests.comparison import assert_rows_equal
from tests.llm.conftest import EDGE_CASE_TEXTS, random_prose, random_texts

HARD_TEXTS = random_texts(
    [*"ab ẹ́▁\n\t\x01\xa0ﬁ㌔Ａ¨ｶﾞ각😀𐍈​", "<s>", "the", " " * 30], 3000, 12
)


@pytest.fixture(scope="module")
def file():
    return queries.tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(
    scope="module",
    params=[
        ("identity", True, False),
        ("nmt_nfkc", True, True),
        ("nmt_nfkc_cf", True, False),
        ("nfkc", False, False),
    ],
    ids=str,
)
def variant(request, file, tmp_path_factory):
    """Return a codec and a reference processor that use the model's vocabulary with different normalization rules."""
    proto = ModelProto.FromString(file.read_bytes())
    spec = proto.normalizer_spec
    spec.ParseFromString(
        SentencePieceNormalizer(rule_name=request.param[0]).serialized_normalizer_spec()
    )
    spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces = (
        *request.param[1:],
        True,
    )
    model_path = tmp_path_factory.mktemp("model") / "variant.model"
    model_path.write_bytes(proto.SerializeToString())
    return SentencePieceCodec(
        load_sentencepiece_model(model_path)
    ), SentencePieceProcessor(model_file=str(model_path))


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def encode_with_reference(reference, text: str | None) -> tuple[list[int], ...]:
    pieces = reference.encode_as_proto(text or "").pieces
    return (
        [piece.id for piece in pieces],
        [piece.begin for piece in pieces],
        [piece.end for piece in pieces],
    )


def test_ids_and_byte_spans_match_reference(variant):
    codec, reference = variant
    for texts in ([*EDGE_CASE_TEXTS[1:], *HARD_TEXTS], [""], [" "], ["\x01"]):
        actual = zip(
            *(
                column.to_pylist()
                for column in codec.encode(pa.array(texts).cast(pa.binary()))
            )
        )
        for text, pieces in zip(texts, actual, strict=True):
            assert pieces == encode_with_reference(reference, text), ascii(text)


def test_decoding_random_ids_matches_reference(variant):
    codec, reference = variant
    rng = random.Random(1)
    id_pool = [
        0,
        1,
        2,
        *reference.piece_to_id(
            ["▁", "▁▁", "▁the", "e", "<0x20>", "<0xC3>", "<0xA9>", "<0xF0>", "<0x90>"]
        ),
    ]
    id_lists = [rng.choices(id_pool, k=rng.randint(1, 6)) for _ in range(3000)]
    for ids, text in zip(id_lists, codec.decode(pa.array(id_lists)), strict=True):
        assert text == reference.decode(ids), ids


def test_round_trips_edge_case_long_and_duplicate_rows(documents_of, file):
    texts = [
        *EDGE_CASE_TEXTS,
        random_prose(1000, seed=1) * 200,
        "twice",
        "twice",
        "no id",
    ]
    ids = [*range(len(texts) - 3), 99, 99, None]
    reference = SentencePieceProcessor(model_file=str(file))
    encoded_df = encode_pieces(documents_of(texts, ids), file)
    assert_rows_equal(
        encoded_df,
        [
            (doc_id, *encode_with_reference(reference, text))
            for doc_id, text in zip(ids, texts)
        ],
    )
    assert_rows_equal(
        decode_pieces(encoded_df, file),
        zip(ids, ((text or "").replace("▁", " ") for text in texts)),
    )
    assert encode_pieces(documents_of([]), file).isEmpty()


def test_decode_handles_null_empty_and_invalid_id_lists(frame, file):
    ids_df = frame(
        "doc_id long, ids array<int>", enumerate([None, [], [None], [-1], [32_000]])
    )
    assert_rows_equal(
        decode_pieces(ids_df, file), enumerate(["", "", None, None, None])
    )


def test_piece_round_trip_query_matches_reference(
    spark, sample_dir, sample_texts, file
):
    reference = SentencePieceProcessor(model_file=str(file))
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(reference.decode(ids)),
        )
        for doc_id, ids in zip(
            sample_texts, reference.encode(list(sample_texts.values()))
        )
    ]
    assert_rows_equal(queries.piece_round_trip(spark, sample_dir), expected)
