"""Encode normalised text as pieces of a BPE model with byte fallback, and decode pieces back to text."""

from __future__ import annotations

import re
from itertools import pairwise
from pathlib import Path
from typing import TypedDict

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from headrace.llm import batches
from headrace.llm.pieces.merging import BpeMerger
from headrace.llm.pieces.normalizer import SPACE, SPACE_SYMBOL, CharacterMap, Normalizer

_SURROGATE_ESCAPES = re.compile("[\udc80-\udcff]")


class SentencePieceModel(TypedDict):
    """The parts of a model file needed for encoding and decoding.

    `surfaces` holds the decoded bytes for each id, and `pieces` maps each normal piece to its (merge cost, id).
    """

    surfaces: list[bytes]
    pieces: dict[str, tuple[float, int]]
    byte_ids: list[int]
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool


def load_sentencepiece_model(path: str | Path) -> SentencePieceModel:
    """Load a BPE model with byte fallback whose pieces do not span words. Raise `ValueError` for any other model."""
    proto = ModelProto.FromString(Path(path).read_bytes())
    trainer_spec = proto.trainer_spec
    normalizer_spec = proto.normalizer_spec
    if trainer_spec.model_type != TrainerSpec.BPE or not trainer_spec.byte_fallback:
        raise ValueError(f"{path} is not a BPE model with byte fallback")
    if (
        trainer_spec.treat_whitespace_as_suffix
        or proto.denormalizer_spec.precompiled_charsmap
    ):
        raise ValueError(
            f"{path} puts spaces last or rewrites decoded text, which is not supported"
        )
    surfaces, pieces, byte_ids = [], {}, [0] * 256
    for piece_id, entry in enumerate(proto.pieces):
        piece_text = entry.piece.replace(SPACE_SYMBOL, " ")
        if entry.type == entry.NORMAL and " " not in piece_text.lstrip(" "):
            pieces[piece_text] = -entry.score, piece_id
            surfaces.append(piece_text.encode())
        elif entry.type == entry.BYTE:
            byte = int(piece_text.strip("<>"), 16)
            byte_ids[byte] = piece_id
            surfaces.append(bytes([byte]))
        elif entry.type in (entry.UNKNOWN, entry.CONTROL):
            surfaces.append(
                trainer_spec.unk_surface.encode()
                if entry.type == entry.UNKNOWN
                else b""
            )
        else:
            raise ValueError(
                f"{path} has the piece {entry.piece!r}, which is user-defined, unused or spans words"
            )
    return SentencePieceModel(
        surfaces=surfaces,
        pieces=pieces,
        byte_ids=byte_ids,
        character_map=normalizer_spec.precompiled_charsmap,
        adds_prefix=normalizer_spec.add_dummy_prefix,
        squeezes_spaces=normalizer_spec.remove_extra_whitespaces,
    )


class SentencePieceCodec:
    def __init__(self, model: SentencePieceModel) -> None:
        rules = CharacterMap(model["character_map"])
        self._normalizer = Normalizer(
            rules, model["adds_prefix"], model["squeezes_spaces"]
        )
        self._merger = BpeMerger(
            model["pieces"], model["byte_ids"], len(model["surfaces"])
        )
        self._ordinary_ids = {piece_id for _, piece_id in model["pieces"].values()}
        self._surfaces = np.array(model["surfaces"], object)
        self._lengths = np.fromiter(map(len, model["surfaces"]), np.int32)

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Return the piece ids of each text, and each piece's start and end byte offsets in that text."""
        data, source_offsets = batches.flatten(texts)
        normalized = self._normalizer.normalize(data, source_offsets)
        ids = self._segment(normalized.data, normalized.offsets)
        piece_offsets = batches.lengths_to_offsets(self._lengths.take(ids))
        offsets = np.searchsorted(piece_offsets, normalized.offsets)
        piece_counts = np.diff(offsets)
        starts = normalized.origin.take(piece_offsets[:-1])
        ends = np.roll(starts, -1)
        ends[offsets[1:][piece_counts > 0] - 1] = normalized.ends[piece_counts > 0]
        text_starts = np.repeat(source_offsets[:-1].astype(np.int32), piece_counts)
        return tuple(
            batches.to_list_array(values, offsets)
            for values in (ids, starts - text_starts, ends - text_starts)
        )

    def decode(self, id_lists: pa.Array) -> list[str | None]:
        """Decode each list of ids to text, or to null if it contains a null or an out-of-vocabulary id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = id_lists.offsets.to_numpy()
        return [
            self._decode(ids[start:stop])
            for start, stop in pairwise((offsets - offsets[0]).tolist())
        ]

    def _segment(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Split the texts into words, apply BPE once per distinct word, and return the flattened piece ids.

        No piece has a space after a non-space character, so each word and its leading spaces can be merged independently.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_boundary[offsets] = True
        unique_words, word_indices = batches.distinct(
            batches.unflatten(data, np.flatnonzero(is_boundary))
        )
        return self._merger.merge(unique_words).take(word_indices).flatten().to_numpy()

    def _decode(self, ids: np.ndarray) -> str | None:
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            return None
        parts = self._surfaces.take(ids).tolist()
        self._strip_prefix(parts, ids)
        # Control ids decode to no text, but the bytes on either side of one must not combine into a character.
        boundaries = [
            0,
            *np.flatnonzero(self._lengths.take(ids) == 0).tolist(),
            len(ids),
        ]
        return "".join(
            _decode_utf8_lossy(b"".join(parts[start:stop]))
            for start, stop in pairwise(boundaries)
        )

    def _strip_prefix(self, parts: list[bytes], ids: np.ndarray) -> None:
        if not (self._normalizer.adds_prefix or self._normalizer.squeezes_spaces):
            return
        for i, part in enumerate(parts):
            if ids[i] in self._ordinary_ids:
                parts[i] = part.removeprefix(b" ")
            if parts[i] if self._normalizer.squeezes_spaces else part:
                return


def _decode_utf8_lossy(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _SURROGATE_ESCAPES.sub("�", data.decode(errors="surrogateescape"))
