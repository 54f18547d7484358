"""SentencePiece encoding and decoding. Encoding tracks each piece's offsets in the original text."""

from headrace.llm.pieces.tables import decode_pieces, encode_pieces

__all__ = ["decode_pieces", "encode_pieces"]
