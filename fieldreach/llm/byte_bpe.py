"""Byte-level BPE tokenization from a rank file, backed by SentencePiece.

Byte-level BPE repeatedly merges the adjacent pair with the lowest rank; SentencePiece repeatedly merges the pair
with the highest score. Both pick the leftmost pair on a tie. A SentencePiece model therefore produces identical ids
if it maps each byte to one character, scores pieces by negative rank and disables normalization. That model is
serialized directly from the ranks, without training.
"""

import base64
import codecs
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fieldreach.llm.corpus import unique_column_name, sanitize_text
from fieldreach.llm.piece_cache import (
    SEPARATOR_ID,
    ID_TYPE,
    PieceCache,
    packed,
    split_at_separators,
)
from fieldreach.llm.pre_tokens import split_texts
from fieldreach.llm.workers import build_list_array, flatten_list_array, prepare_workers

# Pre-tokenization regex that the public rank files expect: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to U+0100 + b. These are all letters, so none is whitespace or special to SentencePiece.
_BYTE_CODEPOINT_OFFSET = 0x100
_BYTE_ALPHABET = "".join(chr(_BYTE_CODEPOINT_OFFSET + byte) for byte in range(256))
# Pre-tokens are batched into one call, delimited by a piece that never merges. 0xFF cannot occur in valid UTF-8,
# so it serves as the delimiter until the bytes are mapped to characters.
_SEPARATOR_PIECE = "|"
_BYTE_ALPHABET_WITH_SEPARATOR = _BYTE_ALPHABET[:0xFF] + _SEPARATOR_PIECE


def encode(
    documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column, encoding each match of ``pattern`` independently.

    No special tokens are added. Null or empty text yields an empty array. All rows, including duplicates, and all
    columns are preserved, except that an existing ``token_ids`` is overwritten. No shuffle is needed, and only the
    driver reads the rank file.
    """
    prepare_workers(documents.sparkSession)
    ranks = Path(ranks_path).read_bytes()

    @F.arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _load_vocabulary(ranks).encode(batches, pattern)

    # Mark the UDF nondeterministic, or Spark would re-evaluate it in every downstream UDF that uses its result.
    return documents.withColumn(
        "token_ids", encode_texts.asNondeterministic()(sanitize_text())
    )


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which may end with an incomplete UTF-8 sequence.

    The result is null if the array is null or contains a null or unknown id. An existing ``decoded`` is overwritten.
    """
    prepare_workers(encoded_df.sparkSession)
    ranks = Path(ranks_path).read_bytes()

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return _load_vocabulary(ranks).decode(ids)

    return encoded_df.withColumn("decoded", decode_ids("token_ids"))


def round_trip(
    documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Combine ``encode`` and ``decode`` in a single UDF, using one Python worker per task instead of two."""
    prepare_workers(documents.sparkSession)
    ranks = Path(ranks_path).read_bytes()

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _load_vocabulary(ranks).encode(batches, pattern):
            yield pa.StructArray.from_arrays(
                [ids, _load_vocabulary(ranks).decode(ids)], ["token_ids", "decoded"]
            )

    struct_col = unique_column_name(documents, "both")
    result_df = documents.withColumn(
        struct_col, encode_and_decode.asNondeterministic()(sanitize_text())
    )
    return result_df.withColumns(
        {name: F.col(struct_col)[name] for name in ("token_ids", "decoded")}
    ).drop(struct_col)


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """Serialize a SentencePiece ``ModelProto``: ranked pieces in input order, then the separator and unknown pieces."""
    normal_type, unknown_type, bpe_type = 1, 2, 2

    def encode_piece(piece: str, score: float, piece_type: int) -> bytes:
        return _encode_protobuf_field(
            1,
            _encode_protobuf_field(1, piece.encode())
            + _encode_protobuf_field(2, score)
            + _encode_protobuf_field(3, piece_type),
        )

    pieces = [
        encode_piece(
            _bytes_to_unicode(token, _BYTE_ALPHABET), -float(rank), normal_type
        )
        for token, rank in ranks.items()
    ]
    pieces += [
        encode_piece(_SEPARATOR_PIECE, 0.0, normal_type),
        encode_piece("<unk>", 0.0, unknown_type),
    ]
    trainer_spec = _encode_protobuf_field(3, bpe_type)
    # Disable add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normalizer_spec = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, 0)
        + _encode_protobuf_field(4, 0)
        + _encode_protobuf_field(5, 0)
    )
    return (
        b"".join(pieces)
        + _encode_protobuf_field(2, trainer_spec)
        + _encode_protobuf_field(3, normalizer_spec)
    )


@dataclass(frozen=True)
class _Vocabulary:
    ranks: dict[bytes, int]
    model: bytes
    bytes_of_rank: pa.Array

    def encode(self, batches: Iterator[pa.Array], pattern: str) -> Iterator[pa.Array]:
        """Encode a task's text batches. The processor and cache are task-scoped, so idle workers retain neither."""
        processor = SentencePieceProcessor(model_proto=self.model)
        ranks = self.ranks
        piece_id_to_rank = np.array([*self.ranks.values(), SEPARATOR_ID], ID_TYPE)

        def encode_pre_tokens(pre_tokens: list[str]) -> list[bytes]:
            token_bytes = [pre_token.encode() for pre_token in pre_tokens]
            merged_ids = split_at_separators(
                piece_id_to_rank[
                    processor.encode(
                        _bytes_to_unicode(
                            b"\xff".join(token_bytes), _BYTE_ALPHABET_WITH_SEPARATOR
                        )
                    )
                ]
            )
            # A pre-token found in the vocabulary maps directly to its id, even if no merge sequence produces it.
            return [
                packed([ranks[token]]) if token in ranks else ids
                for token, ids in zip(token_bytes, merged_ids)
            ]

        cache = PieceCache(encode_pre_tokens, capacity=200_000)
        for texts in batches:
            encoded = list(map(cache.encode, split_texts(texts, pattern)))
            yield build_list_array(
                np.concatenate([np.empty(0, ID_TYPE), *encoded]),
                list(map(len, encoded)),
            )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, lengths = flatten_list_array(id_lists)
        in_range = (ids >= 0) & (ids < len(self.bytes_of_rank))
        tokens = self.bytes_of_rank.take(
            pa.array(np.where(in_range, ids, 0).astype(ID_TYPE), mask=~in_range)
        )
        return pc.if_else(
            id_lists.is_valid(),
            pc.binary_join(build_list_array(tokens, lengths), b""),
            None,
        )


@lru_cache(maxsize=1)
def _load_vocabulary(rank_file: bytes) -> _Vocabulary:
    lines = filter(None, map(bytes.split, rank_file.splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if sum(len(token) == 1 for token in ranks) != 256:
        raise ValueError("a byte-level vocabulary must rank all 256 single bytes")
    model = serialise_model(ranks)

    tokens = [None] * (max(ranks.values()) + 1)
    pieces = SentencePieceProcessor(model_proto=model).id_to_piece(
        list(range(len(ranks)))
    )
    for piece, rank in zip(pieces, ranks.values()):
        tokens[rank] = bytes(ord(char) - _BYTE_CODEPOINT_OFFSET for char in piece)
    return _Vocabulary(ranks, model, pa.array(tokens, pa.binary()))


def _bytes_to_unicode(data: bytes, alphabet: str) -> str:
    return codecs.charmap_decode(data, "strict", alphabet)[0]


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
