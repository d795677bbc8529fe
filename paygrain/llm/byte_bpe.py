"""Byte-level BPE tokenisation with sentencepiece, using a model serialised directly from a rank file.

Byte-level BPE always merges the adjacent pair whose concatenation has the lowest rank. Sentencepiece merges the pair
whose concatenation has the highest score, but operates on characters. Each byte is therefore mapped to a distinct
character, each token becomes a piece made of those characters and scored by its negative rank, and normalisation is
disabled. No training is involved, and piece ids equal ranks.

Ids are stored as binary, four little-endian bytes each, which Spark transfers much faster than arrays.
"""

import base64
import codecs
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from paygrain.llm import arrays
from paygrain.llm.documents import select_id_and_text, select_typed_columns
from paygrain.llm.vocabularies import broadcast_vocabulary
from paygrain.llm.word_cache import BATCH_BYTES, WordCache

# GPT-2 family pre-tokenisation pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")

# Byte b maps to U+0100 + b. None of these characters is whitespace or has special meaning in sentencepiece.
_BYTE_CHARACTERS = "".join(chr(0x100 + byte) for byte in range(256))
_CHARACTER_BYTES = {
    ord(character): byte for byte, character in enumerate(_BYTE_CHARACTERS)
}

# Field numbers and enum values of sentencepiece's ModelProto.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACE = 4
_ESCAPE_WHITESPACE = 5
_UNKNOWN_TYPE, _BPE_MODEL = 2, 2


def encode(
    docs_df: DataFrame, ranks_path: str, *, round_trip: bool = False
) -> DataFrame:
    """Tokenise each row into (doc_id, n_tokens, ids). With `round_trip`, also add the bytes `decoded` from the ids.

    `ranks_path` is a tiktoken rank file. Special token strings are encoded as ordinary text. A null text is treated
    as empty and produces no ids. Rows are processed independently, so duplicate rows and null document ids pass
    through, and there is no shuffle.
    """
    ranks_broadcast = broadcast_vocabulary(docs_df.sparkSession, ranks_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(ranks_broadcast.value)
        for batch in arrays.split_batches(batches, "text", BATCH_BYTES):
            ids, offsets = codec.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": arrays.pack(ids, offsets),
            }
            yield pa.record_batch(
                columns
                | ({"decoded": codec.decode(ids, offsets)} if round_trip else {})
            )

    schema = "doc_id bigint, n_tokens bigint, ids binary" + (
        ", decoded binary" if round_trip else ""
    )
    return select_id_and_text(docs_df).mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each (doc_id, ids) row into (doc_id, decoded). Null ids give empty bytes; an unknown id is an error."""
    ranks_broadcast = broadcast_vocabulary(encoded_df.sparkSession, ranks_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(ranks_broadcast.value)
        for batch in arrays.split_batches(batches, "ids", BATCH_BYTES):
            decoded = codec.decode(*arrays.unpack(batch["ids"], ID_TYPE))
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids_df = select_typed_columns(encoded_df, doc_id="bigint", ids="binary")
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, decoded binary")


class Codec:
    """Byte-level BPE encoder and decoder, built from tokens in rank order."""

    def __init__(self, tokens: Sequence[bytes]):
        self._model = SentencePieceProcessor(model_proto=serialise_model(tokens))
        pieces = self._model.id_to_piece(list(range(len(tokens))))
        self._piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        self._piece_bytes = pa.array(
            [piece.translate(_CHARACTER_BYTES).encode("latin-1") for piece in pieces]
        )
        # This regex engine uses tiktoken's Unicode version. Other versions classify letters and digits differently.
        self._split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self._cache = WordCache(self._encode_chunks)

    def encode(
        self, texts: arrays.ArrowColumn, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. If given, `end_id` is appended to every text."""
        return self._cache.encode(texts, end_id)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Decode the ids between each pair of consecutive offsets into bytes."""
        data, piece_offsets = arrays.unpack(self._piece_bytes.take(ids))
        return arrays.pack(data, piece_offsets[offsets])

    def _pre_tokens(self, chunk: str) -> list[str]:
        is_single_word = chunk.removeprefix(" ").isalpha()
        return (
            [chunk]
            if is_single_word
            else [pre_token for pre_token, _ in self._split(chunk)]
        )

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pre_tokens = [self._pre_tokens(chunk) for chunk in chunks]
        pieces = [
            _token_to_piece(pre_token.encode())
            for pre_token in chain.from_iterable(pre_tokens)
        ]
        pieces_with_ids = zip(pieces, self._model.encode(pieces, num_threads=1))
        # A pre-token found in the vocabulary is emitted as one token, even if no sequence of merges produces it.
        encoded = [
            [self._piece_ids[piece]] if piece in self._piece_ids else ids
            for piece, ids in pieces_with_ids
        ]
        counts = arrays.segment_sums(
            arrays.value_lengths(encoded),
            arrays.lengths_to_offsets(arrays.value_lengths(pre_tokens)),
        )
        return np.fromiter(chain.from_iterable(encoded), ID_TYPE), counts


@lru_cache(maxsize=1)
def load_codec(rank_file: bytes) -> Codec:
    """Load the codec for a rank file. Each Python worker reuses the codec and its word cache across tasks."""
    return Codec(parse_ranks(rank_file))


def parse_ranks(rank_file: bytes) -> list[bytes]:
    """Parse a rank file into tokens in rank order. Each line holds a base64-encoded token and its rank."""
    fields = rank_file.split()
    ranked = sorted(zip(map(int, fields[1::2]), map(base64.b64decode, fields[::2])))
    tokens = [token for _, token in ranked]
    if [rank for rank, _ in ranked] != list(range(len(ranked))) or sum(
        len(token) == 1 for token in tokens
    ) != 256:
        raise ValueError(
            "a rank file needs ranks without gaps from 0, and a token for every byte"
        )
    return tokens


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise rank-ordered tokens as a sentencepiece BPE model. The required unknown piece is last and unused."""
    pieces = [
        {_PIECE_TEXT: _token_to_piece(token).encode(), _PIECE_SCORE: float(-rank)}
        for rank, token in enumerate(tokens)
    ]
    pieces.append({_PIECE_TEXT: b"<unk>", _PIECE_TYPE: _UNKNOWN_TYPE})
    trainer_spec = {_TRAINER_MODEL_TYPE: _BPE_MODEL}
    normalizer_spec = {
        _NORMALIZER_NAME: b"identity",
        _ADD_DUMMY_PREFIX: 0,
        _REMOVE_EXTRA_WHITESPACE: 0,
        _ESCAPE_WHITESPACE: 0,
    }
    encoded_specs = _encode_message(
        {
            _MODEL_TRAINER: _encode_message(trainer_spec),
            _MODEL_NORMALIZER: _encode_message(normalizer_spec),
        }
    )
    return (
        b"".join(
            _encode_message({_MODEL_PIECE: _encode_message(piece)}) for piece in pieces
        )
        + encoded_specs
    )


def _token_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_CHARACTERS)[0]


def _encode_message(fields: dict[int, int | float | bytes]) -> bytes:
    """Encode fields in protobuf wire format: type 0 for integers, 2 for length-delimited bytes and 5 for floats."""
    encoded = b""
    for field_number, value in fields.items():
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        elif isinstance(value, bytes):
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(value))
                + value
            )
        else:
            encoded += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
