"""Split documents into pieces that fit in one training sequence, counting tokens with a `tokenizers` file."""

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from paygrain.llm import arrays
from paygrain.llm.documents import select_id_and_text
from paygrain.llm.vocabularies import broadcast_vocabulary
from paygrain.llm.word_cache import BATCH_BYTES, WordCache


def token_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the token ids into pieces of at most `max_tokens`.

    Returns (doc_id, piece, start, length, ids_crc32). The tokenizer must be a BPE with an end-of-word suffix. The
    checksum covers the piece's token ids as little-endian 32-bit integers. Null or empty text produces one
    single-token piece. Rows are processed independently, so duplicate rows and null ids pass through.
    """
    definition = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _load_encoder(definition.value)
        for batch in arrays.split_batches(batches, "text", BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"], end_id)
            rows, starts, lengths = arrays.split_at_multiples(
                np.zeros(len(batch), np.int64), np.diff(offsets), max_tokens
            )
            checksums = [
                zlib.crc32(ids[pos : pos + length])
                for pos, length in zip(offsets[rows] + starts, lengths)
            ]
            columns = [
                batch["doc_id"].take(rows),
                (starts // max_tokens).astype(np.int32),
                starts,
                lengths,
                checksums,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return select_id_and_text(docs).mapInArrow(tokenize_and_split, schema)


class _BatchedWordEncoder:
    """Encodes alphabetic words in one call, halving the cost, and splits the result on end-of-word tokens."""

    def __init__(self, tokenizer: Tokenizer):
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            raise ValueError("the tokenizer does not mark the ends of words")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self._tokenizer = tokenizer
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    def __call__(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        is_word = np.array([chunk.lstrip(" \n").isalpha() for chunk in chunks])
        (word_ids,) = self._encode([" ".join(compress(chunks, is_word))])
        word_ends = np.flatnonzero(self._ends_word[word_ids]) + 1
        if len(word_ends) != is_word.sum():
            # Normalization split a word, so fall back to encoding each chunk separately.
            is_word[:], word_ids, word_ends = False, [], word_ends[:0]
        non_word_ids = self._encode(list(compress(chunks, ~is_word)))

        ids = np.fromiter(chain(word_ids, *non_word_ids), np.uint32)
        counts = np.concatenate(
            [np.diff(word_ends, prepend=0), arrays.value_lengths(non_word_ids)]
        )
        input_order = np.argsort(np.argsort(~is_word, kind="stable"))
        return (
            ids[
                arrays.concat_ranges(
                    arrays.lengths_to_offsets(counts)[input_order], counts[input_order]
                )
            ],
            counts[input_order],
        )

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


@lru_cache(maxsize=1)
def _load_encoder(definition: bytes) -> WordCache:
    # Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordCache(_BatchedWordEncoder(Tokenizer.from_buffer(definition)))
