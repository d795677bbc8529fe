"""Test that the serialised SentencePiece model matches tiktoken's token IDs and round-trips text."""

import os
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from paygrain.llm import byte_bpe, word_cache
from paygrain.llm.queries import BYTE_BPE_RANKS
from paygrain.llm.vocabularies import vocabulary_path
from tests.llm.corpora import make_edge_case_rows, generate_text, table, collect_tuples

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from(" \n\t\r\x0b\x1c\x85\xa0\u2003.,'stlreAé1ß日\x00-")
    | st.characters(codec="utf-8")
)


@cache
def rank_file(name: str = BYTE_BPE_RANKS) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


@cache
def plain_encoder(name: str = BYTE_BPE_RANKS):
    ranks = {
        token: rank for rank, token in enumerate(byte_bpe.parse_ranks(rank_file(name)))
    }
    encoding = tiktoken.Encoding(
        name, pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def assert_round_trip(
    codec: byte_bpe.Codec, texts: list[str], name: str = BYTE_BPE_RANKS
) -> None:
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == list(
        map(plain_encoder(name), texts)
    )
    assert codec.decode(ids, offsets).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
def test_token_ids_match_tiktoken(texts):
    assert_round_trip(byte_bpe.load_codec(rank_file()), texts)


def test_pre_tokenization_matches_tiktoken_across_code_points():
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    # The contraction is a separate pre-token only after a letter or a digit.
    texts = [
        "'s ".join(characters[start : start + 4096])
        for start in range(0, len(characters), 4096)
    ]
    assert_round_trip(byte_bpe.load_codec(rank_file()), texts)


def test_long_character_class_runs_are_single_pre_tokens():
    assert_round_trip(
        byte_bpe.load_codec(rank_file()),
        [run * 50_000 + "x" for run in (" ", "\n ", "ab", "7", "?!")],
    )


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(word_cache, "SLOT_BITS", 4)
    monkeypatch.setattr(word_cache, "MAX_CACHED_IDS", 500)
    name = "byte_bpe_multi_50k.tiktoken"
    codec = byte_bpe.Codec(byte_bpe.parse_ranks(rank_file(name)))
    for seed in range(20):
        assert_round_trip(
            codec, [generate_text(seed % 7, 50), "x" * seed * 2 + " " * seed], name
        )


def test_edge_case_rows_round_trip(spark):
    rows = make_edge_case_rows()
    ranks_path = vocabulary_path(BYTE_BPE_RANKS)
    encoded_df = byte_bpe.encode(table(spark, rows), ranks_path)
    expected = [
        (doc_id, np.array(plain_encoder()(text or ""), "<u4")) for doc_id, text in rows
    ]
    assert Counter(collect_tuples(encoded_df)) == Counter(
        (doc_id, len(ids), ids.tobytes()) for doc_id, ids in expected
    )
    assert Counter(collect_tuples(byte_bpe.decode(encoded_df, ranks_path))) == Counter(
        (i, (text or "").encode()) for i, text in rows
    )
    assert not collect_tuples(
        byte_bpe.encode(table(spark, []), ranks_path, round_trip=True)
    )


def test_rejects_rank_file_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        byte_bpe.parse_ranks(b"YQ== 0\nYg== 1\n")
