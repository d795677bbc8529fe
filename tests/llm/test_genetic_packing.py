"""Test that genetic packing places every token once, respects sequence capacity and outperforms best fit."""

import math
import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paygrain.llm import genetic_packing, token_pieces
from paygrain.llm.genetic_packing import Island, SearchConfig
from paygrain.llm.queries import WORD_BPE_TOKENIZER
from paygrain.llm.vocabularies import vocabulary_path
from tests.llm.corpora import make_edge_case_rows, generate_text, table, collect_tuples
from tests.llm.test_byte_bpe import EDGE_CASE_TEXT_STRATEGY


@cache
def tokenizer_and_file() -> tuple[Tokenizer, bytes]:
    tokenizer_bytes = Path(os.environ["TOKENIZER_DIR"], WORD_BPE_TOKENIZER).read_bytes()
    return Tokenizer.from_buffer(tokenizer_bytes), tokenizer_bytes


def count_sequences(placements: list[tuple[int, int, int]], capacity: int) -> int:
    """Count sequences in (sequence_id, offset, length) tuples, asserting each is contiguous and within capacity."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def make_triplet_lengths(num_bins: int) -> np.ndarray:
    """Return descending lengths that exactly fill `num_bins` bins of 1,000, three per bin: a hard case for best fit."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(251, (1000 - first) // 2)
    return np.sort(np.concatenate([first, second, 1000 - first - second]))[::-1]


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_cached_word_encoding_matches_full_text_encoding(texts):
    tokenizer, tokenizer_bytes = tokenizer_and_file()
    ids, offsets = token_pieces._load_encoder(tokenizer_bytes).encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_pieces_match_tokenizer_and_packing_is_near_optimal(spark):
    rows = make_edge_case_rows() + [
        (100 + i, generate_text(i, 1 + i % 70).title() + ", it's. 42\n")
        for i in range(150)
    ]
    tokenizer, _ = tokenizer_and_file()
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = np.split(ids, range(512, len(ids), 512))
        expected += [
            (doc_id, i, 512 * i, len(piece), zlib.crc32(piece))
            for i, piece in enumerate(pieces)
        ]

    tokenizer_path = vocabulary_path(WORD_BPE_TOKENIZER)
    search_config = SearchConfig(pool_size=200)
    packed = collect_tuples(
        genetic_packing.pack_documents(
            table(spark, rows), tokenizer_path, 512, 1, search_config
        )
    )
    assert Counter(row[:5] for row in packed) == Counter(expected)
    min_sequences = math.ceil(sum(row[3] for row in packed) / 512)
    assert (
        count_sequences([(row[5], row[6], row[3]) for row in packed], 512)
        <= min_sequences + 2
    )
    assert not collect_tuples(
        genetic_packing.pack_documents(table(spark, []), tokenizer_path, 512, 1)
    )


def test_island_search_beats_best_fit_decreasing_and_is_deterministic(spark):
    lengths = make_triplet_lengths(40)
    best_fit_bins = (
        Island(lengths, 1000, np.random.default_rng(0)).founders(1)[0].max() + 1
    )
    pieces_df = spark.createDataFrame(
        list(enumerate(lengths.tolist())), "doc_id bigint, length bigint"
    )
    columns = ("sequence_id", "offset", "length", "doc_id")
    first, second = (
        collect_tuples(
            genetic_packing.pack_pieces(pieces_df.repartition(n), 1000), *columns
        )
        for n in (1, 4)
    )
    assert count_sequences([row[:3] for row in first], 1000) <= best_fit_bins - 3
    assert sorted(first) == sorted(second)


def test_evolution_improves_initial_population_and_keeps_packings_valid():
    lengths = make_triplet_lengths(40)
    island = Island(lengths, 1000, np.random.default_rng(0))
    initial_population = island.founders(6)
    evolved_population = island.evolve(initial_population, population=6, children=400)
    assert evolved_population[0].max() < min(
        packing.max() for packing in initial_population
    )
    assert all(
        packing.min() == 0 and np.bincount(packing, lengths).max() <= 1000
        for packing in evolved_population
    )
