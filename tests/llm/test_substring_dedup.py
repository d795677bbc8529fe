"""Tests that substring deduplication removes exactly the same bytes as a brute-force sliding-window reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paygrain.llm import substring_dedup, suffix_sort
from tests.llm.corpora import (
    Rows,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    table,
    collect_tuples,
)


def brute_force_dedup(rows: Rows, length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def assert_matches_brute_force(spark, rows: Rows, length: int) -> None:
    result_rows = collect_tuples(
        substring_dedup.find_duplicate_spans(table(spark, rows), length)
    )
    actual = [
        (doc_id, size, tuple(map(tuple, spans)), deduped)
        for doc_id, size, spans, deduped in result_rows
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, length))


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\0", b"ab" * 9, b"\0" * 11]), max_size=60),
    st.integers(1, 130),
)
def test_suffixes_are_sorted_and_grouped_by_fixed_length_prefix(parts, depth):
    text = b"".join(parts)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_sort, "SUFFIXES_PER_STEP", 7)
        suffix_array = suffix_sort.SuffixArray(np.frombuffer(text, np.uint8), depth)
    suffixes, group_offsets = suffix_array.equal_prefixes(
        np.arange(len(text)) <= len(text) - depth
    )
    windows = [text[start : start + depth] for start in suffixes]
    assert windows == sorted(
        text[start : start + depth] for start in range(len(text) - depth + 1)
    )
    assert [windows[offset] for offset in group_offsets[:-1]] == sorted(set(windows))


@pytest.mark.parametrize(
    ("length", "max_anchor_count"), [(100, 16_384), (100, 50), (7, 50), (1, 50)]
)
def test_deduplicates_documents_passages_and_boilerplate(
    spark, small_blocks, monkeypatch, length, max_anchor_count
):
    monkeypatch.setattr(substring_dedup, "MAX_ANCHOR_COUNT", max_anchor_count)
    rng = random.Random(0)
    shared_passages = [
        generate_text(-1, 11),
        generate_text(-2, 40),
        "-" * 99,
        "=" * 101,
        generate_text(-3, 200)[:100],
        "",
    ]
    rows = [
        (
            i,
            f"{generate_text(i, i % 9)}\n{rng.choice(shared_passages)}\n{generate_text(i + 999, i % 30)}",
        )
        for i in range(10, 400)
    ]
    rows += [
        (1000 - i, mutate_text(generate_text(5, 150), i, i % 4)) for i in range(60)
    ]
    rows += [
        (2000 + i, mutate_text(generate_text(6 + i // 2, 200), i, 3)) for i in range(20)
    ]
    assert_matches_brute_force(spark, rows, length)


def test_handles_edge_case_rows_and_long_near_duplicate(spark, small_blocks):
    assert_matches_brute_force(
        spark,
        [
            *make_edge_case_rows(),
            (11, mutate_text(generate_text(4, 30_000), 0, 50)),
            (12, generate_text(4, 500)),
        ],
        100,
    )
    assert_matches_brute_force(spark, [(1, None), (2, "short")], 100)
    assert_matches_brute_force(spark, [(1, "ab"), (2, "ab"), (3, "ab")], 1)
    assert_matches_brute_force(spark, [], 100)


def test_span_removal_preserves_utf8_boundaries_and_schema(spark):
    passage = generate_text(0, 40)
    rows = [
        (1, f"Ä{passage}é", 0, "a"),
        (2, f"<Ą{passage}è>", 0, None),
        (3, None, None, "c"),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id int, text string, n_chars bigint, kept string"
    )
    cleaned_df = substring_dedup.remove_duplicate_spans(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert sorted(collect_tuples(cleaned_df)) == [
        (1, rows[0][1], len(passage) + 2, "a"),
        (2, "<>", 2, None),
        rows[2],
    ]
