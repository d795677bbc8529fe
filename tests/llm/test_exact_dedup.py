"""Test that quotient filter counts are exact and duplicates are identified by byte equality."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paygrain.llm import exact_dedup
from paygrain.llm.quotient_filter import QuotientFilter
from tests.llm.corpora import make_edge_case_rows, generate_text, table, collect_tuples


@settings(deadline=None, database=None)
@given(st.data(), st.sampled_from([1, 3, 8, 60]))
def test_merging_filters_of_any_size_preserves_counts(data, bits):
    entries_strategy = st.dictionaries(
        st.integers(0, 2**bits - 1),
        st.sampled_from([1, 1, 2, 2**40]),
        min_size=1,
        max_size=60,
    )
    partitions = data.draw(st.lists(entries_strategy, min_size=1, max_size=4))
    filters = []
    for partition in partitions:
        fingerprints, counts = zip(*sorted(partition.items()))
        filter_bytes = QuotientFilter.of(
            np.array(fingerprints, np.uint64), np.array(counts), bits
        ).to_bytes()
        filters.append(QuotientFilter.from_bytes(filter_bytes))
    fingerprints, counts = QuotientFilter.merged(filters, bits).entries()
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(
        sum(map(Counter, partitions), Counter()).items()
    )


@pytest.mark.parametrize("fingerprint_bits", [64, 5])
def test_duplicate_groups_are_exact_despite_fingerprint_collisions(
    spark, as_if_large, fingerprint_bits
):
    rows = make_edge_case_rows() + [
        (100 + i, generate_text(i % 90, 8) if i % 3 else "hot") for i in range(200)
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    canonical_ids = {
        text: max(ids, key=lambda i: (i is not None, i or 0))
        for text, ids in ids_by_text.items()
    }

    actual = collect_tuples(
        exact_dedup.find_exact_duplicates(
            table(spark, rows), fingerprint_bits=fingerprint_bits
        )
    )
    expected = [
        (doc_id, text, canonical_ids[text or ""], len(ids_by_text[text or ""]))
        for doc_id, text in rows
    ]
    assert Counter(row[:4] for row in actual) == Counter(expected)
    assert Counter(
        (text or "", doc_id) for doc_id, text, _, _, is_kept in actual if is_kept
    ) == Counter(canonical_ids.items())


def test_drop_exact_duplicates_preserves_columns(spark):
    docs_df = table(spark, [(1, "a"), (3, "a"), (3, "a"), (2, None), (0, "")])
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in collect_tuples(deduplicated_df)) == Counter(
        [(3, "a"), (2, None)]
    )
    assert not collect_tuples(exact_dedup.find_exact_duplicates(table(spark, [])))
