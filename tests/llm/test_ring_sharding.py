"""Tests that consistent hashing balances shards, co-locates duplicates and moves little data when a shard is added."""

import zlib
from collections import Counter, defaultdict

import numpy as np

from paygrain.llm import ring_sharding
from tests.llm.corpora import make_edge_case_rows, generate_text, table, collect_tuples


def test_shards_are_balanced_when_one_third_of_rows_share_a_hot_key(spark, as_if_large):
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id % 1500, 5 + doc_id % 15)
                if doc_id % 3
                else "hot " * 30
            ),
        )
        for doc_id in range(3000)
    ]
    assignments = ring_sharding.assign_shards(table(spark, rows), shards=8).collect()

    loads = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in assignments:
        loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[rows[row.doc_id][1]].add(row.shard)
    assert sorted(loads) == list(range(8))
    assert max(loads.values()) <= 1.005 * loads.total() / 8
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot " * 30
    ]


def test_edge_case_rows_get_unique_slots_independent_of_partitioning(spark):
    rows = make_edge_case_rows()
    assignments = collect_tuples(
        ring_sharding.assign_shards(table(spark, rows), shards=4)
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(row[:3] for row in assignments) == Counter(
        (i, len(text) + 16, zlib.crc32(text)) for i, text in encoded
    )
    assert len({row[3:] for row in assignments}) == len(rows)
    assert Counter(assignments) == Counter(
        collect_tuples(
            ring_sharding.assign_shards(table(spark, rows[::-1], 5), shards=4)
        )
    )
    assert not collect_tuples(ring_sharding.assign_shards(table(spark, []), shards=4))


def test_loads_are_bounded_and_adding_a_shard_moves_few_keys():
    rng = np.random.default_rng(0)
    positions = rng.integers(2**64, size=20_000, dtype=np.uint64)
    loads = rng.integers(1, 5000, 20_000)
    before, after = (
        ring_sharding.assign_loads_on_ring(positions, loads, num_shards, 256, 0.001)
        for num_shards in (40, 41)
    )
    assert np.bincount(before, loads).max() <= 1.001 * loads.sum() / 40
    assert loads[before != after].sum() < 0.1 * loads.sum()
