"""Tests that data skewed by release, role, employee or county is processed correctly across multiple tasks."""

from itertools import combinations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from paygrain.learning import role_graph
from paygrain.operators import similarity
from paygrain.sources import keyed_store
from tests.tables import make_df, collect_sorted_rows


@pytest.fixture(autouse=True)
def many_tasks(as_if_large, configure):
    configure("spark.sql.shuffle.partitions", "12")
    configure("spark.sql.files.minPartitionNum", "12")


def max_partition_share(df: DataFrame) -> float:
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_keyed_store_reads_hot_key_across_partitions(spark, tmp_path):
    store = keyed_store.KeyedStore(spark, tmp_path, ["key"])
    for keys_df in (
        spark.range(1200, numPartitions=12).selectExpr("id div 1190"),
        spark.range(1, 3),
    ):
        store.upsert(keys_df.toDF("key").distinct(), rows=keys_df.toDF("key"))
    assert collect_sorted_rows(store.read("rows").groupBy("key").count()) == [
        (0, 1190),
        (1, 1),
        (2, 1),
    ]
    assert max_partition_share(store.read("rows")) < 0.5


def test_append_only_store_limits_index_folders_and_reads_without_join(spark, tmp_path):
    store = keyed_store.AppendOnlyStore(spark, tmp_path, ["id"])
    for key in range(50):
        batch_df = spark.range(key, key + 1, numPartitions=1)
        store.upsert(batch_df, rows=batch_df)
        assert len(store.index_batches()) <= keyed_store.MAX_INDEX_FOLDERS
    assert (
        collect_sorted_rows(store.index().drop("batch"))
        == collect_sorted_rows(store.read("rows"))
        == [(key,) for key in range(50)]
    )
    assert (
        "Join"
        not in store.read("rows")._jdf.queryExecution().optimizedPlan().toString()
    )


def test_high_degree_role_pairs_are_distributed_across_partitions(spark):
    bases = [f"R{i:02}" for i in range(40)]
    roles_df = make_df(
        spark,
        "employee_id bigint, role_base string",
        [(employee_id, base) for employee_id in (1, 2) for base in bases],
    )
    pairs_df = role_graph._high_degree_role_pairs(roles_df, block_roles=8).filter(
        "employee_id = 1"
    )
    assert collect_sorted_rows(pairs_df.select("role_a", "role_b")) == list(
        combinations(bases, 2)
    )
    assert max_partition_share(pairs_df) < 0.5


def test_pack_vectors_emits_one_row_per_item_and_drops_unshared_features(spark):
    entries = [
        (1, "shared", 3),
        (1, "own", 4),
        (2, "shared", 1),
        (3, "alone", 1),
        (4, "shared", 1),
    ]
    vectors_df = make_df(spark, "item bigint, feature string, weight bigint", entries)
    members_df = make_df(
        spark, "item bigint, group bigint", [(1, 0), (2, 0), (3, 0), (4, 1)]
    )
    assert collect_sorted_rows(similarity._pack_vectors(vectors_df, members_df)) == [
        (0, 1, 5, [("shared", 3)]),
        (0, 2, 1, [("shared", 1)]),
    ]
