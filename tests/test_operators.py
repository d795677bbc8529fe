"""Tests comparing distributed operators with Python reference implementations on skewed data with many ties."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from paygrain.errors import PayrollError
from paygrain.grains import id_order
from paygrain.operators import runs, skew, staging
from paygrain.operators.components import connected_components
from paygrain.operators.histogram import histogram
from paygrain.operators.joins import lookup_join
from paygrain.operators.numbering import number_rows, with_neighbour
from paygrain.operators.quantiles import summarise
from paygrain.operators.similarity import nearest_by_cosine
from tests.tables import make_df, collect_sorted_rows

PEOPLE_SCHEMA = "team int, positions string, gross_pay decimal(12,2)"


@pytest.fixture(scope="module")
def people() -> list[tuple]:
    rng = random.Random(3)

    def sample_pay():
        return rng.choice(
            [
                None,
                Decimal(3500),
                Decimal(3500),
                Decimal(rng.randint(-200_000, 900_000)) / 100,
            ]
        )

    teams = [rng.choice([0, rng.randrange(60)]) for _ in range(600)]
    return [
        (team, rng.choice(["A", "A", "b", "Ａ", "𝔸", "", None]), sample_pay())
        for team in teams
    ] + [(99, "A", None)]


def group_by_team(people) -> dict[int, list[tuple]]:
    teams = defaultdict(list)
    for person in sorted(
        people, key=lambda p: (p[2] is None, -(p[2] or 0), p[1] is None, p[1] or "")
    ):
        teams[person[0]].append(person)
    return teams


@pytest.fixture(params=["measured", "unknown"])
def table_and_hot_groups(request, spark, people, as_if_large):
    df = make_df(spark, PEOPLE_SCHEMA, people)
    return df, (
        skew.find_hot_groups(df, ["team"])
        if request.param == "measured"
        else skew.ALL_GROUPS_HOT
    )


def test_row_numbers_are_consecutive_within_groups_of_any_size(
    people, table_and_hot_groups
):
    df, hot_groups = table_and_hot_groups
    numbered_df = number_rows(
        df, ["team"], id_order(), "number", hot_groups, size_name="size"
    )
    expected = [
        (*p, i, len(team))
        for team in group_by_team(people).values()
        for i, p in enumerate(team, start=1)
    ]
    assert Counter(collect_sorted_rows(numbered_df)) == Counter(expected)


def test_identical_rows_are_numbered_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(9000, numPartitions=9).select(
        F.lit("COACH").alias("positions"), F.lit(1).alias("gross_pay")
    )
    numbered_rows = (
        number_rows(duplicates_df, [], id_order(), "number")
        .select("number", F.spark_partition_id())
        .collect()
    )
    assert sorted(row_number for row_number, _ in numbered_rows) == list(range(1, 9001))
    assert (
        max(Counter(partition_id for _, partition_id in numbered_rows).values()) <= 5000
    )


def test_ranks_are_shared_on_ties(people, table_and_hot_groups):
    df, hot_groups = table_and_hot_groups
    teams = group_by_team(people)

    def compute_rank(team, _, pay):
        return (
            None
            if pay is None
            else 1
            + sum(
                other_pay is not None and other_pay > pay
                for *_, other_pay in teams[team]
            )
        )

    ranked_df = runs.with_rank(df, ["team"], "gross_pay", "rank", hot_groups)
    assert Counter(collect_sorted_rows(ranked_df)) == Counter(
        (*person, compute_rank(*person)) for person in people
    )


def test_quantiles_are_exact(people, table_and_hot_groups):
    df, hot_groups = table_and_hot_groups
    probabilities = {"p0": 0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "p100": 1}

    def compute_stats(team: list[tuple]) -> tuple:
        amounts = sorted(pay for *_, pay in team if pay is not None)
        match_count = sum(p[1] == "A" for p in team)
        if not amounts:
            return (
                len(team),
                0,
                None,
                None,
                None,
                match_count,
                *[None] * len(probabilities),
            )
        indices = [
            (len(amounts) - 1) * Decimal(str(probability))
            for probability in probabilities.values()
        ]
        quantiles = [
            amounts[int(idx)]
            + (amounts[math.ceil(idx)] - amounts[int(idx)]) * (idx % 1)
            for idx in indices
        ]
        return (
            len(team),
            len(amounts),
            sum(amounts),
            amounts[0],
            amounts[-1],
            match_count,
            *quantiles,
        )

    count_conditions = {"named": F.col("positions") == "A"}
    summary_df = summarise(
        df,
        ["team"],
        "gross_pay",
        probabilities,
        counts=count_conditions,
        hot_groups=hot_groups,
    )
    assert collect_sorted_rows(summary_df) == sorted(
        (key, *compute_stats(team)) for key, team in group_by_team(people).items()
    )


def test_with_neighbour_does_not_cross_group_boundaries(spark, as_if_large):
    steps = [
        (team, step) for team, size in enumerate([1, 3, 40]) for step in range(size)
    ]
    df = make_df(spark, "team int, step int", steps)
    lagged_df = with_neighbour(
        df,
        ["team"],
        ["step"],
        "step",
        -1,
        "previous",
        skew.find_hot_groups(df, ["team"]),
    )
    assert collect_sorted_rows(lagged_df) == [
        (team, step, step - 1 if step else None) for team, step in steps
    ]


def test_long_run_is_expanded_across_partitions(spark):
    run_length = 12 * skew.max_group_rows(spark) + 1
    run_df = make_df(spark, "before bigint, copies bigint", [(0, run_length)])
    expanded_df = runs.expand_runs(run_df).withColumn("task", F.spark_partition_id())
    row_count, distinct_count, max_copy, partition_count = expanded_df.selectExpr(
        "count(*)", "count(DISTINCT copy)", "max(copy)", "count(DISTINCT task)"
    ).first()
    assert row_count == distinct_count == max_copy == run_length
    assert partition_count > 1


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, people, as_if_large, how):
    df = make_df(
        spark, PEOPLE_SCHEMA, people + [(None, "A", 1), (70, "A", 1)] * 50
    ).coalesce(2)
    lookup_df = make_df(
        spark,
        "team int, label string",
        [(team, f"team {team}") for team in (None, 0, 1, 2, 99, 500)],
    )
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["team"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "team", how))


def test_hot_join_key_is_distributed_across_partitions(spark, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", "12")
    skewed_df = spark.range(1200, numPartitions=12).selectExpr("id div 5000 AS id")
    partition_counts_df = (
        lookup_join(skewed_df, spark.range(10), ["id"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(count for _, count in partition_counts_df.collect()) <= 400


def test_find_hot_groups_treats_all_groups_as_hot_above_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", 2)
    df = make_df(spark, "team int", [(team,) for team in (1, 1, 1, 2, 2, 3, 3)])
    assert skew.find_hot_groups(df, ["team"], max_rows=1) is skew.ALL_GROUPS_HOT
    assert skew.find_hot_groups(df, ["team"], max_rows=2).listed.to_pylist() == [
        {"team": 1}
    ]


@pytest.mark.parametrize("amounts", [[0, 1, 2, 2, 8, -8], [5, 5], [0.25]])
def test_histograms_match_numpy(spark, amounts):
    df = make_df(
        spark, "amount decimal(12,2)", [(amount,) for amount in [*amounts, None]]
    )
    counts, edges = np.histogram(amounts, bins=8)
    assert collect_sorted_rows(histogram(df, F.col("amount"), 8)) == list(
        zip(range(8), edges, edges[1:], counts)
    )


def test_long_chain_forms_single_connected_component(spark):
    edges = [(i, i + 1) for i in range(150)] + [(500, 501), (502, 501)]
    edges_df = make_df(spark, "x int, y int", edges).selectExpr(
        "struct(x AS name, 0 AS level) AS a", "struct(y AS name, 0 AS level) AS b"
    )
    components = defaultdict(list)
    for node, root in collect_sorted_rows(connected_components(edges_df)):
        components[root].append(node)
    assert sorted(components.values()) == [list(range(151)), [500, 501, 502]]


@pytest.mark.parametrize("block_items", [7, 1000])
def test_nearest_neighbours_are_exact_regardless_of_block_size(spark, block_items):
    rng = random.Random(8)
    vectors = {
        i: {f: rng.randint(1, 3) for f in rng.sample("abcdefgh", rng.randint(1, 3))}
        for i in range(90)
    }
    vectors |= {90: {"y": 1}, 91: {"z": 1}, 92: {"z": 4, "a": 1}}
    group_by_item = {item: int(item % 10 == 5) for item in vectors}
    candidates = defaultdict(list)
    for (item, item_vec), (peer, peer_vec) in permutations(vectors.items(), 2):
        if group_by_item[item] == group_by_item[peer] and (
            shared_features := item_vec.keys() & peer_vec.keys()
        ):
            cosine = (
                sum(item_vec[f] * peer_vec[f] for f in shared_features)
                / math.hypot(*item_vec.values())
                / math.hypot(*peer_vec.values())
            )
            candidates[item].append((-round(cosine, 9), peer, len(shared_features)))
    expected = [
        (item, rank, peer, shared_count, pytest.approx(-score))
        for item, neighbours in sorted(candidates.items())
        for rank, (score, peer, shared_count) in enumerate(
            sorted(neighbours)[:3], start=1
        )
    ]
    entries = [
        (item, *entry) for item, vector in vectors.items() for entry in vector.items()
    ]
    members_df = make_df(
        spark, "item bigint, group bigint", [*group_by_item.items(), (777, 0)]
    )
    vectors_df = make_df(spark, "item bigint, feature string, weight bigint", entries)
    assert (
        collect_sorted_rows(nearest_by_cosine(vectors_df, members_df, 3, block_items))
        == expected
    )


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(staging.CHECKPOINT_SETTING)
    assert staging.new_scratch_path(spark, "trial").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path
        for path in staging.stage_to_parquet(spark.range(3)).inputFiles()
    )


def test_drop_all_staged_tables_removes_only_staged_tables(spark):
    output_dir = Path(staging.new_scratch_path(spark, "output"))
    spark.range(3).write.parquet(str(output_dir))
    staged_file = Path(
        urlparse(staging.stage_to_parquet(spark.range(3)).inputFiles()[0]).path
    )
    assert staged_file.exists()
    staging.drop_all_staged_tables(spark)
    assert output_dir.exists() and not staged_file.parent.exists()


def test_drop_staged_tables_removes_only_specified_table(spark):
    dropped_df = staging.stage_to_parquet(spark.range(3))
    retained_df = staging.stage_to_parquet(spark.range(4))
    dropped_dir = Path(urlparse(dropped_df.inputFiles()[0]).path).parent
    staging.drop_staged_tables(dropped_df)
    assert not dropped_dir.exists() and retained_df.count() == 4


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_local_temp_dir_fallback_raises_on_cluster(master):
    with pytest.raises(PayrollError, match=staging.CHECKPOINT_SETTING):
        staging._create_temp_folder(master)
