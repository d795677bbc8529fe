"""Tests that validate models using brute-force fits, optimality conditions and holdout accuracy."""

import math
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paygrain import grains
from paygrain.learning import (
    clustering,
    families,
    populations,
    prediction,
    queries,
    role_graph,
)
from paygrain.operators.staging import checkpoint
from paygrain.sources.tables import read_released, read_table
from tests.comparing import sql_rows
from tests.tables import make_df, collect_sorted_rows


@pytest.fixture(params=["small_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_pay_threshold_converges_to_first_stable_split_in_either_direction(spark):
    pay_by_year = {
        1: [0, 0, 0, 0, 16_000, 24_000, 26_000],
        2: [10_000, 26_000, 40_000, 41_000, 900_000],
        3: [20_000, 30_000, 50_000],
        4: [24_999.99, -5],
        5: [25_000],
    }
    df = make_df(
        spark,
        "pay_year int, gross_pay decimal(12,2)",
        [(y, pay) for y in pay_by_year for pay in pay_by_year[y]],
    )
    assert collect_sorted_rows(populations.find_pay_threshold(df)) == [
        (1, 11_000, 4, 3, 0, 22_000),
        (2, 97_125, 4, 1, 29_250, 165_000),
        (3, 30_000, 1, 2, 20_000, 40_000),
        (4, 25_000, 2, 0, 12_497.495, None),
        (5, 25_000, 0, 1, None, 25_000),
    ]


def test_mixture_log_likelihood_is_no_worse_than_full_data_em_fit(spark, data):
    pay_rows = sql_rows("SELECT cents FROM listed_employees WHERE cents > 0", data)
    pay = np.array([row["cents"] for row in pay_rows]) / 100
    log_pay = np.log(pay)

    def weighted_densities(weight, mean, std):
        return (weight / std)[:, None] * np.exp(
            -(((log_pay - mean[:, None]) / std[:, None]) ** 2) / 2
        )

    responsibilities = np.stack([pay < 25_000, pay >= 25_000]).astype(float)
    for _ in range(2000):
        component_sizes = responsibilities.sum(axis=1)
        mean = responsibilities @ log_pay / component_sizes
        std = np.maximum(
            np.sqrt(
                (responsibilities * (log_pay - mean[:, None]) ** 2).sum(axis=1)
                / component_sizes
            ),
            0.05,
        )
        reference_densities = weighted_densities(
            component_sizes / len(log_pay), mean, std
        )
        responsibilities = reference_densities / reference_densities.sum(axis=0)

    names, *parameters, counts = map(
        np.array, zip(*collect_sorted_rows(queries.pay_mixture_model(spark, data)))
    )
    assert (
        list(names) == ["full_time", "supplemental"]
        and list(counts) == [len(log_pay)] * 2
    )
    assert (
        parameters[0].sum() == pytest.approx(1) and parameters[1][0] > parameters[1][1]
    )
    assert (
        np.log(weighted_densities(*parameters).sum(axis=0)).mean()
        >= np.log(reference_densities.sum(axis=0)).mean() - 1e-6
    )


def test_mixture_is_empty_when_all_rows_start_in_one_component(spark):
    assert populations.fit_mixture_model(
        make_df(spark, "gross_pay decimal(12,2)", [(1,), (9,), (None,)])
    ).isEmpty()


def test_pay_index_effects_equal_regularized_mean_residuals(spark, data):
    employees = sql_rows(
        "SELECT district_id::VARCHAR AS district, primary_role AS role, "
        "ln(gross_pay) - avg(ln(gross_pay)) OVER () AS y "
        "FROM released_people WHERE cents > 0 AND primary_role IS NOT NULL",
        data,
    )
    fitted = {
        (row.kind, row.member): row
        for row in queries.district_pay_index(spark, data).collect()
    }
    residuals = defaultdict(list)
    for employee in employees:
        for factor, other_factor in (("district", "role"), ("role", "district")):
            residuals[factor, employee[factor]].append(
                employee["y"] - fitted[other_factor, employee[other_factor]].effect
            )
    assert fitted.keys() == residuals.keys()
    for key, values in residuals.items():
        assert fitted[key].employees == len(values)
        assert fitted[key].effect == pytest.approx(
            sum(values) / (len(values) + 10), abs=0.001
        )


def test_cooccurring_roles_do_not_depend_on_high_degree_threshold(spark):
    roles_by_employee = {
        1: "abcdef",
        2: "cdefgh",
        3: "ab",
        4: "ah",
        5: "xy",
        6: "xy",
        7: "xz",
    }
    pair_counts = Counter(
        pair for bases in roles_by_employee.values() for pair in combinations(bases, 2)
    )
    roles_df = make_df(
        spark,
        "employee_id bigint, role_base string",
        [(e, base) for e in roles_by_employee for base in roles_by_employee[e]],
    )
    for threshold in (1, 3, 10):
        assert collect_sorted_rows(
            role_graph.find_cooccurring_roles(roles_df, threshold)
        ) == sorted(pair for pair, n in pair_counts.items() if n > 1)


def test_pay_prediction_beats_median_baseline_on_holdout(spark, small_data):
    employees = sql_rows(
        "SELECT employee_id, gross_pay FROM released_employees", small_data
    )
    training_pay = {
        e["employee_id"]: e["gross_pay"]
        for e in employees
        if e["employee_id"] % 5 and e["gross_pay"] is not None
    }
    scored = collect_sorted_rows(queries.pay_prediction(spark, small_data))
    assert [row[0] for row in scored] == sorted(
        e["employee_id"] for e in employees if e["employee_id"] not in training_pay
    )
    labelled = [
        (float(pay), predicted) for _, pay, predicted in scored if pay is not None
    ]
    median = statistics.median(training_pay.values())
    assert sum(abs(pay - predicted) for pay, predicted in labelled) <= 0.5 * sum(
        abs(pay - float(median)) for pay, _ in labelled
    )


def test_predictions_are_finite_and_independent_of_holdout_pay(spark, awkward_data):
    employees_df, roles_df = read_released(spark, awkward_data)
    altered_df = employees_df.withColumn(
        "gross_pay", F.expr("if(employee_id % 5 = 0, 1, gross_pay)")
    )
    scored, rescored = (
        collect_sorted_rows(prediction.score_held_out(df, roles_df).drop("gross_pay"))
        for df in (employees_df, altered_df)
    )
    assert scored == rescored
    assert all(math.isfinite(predicted) for _, predicted in scored)


def test_job_family_classifier_meets_holdout_accuracy_threshold(spark, medium_data):
    rows = queries.job_family_classifier(spark, medium_data).collect()
    bases = sql_rows("SELECT DISTINCT role_base FROM held_roles", medium_data)
    assert sorted(row.role_base for row in rows) == sorted(
        base["role_base"] for base in bases
    )
    assert all(row.predicted_family for row in rows)
    is_correct = [
        row.predicted_family == row.known_family for row in rows if row.held_out
    ]
    assert len(is_correct) >= 15 and statistics.mean(is_correct) >= 0.85


def test_holdout_labels_do_not_leak_into_predictions(spark, small_data):
    profiles_df = checkpoint(families.role_profiles(*read_released(spark, small_data)))
    labels_df = read_table(spark, small_data, "role_families")

    def predict_families(role_families_df):
        return collect_sorted_rows(
            families.classify_with_holdout(profiles_df, role_families_df).select(
                "role_base", "predicted_family"
            )
        )

    corrupted_df = labels_df.withColumn(
        "job_family", F.expr("if(length(role_base) % 5 = 0, 'spoiled', job_family)")
    )
    assert predict_families(labels_df) == predict_families(corrupted_df)
    assert {
        family
        for _, family in predict_families(corrupted_df.filter("job_family = 'spoiled'"))
    } == {None}


def test_discovered_families_meet_cluster_purity_threshold(spark, medium_data):
    assignments = queries.job_family_discovery(spark, medium_data).collect()
    labels = dict(read_table(spark, medium_data, "role_families").collect())
    assert len(assignments) == len(
        sql_rows("SELECT DISTINCT role_base FROM held_roles", medium_data)
    )
    clusters = defaultdict(Counter)
    for row in assignments:
        if row.role_base in labels:
            clusters[row.family_id][labels[row.role_base]] += 1
    purity = sum(max(cluster.values()) for cluster in clusters.values()) / sum(
        c.total() for c in clusters.values()
    )
    assert purity >= 0.65


def test_discovered_families_do_not_depend_on_partitions_or_row_order(
    spark, small_data, configure
):
    profiles_df = families.role_profiles(*read_released(spark, small_data))
    expected = collect_sorted_rows(families.cluster_roles(profiles_df))
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.leafNodeDefaultParallelism", "7")
    configure("spark.sql.shuffle.partitions", "7")
    assert (
        collect_sorted_rows(families.cluster_roles(profiles_df.orderBy(F.rand(1))))
        == expected
    )


def test_clustering_iterations_read_only_nonzero_entries(spark, monkeypatch):
    vector_expr = "transform(sequence(0, 499), i -> if(i = id % 3, 5D, if(i = 3 + id, 1D, 0D))) AS vector"
    vectors_df = spark.range(300).selectExpr("id", "1 + id % 4 AS weight", vector_expr)
    update_centroids = clustering._moved
    elements_read = []

    def update_centroids_spy(df, centroids):
        sizes = [
            F.size(name)
            for name, data_type in df.dtypes
            if data_type.startswith("array")
        ]
        elements_read.append(df.agg(F.sum(sum(sizes))).first()[0])
        return update_centroids(df, centroids)

    monkeypatch.setattr(clustering, "_moved", update_centroids_spy)
    clusters_df = (
        clustering.cluster(vectors_df, 3, "id")
        .groupBy("cluster")
        .agg(F.sort_array(F.collect_list("id")))
    )
    assert sorted(ids for _, ids in clusters_df.collect()) == [
        list(range(first_id, 300, 3)) for first_id in range(3)
    ]
    assert set(elements_read) == {300 * 4}


def test_models_use_all_tokens_in_role_title(spark):
    roles_by_family = {
        "transport": ["BUS DRIVER", "VAN DRIVER", "TRANSPORTATION DISPATCHER"],
        "meals": ["FOOD SERVICE WORKER", "SCHOOL COOK", "HEAD COOK"],
        "health": ["SCHOOL NURSE", "NURSE AIDE", "SCHOOL PSYCHOLOGIST"],
    }
    unlabelled_role_pay = {
        "DIRECTOR OF TRANSPORTATION": 90_000,
        "DIRECTOR OF FOOD SERVICE": 60_000,
        "SCHOOL BUS DRIVER": 30_000,
    }
    employees = [
        (employee_id, role, None, unlabelled_role_pay[role], 1)
        for employee_id, role in enumerate([*unlabelled_role_pay] * 50)
    ]
    employees_df = make_df(spark, "released_employees", employees)
    roles_df = grains.explode_roles(employees_df).select(*grains.ROLE_COLUMNS)

    labels_df = make_df(
        spark,
        "role_families",
        [(base, family) for family, bases in roles_by_family.items() for base in bases],
    )
    predicted_families = dict(
        collect_sorted_rows(
            families.classify_roles(
                families.role_profiles(employees_df, roles_df), labels_df
            )
        )
    )
    assert [predicted_families[role] for role in unlabelled_role_pay] == [
        "transport",
        "meals",
        "transport",
    ]
    scored = collect_sorted_rows(prediction.score_held_out(employees_df, roles_df))
    assert all(
        predicted == pytest.approx(float(pay), rel=0.01) for _, pay, predicted in scored
    )


def test_role_rates_equal_regularized_mean_of_attributed_pay(spark, data):
    employees = sql_rows(
        "SELECT cents / 100 AS pay, list(role_base) AS bases FROM released_people JOIN held_roles USING (employee_id) "
        "WHERE cents > 0 GROUP BY employee_id, cents",
        data,
    )
    fitted = {
        row.role_base: row
        for row in queries.role_pay_attribution(spark, data).collect()
    }
    shares_by_role = defaultdict(list)
    for employee in employees:
        for base in employee["bases"]:
            shares_by_role[base].append(
                employee["pay"]
                * fitted[base].rate
                / sum(fitted[role].rate for role in employee["bases"])
            )
    global_mean = sum(employee["pay"] for employee in employees) / sum(
        map(len, shares_by_role.values())
    )
    assert fitted.keys() == shares_by_role.keys()
    for base, shares in shares_by_role.items():
        assert (fitted[base].holders, fitted[base].attributed_pay) == (
            len(shares),
            pytest.approx(sum(shares), rel=1e-9),
        )
        assert fitted[base].rate == pytest.approx(
            (sum(shares) + global_mean) / (len(shares) + 1), rel=0.005
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.district_pay_index,
        queries.pay_prediction,
        queries.job_family_classifier,
        queries.job_family_discovery,
        queries.role_pay_attribution,
    ],
)
def test_models_return_no_rows_for_empty_input(spark, empty_data, query):
    assert query(spark, empty_data).isEmpty()
