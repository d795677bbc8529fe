"""Query entry points that fit each model on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from paygrain.grains import get_employees, get_paid_employees
from paygrain.learning import (
    attribution,
    families,
    pay_index,
    populations,
    prediction,
    regression,
    role_graph,
)
from paygrain.sources.tables import read_listing, read_released, read_table


def workforce_threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's pay threshold between supplemental and full-time staff."""
    return populations.find_pay_threshold(
        get_paid_employees(read_listing(spark, data_dir))
    )


def pay_mixture_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component log-normal mixture to employee pay."""
    return populations.fit_mixture_model(get_employees(read_listing(spark, data_dir)))


def role_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the role co-occurrence graph, which reveal isolated local code sets."""
    return role_graph.role_components(read_table(spark, data_dir, "released_roles"))


def job_family_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate job families to undocumented codes from the nearest labelled roles in the co-occurrence graph."""
    roles = read_table(spark, data_dir, "released_roles")
    return role_graph.propagate_families(
        roles, read_table(spark, data_dir, "role_families")
    )


def district_pay_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate district and role effects on pay, each controlling for the other."""
    return pay_index.district_pay_index(*read_released(spark, data_dir))


def role_count_pay_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress pay on the number of roles, with and without controlling for the primary role."""
    return regression.role_count_pay_effect(*read_released(spark, data_dir))


def contract_days_pay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress pay on contract length, per role and overall."""
    return regression.contract_days_pay_fit(*read_released(spark, data_dir))


def pay_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict pay for the holdout set: every fifth employee id, plus employees with null pay."""
    return prediction.score_held_out(*read_released(spark, data_dir))


def role_pay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each base role's annual rate, allocating employees' pay across their roles without double counting."""
    return attribution.role_pay_attribution(*read_released(spark, data_dir))


def job_family_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every base role into a job family, training on an analyst's partial labels."""
    profiles = families.role_profiles(*read_released(spark, data_dir))
    return families.classify_with_holdout(
        profiles, read_table(spark, data_dir, "role_families")
    )


def job_family_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all base roles by title words, pay and co-occurring roles, without using labels."""
    return families.cluster_roles(
        families.role_profiles(*read_released(spark, data_dir))
    )
