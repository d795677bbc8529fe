"""Role co-occurrence graph, whose edges connect roles held by the same employees.

Many districts use undocumented role codes. Co-occurring roles are the best signal of what those codes mean.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrain.operators.components import connected_components
from paygrain.operators.frames import explode_pairs, union_all
from paygrain.operators.joins import lookup_endpoints, lookup_join
from paygrain.operators.sizing import shuffle_partitions
from paygrain.operators.skew import find_hot_groups
from paygrain.operators.staging import checkpoint, stage_to_parquet

MAX_LISTED_ROLES = 200


def get_employee_role_pairs(roles: DataFrame) -> DataFrame:
    """Return the distinct (employee_id, role_base) pairs with a non-empty base role."""
    return (
        roles.filter(F.col("role_base") != "")
        .select("employee_id", "role_base")
        .distinct()
    )


def find_cooccurring_roles(
    employee_roles: DataFrame, max_listed_roles: int = MAX_LISTED_ROLES
) -> DataFrame:
    """Return (role_a, role_b) for every pair of base roles held together by at least two employees.

    Pairs are generated per employee. An id with more than `max_listed_roles` base roles is a hot key, caused by
    a placeholder or bad data, and its pairs could outnumber all others. Hot keys only confirm pairs from other
    employees, and generate pairs of their own just for the base roles shared by multiple hot keys.
    """
    hot_employees = find_hot_groups(employee_roles, ["employee_id"], max_listed_roles)
    regular_df, hot_df = hot_employees.split(employee_roles)
    role_sets = regular_df.groupBy("employee_id").agg(
        F.sort_array(F.collect_list("role_base")).alias("bases")
    )
    pair_cols = ["role_a", "role_b"]
    pair_counts = (
        explode_pairs(role_sets, "bases", *pair_cols).groupBy(*pair_cols).count()
    )
    regular_pairs = pair_counts.filter(F.col("count") > 1).select(*pair_cols)
    if hot_employees.is_empty:
        return regular_pairs

    hot_df = stage_to_parquet(hot_df)
    hot_a, hot_b = (
        hot_df.select("employee_id", F.col("role_base").alias(role_col))
        for role_col in pair_cols
    )
    candidate_pairs = lookup_join(
        stage_to_parquet(pair_counts.filter(F.col("count") == 1)), hot_a, ["role_a"]
    )
    confirmed_pairs = lookup_join(candidate_pairs, hot_b, ["employee_id", "role_b"])
    hot_pairs = (
        _high_degree_role_pairs(hot_df, max_listed_roles)
        .groupBy(*pair_cols)
        .count()
        .filter(F.col("count") > 1)
    )
    return union_all(
        pairs.select(*pair_cols)
        for pairs in (regular_pairs, confirmed_pairs, hot_pairs)
    ).distinct()


def _high_degree_role_pairs(hot_df: DataFrame, block_roles: int) -> DataFrame:
    """Return each hot key's pairs of base roles shared by multiple hot keys. Each block pair is joined in one task."""
    shared_roles = (
        hot_df.groupBy("role_base")
        .count()
        .filter(F.col("count") > 1)
        .select("role_base")
    )
    shared_df = stage_to_parquet(
        lookup_join(hot_df, shared_roles, ["role_base"], "left_semi")
    )
    block_counts = shared_df.groupBy("employee_id").agg(
        F.ceil(F.count("*") / block_roles).alias("blocks")
    )
    blocked_df = lookup_join(shared_df, block_counts, ["employee_id"])
    block_id = F.pmod(F.xxhash64("role_base"), "blocks")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    join_keys = ["employee_id", "block_a", "block_b"]

    def replicate(role_col: str, block_a: Column, block_b: Column) -> DataFrame:
        replicated_df = blocked_df.select(
            "employee_id", block_a, block_b, "role_base"
        ).toDF(*join_keys, role_col)
        return replicated_df.repartition(
            shuffle_partitions(hot_df.sparkSession), *join_keys
        )

    return (
        replicate("role_a", block_id, all_blocks)
        .join(replicate("role_b", all_blocks, block_id), join_keys)
        .filter(F.col("role_a") < F.col("role_b"))
    )


def role_components(
    roles: DataFrame, max_listed_roles: int = MAX_LISTED_ROLES
) -> DataFrame:
    """Return each base role's degree and connected component, identified by the component's minimum `role_base`."""
    employee_roles = checkpoint(get_employee_role_pairs(roles))
    log_count = F.floor(F.log2(F.count("*"))).alias("level")
    nodes = stage_to_parquet(
        employee_roles.groupBy("role_base").agg(
            F.struct(F.col("role_base").alias("name"), log_count).alias("n")
        )
    )
    role_pairs = stage_to_parquet(
        find_cooccurring_roles(employee_roles, max_listed_roles)
    )
    edges = checkpoint(
        lookup_endpoints(role_pairs, nodes, role_a="a", role_b="b").select("a", "b")
    )
    endpoints = edges.select(F.explode(F.array("a.name", "b.name")).alias("node"))
    degrees = endpoints.groupBy("node").agg(F.count("*").alias("links"))
    members = stage_to_parquet(connected_components(edges).join(degrees, "node"))
    components = members.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    assignments = lookup_join(
        members, stage_to_parquet(components), ["root"]
    ).withColumnRenamed("node", "role_base")
    return nodes.join(assignments, "role_base", "left").select(
        "role_base",
        F.coalesce("component", "role_base").alias("component"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
        F.zeroifnull("links").alias("links"),
    )


def propagate_families(roles: DataFrame, role_families: DataFrame) -> DataFrame:
    """Propagate job family labels to co-occurring base roles, one hop at a time.

    A role gets the family it shares the most employees with, summed over its labelled neighbours; ties go to
    the first family in code point order. That sum equals the number of roles its employees hold in the family,
    so votes are aggregated per employee without generating role pairs. Each hop reads only the rows that were
    still unlabelled at the start of the previous hop.
    """
    labelled = role_families.select("role_base", "job_family")
    employee_roles = checkpoint(
        lookup_join(get_employee_role_pairs(roles), labelled, ["role_base"], "left")
    )
    seed_labels = employee_roles.select(
        "role_base",
        "job_family",
        F.when(F.col("job_family").isNotNull(), 0).alias("hops"),
    )
    labels_by_hop = [seed_labels]
    for hop in count(1):
        unlabelled = employee_roles.filter(F.col("job_family").isNull()).drop(
            "job_family"
        )
        votes = (
            employee_roles.filter(F.col("job_family").isNotNull())
            .groupBy("employee_id", "job_family")
            .count()
        )
        labelled = stage_to_parquet(
            unlabelled.join(votes, "employee_id")
            .groupBy("role_base", "job_family")
            .agg(F.sum("count").alias("weight"))
            .groupBy("role_base")
            .agg(
                F.min_by("job_family", F.struct(-F.col("weight"), "job_family")).alias(
                    "job_family"
                )
            )
        )
        if labelled.isEmpty():
            break
        labels_by_hop.append(labelled.withColumn("hops", F.lit(hop)))
        employee_roles = checkpoint(
            lookup_join(unlabelled, labelled, ["role_base"], "left")
        )
    return (
        union_all(labels_by_hop)
        .groupBy("role_base")
        .agg(*(F.max(name).alias(name) for name in ("job_family", "hops")))
    )
