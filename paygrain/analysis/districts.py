"""District comparisons: headline metrics, pay gaps within a county, and staffing similarity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrain.analysis.distribution import TEACHER, published_pay_columns
from paygrain.functions.money import percent
from paygrain.functions.roles import has_multiple_roles
from paygrain.grains import (
    RELEASE_KEYS,
    get_employees,
    get_paid_employees,
    role_holders,
    explode_roles,
)
from paygrain.operators.joins import lookup_join
from paygrain.operators.numbering import number_rows
from paygrain.operators.quantiles import summarise
from paygrain.operators.runs import with_rank
from paygrain.operators.similarity import nearest_by_cosine
from paygrain.operators.skew import find_hot_groups
from paygrain.operators.staging import checkpoint


def district_comparison(listing: DataFrame, districts: DataFrame) -> DataFrame:
    """Compute the dataset card's headline metrics for each release, ranked by median pay within each year."""
    employees = get_employees(listing)
    conditions = {"multi_role": has_multiple_roles(F.col("positions"))}
    pay_stats = summarise(
        employees,
        RELEASE_KEYS,
        "gross_pay",
        counts=conditions,
        hot_groups=find_hot_groups(listing, RELEASE_KEYS),
    )
    role_counts = (
        explode_roles(employees)
        .groupBy(*RELEASE_KEYS)
        .agg(F.count_distinct("role").alias("distinct_roles"))
    )
    releases = checkpoint(
        pay_stats.join(role_counts, list(RELEASE_KEYS), "left")
        .join(districts, "district_id", "left")
        .select(
            *RELEASE_KEYS,
            "district_name",
            *published_pay_columns(),
            F.zeroifnull("distinct_roles").alias("distinct_roles"),
            percent(F.col("multi_role"), F.col("row_count")).alias("multi_pct"),
        )
    )
    return with_rank(
        releases,
        ["pay_year"],
        "median_pay",
        "median_rank",
        find_hot_groups(releases, ["pay_year"]),
    )


def _median_ranks(n: Column) -> tuple[Column, Column]:
    """Return the 1-based ranks of the two values that are averaged to get the median of `n` values."""
    return F.shiftright(n + 1, 1), F.shiftright(n, 1) + 1


def neighbour_pay_gap(
    listing: DataFrame, districts: DataFrame, role: str = TEACHER
) -> DataFrame:
    """Compare each release's median pay with the rest of its county, for employees whose only role is `role`.

    Rebuilding the peer group for every district would be quadratic, so each county is ranked once instead.
    The county rank of the k-th highest-paid peer outside a district is k plus the number of the district's
    own employees ranked ahead of that peer, i.e. those preceded by fewer than k outside peers.
    """
    candidates = get_paid_employees(
        listing.filter(F.col("position_text").contains(role))
    )
    county_lookup = districts.select("district_id", "county_id")
    with_county = lookup_join(
        candidates.filter(F.col("positions") == role),
        county_lookup,
        ["district_id"],
        "left",
    )
    # A district with a null county forms its own group and therefore has no neighbours.
    group_keys = ["alone", "pool_id", "pay_year"]
    cohort = checkpoint(
        with_county.select(
            F.col("county_id").isNull().alias("alone"),
            F.coalesce("county_id", "district_id").alias("pool_id"),
            *RELEASE_KEYS,
            "gross_pay",
        )
    )
    hot_groups = find_hot_groups(cohort, group_keys)
    county_ranked = number_rows(
        cohort,
        group_keys,
        [F.desc("gross_pay"), "district_id"],
        "pool_rank",
        hot_groups,
        "pool_size",
    )
    ranked = number_rows(
        county_ranked,
        [*group_keys, "district_id"],
        ["pool_rank"],
        "own_rank",
        hot_groups,
        "own_size",
    )

    peer_count = F.col("pool_size") - F.col("own_size")
    preceding_peers = F.col("pool_rank") - F.col("own_rank")
    is_district_median_row = F.col("own_rank").between(
        *_median_ranks(F.col("own_size"))
    )
    releases = ranked.groupBy(*group_keys, "district_id").agg(
        F.count("*").alias("teachers"),
        F.avg(F.when(is_district_median_row, F.col("gross_pay"))).alias("own_median"),
        F.max(peer_count).alias("neighbour_teachers"),
        F.array(
            *(
                F.max(k) + F.count_if(preceding_peers < k)
                for k in _median_ranks(peer_count)
            )
        ).alias("ranks"),
    )
    neighbour_median = F.when(F.col("neighbour_teachers") > 0, F.avg("gross_pay"))
    return (
        releases.withColumn("pool_rank", F.explode("ranks"))
        .join(
            county_ranked.select(*group_keys, "pool_rank", "gross_pay"),
            [*group_keys, "pool_rank"],
            "left",
        )
        .groupBy(*RELEASE_KEYS, "teachers", "own_median", "neighbour_teachers")
        .agg(neighbour_median.alias("neighbour_median"))
        .select(
            *RELEASE_KEYS,
            "teachers",
            F.col("own_median").cast("double").alias("median_pay"),
            "neighbour_teachers",
            F.col("neighbour_median").cast("double"),
            (F.col("own_median") - F.col("neighbour_median"))
            .cast("double")
            .alias("gap"),
        )
    )


def similar_neighbour_districts(
    employees: DataFrame, districts: DataFrame, k: int = 3
) -> DataFrame:
    """Find each district's `k` nearest neighbours in its county by cosine similarity of primary role headcounts."""
    role_vectors = (
        role_holders(employees)
        .groupBy(
            F.col("district_id").alias("item"), F.col("primary_role").alias("feature")
        )
        .agg(F.count("*").alias("weight"))
        .filter(F.col("feature") != "")
    )
    districts_with_county = districts.filter(F.col("county_id").isNotNull())
    county_members = districts_with_county.select(
        F.col("district_id").alias("item"), F.col("county_id").alias("group")
    )
    return nearest_by_cosine(role_vectors, county_members, k).toDF(
        "district_id", "place", "peer_id", "shared_roles", "similarity"
    )
