"""Job families for base roles, by classification from analyst labels or by unsupervised clustering.

A role's features are its title words, its pay distribution and its co-occurring roles. The last two also
provide signal for opaque local codes whose text is uninformative. Each feature group is hashed or binned to a
fixed size, so the models do not grow with the number of roles.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    Normalizer,
    StringIndexer,
    VectorAssembler,
    VectorSizeHint,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrain.learning.clustering import cluster
from paygrain.learning.role_graph import get_employee_role_pairs
from paygrain.learning.wording import weighted_words
from paygrain.operators.frames import top_k, union_all
from paygrain.operators.joins import lookup_join
from paygrain.operators.staging import checkpoint, stage_to_parquet

WORD_HASH_BUCKETS = 4096
CLUSTERING_WORD_HASH_BUCKETS = 512
WEIGHT_STEPS = 20
COOCCURRENCE_HASH_BUCKETS = 256
# Pay bands start at $500 and widen by a factor of 1.41, up to $360,000.
NUM_PAY_BANDS = 20
LOWEST_BAND_DOLLARS = 500


def role_profiles(employees: DataFrame, roles: DataFrame) -> DataFrame:
    """Count each base role's `holders` overall, by pay band (`pay`) and by co-occurrence bucket (`company`).

    Roles are hashed to buckets by their highest-weight word. Each employee's buckets are deduplicated before the
    self-join, so an employee with many roles adds at most `COOCCURRENCE_HASH_BUCKETS` rows per role, not one per pair.
    """
    employee_roles = stage_to_parquet(get_employee_role_pairs(roles))
    role_words = weighted_words(
        employee_roles.groupBy("role_base").agg(F.count("*").alias("holders"))
    )
    bucket = F.pmod(
        F.xxhash64(F.col("words")[0]["word"]), F.lit(COOCCURRENCE_HASH_BUCKETS)
    ).alias("slot")
    employee_buckets = (
        lookup_join(
            employee_roles, role_words.select("role_base", bucket), ["role_base"]
        )
        .drop("role_base")
        .distinct()
    )
    cooccurrences = lookup_join(
        employee_roles, employee_buckets, ["employee_id"]
    ).withColumn("part", F.lit("company"))

    pay_band = F.floor(
        2
        * F.log2(
            F.greatest(
                F.col("gross_pay").cast("double") / LOWEST_BAND_DOLLARS, F.lit(1)
            )
        )
    )
    paid_employees = employees.filter(F.col("gross_pay").isNotNull())
    employee_pay_bands = paid_employees.select(
        "employee_id", F.least(pay_band, F.lit(NUM_PAY_BANDS - 1)).alias("slot")
    )
    role_pay_bands = lookup_join(
        employee_roles, employee_pay_bands, ["employee_id"]
    ).withColumn("part", F.lit("pay"))

    def collect_histogram(feature: str) -> Column:
        return F.map_from_entries(
            F.collect_list(F.when(F.col("part") == feature, F.struct("slot", "count")))
        ).alias(feature)

    counts_by_role = (
        union_all([cooccurrences, role_pay_bands])
        .groupBy("role_base", "part", "slot")
        .count()
        .groupBy("role_base")
    )
    # Every employee in a role is counted in that role's own bucket, so the maximum count is the role's headcount.
    return stage_to_parquet(
        counts_by_role.agg(
            F.max("count").alias("holders"),
            collect_histogram("pay"),
            collect_histogram("company"),
        )
    )


def _vectorise_profiles(
    profiles: DataFrame, num_word_buckets: int, pay_weight: float, company_weight: float
) -> DataFrame:
    """Add the unit vector `wording` and the array `context`: pay and co-occurrence features scaled to the given norms."""

    def normalise_histogram(
        histogram_col: str, num_buckets: int, norm: float
    ) -> Column:
        total_count = F.aggregate(
            F.map_values(histogram_col), F.lit(0.0), lambda acc, count: acc + count
        )
        dense_counts = F.transform(
            F.sequence(F.lit(0), F.lit(num_buckets - 1)),
            lambda bucket: F.col(histogram_col)[bucket],
        )
        scaled = F.zip_with(
            dense_counts,
            F.array_repeat(total_count, num_buckets),
            lambda n, total: F.sqrt(n / total) * norm,
        )
        return F.transform(scaled, F.zeroifnull)

    def repeat_by_weight(entry: Column) -> Column:
        return F.array_repeat(
            entry["word"], F.ceil(entry["weight"] * WEIGHT_STEPS).cast("int")
        )

    role_words = weighted_words(
        profiles.select("role_base", F.zeroifnull("holders").alias("holders"))
    )
    context = F.concat(
        normalise_histogram("pay", NUM_PAY_BANDS, pay_weight),
        normalise_histogram("company", COOCCURRENCE_HASH_BUCKETS, company_weight),
    )
    features = profiles.join(role_words, "role_base").withColumns(
        {"words": F.flatten(F.transform("words", repeat_by_weight)), "context": context}
    )
    hashed = HashingTF(
        inputCol="words", outputCol="word_counts", numFeatures=num_word_buckets
    ).transform(features)
    normalised = Normalizer(inputCol="word_counts", outputCol="wording").transform(
        hashed
    )
    return normalised.drop("words", "word_counts", "pay", "company")


def _assemble_features(vectorised_profiles: DataFrame) -> DataFrame:
    size_hint = VectorSizeHint(
        inputCol="context",
        size=NUM_PAY_BANDS + COOCCURRENCE_HASH_BUCKETS,
        handleInvalid="optimistic",
    )
    with_size_hint = size_hint.transform(
        vectorised_profiles.withColumn("context", array_to_vector("context"))
    )
    assembled = VectorAssembler(
        inputCols=["wording", "context"], outputCol="features"
    ).transform(with_size_hint)
    return assembled.drop("wording", "context")


def classify_roles(profiles: DataFrame, labels: DataFrame) -> DataFrame:
    """Train naive Bayes on (role_base, job_family) `labels` and return (role_base, predicted_family) per profile.

    Labelled roles with no employees still contribute their words to training. Without labels, all predictions are null.
    """
    if labels.isEmpty():
        return profiles.select(
            "role_base", F.lit(None).cast("string").alias("predicted_family")
        )
    labelled = profiles.join(labels, "role_base", "full")
    features = checkpoint(
        _assemble_features(
            _vectorise_profiles(
                labelled, WORD_HASH_BUCKETS, pay_weight=0.5, company_weight=0.5
            )
        )
    )
    label_indexer = StringIndexer(inputCol="job_family", outputCol="label").fit(labels)
    model = NaiveBayes(smoothing=0.01).fit(
        label_indexer.transform(features.filter(F.col("job_family").isNotNull()))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_family", labels=label_indexer.labels
    )
    roles_to_score = features.filter(F.col("holders").isNotNull())
    return label_decoder.transform(model.transform(roles_to_score)).select(
        "role_base", "predicted_family"
    )


def classify_with_holdout(
    profiles: DataFrame, role_families: DataFrame, holdout_modulus: int = 5
) -> DataFrame:
    """Return predicted and known families, holding out roles whose title length is a multiple of `holdout_modulus`."""
    is_held_out = F.length("role_base") % holdout_modulus == 0
    predictions = classify_roles(profiles, role_families.filter(~is_held_out))
    return predictions.join(role_families, "role_base", "left").select(
        "role_base",
        F.col("job_family").alias("known_family"),
        (F.col("job_family").isNotNull() & is_held_out).alias("held_out"),
        "predicted_family",
    )


def cluster_roles(profiles: DataFrame, num_families: int = 12) -> DataFrame:
    """Cluster roles by cosine similarity, returning (role_base, holders, family_id, family_name, family_roles).

    Roles are weighted by the square root of their headcount, so neither the long tail of rare codes nor a few very
    common titles dominate. Co-occurrence is weighted above pay because every family has both full-time and
    part-time jobs. Families are named after their most common role and numbered by descending headcount.
    """
    features = _vectorise_profiles(
        profiles, CLUSTERING_WORD_HASH_BUCKETS, pay_weight=2, company_weight=3
    ).select(
        "role_base",
        "holders",
        F.floor(F.sqrt("holders")).alias("weight"),
        F.concat(vector_to_array("wording"), "context").alias("vector"),
    )
    assignments = stage_to_parquet(cluster(features, num_families, "role_base"))
    clusters = assignments.groupBy("cluster").agg(
        F.min_by("role_base", F.struct(-F.col("holders"), "role_base")).alias(
            "family_name"
        ),
        F.count("*").alias("family_roles"),
        F.sum("holders").alias("family_holders"),
    )
    ranked_families = top_k(
        clusters,
        num_families,
        F.desc("family_holders"),
        F.asc("family_name"),
        place="family_id",
    )
    return assignments.join(F.broadcast(ranked_families), "cluster").select(
        "role_base", "holders", "family_id", "family_name", "family_roles"
    )
