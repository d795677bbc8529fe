"""Predict pay from an employee's roles, contract length and district.

Pay is modelled as a product of factors. Each factor is the median residual of the preceding factors, which
makes it robust to tenfold data entry errors, and is shrunk toward no effect when its sample is small. Feature
values unseen in training have no effect. The factor tables grow with the data and are never collected to the
driver.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrain.functions import roles as role_text
from paygrain.grains import published_primary_role
from paygrain.learning.wording import weighted_words
from paygrain.operators.joins import lookup_join
from paygrain.operators.staging import stage_to_parquet

# Each factor's features in fitting order, with the sample size at which the factor is shrunk by half.
# A role's two most informative words give an estimate for its rare variants, which the full role then refines.
FACTORS = (
    (("suffixed",), 1.0),
    (("first_word",), 0.3),
    (("first_word", "second_word"), 1.0),
    (("primary_role",), 3.0),
    (("contract_days",), 10.0),
    (("district_id",), 10.0),
)
MEDIAN_ACCURACY = 200
DOLLAR_SCALE = 100


def pay_features(employees: DataFrame, roles: DataFrame) -> DataFrame:
    """Return one row per employee with their pay and the model's features. Features are never null."""
    primary_roles = (
        roles.filter(F.col("role_seq") == 1)
        .groupBy("employee_id")
        .agg(
            published_primary_role(),
            F.bool_or(F.col("role_suffix").isNotNull()).alias("suffixed"),
        )
    )
    first_position = role_text.first_role(F.col("positions"))
    primary_role = F.upper(
        F.coalesce("primary_role", role_text.role_base(first_position), F.lit(""))
    )
    features_df = employees.join(primary_roles, "employee_id", "left").select(
        "employee_id",
        "gross_pay",
        "district_id",
        F.zeroifnull("contract_days").alias("contract_days"),
        F.coalesce("suffixed", role_text.role_suffix(first_position).isNotNull()).alias(
            "suffixed"
        ),
        primary_role.alias("primary_role"),
    )
    features_df = stage_to_parquet(features_df)
    role_counts = features_df.groupBy(F.col("primary_role").alias("role_base")).agg(
        F.count("*").alias("holders")
    )
    words = F.col("words.word")
    top_words = weighted_words(role_counts).select(
        "role_base", words[0], F.coalesce(F.get(words, 1), F.lit(""))
    )
    return lookup_join(
        features_df,
        top_words.toDF("primary_role", "first_word", "second_word"),
        ["primary_role"],
    )


def _scaled_pay() -> Column:
    """Return asinh-scaled pay, which is log-like for realistic wages but also defined for zero and negative pay."""
    return F.asinh(F.col("gross_pay").cast("double") / DOLLAR_SCALE)


@dataclass(frozen=True)
class PayModel:
    """The median scaled pay (None if the training set is empty) and one (features, factor) table per step."""

    baseline: float | None
    factors: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(cls, train_df: DataFrame) -> "PayModel":
        """Fit on `pay_features` rows with non-null pay, in one pass per factor."""
        model = cls(
            train_df.agg(
                F.percentile_approx(_scaled_pay(), 0.5, MEDIAN_ACCURACY)
            ).first()[0]
        )
        for features, shrinkage in FACTORS:
            median_residual = F.percentile_approx(
                _scaled_pay() - F.col("level"), 0.5, MEDIAN_ACCURACY
            )
            weight = F.count("*") / (F.count("*") + shrinkage)
            factor = (
                model._with_level(train_df)
                .groupBy(*features)
                .agg((median_residual * weight).alias("factor"))
            )
            model = cls(model.baseline, (*model.factors, stage_to_parquet(factor)))
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_pay` in dollars to rows of `pay_features`."""
        return (
            self._with_level(df)
            .withColumn("predicted_pay", F.sinh("level") * DOLLAR_SCALE)
            .drop("level")
        )

    def _with_level(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("level", F.lit(self.baseline).cast("double"))
        for factor in self.factors:
            df = lookup_join(df, factor, factor.columns[:-1], "left")
            df = df.withColumn("level", F.col("level") + F.zeroifnull("factor")).drop(
                "factor"
            )
        return df


def score_held_out(
    employees: DataFrame, roles: DataFrame, holdout_modulus: int = 5
) -> DataFrame:
    """Predict pay for employees with null pay or an id divisible by `holdout_modulus`, training on the rest."""
    features_df = pay_features(employees, roles)
    is_holdout = F.col("gross_pay").isNull() | (
        F.col("employee_id") % holdout_modulus == 0
    )
    model = PayModel.fit(features_df.filter(~is_holdout))
    return model.predict(features_df.filter(is_holdout)).select(
        "employee_id", "gross_pay", "predicted_pay"
    )
