"""Separate supplemental from full-time staff by pay alone, since hours worked are not published."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paygrain.analysis.distribution import FULL_TIME_PAY, PAY_CAP, clipped_pay
from paygrain.operators.frames import create_small_dataframe
from paygrain.operators.runs import Ranking, pay_band, run_total

BINS_PER_LOG_UNIT = 1000
MIN_LOG_STD = 0.05

_MIXTURE_SCHEMA = "population string, weight double, log_mean double, log_std double, fitted_employees bigint"


def find_pay_threshold(
    paid_employees: DataFrame,
    initial_threshold: int = FULL_TIME_PAY,
    cap: int = PAY_CAP,
) -> DataFrame:
    """Return each year's fixed point of moving a pay threshold to the midpoint of the two group means.

    No iteration is needed. Both means increase with the threshold, so it moves monotonically and never
    skips a fixed point. Cumulative sums evaluate every split at once: the result is the first split above
    `initial_threshold` that does not raise the threshold, or else the first below that does not lower it.
    Band totals prune all but a few bands, and only those are evaluated value by value.
    """
    cents = paid_employees.select(
        "pay_year", (clipped_pay(cap) * 100).cast("decimal(12,0)").alias("cents")
    )
    ranking = Ranking(
        cents,
        ["pay_year"],
        "cents",
        banding=lambda value: pay_band(value.cast("double") / 100),
    )
    value = F.col("value")
    is_high = F.col("value") >= initial_threshold * 100

    def split_at(n: Column, amount: Column) -> Column:
        """Return the low group's (n, sum) for a split `n` employees and `amount` cents into a band or run."""
        low_sum = (F.col("sum_before") + amount).cast("decimal(38,0)")
        return F.struct((F.col("before") + n).alias("n"), low_sum.alias("sum"))

    def midpoint_exceeds(low: Column, limit: Column) -> Column:
        """Test in integer arithmetic whether the midpoint exceeds `limit`. False if either group is empty."""
        high_n = F.col("n") - low["n"]
        high_sum = F.col("total") - low["sum"]
        return (high_sum - limit * high_n) * low["n"] > (
            limit * low["n"] - low["sum"]
        ) * high_n

    below = split_at(F.lit(0), F.lit(0))
    above = split_at(F.col("copies"), run_total())
    above_band = split_at(F.col("copies"), F.col("band_sum"))
    band_window = Window.partitionBy("pay_year").orderBy("before")
    prev_band_max = F.lag("band_max").over(band_window)
    next_band_min = F.lead("band_min").over(band_window)
    is_candidate_band = midpoint_exceeds(above_band, prev_band_max) & ~midpoint_exceeds(
        below, next_band_min
    )
    is_initial_band = F.lit(initial_threshold * 100).between(
        prev_band_max, next_band_min
    )
    runs = ranking.runs_in(
        prev_band_max.isNull()
        | next_band_min.isNull()
        | is_initial_band
        | is_candidate_band
    )
    yearly_splits = runs.groupBy("pay_year", "n", "total").agg(
        F.coalesce(F.min(F.when(is_high, below)), F.max(above)).alias("first"),
        F.min(F.when(is_high & ~midpoint_exceeds(below, value), below)).alias("upward"),
        F.max(F.when(~is_high & midpoint_exceeds(above, value), above)).alias(
            "downward"
        ),
    )
    is_single_group = (F.col("first.n") == 0) | (F.col("first.n") == F.col("n"))
    converged_split = F.when(
        F.col("upward.n") > F.col("first.n"), F.col("upward")
    ).otherwise(F.col("downward"))
    low = F.when(is_single_group, F.col("first")).otherwise(converged_split)
    low_mean = F.try_divide(low["sum"].cast("double"), 100 * low["n"])
    high_mean = F.try_divide(
        (F.col("total") - low["sum"]).cast("double"), 100 * (F.col("n") - low["n"])
    )
    return yearly_splits.select(
        "pay_year",
        F.coalesce((low_mean + high_mean) / 2, F.lit(float(initial_threshold))).alias(
            "threshold"
        ),
        low["n"].alias("low_employees"),
        (F.col("n") - low["n"]).alias("high_employees"),
        low_mean.alias("low_mean"),
        high_mean.alias("high_mean"),
    )


@dataclass(frozen=True)
class GaussianMixture:
    """Gaussian mixture parameters for log pay, with one array element per component."""

    weight: np.ndarray
    mean: np.ndarray
    std: np.ndarray


def fit_mixture_model(
    employees: DataFrame, initial_threshold: int = FULL_TIME_PAY
) -> DataFrame:
    """Fit a two-component Gaussian mixture to the log of positive pay, initially split at `initial_threshold`.

    One pass aggregates log pay into narrow bins with a count, mean and variance, at most 28,000 bins for
    the range of decimal(12,2). Expectation-maximisation then runs on the bins instead of rescanning the data
    hundreds of times. A bin is fifty times narrower than the minimum standard deviation, so the binning
    error is negligible. The result is empty if all employees start in the same component.
    """
    log_pay = F.log("gross_pay")
    bins = (
        employees.filter(F.col("gross_pay") > 0)
        .groupBy(
            F.floor(log_pay * BINS_PER_LOG_UNIT).alias("cell"),
            (F.col("gross_pay") >= initial_threshold).alias("high"),
        )
        .agg(
            F.count("*").alias("people"),
            F.avg(log_pay).alias("mean"),
            F.var_pop(log_pay).alias("variance"),
        )
        .toArrow()
        .sort_by([("cell", "ascending"), ("high", "ascending")])
    )
    is_high, counts, mean, variance = (
        bins[name].to_numpy() for name in ("high", "people", "mean", "variance")
    )
    rows = []
    if is_high.any() and not is_high.all():
        model = _run_expectation_maximisation(
            counts, mean, variance, np.stack([~is_high, is_high]).astype(float)
        )
        for population, i in zip(("supplemental", "full_time"), np.argsort(model.mean)):
            parameters = {
                "weight": model.weight[i],
                "log_mean": model.mean[i],
                "log_std": model.std[i],
            }
            rows.append(
                {
                    "population": population,
                    **parameters,
                    "fitted_employees": counts.sum(),
                }
            )
    return create_small_dataframe(employees.sparkSession, rows, _MIXTURE_SCHEMA)


def _run_expectation_maximisation(
    counts: np.ndarray,
    bin_mean: np.ndarray,
    bin_variance: np.ndarray,
    posteriors: np.ndarray,
    tolerance: float = 1e-11,
) -> GaussianMixture:
    """Alternate M and E steps until the non-decreasing mean log-likelihood improves by less than `tolerance`."""
    log_likelihood = -np.inf
    while True:
        weighted_counts = posteriors * counts
        component_sizes = weighted_counts.sum(axis=1)
        mean = weighted_counts @ bin_mean / component_sizes
        squared_deviations = (bin_mean - mean[:, None]) ** 2 + bin_variance
        std = np.maximum(
            np.sqrt(
                (weighted_counts * squared_deviations).sum(axis=1) / component_sizes
            ),
            MIN_LOG_STD,
        )
        model = GaussianMixture(component_sizes / component_sizes.sum(), mean, std)

        log_joint = np.log(model.weight / std)[:, None] - squared_deviations / (
            2 * std[:, None] ** 2
        )
        log_marginal = np.logaddexp.reduce(log_joint)
        posteriors = np.exp(log_joint - log_marginal)
        previous = log_likelihood
        log_likelihood = np.average(log_marginal, weights=counts)
        if not log_likelihood - previous >= tolerance:
            return model
