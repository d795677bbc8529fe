"""Exact medians and quantiles for groups of any size.

Spark's built-in `median` and `percentile` hold every distinct value of a group in one task's memory and return
floating-point results. Here a `Ranking` finds the band that contains a quantile, and only that band is sorted.
Interpolation preserves the column type, so quantiles of decimal pay are exact decimals.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrain.operators.frames import combine_summaries
from paygrain.operators.runs import Banding, Ranking, pay_band, sum_counts
from paygrain.operators.skew import ALL_GROUPS_HOT, HotGroups

MEDIAN = {"median": 0.5}
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


@dataclass(frozen=True)
class _QuantileSql:
    """SQL expressions for the quantile at zero-based position (n - 1) * `share` of `n` sorted values."""

    name: str
    share: Decimal

    @property
    def ranks(self) -> tuple[str, str]:
        """SQL expressions for the floor and ceiling of the position."""
        numerator, denominator = self.share.as_integer_ratio()
        scaled = f"(n - 1) * {numerator}"
        return (
            f"({scaled}) div {denominator}",
            f"({scaled} + {denominator - 1}) div {denominator}",
        )

    def is_in_band(self) -> str:
        """Return a SQL predicate that checks whether a band contains either rank."""
        lower, upper = self.ranks
        return f"(before <= {upper} AND {lower} < before + copies)"

    def interpolated(self, value_template: str, n: str = "n") -> Column:
        """Return the interpolated quantile, given a SQL template for the value at `{rank}`."""
        lower, upper = (value_template.format(rank=rank) for rank in self.ranks)
        return F.expr(
            f"{lower} + ({upper} - {lower}) * (({n} - 1) * {self.share:f} % 1) AS `{self.name}`"
        )


def summarise(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float] = MEDIAN,
    *,
    counts: Mapping[str, Column] | None = None,
    hot_groups: HotGroups = ALL_GROUPS_HOT,
    few_groups: bool = False,
    banding: Banding = pay_band,
) -> DataFrame:
    """Return one row per group with `row_count`, `n`, `total`, `min_value`, `max_value` and the named quantiles.

    Only `row_count` includes nulls. Quantile q is interpolated linearly at zero-based position (n - 1) * q of the
    sorted values. `counts` maps output names to boolean or integer expressions to sum in the same pass.
    If `keys` is empty, the result always has exactly one row.

    Two performance hints never affect the result: use `hot_groups` when most groups are small, and
    `few_groups` when the number of groups is bounded, such as after a top-k.
    """
    if not all(0 <= q <= 1 for q in quantiles.values()):
        raise ValueError("quantiles lie between 0 and 1")
    quantile_specs = [
        _QuantileSql(name, Decimal(str(q))) for name, q in quantiles.items()
    ]
    counts = counts or {}

    def summarise_by_bands(df: DataFrame) -> DataFrame:
        band_filter = F.expr(
            " OR ".join(["n = 0", *(spec.is_in_band() for spec in quantile_specs)])
        )
        ranking = Ranking(df, keys, value, banding=banding, counts=counts)
        runs = ranking.runs_in(band_filter, few=few_groups or not keys)
        return runs.groupBy(*keys).agg(
            *(F.zeroifnull(F.max(name)).alias(name) for name in ("row_count", "n")),
            *(
                F.max(name).alias(name)
                for name in ("total", "min_value", "max_value", *counts)
            ),
            *(
                spec.interpolated("max(if(before <= {rank}, value, NULL))", n="max(n)")
                for spec in quantile_specs
            ),
        )

    def summarise_by_sorted_array(df: DataFrame) -> DataFrame:
        group_stats = df.groupBy(*keys).agg(
            F.count("*").alias("row_count"),
            F.count(value).alias("n"),
            F.sum(value).alias("total"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *sum_counts(counts),
            F.sort_array(F.collect_list(value)).alias("_sorted"),
        )
        quantile_columns = (
            spec.interpolated("get(_sorted, int({rank}))") for spec in quantile_specs
        )
        return group_stats.select("*", *quantile_columns).drop("_sorted")

    return hot_groups.route(
        rows, small=summarise_by_sorted_array, hot=summarise_by_bands
    )


def standard_deviations(rows: DataFrame, *columns: str) -> DataFrame:
    """Return one row with the sample standard deviation of each column, keeping the column names."""
    return rows.agg(*(F.stddev_samp(column).alias(column) for column in columns))


def describe(
    rows: DataFrame, value: str, stddevs: DataFrame | None = None
) -> DataFrame:
    """Return one row with the `summarise` statistics, quartiles, `mean` and sample standard deviation `std`.

    Pass the precomputed `standard_deviations` of these rows as `stddevs` to avoid an extra scan.
    """
    summary = summarise(rows.filter(F.col(value).isNotNull()), [], value, QUARTILES)
    with_mean = summary.withColumn(
        "mean", F.try_divide(F.col("total").cast("double"), "n")
    )
    stddevs = standard_deviations(rows, value) if stddevs is None else stddevs
    return combine_summaries(with_mean, stddevs.select(F.col(value).alias("std")))
