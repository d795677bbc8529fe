"""Ranks and running totals without sorting a whole group in one task.

Values are bucketed into *bands* of adjacent amounts. The first pass aggregates each band, which reduces a large group
to a few hundred rows before the shuffle, and a window over those rows computes each band's offset. The second pass
run-length encodes equal values into *runs*, so a flat stipend paid to millions is a single row, and ranks the runs
within their band. Window sizes do not grow with headcount: a $1,000 band holds at most 100,000 distinct
amounts, and the number of bands in a group is bounded by its pay range.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paygrain.operators.joins import lookup_join
from paygrain.operators.sizing import fits_broadcast, shuffle_partitions
from paygrain.operators.skew import (
    ALL_GROUPS_HOT,
    MAX_LISTED_GROUPS,
    HotGroups,
    max_group_rows,
)
from paygrain.operators.staging import stage_to_parquet

BAND_DOLLARS = 1000
# Covers three quartiles at two bands each. Testing every row against many ranges costs more than data skipping saves.
MAX_SCAN_RANGES = 6

Banding = Callable[[Column], Column]


def pay_band(value: Column) -> Column:
    """Assign the default band. Any non-decreasing function gives the same results and only affects load balance."""
    return F.floor(value.cast("double") / BAND_DOLLARS)


class Ranking:
    """Ranks `value` within each group of `rows`, nulls last. `rows` is read twice and must be deterministic.

    Bands and runs have the group's `keys`, which may be null, and these columns:

    - `copies`, the number of rows in the band or run;
    - `before` and `sum_before`, the count and sum of the preceding values;
    - for the whole group, `row_count`, the `n`, `total`, `min_value` and `max_value` of its non-null values,
      and the sum of each boolean or integer expression in `counts`.

    A band also has `band_sum`, `band_min` and `band_max`, and a run has its `value`.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        value: str,
        descending: bool = False,
        banding: Banding = pay_band,
        counts: Mapping[str, Column] | None = None,
    ):
        self._keys = list(keys)
        self._direction = F.desc_nulls_last if descending else F.asc_nulls_last
        self._counts = counts or {}
        self._rows = rows.withColumns(
            {"value": F.col(value), "_band": banding(F.col(value))}
        )

    def runs(self) -> DataFrame:
        """Return all runs for all groups."""
        return self._placed(
            self._with_bands(
                _count_duplicates(self._values()), stage_to_parquet(self._bands())
            )
        )

    def runs_in(self, band_filter: Column, few: bool = False) -> DataFrame:
        """Return the runs in bands matching `band_filter`. Rows in other bands are filtered out at the scan.

        Set `few` only if the number of matching bands cannot grow with the data, as they are collected directly
        to the driver. If a long tail of small groups yields too many matching bands to broadcast, the largest
        excluded bands are broadcast instead, and only the rows outside those are aggregated and shuffled.
        """
        bands = self._bands().withColumn("_wanted", band_filter.eqNullSafe(True))
        if few:
            return self._placed(
                _count_duplicates(
                    self._values_in(bands.filter("_wanted").drop("_wanted"))
                )
            )
        bands = stage_to_parquet(
            bands.filter(
                F.col("_wanted")
                | (F.col("copies") > max_group_rows(bands.sparkSession))
            )
        )
        selected_bands = bands.filter("_wanted").drop("_wanted")
        if fits_broadcast(selected_bands):
            return self._placed(
                _count_duplicates(
                    self._with_bands(self._values(), F.broadcast(selected_bands))
                )
            )
        largest_excluded_bands = (
            bands.filter(~F.col("_wanted"))
            .orderBy(F.desc("copies"))
            .limit(MAX_LISTED_GROUPS)
        )
        remaining_values = self._with_bands(
            self._values(), F.broadcast(largest_excluded_bands), "left_anti"
        )
        return self._placed(
            self._with_bands(_count_duplicates(remaining_values), selected_bands)
        )

    def _values(self) -> DataFrame:
        return self._rows.select(*self._keys, "_band", "value")

    def _values_in(self, bands: DataFrame) -> DataFrame:
        """Return the values in a small set of bands, joined to their band offsets.

        A join alone would scan every row. Pushing down the band bounds as a filter lets Parquet skip nearly all of
        a table that is sorted by the value. The tables a build writes are sorted by pay.
        """
        bands_table = bands.toArrow()
        values = self._values()
        value = F.col("value")
        if bands_table.num_rows <= MAX_SCAN_RANGES:
            bounds = zip(
                bands_table["band_min"].to_pylist(), bands_table["band_max"].to_pylist()
            )
            range_filters = (
                value.isNull() if low is None else value.between(low, high)
                for low, high in bounds
            )
            values = values.filter(reduce(or_, range_filters, F.lit(False)))
        return self._with_bands(
            values, F.broadcast(bands.sparkSession.createDataFrame(bands_table))
        )

    def _bands(self) -> DataFrame:
        group_window = Window.partitionBy(*self._keys).orderBy(self._direction("_band"))
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        band_stats = self._rows.groupBy(*self._keys, "_band").agg(
            F.count("*").alias("copies"),
            F.count("value").alias("n"),
            F.sum("value").alias("band_sum"),
            F.min("value").alias("band_min"),
            F.max("value").alias("band_max"),
            *sum_counts(self._counts),
        )
        return band_stats.withColumns(
            {
                "before": F.zeroifnull(F.sum("copies").over(preceding_window)),
                "sum_before": F.zeroifnull(F.sum("band_sum").over(preceding_window)),
                "row_count": F.sum("copies").over(full_window),
                "total": F.sum("band_sum").over(full_window),
                "min_value": F.min("band_min").over(full_window),
                "max_value": F.max("band_max").over(full_window),
                **{
                    name: F.sum(name).over(full_window) for name in ("n", *self._counts)
                },
            }
        )

    def _with_bands(
        self, rows: DataFrame, bands: DataFrame, how: str = "inner"
    ) -> DataFrame:
        key_aliases = {name: f"_same_{name}" for name in (*self._keys, "_band")}
        offsets = bands.drop(
            "copies", "band_sum", "band_min", "band_max"
        ).withColumnsRenamed(key_aliases)
        join_condition = [
            F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
        ]
        return rows.join(offsets, join_condition, how).drop(*key_aliases.values())

    def _placed(self, runs: DataFrame) -> DataFrame:
        band_window = Window.partitionBy(*self._keys, "_band").orderBy(
            self._direction("value")
        )
        preceding_window = band_window.rowsBetween(Window.unboundedPreceding, -1)
        return runs.withColumns(
            {
                "before": F.col("before")
                + F.zeroifnull(F.sum("copies").over(preceding_window)),
                "sum_before": F.col("sum_before")
                + F.zeroifnull(F.sum(run_total()).over(preceding_window)),
            }
        ).drop("_band")


def _count_duplicates(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def run_total() -> Column:
    """Return the sum of the values in a run."""
    return F.col("value") * F.col("copies")


def sum_counts(counts: Mapping[str, Column]) -> list[Column]:
    """Build a named sum for each boolean or integer expression, treating null as zero."""
    return [
        F.sum(F.zeroifnull(count.cast("bigint"))).alias(name)
        for name, count in counts.items()
    ]


def with_rank(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str,
    hot_groups: HotGroups = ALL_GROUPS_HOT,
) -> DataFrame:
    """Add rank column `name`: 1 plus the number of rows in the group with a higher `value`. Null values get null."""

    def rank_by_window(df: DataFrame) -> DataFrame:
        rank = F.rank().over(
            Window.partitionBy(*keys).orderBy(F.desc_nulls_last(value))
        )
        return df.withColumn(
            name, F.when(F.col(value).isNotNull(), rank.cast("bigint"))
        )

    def rank_by_runs(df: DataFrame) -> DataFrame:
        runs = Ranking(df, keys, value, descending=True).runs()
        ranks = runs.select(
            *keys, F.col("value").alias(value), (F.col("before") + 1).alias(name)
        )
        return lookup_join(df, ranks, [*keys, value], "left").select(*df.columns, name)

    return hot_groups.route(rows, small=rank_by_window, hot=rank_by_runs)


def expand_runs(runs: DataFrame, name: str = "copy") -> DataFrame:
    """Explode each run into `copies` rows, numbered from 1 in column `name`.

    Long runs are first split into chunks and repartitioned. The partition count is explicit because the runs are
    far smaller than their exploded output, and adaptive query execution would coalesce them into a few tasks.
    """
    chunk_size = max_group_rows(runs.sparkSession)
    chunk_starts = F.sequence(
        F.lit(1).cast("bigint"), F.col("copies"), F.lit(chunk_size)
    )
    chunk_end = F.least(F.col("_first") + (chunk_size - 1), F.col("copies"))
    return (
        runs.withColumn("_first", F.explode(chunk_starts))
        .repartition(shuffle_partitions(runs.sparkSession), "before", "_first")
        .select(*runs.columns, F.explode(F.sequence("_first", chunk_end)).alias(name))
    )
