"""Data skew handling: separate the few hot groups that need many tasks from those that fit in one."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_GROUP_ROWS_SETTING = "spark.paygrain.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000
MAX_LISTED_GROUPS = 100_000

Transform = Callable[[DataFrame], DataFrame]


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows in a group that one task may sort or collect."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


@dataclass(frozen=True)
class HotGroups:
    """The keys of the groups that are too large for one task.

    Operators use this as a performance hint: groups known to be small go through a single shuffle. Without a
    key list (`ALL_GROUPS_HOT`), every group is spread over many tasks. A key list remains valid for any subset of
    the rows that were counted, and for any finer grouping.
    """

    listed: pa.Table | None = None

    @property
    def is_empty(self) -> bool:
        """Whether every group is known to be small."""
        return self.listed is not None and self.listed.num_rows == 0

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into (small-group rows, hot-group rows) without a shuffle."""
        if self.listed is None:
            return rows.limit(0), rows
        if self.is_empty:
            return rows, rows.limit(0)
        hot_keys = F.broadcast(rows.sparkSession.createDataFrame(self.listed))
        join_condition = [
            rows[name].eqNullSafe(hot_keys[name]) for name in hot_keys.columns
        ]
        return rows.join(hot_keys, join_condition, "left_anti"), rows.join(
            hot_keys, join_condition, "left_semi"
        )

    def route(self, rows: DataFrame, small: Transform, hot: Transform) -> DataFrame:
        """Apply `hot` to the rows of hot groups and `small` to all others, then union the results."""
        if self.listed is None:
            return hot(rows)
        if self.is_empty:
            return small(rows)
        small_rows, hot_rows = self.split(rows)
        return small(small_rows).unionByName(hot(hot_rows))


ALL_GROUPS_HOT = HotGroups()


def find_hot_groups(
    rows: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> HotGroups:
    """Find hot groups by row count, reading only `keys`. If there are too many to broadcast, treat all as hot."""
    threshold = max_group_rows(rows.sparkSession) if max_rows is None else max_rows
    hot_keys = (
        rows.groupBy(*keys).count().filter(F.col("count") > threshold).select(*keys)
    )
    hot_keys_table = hot_keys.limit(MAX_LISTED_GROUPS + 1).toArrow()
    return (
        HotGroups(hot_keys_table)
        if hot_keys_table.num_rows <= MAX_LISTED_GROUPS
        else ALL_GROUPS_HOT
    )
