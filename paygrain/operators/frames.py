"""Helpers for reshaping and combining DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def with_materialized_columns(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream expressions reuse them without recomputation.

    Catalyst inlines a projected expression into each filter and lambda that references it. It does not inline
    through generators, so the columns are added with a single-row generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return input_df.select("*", F.inline(F.array(values)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row. Their stages run concurrently."""
    union_df = union_all(summaries)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def with_summary(df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row using a scalar subquery."""
    return df.withColumn("_summary", summary_df.select(F.struct("*")).scalar()).select(
        *df.columns, "_summary.*"
    )


def top_k(df: DataFrame, k: int, *order_by: Column, place: str = "place") -> DataFrame:
    """Return the top `k` rows, numbered from 1. Each task keeps only `k` rows, and the window processes only `k`."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias(place), "*")
    )


def explode_pairs(
    df: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Explode a short array into one row per pair of elements, preserving element order and the other columns."""
    other_cols = [name for name in df.columns if name != array_col]
    remaining_elements = F.slice(array_col, F.col("_index") + 2, F.size(array_col))
    return df.select("*", F.posexplode(array_col).alias("_index", first_col)).select(
        *other_cols, first_col, F.explode(remaining_elements).alias(second_col)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows of settings or metrics without starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))
    )
