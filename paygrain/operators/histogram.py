"""Equal-width histograms of dollar amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrain.operators.frames import with_summary

HALF_DOLLAR_CENTS = 50


def histogram(df: DataFrame, amount: Column, bins: int) -> DataFrame:
    """Count the non-null amounts in `bins` equal-width bins between the minimum and maximum.

    Returns (bin, lo, hi, employees), including empty bins, or no rows if there are no non-null amounts. The last
    bin includes its upper edge, and a zero-width range is padded by half a dollar on each side. Bins are
    assigned in integer cents, so rounding errors cannot move an amount on an edge into the lower bin.
    """
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    cents_df = df.select((amount * 100).cast("bigint").alias("cents")).filter(
        F.col("cents").isNotNull()
    )
    padding = F.when(F.min("cents") == F.max("cents"), HALF_DOLLAR_CENTS).otherwise(0)
    range_df = cents_df.agg(
        (F.min("cents") - padding).alias("start"),
        (F.max("cents") - F.min("cents") + 2 * padding).alias("width"),
    )
    bin_index = F.call_function(
        "div", (F.col("cents") - F.col("start")) * bins, F.col("width")
    )
    binned_df = with_summary(cents_df, range_df).select(
        F.least(bin_index, F.lit(bins - 1)).alias("bin"), F.lit(1).alias("n")
    )
    all_bins_df = df.sparkSession.range(bins, numPartitions=1).select(
        F.col("id").alias("bin"), F.lit(0).alias("n")
    )
    counts_df = (
        binned_df.unionByName(all_bins_df)
        .groupBy("bin")
        .agg(F.sum("n").alias("employees"))
    )

    def bin_edge(index: Column) -> Column:
        return (F.col("start") * bins + index * F.col("width")) / (100 * bins)

    return (
        with_summary(counts_df, range_df)
        .filter(F.col("width").isNotNull())
        .select(
            F.col("bin").cast("int"),
            bin_edge(F.col("bin")).alias("lo"),
            bin_edge(F.col("bin") + 1).alias("hi"),
            "employees",
        )
    )
