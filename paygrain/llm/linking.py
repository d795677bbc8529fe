"""Connected components of an edge list with integer node ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrain.llm import arrays
from paygrain.operators.components import connected_components
from paygrain.operators.skew import max_group_rows
from paygrain.operators.staging import stage_to_parquet


def roots_of(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node in the staged edge list `links` (a, b), with one root per component.

    If the edges fit in a single group, union-find merges them there, avoiding the many stages of iterative contraction.
    """
    if links.count() <= max_group_rows(links.sparkSession):
        single_group = links.withColumn("group", F.lit(0)).groupBy("group")
        return stage_to_parquet(
            single_group.applyInArrow(_union_find, "node bigint, root bigint")
        )
    endpoints = (
        F.struct(F.col(column).alias("name"), F.lit(0).alias("level")).alias(column)
        for column in ("a", "b")
    )
    return stage_to_parquet(connected_components(links.select(*endpoints)))


def _union_find(links: pa.Table) -> pa.Table:
    """Merge each edge's larger root into the smaller and compress paths, until no edge connects two trees."""
    nodes, endpoints = np.unique(
        np.concatenate(arrays.columns_to_numpy(links, "a", "b")), return_inverse=True
    )
    parents = np.arange(len(nodes))
    roots = endpoints.reshape(2, -1)
    while (roots := roots[:, roots[0] != roots[1]]).size:
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots = parents[roots]
    return pa.table({"node": nodes, "root": nodes[parents]})
