"""Connected components by iterative graph contraction.

Based on Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): every node merges
into the top-ranked neighbor in a pseudo-random order that is reseeded on each iteration. The graph shrinks
by a constant factor per iteration, so even a long chain converges in O(log n) iterations.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrain.operators.joins import lookup_endpoints, lookup_join
from paygrain.operators.staging import checkpoint, stage_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every node in the undirected `edges`. Nodes in the same component share a root.

    `edges` has columns `a` and `b`, both structs of (`name`, `level`). A higher-level neighbor is always
    preferred, so giving hubs a high level contracts their neighborhoods in one iteration. Use only a few levels.
    """
    root_mappings = []
    for seed in count():
        symmetric_edges = edges.select("a", "b").union(edges.select("b", "a"))
        candidates = symmetric_edges.select(
            F.col("a.name").alias("node"), F.explode(F.array("a", "b")).alias("choice")
        )
        priority = F.struct(
            "choice.level", F.xxhash64("choice.name", F.lit(seed)), "choice.name"
        )
        representatives = stage_to_parquet(
            candidates.groupBy("node").agg(F.max_by("choice", priority).alias("into"))
        )
        root_mappings.append(
            representatives.select("node", F.col("into.name").alias("root"))
        )
        edges = checkpoint(_contract_edges(edges, representatives))
        if edges.isEmpty():
            break

    roots = root_mappings.pop()
    while root_mappings:
        joined_df = lookup_join(
            root_mappings.pop(),
            stage_to_parquet(roots).toDF("root", "later_root"),
            ["root"],
            "left",
        )
        roots = joined_df.select("node", F.coalesce("later_root", "root").alias("root"))
    return roots


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    return (
        lookup_endpoints(
            edges.select("a.name", "b.name").toDF("old_a", "old_b"),
            representatives,
            old_a="a",
            old_b="b",
        )
        .filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
