"""Size-balanced sharding using a consistent-hash ring with virtual nodes and bounded loads.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing with bounded loads" (SODA 2018): a key is assigned to
the next virtual node clockwise whose shard is not full. Probing is inherently sequential, so it operates on *arcs*,
a fixed number of equal hash ranges whose keys are assigned together. Spark aggregates the load per arc, the driver
assigns arcs to shards from those totals alone, and Spark joins the assignments back to the rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrain.llm import arrays
from paygrain.llm.documents import select_id_and_text, text_or_empty
from paygrain.operators.frames import with_summary
from paygrain.operators.numbering import number_rows
from paygrain.operators.staging import drop_staged_tables, stage_to_parquet

MAX_ARC_BITS = 22


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    row_overhead: int = 16,
    slack: float = 0.001,
    virtual_nodes: int = 256,
    arc_bits: int = 16,
) -> DataFrame:
    """Return (doc_id, size, text_crc32, shard, slot) for every row; `slot` is the 0-based index within the shard.

    A row's size is its UTF-8 byte length plus `row_overhead`. No shard exceeds the mean size by more than the fraction
    `slack`, or by more than one arc if an arc is too large for any shard; set `arc_bits` for a few hundred arcs per
    shard. The shard key is the text, so duplicates share a shard. Only keys that would overflow one are salted by id.

    Null text is treated as empty. Duplicate rows and rows with a null id each get a slot. Empty input returns no rows.
    """
    if shards < 1 or row_overhead < 1 or not 1 <= arc_bits <= MAX_ARC_BITS:
        raise ValueError(
            f"shards and row_overhead must be positive, and arc_bits between 1 and {MAX_ARC_BITS}"
        )
    text = text_or_empty()
    doc_sizes = stage_to_parquet(
        select_id_and_text(docs).select(
            "doc_id",
            (F.octet_length(text).cast("bigint") + row_overhead).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        )
    )
    doc_arcs = _salt_hot_keys(doc_sizes, shards).withColumn(
        "arc", F.shiftrightunsigned("key", 64 - arc_bits)
    )
    arcs, loads = arrays.columns_to_numpy(
        doc_arcs.groupBy("arc").agg(F.sum("size").alias("load")).toArrow(),
        "arc",
        "load",
    )
    shard_ids = assign_loads_on_ring(
        arcs.astype(np.uint64) << (64 - arc_bits), loads, shards, virtual_nodes, slack
    )
    arc_to_shard = docs.sparkSession.createDataFrame(
        pa.table({"arc": arcs, "shard": shard_ids})
    )

    numbered = number_rows(
        doc_arcs.join(F.broadcast(arc_to_shard), "arc"),
        ["shard"],
        ["key", "doc_id"],
        "number",
    )
    drop_staged_tables(doc_sizes)
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("number") - 1).alias("slot")
    )


def _salt_hot_keys(doc_sizes: DataFrame, shards: int) -> DataFrame:
    """Salt keys with `doc_id` if their load exceeds the mean shard size. Fewer than `shards` keys can qualify."""
    loads = with_summary(
        doc_sizes.groupBy("key").agg(F.sum("size").alias("load")),
        doc_sizes.agg(F.sum("size").alias("total")),
    )
    hot_keys = [
        row.key
        for row in loads.filter(F.col("load") > F.col("total") / shards).collect()
    ]
    key = F.col("key")
    return doc_sizes.withColumn(
        "key", F.when(key.isin(hot_keys), F.xxhash64(key, "doc_id")).otherwise(key)
    )


def assign_loads_on_ring(
    positions: np.ndarray,
    loads: np.ndarray,
    shards: int,
    virtual_nodes: int,
    slack: float,
) -> np.ndarray:
    """Assign each load to the first shard with capacity, clockwise from its position on a ring of 2**64 points.

    Large loads are placed first, so that small ones overflow. A load that fits nowhere goes to the least-loaded shard.
    """
    node_positions = arrays.mix64(np.arange(shards * virtual_nodes))
    node_order = np.argsort(node_positions)
    ring = (node_order // virtual_nodes).tolist()
    first_nodes = np.searchsorted(node_positions[node_order], positions)

    free_capacity = [(1 + slack) * int(loads.sum()) / shards] * shards
    shard_ids = np.zeros(len(loads), np.int32)
    for index in np.lexsort((positions, -np.floor(np.log2(loads)))):
        load, first_node = int(loads[index]), int(first_nodes[index])
        candidates = (
            ring[node % len(ring)] for node in range(first_node, first_node + len(ring))
        )
        target_shard = next(
            (shard for shard in candidates if free_capacity[shard] >= load), None
        )
        shard_ids[index] = (
            free_capacity.index(max(free_capacity))
            if target_shard is None
            else target_shard
        )
        free_capacity[shard_ids[index]] -= load
    return shard_ids
