"""Pack pieces into as few sequences as possible using an island-model grouping genetic algorithm.

Based on Falkenauer, "A hybrid grouping genetic algorithm for bin packing" (Journal of Heuristics, 1996): each gene is
a bin. A child inherits some well-filled bins intact from one parent, drops the other parent's bins that contain the
same pieces, and reinserts the unassigned pieces using best fit.

Pieces are sorted by length and assigned round-robin to *pools* of bounded size, so every pool has the corpus's length
distribution. Each pool evolves on several *islands*, which are separate groups in a Spark stage. Between epochs, a
shuffle migrates each island's best packing to the next island. All randomness is seeded by pool, island and epoch, so
task retries are deterministic.
"""

import math
from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrain.llm import arrays
from paygrain.llm.token_pieces import token_pieces
from paygrain.operators.numbering import number_rows
from paygrain.operators.sizing import shuffle_partitions
from paygrain.operators.staging import drop_staged_tables, stage_to_parquet
from paygrain.operators.workers import ship_library

_ISLAND_SCHEMA = (
    "pool bigint, island bigint, lengths binary, packings binary, bins bigint"
)
MUTATED_BINS = 6
MAX_INJECTED_BINS = 24


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search parameters. An island stops early once it finds a provably optimal packing."""

    pool_size: int = 4096
    islands: int = 3
    population: int = 6
    epochs: int = 3
    children_per_epoch: int = 40
    seed: int = 0


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Tokenise and pack documents, returning (doc_id, piece, start, length, ids_crc32, sequence_id, offset) per piece.

    Only documents longer than `capacity` are split. A null or empty text becomes the single token `end_id`. Duplicate
    rows and rows with a null id are packed like any other. Empty input returns no rows.
    """
    pieces_df = stage_to_parquet(
        token_pieces(docs_df, tokenizer_path, capacity, end_id)
    )
    packed_df = pack_pieces(pieces_df, capacity, config)
    drop_staged_tables(pieces_df)
    return packed_df


def pack_pieces(
    pieces_df: DataFrame, capacity: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add `sequence_id` and `offset` to the output of `token_pieces`. Each `length` must be from 1 to `capacity`."""
    ship_library(pieces_df.sparkSession)
    num_pools = max(1, math.ceil(pieces_df.count() / config.pool_size))
    ranked_df = number_rows(
        pieces_df, [], [F.desc("length"), *pieces_df.columns], "rank"
    )
    pooled_df = ranked_df.withColumn("pool", F.col("rank") % num_pools)

    islands = (
        pooled_df.select("pool", "length")
        .groupBy("pool")
        .applyInArrow(lambda pool: _init_islands(config, pool), _ISLAND_SCHEMA)
    )
    for epoch in range(config.epochs):
        islands = _evolve_islands(islands, config, capacity, epoch)

    null_bigint = F.lit(None).cast("bigint")
    schema = (
        ranked_df.drop("rank")
        .withColumns({"sequence_id": null_bigint, "offset": null_bigint})
        .schema
    )
    return (
        pooled_df.groupBy("pool")
        .cogroup(islands.groupBy("pool"))
        .applyInArrow(_apply_best_packing, schema)
    )


def _init_islands(config: SearchConfig, pool: pa.Table) -> pa.Table:
    """Create a pool's islands with empty populations. Pieces are identified by index in descending length order."""
    lengths = np.sort(pool["length"].to_numpy())[::-1].astype(np.int32).tobytes()
    initial_state = {
        "pool": pool["pool"][0].as_py(),
        "lengths": lengths,
        "packings": b"",
        "bins": len(pool),
    }
    return pa.Table.from_pylist(
        [initial_state | {"island": island_id} for island_id in range(config.islands)]
    )


def _evolve_islands(
    islands: DataFrame, config: SearchConfig, capacity: int, epoch: int
) -> DataFrame:
    # Islands are small in bytes but compute-intensive, so their partitions must not be coalesced.
    grouped = islands.repartition(
        shuffle_partitions(islands.sparkSession), "pool", "island"
    ).groupBy("pool", "island")
    return grouped.applyInArrow(
        lambda island_rows: _run_epoch(config, capacity, epoch, island_rows),
        _ISLAND_SCHEMA,
    )


def _run_epoch(
    config: SearchConfig, capacity: int, epoch: int, island_rows: pa.Table
) -> pa.Table:
    """Evolve an island's population, including any incoming migrant, for one epoch.

    Return two rows: the island's updated state, and its best packing as a migrant for the next island.
    """
    state = island_rows.slice(0, 1).to_pylist()[0]
    lengths = np.frombuffer(state["lengths"], np.int32)
    packing_bytes = b"".join(sorted(island_rows["packings"].to_pylist()))
    island = Island(
        lengths,
        capacity,
        np.random.default_rng([config.seed, state["pool"], state["island"], epoch]),
    )
    packings = list(
        np.frombuffer(packing_bytes, np.int32).reshape(-1, len(lengths))
    ) or island.founders(config.population)
    packings = island.evolve(packings, config.population, config.children_per_epoch)

    new_state = state | {
        "packings": np.concatenate(packings).tobytes(),
        "bins": int(packings[0].max()) + 1,
    }
    migrant = new_state | {
        "packings": packings[0].tobytes(),
        "island": (state["island"] + 1) % config.islands,
    }
    return pa.Table.from_pylist([new_state, migrant])


def _apply_best_packing(pool: pa.Table, islands: pa.Table) -> pa.Table:
    """Assign a pool's pieces to sequences using its best packing. A sequence's id is the rank of its first piece."""
    pool = pool.sort_by("rank")
    _, packing_bytes = min(
        zip(islands["bins"].to_pylist(), islands["packings"].to_pylist())
    )
    packing = np.frombuffer(packing_bytes, np.int32, len(pool))
    bin_order = np.argsort(packing, kind="stable")
    pool = pool.take(bin_order)
    bin_offsets = arrays.run_offsets(arrays.run_start_mask(packing[bin_order]))
    ranks, lengths = arrays.columns_to_numpy(pool, "rank", "length")
    bin_starts = np.repeat(bin_offsets[:-1], np.diff(bin_offsets))
    token_offsets = arrays.lengths_to_offsets(lengths)[:-1]
    assigned = pool.append_column("sequence_id", [ranks[bin_starts]]).append_column(
        "offset", [token_offsets - token_offsets[bin_starts]]
    )
    return assigned.drop_columns(["rank", "pool"])


class Island:
    """Genetic operators for pieces with `lengths` in descending order. A packing maps each piece to a 0-based bin."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths
        self.capacity = capacity
        self.random = rng
        self.fewest_bins = max(
            math.ceil(int(lengths.sum()) / capacity),
            int((lengths > capacity / 2).sum()),
        )

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population with best-fit decreasing, then best fit in increasingly random orders."""
        empty_packing = np.full(len(self.lengths), -1)
        noisy_lengths = (
            self.lengths * self.random.lognormal(0, i / count, len(self.lengths))
            for i in range(count)
        )
        return [
            self._best_fit(empty_packing, np.argsort(-lengths, kind="stable"))
            for lengths in noisy_lengths
        ]

    def evolve(
        self, packings: list[np.ndarray], population: int, children: int
    ) -> list[np.ndarray]:
        """Return the fittest packings, best first, after producing `children` offspring or reaching the lower bound."""
        packings_by_cost = {self._cost(packing): packing for packing in packings}
        for _ in range(children):
            packings_by_cost = dict(sorted(packings_by_cost.items())[:population])
            if min(packings_by_cost)[0] == self.fewest_bins:
                break
            parent_indices = self.random.integers(
                len(packings_by_cost), size=(2, 2)
            ).min(axis=1)
            recipient, donor = (
                list(packings_by_cost.values())[i] for i in parent_indices
            )
            child = self.mutate(self.cross(recipient, donor))
            packings_by_cost[self._cost(child)] = child
        return [packing for _, packing in sorted(packings_by_cost.items())[:population]]

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject some fuller donor bins, drop overlapping recipient bins, and best-fit the rest."""
        loads = self._loads(donor)
        fuller_bins = self.random.permutation(np.flatnonzero(loads >= np.median(loads)))
        is_injected = np.isin(
            donor,
            fuller_bins[: self.random.integers(1, MAX_INJECTED_BINS + 1)],
            kind="table",
        )
        child = np.where(
            np.isin(recipient, recipient[is_injected], kind="table"), -1, recipient
        )
        child[is_injected] = donor[is_injected] + recipient.max() + 1
        return self._best_fit(child, np.flatnonzero(child < 0))

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a few random bins, favouring emptier ones, and best-fit their pieces in a slightly perturbed order."""
        free_space = self.capacity - self._loads(packing)
        removed_bins = np.argsort(
            self.random.exponential(size=len(free_space)) / (free_space + 1)
        )[:MUTATED_BINS]
        child = np.where(np.isin(packing, removed_bins, kind="table"), -1, packing)
        unassigned = np.flatnonzero(child < 0)
        return self._best_fit(
            child,
            unassigned[
                np.argsort(
                    -self.lengths[unassigned]
                    * self.random.uniform(0.5, 1, len(unassigned))
                )
            ],
        )

    def _best_fit(self, packing: np.ndarray, unassigned: np.ndarray) -> np.ndarray:
        """Put each unassigned piece (marked -1) into the fullest bin with enough space, or a new bin if none fits."""
        packing, loads = packing.copy(), self._loads(packing)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        bins_by_space = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        num_bins = len(loads)
        for piece, length in zip(
            unassigned.tolist(), self.lengths[unassigned].tolist()
        ):
            best_index = bisect_left(bins_by_space, (length, 0))
            free_space, bin_id = (
                bins_by_space.pop(best_index)
                if best_index < len(bins_by_space)
                else (self.capacity, num_bins)
            )
            packing[piece], num_bins = bin_id, max(num_bins, bin_id + 1)
            if free_space > length:
                insort(bins_by_space, (free_space - length, bin_id))
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def _cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost favouring fewer bins, then uneven loads, since a nearly empty bin is easiest to eliminate."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)
