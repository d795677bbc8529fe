"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

1. Count shingle frequencies across the corpus and prune documents whose prefix contains only unique shingles. Choose
   a prefix length for the rest (`adaptive_prefix`) and deduplicate identical sets into one equivalence *class*.
2. Assign each prefix token a *leader*: of the classes containing it, the one with the lowest mean inverse token
   frequency. Add each class to the groups of its tokens' leaders. This co-locates similar classes, and shuffles
   near-duplicates once or twice rather than once per token.
3. Pack or split the groups into *tiles* of bounded size, then match prefixes and verify candidates within each tile.

Shingles are compared by 64-bit hashes. Nothing is sampled or capped.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paygrain.llm import adaptive_prefix, arrays
from paygrain.llm.blocks import Blocks, FingerprintCounts
from paygrain.llm.documents import restore_rows, select_id_and_text, pack_rows
from paygrain.llm.linking import roots_of
from paygrain.llm.shingles import shingle_sets
from paygrain.operators.joins import lookup_join
from paygrain.operators.staging import (
    drop_staged_tables,
    releasing_shuffles,
    stage_to_parquet,
)

TILE_TOKENS = 500_000
# Fixed cost of each set in a tile, measured in tokens.
SET_OVERHEAD = 200
SHARED_TILES_PER_BLOCK = 8

_PROFILE_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "tokens": pa.binary(),
        "basic_prefix": pa.list_(pa.int64()),
        "prefix": pa.int64(),
        "level": pa.int64(),
        "oddness": pa.float64(),
    }
)
_SET_COLUMNS = ("node", "size", "tokens", "prefix", "level")


def jaccard_components(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row, where component_id is the component's smallest id.

    Two documents are connected if the Jaccard similarity of their sets of `words`-word shingles is at least
    `threshold`, which is treated as an exact decimal. Null, empty or blank texts have no shingles and match nothing.
    Rows with duplicate or null ids are separate documents; a component with only null ids has a null component_id.
    Empty input returns no rows.
    """
    components_df = _Join.prepare(
        Blocks.deal(select_id_and_text(docs)), words, threshold
    ).components()
    return components_df.select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one row with the smallest id per component of `jaccard_components`."""
    blocks = Blocks.deal(pack_rows(docs))
    duplicates = (
        _Join.prepare(blocks, words, threshold)
        .components()
        .where(F.col("node") != F.col("first_node"))
    )
    positions = duplicates.select(
        F.shiftright("node", 32).alias("block"), (F.col("node") % 2**32).alias("row")
    )

    def drop_rows(block: pa.Table, to_drop: pa.Table) -> pa.Table:
        return block.filter(~np.isin(np.arange(len(block)), to_drop["row"]))

    return restore_rows(blocks.map_with(positions, drop_rows, blocks.schema), docs)


def jaccard_edges(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return the full similarity graph: (doc_id, class_id) per row and (class_a, class_b) per similar class pair.

    Class ids are arbitrary. Unlike the components, the pairs grow quadratically with near-duplicate cluster size.
    """
    join = _Join.prepare(Blocks.deal(select_id_and_text(docs)), words, threshold)
    members = join.members.withColumn("root", F.col("node"))
    large_groups = members.where(F.col("slices") > 1).withColumns(
        {"probe_slices": F.col("slices"), "is_loose": F.lit(True)}
    )
    tiles = join.first_tiles(members.where(F.col("slices") == 1)).unionByName(
        _cross_join_tiles(large_groups)
    )
    pairs = (
        join.run(tiles, adaptive_prefix.all_links).distinct().toDF("class_a", "class_b")
    )
    return join.rows.select("doc_id", "class_id"), pairs


@dataclass(frozen=True)
class _Join:
    """Self-join state: all `rows` with class ids, staged `sets`, and group `members` (leader, node, weight, slices)."""

    rows: DataFrame
    sets: DataFrame
    members: DataFrame
    threshold: Fraction
    blocks: Blocks

    @staticmethod
    def prepare(blocks: Blocks, words: int, threshold: float) -> "_Join":
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        if words < 1 or not 0 < exact_threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        counts = blocks.count_fingerprints(
            lambda block: (shingle_sets(block, words)[0], np.zeros(0, np.uint64))
        )
        profile_block = partial(_build_profiles, words, exact_threshold, blocks.count)
        with releasing_shuffles(counts.sparkSession):
            sets = stage_to_parquet(
                blocks.map_with(
                    counts, profile_block, from_arrow_schema(_PROFILE_SCHEMA)
                )
            )

        metadata = sets.select("node", "doc_id", "size", "digest")
        candidates = metadata.where(F.col("digest").isNotNull())
        classes = stage_to_parquet(
            candidates.groupBy("digest").agg(F.min("node").alias("class_id"))
        )
        singletons = metadata.where(F.col("digest").isNull()).withColumn(
            "class_id", F.col("node")
        )
        rows = lookup_join(candidates, classes, ["digest"]).unionByName(singletons)
        representatives = sets.join(
            classes, F.col("node") == F.col("class_id"), "left_semi"
        )
        return _Join(
            rows, sets, _group_members(representatives), exact_threshold, blocks
        )

    def components(self) -> DataFrame:
        """Return the rows with their `component_id` and their component's `first_node` (null for singletons)."""
        edges = stage_to_parquet(
            self.run(self.first_tiles(self.members.withColumn("root", F.col("node"))))
        )
        roots = roots_of(edges)
        large_groups = self.members.where(F.col("slices") > 1)
        if not large_groups.isEmpty():
            extra_edges = stage_to_parquet(
                self.run(
                    _cross_join_tiles(
                        _flag_minority_members(_with_roots(large_groups, roots, "node"))
                    )
                )
            )
            roots = (
                roots if extra_edges.isEmpty() else roots_of(edges.union(extra_edges))
            )

        rows = stage_to_parquet(
            _with_roots(self.rows.drop("digest"), roots, "class_id")
        )
        first_doc = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node"))
        canonical_docs = (
            rows.groupBy("root")
            .agg(first_doc.alias("first"), F.count("*").alias("rows"))
            .where(F.col("rows") > 1)
        )
        return lookup_join(
            rows, stage_to_parquet(canonical_docs), ["root"], "left"
        ).withColumns(
            {
                "component_id": F.coalesce("first.doc_id", "doc_id"),
                "first_node": F.col("first.node"),
            }
        )

    def first_tiles(self, members: DataFrame) -> DataFrame:
        """Build first-pass tiles that fully resolve small groups and connect most of a large group in linear time.

        Small groups share tiles. A large group is sliced by two independent hashes, with its leader in every slice.
        """
        is_small = F.col("slices") == 1
        shared_tile_id = -1 - F.pmod(
            F.xxhash64("leader"), F.lit(SHARED_TILES_PER_BLOCK * self.blocks.count)
        )
        hashed_slices = F.array(
            *(F.pmod(F.xxhash64("node", F.lit(seed)), "slices") for seed in (1, 2))
        )
        slices = F.when(
            F.col("node") == F.col("leader"), _index_range("slices")
        ).otherwise(hashed_slices)
        assignments = members.withColumn("slice", F.explode(slices))
        assignments = assignments.withColumn(
            "leader", F.when(is_small, shared_tile_id).otherwise(F.col("leader"))
        )
        return _tile_rows(
            assignments, F.col("slice"), F.col("slice"), is_probe=True, is_indexed=True
        ).distinct()

    def run(
        self, tiles: DataFrame, find_edges=adaptive_prefix.spanning_links
    ) -> DataFrame:
        """Apply `find_edges` to each tile and return the resulting (a, b) edges."""
        threshold = self.threshold
        tile_keys = ("leader", "probe_slice", "index_slice")
        tile_sets = tiles.join(
            self.sets.where(F.col("tokens").isNotNull()).select(*_SET_COLUMNS), "node"
        )
        grouped = tile_sets.repartition(self.blocks.tasks, *tile_keys).groupBy(
            *tile_keys
        )
        return grouped.applyInArrow(
            lambda sets: find_edges(sets.sort_by("node"), threshold),
            "a bigint, b bigint",
        )


def _build_profiles(
    words: int, threshold: Fraction, buckets: int, block: pa.Table, answers: pa.Table
) -> pa.Table:
    """Build one profile per document. Candidates get a digest; only the block's first per digest stores its set."""
    shingles, offsets = shingle_sets(block, words)
    frequencies, _ = FingerprintCounts(answers, buckets).look_up(shingles)
    sizes = np.diff(offsets)
    first_node = block["block"][0].as_py() << 32
    basic_prefix_lengths = (
        arrays.segment_sums(frequencies > 1, offsets)
        - adaptive_prefix.min_overlap(sizes, threshold)
        + 1
    )

    numbered_docs = enumerate(
        zip(block["doc_id"].to_pylist(), sizes.tolist()), first_node
    )
    profiles = [
        {"node": node, "doc_id": doc_id, "size": size}
        for node, (doc_id, size) in numbered_docs
    ]
    seen_digests = set()
    for row in np.flatnonzero((basic_prefix_lengths > 0) & (sizes > 0)):
        doc_slice = slice(offsets[row], offsets[row + 1])
        basic_length = int(basic_prefix_lengths[row])
        profiles[row]["digest"] = digest = xxhash.xxh3_128_digest(shingles[doc_slice])
        if digest in seen_digests:
            continue
        seen_digests.add(digest)
        rare_first = np.argsort(frequencies[doc_slice], kind="stable")[
            np.count_nonzero(frequencies[doc_slice] == 1) :
        ]
        tokens = shingles[doc_slice][rare_first]
        counts = frequencies[doc_slice][rare_first]
        level = adaptive_prefix.choose_prefix_level(counts, basic_length)
        profiles[row] |= {
            "tokens": tokens.tobytes(),
            "basic_prefix": tokens[:basic_length].view(np.int64),
            "prefix": basic_length + level - 1,
            "level": level,
            "oddness": np.mean(1 / counts),
        }
    return pa.Table.from_pylist(profiles, _PROFILE_SCHEMA)


def _group_members(sets: DataFrame) -> DataFrame:
    weight = (F.octet_length("tokens") / 8 + SET_OVERHEAD).alias("weight")
    postings = stage_to_parquet(
        sets.select("node", "oddness", weight, F.explode("basic_prefix").alias("token"))
    )
    token_leaders = postings.groupBy("token").agg(
        F.min_by("node", F.struct("oddness", "node")).alias("leader"),
        F.count("*").alias("holders"),
    )
    postings_with_leader = lookup_join(
        postings, token_leaders.where(F.col("holders") > 1), ["token"]
    )
    members = stage_to_parquet(
        postings_with_leader.select("leader", "node", "weight").distinct()
    )
    drop_staged_tables(postings)
    groups = members.groupBy("leader").agg(
        F.ceil(F.sum("weight") / TILE_TOKENS).alias("slices")
    )
    return lookup_join(
        members, stage_to_parquet(groups.where(F.col("slices") > 1)), ["leader"], "left"
    ).fillna({"slices": 1})


def _flag_minority_members(members: DataFrame) -> DataFrame:
    """Keep groups that span multiple components, setting `is_loose` on members outside the largest component."""
    component_weights = members.groupBy("leader", "root").agg(
        F.sum("weight").alias("weight")
    )
    probe_slices = F.ceil((F.sum("weight") - F.max("weight")) / TILE_TOKENS).alias(
        "probe_slices"
    )
    groups = component_weights.groupBy("leader").agg(
        F.max_by("root", F.struct("weight", "root")).alias("core"), probe_slices
    )
    unresolved = lookup_join(
        members, stage_to_parquet(groups.where(F.col("probe_slices") > 0)), ["leader"]
    )
    return unresolved.withColumn("is_loose", F.col("root") != F.col("core"))


def _cross_join_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each slice of a group's `is_loose` members with each slice of the whole group."""
    node_hash = F.xxhash64("node")
    probe_members = members.where("is_loose")
    all_slices = F.explode(_index_range("slices"))
    all_probe_slices = F.explode(_index_range("probe_slices"))
    probes = _tile_rows(
        probe_members,
        F.pmod(node_hash, "probe_slices"),
        all_slices,
        is_probe=True,
        is_indexed=False,
    )
    indexed = _tile_rows(
        members,
        all_probe_slices,
        F.pmod(node_hash, "slices"),
        is_probe=False,
        is_indexed=True,
    )
    return probes.unionByName(indexed)


def _tile_rows(
    members: DataFrame,
    probe: Column,
    index: Column,
    *,
    is_probe: bool,
    is_indexed: bool,
) -> DataFrame:
    role_flags = F.lit(is_probe).alias("is_probe"), F.lit(is_indexed).alias(
        "is_indexed"
    )
    return members.select(
        "leader",
        probe.alias("probe_slice"),
        index.alias("index_slice"),
        "node",
        "root",
        *role_flags,
    )


def _with_roots(rows: DataFrame, roots: DataFrame, node: str) -> DataFrame:
    return lookup_join(rows, roots.toDF(node, "root"), [node], "left").withColumn(
        "root", F.coalesce("root", node)
    )


def _index_range(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)
