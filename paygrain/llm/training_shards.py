"""Write token ids to binary shards in training order.

Documents are terminated with an end-of-document id, concatenated into one stream, and split into fixed-length
sequences. A keyed permutation (`feistel`) assigns each sequence a *slot*, its global position in training order. Each
shard stores the raw ids for a contiguous range of slots, so a sequence's shard and offset can be computed from its
slot. A trainer reads the shards sequentially and needs only a slot number to resume.
"""

import json
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paygrain.llm import arrays, byte_bpe, feistel
from paygrain.llm.blocks import Blocks
from paygrain.llm.documents import select_id_and_text
from paygrain.llm.vocabularies import broadcast_vocabulary
from paygrain.llm.word_cache import BATCH_BYTES
from paygrain.operators.joins import lookup_join
from paygrain.operators.staging import (
    drop_staged_tables,
    releasing_shuffles,
    stage_to_parquet,
)
from paygrain.sources import file_trees, files

MANIFEST_FILE = "manifest.json"
_PLAN_FILE = "_plan.json"
_MAX_ROW_TOKENS = 16_384
_INDEX_SCHEMA = pa.schema(
    {
        "slot": pa.int64(),
        "sequence": pa.int64(),
        "shard": pa.int64(),
        "byte_offset": pa.int64(),
        "n_tokens": pa.int64(),
        "ids_crc32": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class ShardLayout:
    """Shard metadata for readers. `end_id`, the id after the vocabulary, ends documents and pads the last sequence."""

    sequence_length: int
    shard_sequences: int
    key: int
    end_id: int
    id_type: str
    tokens: int = 0

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.id_type).itemsize


def write_shards(
    docs: DataFrame,
    folder: str,
    ranks_path: str,
    *,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    key: int = 0,
    waves: int = 6,
) -> DataFrame:
    """Write `docs` as shards of byte-level BPE token ids and return the index stored alongside them.

    The index has one row per sequence: (slot, sequence, shard, byte_offset, n_tokens, ids_crc32, doc_ids). These give
    its position in training order and in the stream, its file location, its token count excluding padding, the
    checksum of its stored bytes, and its document ids in order.

    The output is deterministic for the same rows and arguments. Shards are written in up to `waves` passes to limit
    shuffle disk usage. A rerun skips completed waves, and the manifest is written last. Raises `FileExistsError` if
    `folder` was initialized with different rows or arguments.

    Null or empty text produces only the end id. Duplicate rows and rows with a null id are written normally. Empty
    input produces a manifest and no shards.
    """
    if min(sequence_length, shard_sequences, waves) < 1:
        raise ValueError(
            "the lengths of sequences and shards, and the number of waves, must be positive"
        )
    spark = docs.sparkSession
    folder = files.qualify_path(docs.sparkSession, folder)
    ranks = broadcast_vocabulary(spark, ranks_path)
    end_id = len(byte_bpe.parse_ranks(ranks.value))
    layout = ShardLayout(
        sequence_length,
        shard_sequences,
        key,
        end_id,
        "<u2" if end_id < 2**16 else "<u4",
    )

    with releasing_shuffles(spark):
        schema = "block bigint, start bigint, tokens bigint, checksum bigint, doc_id bigint, ids binary"
        tokenized_df = stage_to_parquet(
            Blocks.deal(select_id_and_text(docs)).map(
                partial(_tokenise_block, ranks, layout), schema
            ),
            "zstd",
        )
        stream, total_tokens, checksum = _with_global_offsets(tokenized_df)
        layout = replace(layout, tokens=total_tokens)
        _write_or_validate_plan(
            spark, folder, asdict(layout) | {"waves": waves, "checksum": checksum}
        )

        shards_per_wave = math.ceil(layout.shards / waves) or 1
        index_paths = []
        for first_shard in range(0, layout.shards, shards_per_wave):
            index_paths.append(f"{folder}/index/from-{first_shard}")
            if not files.exists(spark, f"{index_paths[-1]}/_SUCCESS"):
                index_df = _write_wave(
                    stream,
                    folder,
                    layout,
                    range(
                        first_shard, min(first_shard + shards_per_wave, layout.shards)
                    ),
                )
                index_df.write.mode("overwrite").parquet(index_paths[-1])
    drop_staged_tables(tokenized_df)
    files.write_text(
        spark, f"{folder}/{MANIFEST_FILE}", json.dumps(asdict(layout), indent=2)
    )
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(*index_paths)


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `first_slot`. `folder` must be a URI or an absolute path."""
    filesystem, path = file_trees.resolve_filesystem(folder)
    with filesystem.open_input_stream(f"{path}/{MANIFEST_FILE}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    for shard in range(first_slot // layout.shard_sequences, layout.shards):
        with filesystem.open_input_file(f"{path}/{_shard_name(shard)}") as file:
            file.seek(
                max(0, first_slot - shard * layout.shard_sequences) * layout.stride
            )
            while sequence := file.read(layout.stride):
                yield np.frombuffer(sequence, layout.id_type)


def _tokenise_block(
    ranks: Broadcast[bytes], layout: ShardLayout, block: pa.Table
) -> pa.Table:
    """Tokenize a block into rows of at most `_MAX_ROW_TOKENS` tokens, with block-relative `start` offsets."""
    codec = byte_bpe.load_codec(ranks.value)
    tables = []
    token_offset = 0
    for batch in arrays.split_batches(block.to_batches(), "text", BATCH_BYTES):
        ids, offsets = codec.encode(batch["text"], layout.end_id)
        rows, starts, lengths = arrays.split_at_multiples(
            np.zeros_like(offsets[1:]), np.diff(offsets), _MAX_ROW_TOKENS
        )
        packed = arrays.pack(
            ids.astype(layout.id_type), arrays.lengths_to_offsets(lengths)
        )
        position = {
            "block": batch["block"].take(rows),
            "start": token_offset + offsets[rows] + starts,
            "tokens": lengths,
        }
        checksums = [zlib.crc32(row) for row in packed.to_pylist()]
        tables.append(
            pa.table(
                position
                | {
                    "checksum": checksums,
                    "doc_id": batch["doc_id"].take(rows),
                    "ids": packed,
                }
            )
        )
        token_offset += len(ids)
    return pa.concat_tables(tables)


def _with_global_offsets(tokenized_df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the rows with global `start` offsets, the total token count, and a content checksum."""
    block_totals = stage_to_parquet(
        tokenized_df.groupBy("block").agg(
            *(F.sum(name).alias(name) for name in ("tokens", "checksum"))
        )
    )
    total_tokens, checksum = block_totals.agg(
        F.sum("tokens"), F.sum(F.col("checksum").cast("decimal(38,0)"))
    ).first()
    block_offset = F.sum("tokens").over(Window.orderBy("block")) - F.col("tokens")
    joined_df = lookup_join(
        tokenized_df,
        stage_to_parquet(block_totals.select("block", block_offset.alias("before"))),
        ["block"],
    )
    stream = joined_df.select(
        (F.col("before") + F.col("start")).alias("start"), "doc_id", "ids"
    )
    return stream, total_tokens or 0, int(checksum or 0)


def _write_or_validate_plan(spark: SparkSession, folder: str, plan: dict) -> None:
    path = f"{folder}/{_PLAN_FILE}"
    if not files.list_names(spark, folder):
        files.write_text(spark, path, json.dumps(plan), replace=False)
    elif (
        not files.exists(spark, path)
        or json.loads(files.read_text(spark, path)) != plan
    ):
        raise FileExistsError(
            f"{folder} holds something other than the shards of these documents and settings"
        )


def _write_wave(
    stream: DataFrame, folder: str, layout: ShardLayout, shards: range
) -> DataFrame:
    """Write the wave's i-th shard from partition i. Slots are contiguous, so partition bounds need no sampling."""
    schema = "slot bigint, start bigint, doc_id bigint, ids binary"
    partition_id = F.expr(f"slot div {layout.shard_sequences}") - shards.start
    return (
        stream.mapInArrow(partial(_split_rows_by_slot, layout, shards), schema)
        .repartitionById(len(shards), partition_id.cast("int"))
        .sortWithinPartitions("slot", "start")
        .mapInArrow(
            partial(_write_shard_files, folder, layout),
            from_arrow_schema(_INDEX_SCHEMA),
        )
    )


def _split_rows_by_slot(
    layout: ShardLayout, shards: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "ids", 8 * BATCH_BYTES):
        (ids, offsets), row_starts = (
            arrays.unpack(batch["ids"], layout.id_type),
            batch["start"].to_numpy(),
        )
        rows, starts, lengths = arrays.split_at_multiples(
            row_starts, np.diff(offsets), layout.sequence_length
        )
        slots = feistel.permute(
            starts // layout.sequence_length, layout.sequences, layout.key
        )
        in_wave = (slots >= shards.start * layout.shard_sequences) & (
            slots < shards.stop * layout.shard_sequences
        )
        rows = rows[in_wave]
        starts = starts[in_wave]
        lengths = lengths[in_wave]
        selected_ids = ids[
            arrays.concat_ranges(offsets[rows] + starts - row_starts[rows], lengths)
        ]
        columns = [
            slots[in_wave],
            starts,
            batch["doc_id"].take(rows),
            arrays.pack(selected_ids, arrays.lengths_to_offsets(lengths)),
        ]
        yield pa.record_batch(columns, ["slot", "start", "doc_id", "ids"])


def _write_shard_files(
    folder: str, layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each shard to a unique temporary file and rename it, so failed or duplicate task attempts are safe."""
    filesystem, path = file_trees.resolve_filesystem(folder)
    segments = (
        segment
        for batch in arrays.split_batches(batches, "ids", BATCH_BYTES)
        for segment in batch.to_pylist()
    )
    for shard, shard_segments in groupby(
        segments, lambda segment: segment["slot"] // layout.shard_sequences
    ):
        temp_path = f"{path}/_unfinished-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path, buffer_size=2**20) as file:
            index_rows = [
                _write_sequence(file, layout, group)
                for _, group in groupby(shard_segments, itemgetter("slot"))
            ]
        filesystem.move(temp_path, f"{path}/{_shard_name(shard)}")
        yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)


def _write_sequence(
    file: pa.NativeFile, layout: ShardLayout, segments: Iterable[dict]
) -> dict:
    segments, padding = (
        list(segments),
        np.array(layout.end_id, layout.id_type).tobytes(),
    )
    ids = b"".join(segment["ids"] for segment in segments)
    n_tokens = len(ids) // len(padding)
    padded = ids + padding * (layout.sequence_length - n_tokens)
    file.write(padded)
    shard, index_in_shard = divmod(segments[0]["slot"], layout.shard_sequences)
    return {
        "slot": segments[0]["slot"],
        "sequence": segments[0]["start"] // layout.sequence_length,
        "shard": shard,
        "byte_offset": index_in_shard * layout.stride,
        "n_tokens": n_tokens,
        "ids_crc32": zlib.crc32(padded),
        "doc_ids": [
            doc_id for doc_id, _ in groupby(segment["doc_id"] for segment in segments)
        ],
    }


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"
