"""List files recursively and split them into blocks that tasks can read in parallel.

Spark's built-in readers silently skip empty files, non-partition subdirectories and names starting with `_` or `.`,
and cannot split CSV files with multiline values. Intake must account for every file, so these readers list and open
files through PyArrow, which supports local, HDFS, S3, Google Cloud and Azure storage.
"""

import codecs
import io
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from paygrain.operators.sizing import max_partition_bytes, shuffle_partitions
from paygrain.operators.workers import ship_library
from paygrain.sources import files

MAX_BLOCK_BYTES = 8 * 2**20
# A file whose first line exceeds this limit, such as a binary file, has no usable header.
MAX_HEADER_BYTES = 16 * 2**20
# Up to this many files, reading headers on the driver is faster than launching tasks.
SMALL_LISTING_THRESHOLD = 64

_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "name": pa.string(),
        "bytes": pa.int64(),
        "modified": pa.int64(),
    }
)
_LISTING_WITH_HEADER_SCHEMA = pa.schema(
    [*_LISTING_SCHEMA, ("first_line", pa.string()), ("body_start", pa.int64())]
)


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or Spark-style URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(
        path
        if path.startswith("/")
        else quote(path.replace("s3a://", "s3://"), safe=":/@")
    )


def list_tree(spark: SparkSession, root: str) -> list[dict]:
    """List the path, relative name, size and modification time of every file under `root`, which may be a file."""
    root = files.qualify_path(spark, root)
    fs, root_path = resolve_filesystem(root)
    if (root_info := fs.get_file_info(root_path)).type == FileType.File:
        return [
            {
                "path": root,
                "name": root_info.base_name,
                "bytes": root_info.size,
                "modified": root_info.mtime_ns,
            }
        ]
    entries = fs.get_file_info(
        FileSelector(root_path, allow_not_found=True, recursive=True)
    )
    files_by_name = {
        entry.path.removeprefix(root_path).lstrip("/"): entry
        for entry in entries
        if entry.type == FileType.File
    }
    return [
        {
            "path": f"{root}/{name}",
            "name": name,
            "bytes": files_by_name[name].size,
            "modified": files_by_name[name].mtime_ns,
        }
        for name in sorted(files_by_name)
    ]


def list_files_with_headers(
    spark: SparkSession, root: str, description: str
) -> DataFrame:
    """Return `list_tree` rows with `first_line` (first non-empty line) and `body_start` (the byte offset after it)."""
    file_infos = list_tree(spark, files.require_path(spark, root, description))
    if len(file_infos) <= SMALL_LISTING_THRESHOLD:
        return spark.createDataFrame(pa.table(_with_headers(file_infos)))
    ship_library(spark)
    listing = spark.createDataFrame(pa.Table.from_pylist(file_infos, _LISTING_SCHEMA))
    return listing.mapInArrow(
        lambda batches: (_with_headers(batch.to_pylist()) for batch in batches),
        from_arrow_schema(_LISTING_WITH_HEADER_SCHEMA),
    )


def split_into_blocks(listing: DataFrame) -> DataFrame:
    """Return one row per file block with its `start` and `end` byte offsets, repartitioned across tasks."""
    block_size = min(MAX_BLOCK_BYTES, max_partition_bytes(listing.sparkSession))
    start_offsets = F.sequence(
        F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(block_size)
    )
    return _repartition_blocks(
        listing.withColumn("start", F.explode(start_offsets)).withColumn(
            "end", F.col("start") + block_size
        )
    )


def with_preceding_count(
    blocks: DataFrame, count_fn: Callable[[dict], int]
) -> DataFrame:
    """Add `before`, the sum of `count_fn` over the file's preceding blocks. Each file's last block is not read."""

    def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [
                count_fn(block) if block["end"] < block["bytes"] else 0
                for block in batch.to_pylist()
            ]
            yield batch.append_column("own", pa.array(counts, pa.int64()))

    block_counts = blocks.mapInArrow(
        add_counts, StructType(list(blocks.schema)).add("own", "long")
    )
    preceding_count = F.sum("own").over(
        Window.partitionBy("path").orderBy("start")
    ) - F.col("own")
    return _repartition_blocks(
        block_counts.withColumn("before", preceding_count).drop("own")
    )


def _repartition_blocks(blocks: DataFrame) -> DataFrame:
    """Repartition to a fixed count to prevent coalescing, since each small row represents megabytes of input."""
    return blocks.repartition(shuffle_partitions(blocks.sparkSession), "path", "start")


@contextmanager
def open_block(block: dict) -> Iterator[tuple[bytes, io.BufferedReader]]:
    """Yield the complete lines starting in a `split_into_blocks` block and the open file positioned after them."""
    with _open_skipping_bom(block["path"]) as file:
        if block["start"] > file.tell():
            file.seek(block["start"] - 1)
            file.readline()
        lines = file.read(max(0, block["end"] - file.tell()))
        yield (
            lines + file.readline() if lines and not lines.endswith(b"\n") else lines
        ), file


def _open_skipping_bom(path: str) -> io.BufferedReader:
    """Open a file, skipping the UTF-8 byte-order mark if present."""
    fs, file_path = resolve_filesystem(path)
    file = io.BufferedReader(fs.open_input_file(file_path))
    if file.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        file.seek(0)
    return file


def _with_headers(file_infos: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [info | _read_header(info["path"]) for info in file_infos],
        _LISTING_WITH_HEADER_SCHEMA,
    )


def _read_header(path: str) -> dict:
    with _open_skipping_bom(path) as file:
        while line := file.readline(MAX_HEADER_BYTES):
            if text := line.removesuffix(b"\r\n").removesuffix(b"\n"):
                return {
                    "first_line": text.decode(errors="replace"),
                    "body_start": file.tell(),
                }
    return {}
