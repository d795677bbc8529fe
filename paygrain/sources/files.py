"""Small-file I/O and directory listing on any Hadoop-compatible file system. These helpers never delete paths."""

from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession

from paygrain.errors import MissingInputError


def _resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path. Bypass the local checksum layer, which creates and hides .crc files."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    ):
        fs = fs.getRawFileSystem()
    return fs, hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`. A catalog would resolve a relative path against a different base."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return `path` if it exists, otherwise raise MissingInputError with `description` in the message."""
    if not exists(spark, path):
        raise MissingInputError(f"{description} not found at {path}")
    return str(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing directory."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under `folder`, including hidden ones, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file as a string."""
    return read_bytes(spark, path).decode()


def write_bytes(
    spark: SparkSession, path: str, content: bytes, replace: bool = True
) -> None:
    """Write a small file. Fail if it already exists and `replace` is False."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.create(hadoop_path, replace)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str, replace: bool = True) -> None:
    """Write a small UTF-8 file. Fail if it already exists and `replace` is False."""
    write_bytes(spark, path, text.encode(), replace)


def concatenate(
    spark: SparkSession, sources: Iterable[str], target: str, header: str = ""
) -> None:
    """Stream `header` followed by each source file into `target`. The paths may be on different file systems."""
    target_fs, target_path = _resolve_filesystem(spark, target)
    output_stream = target_fs.create(target_path)
    try:
        output_stream.write(header.encode())
        for source_fs, source_path in (
            _resolve_filesystem(spark, source) for source in sources
        ):
            with closing(source_fs.open(source_path)) as input_stream:
                input_stream.transferTo(output_stream)
    finally:
        output_stream.close()


def write_parquet(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the Parquet dataset `name` under `folder` and return a DataFrame that reads it back."""
    path = f"{folder}/{name}"
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
