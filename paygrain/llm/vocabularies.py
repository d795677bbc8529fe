"""Locate tokenizer vocabulary files and broadcast them so executors do not need a local copy."""

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

from paygrain.operators.workers import ship_library
from paygrain.sources import files

MAX_VOCABULARY_BYTES = 64 * 2**20


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in `tokenizer_dir`, which defaults to the local directory `$TOKENIZER_DIR`."""
    return f"{tokenizer_dir or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{filename}"


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a vocabulary file from any filesystem that Spark can access."""
    if (
        files.size_in_bytes(spark, files.require_path(spark, path, "the vocabulary"))
        > MAX_VOCABULARY_BYTES
    ):
        raise ValueError(f"{path} is too large for a vocabulary")
    ship_library(spark)
    return spark.sparkContext.broadcast(files.read_bytes(spark, path))
