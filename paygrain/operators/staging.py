"""Staging and checkpointing of intermediate results so that they survive executor loss.

All data is written to the shared folder configured in `spark.checkpoint.dir`.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from paygrain.errors import PayrollError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Parquet v2 uses delta encoding, which stores sorted IDs and amounts very compactly.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_checkpoint_folder_lock = threading.Lock()
_staged_in_this_run: set[str] = set()
_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    configured_folder = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_folder or _create_temp_folder(sc.master))
    return configured_folder or sc.getCheckpointDir()


def _create_temp_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise PayrollError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="paygrain-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint folder."""
    return f"{get_checkpoint_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def new_staging_path(spark: SparkSession) -> str:
    """Return a new scratch path, registered for cleanup by `drop_all_staged_tables`."""
    path = new_scratch_path(spark, "staged")
    _staged_in_this_run.add(path)
    return path


@contextmanager
def passing_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary staging path and delete it on exit."""
    path = new_staging_path(spark)
    try:
        yield path
    finally:
        _remove_staged(spark, path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` and truncate its lineage, so that all downstream reads see the same rows."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(
    df: DataFrame, compression: str | None = None, **options: str
) -> DataFrame:
    """Write `df` to Parquet with any additional writer `options` and read it back.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics. This lets
    Spark broadcast an aggregate in a join if, and only if, it is actually small.
    """
    spark = df.sparkSession
    path = new_staging_path(spark)
    df.write.options(**options).parquet(path, compression=compression)
    table = spark.read.schema(df.schema).parquet(path)
    _staged_paths[table] = path
    return table


def drop_staged_tables(*tables: DataFrame) -> None:
    """Delete tables returned by `stage_to_parquet`. Call this once nothing will read them again."""
    for table in tables:
        _remove_staged(table.sparkSession, _staged_paths.pop(table))


def drop_all_staged_tables(spark: SparkSession) -> None:
    """Delete all tables staged in this run. Call this once the results that read them are no longer needed."""
    for path in list(_staged_in_this_run):
        _remove_staged(spark, path)


def _remove_staged(spark: SparkSession, path: str) -> None:
    _staged_in_this_run.remove(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).delete(hadoop_path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each write, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
