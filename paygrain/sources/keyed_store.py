"""Upserts on plain files: atomically replace all rows for a set of keys, leaving other keys unchanged.

Partitioning by key would create millions of small files, and overwriting partitions in place is not atomic.
Instead, each write adds a `batch=N` directory with its datasets and an index of the keys it covers, followed
by a commit marker. Readers see only committed batches and read each key from the latest batch that covers
it. A store supports only one writer at a time.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from paygrain.errors import MissingInputError
from paygrain.operators.joins import lookup_join
from paygrain.operators.staging import run_concurrently
from paygrain.sources import files

INDEX = "index"
MAX_INDEX_FOLDERS = 16


class KeyedStore:
    """Datasets stored under `folder` and upserted by `keys`. Key values must not be null."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]):
        self.spark = spark
        self.folder = str(folder)
        self.keys = list(keys)

    def batches(self) -> list[int]:
        """Return the IDs of the committed batches from the latest compaction onward."""
        min_batch_id = max(self._marked("compacted"), default=0)
        return [
            batch_id
            for batch_id in self._marked("committed", "compacted")
            if batch_id >= min_batch_id
        ]

    def is_empty(self) -> bool:
        """Return whether the store has no committed batches."""
        return not self.batches()

    def upsert(self, index: DataFrame, **datasets: DataFrame) -> None:
        """Write `datasets` as Parquet, replacing all rows for the keys in `index` (one index row per key)."""
        self.commit(self._write_batch({INDEX: index, **datasets}))

    def begin(self) -> int:
        """Reserve a new batch ID. Files from uncommitted batches are not cleaned up."""
        batch_id = max(self._marked("begun"), default=0) + 1
        self._mark(batch_id, "begun")
        return batch_id

    def batch_folder(self, batch_id: int) -> str:
        """Return the directory for a batch's datasets."""
        return f"{self.folder}/batch={batch_id}"

    def commit(self, batch_id: int) -> None:
        """Make a batch visible to readers. Call only after its index and all its datasets are written."""
        self._mark(batch_id, "committed")

    def index(self) -> DataFrame:
        """Return the latest index row for each key, including its source `batch`."""
        batch_ids = self.batches()
        df = self._load(INDEX, batch_ids)
        if len(batch_ids) == 1:
            return df
        values = F.struct(*(name for name in df.columns if name not in self.keys))
        return (
            df.groupBy(*self.keys)
            .agg(F.max_by(values, "batch").alias("_row"))
            .select(*self.keys, "_row.*")
        )

    def read(self, dataset: str, reader: DataFrameReader | None = None) -> DataFrame:
        """Read a dataset's current rows. Pass `reader` for non-Parquet formats. Only older batches need a join."""
        batch_ids = self.batches()
        df = self._load(dataset, batch_ids[-1:], reader)
        if len(batch_ids) > 1:
            latest_batch_df = (
                self._load(INDEX, batch_ids[1:])
                .groupBy(*self.keys)
                .agg(F.max("batch").alias("_newest"))
            )
            older_df = lookup_join(
                self._load(dataset, batch_ids[:-1], reader),
                latest_batch_df,
                self.keys,
                "left",
            )
            df = df.union(
                older_df.filter(F.zeroifnull("_newest") <= F.col("batch")).select(
                    *df.columns
                )
            )
        return df.drop("batch")

    def compact(self) -> None:
        """Compact a store of Parquet datasets into one batch. Earlier batches are retained but no longer read."""
        dataset_names = files.list_names(
            self.spark, self.batch_folder(self.batches()[-1])
        )
        datasets = {name: self.read(name) for name in dataset_names}
        self._mark(self._write_batch(datasets), "compacted")

    def _write_batch(self, datasets: dict[str, DataFrame]) -> int:
        batch_id = self.begin()
        folder = self.batch_folder(batch_id)
        run_concurrently(
            self.spark,
            *(
                partial(df.write.parquet, f"{folder}/{name}")
                for name, df in datasets.items()
            ),
        )
        return batch_id

    def _load(
        self, dataset: str, batch_ids: list[int], reader: DataFrameReader | None = None
    ) -> DataFrame:
        if not batch_ids:
            raise MissingInputError(f"nothing has been stored in {self.folder} yet")
        reader = reader or self.spark.read.format("parquet")
        return reader.load(
            [f"{self.batch_folder(batch_id)}/{dataset}" for batch_id in batch_ids],
            basePath=self.folder,
        )

    def _mark(self, batch_id: int, state: str) -> None:
        files.write_text(
            self.spark, f"{self.folder}/_log/{batch_id}.{state}", "", replace=False
        )

    def _marked(self, *states: str) -> list[int]:
        markers = (
            name.partition(".")
            for name in files.list_names(self.spark, f"{self.folder}/_log")
        )
        return sorted(
            int(batch_id) for batch_id, _, state in markers if state in states
        )


class AppendOnlyStore(KeyedStore):
    """A keyed store whose writer never repeats a key, so reads need no join or aggregation.

    The index is read on every write, so it is compacted whenever it spans more than MAX_INDEX_FOLDERS directories.
    """

    def upsert(self, index: DataFrame, **datasets: DataFrame) -> None:
        """Append the keys in `index` and their rows. The keys must not already exist in the store."""
        super().upsert(index, **datasets)
        if len(self.index_batches()) > MAX_INDEX_FOLDERS:
            compacted_index_df = self.index().drop("batch").hint("rebalance")
            self._mark(self._write_batch({INDEX: compacted_index_df}), "indexed")

    def index_batches(self) -> list[int]:
        """Return the IDs of the batches whose indexes together contain every key exactly once."""
        min_batch_id = max(self._marked("indexed", "compacted"), default=0)
        return [
            batch_id
            for batch_id in self._marked("committed", "indexed", "compacted")
            if batch_id >= min_batch_id
        ]

    def index(self) -> DataFrame:
        """Return the index row for each key, including the `batch` it is read from."""
        return self._load(INDEX, self.index_batches())

    def read(self, dataset: str, reader: DataFrameReader | None = None) -> DataFrame:
        """Read all rows of a dataset."""
        return self._load(dataset, self.batches(), reader).drop("batch")
