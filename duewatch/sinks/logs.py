"""Append-only Parquet tables with one partition per run or micro-batch.

Plain Parquet has no MERGE, and a job must not overwrite its own input, so state that persists
across runs is written to a new `batch_no=N` partition. A partition is committed once Spark writes
its `_SUCCESS` marker: partial writes are never visible, and replaying a committed batch is a
no-op.
"""

from collections.abc import Callable, Sequence
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.folders import Folder

BATCH, BUCKET = "batch_no", "bucket"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    row = F.lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(0).select(row).select("row.*").limit(0)


class BatchLog:
    """An append-only table of numbered batches.

    If a `bucket` expression is given, its value is stored as a column and rows are sorted by it,
    so reads that filter on a few buckets can skip the rest of each file.
    """

    def __init__(self, folder: Folder, schema: str, bucket: Column | None = None):
        self.folder = folder
        self.schema = schema
        self._bucket = bucket

    def has(self, batch_no: int) -> bool:
        """Return whether the batch is committed."""
        return (self._partition(batch_no) / "_SUCCESS").exists()

    def last_batch(self, before: float = inf) -> int | None:
        """Return the highest committed batch number below `before`, or None if there is none."""
        batch_numbers = reversed(self.folder.partition_values(BATCH))
        return next((n for n in batch_numbers if n < before and self.has(n)), None)

    def next_batch(self) -> int:
        """Return the next batch number, for runs that do not supply their own."""
        last_batch_no = self.last_batch()
        return 0 if last_batch_no is None else last_batch_no + 1

    def append(self, batch_no: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return the stored rows."""
        if not self.has(batch_no):
            if self._bucket is not None:
                df = df.withColumn(BUCKET, self._bucket).sortWithinPartitions(BUCKET)
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.mode("overwrite").parquet(self._partition(batch_no).path)
        return self.batch(batch_no)

    def batch(self, batch_no: int | None) -> DataFrame:
        """Read one batch, or return an empty DataFrame if `batch_no` is None."""
        spark = self.folder.spark
        if batch_no is None:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(self._partition(batch_no).path)

    def latest(self, before: float = inf) -> DataFrame:
        """Read the latest batch below `before`, for logs whose batches are full state snapshots."""
        return self.batch(self.last_batch(before))

    def read(
        self, start: float = -inf, before: float = inf, predicate: Column | None = None
    ) -> DataFrame:
        """Read the committed batches in [`start`, `before`), including the `batch_no` column."""
        batch_numbers = self.folder.partition_values(BATCH)
        df = self._read(
            [n for n in batch_numbers if start <= n < before and self.has(n)]
        )
        df = df if predicate is None else df.filter(predicate)
        return df if self._bucket is None else df.drop(BUCKET)

    def _read(self, batch_numbers: Sequence[int]) -> DataFrame:
        bucket_ddl = "" if self._bucket is None else f", {BUCKET} int"
        spark = self.folder.spark
        schema = f"{self.schema}{bucket_ddl}, {BATCH} bigint"
        if not batch_numbers:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*(self._partition(n).path for n in batch_numbers))

    def _partition(self, batch_no: int) -> Folder:
        return self.folder / f"{BATCH}={batch_no}"


class MergedTable:
    """A merge-on-read table: upserts are appended, and `merge` reduces each key to one row.

    A batch normally writes only its own rows. Every `compact_every` batch numbers, it writes the
    full merged table instead, so readers never open more than `compact_every` partitions.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = 64,
        bucket: Column | None = None,
    ):
        self.log = BatchLog(folder, schema, bucket)
        self._merge = merge
        self._compact_every = compact_every

    def upsert(self, batch_no: int, df: DataFrame) -> None:
        """Upsert one batch of rows, compacting the table when due."""
        last_batch_no = self.log.last_batch(batch_no)
        if last_batch_no is not None and last_batch_no < self._last_compaction(
            batch_no
        ):
            df = self._merge(self.unmerged(batch_no).unionByName(df))
        self.log.append(batch_no, df)

    def read(self, before: float = inf) -> DataFrame:
        """Read the merged table as of the last committed batch below `before`."""
        return self._merge(self.unmerged(before))

    def unmerged(
        self, before: float = inf, predicate: Column | None = None
    ) -> DataFrame:
        """Read the unmerged rows, so callers can filter to a few keys before merging."""
        start = self._last_compaction(self.log.last_batch(before) or 0)
        return self.log.read(start, before, predicate).drop(BATCH)

    def _last_compaction(self, batch_no: int) -> int:
        return batch_no - batch_no % self._compact_every
