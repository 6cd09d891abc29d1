"""An incremental index of a corpus's line hashes, stored as LSM-style levels of sorted runs.

A run is a Parquet table, bucketed and sorted by hash so it can be merge-joined without a shuffle.
Each entry records how many of the run's documents contain a line and which document retains it.
Runs are immutable: each batch adds one at level 0, and a full level is compacted into a single run
at the next level. Each batch is therefore joined against a logarithmic number of runs.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.folders import Folder
from duewatch.sinks.logs import create_empty_df

_RUN_SCHEMA = "line_hash binary, n_docs bigint, keeper bigint"


class Run(NamedTuple):
    """A run's level, batch range and bucket count, which together form its folder name."""

    level: int
    first: int
    last: int
    buckets: int

    def replaces(self, other: "Run") -> bool:
        """Return whether `other` was compacted into this run."""
        return self.level > other.level and self.first <= other.first <= self.last


@dataclass(frozen=True)
class LineRunStore:
    """A folder of sorted runs. `min_docs` must not change for the lifetime of the folder.

    A run becomes visible only once fully written, so an interrupted job can safely be rerun. Runs
    superseded by compaction are no longer read; cleanup is left to the storage retention policy.
    """

    folder: Folder
    buckets: int
    min_docs: int = 5
    runs_per_level: int = 3

    def __post_init__(self):
        if self.runs_per_level < 2:
            raise ValueError("a compaction needs at least two runs")

    def runs(self) -> list[Run]:
        """Return the active runs, which together cover every batch exactly once."""
        split_names = (
            name.split("-") for name in self.folder.names() if name.startswith("run-")
        )
        candidates = (Run(*map(int, parts[1:])) for parts in split_names)
        committed = [
            run for run in candidates if (self._place(run) / "_SUCCESS").exists()
        ]
        return sorted(
            run
            for run in committed
            if not any(other.replaces(run) for other in committed)
        )

    def add(self, batch_no: int, lines: DataFrame) -> None:
        """Ingest the `(doc_id, line_hash)` rows of new documents, unless the batch is already stored.

        Batch numbers must increase. A line is skipped if an existing run already marks it as
        repeated and retained by a higher id, so the most frequent lines stop being written after
        their first batch.
        """
        runs = self.runs()
        if all(run.last < batch_no for run in runs):
            line_docs = lines.select(
                "line_hash", F.col("doc_id").alias("keeper")
            ).distinct()
            batch_entries = _merge_entries(line_docs.withColumn("n_docs", F.lit(1)))
            new_entries = batch_entries.repartition(self.buckets, "line_hash").alias(
                "own"
            )
            join_condition = F.expr(
                "own.line_hash = known.line_hash AND own.keeper <= known.keeper"
            )
            for run in runs:
                known_duplicates = (
                    self._open(run)
                    .filter(F.col("n_docs") >= self.min_docs)
                    .alias("known")
                )
                new_entries = new_entries.join(
                    known_duplicates.hint("merge"), join_condition, "left_anti"
                )
            self._write(Run(0, batch_no, batch_no, self.buckets), new_entries)
        self._compact()

    def repeated(self) -> DataFrame:
        """Return `(line_hash, keeper)` for lines that occur in at least `min_docs` documents."""
        merged = _merge_entries(self._read(self.runs()))
        return merged.filter(F.col("n_docs") >= self.min_docs).drop("n_docs")

    def _compact(self) -> None:
        for level in count():
            runs = self.runs()
            if all(run.level < level for run in runs):
                return
            level_runs = [run for run in runs if run.level == level]
            if len(level_runs) >= self.runs_per_level:
                compacted_run = Run(
                    level + 1, level_runs[0].first, level_runs[-1].last, self.buckets
                )
                self._write(compacted_run, _merge_entries(self._read(level_runs)))

    def _write(self, run: Run, entries: DataFrame) -> None:
        writer = entries.write.bucketBy(run.buckets, "line_hash").sortBy("line_hash")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with self._table_name() as name:
            writer.saveAsTable(name, "parquet", "overwrite", path=self._place(run).path)

    def _read(self, runs: list[Run]) -> DataFrame:
        if not runs:
            return create_empty_df(self.folder.spark, _RUN_SCHEMA)
        # Spark 4.1 disables bucketed scans directly below a union, but still assumes the union is
        # hash-partitioned. Aggregating each run separately keeps its scan bucketed.
        return reduce(
            DataFrame.union, (_merge_entries(self._open(run)) for run in runs)
        )

    def _open(self, run: Run) -> DataFrame:
        bucket_spec = (
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS"
        )
        with self._table_name() as name:
            ddl = f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION {{path}}"
            self.folder.spark.sql(ddl, path=self._place(run).path)
            return self.folder.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, since Spark only reads bucketing metadata from the catalog.

        The table is dropped on exit; its data files are kept.
        """
        name = f"line_run_{uuid4().hex}"
        try:
            yield name
        finally:
            self.folder.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _place(self, run: Run) -> Folder:
        return self.folder / "-".join(map(str, ("run", *run)))


def _merge_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("line_hash").agg(
        F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
    )
