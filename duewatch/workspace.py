"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from duewatch.folders import Folder, TemporaryFolder
from duewatch.sinks.tables import replace_table

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory in shared storage, kept until the scope or application ends."""
    folder = TemporaryFolder(Folder(spark, _shared_folder(spark)), f"duewatch-{label}")
    if cleanup := _scratch_scope.get():
        cleanup.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit. Required for long-running jobs."""
    with ExitStack() as cleanup:
        cleanup.callback(_scratch_scope.reset, _scratch_scope.set(cleanup))
        yield


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch table and read it back, computing it once and truncating lineage."""
    return replace_table(df, f"{create_scratch_dir(df.sparkSession, label)}/rows")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(targets)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="duewatch-"))
    return sc.getCheckpointDir()
