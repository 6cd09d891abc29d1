"""A table that supports overwriting selected companies while leaving the others unchanged."""

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.folders import Folder
from duewatch.operators.joins import skew_join
from duewatch.sinks.logs import BATCH, MergedTable
from duewatch.sinks.tables import replace_table


class CompanyStore:
    """A table partitioned by batch, with an index mapping each company to its current batch.

    Dynamic partition overwrite would need a folder per company and could not clear a company
    that no longer has any debt. Instead, each run writes only the rows for its companies, and
    they become visible atomically when the index is written.
    """

    def __init__(self, folder: Folder):
        self._rows = folder / "rows"
        self._index = MergedTable(
            folder / "index",
            "company_id bigint, stored_in bigint",
            lambda df: df.groupBy("company_id").agg(
                F.max("stored_in").alias("stored_in")
            ),
        )

    def replace(
        self, companies: DataFrame, df: DataFrame, batch_no: int | None = None
    ) -> DataFrame:
        """Replace all rows for `companies` with `df` and return the stored rows."""
        stored_df = self.stage(df, batch_no)
        self.commit(companies, batch_no)
        return stored_df

    def stage(self, df: DataFrame, batch_no: int | None = None) -> DataFrame:
        """Stage a batch (the next by default). Its rows are not visible until `commit`."""
        batch_no = self._number(batch_no)
        partition_path = (self._rows / f"{BATCH}={batch_no}").path
        if self._index.log.has(batch_no):
            return self._rows.spark.read.schema(df.schema).parquet(partition_path)
        return replace_table(df, partition_path)

    def commit(self, companies: DataFrame, batch_no: int | None = None) -> None:
        """Commit a staged batch, replacing all existing rows for `companies`."""
        batch_no = self._number(batch_no)
        if not self._index.log.has(batch_no):
            batch_col = F.lit(batch_no).cast("bigint").alias("stored_in")
            self._index.upsert(batch_no, companies.select("company_id", batch_col))

    def companies(self, before: float = inf) -> DataFrame:
        """Return all committed companies, including those with no rows."""
        return self._index.read(before).select("company_id")

    def live_batches(self, before: float = inf) -> list[int]:
        """Return the batches that hold current rows. A retention job may expire all others."""
        if self._index.log.last_batch(before) is None:
            return []
        return sorted(
            self._index.read(before).agg(F.collect_set("stored_in")).first()[0]
        )

    def read(self, before: float = inf) -> DataFrame | None:
        """Return every company's current rows, or None if no company has been committed."""
        partition_paths = [
            (self._rows / f"{BATCH}={n}").path for n in self.live_batches(before)
        ]
        if not partition_paths:
            return None
        reader = self._rows.spark.read.options(
            basePath=self._rows.path, mergeSchema=True
        )
        index_df = self._index.read(before).withColumnRenamed("stored_in", BATCH)
        df = skew_join(
            reader.parquet(*partition_paths),
            index_df,
            ["company_id", BATCH],
            "left_semi",
        )
        return df.drop(BATCH)

    def _number(self, batch_no: int | None) -> int:
        return self._index.log.next_batch() if batch_no is None else batch_no
