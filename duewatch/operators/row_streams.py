"""A `mapInArrow` wrapper for the few steps that require row-by-row processing in Python."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_row_streams(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
    rows_per_batch: int = 10_000,
) -> DataFrame:
    """Apply `transform` to each partition as an iterator of tuples, preserving row order.

    Input and output rows are transferred in Arrow batches, and a task holds only one batch in
    memory at a time.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = chain.from_iterable(
            zip(*(c.to_pylist() for c in b.columns)) for b in batches
        )
        for output_rows in batched(transform(input_rows), rows_per_batch):
            yield pa.record_batch(
                list(map(list, zip(*output_rows))), schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)
