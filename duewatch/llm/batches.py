"""Arrow helpers for processing texts with NumPy on the executors in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 19
# Fixed memory overhead of processing a text, regardless of its length.
_BYTES_PER_ROW = 128
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size from 64 MB to 4 MB, unless the session sets it explicitly."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, with empty bytes for nulls."""
    return [
        text or b""
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


def chunk_by_size[T](
    items: Iterable[T], max_bytes: int = CHUNK_BYTES, size: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Yield chunks of whole items, ending each chunk once it reaches or exceeds `max_bytes`."""
    chunk, chunk_bytes = [], 0
    for item in items:
        chunk.append(item)
        chunk_bytes += size(item) + _BYTES_PER_ROW
        if chunk_bytes >= max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def make_text_udf(
    spark: SparkSession, compute: Callable[[list[bytes]], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that calls `compute` on chunks of whole texts to get one value per text."""
    configure_arrow_batch_size(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(chunk) for chunk in chunk_by_size(encode_utf8(texts))]
        )

    return F.arrow_udf(process_batch, result_type)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def to_struct_array(fields: dict[str, np.ndarray]) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )
