"""What the corpus operators share: document keys, checked broadcasts and intermediate tables."""

from collections.abc import Callable
from functools import wraps
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.operators.joins import disable_broadcast
from duewatch.sinks.tables import replace_table
from duewatch.workspace import create_scratch_dir, scratch_scope

DOC_KEY = "doc"
BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 24
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """The `text` column, with null as the empty text."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """A join key that is never null and tells apart different texts under one id."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Just the key and the text of each document, so that no other column can get in the way."""
    return docs.select(document_key().alias(DOC_KEY), text_or_empty().alias("text"))


def hash_text(text: Column) -> Column:
    """A 128-bit name for a text; 64 bits would collide in a corpus of billions."""
    return F.unhex(F.md5(text))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def unique_column_name(rows: DataFrame, stem: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {column.lower() for column in rows.columns}
    name = f"_{stem}"
    while name in taken:
        name += "_"
    return name


def join_doc_results(docs: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """Add a document's row of `findings` as the struct column `name`, null where it has none.

    Findings grow with the corpus and compress very well, so their stored size is no licence to
    broadcast them.
    """
    key = unique_column_name(docs, "key")
    packed = F.struct(*findings.drop(DOC_KEY).columns).alias(name)
    found = disable_broadcast(findings.select(F.col(DOC_KEY).alias(key), packed))
    return docs.withColumn(key, document_key()).join(found, key, "left").drop(key)


def broadcast_if_small(rows: DataFrame, row_bytes: Column) -> DataFrame:
    """Measure a join side, and have it broadcast if it is small or shuffled if it is not."""
    size = rows.agg(
        F.sum(F.coalesce(row_bytes, F.lit(0)) + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    return F.broadcast(rows) if (size or 0) <= BROADCAST_BYTES else rows.hint("merge")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """The width that the cluster's settings give a shuffle."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a step at once and keep only its result, as a table in the shared folder.

    Spark would hold on to the step's shuffle files until the next garbage collection, so that a
    chain of steps needed the disk of all of them. Here each job's files go when the job ends.
    """

    @wraps(step)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        target = f"{create_scratch_dir(spark, step.__name__.strip('_'))}/rows"
        earlier = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        try:
            with scratch_scope():
                return replace_table(step(rows, *args, **kwargs), target)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, earlier)

    return run
