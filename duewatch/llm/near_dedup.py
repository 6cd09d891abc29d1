"""Detect near-duplicate documents by the weighted Jaccard similarity of their five-word shingles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duewatch.llm.corpus import (
    DOC_KEY,
    document_key,
    select_keyed_texts,
    unique_column_name,
    stored,
)
from duewatch.llm.resemblance import SimilarityConfig
from duewatch.llm.similarity_classes import TEXTS_PER_TILE, similarity_classes
from duewatch.operators.joins import disable_broadcast, skew_join

# A pair collides in at least one LSH band with probability 0.99994 at similarity 0.8, 0.023 at 0.3.
DOCUMENT_SIMILARITY = SimilarityConfig(bands=32, slots_per_band=6, weighted=True)


@stored
def duplicate_classes(
    docs: DataFrame,
    resemblance: SimilarityConfig = DOCUMENT_SIMILARITY,
    texts_per_tile: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Return the `doc` key, `doc_id`, `class_id`, `class_size` and `is_duplicate` for each row.

    A class is a connected component of the similarity graph. Its canonical document has the lowest
    id (nulls first, ties broken by text hash); that id is the `class_id`, and all other documents
    are duplicates. Null, empty and blank texts form a single class. Identical input rows each
    produce an output row and count towards `class_size`.
    """
    units = select_keyed_texts(docs).toDF("unit", "text")
    classes = similarity_classes(units, resemblance, texts_per_tile)
    canonical_docs = classes.groupBy("component").agg(
        F.min("unit").alias("keeper"), F.count("*").alias("class_size")
    )
    return skew_join(classes, canonical_docs, ["component"]).select(
        F.col("unit").alias(DOC_KEY),
        "unit.doc_id",
        F.col("keeper.doc_id").alias("class_id"),
        "class_size",
        F.expr("unit != keeper").alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = DOCUMENT_SIMILARITY
) -> DataFrame:
    """Keep exactly one row of the canonical document for each class in `duplicate_classes`.

    Rows are deduplicated before the shuffle, so each task emits a given document at most once.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    canonical_keys = (
        duplicate_classes(docs, resemblance)
        .filter("NOT is_duplicate")
        .select(DOC_KEY)
        .toDF(key_col)
    )
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    keyed = docs.withColumn(rank_col, row_hash).withColumn(key_col, document_key())
    ranked = keyed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    deduped = ranked.filter(F.col(rank_col) == 1)
    return deduped.join(
        disable_broadcast(canonical_keys.distinct()), key_col, "left_semi"
    ).drop(key_col, rank_col)
