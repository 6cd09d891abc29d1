"""Build a shuffled training mixture from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a session, the output of the previous stage, and the directory containing `labels`
and `benchmark`. Only the five columns of `documents` are read; extra columns are ignored and
dropped. The first stage removes null and empty texts, and the third removes duplicate rows. Empty
input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.llm.decontamination import decontaminate
from duewatch.llm.line_dedup import dedupe_lines
from duewatch.llm.mixing import mix_sources
from duewatch.llm.near_dedup import drop_near_duplicates
from duewatch.llm.quality_rules import apply_quality_rules, fit_log_ratios
from duewatch.llm.queries import read_corpus_table, filter_trusted_labels
from duewatch.session import build_session
from duewatch.workspace import materialize

OUTPUT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or too dissimilar to the trusted set."""
    trusted_df = filter_trusted_labels(read_corpus_table(spark, data_dir, "labels"))
    return (
        apply_quality_rules(docs, fit_log_ratios(docs, trusted_df))
        .filter("kept")
        .select(OUTPUT_COLUMNS)
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute `n_chars` for changed texts. No rows are dropped."""
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return dedupe_lines(docs).withColumn("n_chars", n_chars).select(OUTPUT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs.select(OUTPUT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return decontaminate(docs, read_corpus_table(spark, data_dir, "benchmark")).select(
        OUTPUT_COLUMNS
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Weight each source by the square root of its size and shuffle the result."""
    return mix_sources(docs.select(OUTPUT_COLUMNS))


STAGES = [
    ("quality_rules", keep_quality),
    ("line_dedup", drop_common_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output_dir", help="new folder for the mixture")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
