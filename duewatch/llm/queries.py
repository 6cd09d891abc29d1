"""Entry points that run each corpus operator with default settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.llm.corpus import DOC_KEY, text_or_empty
from duewatch.llm.decontamination import find_contamination
from duewatch.llm.html_extraction import extract_main_text
from duewatch.llm.line_dedup import dedupe_lines
from duewatch.llm.mixing import mix_sources
from duewatch.llm.near_dedup import duplicate_classes
from duewatch.llm.quality_classifier import fit_quality_model, score_quality
from duewatch.llm.quality_rules import apply_quality_rules, fit_log_ratios
from duewatch.llm.substring_dedup import dedupe_substrings
from duewatch.llm.text_stats import STAT_COLUMNS
from duewatch.llm.token_counts import length_histogram, with_token_counts
from duewatch.llm.url_filter import SITE_RULES, build_default_rules, apply_url_rules


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages`, `benchmark` or `labels` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def filter_trusted_labels(labels: DataFrame) -> DataFrame:
    """Return the labels of trusted documents: high quality and not flagged as toxic."""
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop frequently repeated lines and return line counts and a hash of each remaining text."""
    deduped = dedupe_lines(read_corpus_table(spark, data_dir, "documents"))
    text_hash = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_lines", "n_dropped", text_hash)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items and summarise the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, similarity to trusted text and filter result."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    evaluated = apply_quality_rules(
        docs, fit_log_ratios(docs, filter_trusted_labels(labels))
    )
    return evaluated.select("doc_id", *STAT_COLUMNS, "base_failed", "kept", "score")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that occur in an earlier document, and report the removals."""
    deduped = dedupe_substrings(read_corpus_table(spark, data_dir, "documents"))
    removal_cols = "n_removed_paragraphs", "n_removed_words", "removed_spans"
    return deduped.select("doc_id", *removal_cols, "text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict for each page URL and the matching site rule or pattern."""
    evaluated = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), build_default_rules(spark)
    )
    is_site_rule = F.col("rule").isin(*SITE_RULES)
    return evaluated.select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with the quality classifier, holding out 20% of the labels for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = fit_quality_model(docs, labels.filter((F.col("quality") == 1) & ~held_out))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a token length histogram with totals, quantiles and retention per context limit."""
    return length_histogram(
        with_token_counts(read_corpus_table(spark, data_dir, "documents"))
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, identifying each cluster by its lowest doc_id."""
    return duplicate_classes(read_corpus_table(spark, data_dir, "documents")).drop(
        DOC_KEY
    )
