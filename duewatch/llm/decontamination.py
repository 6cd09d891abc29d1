"""Benchmark decontamination by n-gram overlap with training documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.llm.corpus import DOC_KEY, unique_column_name, stored, join_doc_results
from duewatch.llm.phrase_index import (
    find_phrases,
    get_indexed_documents,
    tokenize,
    write_index,
)
from duewatch.operators.joins import skew_join
from duewatch.workspace import materialize, create_scratch_dir


@stored
def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Index `docs` and run `measure_contamination` on that index."""
    index = write_index(
        docs, f"{create_scratch_dir(docs.sparkSession, 'index')}/postings"
    )
    return measure_contamination(index, benchmark, window, slop)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows of `docs` that contain no benchmark n-gram."""
    contaminated = find_contamination(docs, benchmark, window, slop).filter("n_hit > 0")
    match_column = unique_column_name(docs, "found")
    joined = join_doc_results(
        docs, contaminated.select(DOC_KEY, "n_hit").distinct(), match_column
    )
    return joined.filter(F.col(match_column).isNull()).drop(match_column)


def measure_contamination(
    index: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each indexed document's n-gram overlap with the `text` of the benchmark items.

    An n-gram is `window` consecutive words of an item, or the whole item if it is shorter. A match
    may contain up to `slop` inserted words. Returns the key `doc`, `doc_id`, `n_words`, the `spans`
    of all matches, `n_hit` (the number of words covered by any span) and `item_ids` (the ids of the
    matched items, as sorted strings).

    Null texts and texts without words never match, on either side. An item with a null id counts
    toward `spans` and `n_hit` but is omitted from `item_ids`. Duplicate items count once; duplicate
    documents each get their own row.
    """
    ngrams = materialize(extract_benchmark_ngrams(benchmark, window), "windows")
    matches = find_phrases(index, ngrams, slop)
    spans = F.sort_array(F.collect_set(F.struct("first_word", "last_word")))
    doc_spans = matches.groupBy(DOC_KEY).agg(spans.alias("spans"))
    item_matches = skew_join(
        matches.select(DOC_KEY, "phrase").distinct(), ngrams, ["phrase"]
    )
    doc_items = item_matches.groupBy(DOC_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    hits = doc_spans.join(doc_items, DOC_KEY).withColumn(
        "n_hit", _count_covered_words(F.col("spans"))
    )
    return skew_join(get_indexed_documents(index), hits, [DOC_KEY], "left").select(
        DOC_KEY,
        f"{DOC_KEY}.doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")),
    )


def extract_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the benchmark's word n-grams as distinct `(item_id, phrase)` pairs."""
    words = tokenize(F.col("text").cast("string")).alias("words")
    items = benchmark.select(F.col("item_id").cast("string"), words).filter(
        "size(words) > 0"
    )
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1))
    )
    phrase = F.array_join(F.slice("words", "start", window), " ").alias("phrase")
    return (
        items.withColumn("start", F.explode(start_positions))
        .select("item_id", phrase)
        .distinct()
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of the sorted spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        covered_end = F.greatest(acc["reached"], span["last_word"] + 1)
        new_word_count = covered_end - F.greatest(acc["reached"], span["first_word"])
        return F.struct(
            (acc["words"] + new_word_count).alias("words"), covered_end.alias("reached")
        )

    return F.aggregate(
        spans, F.expr("named_struct('words', 0L, 'reached', 0L)"), merge_span
    )["words"]
