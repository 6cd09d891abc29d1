"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from itertools import combinations, product

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
VOCABULARY = ["".join(parts) for parts in product("bdklmnrst", "aeioã", "lmnr", "aoé")]

# Names that collide with the operators' temporary columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "_key",
        "_found",
        "_lines",
        "_route",
        "_plan",
        "_draw",
        "_first",
        "_cut",
        "_best",
    ),
    *(
        "_place",
        "_measured",
        "_address",
        "unit",
        "line_no",
        "trusted",
        "a.b",
        "with space",
    ),
)


def random_text(seed, num_words=60):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def replace_words(text, *positions, word="x"):
    """Replace the word at each given position with `word` followed by that position."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{word}{position}"
    return " ".join(words)


def table(spark, name, rows):
    return make_df(spark, SCHEMAS[name], rows).coalesce(2)


def make_documents_df(spark, rows):
    """Build a documents DataFrame that also includes `CONFLICTING_COLUMNS`."""
    return add_conflicting_columns(table(spark, "documents", rows))


def add_conflicting_columns(df):
    return df.select("*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS))


def collect_and_check_passthrough(df):
    """Collect the rows of `df`, asserting that `CONFLICTING_COLUMNS` passed through unchanged."""
    rows = df.collect()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def write_corpus(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def count_shingles(text, weighted=True):
    words = (text or "").encode().lower().split()
    shingles = [
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    ]
    return Counter(shingles if weighted else set(shingles))


def jaccard(left, right):
    return (left & right).total() / (left | right).total()


def brute_force_clusters(texts, weighted=True):
    """Label each text with the lowest index in its connected component at Jaccard >= 0.8."""
    shingle_counts, labels = [count_shingles(text, weighted) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if (
            labels[i] != labels[j]
            and jaccard(shingle_counts[i], shingle_counts[j]) >= 0.8
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels
