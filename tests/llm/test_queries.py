"""Tests for the query entry points against their reference SQL and on empty tables."""

import pytest

from duewatch.llm import queries, queries_sql
from duewatch.llm.__main__ import ENTRY_POINTS
from tests.helpers import assert_matches_sql
from tests.llm.corpora import write_corpus

SQL_BY_QUERY = {
    queries.line_dedup: queries_sql.DEDUPED_LINES_SQL,
    queries.benchmark_contamination: queries_sql.BENCHMARK_HITS_SQL,
    queries.url_verdicts: queries_sql.URL_VERDICTS_SQL,
}


@pytest.mark.parametrize(
    "entry_point", SQL_BY_QUERY, ids=lambda function: function.__name__
)
def test_result_matches_reference_sql(
    spark, sample_dir, side_by_side, request, entry_point
):
    def check(entry_point):
        assert_matches_sql(
            entry_point(spark, sample_dir), sample_dir, SQL_BY_QUERY[entry_point]
        )

    side_by_side(request, check)


@pytest.mark.parametrize("name", ENTRY_POINTS)
def test_empty_tables_return_no_rows(spark, tmp_path, side_by_side, request, name):
    empty_corpus_dir = write_corpus(tmp_path)

    def check(name):
        assert ENTRY_POINTS[name](spark, empty_corpus_dir).collect() == []

    side_by_side(request, check)
