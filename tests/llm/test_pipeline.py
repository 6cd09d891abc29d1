"""Tests for each stage of the corpus pipeline."""

import corpus_pipeline
from tests.helpers import to_multiset
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    random_text,
    add_conflicting_columns,
    write_corpus,
)

FOOTER = random_text(900, 12)
ITEM = random_text(901, 15)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rows = [
        *[
            (n, f"{random_text(n)}\n{FOOTER}", "xx", f"source{n % 2}", 0)
            for n in range(100)
        ],
        *[(n, random_text(n).replace(" ", " | ")) for n in range(100, 130)],
        *[
            (130, None),
            (131, ""),
            (132, replace_words(random_text(5), 59)),
            (133, f"{random_text(133)} {ITEM}"),
        ],
        *[(134, random_text(134))] * 2,
        (None, random_text(135, 20_000)),
    ]
    labels = [(n, 1, 0) for n in range(60)] + [(None, 1, None), (100, None, None)]
    corpus_dir = write_corpus(
        tmp_path, labels=labels, benchmark=[(1, ITEM), (None, None)]
    )
    docs, results = make_documents_df(spark, rows), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, corpus_dir).write.parquet(f"{tmp_path}/{name}")
        results.append(spark.read.parquet(f"{tmp_path}/{name}"))
        docs = add_conflicting_columns(results[-1])

    def expected_ids(*extra_ids):
        return to_multiset((doc_id,) for doc_id in (*range(100), None, *extra_ids))

    filtered, line_deduped, near_deduped, decontaminated, mixed = results
    assert all(result.dtypes == filtered.dtypes[:5] for result in results[:4])
    assert (
        to_multiset(filtered, "doc_id")
        == to_multiset(line_deduped, "doc_id")
        == expected_ids(132, 133, 134, 134)
    )
    assert to_multiset(
        line_deduped.filter(line_deduped.text.contains(FOOTER)), "doc_id"
    ) == to_multiset([(99,)])
    assert line_deduped.filter("doc_id < 99 AND n_chars != length(text)").isEmpty()
    assert (
        to_multiset(near_deduped, "doc_id"),
        to_multiset(decontaminated, "doc_id"),
    ) == (expected_ids(133, 134), expected_ids(134))
    assert set(to_multiset(mixed, *decontaminated.columns)) < set(
        to_multiset(decontaminated)
    )
    assert max(to_multiset(mixed, "doc_id").values()) > 1


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
