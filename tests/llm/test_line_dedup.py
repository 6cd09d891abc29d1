"""Tests for line deduplication and the incremental store of line-hash runs."""

import re

from duewatch.folders import Folder
from duewatch.llm.line_dedup import (
    dedupe_lines,
    drop_repeated_lines,
    compute_line_hashes,
)
from duewatch.llm.line_runs import LineRunStore
from tests.helpers import to_multiset
from tests.llm.corpora import collect_and_check_passthrough, make_documents_df, table

FOOTER = "all rights reserved by whoever wrote it é"[:39] + "é"
LINE_IN_FOUR_DOCS = "this line stands in four documents and no more"


def test_keeps_repeated_lines_only_in_document_with_largest_id(spark):
    repetitive_text = "\n".join([FOOTER, "x"] * 20_000)
    rows = [
        (9, f"{FOOTER}\n{FOOTER}\n{LINE_IN_FOUR_DOCS}"),
        (1, f"a\n \t{FOOTER[:-1].upper()}é\r\n\nb\n{LINE_IN_FOUR_DOCS}"),
        (2, f"{FOOTER.upper()}\n{LINE_IN_FOUR_DOCS}"),
        *[(3, f"{LINE_IN_FOUR_DOCS}\n{FOOTER}")] * 3,
        (3, "another text under the same id"),
        (4, repetitive_text),
        (None, FOOTER),
        (5, None),
        (6, ""),
        *[(doc_id, FOOTER[1:]) for doc_id in range(10, 16)],
    ]
    actual = collect_and_check_passthrough(dedupe_lines(make_documents_df(spark, rows)))
    assert to_multiset(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in actual
    ) == to_multiset(
        [
            (*rows[0], 3, 0),
            (1, f"a\n\nb\n{LINE_IN_FOUR_DOCS}", 5, 1),
            (*rows[2], 2, 0),
            *[(3, LINE_IN_FOUR_DOCS, 2, 1)] * 3,
            (3, "another text under the same id", 1, 0),
            (4, "\n".join("x" * 20_000), 40_000, 20_000),
            (None, "", 1, 1),
            *[(*row, 1, 0) for row in rows[9:]],
        ]
    )


def test_batches_with_unordered_ids_are_ingested_idempotently_and_compacted(
    spark, tmp_path
):
    def open_store():
        return LineRunStore(
            Folder(spark, f"{tmp_path}/it's here"), 2, min_docs=2, runs_per_level=2
        )

    batches = [table(spark, "documents", [(doc_id, FOOTER)]) for doc_id in (5, 7, 3, 8)]
    for batch_id in (0, 0, 1, 2):
        open_store().add(batch_id, compute_line_hashes(batches[batch_id]))
    assert [run[:3] for run in open_store().runs()] == [(0, 2, 2), (1, 0, 1)]
    assert not list((tmp_path / "it's here/run-0-2-2-2").glob("*.parquet"))
    assert to_multiset(open_store().repeated(), "keeper") == to_multiset([(7,)])

    open_store().add(3, compute_line_hashes(batches[3]))
    assert [run[:3] for run in open_store().runs()] == [(2, 0, 3)]
    result = drop_repeated_lines(batches[1].union(batches[3]), open_store())
    assert to_multiset(result, "doc_id", "text") == to_multiset([(7, ""), (8, FOOTER)])
    assert not [
        name for name, *_ in spark.catalog.listTables() if name.startswith("line_run")
    ]


def test_plan_uses_bucketed_scans_and_no_python_udfs(spark, tmp_path, capsys):
    docs = table(spark, "documents", [(1, FOOTER)])
    store = LineRunStore(Folder(spark, str(tmp_path)), 2)
    for batch_id in range(2):
        store.add(batch_id, compute_line_hashes(docs))
    store.repeated().explain()
    assert capsys.readouterr().out.count("Bucketed: true") == 2
    drop_repeated_lines(docs, store).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
