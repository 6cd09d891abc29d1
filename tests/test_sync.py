"""Tests for roster reconciliation and the end-to-end sync, including its persisted tables."""

import json

import pytest

from duewatch.jobs import sync
from duewatch.operators import reconcile
from duewatch.operators import roster as rosters
from duewatch.plans.inputs import DEFAULT_RULE
from duewatch.sinks.tables import JdbcTable
from tests.helpers import (
    ts_at,
    to_multiset,
    make_df,
    make_pull,
    roster,
    make_roster_response,
    stopped_at_write,
)

NAMES_SCHEMA = "company_id bigint, Nome string"


def run_sync(
    spark,
    output_dir,
    pages,
    roster_rows=(roster(1),),
    reads=(make_roster_response(1, "Ana", "Caio"),),
):
    inputs = zip(
        ("api_pages", "rosters", "roster_responses"), (pages, roster_rows, reads)
    )
    return sync.sync_delinquency(
        *(make_df(spark, *table) for table in inputs), str(output_dir)
    )


def read_stored_tables(spark, output_dir):
    store = sync.RosterStore(spark, str(output_dir))
    return {
        "snapshot": to_multiset(sync.get_snapshot_store(spark, str(output_dir)).read()),
        "pages": to_multiset(store.pages.read()),
        "metadata": to_multiset(store.metadata.read()),
        "outbox": to_multiset(
            spark.read.parquet(f"{output_dir}/outbox").drop("batch_no")
        ),
    }


@pytest.fixture(scope="module")
def after_a_clean_run(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("clean")
    run_sync(spark, output_dir, make_pull(1, ts_at(0), "Ana ", "Bia"))
    return read_stored_tables(spark, output_dir)


@pytest.mark.parametrize("table", ["snapshots/index", "roster_pages", "outbox"])
def test_rerun_after_interrupted_write_matches_clean_run(
    spark, tmp_path, after_a_clean_run, table
):
    with stopped_at_write(table):
        run_sync(spark, tmp_path, make_pull(1, ts_at(0), "Ana ", "Bia"))
    if table.startswith("snapshots"):
        assert sync.get_snapshot_store(spark, str(tmp_path)).read() is None
    assert sync.RosterStore(spark, str(tmp_path)).pages.read() is None
    run_sync(spark, tmp_path, make_pull(1, ts_at(0), "Ana ", "Bia"))
    assert read_stored_tables(spark, tmp_path) == after_a_clean_run


def test_created_pages_persist_across_runs(spark, tmp_path):
    pages = make_pull(1, ts_at(0), "Bia", "Rui")
    run_sync(spark, tmp_path, pages)
    pages += make_pull(1, ts_at(9), "Bia")
    plan_df = run_sync(spark, tmp_path, pages).filter("Nome IN ('Bia', 'Rui')")
    assert to_multiset(plan_df) == to_multiset(
        [(1, "Bia", "Sim", "update", "new:Bia"), (1, "Rui", "Não", "update", "new:Rui")]
    )
    run_sync(
        spark,
        tmp_path,
        pages + make_pull(1, ts_at(20), "Rui"),
        reads=[make_roster_response(1, "Bia")],
    )
    stored_df = reconcile.describe_pages(
        sync.RosterStore(spark, str(tmp_path)).pages.read()
    )
    assert to_multiset(stored_df, "page_id", "Inadimplente") == to_multiset(
        [("p0", "Não"), ("new:Rui", "Sim")]
    )
    outbox_df = spark.read.parquet(f"{tmp_path}/outbox").filter("action != 'update'")
    assert to_multiset(outbox_df, "batch_no", "turn", "action", "Nome") == to_multiset(
        [(0, 0, "add_property", None), (0, 1, "create", "Bia"), (0, 1, "create", "Rui")]
    )


def test_live_sync_loads_jdbc_table_and_skips_company_on_source_failure(
    spark, tmp_path
):
    def run_live_sync(debtors, failing_company_id=None):
        bodies = {
            (page[2], str(page[3])): page[5] for page in make_pull(0, None, *debtors)
        }

        def fake_source(request):
            assert request.params["tamanho_pagina"] == "100"
            if (request.company_id, request.params["pagina"]) == (
                failing_company_id,
                "2",
            ):
                return 503, "try later"
            return 200, bodies[request.endpoint, request.params["pagina"]]

        sync_args = str(tmp_path), DEFAULT_RULE, ts_at(0), table
        return sync.sync_from_source(fake_source, rosters_df, responses_df, *sync_args)

    # Derby runs embedded in the test's JVM.
    table = JdbcTable(
        f"jdbc:derby:memory:{tmp_path.name};create=true", "snapshot", connections=1
    )
    rosters_df = make_df(spark, "rosters", [roster(1), roster(2)])
    responses_df = make_df(
        spark, "roster_responses", [make_roster_response(1, "Ana", "Paid Up")]
    )
    run_live_sync(["Ana"])
    assert to_multiset(
        run_live_sync(["Bia", "Bia"], failing_company_id=2)
    ) == to_multiset(
        [
            (1, "Ana", "Não", "update", "p0", 0, 0, 0),
            (1, "Paid Up", "Não", "update", "p1", 1, 0, 0),
            (1, "Bia", "Sim", "create", None, 2, 4, 40),
        ]
    )
    loaded_df = spark.read.jdbc(table.url, table.table)
    assert to_multiset(loaded_df, "company_id", "Nome") == to_multiset(
        [(1, "Bia")] * 4 + [(2, "Ana")]
    )
    failures_df = spark.read.parquet(f"{tmp_path}/failed_scans")
    assert to_multiset(failures_df, "company_id", "page_no", "response") == to_multiset(
        [(2, 2, "try later")] * 2
    )


def test_skipped_companies_are_reported_and_retain_existing_data(spark, tmp_path):
    roster_rows = [roster(1), roster(2), roster(4, properties=None)]
    responses = [make_roster_response(1, "Ana"), make_roster_response(2, "Bia")]
    run_sync(
        spark,
        tmp_path,
        make_pull(1, ts_at(0), "Ana") + make_pull(2, ts_at(0), "Bia"),
        roster_rows,
        responses,
    )
    later_pages = make_pull(1, ts_at(9)) + make_pull(2, ts_at(9), "Eva")[:-1]
    later_pages += make_pull(3, ts_at(9), "Rui") + make_pull(4, ts_at(9), "Rui")
    plan_df = run_sync(spark, tmp_path, later_pages, roster_rows, responses)

    assert to_multiset(plan_df) == to_multiset([(1, "Ana", "Não", "update", "p0")])
    assert to_multiset(spark.read.parquet(f"{tmp_path}/left_out")) == to_multiset(
        [(2, "no_complete_pull"), (3, "no_roster"), (4, "no_title_property")]
    )
    snapshots_df = sync.get_snapshot_store(spark, str(tmp_path)).read()
    assert to_multiset(snapshots_df, "company_id", "Nome") == to_multiset([(2, "Bia")])
    pages_df = reconcile.describe_pages(
        sync.RosterStore(spark, str(tmp_path)).pages.read()
    )
    assert to_multiset(pages_df, "company_id", "Inadimplente") == to_multiset(
        [(1, "Não"), (2, "Sim")]
    )


def test_reconcile_upserts_pages_and_never_deletes(spark, tmp_path):
    response = make_roster_response(
        1, "Ana", "Davi", "Davi", "Jose", " ", Limite={"number": 1.5, "a": "é"}
    )
    debtors_df = make_df(
        spark,
        NAMES_SCHEMA,
        [(1, "Ana"), (1, "Davi"), (1, 'José "Zé"'), (1, ""), (2, "Rui")],
    )
    rosters_df = make_df(spark, "rosters", [roster(1), roster(2, '{"B": {}, "A": {}}')])
    responses_df = make_df(spark, "roster_responses", [response])
    for _ in range(2):
        pages_df = sync.reconcile_roster(
            debtors_df, rosters_df, responses_df, str(tmp_path), run="monday"
        )

    assert to_multiset(
        reconcile.describe_pages(pages_df), "page_id", "Inadimplente", "action"
    ) == to_multiset(
        [
            ("p0", "Sim", "updated"),
            ("p1", "Sim", "updated"),
            ("p2", None, "untouched"),
            ("p3", "Não", "updated"),
            ("p4", None, "untouched"),
            ('new:José "Zé"', "Sim", "created"),
        ]
    )
    original_json = json.dumps({"number": 1.5, "a": "é"})
    assert original_json in pages_df.filter("page_id = 'p0'").first().properties
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/unusable_rosters")
    ) == to_multiset([(2, "B, A")])
    [metadata] = sync.RosterStore(spark, str(tmp_path)).metadata.read().collect()
    assert list(json.loads(metadata.properties)) == ["Cliente", "Inadimplente?"]
    assert json.loads(metadata.request) == {
        "properties": {"Inadimplente?": {"rich_text": {}}}
    }

    outbox_df = spark.read.parquet(f"{tmp_path}/outbox")
    assert to_multiset(outbox_df, "action") == to_multiset(
        [("update",)] * 3 + [("create",), ("add_property",)]
    )
    assert outbox_df.filter("action = 'create'").first().body == (
        '{"parent":{"database_id":"00000000-0000-0000-0000-000000000000"},"properties":{'
        '"Cliente":{"title":[{"text":{"content":"José \\"Zé\\""}}]},'
        '"Inadimplente?":{"rich_text":[{"text":{"content":"Sim"}}]}}}'
    )


def test_roster_upsert_is_idempotent(spark):
    responses_df = make_df(
        spark, "roster_responses", [make_roster_response(1, "Ana", "Ana", "Caio")]
    )
    rosters_df = rosters.detect_title_property(
        make_df(spark, "rosters", [roster(1)]), responses_df
    )
    debtors_df = make_df(spark, NAMES_SCHEMA, [(1, "Ana"), (1, "Bia")])

    def apply_upsert(pages_df):
        titled_df = rosters.extract_titles(pages_df, rosters_df)
        plan_df = reconcile.plan_upsert(debtors_df, titled_df, rosters_df)
        upserted_df = reconcile.upsert_roster(titled_df, plan_df, rosters_df)
        return spark.createDataFrame(upserted_df.select(*pages_df.columns).toArrow())

    first_pass_df = apply_upsert(rosters.roster_pages(responses_df))
    assert first_pass_df.count() == 4
    assert to_multiset(apply_upsert(first_pass_df)) == to_multiset(first_pass_df)


def test_flag_property_is_added_once_and_existing_type_is_preserved(spark):
    checkbox_json = '{ "Inadimplente?": {"type": "checkbox"} }'
    duplicate_keys_json = (
        '{"a": {"type": "x"}, "a": {"type": "y"}, "inadimplente?": {}}'
    )
    rosters_df = make_df(
        spark, "rosters", [roster(1, checkbox_json), roster(2, duplicate_keys_json)]
    )
    with_flag_df = rosters.ensure_flag_property(rosters_df)
    assert to_multiset(rosters.list_properties(with_flag_df)) == to_multiset(
        [
            (1, "Inadimplente?", 1, "checkbox", False),
            (2, "a", 1, "x", False),
            (2, "inadimplente?", 2, None, False),
            (2, "Inadimplente?", 3, "rich_text", True),
        ]
    )
    rerun_df = rosters.ensure_flag_property(with_flag_df)
    assert to_multiset(rerun_df, "properties") == to_multiset(
        with_flag_df, "properties"
    )
    assert (checkbox_json,) in to_multiset(rerun_df, "properties") and rerun_df.filter(
        "flag_added"
    ).isEmpty()


def test_title_property_detection_uses_first_matching_rule(spark):
    cases = [
        ('{"Z": {"type": "title"}, "A": {"title": {}}}', "{}", "X", ("Z", "metadata")),
        (
            '{"N": {"type": "number"}, "A": {"title": null}}',
            "{}",
            None,
            ("A", "metadata"),
        ),
        (
            "{}",
            '{"B": {"title": {}}, "D": [], "C": {"title": []}}',
            "X",
            ("C", "sample"),
        ),
        (None, None, "X", ("X", "override")),
        ('{"N": "title"}', "{}", "", (None, "none")),
    ]
    second_page = ("later", '{"Late": {"title": []}}')
    roster_rows = [(n, None, case[0], case[2]) for n, case in enumerate(cases)]
    responses = [
        (n, 1, None, [None, ("first", case[1]), second_page])
        for n, case in enumerate(cases)
    ]
    detected_df = rosters.detect_title_property(
        make_df(spark, "rosters", roster_rows),
        make_df(spark, "roster_responses", responses),
    )
    assert to_multiset(
        detected_df, "company_id", "title_property", "source"
    ) == to_multiset((n, *case[3]) for n, case in enumerate(cases))
