"""Tests that numeric literals are preserved exactly and extra date formats are opt-in."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from duewatch.functions.dates import parse_day
from duewatch.jobs.snapshot import store_scans, store_snapshot_from_pages
from duewatch.jobs.sync import reconcile_roster
from duewatch.operators import pulls
from duewatch.operators.quality import find_misdated_overdue_debt
from duewatch.operators.snapshot import flatten_customer, overdue_snapshot
from duewatch.plans.inputs import DEFAULT_RULE
from tests.helpers import (
    ts_at,
    to_multiset,
    eval_column_function,
    make_df,
    make_pull,
    make_receivable,
    roster,
)

LARGE_DECIMAL = "1234567890123456.78"
NESTED_JSON_BY_DEPTH = {
    depth: "[" * depth + f"1.10, {LARGE_DECIMAL}" + "]" * depth for depth in (1, 9, 200)
}


def test_api_page_numbers_are_preserved_at_any_nesting_depth(spark, tmp_path):
    rows = []
    for depth, nested in NESTED_JSON_BY_DEPTH.items():
        items_by_endpoint = {
            "receivables": f'{{"id":"a","total":{LARGE_DECIMAL}}},{{"id":"b","descricao":{nested},"pago":1.10,'
            f'"juros":{LARGE_DECIMAL},"nome":{nested},"cliente":{{"x":{nested},"id":1.10}}}},{{"total":{LARGE_DECIMAL}}}',
            "people": f'{{"nome":{nested},"uuid":1.10,"documento":{LARGE_DECIMAL}}}',
        }
        for endpoint, items_json in items_by_endpoint.items():
            rows += [(depth, ts_at(0), endpoint, 1, 200, f'{{"itens":[{items_json}]}}')]
            rows += [(depth, ts_at(0), endpoint, 2, 200, "{}")]
    snapshot_df = store_snapshot_from_pages(
        make_df(spark, "api_pages", rows), str(tmp_path)
    )
    columns = (
        "ID",
        "Total",
        "Descricao",
        "Cliente_ID",
        "Nome",
        "Documento",
        "extra_fields",
    )
    assert to_multiset(snapshot_df, *columns) == to_multiset(
        row
        for nested in NESTED_JSON_BY_DEPTH.values()
        for row in (
            ("a", Decimal(LARGE_DECIMAL), None, None, None, None, {}),
            (
                "b",
                None,
                nested,
                "1.10",
                nested,
                LARGE_DECIMAL,
                {"juros": LARGE_DECIMAL, "nome": nested},
            ),
            (None, Decimal(LARGE_DECIMAL), None, None, None, None, {}),
        )
    )


def test_embedded_customer_and_roster_values_are_preserved_at_any_nesting_depth(
    spark, tmp_path
):
    customers = [
        (f'{{"nome":{nested},"id":1.10}}',) for nested in NESTED_JSON_BY_DEPTH.values()
    ]
    flattened_df = flatten_customer(make_df(spark, "cliente string", customers))
    assert to_multiset(flattened_df) == to_multiset(
        ("1.10", nested) for nested in NESTED_JSON_BY_DEPTH.values()
    )

    extra_props = {
        str(depth): f'"a":1.10,"b":{nested},"c":{LARGE_DECIMAL}'
        for depth, nested in NESTED_JSON_BY_DEPTH.items()
    }
    pages = [
        (page_id, f'{{"Cliente":[{{"plain_text":"{page_id}"}}],{props}}}')
        for page_id, props in extra_props.items()
    ]
    tables = {"company_id long, Nome string": [], "rosters": [roster(1)]}
    tables["roster_responses"] = [(1, 1, None, pages)]
    input_dfs = (make_df(spark, *table) for table in tables.items())
    for page in reconcile_roster(*input_dfs, str(tmp_path), run="monday").collect():
        assert page.action == "updated" and extra_props[page.page_id] in page.properties


def test_old_pulls_are_not_shuffled_or_reparsed(spark, tmp_path):
    rows = [
        page
        for second in range(50)
        for page in make_pull(1, ts_at(second), f"name {second}")
    ]
    pages_df = make_df(spark, "api_pages", rows)
    latest_scans_df = pulls.get_latest_complete_scans(
        store_scans(pages_df, str(tmp_path))
    )
    assert to_multiset(
        pulls.filter_pages_by_pulls(pages_df, latest_scans_df)
    ) == to_multiset(rows[-4:])

    # Corrupt the old response bodies so that revalidating them would change their outcome.
    next_run_rows = [(*page[:5], "no longer JSON") for page in rows] + make_pull(
        1, ts_at(50), "Eva"
    )
    snapshot_df = store_snapshot_from_pages(
        make_df(spark, "api_pages", next_run_rows), str(tmp_path)
    )
    assert to_multiset(snapshot_df, "Nome") == to_multiset([("Eva",)])
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/scans"), "outcome"
    ) == to_multiset([("complete",)] * 102)


def test_fallback_date_formats_are_tried_in_order(spark):
    texts = [
        "2024-03-05",
        " 05/03/2024 ",
        "03/25/2024",
        "31/02/2024",
        "5/3/24",
        "05.03.2024",
        None,
    ]
    parsed_dates = eval_column_function(
        spark, lambda col: parse_day(col, ["DD/MM/YYYY", "MM/DD/YYYY"]), texts
    )
    assert parsed_dates == [
        date(2024, 3, 5),
        date(2024, 3, 5),
        date(2024, 3, 25),
        *[None] * 4,
    ]
    with pytest.raises(ValueError, match="needs YYYY"):
        parse_day(F.lit("x"), ["DD/MM"])


def test_snapshot_fallback_date_formats_are_opt_in(spark):
    dates = {"data_vencimento": "05/03/2024", "data_criacao": "01/02/2024 13:45"}
    input_dfs = make_df(spark, "receivables", [make_receivable("a", **dates)]), make_df(
        spark, "people", []
    )
    assert overdue_snapshot(*input_dfs, DEFAULT_RULE).isEmpty()
    snapshot_df = overdue_snapshot(
        *input_dfs, DEFAULT_RULE, ["DD/MM/YYYY", "DD/MM/YYYY hh:mm"]
    )
    assert to_multiset(snapshot_df, "Data_Vencimento", "Data_Criacao") == to_multiset(
        [(date(2024, 3, 5), datetime(2024, 2, 1, 13, 45))]
    )


def test_misdated_debt_is_recovered_within_due_date_window(spark):
    due_dates = {
        "a": "01/01/2018",
        "b": "31/12/2017",
        "c": "30/06/2025",
        "d": "01/07/2025",
        "e": None,
    }
    rows = [
        make_receivable(id, "c1" if id < "c" else None, data_vencimento=due_dates[id])
        for id in "aabcde"
    ]
    rows += [make_receivable("f"), make_receivable("g", None)]
    rows += [make_receivable("h", status="X", data_vencimento="")]
    misdated_df = find_misdated_overdue_debt(
        make_df(spark, "receivables", rows), DEFAULT_RULE, ["DD/MM/YYYY"]
    )
    assert to_multiset(misdated_df, "ID", "outcome", "known_debtor") == to_multiset(
        [
            *[
                ("a", "recovered", True),
                ("a", "recovered", True),
                ("b", "outside_window", True),
            ],
            *[("c", "recovered", False), ("d", "outside_window", False)],
            ("e", "unreadable", False),
        ]
    )
