"""Tests for validating ingested API scans and parsing their items."""

import json
from decimal import Decimal
from unittest import mock

import pytest

from duewatch.jobs.snapshot import store_snapshot_from_pages
from duewatch.operators import pulls
from duewatch.plans import pulls as entry_points
from duewatch.plans import pulls_sql
from tests.helpers import assert_matches_sql, ts_at, to_multiset, make_df, make_pull

FULL = '{"itens": [{}, {}]}'
EMPTY = '{"itens": []}'


def make_scan_pages(*responses, company=1, endpoint="receivables"):
    """Build page rows numbered from 1, each from a body, `(status, body)`, or `...` if missing."""
    return [
        (
            company,
            ts_at(0),
            endpoint,
            page_no,
            *(response if isinstance(response, tuple) else (200, response)),
        )
        for page_no, response in enumerate(responses, start=1)
        if response is not ...
    ]


def read_items(spark, reader, endpoint, *items):
    body = f'{{"itens":[{",".join(items)}]}}'
    pages = make_df(spark, "api_pages", make_scan_pages(body, EMPTY, endpoint=endpoint))
    return reader(pages, pulls.validate_pulls(pages))


def test_scan_stops_at_first_empty_missing_or_invalid_page(spark):
    # The malformed bodies are synthetic test data.
    expected = {
        (FULL, FULL, EMPTY, (500, "late error")): ("complete", 3, 4),
        ("{}", FULL): ("complete", 1, 0),
        (FULL,): ("missing_page", 2, 2),
        (..., EMPTY): ("missing_page", 1, 0),
        (FULL, ..., FULL, EMPTY): ("missing_page", 2, 2),
        (FULL, (429, FULL), EMPTY): ("http_error", 2, 2),
        **{
            (body,): ("bad_body", 1, 0)
            for body in (
                None,
                "",
                "null",
                "[]",
                "[{}]",
                '{"itens": 0}',
                EMPTY + "}",
                "{'a': 1}",
            )
        },
    }
    rows = [
        row
        for company, case in enumerate(expected)
        for row in make_scan_pages(*case, company=company)
    ]
    scans = pulls.validate_pulls(make_df(spark, "api_pages", rows * 2))
    outcomes = scans.filter("endpoint = 'receivables'")
    assert to_multiset(
        outcomes, "company_id", "outcome", "stop_page", "items", "pull_complete"
    ) == to_multiset(
        (company, *outcome, False) for company, outcome in enumerate(expected.values())
    )


def test_multi_block_scans_match_sql(spark, odd_dir):
    with mock.patch.object(pulls, "_PAGES_PER_BLOCK", 2):
        outcomes = entry_points.validate_pulls(spark, odd_dir)
        items = entry_points.scan_receivables(spark, odd_dir)
    assert_matches_sql(outcomes, odd_dir, pulls_sql.SCAN_OUTCOMES)
    assert_matches_sql(items, odd_dir, pulls_sql.RECEIVABLE_ITEMS)


def test_preserves_raw_json_text_of_numbers_and_containers(spark):
    numeric_item = (
        '{"total": 12345678901234.565, "pago": 1.10, "id": 1e3, "cliente": 7.0}'
    )
    expected = [("12345678901234.565", "1.10", "1e3", "7.0")]
    columns = ("total", "pago", "id", "cliente_id")
    items = read_items(spark, pulls.scan_receivables, "receivables", numeric_item)
    assert to_multiset(items, *columns) == to_multiset(expected)

    edge_cases = (
        '{"total": [1, 2.50], "ID": "other", "pago": true}',
        json.dumps(numeric_item),
        "null",
    )
    items = read_items(
        spark, pulls.scan_receivables, "receivables", numeric_item, *edge_cases
    )
    expected += [("[1, 2.50]", "true", None, None), (None,) * 4, (None,) * 4]
    assert to_multiset(items, *columns) == to_multiset(expected)


def test_customer_active_flag_requires_json_boolean(spark):
    items = [f'{{"uuid": 1.0, "ativo": {value}}}' for value in ("false", '"true"', "1")]
    customers = read_items(spark, pulls.scan_customers, "people", *items)
    assert to_multiset(customers, "pos", "uuid", "ativo") == to_multiset(
        [(0, "1.0", False), (1, "1.0", None), (2, "1.0", None)]
    )


def test_reports_failed_pulls_and_stores_unknown_fields(spark, tmp_path):
    item = '{"id": "a", "nao_pago": 0.105, "centro_custo": {"id": 5}, "nota": "x"}'
    rows = make_scan_pages(f'{{"itens": [{item}]}}', EMPTY) + make_scan_pages(
        EMPTY, endpoint="people"
    )
    rows += [
        *make_pull(1, ts_at(9), "Ana")[:-1],
        (1, ts_at(9), "people", 2, 503, "busy"),
    ]
    for _ in range(2):
        store_snapshot_from_pages(make_df(spark, "api_pages", rows), str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/snapshot")
    assert to_multiset(
        stored, "pulled_at", "ID", "Nao_Pago", "extra_fields"
    ) == to_multiset(
        [(ts_at(0), "a", Decimal("0.11"), {"centro_custo": '{"id": 5}', "nota": "x"})]
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/failed_scans")) == to_multiset(
        [(1, ts_at(9), "people", 2, "http_error", 503, "busy")]
    )


def test_reads_json_pages_and_fails_on_truncated_file(spark, tmp_path):
    columns = ("company_id", "pulled_at", "endpoint", "page_no", "http_status", "body")
    pages = make_pull(1, "2025-06-01T00:00:00.000001Z", "Ana")
    lines = [json.dumps(dict(zip(columns, page))) for page in pages]
    json_path = tmp_path / "api_pages.json"
    json_path.write_text("\n".join(lines))
    result = entry_points.snapshot_from_pages(spark, str(tmp_path))
    assert to_multiset(result, "pulled_at", "Nome") == to_multiset(
        [(ts_at(1e-6), "Ana")]
    )

    json_path.write_text("\n".join(lines)[:-9])
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        entry_points.snapshot_from_pages(spark, str(tmp_path))
