"""Tests for reading directly from a paginated API."""

import json
from datetime import date

import pytest

from duewatch import OverdueRule
from duewatch.operators.pulls import compute_fetch_totals, validate_pulls
from duewatch.sources import paged
from tests.helpers import ts_at, to_multiset, make_df

OVERDUE_RULE = OverdueRule(as_of=date(2025, 6, 30), first_due=date(2020, 2, 1))


def make_fake_source(item_counts, overrides=(), log=None):
    """Return a fake API serving `item_counts[company_id]` items, each echoing the request params."""
    overrides = dict(overrides)

    def handle_request(request):
        page = int(request.params["pagina"])
        page_size = int(request.params["tamanho_pagina"])
        if log:
            with open(log, "a") as log_file:
                log_file.write(f"{request.company_id}/{page}\n")
        item_ids = range(item_counts[request.company_id])[
            (page - 1) * page_size : page * page_size
        ]
        params_json = json.dumps({**request.params, "pagina": None})
        fields = {"nao_pago": "1,50", "descricao": params_json, "nome": params_json}
        items = [{"id": n, "uuid": n, **fields} for n in item_ids]
        return overrides.get(
            (request.company_id, page), (200, json.dumps({"itens": items}))
        )

    return handle_request


def companies(spark, company_ids):
    return make_df(
        spark, "company_id bigint", [(company_id,) for company_id in company_ids]
    )


def test_fetches_each_page_once_regardless_of_page_count(spark, tmp_path):
    item_counts = {1: 0, 2: 1, 3: 32, 4: 33, 5: 701}
    log = tmp_path / "requests"
    source = make_fake_source(item_counts, log=str(log))
    items_df = paged.fetch_overdue(
        companies(spark, item_counts), source, OVERDUE_RULE, ts_at(0), page_size=2
    )
    assert to_multiset(
        compute_fetch_totals(companies(spark, item_counts), items_df)
    ) == to_multiset(
        (company_id, n, (n + 1) // 2, n, n * 1.5)
        for company_id, n in item_counts.items()
    )
    assert json.loads(items_df.first().descricao) == {
        "status": "ATRASADO",
        "data_vencimento_de": "2020-02-01",
        "data_vencimento_ate": "2025-06-30",
        "tamanho_pagina": "2",
        "pagina": None,
    }
    requests = log.read_text().split()
    assert (
        len(requests)
        == len(set(requests))
        < 1.2 * sum(n // 2 + 2 for n in item_counts.values())
    )


def test_ignores_pages_after_first_empty_page(spark):
    source = make_fake_source(
        {1: 500}, {(1, 20): (200, "{}"), (1, 40): (500, "beyond the end")}
    )
    customers_df = paged.fetch_customers(
        companies(spark, [1]), source, ts_at(0), page_size=1
    )
    assert to_multiset(customers_df, "uuid") == to_multiset(
        (str(n),) for n in range(19)
    )
    assert json.loads(customers_df.first().nome)["tipo_perfil"] == "CLIENTE"


def test_http_error_raises_scan_failed_with_page_number(spark):
    source = make_fake_source({1: 5, 2: 500}, {(2, 3): (429, "slow down")})
    with pytest.raises(
        paged.ScanFailed, match=r"company 2: http_error on page 3 .HTTP 429.: slow"
    ):
        paged.fetch_overdue(companies(spark, [1, 2]), source, OVERDUE_RULE, ts_at(0))


def test_fetch_pull_defers_failures_to_downstream_validation(spark):
    source = make_fake_source({1: 5, 2: 500}, {(2, 3): (200, None)})
    pages_df = paged.fetch_pull(
        companies(spark, [1, 2]), source, OVERDUE_RULE, ts_at(0)
    )
    outcomes = to_multiset(validate_pulls(pages_df), "company_id", "outcome")
    assert outcomes == to_multiset([(1, "complete"), (2, "bad_body")] * 2)
