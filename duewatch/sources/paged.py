"""Read a paginated API with an unknown page count on the executors, in parallel by company."""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.operators.pulls import (
    HTTP_OK,
    ITEMS_FIELD,
    PAGE_KEY,
    PEOPLE,
    RECEIVABLES,
    failed_scans,
    scan_customers,
    scan_receivables,
    validate_pulls,
)
from duewatch.operators.row_streams import map_row_streams
from duewatch.rules import CUSTOMER_PROFILE, OverdueRule
from duewatch.workspace import materialize

PAGE_SIZE = 100

_FIRST_WAVE_PAGES = 16
_WAVE_GROWTH = 4
_FETCHED_SCHEMA = (
    "company_id bigint, page_no bigint, http_status int, body string, goes_on boolean"
)
_PAGES_PER_BATCH = 100


@dataclass(frozen=True)
class PageRequest:
    """A request to the accounting API. `params` holds the query parameters and page number."""

    company_id: int
    endpoint: str
    params: Mapping[str, str]


# Authenticated client supplied by the caller; returns the HTTP status and body for a request. It
# runs on the executors, so it must be picklable, and a retried task may repeat a request.
PageSource = Callable[[PageRequest], tuple[int, str | None]]


class ScanFailed(RuntimeError):
    """Raised when a paginated scan stops before reaching the final empty page."""


def build_overdue_params(
    rule: OverdueRule, page_size: int = PAGE_SIZE
) -> dict[str, str]:
    """Build the query parameters that request only overdue receivables."""
    return {
        "tamanho_pagina": str(page_size),
        "data_vencimento_de": rule.first_due.isoformat(),
        "data_vencimento_ate": rule.as_of.isoformat(),
        "status": rule.status,
    }


def build_customer_params(page_size: int = PAGE_SIZE) -> dict[str, str]:
    """Build the query parameters that request all customers, including inactive ones."""
    return {
        "tamanho_pagina": str(page_size),
        "tipo_perfil": CUSTOMER_PROFILE,
        "status": "TODOS",
    }


def fetch_overdue(
    companies: DataFrame,
    source: PageSource,
    rule: OverdueRule,
    pulled_at: datetime,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Fetch each company's raw overdue items. Raises `ScanFailed` if any scan is incomplete."""
    pages = fetch_pages(
        companies, source, RECEIVABLES, build_overdue_params(rule, page_size), pulled_at
    )
    return scan_receivables(pages, _require_complete_scans(pages, RECEIVABLES))


def fetch_customers(
    companies: DataFrame,
    source: PageSource,
    pulled_at: datetime,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Fetch each company's customers. Raises `ScanFailed` if any scan is incomplete."""
    pages = fetch_pages(
        companies, source, PEOPLE, build_customer_params(page_size), pulled_at
    )
    return scan_customers(pages, _require_complete_scans(pages, PEOPLE))


def fetch_pull(
    companies: DataFrame, source: PageSource, rule: OverdueRule, pulled_at: datetime
) -> DataFrame:
    """Fetch both endpoints as `api_pages` rows, including errors, for the sync to validate."""
    receivables = fetch_pages(
        companies, source, RECEIVABLES, build_overdue_params(rule), pulled_at
    )
    return receivables.union(
        fetch_pages(companies, source, PEOPLE, build_customer_params(), pulled_at)
    )


def fetch_pages(
    companies: DataFrame,
    source: PageSource,
    endpoint: str,
    params: Mapping[str, str],
    pulled_at: datetime,
    connections: int | None = None,
) -> DataFrame:
    """Fetch each company's pages, from page 1 through the first empty or failed page.

    The API does not report a page count, so pages are requested in waves. Each wave quadruples the
    upper page limit for companies that still have pages, and is split into page ranges that up to
    `connections` tasks fetch in parallel. A long scan therefore needs few waves and makes at most
    one extra request per range. Every wave is materialized to shared storage, so downstream
    actions do not refetch its pages.
    """
    connections = connections or companies.sparkSession.sparkContext.defaultParallelism
    fetch_ranges = partial(_fetch_page_ranges, source, endpoint, dict(params))
    pending_companies = companies.select("company_id").distinct()
    waves = []
    first_page, last_page = 1, _FIRST_WAVE_PAGES
    while not waves or not pending_companies.isEmpty():
        range_size = max(
            _FIRST_WAVE_PAGES, ceil((last_page - first_page + 1) / connections)
        )
        starts = F.explode(
            F.sequence(F.lit(first_page), F.lit(last_page), F.lit(range_size))
        ).alias("first")
        page_ranges = (
            pending_companies.select("company_id", starts)
            .withColumn(
                "last", F.least(F.col("first") + range_size - 1, F.lit(last_page))
            )
            .repartition(connections)
        )
        fetched = map_row_streams(
            page_ranges, fetch_ranges, _FETCHED_SCHEMA, _PAGES_PER_BATCH
        )
        waves.append(materialize(fetched, "pages"))
        progress = (
            waves[-1].groupBy("company_id").agg(F.bool_and("goes_on").alias("goes_on"))
        )
        pending_companies = progress.filter("goes_on")
        first_page = last_page + 1
        last_page = last_page * _WAVE_GROWTH
    metadata = {"pulled_at": F.lit(pulled_at), "endpoint": F.lit(endpoint)}
    return (
        reduce(DataFrame.union, waves)
        .withColumns(metadata)
        .select(*PAGE_KEY, "http_status", "body")
    )


def _fetch_page_ranges(
    source: PageSource,
    endpoint: str,
    params: dict[str, str],
    stretches: Iterable[tuple],
) -> Iterator[tuple]:
    for company_id, first_page, last_page in stretches:
        for page_no in range(first_page, last_page + 1):
            status, body = source(
                PageRequest(company_id, endpoint, params | {"pagina": str(page_no)})
            )
            has_more = status == HTTP_OK and _has_items(body)
            yield company_id, page_no, status, body, has_more
            if not has_more:
                break


def _has_items(body: str | None) -> bool:
    try:
        items = json.loads(body)[ITEMS_FIELD]
    except (KeyError, TypeError, ValueError):
        return False
    return isinstance(items, list) and bool(items)


def _require_complete_scans(pages: DataFrame, endpoint: str) -> DataFrame:
    scans = materialize(
        validate_pulls(pages).filter(F.col("endpoint") == endpoint), "scans"
    )
    failure = failed_scans(pages, scans).orderBy("company_id").first()
    if failure:
        raise ScanFailed(
            f"{endpoint} of company {failure.company_id}: {failure.outcome} on page "
            f"{failure.page_no} (HTTP {failure.http_status}): {failure.response}"
        )
    return scans
