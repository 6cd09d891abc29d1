"""Validate raw pages from the accounting source for completeness and extract their items.

A pull is one run of two paginated scans, receivables and people, for a single company.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duewatch.functions import json_text
from duewatch.functions.money import parse_amount, total
from duewatch.operators.joins import disable_broadcast
from duewatch.operators.snapshot import build_snapshot, flatten_customer

RECEIVABLES, PEOPLE = ENDPOINTS = ("receivables", "people")
PULL_KEY = ["company_id", "pulled_at"]
SCAN_KEY = [*PULL_KEY, "endpoint"]
PAGE_KEY = [*SCAN_KEY, "page_no"]
ITEM_KEY = [*PULL_KEY, "page_no", "pos"]

# A page body is {"itens": [...]}. Amounts and dates are read as strings and parsed downstream.
ITEMS_FIELD = "itens"
RECEIVABLE_ITEM_SCHEMA = (
    "id string, status string, status_traduzido string, descricao string, total string, "
    "valor_total string, pago string, nao_pago string, data_vencimento string, "
    "data_criacao string, data_alteracao string, categoria string, "
    "cliente struct<id: string, nome: string>"
)
PERSON_ITEM_SCHEMA = "uuid string, nome string, documento string, ativo boolean"

HTTP_OK = 200
COMPLETE = "complete"
_PAGES_PER_BLOCK = 10_000
_MAX_BROADCAST_PULLS = 1_000_000


def classify_pages(pages: DataFrame) -> DataFrame:
    """Return each page's item count and scan `outcome`, which is null if the scan continues."""
    body, page = F.col("body"), F.col("page")
    parsed_body = F.when(
        json_text.is_valid(body), json_text.parse(body, _build_page_schema("string"))
    )
    item_count = F.coalesce(F.array_size(page[ITEMS_FIELD]), F.lit(0))
    outcome = (
        F.when(F.col("http_status") != HTTP_OK, "http_error")
        .when(page.isNull(), "bad_body")
        .when(item_count == 0, COMPLETE)
    )
    parsed_pages = pages.withColumn("page", parsed_body)
    return parsed_pages.select(
        *PAGE_KEY, outcome.alias("outcome"), item_count.alias("items")
    )


def _build_page_schema(item_type: str) -> StructType:
    return StructType.fromDDL(f"{ITEMS_FIELD} array<{item_type}>")


def validate_pulls(pages: DataFrame) -> DataFrame:
    """Return the stop page, outcome and preceding item count for both scans of every pull.

    To avoid iterating over pages, each page emits placeholders for the next page and for page 1 of
    both endpoints. A placeholder with no ingested page stops the scan like any other outcome, and
    the lowest-numbered stop page determines the result.
    """

    def build_entry(endpoint: Column, page_no: Column, landed: bool) -> Column:
        return F.struct(
            endpoint.alias("endpoint"),
            page_no.alias("page_no"),
            F.lit(landed).alias("landed"),
        )

    endpoint = F.col("endpoint")
    page_no = F.col("page_no")
    landed = F.col("landed")
    entries = F.array(
        build_entry(endpoint, page_no, landed=True),
        build_entry(endpoint, F.try_add(page_no, F.lit(1)), landed=False),
        *(build_entry(F.lit(name), F.lit(1), landed=False) for name in ENDPOINTS),
    )
    expected_pages = (
        classify_pages(pages)
        .select(*PULL_KEY, "outcome", "items", F.inline(entries))
        .filter(endpoint.isin(*ENDPOINTS) & (page_no >= 1))
        .groupBy(*PAGE_KEY)
        .agg(
            F.when(F.bool_or(landed), F.max(F.when(landed, F.col("outcome"))))
            .otherwise("missing_page")
            .alias("outcome"),
            F.max(F.when(landed & F.col("outcome").isNull(), F.col("items"))).alias(
                "items"
            ),
        )
        .withColumn("block", F.floor(page_no / _PAGES_PER_BLOCK))
    )
    blocks = _aggregate_to_first_stop(expected_pages, [*SCAN_KEY, "block"])
    return _aggregate_to_first_stop(blocks.repartition(*PULL_KEY), SCAN_KEY).select(
        *SCAN_KEY,
        "outcome",
        page_no.alias("stop_page"),
        F.coalesce("items", F.lit(0)).alias("items"),
        F.bool_and(F.col("outcome") == COMPLETE)
        .over(Window.partitionBy(*PULL_KEY))
        .alias("pull_complete"),
    )


def _aggregate_to_first_stop(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate pages or blocks per key into the first stop page and the item count before it."""
    stop_page = F.when(F.col("outcome").isNotNull(), F.col("page_no"))
    return (
        df.withColumn("stop", F.min(stop_page).over(Window.partitionBy(*keys)))
        .filter(F.col("stop").isNull() | (F.col("page_no") <= F.col("stop")))
        .groupBy(*keys)
        .agg(
            F.max("page_no").alias("page_no"),
            F.max("outcome").alias("outcome"),
            F.sum("items").alias("items"),
        )
    )


def failed_scans(pages: DataFrame, scans: DataFrame) -> DataFrame:
    """Return incomplete scans with the HTTP status and body of the failing response."""
    failed = scans.filter(F.col("outcome") != COMPLETE).withColumnRenamed(
        "stop_page", "page_no"
    )
    responses = (
        filter_pages_by_pulls(pages, failed)
        .join(failed, PAGE_KEY, "left_semi")
        .dropDuplicates(PAGE_KEY)
    )
    return failed.join(responses, PAGE_KEY, "left").select(
        *PAGE_KEY, "outcome", "http_status", F.col("body").alias("response")
    )


def get_complete_pulls(scans: DataFrame) -> DataFrame:
    """Return the keys of pulls in which both scans completed."""
    return scans.filter(
        F.col("pull_complete") & (F.col("endpoint") == RECEIVABLES)
    ).select(*PULL_KEY)


def get_latest_complete_scans(scans: DataFrame) -> DataFrame:
    """Return both scans of each company's latest complete pull."""
    latest = F.max_by(F.struct(*scans.columns), "pulled_at").alias("latest")
    grouped_scans = scans.filter("pull_complete").groupBy("company_id", "endpoint")
    return grouped_scans.agg(latest).select("latest.*")


def filter_pages_by_pulls(pages: DataFrame, pulls: DataFrame) -> DataFrame:
    """Prune pages from other pulls at read time, before any body is parsed or shuffled.

    The time range of `pulls` is pushed down as a predicate, and their keys are broadcast if the
    row count is within the limit. Above the limit, other pulls in that range are not filtered
    out, so callers must still join on the exact keys.
    """
    pull_ts = F.unix_micros("pulled_at")
    pull_count, min_ts, max_ts = pulls.agg(
        F.count("*"), F.min(pull_ts), F.max(pull_ts)
    ).first()
    bounds = (
        F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in (min_ts, max_ts)
    )
    pages_in_range = pages.filter(F.col("pulled_at").between(*bounds))
    if pull_count > _MAX_BROADCAST_PULLS:
        return pages_in_range
    return pages_in_range.join(
        F.broadcast(pulls.select(*PULL_KEY)), PULL_KEY, "left_semi"
    )


def get_pages_with_items(
    pages: DataFrame, scans: DataFrame, *endpoints: str
) -> DataFrame:
    """Return the deduplicated pages before the empty final page of each complete scan.

    Scans are exploded into page numbers. This makes the join key unique regardless of scan size,
    and lets the join and the deduplication share a single shuffle of the page bodies.
    """
    is_requested = F.col("endpoint").isin(*endpoints)
    last_page = F.col("stop_page") - 1
    block_starts = F.sequence(F.lit(1), last_page, F.lit(_PAGES_PER_BLOCK))
    block_pages = F.sequence(
        "start", F.least(F.col("start") + _PAGES_PER_BLOCK - 1, last_page)
    )
    page_keys = (
        scans.filter(is_requested & (F.col("outcome") == COMPLETE) & (last_page >= 1))
        .withColumn("start", F.explode(block_starts))
        .repartition(*SCAN_KEY, "start")
        .select(*SCAN_KEY, F.explode(block_pages).alias("page_no"))
    )
    return (
        pages.filter(is_requested)
        .dropDuplicates(PAGE_KEY)
        .join(disable_broadcast(page_keys), PAGE_KEY, "left_semi")
    )


def scan_receivables(
    pages: DataFrame, scans: DataFrame, extra_fields: bool = False
) -> DataFrame:
    """Return the raw receivable items, optionally with a map of fields not in the schema."""
    item_pages = get_pages_with_items(pages, scans, RECEIVABLES)
    if not extra_fields:
        return flatten_customer(_explode_items(item_pages, RECEIVABLE_ITEM_SCHEMA))
    zipped_items = F.arrays_zip(
        _parse_items(f"struct<{RECEIVABLE_ITEM_SCHEMA}>").alias("declared"),
        _extract_extra_fields().alias("extras"),
    )
    extras = F.coalesce("item.extras", F.create_map()).alias("extra_fields")
    items = item_pages.select(
        *PAGE_KEY, F.posexplode(zipped_items).alias("pos", "item")
    )
    return flatten_customer(items.select(*ITEM_KEY, "item.declared.*", extras))


@cache
def _extract_extra_fields() -> Column:
    """Extract the raw values of unknown fields for each receivable in a page.

    A regex pre-check limits parsing to the pages that may contain such fields.
    """
    known_fields = StructType.fromDDL(RECEIVABLE_ITEM_SCHEMA).names
    unknown_key_pattern = rf'[{{,]\s*"(?!(?:{"|".join(known_fields)})")'
    ignore_pattern = (
        rf'\A\s*\{{\s*"{ITEMS_FIELD}"|(?<=[^\\]"cliente":)\s*\{{[^{{}}]*\}}'
    )

    def may_have_extra_fields(text: Column) -> Column:
        return F.regexp_replace(text, ignore_pattern, "").rlike(unknown_key_pattern)

    def extract_extras(item: Column) -> Column:
        unknown_fields = F.filter(
            json_text.members(item), lambda pair: ~pair["name"].isin(known_fields)
        )
        return F.when(
            may_have_extra_fields(item), json_text.to_string_map(unknown_fields)
        )

    items = json_text.get_member_value(
        F.reverse(json_text.members(F.col("body"))), ITEMS_FIELD
    )
    item_extras = F.transform(json_text.elements(items), extract_extras)
    return F.when(may_have_extra_fields(F.col("body")), item_extras).otherwise(
        F.array()
    )


def scan_customers(pages: DataFrame, scans: DataFrame) -> DataFrame:
    """Return active and inactive people, projected to the four fields the snapshot needs."""
    return _explode_items(
        get_pages_with_items(pages, scans, PEOPLE), PERSON_ITEM_SCHEMA
    )


def _explode_items(pages: DataFrame, item_schema: str) -> DataFrame:
    items = F.posexplode(_parse_items(f"struct<{item_schema}>")).alias("pos", "item")
    return pages.select(*PAGE_KEY, items).select(*ITEM_KEY, "item.*")


@cache
def _parse_items(item_type: str) -> Column:
    """Parse the items array from a page body.

    Cached because the expression is large and streaming needs it for every delivery.
    """
    return json_text.read(F.col("body"), _build_page_schema(item_type))[ITEMS_FIELD]


def build_snapshot_from_pages(pages: DataFrame, scans: DataFrame) -> DataFrame:
    """Build the snapshot for each pull in `scans`. Items are already filtered by the source."""
    pages = filter_pages_by_pulls(pages, scans)
    receivables = scan_receivables(pages, scans, extra_fields=True).drop(
        "page_no", "pos"
    )
    return build_snapshot(receivables, scan_customers(pages, scans), PULL_KEY)


def compute_fetch_totals(companies: DataFrame, items: DataFrame) -> DataFrame:
    """Compute control totals for one pull's `scan_receivables` output.

    Companies with no items are included.
    """
    return (
        items.unionByName(companies.select("company_id"), allowMissingColumns=True)
        .groupBy("company_id")
        .agg(
            F.count("pos").alias("items"),
            F.count_if(F.col("pos") == 0).alias("pages"),
            F.count_distinct("id").alias("distinct_ids"),
            total(parse_amount(F.col("nao_pago"))).alias("unpaid"),
        )
    )


def detect_schema_drift(pages: DataFrame, scans: DataFrame) -> DataFrame:
    """Profile the observed item fields by JSON type, frequency and first and last seen time.

    Items are aggregated by JSON shape first, so only the few distinct shapes need to be parsed.
    """
    field_types = F.transform(
        json_text.members(F.col("shape")),
        lambda pair: F.struct(
            pair["name"].alias("field"),
            json_text.json_type(pair["value"]).alias("json_type"),
        ),
    )
    shapes = F.from_json(json_text.shape(F.col("body")), _build_page_schema("string"))[
        ITEMS_FIELD
    ]
    return (
        get_pages_with_items(pages, scans, *ENDPOINTS)
        .select(*SCAN_KEY, F.explode(shapes).alias("shape"))
        .groupBy(*SCAN_KEY, "shape")
        .count()
        .select(*SCAN_KEY, "count", F.inline(F.array_distinct(field_types)))
        .groupBy("endpoint", "field", "json_type")
        .agg(
            F.sum("count").alias("items"),
            F.count_distinct("company_id").alias("companies"),
            F.min("pulled_at").alias("first_seen"),
            F.max("pulled_at").alias("last_seen"),
        )
    )
