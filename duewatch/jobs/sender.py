"""Sends roster outbox requests to a caller-provided service from the executors."""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.folders import Folder
from duewatch.functions.ids import normalize_uuid
from duewatch.operators.joins import skew_join
from duewatch.operators.reconcile import ADD_PROPERTY, CREATE, NEW_PAGE_PREFIX
from duewatch.operators.row_streams import map_row_streams
from duewatch.operators.snapshot import COMPANY_KEY
from duewatch.sinks.logs import BATCH, BatchLog, MergedTable

SENT, FAILED, HELD = "sent", "failed", "held"
REQUESTS_PER_LANE = 1000

# Roster service API endpoints.
_DATABASES, _PAGES = "/v1/databases", "/v1/pages"
_FIRST_ERROR_STATUS = 400

_OUTBOX_SCHEMA = "company_id bigint, Nome string, action string, page_id string, body string, turn int"
_DELIVERY_LOG_SCHEMA = (
    "company_id bigint, posted_in bigint, action string, Nome string, method string, path string, "
    "body string, outcome string, status int, detail string, created_id string"
)
_CREATED_PAGES_SCHEMA = (
    "company_id bigint, Nome string, posted_in bigint, created_id string"
)


@dataclass(frozen=True)
class RosterRequest:
    """A request to the roster service. `key` is an idempotency key, stable across retries."""

    company_id: int
    method: str
    path: str
    body: str | None = None
    key: str | None = None


# The caller's authenticated client, which returns an HTTP status and a response body. It runs on
# the executors, so it must be picklable. Spark retries a task that is lost before its outcomes are
# logged, so the client should forward `key` as an idempotency key.
RosterService = Callable[[RosterRequest], tuple[int, str | None]]


class _PendingRequest(NamedTuple):
    company_id: int
    posted_in: int
    action: str
    Nome: str | None
    page_id: str | None
    body: str
    roster: str
    created_id: str | None


def send_requests(
    rosters: DataFrame,
    service: RosterService,
    output: str,
    requests_per_lane: int = REQUESTS_PER_LANE,
) -> DataFrame:
    """Send the requests in `<output>/outbox` that are not logged as sent in `<output>/deliveries`.

    Returns the outcomes that this run appended to the delivery log. Requests for a roster unknown
    to the service are marked `held`. A status of 400 or above marks a request `failed`, records the
    response body in `detail`, and holds the company's remaining requests. The next run retries both
    held and failed requests.

    A large company's requests are hash-partitioned by name into parallel lanes, which preserves
    request order per page. The first lane adds the flag property and runs before the others. The
    remaining lanes are independent: each stops at its own first failure.
    """
    folder = Folder(rosters.sparkSession, output)
    delivery_log = BatchLog(folder / "deliveries", _DELIVERY_LOG_SCHEMA)
    unsent = _get_pending_requests(folder, delivery_log)
    roster_ids = rosters.select(
        "company_id", normalize_uuid(F.col("roster_id")).alias("roster")
    )
    num_lanes = F.ceil(F.count("*") / requests_per_lane)
    lane_counts = unsent.groupBy("company_id").agg(num_lanes.alias("lanes"))
    pending = skew_join(
        unsent, lane_counts.join(roster_ids, "company_id", "left"), COMPANY_KEY
    )
    in_first_lane = F.col("Nome").isNull() | (F.pmod(F.xxhash64("Nome"), "lanes") == 0)

    batch_no = delivery_log.next_batch()
    first_lane_results = delivery_log.append(
        batch_no, _send_pending_requests(pending.filter(in_first_lane), service)
    )
    error_counts = (
        first_lane_results.filter(F.col("status") >= _FIRST_ERROR_STATUS)
        .groupBy("company_id")
        .count()
    )
    remaining = skew_join(
        pending.filter(~in_first_lane), error_counts, COMPANY_KEY, "left"
    )
    roster_if_no_errors = F.when(F.col("count").isNull(), F.col("roster"))
    delivery_log.append(
        batch_no + 1,
        _send_pending_requests(
            remaining.withColumn("roster", roster_if_no_errors), service
        ),
    )
    return delivery_log.read(batch_no).drop(BATCH)


def _get_pending_requests(folder: Folder, delivery_log: BatchLog) -> DataFrame:
    """Return the pending requests, each with the id of the latest page created for its name.

    The result is computed incrementally as the previous run's backlog plus newly enqueued requests,
    minus those sent since, so old batches are never reread. The backlog is written last and acts as
    the commit: a run that is interrupted before then is ignored.
    """
    outbox = BatchLog(folder / "outbox", _OUTBOX_SCHEMA)
    state_dir = folder / "_sender"
    offset_log = BatchLog(state_dir / "positions", "posted bigint, logged bigint")
    backlog = BatchLog(state_dir / "backlog", f"{_OUTBOX_SCHEMA}, posted_in bigint")
    created_pages = MergedTable(
        state_dir / "created", _CREATED_PAGES_SCHEMA, _get_latest_created_pages
    )

    prev_run_no = backlog.last_batch()
    run_no = offset_log.next_batch()
    outbox_end = outbox.next_batch()
    outbox_start, delivery_start = offset_log.batch(prev_run_no).first() or (0, 0)
    end_offsets = folder.spark.createDataFrame(
        [(outbox_end, delivery_log.next_batch())], offset_log.schema
    )
    offset_log.append(run_no, end_offsets.coalesce(1))

    sent = delivery_log.read(delivery_start).filter(F.col("outcome") == SENT)
    created_pages.upsert(
        run_no, _get_latest_created_pages(sent.filter("created_id IS NOT NULL"))
    )
    new_requests = outbox.read(outbox_start, outbox_end).withColumnRenamed(
        BATCH, "posted_in"
    )
    request_key = F.struct("company_id", "Nome", "posted_in").alias("request")
    enqueued = (
        backlog.batch(prev_run_no).unionByName(new_requests).select("*", request_key)
    )
    unsent = enqueued.join(sent.select(request_key), "request", "left_anti").drop(
        "request"
    )
    page_ids = created_pages.read().drop("posted_in")
    return backlog.append(run_no, unsent).join(page_ids, ["company_id", "Nome"], "left")


def _get_latest_created_pages(created: DataFrame) -> DataFrame:
    latest_id = F.max_by("created_id", "posted_in").alias("created_id")
    by_name = created.groupBy("company_id", "Nome")
    return by_name.agg(F.max("posted_in").alias("posted_in"), latest_id)


def _send_pending_requests(pending: DataFrame, service: RosterService) -> DataFrame:
    num_partitions = pending.sparkSession.sparkContext.defaultParallelism
    lane = F.when(F.col("Nome").isNull(), 0).otherwise(
        F.pmod(F.xxhash64("Nome"), "lanes")
    )
    partitioned = pending.repartition(num_partitions, "company_id", lane)
    ordered = partitioned.sortWithinPartitions(
        "company_id", "turn", "Nome", "posted_in"
    )
    return map_row_streams(
        ordered.select(*_PendingRequest._fields),
        partial(_send_partition, service),
        _DELIVERY_LOG_SCHEMA,
    )


def _send_partition(service: RosterService, rows: Iterable[tuple]) -> Iterator[tuple]:
    pending = (_PendingRequest(*row) for row in rows)
    for (company_id, roster_id), requests in groupby(
        pending, attrgetter("company_id", "roster")
    ):
        hold_reason, created_ids = (None, "not sent"), {}
        if roster_id:
            response = service(
                RosterRequest(company_id, "GET", f"{_DATABASES}/{roster_id}")
            )
            hold_reason = response if response[0] >= _FIRST_ERROR_STATUS else None
        for request in requests:
            method, path = _address(
                request, created_ids.get(request.Nome, request.created_id)
            )
            log_fields = *request[:4], method, path, request.body
            if hold_reason or path.startswith(f"{_PAGES}/{NEW_PAGE_PREFIX}"):
                yield *log_fields, HELD, *(
                    hold_reason or (None, "the page has no id yet")
                ), None
                continue
            idempotency_key = f"{company_id}/{request.posted_in}/{request.Nome or ''}"
            status, response_body = service(
                RosterRequest(company_id, method, path, request.body, idempotency_key)
            )
            if status >= _FIRST_ERROR_STATUS:
                hold_reason = None, "an earlier request failed"
                yield *log_fields, FAILED, status, response_body, None
            else:
                page_id = (
                    _parse_page_id(response_body) if request.action == CREATE else None
                )
                created_ids = {request.Nome: page_id} if page_id else created_ids
                yield *log_fields, SENT, status, None, page_id


def _address(request: _PendingRequest, created_id: str | None) -> tuple[str, str]:
    if request.action == ADD_PROPERTY:
        return "PATCH", f"{_DATABASES}/{request.roster or ''}"
    if request.action == CREATE:
        return "POST", _PAGES
    is_new = request.page_id.startswith(NEW_PAGE_PREFIX)
    return (
        "PATCH",
        f"{_PAGES}/{created_id if is_new and created_id else request.page_id}",
    )


def _parse_page_id(response_body: str | None) -> str | None:
    try:
        return str(json.loads(response_body)["id"])
    except (KeyError, TypeError, ValueError):
        return None
