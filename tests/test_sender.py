"""Tests for sending outbox requests to a fake roster service."""

import json
from pathlib import Path

from duewatch.jobs.sender import send_requests
from duewatch.jobs.sync import enqueue_requests
from tests.helpers import to_multiset, make_df, roster

OUTBOX_SCHEMA = (
    "company_id bigint, Nome string, action string, page_id string, body string, turn int, "
    "run string"
)


def make_rejecting_service(rejected_body, log_path):
    def handle_request(request):
        if request.method == "GET":
            return (404, "unknown") if request.company_id == 3 else (200, "{}")
        if request.body == rejected_body:
            return 429, "slow down"
        with open(log_path, "a") as log_file:
            print(request.company_id, request.path, request.body, file=log_file)
        return 200, json.dumps({"id": f"id-{request.body}"})

    return handle_request


def test_rejection_blocks_one_company_and_rerun_sends_only_pending_requests(
    spark, tmp_path
):
    def enqueue(*requests):
        enqueue_requests(make_df(spark, OUTBOX_SCHEMA, requests), str(tmp_path))

    def send(rejected_body):
        service = make_rejecting_service(rejected_body, log_path)
        return send_requests(settings, service, str(tmp_path), requests_per_lane=4)

    log_path = f"{tmp_path}/journal"
    settings = make_df(spark, "rosters", [roster(1), roster(2), roster(3)])
    bulk_updates = [(2, f"n{n}", "update", f"p{n}", "many", 1) for n in range(20)]
    enqueue(
        *[(1, "Ana", "create", None, "ana", 1), (1, "Bia", "update", "p0", "bia", 1)],
        *[
            (1, "Rui", "create", None, "rui", 1),
            (1, None, "add_property", None, "flag", 0),
        ],
        *[
            (2, None, "add_property", None, "flag", 0),
            *bulk_updates,
            (3, "Eva", "create", None, "eva", 1),
        ],
    )
    assert to_multiset(
        send("bia").filter("outcome != 'sent'"), "Nome", "outcome", "status"
    ) == to_multiset(
        [("Bia", "failed", 429), ("Rui", "held", None), ("Eva", "held", 404)]
    )
    enqueue(
        (1, "Ana", "update", "new:Ana", "paid", 1),
        (1, "Rui", "update", "new:Rui", "paid", 1),
    )
    assert to_multiset(send(None), "company_id", "outcome") == to_multiset(
        [(1, "sent")] * 4 + [(3, "held")]
    )

    accepted = [line.split() for line in Path(log_path).read_text().splitlines()]
    assert [line[1:] for line in accepted if line[0] == "1"] == [
        ["/v1/databases/00000000-0000-0000-0000-000000000000", "flag"],
        ["/v1/pages", "ana"],
        ["/v1/pages/id-ana", "paid"],
        ["/v1/pages/p0", "bia"],
        ["/v1/pages", "rui"],
        ["/v1/pages/id-rui", "paid"],
    ]
    assert [body for company, _, body in accepted if company == "2"] == ["flag"] + [
        "many"
    ] * 20


def test_retains_state_without_rereading_old_batches(spark, tmp_path):
    def enqueue_and_send(*requests):
        enqueue_requests(make_df(spark, OUTBOX_SCHEMA, requests), str(tmp_path))
        return to_multiset(
            send_requests(settings, service, str(tmp_path)), "Nome", "path", "outcome"
        )

    service = make_rejecting_service(None, f"{tmp_path}/journal")
    settings = make_df(spark, "rosters", [roster(1), roster(3)])
    enqueue_and_send(
        (1, "Ana", "create", None, "ana", 1), (3, "Eva", "create", None, "eva", 1)
    )
    old_files = [
        *tmp_path.glob("outbox/batch_no=*/*.parquet"),
        *tmp_path.glob("deliveries/*/*.parquet"),
    ]
    enqueue_and_send((1, "Bia", "update", "p0", "bia", 1))

    # Corrupt the old files so that any run that rereads them fails.
    assert old_files
    for file in old_files:
        file.write_text("not a table")
    assert enqueue_and_send((1, "Ana", "update", "new:Ana", "paid", 1)) == to_multiset(
        [("Ana", "/v1/pages/id-ana", "sent"), ("Eva", "/v1/pages", "held")]
    )
