"""Reports on one small company, against rows that were worked out by hand.

The tables hold nulls, repeats, ties and values right on each boundary.
"""

import json
from datetime import date

import pytest

from duewatch.plans import collections, ledger, pulls, reports, rosters, watcher
from tests.helpers import (
    ts_at,
    to_multiset,
    make_person,
    make_receivable,
    roster,
    write_tables,
)

SECONDS_PER_DAY = 86_400
FIRST = ts_at(0)
SECOND = ts_at(2 * SECONDS_PER_DAY)


def make_debt(id, customer, unpaid, due, **fields):
    return make_receivable(id, customer, unpaid, data_vencimento=due, **fields)


def make_roster_page(id, title, flag=""):
    shown = {"rich_text": [{"plain_text": flag}]}
    return id, json.dumps(
        {"Cliente": {"title": [{"plain_text": title}]}, "Inadimplente?": shown}
    )


def make_scan_pages(pulled_at, endpoint, *items):
    bodies = enumerate([items, []] if items else [[]], start=1)
    return [
        (1, pulled_at, endpoint, n, 200, json.dumps({"itens": body}))
        for n, body in bodies
    ]


def make_file_reads(scan_id, kind, *entries):
    return [
        (seq, 1, scan_id, kind, path, ts_at(second), sha)
        for seq, path, second, sha in entries
    ]


INPUT_TABLES = {
    "people": [
        *[
            make_person("c1", "Ana"),
            make_person("c2", " Ana ", ativo=False),
            make_person("c3", "Ana"),
        ],
        *[
            make_person("c4", "José"),
            make_person("c4", "José"),
            make_person("c5", " "),
            make_person("c7", "Bia"),
        ],
        make_person("c6", "Loja", tipo_perfil="FORNECEDOR"),
    ],
    "receivables": [
        *[make_debt("a", "c1", "10", "2025-06-30", total="20", pago="10")] * 2,
        make_debt("b", "c2", "5", "2025-05-31", total="5"),
        make_debt("c", "c4", "7", "2025-05-30", total="7"),
        make_debt("d", "c7", "14", "2025-04-01", total="28"),
        make_debt("e", "c5", None, "2025-03-31", total="?"),
        make_debt("f", "c6", "1", "2018-01-01"),
        make_debt("g", "C1", "2", "2018-01-01"),
        make_debt("h", None, "-3", "2018-01-01"),
        make_debt("i", "c3", "0", "2025-05-02", status="RECEBIDO", total="15", pago=""),
        make_debt("j", "c3", "9", "2025-07-01"),
        *[make_debt("k", "c3", "9", "31/12/2024")] * 2,
    ],
    "rosters": [roster(1), roster(2, None), roster(4)],
    "roster_responses": [
        *[
            (
                1,
                1,
                None,
                [
                    make_roster_page("p1", "Ana", "Sim"),
                    None,
                    make_roster_page("p2", "JOSE", "Sim"),
                ],
                True,
                "k",
            )
        ]
        * 2,
        (
            1,
            2,
            "k",
            [
                make_roster_page("p3", " "),
                make_roster_page("p1", "Eva"),
                make_roster_page("p4", "Ana", "sim"),
            ],
            None,
            None,
        ),
        (1, 4, "lost", [make_roster_page("p5", "Bia")], False, None),
        (3, 1, None, None, True, ""),
        *[(4, 1, None, [], True, "k"), (4, 2, None, [], False, None)],
    ],
    "api_pages": [
        *make_scan_pages(
            FIRST,
            "receivables",
            {"id": "x", "nao_pago": "10,00", "data_vencimento": "2025-05-02"},
            {"id": "y", "nao_pago": "5", "data_vencimento": "2025-05-01"},
            {"id": "z", "nao_pago": "8", "data_vencimento": "2025-05-01"},
            *[{"id": "y", "nao_pago": "99"}, {"id": None}],
        ),
        *make_scan_pages(FIRST, "people"),
        (1, ts_at(SECONDS_PER_DAY), "receivables", 1, 500, "down"),
        *make_scan_pages(
            SECOND,
            "receivables",
            {"id": "x", "nao_pago": 10, "cliente": {"id": "e"}},
            *[{"id": "y", "nao_pago": "2"}, {"id": "w"}],
        ),
        *make_scan_pages(SECOND, "people", {"uuid": "e", "nome": "Eva"}),
        *make_scan_pages(ts_at(3 * SECONDS_PER_DAY), "people"),
        (5, FIRST, "receivables", 1, 500, "down"),
    ],
    "debtor_history": [
        *[(1, 1, "Ana", 10), (1, 1, "Bia", 5), (1, 1, " ", 99), (1, 1, None, 99)],
        *[(1, 2, "Ana", 4), (1, 2, " Ana", 4), (1, 4, "Ana", None), (1, 4, "Caio", 2)],
        *[(1, 5, "Ana", 6), (1, 5, "Bia", 1)],
    ],
    "debtor_notes": [
        *[
            (7, 1, "Ana", "old", ts_at(0)),
            (2, 1, "Ana", "tie", ts_at(5)),
            (3, 1, "Ana ", "", ts_at(5)),
        ],
        *[
            (9, 1, "Ana", "undated", None),
            (4, 1, "Bia", "call", ts_at(0)),
            (5, 1, "ana", "no", ts_at(9)),
        ],
    ],
    "watch_manifest": [
        (1, n, path) for n, path in enumerate("/d/b /d/a /d/b /top /E/a".split())
    ],
    "file_crawls": [
        *[(1, 1, folder, True) for folder in ("/", "/d", "/top", "/e")],
        *[
            (1, 1, "/d/a", False, 0, b""),
            (1, 1, "/d/b", False, 1),
            (1, 1, "/E/a", False, 1, b"x"),
        ],
    ],
    "observations": [
        *make_file_reads(
            1,
            "start",
            (1, "/d/a", -99, "A"),
            (2, "/d/b", -99, None),
            (3, "/x/a", -99, "X"),
        ),
        *make_file_reads(
            2,
            "modified",
            (4, "/d/a", -5, "B"),
            (5, "/d/b", -5, "P"),
            (6, "/x/a", -4, "Y"),
        )
        * 2,
        *make_file_reads(3, "poll", (7, "/d/a", 20, None), (8, "/d/b", 20, None)),
        *make_file_reads(4, "start", (9, "/d/a", 30, "A"), (10, "/d/b", 30, "P")),
        *make_file_reads(5, "poll", (11, "/x/a", 50, "Z"), (12, "/x/a", 50, None)),
    ],
    "change_events": [(1, ts_at(second)) for second in (0, 0, 10, 30, 200)],
}

# Per report: the columns to look at, then its rows.
EXPECTED = {
    reports.aging_buckets: (
        "bucket receivables customers unpaid unpaid_inactive",
        *[("0-30", 3, 2, 25, 5), ("31-60", 2, 1, 14, 0), ("61-90", 1, 1, 14, 0)],
        ("91+", 4, 3, 0, 0),
    ),
    reports.outstanding_by_customer: (
        "Cliente_ID Nome receivables billed paid unpaid unknown_unpaid oldest_due",
        ("c1", "Ana", 2, 40, 20, 20, 0, date(2025, 6, 30)),
        ("c2", " Ana ", 1, 5, 0, 5, 0, date(2025, 5, 31)),
        ("c4", "José", 2, 14, 0, 14, 0, date(2025, 5, 30)),
        ("c7", "Bia", 1, 28, 0, 14, 0, date(2025, 4, 1)),
        ("c5", " ", 1, 0, 0, 0, 1, date(2025, 3, 31)),
        ("c6", None, 1, 0, 0, 1, 0, date(2018, 1, 1)),
        ("C1", None, 1, 0, 0, 2, 0, date(2018, 1, 1)),
        (None, None, 1, 0, 0, -3, 0, date(2018, 1, 1)),
    ),
    reports.top_debtors: (
        "place Nome unpaid share cumulative_share",
        *[(1, "Ana", 25, 25 / 53, 25 / 53), (2, "Bia", 14, 14 / 53, 39 / 53)],
        (3, "José", 14, 14 / 53, 1.0),
    ),
    reports.overdue_rollup: (
        "level company_id due_year due_month receivables customers billed paid unpaid",
        *[
            ("month", 1, 2025, 6, 2, 1, 40, 20, 20),
            ("month", 1, 2025, 5, 3, 2, 19, 0, 19),
        ],
        *[("month", 1, 2025, 4, 1, 1, 28, 0, 14), ("month", 1, 2025, 3, 1, 1, 0, 0, 0)],
        *[("month", 1, 2018, 1, 3, 2, 0, 0, 0), ("year", 1, 2018, None, 3, 2, 0, 0, 0)],
        ("year", 1, 2025, None, 7, 5, 87, 20, 53),
        ("company", 1, None, None, 10, 7, 87, 20, 53),
        ("all", None, None, None, 10, 7, 87, 20, 53),
    ),
    reports.delinquency_rate_by_month: (
        "due_month receivables billed overdue_receivables overdue_unpaid rate running_unpaid",
        *[
            (date(2018, 1, 1), 3, 0, 3, 0, None, 0),
            (date(2025, 3, 1), 1, 0, 1, 0, None, 0),
        ],
        *[
            (date(2025, 4, 1), 1, 28, 1, 14, 0.5, 14),
            (date(2025, 5, 1), 3, 27, 2, 12, 12 / 27, 26),
        ],
        (date(2025, 6, 1), 1, 20, 1, 10, 0.5, 36),
    ),
    ledger.double_counted_debt: (
        "ID source_rows snapshot_rows cause unpaid_summed excess",
        *[("a", 2, 2, "receivable", 20, 10), ("c", 1, 2, "customer", 14, 7)],
    ),
    ledger.unmatched_receivables: (
        "Cliente_ID reason receivables unpaid",
        *[
            ("c5", "no_name", 1, 0),
            ("c6", "not_a_customer", 1, 1),
            ("C1", "id_spelling", 1, 2),
        ],
        (None, "no_id", 1, -3),
    ),
    ledger.bad_value_report: (
        "ID field raw_value occurrences",
        *[
            ("e", "total", "?", 1),
            ("i", "pago", "", 1),
            ("k", "data_vencimento", "31/12/2024", 2),
        ],
    ),
    rosters.namesake_conflicts: (
        "Nome customers overdue_customers clear_customers",
        ("Ana", 3, 2, 1),
    ),
    rosters.split_debtors: (
        "owing_ids receivables unpaid largest_part",
        (2, 3, 25, 20),
    ),
    rosters.scan_roster: (
        "page_id response_no pos scan_rank",
        *[
            ("p1", 1, 0, 1),
            ("p2", 1, 2, 2),
            ("p3", 2, 0, 3),
            ("p4", 2, 2, 4),
            ("p5", 4, 0, 5),
        ],
    ),
    rosters.dedupe_first_seen: (
        "Nome ordinal page_id pages",
        *[("Ana", 1, "p1", 2), ("JOSE", 2, "p2", 1), ("Bia", 3, "p5", 1)],
    ),
    rosters.validate_roster_reads: (
        "company_id outcome stop_response responses entries",
        *[
            (1, "complete", 2, 3, 7),
            (2, "missing_response", 1, 0, 0),
            (3, "no_cursor", 1, 1, 0),
        ],
        (4, "broken_link", 2, 2, 0),
    ),
    rosters.name_spelling_variants: (
        "Nome roster_title page_id",
        ("José", "JOSE", "p2"),
    ),
    rosters.stale_roster_flags: (
        "page_id Nome stored_flag right_flag shadowed",
        *[("p2", "JOSE", "Sim", "Não", False), ("p4", "Ana", "sim", "Sim", True)],
        ("p5", "Bia", None, "Sim", False),
    ),
    pulls.snapshot_diff: (
        "pulled_at ID previous_pulled_at change old_unpaid new_unpaid",
        *[
            (SECOND, "y", FIRST, "changed", 5, 2),
            (SECOND, "z", FIRST, "removed", 8, None),
        ],
        (SECOND, "w", FIRST, "added", None, None),
    ),
    pulls.recovery_by_age: (
        "bucket receivables settled owed recovered rate",
        *[("0-30", 1, 0, 10, 0, 0.0), ("31-60", 2, 1, 13, 11, 11 / 13)],
    ),
    pulls.snapshot_freshness: (
        "company_id complete_at days_old failed_since last_fault",
        *[(1, SECOND, 27, 1, "missing_page"), (5, None, None, 1, "http_error")],
    ),
    pulls.page_field_drift: (
        "endpoint field json_type items companies first_seen last_seen",
        ("receivables", "id", "string", 7, 1, FIRST, SECOND),
        ("receivables", "id", "null", 1, 1, FIRST, FIRST),
        ("receivables", "nao_pago", "string", 5, 1, FIRST, SECOND),
        ("receivables", "nao_pago", "number", 1, 1, SECOND, SECOND),
        ("receivables", "data_vencimento", "string", 3, 1, FIRST, FIRST),
        ("receivables", "cliente", "object", 1, 1, SECOND, SECOND),
        ("people", "uuid", "string", 1, 1, SECOND, SECOND),
        ("people", "nome", "string", 1, 1, SECOND, SECOND),
    ),
    pulls.sync_run_report: (
        "company_id outcome pulled_at names_captured snapshot_rows compared delinquent created",
        *[(1, "synced", SECOND, 3, 3, 4, 1, 1), (2, "no_title_property", *[None] * 6)],
        *[(4, "no_complete_pull", *[None] * 6), (5, "no_roster", *[None] * 6)],
    ),
    collections.delinquency_lifecycle: (
        "Nome snapshot_no state",
        *[("Ana", 1, "new"), ("Ana", 2, "continuing"), ("Ana", 3, "absent")],
        *[("Ana", 4, "recurring"), ("Ana", 5, "continuing")],
        *[("Bia", 1, "new"), ("Bia", 2, "absent"), ("Bia", 5, "recurring")],
        *[("Caio", 4, "new"), ("Caio", 5, "absent")],
    ),
    collections.delinquency_spells: (
        "Nome spell_no first_no last_no sheets gap_before ongoing",
        *[("Ana", 1, 1, 2, 2, None, False), ("Ana", 2, 4, 5, 2, 1, True)],
        *[("Bia", 1, 1, 1, 1, None, False), ("Bia", 2, 5, 5, 1, 3, True)],
        ("Caio", 1, 4, 4, 1, None, False),
    ),
    collections.balance_movement: (
        "snapshot_no debtors opening from_new from_recurring from_continuing cleared closing",
        *[
            (1, 2, 0, 15, 0, 0, 0, 15),
            (2, 1, 15, 0, 0, -2, 5, 8),
            (3, 0, 8, 0, 0, 0, 8, 0),
        ],
        *[(4, 2, 0, 2, 0, 0, 0, 2), (5, 2, 2, 0, 1, 6, 2, 7)],
    ),
    collections.debtor_cohorts: (
        "cohort_no age cohort_size listed never_cleared relapsed",
        *[
            (1, 0, 2, 2, 2, 0),
            (1, 1, 2, 1, 1, 0),
            (1, 2, 2, 0, 0, 0),
            (1, 3, 2, 1, 0, 1),
        ],
        *[(1, 4, 2, 2, 0, 2), (4, 0, 1, 1, 1, 0), (4, 1, 1, 0, 0, 0)],
    ),
    collections.carry_over_notes: (
        "Nome state note_id note cleared",
        *[("Ana", "continuing", 3, "", False), ("Bia", "recurring", None, None, True)],
        ("Caio", "absent", None, None, False),
    ),
    collections.collection_worklist: (
        "Nome state receivables unpaid days_overdue note",
        *[
            ("Ana", "continuing", 3, 25, 30, ""),
            ("Bia", "continuing", 1, 14, 90, "call"),
        ],
        ("José", "new", 2, 14, 31, None),
    ),
    watcher.manifest_folders: (
        "folder ordinal files",
        ("/", 1, 1),
        ("/E", 2, 1),
        ("/d", 3, 2),
    ),
    watcher.audit_missing_inputs: (
        "kind path reason message",
        ("folder", "/E", "absent", "Pasta inexistente: /E"),
        ("file", "/d/b", "unreadable", "Arquivo ausente: b"),
        ("file", "/top", "wrong_type", "Arquivo ausente: top"),
    ),
    watcher.change_digest: (
        "scan_id ts files message",
        (2, ts_at(-4), 3, "Mudança detectada:b, a, a"),
        *[
            (4, ts_at(30), 1, "Mudança detectada:a"),
            (5, ts_at(50), 1, "Mudança detectada:a"),
        ],
    ),
    watcher.changes_while_down: (
        "seq path ts last_read_at next_change_at",
        (9, "/d/a", ts_at(30), ts_at(20), ts_at(50)),
    ),
    watcher.current_fingerprints: (
        "path sha256 readable last_seen_at reads changes last_changed_at reverts",
        ("/d/a", "A", True, ts_at(30), 4, 2, ts_at(30), 1),
        ("/d/b", "P", True, ts_at(30), 4, 1, ts_at(-5), 0),
        ("/x/a", "Z", False, ts_at(50), 4, 2, ts_at(50), 0),
    ),
    watcher.file_outages: (
        "first_seq path missing_from back_at failed_reads outcome",
        *[
            (2, "/d/b", ts_at(-99), ts_at(-5), 1, "appeared"),
            (7, "/d/a", ts_at(20), ts_at(30), 1, "changed"),
        ],
        *[
            (8, "/d/b", ts_at(20), ts_at(30), 1, "same"),
            (12, "/x/a", ts_at(50), None, 1, "still_missing"),
        ],
    ),
    watcher.refresh_savings: (
        "day scans changes debounced refreshes",
        *[(date(2025, 5, 31), 2, 3, 0, 0), (date(2025, 6, 1), 3, 2, 3, 2)],
    ),
    watcher.refresh_latency: (
        "events refreshes deferred median_wait_us p95_wait_us max_wait_us",
        (5, 3, 1, 20_000_000, 50_000_000, 50_000_000),
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **INPUT_TABLES)


@pytest.mark.parametrize("report", EXPECTED, ids=lambda function: function.__name__)
def test_a_report_gives_the_rows_worked_out(
    spark, data_dir, side_by_side, request, report
):
    def check(report):
        columns, *rows = EXPECTED[report]
        assert to_multiset(report(spark, data_dir), *columns.split()) == to_multiset(
            rows
        )

    side_by_side(request, check)
